"""String search, slicing, case conversion and alignment.

Characters are Unicode code points, positions are zero-based, and null input returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NON_WHITESPACE = r"\P{IsWhite_Space}"
_UPPER = r"\p{IsUppercase}"
_LOWER = r"\p{IsLowercase}"
_CASED = rf"{_UPPER}{_LOWER}\p{{IsTitlecase}}"
# Characters that Unicode casing rules ignore within a word: marks, modifiers, apostrophes, dots and colons.
_CASE_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'‘’.:·]"
_WORD_CONTINUATION = f"{_CASE_IGNORABLE}*+[{_CASED}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tokens(text: Column) -> Column:
    """Split text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(f"{_NON_WHITESPACE}++"), 0)


def has_token(text: Column, word: str) -> Column:
    """Check whether the text contains ``word`` as a whole token, stopping at the first match."""
    if not word or set(word) & set(WHITE_SPACE):
        raise ValueError(f"{word!r} is not a single token")
    return text.contains(word) & text.rlike(
        f"(?<!{_NON_WHITESPACE}){_escape_regex(word)}(?!{_NON_WHITESPACE})"
    )


def find(text: Column, substring: str, *, ignore_case: bool = False) -> Column:
    """Return the first index of ``substring``, or -1. With ``ignore_case``, the index refers to the lowercased text."""
    if ignore_case:
        return F.instr(F.lower(text), F.lower(F.lit(substring))) - 1
    return F.instr(text, substring) - 1


def count_occurrences(text: Column, substring: str) -> Column:
    """Count occurrences of ``substring``, including overlapping matches."""
    if not substring:
        raise ValueError("Cannot count occurrences of empty text")
    can_overlap = any(
        substring.startswith(substring[shift:]) for shift in range(1, len(substring))
    )
    if can_overlap:
        return F.regexp_count(
            text,
            F.lit(f"{_escape_regex(substring[0])}(?={_escape_regex(substring[1:])})"),
        )
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def char_at(text: Column, position: int) -> Column:
    """Return the character at ``position``, or null if out of bounds. Negative positions count from the end."""
    min_length = position + 1 if position >= 0 else -position
    start = position + 1 if position >= 0 else position
    return F.when(F.length(text) >= min_length, F.substring(text, start, 1))


def slice_text(text: Column, start: int, end: int | None = None) -> Column:
    """Return the substring from ``start`` (inclusive) to ``end`` (exclusive), clamped to the text length."""
    if start < 0 or (end is not None and end < 0):
        raise ValueError("Slice positions must not be negative")
    return F.substr(
        text, F.lit(start + 1), None if end is None else F.lit(max(end - start, 0))
    )


def replace_at(text: Column, position: int, replacement: str) -> Column:
    """Replace the character at ``position`` with ``replacement``, or return null if out of bounds."""
    if position < 0:
        raise ValueError("The position must not be negative")
    return F.when(
        F.length(text) > position, F.overlay(text, F.lit(replacement), position + 1, 1)
    )


def upper_first(text: Column) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return F.concat(F.upper(slice_text(text, 0, 1)), slice_text(text, 1))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    first_char = slice_text(text, 0, 1)
    # Lowercasing depends on the preceding letters, so lowercase the full string before slicing.
    rest = F.substr(F.lower(text), F.length(F.lower(first_char)) + 1)
    return F.concat(F.upper(first_char), rest)


def swap_case(text: Column) -> Column:
    """Convert uppercase letters to lowercase and vice versa."""

    def swap_segment(segment: Column) -> Column:
        lower, upper = F.lower(segment), F.upper(segment)
        return (
            F.when(segment == lower, upper)
            .when(segment == upper, lower)
            .otherwise(segment)
        )

    titlecase = r"\p{IsTitlecase}"
    segment_pattern = f"{_LOWER}[^{_UPPER}{titlecase}]*+|{_UPPER}[^{_LOWER}{titlecase}]*+|[^{_UPPER}{_LOWER}]++"
    swapped = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(segment_pattern), 0), swap_segment
        ),
        "",
    )
    # Segments lack word-boundary context, so reapply the Greek final-sigma rule to the full string.
    normalized = F.replace(swapped, F.lit("ς"), F.lit("σ"))
    return F.regexp_replace(
        normalized,
        f"σ(?<=[{_CASED}]{_CASE_IGNORABLE}{{0,30}}σ)(?!{_WORD_CONTINUATION})",
        "ς",
    )


def title_case(text: Column) -> Column:
    """Title-case each sequence of cased letters, so that "o'neil" becomes "O'Neil"."""
    # A sigma at the end of a segment must not become a final sigma if the word continues.
    normalized = F.regexp_replace(
        text, f"Σ(?<=[{_CASED}]Σ)(?={_WORD_CONTINUATION})", "σ"
    )
    segments = F.regexp_extract_all(normalized, F.lit(f"[{_CASED}]++|[^{_CASED}]++"), 0)
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")


def normalize_full_name(name: Column) -> Column:
    """Strip and title-case a full name, collapsing whitespace after the given name to a single space."""
    given_name_pattern = rf"\A({_NON_WHITESPACE}++)\p{{IsWhite_Space}}++"
    return title_case(F.regexp_replace(strip(name), given_name_pattern, "$1 "))


def align_left(value: Column, width: int) -> Column:
    """Right-pad to ``width``. All alignment functions leave longer values intact and render null as spaces."""
    text, padding = _get_text_and_padding(value, width)
    return F.concat(text, _spaces(padding))


def align_right(value: Column, width: int) -> Column:
    """Left-pad to ``width``."""
    text, padding = _get_text_and_padding(value, width)
    return F.concat(_spaces(padding), text)


def align_centre(value: Column, width: int) -> Column:
    """Pad both sides to ``width``, with the extra space on the right if the padding is odd."""
    text, padding = _get_text_and_padding(value, width)
    left_padding = F.shiftright(padding, 1)
    return F.concat(_spaces(left_padding), text, _spaces(padding - left_padding))


def _get_text_and_padding(value: Column, width: int) -> tuple[Column, Column]:
    text = F.coalesce(value.cast("string"), F.lit(""))
    return text, F.greatest(width - F.length(text), F.lit(0))


def _spaces(count: Column) -> Column:
    return F.repeat(F.lit(" "), count)


def _escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
