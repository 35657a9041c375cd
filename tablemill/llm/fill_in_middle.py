"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Python workers count each text's units and locate its two split points with an indexable skip list. Only the counts and
offsets are returned to Spark, which assembles the output. No shuffle is needed, and all random choices are derived from
a hash of the seed and the document id.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.skip_list import SkipList
from tablemill.llm.texts import (
    Texts,
    annotate,
    is_continuation_byte,
    spread,
    text_bytes,
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of the prefix, suffix and middle.

    No sentinel may contain another or overlap any sentinel, including itself, so the output parses unambiguously.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        markers = astuple(self)
        is_nested = any(first in second for first, second in permutations(markers, 2))
        suffixes = (
            marker[start:] for marker in markers for start in range(1, len(marker))
        )
        if is_nested or any(
            marker.startswith(suffix) for suffix, marker in product(suffixes, markers)
        ):
            raise ValueError(f"The sentinels {markers} hold or overlap each other")


def _is_letter_continuation(data: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    return is_letter[:-1] & is_letter[1:]


# Per unit type, a mask over ``data[1:]`` of the bytes that continue the previous unit even if they start a character.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "character": lambda data: np.zeros_like(data[1:], bool),
    "token": _is_letter_continuation,
    "line": lambda data: data[:-1] != ord("\n"),
}


def fill_in_middle(
    docs: DataFrame,
    unit: str = "token",
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM, adding the columns ``form``, ``output``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``unit`` is 'character', 'line' or 'token' (a run of ASCII letters or any other single character). Both split points
    are sampled uniformly from the unit boundaries, including both ends of the text, so any part may be empty.
    ``percent`` of the documents are transformed: ``suffix_first_percent`` of those as 'spm' (suffix, prefix, middle)
    and the others as 'psm', with each part preceded by its sentinel. The remaining documents stay 'plain' and have null
    part lengths, as do texts that are empty or contain a sentinel. The random values are the first four 32-bit words of
    the SHA-256 of ``<seed>:<doc_id>``.

    A null text is treated as empty. Rows with the same id get the same random values, and a row with a null id hashes
    its text instead. Very long texts are split like any other, using about six bytes of memory per input byte. Existing
    columns with the same names are overwritten, and empty input produces an empty result.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {sorted(UNITS)}, not {unit!r}")
    digest_col, first_split_col, second_split_col = (
        f"_{uuid.uuid4().hex}" for _ in range(3)
    )
    text = text_bytes()
    hash_key = F.coalesce(
        F.col("doc_id").cast("long").cast("string").cast("binary"), text
    )
    hashed = spread(docs).withColumn(
        digest_col, F.sha2(F.concat(F.lit(f"{seed}:".encode()), hash_key), 256)
    )
    schema = f"n_units long, prefix_chars long, middle_chars long, {first_split_col} int, {second_split_col} int"
    with_splits = annotate(
        hashed,
        partial(_find_split_points, UNITS[unit]),
        schema,
        F.unhex(F.substring(digest_col, 1, 16)),
    )

    def hash_bucket(word_index: int) -> Column:
        return (
            F.conv(F.substring(digest_col, 8 * word_index + 1, 8), 16, 10).cast("long")
            % 100
        )

    prefix_marker, suffix_marker, middle_marker = markers = [
        F.lit(marker.encode()) for marker in astuple(sentinels)
    ]
    is_plain = F.greatest(
        F.col("n_units") == 0,
        hash_bucket(2) >= percent,
        *(F.contains(text, marker) for marker in markers),
    )
    form = (
        F.when(is_plain, "plain")
        .when(hash_bucket(3) < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    prefix = prefix_marker, F.substring(text, 1, first_split_col)
    middle = middle_marker, F.substring(
        text,
        F.col(first_split_col) + 1,
        F.col(second_split_col) - F.col(first_split_col),
    )
    suffix = suffix_marker, F.substr(text, F.col(second_split_col) + 1)
    output = (
        F.when(F.col("form") == "psm", F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    lengths = {
        name: F.when(F.col("form") != "plain", F.col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    transformed = with_splits.withColumn("form", form).withColumns(
        {"output": output.cast("string"), **lengths}
    )
    return transformed.drop(digest_col, first_split_col, second_split_col)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` of ``fill_in_middle``."""

    def reassemble(
        first_sentinel: str, second_sentinel: str, suffix_first: bool
    ) -> Column:
        context = F.substr(
            F.substring_index(output, sentinels.middle, 1),
            F.lit(len(first_sentinel) + 1),
        )
        parts = F.substring_index(context, second_sentinel, 1), F.substring_index(
            context, second_sentinel, -1
        )
        prefix, suffix = reversed(parts) if suffix_first else parts
        return F.concat(prefix, F.substring_index(output, sentinels.middle, -1), suffix)

    return (
        F.when(
            form == "psm",
            reassemble(sentinels.prefix, sentinels.suffix, suffix_first=False),
        )
        .when(
            form == "spm",
            reassemble(sentinels.suffix, sentinels.prefix, suffix_first=True),
        )
        .otherwise(output)
    )


def _find_split_points(
    continues_unit: Callable[[np.ndarray], np.ndarray], texts: Texts, draws: np.ndarray
) -> Sequence:
    """Return each text's unit count, prefix and middle lengths in code points, and split points as byte offsets."""
    is_code_point_start = ~is_continuation_byte(texts.data)
    is_unit_start = is_code_point_start.copy()
    is_unit_start[1:] &= ~continues_unit(texts.data)
    is_unit_start[texts.bounds[texts.bounds < len(texts.data)]] = True

    units = SkipList(is_unit_start, is_code_point_start)
    ranks = units.rank(texts.bounds)
    start_ranks = ranks[:-1]
    unit_counts = np.diff(ranks)
    split_points = np.sort(
        np.frombuffer(b"".join(draws), ">u4").reshape(-1, 2).T % (unit_counts + 1),
        axis=0,
    )
    positions = units.find(np.concatenate([start_ranks, *(start_ranks + split_points)]))
    start, first_split, second_split = positions.bytes.reshape(3, -1)
    return (
        unit_counts,
        *np.diff(positions.code_points.reshape(3, -1), axis=0),
        first_split - start,
        second_split - start,
    )
