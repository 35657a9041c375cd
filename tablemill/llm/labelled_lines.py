"""Generate a small labelled PII dataset for callers without their own training data. All values are synthetic.

Each line is prose or code containing a few values: PII, which is labelled, and hard negatives, which are not.
"""

import random
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablemill.llm.shape_tagger import CUE_WORDS
from tablemill.sources.tables import table_from_rows

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

Templates = Mapping[str | None, Sequence[str]]

# Template placeholders: N is a digit, M a digit from 2 to 9, K the first digit of a payment card, B a number up to 255,
# X any number, Y a year, D a day or month, H a hexadecimal digit, G a group of hexadecimal digits, W a word, C a
# capitalised word, T a top-level domain, P a punctuation character used in code, and S a separator that is consistent
# within the value. Templates under the None key produce negative (non-PII) examples.
TEMPLATES: Templates = {
    "email": [
        "W@W.T",
        "W.W@W.W.T",
        "WNN@W-W.T",
        "C.C@W.T",
        "W_W@WN.T",
        "W[at]W.T",
        "W(at)W.T",
        "W.W{at}W.T",
        "W[at]W[dot]T",
        "W(at)W(dot)T",
        "W.W(at)W(dot)W(dot)T",
        "W@W[.]T",
        "W@W[dot]T",
        "W [at] W.T",
        "W.W (at) W.T",
        "WNN {at} W.T",
        "W [at] W [dot] T",
        "W (at) W (dot) T",
        "W.W {at} W {dot} T",
        "C [AT] W [DOT] T",
        "W (at) W dot T",
        "W [at] W dot T",
    ],
    "ip": [
        "B.B.B.B",
        "10.B.B.B",
        "192.168.B.B",
        "B.B.0.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "B(.)B(.)B(.)B",
        "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "2001:G:G:G:G:G:G:G",
        "2001:G::G",
        "2aNN:G:G::G:G",
        "fe80::G:G:G:G",
        "26NN:G:G:G::N",
        "fdHH:G::N",
        "2001:G:G::G:G:G",
    ],
    "card": [
        "KNNNNNNNNNNNNNNN",
        "4NNNNNNNNNNNNNNN",
        "37NNNNNNNNNNNNN",
        "NNNNNNNNNNNNNNNN",
        "2NNNNNNNNNNNNNNN",
        "KNNN NNNN NNNN NNNN",
        "30NN NNNNNN NNNN",
        "4NNN NNNN NNNN NNNN",
        "KNNN-NNNN-NNNN-NNNN",
        "5NNNSNNNNSNNNNSNNNN",
        "37NN NNNNNN NNNNN",
        "34NN-NNNNNN-NNNNN",
        "36NNSNNNNNNSNNNN",
    ],
    "phone": [
        "+1 (MNN) MNN-NNNN",
        "+MN MN NNNN NNNN",
        "+MNSMNNSNNNSNNN",
        "+MN (0)MN NNNNNNN",
        "+MNNNNNNNNNN",
        "+MN M NN NN NN NN",
        "00MN MN NNNNNNN",
        "00MN MNN NNN NNN",
        "(MNN) MNN-NNNN",
        "(MNN)MNN-NNNN",
        "(MNN) MNN NNNN",
        "MNN-MNN-NNNN",
        "MNN.MNN.NNNN",
        "MNN MNN NNNN",
        "MNNSNNNSNNNN",
        "MNN MNN-NNNN",
        "1-MNN-MNN-NNNN",
        "0MN NNNN NNNN",
        "0MNSNNNNSNNNN",
        "01NN NNN NNNN",
        "0MNNN NNNNNN",
        "0MN NNNNNNNN",
        "0MNN/NNNNNNN",
        "0MN-NNNNNNN",
        "0M NN NN NN NN",
        "0MSNNSNNSNNSNN",
        "0MNNSNNNSNNN",
        "(0MN) NNNN NNNN",
        "(0M) NNNN-NNNN",
        "(MN) 9NNNN-NNNN",
        "0MN NNN NN NN",
        "0MNSNNNSNNNN",
    ],
    None: [
        "X",
        "X",
        "NN",
        "MNN",
        "MNNN",
        "MNNNNNNNNN",
        "1NNNNNNNNNNNN",
        "0NNN",
        "00N",
        "M,NNN,NNN",
        "M NNN NNN",
        "MN.NNN.NNN",
        "X.NN",
        "0.NNNNNNNNNNNNNNNN",
        "N.NNNNNNNNN",
        "$X.NN",
        "X%",
        "+X",
        "-X",
        "+N.NN",
        "NeNN",
        "0xHHHH",
        "Y",
        "(Y)",
        "Y Y",
        "Y Y Y Y",
        "Y Y Y Y Y Y",
        "Y, Y, Y",
        "Y-Y",
        "(Y-Y)",
        "Y-D-D",
        "Y/D/D",
        "D.D.Y",
        "D/D/Y",
        "D-D-Y",
        "D D Y",
        "YDD",
        "D:NN",
        "D:NN:NN",
        "Y-D-D D:NN:NN",
        "Y-D-DtD:NN:NN.NNN",
        "X X",
        "X X X X X X",
        "N N N N N",
        "NN NN NN NN NN NN",
        "MNN MNN MNN MNN MNN",
        "NNNN NNNN NNNN NNNN NNNN NNNN NNNN NNNN",
        "X, X, X",
        "MNN, MNN, MNNN",
        "(X, X)",
        "[X, X, X]",
        "X + X = X",
        "MNN-MNN",
        "MNNNN-NNNN",
        "(MNN)",
        "[X]",
        "#X",
        "X(N):X-X",
        "N.N.N",
        "vN.NN.N",
        "N.NN.NNNNN",
        "978-N-NNN-NNNNN-N",
        "10.NNNN/W.Y.X",
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "HHHHHHH",
        "H" * 32,
        "H" * 40,
        "W.T",
        "www.W.T",
        "https://W.W.T/W/X",
        "W.T:MNNN",
        "@W",
        "@W.W",
        "@W(W)",
        "W @ W",
        "W@N.N.N",
        "at W.T",
        "W at W",
        "at C",
        "W dot W",
        "(at W)",
        "W (at W W)",
        "WPW at W",
        "W at WPW",
        "[W]",
        "(W)",
        "{W}",
        "<W>",
        "[C]",
        "W [W] W [W] W",
        "W (W) W (W) W",
        "W [W] W.W",
        "W (W) W.T",
        "W-W",
        "W/W",
        "W.W",
        "W.W.W",
        "W_W",
        "WN",
        "W(W)",
        "W(W).W",
        "W[W]",
        "W[W].W",
        "W[W][W]",
        "W.W(W, X)",
        "W[N:N]",
        "W[::N]",
        "W[N:N:N]",
        "W::W",
        "C::W(W)",
        "::=",
        "W = X",
        "W=W",
        "{W:N.Nf}",
        "__W__",
        '"W"',
        '"W.W()"',
        "*W*",
        "| W |",
        "W...",
        "-",
        "*",
        "->",
        ">>>",
        "=====",
        "MN,NNN,NNN,NNN",
        "M_NNN_NNN_NNN",
        "X   X    X   X",
        "0NN  NNN   0NNN",
        "WPW",
        "WPWPW",
        "PWPWPWP",
        "W.WPWPW.WP",
        "WPXPW",
        "WPPW.WPWPP",
        "C.W(WPWP).W",
        "XPWPPW.W",
        "MNN,NNN,NNN.NN",
        "MNN_NNN_NNN",
        "XPXPXPX",
        "X X X X",
        "at at at at",
        "W at W dot W",
        "W.C(W=['W.P']).W()",
        "{:0Nx}:{:0Nx}'.W(W)",
    ],
}

_PLACEHOLDER_CHOICES = {
    "N": string.digits,
    "M": "23456789",
    "K": "3456",
    "P": string.punctuation.replace("@", "") + "()[]{}..''",
    "H": "0123456789abcdef",
    "T": [*CUE_WORDS["domain"], "de", "fr", "io", "co.uk"],
    "B": [str(number) for number in range(256)],
    "Y": [str(year) for year in range(1890, 2040)],
    "D": [f"{day:02}" for day in range(1, 29)],
}
_TRAILING_NUMBER_PATTERN = re.compile(r"(?<!\S)\S{0,5}[0-9]\)?$")
_PLACEHOLDER_PATTERN = re.compile("AT|DOT|[NMKHTBYDGXWCSP]")


def generate_labelled_lines(
    spark: SparkSession, count: int = 4000, seed: int = 0, forms: Templates = TEMPLATES
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for ``train_tagger``. Pass ``forms`` for other entity types."""
    rng = random.Random(seed)
    return table_from_rows(
        spark,
        (generate_labelled_line(rng, forms) for _ in range(count)),
        LABELLED_SCHEMA,
    )


def generate_labelled_line(
    rng: random.Random, forms: Templates = TEMPLATES
) -> tuple[str, list[dict]]:
    """Generate one line of text and its labelled spans."""
    segments = [[(_random_word(rng), None)] for _ in range(rng.randrange(6))]
    weighted_kinds = [kind for kind, templates in forms.items() for _ in templates]
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice(weighted_kinds)
        value = [(_fill_template(rng.choice(forms[kind]), rng), kind)]
        if (
            cues := CUE_WORDS.get(kind or rng.choice(["other", *CUE_WORDS]))
        ) and rng.random() < 0.25:
            value.insert(
                0,
                (
                    rng.choice([str.lower, str.title])(rng.choice(cues))
                    + rng.choice(["", ":"]),
                    None,
                ),
            )
        # Follow a short trailing digit group with a word; otherwise the boundary with the next number is ambiguous.
        if _TRAILING_NUMBER_PATTERN.search(value[-1][0]):
            value.append((_random_word(rng), None))
        segments.insert(rng.randint(0, len(segments)), value)
    tokens = [token for segment in segments for token in segment]
    text = ""
    spans = []
    for value, kind in tokens[: len(tokens) - rng.randrange(2)]:
        opening, closing = (
            rng.choice(['""', "()", "<>"])
            if rng.random() < 0.04 and value[0] != "("
            else ("", "")
        )
        text += opening
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        noise = rng.choice(string.punctuation) * rng.randint(1, 3)
        text += (
            value + closing + rng.choices(["", ",", ".", noise], [16, 2, 2, 1])[0] + " "
        )
    return text, spans


def _random_word(rng: random.Random) -> str:
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
    return rng.choices([word, word.title(), "at"], [16, 3, 1])[0]


def _fill_template(template: str, rng: random.Random) -> str:
    separator = rng.choice(" -.")

    def replace_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "S":
                return separator
            case "X":
                return str(int(10 ** (6 * rng.random())))
            case "G":
                return f"{int(16 ** (4 * rng.random() ** 0.5)):x}"
            case "W" | "C" as word_type:
                word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
                return word.title() if word_type == "C" else word
            case other:
                return rng.choice(_PLACEHOLDER_CHOICES.get(other, [other]))

    return _PLACEHOLDER_PATTERN.sub(replace_placeholder, template)
