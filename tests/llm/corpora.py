"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.sources.tables import table_from_rows

Row = tuple[int | None, str | None]

# The first word was crafted to collide with the second under an invertible hash function.
HASH_COLLISION_WORDS = "unHzIUjrqdGLQRVH", "internationalism"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "one two\n",
    "no break wide　space \x1c\x85 zero\x00byte \U0001f600 é ÉCOLE İstanbul",
    "<|endoftext|> and<|endoftext|>again <|startoftext|>",
    "it's they'RE  we'll\t'd 12345 3.14 !!!???   \n\n  x",
    "same line\nsame line\n \n \nsame line\r\nother\nsame line",
    "ha " * 400,
    "z" * 3000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 3000
) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural text."""
    syllables = ["ka", "To", "mi", "ré", "su", "lo", "ña", "be", "vi", "du"]
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(1, 3)
        )
    return words


def generate_near_duplicate_corpus(seed: int = 0, size: int = 120) -> list[Row]:
    """Generate edge cases, one very long text, and exact, near and partial duplicates. IDs are unique and shuffled."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 6000)]
    while len(texts) < size:
        source = rng.choice(texts[1:] or [generate_words(rng, 90)])
        random_value = rng.random()
        start = rng.randrange(len(source))
        if random_value < 0.1:
            texts.append(source)
        elif random_value < 0.35:
            texts.append(apply_random_edits(rng, source, rng.randrange(1, 5)))
        else:
            excerpt = (
                source[start : start + rng.randrange(60)] * rng.randrange(3)
                if random_value < 0.6
                else []
            )
            texts.append(
                generate_words(rng, rng.randrange(1, 100))
                + excerpt
                + generate_words(rng, rng.randrange(60))
            )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words).replace(" su ", " su.\n") for words in texts),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 5000), len(texts) - 2)]
    rng.shuffle(ids)
    return list(zip(ids, texts))


def generate_dirty_corpus(seed: int = 0, size: int = 60) -> list[Row]:
    """Generate a near-duplicate corpus with duplicate rows, IDs shared by different texts, and null IDs."""
    rows = generate_near_duplicate_corpus(seed, size)
    return [
        *rows,
        *rows[20:24],
        rows[20],
        (rows[25][0], rows[30][1]),
        (None, rows[31][1]),
        (None, None),
        (None, "a b"),
    ]


@cache
def long_corpus() -> list[Row]:
    """Return a multi-megabyte text, a near duplicate, and a short text with excerpts from its start, middle and end."""
    rng = random.Random(9)
    words = generate_words(rng, 330_000, 10**6)
    excerpts = words[:40] + ["and"] + words[262_120:262_170] + ["and"] + words[-40:]
    texts = words, apply_random_edits(rng, words, 20), excerpts
    return [
        (doc_id, " ".join(text).replace(" su ", " su.\n"))
        for doc_id, text in zip((2, 3, 1), texts)
    ]


def table(spark: SparkSession, rows: list[Row], num_partitions: int = 3) -> DataFrame:
    return table_from_rows(spark, rows, "doc_id long, text string").repartition(
        num_partitions, F.hash("doc_id")
    )


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """size kept score n_words n_tokens n_bytes n_removed spans start length doc version marks rows weight
        target copies slice document named trusted digest owner component_id block a.b""".split()
    return docs_df.select("*", *(F.lit("mine").alias(name) for name in column_names))
