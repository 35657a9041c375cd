"""Detect and remove passages of test items in training documents.

Spark partitions the normalised items into shards of bounded size, and one task per shard builds a generalised suffix
automaton in the shared folder. Workers memory-map these files and stream the documents' words through them. The corpus
is read once and never shuffled, and the items are neither collected nor broadcast.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm.array_files import ArrayFolder
from tablemill.llm.arrays import spans_to_mask, concat_ranges, run_starts
from tablemill.llm.marks import SPANS_TYPE, kept_bytes, mask_to_span_lists
from tablemill.llm.suffix_automaton import NONE, SuffixAutomaton
from tablemill.llm.texts import Texts, annotate, spread
from tablemill.scratch import ScratchFolder
from tablemill.sources.filesystem import Folder

# After ASCII lowercasing, a word is a run of digits, lowercase letters and non-ASCII characters.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_CHUNKS_PER_SHARD = 16
_METADATA_FILE = "index.json"


class ItemIndex(NamedTuple):
    """Sharded suffix automata of test items, with each shard's minimum window length and the overall maximum."""

    folder: ArrayFolder
    shortest: dict[int, int]
    reach: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ItemIndex":
        """Load the index that ``build_item_index`` wrote to ``path``."""
        metadata = json.loads(Folder(spark, path).read(_METADATA_FILE))
        return cls(
            ArrayFolder.create(spark, path),
            dict(metadata["shortest"]),
            metadata["reach"],
        )

    def automata(self) -> Iterator[tuple[SuffixAutomaton, int]]:
        """Yield each shard's memory-mapped automaton with its minimum window length."""
        return (
            (SuffixAutomaton(**self.folder.load(str(shard))), length)
            for shard, length in self.shortest.items()
        )


def build_item_index(
    items: DataFrame,
    min_length: int = 10,
    coverage_percent: int = 100,
    path: str | None = None,
    shard_words: int = 400_000,
) -> ItemIndex:
    """Build suffix automata for ``items``, which have an integer ``item_id`` and a ``text``, in a new folder ``path``.

    A passage matches an item if it contains ``min_length`` consecutive words of the item, or if it is shorter but
    covers ``coverage_percent`` of the item. ASCII case, ASCII punctuation and whitespace are ignored.

    A shard holds about ``shard_words`` words, and building it takes about 700 bytes per word. Every document is scanned
    once per shard. Very long items are split into overlapping chunks, so no match is lost. Items without words match
    nothing. Rows that share an id count as one item with several texts. Matches of an item with a null id are removed
    from the documents, but no id is reported. Other columns are ignored, and an empty input produces an index that
    matches nothing.
    """
    if min_length < 1 or not 0 < coverage_percent <= 100:
        raise ValueError(
            "min_length must be positive, and coverage_percent between 1 and 100"
        )
    spark = items.sparkSession
    path = path or ScratchFolder(spark, "item-index").path
    if Folder(spark, path).has(_METADATA_FILE):
        raise FileExistsError(f"{path} already holds an index")
    folder = ArrayFolder.create(spark, path)
    chunks_df = _chunk_items(
        items,
        min_length,
        coverage_percent,
        max(shard_words // _CHUNKS_PER_SHARD, min_length),
    )
    num_shards = math.ceil(
        (chunks_df.select(F.sum(F.size("words"))).first()[0] or 1) / shard_words
    )

    def build_shard(shard_key: tuple, chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by([("digest", "ascending")])
        texts = chunks["words"].combine_chunks()
        required_lengths = chunks["needed"].to_pylist()
        item_ids = chunks["item_id"].to_pylist()
        folder.save(
            str(shard_key[0]),
            SuffixAutomaton.build(texts, required_lengths, item_ids)._asdict(),
        )
        return pa.table(
            {"shard": [shard_key[0].as_py()], "shortest": [min(required_lengths)]}
        )

    sharded_df = (
        chunks_df.distinct()
        .withColumn("digest", F.xxhash64("*"))
        .withColumn("shard", F.pmod("digest", F.lit(num_shards)))
    )
    shard_metadata_df = (
        sharded_df.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard long, shortest long")
    )
    Folder(spark, path).publish(
        _METADATA_FILE,
        json.dumps({"shortest": shard_metadata_df.collect(), "reach": min_length}),
    )
    return ItemIndex.load(spark, path)


def decontaminate(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Annotate documents with their matches against the index, and add ``kept_text`` with those passages removed.

    The other added columns are ``n_words``, ``n_hit`` (the number of words in matched passages), ``contaminated``, the
    sorted ``item_ids``, and ``removed_spans`` in UTF-8 bytes. A passage spans from its first to its last word, so the
    surrounding words stay separated. Matching runs on the input text, not on the text left after removal.

    Each row is processed independently, including duplicates and rows without an id. Null text is treated as empty.
    Very long texts are processed one megabyte at a time with the same result. Existing columns with the same names
    are replaced, and an empty input produces an empty output.
    """
    schema = f"n_words long, n_hit long, item_ids array<long>, removed_spans {SPANS_TYPE}, kept_text binary"
    annotated_df = annotate(spread(docs), partial(_decontaminate_batch, index), schema)
    return annotated_df.withColumns(
        {
            "kept_text": F.col("kept_text").cast("string"),
            "contaminated": F.col("n_hit") > 0,
        }
    )


def _chunk_items(
    items: DataFrame, min_length: int, coverage_percent: int, chunk_words: int
) -> DataFrame:
    """Split each item's ``words`` into overlapping chunks, with its required match length in ``needed``."""
    lowered = F.translate(
        F.col("text").cast("string"), ascii_uppercase, ascii_lowercase
    )
    words = F.regexp_extract_all(lowered, F.lit(NORMALIZED_WORD_PATTERN), 0)
    tokenized_df = items.select(F.col("item_id").cast("long"), words.alias("words"))
    word_count = F.size("words").cast("long")
    required_length = F.least(
        F.lit(min_length), F.ceil(word_count * coverage_percent / 100)
    )
    chunk_starts = F.sequence(
        F.lit(1), word_count - required_length + 1, F.lit(chunk_words)
    )
    chunks = F.transform(
        chunk_starts,
        lambda start: F.slice("words", start, chunk_words + required_length - 1),
    )
    return tokenized_df.filter(word_count > 0).select(
        "item_id", required_length.alias("needed"), F.explode(chunks).alias("words")
    )


def _decontaminate_batch(index: ItemIndex, texts: Texts) -> Sequence:
    lowered = texts.lower()
    data = lowered.data
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    is_word_start = np.zeros(len(data), bool)
    is_removed = np.zeros(len(data), bool)
    item_ids_by_doc = defaultdict(set)
    for words in lowered.portions(is_word_byte, overlap=index.reach - 1):
        is_word_start[words.starts] = True
        encoded = pc.dictionary_encode(lowered.spellings(words))
        for automaton, min_window in index.automata():
            tokens = automaton.tokens(encoded.dictionary)[encoded.indices.to_numpy()]
            last_words, windows = _find_matching_windows(
                automaton, tokens, words.bounds, min_window, index.reach
            )
            if not len(last_words):
                continue
            first_words = last_words - automaton.window_lengths(windows) + 1
            order = np.argsort(first_words, kind="stable")
            low = words.starts[0]
            high = words.ends[-1]
            is_removed[low:high] |= spans_to_mask(
                high - low,
                words.starts[first_words[order]] - low,
                words.ends[last_words[order]] - low,
            )
            doc_indices = np.searchsorted(words.bounds, last_words, "right") - 1
            doc_starts = run_starts(doc_indices)
            for doc_index, doc_windows in zip(
                doc_indices[doc_starts].tolist(), np.split(windows, doc_starts[1:])
            ):
                item_ids_by_doc[doc_index].update(
                    automaton.holders(doc_windows).tolist()
                )
    return (
        texts.tally(is_word_start),
        texts.tally(is_word_start & is_removed),
        [
            sorted(item_ids_by_doc.get(doc_index, ()))
            for doc_index in range(len(texts.bounds) - 1)
        ],
        mask_to_span_lists(is_removed, texts.bounds),
        kept_bytes(texts, ~is_removed),
    )


def _find_matching_windows(
    automaton: SuffixAutomaton,
    tokens: np.ndarray,
    bounds: np.ndarray,
    min_window: int,
    max_window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions at which a matching window ends, and the longest such window at each.

    An out-of-vocabulary word resets the automaton, so only sufficiently long runs of known words are scanned.
    """
    known_runs = Texts(tokens, bounds).runs(tokens != NONE)
    sizes = known_runs.ends - known_runs.starts
    starts = known_runs.starts[sizes >= min_window]
    sizes = sizes[sizes >= min_window]
    # Reserve one extra position after each run for a NONE token that separates it from the next run.
    positions = concat_ranges(starts, sizes + 1)
    stream = tokens.take(positions, mode="clip")
    stream[np.cumsum(sizes + 1) - 1] = NONE
    states, lengths = automaton.longest_matches(stream, max_window)
    candidates = np.flatnonzero(lengths >= min_window)
    windows = automaton.longest_windows(states[candidates], lengths[candidates])
    return positions[candidates[windows != NONE]], windows[windows != NONE]
