"""Split a corpus into blocks that can look up corpus-wide information about their n-grams.

A block sends one request per distinct key to that key's shard and gets one response. However frequent an n-gram is,
its shard receives it at most once per block, so there are no hot keys. Positions and texts are never shuffled: blocks
are stored in the shared folder, where any executor can read them.
"""

from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablemill.llm.array_files import ArrayFolder
from tablemill.llm.arrays import FactorizedGroups, lengths_to_bounds, factorize_rows
from tablemill.llm.packets import (
    PACKET_SCHEMA,
    Route,
    empty_packets,
    to_records,
    choose_shard_bits,
    assign_shards,
    unpack_replies,
)
from tablemill.llm.texts import as_arrow, text_batches
from tablemill.llm.workers import release_memory
from tablemill.scratch import ScratchFolder, ScratchTable
from tablemill.session import get_shuffle_partitions
from tablemill.sources.tables import as_struct

BLOCK_SIZE_SETTING = "spark.tablemill.blockKeys"

Arrays = Mapping[str, np.ndarray]


class LookupRequest(NamedTuple):
    """A block's distinct 64-bit hashes, and a callable that computes their additional request fields."""

    keys: np.ndarray
    fields: Callable[[], Arrays] = dict


LookupGenerator = Generator[LookupRequest | Sequence, np.ndarray, None]
"""A per-block generator that yields a lookup request, receives the responses, then yields its result columns."""


class Block(NamedTuple):
    """A task's handle to one stored block."""

    folder: ArrayFolder
    number: int

    def load(self, part: str = "content") -> dict[str, np.ndarray]:
        """Load the block's content, or another part saved by an earlier step."""
        return self.folder.load(f"{self.number}-{part}")

    def save(self, part: str, **arrays: np.ndarray) -> None:
        """Save arrays as a named part for later steps."""
        self.folder.save(f"{self.number}-{part}", arrays, "zstd")


class ShardHandler(NamedTuple):
    """Shard-side lookup logic: ``answer(shard, requests)`` returns one record per request, in request order.

    Requests are records with the hash in the ``key`` field, and always arrive in the same order.
    """

    question_layout: np.dtype
    answer_layout: np.dtype
    answer: Callable[[int, np.ndarray], np.ndarray]


class BlockStore:
    """Blocks written once to the shared folder. ``numbers`` is a DataFrame of block ids, ``keys`` the total key count.

    ``cut`` splits a partition's batches into small chunks, each with its key count. The chunks' arrays are
    concatenated until a block is full, and ``finish`` may re-encode them. ``share`` scales the configured block size,
    so operations that need a lot of memory per key can use smaller blocks.
    """

    def __init__(
        self,
        rows: DataFrame,
        cut: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[Arrays, int]]],
        finish: Callable[[Arrays], Arrays] = dict,
        share: float = 1.0,
    ):
        spark = rows.sparkSession
        self._scratch = ScratchFolder(spark, "blocks")
        self._folder = ArrayFolder.create(spark, self._scratch.path)
        write_partition = partial(
            _write_blocks,
            self._folder,
            share * int(spark.conf.get(BLOCK_SIZE_SETTING, "1000000")),
            cut,
            finish,
        )
        self._listing = ScratchTable(
            rows.mapInArrow(write_partition, "block long, keys long"),
            keys=F.sum("keys"),
        )
        self.numbers, self.keys = (
            self._listing.rows.select("block"),
            self._listing.totals["keys"] or 0,
        )

    def inquire(
        self,
        process_block: Callable[[Block], LookupGenerator],
        handler: ShardHandler,
        schema: str,
        subset: DataFrame | None = None,
        shard_bits: int | None = None,
    ) -> DataFrame:
        """Run ``process_block`` on all blocks, or on those listed in ``subset``, and return the results.

        It runs twice per block: up to its lookup request in one task, then again from the start in the task that
        receives the responses.
        """
        block_ids = self.numbers if subset is None else subset.select("block")
        folder = self._folder
        result_schema = to_arrow_schema(as_struct(schema))
        spark = block_ids.sparkSession
        num_partitions = get_shuffle_partitions(block_ids.sparkSession)
        shard_bits = shard_bits or choose_shard_bits(spark, self.keys)
        route = Route.plan(
            spark, handler.question_layout, itemgetter("key"), shard_bits
        )

        def build_requests(block_key: tuple, _: pa.Table) -> pa.Table:
            keys, get_fields = next(process_block(Block(folder, block_key[0].as_py())))
            return pa.table(
                route.send(
                    to_records(route.layout, key=keys, **get_fields()),
                    block_key[0].as_py(),
                )
            )

        def build_result(block_key: tuple, reply_packets: pa.Table) -> pa.Table:
            lookup = process_block(Block(folder, block_key[0].as_py()))
            responses = unpack_replies(
                reply_packets,
                handler.answer_layout,
                assign_shards(next(lookup).keys, route.first_bits),
            )
            columns = list(map(as_arrow, lookup.send(responses), result_schema.types))
            lookup.close()
            release_memory()
            return pa.table(columns, schema=result_schema)

        requests_df = (
            block_ids.repartition(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(build_requests, PACKET_SCHEMA)
        )
        # A block without requests gets no responses, so add empty packets to ensure it still produces its result.
        responses_df = route.ask(
            requests_df, handler.answer, handler.answer_layout
        ).union(empty_packets(block_ids))
        return (
            responses_df.repartition(num_partitions, "receiver")
            .groupBy("receiver")
            .applyInArrow(build_result, schema)
        )

    def drop(self) -> None:
        """Delete the stored blocks. Results of ``inquire`` must be materialized first."""
        self._scratch.drop()
        self._listing.drop()


def build_word_blocks(
    rows: DataFrame, lower_case: bool = False, share: float = 1.0
) -> BlockStore:
    """Build blocks of word hashes from the first (text) column. Other columns pass through and must be non-null numbers."""
    extra_names = rows.columns[1:]

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[Arrays, int]]:
        for texts, *extra_columns in text_batches(batches):
            words = texts.words()
            hashes = (texts.lower() if lower_case else texts).hashes(words)
            counts = words.counts()
            yield {
                "words": hashes,
                "counts": counts,
                **dict(zip(extra_names, extra_columns)),
            }, len(hashes) + len(counts)

    return BlockStore(rows, tokenize_batches, _dictionary_encode_words, share)


def load_vocabulary(block: Block) -> tuple[FactorizedGroups, np.ndarray, Arrays]:
    """Load a block's words grouped by hash, its text bounds and its other columns."""
    content = block.load()
    codes = content["high"].astype(np.int64) << 16 | content["low"]
    return (
        FactorizedGroups(content["words"], codes),
        lengths_to_bounds(content["counts"]),
        content,
    )


def load_word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray, Arrays]:
    """Load a block's word hashes, its text bounds and its other columns."""
    vocabulary, bounds, content = load_vocabulary(block)
    return vocabulary.spread(vocabulary.keys), bounds, content


def _dictionary_encode_words(content: Arrays) -> Arrays:
    """Dictionary-encode the word hashes. The codes' low and high 16 bits compress better when stored separately."""
    codes, first_indices = factorize_rows(content["words"])
    code_halves = {
        "low": codes.astype(np.uint16),
        "high": (codes >> 16).astype(np.uint16),
    }
    return {**content, "words": content["words"][first_indices], **code_halves}


def _write_blocks(
    folder: ArrayFolder,
    size: float,
    cut: Callable,
    finish: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Block ids are unique per task attempt, so blocks from a failed attempt are never listed or read.
    block_id = TaskContext.get().taskAttemptId() << 20
    chunks = cut(batches)
    while True:
        buffered, num_keys = [], 0
        for arrays, count in chunks:
            buffered.append(arrays)
            if (num_keys := num_keys + count) >= size:
                break
        if not buffered:
            return
        content = {
            name: np.concatenate([arrays[name] for arrays in buffered])
            for name in buffered[0]
        }
        Block(folder, block_id).save("content", **finish(content))
        yield pa.record_batch({"block": [block_id], "keys": [num_keys]})
        block_id += 1
