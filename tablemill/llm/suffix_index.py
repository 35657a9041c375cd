"""An incremental suffix array index over a growing corpus, using the logarithmic method (Bentley and Saxe, 1980).

Each new batch gets its own suffix array, which is merge-scanned against every existing level for long matches and then
becomes a level itself. Two levels with the same number of batches are merged, so the number of levels is at most the
bit length of the batch count. All levels are co-partitioned by the hash of each suffix's prefix, so only the new batch
is shuffled; each task memory-maps its shard of every level from the index directory.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablemill.llm.array_files import ArrayFolder
from tablemill.llm.arrays import combine_hashes, span_hashes
from tablemill.llm.marks import MARKS_SCHEMA, document_key
from tablemill.llm.packets import (
    PACKET_SCHEMA,
    Route,
    choose_shard_bits,
    unpack_packets,
)
from tablemill.llm.suffix_arrays import (
    DISPUTED,
    MIN_MATCH_LENGTH,
    sample_suffixes,
    entry_dtype,
    merge_suffix_arrays,
    merge_scan,
    sort_and_scan,
)
from tablemill.llm.texts import spread, text_batches, text_bytes
from tablemill.scratch import eager_shuffle_cleanup
from tablemill.sources.filesystem import Folder
from tablemill.sources.tables import table_from_rows

FINDINGS_SCHEMA = f"{MARKS_SCHEMA}, disputed boolean"

_SORT_RUN_SIZE = 300_000
# State bit for a match that a shard only forwards to the output files.
_PASSTHROUGH_FLAG = 0x80


class SuffixIndex:
    """A suffix index stored under ``path``, which all workers must be able to access. Supports one writer at a time.

    ``expected_bytes``, the expected final size of the corpus, and ``min_length`` are fixed when the first batch is
    added. The index stores offsets into the texts rather than copies of them.
    """

    def __init__(
        self, spark: SparkSession, path: str, expected_bytes: int, min_length: int = 200
    ):
        if min_length < MIN_MATCH_LENGTH:
            raise ValueError(f"min_length must be {MIN_MATCH_LENGTH} at least")
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._own_levels = set()
        self._folder.create()
        if state_files := [
            name for name in self._folder.names() if name.endswith(".json")
        ]:
            self._state = json.loads(self._folder.read(max(state_files)))
        else:
            # An entry is about six times the size of a typical record and covers about a third of a window's bytes.
            shard_bits = choose_shard_bits(
                spark, 6 * expected_bytes // max((min_length - 32) // 3, 1)
            )
            self._state = {
                "min_length": min_length,
                "shard_bits": shard_bits,
                "levels": [],
                "batches": {},
            }
        self.min_length = self._state["min_length"]
        self.expected_bytes = expected_bytes

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        return [size for _, size in self._state["levels"]]

    def add(self, name: str, docs: DataFrame) -> None:
        """Index a batch atomically. A ``name`` that was already added is skipped, so reruns are idempotent."""
        if name in self._state["batches"]:
            return
        levels = self._state["levels"]
        commit_id = uuid.uuid4().hex
        retained_levels, size = list(levels), 1
        while retained_levels and retained_levels[-1][1] == size:
            size += retained_levels.pop()[1]
        *existing_folders, target = (
            ArrayFolder.create(self._spark, self._level(level))
            for level in [*dict(levels), commit_id]
        )

        # Sort deterministically so that a retried task combines the same suffixes into the same entries.
        texts_df = spread(
            docs.select(text_bytes().alias("text"), *document_key())
        ).sortWithinPartitions("doc", "version")
        route = Route.plan(
            self._spark,
            entry_dtype(self.min_length),
            _compute_routing_hashes,
            self._state["shard_bits"],
        )
        packets_df = texts_df.mapInArrow(
            partial(_sort_partition, self.min_length, route), PACKET_SCHEMA
        )
        extend_shard = partial(
            _extend_shard, route.layout, existing_folders, len(retained_levels), target
        )
        with eager_shuffle_cleanup(self._spark):
            route.deliver(packets_df, extend_shard, FINDINGS_SCHEMA).write.parquet(
                f"{self._path}/findings-{commit_id}"
            )

        batches = {**self._state["batches"], name: commit_id}
        state = {
            **self._state,
            "levels": [*retained_levels, [commit_id, size]],
            "batches": batches,
        }
        self._folder.publish(f"{len(batches):012}.json", json.dumps(state))
        self._state = state
        for level in self._own_levels & dict(levels[len(retained_levels) :]).keys():
            Folder(self._spark, self._level(level)).remove()
        self._own_levels.add(commit_id)

    def findings(self) -> DataFrame:
        """Return all fully duplicated or ambiguous (``disputed``) spans. No other span has a duplicate window."""
        if paths := [
            f"{self._path}/findings-{commit_id}"
            for commit_id in self._state["batches"].values()
        ]:
            return self._spark.read.schema(FINDINGS_SCHEMA).parquet(*paths)
        return table_from_rows(self._spark, [], FINDINGS_SCHEMA)

    def _level(self, commit_id: str) -> str:
        return f"{self._path}/level-{commit_id}"


def _sort_partition(
    min_length: int, route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort and scan a partition's suffixes in runs of bounded size, and send each run's entries to their shards."""
    sampled = (
        entries
        for batch in text_batches(batches)
        for entries in sample_suffixes(*batch, min_length)
    )
    sender_id = TaskContext.get().partitionId() << 20
    while True:
        buffered = []
        for entries in sampled:
            buffered.append(entries)
            if sum(map(len, buffered)) >= _SORT_RUN_SIZE:
                break
        if not buffered:
            return
        suffix_array, matches = sort_and_scan(np.concatenate(buffered))
        matches["head"], matches["digest"], matches["state"] = (
            b"",
            sender_id,
            matches["state"] | _PASSTHROUGH_FLAG,
        )
        yield route.send(np.concatenate([suffix_array, matches]), sender_id)
        sender_id += 1


def _compute_routing_hashes(entries: np.ndarray) -> np.ndarray:
    """Hash entries by prefix. Passthrough matches can go to any shard, so they are hashed by document and sender."""
    prefixes = np.ascontiguousarray(entries["head"])
    starts = np.arange(len(prefixes)) * prefixes.itemsize
    prefix_hashes = span_hashes(
        prefixes.view(np.uint8), starts, starts + prefixes.itemsize
    )
    return np.where(
        entries["state"] < _PASSTHROUGH_FLAG,
        prefix_hashes,
        combine_hashes(entries["version"], entries["digest"]),
    )


def _extend_shard(
    layout: np.dtype,
    older: Sequence[ArrayFolder],
    staying: int,
    target: ArrayFolder,
    shard: int,
    packets: pa.Table,
) -> pa.Table:
    """Build one shard of the batch's suffix array, scan it against all levels, and merge it with the latest ones."""
    entries = unpack_packets(packets, layout)[0]
    is_passthrough = entries["state"] >= _PASSTHROUGH_FLAG
    suffix_array, batch_matches = sort_and_scan(entries[~is_passthrough])
    levels = [folder.load(str(shard))["entries"].view(layout) for folder in older]
    suffix_array, cross_level_matches = merge_scan(suffix_array, levels)
    target.save(
        str(shard),
        {
            "entries": merge_suffix_arrays([*levels[staying:], suffix_array]).view(
                np.uint8
            )
        },
    )

    matches = np.concatenate(
        [entries[is_passthrough], batch_matches, cross_level_matches]
    )
    starts = matches["start"].astype(np.int64)
    is_ambiguous = (matches["state"] & DISPUTED) > 0
    columns = {
        "start": starts,
        "end": starts + matches["length"],
        "disputed": is_ambiguous,
    }
    return pa.table(
        {"doc": matches["doc"].copy(), "version": matches["version"].copy(), **columns}
    )
