"""A merge-on-read table for streaming updates and key lookups, whose cost scales with batch size, not table size.

As in an LSM tree, each batch appends its rows as a new layer of Parquet files, and a caller-supplied function merges
the rows of each key at read time. Layers are compacted once the newer ones together are as large as the oldest of the
group. This keeps both the number of layers and the write amplification logarithmic.

Files are partitioned and sorted by key hash and use small pages. A lookup pushes its key hashes down to Parquet, whose
page index then skips all but about one page per key.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.joins import join_skewed
from tablemill.scratch import ScratchTable
from tablemill.session import changed_settings, estimate_size_bytes
from tablemill.sources.filesystem import Folder
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import Schema, as_struct, table_from_rows

LOOKUP_KEYS_SETTING = "spark.tablemill.lookupKeys"
_LOOKUP_KEYS = 100_000
# Below this many table bytes per lookup key, a full scan is cheaper than seeking.
_BYTES_PER_KEY = 64 << 10
# Parquet evaluates IN lists recursively, so long lists are split across separate scans.
_KEYS_PER_SCAN = 250
_FEWEST_MERGED = 4
_MAX_BUCKETS, _FILES_PER_BUCKET = 4096, 4

_SLOT = "key_hash"
_BUCKET_FOLDER = re.compile(r"(.*)/bucket_of_(\d+)=(\d+)")
# A lookup reads the whole dictionary and page index of each row group that it touches, so both are kept small.
_FILE_LAYOUT = {
    "parquet.page.row.count.limit": 512,
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 2048,
    f"parquet.enable.dictionary#{_SLOT}": False,
}


class KeyedTable:
    """A merge-on-read table at ``path``, initially empty.

    ``merge`` combines rows by key. Its result must not depend on which rows have already been merged. Each layer has
    roughly one bucket directory per ``bucket_bytes`` of data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
        bucket_bytes: int = 128 << 20,
    ):
        self._schema = as_struct(schema)
        self._key = key
        self._merge = merge
        self._bucket_bytes = bucket_bytes
        self.stored = StoredTable(
            spark,
            path,
            table_from_rows(spark, [], f"{self._schema.toDDL()}, {_SLOT} int"),
        )
        self._bytes_of = cache(lambda layer: Folder(spark, f"{path}/{layer}").size())

    def read(self) -> DataFrame:
        """Return the merged rows for all keys."""
        return self._merge(self.stored.read().drop(_SLOT))

    def look_up(self, keys: DataFrame) -> ScratchTable:
        """Return the merged rows that match the key column of ``keys``. Null keys never match.

        Up to ``spark.tablemill.lookupKeys`` hashes are collected and pushed down. With more keys, or enough to touch
        most pages, the lookup falls back to a join against a full table scan.
        """
        spark = self.stored.spark
        distinct_keys_df = keys.select(self._key).distinct()
        table_bytes = sum(map(self._bytes_of, self._layers()))
        max_keys = min(
            int(spark.conf.get(LOOKUP_KEYS_SETTING, str(_LOOKUP_KEYS))),
            table_bytes // _BYTES_PER_KEY,
        )
        candidates_df = (
            self.stored.read()
            if max_keys < _KEYS_PER_SCAN
            else self._pages_of(distinct_keys_df, max_keys)
        )
        # Above this threshold, Spark pushes down a set predicate, of which the page index only uses the min and max.
        with changed_settings(
            spark, {"spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_SCAN)}
        ):
            return ScratchTable(
                self._merge(
                    join_skewed(
                        candidates_df.drop(_SLOT), distinct_keys_df, self._key, "semi"
                    )
                )
            )

    def add(
        self, rows: DataFrame, batch_id: int | None = None, size: int | None = None
    ) -> None:
        """Append rows atomically, compacting existing layers first if needed.

        ``size``, in bytes, determines the file layout and defaults to Spark's estimate.
        """
        layers = self._layers()
        layer_sizes = list(map(self._bytes_of, layers))
        layer_folders = list(layers.values())
        for start in range(len(layer_sizes) - _FEWEST_MERGED + 1):
            if sum(layer_sizes[start + 1 :]) >= layer_sizes[start]:
                old_folders = [
                    folder for layer in layer_folders[start:] for folder in layer
                ]
                self._write(
                    self._merge(self.stored.read(old_folders).drop(_SLOT)),
                    sum(layer_sizes[start:]),
                    old_folders,
                )
                break
        self._write(
            rows, estimate_size_bytes(rows) if size is None else size, [], batch_id
        )

    def _write(
        self,
        rows: DataFrame,
        size: int,
        old_folders: Sequence[str],
        batch_id: int | None = None,
    ) -> None:
        num_buckets = min(size // self._bucket_bytes + 1, _MAX_BUCKETS)
        hashed_df = rows.to(self._schema).withColumn(_SLOT, self._slot())
        num_files = num_buckets * _FILES_PER_BUCKET
        if size * _FILES_PER_BUCKET < self._bucket_bytes:
            # Without a shuffle, the single writer task would also compute every input partition, using memory for each.
            partitioned_df = hashed_df.repartition(1)
        else:
            # Each file covers a disjoint hash range, except that a hot key's rows can span multiple files.
            partitioned_df = hashed_df.repartitionByRange(
                num_files, _SLOT, F.xxhash64(*self._schema.names)
            )
        bucket_col = f"bucket_of_{num_buckets}"
        bucketed_df = partitioned_df.withColumn(
            bucket_col, F.shiftright((F.col(_SLOT) + F.lit(1 << 31)) * num_buckets, 32)
        )
        self.stored.replace_folders(
            old_folders,
            bucketed_df.sortWithinPartitions(bucket_col, _SLOT),
            bucket_col,
            batch_id,
            **_FILE_LAYOUT,
        )

    def _pages_of(self, keys: DataFrame, max_keys: int) -> DataFrame:
        """Return a superset of the rows matching ``keys``, falling back to a full scan above ``max_keys``."""
        key_hashes = sorted(
            key_hash
            for (key_hash,) in keys.select(self._slot()).limit(max_keys + 1).collect()
        )
        return (
            self.stored.read()
            if len(key_hashes) > max_keys
            else reduce(DataFrame.union, self._scans(key_hashes))
        )

    def _scans(self, key_hashes: Sequence[int]) -> Iterator[DataFrame]:
        """Yield one scan per chunk of sorted hashes, pruned to the buckets that contain them."""
        folders_by_bucket = defaultdict(list)
        for match in map(_BUCKET_FOLDER.fullmatch, self.stored.folders()):
            folders_by_bucket[int(match[2]), int(match[3])].append(match[0])
        bucket_counts = {count for count, _ in folders_by_bucket}
        cached_read = cache(self.stored.read)
        yield cached_read(())
        for start in range(0, len(key_hashes), _KEYS_PER_SCAN):
            chunk = key_hashes[start : start + _KEYS_PER_SCAN]
            buckets = sorted(
                {
                    (count, ((key_hash + (1 << 31)) * count) >> 32)
                    for count in bucket_counts
                    for key_hash in chunk
                }
            )
            folders = tuple(
                folder for bucket in buckets for folder in folders_by_bucket[bucket]
            )
            yield cached_read(folders).filter(
                f"{_SLOT} IN ({', '.join(map(str, chunk))})"
            )

    def _layers(self) -> dict[str, list[str]]:
        """Return the bucket directories grouped by layer, oldest layer first."""
        layers = defaultdict(list)
        for match in map(_BUCKET_FOLDER.fullmatch, self.stored.folders()):
            layers[match[1]].append(match[0])
        return layers

    def _slot(self) -> Column:
        return F.hash(F.col(self._key).cast(self._schema[self._key].dataType))
