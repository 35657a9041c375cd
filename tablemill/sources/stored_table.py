"""A versioned Parquet table with atomic commits.

Plain Parquet has no transactions, and overwriting a directory while a job reads it destroys the data. Each
commit therefore writes to a new directory first, then publishes a small version file that lists the table's
data directories::

    <path>/data/<random name>/part-*.parquet
    <path>/versions/7.json

A failed job leaves an orphaned directory that no version references. Nothing is ever deleted, so a DataFrame
read before a commit remains valid after it. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablemill.sources.filesystem import Folder
from tablemill.sources.tables import Schema, as_struct, table_from_rows


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: Sequence[str] = ()
    schema: dict | None = None
    last_batch: int = -1
    receipts: Sequence[str] = ()


class StoredTable:
    """A versioned table at ``path`` that reads as ``initial`` until its first commit.

    ``check`` validates the resulting table before each commit and rejects the commit by raising. A commit may include
    ``receipts``, idempotency records that identify the requests it applied, so that a job can be rerun safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._initial = initial
        self._check = check
        self._versions = Folder(spark, f"{path}/versions")

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, schema: Schema
    ) -> "StoredTable":
        """Open the table at ``path``, creating an empty one if it does not exist."""
        table = cls(spark, path)
        if not (latest_version := table._latest()).number:
            table._publish(latest_version, [], as_struct(schema).toNullable(), None)
        return table

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally restricted to the given ``folders``."""
        version = self._latest()
        if version.number:
            return self._scan(
                version.folders if folders is None else folders,
                StructType.fromJson(version.schema),
            )
        if self._initial is None:
            raise FileNotFoundError(f"No table is stored in {self.path}")
        return self._initial

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Spark replays an interrupted batch on restart."""
        return batch_id <= self.last_batch()

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._latest().last_batch

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._latest().number

    def folders(self) -> Sequence[str]:
        """Return the table's data directories. Each append adds one, and a full overwrite leaves exactly one."""
        return self._latest().folders

    def receipts(self, schema: Schema) -> DataFrame:
        """Read the idempotency records of all commits."""
        return self._scan(self._latest().receipts, as_struct(schema))

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        receipts: DataFrame | None = None,
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored. Existing files are not rewritten."""
        base_version = self._latest()
        current_df = self.read()
        if sorted(rows.columns) != sorted(current_df.columns):
            raise ValueError(
                f"The table has the columns {current_df.columns}, the rows have {rows.columns}"
            )
        folders = (
            base_version.folders
            if base_version.number or current_df.isEmpty()
            else [self._write(current_df)]
        )
        schema = current_df.schema.toNullable()
        new_folder = self._write(rows.to(schema))
        self._publish(
            self._with_receipts(base_version, receipts),
            [*folders, new_folder],
            schema,
            batch_id,
        )
        return self._scan([new_folder], schema)

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        receipts: DataFrame | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return them as stored.

        Columns listed in ``notes`` are included in the result but excluded from the table schema.
        """
        base_version = self._latest()
        folders = [self._write(rows)]
        self._publish(
            self._with_receipts(base_version, receipts),
            folders,
            rows.drop(*notes).schema,
            batch_id,
        )
        return self._scan(folders, rows.schema)

    def replace_folders(
        self,
        old_folders: Sequence[str],
        rows: DataFrame,
        partition_by: str,
        batch_id: int | None,
        **options: int | bool,
    ) -> None:
        """Drop ``old_folders`` and append ``rows``, partitioned by a column that is excluded from the table schema."""
        base_version = self._latest()
        parent = self._write(rows, partition_by, **options)
        dropped_folders = set(old_folders)
        partitions = [
            name
            for name in Folder(self.spark, f"{self.path}/{parent}").names()
            if name.startswith(partition_by)
        ]
        folders = [
            folder for folder in base_version.folders if folder not in dropped_folders
        ] + [f"{parent}/{name}" for name in partitions]
        self._publish(base_version, folders, rows.drop(partition_by).schema, batch_id)

    def _with_receipts(self, version: _Version, receipts: DataFrame | None) -> _Version:
        return (
            version
            if receipts is None
            else replace(version, receipts=[*version.receipts, self._write(receipts)])
        )

    def _write(
        self, rows: DataFrame, partition_by: str | None = None, **options: int | bool
    ) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.options(**options).parquet(
            f"{self.path}/{folder}", partitionBy=partition_by
        )
        return folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return table_from_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _publish(
        self,
        base_version: _Version,
        folders: list[str],
        schema: StructType,
        batch_id: int | None,
    ) -> None:
        if self._check:
            self._check(self._scan(folders, schema))
        last_batch = base_version.last_batch if batch_id is None else batch_id
        version = _Version(
            base_version.number + 1,
            folders,
            schema.jsonValue(),
            last_batch,
            base_version.receipts,
        )
        self._versions.publish(f"{version.number}.json", json.dumps(asdict(version)))

    def _latest(self) -> _Version:
        """Load the latest version. Numbers are contiguous, so exponential search avoids listing a long history."""

        def is_missing(number: int) -> bool:
            return not self._versions.has(f"{number}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            _Version(**json.loads(self._versions.read(f"{latest_number}.json")))
            if latest_number
            else _Version()
        )
