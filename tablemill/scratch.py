"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from tablemill.session import changed_settings
from tablemill.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class _ScratchScope(threading.local):
    """Thread-local registry of the folders created in the innermost ``scratch_scope``."""

    made: ExitStack | None = None

    def __reduce__(self) -> tuple:
        # Code serialized into a task has no active scope on the executor.
        return _ScratchScope, ()


_scope = _ScratchScope()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    If there is none, a local-mode session falls back to a temporary folder. With separate executors, this raises an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tablemill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, truncating their lineage."""
    shared_folder(rows.sparkSession)
    # Without new column ids, Spark can fail to join a checkpoint to the DataFrame it was derived from.
    return rows.toDF(*rows.columns).checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lets Spark delete shuffle files immediately, for writes that are never recomputed."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop all scratch folders created in this context on exit. Results must be persisted elsewhere."""
    with ExitStack() as stack:
        stack.callback(setattr, _scope, "made", _scope.made)
        _scope.made = stack
        yield


class ScratchFolder:
    """A temporary folder on shared storage, deleted by ``drop`` or when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = scratch_path(spark, purpose)
        self._folder = Folder(spark, self.path)
        self._folder.create()
        self._folder.remove_on_exit()
        if _scope.made:
            _scope.made.enter_context(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop()

    def drop(self) -> None:
        """Delete the folder. It must not be read afterwards."""
        self._folder.remove()


class ScratchTable(ScratchFolder):
    """A DataFrame materialized as Parquet in a scratch folder.

    Unlike a checkpoint, the files give Spark accurate size statistics, so it can broadcast the table if it turns out
    to be small. ``totals`` are aggregates over the stored rows.
    """

    def __init__(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **totals: Column
    ):
        spark = rows.sparkSession
        super().__init__(spark, "rows")
        with eager_shuffle_cleanup(spark):
            rows.write.parquet(self.path, mode="append", partitionBy=list(partition_by))
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        # An Observation would avoid this pass, but after using one Spark 4.1 cannot apply a newly fitted logistic model.
        agg_exprs = [expr.alias(name) for name, expr in totals.items()]
        self.totals = self.rows.agg(*agg_exprs).first().asDict() if totals else {}

    @contextmanager
    def counted_from_footers(self) -> Iterator[DataFrame]:
        """Yield the rows with aggregate pushdown enabled, so that counting them reads only the Parquet footers."""
        spark = self.rows.sparkSession
        # Only the DataSource V2 Parquet reader supports aggregate pushdown.
        pushdown_settings = {
            "spark.sql.sources.useV1SourceList": "",
            "spark.sql.parquet.aggregatePushdown": "true",
        }
        with changed_settings(spark, pushdown_settings):
            yield spark.read.schema(self.rows.schema).parquet(self.path)


def written(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` in a ``ScratchTable`` that lasts until its ``scratch_scope``, or else the application, exits."""
    return ScratchTable(rows, partition_by).rows
