"""Read a directory as a file stream and commit each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tablemill.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Pace:
    """Maximum number of files per micro-batch and an optional trigger interval, such as '1 minute'."""

    files_per_batch: int = 1_000
    interval: str | None = None


def create_file_stream_reader(
    spark: SparkSession, trigger_config: Pace
) -> DataStreamReader:
    """Create a reader that processes each file once, oldest first.

    ``maxFileAge`` is raised because Spark's default would skip files over a week old.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def start_batch_writer(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], object],
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_id)`` for each micro-batch.

    The callback's last step must be to commit to ``table`` with that batch ID, so that a batch replayed after a
    restart can be detected and skipped. The checkpoint is stored in the table's directory so that the two cannot
    be separated by accident.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Streaming state only advances if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch_once)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{table.path}/stream").start()
