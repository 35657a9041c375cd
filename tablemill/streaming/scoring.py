"""Score a stream of samples with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.ml.evaluation import confusion_counts
from tablemill.ml.scoring import score_with_saved_model
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import Schema
from tablemill.streaming.batches import (
    Pace,
    create_file_stream_reader,
    start_batch_writer,
)


def start_prediction_stream(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    schema: Schema,
    predictions_path: str,
    counts_path: str,
    *,
    id_column: str = "sample_id",
    label_column: str = "target",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append predictions for complete samples to one table and maintain a running confusion matrix in another.

    ``input_path`` receives Parquet files matching ``schema``. Unlabeled samples are counted with a null actual class.
    """
    samples_df = (
        create_file_stream_reader(spark, pace).schema(schema).parquet(input_path)
    )
    scored_df = score_with_saved_model(model_path, samples_df).select(
        id_column, label_column, "probability", "prediction"
    )

    def compute_confusion_counts(df: DataFrame) -> DataFrame:
        return confusion_counts(df, F.col(label_column), F.col("prediction"))

    predictions_table = StoredTable.open_or_create(
        spark, predictions_path, scored_df.schema
    )
    counts_table = StoredTable.open_or_create(
        spark, counts_path, compute_confusion_counts(scored_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = batch_df.filter(F.col("prediction").isNotNull())
        if not predictions_table.has_batch(batch_id):
            predictions_df = predictions_table.append(predictions_df, batch_id)
        grouped_counts = (
            counts_table.read()
            .unionByName(compute_confusion_counts(predictions_df))
            .groupBy("actual", "predicted")
        )
        counts_table.replace(
            grouped_counts.agg(F.sum("sample_count").alias("sample_count")), batch_id
        )

    return start_batch_writer(scored_df, counts_table, write_batch, pace)
