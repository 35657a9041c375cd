"""Experiment tracking: a persistent log of training runs with their metrics and artifacts (models and tables).

    <path>/runs/<run id>/            one Parquet row per metric
    <path>/artifacts/<run id>/<name>

Each run writes only to its own directories, so runs can execute concurrently. A run appears in the log once it
finishes; failed runs never appear.
"""

import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.ml.evaluation import METRICS, compute_binary_metrics, confusion_counts
from tablemill.scratch import scratch_path
from tablemill.sources.filesystem import Folder
from tablemill.sources.tables import table_from_rows

_ENTRY_SCHEMA = (
    "experiment string, run_id string, run_name string, metric string, metric_value double, "
    "artifacts map<string,string>"
)
_LOG_SCHEMA = f"{_ENTRY_SCHEMA}, finished_at timestamp"


class RunLog:
    """A log of training runs stored at ``path``, which defaults to a new location in the shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, "run-log")

    def start_run(self, experiment: str, name: str) -> "Run":
        """Start a run with a new id. Run names do not have to be unique."""
        return Run(self, experiment, name)

    def metrics(self) -> DataFrame:
        """Return one row per finished run and metric, with an ``artifacts`` map from artifact name to path."""
        if not Folder(self.spark, self.path).has("runs"):
            return table_from_rows(self.spark, [], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(
            f"{self.path}/runs", recursiveFileLookup=True
        )


class Run:
    """A single experiment run that accumulates metrics and artifacts until ``finish`` is called."""

    def __init__(self, run_log: RunLog, experiment: str, name: str):
        self.log = run_log
        self.experiment = experiment
        self.name = name
        self.run_id = uuid.uuid4().hex
        self.metrics: dict[str, float | None] = {}
        self.artifacts: dict[str, str] = {}

    def record(self, metrics: Mapping[str, float | None]) -> None:
        """Record metric values by name."""
        self.metrics.update(metrics)

    def evaluate(self, df: DataFrame, actual: Column, predicted: Column) -> None:
        """Save the confusion counts and record the metrics for binary predictions.

        Raises ``ValueError`` if there are no rows to evaluate.
        """
        counts_df = confusion_counts(df, actual, predicted)
        path = self._artifact_path("confusion_counts")
        counts_df.write.parquet(path)
        metrics_row = compute_binary_metrics(
            self.log.spark.read.schema(counts_df.schema).parquet(path)
        ).first()
        if metrics_row["accuracy"] is None:
            raise ValueError(f"Run {self.name} has no rows to evaluate")
        self.record({metric: metrics_row[metric] for metric in METRICS})

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted model as a run artifact."""
        model.save(self._artifact_path(name))

    def finish(self) -> None:
        """Write the run's metrics and artifact paths to the log."""
        run_fields = self.experiment, self.run_id, self.name
        entries = [
            (*run_fields, metric, value, self.artifacts)
            for metric, value in self.metrics.items()
        ]
        df = table_from_rows(self.log.spark, entries, _ENTRY_SCHEMA).withColumn(
            "finished_at", F.current_timestamp()
        )
        df.coalesce(1).write.parquet(f"{self.log.path}/runs/{self.run_id}")

    def _artifact_path(self, name: str) -> str:
        self.artifacts[name] = f"{self.log.path}/artifacts/{self.run_id}/{name}"
        return self.artifacts[name]
