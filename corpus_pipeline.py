"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. All but the last return rows of the documents table. Results are independent of row order.

Python workers share executor memory with the JVM, so stages that use them release unused heap first.
"""

from pyspark.sql import DataFrame, SparkSession

from tablemill.llm.exact_dedup import drop_exact_duplicates
from tablemill.llm.jaccard_join import drop_near_copies
from tablemill.llm.mixing import mix_sources, round_robin_weights
from tablemill.llm.packing import assemble_sequences
from tablemill.llm.quality import drop_low_quality, fit_log_ratios
from tablemill.llm.queries import (
    END_ID,
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    WINDOW,
    build_training_chunks,
    load_trusted_ids,
)
from tablemill.llm.workers import release_executor_heaps
from tablemill.scratch import ScratchFolder, eager_shuffle_cleanup, scratch_scope
from tablemill.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to the trusted reference set.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and long texts are scored without
    truncation. Extra columns are preserved, and empty input returns an empty result.
    """
    release_executor_heaps(spark)
    return drop_low_quality(docs, fit_log_ratios(docs, load_trusted_ids(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the lowest ID.

    Null text is treated as empty, and long texts are compared in full. Duplicate rows are reduced to one, but rows
    with a null ID are always kept. Extra columns are preserved, and empty input returns an empty result.
    """
    release_executor_heaps(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by 80% Jaccard similarity of five-word shingles.

    Rows with no words or a null ID are always kept. Rows that share an ID are distinguished by text, and long texts
    are compared on all their shingles. Extra columns are preserved, and empty input returns an empty result.
    """
    release_executor_heaps(spark)
    return drop_near_copies(docs, length=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights.

    A null source forms its own group, and null text has zero weight. Duplicate rows are counted individually, and
    long texts are never split. Extra columns are preserved, and empty input returns an empty result.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS), MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ``ids`` and pack them into 2048-token sequences.

    Duplicate rows are numbered in ``copy`` and placed far apart. Null text yields only an end token, and long texts
    span multiple sequences. Extra columns are dropped, and empty input produces no chunks.
    """
    release_executor_heaps(spark)
    return build_training_chunks(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on ``<sf_dir>/documents.parquet`` and return the packed chunks with their token IDs.

    Each stage's output is materialized as Parquet for the next stage; only the last is retained in shared storage. If
    ``output_path`` (a new directory) is given, the chunks are also written there as padded training sequences.
    """
    docs = load_table(spark, sf_dir, "documents")
    stage_dir = None
    for name, stage in STAGES:
        previous_dir = stage_dir
        stage_dir = ScratchFolder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            with eager_shuffle_cleanup(spark):
                result.write.parquet(stage_dir.path, mode="append")
        docs = spark.read.schema(result.schema).parquet(stage_dir.path)
        if previous_dir:
            previous_dir.drop()
    if output_path:
        assemble_sequences(docs, pad_id=END_ID, window=WINDOW).write.parquet(
            output_path
        )
    return docs
