"""Apply keep/drop decisions to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.scratch import ScratchTable


def filter_documents(
    docs: DataFrame, decisions: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return one row of ``docs`` for each kept key, plus all rows with a null id.

    ``decisions`` has one row per document, with its ``doc_id`` and a ``kept`` flag. Rows that share an id are
    distinguished by ``extra_keys``, which maps columns of ``decisions`` to expressions over ``docs``. Rows with the
    same keys are deduplicated by a hash of their contents, independent of row order. Only dropped or duplicated ids are
    materialized and joined, so Spark can broadcast them when there are few.
    """
    is_kept = F.col("kept")
    has_id = F.col("doc_id").isNotNull()
    join_keys = ["doc_id", *extra_keys]
    id_stats = (
        decisions.filter(has_id)
        .groupBy("doc_id")
        .agg(F.bool_or(is_kept).alias("kept"), F.count("*").alias("rows"))
    )
    flagged_ids = ScratchTable(
        id_stats.filter(~is_kept | (F.col("rows") > 1)).drop("rows"),
        repeated=F.count_if(is_kept),
    )
    row_struct = F.struct(*map(column, docs.columns))
    wrapped = docs.select("doc_id", *extra_keys.values(), row_struct).toDF(
        *join_keys, "document"
    )
    result = (
        wrapped.filter(has_id)
        .join(flagged_ids.rows, "doc_id", "anti")
        .union(wrapped.filter(~has_id))
    )
    if flagged_ids.totals["repeated"]:
        duplicates = wrapped.join(flagged_ids.rows.filter(is_kept), "doc_id", "semi")
        min_hash_row = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
            "document"
        )
        result = result.union(
            duplicates.join(decisions.filter(is_kept), join_keys, "semi")
            .groupBy(join_keys)
            .agg(min_hash_row)
        )
    return result.select("document.*")
