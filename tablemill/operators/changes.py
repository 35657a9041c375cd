"""Batch lookups, inserts, updates and deletes by key.

Keys are compared exactly, null keys never match, and either side may contain duplicate keys.
Each function returns a new DataFrame; persisting it is left to ``StoredTable``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import join_skewed
from tablemill.operators.ordering import SortOrder, add_row_numbers
from tablemill.operators.sliced_window import SlicedWindow
from tablemill.scratch import checkpoint_to_scratch


def get_first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each non-null key with the ``value_cols`` of its first row, ordered by ``order_by``."""
    return _deduplicate_by_key(df, key, F.min_by, order_by, value_cols)


def get_last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each non-null key with the ``value_cols`` of its last row, ordered by ``order_by``."""
    return _deduplicate_by_key(df, key, F.max_by, order_by, value_cols)


def lookup_first_match(
    target_df: DataFrame, requests_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each distinct non-null requested key with a ``found`` flag and its first match in ``target_df``."""
    value_cols = [name for name in target_df.columns if name != key]
    keys_df = requests_df.select(key).filter(F.col(key).isNotNull()).distinct()
    first_rows_df = get_first_per_key(target_df, key, order_by, value_cols).withColumn(
        "found", F.lit(True)
    )
    return keys_df.join(first_rows_df, key, "left").select(
        key, F.col("found").isNotNull().alias("found"), *value_cols
    )


def assign_sequential_ids(
    target_df: DataFrame, new_df: DataFrame, id_column: str, order_by: SortOrder = ()
) -> DataFrame:
    """Assign consecutive ids to ``new_df``, ordered by ``order_by``, starting after the max id in ``target_df``."""
    max_id = target_df.agg(F.max(id_column)).first()[0] or 0
    return add_row_numbers(new_df, order_by, id_column, start=max_id + 1)


def add_insert_outcomes(
    target_df: DataFrame, new_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the ``outcome`` of inserting each row of ``new_df`` into ``target_df`` with ``key`` as the primary key.

    Inserts are evaluated in ``order_by`` order, which must have no ties. The outcome is 'null_key' if the key is
    null, 'exists' if it is already in the target, 'repeated' if an earlier new row has it, and otherwise 'inserted'.
    """
    sort_key = F.struct(*order_by)
    all_keys_df = new_df.select(key, sort_key.alias("_turn")).unionByName(
        target_df.select(key), allowMissingColumns=True
    )
    key_status_df = all_keys_df.groupBy(key).agg(
        F.min("_turn").alias("_first"), F.bool_or(F.isnull("_turn")).alias("_stored")
    )
    outcome = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_stored"), "exists")
        .when(sort_key == F.col("_first"), "inserted")
        .otherwise("repeated")
    )
    incoming_keys_df = key_status_df.filter(F.col("_first").isNotNull())
    return join_skewed(new_df, incoming_keys_df, key, "left").select(
        *new_df.columns, outcome.alias("outcome")
    )


def update_matching(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with the values in ``updates_df``, including nulls, and add a ``matched`` flag.

    ``updates_df`` must have one row per key and contain only the key and the columns to update.
    """
    update_cols = [name for name in updates_df.columns if name != key]
    joined_df = join_skewed(
        target_df,
        updates_df.select(key, F.struct(*update_cols).alias("_new")),
        key,
        "left",
    )
    is_matched = F.col("_new").isNotNull()
    assignments = {
        name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return joined_df.withColumns(assignments).select(
        *target_df.columns, is_matched.alias("matched")
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Update matching rows as in ``update_matching``, and insert unmatched rows of ``updates_df`` with new ids.

    The ``outcome`` of each row is 'unchanged', 'updated' or 'inserted'.
    """
    outcome = F.when(F.col("matched"), "updated").otherwise("unchanged")
    existing_df = (
        update_matching(target_df, updates_df, key)
        .withColumn("outcome", outcome)
        .drop("matched")
    )
    inserted_df = assign_sequential_ids(
        target_df,
        updates_df.join(target_df.select(key).distinct(), key, "anti"),
        id_column,
    )
    return existing_df.unionByName(
        inserted_df.withColumn("outcome", F.lit("inserted")), allowMissingColumns=True
    )


def delete_matching(
    target_df: DataFrame, requests_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``target_df`` whose key has no match in ``requests_df``."""
    return join_skewed(
        target_df, requests_df.select(key).distinct(), key, "anti"
    ).select(target_df.columns)


def delete_earliest(
    target_df: DataFrame, requests_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Drop the first N rows per key, ordered by ``order_by``, where N is the number of requests for that key."""
    delete_counts_df = requests_df.groupBy(key).agg(F.count("*").alias("_quota"))
    joined_df = checkpoint_to_scratch(
        join_skewed(target_df, delete_counts_df, key, "left")
    )
    matched_df = joined_df.filter(F.col("_quota").isNotNull())
    ranked_df = SlicedWindow.fit(matched_df, [key], order_by).running(
        matched_df, sums={"_rank": F.lit(1)}
    )
    retained_df = ranked_df.filter(F.col("_rank") > F.col("_quota"))
    return (
        joined_df.filter(F.col("_quota").isNull())
        .select(target_df.columns)
        .unionByName(retained_df.select(target_df.columns))
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[..., Column],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(selected_row)
        .select(key, "_row.*")
    )
