"""Test operators against native Spark or plain Python equivalents, and check how they handle data skew."""

import random
import re
import statistics
from math import inf, isfinite, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablemill.operators.aggregates import compute_exact_totals, compute_mode_frequency
from tablemill.operators.cleaning import build_cleaning_report
from tablemill.operators.date_columns import add_date_parts
from tablemill.operators.joins import cross_join_options, join_skewed
from tablemill.operators.medians import approximate_medians, exact_medians
from tablemill.operators.ordering import add_row_numbers, get_top_rows
from tablemill.operators.ranges import explode_range
from tablemill.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from tablemill.plans import orders, sales
from tablemill.sources.tables import load_table, table_from_columns, table_from_rows
from tests.support import to_multiset, get_data_folder, get_executed_plan, settings


@pytest.fixture
def unmerged(spark, at_scale):
    """Disable AQE so that small shuffle partitions are not coalesced and tests can inspect the row distribution."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_partition_fraction(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(spark, count=4_000):
    """Create a DataFrame in which 75% of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 4 > 0, 0).when(F.col("id") % 100 > 0, F.col("id") % 97)
    return spark.range(0, count, 1, 16).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_salted_join_matches_native_join(spark, at_scale, how):
    left_df = create_skewed_df(spark, 400)
    right_df = table_from_rows(
        spark,
        [(0, "a"), (0, "a"), (4, "b"), (None, "c"), (500, "d")],
        "key int, tag string",
    )
    assert to_multiset(join_skewed(left_df, right_df, "key", how)) == to_multiset(
        left_df.join(right_df, "key", how)
    )
    renamed_df = right_df.toDF("code", "tag")
    assert to_multiset(
        join_skewed(left_df, renamed_df, {"key": "code"}, how)
    ) == to_multiset(left_df.join(renamed_df, F.expr("key = code"), how))


@pytest.mark.parametrize("key_type", ["double", "decimal(9,2)"])
def test_salted_join_matches_equal_keys_of_different_types(spark, at_scale, key_type):
    left_df = create_skewed_df(spark, 400)
    right_df = spark.range(9).select(F.col("id").cast(key_type).alias("key"))
    assert to_multiset(join_skewed(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key")
    )


def test_salted_join_distributes_duplicate_rows(spark, unmerged):
    counts_df = create_skewed_df(spark).groupBy("key").count()
    assert (
        largest_partition_fraction(
            join_skewed(create_skewed_df(spark).drop("id"), counts_df, "key", "left")
        )
        < 0.35
    )


@pytest.mark.parametrize("option_bytes", [1_000_000, 30])
@pytest.mark.parametrize(
    "options", [[("a",), ("a",), (None,), *((str(number),) for number in range(9))], []]
)
def test_cross_join_options_returns_cartesian_product(spark, options, option_bytes):
    rows = [(1,), (1,), (None,)]
    input_dfs = table_from_rows(spark, rows, "id int"), table_from_rows(
        spark, options, "tag string"
    )
    assert to_multiset(cross_join_options(*input_dfs, option_bytes)) == to_multiset(
        row + option for row in rows for option in options
    )


def test_sliced_window_matches_native_window_and_distributes_hot_key(spark, unmerged):
    df = (
        create_skewed_df(spark)
        .withColumn("rare", F.when(F.col("id") % 901 == 5, F.col("id")))
        .repartition("key")
    )
    sliced_window = SlicedWindow.fit(df, ["key"], ["id"])
    result_df = sliced_window.running(
        df, sums={"total": F.col("rare")}, previous={"last_rare": F.col("rare")}
    )
    native_window = Window.partitionBy("key").orderBy("id")
    preceding_window = native_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum("rare").over(native_window)),
        F.last("rare", ignorenulls=True).over(preceding_window),
    )
    assert to_multiset(result_df.drop(SLICE_COLUMN)) == to_multiset(expected_df)
    assert largest_partition_fraction(result_df) < 0.35


def test_sliced_window_is_exact_with_boundaries_fitted_on_different_data(
    spark, at_scale
):
    df = create_skewed_df(spark).withColumn(
        "key", F.nullif(F.col("key"), F.lit(0)).cast("string")
    )
    subset_df = df.filter("id < 50 OR id > 3900")
    result_df = SlicedWindow.fit(df, ["key"], ["id"]).running(
        subset_df, sums={"place": F.lit(1)}
    )
    assert to_multiset(result_df.drop(SLICE_COLUMN)) == to_multiset(
        subset_df.select(
            "*", F.row_number().over(Window.partitionBy("key").orderBy("id"))
        )
    )


def test_sliced_window_does_not_split_small_groups(spark, at_scale):
    df = spark.range(20_000).withColumn("key", F.col("id") % 5_000)
    assert SlicedWindow.fit(df, ["key"], ["id"]).cut_count == 0


def test_add_row_numbers_is_consecutive_and_distributes_ties(spark, unmerged):
    keys_df = create_skewed_df(spark).select("key")
    numbered_df = add_row_numbers(keys_df, [F.desc_nulls_last("key")], start=10)
    sorted_keys = sorted(
        (key for (key,) in keys_df.collect()),
        key=lambda key: inf if key is None else -key,
    )
    assert to_multiset(numbered_df) == to_multiset(
        (key, row_number) for row_number, key in enumerate(sorted_keys, start=10)
    )
    assert largest_partition_fraction(numbered_df) < 0.35
    assert add_row_numbers(keys_df.limit(0), ["key"]).isEmpty()


@pytest.mark.parametrize("count", [3, 50])
def test_top_rows_are_numbered_even_when_limit_exceeds_row_count(
    spark, unmerged, count
):
    expected = [(39 - index, index + 1) for index in range(min(count, 40))]
    assert to_multiset(
        get_top_rows(spark.range(40), [F.desc("id")], count)
    ) == to_multiset(expected)


def test_explode_range_generates_all_values_and_distributes_long_ranges(spark):
    stops = [None, -1, 0, 1, 10, 11, 20, 1_005]
    exploded_df = explode_range(
        table_from_columns(spark, {"stop": stops}), F.col("stop"), "number", chunk=10
    )
    assert to_multiset(exploded_df) == to_multiset(
        (stop, number) for stop in stops for number in range(stop or 0)
    )
    assert largest_partition_fraction(exploded_df) < 0.35


@pytest.mark.parametrize(
    "step",
    [
        lambda df: join_skewed(df.drop("id"), df.groupBy("key").count(), "key", "left"),
        lambda df: cross_join_options(
            df, df.filter("id < 4").toDF("other_key", "other_id"), option_bytes=20
        ),
        lambda df: SlicedWindow.fit(df, ["key"], ["id"]).running(
            df, sums={"total": F.col("id")}
        ),
    ],
    ids=["salted join", "expansion in blocks", "sliced window"],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, unmerged, step):
    result_rdd = step(create_skewed_df(spark)).rdd
    sc = spark.sparkContext
    expected = to_multiset(result_rdd.collect())
    partition_ids = list(range(result_rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(result_rdd, list, partition_ids[:4])
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    assert (
        to_multiset(rows_before_loss + sc.runJob(result_rdd, list, partition_ids[4:]))
        == expected
    )


@pytest.mark.parametrize("few_values", [10, 100_000])
def test_exact_medians_match_statistics_median(spark, few_values):
    rng, row_count = random.Random(1), 40_000
    columns = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(row_count)],
        "two_halves": [1.0, 4.0] * (row_count // 2),
        "half_tied": [0.0] * (row_count // 2)
        + [rng.random() for _ in range(row_count // 2)],
        "gaps": [
            rng.choice([None, nan, inf, -inf, rng.random()]) for _ in range(row_count)
        ],
        "single": [None] * (row_count - 1) + [7.0],
        "empty": [nan] * row_count,
    }
    finite_values = {
        name: [x for x in values if x is not None and isfinite(x)]
        for name, values in columns.items()
    }
    expected = {
        name: statistics.median(values) if values else None
        for name, values in finite_values.items()
    }
    assert (
        exact_medians(
            table_from_columns(spark, columns).repartition(8), list(columns), few_values
        )
        == expected
    )


def test_approximate_medians_are_within_tolerance(spark):
    df = spark.range(200_000).select("id", F.lit(nan).alias("empty"))
    medians = approximate_medians(df, ["id", "empty"])
    assert abs(medians["id"] - 100_000) <= 21 and medians["empty"] is None


def test_totals_are_exact_beyond_64_bits(spark):
    values = [2**62, -(2**62), 3, None]
    totals = compute_exact_totals(
        table_from_columns(spark, {"value": values}), F.col("value")
    ).first()
    assert tuple(totals) == (3, 3, 2**125 + 9, 1.0)


@pytest.mark.parametrize(
    ("values", "message"), [([None], "no values"), ([2**63 - 1] * 2, "38 digits")]
)
def test_exact_totals_raise_on_all_nulls_or_overflow(spark, values, message):
    with pytest.raises(Exception, match=message):
        compute_exact_totals(
            table_from_rows(spark, [(value,) for value in values], "value bigint"),
            F.col("value"),
        ).count()


def test_cleaning_report_raises_when_no_rows_remain(spark):
    with pytest.raises(Exception, match="No rows are left"):
        build_cleaning_report(
            table_from_rows(spark, [(None, None)], "a int, b int"), {"a": 0}
        ).count()


def test_cleaning_report_counts_nulls_duplicates_and_near_duplicates_exactly(spark):
    schema = "id bigint, product string, quantity int"
    duplicates = [(1, "Kite", 2), (2, None, 1), (None, None, None)] * 2
    near_duplicates = [
        (1, "kite", 2),
        (1, "Kite ", 2),
        (1, "Kite", 0),
        (1, "Kite", None),
        (2, "", 1),
        (None, "Kite", 2),
    ]
    report_df = build_cleaning_report(
        table_from_rows(spark, duplicates + near_duplicates, schema), {"quantity": 0}
    )
    assert to_multiset(report_df) == to_multiset(
        [
            (1, "loaded", 12),
            (2, "deduplicated", 9),
            (3, "filled", 9),
            (4, "complete", 6),
        ]
    )
    with pytest.raises(Exception, match="No rows are left"):
        build_cleaning_report(
            table_from_rows(spark, [], schema), {"quantity": 0}
        ).count()


def test_stage_row_counts_scans_once_and_puts_string_shuffle_keys_last(spark):
    plan = get_executed_plan(orders.stage_row_counts(spark, get_data_folder("sf0.001")))
    (shuffle_keys,) = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert re.findall(r"(\w+)#", shuffle_keys) == [
        "order_id",
        "customer_id",
        "quantity",
        "price",
        "product",
    ]
    assert plan.count("FileScan") == 1


def test_mode_frequency_handles_ties_and_all_null_columns(spark):
    df = table_from_rows(
        spark, [(value, None) for value in (1, 2, 2, 3, 1, 4)], "a int, b int"
    )
    assert to_multiset(compute_mode_frequency(df, ["a", "b"])) == to_multiset(
        [("a", 2, 2, 4), ("b", 0, 0, 0)]
    )


def test_add_date_parts_detects_date_columns_by_name(spark):
    df = table_from_columns(
        spark, {"start_date": ["2024-02-29"], "note": ["2024-02-29"]}
    )
    assert tuple(add_date_parts(df).drop("start_date").first()) == (
        "2024-02-29",
        2024,
        2,
        29,
    )


def test_approx_distinct_buyers_is_within_tolerance(spark, awkward_folder):
    for folder in (get_data_folder("sf0.1"), awkward_folder):
        orders_by_product = load_table(spark, folder, "shop_orders").groupBy("product")
        exact_df = orders_by_product.agg(F.count("*"), F.count_distinct("customer_id"))
        estimates = {
            product: counts
            for product, *counts in orders.approx_distinct_buyers(
                spark, folder
            ).collect()
        }
        for product, order_count, buyer_count in exact_df.collect():
            assert estimates.pop(product) == [
                order_count,
                pytest.approx(buyer_count, rel=0.03),
            ]
        assert not estimates


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    folder = get_data_folder("sf0.001")
    assert "GreaterThan(quantity,2)" in get_executed_plan(
        sales.city_category_spend(spark, folder)
    )
    assert "ReadSchema: struct<order_id:bigint,price:int>" in get_executed_plan(
        orders.adjust_prices(spark, folder)
    )
