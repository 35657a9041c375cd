"""Filters, derived columns, validation and aggregations for shop orders."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions import numeric, rules, text
from tablemill.functions.mapping import apply_numpy_udf
from tablemill.operators.aggregates import compute_exact_totals, compute_mode_frequency
from tablemill.operators.cleaning import build_cleaning_report, validate_rows
from tablemill.operators.ordering import get_top_rows
from tablemill.operators.ranges import explode_range
from tablemill.plans import etl
from tablemill.plans.order_files import ORDER_SCHEMA
from tablemill.scratch import scratch_path
from tablemill.sources.csv import CsvSource
from tablemill.sources.tables import load_table

BULK_QUANTITY = 2


def order_total() -> Column:
    """Return quantity times unit price as a 64-bit integer."""
    return F.col("quantity").cast("bigint") * F.col("price")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_orders")


def bulk_order_totals(
    spark: SparkSession, data_dir: str, quantity_threshold: int = BULK_QUANTITY
) -> DataFrame:
    """Return orders whose quantity exceeds ``quantity_threshold``, with their total price."""
    return (
        _orders(spark, data_dir)
        .filter(F.col("quantity") > quantity_threshold)
        .withColumn("total_price", order_total())
    )


BULK_ORDER_TOTALS_SQL = "SELECT *, quantity::BIGINT * price AS total_price FROM shop_orders WHERE quantity > 2"


def order_price_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and matching price filter. All filters are evaluated in a single scan."""
    price = F.col("price")
    filters = {
        "threshold": price >= 200,
        "outside": rules.out_of_range(price, 100, 180),
        "inside": rules.in_range(price, 100, 400),
    }
    filter_name = F.explode(
        F.array([F.when(condition, name) for name, condition in filters.items()])
    ).alias("filter_name")
    return (
        _orders(spark, data_dir)
        .select(filter_name, "order_id", price)
        .filter(F.col("filter_name").isNotNull())
    )


ORDER_PRICE_FILTERS_SQL = """
    SELECT 'threshold' AS filter_name, order_id, price FROM shop_orders WHERE price >= 200
    UNION ALL SELECT 'outside', order_id, price FROM shop_orders WHERE price < 100 OR price >= 180
    UNION ALL SELECT 'inside', order_id, price FROM shop_orders WHERE price >= 100 AND price < 400
"""


def even_quantity_orders(
    spark: SparkSession, data_dir: str, modulus: int = 2, remainder: int = 0
) -> DataFrame:
    """Return orders whose quantity modulo ``modulus`` equals ``remainder`` (even quantities by default)."""
    return _orders(spark, data_dir).filter(
        numeric.has_remainder(F.col("quantity"), modulus, remainder)
    )


EVEN_QUANTITY_ORDERS_SQL = "SELECT * FROM shop_orders WHERE quantity % 2 = 0"


def classify_order_prices(
    spark: SparkSession, data_dir: str, max_cheap_price: int = 100
) -> DataFrame:
    """Classify each order's price by the first matching rule, and flag cheap orders."""
    price = F.col("price")
    price_rules = {
        "invalid": price <= 0,
        "low": price < 100,
        "middle": price < 400,
        "high": price <= 1000,
    }
    return _orders(spark, data_dir).select(
        "order_id",
        price,
        rules.first_matching_rule(price_rules, default="other").alias("price_class"),
        (price <= max_cheap_price).alias("is_cheap"),
    )


CLASSIFY_ORDER_PRICES_SQL = """
    SELECT order_id, price,
           CASE WHEN price <= 0 THEN 'invalid' WHEN price < 100 THEN 'low' WHEN price < 400 THEN 'middle'
                WHEN price <= 1000 THEN 'high' ELSE 'other' END AS price_class,
           price <= 100 AS is_cheap
    FROM shop_orders
"""


def adjust_prices(
    spark: SparkSession, data_dir: str, discount_pct: int = 10, increase_pct: int = 5
) -> DataFrame:
    """Return each order's price after a percentage discount and after a percentage increase, exact to the cent."""
    price = F.col("price")
    return _orders(spark, data_dir).select(
        "order_id",
        price,
        numeric.adjust_by_percent(price, -discount_pct)
        .cast("decimal(18,2)")
        .alias("discounted"),
        numeric.adjust_by_percent(price, increase_pct)
        .cast("decimal(18,2)")
        .alias("raised"),
    )


ADJUST_PRICES_SQL = """
    SELECT order_id, price, (price * 0.90)::DECIMAL(18,2) AS discounted, (price * 1.05)::DECIMAL(18,2) AS raised
    FROM shop_orders
"""


def floor_divmod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide price by quantity, returning the true quotient, the floor quotient and the remainder."""
    price = F.col("price")
    quantity = F.col("quantity")
    quotient, remainder = numeric.floor_divmod(price, quantity)
    return _orders(spark, data_dir).select(
        "order_id",
        price,
        quantity,
        F.try_divide(price, quantity).alias("true_quotient"),
        quotient.alias("floor_quotient"),
        remainder.alias("remainder"),
    )


FLOOR_DIVMOD_SQL = """
    SELECT order_id, price, quantity, price / nullif(quantity, 0) AS true_quotient,
           floor(true_quotient)::BIGINT AS floor_quotient, price - floor_quotient * quantity AS remainder
    FROM shop_orders
"""


def root_of_square_plus_cube(x: np.ndarray) -> np.ndarray:
    """Return the square root of ``x**2 + x**3``."""
    return np.sqrt(x * x * (1 + x))


def parallel_map_function(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[np.ndarray], np.ndarray] = root_of_square_plus_cube,
) -> DataFrame:
    """Apply a NumPy function to each order's price, returning null where the result is not a real number."""
    return _orders(spark, data_dir).select(
        "order_id", "price", apply_numpy_udf(F.col("price"), function).alias("mapped")
    )


PARALLEL_MAP_FUNCTION_SQL = """
    SELECT order_id, price, CASE WHEN price >= -1 THEN sqrt(pow(price, 2) + pow(price, 3)) END AS mapped
    FROM shop_orders
"""


def order_unit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order row into one row per unit, numbered from 0."""
    orders = _orders(spark, data_dir).select("order_id", "product", "quantity")
    return explode_range(orders, F.col("quantity"), "unit_no").drop("quantity")


ORDER_UNIT_RANGE_SQL = (
    "SELECT order_id, product, unnest(range(quantity))::INT AS unit_no FROM shop_orders"
)


def fixed_width_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the orders as fixed-width text files without truncating values, and return each order's line."""
    line = F.concat_ws(
        "|",
        text.align_right(F.col("order_id"), 14),
        text.align_left(F.col("product"), 24),
        text.align_centre(F.col("quantity"), 8),
        text.align_right(F.col("price"), 8),
    )
    lines = _orders(spark, data_dir).select("order_id", line.alias("line_text"))
    lines.select("line_text").write.text(
        output_path or scratch_path(spark, "order-lines")
    )
    return lines


FIXED_WIDTH_EXPORT_SQL = """
    WITH fields AS (
        SELECT order_id, order_id::VARCHAR AS a, coalesce(product, '') AS b,
               coalesce(quantity::VARCHAR, '') AS c, coalesce(price::VARCHAR, '') AS d
        FROM shop_orders)
    SELECT order_id,
           concat(repeat(' ', 14 - length(a)), a, '|', b, repeat(' ', 24 - length(b)), '|',
                  repeat(' ', (8 - length(c)) // 2), c, repeat(' ', (9 - length(c)) // 2), '|',
                  repeat(' ', 8 - length(d)), d) AS line_text
    FROM fields
"""


def validate_orders(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    price_cap: int = 1000,
) -> DataFrame:
    """Validate all orders in one pass, write them to ``output_path`` and return the written rows.

    Valid orders go to the ``outcome=valid`` partition, and the rest, with failure reasons, to ``outcome=quarantine``.
    """
    failure_conditions = {
        "no_product": F.col("product").isNull(),
        "negative_quantity": F.col("quantity") < 0,
        "negative_price": F.col("price") < 0,
        "price_over_cap": F.col("price") > price_cap,
    }
    validated = validate_rows(_orders(spark, data_dir), failure_conditions)
    output_dir = output_path or scratch_path(spark, "checked-orders")
    outcome = F.when(F.col("is_valid"), "valid").otherwise("quarantine")
    validated.withColumn("outcome", outcome).write.parquet(
        output_dir, partitionBy="outcome"
    )
    return spark.read.schema(validated.schema).parquet(output_dir).drop("outcome")


VALIDATE_ORDERS_SQL = """
    WITH checked AS (
        SELECT *, nullif(concat_ws(',', if(product IS NULL, 'no_product', NULL),
                                   if(quantity < 0, 'negative_quantity', NULL),
                                   if(price < 0, 'negative_price', NULL),
                                   if(price > 1000, 'price_over_cap', NULL)), '') AS reasons
        FROM shop_orders)
    SELECT * EXCLUDE (reasons), reasons IS NULL AS is_valid, reasons FROM checked
"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders remaining after each cleaning stage. Null quantities are filled with 0."""
    return build_cleaning_report(_orders(spark, data_dir), {"quantity": 0})


STAGE_ROW_COUNTS_SQL = """
    WITH once AS (SELECT DISTINCT * FROM shop_orders)
    SELECT 1 AS stage_no, 'loaded' AS stage, count(*) AS row_count FROM shop_orders
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM once
    UNION ALL SELECT 3, 'filled', count(*) FROM once
    UNION ALL SELECT 4, 'complete', count(*) FROM once
              WHERE customer_id IS NOT NULL AND product IS NOT NULL AND price IS NOT NULL
"""


def top_orders_preview(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` orders by total price."""
    totals = _orders(spark, data_dir).select(
        "order_id", order_total().alias("total_price")
    )
    return get_top_rows(
        totals, [F.desc_nulls_last("total_price"), "order_id"], limit
    ).select("position", *totals.columns)


TOP_ORDERS_PREVIEW_SQL = """
    SELECT (row_number() OVER (ORDER BY total_price DESC NULLS LAST, order_id))::INT AS position, *
    FROM (SELECT order_id, quantity::BIGINT * price AS total_price FROM shop_orders)
    QUALIFY position <= 20
"""


def quantity_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity ordered by each customer."""
    return (
        _orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )


QUANTITY_PER_CUSTOMER_SQL = "SELECT customer_id, sum(quantity)::BIGINT AS total_quantity FROM shop_orders GROUP BY 1"


def order_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, exact sum and exact sum of squares of all order totals, with the sums as strings."""
    totals = compute_exact_totals(_orders(spark, data_dir), order_total())
    return totals.withColumns(
        {name: F.col(name).cast("string") for name in ("value_sum", "sum_of_squares")}
    )


ORDER_VALUE_TOTALS_SQL = """
    SELECT count(v) AS value_count, sum(v)::VARCHAR AS value_sum, sum(v * v)::VARCHAR AS sum_of_squares,
           avg(v) AS value_mean
    FROM (SELECT quantity::HUGEINT * price AS v FROM shop_orders)
"""


def most_frequent_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows containing the mode of each of order id, customer id and product, including ties."""
    return compute_mode_frequency(
        _orders(spark, data_dir), ["order_id", "customer_id", "product"]
    )


MOST_FREQUENT_TOTAL_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(max(n), 0) AS max_frequency, count(*) AS tied_values,
               coalesce(sum(n), 0)::BIGINT AS total_frequency
        FROM (SELECT count(*) AS n FROM shop_orders WHERE {name} IS NOT NULL GROUP BY {name}
              QUALIFY n = max(n) OVER ())"""
    for name in ("order_id", "customer_id", "product")
)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's order row count and approximate distinct buyer count (standard error below 1%).

    Only HyperLogLog sketches are shuffled. They start small and never exceed 16 KB, regardless of cardinality.
    """
    buyer_count = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14))
    return (
        _orders(spark, data_dir)
        .groupBy("product")
        .agg(F.count("*").alias("order_rows"), buyer_count.alias("buyers"))
    )


def aggregate_orders(
    spark: SparkSession, source: CsvSource, output_path: str
) -> DataFrame:
    """Clean a CSV export of orders, and write the mean and total quantity per product as CSV."""
    fill_values = {"product": etl.DEFAULT_TEXT}
    return etl.aggregate_csv(
        spark, source, output_path, fill_values, "product", "quantity", ORDER_SCHEMA
    )


def custom_step_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's quantity-weighted mean price using the cleaning job with custom steps."""

    def filter_priced_sales(orders: DataFrame) -> DataFrame:
        return orders.filter((F.col("quantity") > 0) & F.col("price").isNotNull())

    units = F.sum("quantity")
    revenue = F.sum(order_total().cast("decimal(38,0)")).cast("double")
    aggregate_step = etl.aggregate(
        "product",
        units.alias("total_quantity"),
        (revenue / units).alias("weighted_price"),
    )
    return etl.clean_and_apply(
        _orders(spark, data_dir), steps=[filter_priced_sales, aggregate_step]
    )


CUSTOM_STEP_WEIGHTED_PRICE_SQL = """
    SELECT product, sum(quantity)::BIGINT AS total_quantity,
           sum(quantity::BIGINT * price) / sum(quantity) AS weighted_price
    FROM (SELECT DISTINCT * FROM shop_orders) WHERE quantity > 0 AND price IS NOT NULL GROUP BY 1
"""
