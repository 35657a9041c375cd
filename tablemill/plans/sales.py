"""Reports that join the shop's orders, customers and product catalogue.

No join key is unique in these exports, so duplicate keys cause fan-out. Orders are skewed toward a few
customers and products, so they are always the side of the join that may be salted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.joins import cross_join_options, join_skewed
from tablemill.plans.orders import BULK_QUANTITY, order_total
from tablemill.sources.tables import load_table

_BY_PRODUCT_NAME = {"product": "product_name"}


def _load_orders_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "shop_orders"), load_table(
        spark, data_dir, "shop_customers"
    )


def _load_orders_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalogue = load_table(spark, data_dir, "shop_products").withColumnRenamed(
        "price", "list_price"
    )
    return load_table(spark, data_dir, "shop_orders"), catalogue


def city_category_spend(
    spark: SparkSession, data_dir: str, quantity_threshold: int = BULK_QUANTITY
) -> DataFrame:
    """Aggregate bulk order spend by customer city and product category, after deduplicating the inputs.

    Orders are pre-aggregated by customer and category before the join with customers. This shrinks the largest
    join and removes the skew on customer id.
    """
    orders, customers = _load_orders_and_customers(spark, data_dir)
    categories = (
        load_table(spark, data_dir, "shop_products")
        .distinct()
        .select("product_name", "category")
    )
    bulk_orders = orders.filter(
        (F.col("quantity") > quantity_threshold) & F.col("customer_id").isNotNull()
    ).distinct()
    measures = {
        "order_count": F.count("*"),
        "total_quantity": F.sum("quantity"),
        "total_price": F.sum(order_total().cast("decimal(38,0)")),
    }
    per_customer = (
        join_skewed(bulk_orders, categories, _BY_PRODUCT_NAME, "left")
        .groupBy("customer_id", "category")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    customer_cities = (
        customers.distinct()
        .groupBy("customer_id", "city")
        .agg(F.count("*").alias("customer_rows"))
    )
    return (
        per_customer.join(customer_cities, "customer_id")
        .groupBy("city", "category")
        .agg(
            *(
                F.sum(F.col(name) * F.col("customer_rows")).alias(name)
                for name in measures
            )
        )
    )


CITY_CATEGORY_SPEND_SQL = """
    SELECT city, category, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
           sum(quantity::BIGINT * o.price)::DECIMAL(38,0) AS total_price
    FROM (SELECT DISTINCT * FROM shop_orders) o
    JOIN (SELECT DISTINCT * FROM shop_customers) c USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM shop_products) p ON product = product_name
    WHERE quantity > 2 GROUP BY 1, 2
"""


def customer_orders_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join customers and orders on customer id."""
    orders, customers = _load_orders_and_customers(spark, data_dir)
    return join_skewed(orders, customers, "customer_id").select(
        *customers.columns, *orders.drop("customer_id").columns
    )


CUSTOMER_ORDERS_INNER_SQL = (
    "SELECT * FROM shop_customers JOIN shop_orders USING (customer_id)"
)


def orders_customers_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join orders to customers, keeping customers with no orders."""
    return join_skewed(
        *_load_orders_and_customers(spark, data_dir), "customer_id", "right"
    )


ORDERS_CUSTOMERS_RIGHT_SQL = """
    SELECT c.customer_id, order_id, product, quantity, price, customer_name, age, city
    FROM shop_orders o RIGHT JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer id is null or has no matching customer."""
    orders, customers = _load_orders_and_customers(spark, data_dir)
    return join_skewed(
        orders, customers.select("customer_id").distinct(), "customer_id", "anti"
    ).select(orders.columns)


ORDERS_WITHOUT_CUSTOMER_SQL = (
    "SELECT * FROM shop_orders ANTI JOIN shop_customers USING (customer_id)"
)


def orders_products_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to the catalogue on product name, keeping unmatched orders."""
    return join_skewed(
        *_load_orders_and_catalogue(spark, data_dir), _BY_PRODUCT_NAME, "left"
    )


ORDERS_PRODUCTS_LEFT_SQL = """
    SELECT o.*, product_id, product_name, category, p.price AS list_price
    FROM shop_orders o LEFT JOIN shop_products p ON product = product_name
"""


def orders_products_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders and the catalogue on product name, keeping both unknown and unsold products."""
    return join_skewed(
        *_load_orders_and_catalogue(spark, data_dir), _BY_PRODUCT_NAME, "full"
    )


ORDERS_PRODUCTS_FULL_SQL = """
    SELECT o.*, product_id, product_name, category, p.price AS list_price
    FROM shop_orders o FULL JOIN shop_products p ON product = product_name
"""


def customers_products_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join customers with the catalogue, e.g. to build a price list or a mailing."""
    return cross_join_options(
        load_table(spark, data_dir, "shop_customers"),
        load_table(spark, data_dir, "shop_products"),
    )


CUSTOMERS_PRODUCTS_CROSS_SQL = """
    SELECT *, unnest((SELECT list(p) FROM shop_products p), recursive := true) FROM shop_customers
"""
