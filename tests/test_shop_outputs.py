"""Test the shop jobs' output files against hand-written expected rows. All customers and orders are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablemill.plans import customers, etl, orders
from tablemill.plans.order_files import ORDER_SCHEMA
from tablemill.sources.csv import CsvFiles, read_csv
from tablemill.sources.tables import table_from_rows
from tests.awkward_tables import HEADER
from tests.support import to_multiset, settings

ORDERS = [
    (1, 7, "Rug", 2, 1000),
    (2, None, None, -1, 1001),
    (3, 7, "A name that is wider than its field", None, -5),
]


@pytest.fixture
def shop(spark, tmp_path):
    table_from_rows(spark, ORDERS, ORDER_SCHEMA).write.parquet(
        f"{tmp_path}/shop_orders.parquet"
    )
    return str(tmp_path)


def read_output_lines(output_dir: Path) -> set[str]:
    return {
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    }


def test_validate_orders_writes_valid_rows_and_quarantines_invalid_rows_with_reasons(
    spark, shop, tmp_path
):
    orders.validate_orders(spark, shop, f"{tmp_path}/out")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/outcome=valid")
    ) == to_multiset([(*ORDERS[0], True, None)])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/outcome=quarantine")
    ) == to_multiset(
        [
            (*ORDERS[1], False, "no_product,negative_quantity,price_over_cap"),
            (*ORDERS[2], False, "negative_price"),
        ]
    )


def test_fixed_width_export_pads_without_truncating(spark, shop, tmp_path):
    orders.fixed_width_export(spark, shop, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == {
        "             1|Rug                     |   2    |    1000",
        "             2|                        |   -1   |    1001",
        "             3|A name that is wider than its field|        |      -5",
    }


def test_aggregate_orders_writes_deduplicated_product_totals(spark, tmp_path):
    lines = [
        HEADER,
        '1,7,"Rug, large",2,9',
        '1,7,"Rug, large",2,9',
        '2,7,"Rug, large",5,9',
        "3,,,,1",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    orders.aggregate_orders(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == {
        "product,avg_quantity,sum_quantity",
        '"Rug, large",3.5,7',
        "default_value,,",
    }


def test_clean_customers_deduplicates_and_fills_null_cities(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'customer_id,customer_name,age,city\n1,Ann,20,\n1,Ann,20,\n2,,30,""\n3,Bo,,NA\n'
    )
    assert (
        customers.clean_customers(
            spark, f"{tmp_path}/in.csv", f"{tmp_path}/out"
        ).count()
        == 3
    )
    assert read_output_lines(tmp_path / "out") == {
        "customer_id,name,city",
        "1,Ann,default_value",
        '2,,""',
        "3,Bo,NA",
    }


def test_aggregate_csv_splits_large_file_across_partitions(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in.csv").write_text(
        "name,size\n" + "".join(f"n{number % 2},{number}\n" for number in range(1000))
    )
    partition_counts = []

    def spy_read_csv(*args):
        df = read_csv(*args)
        partition_counts.append(df.select(F.spark_partition_id()).distinct().count())
        return df

    monkeypatch.setattr(etl, "read_csv", spy_read_csv)
    csv_files = CsvFiles(f"{tmp_path}/in.csv", line_breaks=False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        totals_df = etl.aggregate_csv(
            spark, csv_files, f"{tmp_path}/out", {}, "name", "size"
        )
    assert partition_counts[0] > 5 and to_multiset(totals_df) == to_multiset(
        [("n0", 499.0, 249_500), ("n1", 500.0, 250_000)]
    )
