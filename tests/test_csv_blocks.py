"""Test lossless CSV reads for any line endings and block boundaries. Customers and malformed records are synthetic."""

import bz2
import gzip
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablemill.plans.customers import ADDRESS_SCHEMA, load_customer_files
from tablemill.sources import csv_blocks
from tablemill.sources.csv import (
    load_csv_by_position,
    read_csv,
    read_csv_by_position,
    write_csv,
)
from tablemill.sources.csv_blocks import BLOCK_BYTES_SETTING, read_records
from tablemill.sources.tables import load_table, table_from_rows
from tests.awkward_tables import generate_customer_csv
from tests.support import to_multiset, settings


def deliver(folder, num_files, row_limit):
    """Write customer CSV files and return the expected rows."""
    rng, expected = random.Random(num_files), []
    for i in range(num_files):
        text, rows = generate_customer_csv(rng, rng.randrange(row_limit))
        (folder / f"{i} é+%.csv").write_bytes(text.encode())
        expected += [(f"{i} é+%.csv", *row) for row in rows]
    return expected


@pytest.mark.parametrize("block_bytes", [3, 7, 40, 500])
def test_handles_arbitrary_block_boundaries(spark, tmp_path, block_bytes):
    expected = deliver(tmp_path, 30, 12)
    for name, content in {
        "empty": "",
        "mark": "﻿",
        "blank": "\r\n" * 9,
        "header": "\n\n\na,b,c,d",
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    with settings(spark, {BLOCK_BYTES_SETTING: str(block_bytes)}):
        assert to_multiset(load_customer_files(spark, str(tmp_path))) == to_multiset(
            expected
        )


def test_driver_py4j_calls_do_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    gateway_client = spark.sparkContext._gateway._gateway_client
    command_types = []
    original_send = gateway_client.send_command
    monkeypatch.setattr(
        gateway_client,
        "send_command",
        lambda command, **kwargs: command_types.append(command[0])
        or original_send(command, **kwargs),
    )

    def count_py4j_calls(num_files):
        (folder := tmp_path / str(num_files)).mkdir()
        expected = deliver(folder, num_files, 9)
        calls_before = command_types.count("c")
        loaded_df = load_customer_files(spark, str(folder), infer_types=True)
        assert (
            to_multiset(loaded_df) == to_multiset(expected)
            and dict(loaded_df.dtypes)["age"] == "int"
        )
        return command_types.count("c") - calls_before

    assert count_py4j_calls(5) + 20 > count_py4j_calls(400)


def test_large_file_is_read_in_parallel_without_splitting_long_values(spark, tmp_path):
    long_value = 'a "long"\r\nvalue, ' * 30_000
    text, rows = generate_customer_csv(random.Random(3), 30_000)
    escaped_value = long_value.replace('"', '""')
    (tmp_path / "large.csv").write_bytes(
        f'{text}\r1,"{escaped_value}","",\n2,,,""'.encode()
    )
    with settings(spark, {BLOCK_BYTES_SETTING: "50000"}):
        loaded_df = read_csv_by_position(spark, str(tmp_path), ADDRESS_SCHEMA).drop(
            "file_name", "broken_record"
        )
        partition_counts = (
            read_records(spark, str(tmp_path))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert to_multiset(loaded_df) == to_multiset(
        [*rows, (1, long_value, None, None), (2, None, None, "")]
    )
    assert len(partition_counts) >= min(spark.sparkContext.defaultParallelism, 4)


def test_quarantines_malformed_records_without_affecting_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_BYTES", 100_000)
    (folder := tmp_path / "in").mkdir()
    expected = deliver(folder, 5, 9)
    malformed_records = [
        "1,a,2",
        "1,a,2,b,c",
        "one,a,2,b",
        "1,a,3000000000,b",
        '1,"a"b,2,c',
        " ",
        '1,"open,2,b\n4,d,5,e\n',
    ]
    (folder / "bad.csv").write_text("\n".join(["h", "3,fine,4,x", *malformed_records]))
    (folder / "endless.csv").write_text('h\n1,"' + "x\n" * 200_000)
    with settings(spark, {BLOCK_BYTES_SETTING: "30000"}):
        result = load_csv_by_position(
            spark, str(folder), ADDRESS_SCHEMA, f"{tmp_path}/out"
        )
    assert to_multiset(result.rows) == to_multiset(
        [*expected, ("bad.csv", 3, "fine", 4, "x")]
    )
    oversized_record = "endless.csv", f"(more than {128 << 20} bytes)"
    assert to_multiset(result.set_aside) == to_multiset(
        [oversized_record, *(("bad.csv", record) for record in malformed_records)]
    )


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("a,b\n1\n", "has a record"),
        ("a,b\ntwo,x\n", "has a record"),
        ("b,a\n1,2\n", "does not name"),
    ],
)
def test_read_csv_raises_with_file_name_on_schema_mismatch(
    spark, tmp_path, content, problem
):
    (tmp_path / "good.csv").write_text("A,B\r1,x\r")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match=f"bad.csv {problem}"):
        read_csv(spark, str(tmp_path), "a int, b string").collect()


def test_schema_inference_picks_narrowest_compatible_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,huge,x,flag,day,time,no.day,mixed,,n\n"
        f"1,{'9' * 25},NaN,TRUE,2024-02-29,2024-01-01,2023-02-29,1,,3000000000\n"
        "-2,1,1,false,,2024-01-01 10:00:00,2024-01-01,true,,1\n"
    )
    df = read_csv(spark, str(tmp_path))
    expected_types = (
        "int decimal(38,0) double boolean date timestamp string string string bigint"
    )
    assert df.dtypes == list(
        zip(
            "n0 huge x flag day time no.day mixed _c8 n9".split(),
            expected_types.split(),
        )
    )
    assert to_multiset(
        df.filter("n0 > 0").select("huge", "flag", "day")
    ) == to_multiset([(int("9" * 25), True, date(2024, 2, 29))])


def test_csv_round_trip_preserves_schema_and_rows(spark, awkward_folder, tmp_path):
    single_column_df = table_from_rows(
        spark, [(None,), ("",), (" ",), ("\r",)], "only string"
    )
    for i, df in enumerate(
        [
            single_column_df,
            load_table(spark, awkward_folder, "heart_exams").drop("exam_id"),
        ]
    ):
        write_csv(df, f"{tmp_path}/{i}")
        loaded_df = read_csv(spark, f"{tmp_path}/{i}")
        assert loaded_df.dtypes == df.dtypes and to_multiset(loaded_df) == to_multiset(
            df
        )


@pytest.mark.parametrize("block_bytes", [10, 1000])
def test_reads_compressed_files_and_partition_columns(spark, tmp_path, block_bytes):
    for year, (extension, codec) in enumerate({"gz": gzip, "bz2": bz2}.items(), 2023):
        (tmp_path / f"year={year}").mkdir()
        (tmp_path / f"year={year}/a.csv.{extension}").write_bytes(
            codec.compress(b'name\r\n"a\r\nb"\rc\n')
        )
    with settings(spark, {BLOCK_BYTES_SETTING: str(block_bytes)}):
        df = read_csv(spark, str(tmp_path))
    assert to_multiset(df) == to_multiset(
        (name, year) for name in ("a\r\nb", "c") for year in (2023, 2024)
    )
