"""Test CSV, text, SQL, catalog and database sources. The malformed files and SQL injection attempts are synthetic."""

from itertools import product

import pytest

from tablemill.functions.conversion import MISSING_TOKENS
from tablemill.plans.customers import load_clients
from tablemill.plans.documents import file_line_range
from tablemill.sources.catalog import drop_table
from tablemill.sources.csv import CsvFiles, read_csv, write_csv
from tablemill.sources.tables import run_query, table_from_columns, table_from_rows
from tablemill.sources.text import read_lines
from tests.support import to_multiset, settings


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", "a", " ", '"', "\\", ",", "\n", "\r", "\0", "#", "NA", "null", "📘"]
    values = [None, *{"".join(parts) for parts in product(tokens, repeat=3)}]
    rows = [(value, number, value) for number, value in enumerate(values)] + [
        (None, None, None)
    ]
    saved_df = write_csv(
        table_from_rows(spark, rows, "first string, number int, last string"),
        f"{tmp_path}/out",
    )
    assert to_multiset(saved_df) == to_multiset(rows)


def test_csv_round_trip_preserves_nulls_in_single_column(spark, tmp_path):
    rows = [(None,), ("",), (" ",), ("a",), (None,)]
    assert to_multiset(
        write_csv(table_from_rows(spark, rows, "only string"), f"{tmp_path}/out")
    ) == to_multiset(rows)


def test_write_csv_does_not_overwrite_unrelated_files_or_its_input(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(5), str(path))
    saved_df = write_csv(spark.range(5), f"{tmp_path}/my out")
    with pytest.raises(ValueError, match="read from it"):
        write_csv(saved_df.distinct(), f"{tmp_path}/my out")
    assert (tmp_path / "notes.txt").read_text() == "keep me" and saved_df.count() == 5


def test_external_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"id,size,name\r\n" + b"1,2,x\r\n" * 2000 + b"3000000000,2.5, y\r\n\r\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("size", "double"), ("name", "string")]
    assert to_multiset(df) == to_multiset(
        [(1, 2.0, "x")] * 2000 + [(3_000_000_000, 2.5, " y")]
    )


@pytest.mark.parametrize("ends", [["\n"], ["\r\n"], ["\n", "\r\n", "\r"]])
def test_read_csv_preserves_line_endings_in_quoted_fields(spark, tmp_path, ends):
    values = ["x\r\ny", "x\ny", "x\ry", "\r\n"]
    for index, line_ending in enumerate(ends):
        lines = ["a,b", *(f'"{value}",z' for value in values), 'z,"\r"', ""]
        (tmp_path / f"file [{index}].csv").write_bytes(line_ending.join(lines).encode())
    df = read_csv(spark, str(tmp_path), "a string, b string")
    assert to_multiset(df) == to_multiset(
        [*((value, "z") for value in values), ("z", "\r")] * len(ends)
    )


@pytest.mark.parametrize("content", ["a,b\n1,two\n", "b,a\n1,2\n"])
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_missing_tokens_do_not_change_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,unit.price,word,blank\n1,NA,x,\nN/A,2.5,null,NULL\n-3,1e2,7,NaN\n"
    )
    csv_files = CsvFiles(str(tmp_path), missing_tokens=MISSING_TOKENS)
    df = read_csv(spark, csv_files)
    assert to_multiset(read_csv(spark, csv_files, df.schema)) == to_multiset(df)
    assert [sql_type for _, sql_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert to_multiset(df) == to_multiset(
        [(1, None, "x", None), (None, 2.5, None, None), (-3, 100.0, "7", None)]
    )


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "long 100%.txt": [f"line {number}" * (number % 3) for number in range(300)],
        "a+b.txt": ["x", "", "y"],
    }
    for (name, lines), line_ending in zip(files.items(), ["\r\n", "\r"]):
        (tmp_path / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines = read_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 5
    assert to_multiset(lines) == to_multiset(
        (name, *numbered_line)
        for name in files
        for numbered_line in enumerate(files[name])
    )


def test_file_line_range_strips_whitespace_and_assigns_blocks(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"\t{number} \n" for number in range(40)))
    assert to_multiset(file_line_range(spark, str(tmp_path), 24, 26)) == to_multiset(
        [("a.txt", 24, 0, "24"), ("a.txt", 25, 1, "25")]
    )


def test_same_named_files_in_different_folders_stay_distinct_and_preserve_bom(
    spark, tmp_path
):
    root = tmp_path / "in 100%"
    for name, content in {
        "a/f.txt": "\ufeffone\n",
        "b é+%/f.txt": "two\x1c",
        "f.txt": "\ufeff",
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
    lines_df = file_line_range(spark, f"{root}/").select("file_path", "line_text")
    assert to_multiset(lines_df) == to_multiset(
        [("a/f.txt", "\ufeffone"), ("b é+%/f.txt", "two"), ("f.txt", "\ufeff")]
    )
    assert to_multiset(
        read_lines(spark, f"{root}/*/f.txt").select("file_name")
    ) == to_multiset([("a/f.txt",), ("b é+%/f.txt",)])
    assert to_multiset(read_lines(spark, f"{root}/a/f.txt")) == to_multiset(
        [("f.txt", 0, "one")]
    )


def test_table_from_columns_requires_equal_lengths(spark):
    assert to_multiset(
        table_from_columns(spark, {"id": [1, 2], "name": [" a", None]})
    ) == to_multiset([(1, " a"), (2, None)])
    with pytest.raises(ValueError, match="equally long"):
        table_from_columns(spark, {"id": [1, 2], "name": ["a"]})


def test_bound_parameters_prevent_sql_injection(spark):
    injection_payload = "x' OR '1'='1"
    people_df = table_from_columns(spark, {"name": ["x", "%", injection_payload]})
    positional_df = run_query(
        spark,
        "SELECT * FROM {people} WHERE name = ?",
        [injection_payload],
        people=people_df,
    )
    named_df = run_query(
        spark,
        "SELECT * FROM {people} WHERE name = :name",
        {"name": "%"},
        people=people_df,
    )
    assert to_multiset(positional_df) == to_multiset(
        [(injection_payload,)]
    ) and to_multiset(named_df) == to_multiset([("%",)])


def test_load_clients_recreates_table_with_sequential_ids_and_name_length_limit(
    spark, tmp_path
):
    people_df = table_from_rows(
        spark,
        [("a" * 50 + "  ", 1), ("b" * 51, 2), (None, 3), (None, 3)],
        "name string, age int",
    )
    for _ in range(2):
        rejected_df = load_clients(people_df, "test_clients", str(tmp_path))
    stored_df = spark.table("test_clients")
    assert to_multiset(rejected_df) == to_multiset([("b" * 51, 2)])
    assert to_multiset(stored_df.drop("id")) == to_multiset(
        [("a" * 50, 1), (None, 3), (None, 3)]
    )
    assert to_multiset(stored_df.select("id")) == to_multiset([(1,), (2,), (3,)])
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO test_clients VALUES (4, repeat('c', 51), 4)")


def test_drop_table_rejects_managed_tables(spark):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="external"):
        drop_table(spark, "someone_elses")
