"""Test that KeyedTable merges layers correctly and that per-batch I/O scales with batch size."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablemill.sources.tables import table_from_rows
from tablemill.streaming import keyed_table, ledger, users
from tablemill.streaming.keyed_table import LOOKUP_KEYS_SETTING, KeyedTable
from tests.support import to_multiset, settings

SCHEMA = "key string, total bigint"


def totals(spark, path, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return KeyedTable(spark, str(path), SCHEMA, "key", sum_by_key, **options)


def get_stored_bytes(path):
    return sum(file.stat().st_size for file in Path(path).glob("data/**/*.parquet"))


@contextmanager
def traffic(spark):
    """Measure the bytes read and written by the Spark JVM within the block, using kernel I/O counters."""
    proc_io_path = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/io"
    )
    if not proc_io_path.exists():
        pytest.skip("This system does not count the bytes of a process")
    io_stats = SimpleNamespace()
    before = proc_io_path.read_text().split()
    yield io_stats
    after = proc_io_path.read_text().split()
    io_stats.read, io_stats.written = (int(after[i]) - int(before[i]) for i in (1, 3))


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 300])
def test_layers_merge_correctly_and_compaction_bounds_layer_count(
    spark, tmp_path, bucket_bytes
):
    table = totals(spark, tmp_path, bucket_bytes=bucket_bytes)
    expected = Counter()
    batches = [
        ["a", "a", "b", None],
        ["a"],
        [],
        ["a", "a", "c"],
        ["b"],
        ["c", None],
        *["xyz"] * 4,
    ]
    for batch_id, batch in enumerate(batches):
        table.add(
            table_from_rows(spark, [(key, 1) for key in batch], SCHEMA),
            batch_id,
            size=1000,
        )
        expected.update(batch)
        assert (
            to_multiset(table.read()) == to_multiset(expected.items())
            and table.stored.last_batch() == batch_id
        )
        assert (
            len({folder.rpartition("/")[0] for folder in table.stored.folders()}) <= 5
        )
    keys_df = table_from_rows(spark, [("a",), ("a",), ("q",), (None,)], "key string")
    assert to_multiset(totals(spark, tmp_path).look_up(keys_df).rows) == to_multiset(
        [("a", 5)]
    )


def test_small_batches_do_not_rewrite_large_layer_and_lookups_use_pushdown(
    spark, tmp_path, monkeypatch
):
    def generate_rows(*range_args):
        return spark.range(*range_args).select(
            F.md5(F.col("id").cast("string")).alias("key"), F.col("id").alias("total")
        )

    monkeypatch.setattr(keyed_table, "_KEYS_PER_SCAN", 30)
    table = totals(spark, tmp_path, bucket_bytes=4 << 20)
    batch_df = generate_rows(0, 1_200_000, 12_000)
    table.add(generate_rows(1_000_000))
    base_folders = set(table.stored.folders())
    base_bytes = get_stored_bytes(tmp_path)
    for batch_id in range(8):
        table.add(batch_df, batch_id)
    assert (
        len(base_folders) > 4
        and base_folders < set(table.stored.folders())
        and get_stored_bytes(tmp_path) < 1.01 * base_bytes
    )

    expected = to_multiset(
        (key, total * (8 + (total < 1_000_000))) for key, total in batch_df.collect()
    )
    with traffic(spark) as scan_io, settings(spark, {LOOKUP_KEYS_SETTING: "99"}):
        assert to_multiset(table.look_up(batch_df).rows) == expected
    with traffic(spark) as pushdown_io:
        assert to_multiset(table.look_up(batch_df).rows) == expected
    assert pushdown_io.read < base_bytes / 8 < base_bytes / 2 < scan_io.read
    assert table.look_up(batch_df.filter("false")).rows.isEmpty()


def test_transaction_batch_reads_small_fraction_of_accounts(spark, tmp_path):
    def measure_batch_io(step):
        path = f"{tmp_path}/balances-{step}"
        ledger.register_accounts(accounts_df.filter(f"account_id % {step} = 0"), path)
        with traffic(spark) as io_stats:
            ledger.resume_balance_stream(
                spark, f"{tmp_path}/inbox", path
            ).awaitTermination()
        assert (
            to_multiset(ledger.read_current_balances(spark, path, active_df))
            == expected
        )
        return io_stats.read + io_stats.written

    accounts_df = spark.range(3_000_000).selectExpr(
        "id account_id", "pmod(hash(id), 1000) opening", "0 overdraft"
    )
    active_df = accounts_df.filter("account_id % 30000 = 0")
    withdrawal_exprs = (
        "'withdrawal' AS kind",
        "500::decimal(18,2) AS amount",
        "TIMESTAMP_NTZ '2024-01-01' AS received_at",
    )
    active_df.selectExpr(
        "account_id AS txn_id", "account_id", *withdrawal_exprs
    ).write.parquet(f"{tmp_path}/inbox")
    expected = to_multiset(
        (key, opening % 500, opening // 500, 1 - opening // 500)
        for key, opening, _ in active_df.collect()
    )
    small_table_io = measure_batch_io(30_000)
    large_table_io = measure_batch_io(1)
    assert (
        large_table_io - small_table_io < get_stored_bytes(f"{tmp_path}/balances-1") / 8
    )


def test_request_batch_io_is_independent_of_user_count(spark, tmp_path):
    def measure_batch_io(step):
        stored_df = users_df.filter(f"user_id % {step} = 0")
        path = f"{tmp_path}/{step}"
        input_dir = tmp_path / f"in-{step}"
        input_dir.mkdir()
        users.start_user_request_stream(
            stored_df, str(input_dir), path
        ).awaitTermination()
        requests_df.write.parquet(str(input_dir), "append")
        with traffic(spark) as io_stats:
            users.start_user_request_stream(
                stored_df, str(input_dir), path
            ).awaitTermination()
        assert to_multiset(
            users.read_current_users(stored_df, path, requests_df).select("email")
        ) == to_multiset([("new",)] * 1000)
        return io_stats.read + io_stats.written

    users_df = spark.range(300_000).selectExpr(
        "id AS user_id", "'u' || id AS username", "md5(string(id)) AS email"
    )
    update_exprs = (
        "'update' AS kind",
        "'new' AS email",
        "TIMESTAMP_NTZ '2024-01-01' AS made_at",
    )
    requests_df = users_df.filter("user_id % 300 = 0").selectExpr(
        "user_id AS request_id", "username", *update_exprs
    )
    small_table_io = measure_batch_io(300)
    large_table_io = measure_batch_io(1)
    assert large_table_io - small_table_io < get_stored_bytes(f"{tmp_path}/1") / 100


def test_small_layer_is_computed_in_parallel_and_written_as_one_file(spark, tmp_path):
    df = spark.range(600, numPartitions=6).select(
        F.col("id").cast("string").alias("key")
    )
    task_id_udf = F.udf(lambda: TaskContext.get().taskAttemptId(), "long")
    table = totals(spark, tmp_path)
    table.add(df.withColumn("total", task_id_udf()), size=1000)
    assert [count for _, count in table.read().groupBy("total").count().collect()] == [
        100
    ] * 6
    assert len(list(tmp_path.glob("data/**/*.parquet"))) == 1
