"""Test that streaming results match batch results across micro-batches, restarts, and crashes after a table commit."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablemill.ml.scoring import score_with_saved_model
from tablemill.plans.order_files import ORDER_TYPES, parse_orders
from tablemill.plans.samples import save_numeric_model
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import load_table, table_from_rows
from tablemill.streaming import ledger, order_files, scoring, users
from tablemill.streaming.batches import Pace
from tests import brute_force
from tests.awkward_tables import read_rows
from tests.support import assert_same_rows, to_multiset, settings

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def split_into_thirds(data_dir: str, table_name: str, *sort_columns: str) -> list:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(
        [(name, "ascending") for name in sort_columns]
    )
    chunk_size = len(table) // 3 + 1
    return [
        table.slice(start, chunk_size) for start in range(0, len(table), chunk_size)
    ]


def deliver(inbox: Path, *tables) -> None:
    for table in tables:
        file_index = len(list(inbox.iterdir()))
        staging_path = inbox.parent / "draft.parquet"
        pq.write_table(table, staging_path)
        os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
        staging_path.rename(inbox / f"{file_index}.parquet")


def write_order_files(inbox: Path, data_dir: str, file_names: list[str]) -> None:
    lines = sorted(
        read_rows(data_dir, "order_file_lines"), key=lambda line: line["line_no"]
    )
    for name in file_names:
        (inbox / name).write_text(
            "".join(
                f"{line['line_text']}\n" for line in lines if line["file_name"] == name
            )
        )


@contextmanager
def crash_after_first_stored_change():
    """Fail the stream after a micro-batch is committed to a table, but before Spark commits it to the checkpoint."""
    original_publish = StoredTable._publish

    def publish_and_crash(table, base, folders, schema, batch_id):
        original_publish(table, base, folders, schema, batch_id)
        if batch_id is not None:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "_publish", publish_and_crash)
        yield


def test_balance_stream_applies_transactions_in_arrival_order(
    spark, awkward_folder, inbox, tmp_path
):
    accounts_df = load_table(spark, awkward_folder, "bank_accounts")
    path = f"{tmp_path}/balances"
    first, second, third = split_into_thirds(
        awkward_folder, "bank_transactions", *ledger.ARRIVAL_ORDER
    )

    def run_stream():
        ledger.start_balance_stream(
            accounts_df, str(inbox), path, ONE_FILE_PER_BATCH
        ).awaitTermination()

    def compute_expected_balances(*batches):
        transactions = [row for batch in batches for row in batch.to_pylist()]
        outcomes = brute_force.replay_transactions(
            read_rows(awkward_folder, "bank_accounts"), transactions, "received_at"
        )
        counts = Counter(
            (account_id, accepted) for _, account_id, accepted, _ in outcomes
        )
        balances = {account_id: balance for _, account_id, _, balance in outcomes}
        return to_multiset(
            (key, balance, counts[key, True], counts[key, False])
            for key, balance in balances.items()
        )

    deliver(inbox, first, second)
    with crash_after_first_stored_change():
        run_stream()
    assert to_multiset(
        ledger.read_current_balances(spark, path)
    ) == compute_expected_balances(first)
    deliver(inbox, third, first, third)
    run_stream()
    assert to_multiset(
        ledger.read_current_balances(spark, path)
    ) == compute_expected_balances(first, second, third)


def test_pre_epoch_transactions_are_not_dropped_as_late_data(spark, inbox, tmp_path):
    accounts_df = table_from_rows(
        spark, [(1, 0, 0)], "account_id bigint, opening int, overdraft int"
    )
    deposits = [
        (txn_id, 1, "deposit", 5, datetime(year, 1, 1))
        for txn_id, year in enumerate([1960, 1965, 2024])
    ]
    transactions = table_from_rows(spark, deposits, ledger.TRANSACTION_SCHEMA).toArrow()
    deliver(inbox, transactions.slice(0, 1), transactions)
    ledger.start_balance_stream(
        accounts_df, str(inbox), f"{tmp_path}/balances", ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert to_multiset(
        ledger.read_current_balances(spark, f"{tmp_path}/balances")
    ) == to_multiset([(1, 15, 3, 0)])


def test_late_file_is_processed_and_late_duplicate_is_dropped(spark, inbox, tmp_path):
    accounts_df = table_from_rows(
        spark, [(1, 0, 0)], "account_id bigint, opening int, overdraft int"
    )
    deposits = [
        (txn_id, 1, "deposit", 5, datetime(2024, month, 1))
        for txn_id, month in enumerate([1, 6, 12, 2])
    ]
    transactions = table_from_rows(spark, deposits, ledger.TRANSACTION_SCHEMA).toArrow()
    deliver(inbox, *(transactions.slice(offset, 1) for offset in (0, 1, 2, 3, 0)))
    ledger.start_balance_stream(
        accounts_df, str(inbox), f"{tmp_path}/balances", ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert to_multiset(
        ledger.read_current_balances(spark, f"{tmp_path}/balances")
    ) == to_multiset([(1, 20, 4, 0)])


def test_accounts_can_be_upserted_between_runs_and_are_not_read_per_batch(
    spark, inbox, tmp_path
):
    path = f"{tmp_path}/balances"

    def register_accounts(*accounts):
        ledger.register_accounts(
            table_from_rows(
                spark, accounts, "account_id int, opening int, overdraft int"
            ),
            path,
        )

    def process_withdrawals(txn_id_offset, *account_ids):
        rows = [
            (txn_id_offset + key, key, "withdrawal", 30, datetime(2024, 1, 1))
            for key in account_ids
        ]
        deliver(
            inbox, table_from_rows(spark, rows, ledger.TRANSACTION_SCHEMA).toArrow()
        )
        ledger.resume_balance_stream(spark, str(inbox), path).awaitTermination()

    with pytest.raises(FileNotFoundError):
        ledger.resume_balance_stream(spark, str(inbox), path)
    register_accounts((1, 40, None), (2, 0, 0), (3, 0, 60))
    process_withdrawals(0, 1, 3)
    register_accounts((1, 999, 20), (2, 30, 0), (3, 0, None), (4, 5, 25))
    version = StoredTable(spark, path).version()
    register_accounts((1, 999, 20), (3, 0, None))
    assert StoredTable(spark, path).version() == version
    process_withdrawals(10, 1, 2, 3, 4, 5)
    process_withdrawals(20, 5)
    expected = [(1, -20, 2, 0), (2, 0, 1, 0), (3, -30, 1, 1), (4, -25, 1, 0)]
    assert to_multiset(ledger.read_current_balances(spark, path)) == to_multiset(
        expected
    )
    assert to_multiset(
        ledger.read_current_balances(spark, path, spark.range(3).toDF("account_id"))
    ) == to_multiset(expected[:2])


def test_user_stream_handles_out_of_order_requests(
    spark, awkward_folder, inbox, tmp_path
):
    users_df = load_table(spark, awkward_folder, "library_users")
    path = f"{tmp_path}/users"
    first, second, third = split_into_thirds(awkward_folder, "user_requests", "made_at")
    deliver(inbox, third, first)
    with crash_after_first_stored_change():
        users.start_user_request_stream(
            users_df, str(inbox), path, ONE_FILE_PER_BATCH
        ).awaitTermination()
    deliver(inbox, second, first)
    users.start_user_request_stream(
        users_df, str(inbox), path, ONE_FILE_PER_BATCH
    ).awaitTermination()
    tables = read_rows(awkward_folder, "library_users"), read_rows(
        awkward_folder, "user_requests"
    )
    expected = brute_force.apply_requests(*tables)[0]
    lookup_names = ["shared", "Ann", "reader3", "nobody"]
    assert to_multiset(users.read_current_users(users_df, path)) == to_multiset(
        expected
    )
    usernames_df = table_from_rows(
        spark, [(name,) for name in [*lookup_names, "Ann", None]], "username string"
    )
    assert to_multiset(
        users.read_current_users(users_df, path, usernames_df)
    ) == to_multiset(row for row in expected if row[2] in lookup_names)


def test_stream_with_processing_time_trigger_stays_active(
    spark, awkward_folder, inbox, tmp_path
):
    users_df = load_table(spark, awkward_folder, "library_users")
    path = f"{tmp_path}/users"
    first = split_into_thirds(awkward_folder, "user_requests", "made_at")[0]
    query = users.start_user_request_stream(
        users_df, str(inbox), path, Pace(interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        deliver(inbox, first)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    expected, _ = brute_force.apply_requests(
        read_rows(awkward_folder, "library_users"), first.to_pylist()
    )
    assert to_multiset(users.read_current_users(users_df, path)) == to_multiset(
        expected
    )


def test_each_line_is_ingested_exactly_once(spark, awkward_folder, inbox, tmp_path):
    paths = f"{tmp_path}/orders", f"{tmp_path}/quarantine"
    write_order_files(inbox, awkward_folder, ["bad.csv", "header.csv"])
    with crash_after_first_stored_change():
        order_files.ingest_order_files(spark, str(inbox), *paths).awaitTermination()
    write_order_files(inbox, awkward_folder, ["clean.csv", "clean é+%.csv", "007"])
    for _ in range(2):
        order_files.ingest_order_files(spark, str(inbox), *paths).awaitTermination()

    expected = [
        (
            (line.file_name, "loaded", *(line[name] for name in ORDER_TYPES), None)
            if line.is_good
            else (line.file_name, "rejected", *[None] * 5, line.line_text)
        )
        for line in parse_orders(
            load_table(spark, awkward_folder, "order_file_lines")
        ).collect()
    ]
    assert to_multiset(order_files.read_ingested_lines(spark, *paths)) == to_multiset(
        expected
    )


def test_product_totals_count_each_record_exactly_once(
    spark, awkward_folder, inbox, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/totals")
    trigger = Pace(files_per_batch=2)
    write_order_files(inbox, awkward_folder, ["bad.csv", "clean.csv"])
    with crash_after_first_stored_change():
        order_files.start_product_totals_stream(
            spark, str(inbox), table.path, trigger
        ).awaitTermination()
    write_order_files(inbox, awkward_folder, ["header.csv", "clean é+%.csv", "007"])
    (inbox / "sent again.csv").write_text((inbox / "clean.csv").read_text())
    order_files.start_product_totals_stream(
        spark, str(inbox), table.path, trigger
    ).awaitTermination()

    valid_df = parse_orders(
        load_table(spark, awkward_folder, "order_file_lines")
    ).filter("is_good")
    orders_by_product = (
        valid_df.select(*ORDER_TYPES)
        .distinct()
        .fillna({"product": "default_value"})
        .groupBy("product")
    )
    assert_same_rows(
        table.read(),
        orders_by_product.agg(
            F.count("*"), F.sum("quantity"), F.avg("quantity")
        ).collect(),
    )


def test_first_line_is_skipped_as_header_even_if_valid_record(spark, inbox, tmp_path):
    (inbox / "no header.csv").write_text(
        "".join(f"{order_id},1,x,5,5\n" for order_id in range(60))
    )
    (inbox / "blank first.csv").write_text("\n1,1,y,2,5\n")
    (inbox / "one line.csv").write_text("1,1,z,2,5")
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_splits_conf):
        order_files.start_product_totals_stream(
            spark, str(inbox), f"{tmp_path}/totals"
        ).awaitTermination()
    assert to_multiset(StoredTable(spark, f"{tmp_path}/totals").read()) == to_multiset(
        [("x", 59, 295, 5.0), ("y", 1, 2, 2.0)]
    )


def test_each_sample_is_scored_and_counted_exactly_once(
    spark, awkward_folder, inbox, tmp_path
):
    model = save_numeric_model(spark, awkward_folder)
    samples_df = load_table(spark, awkward_folder, "numeric_samples")
    paths = f"{tmp_path}/predictions", f"{tmp_path}/counts"

    def run_stream():
        scoring.start_prediction_stream(
            spark, model, str(inbox), samples_df.schema, *paths, pace=ONE_FILE_PER_BATCH
        ).awaitTermination()

    deliver(inbox, *split_into_thirds(awkward_folder, "numeric_samples", "sample_id"))
    with crash_after_first_stored_change():
        run_stream()
    run_stream()

    predictions_df, counts_df = (StoredTable(spark, path).read() for path in paths)
    scored_df = score_with_saved_model(model, samples_df).filter(
        "prediction IS NOT NULL"
    )
    assert to_multiset(predictions_df) == to_multiset(
        scored_df.select(predictions_df.columns)
    )
    assert to_multiset(counts_df) == to_multiset(
        scored_df.groupBy("target", "prediction").count()
    )
