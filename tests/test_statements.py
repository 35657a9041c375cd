"""Test that statements remain correct with late-arriving, redelivered and archived transactions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tablemill.operators.sliced_window import SlicedWindow
from tablemill.operators.statement_book import StatementBook
from tablemill.plans import statements
from tablemill.session import TASK_ROWS_SETTING, get_shuffle_partitions
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import table_from_rows
from tests import brute_force
from tests.awkward_tables import read_rows
from tests.support import to_multiset, get_executed_plan, settings
from tests.test_ledger import ACCOUNTS_SCHEMA, create_ledger_tables

TRANSACTION_LOG_SCHEMA = "txn_id long, account_id long, kind string, amount dec(18,2), made_at timestamp_ntz, received_at timestamp_ntz"
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))


@pytest.fixture
def book(spark, tmp_path):
    return StatementBook(spark, f"{tmp_path}/book")


@pytest.fixture
def account(spark):
    return table_from_rows(spark, [(1, 0, None)], ACCOUNTS_SCHEMA)


def log(spark, *rows):
    """Create a transaction log for account 1 from (txn_id, signed amount, made_at, received_at), with 2024 dates as 'MM-DD'."""
    transactions = [
        (txn_id, 1, "deposit" if delta > 0 else "withdrawal", abs(delta))
        + tuple(datetime.fromisoformat(f"2024-{day}") for day in days)
        for txn_id, delta, *days in rows
    ]
    return table_from_rows(spark, transactions, TRANSACTION_LOG_SCHEMA)


def test_late_transaction_is_applied_to_archived_month(spark, book, account):
    book.close_months(account, log(spark, (1, 10, "01-05", "01-05")))
    book.close_months(
        account, log(spark, (2, 100, "01-25", "02-20"), (3, -50, "02-02", "02-02"))
    )
    assert to_multiset(book.current()) == to_multiset(
        [(1, JANUARY, 0, 110, 0, 0, 110), (1, FEBRUARY, 110, 0, 50, 0, 60)]
    )
    assert to_multiset(book.journal().select("txn_id")) == to_multiset(
        [(1,), (2,), (3,)]
    )


def test_incremental_closing_of_growing_log_matches_full_recompute(spark, tmp_path):
    deltas = [(1, 10), (2, 7), (1, 100), (1, -50), (2, -9)] * 2
    operations = [
        (account_id, "deposit" if delta > 0 else "withdrawal", abs(delta), None)
        for account_id, delta in deltas
    ]
    accounts_df, full_log_df = create_ledger_tables(
        spark, [(1, 0, 0), (2, 0, 0)], operations, gap=timedelta(days=12)
    )

    def close_and_collect(transactions_df, store_name):
        store = StatementBook(spark, f"{tmp_path}/{store_name}")
        store.close_months(accounts_df, transactions_df)
        return to_multiset(store.current())

    for index, arrival_filter in enumerate(
        ["txn_id = 0", "txn_id IN (0, 2, 3, 4)", "txn_id <> 1", "true"]
    ):
        expected = close_and_collect(
            full_log_df.filter(arrival_filter), f"at once {index}"
        )
        assert (
            close_and_collect(full_log_df.filter(arrival_filter), "growing") == expected
        )
    assert close_and_collect(full_log_df.filter("txn_id > 7"), "growing") == expected

    close_and_collect(full_log_df.filter("txn_id <> 1"), "archived")
    assert close_and_collect(full_log_df.filter("txn_id = 1"), "archived") == expected


def test_closing_months_incrementally_matches_single_run(
    spark, awkward_folder, tmp_path
):
    partial_df = statements.ledger_monthly_statement(
        spark, awkward_folder, str(tmp_path), before=date(2024, 6, 15)
    )
    assert {row.month_start.month for row in partial_df.collect()} == {1, 3}
    expected = to_multiset(statements.ledger_monthly_statement(spark, awkward_folder))
    for _ in range(2):
        assert (
            to_multiset(
                statements.ledger_monthly_statement(
                    spark, awkward_folder, str(tmp_path)
                )
            )
            == expected
        )
    assert StatementBook(spark, str(tmp_path)).issued().count() == len(expected)


def test_late_transaction_restates_its_month_and_subsequent_months(
    spark, book, account
):
    rows = (
        (1, 10, "01-05", "01-05"),
        (2, -50, "02-02", "02-02"),
        (3, 100, "01-25", "03-01"),
        (4, 1, "04-01", "03-30"),
    )
    redelivered_row = 1, 10, "01-05", "03-20"
    book.close_as_received(account, log(spark, *rows, redelivered_row))
    assert to_multiset(book.issued()) == to_multiset(
        [
            (1, JANUARY, FEBRUARY, False, 0, 10, 0, 0, 10),
            (1, FEBRUARY, MARCH, False, 10, 0, 0, 1, 10),
            (1, JANUARY, APRIL, True, 0, 110, 0, 0, 110),
            (1, FEBRUARY, APRIL, True, 110, 0, 50, 0, 60),
            (1, APRIL, MAY, False, 60, 1, 0, 0, 61),
        ]
    )
    assert to_multiset(book.current(date(2024, 3, 31))) == to_multiset(
        [(1, JANUARY, 0, 10, 0, 0, 10), (1, FEBRUARY, 10, 0, 0, 1, 10)]
    )


def test_transaction_that_misses_its_closing_is_included_in_next_closing(
    spark, book, account
):
    book.close_as_received(account, log(spark), date(2024, 3, 15))
    missed_df = log(spark, (1, 10, "01-05", "01-05"))
    book.close_as_received(account, missed_df, MARCH)
    assert book.last_closing() == MARCH and book.issued().isEmpty()
    book.close_as_received(account.filter("false"), missed_df)
    book.close_as_received(account, missed_df)
    assert to_multiset(book.issued()) == to_multiset(
        [(1, JANUARY, APRIL, False, 0, 10, 0, 0, 10)]
    )


def test_late_transaction_is_recorded_without_restatement_when_totals_are_unchanged(
    spark, book, account
):
    half_withdrawal = Decimal("-3.5")
    on_time_rows = (
        (1, 10, "01-01", "01-01"),
        (2, -7, "01-10", "01-10"),
        (3, half_withdrawal, "01-11", "01-11"),
    )
    book.close_as_received(
        account, log(spark, *on_time_rows, (4, half_withdrawal, "01-05", "02-10"))
    )
    book.close_as_received(
        account,
        log(spark, (5, 4, "01-02", "03-10"), (4, half_withdrawal, "01-05", "03-11")),
    )
    expected = [
        (1, JANUARY, FEBRUARY, False, 0, 10, 7, 1, 3),
        (1, JANUARY, APRIL, True, 0, 14, 14, 0, 0),
    ]
    assert to_multiset(book.issued()) == to_multiset(expected)


@pytest.mark.parametrize("lost", [1, 3], ids=["part of a month", "a whole month"])
def test_closing_raises_when_required_journal_history_is_missing(
    spark, book, account, monkeypatch, lost
):
    book.close_months(
        account,
        log(
            spark,
            (1, 1, "01-05", "01-05"),
            (2, 1, "01-06", "01-06"),
            (3, 1, "02-01", "02-01"),
        ),
    )
    original_statements = to_multiset(book.current())
    incomplete_journal_df = book.journal().filter(f"txn_id <> {lost}")
    monkeypatch.setattr(book, "journal", lambda: incomplete_journal_df)
    with pytest.raises(
        Exception, match="journal lacks movements of account 1 in the month of 2024-0"
    ):
        book.close_months(account, log(spark, (4, 100, "01-25", "03-01")))
    assert to_multiset(book.current()) == original_statements


def test_job_resumes_without_duplicates_after_failure_between_runs(
    spark, awkward_folder, tmp_path, own_scratch
):
    def run_job():
        return statements.ledger_restated_months(
            spark, awkward_folder, str(tmp_path), closings_per_run=8
        )

    def publish_first_batch_only(table, base, *args):
        if base.last_batch > 0:
            raise RuntimeError("power cut")
        original_publish(table, base, *args)

    original_publish = StoredTable._publish
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(StoredTable, "_publish", publish_first_batch_only)
        run_job()
    assert StatementBook(spark, str(tmp_path)).last_closing().year == 2024

    accounts, regular_txns, late_txns = (
        read_rows(awkward_folder, name)
        for name in ("bank_accounts", "bank_transactions", "bank_late_transactions")
    )
    deduplicated_txns = list(
        {row["txn_id"]: row for row in late_txns + regular_txns}.values()
    )
    closing_dates = [
        date(year, month, 1) for year in (2024, 2025) for month in range(1, 13)
    ]
    for _ in range(2):
        assert to_multiset(run_job()) == to_multiset(
            brute_force.compute_issued_statements(
                accounts, deduplicated_txns, closing_dates
            )
        )
    assert not list(own_scratch.iterdir())


def test_closing_scales_shuffle_partitions_to_log_size_and_restores_conf(
    spark, book, account, monkeypatch
):
    original_append = StoredTable.append
    partition_counts = []
    original_partitions = get_shuffle_partitions(spark)

    def spy_append(*args):
        partition_counts.append(get_shuffle_partitions(spark))
        return original_append(*args)

    monkeypatch.setattr(StoredTable, "append", spy_append)
    with settings(spark, {TASK_ROWS_SETTING: "2"}):
        book.close_as_received(
            account,
            log(spark, *((txn_id, 1, "01-05", "01-05") for txn_id in range(24))),
        )
    assert (
        partition_counts == [12]
        and get_shuffle_partitions(spark) == original_partitions
    )
    assert to_multiset(book.current()) == to_multiset([(1, JANUARY, 0, 24, 0, 0, 24)])


def test_backfill_scans_log_once_for_planning_and_once_per_run(spark, book, account):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    log_df = log(spark, (1, 10, "01-05", "01-05"), (2, 5, "02-02", "02-02"))
    statements.backfill_statements(
        book,
        account,
        log_df.mapInArrow(count_rows, TRANSACTION_LOG_SCHEMA),
        closings_per_run=1,
    )
    assert to_multiset(book.current()) == to_multiset(
        [(1, JANUARY, 0, 10, 0, 0, 10), (1, FEBRUARY, 10, 5, 0, 0, 15)]
    )
    assert rows_read.value == 3 * log_df.count()


def test_backfill_skips_transactions_covered_by_earlier_runs(
    spark, book, account, monkeypatch
):
    txn_ids_per_run = []
    monkeypatch.setattr(
        book,
        "close_as_received",
        lambda _, df, *_args, **_kwargs: txn_ids_per_run.append(
            to_multiset(df.select("txn_id"))
        ),
    )
    rows = (1, 10, "01-05", "01-05"), (2, 5, "01-20", "02-01"), (3, 1, "03-01", "01-31")
    statements.backfill_statements(book, account, log(spark, *rows), closings_per_run=1)
    assert txn_ids_per_run == [
        to_multiset([(1,), (3,)]),
        to_multiset([(2,), (3,)]),
        to_multiset([(3,)]),
    ]


def test_backfill_matches_full_log_runs_on_edge_cases(spark, book, account, tmp_path):
    early_ts = datetime(2024, 1, 5)
    late_ts = datetime(2024, 2, 5)
    edge_case_rows = [
        (1, 1, "deposit", 10, early_ts, early_ts),
        (1, 1, "deposit", 10, early_ts, early_ts),
        (1, 1, "deposit", 7, late_ts, late_ts),
        (2, 1, "deposit", 20, None, early_ts),
        (3, 1, "deposit", 30, early_ts, None),
        (4, None, "deposit", 40, early_ts, early_ts),
        (5, 1, None, None, datetime.min, early_ts),
        (None, 1, "withdrawal", 1, early_ts, early_ts),
    ]
    log_df = table_from_rows(spark, edge_case_rows, TRANSACTION_LOG_SCHEMA)
    reference_store = StatementBook(spark, f"{tmp_path}/plain")
    statements.backfill_statements(book, account, log_df.limit(0))
    assert book.last_closing() is None

    statements.backfill_statements(book, account, log_df, closings_per_run=1)
    reference_store.close_as_received(
        account, log_df.filter("received_at < '2024-02-01'"), FEBRUARY
    )
    reference_store.close_as_received(account, log_df)
    assert to_multiset(book.journal()) == to_multiset(reference_store.journal())
    assert to_multiset(book.issued()) == to_multiset(reference_store.issued())


@pytest.mark.parametrize("received", ["01-06", "02-06"], ids=["on time", "late"])
def test_new_store_reuses_shuffle_exchange_for_replay(
    spark, book, account, monkeypatch, received
):
    plans = []

    def capture_plan(_, df, *_args):
        df.collect()
        plans.append(get_executed_plan(df).partition("== Initial Plan ==")[0])

    monkeypatch.setattr(StoredTable, "append", capture_plan)
    book.close_as_received(
        account, log(spark, (1, 10, "01-05", "01-05"), (2, -50, "01-06", received))
    )
    assert "ReusedExchange" in plans[0]


@pytest.mark.parametrize(
    ("received", "replayed"), [("01-06", 2), ("02-06", 3)], ids=["on time", "late"]
)
def test_replay_row_count_uses_parquet_aggregate_pushdown(
    spark, book, account, monkeypatch, received, replayed
):
    original_fit, row_counts = SlicedWindow.fit, []

    def spy_fit(df, *args):
        assert "PushedAggregation: [COUNT(*)]" in get_executed_plan(
            df.groupBy().count()
        )
        row_counts.append((window := original_fit(df, *args)).row_count)
        return window

    monkeypatch.setattr(SlicedWindow, "fit", spy_fit)
    book.close_as_received(
        account, log(spark, (1, 10, "01-05", "01-05"), (2, 5, "01-06", received))
    )
    assert row_counts == [replayed]
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_closing_deduplicates_and_keeps_rows_with_null_txn_id_or_timestamp(
    spark, book, account
):
    made_at = datetime(2024, 1, 5)
    late_ts = datetime(2024, 2, 5)
    edge_case_rows = [
        (1, 1, "deposit", 10, made_at, made_at),
        (1, 1, "deposit", 10, made_at, made_at),
        (2, 1, "deposit", 20, None, made_at),
        (3, None, "deposit", 30, made_at, made_at),
        (None, 1, "deposit", 40, made_at, late_ts),
    ]
    book.close_as_received(
        account, table_from_rows(spark, edge_case_rows, TRANSACTION_LOG_SCHEMA)
    )
    expected = [
        (1, JANUARY, FEBRUARY, False, 0, 10, 0, 0, 10),
        (1, JANUARY, MARCH, True, 0, 50, 0, 0, 50),
    ]
    assert to_multiset(book.issued()) == to_multiset(expected)
    assert to_multiset(book.journal().select("txn_id")) == to_multiset(
        [(1,), (2,), (None,)]
    )
