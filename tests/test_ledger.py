"""Guarded balances and settlement against row-by-row replays."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from importlib import import_module

import pytest
from pyspark.sql import functions as F

from tablemill.operators import guarded_replay, settlement
from tablemill.operators.settlement import settle_transactions
from tablemill.plans import ledger
from tablemill.session import TASK_ROWS_SETTING
from tablemill.sources.tables import load_table, table_from_rows
from tests import brute_force
from tests.awkward_tables import read_rows
from tests.support import to_multiset, get_data_folder, settings

ACCOUNTS_SCHEMA = "account_id bigint, opening decimal(18,2), overdraft decimal(18,2)"
TRANSACTIONS_SCHEMA = "txn_id bigint, made_at timestamp_ntz, account_id bigint, kind string, amount decimal(18,2), to_account bigint"


def create_ledger_tables(spark, accounts, operations, gap=timedelta(minutes=1)):
    """Tables from (id, opening, overdraft) and from (account, kind, amount, receiver) in order."""
    timed = [
        (number, datetime(2024, 1, 1) + number * gap, *operation)
        for number, operation in enumerate(operations)
    ]
    return table_from_rows(spark, accounts, ACCOUNTS_SCHEMA), table_from_rows(
        spark, timed, TRANSACTIONS_SCHEMA
    )


def collect_as_dicts(*tables):
    return [[row.asDict() for row in table.collect()] for table in tables]


def get_transaction_decisions(accounts, transactions):
    decided = ledger.replay_deposits_and_withdrawals(
        accounts, transactions, keep=["txn_id"]
    )
    return decided.select("txn_id", "account_id", "accepted", "balance")


def test_the_overdraft_is_usable_to_the_cent_and_a_refusal_blocks_nothing(spark):
    amounts = [Decimal("1500.01"), 1500, Decimal("0.01")]
    tables = create_ledger_tables(
        spark, [(1, 1000, 500)], [(1, "withdrawal", amount, None) for amount in amounts]
    )
    assert to_multiset(get_transaction_decisions(*tables)) == to_multiset(
        [(0, 1, False, 1000), (1, 1, True, -500), (2, 1, False, -500)]
    )


@pytest.mark.parametrize("deposit_share", [0.3, 0.5, 0.8])
def test_sliced_accounts_replay_exactly_even_if_all_times_tie(
    spark, at_scale, deposit_share
):
    draw = random.Random(deposit_share)
    operations = [
        (
            draw.choice([1, 1, 1, 2, 99, draw.randrange(20)]),
            "deposit" if draw.random() < deposit_share else "withdrawal",
            Decimal(draw.randrange(1, 20_000)) / 100,
            None,
        )
        for _ in range(1_500)
    ]
    tables = create_ledger_tables(
        spark,
        [(key, 50 - 10 * key, key % 3 * 20) for key in range(15)],
        operations,
        gap=timedelta(0),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert to_multiset(get_transaction_decisions(*tables)) == to_multiset(
            brute_force.replay_transactions(*collect_as_dicts(*tables))
        )


def test_account_ids_may_differ_in_width_between_the_tables(spark, at_scale):
    accounts, transactions = create_ledger_tables(
        spark, [(1, 100, 0)], [(1, "withdrawal", 1, None)] * 300
    )
    narrow = accounts.withColumn("account_id", accounts.account_id.cast("int"))
    assert to_multiset(get_transaction_decisions(narrow, transactions)) == to_multiset(
        brute_force.replay_transactions(*collect_as_dicts(accounts, transactions))
    )


@pytest.mark.parametrize("slice_rows", ["20", "25000"])
def test_an_account_that_is_always_funded_never_reaches_python(
    spark, monkeypatch, slice_rows
):
    def only_account_two(function):
        def guarded(batches):
            batches = list(batches)
            assert all(set(batch["account_id"].to_pylist()) == {2} for batch in batches)
            return function(batches)

        return guarded

    # The workers must get the unpatched functions, which they can only import by name.
    for name in ("_decide", "_walk_packs"):
        original = partial(
            lambda name, batches: getattr(import_module(guarded_replay.__name__), name)(
                batches
            ),
            name,
        )
        monkeypatch.setattr(guarded_replay, name, only_account_two(original))
    operations = [
        (account, kind, 10, None)
        for kind in ("withdrawal", "withdrawal", "deposit")
        for account in (1, 2)
    ]
    tables = create_ledger_tables(
        spark, [(1, 1000, 10), (2, 15, None)], operations * 100
    )
    with settings(spark, {"spark.tablemill.minSliceRows": slice_rows}):
        assert to_multiset(get_transaction_decisions(*tables)) == to_multiset(
            brute_force.replay_transactions(*collect_as_dicts(*tables))
        )


def test_settlement_of_typical_tables(spark):
    folder = get_data_folder("sf0.01")
    expected = brute_force.settle_accounts(
        read_rows(folder, "bank_accounts"), read_rows(folder, "bank_transactions")
    )
    assert to_multiset(ledger.ledger_guarded_transfers(spark, folder)) == to_multiset(
        expected
    )


def test_settlement_with_a_sliced_account_that_sends_and_receives(
    spark, at_scale, awkward_folder
):
    tables = read_rows(awkward_folder, "bank_accounts"), read_rows(
        awkward_folder, "bank_transactions"
    )
    with settings(spark, {"spark.tablemill.minSliceRows": "50"}):
        assert to_multiset(
            ledger.ledger_guarded_transfers(spark, awkward_folder)
        ) == to_multiset(brute_force.settle_accounts(*tables))


def test_a_long_chain_of_dependent_refusals_is_settled(spark):
    # Money that does not exist is passed along a ring, so each refusal shows only after the one before.
    operations = [(step % 7, "transfer", 100, (step + 1) % 7) for step in range(200)]
    operations.insert(150, (3, "deposit", 100, None))
    tables = create_ledger_tables(
        spark, [(key, 1, None) for key in range(7)], operations
    )
    assert to_multiset(settle_transactions(*tables)) == to_multiset(
        brute_force.settle_accounts(*collect_as_dicts(*tables))
    )


def test_a_chain_among_typical_tables_is_swept_without_the_unrelated_accounts(
    spark, monkeypatch
):
    chain = range(10**15, 10**15 + 11)
    passed_on = [(key, "transfer", 5, key + 1) for key in chain[:-1]]
    new_accounts, links = create_ledger_tables(
        spark, [(key, 0, None) for key in chain], passed_on
    )
    added = {
        "bank_accounts": new_accounts,
        "bank_transactions": links.withColumn("txn_id", -1 - links.txn_id),
    }
    accounts, transactions = (
        load_table(spark, get_data_folder("sf0.001"), name)
        .select(rows.columns)
        .union(rows)
        for name, rows in added.items()
    )
    swept, sweep = [], settlement._corrections

    def watched(openings, legs, history):
        swept.append({row.account_id for row in legs.collect()})
        return sweep(openings, legs, history)

    monkeypatch.setattr(settlement, "_corrections", watched)
    assert to_multiset(settle_transactions(accounts, transactions)) == to_multiset(
        brute_force.settle_accounts(*collect_as_dicts(accounts, transactions))
    )
    assert swept[-4:] == [{chain[7]}, {chain[8]}, {chain[9]}, set()]


@pytest.mark.parametrize("count", [1_000, 3_000])
def test_a_longer_log_is_replayed_in_more_tasks_and_not_in_larger_ones(spark, count):
    operations = [
        (number % 499, "withdrawal" if number % 3 else "deposit", 7, None)
        for number in range(count)
    ]
    tables = create_ledger_tables(
        spark, [(key, key % 50, 0) for key in range(499)], operations
    )
    with settings(spark, {TASK_ROWS_SETTING: "150"}):
        decided = (
            get_transaction_decisions(*tables)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in decided) == to_multiset(
        brute_force.replay_transactions(*collect_as_dicts(*tables))
    )
    assert max(to_multiset(row[-1:] for row in decided).values()) < 300
