"""Account balances and interest computed from the bank's log of transaction requests.

The log contains duplicate records and rows with invalid kinds, amounts or accounts. It can be heavily skewed
toward one account, so all order-dependent operations use ``SlicedWindow``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions import dates
from tablemill.functions.numeric import percent_of
from tablemill.functions.rules import recode
from tablemill.operators.guarded_replay import (
    compute_closing_balances,
    replay_movements,
)
from tablemill.operators.joins import join_skewed
from tablemill.operators.money import BALANCE_TYPE
from tablemill.operators.sets import compute_subset_difference
from tablemill.operators.settlement import (
    LEG_ORDER,
    TRANSACTION_ORDER,
    get_deposits_and_withdrawals,
    build_transaction_legs,
    settle_transactions,
)
from tablemill.operators.sliced_window import SlicedWindow
from tablemill.scratch import checkpoint_to_scratch
from tablemill.sources.tables import load_table, table_from_columns


def _load_bank_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "bank_accounts"), load_table(
        spark, data_dir, "bank_transactions"
    )


def add_running_balances(
    accounts: DataFrame, entries: DataFrame, delta: Column, window: SlicedWindow
) -> DataFrame:
    """Add the running ``balance`` and the account's ``overdraft`` limit to each entry, without enforcing the limit.

    Opening balances are unioned in as each account's first entry, which avoids a join on the skewed account id.
    Entries for unknown accounts have no opening entry and are dropped.
    """
    opening_entries = accounts.select(
        "account_id", "opening", F.coalesce("overdraft", F.lit(0)).alias("granted")
    )
    balances = window.running(
        entries.unionByName(opening_entries, allowMissingColumns=True),
        sums={"balance": F.coalesce("opening", delta)},
        previous={"overdraft": F.col("granted")},
    )
    matched_entries = balances.filter(F.col("overdraft").isNotNull())
    return matched_entries.select(
        *entries.columns, F.col("balance").cast(BALANCE_TYPE), "overdraft"
    )


def replay_deposits_and_withdrawals(
    accounts: DataFrame, transactions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and replay each account's deposits and withdrawals in event-time order; see ``replay_movements``."""
    movements = get_deposits_and_withdrawals(transactions)
    window = SlicedWindow.fit(movements, ["account_id"], TRANSACTION_ORDER)
    return replay_movements(accounts, movements.distinct(), window, keep)


def ledger_running_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's opening balance plus its cumulative deposits. Non-positive deposits count as zero."""
    accounts, transactions = _load_bank_tables(spark, data_dir)
    deposits = transactions.filter(F.col("kind") == "deposit").select(
        *TRANSACTION_ORDER, "account_id", "amount"
    )
    window = SlicedWindow.fit(deposits, ["account_id"], TRANSACTION_ORDER)
    credit_amount = F.when(F.col("amount") > 0, F.col("amount"))
    balances = add_running_balances(
        accounts, deposits.distinct(), credit_amount, window
    )
    return balances.select("txn_id", "account_id", "amount", "balance")


LEDGER_RUNNING_DEPOSITS_SQL = """
    SELECT txn_id, account_id, amount,
           (opening + sum(greatest(amount, 0)) OVER (PARTITION BY account_id ORDER BY made_at, txn_id))::DECIMAL(28,2)
               AS balance
    FROM (SELECT DISTINCT * FROM bank_transactions WHERE kind = 'deposit') JOIN bank_accounts USING (account_id)
"""


def ledger_post_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every debit and credit with its account's running balance. Overdrafts are flagged, not rejected."""
    accounts, transactions = _load_bank_tables(spark, data_dir)
    legs = checkpoint_to_scratch(
        build_transaction_legs(accounts, transactions).drop("to_account")
    )
    window = SlicedWindow.fit(legs, ["account_id"], LEG_ORDER)
    return add_running_balances(accounts, legs, F.col("delta"), window).select(
        "txn_id",
        F.when(F.col("delta") < 0, "debit").otherwise("credit").alias("leg"),
        "account_id",
        "delta",
        "balance",
        (F.col("balance") + F.col("overdraft") < 0).alias("overdrawn"),
    )


LEDGER_POST_TRANSFERS_SQL = """
    WITH kept AS (
        SELECT DISTINCT * FROM bank_transactions SEMI JOIN bank_accounts USING (account_id)
        WHERE amount > 0 AND (kind IN ('deposit', 'withdrawal')
                              OR (kind = 'transfer' AND to_account IN (SELECT account_id FROM bank_accounts)))),
    legs AS (
        SELECT txn_id, made_at, 'debit' AS leg, account_id, -amount AS delta FROM kept WHERE kind <> 'deposit'
        UNION ALL
        SELECT txn_id, made_at, 'credit', if(kind = 'deposit', account_id, to_account), amount
        FROM kept WHERE kind <> 'withdrawal')
    SELECT txn_id, leg, account_id, delta,
           (opening + sum(delta) OVER (PARTITION BY account_id ORDER BY made_at, txn_id, leg DESC))::DECIMAL(28,2)
               AS balance,
           balance + coalesce(overdraft, 0) < 0 AS overdrawn
    FROM legs JOIN bank_accounts USING (account_id)
"""


def ledger_guarded_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each deposit and withdrawal is accepted under the overdraft limit, and the resulting balance."""
    replayed = replay_deposits_and_withdrawals(
        *_load_bank_tables(spark, data_dir), keep=["txn_id"]
    )
    return replayed.select("txn_id", "account_id", "accepted", "balance")


GUARDED_WALK_SQL = """
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, if(kind = 'deposit', amount, -amount) AS delta,
               row_number() OVER (PARTITION BY account_id ORDER BY {time_column}, txn_id) AS step
        FROM (SELECT DISTINCT * FROM bank_transactions WHERE kind IN ('deposit', 'withdrawal') AND amount > 0)),
    walk AS (
        SELECT account_id, 0::BIGINT AS step, coalesce(overdraft, 0) AS overdraft, true AS accepted,
               opening::DECIMAL(28,2) AS balance
        FROM bank_accounts
        UNION ALL
        SELECT w.account_id, s.step, overdraft, delta > 0 OR amount <= balance + overdraft,
               if(delta > 0 OR amount <= balance + overdraft, balance + delta, balance)::DECIMAL(28,2)
        FROM walk w JOIN steps s ON s.account_id = w.account_id AND s.step = w.step + 1)
"""
_WALK_AS_MADE_SQL = GUARDED_WALK_SQL.format(time_column="made_at")

LEDGER_GUARDED_REPLAY_SQL = f"""
    {_WALK_AS_MADE_SQL}
    SELECT txn_id, account_id, accepted, balance FROM walk JOIN steps USING (account_id, step)
"""


def ledger_guarded_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's closing balance and rejections. Transfers with insufficient funds are never credited."""
    return settle_transactions(*_load_bank_tables(spark, data_dir))


def savings_interest(
    spark: SparkSession, data_dir: str, percent: int | str = 5
) -> DataFrame:
    """Compute each savings account's balance after deposits and withdrawals, and the interest on that balance."""
    accounts, transactions = _load_bank_tables(spark, data_dir)
    savings = accounts.filter(F.col("account_type") == "savings")
    projected_txns = transactions.select(
        *TRANSACTION_ORDER, "account_id", "kind", "amount"
    )
    savings_txns = join_skewed(
        projected_txns, savings.select("account_id"), "account_id", "semi"
    )
    balance = F.col("balance")
    return (
        compute_closing_balances(
            savings, replay_deposits_and_withdrawals(savings, savings_txns)
        )
        .withColumn("interest", percent_of(balance, percent).cast(BALANCE_TYPE))
        .withColumn("new_balance", (balance + F.col("interest")).cast(BALANCE_TYPE))
    )


SAVINGS_INTEREST_SQL = f"""
    {_WALK_AS_MADE_SQL}
    SELECT *, round(balance * 0.05, 2)::DECIMAL(28,2) AS interest, (balance + interest)::DECIMAL(28,2) AS new_balance
    FROM (SELECT account_id, arg_max(balance, step) AS balance
          FROM walk JOIN bank_accounts USING (account_id) WHERE account_type = 'savings' GROUP BY 1)
"""


def payee_set_remainder(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Check if each account's recent payees are a subset of its earlier ones and, if so, list those not paid again."""
    transfers = load_table(spark, data_dir, "bank_transactions").filter(
        "kind = 'transfer' AND to_account IS NOT NULL"
    )
    is_recent = F.col("made_at") >= F.lit(since.isoformat()).cast("timestamp_ntz")
    return compute_subset_difference(transfers, "account_id", "to_account", is_recent)


PAYEE_SET_REMAINDER_SQL = """
    SELECT account_id, bool_and(allowed) AS is_subset,
           if(is_subset, coalesce(list(to_account ORDER BY to_account) FILTER (NOT used), []), NULL) AS remaining
    FROM (SELECT account_id, to_account, min(made_at) < '2024-07-01' AS allowed, max(made_at) >= '2024-07-01' AS used
          FROM bank_transactions WHERE kind = 'transfer' AND to_account IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1
"""


def recode_transaction_kinds(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = ("deposit", "withdrawal", "transfer"),
    labels: Sequence[str] = ("credit", "debit", "internal"),
) -> DataFrame:
    """Map each record's kind from ``codes`` to the corresponding ``labels``. Unmapped kinds become 'invalid'."""
    label = recode(F.col("kind"), codes, labels, default="invalid")
    return load_table(spark, data_dir, "bank_transactions").select(
        "txn_id", "kind", label.alias("kind_label")
    )


RECODE_TRANSACTION_KINDS_SQL = """
    SELECT txn_id, kind,
           CASE kind WHEN 'deposit' THEN 'credit' WHEN 'withdrawal' THEN 'debit' WHEN 'transfer' THEN 'internal'
                     ELSE 'invalid' END AS kind_label
    FROM bank_transactions
"""


def requested_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and net amount of requested transactions per flow: into, out of or within the bank.

    A small inline lookup table maps each kind to its flow and sign. Unmapped kinds have a null flow.
    """
    flow_lookup = table_from_columns(
        spark,
        {
            "kind": ["deposit", "withdrawal", "transfer"],
            "flow": ["in", "out", "within"],
            "sign": [1, -1, 0],
        },
    )
    transactions = (
        load_table(spark, data_dir, "bank_transactions")
        .select("txn_id", "kind", "amount")
        .distinct()
    )
    per_kind = transactions.groupBy("kind").agg(
        F.count("*").alias("requests"), F.sum("amount").alias("total")
    )
    net_amount = F.sum(F.col("total") * F.col("sign")).cast(BALANCE_TYPE)
    per_flow = per_kind.join(flow_lookup, "kind", "left").groupBy("flow")
    return per_flow.agg(
        F.sum("requests").alias("transaction_count"), net_amount.alias("net_amount")
    )


REQUESTED_FLOW_TOTALS_SQL = """
    SELECT flow, count(*) AS transaction_count, sum(amount::DECIMAL(28,2) * sign)::DECIMAL(28,2) AS net_amount
    FROM (SELECT DISTINCT * FROM bank_transactions)
    LEFT JOIN (VALUES ('deposit', 'in', 1), ('withdrawal', 'out', -1), ('transfer', 'within', 0)) f(kind, flow, sign)
        USING (kind)
    GROUP BY flow
"""


def duration_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's time of day, its arrival delay, and their sum, which does not wrap at 24 hours."""
    made_at = F.col("made_at")
    received_at = F.col("received_at")
    start, elapsed = F.col("start"), F.col("elapsed")
    end = F.when(elapsed >= 0, start + elapsed)
    return (
        load_table(spark, data_dir, "bank_transactions")
        .select(
            "txn_id",
            dates.seconds_of_day(made_at),
            dates.seconds_between(made_at, received_at),
        )
        .toDF("txn_id", "start", "elapsed")
        .distinct()
        .select(
            "txn_id",
            dates.format_seconds(start).alias("start_time"),
            dates.format_seconds(elapsed).alias("duration"),
            end.alias("end_seconds"),
            dates.format_seconds(end).alias("end_time"),
        )
    )


_CLOCK_SQL = "printf('%02d:%02d:%02d', {0} // 3600, {0} // 60 % 60, {0} % 60)"

DURATION_ARITHMETIC_SQL = f"""
    WITH seconds AS (
        SELECT DISTINCT txn_id, date_diff('second', date_trunc('day', made_at), made_at) AS start,
               date_diff('second', made_at, received_at) AS gap, if(gap >= 0, gap, NULL) AS elapsed
        FROM bank_transactions)
    SELECT txn_id, {_CLOCK_SQL.format("start")} AS start_time, {_CLOCK_SQL.format("elapsed")} AS duration,
           start + elapsed AS end_seconds, {_CLOCK_SQL.format("end_seconds")} AS end_time
    FROM seconds
"""
