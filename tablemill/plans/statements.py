"""Monthly account statements, and their restatement when transactions arrive late."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.statement_book import (
    LogStats,
    StatementBook,
    first_closing_date,
)
from tablemill.plans.ledger import GUARDED_WALK_SQL
from tablemill.scratch import ScratchTable, scratch_path
from tablemill.sources.tables import load_table

_LOG_COLUMNS = ("txn_id", "account_id", "kind", "amount", "made_at", "received_at")


def ledger_monthly_statement(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Close the overdraft-checked ledger month by month, persist the statements and return the current ones.

    The month of ``before`` and later months stay open. A rerun on the same ``table_path`` processes new transactions
    incrementally, including those in months that have since been closed and archived.
    """
    store = StatementBook(spark, table_path or scratch_path(spark, "statements"))
    accounts, transactions = (
        load_table(spark, data_dir, name)
        for name in ("bank_accounts", "bank_transactions")
    )
    store.close_months(accounts, transactions, before)
    return store.current()


_FIGURES_SQL = """
    arg_min(balance - if(accepted, delta, 0), step)::DECIMAL(28,2) AS opening_balance,
    sum(if(kind = 'deposit', amount, 0))::DECIMAL(28,2) AS deposited,
    sum(if(kind = 'withdrawal' AND accepted, amount, 0))::DECIMAL(28,2) AS withdrawn,
    count(*) FILTER (NOT accepted) AS refused, arg_max(balance, step) AS closing_balance
"""

LEDGER_MONTHLY_STATEMENT_SQL = f"""
    {GUARDED_WALK_SQL.format(time_column="made_at")}
    SELECT account_id, date_trunc('month', made_at)::DATE AS month_start, {_FIGURES_SQL}
    FROM walk JOIN steps USING (account_id, step) GROUP BY 1, 2
"""


def ledger_restated_months(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    closings_per_run: int = 6,
) -> DataFrame:
    """Return every issued statement, flagged as ``restated`` if late-arriving transactions revised its month.

    The input is the regular log plus the late transactions whose ids are not in it. Closings are computed and persisted
    in batches, each from the rows received up to that point. With a ``table_path``, the job resumes after the last one.
    """
    accounts, regular_txns, late_txns = (
        load_table(spark, data_dir, name)
        for name in ("bank_accounts", "bank_transactions", "bank_late_transactions")
    )
    store = StatementBook(spark, table_path or scratch_path(spark, "statements"))
    late_only = (
        late_txns.select(*_LOG_COLUMNS)
        .distinct()
        .join(regular_txns.select("txn_id").distinct(), "txn_id", "anti")
    )
    with ScratchTable(late_only) as late_table:
        backfill_statements(
            store,
            accounts,
            regular_txns.select(*_LOG_COLUMNS).union(late_table.rows),
            closings_per_run,
        )
    return store.issued()


def backfill_statements(
    store: StatementBook,
    accounts: DataFrame,
    txn_log: DataFrame,
    closings_per_run: int = 6,
) -> None:
    """Run all monthly closings needed to cover the transaction log, persisting each batch before the next starts.

    Log statistics are computed once, and each batch skips the rows that earlier batches have processed.
    """
    last_closing = store.last_closing() or date.min
    closings = (
        txn_log.groupBy(first_closing_date().alias("day"))
        .agg(*LogStats.aggregates())
        .collect()
    )
    due_dates = sorted(
        closing.day for closing in closings if closing.day > last_closing
    )
    earliest = min(
        (closing.earliest for closing in closings if closing.earliest), default=None
    )
    log_stats = LogStats(sum(closing.rows for closing in closings), earliest)
    pending = txn_log
    for cutoff in due_dates[closings_per_run - 1 : -1 : closings_per_run]:
        is_received = F.col("received_at") < cutoff
        store.close_as_received(
            accounts, pending.filter(is_received), cutoff, log_stats
        )
        # The journal cannot identify a row with a null id or timestamp, so such rows stay pending.
        is_processed = (
            is_received & (F.col("made_at") < cutoff) & F.col("txn_id").isNotNull()
        )
        pending = txn_log.filter(~is_processed.eqNullSafe(True))
    store.close_as_received(accounts, pending, extent=log_stats)


LEDGER_RESTATED_MONTHS_SQL = f"""
    WITH RECURSIVE kept AS (
        SELECT *, (date_trunc('month', greatest(made_at, received_at)) + INTERVAL 1 MONTH)::DATE AS due
        FROM (FROM bank_transactions UNION FROM bank_late_transactions ANTI JOIN bank_transactions USING (txn_id))
        WHERE kind IN ('deposit', 'withdrawal') AND amount > 0),
    closings AS (SELECT DISTINCT account_id, due AS stated_on FROM kept),
    steps AS MATERIALIZED (
        SELECT *, if(kind = 'deposit', amount, -amount) AS delta,
               row_number() OVER (PARTITION BY account_id, stated_on ORDER BY made_at, txn_id) AS step
        FROM kept JOIN closings USING (account_id) WHERE due <= stated_on),
    walk AS (
        SELECT account_id, stated_on, 0::BIGINT AS step, coalesce(overdraft, 0) AS overdraft, true AS accepted,
               opening::DECIMAL(28,2) AS balance
        FROM bank_accounts JOIN closings USING (account_id)
        UNION ALL
        SELECT account_id, stated_on, s.step, overdraft, delta > 0 OR amount <= balance + overdraft,
               if(delta > 0 OR amount <= balance + overdraft, balance + delta, balance)::DECIMAL(28,2)
        FROM (SELECT * REPLACE (step + 1 AS step) FROM walk) JOIN steps s USING (account_id, stated_on, step)),
    stated AS (
        SELECT account_id, date_trunc('month', made_at)::DATE AS month_start, stated_on, {_FIGURES_SQL}
        FROM walk JOIN steps USING (account_id, stated_on, step) GROUP BY 1, 2, 3)
    SELECT account_id, month_start, stated_on, row_number() OVER in_turn > 1 AS restated,
           opening_balance, deposited, withdrawn, refused, closing_balance
    FROM (SELECT *, [opening_balance, deposited, withdrawn, refused, closing_balance] AS figures FROM stated)
    WINDOW in_turn AS (PARTITION BY account_id, month_start ORDER BY stated_on)
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER in_turn
"""
