"""Incremental monthly statements for accounts with overdraft limits, handling late-arriving data and log archival.

The store writes every issued statement and, in the same commit, a journal of the movements those statements cover.
A movement is new if its ID is not in the journal, regardless of its timestamps. An account with new movements is
replayed from the journal, starting at the earliest affected month, so the log need not retain rows that a closing has
already processed.

One run can process many closings. A closing with no late movements only appends a month, so an account is replayed
once per *version* (the ``edition`` column): a closing with late movements plus the on-time closings that follow it.
Versions are replayed in parallel, as if they were separate accounts.
"""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.operators.guarded_replay import replay_movements
from tablemill.operators.joins import join_skewed
from tablemill.operators.money import AMOUNT_TYPE, BALANCE_TYPE
from tablemill.operators.settlement import (
    TRANSACTION_ORDER,
    get_deposits_and_withdrawals,
)
from tablemill.operators.sliced_window import SlicedWindow
from tablemill.scratch import ScratchTable, scratch_scope, written
from tablemill.session import bounded_task_size
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import as_struct

STATEMENT_MEASURES = (
    "opening_balance",
    "deposited",
    "withdrawn",
    "refused",
    "closing_balance",
)

_ACCOUNT_MONTH_KEY = ("account_id", "month_start")
_JOURNAL_SCHEMA = f"txn_id bigint, account_id bigint, made_at timestamp_ntz, delta {AMOUNT_TYPE}, stated_on date"
# A late movement may leave all measures unchanged. Its month is then stored with the new count, but not issued.
_STATEMENT_SCHEMA = (
    f"account_id bigint, month_start date, stated_on date, restated boolean, opening_balance {BALANCE_TYPE}, "
    f"deposited {BALANCE_TYPE}, withdrawn {BALANCE_TYPE}, refused bigint, closing_balance {BALANCE_TYPE}, "
    "movements bigint, issued boolean, run bigint"
)


def truncate_to_month(timestamp_column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(F.col(timestamp_column).cast("date"), "month")


def first_closing_date() -> Column:
    """Return the first monthly closing date after a transaction was both made and received."""
    return F.add_months(
        F.greatest(truncate_to_month("made_at"), truncate_to_month("received_at")), 1
    )


class LogStats(NamedTuple):
    """A transaction log's row count, used to size a run's tasks, and its earliest ``made_at`` timestamp."""

    rows: int
    earliest: datetime | None

    @staticmethod
    def aggregates() -> tuple[Column, Column]:
        """Return the aggregate expressions that compute these statistics for all or part of a log."""
        return F.count("*").alias("rows"), F.min(
            F.col("made_at").cast("timestamp_ntz")
        ).alias("earliest")


class StatementBook:
    """Monthly statements stored at ``path``. Runs are atomic and idempotent.

    See ``replay_movements`` for ``accounts`` and ``get_deposits_and_withdrawals`` for ``transactions``. The
    transactions may be the full log or only the rows received since the last run. Transactions for unknown accounts
    are skipped until a run includes those accounts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable.open_or_create(spark, path, _STATEMENT_SCHEMA)

    def last_closing(self) -> date | None:
        """Return the latest closing date, or None if there has been no closing."""
        ordinal = self._table.last_batch()
        return date.fromordinal(ordinal) if ordinal > 0 else None

    def issued(self) -> DataFrame:
        """Return all issued statements, each with its ``stated_on`` date and whether it ``restated`` an earlier one."""
        return (
            self._table.read()
            .filter("issued")
            .select(*_ACCOUNT_MONTH_KEY, "stated_on", "restated", *STATEMENT_MEASURES)
        )

    def current(self, as_of: date | None = None) -> DataFrame:
        """Return the latest statement for each account and month, optionally as of the date ``as_of``."""
        stored = self._table.read()
        return _latest(
            stored.filter(F.col("stated_on") <= as_of) if as_of else stored
        ).select(*_ACCOUNT_MONTH_KEY, *STATEMENT_MEASURES)

    def journal(self) -> DataFrame:
        """Return all movements the statements cover. ``stated_on`` is the first closing that included each one."""
        return self._table.receipts(_JOURNAL_SCHEMA)

    def close_months(
        self, accounts: DataFrame, transactions: DataFrame, before: date | None = None
    ) -> None:
        """Update the statements with all transactions in the log. The month of ``before`` and later stay open."""
        movements = get_deposits_and_withdrawals(transactions)
        if before:
            movements = movements.filter(F.col("made_at") < before.replace(day=1))
        stated_on = F.greatest(
            F.add_months(truncate_to_month("made_at"), 1), F.lit(self.last_closing())
        )
        self._record(accounts, movements.withColumn("stated_on", stated_on))

    def close_as_received(
        self,
        accounts: DataFrame,
        transactions: DataFrame,
        through: date | None = None,
        extent: LogStats | None = None,
    ) -> None:
        """Process all closings due on or before ``through``, or by default until the whole log is covered.

        Each closing falls on the first of a month and covers transactions made and received before that date. A row
        that arrives after its closing was processed goes into the next one. The cost grows with the number of closings
        in a run that have late movements for the same account. Pass the source log's statistics as ``extent`` to avoid
        an extra scan of the transactions.
        """
        stated_on = F.greatest(
            first_closing_date(),
            F.add_months(F.lit(self.last_closing()).cast("date"), 1),
        )
        movements = get_deposits_and_withdrawals(
            transactions, (*TRANSACTION_ORDER, "received_at")
        ).withColumn("stated_on", stated_on)
        if through:
            movements = movements.filter(F.col("stated_on") <= through)
        self._record(accounts, movements, through and through.replace(day=1), extent)

    def _record(
        self,
        accounts: DataFrame,
        movements: DataFrame,
        closing: date | None = None,
        extent: LogStats | None = None,
    ) -> None:
        """Append new movements to the journal and store the statements they create or change."""
        stored = self._table.read()
        journal = self.journal()
        prev_closing = self.last_closing()
        extent = extent or LogStats(*movements.agg(*LogStats.aggregates()).first())
        incoming = movements.to(as_struct(_JOURNAL_SCHEMA))
        new_movements = _get_new_movements(
            accounts, incoming, journal if prev_closing else None, extent.earliest
        )
        aggs = {
            "since": F.min(truncate_to_month("made_at")),
            "last": F.max("stated_on"),
            "late": F.bool_or(_is_late_arriving()),
        }
        with scratch_scope(), bounded_task_size(self._table.spark, extent.rows):
            staged = ScratchTable(new_movements, **aggs)
            start_month = staged.totals["since"]
            latest_closing = max(
                filter(None, [prev_closing, closing, staged.totals["last"]]),
                default=None,
            )
            if start_month is None:
                if latest_closing != prev_closing:
                    self._table.append(stored.limit(0), latest_closing.toordinal())
                return
            if prev_closing or staged.totals["late"]:
                versions = written(_build_versions(accounts, staged.rows, stored))
                replay_table = ScratchTable(
                    _get_version_movements(
                        versions,
                        journal.filter(F.col("made_at") >= start_month),
                        staged.rows,
                    )
                )
                openings = versions.select(
                    F.col("edition").alias("account_id"), "opening", "overdraft"
                )
                recent = stored.filter(F.col("month_start") >= start_month).join(
                    versions.filter("until IS NULL"), "account_id"
                )
                version_movements, existing = replay_table.rows, _latest(
                    recent.filter("month_start >= since")
                )
            else:
                # On an initial load with no late movements, each account has exactly one version.
                version_columns = {
                    "account": F.col("account_id"),
                    "first": F.lit(start_month),
                }
                replay_table, version_movements, openings, existing = (
                    staged,
                    staged.rows.withColumns(version_columns),
                    accounts,
                    stored,
                )
            with replay_table.counted_from_footers() as df:
                window = SlicedWindow.fit(df, ["account_id"], TRANSACTION_ORDER)
            run_id = F.lit(self._table.version())
            statements = _build_statements(
                openings, version_movements, window, bool(prev_closing)
            ).withColumn("run", run_id)
            # Sort by time so that later runs can use data skipping on months they do not replay.
            entries = staged.rows.sortWithinPartitions("made_at")
            self._table.append(
                _get_changed_statements(existing, statements).select(stored.columns),
                latest_closing.toordinal(),
                entries,
            )


def _get_new_movements(
    accounts: DataFrame,
    incoming: DataFrame,
    journal: DataFrame | None,
    earliest: datetime | None,
) -> DataFrame:
    """Return unjournaled movements for known accounts, deduplicated by ``txn_id`` to their first delivery."""
    matched = join_skewed(incoming, accounts.select("account_id"), "account_id", "semi")
    movements = matched.groupBy("txn_id").agg(
        *(F.min(name).alias(name) for name in matched.drop("txn_id").columns)
    )
    if journal is None or earliest is None:
        return movements
    # Duplicates share the same made_at, so the journal only needs scanning from the log's earliest timestamp.
    # Pass the timestamp as a string to avoid time zone conversion.
    recent_journal = journal.filter(
        F.col("made_at") >= F.lit(earliest.isoformat()).cast("timestamp_ntz")
    )
    return movements.join(recent_journal, "txn_id", "anti")


def _is_late_arriving() -> Column:
    """Return whether a movement is stated later than the regular closing for its month."""
    return F.add_months(truncate_to_month("made_at"), 1) < F.col("stated_on")


def _latest(stored: DataFrame) -> DataFrame:
    latest_record = F.max(
        F.struct("run", "stated_on", *STATEMENT_MEASURES, "movements")
    )
    return (
        stored.groupBy(*_ACCOUNT_MONTH_KEY)
        .agg(latest_record.alias("newest"))
        .select(*_ACCOUNT_MONTH_KEY, "newest.*")
    )


def _build_versions(
    accounts: DataFrame, new_movements: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build versions with unique IDs, each valid from its ``first`` closing ``until`` the next version's.

    All versions of an account start at ``since``, its earliest month with new movements, using that month's
    ``opening`` balance.
    """
    late_closings = F.collect_set(F.when(_is_late_arriving(), F.col("stated_on")))
    start_dates = F.sort_array(
        F.array_union(late_closings, F.array(F.min("stated_on")))
    )
    affected_accounts = new_movements.groupBy("account_id").agg(
        F.min(truncate_to_month("made_at")).alias("since"), start_dates.alias("firsts")
    )
    prior_balances = (
        stored.join(affected_accounts, "account_id")
        .filter("month_start < since")
        .groupBy("account_id")
        .agg(
            F.max_by(
                "closing_balance", F.struct("month_start", "run", "stated_on")
            ).alias("carried")
        )
    )
    return (
        affected_accounts.join(prior_balances, "account_id", "left")
        .join(accounts.select("account_id", "opening", "overdraft"), "account_id")
        .withColumn("opening", F.coalesce("carried", "opening"))
        .select(
            "account_id",
            "since",
            "opening",
            "overdraft",
            "firsts",
            F.posexplode("firsts").alias("place", "first"),
        )
        .withColumns(
            {
                "until": F.get("firsts", F.col("place") + 1),
                "edition": F.monotonically_increasing_id(),
            }
        )
        .drop("firsts", "place")
    )


def _get_version_movements(
    versions: DataFrame, journal: DataFrame, new_movements: DataFrame
) -> DataFrame:
    """Return each version's movements, with the version ID in ``account_id`` and the real account ID in ``account``."""
    movements = journal.withColumn("journaled", F.lit(True)).unionByName(
        new_movements, allowMissingColumns=True
    )
    return (
        join_skewed(movements, versions.drop("opening", "overdraft"), "account_id")
        .filter("made_at >= since AND (until IS NULL OR stated_on < until)")
        .select(
            "edition", "account_id", "first", *TRANSACTION_ORDER, "delta", "journaled"
        )
        .withColumnsRenamed({"account_id": "account", "edition": "account_id"})
    )


def _build_statements(
    openings: DataFrame, movements: DataFrame, window: SlicedWindow, has_journal: bool
) -> DataFrame:
    """Build each version's statements, dated by the version's first closing that can cover their month."""
    delta = F.col("delta")
    accepted = F.col("accepted")
    # The replay's two branches share one scan and shuffle only if every column in `keep` is used downstream.
    flag_columns, journaled_count = (
        (["journaled"], F.count_if("journaled")) if has_journal else ([], F.lit(0))
    )
    return (
        replay_movements(
            openings,
            movements,
            window,
            keep=(*TRANSACTION_ORDER, "account", "first", *flag_columns),
        )
        .groupBy(
            F.col("account").alias("account_id"),
            "first",
            truncate_to_month("made_at").alias("month_start"),
        )
        .agg(
            F.sum(F.when(delta > 0, delta).otherwise(0)).alias("deposited"),
            F.sum(F.when((delta < 0) & accepted, -delta).otherwise(0)).alias(
                "withdrawn"
            ),
            F.count_if(~accepted).alias("refused"),
            F.max_by("balance", F.struct(*TRANSACTION_ORDER)).alias("closing_balance"),
            F.count("*").alias("movements"),
            journaled_count.alias("journaled"),
        )
        .withColumn(
            "opening_balance",
            F.col("closing_balance") - F.col("deposited") + F.col("withdrawn"),
        )
        .withColumn("stated_on", F.greatest("first", F.add_months("month_start", 1)))
    )


def _get_changed_statements(existing: DataFrame, statements: DataFrame) -> DataFrame:
    """Return statements that differ from their predecessors. Fails if previously journaled movements are missing."""
    window = Window.partitionBy(*_ACCOUNT_MONTH_KEY).orderBy("run", "stated_on")
    measures = F.struct(*STATEMENT_MEASURES)
    movement_count = F.col("movements")
    is_new = F.col("journaled").isNotNull()
    is_reconciled = is_new | F.lead("journaled").over(window).eqNullSafe(movement_count)
    error_message = F.format_string(
        "The journal lacks movements of account %s in the month of %s",
        "account_id",
        "day",
    )
    return (
        existing.unionByName(statements, allowMissingColumns=True)
        .withColumns(
            {
                "restated": F.row_number().over(window) > 1,
                "issued": ~measures.eqNullSafe(F.lag(measures).over(window)),
                "grown": movement_count > F.lag(movement_count).over(window),
                "is_backed": is_reconciled,
                "day": F.col("month_start").cast("string"),
            }
        )
        .filter(
            F.when(F.col("is_backed"), is_new & F.expr("issued OR grown")).otherwise(
                F.raise_error(error_message)
            )
        )
    )
