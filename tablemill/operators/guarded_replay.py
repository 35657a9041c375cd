"""Replay account movements in order, rejecting any debit that exceeds the available funds.

A window sum computes optimistic balances, assuming no debit is rejected. Rejections only increase the balance, so any
debit covered by the optimistic balance is accepted, and that balance is exact up to an account's first shortfall.
After that, a debit with a shortfall is accepted only if the total of earlier rejected debits covers the shortfall.
That total is computed by looping over only the debits with a shortfall.

High-volume accounts are split into slices that are processed in parallel once their opening balances are known.
If a slice's opening funds cover all its debits, the next opening balance is its own plus its net change. Only slices
with a shortfall need sequential processing: one task scans a bounded run of slices, whose debits are batched into
arrays, and iterates over only the debit batches that contain a rejection.
"""

import logging
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablemill.operators.money import (
    AMOUNT_TYPE,
    BALANCE_TYPE,
    cents_to_balance_array,
    to_cents,
)
from tablemill.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from tablemill.scratch import checkpoint_to_scratch, written
from tablemill.sources.tables import table_from_rows

log = logging.getLogger(__name__)

STRETCH_ROWS_SETTING = "spark.tablemill.stretchRows"
_STRETCH_ROWS = 2_000_000
_PACK_ROWS = 64

_OPENING_SCHEMA = f"account_id bigint, {SLICE_COLUMN} int, opening {BALANCE_TYPE}, overdraft {BALANCE_TYPE}"
_OpeningEntry = tuple[int, int, Decimal, Decimal]


def replay_movements(
    accounts: DataFrame,
    movements: DataFrame,
    window: SlicedWindow,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Accept or reject each movement. Credits are always accepted; debits require ``amount <= balance + overdraft``.

    ``accounts`` has a unique ``account_id``, an ``opening`` balance and an ``overdraft`` limit (null means zero).
    ``movements`` has an ``account_id`` and a signed ``delta``, and is ordered by ``window``, which is keyed
    by ``account_id``. Movements for unknown accounts are dropped.

    Returns ``account_id``, ``delta``, the ``keep`` columns, ``accepted`` and the ``balance`` after each movement.
    """
    overdraft = F.zeroifnull("overdraft").cast(BALANCE_TYPE).alias("overdraft")
    openings = accounts.select(
        "account_id", F.col("opening").cast(BALANCE_TYPE), overdraft
    )
    movements = movements.filter(F.col("account_id").isNotNull()).withColumn(
        "delta", F.col("delta").cast(AMOUNT_TYPE)
    )

    # Union each opening balance in as the account's first entry to avoid a join on the skewed account id.
    entries = movements.unionByName(openings, allowMissingColumns=True).withColumn(
        SLICE_COLUMN, F.lit(0)
    )
    if window.cut_count:
        split_entries = _build_split_account_entries(
            openings.filter(window.is_split), movements.filter(window.is_split), window
        )
        entries = entries.filter(~window.is_split).unionByName(
            split_entries, allowMissingColumns=True
        )

    output_columns = ["account_id", "delta", *keep]
    optimistic = _compute_optimistic_balances(entries, window).select(
        *output_columns, "balance", "shortfall", "shortfalls"
    )
    funded = optimistic.filter("shortfalls = 0").select(
        *output_columns, F.lit(True).alias("accepted"), "balance"
    )
    schema = f"{optimistic.schema.toDDL()}, accepted boolean, saved {BALANCE_TYPE}"
    rechecked = optimistic.filter("shortfalls > 0").mapInArrow(_decide, schema)
    return funded.union(
        rechecked.select(
            *output_columns,
            "accepted",
            (F.col("balance") + F.col("saved")).cast(BALANCE_TYPE),
        )
    )


def compute_closing_balances(
    accounts: DataFrame, replayed: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Return each account's closing ``balance`` and the number of its movements matching each condition."""
    balance_changes = replayed.withColumn(
        "change", F.when(F.col("accepted"), F.col("delta"))
    )
    openings = accounts.select("account_id", F.col("opening").alias("change"))
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    per_account = balance_changes.unionByName(
        openings, allowMissingColumns=True
    ).groupBy("account_id")
    return per_account.agg(F.sum("change").cast(BALANCE_TYPE).alias("balance"), *counts)


def _compute_optimistic_balances(entries: DataFrame, window: SlicedWindow) -> DataFrame:
    """Return sorted movements with their optimistic ``balance``, debit ``shortfall`` and running shortfall count."""
    slice_window = Window.partitionBy("account_id", SLICE_COLUMN).orderBy(
        F.isnull("opening"), *window.order
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    shortfall = -(F.col("balance") + F.col("overdraft")).cast(BALANCE_TYPE)
    aggregates = {
        "balance": F.sum(F.coalesce("opening", "delta")),
        "overdraft": F.max("overdraft"),
    }
    return (
        window.spread(entries)
        .withColumns(
            {
                name: agg.over(running_window).cast(BALANCE_TYPE)
                for name, agg in aggregates.items()
            }
        )
        .withColumn(
            "shortfall", F.when((F.col("delta") < 0) & (shortfall > 0), shortfall)
        )
        .withColumn("shortfalls", F.count("shortfall").over(running_window))
        .filter(F.col("opening").isNull() & F.col("overdraft").isNotNull())
    )


def _decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append ``accepted`` and ``saved``, the running total of rejected debits.

    Expects sorted movements, starting at the first shortfall of each account slice.
    """
    rejected_total = 0
    for batch in batches:
        has_shortfall = batch["shortfall"].is_valid().to_numpy(zero_copy_only=False)
        ordinals, shortfalls, deltas = batch.select(
            ["shortfalls", "shortfall", "delta"]
        ).filter(has_shortfall)
        accepted_flags = [True]
        rejected_totals = [rejected_total]
        for ordinal, shortfall, delta in zip(
            ordinals.to_numpy().tolist(), to_cents(shortfalls), to_cents(deltas)
        ):
            if ordinal == 1:
                rejected_total = 0
            accepted_flags.append(rejected_total >= shortfall)
            if rejected_total < shortfall:
                rejected_total -= delta
            rejected_totals.append(rejected_total)
        last_shortfall_idx = np.cumsum(has_shortfall)
        result = batch.append_column(
            "accepted",
            pa.array(np.array(accepted_flags)[last_shortfall_idx] | ~has_shortfall),
        )
        yield result.append_column(
            "saved", cents_to_balance_array(rejected_totals).take(last_shortfall_idx)
        )


def _build_split_account_entries(
    openings: DataFrame, movements: DataFrame, window: SlicedWindow
) -> DataFrame:
    """Return the sliced movements of split accounts, plus an opening entry for each slice.

    There is at most one split account per slice boundary, which bounds the rows collected to the driver.
    """
    accounts = openings.collect()
    if not accounts:
        return movements.limit(0)
    sliced = checkpoint_to_scratch(window.with_slices(movements))
    slice_openings = _compute_slice_openings(accounts, _batch_debits(sliced, window))
    return sliced.unionByName(
        table_from_rows(sliced.sparkSession, slice_openings, _OPENING_SCHEMA),
        allowMissingColumns=True,
    )


def _batch_debits(sliced: DataFrame, window: SlicedWindow) -> DataFrame:
    """Group each slice's ``debits`` into numbered batches, written partitioned by slice for partition pruning.

    Each debit has its ``delta`` and ``spent``, the slice's cumulative net outflow including that debit.
    ``needed`` is the maximum ``spent`` in the batch.
    """
    running_window = (
        Window.partitionBy("account_id", SLICE_COLUMN)
        .orderBy(*window.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = window.spread(sliced).withColumns(
        {
            "turn": F.row_number().over(running_window),
            "spent": -F.sum("delta").over(running_window).cast(BALANCE_TYPE),
        }
    )
    is_debit = F.col("delta") < 0
    debit_batches = numbered.groupBy(
        "account_id", SLICE_COLUMN, F.floor(F.col("turn") / _PACK_ROWS).alias("pack")
    ).agg(
        F.sort_array(
            F.collect_list(F.when(is_debit, F.struct("turn", "spent", "delta")))
        ).alias("debits"),
        F.count("*").alias("movements"),
        F.sum("delta").alias("net"),
        F.max(F.when(is_debit, F.col("spent"))).alias("needed"),
    )
    return written(debit_batches, partition_by=[SLICE_COLUMN])


def _compute_slice_openings(
    accounts: Sequence[Row], debit_batches: DataFrame
) -> Iterator[_OpeningEntry]:
    """Yield the exact opening entry for each slice of the split accounts (at most two slices per boundary)."""
    aggregates = (
        F.sum("movements").alias("movements"),
        F.sum("net").alias("net"),
        F.max("needed").alias("needed"),
    )
    summaries = sorted(
        debit_batches.groupBy("account_id", SLICE_COLUMN).agg(*aggregates).collect()
    )
    pending = defaultdict(deque)
    for summary in summaries:
        pending[summary.account_id].append(summary)
    balances = {account.account_id: account.opening for account in accounts}
    overdrafts = {account.account_id: account.overdraft for account in accounts}
    scan_limit = int(
        debit_batches.sparkSession.conf.get(STRETCH_ROWS_SETTING, str(_STRETCH_ROWS))
    )
    scanned_count = 0

    while any(pending[account] for account in balances):
        optimistic_openings, slices_to_scan = [], []
        for account, overdraft in overdrafts.items():
            slices, queued_rows = pending[account], 0
            while slices and queued_rows < scan_limit:
                summary = slices.popleft()
                optimistic_openings.append(
                    (account, summary[SLICE_COLUMN], balances[account], overdraft)
                )
                # The last slice is never scanned because its closing balance is not needed.
                if (
                    slices
                    and summary.needed is not None
                    and summary.needed > balances[account] + overdraft
                ):
                    slices_to_scan.append(optimistic_openings[-1])
                    queued_rows += summary.movements
                balances[account] += summary.net
        results, rejected_totals = _compute_refused_totals(
            debit_batches, slices_to_scan
        ), dict.fromkeys(balances, 0)
        for account, slice_id, opening, overdraft in optimistic_openings:
            yield account, slice_id, opening + rejected_totals[account], overdraft
            if result := results.get((account, slice_id)):
                rejected_totals[account], scanned_count = (
                    result.saved,
                    scanned_count + result.walked,
                )
        balances = {
            account: balance + rejected_totals[account]
            for account, balance in balances.items()
        }
    log.info(
        "Walked %d of the %d movements of split accounts in sequence",
        scanned_count,
        sum(s.movements for s in summaries),
    )


def _compute_refused_totals(
    debit_batches: DataFrame, slices: Sequence[_OpeningEntry]
) -> dict[tuple[int, int], Row]:
    """Return the cumulative rejected amount (``saved``) at the end of each slice that has a rejection.

    The opening balances in ``slices`` are optimistic: they assume no rejections within these slices.
    """
    if not slices:
        return {}
    openings = F.broadcast(
        table_from_rows(debit_batches.sparkSession, slices, _OPENING_SCHEMA)
    )
    slice_ids = {slice_id for _, slice_id, _, _ in slices}
    joined = debit_batches.filter(F.col(SLICE_COLUMN).isin(slice_ids)).join(
        openings, ["account_id", SLICE_COLUMN]
    )
    underfunded = joined.withColumn(
        "funds", (F.col("opening") + F.col("overdraft")).cast(BALANCE_TYPE)
    ).filter("needed > funds")
    ordered = underfunded.repartition("account_id").sortWithinPartitions(
        "account_id", SLICE_COLUMN, "pack"
    )
    results = ordered.mapInArrow(
        _walk_packs,
        f"account_id bigint, {SLICE_COLUMN} bigint, saved {BALANCE_TYPE}, walked bigint",
    )
    return {
        (result.account_id, result[SLICE_COLUMN]): result
        for result in results.collect()
    }


def _walk_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rejected_by_account = defaultdict(int)
    rejected_by_slice = {}
    scanned_counts = defaultdict(int)
    for batch in batches:
        slice_keys = zip(
            batch["account_id"].to_pylist(), batch[SLICE_COLUMN].to_pylist()
        )
        debits = list(zip(*map(to_cents, batch["debits"].values.flatten()[1:])))
        amounts = to_cents(batch["funds"]), to_cents(batch["needed"])
        for key, funds, needed, (start, end) in zip(
            slice_keys, *amounts, pairwise(batch["debits"].offsets.to_pylist())
        ):
            if needed > (available := funds + rejected_by_account[key[0]]):
                for spent, delta in debits[start:end]:
                    if spent > available:
                        available -= delta
                rejected_by_account[key[0]] = rejected_by_slice[key] = available - funds
                scanned_counts[key] += end - start
    if rejected_by_slice:
        account_ids, slice_ids = zip(*rejected_by_slice)
        columns = (
            account_ids,
            slice_ids,
            cents_to_balance_array(list(rejected_by_slice.values())),
            list(scanned_counts.values()),
        )
        yield pa.record_batch(
            dict(zip(["account_id", SLICE_COLUMN, "saved", "walked"], columns))
        )
