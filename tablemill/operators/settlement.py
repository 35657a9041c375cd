"""Settle deposits, withdrawals and transfers across all accounts. A rejected transfer does not credit its receiver.

Transfers create dependencies between accounts: whether one is accepted depends on the transfers its sender received
earlier. Once the rejected transfers are known, each account can be replayed independently. They are found by
fixed-point iteration. The first iteration assumes that every transfer is credited and replays all senders in parallel.
Each later iteration replays only the receivers of transfers whose status changed, starting at the earliest change.
Every iteration corrects the earliest incorrect status, so once an iteration makes no changes, the result matches
a sequential replay of the whole log.

The number of corrections usually drops tenfold per iteration. A chain of dependent transfers takes one iteration per
transfer, but legs are bucketed and sorted by account, so each such iteration reads little more than the affected account.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.guarded_replay import (
    compute_closing_balances,
    replay_movements,
)
from tablemill.operators.joins import join_skewed
from tablemill.operators.sliced_window import SlicedWindow
from tablemill.scratch import ScratchTable, written
from tablemill.session import compute_bucket_count

log = logging.getLogger(__name__)

TRANSACTION_ORDER = ("made_at", "txn_id")
# Debits are negative, so ordering by delta puts a transfer's debit before its credit.
LEG_ORDER = (*TRANSACTION_ORDER, "delta")


def get_deposits_and_withdrawals(
    transactions: DataFrame, order: Sequence[str] = TRANSACTION_ORDER
) -> DataFrame:
    """Return deposits and withdrawals with a positive amount as signed ``delta`` rows, without deduplicating."""
    kind, amount = F.col("kind"), F.col("amount")
    delta = F.when(kind == "deposit", amount).otherwise(-amount).alias("delta")
    return transactions.filter(
        kind.isin("deposit", "withdrawal") & (amount > 0)
    ).select(*order, "account_id", delta)


def build_transaction_legs(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Expand transactions into deduplicated legs, one row per requested debit or credit.

    A deposit is a credit, a withdrawal is a debit, and a transfer between two known accounts is both. Each leg has
    ``txn_id``, ``made_at``, ``account_id``, a signed ``delta`` and, for transfers, ``to_account``.
    Transactions of other kinds or without a positive amount are dropped.
    """
    amount = F.col("amount")
    transfers = transactions.filter((F.col("kind") == "transfer") & (amount > 0))
    transfers = transfers.select(
        *TRANSACTION_ORDER, "account_id", "to_account", "amount"
    )
    for join_key in ("account_id", "to_account"):
        transfers = join_skewed(
            transfers,
            accounts.select(F.col("account_id").alias(join_key)),
            join_key,
            "semi",
        )
    debit = F.struct(F.col("account_id"), (-amount).alias("delta"))
    credit = F.struct(F.col("to_account").alias("account_id"), amount.alias("delta"))
    transfer_legs = transfers.select(
        *TRANSACTION_ORDER, F.inline(F.array(debit, credit)), "to_account"
    )
    return transfer_legs.unionByName(
        get_deposits_and_withdrawals(transactions), allowMissingColumns=True
    ).distinct()


def settle_transactions(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each account's final ``balance`` and its counts of ``refused_withdrawals`` and ``refused_transfers``.

    A withdrawal or transfer is accepted only if the sender's balance covers it. Overdraft limits are ignored.
    """
    openings = accounts.select("account_id", "opening")
    legs = written(build_transaction_legs(accounts, transactions))
    history = SlicedWindow.fit(legs, ["account_id"], LEG_ORDER)
    replayed = _replay_without_refused_credits(
        openings,
        _flag_matching_legs(
            legs, _find_refused_transactions(openings, legs, history), "was_refused"
        ),
        history,
    )
    is_rejected = ~F.col("accepted")
    is_transfer = F.col("to_account").isNotNull()
    return compute_closing_balances(
        openings,
        replayed,
        refused_withdrawals=is_rejected & ~is_transfer,
        refused_transfers=is_rejected & is_transfer,
    )


def _flag_matching_legs(
    legs: DataFrame, transactions: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` marking the legs of ``transactions``, which must be unique by ``txn_id``."""
    return legs.join(
        transactions.select("txn_id", F.lit(True).alias(name)), "txn_id", "left"
    ).fillna({name: False})


def _replay_without_refused_credits(
    openings: DataFrame, legs: DataFrame, history: SlicedWindow
) -> DataFrame:
    """Replay accounts, excluding the credit legs of transfers flagged ``was_refused``. All debits are re-evaluated."""
    eligible_legs = legs.filter(~F.col("was_refused") | (F.col("delta") < 0))
    keep_columns = [*TRANSACTION_ORDER, "to_account", "was_refused"]
    return replay_movements(
        openings.withColumn("overdraft", F.lit(0)), eligible_legs, history, keep_columns
    )


def _corrections(
    openings: DataFrame, legs: DataFrame, history: SlicedWindow
) -> DataFrame:
    """Return the transactions whose debit changes between accepted and rejected when replayed."""
    replayed = _replay_without_refused_credits(openings, legs, history)
    return replayed.filter(F.col("accepted") == F.col("was_refused")).select(
        *TRANSACTION_ORDER, "to_account"
    )


def _find_refused_transactions(
    openings: DataFrame, legs: DataFrame, history: SlicedWindow
) -> DataFrame:
    """Return the ``txn_id`` of every rejected transfer, and of rejected withdrawals that precede an outgoing transfer."""
    outgoing = legs.filter(F.col("to_account").isNotNull() & (F.col("delta") < 0))
    last_outgoing = outgoing.groupBy("account_id").agg(
        F.max("made_at").alias("last_sent")
    )
    # Legs after an account's last outgoing transfer cannot affect any other account.
    relevant_legs = written(
        join_skewed(legs, last_outgoing, "account_id")
        .filter("made_at <= last_sent")
        .drop("last_sent")
    )
    initial_rejections = written(
        _corrections(
            openings, relevant_legs.withColumn("was_refused", F.lit(False)), history
        )
    )
    num_buckets = compute_bucket_count(relevant_legs)

    def get_bucket(account_id: Column) -> Column:
        return F.pmod(F.xxhash64(account_id.cast("bigint")), F.lit(num_buckets))

    def write_changes(changes: DataFrame) -> ScratchTable:
        receiver = F.when(F.col("fresh"), F.col("to_account"))
        affected_buckets = F.collect_set(
            F.when(receiver.isNotNull(), get_bucket(receiver))
        )
        return ScratchTable(
            changes,
            count=F.count(receiver),
            buckets=affected_buckets,
            low=F.min(receiver),
            high=F.max(receiver),
        )

    # Store each opening balance as a leg with a null timestamp, so it precedes every transaction.
    opening_legs = openings.select(
        "account_id",
        F.col("opening").alias("delta"),
        F.lit(False).alias("refused_at_first"),
    )
    entries = _flag_matching_legs(
        relevant_legs, initial_rejections, "refused_at_first"
    ).unionByName(opening_legs, allowMissingColumns=True)
    bucketed = entries.withColumn("bucket", get_bucket(F.col("account_id"))).hint(
        "rebalance", "bucket"
    )
    by_account = written(
        bucketed.sortWithinPartitions("bucket", "account_id"), partition_by=["bucket"]
    )

    # "flipped" marks a status that differs from the first iteration; "fresh" marks one changed by the latest iteration.
    changes = write_changes(
        initial_rejections.withColumns({"flipped": F.lit(False), "fresh": F.lit(True)})
    )
    while (stats := changes.totals)["count"]:
        log.info("A sweep corrected %d transfers", stats["count"])
        pruning_filter = F.col("bucket").isin(*stats["buckets"]) & F.col(
            "account_id"
        ).between(stats["low"], stats["high"])
        previous_changes, changes = changes, write_changes(
            _propagate_changes(by_account.filter(pruning_filter), changes.rows, history)
        )
        previous_changes.drop()
    candidate_ids = initial_rejections.select("txn_id").union(
        changes.rows.filter("flipped").select("txn_id")
    )
    return candidate_ids.groupBy("txn_id").count().filter("count = 1")


def _propagate_changes(
    entries: DataFrame, changes: DataFrame, history: SlicedWindow
) -> DataFrame:
    """Replay each receiver of a ``fresh`` change, starting at its earliest one, and return the updated changes."""
    new_changes = changes.filter("fresh")
    flipped = changes.filter("flipped")
    affected_accounts = new_changes.groupBy(
        F.col("to_account").alias("account_id")
    ).agg(F.min("made_at").alias("since"))
    legs = _flag_matching_legs(
        join_skewed(entries, affected_accounts, "account_id"), flipped, "flipped"
    )
    legs = legs.withColumn("was_refused", F.col("refused_at_first") != F.col("flipped"))
    needs_replay = (F.col("made_at") >= F.col("since")).eqNullSafe(True)
    openings = (
        legs.filter(~needs_replay & ~F.col("was_refused"))
        .groupBy("account_id")
        .agg(F.sum("delta").alias("opening"))
    )
    corrections = _corrections(openings, legs.filter(needs_replay), history)
    status_flips = corrections.withColumn("fresh", F.lit(True)).union(
        flipped.select(*corrections.columns, F.lit(False))
    )
    return status_flips.groupBy(corrections.columns).agg(
        (F.count("*") == 1).alias("flipped"), F.bool_or("fresh").alias("fresh")
    )
