"""Maintain account balances from a stream of deposits and withdrawals, enforcing overdraft limits.

The table contains every registered account, so each batch looks up its accounts there and never reads the source
accounts table. Rows are additive deltas: an account's opening balance, followed by the net change from each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemill.operators.guarded_replay import replay_movements
from tablemill.operators.money import AMOUNT_TYPE, BALANCE_TYPE
from tablemill.operators.settlement import get_deposits_and_withdrawals
from tablemill.operators.sliced_window import SlicedWindow
from tablemill.scratch import scratch_scope, written
from tablemill.session import estimate_size_bytes
from tablemill.streaming.batches import (
    Pace,
    create_file_stream_reader,
    start_batch_writer,
)
from tablemill.streaming.keyed_table import KeyedTable

TRANSACTION_SCHEMA = f"txn_id bigint, account_id bigint, kind string, amount {AMOUNT_TYPE}, received_at timestamp_ntz"
ARRIVAL_ORDER = ("received_at", "txn_id")

# An account's overdraft limit comes from the row with the highest revision.
_CHANGE_SCHEMA = f"account_id bigint, balance {BALANCE_TYPE}, accepted bigint, refused bigint, overdraft {AMOUNT_TYPE}, revision int"


def start_balance_stream(
    accounts_df: DataFrame,
    input_path: str,
    table_path: str,
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Register the accounts with ``register_accounts``, then start the stream with ``resume_balance_stream``."""
    register_accounts(accounts_df, table_path)
    return resume_balance_stream(
        accounts_df.sparkSession, input_path, table_path, trigger_config
    )


def register_accounts(accounts_df: DataFrame, table_path: str) -> None:
    """Upsert new accounts and changed overdraft limits. Must not be called while the stream is running.

    ``accounts_df`` may be a full snapshot or only new and changed rows. A changed ``opening`` balance is applied only
    if the account has no transactions yet. Accounts are never deleted.
    """
    table = _open_balances_table(accounts_df.sparkSession, table_path)
    updates_df = accounts_df.select(
        "account_id", "opening", F.col("overdraft").alias("granted")
    )
    has_no_transactions = F.zeroifnull("accepted") + F.zeroifnull("refused") == 0
    with table.look_up(updates_df) as existing_accounts:
        changes = (
            updates_df.join(existing_accounts.rows, "account_id", "left")
            .withColumn(
                "balance",
                F.when(
                    has_no_transactions, F.col("opening") - F.zeroifnull("balance")
                ).otherwise(0),
            )
            .filter("revision IS NULL OR balance <> 0 OR NOT granted <=> overdraft")
            .withColumns(
                {
                    "overdraft": F.col("granted"),
                    "revision": F.zeroifnull("revision") + 1,
                }
            )
            .withColumns({"accepted": F.lit(0), "refused": F.lit(0)})
        )
        if not (table.stored.version() and changes.isEmpty()):
            table.add(changes, size=estimate_size_bytes(accounts_df))


def resume_balance_stream(
    spark: SparkSession, input_path: str, table_path: str, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Maintain each registered account's balance and its counts of accepted and refused transactions in a table.

    ``input_path`` receives Parquet files of transactions. Within a batch they are applied in ``received_at`` order, and
    late files are applied on arrival. Transactions are deduplicated by ``txn_id`` without a watermark, so the stream
    keeps every ID in state, partitioned across the cluster by ID.

    Batches use ``replay_movements`` rather than a per-key stateful function, which would send all of a hot account's
    rows to a single task.
    """
    table = _open_balances_table(spark, table_path)
    if not table.stored.version():
        raise FileNotFoundError(f"No accounts were registered in {table_path}")
    transactions_df = (
        create_file_stream_reader(spark, trigger_config)
        .schema(TRANSACTION_SCHEMA)
        .parquet(input_path)
    )
    movements_df = get_deposits_and_withdrawals(
        transactions_df, ARRIVAL_ORDER
    ).dropDuplicates(["txn_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized_df = written(batch_df)
            balances_df = table.look_up(materialized_df).rows
            table.add(
                _compute_balance_changes(balances_df, materialized_df),
                batch_id,
                estimate_size_bytes(balances_df),
            )

    return start_batch_writer(movements_df, table.stored, write_batch, trigger_config)


def read_current_balances(
    spark: SparkSession, table_path: str, accounts_df: DataFrame | None = None
) -> DataFrame:
    """Read the latest balances and counts of accounts with transactions, optionally limited to ``accounts_df``."""
    table = _open_balances_table(spark, table_path)
    balances_df = (
        table.read() if accounts_df is None else table.look_up(accounts_df).rows
    )
    return balances_df.filter("accepted + refused > 0").drop("overdraft", "revision")


def _open_balances_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(
        spark, table_path, _CHANGE_SCHEMA, "account_id", _aggregate_balance_changes
    )


def _aggregate_balance_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("account_id").agg(
        F.sum("balance").cast(BALANCE_TYPE).alias("balance"),
        F.sum("accepted").alias("accepted"),
        F.sum("refused").alias("refused"),
        F.max_by("overdraft", "revision").alias("overdraft"),
        F.max("revision").alias("revision"),
    )


def _compute_balance_changes(
    balances_df: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Compute each account's net balance change and its counts of accepted and refused movements."""
    account_window = SlicedWindow.fit(movements_df, ["account_id"], ARRIVAL_ORDER)
    replayed_df = replay_movements(
        balances_df.withColumnRenamed("balance", "opening"),
        movements_df,
        account_window,
    )
    is_accepted = F.col("accepted")
    return replayed_df.groupBy("account_id").agg(
        F.sum(F.when(is_accepted, F.col("delta"))).alias("balance"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("refused"),
        *(F.lit(None).alias(name) for name in ("overdraft", "revision")),
    )
