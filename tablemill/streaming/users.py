"""Maintain a user table from a stream of add, update and delete requests, tolerating late and duplicate delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablemill.operators.joins import join_skewed
from tablemill.operators.request_log import (
    STATE_SCHEMA,
    get_effective_changes,
    build_initial_state,
    get_active_users,
    merge_entries,
)
from tablemill.streaming.batches import (
    Pace,
    create_file_stream_reader,
    start_batch_writer,
)
from tablemill.streaming.keyed_table import KeyedTable

REQUEST_SCHEMA = "request_id bigint, kind string, username string, email string, made_at timestamp_ntz"


def start_user_request_stream(
    users_df: DataFrame, input_path: str, table_path: str, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Merge the Parquet request files in ``input_path`` into a table initialized from ``users_df``.

    The merge is order-independent, so the stream needs no watermark and never drops late requests. For the same
    reason, a batch does not look up stored users. It appends its changes, which are visible immediately, and stored
    users are only rewritten by compaction once the accumulated changes have reached the same size.
    """
    table = _open_user_state_table(users_df.sparkSession, table_path)
    if not table.stored.folders():
        table.add(build_initial_state(users_df))
    requests_df = (
        create_file_stream_reader(users_df.sparkSession, trigger_config)
        .schema(REQUEST_SCHEMA)
        .parquet(input_path)
    )
    return start_batch_writer(
        get_effective_changes(requests_df), table.stored, table.add, trigger_config
    )


def read_current_users(
    users_df: DataFrame, table_path: str, usernames_df: DataFrame | None = None
) -> DataFrame:
    """Read the active users as of the last committed batch, optionally limited to ``usernames_df``.

    A lookup by username reads only a few Parquet pages. Falls back to ``users_df`` until the stream has started.
    """
    table = _open_user_state_table(users_df.sparkSession, table_path)
    if table.stored.folders():
        return get_active_users(
            table.read() if usernames_df is None else table.look_up(usernames_df).rows
        )
    if usernames_df is not None:
        users_df = join_skewed(
            users_df, usernames_df.select("username").distinct(), "username", "semi"
        )
    return get_active_users(build_initial_state(users_df))


def _open_user_state_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, STATE_SCHEMA, "username", merge_entries)
