"""Bulk lookups and changes on the library's user table, driven by its request log.

Jobs that modify the table persist it in ``table_path``, initialized from ``library_users``. Each change commits
one new version of a ``StoredTable``, so a failed job leaves the table unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators import changes, request_log
from tablemill.operators.cleaning import check_primary_key
from tablemill.operators.joins import join_skewed
from tablemill.operators.request_log import REQUEST_ORDER
from tablemill.operators.sets import union_with_counts
from tablemill.scratch import checkpoint_to_scratch, scratch_path
from tablemill.sources.database import Database
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import load_table

_RECEIPT_SCHEMA = "request_id bigint, user_id bigint"


def _load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "library_users")


def _load_requests(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load the requests of the given kinds, including redeliveries, which are exact duplicates."""
    requests = load_table(spark, data_dir, "user_requests")
    return requests.filter(F.col("kind").isin(*kinds)).select(
        *REQUEST_ORDER, "username", "email"
    )


def _open_users_table(
    spark: SparkSession, data_dir: str, table_path: str | None
) -> StoredTable:
    return StoredTable(
        spark, table_path or scratch_path(spark, "users"), _load_users(spark, data_dir)
    )


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest registered user for each requested username, flagging usernames with no match."""
    return changes.lookup_first_match(
        _load_users(spark, data_dir),
        _load_requests(spark, data_dir, "get"),
        "username",
        ["user_id"],
    )


LOOKUP_USERS_SQL = """
    SELECT username, user_id IS NOT NULL AS found, user_id, email
    FROM (SELECT DISTINCT username FROM user_requests WHERE kind = 'get' AND username IS NOT NULL)
    LEFT JOIN library_users USING (username)
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id) = 1
"""


def union_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered and newly requested usernames with their occurrence counts."""
    return union_with_counts(
        [_load_users(spark, data_dir), _load_requests(spark, data_dir, "add")],
        "username",
    )


UNION_USERNAMES_SQL = """
    SELECT username, count(*) AS occurrences
    FROM (SELECT username FROM library_users UNION ALL SELECT username FROM user_requests WHERE kind = 'add')
    GROUP BY 1
"""


def insert_returning_ids(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Insert the requested users with sequential ids, in request order, and return the ids.

    The job is idempotent: a request processed by an earlier run is skipped and keeps its id.
    """
    table = _open_users_table(spark, data_dir, table_path)
    requests = _load_requests(spark, data_dir, "add").distinct()
    processed = table.receipts(_RECEIPT_SCHEMA)
    new_users = changes.assign_sequential_ids(
        table.read(),
        requests.join(processed, "request_id", "anti"),
        "user_id",
        REQUEST_ORDER,
    )
    table.append(
        new_users.select("user_id", "username", "email"),
        receipts=new_users.select(processed.columns),
    )
    return new_users.unionByName(requests.join(processed, "request_id")).select(
        "request_id", "user_id", "username", "email"
    )


INSERT_RETURNING_IDS_SQL = """
    SELECT request_id,
           (SELECT coalesce(max(user_id), 0) FROM library_users) + row_number() OVER (ORDER BY made_at, request_id)
               AS user_id,
           username, email
    FROM (SELECT DISTINCT * FROM user_requests WHERE kind = 'add')
"""


def insert_unique_keys(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Insert requested users into a table whose primary key is the username, and report each request's outcome.

    The table is initialized with the earliest user for each username.
    """
    first_users = changes.get_first_per_key(
        _load_users(spark, data_dir), "username", ["user_id"], ["email"]
    )
    path = table_path or scratch_path(spark, "unique-users")
    table = StoredTable(
        spark, path, first_users, check=partial(check_primary_key, key="username")
    )
    requests = checkpoint_to_scratch(_load_requests(spark, data_dir, "add").distinct())
    outcomes = checkpoint_to_scratch(
        changes.add_insert_outcomes(table.read(), requests, "username", REQUEST_ORDER)
    )
    table.append(
        outcomes.filter(F.col("outcome") == "inserted").select("username", "email")
    )
    return outcomes.select("request_id", "username", "outcome")


INSERT_UNIQUE_KEYS_SQL = """
    SELECT request_id, username,
           CASE WHEN username IS NULL THEN 'null_key'
                WHEN username IN (SELECT username FROM library_users) THEN 'exists'
                WHEN row_number() OVER (PARTITION BY username ORDER BY made_at, request_id) > 1 THEN 'repeated'
                ELSE 'inserted' END AS outcome
    FROM (SELECT DISTINCT * FROM user_requests WHERE kind = 'add')
"""


def update_user_emails(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Update all rows of each username with the email from its latest update request, and flag the matched rows."""
    table = _open_users_table(spark, data_dir, table_path)
    latest = changes.get_last_per_key(
        _load_requests(spark, data_dir, "update"), "username", REQUEST_ORDER, ["email"]
    )
    return table.replace(
        changes.update_matching(table.read(), latest, "username"), notes=["matched"]
    )


_LATEST_EMAILS_SQL = """
    SELECT username, email FROM user_requests WHERE kind IN ({kinds}) AND username IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY made_at DESC, request_id DESC) = 1
"""

UPDATE_USER_EMAILS_SQL = f"""
    SELECT user_id, u.username, if(r.username IS NULL, u.email, r.email) AS email, r.username IS NOT NULL AS matched
    FROM library_users u LEFT JOIN ({_LATEST_EMAILS_SQL.format(kinds="'update'")}) r ON u.username = r.username
"""


def upsert_user_emails(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert each username's latest requested email: update its rows if any exist, otherwise insert a new user."""
    table = _open_users_table(spark, data_dir, table_path)
    latest = changes.get_last_per_key(
        _load_requests(spark, data_dir, "add", "update"),
        "username",
        REQUEST_ORDER,
        ["email"],
    )
    merged = changes.upsert(
        table.read(), checkpoint_to_scratch(latest), "username", "user_id"
    )
    return table.replace(merged, notes=["outcome"]).drop("user_id")


UPSERT_USER_EMAILS_SQL = f"""
    SELECT coalesce(u.username, r.username) AS username, if(r.username IS NULL, u.email, r.email) AS email,
           CASE WHEN user_id IS NULL THEN 'inserted' WHEN r.username IS NULL THEN 'unchanged' ELSE 'updated' END
               AS outcome
    FROM library_users u FULL JOIN ({_LATEST_EMAILS_SQL.format(kinds="'add', 'update'")}) r ON u.username = r.username
"""


def delete_users(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Delete all rows of every username with a delete request, and return the remaining users."""
    table = _open_users_table(spark, data_dir, table_path)
    return table.replace(
        changes.delete_matching(
            table.read(), _load_requests(spark, data_dir, "delete"), "username"
        )
    )


DELETE_USERS_SQL = """
    SELECT * FROM library_users ANTI JOIN (SELECT * FROM user_requests WHERE kind = 'delete') USING (username)
"""


def delete_first_match(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Delete only the earliest remaining row of a username per delete request, and return the remaining users.

    The job is idempotent: a request processed by an earlier run is skipped.
    """
    table = _open_users_table(spark, data_dir, table_path)
    requests = (
        _load_requests(spark, data_dir, "delete")
        .select("request_id", "username")
        .distinct()
    )
    new_requests = checkpoint_to_scratch(
        requests.join(table.receipts(_RECEIPT_SCHEMA), "request_id", "anti")
    )
    remaining_users = changes.delete_earliest(
        table.read(), new_requests, "username", ["user_id"]
    )
    return table.replace(remaining_users, receipts=new_requests.select("request_id"))


DELETE_FIRST_MATCH_SQL = """
    SELECT * FROM library_users u
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id)
        > (SELECT count(DISTINCT request_id) FROM user_requests r WHERE kind = 'delete' AND r.username = u.username)
"""


def apply_user_changes_to_database(
    database: Database, table: str, requests: DataFrame
) -> DataFrame:
    """Atomically apply update and delete requests to a user table in a database, and return the resulting rows.

    Usernames are matched exactly in Spark, regardless of the database's collation. Rows are then changed by ``user_id``.
    An update never restores a deleted user, so only the latest update of a username that is never deleted matters.
    """
    spark, kind = requests.sparkSession, F.col("kind")
    user_id = database.column_names(spark, table, ["user_id"])["user_id"]
    existing_users = checkpoint_to_scratch(
        database.read_table(spark, table, user_id).select("user_id", "username")
    )
    deletes = join_skewed(
        existing_users,
        requests.filter(kind == "delete").select("username").distinct(),
        "username",
        "semi",
    )
    latest = changes.get_last_per_key(
        requests.filter(kind == "update"), "username", REQUEST_ORDER, ["email"]
    )
    updates = join_skewed(existing_users, latest, "username").select("user_id", "email")
    database.change(
        table,
        "user_id",
        deletes=checkpoint_to_scratch(deletes),
        updates=checkpoint_to_scratch(updates),
    )
    return database.read_table(spark, table, user_id).select(
        "user_id", "username", "email"
    )


def user_requests_merge(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Merge the full request log into the stored users, in request order.

    The table is persisted as user state (see ``request_log``), which makes reruns idempotent.
    """
    path = table_path or scratch_path(spark, "user-state")
    table = StoredTable(
        spark, path, request_log.build_initial_state(_load_users(spark, data_dir))
    )
    effective_changes = request_log.get_effective_changes(
        load_table(spark, data_dir, "user_requests")
    )
    return request_log.get_active_users(
        table.replace(request_log.merge_changes(table.read(), effective_changes))
    )


_TURNS_SQL = """
    log AS (SELECT *, row_number() OVER (ORDER BY made_at, request_id) AS turn
            FROM (SELECT DISTINCT * FROM user_requests)),
    lives AS (
        SELECT *, coalesce((SELECT min(turn) FROM log
                            WHERE kind = 'delete' AND log.username = born.username AND turn > since), 1e18) AS until
        FROM (SELECT 'existing' AS origin, user_id AS row_id, username, email, 0 AS since FROM library_users
              UNION ALL
              SELECT 'added', request_id, username, email, turn FROM log
              WHERE kind = 'add' AND username IS NOT NULL) born)
"""

USER_REQUESTS_MERGE_SQL = f"""
    WITH {_TURNS_SQL}
    SELECT origin, row_id, l.username, if(u.turn IS NULL, l.email, u.email) AS email
    FROM lives l LEFT JOIN log u ON u.kind = 'update' AND u.username = l.username AND u.turn > since
    WHERE until = 1e18
    QUALIFY row_number() OVER (PARTITION BY origin, row_id ORDER BY u.turn DESC) = 1
"""


def user_requests_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every lookup in the request log against the user table as of the time of the request."""
    return request_log.resolve_lookups(
        _load_users(spark, data_dir), load_table(spark, data_dir, "user_requests")
    )


USER_REQUESTS_ANSWERS_SQL = f"""
    WITH {_TURNS_SQL},
    oldest AS (
        SELECT request_id, g.username, turn, since, l.email
        FROM log g LEFT JOIN lives l ON l.username = g.username AND since < turn AND turn < until
        WHERE kind = 'get' QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY since, row_id) = 1)
    SELECT o.request_id, o.username, since IS NOT NULL AS found, if(u.turn IS NULL, o.email, u.email) AS email
    FROM oldest o
    LEFT JOIN log u ON u.kind = 'update' AND u.username = o.username AND since < u.turn AND u.turn < o.turn
    QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY u.turn DESC) = 1
"""
