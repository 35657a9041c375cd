"""Apply a log of add, get, update and delete requests to a users table without replaying it sequentially.

Requests take effect in order of ``made_at``, then ``request_id``. 'add' appends a row even if the username
exists, 'update' sets the email of all current rows with that username, and 'delete' removes them.

The result depends only on each username's latest delete and latest update: a row is kept if it was added after the
latest delete, and takes the latest update's email if it was added before that update. A *user state* therefore
holds the active rows plus those two markers per username. Merging requests into it is order-independent and
idempotent, so late-arriving requests, duplicates and restarts are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.changes import get_first_per_key
from tablemill.operators.joins import join_skewed
from tablemill.operators.sliced_window import SlicedWindow
from tablemill.scratch import checkpoint_to_scratch

REQUEST_ORDER = ("made_at", "request_id")
STATE_SCHEMA = (
    "kind string, username string, email string, made_at timestamp_ntz, row_id bigint"
)

_STATE_COLUMNS = ("kind", "username", "email", "made_at", "row_id")


def build_initial_state(users: DataFrame) -> DataFrame:
    """Build the initial user state. Its rows have a null ``made_at``, so they sort before every request."""
    initial_columns = {
        "kind": F.lit("add"),
        "made_at": F.lit(None).cast("timestamp_ntz"),
        "row_id": F.col("user_id"),
    }
    return users.withColumns(initial_columns).select(*_STATE_COLUMNS)


def _is_change_request() -> Column:
    return F.col("kind").isin("add", "update", "delete") & F.col("username").isNotNull()


def get_effective_changes(requests: DataFrame) -> DataFrame:
    """Return the requests that can modify the table, projected to the user state schema."""
    return (
        requests.filter(_is_change_request())
        .withColumnRenamed("request_id", "row_id")
        .select(*_STATE_COLUMNS)
    )


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the user state."""
    return merge_entries(state.unionByName(changes))


def merge_entries(entries: DataFrame) -> DataFrame:
    """Compact any combination of state rows and changes into a single user state."""
    kind = F.col("kind")
    sort_key = F.struct("made_at", "row_id")

    def get_latest(request_kind: str) -> Column:
        return F.max(
            F.when(
                kind == request_kind,
                F.struct(sort_key.alias("moment"), "email", "kind"),
            )
        ).alias(request_kind)

    latest = checkpoint_to_scratch(
        entries.filter(kind != "add")
        .groupBy("username")
        .agg(get_latest("update"), get_latest("delete"))
    )
    update, delete = F.col("update"), F.col("delete")
    active_rows = (
        join_skewed(entries.filter(kind == "add"), latest, "username", "left")
        .filter(delete.isNull() | (delete["moment"] < sort_key))
        .withColumn(
            "email",
            F.when(update["moment"] > sort_key, update["email"]).otherwise(
                F.col("email")
            ),
        )
        .select(*_STATE_COLUMNS)
        .distinct()
    )
    markers = latest.select(
        "username", F.inline(F.array_compact(F.array(update, delete)))
    )
    return active_rows.unionByName(
        markers.select("kind", "username", "email", "moment.*")
    )


def get_active_users(state: DataFrame) -> DataFrame:
    """Return the active users. ``row_id`` is the user id for 'existing' rows and the request id for 'added' rows."""
    origin = F.when(F.col("made_at").isNull(), "existing").otherwise("added")
    return state.filter(F.col("kind") == "add").select(
        origin.alias("origin"), "row_id", "username", "email"
    )


def resolve_lookups(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Return whether each 'get' request ``found`` its username, and the ``email`` of its oldest row at that time.

    A username exists if the latest add or delete before the lookup was an add. The oldest row's email comes
    from the latest update or from the add that created the username, whichever is later.
    """
    kind = F.col("kind")
    valid_requests = requests.filter(_is_change_request() | (kind == "get")).select(
        *REQUEST_ORDER, "kind", "username", "email"
    )
    oldest_rows = get_first_per_key(
        users, "username", ["user_id"], ["email"]
    ).withColumn("kind", F.lit("add"))
    events = checkpoint_to_scratch(
        valid_requests.distinct().unionByName(oldest_rows, allowMissingColumns=True)
    )

    window = SlicedWindow.fit(events, ["username"], REQUEST_ORDER)
    with_exists = window.running(
        events, previous={"exists": F.when(kind.isin("add", "delete"), kind == "add")}
    )
    found = F.coalesce("exists", F.lit(False))
    sets_email = (kind == "update") | ((kind == "add") & ~found)
    # Wrap the email in a struct to distinguish an email set to null from no change.
    with_email = window.running(
        with_exists, previous={"oldest": F.when(sets_email, F.struct("email"))}
    )
    return with_email.filter(kind == "get").select(
        "request_id",
        "username",
        found.alias("found"),
        F.when(found, F.col("oldest.email")).alias("email"),
    )
