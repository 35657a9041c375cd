"""Test that writes to stored tables are atomic and that the jobs built on them are idempotent."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tablemill.operators.cleaning import check_primary_key
from tablemill.plans import users
from tablemill.plans.order_files import checked_batch_load
from tablemill.sources.stored_table import StoredTable
from tablemill.sources.tables import load_table, table_from_rows
from tests.support import to_multiset


def test_successive_writes_apply_in_order_and_preserve_earlier_snapshots(
    spark, tmp_path
):
    table = StoredTable(
        spark,
        str(tmp_path),
        table_from_rows(spark, [(1, "a")], "id bigint, name string"),
    )
    table.append(table_from_rows(spark, [("b", 2)], "name string, id int"))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    for row_id in (3, 4, 5):
        table.append(table_from_rows(spark, [(row_id, None)], "id bigint, name string"))
    assert to_multiset(snapshot_df) == to_multiset([(1, "a"), (2, "b")])
    assert to_multiset(StoredTable(spark, str(tmp_path)).read()) == to_multiset(
        [(2, "b"), (3, None), (4, None), (5, None)]
    )


@pytest.mark.parametrize("change", [StoredTable.append, StoredTable.replace])
def test_failed_and_rejected_writes_leave_table_unchanged(spark, tmp_path, change):
    table = StoredTable(
        spark, str(tmp_path), check=partial(check_primary_key, key="id")
    )
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="last row"):
        change(
            table,
            spark.range(10, 90).filter(
                F.assert_true(F.col("id") < 89, "last row").isNull()
            ),
        )
    for invalid_keys in ([7, 7], [None]):
        with pytest.raises(ValueError, match="unique and not null"):
            change(
                table,
                table_from_rows(spark, [(key,) for key in invalid_keys], "id bigint"),
            )
    assert to_multiset(table.read()) == to_multiset(spark.range(3))


def test_concurrent_write_conflict_is_detected(spark, tmp_path):
    def write_concurrently(_):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))

    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path), check=write_concurrently).replace(
            spark.range(2)
        )
    assert StoredTable(spark, str(tmp_path)).read().count() == 1


def test_missing_table_and_schema_mismatch_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="columns"):
        StoredTable.open_or_create(spark, str(tmp_path), "name string").append(
            spark.range(1)
        )


def test_inserted_users_are_stored_with_returned_ids(spark, awkward_folder, tmp_path):
    inserted_df = users.insert_returning_ids(spark, awkward_folder, str(tmp_path))
    original_df = load_table(spark, awkward_folder, "library_users")
    assert to_multiset(StoredTable(spark, str(tmp_path)).read()) == to_multiset(
        original_df
    ) + to_multiset(inserted_df.drop("request_id"))
    assert to_multiset(
        users.insert_returning_ids(spark, awkward_folder, str(tmp_path))
    ) == to_multiset(inserted_df)


def test_upsert_preserves_existing_ids_and_assigns_unused_ids_to_new_users(
    spark, awkward_folder, tmp_path
):
    outcomes_df = users.upsert_user_emails(spark, awkward_folder, str(tmp_path))
    stored_df = StoredTable(spark, str(tmp_path)).read()
    original_df = load_table(spark, awkward_folder, "library_users")
    check_primary_key(stored_df, "user_id")
    assert to_multiset(stored_df.drop("user_id")) == to_multiset(
        outcomes_df.drop("outcome")
    )
    assert to_multiset(original_df.drop("email")) < to_multiset(stored_df.drop("email"))


@pytest.mark.parametrize(
    "job",
    [
        users.insert_returning_ids,
        users.insert_unique_keys,
        users.update_user_emails,
        users.upsert_user_emails,
        users.delete_users,
        users.delete_first_match,
        users.user_requests_merge,
        checked_batch_load,
    ],
)
def test_job_is_idempotent(spark, awkward_folder, tmp_path, job):
    table = StoredTable(spark, str(tmp_path))
    job(spark, awkward_folder, table.path)
    first_run_rows = to_multiset(table.read())
    job(spark, awkward_folder, table.path)
    assert first_run_rows and to_multiset(table.read()) == first_run_rows
