"""Test the request log's merged table and responses against a sequential replay of the requests."""

import pytest

from tablemill.plans import users
from tests import brute_force
from tests.awkward_tables import read_rows
from tests.support import to_multiset, settings


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_merge_and_responses_match_sequential_replay(
    spark, at_scale, awkward_folder, adaptive
):
    input_tables = read_rows(awkward_folder, "library_users"), read_rows(
        awkward_folder, "user_requests"
    )
    expected_users, expected_responses = brute_force.apply_requests(*input_tables)
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert to_multiset(
            users.user_requests_merge(spark, awkward_folder)
        ) == to_multiset(expected_users)
        assert to_multiset(
            users.user_requests_answers(spark, awkward_folder)
        ) == to_multiset(expected_responses)
