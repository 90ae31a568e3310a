"""Test that the visit operators return the same results on the skew-handling path for hot hosts."""

import pytest

from footfall.operators import visits
from footfall.plans import navigation_sql
from footfall.plans.navigation import SIGNUP_STEPS
from footfall.sources.tables import ACCESS_LOG
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

PARAMETRIZE_HOT_KEY_THRESHOLD = pytest.mark.parametrize("busy_rows", [1, 50])
CLICK_SCHEMA = "host string, request_time bigint, line_id bigint, path string"


@pytest.fixture(scope="module")
def clicks(spark, awkward):
    return visits.stage_clicks(ACCESS_LOG.read(spark, awkward))


@PARAMETRIZE_HOT_KEY_THRESHOLD
def test_visits_match_sql_with_hot_keys(clicks, awkward, busy_rows):
    result = visits.visits(clicks, busy_rows=busy_rows)
    assert_matches_sql(result, awkward, navigation_sql.VISIT_SESSIONS)


@PARAMETRIZE_HOT_KEY_THRESHOLD
def test_transitions_match_sql_with_hot_keys(clicks, awkward, busy_rows):
    result = visits.compute_transition_shares(
        visits.extract_transitions(clicks, busy_rows=busy_rows)
    )
    assert_matches_sql(result, awkward, navigation_sql.PATH_TRANSITIONS)


@PARAMETRIZE_HOT_KEY_THRESHOLD
def test_funnel_matches_sql_with_hot_keys(clicks, awkward, busy_rows):
    result = visits.compute_funnel(clicks, SIGNUP_STEPS, busy_rows=busy_rows)
    assert_matches_sql(result, awkward, navigation_sql.SIGNUP_FUNNEL)


def test_funnel_counts_only_steps_completed_in_order(spark):
    click_paths = ["abc", "axbxc", "cbabc", "acb", "bac", "cba", "bc"]
    rows = [
        (click_path, 0, i, path)
        for click_path in click_paths
        for i, path in enumerate(click_path)
    ]
    result = visits.compute_funnel(
        make_df(spark, rows, CLICK_SCHEMA), {step: step for step in "abc"}
    )
    assert collect_sorted_rows(result, "visits", "a", "b", "c") == [(7, 6, 4, 3)]
