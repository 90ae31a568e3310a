"""Check the physical plan properties that reports need to scale to very large logs."""

import re

import pytest

from footfall.models import next_path
from footfall.plans import actions, consumers, navigation, pages, traffic

SINGLE_PASS_REPORTS = [
    pages.daily_top_pages,
    pages.archived_batch_top_pages,
    pages.page_total_history,
    traffic.top_pages_per_folder,
    traffic.daily_trending_paths,
    traffic.traffic_rollup,
    traffic.top_failing_paths,
    traffic.heavy_hosts,
    traffic.approx_path_visitors,
    navigation.visit_sessions,
    navigation.signup_funnel,
    next_path.next_path_prediction,
    actions.registration_windows_event_time,
    actions.registration_clock_comparison,
    actions.section_top_pages,
    actions.user_retention,
    consumers.offset_ranges,
]
# These reports materialize a small intermediate result and join it with its own aggregate.
STAGED_REPORTS = [navigation.path_transitions, consumers.offset_ledger_audit]
NON_SCALABLE_PLAN_PATTERN = "Python|Pandas|Cartesian|NestedLoop|SinglePartition"


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("report", SINGLE_PASS_REPORTS)
def test_report_scans_once_and_avoids_non_scalable_operators(
    spark, awkward, final_plan, report
):
    plan = final_plan(report(spark, awkward))
    assert plan.count("FileScan") == 1
    assert not re.search(NON_SCALABLE_PLAN_PATTERN, plan)


@pytest.mark.parametrize("report", STAGED_REPORTS)
def test_staged_report_does_not_rescan_raw_table(spark, awkward, final_plan, report):
    result_df = report(spark, awkward)
    assert not any(awkward in file for file in result_df.inputFiles())
    assert not re.search(NON_SCALABLE_PLAN_PATTERN, final_plan(result_df))


def test_top_pages_uses_partial_aggregation_and_avoids_global_sort(
    spark, tmp_path, final_plan
):
    (tmp_path / "log").write_text(
        "".join(f'h "GET /{page} HTTP/1.1"\n' for page in "abc")
    )
    plan = final_plan(pages.file_top_pages(spark, str(tmp_path)))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, awkward, final_plan):
    plan = final_plan(pages.daily_top_pages(spark, awkward))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_page_history_windows_are_partitioned_by_block(spark, awkward, final_plan):
    plan = final_plan(pages.page_total_history(spark, awkward))
    partition_specs = re.findall(r"windowspecdefinition\(([^()]*), batch_start#", plan)
    assert partition_specs and all("_block" in spec for spec in partition_specs)


def test_each_line_is_split_only_once(spark, awkward, final_plan):
    assert final_plan(actions.user_retention(spark, awkward)).count("split(") == 1


def test_offset_reports_prune_line_column(spark, awkward, final_plan):
    for report in (consumers.offset_ranges, consumers.consumer_lag):
        assert "line#" not in final_plan(report(spark, awkward))
