"""Compare each report that has an exact result with its reference SQL query, run in DuckDB."""

import pytest

from footfall.models import path_sets, path_sets_sql
from footfall.plans import (
    actions,
    actions_sql,
    consumers,
    consumers_sql,
    loads,
    loads_sql,
    navigation,
    navigation_sql,
    pages,
    pages_sql,
    traffic,
    traffic_sql,
)
from footfall.sources.tables import ACCESS_LOG
from footfall.streaming import (
    audience,
    audience_sql,
    ingest,
    ingest_sql,
    page_history,
    page_history_sql,
    page_totals,
    page_totals_sql,
    page_windows,
    page_windows_sql,
    registrations,
    registrations_sql,
    signups,
    signups_sql,
    silences,
    silences_sql,
    takeover,
    takeover_sql,
)
from tests.support import assert_matches_sql

REPORTS = {
    pages.page_ranking: pages_sql.PAGE_RANKING,
    pages.daily_top_pages: pages_sql.DAILY_TOP_PAGES,
    pages.archived_batch_top_pages: pages_sql.ARCHIVED_BATCH_TOP_PAGES,
    pages.page_total_history: pages_sql.PAGE_TOTAL_HISTORY,
    pages.running_top_pages_by_batch: pages_sql.RUNNING_TOP_PAGES_BY_BATCH,
    page_windows.topic_batch_top_pages: page_windows_sql.BATCH_TOP_TWO,
    page_windows.topic_batch_top_pages_restart: page_windows_sql.BATCH_TOP_TEN,
    page_windows.batch_page_counts: page_windows_sql.BATCH_PAGE_COUNTS,
    page_windows.stream_sliding_top_pages: page_windows_sql.SLIDING_TOP_PAGES,
    page_totals.topic_running_top_pages: page_totals_sql.RUNNING_TOP_PAGES,
    page_totals.stream_page_totals: page_totals_sql.PAGE_TOTALS,
    page_totals.backfill_then_live_top_pages: page_totals_sql.BACKFILLED_TOP_PAGES,
    page_totals.stream_page_totals_expiring: page_totals_sql.EXPIRING_PAGE_TOTALS,
    registrations.socket_registration_windows: registrations_sql.SOCKET_WINDOWS,
    registrations.socket_registration_windows_by_token: registrations_sql.SOCKET_WINDOWS_BY_TOKEN,
    registrations.topic_registration_windows: registrations_sql.TOPIC_WINDOWS,
    registrations.topic_registration_windows_by_token: registrations_sql.TOPIC_WINDOWS_BY_TOKEN,
    registrations.topic_registration_windows_incremental: (
        registrations_sql.TOPIC_WINDOWS_FROM_FIRST
    ),
    registrations.stream_registration_spikes: registrations_sql.REGISTRATION_SPIKES,
    registrations.stream_registrations_with_late_rows: (
        registrations_sql.REGISTRATIONS_WITH_LATE_ROWS
    ),
    registrations.stream_hits_and_registrations: registrations_sql.HITS_AND_REGISTRATIONS,
    ingest.stream_topic_archive: ingest_sql.TOPIC_ARCHIVE,
    ingest.action_line_quarantine: ingest_sql.ACTION_QUARANTINE,
    ingest.stream_shared_topic_split: ingest_sql.SHARED_TOPIC_SPLIT,
    ingest.stream_action_dedup: ingest_sql.WITHOUT_RESENDS,
    audience.stream_section_windows: audience_sql.SECTION_WINDOWS,
    audience.stream_user_sessions: audience_sql.USER_SESSIONS,
    silences.stream_partition_silences: silences_sql.PARTITION_SILENCES,
    loads.page_hits: loads_sql.PAGE_HITS,
    loads.user_actions: loads_sql.USER_ACTIONS,
    loads.access_line_quarantine: loads_sql.ACCESS_LINE_QUARANTINE,
    loads.access_requests: loads_sql.ACCESS_REQUESTS,
    loads.daily_path_hits_upsert: loads_sql.DAILY_PATH_HITS,
    consumers.offset_ranges: consumers_sql.OFFSET_RANGES,
    consumers.unread_records: consumers_sql.UNREAD_RECORDS,
    consumers.commit_offsets: consumers_sql.COMMIT_OFFSETS,
    consumers.resume_page_totals: consumers_sql.RESUME_PAGE_TOTALS,
    consumers.replay_committed_batches: consumers_sql.REPLAY_COMMITTED_BATCHES,
    consumers.consumer_lag: consumers_sql.CONSUMER_LAG,
    consumers.offset_ledger_audit: consumers_sql.OFFSET_LEDGER_AUDIT,
    actions.action_tokens: actions_sql.ACTION_TOKENS,
    actions.registration_lines: actions_sql.REGISTRATION_LINES,
    actions.registration_windows_event_time: actions_sql.REGISTRATION_WINDOWS_EVENT_TIME,
    actions.daily_registration_summary: actions_sql.DAILY_REGISTRATION_SUMMARY,
    actions.section_top_pages: actions_sql.SECTION_TOP_PAGES,
    actions.user_retention: actions_sql.USER_RETENTION,
    actions.socket_topic_reconciliation: actions_sql.SOCKET_TOPIC_RECONCILIATION,
    actions.registration_clock_comparison: actions_sql.REGISTRATION_CLOCK_COMPARISON,
    actions.archived_registration_windows: actions_sql.ARCHIVED_REGISTRATION_WINDOWS,
    traffic.top_pages_per_folder: traffic_sql.TOP_PAGES_PER_FOLDER,
    traffic.daily_trending_paths: traffic_sql.DAILY_TRENDING_PATHS,
    traffic.traffic_rollup: traffic_sql.TRAFFIC_ROLLUP,
    traffic.top_failing_paths: traffic_sql.TOP_FAILING_PATHS,
    traffic.heavy_hosts: traffic_sql.HEAVY_HOSTS,
    navigation.visit_sessions: navigation_sql.VISIT_SESSIONS,
    navigation.path_transitions: navigation_sql.PATH_TRANSITIONS,
    navigation.signup_funnel: navigation_sql.SIGNUP_FUNNEL,
    navigation.path_importance: navigation_sql.PATH_IMPORTANCE,
    navigation.path_click_depth: navigation_sql.PATH_CLICK_DEPTH,
    takeover.stream_consumer_takeover: takeover_sql.CONSUMER_TAKEOVER,
    page_history.page_counts_compaction: page_history_sql.FOLDED_PAGE_COUNTS,
    signups.stream_signup_outcomes: signups_sql.SIGNUP_OUTCOMES,
    path_sets.frequent_path_sets: path_sets_sql.FREQUENT_PATH_SETS,
}


@pytest.fixture(scope="module")
def results(spark, awkward, side_by_side):
    return side_by_side("report", lambda report: report(spark, awkward))


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(results, awkward, report):
    assert assert_matches_sql(results[report].result(), awkward, REPORTS[report]) > 0


def test_file_top_pages_matches_sql(spark, awkward, tmp_path):
    log_dir = str(tmp_path / "logs")
    ACCESS_LOG.read(spark, awkward).select("server_name", "line").write.partitionBy(
        "server_name"
    ).text(log_dir)
    assert assert_matches_sql(
        pages.file_top_pages(spark, log_dir), awkward, pages_sql.FILE_TOP_PAGES
    )
