"""Test that restarts and a reprocessed micro-batch do not change a streaming job's result."""

import pytest

from footfall.functions.clock import Windows
from footfall.sources.tables import ACCESS_LOG, OFFSET_COMMITS
from footfall.streaming import (
    audience_sql,
    ingest_sql,
    page_history_sql,
    page_totals_sql,
    page_windows_sql,
    registrations_sql,
    signups_sql,
    silences_sql,
    takeover_sql,
)
from footfall.streaming.audience import SectionWindows, UserSessions
from footfall.streaming.ingest import (
    ActionQuarantine,
    ResendFilter,
    SharedTopicSplit,
    TopicArchive,
)
from footfall.streaming.page_history import PageCountHistory
from footfall.streaming.page_totals import (
    BackfilledTopPages,
    ExpiringPageTotals,
    PageTotals,
    RunningTopPages,
)
from footfall.streaming.page_windows import WindowPageCounts, WindowTopPages
from footfall.streaming.registrations import (
    EventTimeRegistrations,
    HitsAndRegistrations,
    RegistrationSpikes,
    RegistrationWindows,
)
from footfall.streaming.signups import SignupOutcomes
from footfall.streaming.silences import PartitionSilences
from footfall.streaming.takeover import ConsumerTakeover
from tests.awkward_site import generate_edge_case_tables
from tests.inbox import Inbox, delete_last_commit, run
from tests.support import assert_matches_sql

TABLES = generate_edge_case_tables()
ACCESS = TABLES["access_topic"]
ACTIONS = TABLES["action_topic"]
OFFSET, ARRIVED_AT = 2, 3
WINDOW_PAGE_COUNTS = f"""
SELECT batch_start AS window_start, batch_start + 2 AS window_end, page, hits
FROM ({page_windows_sql.BATCH_PAGE_COUNTS})
"""

# Maps each job class to (input records per feed, SQL for the expected result).
JOBS = {
    WindowPageCounts: ([ACCESS], WINDOW_PAGE_COUNTS),
    WindowTopPages: ([ACCESS], page_windows_sql.SLIDING_TOP_PAGES),
    PageTotals: ([ACCESS], page_totals_sql.PAGE_TOTALS),
    RunningTopPages: ([ACCESS], page_totals_sql.RUNNING_TOP_PAGES),
    BackfilledTopPages: ([ACCESS], page_totals_sql.BACKFILLED_TOP_PAGES),
    ExpiringPageTotals: ([ACCESS], page_totals_sql.EXPIRING_PAGE_TOTALS),
    RegistrationWindows: ([ACTIONS], registrations_sql.TOPIC_WINDOWS),
    RegistrationSpikes: ([ACTIONS], registrations_sql.REGISTRATION_SPIKES),
    EventTimeRegistrations: ([ACTIONS], registrations_sql.REGISTRATIONS_WITH_LATE_ROWS),
    HitsAndRegistrations: ([ACCESS, ACTIONS], registrations_sql.HITS_AND_REGISTRATIONS),
    TopicArchive: ([ACCESS + ACTIONS], ingest_sql.TOPIC_ARCHIVE),
    ActionQuarantine: ([ACTIONS], ingest_sql.ACTION_QUARANTINE),
    SharedTopicSplit: ([ACCESS + ACTIONS], ingest_sql.SHARED_TOPIC_SPLIT),
    ResendFilter: ([ACTIONS], ingest_sql.WITHOUT_RESENDS),
    SectionWindows: ([ACTIONS], audience_sql.SECTION_WINDOWS),
    UserSessions: ([ACTIONS], audience_sql.USER_SESSIONS),
    PartitionSilences: ([ACTIONS], silences_sql.PARTITION_SILENCES),
    ConsumerTakeover: ([ACCESS], takeover_sql.CONSUMER_TAKEOVER),
    PageCountHistory: ([ACCESS], page_history_sql.FOLDED_PAGE_COUNTS),
    SignupOutcomes: ([ACCESS], signups_sql.SIGNUP_OUTCOMES),
}


def run_with_crash(spark, site, work_dir, job_class):
    """Process the input in three runs and return the job's final result.

    The second run simulates a crash between writing its last batch and committing it.
    """
    feeds, _ = JOBS[job_class]
    options = {
        WindowTopPages: {"windows": Windows(10, 5)},
        BackfilledTopPages: {"history": ACCESS_LOG.read(spark, site)},
        ConsumerTakeover: {"earlier_commits": OFFSET_COMMITS.read(spark, site)},
    }.get(job_class, {})
    inboxes = [Inbox(spark, work_dir / f"feed-{i}") for i in range(len(feeds))]

    for run_index in range(3):
        for inbox, rows in zip(inboxes, feeds):
            rows = sorted(rows, key=lambda row: (row[ARRIVED_AT], row[OFFSET]))
            inbox.deliver(
                rows[len(rows) * run_index // 3 : len(rows) * (run_index + 1) // 3]
            )
            if run_index == 2 and job_class.closes_windows:
                inbox.finish()
        job = run(
            job_class(spark, str(work_dir / "job"), partitions=2, **options), *inboxes
        )
        if run_index == 1:
            delete_last_commit(job)
    return job.result()


@pytest.fixture(scope="module")
def results(spark, awkward, tmp_path_factory, side_by_side):
    jobs_dir = tmp_path_factory.mktemp("jobs")
    return side_by_side(
        "job_class",
        lambda job: run_with_crash(spark, awkward, jobs_dir / job.__name__, job),
    )


@pytest.mark.parametrize("job_class", JOBS)
def test_result_matches_sql_after_crash_recovery(results, awkward, job_class):
    _, expected_sql = JOBS[job_class]
    assert_matches_sql(results[job_class].result(), awkward, expected_sql)
