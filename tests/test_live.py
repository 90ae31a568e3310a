"""Test streaming jobs in wall-clock time. Each starts with a backlog, then its feed goes idle."""

import time

import pytest

from footfall.functions.clock import Windows
from footfall.sources.feeds import StreamFeed
from footfall.sources.tables import LEDGER_SCHEMA
from footfall.streaming.audience import SectionWindows
from footfall.streaming.ingest import ResendFilter, TopicArchive
from footfall.streaming.page_totals import (
    ExpiringPageTotals,
    PageTotals,
    RunningTopPages,
)
from footfall.streaming.page_windows import WindowTopPages
from footfall.streaming.registrations import (
    EventTimeRegistrations,
    HitsAndRegistrations,
    RegistrationMonitor,
    RegistrationWindows,
)
from footfall.streaming.silences import PartitionSilences
from tests.file_topic import UNREADABLE, FileTopic
from tests.inbox import Inbox
from tests.support import (
    T0,
    access_line,
    action_line,
    make_df,
    records,
    collect_sorted_rows,
)

EVERY_SECOND = {"trigger_seconds": 1, "partitions": 1}
ONE_SECOND = Windows.tumbling(1)
TIMEOUT_SECONDS = 120


@pytest.fixture
def backlog(spark, tmp_path_factory):
    def make_feed(*lines) -> StreamFeed:
        inbox = Inbox(spark, tmp_path_factory.mktemp("feed"))
        inbox.deliver(records((0, line) for line in lines))
        return StreamFeed(inbox.recording.stream(spark))

    return make_feed


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, tmp_path / "topic")


def run_until(job, *feeds, done=bool) -> list[tuple]:
    """Run a job until its result rows satisfy ``done`` and return them, or fail on timeout."""
    query = job.start(*feeds)
    deadline = time.monotonic() + TIMEOUT_SECONDS
    try:
        while time.monotonic() < deadline:
            query.awaitTermination(0.5)
            if query.lastProgress and done(rows := collect_sorted_rows(job.result())):
                return rows
    finally:
        query.stop()
    pytest.fail("the job did not get there in time")


def test_monitor_keeps_reporting_while_feed_is_idle(spark, backlog, capsys):
    monitor = RegistrationMonitor(spark, windows=Windows(4, 2), trigger_seconds=2)
    reports_df = monitor.watch(
        backlog(*[action_line()] * 3, None, action_line("view")), reports=4
    )

    rows = collect_sorted_rows(reports_df, "report", "window_end", "registrations")
    assert [report_number for report_number, *_ in rows] == [1, 2, 3, 4]
    first_window_end = rows[0][1]
    assert all(
        count == (3 if end <= first_window_end + 2 else 0) for _, end, count in rows
    )
    assert rows[-1][2] == 0
    assert capsys.readouterr().out.count("Registrations in the last 4 seconds") >= 4


def test_idle_windows_emit_zero_counts_in_strict_mode(spark, backlog):
    job = RegistrationWindows(spark, windows=Windows(2, 1), strict=True, **EVERY_SECOND)
    rows = run_until(
        job, backlog(*[action_line()] * 3), done=lambda rows: len(rows) >= 4
    )
    window_starts, _, counts = zip(*rows)
    assert counts[:4] == (3, 3, 0, 0)
    assert window_starts == tuple(range(window_starts[0], window_starts[-1] + 1))


def test_chained_windows_close_without_new_records(spark, backlog):
    views = [
        action_line("view", user=user, plate="pets") for user in ("1", "1", "null")
    ]
    (row,) = run_until(
        SectionWindows(spark, windows=ONE_SECOND, **EVERY_SECOND), backlog(*views)
    )
    assert row[2:] == ("pets", 3, 1, 1)


def test_idle_feed_does_not_block_active_feed(spark, backlog):
    job = HitsAndRegistrations(spark, windows=ONE_SECOND, **EVERY_SECOND)
    (row,) = run_until(job, backlog(), backlog(action_line()))
    assert row[2:] == (0, 0, 1, None)


def test_deduplicated_records_are_emitted_without_new_records(spark, backlog):
    rows = run_until(
        ResendFilter(spark, within_seconds=1, **EVERY_SECOND), backlog("a", "b", "a")
    )
    assert rows == [("t", 0, 0, "a"), ("t", 0, 1, "b")]


def test_totals_expire_without_new_records(spark, backlog):
    job = ExpiringPageTotals(spark, idle_seconds=1, **EVERY_SECOND)
    assert run_until(job, backlog(access_line()), done=lambda rows: not rows) == []


def test_reports_outage_of_all_partitions(spark, backlog):
    (row,) = run_until(
        PartitionSilences(spark, quiet_seconds=1, **EVERY_SECOND), backlog("a")
    )
    assert (*row[:2], row[-1]) == ("t", 0, True)


def test_topic_job_resumes_after_restart(spark, topic, tmp_path):
    for run_count, pages in enumerate(["aab", "b"], 1):
        topic.send(*((0, access_line(f"/{page}")) for page in pages))
        job = WindowTopPages(
            spark, str(tmp_path / "job"), k=1, windows=ONE_SECOND, **EVERY_SECOND
        )
        rows = run_until(job, topic.feed(), done=lambda rows: len(rows) == run_count)
    assert [row[3:] for row in rows] == [("a", 2), ("b", 1)]


@pytest.mark.parametrize(
    "job_class", [ResendFilter, TopicArchive, EventTimeRegistrations, PartitionSilences]
)
def test_live_run_on_multi_hour_backlog_matches_replay(
    spark, topic, tmp_path, job_class
):
    arrivals = [(seconds, action_line()) for seconds in (0, 10, 3600, 7200)]
    topic.send(*arrivals)
    recording = Inbox(spark, tmp_path).deliver(records(arrivals, topic="web")).recording
    replayed_rows = collect_sorted_rows(job_class(spark).replay(recording))
    assert len(replayed_rows) > 1
    assert run_until(job_class(spark, **EVERY_SECOND), topic.feed()) == replayed_rows


def test_late_and_future_records_are_quarantined(spark, topic):
    job = WindowTopPages(spark, windows=ONE_SECOND, **EVERY_SECOND)
    hit = access_line()
    topic.send((0, hit), (86_400, hit), (100, None), (time.time() + 86_400 - T0, hit))
    run_until(job, topic.feed(broker_time_slack=30))
    topic.send((1, hit), (101, hit), (101, hit), (200, None))
    rows = run_until(
        job, topic.feed(broker_time_slack=30), done=lambda rows: len(rows) > 1
    )
    assert [(row[0] - T0, row[-1]) for row in rows] == [(0, 1), (101, 2)]
    quarantined_rows = collect_sorted_rows(job.set_aside(), "record_offset", "reason")
    assert quarantined_rows == [(1, "future"), (3, "future"), (4, "late")]
    assert not spark.streams.active


def test_job_does_not_fetch_records_before_imported_offsets(spark, topic):
    topic.send((0, UNREADABLE), (0, access_line("/a")), (0, access_line("/a")))
    ledger_df = make_df(spark, [("g", "web", 0, 0, 0, 1)], LEDGER_SCHEMA)
    job = RunningTopPages(spark, group="g", earlier_commits=ledger_df, **EVERY_SECOND)
    assert run_until(job, topic.feed()) == [(1, "a", 2)]


def test_job_on_non_resumable_feed_keeps_state_across_restarts(
    spark, backlog, tmp_path
):
    for expected_total in (1, 2):
        feed = backlog(access_line("/a"))
        feed.resumable = False
        job = PageTotals(spark, str(tmp_path / "job"), **EVERY_SECOND)
        run_until(job, feed, done=lambda rows: rows == [("a", expected_total)])


def test_monitor_can_defer_zero_fill_until_first_registration_per_source(
    spark, backlog
):
    options = {
        "sources": ("idle", "busy"),
        "fill": "after_first",
        "windows": ONE_SECOND,
    }
    monitor = RegistrationMonitor(spark, **options, **EVERY_SECOND)
    feeds = backlog(action_line("view")), backlog(action_line())
    rows = run_until(monitor, *feeds, done=lambda rows: len(rows) > 1)
    assert [(row[1], row[-1]) for row in rows] == [("busy", 1)] + [("busy", 0)] * (
        len(rows) - 1
    )
