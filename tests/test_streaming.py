"""Tests for the intermediate state and output of streaming jobs across micro-batches."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from footfall.operators import offsets
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_TOPIC, LEDGER_SCHEMA
from footfall.streaming.audience import UserSessions
from footfall.streaming.ingest import ActionQuarantine, ResendFilter, TopicArchive
from footfall.streaming.page_history import PageCountHistory
from footfall.streaming.page_totals import (
    ExpiringPageTotals,
    PageTotals,
    RunningTopPages,
)
from footfall.streaming.page_windows import WindowTopPages
from footfall.streaming.preview import TopPagesPreview
from footfall.streaming.registrations import EventTimeRegistrations, RegistrationWindows
from footfall.streaming.signups import FORM_PATH, WELCOME_PATH, SignupOutcomes
from footfall.streaming.silences import PartitionSilences
from footfall.streaming.takeover import ConsumerTakeover
from tests.inbox import Inbox, run
from tests.support import (
    T0,
    access_line,
    action_line,
    get_file_mtimes,
    make_df,
    records,
    collect_sorted_rows,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


def make_hit_records(*arrivals, partition=0):
    lines = ((seconds, page and access_line(f"/{page}")) for seconds, page in arrivals)
    return records(lines, partition=partition)


def test_window_is_emitted_when_malformed_line_advances_watermark(spark, inbox, capsys):
    rows = make_hit_records((0, "a"), (1, "b"), (1.5, "b"), (9, None))
    job = WindowTopPages(spark, k=1, echo=True, partitions=2)
    assert run(job, inbox.deliver(rows[:2])).result().isEmpty()
    assert collect_sorted_rows(run(job, inbox.deliver(rows[2:])).result()) == [
        (T0, T0 + 2, 1, "b", 2)
    ]
    assert capsys.readouterr().out.count("Top 1 pages in 2 seconds") == 1


def test_preview_is_stateless_across_batches(spark, inbox, capsys):
    rows = make_hit_records((0, "a"), (0, "a"), (0, "b"), (9, "b"))
    job = TopPagesPreview(spark, k=1)
    run(job, inbox.deliver(rows[:3]))
    run(job, inbox.deliver(rows[3:]))
    output_lines = capsys.readouterr().out.splitlines()
    assert [line for line in output_lines if line.startswith("1\t")] == [
        "1\ta\t2",
        "1\tb\t1",
    ]


def test_running_top_pages_emits_ranking_and_commits_offsets_per_batch(spark, inbox):
    rows = make_hit_records(*enumerate(["skipped", "a", "a", "b", "c", "c", "c", None]))
    prior_commits = make_df(
        spark, [("g", "t", 0, 0, 0, 1), ("other", "t", 0, 0, 0, 99)], LEDGER_SCHEMA
    )
    job = RunningTopPages(spark, group="g", earlier_commits=prior_commits, partitions=2)

    run(job, inbox.deliver(rows[:5] + make_hit_records((0, None), partition=1)))
    assert collect_sorted_rows(job.result()) == [(1, "a", 2), (2, "b", 1)]
    run(job, inbox.deliver(rows[5:]))
    assert collect_sorted_rows(job.result()) == [(1, "c", 3), (2, "a", 2)]

    ranges = collect_sorted_rows(
        job.ledger.read(), "batch_id", "partition_id", "from_offset", "until_offset"
    )
    assert ranges == [(0, 0, 1, 5), (0, 1, 0, 1), (1, 0, 5, 8), (1, 1, 1, 1)]
    assert offsets.find_gaps_and_overlaps(job.ledger.read()).isEmpty()


def test_only_changed_totals_are_written(spark, inbox):
    rows = make_hit_records((0, "a"), (0, "b"), (5, "b"))
    job = run(PageTotals(spark, partitions=2), inbox.deliver(rows[:2]))
    run(job, inbox.deliver(rows[2:]))
    assert collect_sorted_rows(job.totals.changes.read_batches(1), "page", "hits") == [
        ("b", 2)
    ]
    assert collect_sorted_rows(job.result()) == [("a", 1), ("b", 2)]


def test_idle_pages_are_evicted_from_state(spark, inbox):
    rows = make_hit_records(
        (0, "gone"), (0, "reset"), (100, "kept"), (700, "kept"), (700, "reset")
    )
    rows += make_hit_records((1300, None), partition=1)
    job = run(ExpiringPageTotals(spark, partitions=2), inbox.deliver(rows))
    assert collect_sorted_rows(job.result(), "page", "hits") == [
        ("kept", 2),
        ("reset", 1),
    ]
    assert collect_sorted_rows(job.runs.read(), "page") == [("kept",), ("reset",)]

    job.runs.compact_every = 1
    run(job, inbox.deliver(make_hit_records((9000, "new"), partition=2)))
    assert collect_sorted_rows(job.runs.read(), "page") == [("new",)]


def test_late_action_merges_two_sessions(spark, inbox):
    def make_view_records(*actions):
        return records(
            (0, action_line("view", seconds, "7", "1", section))
            for seconds, section in actions
        )

    job = run(
        UserSessions(spark),
        inbox.deliver(make_view_records((0, "a"), (3600, "b"), (9000, "a"))),
    )
    assert job.result().count() == 3
    run(job, inbox.deliver(make_view_records((1800, "a"))))
    start_ms, last_ms = T0 * 1000, (T0 + 9000) * 1000
    assert collect_sorted_rows(job.result()) == [
        ("7", start_ms, start_ms + 3_600_000, 3, 2),
        ("7", last_ms, last_ms, 1, 1),
    ]


def test_late_registrations_are_routed_to_side_table(spark, inbox):
    rows = records(
        [(0, action_line(seconds=10**8)), (5, action_line()), (5.001, action_line())]
    )
    job = run(
        EventTimeRegistrations(spark, allowed_delay_seconds=5), inbox.deliver(rows[:1])
    )
    run(job, inbox.deliver(rows[1:]))
    assert collect_sorted_rows(job.late_records.read(), "record_offset", "line") == [
        (2, action_line())
    ]
    assert collect_sorted_rows(job.result())[:2] == [
        (T0 - 5, T0 + 5, 1, 1),
        (T0, T0 + 10, 1, 1),
    ]


def test_each_duplicate_extends_deduplication_window(spark, inbox):
    inbox.deliver(
        records((seconds, "same") for seconds in (0, 0, 60, 119, 179, 239.001))
    ).finish()
    deduplicated_df = run(ResendFilter(spark, partitions=2), inbox).result()
    assert collect_sorted_rows(deduplicated_df, "record_offset") == [(0,), (5,)]


def test_gap_is_ongoing_until_partition_resumes(spark, inbox):
    idle_rows = make_hit_records((0, "a"), (50, "a"), (-99, "a"))
    active_rows = make_hit_records((20, "a"), (40, "a"), partition=1)
    job = run(PartitionSilences(spark), inbox.deliver(idle_rows[:1] + active_rows))
    assert collect_sorted_rows(job.result()) == [
        ("t", 0, T0 * 1000, (T0 + 40) * 1000, True)
    ]
    run(job, inbox.deliver(idle_rows[1:]))
    assert collect_sorted_rows(job.result()) == [
        ("t", 0, T0 * 1000, (T0 + 50) * 1000, False)
    ]


def test_valid_records_are_stored_as_typed_actions(spark, inbox):
    job = run(
        ActionQuarantine(spark),
        inbox.deliver(records([(0, "d 5 u p c view x"), (0, "d")])),
    )
    actions = job.tables["actions"].read().drop("arrived_at")
    assert collect_sorted_rows(actions) == [("t", 0, 0, "d", 5, "u", "p", "c", "view")]


def test_archive_replay_preserves_all_records(spark, awkward):
    recording = Recording.of(awkward, ACCESS_TOPIC)
    first_job = TopicArchive(spark)
    second_job = TopicArchive(spark)
    first_job.replay(recording)
    second_job.replay(Recording((first_job.path("archive"),)))
    assert collect_sorted_rows(
        second_job.records(), *ACCESS_TOPIC.columns
    ) == collect_sorted_rows(recording.table(spark))


@pytest.mark.parametrize("fill, skipped", [("all", 0), ("after_first", 2)])
def test_sliding_window_sums_current_and_previous_batch(spark, inbox, fill, skipped):
    counts_per_batch = [0, 0, 1, 1, 0, 2, 0, 0, 2]
    rows = records(
        (5 * batch + second, action_line("register" if second < count else "view"))
        for batch, count in enumerate(counts_per_batch)
        for second in range(5)
    )
    job = run(RegistrationWindows(spark, fill=fill), inbox.deliver(rows[:9]))
    inbox.deliver(rows[9:]).finish()
    series = [count for *_, count in collect_sorted_rows(run(job, inbox).result())]
    assert series == [0, 0, 1, 2, 1, 2, 2, 0, 2, 2][skipped:]


@pytest.mark.parametrize("fill, windows", [("all", 6), ("after_first", 0), ("none", 0)])
def test_fill_modes_on_feed_without_registrations(spark, inbox, fill, windows):
    inbox.deliver(records([(0, None), (20, action_line("view"))])).finish()
    counts = run(RegistrationWindows(spark, fill=fill), inbox).result()
    assert collect_sorted_rows(counts, "registrations") == [(0,)] * windows


@pytest.mark.parametrize(
    "job_class, options, line",
    [
        (WindowTopPages, {}, 'h "-" 408 0'),
        (RunningTopPages, {}, None),
        (RegistrationWindows, {"typed": True}, "d x u p c view"),
        (RegistrationWindows, {"typed": False}, "d 1 u p c"),
    ],
)
def test_strict_mode_fails_on_malformed_line(spark, inbox, job_class, options, line):
    job = job_class(spark, strict=True, partitions=1, **options)
    inbox.deliver(records([(0, 'x 1 "GET /both/formats HTTP/1.1" view')])).finish()
    assert not run(job, inbox).result().isEmpty()
    with pytest.raises(StreamingQueryException, match="malformed line"):
        run(job, inbox.deliver(records([(0, line)])))


def test_replay_rejects_previously_used_directory(spark, inbox):
    job = run(TopicArchive(spark), inbox.deliver(make_hit_records((0, "a"))))
    with pytest.raises(ValueError, match="new folder"):
        job.replay(inbox.recording)


def test_start_rejects_existing_tables_without_checkpoint(spark, inbox):
    job = PageTotals(spark)
    job.totals.upsert(0, make_df(spark, [("a", 1)], "page string, hits bigint"))
    with pytest.raises(ValueError, match="no checkpoint"):
        job.start(inbox)


def test_job_leaves_session_config_unchanged(spark, inbox):
    original_conf = dict(spark.conf.getAll)
    run(PageTotals(spark, partitions=1), inbox.deliver(make_hit_records((0, "a"))))
    assert dict(spark.conf.getAll) == original_conf


def test_shuffle_partitions_are_not_overridden_on_cluster(spark, monkeypatch):
    job = PageTotals(spark)
    assert "spark.sql.shuffle.partitions" in job.settings()
    monkeypatch.setattr(
        spark, "_sc", SimpleNamespace(master="yarn", defaultParallelism=2)
    )
    assert "spark.sql.shuffle.partitions" not in job.settings()


def test_echo_rows_limits_console_output_but_not_stored_rows(spark, inbox, capsys):
    inbox.deliver(records([(0, action_line()), (100, None)])).finish()
    job = run(RegistrationWindows(spark, echo=True, echo_rows=3), inbox)
    assert len(capsys.readouterr().out.strip().splitlines()) == 2 + 3
    assert job.result().count() == 22


@pytest.mark.parametrize("job_class", [RunningTopPages, ConsumerTakeover])
def test_takeover_preserves_idle_partition_offsets_without_gaps(
    spark, inbox, job_class
):
    rows = make_hit_records(*enumerate("abcdef"))
    prior_commits = make_df(
        spark, [("g", "t", 0, 7, 0, 2), ("g", "t", 1, 7, 0, 3)], LEDGER_SCHEMA
    )
    job = job_class(spark, group="g", earlier_commits=prior_commits, partitions=1)
    run(
        job,
        inbox.deliver(
            rows[:2] + rows[4:5] + make_hit_records(*enumerate("xyz"), partition=1)
        ),
    )
    job.earlier_commits = prior_commits.filter(
        "raise_error('the old ledger was read again') IS NULL"
    )
    run(job, inbox.deliver(rows[5:]))

    ledger = job.ledger.read().select(*prior_commits.columns)
    assert collect_sorted_rows(
        ledger, "batch_id", "partition_id", "from_offset", "until_offset"
    ) == [
        (0, 0, 2, 5),
        (0, 1, 3, 3),
        (1, 0, 5, 6),
        (1, 1, 3, 3),
    ]
    assert offsets.find_gaps_and_overlaps(ledger.union(prior_commits)).isEmpty()
    assert collect_sorted_rows(job.rankings.read_batches(1)) == [
        (1, "e", 1),
        (2, "f", 1),
    ]


def with_task_tracing(job_class):
    """Return a job subclass whose ledger records which ``task`` computed each offset range."""
    task_id_udf = udf(
        lambda: TaskContext.get().taskAttemptId(), "bigint"
    ).asNondeterministic()

    class Traced(job_class):
        ledger_schema = f"{job_class.ledger_schema}, task bigint"

        def ranges(self, consumed, positions):
            return super().ranges(consumed, positions).withColumn("task", task_id_udf())

    return Traced


def test_takeover_distributes_backlog_across_tasks_and_files(spark, inbox, monkeypatch):
    monkeypatch.setattr("footfall.streaming.takeover.RANGES_PER_FILE", 10)
    rows = [
        row
        for n in range(12)
        for row in make_hit_records((0, "a"), (2, "b"), (4, "c"), partition=n)
    ]
    prior_commits = make_df(
        spark, [("g", "t", n, 0, 0, 1) for n in range(12)], LEDGER_SCHEMA
    )
    job = with_task_tracing(ConsumerTakeover)(
        spark, group="g", earlier_commits=prior_commits, partitions=4
    )
    ledger = run(job, inbox.deliver(rows)).ledger.read()

    assert len(set(collect_sorted_rows(ledger, "task"))) > 1
    assert len(ledger.inputFiles()) == 3
    assert collect_sorted_rows(job.result()) == [
        ("t", n, T0 + 2 * offset, offset, offset + 1, 1)
        for n in range(12)
        for offset in (1, 2)
    ]


def test_running_top_pages_computes_offset_ranges_in_parallel_and_writes_one_file(
    spark, inbox
):
    rows = [
        row
        for n in range(12)
        for row in make_hit_records((0, "a"), (2, "b"), partition=n)
    ]
    job = with_task_tracing(RunningTopPages)(spark, partitions=4)
    run(job, inbox.deliver(rows[::2]))
    ledger = run(job, inbox.deliver(rows[1::2])).ledger.read_batches(1)

    assert len(set(collect_sorted_rows(ledger, "task"))) > 1
    assert len(ledger.inputFiles()) == 1
    ranges = collect_sorted_rows(ledger, "partition_id", "from_offset", "until_offset")
    assert ranges == [(n, 1, 2) for n in range(12)]
    assert collect_sorted_rows(job.result()) == [(1, "a", 12), (2, "b", 12)]


def test_old_counts_are_rolled_up_and_their_files_deleted(spark, inbox, tmp_path):
    rows = make_hit_records(
        (0, "a"), (59, "a"), (60, "a"), (660, None), (4200, "b"), (7800, None)
    )
    job = run(PageCountHistory(spark, str(tmp_path / "job")), inbox.deliver(rows[:4]))
    assert collect_sorted_rows(job.result()) == [(T0, 60, "a", 2), (T0 + 60, 2, "a", 1)]
    run(job, inbox.deliver(rows[4:5]))
    assert collect_sorted_rows(job.result()) == [
        (T0, 3600, "a", 3),
        (T0 + 4200, 2, "b", 1),
    ]

    first_hour_mtimes = get_file_mtimes(tmp_path / "job/hours")
    run(job, inbox.deliver(rows[5:]))
    assert collect_sorted_rows(job.result()) == [
        (T0, 3600, "a", 3),
        (T0 + 3600, 3600, "b", 1),
    ]
    assert first_hour_mtimes.items() < get_file_mtimes(tmp_path / "job/hours").items()
    assert (
        job.levels["batches"].read().isEmpty()
        and job.levels["minutes"].read().isEmpty()
    )


def test_signup_conversion_window_bounds_are_inclusive(spark, inbox):
    steps = [(0, WELCOME_PATH, "at once")]
    steps += [(0, FORM_PATH, host) for host in ("at once", "just", "just", "slow")]
    steps += [(1800, WELCOME_PATH, "just"), (1800.001, WELCOME_PATH, "slow")]
    rows = records(
        (seconds, access_line(path, host=host.replace(" ", "-")))
        for seconds, path, host in steps
    )
    job = run(SignupOutcomes(spark), inbox.deliver(rows[:1]))
    start_ms = T0 * 1000
    finished = [
        (1, start_ms, "finished"),
        *((n, start_ms + 1_800_000, "finished") for n in (2, 3)),
    ]
    for batch_rows, slow_host_outcome in (
        (rows[1:6], "pending"),
        (rows[6:], "abandoned"),
    ):
        result = run(job, inbox.deliver(batch_rows)).result()
        assert collect_sorted_rows(
            result, "record_offset", "finished_ms", "outcome"
        ) == [
            *finished,
            (4, None, slow_host_outcome),
        ]
