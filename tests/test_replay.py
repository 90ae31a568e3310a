"""Tests for replaying a recording through a job in micro-batches. All log lines are synthetic."""

import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from footfall.session import build_session
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_TOPIC
from footfall.streaming.page_totals import RunningTopPages, topic_running_top_pages
from tests.support import access_line, records, collect_sorted_rows, write_site


def leaders_and_task_memory(site: str, folder: Path) -> tuple[list[tuple], int]:
    """Return the top pages and the highest peak execution memory of any task, in bytes.

    Logging the task metrics requires a dedicated Spark session.
    """
    event_log_dir = folder / "events"
    event_log_dir.mkdir()
    settings = {
        # Spark allocates memory in pages, and the default page size exceeds the test data size.
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": event_log_dir.as_uri(),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.rolling.enabled": "false",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "32",
    }
    with build_session("local[2]", settings) as spark:
        top_pages = collect_sorted_rows(topic_running_top_pages(spark, site))
    events = map(
        json.loads, next(event_log_dir.glob("local-*")).read_text().splitlines()
    )
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return top_pages, max(metrics["Peak Execution Memory"] for metrics in task_metrics)


def test_replay_keeps_peak_task_memory_well_below_input_size(tmp_path):
    lines = [access_line(f"/{'x' * 4_000}/{page}") for page in "aabc"] * 4_000
    site = write_site(tmp_path / "site", access_topic=records(enumerate(lines)))
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        top_pages, peak_bytes = pool.submit(
            leaders_and_task_memory, site, tmp_path
        ).result()

    assert top_pages == [(1, "a", 8_000), (2, "b", 4_000)]
    assert peak_bytes < sum(map(len, lines)) / 4


@pytest.mark.parametrize(
    ("seconds", "batches"),
    [
        ([0, 1, 2, 3, 4, 5], [(0, 0, 2), (1, 2, 4), (2, 4, 6)]),
        ([0, 0, 0, 0, 0, 0.000001], [(0, 0, 5), (1, 5, 6)]),
        ([0, 0, 0, 0, 0, 0], [(0, 0, 6)]),
    ],
)
def test_replay_delivers_records_once_with_no_empty_batches(
    spark, tmp_path, seconds, batches
):
    site = write_site(
        tmp_path, access_topic=records((n, access_line("/a")) for n in seconds)
    )
    job = RunningTopPages(spark, partitions=2)

    assert collect_sorted_rows(
        job.replay(Recording.of(site, ACCESS_TOPIC), runs=3)
    ) == [(1, "a", 6)]
    assert (
        collect_sorted_rows(
            job.ledger.read(), "batch_id", "from_offset", "until_offset"
        )
        == batches
    )
