import random

import pytest

from footfall.operators import offsets
from footfall.operators.joins import is_small, range_join
from footfall.plans.consumers import Consumer, ResumableTotals
from footfall.sources.tables import LEDGER_SCHEMA, TOPIC_SCHEMA
from tests.support import (
    access_line,
    get_file_mtimes,
    make_df,
    records,
    collect_sorted_rows,
)


def topic(spark, *pages):
    lines = [page and access_line(f"/{page}") for page in pages]
    return make_df(spark, records((0, line) for line in lines), TOPIC_SCHEMA)


def ledger(spark, *commits):
    return make_df(spark, [("g", "t", 0, *commit) for commit in commits], LEDGER_SCHEMA)


def test_range_join_matches_nested_loop_join_for_any_range_length(spark):
    rng = random.Random(3)
    ranges = [(0, -(2**63), 2**63 - 1), (0, 5, 5), (0, 9, 2)]
    for bits in [0, 3, 6, 11, 12, 13, 24, 40] * 4:
        start = rng.randint(-(2**bits), 2**bits)
        ranges.append(
            (rng.randrange(2), start, start + 2**bits + rng.choice([-1, 0, 1]))
        )
    boundaries = {
        point for _, low, high in ranges[1:] for point in (low - 1, low, high - 1, high)
    }
    points = [(key, point) for key in range(3) for point in boundaries]

    joined_df = range_join(
        make_df(spark, points, "key bigint, point bigint"),
        make_df(spark, ranges, "key bigint, start bigint, until bigint"),
        ["key"],
        "point",
        "start",
        "until",
    )
    assert collect_sorted_rows(joined_df, "key", "point", "start", "until") == sorted(
        (key, point, start, until)
        for key, point in points
        for range_key, start, until in ranges
        if key == range_key and start <= point < until
    )


def test_is_small_accounts_for_string_length(spark):
    assert is_small(make_df(spark, [("x",)] * 3, "text string"), limit=1_000)
    assert not is_small(make_df(spark, [("x" * 400,)] * 3, "text string"), limit=1_000)
    assert not is_small(spark.range(100), limit=1_000)


def test_audit_reports_maximal_ranges_and_ignores_duplicate_rows(spark):
    valid_commits = [(0, 0, 10), (0, 0, 10), (1, 10, 20), (2, 99, 99)]
    assert offsets.find_gaps_and_overlaps(ledger(spark, *valid_commits)).isEmpty()
    invalid_df = ledger(
        spark, *valid_commits, (3, 25, 40), (4, 25, 35), (5, 30, 38), (6, 38, 50)
    )
    actual = collect_sorted_rows(
        offsets.find_gaps_and_overlaps(invalid_df),
        "from_offset",
        "until_offset",
        "kind",
    )
    assert actual == [(20, 25, "gap"), (25, 40, "overlap")]


def test_consumer_preserves_imported_commits_and_is_idempotent(spark, tmp_path):
    def run_consumer():
        consumer = Consumer(spark, str(tmp_path), "g")
        consumer.take_over(ledger(spark, (7, 0, 2)))
        return consumer, consumer.deliver(topic(spark, "a", "b", None, "c"))

    consumer, ranges_df = run_consumer()
    assert collect_sorted_rows(ranges_df) == [("t", 0, 2, 4, 2)]
    assert collect_sorted_rows(consumer.delivered.read(), "record_offset") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(consumer.ledger.read()) == [
        ("g", "t", 0, 7, 0, 2),
        ("g", "t", 0, 8, 2, 4),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert run_consumer()[1].isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_crash_between_delivery_and_commit_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise InterruptedError

    failing_consumer = Consumer(spark, str(tmp_path), "g")
    monkeypatch.setattr(failing_consumer.ledger, "write", simulate_crash)
    with pytest.raises(InterruptedError):
        failing_consumer.deliver(topic(spark, "a", "b"))

    consumer = Consumer(spark, str(tmp_path), "g")
    for _ in range(2):
        consumer.deliver(topic(spark, "a", "b", "c"))
    assert collect_sorted_rows(consumer.delivered.read(), "record_offset") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        consumer.ledger.read(), "from_offset", "until_offset"
    ) == [(0, 2), (2, 3)]


def test_resumed_totals_count_only_new_records(spark, tmp_path):
    ResumableTotals(spark, str(tmp_path)).catch_up(topic(spark, "a", "b", None))
    totals = ResumableTotals(spark, str(tmp_path))
    extended_topic_df = topic(spark, "a", "b", None, "a", "c", None)
    assert collect_sorted_rows(totals.catch_up(extended_topic_df)) == [
        ("a", 1),
        ("c", 1),
    ]
    assert collect_sorted_rows(totals.table.read()) == [("a", 2), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(totals.position()) == [("t", 0, 6)]

    mtimes_before = get_file_mtimes(tmp_path)
    assert totals.catch_up(extended_topic_df).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before
