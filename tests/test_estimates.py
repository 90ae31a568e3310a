"""Check that approximate aggregations stay within their stated error bounds."""

import math
import random
from collections import Counter

from pyspark.sql.functions import col, lit

from footfall.operators import audience, traffic
from footfall.plans import actions, actions_sql, loads, loads_sql, traffic_sql
from footfall.plans.traffic import approx_path_visitors
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_TOPIC
from footfall.streaming.page_totals import HeavyHitterPages
from tests.support import (
    access_line,
    action_line,
    day,
    records,
    collect_sorted_rows,
    sql_rows,
    write_site,
)


def is_close(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_path_visitors(spark, awkward, sample_site):
    for site in (awkward, sample_site):
        exact = sql_rows(site, traffic_sql.EXACT_PATH_VISITORS)
        for actual, expected in zip(
            collect_sorted_rows(approx_path_visitors(spark, site)), exact, strict=True
        ):
            assert actual[:2] == expected[:2]
            assert is_close(actual[2], expected[2]) and actual[2] <= actual[1]


def test_rolling_active_users(spark, awkward, sample_site):
    for site in (awkward, sample_site):
        estimates = collect_sorted_rows(loads.approx_rolling_active_users(spark, site))
        exact = sql_rows(site, loads_sql.EXACT_ROLLING_ACTIVE_USERS)
        for actual, expected in zip(estimates, exact, strict=True):
            assert actual[:2] == expected[:2]
            assert all(map(is_close, actual[2:], expected[2:]))


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    visitor_id = (col("id") % 300_000).cast("string")
    events_df = spark.range(500_000).withColumns(
        {
            "path": lit("/"),
            "action_day": lit(day(0)),
            "host": visitor_id,
            "userid": visitor_id,
        }
    )
    assert is_close(
        traffic.estimate_path_visitors(events_df).first().estimated_hosts, 300_000
    )
    sketches_df = audience.daily_user_sketches(events_df)
    assert len(sketches_df.first().users) < 20_000
    assert is_close(
        audience.rolling_active_users(sketches_df).first().weekly_users, 300_000
    )


def test_delay_quantiles_are_observed_values_within_rank_error(
    spark, awkward, tmp_path
):
    rng = random.Random(5)
    delayed_arrivals = (
        (0, action_line(seconds=3 - rng.paretovariate(1))) for _ in range(60_000)
    )
    for site in (awkward, write_site(tmp_path, action_topic=records(delayed_arrivals))):
        exact = sql_rows(site, actions_sql.SORTED_ARRIVAL_DELAYS)
        estimates = collect_sorted_rows(actions.approx_arrival_delays(spark, site))
        for (*key, count, p50, p95, p99, max_delay), (*expected_key, delays) in zip(
            estimates, exact
        ):
            assert (key, count, max_delay) == (expected_key, len(delays), delays[-1])
            assert p50 <= p95 <= p99
            for quantile, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
                ranks = (rank for rank, delay in enumerate(delays, 1) if delay == value)
                assert any(
                    abs(rank - quantile * count) <= 1 + 0.002 * count for rank in ranks
                )
        assert len(estimates) == len(exact)


def test_finds_heavy_hitters_when_pages_far_outnumber_counters(spark, tmp_path):
    pages = [f"once-{i}" for i in range(12_000)]
    pages += ["steady"] * 100 + ["light"] * 59 + [""] * 7_641
    random.Random(2).shuffle(pages)
    pages = ["early"] * 100 + pages + ["late"] * 100
    arrivals = [(i / 10, access_line(f"/{page}")) for i, page in enumerate(pages)]
    site = write_site(
        tmp_path, access_topic=records([*arrivals, (0, None), (0, "cut line")])
    )

    job = HeavyHitterPages(spark)
    heavy_hitters = job.replay(Recording.of(site, ACCESS_TOPIC), runs=4).collect()
    exact = Counter(pages)
    assert {row.page for row in heavy_hitters} == {"", "early", "steady", "late"}
    for row in heavy_hitters:
        assert row.total_hits == len(pages)
        assert (
            0 <= exact[row.page] - row.estimated_hits <= math.ceil(0.001 * len(pages))
        )
    assert job.summaries.read().count() <= 2 * job.counters
