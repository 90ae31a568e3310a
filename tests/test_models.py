"""Evaluate models on held-out data or on synthetic data with known ground truth."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from footfall.functions import lines_sql
from footfall.functions.clock import HOUR, WEEK
from footfall.models import (
    crawlers,
    forecast,
    next_path,
    recommendations,
    returns,
    segments,
)
from footfall.operators import joins
from footfall.plans.navigation_sql import CLICKS
from tests.support import (
    T0,
    access_line,
    day,
    make_df,
    collect_sorted_rows,
    sql_rows,
    write_site,
)

VIEW_SCHEMA = "userid string, pageid string, plate string"


def last_week_start(site: str, table: str) -> int:
    return sql_rows(site, f"SELECT epoch(max(file_day) - 6)::BIGINT FROM {table}")[0][0]


def sort_by_count(counts: Counter) -> list:
    return sorted(counts, key=lambda name: (-counts[name], name))


def test_forecast_outperforms_seasonal_mean_baseline(spark, sample_site):
    query = f"""SELECT millis // 3600000 * 3600, count(*)
        FROM {lines_sql.timed_actions("action_log")} WHERE behavior = 'register' GROUP BY 1"""
    counts = Counter(dict(sql_rows(sample_site, query)))
    cutoff = last_week_start(sample_site, "action_log")
    hours, actual, predicted = zip(
        *collect_sorted_rows(forecast.registration_forecast(spark, sample_site))
    )

    assert hours == tuple(range(cutoff, cutoff + WEEK, HOUR))
    assert actual == tuple(counts[hour] for hour in hours)
    assert min(predicted) >= 0
    baseline = [
        sum(counts[hour - lag * WEEK] for lag in (1, 2, 3)) / 3 for hour in hours
    ]
    assert np.sum(np.subtract(predicted, actual) ** 2) < np.sum(
        np.subtract(baseline, actual) ** 2
    )


def test_forecast_does_not_leak_future_data(spark):
    def predict(hourly_counts):
        counts_df = make_df(spark, hourly_counts, "hour_start bigint, actual bigint")
        return collect_sorted_rows(forecast.forecast_week(counts_df, T0))

    history = [(T0 - lag * HOUR, lag % 7) for lag in range(1, 500)]
    assert predict(history) == predict([*history, (T0, 10**6), (T0 + HOUR, 10**6)])


def forecast_next_week(spark, weeks) -> np.ndarray:
    """Forecast the next week from past weeks of hourly counts, ordered oldest first."""
    rows = [
        (T0 - lag * HOUR, int(n)) for lag, n in enumerate(np.ravel(weeks)[::-1], 1) if n
    ]
    counts_df = make_df(spark, rows, "hour_start bigint, actual bigint")
    return np.array(
        [
            predicted
            for _, predicted in collect_sorted_rows(
                forecast.forecast_week(counts_df, T0)
            )
        ]
    )


def test_forecast_learns_weekday_specific_peak(spark):
    week = np.full(168, 100.0)
    week[9] = 900
    sparse_week = np.eye(168)[0]
    assert forecast_next_week(spark, [sparse_week, week, week, week]) == pytest.approx(
        week
    )
    assert not forecast_next_week(spark, np.zeros((8, 168))).any()


def test_forecast_follows_linear_trend(spark):
    assert (
        120
        < forecast_next_week(spark, np.outer([100, 110, 120], np.ones(168))).mean()
        <= 130
    )


def test_forecast_has_no_lookback_limit(spark):
    assert forecast_next_week(
        spark, np.outer([7] + [0] * 500, np.ones(168))
    ) == pytest.approx([7] * 168)


# Scale factors for 20 synthetic training weeks, followed by the holdout week.
HISTORIES = {
    "campaign a month ago": [1] * 16 + [10] + [1] * 4,
    "campaign last week": [1] * 19 + [10, 1],
    "drop three weeks ago": [1] * 17 + [0.3] * 4,
    "drop last week": [1] * 19 + [0.3] * 2,
    "empty week": [1] * 18 + [0, 1, 1],
    "stray timestamps": [0.0005] * 17 + [1] * 4,
}


@pytest.mark.parametrize("history", HISTORIES)
def test_forecast_is_competitive_with_three_week_mean_after_anomaly(spark, history):
    seasonality = 40 + 30 * np.sin(np.arange(168) * np.pi / 12)
    *weeks, actual = np.random.default_rng(1).poisson(
        np.outer(HISTORIES[history], seasonality)
    )
    baseline_error = np.sum((np.mean(weeks[-3:], axis=0) - actual) ** 2)
    assert (
        np.sum((forecast_next_week(spark, weeks) - actual) ** 2)
        <= 1.25 * baseline_error
    )


def test_next_path_predictions_are_most_frequent_training_transitions(spark, awkward):
    cutoff = last_week_start(awkward, "access_log")
    query = f"SELECT from_path, path, request_time FROM {CLICKS} WHERE from_path IS NOT NULL"
    train_counts, holdout = defaultdict(Counter), []
    for source, target, request_time in sql_rows(awkward, query):
        if request_time < cutoff:
            train_counts[source][target] += 1
        else:
            holdout.append((source, target))
    expected = sorted(
        (source, rank, target, counts[target] / counts.total())
        for source, counts in train_counts.items()
        for rank, target in enumerate(sort_by_count(counts)[:3], 1)
    )
    assert (
        collect_sorted_rows(next_path.next_path_prediction(spark, awkward)) == expected
    )

    hits = sum(
        target in sort_by_count(train_counts[source])[:3] for source, target in holdout
    )
    metrics = collect_sorted_rows(next_path.next_path_hit_rate(spark, awkward))
    assert metrics == [(len(holdout), hits, hits / len(holdout))]


def test_users_are_assigned_to_nearest_centroid(spark, sample_site):
    query = f"""SELECT userid, plate FROM {lines_sql.actions("action_log")}
        WHERE behavior = 'view' AND known_user IS NOT NULL"""
    views = Counter(sql_rows(sample_site, query))
    users, totals, labels = map(
        np.array, zip(*collect_sorted_rows(segments.user_segments(spark, sample_site)))
    )
    sections = sorted({section for _, section in views})
    counts = np.array(
        [[views[user, section] for section in sections] for user in users]
    )

    assert list(users) == sorted({user for user, _ in views})
    assert list(totals) == list(counts.sum(axis=1))
    assert set(labels) == set(range(6))
    profiles = counts / totals[:, None]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    nearest_labels = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_labels == labels) >= 0.99


@pytest.mark.parametrize("tastes", [1, 3, 6])
def test_up_to_k_similar_profiles_get_separate_segments(spark, tastes):
    rows = [
        (f"{profile_id}-{repeats}", "page", section)
        for profile_id in range(tastes)
        for repeats in (1, 3)
        for section in (["pets"] * 3**profile_id + [""]) * repeats
    ]
    assignments = collect_sorted_rows(
        segments.segment_users(make_df(spark, rows, VIEW_SCHEMA)), "userid", "segment"
    )
    assert len({(user[0], segment) for user, segment in assignments}) == tastes
    assert {segment for _, segment in assignments} == set(range(tastes))


def test_profiles_differing_only_in_rare_sections_get_separate_segments(spark):
    views_df = spark.range(9_000).select(
        lit("all").alias("userid"), F.hex("id").alias("plate")
    )
    ((_, total, (size, indices, shares)),) = segments.build_section_profiles(
        views_df
    ).collect()
    assert (total, size, indices, sum(shares)) == (
        9_000,
        9_000,
        [*range(9_000)],
        pytest.approx(1),
    )
    rare_views_df = make_df(
        spark, [(str(n), f"rare{n}") for n in range(5)], "userid string, plate string"
    )
    labels = collect_sorted_rows(
        segments.segment_users(views_df.union(rare_views_df)), "segment"
    )
    assert labels == [(label,) for label in range(6)]


def test_recommendations_outperform_popularity_baseline(spark, sample_site):
    cutoff = last_week_start(sample_site, "action_log")
    query = f"""SELECT userid, pageid, millis < {cutoff * 1000}
        FROM {lines_sql.timed_actions("action_log")}
        WHERE behavior = 'view' AND known_user IS NOT NULL AND pageid NOT IN ('', 'null')"""
    seen = defaultdict(set)
    holdout = defaultdict(set)
    popularity = Counter()
    recommended = {}
    for user, page, is_train in sql_rows(sample_site, query):
        (seen if is_train else holdout)[user].add(page)
        popularity.update([page] * is_train)
    for user, rank, page in collect_sorted_rows(
        recommendations.page_recommendations(spark, sample_site)
    ):
        recommended.setdefault(user, set()).add(page)
        assert rank == len(recommended[user])

    assert recommended.keys() == seen.keys()
    model_hits = baseline_hits = 0
    for user, pages in recommended.items():
        unseen = [page for page in sort_by_count(popularity) if page not in seen[user]]
        assert len(pages) == 10 and pages <= set(unseen)
        model_hits += bool(pages & holdout[user])
        baseline_hits += bool(set(unseen[:10]) & holdout[user])
    assert model_hits > 1.5 * baseline_hits


@pytest.mark.parametrize("catalogue_is_small", [True, False])
def test_recommends_remaining_unseen_pages_to_heavy_users(
    spark, monkeypatch, catalogue_is_small
):
    monkeypatch.setattr(joins, "is_small", lambda *args: catalogue_is_small)
    pages = [(f"{i:04}", "abc"[i % 3]) for i in range(2_500)]
    rows = [("all", *page) for page in pages] + [("most", *page) for page in pages[2:]]
    recommendations_df = recommendations.recommend(make_df(spark, rows, VIEW_SCHEMA))
    assert collect_sorted_rows(recommendations_df, "userid", "pageid") == [
        ("most", "0000"),
        ("most", "0001"),
    ]


def test_return_probabilities_outperform_base_rate(spark, sample_site):
    cutoff_ms = last_week_start(sample_site, "action_log") * 1000
    query = f"""SELECT userid, count_if(millis < {cutoff_ms}) AS past,
            bool_or(millis >= {cutoff_ms} AND millis < {cutoff_ms + WEEK * 1000})
        FROM {lines_sql.timed_actions("action_log")}
        WHERE known_user IS NOT NULL GROUP BY userid HAVING past > 0"""
    rows = collect_sorted_rows(returns.user_return_prediction(spark, sample_site))
    assert [row[:3] for row in rows] == sql_rows(sample_site, query)
    labels, probabilities = np.array([row[2:] for row in rows]).T
    assert np.mean((probabilities - labels) ** 2) <= 0.95 * labels.var()


def test_return_probabilities_do_not_leak_target_week(spark):
    def predict(daily_activity):
        activity_df = make_df(
            spark, daily_activity, "userid string, day int32, count bigint"
        )
        return collect_sorted_rows(
            returns.predict_returns(activity_df, 20), "userid", "probability"
        )

    history = [
        (str(user), day, 1 + user)
        for user in range(9)
        for day in range(user, 4 + 2 * user)
    ]
    holdout = [("0", 20, 99), ("new", 21, 1)]
    assert dict(predict(history + holdout)) == pytest.approx(dict(predict(history)))


def test_return_prediction_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    # The first four users churn after three days; the rest are active every day.
    daily_activity = [
        (str(user), day, 1) for user in range(9) for day in range(3 if user < 4 else 20)
    ]
    activity_df = make_df(
        spark, daily_activity, "userid string, day int32, count bigint"
    )
    rows = collect_sorted_rows(
        returns.predict_returns(activity_df, 20), "userid", "probability"
    )
    assert len(rows) == 9 and rows[0][1] < 0.5 < rows[-1][1]


def test_flags_crawler_but_not_high_traffic_proxy(spark, tmp_path):
    rng = np.random.default_rng(4)
    targets = (
        ["/index.jsp"] * 8 + ["/site.css"] * 3 + [f"/story-{n}.html" for n in range(30)]
    )
    lines = []
    for host, num_requests in [
        ("proxy", 2_000),
        *((f"h{n}", rng.integers(1, 40)) for n in range(200)),
    ]:
        request_times = np.cumsum(rng.exponential(45, num_requests))
        lines += [
            access_line(rng.choice(targets), time, host) for time in request_times
        ]
    lines += [
        access_line(f"/{n}/trap.html", n // 2, "spider") for n in range(1_500)
    ] + ["cut line"]
    log_rows = [(line_id, "web", day(0), line) for line_id, line in enumerate(lines)]
    site = write_site(tmp_path, access_log=log_rows)

    scores = crawlers.crawler_scores(spark, site).collect()
    assert len(scores) == 202
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.host for row in scores if row.is_crawler] == ["spider"]
    top_pages = [
        page
        for _, page, _ in collect_sorted_rows(crawlers.human_top_pages(spark, site))
    ]
    assert top_pages[0] == "index.jsp" and "trap.html" not in top_pages


def test_single_host_is_not_flagged_as_crawler(spark, tmp_path):
    site = write_site(tmp_path, access_log=[(0, "web", day(0), access_line())])
    assert collect_sorted_rows(crawlers.crawler_scores(spark, site), "is_crawler") == [
        (False,)
    ]


@pytest.mark.parametrize(
    "model",
    [
        forecast.registration_forecast,
        next_path.next_path_prediction,
        segments.user_segments,
        recommendations.page_recommendations,
        crawlers.crawler_scores,
        returns.user_return_prediction,
    ],
)
def test_empty_log_returns_no_rows(spark, empty, model):
    assert model(spark, empty).isEmpty()
