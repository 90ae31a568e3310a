"""Forecast a week of hourly counts as the expected weekly total times a learned seasonal profile.

All history before the forecast week is used. Weeks are down-weighted by age, by missing hours and
by how far their total deviates from the median, which smoothly discounts campaigns, outages and
bad timestamps. Aggregation runs in Spark, and only a fixed-size result is collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    percentile,
    pmod,
    struct,
)

from footfall.folders import materialize
from footfall.functions.actions import REGISTER
from footfall.functions.clock import HOUR, WEEK, interval_start
from footfall.models.holdout import holdout_start
from footfall.operators import parsing
from footfall.sources.tables import ACTION_LOG

HOURS_PER_WEEK = WEEK // HOUR
WEEKLY_DECAY = 2 / 3
# A week this many typical deviations from the median total keeps a quarter of its weight.
OUTLIER_DEVIATIONS = 4
TREND_DAMPING = 0.5


def hourly_counts(actions: DataFrame) -> DataFrame:
    """Count timestamped actions per hour as ``actual``. Hours without actions are omitted."""
    hour = interval_start("event_time", HOUR).alias("hour_start")
    return actions.groupBy(hour).agg(count("*").alias("actual"))


def forecast_week(counts: DataFrame, start: int) -> DataFrame:
    """Compute ``predicted`` for the 168 hours from ``start``, using only earlier hourly counts."""
    lag_hours = ((start - col("hour_start")) / HOUR).cast("long")
    history = counts.filter((lag_hours > 0) & (col("actual") > 0)).select(
        ceil(lag_hours / HOURS_PER_WEEK).alias("age"),
        pmod(-lag_hours, HOURS_PER_WEEK).alias("hour"),
        "actual",
    )
    weeks = _compute_week_weights(history)
    predicted = (
        np.zeros(HOURS_PER_WEEK)
        if weeks is None
        else _predict_next_week(history, weeks)
    )
    hour = col("id")
    return counts.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        (start + hour * HOUR).alias("hour_start"),
        lit(predicted)[hour].alias("predicted"),
    )


def _compute_week_weights(history: DataFrame) -> DataFrame | None:
    """Compute each week's ``total``, robustness weight (``agreement``) and final ``weight``."""
    weeks = materialize(
        history.groupBy("age").agg(
            F.sum("actual").alias("total"), count("*").alias("hours")
        )
    )
    min_age = weeks.agg(F.min("age")).first()[0]
    if min_age is None:
        return None
    base_weight = (
        F.pow(WEEKLY_DECAY, col("age") - min_age) * col("hours") / HOURS_PER_WEEK
    )

    def weighted_median(value: Column) -> float:
        return weeks.agg(percentile(value, 0.5, ceil(base_weight * 10**9))).first()[0]

    median_total = weighted_median(col("total"))
    deviation = F.abs(F.log(col("total") / median_total))
    # Add a Poisson noise floor: counts vary by at least sqrt(mean), even if the weeks match closely.
    scale = OUTLIER_DEVIATIONS * (weighted_median(deviation) + median_total**-0.5)
    robust_weight = (1 + (deviation / scale) ** 2) ** -2
    return weeks.withColumns(
        {"agreement": robust_weight, "weight": base_weight * robust_weight}
    )


def _predict_next_week(history: DataFrame, weeks: DataFrame) -> np.ndarray:
    weight = col("weight")
    age = col("age")
    total = col("total").cast("double")
    terms = (weight, age, total, age * age, age * total, total * total)
    weight_sum, latest_week, *means = weeks.agg(
        F.sum(weight),
        F.min(struct(age, "total", "agreement")),
        *(F.sum(weight * term) / F.sum(weight) for term in terms),
    ).first()
    effective_weeks = weight_sum / means[0]
    expected = _extrapolate_trend(*means[1:], effective_weeks)
    # An outlier in the latest week may be a level shift, so move the forecast partway toward it.
    expected += (
        (1 - latest_week.agreement)
        * (1 - WEEKLY_DECAY)
        * (latest_week.total - expected)
    )

    share = col("actual") / total
    moments = np.zeros((HOURS_PER_WEEK, 2))
    by_hour = history.join(weeks, "age").groupBy("hour")
    for hour, *sums in by_hour.agg(
        F.sum(weight * share), F.sum(weight * share**2)
    ).collect():
        moments[hour] = sums
    return expected * _estimate_seasonality(*moments.T / weight_sum, effective_weeks)


def _extrapolate_trend(
    age: float,
    total: float,
    age_sq: float,
    age_times_total: float,
    total_sq: float,
    effective_weeks: float,
) -> float:
    """Extrapolate the mean total along a damped linear trend, shrinking the slope if it is noisy.

    The arguments are weighted means over the weeks, followed by the effective sample size.
    """
    if effective_weeks <= 2:
        return total
    age_variance = age_sq - age**2
    slope = (age_times_total - age * total) / age_variance
    residual_variance = (
        (total_sq - total**2 - slope**2 * age_variance)
        * effective_weeks
        / (effective_weeks - 2)
    )
    shrinkage = slope**2 / (
        slope**2 + max(residual_variance, total) / (effective_weeks * age_variance)
    )
    return max(total + shrinkage * slope * (1 - TREND_DAMPING - age), 0.0)


def _estimate_seasonality(
    mean_share: np.ndarray, mean_sq_share: np.ndarray, effective_weeks: float
) -> np.ndarray:
    """Estimate each hour's share of the week from the share's weighted first and second moments.

    The baseline, weekday share times time-of-day share, is smooth but misses interactions such as a
    Monday morning peak. Each hour's observed share is blended in to the extent that its deviation
    from the baseline repeats from week to week.
    """
    by_day = mean_share.reshape(7, 24)
    baseline = np.outer(by_day.sum(axis=1), by_day.sum(axis=0)).ravel()
    squared_error = np.sum((mean_share - baseline) ** 2)
    if np.isclose(effective_weeks, 1) or squared_error == 0:
        return baseline
    noise = np.sum(mean_sq_share - mean_share**2) / (effective_weeks - 1)
    return baseline + np.clip(1 - noise / squared_error, 0, 1) * (mean_share - baseline)


def registration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted hourly registrations for the last week of the action log."""
    log = ACTION_LOG.read(spark, data_dir)
    start = holdout_start(log)
    registrations = parsing.filter_by_behavior(
        parsing.parse_timed_actions(parsing.filter_lines_containing(log, REGISTER))
    )
    counts = materialize(hourly_counts(registrations))
    return (
        forecast_week(counts, start or 0)
        .filter(lit(start is not None))
        .join(counts, "hour_start", "left")
        .select("hour_start", coalesce("actual", lit(0)).alias("actual"), "predicted")
    )
