"""Sessionization and navigation analysis of parsed requests with the columns ``CLICK_COLUMNS``.

A visit is a sequence of requests from one host, ordered by time and then ``line_id``, with no gap
longer than ``timeout`` seconds. These operators read their input more than once, so pass a
materialized request table or the result of ``stage_clicks``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from footfall.folders import materialize
from footfall.functions.clock import MINUTE, utc_day
from footfall.operators import parsing
from footfall.operators.joins import with_group_aggregates
from footfall.operators.sequences import (
    HOT_KEY_MIN_ROWS,
    chain_spans,
    pair_consecutive_rows,
    sessionize,
    apply_with_skew_split,
)

CLICK_ORDER = ("request_time", "line_id")
CLICK_COLUMNS = ("host", *CLICK_ORDER, "path")
VISIT_TIMEOUT_SECONDS = 30 * MINUTE
VISIT_KEY = ["host", "session_start"]


def stage_clicks(lines: DataFrame) -> DataFrame:
    """Parse access log lines once into a narrow staging table for this module's operators."""
    return materialize(parsing.parse_requests(lines).select(*CLICK_COLUMNS))


def visits(
    requests: DataFrame,
    timeout: int = VISIT_TIMEOUT_SECONDS,
    busy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return each visit's start and end times, request and path counts, and entry and exit path."""

    def aggregate_visits(df: DataFrame, is_hot: bool) -> DataFrame:
        return df.groupBy(*VISIT_KEY).agg(
            F.max("request_time").alias("end_time"),
            count("*").alias("requests"),
            count_distinct("path").alias("paths"),
            min_by("path", struct(*CLICK_ORDER)).alias("entry_path"),
            max_by("path", struct(*CLICK_ORDER)).alias("exit_path"),
        )

    summaries = _apply_per_visit(requests, aggregate_visits, timeout, busy_rows)
    return summaries.withColumnRenamed("session_start", "start_time")


def get_visited_paths(
    requests: DataFrame,
    timeout: int = VISIT_TIMEOUT_SECONDS,
    busy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return one row per visit and distinct requested path."""
    return _apply_per_visit(
        requests,
        lambda df, is_hot: df.select(*VISIT_KEY, "path").distinct(),
        timeout,
        busy_rows,
    )


def extract_transitions(
    requests: DataFrame,
    timeout: int = VISIT_TIMEOUT_SECONDS,
    busy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return ``from_path``, ``to_path`` and ``to_time`` per consecutive request pair in a visit."""
    pairs = apply_with_skew_split(
        requests.select(*CLICK_COLUMNS),
        "host",
        lambda df, is_hot: pair_consecutive_rows(
            df, "host", "request_time", "line_id", is_hot
        ),
        busy_rows,
    )
    gap_seconds = col("current.request_time") - col("previous.request_time")
    return pairs.filter(gap_seconds <= timeout).select(
        col("previous.path").alias("from_path"),
        col("current.path").alias("to_path"),
        col("current.request_time").alias("to_time"),
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Count transitions per ``from_path`` and ``to_path`` as ``moves``."""
    return transitions.groupBy("from_path", "to_path").agg(count("*").alias("moves"))


def compute_transition_shares(transitions: DataFrame) -> DataFrame:
    """Count transitions and add ``move_share``, each count's share of its ``from_path`` total."""
    return (
        with_group_aggregates(
            materialize(count_transitions(transitions)),
            ["from_path"],
            leaving=F.sum("moves"),
        )
        .withColumn("move_share", col("moves") / col("leaving"))
        .drop("leaving")
    )


def compute_funnel(
    requests: DataFrame,
    steps: Mapping[str, str],
    timeout: int = VISIT_TIMEOUT_SECONDS,
    busy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Count all visits per ``visit_day``, and those that reached each funnel step in order.

    ``steps`` maps each output column to its step's path, in funnel order. Other requests may occur
    between two steps.
    """

    def flag_completed_steps(df: DataFrame, is_hot: bool) -> DataFrame:
        """Return one row per visit with a completion flag for each step."""
        # A visit's non-funnel requests are deduplicated into a single row.
        step = when(col("path").isin(*steps.values()), struct(*CLICK_ORDER, "path"))
        df = df.select(*VISIT_KEY, step.alias("step")).distinct()
        df = materialize(df) if is_hot else df
        after_prior_step = lit(True)
        for name, path in steps.items():
            reached_at = F.min(
                when((col("step.path") == path) & after_prior_step, col("step"))
            )
            if is_hot:
                df = with_group_aggregates(df, VISIT_KEY, **{name: reached_at})
            else:
                df = df.withColumn(
                    name, reached_at.over(Window.partitionBy(*VISIT_KEY))
                )
            after_prior_step = col("step") > col(name)
        return df.groupBy(*VISIT_KEY).agg(
            *((count(name) > 0).alias(name) for name in steps)
        )

    return (
        _apply_per_visit(requests, flag_completed_steps, timeout, busy_rows)
        .groupBy(utc_day(col("session_start")).alias("visit_day"))
        .agg(
            count("*").alias("visits"), *(count_if(name).alias(name) for name in steps)
        )
    )


def _apply_per_visit(
    requests: DataFrame,
    transform: Callable[[DataFrame, bool], DataFrame],
    timeout: int,
    busy_rows: int,
) -> DataFrame:
    """Run ``apply_with_skew_split`` on requests tagged with their visit's ``session_start``."""

    def sessionize_and_transform(df: DataFrame, is_hot: bool) -> DataFrame:
        assign_sessions = sessionize if is_hot else chain_spans
        return transform(
            assign_sessions(df, ["host"], "request_time", "request_time", timeout),
            is_hot,
        )

    return apply_with_skew_split(
        requests.select(*CLICK_COLUMNS), "host", sessionize_and_transform, busy_rows
    )
