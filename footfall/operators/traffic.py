"""Traffic reports built on the output of ``parsing.parse_requests``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from footfall.functions.access import extract_directory, last_segment
from footfall.functions.clock import Windows
from footfall.operators.ranking import build_rank_order, top_k, top_k_with_total
from footfall.operators.sketches import estimate_distinct_count, build_distinct_sketch

ERROR_STATUS_RANGE = (400, 599)


def folder_top_pages(requests: DataFrame, k: int = 2) -> DataFrame:
    """Return the ``k`` most requested page names per folder, with the folder's total hits."""
    path = col("path")
    # Split paths after aggregating: once per distinct path instead of once per request.
    counts = (
        requests.groupBy("path")
        .agg(count("*").alias("hits"))
        .select(
            extract_directory(path).alias("folder"),
            last_segment(path).alias("page_name"),
            "hits",
        )
    )
    return top_k_with_total(
        counts, k, "hits", "page_name", per=["folder"], total="folder_hits"
    )


def trending_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` paths that gained the most hits over the previous calendar day."""
    prior_day = (
        Window.partitionBy("path")
        .orderBy(unix_date("request_day"))
        .rangeBetween(-1, -1)
    )
    gains = (
        requests.groupBy("request_day", "path")
        .agg(count("*").alias("hits"))
        .withColumn("previous_hits", coalesce(F.sum("hits").over(prior_day), lit(0)))
        .withColumn("gain", col("hits") - col("previous_hits"))
    )
    return top_k(
        gains.filter(col("gain") > 0),
        k,
        build_rank_order("gain", "path"),
        per=["request_day"],
    )


def rollup(requests: DataFrame) -> DataFrame:
    """Roll up requests, exact distinct hosts and bytes by day, server and status, with subtotals.

    ``depth`` is the number of these three columns that a row is grouped by.
    """
    dimensions = ["request_day", "server_name", "status"]
    measures = [
        count("*").alias("requests"),
        count_distinct("host").alias("hosts"),
        coalesce(F.sum("response_bytes"), lit(0)).alias("response_bytes"),
    ]
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    return (
        requests.rollup(*dimensions)
        .agg(depth, *measures)
        .select("depth", *dimensions, "requests", "hosts", "response_bytes")
    )


def failing_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` paths with the most failures for each error status."""
    error_status = when(col("status").between(*ERROR_STATUS_RANGE), col("status"))
    # Window partitions stay small: a path has one row per error status and one for all the rest.
    failures = (
        requests.groupBy("path", error_status.alias("status"))
        .agg(count("*").alias("failures"), F.max("request_time").alias("last_failure"))
        .withColumn("requests", F.sum("failures").over(Window.partitionBy("path")))
        .filter(col("status").isNotNull())
        .withColumn("failure_share", col("failures") / col("requests"))
        .select(
            "status", "path", "failures", "requests", "failure_share", "last_failure"
        )
    )
    return top_k(failures, k, build_rank_order("failures", "path"), per=["status"])


def detect_host_bursts(
    requests: DataFrame, threshold: int = 10, windows: Windows = Windows()
) -> DataFrame:
    """Return hosts with at least ``threshold`` requests in any window, with their earliest peak."""
    request_count = col("count")
    peak_order = struct(request_count, -col("window_start"))
    return (
        requests.select("host", windows.starts(col("request_time")))
        .groupBy("host", "window_start")
        .count()
        .groupBy("host")
        .agg(
            F.max(request_count).alias("peak_requests"),
            max_by("window_start", peak_order).alias("peak_start"),
            count_if(request_count >= threshold).alias("heavy_windows"),
            (F.sum(request_count) / windows.overlap).cast("long").alias("requests"),
        )
        .filter(col("heavy_windows") > 0)
    )


def daily_path_hits(requests: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count total and late hits (those with a later ``file_day``) per request day and path."""
    return requests.groupBy(*per, "request_day", "path").agg(
        count("*").alias("hits"),
        count_if(col("file_day") > col("request_day")).alias("late_hits"),
        F.max("file_day").alias("last_file_day"),
    )


def estimate_path_visitors(requests: DataFrame) -> DataFrame:
    """Return exact hits and approximate distinct hosts per path, in one shuffle of sketches."""
    hits = count("*")
    hosts = estimate_distinct_count(build_distinct_sketch("host"), at_most=hits)
    return requests.groupBy("path").agg(
        hits.alias("hits"), hosts.alias("estimated_hosts")
    )
