"""Traffic reports over the well-formed lines of the access log."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import parsing, traffic
from footfall.sources.tables import ACCESS_LOG


def top_pages_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two pages per folder, counting same-named pages in each folder separately."""
    return traffic.folder_top_pages(_load_requests(spark, data_dir))


def daily_trending_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten paths with the largest day-over-day increase in hits, for each day."""
    return traffic.trending_paths(_load_requests(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct hosts and bytes by day, server and status, with subtotals."""
    return traffic.rollup(_load_requests(spark, data_dir))


def top_failing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten paths with the most failures for each error status."""
    return traffic.failing_paths(_load_requests(spark, data_dir))


def heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts that sent ten or more requests within a 10-second window."""
    return traffic.detect_host_bursts(_load_requests(spark, data_dir))


def approx_path_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits and estimated distinct hosts per path, to distinguish reach from repeat hits."""
    return traffic.estimate_path_visitors(_load_requests(spark, data_dir))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_requests(ACCESS_LOG.read(spark, data_dir))
