"""Reports that rank pages by hit count."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import pages
from footfall.operators.parsing import page_hits
from footfall.sinks.console import report
from footfall.sources.tables import ACCESS_LOG, ACCESS_TOPIC
from footfall.sources.text import read_lines


def file_top_pages(
    spark: SparkSession, path: str, k: int = 2, strict: bool = False
) -> DataFrame:
    """Return the top ``k`` pages in access-log text files. ``strict`` fails on a malformed line."""
    return pages.top_pages(
        page_hits(read_lines(spark, path), "fail" if strict else "drop"), k
    )


def print_top_pages(
    spark: SparkSession, path: str, k: int = 2, strict: bool = False
) -> None:
    """Print ``file_top_pages`` under a caption."""
    report(
        f"The {k} most visited pages",
        file_top_pages(spark, path, k, strict).orderBy("rank"),
    )


def page_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page in the access log with its hit count and overall rank."""
    return pages.rank_pages(page_hits(ACCESS_LOG.read(spark, data_dir)))


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages in each day's log files, with their share of that day's hits."""
    hits = page_hits(ACCESS_LOG.read(spark, data_dir))
    return pages.top_pages_with_share(hits, k=10, per=["file_day"])


def archived_batch_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the top two pages per 2-second batch from the archived topic, without streaming."""
    hits = page_hits(pages.with_batch_start(ACCESS_TOPIC.read(spark, data_dir)))
    return pages.top_pages(hits, per=["batch_start"])


def page_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's running total after every 2-second access topic batch that changed it."""
    return pages.compute_running_totals(
        page_hits(pages.with_batch_start(ACCESS_TOPIC.read(spark, data_dir)))
    )


def running_top_pages_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two pages by running total after every 2-second batch of the access topic."""
    records = pages.with_batch_start(ACCESS_TOPIC.read(spark, data_dir))
    return pages.running_top_pages(page_hits(records, on_error="keep"))
