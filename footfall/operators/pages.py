"""Page popularity metrics on the output of ``parsing.page_hits``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from footfall.functions.clock import HOUR, interval_start
from footfall.operators.ranking import (
    build_rank_order,
    rank_all,
    running_top_k,
    top_k,
    top_k_with_total,
)
from footfall.operators.sequences import with_running_total

BATCH_SECONDS = 2


def with_batch_start(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``: the start of the epoch-aligned interval containing ``arrived_at``."""
    return records.withColumn("batch_start", interval_start("arrived_at", seconds))


def count_page_hits(hits: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count ``hits`` per page, overall or within each group."""
    return hits.groupBy(*per, "page").agg(count("*").alias("hits"))


def top_pages_from_counts(
    counts: DataFrame, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` pages from pre-aggregated hit counts, overall or within each group."""
    return top_k(counts, k, build_rank_order("hits", "page"), per)


def top_pages(hits: DataFrame, k: int = 2, per: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most visited pages, overall or within each group."""
    return top_pages_from_counts(count_page_hits(hits, per), k, per)


def rank_pages(hits: DataFrame) -> DataFrame:
    """Return every page with its ``hits`` and global ``rank``."""
    return rank_all(count_page_hits(hits), build_rank_order("hits", "page"))


def top_pages_with_share(hits: DataFrame, k: int, per: Sequence[str]) -> DataFrame:
    """Return the top ``k`` pages per group with ``hit_share``, their fraction of its hits."""
    ranked = top_k_with_total(
        count_page_hits(hits, per), k, "hits", "page", per, total="all_hits"
    )
    return ranked.withColumn("hit_share", col("hits") / col("all_hits")).drop(
        "all_hits"
    )


def compute_running_totals(hits: DataFrame) -> DataFrame:
    """Compute each page's running total at every ``batch_start`` where it changed.

    The total is valid until ``next_batch_start``. Hits are counted per batch, then summed in hourly
    blocks, so no task processes a page's entire history. A null page is treated as a regular key.
    """
    counts = count_page_hits(hits, ["batch_start"])
    return with_running_total(
        counts, ["page"], "batch_start", "hits", block=HOUR
    ).select(
        "page",
        "batch_start",
        col("hits").alias("batch_hits"),
        col("running_total").alias("total_hits"),
        col("next_position").alias("next_batch_start"),
    )


def running_top_pages(hits: DataFrame, k: int = 2) -> DataFrame:
    """Return the top ``k`` pages by running total after each batch.

    A null page is a placeholder for its batch and is not ranked.
    """
    totals = compute_running_totals(hits).select(
        "batch_start", "page", col("total_hits").alias("hits")
    )
    return running_top_k(totals, k, "batch_start", "page", "hits", block=HOUR)
