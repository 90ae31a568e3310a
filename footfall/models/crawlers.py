"""Detect crawlers by scoring each host against a baseline of typical browsing.

Detection is unsupervised: nearly all hosts are human, so the typical host defines the baseline. A
crawler deviates from it in three ways at once: it has a high request rate, skips the images, styles
and scripts that a browser fetches, and rarely revisits a path. A busy proxy does none of these, so
request volume alone is not used as a signal.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    substring_index,
    var_pop,
)

from footfall.folders import materialize
from footfall.functions.clock import MINUTE, floor_to
from footfall.operators import pages, parsing
from footfall.operators.joins import broadcast_if_small
from footfall.sources.tables import ACCESS_LOG

# File extensions of the static assets that a browser fetches along with a page.
ASSET_EXTENSIONS = (
    "css",
    "js",
    "png",
    "jpg",
    "jpeg",
    "gif",
    "svg",
    "webp",
    "ico",
    "woff",
    "woff2",
)
# Signals are z-scores. Each is capped so that no single signal can flag a host as a crawler.
MAX_SIGNAL = 5.0
CRAWLER_EVIDENCE_THRESHOLD = 7.0
MIN_SPREAD = 0.1


@dataclass(frozen=True)
class OrdinaryBrowsing:
    """Baseline statistics for a typical host. Hosts are weighted equally regardless of volume."""

    pace: float
    pace_spread: float
    asset_share: float
    variety_slope: float
    variety_base: float
    variety_spread: float

    @classmethod
    def fit(cls, host_features: DataFrame) -> "OrdinaryBrowsing":
        log_requests = log("requests")
        log_paths = log("paths")
        p16, median, p84 = (
            percentile_approx(_log_request_rate(), quantile)
            for quantile in (0.16, 0.5, 0.84)
        )
        stats = host_features.agg(
            median,
            greatest((p84 - p16) / 2, lit(MIN_SPREAD)),
            avg(col("assets") / col("requests")),
            regr_slope(log_paths, log_requests),
            regr_intercept(log_paths, log_requests),
            greatest(
                sqrt(var_pop(log_paths) * F.abs(1 - regr_r2(log_paths, log_requests))),
                lit(MIN_SPREAD),
            ),
        )
        return cls(*(value or 0.0 for value in stats.first()))

    def signals(self) -> dict[str, Column]:
        """Return a z-score expression for each signal. Higher values are more crawler-like."""
        expected_assets = self.asset_share * col("requests")
        expected_log_paths = self.variety_base + self.variety_slope * log("requests")
        return {
            "haste": (_log_request_rate() - self.pace) / self.pace_spread,
            "missing_assets": (expected_assets - col("assets"))
            / sqrt(expected_assets + 1),
            "breadth": (log("paths") - expected_log_paths) / self.variety_spread,
        }


def compute_host_features(requests: DataFrame) -> DataFrame:
    """Count requests, distinct paths, active minutes and asset requests per host."""
    extension = lower(substring_index("path", ".", -1))
    return requests.groupBy("host").agg(
        count("*").alias("requests"),
        count_distinct("path").alias("paths"),
        count_distinct(floor_to(col("request_time"), MINUTE)).alias("active_minutes"),
        count_if(extension.isin(*ASSET_EXTENSIONS)).alias("assets"),
    )


def score_hosts(requests: DataFrame) -> DataFrame:
    """Compute each host's signals, a ``score`` from 0 to 1, and ``is_crawler`` (score >= 0.5)."""
    host_features = materialize(compute_host_features(requests))
    signals = OrdinaryBrowsing.fit(host_features).signals()
    signal_cap = lit(MAX_SIGNAL)
    evidence = sum(least(greatest(name, lit(0.0)), signal_cap) for name in signals)
    return (
        host_features.withColumns(signals)
        .withColumn("score", 1 / (1 + exp(CRAWLER_EVIDENCE_THRESHOLD - evidence)))
        .withColumn("is_crawler", col("score") >= 0.5)
    )


def remove_crawlers(lines: DataFrame) -> DataFrame:
    """Filter out access log lines from hosts that ``score_hosts`` classifies as crawlers."""
    crawlers = (
        score_hosts(parsing.parse_requests(lines)).filter("is_crawler").select("host")
    )
    line_host = substring_index("line", " ", 1)
    return lines.join(
        broadcast_if_small(crawlers), line_host == col("host"), "left_anti"
    )


def crawler_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a crawler score for every host in the access log."""
    return score_hosts(parsing.parse_requests(ACCESS_LOG.read(spark, data_dir)))


def human_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages in the access log, excluding crawler traffic."""
    lines = remove_crawlers(ACCESS_LOG.read(spark, data_dir))
    return pages.top_pages(parsing.page_hits(lines), k=10)


def _log_request_rate() -> Column:
    return log(col("requests") / col("active_minutes"))
