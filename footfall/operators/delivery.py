"""Reconciliation and latency metrics for feed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    rtrim,
    struct,
    unix_millis,
    unix_seconds,
)

from footfall.functions.clock import Windows
from footfall.operators.joins import union_all
from footfall.operators.offsets import PARTITION_KEYS

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Within a topic partition, a quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def find_mismatched_lines(**deliveries: DataFrame) -> DataFrame:
    """Return lines whose counts (``<name>_copies``) differ between deliveries of the same feed.

    Line endings are ignored, since some transports keep them and others do not.
    """
    line = rtrim("line", lit("\r\n")).alias("line")
    tagged = union_all(
        df.filter(col("line").isNotNull()).select(line, lit(name).alias("delivery"))
        for name, df in deliveries.items()
    )
    counts = {
        f"{name}_copies": count_if(col("delivery") == name) for name in deliveries
    }
    return (
        tagged.groupBy("line")
        .agg(*(count.alias(column) for column, count in counts.items()))
        .filter(least(*counts) != greatest(*counts))
    )


def compare_arrival_and_event_time(
    actions: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compare per-window counts of timed actions by arrival time and by event time."""
    timestamps = array(
        struct(lit(True).alias("arrival"), unix_seconds("arrived_at").alias("seconds")),
        struct(
            lit(False).alias("arrival"), unix_seconds("event_time").alias("seconds")
        ),
    )
    is_arrival = col("arrival")
    return (
        actions.select(inline(timestamps))
        .select("arrival", windows.starts(col("seconds")))
        .groupBy("window_start")
        .agg(
            count_if(is_arrival).alias("by_arrival"),
            count_if(~is_arrival).alias("by_event"),
        )
        .select("window_start", windows.end(), "by_arrival", "by_event")
        .withColumn("difference", col("by_arrival") - col("by_event"))
    )


def arrival_delays(actions: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of arrival delay per topic partition."""
    delay_ms = unix_millis("arrived_at") - col("timestamp")
    quantiles = percentile_approx(
        delay_ms, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return actions.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("actions"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
        F.max(delay_ms).alias("max_ms"),
    )
