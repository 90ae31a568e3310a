"""Broadcast, skew and range joins whose cost is proportional to their input size."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    sequence,
)

from footfall.folders import materialize

BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16
BITS_PER_LEVEL = 6
MAX_HOT_KEYS = 1000


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), parts)


def is_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Scan rows of numeric and string columns to estimate whether they fit in ``limit`` bytes."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    row_bytes = BYTES_PER_FIELD * len(rows.columns) + octet_length(
        concat_ws("", *string_cols)
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the measured size of ``rows`` is at most ``limit`` bytes.

    Spark only knows the size of an aggregate after it has shuffled both sides of the join.
    Measuring up front avoids shuffling the large side.
    """
    return broadcast(rows) if is_small(rows, limit) else rows


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Inner-join ``rows`` to a lookup table with one narrow row per key, handling skewed keys.

    The lookup column named by ``weight`` holds each key's row count. The top ``MAX_HOT_KEYS`` keys
    are broadcast, so their rows are not shuffled and no shuffled key accounts for more than 0.1%
    of the rows. Both sides are read twice.
    """
    keys = list(keys)
    hot_keys = lookup.orderBy(desc(weight), *keys).limit(MAX_HOT_KEYS)
    remaining = rows.join(broadcast(hot_keys.select(*keys)), keys, "left_anti")
    return rows.join(broadcast(hot_keys), keys).unionByName(
        remaining.join(lookup, keys)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Broadcast-join the lookup table if it is small; otherwise fall back to ``skew_join``."""
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(keys))
    return skew_join(rows, lookup, keys, weight)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Reads ``rows`` repeatedly; keys must not be null.

    Aggregates are materialized and joined back, since a window would send each group to one task.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = materialize(rows.groupBy(*keys).agg(*agg_exprs, count("*").alias("_rows")))
    return lookup_join(rows, groups, keys, weight="_rows").drop("_rows")


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    point: str,
    start: str,
    until: str,
) -> DataFrame:
    """Join integer points to the half-open ranges that share their key and contain them.

    Both sides are binned and joined on the bin, so a hot key is spread over many tasks and a point
    is compared only with nearby ranges. Bin width scales with range length, so a range of any
    length covers at most about 64 bins. Each point is looked up once per bin width that its key
    uses.
    """
    first, last = col(start), col(until) - 1
    length = col(until).cast("decimal(20)") - first
    level = greatest(floor(log2(length) / BITS_PER_LEVEL), lit(1))
    ranges = ranges.filter(first < col(until)).withColumn(
        "_bits", (level * BITS_PER_LEVEL).cast("int")
    )
    binned_ranges = ranges.withColumn(
        "_bin", explode(sequence(_bin(first), _bin(last)))
    )
    bin_widths = broadcast_if_small(ranges.select(*on, "_bits").distinct())
    return (
        points.join(bin_widths, list(on))
        .withColumn("_bin", _bin(col(point)))
        .join(binned_ranges, [*on, "_bits", "_bin"])
        .filter(col(point).between(first, last))
        .drop("_bits", "_bin")
    )


def _bin(value: Column) -> Column:
    return call_function("shiftright", value, col("_bits"))
