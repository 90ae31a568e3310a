"""Order-dependent, per-key operations that stay parallel under data skew.

A regular key is sorted by one task, which takes a single shuffle. A hot key is split into time
blocks; the blocks are processed in parallel and only their boundaries are merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    shiftright,
    struct,
    when,
)

from footfall.functions.clock import MINUTE, floor_to
from footfall.operators.joins import union_all

HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 10_000
SAMPLE_ROWS_PER_HOT_KEY = 50
POSITION_BLOCK_SIZE = 2**20
TIE_BLOCK_BITS = 14
TIME_BLOCK_SECONDS = 10 * MINUTE


def apply_with_skew_split(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    busy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Apply ``transform(df, is_hot)`` to regular and hot keys separately and union the results.

    Hot keys, those with about ``busy_rows`` rows or more, are detected by sampling. The sample only
    selects a key's code path: every row is processed, and both paths give the same result. If more
    than ``MAX_HOT_KEYS`` qualify, each of the rest holds under a ten-thousandth of the rows.
    """
    fraction = min(1.0, SAMPLE_ROWS_PER_HOT_KEY / busy_rows)
    key_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_counts = key_counts.filter(col("count") >= busy_rows * fraction).orderBy(
        desc("count")
    )
    hot_keys = [row[key] for row in hot_counts.take(MAX_HOT_KEYS)]
    if not hot_keys:
        return transform(df, False)
    non_null_keys = [value for value in hot_keys if value is not None]
    is_hot = when(col(key).isNull(), None in hot_keys).otherwise(
        col(key).isin(non_null_keys)
    )
    return transform(df.filter(~is_hot), False).unionByName(
        transform(df.filter(is_hot), True)
    )


def chain_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: int
) -> DataFrame:
    """Add ``session_start``, grouping a key's spans into one session when at most ``gap`` apart.

    One task sorts each key's spans, so pre-aggregate hot keys rather than passing their raw rows.
    """
    key_window = Window.partitionBy(*keys).orderBy(start)
    max_prior_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(
        max_prior_end.isNull() | (col(start) > max_prior_end + gap), col(start)
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("_opening", new_start)
        .withColumn("session_start", F.max("_opening").over(running_window))
        .drop("_opening")
    )


def sessionize(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: int
) -> DataFrame:
    """Skew-tolerant ``chain_spans`` that also adds ``session_end``. Reads ``spans`` twice.

    Spans that start in the same time bucket of width ``gap`` always share a session, so only one
    aggregate row per bucket is sessionized and the result is joined back to the spans.
    """
    bucketed_spans = spans.withColumn("_slot", floor_to(col(start), max(gap, 1)))
    bucket_bounds = bucketed_spans.groupBy(*keys, "_slot").agg(
        F.min(start).alias("_start"), F.max(end).alias("_end")
    )
    session_end = F.max("_end").over(Window.partitionBy(*keys, "session_start"))
    sessions = chain_spans(bucket_bounds, keys, "_start", "_end", gap).select(
        *keys, "_slot", "session_start", session_end.alias("session_end")
    )
    return bucketed_spans.join(sessions, [*keys, "_slot"]).drop("_slot")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block: int = POSITION_BLOCK_SIZE,
) -> DataFrame:
    """Add the per-key ``running_total`` of ``value_col`` and each row's ``next_position``.

    ``position_col`` is an integer column that is unique within a key. A task sorts at most
    ``block`` positions of a key and uses one aggregate row for each other block. Keys may be null.
    """
    df = df.withColumn("_block", floor_to(col(position_col), block))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    # Use a struct as a null-safe join key: unlike bare columns, null struct fields compare equal.
    join_key = struct(*keys, "_block").alias("_key_block")
    block_summaries = (
        df.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_sum"), F.min(position_col).alias("_first"))
        .withColumn("_before", F.sum("_sum").over(key_window) - col("_sum"))
        .select(join_key, "_before", lead("_first").over(key_window).alias("_after"))
    )
    block_window = Window.partitionBy("_key_block").orderBy(position_col)
    new_columns = {
        "running_total": col("_before") + F.sum(value_col).over(block_window),
        "next_position": coalesce(lead(position_col).over(block_window), "_after"),
    }
    joined = df.select("*", join_key).join(block_summaries, "_key_block")
    return joined.withColumns(new_columns).drop(
        "_block", "_key_block", "_before", "_after"
    )


def pair_consecutive_rows(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, is_hot: bool
) -> DataFrame:
    """Return each pair of consecutive rows per key as the structs ``previous`` and ``current``.

    Rows are ordered by ``time_col`` in seconds, then by the unique integer ``tiebreaker``. For hot
    keys, rows are first paired within a second and a block of tiebreaker values, so that even a
    burst within one second is split. Block boundaries are then paired within ten-minute blocks,
    and finally across the whole key.
    """
    columns = [
        time_col,
        tiebreaker,
        *(name for name in df.columns if name not in (key, time_col, tiebreaker)),
    ]
    levels: list[list[Column]] = [[]]
    if is_hot:
        levels = [
            [col(time_col), shiftright(tiebreaker, TIE_BLOCK_BITS)],
            [floor_to(col(time_col), TIME_BLOCK_SECONDS)],
            [],
        ]
    # A run of rows is represented by its first row and, from the second level on, its last row too.
    runs, last_prefix, pairs = df, "", []
    for level in levels:
        block_columns = {f"_block_{i}": expr for i, expr in enumerate(level)}
        block_window = Window.partitionBy(key, *block_columns).orderBy(
            time_col, tiebreaker
        )
        first = struct(*columns)
        last = struct(*(last_prefix + name for name in columns))
        lagged = (
            lag(last_prefix + name).over(block_window).alias(name) for name in columns
        )
        runs = runs.withColumns(block_columns)
        pairs.append(
            runs.select(key, struct(*lagged).alias("previous"), first.alias("current"))
        )
        runs = (
            runs.groupBy(key, *block_columns)
            .agg(F.min(first).alias("_first"), F.max(last).alias("_last"))
            .select(key, "_first.*", "_last")
        )
        last_prefix = "_last."
    return union_all(pairs).filter(col("previous")[time_col].isNotNull())
