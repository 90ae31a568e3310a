"""Rank rows by a metric in descending order, breaking ties by key for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    lead,
    least,
    monotonically_increasing_id,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from footfall.folders import materialize


def build_rank_order(metric: str, tiebreaker: str) -> list[Column]:
    """Build a ranking's sort order: ``metric`` descending, then ``tiebreaker`` ascending."""
    return [desc(metric), asc(tiebreaker)]


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``rank``.

    Each task emits only its local top ``k`` rows per group, so a large group is not shuffled to a
    single task. For grouped rankings, Spark applies this optimization for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    other_cols = [name for name in df.columns if name not in per]
    if not per:
        top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        return top_rows.select(
            (monotonically_increasing_id() + 1).alias("rank"), *other_cols
        )
    return (
        df.withColumn(
            "rank", row_number().over(Window.partitionBy(*per).orderBy(*order))
        )
        .filter(col("rank") <= k)
        .select(*per, col("rank").cast("long"), *other_cols)
    )


def top_k_with_total(
    counts: DataFrame,
    k: int,
    metric: str,
    tiebreaker: str,
    per: Sequence[str],
    total: str,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``metric``, with the group's sum as ``total``."""
    totals = counts.groupBy(struct(*per).alias("_group")).agg(
        F.sum(metric).alias(total)
    )
    top_rows = top_k(counts, k, build_rank_order(metric, tiebreaker), per)
    # A struct join key is never null, so Spark adds no null filters and both sides share one scan.
    return top_rows.join(totals, struct(*per) == col("_group")).drop("_group")


def rank_all(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Assign global 1-based row numbers in a total order, without using a single partition.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the sizes of the
    preceding partitions. They are materialized because both steps must see the same partitioning.
    """
    indexed = materialize(
        df.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of input size.
    stats = indexed.groupBy("_part").agg(
        count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_part"))
    offsets = stats.select("_part", (cumulative_count - col("last")).alias("_shift"))
    return indexed.join(broadcast(offsets), "_part").select(
        *df.columns, (col("_place") + col("_shift")).alias(rank_col)
    )


def running_top_k(
    totals: DataFrame, k: int, step: str, key: str, metric: str, block: int
) -> DataFrame:
    """Return the top ``k`` keys after each step, given non-decreasing running totals.

    ``totals`` has one row for each key whose total changed at a step; a null key is only a
    placeholder for its step. A key can enter the top ``k`` only if it is in the top ``k`` of that
    step's changes, so at most ``k`` rows per step matter and no step-by-key cross join is needed.

    Steps are processed in parallel, in blocks of width ``block``. Each block is seeded with the top
    ``k`` of the preceding blocks, which is computed from just ``k`` rows per block.
    """
    totals = totals.select(
        step, key, when(col(key).isNotNull(), col(metric)).alias(metric)
    )
    order = build_rank_order(metric, key)
    candidates = top_k(totals, k, order, per=[step]).drop("rank")
    candidates = materialize(candidates.withColumn("_block", floor(col(step) / block)))

    block_totals = candidates.groupBy("_block", key).agg(F.max(metric).alias(metric))
    block_candidates = top_k(block_totals, k, order, per=["_block"])
    previous_top_k = (
        _top_k_per_step(block_candidates, k, "_block", key, metric, per=[])
        .select(
            lead("_block").over(Window.orderBy("_block")).alias("_block"), "leaders"
        )
        .filter(col("_block").isNotNull())
        .select("_block", inline("leaders"))
        .select("_block", col("name").alias(key), (-col("deficit")).alias(metric))
    )
    seeded = candidates.unionByName(previous_top_k, allowMissingColumns=True)
    return (
        _top_k_per_step(seeded, k, step, key, metric, per=["_block"])
        .filter(col(step).isNotNull())
        .select(step, posexplode("leaders").alias("place", "leader"))
        .select(
            step,
            (col("place") + 1).cast("long").alias("rank"),
            col("leader.name").alias(key),
            (-col("leader.deficit")).alias(metric),
        )
    )


def _top_k_per_step(
    changes: DataFrame, k: int, step: str, key: str, metric: str, per: list[str]
) -> DataFrame:
    """Return one row per step with ``leaders``: up to ``k`` (negated total, key) in rank order.

    Each rank keeps its best candidate so far. The worse of the new candidate and the current entry
    becomes the next rank's candidate, unless the current entry is a stale value for the same key.
    """
    step_window = Window.partitionBy(*per).orderBy(asc_nulls_first(step), key)
    preceding_rows = step_window.rowsBetween(Window.unboundedPreceding, -1)
    entry = struct((-col(metric)).alias("deficit"), col(key).alias("name"))
    df = changes.withColumn("_offer", when(col(key).isNotNull(), entry))
    candidate = col("_offer")
    current = col("_holder")
    rank_cols = [f"_place_{index}" for index in range(k)]
    for rank_col in rank_cols:
        should_cascade = candidate.isNotNull() & (current["name"] != col(key))
        df = df.withColumn(
            "_holder", F.min(candidate).over(preceding_rows)
        ).withColumns(
            {
                rank_col: least(candidate, current),
                "_offer": when(should_cascade, greatest(candidate, current)),
            }
        )
    top_entries = array_compact(array(*(F.min(rank_col) for rank_col in rank_cols)))
    return df.groupBy(*per, step).agg(top_entries.alias("leaders"))
