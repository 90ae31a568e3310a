"""Fixed-size, mergeable sketches for distinct counts and frequent items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    struct,
    when,
)

from footfall.operators.ranking import build_rank_order

# 2**14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
REGISTER_BITS = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate a column into a mergeable HyperLogLog sketch of its distinct values."""
    return hll_sketch_agg(column, REGISTER_BITS)


def estimate_distinct_count(sketch: Column, at_most: Column) -> Column:
    """Estimate a sketch's distinct count, capped at its input row count ``at_most``."""
    return least(hll_sketch_estimate(sketch), at_most)


def frequent_items(
    counts: DataFrame, item_col: str, count_col: str, max_items: int
) -> DataFrame:
    """Reduce counts to a Misra-Gries summary of at most ``max_items`` rows.

    ``counts`` may be the union of an earlier summary and new counts. After any number of merges,
    an item is undercounted by at most the grand total divided by ``max_items + 1`` (Agarwal et
    al., "Mergeable Summaries", 2012).
    """
    merged = counts.groupBy(item_col).agg(F.sum(count_col).alias(count_col))
    # If the summary is one item over capacity, subtract the smallest count from every item.
    decrement = when(count("*") > max_items, F.min(count_col)).otherwise(0)
    return (
        merged.orderBy(*build_rank_order(count_col, item_col))
        .limit(max_items + 1)
        .agg(
            collect_list(struct(item_col, count_col)).alias("items"),
            decrement.alias("discount"),
        )
        .select(inline("items"), "discount")
        .select(item_col, (col(count_col) - col("discount")).alias(count_col))
        .filter(col(count_col) > 0)
    )
