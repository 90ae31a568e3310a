"""Mixing sources to target weights by systematic sampling.

Uses only Spark built-in functions; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from footfall.llm.scratch import store
from footfall.llm.text import sanitize_text, word_count
from footfall.operators.joins import skew_join
from footfall.operators.ranking import rank_all

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are order-independent, so results are reproducible regardless of partitioning.
EXACT_DECIMAL_TYPE = "decimal(18, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated across sources. ``weights`` is
    either a mapping by source, where unlisted sources have weight 0, or a sequence that is cycled
    over the sources in name order, nulls last. Each target is capped at ``max_epochs`` times its
    source's word count, and the excess is redistributed by weight.

    A document's expected number of copies is ``target / source_size``. These are accumulated into
    a running sum per source, starting from a random offset, and a document is sampled once for each
    integer that its interval crosses. Its copy count is therefore the expected value rounded up or
    down. Because documents are sorted by size, a source deviates from its target by less than the
    size of its largest document.

    Returns one row per input row: ``key``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies``, ``taken`` (words sampled, including repeats) and ``row_hash``, the join
    key for ``apply_mix``. Other columns are ignored. Null and empty texts have size 0 and get no
    copies, and texts are never truncated. A null source is treated like any other. Documents of
    equal size are ordered by a hash seeded with ``seed``, so results are deterministic; keys may be
    null or duplicated. Empty input produces an empty plan.
    """
    doc_sizes = store(
        docs.select(
            col(key).alias("key"),
            struct(col(source).alias("name")).alias("source"),
            word_count(sanitize_text(text)).alias("size"),
            _row_hash(key, text, source).alias("row_hash"),
            monotonically_increasing_id().alias("tie"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    targets = _allocate_word_budget(
        store(_with_weights(sources, weights)), budget, max_epochs
    )

    expected = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    df = skew_join(doc_sizes, targets, ["source"], weight="documents").withColumns(
        {
            "expected": expected.cast(EXACT_DECIMAL_TYPE),
            "draw": xxhash64("row_hash", lit(seed)),
        }
    )
    df = _with_running_sum(
        df, "expected", "source", ["size", "draw", "tie"], into="so_far"
    )
    offset = (pmod(xxhash64("source", lit(seed)), 10**9) / 10**9).cast(
        EXACT_DECIMAL_TYPE
    )
    interval_end = col("so_far") + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("long")
    return df.select(
        col("key").alias(key),
        col("source.name").alias(source),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "row_hash",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Replicate each row of ``docs`` as many times as ``plan`` specifies, keeping all columns.

    Rows with the same key, text and source split their planned copies evenly, and are distributed
    across tasks to avoid skew. An empty input or plan produces an empty mix.
    """
    hashed_docs = docs.select(struct("*"), _row_hash(key, text, source)).toDF(
        "document", "row_hash"
    )
    copy_counts = store(
        plan.groupBy("row_hash").agg(
            F.sum("copies").alias("copies"), count("*").alias("rows")
        )
    )
    is_duplicate = col("rows") > 1
    if copy_counts.filter(is_duplicate).isEmpty():
        docs_with_copies = hashed_docs.join(copy_counts, "row_hash")
    else:
        joined = skew_join(hashed_docs, copy_counts, ["row_hash"], weight="rows")
        unique_docs = joined.filter(~is_duplicate).select("document", "copies")
        docs_with_copies = unique_docs.union(
            _distribute_copies(joined.filter(is_duplicate))
        )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return docs_with_copies.select("document", exploded_copies).select("document.*")


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Split ``copies`` evenly across duplicate rows, returning each ``document`` with its share."""
    helper_cols = {"one": lit(1), "tie": monotonically_increasing_id()}
    numbered = _with_running_sum(
        store(duplicates.withColumns(helper_cols)),
        "one",
        "row_hash",
        ["tie"],
        into="turn",
    )
    row_copies = floor((col("copies") + col("turn").cast("long") - 1) / col("rows"))
    return numbered.select("document", row_copies.alias("copies"))


def _row_hash(key: str, text: str, source: str) -> Column:
    return struct(xxhash64(key).alias("key"), xxhash64(source, text).alias("content"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    weight_array = array(*(lit(float(value)) for value in values))
    name = col("source.name")
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(source).cast("string").alias("name")) for source in weights)
        )
        index = array_position(names, struct(name.cast("string").alias("name"))) - 1
    else:
        sources = rank_all(sources, [name.asc_nulls_last()])
        index = (col("rank") - 1) % len(values)
    return sources.withColumn(
        "weight", coalesce(get(weight_array, index.cast("int")), lit(0.0))
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources.

    Uses water-filling: ``level``, the words per unit of weight, is raised until the uncapped
    sources absorb the remaining budget.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * level
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(28, 12)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(
            level,
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _with_running_sum(
    df: DataFrame, value_col: str, group_col: str, order_cols: Sequence[str], into: str
) -> DataFrame:
    """Add a running sum of ``value_col`` per group, distributing large groups across tasks.

    Rows are range-partitioned and summed within each (group, partition) pair, so only subtotals are
    combined across partitions. The rows are materialised so both steps see the same range bounds.
    """
    partition_cols = [group_col, "part"]
    partitioned = store(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "part", spark_partition_id()
        )
    )
    running_total = F.sum("total").over(Window.partitionBy(group_col).orderBy("part"))
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(value_col).alias("total"))
        .select(
            *partition_cols,
            (running_total.cast("decimal(30, 12)") - col("total")).alias("carried")
        )
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, partition_cols).withColumn(
        into, col("carried") + F.sum(value_col).over(window)
    )
