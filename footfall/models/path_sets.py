"""Mine frequent itemsets of paths requested in the same visit, using pattern growth.

FP-growth's conditional pattern bases are stored as flat rows. A prefix tree would be as deep as
the longest visit, and a crawler's visit causes a stack overflow when such a tree is shuffled.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    product,
    size,
    sort_array,
)

from footfall.folders import materialize
from footfall.llm.scratch import store_narrow
from footfall.operators import visits
from footfall.operators.joins import is_small, lookup_join, skew_join, union_all
from footfall.operators.visits import VISIT_KEY
from footfall.sinks.tables import read_parquet
from footfall.sources.tables import ACCESS_LOG

PATH_SET_SCHEMA = (
    "paths string, path_count int, visits bigint, support double, lift double"
)


def find_frequent_itemsets(
    visited_paths: DataFrame, least_visits: int = 10, support_divisor: int = 1000
) -> DataFrame:
    """Find all frequent sets of two or more paths.

    A set must occur in at least ``least_visits`` visits and ``1 / support_divisor`` of all visits.
    ``visited_paths`` must be materialized, with one row per visit and path. ``support`` is a set's
    share of all visits, and ``lift`` is its ratio to the share expected if paths were independent.
    A set is never more frequent than any of its paths, so infrequent paths are pruned first. This
    also bounds the basket size for a proxy that requests everything.
    """
    total_visits = visited_paths.select(*VISIT_KEY).distinct().count()
    min_count = max(least_visits, -(-total_visits // support_divisor))
    # Assign item IDs in ascending frequency order, so the most common paths have few successors.
    frequent_items = store_narrow(
        visited_paths.groupBy("path")
        .count()
        .filter(col("count") >= min_count)
        .orderBy("count", "path")
        .withColumn("item", monotonically_increasing_id())
    )
    baskets = (
        lookup_join(visited_paths, frequent_items, ["path"], weight="count")
        .groupBy(*VISIT_KEY)
        .agg(sort_array(collect_list("item")).alias("rest"))
    )
    itemsets_by_size = list(_iter_itemsets_by_size(baskets, min_count))
    if not itemsets_by_size:
        return read_parquet(visited_paths.sparkSession, PATH_SET_SCHEMA)

    exploded_itemsets = union_all(itemsets_by_size).withColumn("item", explode("items"))
    support = col("visits") / total_visits
    return (
        lookup_join(exploded_itemsets, frequent_items, ["item"], weight="count")
        .groupBy("items", "visits")
        .agg(
            sort_array(collect_list("path")).alias("paths"),
            product(col("count") / total_visits).alias("by_chance"),
        )
        .select(
            array_join("paths", " ").alias("paths"),
            size("items").alias("path_count"),
            "visits",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )


def frequent_path_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of paths frequently requested in the same visit, with their lift."""
    clicks = visits.stage_clicks(ACCESS_LOG.read(spark, data_dir))
    return find_frequent_itemsets(materialize(visits.get_visited_paths(clicks)))


def _iter_itemsets_by_size(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield ``items`` and ``visits`` for frequent pairs, then triples, and so on until none remain.

    Each pattern base counts the ``visits`` containing the prefix ``items`` and the higher-numbered
    items in ``rest``. Identical bases are merged at each size, so visits with the same prefix and
    remaining items add no extra work.
    """
    bases = baskets.select(
        array().cast("array<bigint>").alias("items"), "rest", lit(1).alias("visits")
    )
    extended_items = array_append("items", col("item"))
    visit_count = F.sum("visits").alias("visits")
    while True:
        merged = store_narrow(
            bases.filter(size("rest") > 1).groupBy("items", "rest").agg(visit_count)
        )
        all_but_last = F.slice("rest", 1, size("rest") - 1)
        bases = merged.select(
            "*", posexplode(all_but_last).alias("place", "item")
        ).select(
            extended_items.alias("items"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "visits",
        )
        extensions = store_narrow(
            bases.select("items", explode("rest").alias("item"), "visits")
            .groupBy("items", "item")
            .agg(visit_count)
            .filter(col("visits") >= min_count)
        )
        if extensions.isEmpty():
            return
        yield extensions.select(extended_items.alias("items"), "visits")
        bases = _prune_bases(bases, extensions)


def _prune_bases(bases: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune each base's ``rest`` to the items that extend its prefix to a frequent itemset."""
    successors = (
        extensions.groupBy("items")
        .agg(collect_list("item").alias("successors"), F.sum("visits").alias("weight"))
        .filter(size("successors") > 1)
    )
    # Estimate the size of the successor lists from the rows they were aggregated from.
    if is_small(extensions):
        joined = bases.join(broadcast(successors), "items")
    else:
        joined = skew_join(bases, successors, ["items"], weight="weight")
    pruned_suffix = sort_array(array_intersect("rest", "successors"))
    return joined.select("items", pruned_suffix.alias("rest"), "visits")
