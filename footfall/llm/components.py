"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    pmod,
    when,
    xxhash64,
)

from footfall.llm.scratch import store_narrow
from footfall.llm.workers import prepare_workers
from footfall.operators.joins import MAX_HOT_KEYS, skew_join

EDGES_PER_BATCH = 1_000_000
NEIGHBOURS_PER_TASK = 10_000


def connected_components(
    input_edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by its minimum node id.

    ``input_edges`` has two integer columns. Self-loops, duplicates and edges with a null endpoint
    are ignored. To speed up convergence, each task first contracts its own edges in batches of
    ``links_at_once``. Every iteration is materialized, so losing an executor costs at most one.
    """
    prepare_workers(input_edges.sparkSession)
    node = col("node")
    other = col("other")
    smallest = col("smallest")
    edges = store_narrow(
        input_edges.toDF("node", "other")
        .select(node.cast("long"), other.cast("long"))
        .filter(node != other)
        .hint("rebalance", "node")
        .mapInArrow(
            lambda batches: _contract_edge_batches(batches, links_at_once),
            "node long, other long",
        )
    )
    while True:
        reversed_edges = edges.select(other.alias("node"), node.alias("other"))
        node_stats = store_narrow(
            edges.union(reversed_edges)
            .groupBy("node")
            .agg(F.min(other).alias("smallest"), count("*").alias("neighbours"))
        )
        if node_stats.filter((col("neighbours") > 1) & (smallest < node)).isEmpty():
            return edges.withColumnRenamed("other", "component")
        # Large-star connects each node's larger neighbours to the minimum of its neighbourhood;
        # small-star then does the same for its smaller neighbours. Small-star salts high-degree
        # nodes into several buckets, which the next iteration merges.
        large_star = skew_join(
            reversed_edges, node_stats, ["node"], weight="neighbours"
        ).select(other.alias("node"), least(node, smallest).alias("other"))
        hot_nodes = node_stats.orderBy(desc("neighbours"), node).limit(MAX_HOT_KEYS)
        salt = pmod(xxhash64(other), ceil(col("neighbours") / NEIGHBOURS_PER_TASK))
        edges = store_narrow(
            large_star.join(broadcast(hot_nodes), "node", "left")
            .withColumn("smallest", F.min(other).over(Window.partitionBy(node, salt)))
            .select(when(other == smallest, node).otherwise(other), smallest)
            .toDF("node", "other")
            .distinct()
        )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with new edges between component ids."""
    merges = connected_components(edges)
    sizes = components.groupBy("component").count()
    id_mapping = store_narrow(
        sizes.join(merges.toDF("component", "merged"), "component", "left")
    )
    members = skew_join(components, id_mapping, ["component"], weight="count")
    return merges.union(members.select("node", coalesce("merged", "component")))


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory and return non-root nodes with their component's minimum node id."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(indices, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    def contract(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            pa.Table.from_batches(buffer).combine_chunks().to_batches(batch_size)
        ):
            edges = local_connected_components(
                chunk["node"].to_numpy(), chunk["other"].to_numpy()
            )
            yield pa.record_batch(list(edges), names=["node", "other"])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= batch_size:
            yield from contract(buffer)
            buffer = []
    if buffer:
        yield from contract(buffer)
