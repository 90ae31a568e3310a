"""Iterative algorithms on a directed graph of ``node`` rows and ``source``/``target`` edge rows.

Each iteration is checkpointed to the shared folder, which truncates lineage and limits the cost of
a lost executor to one iteration. Edges are shuffled at most once across all iterations.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.folders import checkpointed, materialize
from footfall.operators.joins import broadcast_if_small, is_small, union_all
from footfall.session import session_settings

# Out-degree above which a node's edges are salted across multiple tasks.
HUB_EDGES = 100_000
# Maximum number of visited-node tables a search keeps before compacting them.
MAX_TABLES = 16
# Doubling the stride costs about three search steps, so it is only worthwhile past this depth.
SINGLE_STEPS = 16
# Row limit for doubling the stride; raised to the graph's edge count if that is larger.
ROUTE_BUDGET = 2_000_000


class Edges:
    """A materialized edge list for repeated joins on the source node."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)

    def leaving(self, nodes: DataFrame, few: bool) -> DataFrame:
        """Join nodes to their outgoing edges. Nodes are broadcast if ``few``, else shuffled."""
        nodes = nodes.withColumnRenamed("node", "source")
        if few:
            return self.rows.join(broadcast(nodes), "source")
        salts = explode(sequence(lit(0), coalesce("salts", lit(1)) - 1))
        salted_nodes = nodes.join(self._hubs, "source", "left").withColumn(
            "salt", salts
        )
        return self.layout.join(salted_nodes.hint("shuffle_hash"), ["source", "salt"])

    @cached_property
    def layout(self) -> DataFrame:
        """The edges partitioned by source and ``salt``, which splits up high-degree sources."""
        salt = pmod(xxhash64("target"), coalesce("salts", lit(1)))
        salted = self.rows.join(self._hubs, "source", "left").withColumn("salt", salt)
        # A checkpoint preserves its partitioning only if adaptive query execution is disabled.
        with session_settings(
            self.rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            return checkpointed(salted.drop("salts").repartition("source", "salt"))

    @cached_property
    def _hubs(self) -> DataFrame:
        salts = self.rows.groupBy("source").agg(
            ceil(count("*") / HUB_EDGES).alias("salts")
        )
        return broadcast_if_small(materialize(salts.filter(col("salts") > 1)))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank ``score`` over a fixed number of iterations. Scores sum to 1.

    An edge's ``share`` is the fraction of its source's score that it contributes. A dangling node
    (one without outgoing edges) distributes its score evenly over all nodes.
    """
    nodes, links = materialize(nodes), Edges(edges)
    num_nodes = max(nodes.count(), 1)
    use_broadcast = is_small(nodes)
    zero_inflows = nodes.select("node", lit(0.0).alias("inflow"))
    scores = nodes.select("node", lit(1 / num_nodes).alias("score"))
    for _ in range(iterations):
        contribution = damping * col("score") * col("share")
        contributions = links.leaving(scores, use_broadcast).select(
            "target", contribution
        )
        metrics = Observation()
        inflows = checkpointed(
            zero_inflows.union(contributions)
            .groupBy("node")
            .agg(F.sum("inflow").alias("inflow"))
            .observe(metrics, F.sum("inflow").alias("total"))
        )
        # Redistribute the remaining score (teleportation and dangling nodes) evenly.
        base_score = (1 - (metrics.get["total"] or 0.0)) / num_nodes
        scores = inflows.select("node", (col("inflow") + base_score).alias("score"))
    return scores


def shortest_distances(
    nodes: DataFrame, edges: DataFrame, origin: str, budget: int = ROUTE_BUDGET
) -> DataFrame:
    """Compute each node's ``depth``: its minimum hop count from ``origin``, or null if unreachable.

    Uses breadth-first search with no depth limit. Most of a site is near its home page, but
    pagination creates chains of thousands of pages. After the first levels, the search therefore
    doubles its stride (hops per step) whenever the table of routes up to that length fits the row
    budget. Each step writes only newly visited nodes.
    """
    nodes = materialize(nodes)
    routes = Edges(edges.select("source", "target", lit(1).alias("length")))
    budget = max(budget, routes.rows.count())
    depth = col("depth")

    new_nodes = nodes.filter(col("node") == origin).select(
        "node", lit(0).alias("depth")
    )
    visited_tables = [(1, new_nodes)]
    level = 0
    stride = 1
    next_doubling_level = SINGLE_STEPS
    while True:
        frontier = new_nodes.filter(depth == level)
        visited = union_all(df for _, df in visited_tables)
        level += stride
        metrics = Observation()
        new_nodes = checkpointed(
            routes.leaving(frontier, is_small(frontier))
            .groupBy(col("target").alias("node"))
            .agg(F.min(depth + col("length")).alias("depth"))
            .join(visited, "node", "left_anti")
            .observe(
                metrics,
                count("*").alias("new"),
                count_if(depth == level).alias("frontier"),
            )
        )
        visited_tables = _compact_tables(
            [*visited_tables, (metrics.get["new"], new_nodes)]
        )
        if not metrics.get["frontier"]:
            return nodes.join(visited.union(new_nodes), "node", "left")
        if level >= next_doubling_level:
            remaining = routes.rows.join(
                visited.toDF("target", "depth"), "target", "left_anti"
            )
            if _estimate_doubling_rows(remaining, stride) <= budget:
                routes = Edges(_double_routes(materialize(remaining), stride))
                stride = 2 * stride
            else:
                next_doubling_level = 2 * level


def _compact_tables(tables: list[tuple[int, DataFrame]]) -> list[tuple[int, DataFrame]]:
    """Merge the smaller half of the (row count, table) pairs once there are over ``MAX_TABLES``."""
    if len(tables) <= MAX_TABLES:
        return tables
    by_size = sorted(tables, key=lambda table: table[0])
    sizes, small_tables = zip(*by_size[: MAX_TABLES // 2])
    return [
        (sum(sizes), materialize(union_all(small_tables))),
        *by_size[MAX_TABLES // 2 :],
    ]


def _double_routes(routes: DataFrame, stride: int) -> DataFrame:
    """Extend the shortest routes of up to ``stride`` hops to those of up to ``2 * stride`` hops."""
    prefixes = routes.filter(col("length") == stride).select(
        "source", col("target").alias("via")
    )
    extended = prefixes.join(routes.withColumnRenamed("source", "via"), "via")
    return (
        routes.unionByName(
            extended.drop("via").withColumn("length", col("length") + stride)
        )
        .groupBy("source", "target")
        .agg(F.min("length").alias("length"))
    )


def _estimate_doubling_rows(routes: DataFrame, stride: int) -> float:
    """Estimate how many rows ``_double_routes`` would process, using only node degrees."""
    is_full_stride = (col("length") == stride).cast("double")
    targets = routes.select(
        col("target").alias("via"), is_full_stride.alias("in"), lit(0.0).alias("out")
    )
    rows_per_node = (
        targets.union(routes.select("source", lit(0.0), lit(1.0)))
        .groupBy("via")
        .agg(((F.sum("in") + 1) * F.sum("out")).alias("rows"))
    )
    return rows_per_node.agg(F.sum("rows")).first()[0] or 0.0
