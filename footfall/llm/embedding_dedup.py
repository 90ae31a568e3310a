"""Near-duplicate detection for embeddings using sorted random-hyperplane LSH (Charikar, 2002).

Each pass sorts the vectors by a key of random hyperplane signs, which places similar vectors close
together. Each vector is compared with a bounded sliding window of neighbours in that order, and the
verified pairs (links) from all passes are merged into connected components. Sorting spreads a large
cluster of duplicates over many tasks, and the window connects it without generating all pairs.
Such a cluster also saturates the windows of vectors on its boundary, so their links are found by an
exact search around the cluster.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from footfall.llm.components import (
    connected_components,
    merge_components,
    local_connected_components,
)
from footfall.llm.scratch import store, store_narrow
from footfall.llm.workers import lengths_to_offsets, prepare_workers
from footfall.operators.joins import skew_join, union_all

WINDOW = 64
KEY_BITS = 64
PASSES_PER_SORT = 4
TILE = 1024

# Recall calibration: the maximum number of probe pairs at the threshold, and the passes per scan.
MAX_PROBES = 1000
PASSES_PER_PROBE_ROUND = 16

# Oversized components are searched in concentric shells, this many per threshold angle.
SHELLS_PER_ANGLE = 4
# Approximate limit on total centroid elements per scan; more centroids require more scans.
CENTRE_PARTS_PER_SCAN = 2_000_000


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    window: int = WINDOW,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each row's key, ``n_links``, ``component_id`` (minimum connected key) and ``kept``.

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``.
    The number of passes scales with the table size so that a pair exactly at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. Recall is then
    measured on the data, and extra passes are run for embeddings concentrated in a narrow cone.
    For oversized components (more than ``window`` vectors), every link of every member is found.
    Link counts within a component are exact, including pairs that never share a window.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different dimensions are never linked. ``key`` is an integer column; a row with a
    null key has no links or component and is kept. Rows with a duplicate key are deduplicated to
    their minimum vector and all receive its result. Other columns are ignored, and empty input
    gives empty output.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1 or window < 1:
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window be at least 1"
        )
    prepare_workers(embeddings.sparkSession)
    rows = embeddings.select(
        col(key).cast("long").alias("node"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    vectors = store(
        rows.filter(
            col("node").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
        )
        .groupBy("node")
        .agg(F.min("vector").alias("vector"))
    )

    def find_links(passes: range) -> DataFrame:
        groups = (
            passes[i : i + PASSES_PER_SORT]
            for i in range(0, len(passes), PASSES_PER_SORT)
        )
        return union_all(
            _find_links_for_passes(vectors, group, threshold, window, seed)
            for group in groups
        )

    n_passes = estimate_passes(vectors.count(), threshold, recall, window)
    components = connected_components(find_links(range(n_passes)))
    oversized = _get_oversized_components(components, window)
    probe_pool = vectors.join(oversized, "node", "anti")
    if (
        n_required := _calibrate_passes(
            vectors, probe_pool, threshold, recall, window, seed
        )
    ) > n_passes:
        components = connected_components(
            components.union(find_links(range(n_passes, n_required)))
        )
        oversized = _get_oversized_components(components, window)

    # New members of an oversized component may have undetected links, so search them as well.
    frontier = oversized
    while (
        links := _find_cross_component_links(vectors, components, frontier, threshold)
    ) is not None:
        components = store_narrow(merge_components(components, links))
        visited = oversized
        oversized = _get_oversized_components(components, window)
        frontier = oversized.join(visited, "node", "anti")
    roots = components.select(col("component").alias("node"), "component").distinct()
    members = vectors.join(components.union(roots), "node")

    component = coalesce("component", "node")
    return rows.join(_count_links(members, threshold), "node", "left").select(
        col("node").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def estimate_passes(vectors: int, threshold: float, recall: float, window: int) -> int:
    """Estimate the passes needed for isotropic vectors, where each key bit halves the candidates.

    A pair collides in a pass if its keys share enough bits to leave half a window of candidates.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = bit_match_prob ** math.log2(max(2, 2 * vectors / window))
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))


def _calibrate_passes(
    vectors: DataFrame,
    probe_pool: DataFrame,
    threshold: float,
    recall: float,
    window: int,
    seed: int,
) -> int:
    """Return the number of passes needed to reach ``recall`` on this data, using probe pairs.

    Up to ``MAX_PROBES`` vectors from ``probe_pool`` are each paired with a synthetic neighbour
    exactly at the threshold. A pair collides in a pass if fewer than ``window`` vectors sort
    between the two, which is counted without sorting the table.
    """
    sample = (
        probe_pool.orderBy(xxhash64("node", lit(seed)))
        .limit(MAX_PROBES)
        .toArrow()["vector"]
    )
    if not len(sample):
        return 0
    pairs = _generate_probe_pairs(sample.combine_chunks(), threshold, seed)
    probes = vectors.sparkSession.sparkContext.broadcast(pairs)
    missed = np.ones(len(sample), bool)
    for start in itertools.count(0, PASSES_PER_PROBE_ROUND):
        passes = range(start, start + PASSES_PER_PROBE_ROUND)
        for pass_id, n_between in zip(
            passes, _count_vectors_between(vectors, probes, passes, seed)
        ):
            missed &= n_between >= window
            if 1 - missed.mean() >= recall:
                return pass_id + 1


def _generate_probe_pairs(
    vectors: pa.Array, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and copies rotated to the given ``cosine`` similarity.

    Each rotation is half random and half towards another sampled vector. A purely random one would
    leave the dense region where real neighbours lie, and so overestimate recall.
    """
    unit_vecs, dims = _normalize_vectors(vectors)
    noise = np.random.default_rng([seed, 0, 1]).standard_normal(unit_vecs.shape)
    tangents = _normalised(noise) + np.roll(unit_vecs, 1, axis=0)
    tangents *= np.arange(unit_vecs.shape[1]) < dims[:, None]
    tangents -= unit_vecs * (tangents * unit_vecs).sum(axis=1, keepdims=True)
    return unit_vecs, cosine * unit_vecs + math.sqrt(1 - cosine**2) * _normalised(
        tangents
    )


def _count_vectors_between(
    vectors: DataFrame, probes: Broadcast, passes: range, seed: int
) -> np.ndarray:
    """For each pass and probe pair, count the vectors whose key lies between the pair's keys."""
    shape = len(passes), len(probes.value[0])

    def count_partition(batches):
        low, high = np.sort(
            [_compute_lsh_keys(side, passes, seed).T for side in probes.value], axis=0
        )
        n_between = np.zeros(shape, np.int64)
        for batch in batches:
            unit_vecs, _ = _normalize_vectors(batch["vector"])
            for i, keys in enumerate(
                np.sort(_compute_lsh_keys(unit_vecs, passes, seed).T)
            ):
                batch_counts = keys.searchsorted(high[i]) - keys.searchsorted(
                    low[i], side="right"
                )
                n_between[i] += np.maximum(batch_counts, 0)
        cells = np.flatnonzero(n_between)
        yield pa.record_batch({"cell": cells, "vectors": n_between.flat[cells]})

    counts = vectors.select("vector").mapInArrow(
        count_partition, "cell long, vectors long"
    )
    totals = counts.groupBy("cell").agg(F.sum("vectors").alias("vectors")).toArrow()
    n_between = np.zeros(shape, np.int64)
    n_between.flat[totals["cell"].to_numpy()] = totals["vectors"].to_numpy()
    return n_between


def _compute_lsh_keys(unit_vecs: np.ndarray, passes: range, seed: int) -> np.ndarray:
    """Compute each vector's LSH key for each pass, with one sign bit per random hyperplane."""
    planes = [
        np.random.default_rng([seed, pass_id]).standard_normal(
            (unit_vecs.shape[1], KEY_BITS)
        )
        for pass_id in passes
    ]
    return (
        np.packbits(unit_vecs @ np.hstack(planes) > 0, axis=1)
        .view(">i8")
        .astype(np.int64)
    )


def _find_links_for_passes(
    vectors: DataFrame, passes: range, threshold: float, window: int, seed: int
) -> DataFrame:
    """Return the contracted links for a group of passes that share one sort.

    Rows on either side of a partition boundary are compared again, so windows span partitions.
    """

    @arrow_udf("array<long>")
    def lsh_keys_udf(values: pa.Array) -> pa.Array:
        keys = _compute_lsh_keys(_normalize_vectors(values)[0], passes, seed).ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, len(passes)), keys)

    def scan_partition(batches):
        return _scan_sorted_partition(batches, threshold, window)

    def find_boundary_links(boundary_rows):
        sorted_rows = boundary_rows.sort_by("other").combine_chunks().to_batches()[0]
        return pa.table(
            _find_window_links(sorted_rows, threshold, window), names=["node", "other"]
        )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    scan_results = store(
        vectors.select(
            posexplode(lsh_keys_udf("vector")).alias("pass", "key"), "node", "vector"
        )
        .orderBy("pass", "key", "node")
        .select("node", "vector")
        .mapInArrow(
            scan_partition, f"node long, other long, seam long, vector {vector_type}"
        )
    )
    boundaries = scan_results.filter(col("seam").isNotNull()).groupBy("seam")
    links = scan_results.filter(col("seam").isNull()).select("node", "other")
    return links.union(boundaries.applyInArrow(find_boundary_links, links.schema))


def _scan_sorted_partition(
    batches: Iterable[pa.RecordBatch], threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's links, followed by its boundary rows.

    For boundary rows, ``seam`` is the boundary id and ``other`` is the offset from that boundary.
    """
    names = ["node", "other", "seam", "vector"]
    head = []
    tail = []
    for batch in batches:
        rows = pa.concat_batches([*tail, batch])
        node, other = _find_window_links(rows, threshold, window)
        null_columns = pa.nulls(len(node), pa.int64()), pa.nulls(
            len(node), batch["vector"].type
        )
        yield pa.record_batch([node, other, *null_columns], names=names)
        head = [pa.concat_batches([*head, batch[:window]])[:window]]
        tail = [rows[-window:]]
    partition_id = TaskContext.get().partitionId()
    for boundary_id, rows in enumerate(head + tail, partition_id):
        offsets = np.arange(len(rows)) - window * (boundary_id > partition_id)
        columns = [
            rows["node"],
            offsets,
            np.full(len(rows), boundary_id),
            rows["vector"],
        ]
        yield pa.record_batch(columns, names=names)


def _find_window_links(
    rows: pa.RecordBatch, threshold: float, window: int
) -> list[np.ndarray]:
    """Compare each row with the next ``window`` rows and contract the links with union-find."""
    (unit_vecs, dims), nodes = (
        _normalize_vectors(rows["vector"]),
        rows["node"].to_numpy(),
    )
    contracted = []
    for start in range(0, len(rows), 4 * window):
        query = slice(start, start + 4 * window)
        target = slice(start, start + 5 * window)
        left, right = np.add(
            np.nonzero(unit_vecs[query] @ unit_vecs[target].T >= threshold), start
        )
        is_link = (
            (left < right) & (right <= left + window) & (dims[left] == dims[right])
        )
        contracted.append(
            local_connected_components(nodes[left[is_link]], nodes[right[is_link]])
        )
    return list(np.hstack(contracted))


def _get_oversized_components(components: DataFrame, window: int) -> DataFrame:
    """Return ``node`` and ``component`` for all members of components larger than ``window``."""
    sizes = store_narrow(
        components.groupBy("component").count().filter(col("count") >= window)
    )
    non_roots = skew_join(components, sizes, ["component"], weight="count")
    roots = sizes.select(col("component").alias("node"), "component")
    return store_narrow(roots.union(non_roots.select("node", "component")))


def _find_cross_component_links(
    vectors: DataFrame, components: DataFrame, frontier: DataFrame, threshold: float
) -> DataFrame | None:
    """Return all component pairs linked through a ``frontier`` vector, or None if there are none.

    Frontier vectors are bucketed into shells by their angle to the centroid. By the triangle
    inequality, a vector can link to a shell only if its own angle to the centroid is at most the
    shell's radius plus the threshold angle. These candidates are compared with the whole shell, in
    tiles. Shells prevent a few outliers from widening the search radius for all other members.
    """
    if frontier.isEmpty():
        return None
    keys = ["component", "shell"]
    angle = acos(greatest(least("cosine", lit(1)), lit(-1)))
    members, centroids = _compute_centroid_similarities(vectors.join(frontier, "node"))
    members = members.withColumn(
        "shell", floor(angle * SHELLS_PER_ANGLE / math.acos(threshold))
    )
    # The tolerance covers floating-point error at small angles.
    search_radius = (F.max(angle) + math.acos(threshold) + 1e-6).alias("reach")
    shells = store_narrow(
        members.groupBy(keys).agg(search_radius, count("*").alias("size"))
    )
    labelled_vectors = vectors.join(components, "node", "left").select(
        "node", "vector", coalesce("component", "node").alias("own")
    )
    candidates = _within_reach(
        labelled_vectors, shells.join(centroids.drop("size"), "component")
    )
    if candidates.isEmpty():
        return None

    def compare_tile(tile):
        return _find_tile_links(tile, threshold)

    sizes = store_narrow(
        candidates.groupBy(keys).agg(count("*").alias("near")).join(shells, keys)
    )
    queries = skew_join(candidates.join(vectors, "node"), sizes, keys, weight="near")
    targets = skew_join(members, sizes, keys, weight="size").withColumn(
        "own", col("component")
    )
    tiles = _group_into_tiles(
        queries, targets.select(queries.columns), keys, "near", "size"
    )
    links = store_narrow(
        tiles.applyInArrow(compare_tile, "own long, component long").distinct()
    )
    return None if links.isEmpty() else links


def _within_reach(labelled_vectors: DataFrame, shells: DataFrame) -> DataFrame:
    """Pair each ``node`` and its ``own`` component with all in-range shells of other components."""

    def scan(shell_subset: DataFrame) -> DataFrame:
        shells_bc = labelled_vectors.sparkSession.sparkContext.broadcast(
            shell_subset.toArrow().combine_chunks()
        )

        def search(batches):
            for batch in batches:
                for shell_batch in filter(len, shells_bc.value.to_batches(TILE)):
                    yield from _find_candidate_shells(batch, shell_batch)

        return store(
            labelled_vectors.mapInArrow(
                search, "node long, own long, component long, shell long"
            )
        )

    n_scans = math.ceil(
        shells.agg(F.sum(size("centre"))).first()[0] / CENTRE_PARTS_PER_SCAN
    )
    bucket = pmod(xxhash64("component", "shell"), lit(n_scans))
    return union_all(scan(shells.filter(bucket == i)) for i in range(n_scans))


def _find_candidate_shells(
    batch: pa.RecordBatch, shells: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    centroids, centroid_dims = _normalize_vectors(shells["centre"])
    min_cosines = np.cos(np.minimum(shells["reach"].to_numpy(), math.pi)) - 1e-9
    for start in range(0, len(batch), TILE):
        rows = batch[start : start + TILE]
        unit_vecs, dims = _normalize_vectors(rows["vector"])
        width = min(unit_vecs.shape[1], centroids.shape[1])
        row, shell = np.nonzero(
            unit_vecs[:, :width] @ centroids[:, :width].T >= min_cosines
        )
        is_cross_component = (
            rows["own"].to_numpy()[row] != shells["component"].to_numpy()[shell]
        )
        pairs = {name: rows[name].take(row) for name in ("node", "own")}
        pairs |= {name: shells[name].take(shell) for name in ("component", "shell")}
        yield pa.record_batch(pairs).filter(
            is_cross_component & (dims[row] == centroid_dims[shell])
        )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the ``own`` and target ``component`` of each query vector that links to a target."""
    unit_vecs, _ = _normalize_vectors(tile["vector"].combine_chunks())
    is_query = tile["asks"].to_numpy()
    has_link = (unit_vecs[is_query] @ unit_vecs[~is_query].T >= threshold).any(axis=1)
    return tile.select(["own", "component"]).take(np.flatnonzero(is_query)[has_link])


def _compute_centroid_similarities(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members with their ``cosine`` to the component centroid, and the centroids."""

    @arrow_udf("array<double>")
    def normalize_udf(values: pa.Array) -> pa.Array:
        unit_vecs, dims = _normalize_vectors(values)
        elements = unit_vecs[np.arange(unit_vecs.shape[1]) < dims[:, None]]
        return pa.ListArray.from_arrays(lengths_to_offsets(dims), elements)

    @arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_normalize_vectors(left)[0] * _normalize_vectors(right)[0]).sum(axis=1)
        )

    members = store(members)
    centroid = sort_array(collect_list(struct("place", "part")))["part"]
    centroids = store(
        members.select(
            "component", posexplode(normalize_udf("vector")).alias("place", "part")
        )
        .groupBy("component", "place")
        .agg(F.sum("part").alias("part"), count("*").alias("size"))
        .groupBy("component", "size")
        .agg(centroid.alias("centre"))
    )
    members = store(
        skew_join(members, centroids, ["component"], weight="size").select(
            "node",
            "component",
            "vector",
            cosine_udf("vector", "centre").alias("cosine"),
        )
    )
    return members, centroids


def _group_into_tiles(
    queries: DataFrame,
    targets: DataFrame,
    keys: list[str],
    n_queries_col: str,
    n_targets_col: str,
) -> GroupedData:
    """Group rows into bounded-size tiles that cover each query-target pair of a key exactly once.

    ``n_queries_col`` and ``n_targets_col`` name the columns with each side's row count per key.
    """

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64("node"), ceil(col(count_col) / TILE))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / TILE) - 1))

    queries = queries.withColumns(
        {
            "asks": lit(True),
            "asking_tile": assign_tile(n_queries_col),
            "tile": explode_tiles(n_targets_col),
        }
    )
    targets = targets.withColumns(
        {
            "asks": lit(False),
            "asking_tile": explode_tiles(n_queries_col),
            "tile": assign_tile(n_targets_col),
        }
    )
    return queries.union(targets).groupBy(*keys, "asking_tile", "tile")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``node``, ``component`` and the exact ``n_links`` for each component member.

    Vectors within half the threshold angle of the centroid form the component's core. By the
    triangle inequality they are all linked, so they are counted without comparison. Only non-core
    (``rim``) vectors are compared with their component, in bounded-size tiles that return counts.
    """
    in_core = col("cosine") >= math.cos(math.acos(threshold) / 2) + 1e-9
    members = (
        _compute_centroid_similarities(members)[0]
        .withColumn("in_core", in_core)
        .drop("cosine")
    )
    size_aggs = count("*").alias("size"), count_if(~col("in_core")).alias("rim")
    members = skew_join(
        members,
        store(members.groupBy("component").agg(*size_aggs)),
        ["component"],
        weight="size",
    )

    def compare_tile(tile):
        return _count_tile_links(tile, threshold)

    queries = members.filter(~col("in_core"))
    targets = members.filter(col("rim") > 0)
    tile_counts = _group_into_tiles(
        queries, targets, ["component"], "rim", "size"
    ).applyInArrow(compare_tile, "node long, component long, n_links long")
    core_counts = members.filter("in_core").select(
        "node", "component", col("size") - col("rim") - 1
    )
    counts = tile_counts.union(core_counts).groupBy("node", "component")
    return counts.agg(F.sum("n_links").alias("n_links"))


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count links in a tile, for non-core vectors as queries and for core vectors as targets."""
    unit_vecs, _ = _normalize_vectors(tile["vector"].combine_chunks())
    nodes, is_query, in_core = (
        tile[name].to_numpy() for name in ("node", "asks", "in_core")
    )
    links = (unit_vecs[is_query] @ unit_vecs[~is_query].T >= threshold) & (
        nodes[is_query, None] != nodes[~is_query]
    )
    counts = np.zeros(len(tile), np.int64)
    counts[is_query], counts[~is_query] = (
        links.sum(axis=1),
        links.sum(axis=0) * in_core[~is_query],
    )
    return tile.select(["node", "component"]).append_column("n_links", pa.array(counts))


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized, zero-padded vectors and their original dimensions."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dims.max()))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return _normalised(matrix), dims


def _normalised(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)
