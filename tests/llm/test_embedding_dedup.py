import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from footfall.llm import embedding_dedup, queries
from footfall.llm.embedding_dedup import near_duplicates, estimate_passes
from footfall.session import session_settings
from tests.llm.support import reference_components
from tests.support import collect_sorted_rows


def table(vectors, keys=None, part=pa.float64()) -> pa.Table:
    keys = pa.array(range(len(vectors)) if keys is None else keys, pa.int64())
    return pa.table(
        {"vec_id": keys, "embedding": pa.array(list(vectors), pa.list_(part))}
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (key, adjacency[key].sum(), root, key == root) for key, root in roots.items()
    ]


def test_clusters_larger_than_window_get_exact_link_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE", 60)
    normal = np.random.default_rng(0).standard_normal
    clusters = [normal(32) + noise * normal((200, 32)) for noise in (0, 0.03, 0.2)]
    vectors = np.vstack([*clusters, normal((400, 32))]).astype(np.float32)
    pq.write_table(table(vectors, part=pa.float32()), tmp_path / "embeddings.parquet")
    assert collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, str(tmp_path))
    ) == brute_force_dedup(vectors)


def test_finds_all_links_for_cluster_boundary_vectors(spark, monkeypatch):
    """Each boundary vector matches only a few of 3,000 near-duplicates, plus one outer vector."""
    monkeypatch.setattr(embedding_dedup, "CENTRE_PARTS_PER_SCAN", 150)
    normal = np.random.default_rng(3).standard_normal
    directions = normal((3000, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    rings = [
        np.insert(math.sin(angle) * directions[:size], 0, math.cos(angle), axis=1)
        for angle, size in ((0.15, 3000), (0.46, 40), (0.77, 40))
    ]
    unit_vectors = np.vstack(rings)
    n_links = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    unrelated = [
        *normal((300, 64)),
        np.append(unit_vectors[0], 0),
        unit_vectors[0, :63],
    ]
    result = collect_sorted_rows(
        near_duplicates(spark.createDataFrame(table([*unit_vectors, *unrelated])))
    )
    expected = [(key, count, 0, key == 0) for key, count in enumerate(n_links)]
    expected += [
        (key, 0, key, True) for key, _ in enumerate(unrelated, len(unit_vectors))
    ]
    assert (
        sum(
            row != expected_row
            for row, expected_row in zip(result, expected, strict=True)
        )
        == 0
    )


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    n_pairs = 3000
    planes = np.linalg.qr(np.random.default_rng(1).standard_normal((n_pairs, 48, 2)))[0]
    cosines = np.where(np.arange(n_pairs) % 3, 0.950001, 0.949999)[:, None]
    neighbours = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    vectors = spark.createDataFrame(table(np.vstack([planes[..., 0], neighbours])))
    n_links = np.array(
        [row[1] for row in collect_sorted_rows(near_duplicates(vectors))[:n_pairs]]
    )
    assert not n_links[::3].any() and n_links.sum() >= 0.98 * n_pairs * 2 / 3


def test_recall_holds_for_anisotropic_embeddings(spark):
    """Unrelated vectors have a cosine similarity near 0.8 here, as in many real embedding models."""
    n_pairs = 3000
    planes = np.linalg.qr(np.random.default_rng(2).standard_normal((n_pairs, 96, 2)))[0]
    neighbours = 0.7501 * planes[..., 0] + math.sqrt(1 - 0.7501**2) * planes[..., 1]
    vectors = np.insert(np.vstack([planes[..., 0], neighbours]), 0, 2.0, axis=1)
    result = near_duplicates(spark.createDataFrame(table(vectors)))
    duplicates = collect_sorted_rows(
        result.filter(~col("kept")), "vec_id", "component_id"
    )
    assert all(key == component + n_pairs for key, component in duplicates)
    assert len(duplicates) >= 0.97 * n_pairs


def test_windows_span_sorted_partitions(spark):
    duplicates = spark.createDataFrame(table([[1.0, 2.0]] * 400))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        single_pass_result = near_duplicates(duplicates, recall=0.01, window=2)
    assert set(collect_sorted_rows(single_pass_result, "n_links", "component_id")) == {
        (399, 0)
    }


def test_handles_edge_case_vectors_keys_and_columns(spark):
    unmatched = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched += [[1.0, 1.0, 0.0], [-1.0, -1.0]]
    similar = [[1e-300, 1e-300], [1e300, 1e300], [1e300, 1e300], [2.0, 2.0]]
    vectors = spark.createDataFrame(
        table(unmatched + similar, [*range(14), 20, 21, 21, None])
    )
    result = near_duplicates(vectors.withColumns({"node": lit(1), "vector": lit(2)}))
    assert collect_sorted_rows(result) == [
        (None, 0, None, True),
        *((key, 0, key, True) for key in range(14)),
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(spark.createDataFrame(table([]))).collect() == []


def test_larger_tables_get_more_passes():
    small, large = (estimate_passes(size, 0.95, 0.99, 64) for size in (10**4, 10**9))
    assert 1 < small < large < 100
