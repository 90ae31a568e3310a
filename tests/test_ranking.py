import random
from collections import Counter

import pytest

from footfall.operators.ranking import build_rank_order, rank_all, running_top_k, top_k
from footfall.session import session_settings
from tests.support import make_df, collect_sorted_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def rank_counts(counts: Counter) -> list[tuple]:
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def test_top_k_breaks_ties_by_code_point(spark):
    names = ["", "Z", "a", "é", "ｍ", "\U0001f33f"]
    counts = make_df(
        spark, [(name, 1) for name in reversed(names)], "page string, hits bigint"
    )
    ranking = top_k(counts, 10, build_rank_order("hits", "page"))
    assert collect_sorted_rows(ranking, "rank", "page") == list(enumerate(names, 1))


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        top_k(spark.range(1), 0, build_rank_order("id", "id"))


def test_full_ranking_has_no_gaps_across_partitions(spark):
    rng = random.Random(1)
    counts = Counter({f"p{i}": rng.choice([1, 1, 1, 2, 50]) for i in range(2_000)})
    df = make_df(spark, list(counts.items()), "page string, hits bigint").repartition(3)
    with session_settings(spark, NO_COALESCE_SETTINGS):
        ranking = collect_sorted_rows(
            rank_all(df, build_rank_order("hits", "page")), "rank", "page", "hits"
        )
    assert ranking == [
        (rank, *item) for rank, item in enumerate(rank_counts(counts), 1)
    ]


@pytest.mark.parametrize("k, block", [(1, 1), (2, 7), (3, 1_000), (5, 10)])
def test_running_top_k_matches_recomputed_ranking_at_each_step(spark, k, block):
    rng = random.Random(k)
    totals, changes, expected = Counter(), [], []
    for step in sorted(rng.sample(range(-50, 400), 150)):
        hits = rng.choices(
            "abcdefghij", k=rng.choice([0, 1, 1, 2, 12]) if changes else 0
        )
        totals.update(hits)
        changes += [(step, page, totals[page]) for page in set(hits)] + [
            (step, None, 10**6)
        ]
        expected += [
            (step, rank, *item) for rank, item in enumerate(rank_counts(totals)[:k], 1)
        ]
    df = make_df(spark, changes, "step bigint, page string, hits bigint")
    assert (
        collect_sorted_rows(running_top_k(df, k, "step", "page", "hits", block))
        == expected
    )
