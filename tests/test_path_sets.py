"""Test frequent itemset mining on synthetic visits against brute-force counts."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from footfall.models import path_sets
from tests.support import make_df, collect_sorted_rows


def make_visited_paths_df(spark, visits):
    rows = [
        ("host", session_start, path)
        for session_start, visit in enumerate(visits)
        for path in visit
    ]
    return make_df(spark, rows, "host string, session_start bigint, path string")


def test_handles_visit_with_many_frequent_paths(spark):
    all_paths = [f"/{i}" for i in range(1_500)]
    visits = [all_paths, ["/0", "/1"], *pairwise(all_paths)]
    itemsets_df = path_sets.find_frequent_itemsets(
        make_visited_paths_df(spark, visits), least_visits=3
    )
    assert collect_sorted_rows(itemsets_df, "paths", "path_count", "visits") == [
        ("/0 /1", 2, 3)
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_itemsets_of_every_size_match_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(path_sets, "is_small", lambda df: broadcast)
    rng = random.Random(3)
    all_paths = ["", "/A", "/a", "/b", "/c", "/é", "/z"]
    visits = [rng.sample(all_paths, rng.randint(1, 5)) for _ in range(80)] + [
        all_paths[:5]
    ] * 10
    itemset_counts = Counter(
        paths
        for visit in visits
        for size in range(1, len(visit) + 1)
        for paths in combinations(sorted(visit), size)
    )
    expected = {
        paths: count
        for paths, count in itemset_counts.items()
        if len(paths) > 1 and count >= 10
    }
    assert {len(paths) for paths in expected} == {2, 3, 4, 5}

    actual = collect_sorted_rows(
        path_sets.find_frequent_itemsets(make_visited_paths_df(spark, visits))
    )
    assert [row[:3] for row in actual] == sorted(
        (" ".join(paths), len(paths), count) for paths, count in expected.items()
    )
    for paths, _, count, support, lift in actual:
        support_if_independent = math.prod(
            itemset_counts[(path,)] / len(visits) for path in paths.split(" ")
        )
        assert support == pytest.approx(count / len(visits))
        assert lift == pytest.approx(support / support_if_independent)
