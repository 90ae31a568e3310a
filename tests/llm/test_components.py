import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.components import connected_components, local_connected_components
from tests.llm.support import reference_components
from tests.support import make_df, collect_sorted_rows


def expected_star_edges(edges):
    roots = reference_components({node for edge in edges for node in edge}, edges)
    return sorted((node, root) for node, root in roots.items() if node != root)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_components_match_reference(edges):
    assert list(
        zip(*local_connected_components(*np.array(edges, np.int64).reshape(-1, 2).T))
    ) == expected_star_edges(edges)


def test_merges_chains_and_hubs_split_across_tasks(spark):
    chain = random.Random(0).sample(range(-8, 8), 16)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (9, 9),
        (500, 100),
    ]
    edges_df = make_df(spark, [*edges, (None, 3)], "a bigint, b bigint")
    assert collect_sorted_rows(
        connected_components(edges_df, links_at_once=1)
    ) == expected_star_edges(edges)
