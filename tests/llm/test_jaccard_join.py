import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm import queries, queries_sql
from footfall.llm.jaccard_join import JaccardJoin, suffix_overlap_bound
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_equals_sql,
    generate_text,
    reference_components,
    make_texts_df,
    split_words,
    write_documents,
)
from tests.support import make_df, collect_sorted_rows


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by making small edits to earlier ones, covering a wide similarity range."""
    rng = random.Random(seed)
    texts = [generate_text(rng.randint(8, 70), seed).split()]
    while len(texts) < count:
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = generate_text(
            rng.randint(0, 2), len(texts)
        ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


@given(*[st.sets(st.integers(0, 400), min_size=1, max_size=300)] * 2)
def test_suffix_bound_never_underestimates_overlap(left, right):
    bound = suffix_overlap_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_pairs_and_groups_match_brute_force(spark, width, percent):
    texts = [
        text for seed in range(15) for text in generate_near_duplicates(seed, 40)
    ] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    shingle_sets = [shingle_set(text, width) for text in texts]
    similar_pairs = {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    }
    duplicates = {
        doc_id: shingle_sets.index(s)
        for doc_id, s in enumerate(shingle_sets)
        if s and shingle_sets.index(s) < doc_id
    }
    component_ids = reference_components(range(len(texts)), similar_pairs)

    join = JaccardJoin(make_texts_df(spark, texts), width, percent)
    assert collect_sorted_rows(join.groups()) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in component_ids
    ]
    assert collect_sorted_rows(join.membership()) == list(duplicates.items())
    expected_pairs = [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if not duplicates.keys() & set(pair)
    ]
    assert collect_sorted_rows(join.pairs()) == expected_pairs


def test_report_matches_sql(spark, tmp_path):
    boundary_texts = [generate_text(num_words, 5) for num_words in (6, 7, 8)]
    long_text = generate_text(3_000, 6)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *boundary_texts,
        long_text,
        f"{long_text} more".upper(),
        "É a",
        "é A",
        "é\ta",
    ]
    data_dir = write_documents(tmp_path, texts + generate_near_duplicates(1, 50))
    result = queries.near_duplicate_documents(spark, data_dir)
    assert_equals_sql(
        result, data_dir, "documents", queries_sql.NEAR_DUPLICATE_DOCUMENTS
    )


def test_verification_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def spy_verify(join, candidates_df):
        verified_pairs.extend(collect_sorted_rows(candidates_df, "a", "b"))
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    long_text = generate_text(60_000, 2)
    texts = [f"{generate_text(100, 1)} own{i}" for i in range(2000)] + [
        long_text,
        f"new {long_text}",
    ]
    groups_df = JaccardJoin(make_texts_df(spark, texts)).groups()
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [
        (0, 2000),
        (2000, 2),
    ]
    assert len(verified_pairs) == len(set(verified_pairs)) <= len(texts)


def test_null_and_duplicate_keys_and_column_collisions(spark):
    text_a = generate_text(30, 1)
    text_b = generate_text(30, 2)
    rows = [
        (None, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
    ]
    docs_df = make_df(spark, rows, TEXT_SCHEMA).withColumns(
        dict.fromkeys(["key", "group", "size"], lit(0))
    )
    expected = [(doc_id, 26, doc_id and 1) for doc_id, _ in rows]
    assert collect_sorted_rows(JaccardJoin(docs_df).groups()) == expected


def test_empty_input(spark):
    assert JaccardJoin(make_texts_df(spark, [])).groups().collect() == []
