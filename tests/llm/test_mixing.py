import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from footfall.llm import queries
from footfall.llm.mixing import apply_mix, plan_mix
from footfall.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    split_words,
    write_documents,
)
from tests.support import make_df, collect_sorted_rows

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"


def redistribute_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {
        source: budget * weights[source] / sum(weights[s] for s in sizes)
        for source in sizes
    }
    capped = {
        source: 2 * size for source, size in sizes.items() if targets[source] > 2 * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped | redistribute_targets(uncapped, weights, budget - sum(capped.values()))
        if capped
        else targets
    )


def test_default_mix_meets_source_targets(spark, tmp_path):
    doc_counts = {
        "B": 30,
        "a": 900,
        "b": 400,
        "z": 350,
        "\uff5e": 90,
        "😀": 200,
        None: 300,
    }
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * random.Random(n).randint(1, 90) for n in range(len(sources))),
    ]
    texts = texts[: len(sources)]
    source_sizes = Counter()
    for source, text in zip(sources, texts):
        source_sizes[source] += len(split_words(text))
    targets = redistribute_targets(
        source_sizes, dict(zip(doc_counts, (5, 2, 1) * 3)), 1.5 * source_sizes.total()
    )

    result = queries.source_mix(
        spark, write_documents(tmp_path, texts, sources=sources)
    )
    rows = collect_sorted_rows(result)
    sampled_by_source = Counter()
    for doc_id, size, source_size, target, sampled_size, source, copies in rows:
        assert (size, source_size) == (
            len(split_words(texts[doc_id])),
            source_sizes[sources[doc_id]],
        )
        assert (
            target == pytest.approx(targets[source])
            and sampled_size == copies * size <= 2 * size
        )
        assert abs(copies - target / source_size) < 1 if size else copies == 0
        sampled_by_source[source] += sampled_size
    assert len(rows) == len(texts) and not uses_python_udf(result)
    assert all(
        abs(sampled_by_source[name] - target) < 90 for name, target in targets.items()
    )


def test_plan_is_deterministic_across_partitionings(spark):
    docs_df = make_df(
        spark,
        [(doc_id, "equal size", "hot") for doc_id in range(3000)],
        SOURCE_TEXT_SCHEMA,
    )
    baseline = collect_sorted_rows(
        plan_mix(docs_df, [1], budget=1 / 3), "doc_id", "copies"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(
                plan_mix(docs_df.repartition(5), [1], 1 / 3), "doc_id", "copies"
            )
            == baseline
        )
    assert sum(copies for _, copies in baseline) == 1000
    assert (
        collect_sorted_rows(plan_mix(docs_df, [1], 1 / 3, seed=1), "doc_id", "copies")
        != baseline
    )


def test_null_and_duplicate_keys_and_column_collisions(spark):
    long_text = "w " * 100_000
    rows = [
        (None, long_text, None),
        (None, long_text, None),
        (1, long_text, "a"),
        (1, "w", "a"),
        (2, "w", "b"),
    ]
    colliding_columns = dict.fromkeys(["row", "share", "copies", "size"], lit("old"))
    docs_df = make_df(spark, rows, SOURCE_TEXT_SCHEMA).withColumns(colliding_columns)
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, {None: 3, "a": 1}, budget=4 / 3, max_epochs=math.e)
    )
    assert mixed_df.columns == docs_df.columns and not uses_python_udf(mixed_df)
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", length("text"), "copies")
    ) == {
        (None, len(long_text), "old"): 3,
        (1, len(long_text), "old"): 1,
        (1, 1, "old"): 1,
    }


def test_skewed_duplicate_rows_are_spread_across_partitions(spark):
    docs_df = make_df(
        spark,
        [(7, "same words", "a")] * 3000 + [(8, "other words", "b")],
        SOURCE_TEXT_SCHEMA,
    )
    docs_df = docs_df.withColumn("number", monotonically_increasing_id())
    shuffle_join_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        mixed_df = apply_mix(docs_df, plan_mix(docs_df, [1], budget=4502 / 3001))
        rows = collect_sorted_rows(mixed_df, "doc_id", "number", spark_partition_id())
    doc_id_counts, row_id_counts, partition_sizes = map(Counter, zip(*rows))
    assert doc_id_counts == {7: 4500, 8: 2} and Counter(row_id_counts.values()) == {
        1: 1500,
        2: 1501,
    }
    assert max(partition_sizes.values()) < 0.6 * len(rows)


def test_empty_input_and_null_text(spark):
    assert plan_mix(make_df(spark, [], SOURCE_TEXT_SCHEMA), [1]).collect() == []
    plan_df = plan_mix(make_df(spark, [(1, None, None)], SOURCE_TEXT_SCHEMA), [1])
    assert collect_sorted_rows(plan_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ]
