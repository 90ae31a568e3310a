import random
from collections import Counter

from pyspark.sql.functions import col, lit

from footfall.llm import queries
from footfall.llm.quality import QualityThresholds, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
    split_words,
    write_documents,
)
from tests.support import make_df, collect_sorted_rows

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    fragments = ["a", "a ", "a ", "b ", "b ", "\n", "#|\r\n", "😀 "]
    noisy_texts = [
        "".join(random.Random(size).choices(fragments, k=size))
        for size in range(0, 900, 9)
    ]
    boundary_texts = [
        f"{generate_text(9, 1)} {generate_text(num_words, 2)} {generate_text(9, 1)}"
        for num_words in (41, 42)
    ]
    length_cases = [
        generate_text(19, 3),
        generate_text(20, 3),
        "x " * 8,
        "x " * 9,
        f"{generate_text(30_000, 4)} {generate_text(99, 4)}",
    ]
    texts = [*EDGE_CASE_TEXTS, *noisy_texts, *boundary_texts, *length_cases]
    result = queries.document_quality(spark, write_documents(tmp_path, texts))
    rows = collect_sorted_rows(result)
    assert [row[1:7] for row in rows] == list(map(plain_measures, texts))
    assert not any(
        failed and kept for *_, failed, kept, _, _ in rows
    ) and not uses_python_udf(result)


def test_removes_boilerplate_lines_per_host(spark):
    footers = [f"Page {number}  of {generate_text(25, 0)}" for number in (1, 22, 333)]
    footers.append(f" {footers[0].upper()}\r")
    bodies = [generate_text(num_words, num_words) for num_words in (40, 28, 27, 19)]
    rows = [(n, f"{bodies[n]}\n\n{footers[n]}", None) for n in range(4)]
    rows += [
        (4 + n, f"{generate_text(99, n + 1)}\n{footers[n]}", "at the limit")
        for n in range(3)
    ]
    result = apply_quality_rules(make_df(spark, rows, SOURCE_TEXT_SCHEMA))
    assert collect_sorted_rows(
        result, "doc_id", "removed_lines", "removed_words", "clean_text", "kept"
    ) == [
        *((n, 1, 28, f"{bodies[n]}\n", n < 2) for n in range(4)),
        *((doc_id, 0, 0, text, True) for doc_id, text, _ in rows[4:]),
    ]


def test_boilerplate_must_exceed_line_share_on_large_host(spark):
    lines = ["rare line"] * 5 + ["usual line"] * 95
    rows = [
        (n, f"{generate_text(30, n)}\n{line}", "big") for n, line in enumerate(lines)
    ]
    result = apply_quality_rules(
        make_df(spark, rows, SOURCE_TEXT_SCHEMA), QualityThresholds(line_share=0.05)
    )
    assert collect_sorted_rows(result, "doc_id", "removed_lines") == [
        (n, n >= 5) for n in range(100)
    ]


def test_results_are_consistent_across_small_and_large_hosts(spark):
    boilerplate_texts = [
        f"{generate_text(25, n)}\n{generate_text(40, 100)}" for n in range(4)
    ]
    boilerplate_texts += [
        f"{generate_text(25, n)}\nall rights reserved" for n in range(4, 12)
    ]
    boilerplate_texts += [
        f"{generate_text(25, n)}\n{generate_text(40, 101)}" for n in range(12, 15)
    ]
    rows = [
        (n, text, host)
        for host in ("hot", "small")
        for n, text in enumerate(boilerplate_texts)
    ]
    rows += [(n, generate_text(25, n), "hot") for n in range(1000, 4000)]
    result = apply_quality_rules(make_df(spark, rows, SOURCE_TEXT_SCHEMA)).filter(
        col("doc_id") < len(boilerplate_texts)
    )
    expected = [(40, False)] * 4 + [(3, True)] * 8 + [(0, True)] * 3
    assert collect_sorted_rows(result, "source", "doc_id", "removed_words", "kept") == [
        (host, n, *values)
        for host in ("hot", "small")
        for n, values in enumerate(expected)
    ]


def test_duplicates_null_keys_and_column_collisions(spark):
    rows = [
        (doc_id, f"menu\n{generate_text(30, 0)}", "h")
        for doc_id in (None, None, 1, 1, 2, 3, 4)
    ]
    rows += [(1, f"menu\n{generate_text(30, seed)}", "h") for seed in (1, 2, 3)]
    colliding_columns = dict.fromkeys(
        ["row", "Measured", "removed", "kept"], lit("old")
    )
    result = apply_quality_rules(
        make_df(spark, [*rows, (9, None, None)], SOURCE_TEXT_SCHEMA).withColumns(
            colliding_columns
        )
    )
    cleaned_rows = collect_sorted_rows(
        result, "clean_text", "removed_words", *colliding_columns
    )
    assert cleaned_rows[0] == (None, 0, "old", "old", "old", False)
    assert cleaned_rows[1:] == sorted(
        (text[5:], 1, "old", "old", "old", True) for _, text, _ in rows
    )


def test_empty_input(spark):
    assert apply_quality_rules(make_df(spark, [], SOURCE_TEXT_SCHEMA)).collect() == []
