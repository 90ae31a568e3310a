import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm import corpus, language_id, queries
from footfall.llm.language_id import SuffixAutomaton
from tests.llm.support import SYLLABLES, generate_text, make_texts_df, write_documents
from tests.support import make_df, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@given(st.text("abé ", max_size=60), st.text("abcé ", min_size=1, max_size=60))
def test_automaton_finds_longest_matches(sample, text):
    byte_column = np.frombuffer(text.encode(), np.uint8)[:, None]
    phrase_counts = SuffixAutomaton.of(sample.encode()).count_phrases(byte_column)
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text.encode(), sample.encode())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(80, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [(None, "xx"), ("123", "xx"), (generate_text(50, 0), None)]
    return language_id.fit(make_df(spark, rows + invalid_rows, LABELLED_TEXT_SCHEMA))


def test_edge_case_texts_and_column_collisions(spark, model):
    mixed_language_text = (
        f"{generate_text(5_000, 1, 'ka')} {generate_text(40_000, 2, 'ör')}"
    )
    texts = [
        None,
        "",
        "12 !?",
        generate_text(9, 77, "λο").upper(),
        mixed_language_text,
        "совсем другое письмо",
    ]
    docs_df = make_texts_df(spark, texts).withColumns(
        {"found": lit(7), "score": lit("old")}
    )
    result = language_id.identify_language(docs_df.union(docs_df), model)
    rows = collect_sorted_rows(
        result, "doc_id", "lang_pred", "score", "match_length", "found"
    )
    assert sorted(model) == sorted(SYLLABLES) and rows[::2] == rows[1::2]
    assert rows[:6:2] == [(doc_id, "und", 0.0, 0.0, 7) for doc_id in range(3)]
    assert [row[1] for row in rows[6:10:2]] == ["λο", "ör"] and rows[8][2] == 1.0
    assert rows[10][1] in model and rows[10][3] < 1.1


def test_breaks_language_ties_alphabetically(spark):
    tied_model = dict.fromkeys("ba", SuffixAutomaton.of(b" same words "))
    result = language_id.identify_language(make_texts_df(spark, ["same"]), tied_model)
    assert collect_sorted_rows(result, "lang_pred", "score") == [("a", 0.5)]


def test_empty_input_and_empty_training_set(spark, model):
    assert (
        language_id.identify_language(make_texts_df(spark, []), model).collect() == []
    )
    empty_model = language_id.fit(make_df(spark, [], LABELLED_TEXT_SCHEMA))
    result = language_id.identify_language(make_texts_df(spark, ["words"]), empty_model)
    assert collect_sorted_rows(result, "lang_pred", "score") == [("und", 0.0)]


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(generate_text(3_000, seed), "ka") for seed in range(3)]
    baseline, with_duplicates = (
        language_id.fit(
            make_df(spark, train_rows, LABELLED_TEXT_SCHEMA), sample_chars=1000
        )["ka"]
        for train_rows in (rows, rows[::-1] + rows[:1] * 20)
    )
    assert 800 < baseline.sample_bytes < 1010 and np.array_equal(
        baseline.arcs, with_duplicates.arcs
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)]
    langs = ["secret" if is_held_out else "ka" for is_held_out in held_out]
    data_dir = write_documents(
        tmp_path, [generate_text(30, doc_id) for doc_id in range(30)], langs
    )
    result = collect_sorted_rows(
        queries.document_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert result == [
        (doc_id, is_held_out, "ka") for doc_id, is_held_out in enumerate(held_out)
    ]


def test_held_out_accuracy(spark, sample_site):
    labels = dict(
        corpus.read_documents(spark, sample_site).select("doc_id", "lang").collect()
    )
    held_out = (
        queries.document_languages(spark, sample_site).filter("held_out").collect()
    )
    assert np.mean([labels[row.doc_id] == row.lang_pred for row in held_out]) > 0.98
