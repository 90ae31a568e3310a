import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.bpe_transducer import BpeTransducer
from footfall.llm.token_counts import TokenCounter, count_tokens, prefix_scan
from footfall.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    all_strings,
    generate_text,
    make_texts_df,
    write_documents,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    return json.loads(Path(tokenizer_dir, queries.WORD_BPE_FILE).read_text())


@pytest.fixture(scope="module")
def library_count(definition):
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(definition):
    """Return a TokenCounter with a chunk size small enough to split nearly every word."""
    return TokenCounter(definition, chunk_symbols=3)


@pytest.mark.parametrize("chunks", [1, 2, 3, 8, 37])
def test_prefix_scan_matches_sequential_transitions(chunks):
    exit_states, counts = np.random.default_rng(chunks).integers(0, 5, (2, chunks, 5))
    expected = [(0, 0)]
    for chunk in range(chunks):
        state, token_count = expected[-1]
        expected.append((exit_states[chunk, state], token_count + counts[chunk, state]))
    assert list(zip(*prefix_scan(exit_states, counts))) == expected


@given(st.lists(st.text(max_size=30), min_size=1, max_size=5))
def test_counts_match_library_for_arbitrary_unicode(counter, library_count, texts):
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_counts_match_library_for_contractions_and_long_words(counter, library_count):
    repetitive_texts = [
        pattern * n for pattern in ("a", "ha", ".", "😂", "=-") for n in (33, 64, 201)
    ]
    texts = [
        *all_strings("'ls!1 ", 5),
        *repetitive_texts,
        generate_text(300, 1).replace(" ", ""),
    ]
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_transition_cache_eviction_preserves_counts(definition, library_count):
    small_cache_counter = TokenCounter(definition)
    small_cache_counter.transducer = BpeTransducer(
        definition["model"], table_bits=9, max_states=50
    )
    tokens = [token.removesuffix("</w>") for token in definition["model"]["vocab"]]
    texts = ["".join(random.Random(seed).choices(tokens, k=6)) for seed in range(300)]
    assert small_cache_counter.count(texts).tolist() == list(map(library_count, texts))


def test_report_handles_edge_case_and_long_texts(spark, tmp_path, library_count):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 2048,
        "a " * 2049,
        generate_text(170_000, 1),
    ]
    expected = [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for doc_id, (text, count) in enumerate(zip(texts, map(library_count, texts)))
    ]
    data_dir = write_documents(tmp_path, texts)
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, data_dir)) == expected
    )


def test_empty_input_and_column_collisions(spark, tokenizer_dir):
    tokenizer_file = tokenizer_path(queries.WORD_BPE_FILE, tokenizer_dir)
    assert count_tokens(make_texts_df(spark, []), tokenizer_file).collect() == []
    docs_df = make_texts_df(spark, ["two words"]).withColumn("n_tokens", lit("old"))
    assert collect_sorted_rows(count_tokens(docs_df, tokenizer_file)) == [
        (0, "two words", 2)
    ]


def test_rejects_unsupported_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            make_texts_df(spark, []), tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
        )
