import base64
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.folders import Location
from footfall.llm import queries
from footfall.llm.byte_bpe import SAFE_BOUNDARY, SPLIT_PATTERN, BytePairCodec
from footfall.llm.tokenizer_files import tokenizer_path
from footfall.llm.workers import chunk_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    write_documents,
)
from tests.support import collect_sorted_rows

# The split pattern exactly as it is published with the rank files.
REFERENCE_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return tokenizer_path(queries.RANK_FILE, tokenizer_dir)


@pytest.fixture(scope="module")
def library(spark, rank_file):
    lines = map(str.split, Location(spark, rank_file).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=REFERENCE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.text("as l'1.、\n\t\u00a0\x1c_²", max_size=40), st.integers(1, 5))
def test_chunking_preserves_split_pattern_matches(text, length):
    matches = [
        regex.findall(SPLIT_PATTERN, chunk)
        for chunk in chunk_text(text, SAFE_BOUNDARY, length)
    ]
    assert sum(matches, []) == regex.findall(REFERENCE_SPLIT_PATTERN, text)


def test_digests_match_unchunked_encoding(spark, tmp_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 1, "ör"),
        "ab" * 60_000 + "  x",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        hash_inputs = " ".join(map(str, ids)), text or ""
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert (
        collect_sorted_rows(
            queries.token_round_trips(spark, write_documents(tmp_path, texts))
        )
        == expected
    )


def test_round_trip_handles_long_whitespace_and_column_collisions(spark, rank_file):
    text = " " * 1_100_000 + "x"
    codec = BytePairCodec(spark, rank_file)
    docs = make_texts_df(spark, [text]).withColumns(
        {"token_ids": lit(1), "a.b": lit(2)}
    )
    row = codec.decode(codec.encode(docs)).drop("token_ids").first()
    assert (row["decoded"], row["a.b"]) == (text.encode(), 2)


def test_decode_returns_raw_bytes_or_null(spark, rank_file, library):
    partial_utf8_id = library.encode_single_token(b"\xc3")
    token_arrays = spark.sql(
        f"VALUES (0, array({partial_utf8_id})), (1, array()), (2, NULL), (3, array(1, NULL)),"
        " (4, array(999999)), (5, array(-1)) AS t(doc_id, token_ids)"
    )
    decoded = collect_sorted_rows(
        BytePairCodec(spark, rank_file).decode(token_arrays), "doc_id", "decoded"
    )
    assert [content for _, content in decoded] == [b"\xc3", b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark, rank_file):
    codec = BytePairCodec(spark, rank_file)
    assert codec.decode(codec.encode(make_texts_df(spark, []))).collect() == []
