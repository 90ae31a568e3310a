"""Synthetic texts and small corpora for this package's tests."""

import random
import re
from itertools import product
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# The syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to mi na ri shi yo".split(),
    "ör": "ör än sk tt lig för het va da ss".split(),
    "λο": "λο γο ς κα ι το μη ρα νε πο".split(),
}

# Synthetic edge cases: blanks, unusual whitespace, contractions, mixed scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's 12345 o'clock,  they'RE   here\n\n  we'll''ve !'s 'd",
    "no\u00a0break\u2003here\x1cand\u0085there\x00",
    "İstanbul ΟΔΟΣ e\u0301 Ǆ ß ½² 👩\u200d👩\u200d👧 日本語、テキスト。",
    "a<|endoftext|>\u0338b <|ENDOFTEXT|> <|startoftext|><|startoftext|>",
    "12 34 !?",
]


def generate_text(n_words: int, seed: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_texts_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), TEXT_SCHEMA)


def write_table(folder: Path, name: str, rows, schema: str) -> str:
    pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_documents(folder: Path, texts, langs=None, sources=None) -> str:
    rows = [
        (
            doc_id,
            text,
            langs and langs[doc_id],
            sources and sources[doc_id],
            text and len(text) or 0,
        )
        for doc_id, text in enumerate(texts)
    ]
    return write_table(folder, "documents", rows, DOCUMENT_SCHEMA)


def reference_components(nodes, edges) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def all_strings(alphabet: str, max_len: int) -> list[str]:
    return [
        "".join(chars)
        for size in range(max_len + 1)
        for chars in product(alphabet, repeat=size)
    ]


def assert_equals_sql(result, data_dir: str, table: str, sql: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sorted(expected.fetchall())


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
