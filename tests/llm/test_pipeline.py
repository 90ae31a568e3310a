import base64
import random
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, write_documents
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = [
        generate_text(60, seed, "ör" if seed % 2 else "ka") for seed in range(20)
    ]
    rejected_texts = [
        "too short",
        " ".join(str(number) for number in range(40)),
        clean_texts[0],
        f"{clean_texts[1]} tail",
    ]
    texts = [f"site menu\n{text}" for text in clean_texts] + rejected_texts
    data_dir = write_documents(tmp_path, texts, ["ka", "ör"] * 12, ["a", "b"] * 12)
    encoded_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages")

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    quality_ids, language_ids, deduped_ids, mixed_ids, _ = (
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    )
    assert (quality_ids, language_ids) == (
        [*range(20), 21, 22, 23],
        [*range(20), 22, 23],
    )
    assert deduped_ids == list(range(20)) and Counter(mixed_ids) == {
        doc_id: 2 - doc_id % 2 for doc_id in deduped_ids
    }
    assert {df.schema.simpleString() for df in stage_dfs[:-1]} == {
        make_df(spark, [], DOCUMENT_SCHEMA).schema.simpleString()
    }
    assert collect_sorted_rows(stage_dfs[2], "text", "n_chars") == sorted(
        (text, len(text)) for text in clean_texts
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in mixed_ids
    ]


def test_language_filter_drops_only_noise_and_unseen_languages(spark):
    clean_docs = [
        (generate_text(60, seed, lang), lang)
        for lang in ("ka", "ör", "λο")
        for seed in range(100)
    ]
    clean_docs += [
        (generate_text(20, seed, lang), None)
        for lang in ("ka", "ör")
        for seed in range(100, 120)
    ]
    # Near-duplicates have long matches, which must not raise the threshold for other documents.
    clean_docs += [
        (f"{generate_text(80, 200)} {generate_text(2, seed)}", "ka")
        for seed in range(400)
    ]
    # Synthetic test data: random letters, base64, hex, and Finnish and Indonesian sentences.
    rng = random.Random(0)
    rejected_texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(60)),
        " ".join("".join(rng.choices("kaitomnu", k=6)) for _ in range(60)),
        base64.b64encode(rng.randbytes(400)).decode(),
        rng.randbytes(400).hex(),
        "Minun kotini takana kasvaa suuri koivu ja sen alla istuu kaksi mustaa kissaa koko illan",
        "Kami makan nasi dan ikan di rumah kakak kami karena hari ini kota kita ramai sekali",
    ]
    docs = clean_docs + [
        (text, lang) for text in rejected_texts for lang in (None, "ka")
    ]
    rows = [
        (doc_id, text, lang, "a", len(text)) for doc_id, (text, lang) in enumerate(docs)
    ]
    filtered_df = corpus_pipeline.filter_language(
        spark, make_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == list(
        range(len(clean_docs))
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("language_id", [None, 3, 3, 4]),
        ("near_duplicates", [None, None, 1, 2, 3, 4]),
        # The long text has an expected copy count of 1.5, which rounds up with the default seed.
        ("source_mix", [None, None, 3, 3, 3, 3, 4, 4]),
        ("byte_bpe", [None, None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, expected):
    rows = [
        (None, None, None, None, None),
        (None, generate_text(30, 1), None, None, None),
        (1, None, "ka", "a", 0),
        (2, "", "ka", "a", 0),
        *[(3, generate_text(30, 2), "ka", "a", 1)] * 2,
        (4, generate_text(30_000, 3), "ka", "b", 1),
    ]
    colliding_columns = dict.fromkeys(
        ["kept", "score", "turn", "document", "token_ids"], lit("old")
    )
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA).withColumns(colliding_columns)
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs_df, "")
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == expected
    if name != "byte_bpe":
        assert result.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), "").collect() == []
