"""Corpus-wide reports. Each takes ``(spark, data_dir)`` and returns one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
)

from footfall.folders import create_scratch_folder
from footfall.llm import corpus, embedding_dedup, language_id, mixing, quality
from footfall.llm.byte_bpe import BytePairCodec
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.lm_scoring import TrigramModel
from footfall.llm.text import assign_fold
from footfall.llm.token_counts import count_tokens
from footfall.llm.tokenizer_files import tokenizer_path
from footfall.llm.warc_reader import read_archives, resolve_payloads
from footfall.llm.warc_writer import write_archives

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Sources, sorted by name, get weights 5, 2, 1, 5, ... and share a budget of 150% of all words.
STANDARD_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of four of five folds."""
    docs = corpus.read_documents(spark, data_dir).withColumn(
        "held_out", assign_fold("doc_id", 5) == 0
    )
    model = language_id.fit(docs.filter(~col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "match_length"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, tokenizer_path(RANK_FILE, tokenizer_dir))
    return codec.decode(codec.encode(corpus.read_documents(spark, data_dir))).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    tokenizer_file = tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    return count_tokens(corpus.read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    model = TrigramModel.train(
        corpus.read_documents(spark, data_dir), assign_fold("doc_id", 7) != 2
    )
    return model.score_own_corpus().select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches (cosine similarity >= 0.95), duplicate group and keep flag."""
    return embedding_dedup.near_duplicates(corpus.read_embeddings(spark, data_dir))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(corpus.read_pages(spark, data_dir), folder)
    return resolve_payloads(read_archives(spark, folder)).select(
        col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate counts and filter result."""
    return quality.apply_quality_rules(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *quality.METRIC_COLUMNS,
        "base_failed",
        "kept",
        "removed_lines",
        "removed_words"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (Jaccard >= 0.75 on 5-word shingles)."""
    return JaccardJoin(corpus.read_documents(spark, data_dir)).groups()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    return mixing.plan_mix(
        corpus.read_documents(spark, data_dir), **STANDARD_MIX
    ).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
