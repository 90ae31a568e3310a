"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including any extra ones. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)

from footfall.folders import create_scratch_folder
from footfall.llm import corpus, language_id, mixing, quality
from footfall.llm.byte_bpe import BytePairCodec
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.queries import RANK_FILE, STANDARD_MIX
from footfall.llm.scratch import store
from footfall.llm.text import unique_column_name, sanitize_text
from footfall.llm.tokenizer_files import tokenizer_path

MIN_LANGUAGE_SCORE = 0.5
# Approximate match length of random letters drawn from a language's own script.
CHANCE_MATCH_LENGTH = 1.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, and drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts count as too short. Deduplication is left to a later stage.
    """
    passed_df = quality.apply_quality_rules(
        _with_document_struct(docs, "doc_id", "text", "source")
    ).filter("kept")
    cleaned_doc = col("document").withField("text", col("clean_text"))
    cleaned_df = passed_df.select(cleaned_doc.alias("document")).select("document.*")
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the labelled languages.

    A document's match length must reach the geometric mean of the chance baseline and the median
    for labelled texts in its language. A language with too few texts uses the lowest threshold of
    the other languages, or the chance baseline if all have too few. Even noise matches a training
    sample that contains it, so the texts are split into two folds. Each fold is scored with the
    other fold's model, falling back to its own only for languages missing from the other.

    Unlabelled documents are scored like any other, and documents with no letters are dropped. If
    there are no labels at all, no model can be fitted and every document with a letter is kept.
    """
    # Salt the hash so that fold assignment is independent of the sampling hash.
    fold_id = pmod(xxhash64(sanitize_text("text"), lit("half")), 2)
    folds = [docs.filter(fold_id == i) for i in range(2)]
    model_0, model_1 = (language_id.fit(fold) for fold in folds)
    if not model_0 and not model_1:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _filter_confident_predictions(folds[0], model_0 | model_1).union(
        _filter_confident_predictions(folds[1], model_1 | model_0)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id or
    no words belong to no cluster and are kept.
    """
    clusters_df = JaccardJoin(docs).groups()
    duplicate_ids_df = store(
        clusters_df.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    row_number_col = unique_column_name(docs, "turn")
    deduplicated_df = (
        docs.filter(col("doc_id").isNotNull())
        .join(duplicate_ids_df, "doc_id", "anti")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(col(row_number_col) == 1)
    )
    return docs.filter(col("doc_id").isNull()).unionByName(
        deduplicated_df.drop(row_number_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Drop documents with no words."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, **STANDARD_MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (no tokens for null) and check that it round-trips."""
    codec = BytePairCodec(spark, tokenizer_path(RANK_FILE))
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Tables are written to ``output_dir/<stage name>``, or by default to a temporary directory that
    is deleted when the application exits.
    """
    output_dir = output_dir or create_scratch_folder(spark, "pipeline")
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _filter_confident_predictions(
    docs: DataFrame, model: dict[str, language_id.SuffixAutomaton]
) -> DataFrame:
    threshold = _min_match_length(language_id.median_match_lengths(docs, model))
    is_confident = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("match_length") >= threshold
    )
    return (
        language_id.identify_language(_with_document_struct(docs, "text"), model)
        .filter(is_confident)
        .select("document.*")
    )


def _min_match_length(medians: dict[str, float]) -> Column:
    """Return the geometric mean of the chance match length and the median for ``lang_pred``."""
    length = lit(min(medians.values(), default=CHANCE_MATCH_LENGTH))
    if medians:
        median_by_language = create_map(
            *(lit(item) for pair in medians.items() for item in pair)
        )
        length = coalesce(try_element_at(median_by_language, col("lang_pred")), length)
    return sqrt(CHANCE_MATCH_LENGTH * greatest(length, lit(CHANCE_MATCH_LENGTH)))


def _with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest the row in ``document`` so operators cannot overwrite it."""
    return docs.select(struct("*").alias("document"), *input_cols)
