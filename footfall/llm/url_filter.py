"""Filter URLs with explicit rules, falling back to logistic regression on character n-grams."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from footfall.llm.scratch import store
from footfall.llm.text import ascii_lower
from footfall.models.fitted import drop_training_summary

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**18
ITERATIONS = 25
URL_PARTS = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


class UrlClassifier:
    """A logistic regression classifier trained on URLs labelled ``allow`` or ``block``.

    The features are character n-grams, hashed separately for host and path and scaled to unit
    length. ``reg_param`` is the strength of the L2 penalty. Rows with any other label or a null one
    are dropped; duplicate rows each count. Training is skipped unless both classes are present:
    every URL then gets the only observed label, or is allowed if there are no examples.
    """

    def __init__(
        self,
        training_df: DataFrame,
        url: str = "url",
        label: str = "verdict",
        reg_param: float = 1e-4,
    ):
        examples = store(
            training_df.filter(col(label).isin(ALLOW, BLOCK)).select(
                *extract_host_and_path(url),
                (col(label) == BLOCK).cast("double").alias("label"),
            )
        )
        self._blocked_share = examples.agg(avg("label")).first()[0] or 0.0
        regression = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=ITERATIONS
        )
        self._model = None
        if 0 < self._blocked_share < 1:
            model = regression.fit(_with_features(examples))
            self._model = drop_training_summary(training_df.sparkSession, model)

    def score(self, url_parts: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``host`` and ``path`` columns."""
        if self._model is None:
            return url_parts.withColumn("block_probability", lit(self._blocked_share))
        return self._model.transform(_with_features(url_parts)).select(
            *url_parts.columns,
            vector_to_array("probability")[1].alias("block_probability"),
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each row's key, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies; ties go to the longer host, then to the block rule. If no
    rule matches, a URL is blocked when its probability exceeds ``threshold``. A URL that is null or
    has no ``://`` gets an empty host and path, and falls back to the classifier.

    This is a narrow transformation: duplicate rows are preserved and empty input gives empty
    output. The cost per URL is linear in its length. Other columns are dropped.
    """
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    no_match = array(lit(None).cast("string"), lit(None))
    best_match = coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return classifier.score(
        pages.select(col(key).alias("key"), *extract_host_and_path(url))
    ).select(
        col("key").alias(key),
        host,
        path,
        best_match[0].alias("rule"),
        coalesce(best_match[1], prediction).alias("verdict"),
        "block_probability",
    )


def extract_host_and_path(url: str) -> tuple[Column, Column]:
    """Extract the lowercased host after the first ``://`` and the path up to any ``?`` or ``#``."""
    full_url = coalesce(col(url), lit(""))
    host, path = (regexp_extract(full_url, URL_PARTS, group) for group in (1, 2))
    return ascii_lower(host).alias("host"), path.alias("path")


def _with_features(url_parts: DataFrame) -> DataFrame:
    def hash_ngrams(field: str, length: int) -> Column:
        # "^" and "$" mark the field boundaries; the lookahead allows overlapping matches.
        padded = concat(lit("^"), lower(field), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(field), ngram))

    ngram_hashes = concat(
        *(hash_ngrams(field, n) for field in ("host", "path") for n in NGRAM_LENGTHS)
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="present", numFeatures=NUM_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")
    return normalizer.transform(
        hashing_tf.transform(url_parts.withColumn("grams", ngram_hashes))
    )
