import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from footfall.llm import queries
from footfall.llm.lm_scoring import (
    BIGRAM_STRENGTH,
    STEPS_PER_DECADE,
    TrigramModel,
    unigram_strength,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    make_texts_df,
    split_words,
    write_documents,
)
from tests.support import make_df, collect_sorted_rows

START, END = 0, 1


class ReferenceModel:
    """Dictionary-based trigram model with no precomputed scores, quantisation or sharding."""

    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in self.trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.contexts = Counter(
            ngram[start:2] for ngram in ngrams for start in range(3)
        )
        self.tokens = {ngram[2] for ngram in ngrams}

    @staticmethod
    def trigrams(text):
        tokens = [START, START, *split_words(text, lower=True), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, ngram):
        return (self.counts[ngram[2:]] + 1) / (self.contexts[()] + len(self.tokens) + 1)

    def probability(self, ngram):
        def smooth(ngram, strength, lower_order_prob):
            return (self.counts[ngram] + strength * lower_order_prob) / (
                self.contexts[ngram[:-1]] + strength
            )

        bigram_prob = smooth(
            ngram[1:], unigram_strength(self.contexts[ngram[1:2]]), self.unigram(ngram)
        )
        return (
            bigram_prob
            if ngram[1] == START
            else smooth(ngram, BIGRAM_STRENGTH, bigram_prob)
        )


def phrased(seed: int) -> str:
    """Generate text from a fixed set of phrases so that word order affects the score."""
    return " ".join(
        generate_text(4, phrase_seed)
        for phrase_seed in random.Random(seed).choices(range(150), k=25)
    )


@pytest.mark.parametrize(
    "context", [(START, START), (START, "a"), ("a", "b"), ("new", "b")]
)
def test_conditional_probabilities_sum_to_one(context):
    model = ReferenceModel(["a b c a b", "", "b a b b"])
    total = sum(
        model.probability((*context, token)) for token in [*model.tokens, "unknown"]
    )
    assert total == pytest.approx(1)


def test_report_matches_reference_model(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 7,
        *map(phrased, range(60)),
        generate_text(20_000, 1),
        "hot Hot HOT " * 9_000,
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    model = ReferenceModel(
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    )
    rows = collect_sorted_rows(
        queries.language_model_scores(spark, write_documents(tmp_path, texts))
    )
    assert len(rows) == len(texts)
    for doc_id, *exact_fields, base_score, score in rows:
        ngrams = model.trigrams(texts[doc_id])
        in_vocab_count = sum(ngram[2] in model.tokens for ngram in ngrams)
        assert exact_fields == [
            held_out[doc_id],
            len(ngrams),
            in_vocab_count,
            model.contexts[()],
        ]
        assert base_score == pytest.approx(
            sum(math.log10(model.unigram(ngram)) for ngram in ngrams)
        )
        unquantised_score = sum(
            math.log10(model.probability(ngram)) for ngram in ngrams
        )
        assert abs(score - unquantised_score) <= len(ngrams) / STEPS_PER_DECADE / 2


def test_saved_model_scores_are_independent_of_sharding(spark, tmp_path):
    train_df = make_texts_df(spark, map(phrased, range(100))).withColumn(
        "marked", lit(False)
    )
    TrigramModel.train(train_df, folder=str(tmp_path), tokens_per_shard=400)
    sharded_model = TrigramModel(spark, str(tmp_path))
    fluent_text = phrased(1000)
    rows = [
        (None, None),
        (1, fluent_text),
        (1, fluent_text),
        (2, " ".join(sorted(fluent_text.split()))),
    ]
    eval_df = make_df(spark, rows, TEXT_SCHEMA).withColumn("score", lit("old"))
    scores = collect_sorted_rows(sharded_model.score(eval_df))
    assert sharded_model.summary.shards > 20
    assert scores == collect_sorted_rows(
        TrigramModel.train(train_df.repartition(3)).score(eval_df)
    )
    (null_key, *_), original, duplicate, reordered = scores
    assert (
        null_key is None
        and original == duplicate
        and original[3] == pytest.approx(reordered[3])
    )
    assert original[4] > original[3] > reordered[4]


def test_empty_training_set(spark):
    model = TrigramModel.train(make_texts_df(spark, []))
    assert model.score_own_corpus().collect() == []
    assert collect_sorted_rows(model.score(make_texts_df(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]
