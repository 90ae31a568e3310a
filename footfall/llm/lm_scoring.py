"""Text scoring with a trigram language model stored as sharded Elias-Fano tries.

The model smooths trigram counts with bigram estimates as a Dirichlet prior, and those with add-one
unigrams (MacKay and Peto, 1995). Nothing is pruned, so the model grows with the corpus and is never
loaded whole: n-grams are shuffled to shards of bounded size for both training and scoring.

Trie paths run from a word backwards through its context. Each node stores a quantised log
probability with the back-off weights folded in (Heafield et al., 2012). A token therefore needs
only its longest match, which is in a single shard, and a text's token values sum to its log
probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, lit, pmod, size, xxhash64

from footfall.folders import Location, create_scratch_folder
from footfall.llm.elias_fano import Trie, build_trie_nodes
from footfall.llm.packing import count_varints, encode_varints, runs, decode_varints
from footfall.llm.scratch import store, stored_briefly
from footfall.llm.vocabulary import BOUNDARY_ID, TokenCounts, count_words, with_word_ids
from footfall.llm.word_blocks import POSITION_BITS, splitmix64, build_word_blocks
from footfall.llm.workers import lengths_to_offsets, prepare_workers, run_sums
from footfall.operators.joins import union_all

TOKENS_PER_SHARD = 1_000_000
TOKENS_PER_BATCH = 500_000
STEPS_PER_DECADE = 256

# Texts are scored in rounds to limit how many n-grams are held in shuffle files at once.
SCORING_ROUNDS = 2

# Pseudo-count given to the bigram prior for a two-word context.
BIGRAM_STRENGTH = 100

# Trigrams are sharded by their last two words. Bigrams of the most common words would cause skew,
# so their trigrams are sharded by all three words, and those bigrams are replicated to every shard.
COMMON_IDS = 256

# A trie path: a word followed by its two preceding words, nearest first.
PATH = ("word", "previous", "earlier")
PATH_SCHEMA = ", ".join(f"{name} binary" for name in PATH)
LOOKUP_REQUEST_SCHEMA = (
    f"shard long, block long, texts binary, runs binary, {PATH_SCHEMA}"
)
SCORE_SCHEMA = "key long, in_training boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ModelSummary:
    """The model data broadcast to every task. ``common_pairs`` has ``COMMON_IDS**2`` counts."""

    tokens: TokenCounts
    common_pairs: np.ndarray
    shards: int

    def shard_of(
        self, word: np.ndarray, previous: np.ndarray, earlier: np.ndarray
    ) -> np.ndarray:
        salt = earlier * ((word < COMMON_IDS) & (previous < COMMON_IDS))
        hashes = splitmix64(word ^ previous << 32 ^ salt << 8)
        return ((hashes >> 32) * np.uint64(self.shards) >> 32).view(np.int64)


class TrigramModel:
    """A trigram model stored in a folder accessible to all executors. Create one with ``train``.

    Texts are lower-cased (ASCII only) and tokenised into words plus an end-of-text token, so a null
    or empty text has one token. Scoring returns one row per input row, including duplicates: the
    key (a nullable integer), ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability under add-one unigrams) and ``score`` (under the full model). Other columns
    are ignored. Words with equal counts are assigned IDs in lexicographic order; scores depend on
    neither that order nor the partitioning. Empty input produces no scores, and a model trained on
    no data scores every text as 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        prepare_workers(spark)
        self.folder = Location(spark, folder).qualified()
        self.vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        last_ids, counts, pair_counts, n_shards = spark.read.parquet(
            f"{folder}/summary"
        ).first()
        tokens = TokenCounts(np.array(last_ids), np.array(counts))
        self.summary = ModelSummary(tokens, np.array(pair_counts), n_shards)
        self._shared = spark.sparkContext.broadcast(self.summary)
        self._corpus = spark.read.parquet(f"{folder}/corpus")

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        train_filter: Column | None = None,
        folder: str | None = None,
        key: str = "doc_id",
        text: str = "text",
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> "TrigramModel":
        """Train on all texts, or those matching ``train_filter``, and save to a new folder.

        If ``folder`` is omitted, the model is stored only for the lifetime of the application.
        """
        spark = docs.sparkSession
        folder = folder or create_scratch_folder(spark, "model")
        in_training = lit(True) if train_filter is None else train_filter
        with stored_briefly(build_word_blocks(docs, key, text, in_training)) as blocks:
            vocabulary = store(count_words(blocks), f"{folder}/vocabulary")
            n_texts = (
                blocks.agg(F.sum(size(array_remove("marked", False)))).first()[0] or 0
            )
            tokens = TokenCounts.of(vocabulary, n_texts)
            corpus = store(
                with_word_ids(blocks, vocabulary, tokens.unknown_id), f"{folder}/corpus"
            )
        n_shards = math.ceil(tokens.total / tokens_per_shard)
        summary = {
            "last_ids": [tokens.last_ids],
            "counts": [tokens.counts],
            "common_pairs": [_count_common_pairs(corpus)],
            "shards": [max(n_shards, spark.sparkContext.defaultParallelism)],
        }
        spark.createDataFrame(pa.table(summary)).write.parquet(f"{folder}/summary")
        model = cls(spark, folder)
        model._build_shards()
        return model

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score the texts in ``docs``."""
        with stored_briefly(build_word_blocks(docs, key, text)) as blocks:
            corpus = store(
                with_word_ids(blocks, self.vocabulary, self.summary.tokens.unknown_id)
            )
        return self._scores(corpus).drop("in_training").withColumnRenamed("key", key)

    def score_own_corpus(self, key: str = "doc_id") -> DataFrame:
        """Score all rows passed to ``train`` without rereading the source. Adds ``in_training``."""
        return self._scores(self._corpus).withColumnRenamed("key", key)

    def _build_shards(self) -> None:
        spark = self._corpus.sparkSession
        summary_bc = self._shared
        folder = self.folder
        (Location(spark, folder) / "shards").make_folder()

        def count_trigrams(batches):
            return (
                _count_trigrams(block, summary_bc.value)
                for block in _iter_rows(batches)
            )

        def write_shard(counts):
            _build_trie(counts, summary_bc.value).save(
                _shard_path(folder, counts["shard"][0].as_py())
            )
            return counts.select(["shard"]).slice(0, 1)

        counts = self._corpus.mapInArrow(
            count_trigrams, f"shard long, {PATH_SCHEMA}, count binary"
        )
        all_shards = spark.range(self.summary.shards).select(
            "id", *[lit(b"")] * (len(PATH) + 1)
        )
        store(
            counts.union(all_shards)
            .groupBy("shard")
            .applyInArrow(write_shard, "shard long")
        )

    def _scores(self, corpus: DataFrame) -> DataFrame:
        summary_bc, folder = self._shared, self.folder

        def build_requests(batches):
            return (
                _build_lookup_requests(block, summary_bc.value)
                for block in _iter_rows(batches)
            )

        def score_requests(batches):
            return _score_lookup_requests(batches, summary_bc.value.tokens, folder)

        def aggregate_scores(block, partial_scores):
            return _aggregate_text_scores(
                block, partial_scores, summary_bc.value.tokens
            )

        # Any task can open any shard, so Spark can split a skewed shard's requests across tasks.
        partial_scores = union_all(
            store(
                corpus.filter(pmod(xxhash64("block"), SCORING_ROUNDS) == round_index)
                .mapInArrow(build_requests, LOOKUP_REQUEST_SCHEMA)
                .hint("rebalance", "shard")
                .sortWithinPartitions("shard")
                .mapInArrow(
                    score_requests, "block long, texts binary, steps array<long>"
                )
            )
            for round_index in range(SCORING_ROUNDS)
        )
        return (
            corpus.groupBy("block")
            .cogroup(partial_scores.groupBy("block"))
            .applyInArrow(aggregate_scores, SCORE_SCHEMA)
        )


def unigram_strength(word_counts: np.ndarray) -> np.ndarray:
    """Return the pseudo-count of the unigram prior, given the count of each context word.

    It grows with the word's number of distinct successors, as estimated by Heaps' law.
    """
    sqrt_counts = np.sqrt(word_counts + 1)
    return 4 * sqrt_counts * np.sqrt(sqrt_counts)


def _backoff_weights(word_counts: np.ndarray) -> np.ndarray:
    strength = unigram_strength(word_counts)
    return strength / (word_counts + strength)


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int64)


def _quantized_unigram_scores(tokens: TokenCounts, ids: np.ndarray) -> np.ndarray:
    counts = tokens.at(ids)
    return _quantize_log_probs(tokens.add_one(counts) * _backoff_weights(counts))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:08d}.arrow"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _build_token_paths(block: pa.RecordBatch, only_marked: bool) -> list[np.ndarray]:
    """Return the trie path of each token in a block. Contexts never cross text boundaries."""
    word = decode_varints(block["tokens"])
    if only_marked:
        in_training = block["marked"][0].values.to_numpy(zero_copy_only=False)
        word = word[np.repeat(in_training, decode_varints(block["lengths"]))]
    previous = np.roll(word, 1)
    return [
        word,
        previous,
        np.where(previous == BOUNDARY_ID, BOUNDARY_ID, np.roll(word, 2)),
    ]


def _sort_by_shard(
    paths: list[np.ndarray], summary: ModelSummary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort paths by shard, and the sorted shard IDs."""
    sorted_keys = np.sort(summary.shard_of(*paths) << 32 | np.arange(len(paths[0])))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


def _count_common_pairs(corpus: DataFrame) -> np.ndarray:
    def count_pairs(batches):
        counts = np.zeros(COMMON_IDS**2, np.int64)
        for block in _iter_rows(batches):
            word, previous, _ = _build_token_paths(block, only_marked=True)
            pair_ids = (word * COMMON_IDS + previous)[
                (word < COMMON_IDS) & (previous < COMMON_IDS)
            ]
            counts += np.bincount(pair_ids, minlength=len(counts))
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = corpus.mapInArrow(count_pairs, "pair long, count long")
    pair_ids, totals = partial_counts.groupBy("pair").sum("count").toArrow().columns
    counts = np.zeros(COMMON_IDS**2, np.int64)
    counts[pair_ids.to_numpy()] = totals.to_numpy()
    return counts


def _count_trigrams(block: pa.RecordBatch, summary: ModelSummary) -> pa.RecordBatch:
    """Count each distinct training trigram in a block, returning one row per shard."""
    trigrams = pa.table(_build_token_paths(block, only_marked=True), names=PATH)
    trigram_counts = trigrams.group_by(PATH, use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = [trigram_counts[name].to_numpy() for name in (*PATH, "count_all")]
    order, shards = _sort_by_shard(columns[:-1], summary)
    shards, lengths = runs(shards)
    encoded_columns = [encode_varints(column[order], lengths) for column in columns]
    return pa.record_batch([shards, *encoded_columns], names=["shard", *PATH, "count"])


def _build_trie(counts: pa.Table, summary: ModelSummary) -> Trie:
    tokens = summary.tokens
    common_pair_ids = np.flatnonzero(summary.common_pairs)
    word = np.concatenate(
        [decode_varints(counts["word"]), common_pair_ids // COMMON_IDS]
    )
    previous = np.concatenate(
        [decode_varints(counts["previous"]), common_pair_ids % COMMON_IDS]
    )
    unigrams, bigrams, trigrams = build_trie_nodes(
        [word, previous, decode_varints(counts["earlier"])]
    )

    unigram_counts = tokens.at(unigrams.words)
    trigram_counts = np.bincount(
        trigrams.of_path, weights=decode_varints(counts["count"])
    )
    bigram_counts = np.bincount(trigrams.parents, trigram_counts, len(bigrams.words))
    bigram_counts[bigrams.of_path[len(trigrams.of_path) :]] = summary.common_pairs[
        common_pair_ids
    ]

    unigram_probs = tokens.add_one(unigram_counts)[bigrams.parents]
    context_counts = tokens.at(bigrams.words)
    context_backoff = _backoff_weights(context_counts)
    bigram_probs = (
        1 - context_backoff
    ) * bigram_counts / context_counts + context_backoff * unigram_probs
    starts_text = bigrams.words[trigrams.parents] == BOUNDARY_ID
    trigram_scores = (
        bigram_probs[trigrams.parents] + trigram_counts * ~starts_text / BIGRAM_STRENGTH
    )

    # Each token's value pre-applies the back-off weights of the contexts that end with it. If the
    # next token matches its n-gram without backing off, that n-gram's value cancels those weights.
    ends_text = unigrams.words[bigrams.parents] == BOUNDARY_ID
    bigram_backoff = BIGRAM_STRENGTH / (bigram_counts * ~ends_text + BIGRAM_STRENGTH)
    backoff_adjustment = (
        _backoff_weights(unigram_counts)[bigrams.parents]
        * bigram_backoff
        / context_backoff
    )
    values = [
        _quantized_unigram_scores(tokens, unigrams.words),
        _quantize_log_probs(bigram_probs * backoff_adjustment),
        _quantize_log_probs(trigram_scores * backoff_adjustment[trigrams.parents]),
    ]
    return Trie.of([unigrams, bigrams, trigrams], values)


def _build_lookup_requests(
    block: pa.RecordBatch, summary: ModelSummary
) -> pa.RecordBatch:
    """Group a block's paths into one row per shard, with run-length encoded text indices."""
    paths = _build_token_paths(block, only_marked=False)
    lengths = decode_varints(block["lengths"])
    order, shards = _sort_by_shard(paths, summary)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    run_keys, run_lengths = runs(shards << POSITION_BITS | text_indices[order])
    shards, runs_per_shard = runs(run_keys >> POSITION_BITS)
    paths_per_shard = run_sums(run_lengths, runs_per_shard)
    return pa.record_batch(
        {
            "shard": shards,
            "block": np.full(len(shards), block["block"][0].as_py()),
            "texts": encode_varints(
                run_keys & (1 << POSITION_BITS) - 1, runs_per_shard
            ),
            "runs": encode_varints(run_lengths, runs_per_shard),
            **{
                name: encode_varints(ids[order], paths_per_shard)
                for name, ids in zip(PATH, paths)
            },
        }
    )


def _score_lookup_requests(
    batches: Iterable[pa.RecordBatch], tokens: TokenCounts, folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the total score of each run of paths, in quantisation steps."""
    current_shard, trie = None, None
    for batch in batches:
        path_offsets = lengths_to_offsets(count_varints(batch["word"]))[:-1]
        _, lengths = runs(batch["shard"].to_numpy() + path_offsets // TOKENS_PER_BATCH)
        for requests in map(batch.slice, lengths_to_offsets(lengths), lengths):
            if (shard := requests["shard"][0].as_py()) != current_shard:
                current_shard = shard
                trie = Trie.open(_shard_path(folder, shard))
            paths = [decode_varints(requests[name]) for name in PATH]
            scores, depths = trie.longest_matches(paths)
            scores[depths == 0] = _quantized_unigram_scores(
                tokens, paths[0][depths == 0]
            )
            run_scores = pa.ListArray.from_arrays(
                lengths_to_offsets(count_varints(requests["runs"])),
                run_sums(scores, decode_varints(requests["runs"])),
            )
            yield requests.select(["block", "texts"]).append_column("steps", run_scores)


def _aggregate_text_scores(
    block: pa.Table, partial_scores: pa.Table, tokens: TokenCounts
) -> pa.Table:
    lengths = decode_varints(block["lengths"])
    counts = tokens.at(decode_varints(block["tokens"]))
    run_scores = partial_scores["steps"].combine_chunks().flatten().to_numpy()
    base_scores = np.add.reduceat(
        np.log10(tokens.add_one(counts)), lengths_to_offsets(lengths)[:-1]
    )
    return pa.table(
        {
            "key": block["keys"][0].values,
            "in_training": block["marked"][0].values,
            "n_tokens": lengths,
            "n_known": run_sums(counts > 0, lengths),
            "base_score": base_scores,
            "score": np.bincount(decode_varints(partial_scores["texts"]), run_scores)
            / STEPS_PER_DECADE,
        }
    )
