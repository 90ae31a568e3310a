"""Assign word ids by descending corpus frequency and encode texts as sequences of those ids."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from footfall.llm.packing import encode_varints, decode_varints
from footfall.llm.scratch import store
from footfall.operators.ranking import build_rank_order, rank_all

# End-of-text token id. In an n-gram context it marks the start of a text.
BOUNDARY_ID = 0


@dataclass(frozen=True)
class TokenCounts:
    """Training counts by token id, for the boundary token, each word and the unknown token.

    Word ids are ordered by descending count, so the counts are run-length encoded. N tokens have at
    most sqrt(2 N) distinct counts, so they fit in every task's memory for any vocabulary size.
    """

    last_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, n_texts: int) -> "TokenCounts":
        count_runs = (
            vocabulary.groupBy("count")
            .agg(F.max("id").alias("id"))
            .toArrow()
            .sort_by("id")
        )
        return cls(
            np.concatenate([[BOUNDARY_ID], count_runs["id"].to_numpy()]),
            np.concatenate([[n_texts], count_runs["count"].to_numpy(), [0]]),
        )

    @property
    def unknown_id(self) -> int:
        return int(self.last_ids[-1]) + 1

    @property
    def total(self) -> int:
        return int(np.diff(self.last_ids, prepend=-1) @ self.counts[:-1])

    def at(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self.last_ids.searchsorted(ids)]

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Return Laplace-smoothed probabilities over the known tokens and the unknown token."""
        vocab_size = self.last_ids[-1] + (self.counts[0] > 0)
        return (counts + 1) / (self.total + vocab_size + 1)


def count_words(blocks: DataFrame) -> DataFrame:
    """Count the words in the blocks' marked texts; return ``word``, ``count`` and 1-based ``id``."""
    entries = blocks.select("counts", posexplode("words").alias("place", "word"))
    counts = (
        entries.select("word", col("counts")[col("place")].alias("count"))
        .filter(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return rank_all(store(counts), build_rank_order("count", "word"), "id")


def with_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Remap each word block's ``tokens`` to vocabulary ids, appending a boundary id to each text.

    Each word is joined once per block, so frequent words do not cause skew.
    """
    texts = blocks.select("block", "keys", "marked", "lengths", "tokens")
    word_ids = (
        blocks.select("block", posexplode("words").alias("place", "word"))
        .join(vocabulary.select("word", "id"), "word")
        .select(col("block").alias("of_block"), "place", "id")
    )

    def remap_tokens(block, known_words):
        local_ids = decode_varints(block["tokens"])
        lengths = decode_varints(block["lengths"])
        id_lookup = np.full(local_ids.max(initial=0) + 1, unknown_id)
        id_lookup[known_words["place"].to_numpy()] = known_words["id"].to_numpy()
        tokens = np.insert(id_lookup[local_ids], np.cumsum(lengths), BOUNDARY_ID)
        passthrough = block.drop_columns(["lengths", "tokens"])
        return passthrough.append_column(
            "lengths", encode_varints(lengths + 1)
        ).append_column("tokens", encode_varints(tokens))

    cogrouped = texts.groupBy("block").cogroup(word_ids.groupBy("of_block"))
    return cogrouped.applyInArrow(remap_tokens, texts.schema)
