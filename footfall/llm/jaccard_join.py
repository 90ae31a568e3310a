"""An exact similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

With shingles ordered by ascending frequency, two sets can meet the threshold only if their prefixes
share a shingle. Candidate pairs are generated by joining on prefix shingles, pruned by length and
positional filters, deduplicated, pruned by a suffix filter, and then verified once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from footfall.llm.components import connected_components, merge_components
from footfall.llm.scratch import store_narrow
from footfall.llm.shingles import build_shingle_sets
from footfall.llm.skew import salted_join
from footfall.operators.joins import skew_join

SUFFIX_PIVOTS = 32


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are lower-cased (ASCII only) and split into words. A shingle set holds the distinct
    sequences of ``width`` consecutive words in the full text, compared by 56-bit hashes; a shorter
    text is a single shingle. A text that is null or has no words has an empty set and matches
    nothing. The threshold is inclusive.

    ``key`` is an integer column, and other columns are ignored. Rows with the same key are treated
    as one document with the union of their matches. A row with a null key matches nothing and
    belongs to no component. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        key: str = "doc_id",
        text: str = "text",
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")
        self._key, self._percent = key, percent
        self._documents = build_shingle_sets(docs, key, text, width, percent)
        self._sets = self._documents.filter(
            (F.size("shared") > 0) & col("key").isNotNull()
        )

        fingerprints = self._sets.select(
            "row", "key", _set_fingerprint().alias("print")
        )
        first = F.min(struct("key", "row")).alias("first")
        distinct_sets = store_narrow(
            fingerprints.groupBy("print").agg(first, count("*").alias("copies"))
        )
        self._membership = skew_join(
            fingerprints, distinct_sets, ["print"], weight="copies"
        )
        entries = self._prefix_entries(self._sets)
        self._prefixes = store_narrow(
            entries.join(distinct_sets.select("first.row"), "row", "semi")
        )

    def membership(self) -> DataFrame:
        """Map each duplicate document to its ``representative``, the smallest key with its set."""
        return (
            self._membership.filter(col("key") != col("first.key"))
            .select(
                col("key").alias(self._key), col("first.key").alias("representative")
            )
            .distinct()
        )

    def pairs(self) -> DataFrame:
        """Return matching representatives as ``smaller`` and ``larger`` keys with ``similarity``.

        A group of n distinct near-duplicates has about n * n / 2 pairs; ``groups`` avoids that cost.
        """
        entries = self._prefixes.withColumn("group", col("key"))
        return self._verified(store_narrow(self._candidates_across_groups(entries)))

    def groups(self) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id`` (its component's minimum key).

        The first pass compares each set with only one anchor per prefix shingle, which connects a
        large group of near-duplicates in linear time. The second pass verifies all candidates that
        are still in different groups. Only already connected pairs are skipped, so the result is
        exact.
        """
        anchor_pairs = store_narrow(self._candidates_with_anchors())
        edges = self._verified(anchor_pairs).select("smaller", "larger")
        components = connected_components(edges.union(self.membership()))

        entries = self._prefixes.join(components.toDF("key", "group"), "key", "left")
        entries = store_narrow(entries.withColumn("group", coalesce("group", "key")))
        candidates = self._candidates_across_groups(entries)
        unverified_pairs = store_narrow(
            candidates.join(anchor_pairs, ["a", "b"], "anti")
        )
        if not unverified_pairs.isEmpty():
            edges = self._verified(unverified_pairs).select("smaller", "larger")
            components = merge_components(components, edges)

        return self._documents.join(
            components.toDF("key", "group"), "key", "left"
        ).select(
            col("key").alias(self._key),
            col("size").alias("n_shingles"),
            coalesce("group", "key").alias("component_id"),
        )

    def _prefix_entries(self, sets: DataFrame) -> DataFrame:
        """Return one row for each shared shingle in a set's prefix.

        If this is the first shingle two sets have in common, their overlap is bounded by the number
        of shingles from this position onward. ``reach`` is the maximum size of the other set for
        which that overlap still meets the threshold.
        """
        size, percent = col("size"), self._percent
        prefix_length = F.size("shared") - _int_divide(percent * size + 99, 100) + 1
        prefix = F.slice("shared", 1, prefix_length.cast("int"))
        max_overlap = col("n_shared") - col("place")
        return sets.select(
            "row",
            "key",
            "size",
            F.size("shared").cast("long").alias("n_shared"),
            posexplode(prefix).alias("place", "shingle"),
        ).select(
            "shingle",
            "row",
            "key",
            "size",
            (_int_divide(max_overlap * (100 + percent), percent) - size).alias("reach"),
        )

    def _can_link(
        self, size: str, reach: str, other_size: str, other_reach: str
    ) -> Column:
        """Return a predicate that combines the length filter and the positional filter."""
        similar_size = 100 * least(size, other_size) >= self._percent * greatest(
            size, other_size
        )
        return similar_size & _passes_length_filter(
            size, reach, other_size, other_reach
        )

    def _candidates_with_anchors(self) -> DataFrame:
        """Generate candidate pairs between each set and the anchors of its prefix shingles.

        A shingle's anchor is the set with the highest reach-to-size ratio, as it is the most
        likely to match.
        """
        anchor_rank = struct(col("reach") / col("size"), "row", "key", "size", "reach")
        anchors = store_narrow(
            self._prefixes.groupBy("shingle")
            .agg(F.max(anchor_rank).alias("anchor"), count("*").alias("sets"))
            .filter(col("sets") > 1)
        )
        candidates = skew_join(self._prefixes, anchors, ["shingle"], weight="sets")
        candidates = candidates.filter(
            self._can_link("size", "reach", "anchor.size", "anchor.reach")
        )
        return _deduplicate_pairs(
            candidates, ("row", "anchor.row"), ("key", "anchor.key")
        )

    def _candidates_across_groups(self, entries: DataFrame) -> DataFrame:
        """Generate cross-group candidate pairs that share a prefix shingle and pass the filters.

        Groups are joined first, using their minimum size and maximum reach, so no within-group pair
        is ever generated. The smaller set of a pair needs a reach of at least its own size, which
        shortens its prefix.
        """
        group_bounds = store_narrow(
            entries.groupBy("shingle", "group").agg(
                F.min("size").alias("least"), F.max("reach").alias("furthest")
            )
        )
        smaller = group_bounds.filter(col("least") <= col("furthest"))
        larger = group_bounds.toDF(
            "shingle", "other_group", "other_least", "other_furthest"
        )
        group_pairs = (
            salted_join(larger, smaller, ["shingle"])
            .filter(col("group") != col("other_group"))
            .filter(
                _passes_length_filter(
                    "least", "furthest", "other_least", "other_furthest"
                )
            )
        )
        members = entries.select("shingle", "group", "row", "size", "reach")
        other_members = members.toDF(
            "shingle", "other_group", "other_row", "other_size", "other_reach"
        )
        probes = salted_join(
            members.filter(col("size") <= col("reach")),
            group_pairs,
            ["shingle", "group"],
        ).filter(
            _passes_length_filter("size", "reach", "other_least", "other_furthest")
        )
        candidates = (
            salted_join(other_members, probes, ["shingle", "other_group"])
            .filter(col("size") <= col("other_size"))
            .filter(self._can_link("size", "reach", "other_size", "other_reach"))
        )
        return _deduplicate_pairs(
            candidates, ("row", "other_row"), ("group", "other_group")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Verify materialised candidates against the similarity threshold.

        Returns ``smaller``, ``larger`` and ``similarity`` for each match.
        """
        percent, (left, right) = self._percent, (col("sets")[side] for side in (0, 1))
        total_size = left["size"] + right["size"]
        min_overlap = _int_divide(percent * total_size + 99 + percent, 100 + percent)
        overlap = arrow_udf(_compute_overlaps, "long")(
            left["shared"], right["shared"], min_overlap
        )
        candidate_rows = candidates.withColumn("row", explode(array("a", "b")))
        return (
            salted_join(candidate_rows, self._sets, ["row"])
            .groupBy(*candidates.columns)
            .agg(collect_list(struct("size", "shared")).alias("sets"))
            .withColumn("overlap", explode(array(overlap)))
            .filter(col("overlap") > 0)
            .withColumn("similarity", col("overlap") / (total_size - col("overlap")))
            .select("smaller", "larger", "similarity")
        )


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted suffixes, using a few binary searches.

    Pivots taken from one suffix partition both, and only corresponding partitions can overlap.
    """
    pivot_indices = np.arange(0, len(left), len(left) // SUFFIX_PIVOTS + 1)
    left_sizes = np.diff(pivot_indices, append=len(left))
    right_sizes = np.diff(right.searchsorted(left[pivot_indices]), append=len(right))
    return np.minimum(left_sizes, right_sizes).sum()


def _compute_overlaps(lefts: pa.Array, rights: pa.Array, needed: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of sorted sets, or 0 if it is below ``needed``."""
    overlaps = np.zeros(len(needed), np.int64)
    for i, (left, right, min_overlap) in enumerate(
        zip(lefts, rights, needed.to_pylist())
    ):
        left = left.values.to_numpy()
        right = right.values.to_numpy()
        if suffix_overlap_bound(left, right) >= min_overlap:
            overlap = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
            overlaps[i] = overlap if overlap >= min_overlap else 0
    return pa.array(overlaps)


def _set_fingerprint() -> Column:
    """Return a fingerprint that is equal for equal sets and unique if any shingle is unshared."""
    discriminator = when(F.size("shared") < col("size"), col("row")).otherwise(-1)
    return struct(discriminator.alias("own"), "size", xxhash64("shared").alias("hash"))


def _passes_length_filter(
    size: str, reach: str, other_size: str, other_reach: str
) -> Column:
    return (col(other_size) <= col(reach)) & (col(size) <= col(other_reach))


def _deduplicate_pairs(
    df: DataFrame, row_cols: tuple[str, str], key_cols: tuple[str, str]
) -> DataFrame:
    """Return distinct unordered row pairs with their keys or groups, excluding self-pairs."""
    ordered_cols = (
        least(*row_cols),
        greatest(*row_cols),
        least(*key_cols),
        greatest(*key_cols),
    )
    pairs = df.select(*ordered_cols).toDF("a", "b", "smaller", "larger")
    return pairs.filter(col("a") != col("b")).distinct()


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
