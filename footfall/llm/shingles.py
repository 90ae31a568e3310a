"""Build sets of word shingles, ordered by ascending document frequency.

One row per shingle would make the shuffle several times the size of the corpus. Instead, each block
of documents partitions its distinct shingles by hash range, sends one request row per range, and
receives their corpus-wide frequencies in the same order. This also avoids skew: a shingle found in
a third of all documents adds no more load to its range than one that occurs once per block.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.packing import encode_varints, runs, decode_varints
from footfall.llm.scratch import store, stored_briefly
from footfall.llm.word_blocks import POSITION_BITS, splitmix64, build_word_blocks
from footfall.llm.workers import lengths_to_offsets, run_sums

HASH_BITS = 56
SHINGLES_PER_HASH_RANGE = 1_000_000

# Lower bounds of 127 frequency classes: one per small count, then progressively wider buckets.
FREQUENCY_CLASSES = np.arange(127) + np.floor(1.2 ** np.arange(127)).astype(np.int64)


def build_shingle_sets(
    docs: DataFrame, key: str, text: str, width: int, threshold_percent: int
) -> DataFrame:
    """Materialize one row per document with a unique ``row`` id, ``key``, ``size`` and ``shared``.

    ``size`` counts the distinct shingles of ``width`` words; a shorter text is one shingle.
    ``shared`` holds the shingles that also occur in other documents, in ascending order. Each is
    encoded as a 56-bit hash with its frequency class in the high bits, so all sets use the same
    rarest-first order and the omitted shingles would sort first. ``shared`` is left empty if it
    covers less than ``threshold_percent`` of the set, since no overlap could reach the threshold.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    with stored_briefly(
        build_word_blocks(docs, key, text).drop("marked", "counts")
    ) as blocks:
        total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
        n_ranges = max(parallelism, math.ceil(total_words / SHINGLES_PER_HASH_RANGE))

        def build_requests(batches):
            for batch in batches:
                for index in range(len(batch)):
                    yield _build_frequency_requests(
                        batch.slice(index, 1), width, n_ranges
                    )

        def build_sets(block, responses):
            return _build_ordered_sets(block, responses, width, threshold_percent)

        responses = (
            blocks.mapInArrow(
                build_requests,
                "range long, block long, hashes array<int>, documents binary",
            )
            .groupBy("range")
            .applyInArrow(
                _compute_frequency_classes, "block long, range long, classes binary"
            )
        )
        with stored_briefly(responses) as responses:
            return store(
                blocks.groupBy("block")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(
                    build_sets, "row long, key long, size long, shared array<long>"
                )
            )


def _hash_block_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct hashes, each document's indices into them, and set sizes."""
    words = block["words"][0].values.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    lengths = decode_varints(block["lengths"])

    # Zero-pad each text so windows never span documents and a short text still fills one window.
    padding = np.arange(len(lengths)) * (width - 1)
    stream = np.zeros(lengths.sum() + len(lengths) * (width - 1), np.uint64)
    stream[_concat_ranges(lengths_to_offsets(lengths)[:-1] + padding, lengths)] = (
        word_hashes[decode_varints(block["tokens"])]
    )
    window_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    starts = _concat_ranges(lengths_to_offsets(lengths)[:-1] + padding, window_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + stream[step:][starts]

    distinct, inverse = np.unique(
        splitmix64(hashes) >> (64 - HASH_BITS), return_inverse=True
    )
    doc_indices = np.repeat(np.arange(len(lengths)), window_counts)
    doc_shingle_pairs, _ = runs(np.sort(doc_indices << 32 | inverse))
    sizes = np.bincount(doc_shingle_pairs >> 32, minlength=len(lengths))
    return distinct.view(np.int64), doc_shingle_pairs & 0xFFFFFFFF, sizes


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def _build_frequency_requests(
    block: pa.RecordBatch, width: int, n_ranges: int
) -> pa.RecordBatch:
    """Build one request per hash range, identifying each shingle by the low 32 bits of its hash.

    A collision inflates the frequency of both shingles equally for every block. The global order
    stays consistent, so no matching pair is missed.
    """
    distinct, shingle_indices, _ = _hash_block_shingles(block, width)
    range_ids, lengths = runs((distinct >> (HASH_BITS - 30)) * n_ranges >> 30)
    return pa.record_batch(
        {
            "range": range_ids,
            "block": np.full(len(range_ids), block["block"][0].as_py()),
            "hashes": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), distinct.astype(np.int32)
            ),
            "documents": encode_varints(np.bincount(shingle_indices), lengths),
        }
    )


def _compute_frequency_classes(questions: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        pc.list_flatten(questions["hashes"]).to_numpy(), return_inverse=True
    )
    doc_frequencies = np.bincount(
        inverse, weights=decode_varints(questions["documents"])
    )
    classes = np.searchsorted(FREQUENCY_CLASSES, doc_frequencies, side="right")[inverse]
    lengths = pc.list_value_length(questions["hashes"]).to_numpy()
    return questions.select(["block", "range"]).append_column(
        "classes", encode_varints(classes, lengths)
    )


def _build_ordered_sets(
    block: pa.Table, responses: pa.Table, width: int, threshold_percent: int
) -> pa.Table:
    distinct, shingle_indices, sizes = _hash_block_shingles(block, width)
    classes = decode_varints(responses.sort_by("range")["classes"])
    is_shared = classes[shingle_indices] > 1
    shared_sizes = run_sums(is_shared, sizes)
    is_candidate = 100 * shared_sizes >= threshold_percent * sizes
    shingle_indices = shingle_indices[is_shared & np.repeat(is_candidate, sizes)]
    shared = classes[shingle_indices] << HASH_BITS | distinct[shingle_indices]
    offsets = lengths_to_offsets(shared_sizes * is_candidate)
    for doc_index in np.flatnonzero(is_candidate):
        shared[offsets[doc_index] : offsets[doc_index + 1]].sort()
    return pa.table(
        {
            "row": (block["block"][0].as_py() << POSITION_BITS) + np.arange(len(sizes)),
            "key": block["keys"][0].values,
            "size": sizes,
            "shared": pa.ListArray.from_arrays(offsets, shared),
        }
    )
