"""Pack texts into dictionary-encoded blocks, each a row with a few megabytes of whole documents.

Operators look up corpus-wide statistics once per block instead of once per word, and the results
are joined back on the block ID. That ID depends on how the input is partitioned, so blocks must be
materialized before they are reused.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from footfall.llm.packing import encode_varints
from footfall.llm.text import sanitize_text
from footfall.llm.workers import prepare_workers, run_sums

# ``keys``, ``marked`` and the varint ``lengths`` have one entry per document. ``tokens`` are varint
# indices into ``words``, and ``counts`` holds each word's frequency in the marked documents.
SCHEMA = (
    "block long, n_words long, keys array<long>, marked array<boolean>, lengths binary, "
    "tokens binary, words array<string>, counts array<long>"
)

# A partition has fewer than 2**POSITION_BITS blocks, and a block has at most that many documents.
POSITION_BITS = 20


def build_word_blocks(
    docs: DataFrame, key_col: str, text_col: str, mark_condition: Column | None = None
) -> DataFrame:
    """Lowercase ASCII letters, tokenize each full text, and pack the documents into blocks."""
    prepare_workers(docs.sparkSession)
    is_marked = (
        lit(False) if mark_condition is None else coalesce(mark_condition, lit(False))
    )
    return docs.select(
        col(key_col).cast("long").alias("key"),
        sanitize_text(text_col).alias("text"),
        is_marked.alias("marked"),
    ).mapInArrow(_iter_blocks, SCHEMA)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    max_docs = 1 << POSITION_BITS
    chunks = (
        batch.slice(start, max_docs)
        for batch in batches
        for start in range(0, len(batch), max_docs)
    )
    for block_id, docs in enumerate(
        chunks, TaskContext.get().partitionId() << POSITION_BITS
    ):
        yield _block(block_id, docs)


def _block(block_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    doc_words = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    is_word = pc.binary_length(doc_words.flatten()).to_numpy() > 0
    lengths = run_sums(is_word, doc_words.value_lengths().to_numpy())
    encoded = doc_words.flatten().filter(is_word).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    is_marked = np.repeat(docs["marked"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(tokens[is_marked], minlength=len(encoded.dictionary))
    return pa.record_batch(
        {
            "block": [block_id],
            "n_words": [len(tokens)],
            "keys": _to_single_list_array(docs["key"]),
            "marked": _to_single_list_array(docs["marked"]),
            "lengths": encode_varints(lengths),
            "tokens": encode_varints(tokens),
            "words": _to_single_list_array(encoded.dictionary),
            "counts": _to_single_list_array(pa.array(counts)),
        }
    )


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
