"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from footfall.llm.text import sanitize_text
from footfall.llm.tokenizer_files import broadcast_file
from footfall.llm.workers import lengths_to_offsets, chunk_text, prepare_workers

# Pre-tokenization pattern for the rank files. Tokens never span two matches. The atomic group
# does not affect the matches, but lets tiktoken try all of its alternatives in one step.
SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
NO_SPLIT = r"(?s).+"

# Positions where a SPLIT_PATTERN match always ends, regardless of context: at the start of
# whitespace, and where punctuation follows a letter or digit.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@、。，])")

CHUNK_CHARS = 50_000


class BytePairCodec:
    """Encodes text to token ids and decodes them back, without special tokens.

    ``rank_file`` has one line per token: its Base64-encoded bytes and its rank. Texts longer than
    ``piece_chars`` are encoded in chunks, split only at boundaries that leave the ids unchanged.

    Encoding and decoding are row-wise and need no shuffle. Duplicate rows are preserved, empty
    input gives empty output, and other columns pass through. An existing column with the same name
    as the output column is overwritten.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, piece_chars: int = CHUNK_CHARS
    ):
        if piece_chars < 1:
            raise ValueError("piece_chars must be at least 1")
        prepare_workers(spark)
        self._ranks = broadcast_file(spark, rank_file)
        self._piece_chars = piece_chars

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "token_ids"
    ) -> DataFrame:
        """Add each full text's token ids as ``array<int>``, empty for null or empty text."""
        ranks = self._ranks
        piece_chars = self._piece_chars

        @arrow_udf("array<int>")
        def encode_udf(texts: pa.Array) -> pa.Array:
            encoded = [
                _encode(text, ranks.value, piece_chars) for text in texts.to_pylist()
            ]
            offsets = lengths_to_offsets([len(ids) for ids in encoded])
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(encoded).view(np.int32)
            )

        return df.withColumn(output_col, encode_udf(sanitize_text(text_col)))

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add the raw decoded bytes of each token id array, which may end mid-character.

        The result is null if the array is null, or contains a null or an out-of-vocabulary id.
        """
        ranks = self._ranks

        @arrow_udf("binary")
        def decode_udf(id_arrays: pa.Array) -> pa.Array:
            encoding = _build_encoding(ranks.value, SPLIT_PATTERN)
            return pa.array(
                [_decode(ids.values, encoding) for ids in id_arrays], pa.binary()
            )

        return df.withColumn(output_col, decode_udf(ids_col))


@lru_cache(maxsize=2)
def _build_encoding(rank_lines: str, pattern: str) -> tiktoken.Encoding:
    fields = rank_lines.split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _encode(text: str, rank_lines: str, piece_chars: int) -> np.ndarray:
    ids = []
    for chunk in chunk_text(text, SAFE_BOUNDARY, piece_chars):
        if len(chunk) <= 2 * CHUNK_CHARS:
            ids.append(
                _build_encoding(rank_lines, SPLIT_PATTERN).encode_to_numpy(chunk)
            )
        else:
            # tiktoken's regex engine overflows its stack on very long runs of whitespace.
            no_split_encoding = _build_encoding(rank_lines, NO_SPLIT)
            ids.extend(
                map(
                    no_split_encoding.encode_to_numpy,
                    regex.findall(SPLIT_PATTERN, chunk),
                )
            )
    return np.concatenate(ids)


def _decode(ids: pa.Array | None, encoding: tiktoken.Encoding) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    try:
        return encoding.decode_bytes(ids.to_numpy().tolist())
    except (KeyError, OverflowError):
        return None
