"""Count tokens with a finite-state transducer, without materializing the tokens.

Each text is split into fixed-size chunks, regardless of word boundaries. All chunks in a batch are
processed in parallel, each from every possible entry state. This gives each chunk a map from entry
state to exit state and emitted count, and a parallel prefix scan composes the maps. As a result,
one long text parallelizes as well as many short ones.
"""

import json
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from footfall.llm.bpe_transducer import WORD_END, BpeTransducer
from footfall.llm.text import sanitize_text
from footfall.llm.tokenizer_files import broadcast_file
from footfall.llm.workers import (
    lengths_to_offsets,
    chunk_text,
    prepare_workers,
    run_sums,
)

CHUNK_SYMBOLS = 128
CHARS_PER_BATCH = 1_000_000
SAFE_BOUNDARY = re.compile(r"[ \t\r\n]")

# The pre-tokenization pattern that supported tokenizers use, and the contractions it splits off.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

UNSEEN, SPACE, LETTER, NUMBER, OTHER = range(5)
CHAR_CLASS_PATTERNS = {SPACE: r"\s", LETTER: r"\p{L}", NUMBER: r"\p{N}"}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each text, without truncation, matching the tokenizers library.

    ``tokenizer_file`` must define a lowercasing byte-level BPE with an end-of-word suffix; other
    tokenizers are rejected. No BOS or EOS token is added, and a literal special token in a text
    counts as one. Null and empty texts have 0 tokens. Very long texts are split at whitespace.

    This is a narrow transformation: duplicate rows are preserved, empty input gives empty output,
    and other columns pass through. An existing ``output_col`` is overwritten.
    """
    prepare_workers(docs.sparkSession)
    definition = broadcast_file(docs.sparkSession, tokenizer_file)
    _validate_tokenizer(json.loads(definition.value))

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(_get_token_counter(definition.value).count(texts.to_pylist()))

    return docs.withColumn(output_col, token_count(sanitize_text(text)))


class TokenCounter:
    """Counts tokens by reproducing a tokenizer's preprocessing and running its BPE transducer."""

    def __init__(self, definition: dict, chunk_symbols: int = CHUNK_SYMBOLS):
        self.transducer = BpeTransducer(definition["model"])
        self._chunk_symbols = chunk_symbols
        self._specials = [token["content"] for token in definition["added_tokens"]]
        self._lower = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def count(self, texts: list[str]) -> np.ndarray:
        """Count the tokens in each text. Memory use scales with the longest non-whitespace run."""
        segments = [
            (row, segment)
            for row, text in enumerate(texts)
            for segment in chunk_text(text, SAFE_BOUNDARY, CHARS_PER_BATCH)
        ]
        batch_ids = (
            lengths_to_offsets([len(segment) for _, segment in segments])
            // CHARS_PER_BATCH
        )
        counts = np.zeros(len(texts), np.int64)
        for _, batch in groupby(zip(batch_ids, segments), key=lambda pair: pair[0]):
            rows, batch_texts = zip(*(item for _, item in batch))
            normalised, special_counts = zip(*map(self._normalised, batch_texts))
            np.add.at(
                counts,
                list(rows),
                self._count_symbols(*self._symbols(normalised)) + special_counts,
            )
        return counts

    def _normalised(self, text: str) -> tuple[str, int]:
        """Return the text in NFC and its special token count.

        Special tokens are replaced with spaces, and a trailing space is appended.
        """
        special_count = 0
        for special_token in self._specials:
            special_count += text.count(special_token)
            text = text.replace(special_token, " ")
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        # U+0130 is the only letter that lowercases to two characters.
        return text.replace("İ", "İ".lower()) + " ", special_count

    def _symbols(self, texts: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercased word bytes with end-of-word markers, and the byte count per text."""
        code_points = np.frombuffer(("".join(texts) + " ").encode("utf-32-le"), "<u4")
        self._learn(set(code_points[self._kinds.take(code_points) == UNSEEN].tolist()))
        code_points, char_classes = self._lower.take(code_points), self._kinds.take(
            code_points
        )

        is_word_end = (char_classes != np.roll(char_classes, -1)) | (
            char_classes == NUMBER
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        apostrophes = apostrophes[char_classes[apostrophes - 1] != OTHER]
        for suffix in CONTRACTIONS:
            matches = [
                code_points[apostrophes + n] == ord(letter)
                for n, letter in enumerate(suffix, 1)
            ]
            starts = apostrophes[np.all(matches, axis=0)]
            is_word_end[starts], is_word_end[starts + len(suffix)] = False, True

        in_word = char_classes != SPACE
        data = np.frombuffer(
            code_points[in_word].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        symbols = data.astype(np.int16)
        symbols[char_starts[1:][is_word_end[in_word]] - 1] += WORD_END
        char_counts = run_sums(in_word, [len(text) for text in texts])
        return symbols, np.diff(char_starts[lengths_to_offsets(char_counts)])

    def _learn(self, code_points: set[int]) -> None:
        """Cache the lowercase form and character class of new code points.

        Both come from the tokenizers library, since its Unicode tables are authoritative.
        """
        for code_point in code_points:
            lower = normalizers.Lowercase().normalize_str(chr(code_point))
            char_classes = (
                char_class
                for char_class, pattern in CHAR_CLASS_PATTERNS.items()
                if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(
                    lower
                )
            )
            self._lower[code_point], self._kinds[code_point] = ord(lower), next(
                char_classes, OTHER
            )

    def _count_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if not len(symbols):
            return lengths
        chunk_counts = -(-lengths // self._chunk_symbols)
        chunk_offsets = lengths_to_offsets(chunk_counts)
        starts = (
            np.repeat(lengths_to_offsets(lengths)[:-1], chunk_counts)
            + _positions_within_runs(chunk_counts) * self._chunk_symbols
        )
        n_states = 16
        while (maps := self._state_maps(symbols, starts, n_states))[
            0
        ].max() >= n_states:
            n_states *= 2
        _, emitted = prefix_scan(*maps)
        return np.diff(emitted[chunk_offsets])

    def _state_maps(
        self, symbols: np.ndarray, starts: np.ndarray, n_states: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's exit state and emitted count for entry states below ``n_states``.

        A state is a run of symbols ending at the chunk boundary, so its length identifies it. Only
        a chunk's head, up to its first word end, depends on the entry state.
        """
        ends = np.append(starts[1:], len(symbols))
        word_starts = np.append(0, np.flatnonzero(symbols >= WORD_END) + 1)
        next_word = word_starts.searchsorted(starts, side="right")
        head_ends = np.minimum(word_starts[next_word], ends)
        state_counts = np.minimum(starts - word_starts[next_word - 1] + 1, n_states)
        chunk = np.repeat(np.arange(len(starts)), state_counts)
        entry = _positions_within_runs(state_counts)

        # Replaying a state's symbols from state 0 reaches that state without emitting tokens.
        run = self.transducer.run
        head_exit, head_count = run(symbols, starts[chunk] - entry, head_ends[chunk])
        tail_exit, tail_count = run(symbols, head_ends, ends)
        exits, counts = np.zeros((2, len(starts), n_states), np.int64)
        exits[chunk, entry] = head_exit + tail_exit[chunk]
        counts[chunk, entry] = head_count + tail_count[chunk]
        return exits, counts


def prefix_scan(exits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and cumulative count before each map and after the last, from state 0.

    Composes adjacent maps pairwise, scans the result recursively, then fills in the odd positions.
    This takes linear work and logarithmic depth (Blelloch, 1990).
    """
    states, emitted = np.zeros((2, len(exits) + 1), np.int64)
    if len(exits) > 1:
        left_exits = exits[:-1:2]
        states[::2], emitted[::2] = prefix_scan(
            np.take_along_axis(exits[1::2], left_exits, axis=1),
            counts[:-1:2] + np.take_along_axis(counts[1::2], left_exits, axis=1),
        )
    even = np.arange(0, len(exits), 2)
    states[1::2] = exits[even, states[even]]
    emitted[1::2] = emitted[even] + counts[even, states[even]]
    return states, emitted


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return a counter cached per Python worker, so its tasks reuse the compiled transitions."""
    return TokenCounter(json.loads(definition))


def _validate_tokenizer(definition: dict) -> None:
    normalizer_steps = (definition.get("normalizer") or {}).get("normalizers", [])
    pre_tokenizer_steps = (definition.get("pre_tokenizer") or {}).get(
        "pretokenizers", []
    )
    if (
        not definition["model"].get("end_of_word_suffix")
        or [step["type"] for step in normalizer_steps]
        != ["NFC", "Replace", "Lowercase"]
        or [step["type"] for step in pre_tokenizer_steps] != ["Split", "ByteLevel"]
        or pre_tokenizer_steps[0]["pattern"] != {"Regex": WORD_PATTERN}
    ):
        raise ValueError(
            "only a lower-casing byte-level BPE with word ends can be compiled"
        )
