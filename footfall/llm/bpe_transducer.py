"""A deterministic transducer that counts tokens for a BPE vocabulary with end-of-word markers.

Input symbols are bytes, with ``WORD_END`` added to the last byte of a word. A state represents the
*pending* suffix of the current word: the bytes since the last token boundary that further input
cannot change. Each transition emits the number of tokens finalized by its symbol.

The full automaton is too large to build, so it is determinized lazily, like a regex engine's lazy
DFA: transitions are compiled on first use, cached, and evicted when the cache fills up.
"""

from functools import lru_cache

import numpy as np

WORD_END = 256
SYMBOL_BITS = 9
COUNT_BITS = 16
TABLE_BITS = 21
MAX_STATES = 500_000
EMPTY_SLOT = -1

# Byte-level vocabularies map these bytes to themselves, and the others to U+0100 onwards.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BpeTransducer:
    """A transducer built from a tokenizers file's ``model`` section. Words start in state 0."""

    def __init__(
        self, model: dict, table_bits: int = TABLE_BITS, max_states: int = MAX_STATES
    ):
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        suffix = model["end_of_word_suffix"]

        def to_symbols(token: str) -> str:
            decoded = token.removesuffix(suffix).translate(byte_decoder)
            return decoded[:-1] + chr(
                ord(decoded[-1]) + WORD_END * token.endswith(suffix)
            )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {
            tuple(map(to_symbols, pair)): rank for rank, pair in enumerate(pairs)
        }
        tokens = (left + right for left, right in self._ranks)
        self._unfinished = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self._boundaries = lru_cache(maxsize=2**17)(self._merge)
        self._table_bits = table_bits
        self._max_states = max_states
        self._table = np.empty((1 << table_bits, 2), np.int64)
        self._forget_states()

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process spans of symbols in vectorized batches, starting each span from state 0.

        Returns the number of pending symbols and the number of emitted tokens for each span.
        """
        pending_lengths, token_counts = np.zeros((2, len(starts)), np.int64)
        longest_first = np.argsort(starts - ends, kind="stable")
        batch_size = len(self._table) // 128
        for batch_start in range(0, len(starts), batch_size):
            if len(self._pending) > self._max_states:
                self._forget_states()
            span_indices = longest_first[batch_start : batch_start + batch_size]
            offsets = starts[span_indices]
            lengths = ends[span_indices] - starts[span_indices]
            states, counts = np.zeros((2, len(span_indices)), np.int64)
            for step, num_active in enumerate(
                np.searchsorted(-lengths, -np.arange(lengths[0]))
            ):
                arcs = self._arcs(
                    states[:num_active] << SYMBOL_BITS
                    | symbols[step:].take(offsets[:num_active])
                )
                states[:num_active] = arcs >> COUNT_BITS
                counts[:num_active] += arcs & (1 << COUNT_BITS) - 1
            pending_lengths[span_indices] = [
                len(self._pending[state]) for state in states.tolist()
            ]
            token_counts[span_indices] = counts
        return pending_lengths, token_counts

    def _arcs(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions in an open-addressing hash table, compiling any that are missing."""
        if self._compiled > len(self._table) // 2:
            self._forget_transitions()
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> 64 - self._table_bits
        )
        slots = slots.view(np.int64)
        stored_keys, arcs = self._table.take(slots, axis=0).T
        miss_indices = np.flatnonzero(stored_keys != keys)
        keys = keys[miss_indices]
        slots = slots[miss_indices]
        while len(miss_indices):
            is_free = self._table[slots, 0] == EMPTY_SLOT
            for slot, key in dict(
                zip(slots[is_free].tolist(), keys[is_free].tolist())
            ).items():
                self._table[slot] = key, self._compile(key)
            stored_keys, arcs[miss_indices] = self._table.take(slots, axis=0).T
            is_collision = stored_keys != keys
            miss_indices = miss_indices[is_collision]
            keys = keys[is_collision]
            slots = (slots[is_collision] + 1) % len(self._table)
        return arcs

    def _compile(self, key: int) -> int:
        """Compile a transition, packing the next state (high bits) and token count (low bits).

        For any continuation of the word, the token covering the next symbol starts either at that
        symbol or at a token prefix just before it, and the input before that token is merged
        independently. Boundaries common to all of these cases are final.
        """
        state, symbol = divmod(key, 1 << SYMBOL_BITS)
        buffer = self._pending[state] + chr(symbol)
        if symbol >= WORD_END:
            final_boundaries = self._merge(buffer)
        else:
            final_boundaries = self._boundaries(buffer)
            for split_pos in range(len(buffer)):
                if buffer[split_pos:] in self._unfinished:
                    final_boundaries &= self._boundaries(buffer[:split_pos])
        pending = buffer[final_boundaries.bit_length() - 1 :]
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        self._compiled += 1
        return state << COUNT_BITS | final_boundaries.bit_count() - 1

    def _merge(self, symbols: str) -> int:
        """Apply the merges in rank order. Bit ``i`` of the result marks a boundary at ``i``."""
        parts = list(symbols)
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks)
        ranks = [get_rank(pair, no_merge_rank) for pair in zip(symbols, symbols[1:])]
        while (min_rank := min(ranks, default=no_merge_rank)) < no_merge_rank:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((parts[pos - 1], parts[pos]), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((parts[pos], parts[pos + 1]), no_merge_rank)
        boundaries = 1
        for part in reversed(parts):
            boundaries = boundaries << len(part) | 1
        return boundaries

    def _forget_states(self) -> None:
        self._pending, self._states = [""], {"": 0}
        self._forget_transitions()

    def _forget_transitions(self) -> None:
        self._table.fill(EMPTY_SLOT)
        self._compiled = 0
