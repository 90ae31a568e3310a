"""A compact n-gram trie of Elias-Fano sequences (Pibiri and Venturini, 2017), queried in place.

All lookups are vectorized. Each structure consists of a few arrays of 64-bit words, so a saved
trie can be memory-mapped and searched without decoding.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from footfall.llm.packing import factorize_keys, runs
from footfall.llm.workers import resolve_file_system, lengths_to_offsets

# Lookup table of set-bit positions for each byte value, least significant bit first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
SET_BIT_POSITIONS = (
    np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


class PackedIntegers(NamedTuple):
    """Fixed-width bit-packed integers. The first two words hold the bit width and base value."""

    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "PackedIntegers":
        base = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - base).bit_length()
        as_bytes = (values - base).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        words = np.zeros(4 + bits.size // 64, np.int64)
        words[:2] = width, base
        words[2:].view(np.uint8)[: -(-bits.size // 8)] = np.packbits(
            bits, bitorder="little"
        )
        return cls(words)

    def at(self, indices: np.ndarray) -> np.ndarray:
        width, base = self.words[:2]
        data = self.words[2:]
        unaligned_words = np.ndarray(data.nbytes - 7, "<i8", data, strides=1)
        bit_offsets = indices * width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1
        ) + base


class EliasFano(NamedTuple):
    """A non-decreasing sequence encoded in about 2 + log2(mean gap) bits per value.

    The low bits of each value are stored verbatim. The high bits are unary-coded: a 0 starts the
    bucket for each possible high part, followed by a 1 per value in that bucket. ``ones_before``
    counts the set bits before each word of ``high``. ``shape`` holds the number of low bits and the
    maximum high part.
    """

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        bits = np.zeros(((max_value >> width) + len(values) + 2) // 64 * 64 + 64, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        low = PackedIntegers.of(values & (1 << width) - 1).words
        ones_before = lengths_to_offsets(np.bitwise_count(high))[:-1]
        return cls(
            np.array([width, max_value >> width]), low, high.view(np.int64), ones_before
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, ones=True) - indices - 1
        return high << self.shape[0] | PackedIntegers(self.low).at(indices)

    def successors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        width, max_high = self.shape
        packed_low = PackedIntegers(self.low)
        high = np.minimum(values >> width, max_high)
        low = values - (high << width)
        high, run_lengths = runs(high)
        indices = np.repeat(self._select(high, ones=False) - high, run_lengths)
        ends = np.repeat(self._select(high + 1, ones=False) - high - 1, run_lengths)
        is_equal = np.zeros(len(values), bool)
        active = np.flatnonzero(indices < ends)
        while len(active):
            start = indices[active]
            end = ends[active]
            target = low[active]
            middle = start + end >> 1
            pivot = packed_low.at(middle)
            is_equal[active] = pivot == target
            indices[active] = start = np.where(
                pivot > target, start, middle + (pivot < target)
            )
            ends[active] = end = np.where(pivot < target, end, middle)
            active = active[start < end]
        return indices, is_equal

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in ``high`` of the 1 bit (or 0 bit) with each zero-based rank."""
        word_ranks = (
            self.ones_before
            if ones
            else np.arange(len(self.high)) * 64 - self.ones_before
        )
        word_index = word_ranks.searchsorted(ranks, side="right") - 1
        bits = (self.high[word_index] if ones else ~self.high[word_index]).view(
            np.uint64
        )
        ranks = (ranks - word_ranks[word_index]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_count = np.bitwise_count((bits >> bit_offsets).astype(half_dtype))
            in_upper_half = ranks >= lower_count
            ranks -= lower_count * in_upper_half
            bit_offsets += np.uint8(np.iinfo(half_dtype).bits) * in_upper_half
        byte = (bits >> bit_offsets).astype(np.uint8).astype(np.intp)
        return word_index * 64 + (bit_offsets + SET_BIT_POSITIONS[byte * 8 + ranks])


class TrieLevelNodes(NamedTuple):
    """The distinct prefixes of one length, in trie order, and the node index of each input path."""

    parents: np.ndarray
    words: np.ndarray
    of_path: np.ndarray


def build_trie_nodes(columns: Sequence[np.ndarray]) -> Iterator[TrieLevelNodes]:
    """Yield each level's nodes from one word id column per level. Later columns may be shorter."""
    node_ids = np.zeros(len(columns[0]), np.int64)
    for words in columns:
        bits = int(words.max(initial=0)).bit_length()
        keys, node_ids = factorize_keys(node_ids[: len(words)] << bits | words)
        yield TrieLevelNodes(keys >> bits, keys & (1 << bits) - 1, node_ids)


class Level(NamedTuple):
    """One level of a trie.

    ``pointers`` holds the start offset of each parent's children. ``words`` holds each child's word
    id plus one plus the last value before its sibling range, so the whole level is increasing.
    """

    pointers: EliasFano
    words: EliasFano
    values: PackedIntegers

    @classmethod
    def of(cls, nodes: TrieLevelNodes, n_parents: int, values: np.ndarray) -> "Level":
        pointers = lengths_to_offsets(np.bincount(nodes.parents, minlength=n_parents))
        is_first_child = np.diff(nodes.parents, prepend=-1) > 0
        gaps = np.where(
            is_first_child, nodes.words + 1, np.diff(nodes.words, prepend=0)
        )
        words = lengths_to_offsets(gaps)
        return cls(
            EliasFano.of(pointers), EliasFano.of(words), PackedIntegers.of(values)
        )

    def children(
        self, parents: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child of node ``parents[contexts[i]]`` for ``words[i]``, or -1 if missing."""
        start = self.pointers.at(parents)
        end = self.pointers.at(parents + 1)
        indices, is_equal = self.words.successors(
            self.words.at(start)[contexts] + words + 1
        )
        return np.where(is_equal & (indices <= end[contexts]), indices - 1, -1)


class Trie(NamedTuple):
    """A trie of word id sequences with an integer value at every node."""

    levels: list[Level]

    @classmethod
    def of(
        cls, nodes: Sequence[TrieLevelNodes], values: Sequence[np.ndarray]
    ) -> "Trie":
        sizes = [1, *(len(level.words) for level in nodes)]
        return cls([Level.of(*args) for args in zip(nodes, sizes, values)])

    def longest_matches(
        self, columns: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the value and depth of the longest prefix match for each path."""
        matches, values, depths = np.zeros((3, 1), np.int64)
        for level, query in zip(self.levels, build_trie_nodes(columns)):
            active = np.flatnonzero(matches[query.parents] >= 0)
            children = level.children(
                matches.clip(0), query.parents[active], query.words[active]
            )
            matches = np.full(len(query.words), -1)
            matches[active] = children
            values = values[query.parents]
            depths = depths[query.parents] + (matches >= 0)
            values[matches >= 0] = level.values.at(children[children >= 0])
        return values[query.of_path], depths[query.of_path]

    def save(self, path: str) -> None:
        """Write the trie to an Arrow file atomically, even if a task runs twice."""
        arrays = [array for level in self.levels for field in level for array in field]
        list_array = pa.LargeListArray.from_arrays(
            lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
        )
        batch = pa.record_batch({"words": list_array})
        filesystem, file_path = resolve_file_system(path)
        tmp_path = f"{file_path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(tmp_path, file_path)

    @classmethod
    def open(cls, path: str) -> "Trie":
        """Memory-map a saved trie, or read it into memory if the filesystem is not local."""
        filesystem, file_path = resolve_file_system(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(file_path)
            if is_local
            else filesystem.open_input_file(file_path)
        ) as source:
            arrays = [
                row.values.to_numpy()
                for row in pa.ipc.open_file(source).get_batch(0)[0]
            ]
        per_level = (arrays[start : start + 9] for start in range(0, len(arrays), 9))
        return cls(
            [
                Level(EliasFano(*a[:4]), EliasFano(*a[4:8]), PackedIntegers(a[8]))
                for a in per_level
            ]
        )
