"""Pack integer sequences into compact binary values so Spark shuffles one row for many integers."""

import numpy as np
import pyarrow as pa

from footfall.llm.workers import lengths_to_offsets


def encode_varints(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as varints, with one binary value per entry in ``lengths``.

    By default, all integers go into a single binary value. Each byte holds seven bits, least
    significant group first; the high bit is the continuation flag.
    """
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions, remaining = starts[:-1], values
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    offsets = pa.array(
        starts[lengths_to_offsets([len(values)] if lengths is None else lengths)],
        pa.int32(),
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all varints into one flat array, preserving their order."""
    data, _ = _get_bytes_and_offsets(encoded)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        continuing = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continuing]
        positions = positions[continuing] - 1
    return values


def count_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Count the varints in each binary value."""
    data, offsets = _get_bytes_and_offsets(encoded)
    return np.diff(np.searchsorted(np.flatnonzero(data < 128), offsets))


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``keys``, returning the key and length of each run."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_start)
    return keys[starts], np.diff(starts, append=len(keys))


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices. Keys must be non-negative.

    When a key and its index fit in one int64, a plain sort is several times faster than np.unique.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    distinct, lengths = runs(packed >> index_bits)
    inverse = np.empty(len(keys), np.int64)
    inverse[packed & (1 << index_bits) - 1] = np.repeat(
        np.arange(len(distinct)), lengths
    )
    return distinct, inverse


def _get_bytes_and_offsets(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit its values."""
    encoded = encoded.cast(pa.large_binary())
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    if not len(encoded):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = encoded.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(encoded) + 1, encoded.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
