import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.elias_fano import EliasFano, PackedIntegers, Trie, build_trie_nodes
from footfall.llm.packing import (
    count_varints,
    factorize_keys,
    encode_varints,
    decode_varints,
)

NUMBERS = st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=200)


@given(st.lists(NUMBERS, max_size=4))
def test_varints_round_trip(arrays):
    values = np.array(sum(arrays, []), np.int64)
    lengths = np.array(list(map(len, arrays)), np.int64)
    packed = encode_varints(values, lengths)
    assert decode_varints(packed[1:]).tolist() == sum(arrays[1:], [])
    assert count_varints(packed).tolist() == lengths.tolist()


@given(NUMBERS, st.sampled_from([0, 12]))
def test_factorizes_keys_of_any_bit_width(keys, shift):
    keys = np.array(keys, np.int64) << shift
    assert all(
        map(np.array_equal, factorize_keys(keys), np.unique(keys, return_inverse=True))
    )


@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_integers_round_trip(values):
    packed = PackedIntegers.of(np.array(values, np.int64))
    assert packed.at(np.arange(len(values))).tolist() == values


@given(NUMBERS, NUMBERS)
def test_random_access_and_successor_search(values, extra_queries):
    values, queries = np.array(sorted(set(values)), np.int64), np.array(
        values + extra_queries, np.int64
    )
    sequence = EliasFano.of(values)
    indices, is_equal = sequence.successors(queries)
    assert np.array_equal(sequence.at(np.arange(len(values))), values)
    assert np.array_equal(indices, values.searchsorted(queries))
    assert np.array_equal(is_equal, np.isin(queries, values))


def test_bits_per_value_stay_close_to_gap_bit_width():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 50_000))
    assert (
        sum(part.nbytes for part in EliasFano.of(values)) * 8 / len(values) < 10 + 5.1
    )


def test_memory_mapped_trie_finds_longest_prefix_matches(tmp_path):
    paths, queries = (
        np.random.default_rng(n).integers(0, n, (3, 400)) for n in (9, 11)
    )
    nodes = list(build_trie_nodes(paths))
    values = [
        np.arange(len(level.words)) - 1000 * depth for depth, level in enumerate(nodes)
    ]
    prefix_values = {(): 0}
    for depth, level in enumerate(nodes):
        prefix_values.update(
            zip(map(tuple, paths[: depth + 1].T), values[depth][level.of_path])
        )
    Trie.of(nodes, values).save(str(tmp_path / "trie"))
    trie = Trie.open(str(tmp_path / "trie"))
    longest = [
        max(prefix_values.keys() & {p[:n] for n in range(4)}, key=len)
        for p in zip(*queries)
    ]
    assert list(zip(*trie.longest_matches(queries))) == [
        (prefix_values[p], len(p)) for p in longest
    ]
    assert not trie.levels[2].words.high.flags.owndata
