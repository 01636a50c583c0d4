import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import arrays, parcels


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 7, 900]), max_size=4), min_size=1, max_size=3
    ),
    st.integers(0, 99),
)
def test_pack_unpack_round_trips_for_any_size_and_order(blocks, seed):
    rng, packed, expected = np.random.default_rng(seed), [], []
    for sizes in blocks:
        offsets = arrays.lengths_to_offsets(np.array(sizes, np.int64))
        columns = rng.integers(-(2**63), 2**63, (3, offsets[-1])) & rng.choice(
            [0, 0xFF00, -1], (3, 1)
        )
        packed += parcels.pack(columns, offsets).to_pylist()
        expected += np.split(columns, offsets[1:], axis=1)[:-1]
    order = rng.permutation(len(packed))
    columns, offsets = parcels.unpack(pa.array(packed, pa.binary()).take(order), 3)
    np.testing.assert_equal(
        np.split(columns, offsets[1:], axis=1)[:-1],
        [expected[index] for index in order],
    )


def test_delta_encoding_round_trips_across_segments_with_overflow():
    values = np.array([2**64 - 1, 3, 2**63, 2**63, 0], np.uint64)
    offsets = np.array([0, 3, 4, 5])
    deltas = parcels.delta_encode(values, offsets).view(np.int64)
    np.testing.assert_array_equal(parcels.delta_decode(deltas, offsets), values)


def test_argsort_hashes_is_stable_when_only_low_bits_differ():
    hashes = np.random.default_rng(0).integers(0, 50, 1000).astype(np.uint64)
    np.testing.assert_array_equal(
        arrays.argsort_hashes(hashes), np.argsort(hashes, kind="stable")
    )
