import numpy as np
import pytest
import xxhash

from modelyard.llm.span_hashes import xxh64_of_spans


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 5, 31, 300])
def test_all_span_hashes_match_xxhash_library(size, seed):
    data = np.random.default_rng(size).integers(256, size=size, dtype=np.uint8)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end].tobytes(), seed)
        for start, end in zip(starts, ends)
    ]
    assert xxh64_of_spans(data, starts, ends, seed).tolist() == expected


def test_handles_empty_span_list():
    empty_offsets = np.zeros(0, np.int64)
    assert (
        xxh64_of_spans(np.zeros(3, np.uint8), empty_offsets, empty_offsets, 42).tolist()
        == []
    )
