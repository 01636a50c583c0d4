"""Vectorized XXH64 over many short spans of one buffer, without creating a Python object per span.

Spans of equal length follow the same steps, so they are hashed as a batch. Only spans of 32 bytes or more, for which
XXH64 uses a different code path, are hashed individually with the ``xxhash`` library.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

# The five prime constants from the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def xxh64_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    *short_groups, long_indices = np.split(
        np.argsort(lengths, kind="stable"),
        np.bincount(lengths, minlength=_STRIPE_BYTES)[:_STRIPE_BYTES].cumsum(),
    )
    padded_data = data.tobytes() + bytes(8)
    hashes = np.empty(len(starts), "<u8")
    # Element i of each view is the integer starting at byte offset i.
    views = {
        size: np.ndarray(len(data), f"<u{size}", padded_data, strides=(1,))
        for size in (8, 4, 1)
    }
    for length, indices in enumerate(short_groups):
        hashes[indices] = _hash_fixed_length_spans(views, starts[indices], length, seed)
    spans = map(
        padded_data.__getitem__,
        map(slice, starts[long_indices].tolist(), ends[long_indices].tolist()),
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(seed)), np.uint64, len(long_indices)
    )
    return hashes


def _hash_fixed_length_spans(
    views: dict[int, np.ndarray], starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + length) % 2**64, np.uint64) + _PRIME_5
    u64_end = length - length % 8
    u32_end = length - length % 4
    for offset in range(0, u64_end, 8):
        state = (
            _rotate_left(
                state
                ^ _rotate_left(views[8][offset:][starts] * _PRIME_2, 31) * _PRIME_1,
                27,
            )
            * _PRIME_1
            + _PRIME_4
        )
    for offset in range(u64_end, u32_end, 4):
        state = (
            _rotate_left(state ^ views[4][offset:][starts] * _PRIME_1, 23) * _PRIME_2
            + _PRIME_3
        )
    for offset in range(u32_end, length):
        state = (
            _rotate_left(state ^ views[1][offset:][starts] * _PRIME_5, 11) * _PRIME_1
        )
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
