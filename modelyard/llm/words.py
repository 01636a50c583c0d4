"""Word index for a batch of texts, stored as byte offsets to avoid creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelyard.llm import arrays

_LANE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)
_LANE_HASHED_BYTES = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


class WordIndex:
    """Indexes words consecutively across a batch of texts. A window is identified by the index of its first word."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False
    ) -> None:
        texts = arrays.to_binary_array(texts)
        if lower_case:
            texts = pc.ascii_lower(texts.view(pa.large_string())).view(
                pa.large_binary()
            )
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        self.data, self.byte_bounds = arrays.get_data_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        self.in_word = ~is_space(self.data)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, deterministic across tasks. Words are read eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * _GOLDEN_RATIO
        pending = np.arange(len(self))
        for offset in range(0, _LANE_HASHED_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    @cached_property
    def spaced(self) -> pa.LargeBinaryArray:
        """Each word with a single trailing space, so identical word sequences are byte-identical."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = 0x20
        return arrays.binary_array_from_buffers(data, offsets)

    def windows(self, width: int) -> np.ndarray:
        """Return the ``width``-word windows that do not cross a text boundary."""
        return arrays.concatenate_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash every ``width``-word window, including those that cross a text boundary."""
        num_windows = max(len(self) - width + 1, 0)
        hashes = np.full(num_windows, width, np.uint64)
        for offset in range(width):
            hashes *= _GOLDEN_RATIO
            hashes += self.hashes[offset : offset + num_windows]
        return arrays.mix64(hashes)

    def equal_windows(
        self, width: int, within_text: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group identical windows, returning the windows sorted by group and the group offsets.

        Windows with a unique hash are omitted. The rest are compared byte for byte, so hash collisions cannot cause
        false matches. With ``within_text``, windows from different texts are never grouped together.
        """
        windows = self.windows(width)
        scope = self.text_of if within_text else np.zeros(len(self), np.int32)
        hashes = (
            self.window_hashes(width)[windows]
            + scope[windows].astype(np.uint64) * _GOLDEN_RATIO
        )
        order = arrays.argsort_hashes(hashes)
        sizes = np.diff(arrays.find_run_offsets(hashes[order]))
        windows = np.sort(windows[order[np.repeat(sizes > 1, sizes)]])
        if not len(windows):
            return windows, np.zeros(1, np.int64)

        # Windows with the same phase (start modulo width) don't overlap, so each phase can be a zero-copy array.
        data, offsets = arrays.get_data_and_offsets(self.spaced)
        positions, phases = np.divmod(windows, width)
        phase_indices = [np.flatnonzero(phases == phase) for phase in range(width)]
        texts = [
            arrays.binary_array_from_buffers(data, offsets[phase::width]).take(
                positions[idx]
            )
            for phase, idx in enumerate(phase_indices)
        ]
        group_ids = np.empty(len(windows), np.int64)
        group_ids[np.concatenate(phase_indices)] = (
            pa.concat_arrays(texts).dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(group_ids, kind="stable")
        return windows[order], arrays.find_run_offsets(
            group_ids[order], scope[windows[order]]
        )
