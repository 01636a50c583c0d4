"""Shuffle payload encoding: all rows that one text block sends to one bucket, as a single compressed value.

A corpus has about one n-gram per six bytes. Shuffled as individual rows, they would take ten times the space of the
text; as payloads they take about the same space as the text. More buckets mean fewer rows per payload, down to a
single row, so small payloads are encoded and decoded in bulk, with no per-payload work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from modelyard.llm import arrays

_MIN_ROWS_TO_COMPRESS = 96
# No Zstandard frame begins with this byte.
_UNCOMPRESSED_MARKER = b"\0"


def pack(columns: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Encode integer columns as one payload per segment.

    Bytes of equal significance are compressed together, so a column's size is close to the entropy of its values.
    Small payloads skip compression: they omit byte positions that are zero in all rows and record them in a header.
    """
    rows = np.stack([column.astype("<u8") for column in columns], axis=1).view(np.uint8)
    byte_mask = (
        np.array(
            [np.bitwise_or.reduce(column) | 1 for column in rows.view("<u8").T], "<u8"
        ).view(np.uint8)
        > 0
    )
    if len(rows) < _MIN_ROWS_TO_COMPRESS * (len(offsets) - 1):
        bodies = arrays.binary_array_from_buffers(
            rows[:, byte_mask].ravel(), offsets * byte_mask.sum()
        ).cast(pa.binary())
        return pc.binary_join_element_wise(
            _UNCOMPRESSED_MARKER + np.packbits(byte_mask).tobytes(), bodies, b""
        )
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_segment(start: int, end: int) -> Iterator[bytes]:
        stream = compressor.compressobj(rows[start:end].size)
        for byte_plane, is_used in zip(rows[start:end].T.copy(), byte_mask):
            yield stream.compress(byte_plane)
            if is_used:
                yield stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        yield stream.flush()

    return pa.array(
        [
            b"".join(compress_segment(start, end))
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def unpack(
    payloads: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads into an int64 array of shape ``(width, total rows)`` and the row offsets of each payload."""
    batches = list(_decode_payloads(arrays.to_binary_array(payloads), width))
    sizes = np.zeros(len(payloads), np.int64)
    for indices, row_counts, _ in batches:
        sizes[indices] = row_counts
    offsets = arrays.lengths_to_offsets(sizes)
    columns = np.empty((width, offsets[-1]), np.int64)
    for indices, _, rows in batches:
        first_slice = slice(offsets[indices[0]], offsets[indices[0] + 1])
        columns[
            :,
            (
                arrays.concatenate_ranges(offsets[indices], sizes[indices])
                if len(indices) > 1
                else first_slice
            ),
        ] = rows.view("<i8").T
    return columns, offsets


def _decode_payloads(
    payloads: pa.LargeBinaryArray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray | int, np.ndarray]]:
    """Yield the indices, row counts and decoded row bytes for each batch of payloads."""
    headers = pc.binary_slice(payloads, 0, 1 + width)
    decompress = zstandard.ZstdDecompressor().decompress
    for header in headers.unique().to_pylist():
        indices = np.flatnonzero(pc.equal(headers, header))
        if header.startswith(_UNCOMPRESSED_MARKER):
            byte_positions = np.flatnonzero(
                np.unpackbits(np.frombuffer(header[1:], np.uint8))
            )
            data, offsets = arrays.get_data_and_offsets(
                pc.binary_replace_slice(payloads.take(indices), 0, len(header), b"")
            )
            rows = np.zeros((len(data) // len(byte_positions), 8 * width), np.uint8)
            rows[:, byte_positions] = data.reshape(-1, len(byte_positions))
            yield indices, np.diff(offsets) // len(byte_positions), rows
        else:
            for index in indices:
                rows = (
                    np.frombuffer(decompress(payloads[index].as_buffer()), np.uint8)
                    .reshape(8 * width, -1)
                    .T.copy()
                )
                yield np.array([index]), len(rows), rows


def compress_texts(texts: pa.Array, level: int = 1) -> pa.Array:
    """Compress each byte string into its own payload."""
    compress = zstandard.ZstdCompressor(level).compress
    return pa.array([compress(text.as_buffer()) for text in texts], pa.binary())


def decompress_texts(payloads: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [decompress(payload) for payload in payloads.to_pylist()], pa.large_binary()
    )


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode each segment, which must be non-empty. Deltas of sorted hashes are much smaller than the hashes."""
    deltas = np.diff(values, prepend=values[:1])
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reconstruct the unsigned values encoded by ``delta_encode``."""
    prefix_sums = arrays.lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    ).view(np.uint64)
