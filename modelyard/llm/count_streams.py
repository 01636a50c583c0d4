"""Sorted streams of n-gram counts, as in external-memory language model estimation (Heafield et al., 2013).

A key is a sequence of fields, each followed by a space. In byte order a key therefore sorts after all its prefixes and
directly before all its extensions. Keys are range-partitioned on sampled boundaries and grouped by sorting, never by
hashing, so all counts are exact. A frequent prefix simply spans many ranges.

A key's range depends only on the key, so a retried task sends the same counts to the same ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    rand,
    substring,
)

from modelyard.llm import arrays, parcels
from modelyard.llm.corpus import add_arrow_columns, block_bytes, estimate_num_blocks
from modelyard.llm.workers import release_memory
from modelyard.session import shuffle_partitions
from modelyard.storage import Folder

# Above this many ranges, a block has too few keys per range for packing to pay off.
PACKED_RANGES = 1 << 13

_SAMPLES_PER_RANGE = 64
_BOUNDARY_PREFIX_BYTES = 48
_TEXT_BYTES_PER_KEY = 16
_MAX_KEY_SENTINEL = b"\xff"


def count_prefixes(
    texts: DataFrame, extract_keys: Callable[[pa.RecordBatch], pa.Array], min_count: int
) -> DataFrame:
    """Return each prefix of at least ``min_count`` keys as ``key``, with its number of ``fields`` and its count ``n``.

    ``extract_keys`` maps a block of rows with a ``text`` column to keys. Each block is sorted and pre-aggregated into a
    run, which is shuffled as one compressed payload per range; each range is then merged in memory. If that would need
    more than ``PACKED_RANGES`` ranges, runs are shuffled as plain rows and merged on disk by Spark's external sort.
    """
    spark = texts.sparkSession
    max_bytes = block_bytes(texts.sparkSession)
    n_texts, total_bytes = texts.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    use_packing = (
        required_ranges := estimate_num_blocks(spark, total_bytes / 2)
    ) <= PACKED_RANGES
    n_ranges = required_ranges if use_packing else shuffle_partitions(spark)

    def iter_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_KeyCounts]:
        for batch in batches:
            for row_slice in arrays.iter_segment_batches(
                arrays.get_data_and_offsets(arrays.to_binary_array(batch["text"]))[1],
                max_bytes,
            ):
                release_memory()
                if len(keys := extract_keys(batch[row_slice])):
                    yield _KeyCounts.merge(
                        [_KeyCounts(keys, np.ones(len(keys), np.int64))]
                    )

    text_fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_texts, 1))
    key_fraction = (
        _SAMPLES_PER_RANGE
        * n_ranges
        * _TEXT_BYTES_PER_KEY
        / max(text_fraction * total_bytes, 1)
    )

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in iter_sorted_runs(batches):
            random_values = np.random.default_rng(run.keys.nbytes).random(len(run.keys))
            yield pa.record_batch(
                {"key": run.keys.filter(random_values < key_fraction).cast(pa.binary())}
            )

    ranges = _RangeBoundaries.of(
        texts.sample(text_fraction, seed=0).mapInArrow(sample_keys, "key binary"),
        n_ranges,
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            run.to_parcels(ranges) if use_packing else run.to_rows(ranges)
            for run in iter_sorted_runs(batches)
        )

    def merge_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _merge_sorted_runs(batches, 16 * max_bytes):
            yield from _prefix_counts(chunk, min_count)

    shuffle_rows = texts.mapInArrow(
        partition_runs, "range int, key binary, n long, keys binary, numbers binary"
    )
    counts = _in_key_order(shuffle_rows).mapInArrow(
        merge_and_count, "key binary, fields int, n long, partial boolean"
    )
    return _combine_partial_values(counts, "n", F.sum).filter(col("n") >= min_count)


def merge_join_prefixes(stream: DataFrame) -> DataFrame:
    """Merge-join keys of every length with the keys one field shorter, in a single pass in key order.

    The stream must have ``key``, ``fields`` and ``n`` columns and contain all prefixes of its keys. Each row gains
    ``prefixes``, the counts of its proper prefixes, shortest first, and ``extension``, the highest count of any longer
    key that starts with it, or 0. A key whose extensions span several ranges is replicated to each of them.
    """
    n_ranges = shuffle_partitions(stream.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(stream.count(), 1))
    ranges = _RangeBoundaries.of(stream.sample(fraction, seed=0), n_ranges)
    spans = add_arrow_columns(stream, ranges.spans, "first int, last int", col("key"))
    replicated = spans.selectExpr(
        *stream.columns,
        "first < last AS partial",
        "explode(sequence(first, last)) AS range",
    )
    ordered = _in_key_order(replicated).drop("range")
    joined = ordered.mapInArrow(
        _walk, f"{ordered.schema.toDDL()}, extension long, prefixes array<long>"
    )
    return _combine_partial_values(joined, "extension", F.max)


@dataclass(frozen=True)
class _RangeBoundaries:
    """Range partition boundaries, stored as the truncated keys at which ranges start."""

    cuts: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame, n_ranges: int) -> _RangeBoundaries:
        candidates = sample.select(
            substring("key", 1, _BOUNDARY_PREFIX_BYTES).alias("key"),
            rand(0).alias("ticket"),
        )
        keys = np.sort(
            cls._shortened(
                candidates.orderBy("ticket")
                .limit(_SAMPLES_PER_RANGE * n_ranges)
                .toArrow()["key"]
            )
        )
        return cls(
            np.unique(keys[np.arange(1, n_ranges) * len(keys) // n_ranges])
            if len(keys)
            else keys
        )

    def number(self, keys: pa.Array) -> np.ndarray:
        return np.searchsorted(self.cuts, self._shortened(keys), "right").astype(
            np.int32
        )

    def spans(self, keys: pa.LargeBinaryArray) -> dict[str, np.ndarray]:
        """Return each key's range and the last range that could contain one of its extensions."""
        upper_bounds = pc.binary_join_element_wise(
            keys.cast(pa.binary()), _MAX_KEY_SENTINEL, b""
        )
        return {"first": self.number(keys), "last": self.number(upper_bounds)}

    @staticmethod
    def _shortened(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return keys.to_numpy(zero_copy_only=False).astype(f"S{_BOUNDARY_PREFIX_BYTES}")


@dataclass(frozen=True)
class _KeyCounts:
    """Parallel arrays of keys and their counts."""

    keys: pa.LargeBinaryArray
    counts: np.ndarray

    @classmethod
    def merge(cls, runs: Sequence[_KeyCounts]) -> _KeyCounts:
        """Merge runs into one sorted run of distinct keys, summing their counts."""
        keys = pa.concat_arrays([run.keys for run in runs])
        counts = np.concatenate([run.counts for run in runs])
        order = pc.array_sort_indices(keys).to_numpy()
        return cls(keys.take(order), counts[order]).summed()

    def summed(self) -> _KeyCounts:
        """Collapse adjacent equal keys, summing their counts."""
        key_changed = pc.not_equal(self.keys[1:], self.keys[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.append(True, key_changed))
        return _KeyCounts(self.keys.take(starts), np.add.reduceat(self.counts, starts))

    def split_at(self, key: pa.Scalar) -> tuple[_KeyCounts, _KeyCounts]:
        index = pc.less(self.keys, key).true_count
        return _KeyCounts(self.keys[:index], self.counts[:index]), _KeyCounts(
            self.keys[index:], self.counts[index:]
        )

    def to_rows(self, ranges: _RangeBoundaries) -> pa.RecordBatch:
        nulls = pa.nulls(len(self.keys), pa.binary())
        columns = {
            "range": ranges.number(self.keys),
            "key": self.keys.cast(pa.binary()),
            "n": self.counts,
        }
        return pa.record_batch(columns | {"keys": nulls, "numbers": nulls})

    def to_parcels(self, ranges: _RangeBoundaries) -> pa.RecordBatch:
        """Pack each range's keys and counts into a single row, using its first key as the sort key."""
        offsets = arrays.find_run_offsets(range_ids := ranges.number(self.keys))
        return pa.record_batch(
            {
                "range": range_ids[offsets[:-1]],
                "key": self.keys.take(offsets[:-1]).cast(pa.binary()),
                "n": np.zeros(len(offsets) - 1, np.int64),
                "keys": parcels.compress_texts(
                    arrays.concatenate_segments(self.keys, offsets)
                ),
                "numbers": parcels.pack(
                    [np.diff(arrays.get_data_and_offsets(self.keys)[1]), self.counts],
                    offsets,
                ),
            }
        )

    @classmethod
    def all_in(cls, batch: pa.RecordBatch) -> list[_KeyCounts]:
        """Read the key counts from both the plain rows and the packed payloads of a batch."""
        (key_lengths, counts), _ = parcels.unpack(batch["numbers"].drop_null(), 2)
        data, _ = arrays.get_data_and_offsets(
            parcels.decompress_texts(batch["keys"].drop_null())
        )
        unpacked = cls(
            arrays.binary_array_from_buffers(
                data, arrays.lengths_to_offsets(key_lengths)
            ),
            counts,
        )
        return [
            cls(arrays.to_binary_array(batch["key"]), batch["n"].to_numpy()),
            unpacked,
        ]


def _in_key_order(rows: DataFrame) -> DataFrame:
    return rows.repartitionById(
        shuffle_partitions(rows.sparkSession), "range"
    ).sortWithinPartitions("range", "key")


def _merge_sorted_runs(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[_KeyCounts]:
    """Yield consecutive chunks of sorted keys. Keys below the last sort key read are final and safe to flush."""
    parts = (
        batch[a:b]
        for batch in batches
        for a, b in pairwise(arrays.find_run_offsets(batch["range"].to_numpy()))
    )
    for _, range_parts in groupby(parts, key=lambda part: part["range"][0].as_py()):
        release_memory()
        pending_runs, flush_threshold = [], limit
        for part in range_parts:
            pending_runs += _KeyCounts.all_in(part)
            if sum(run.keys.nbytes for run in pending_runs) > flush_threshold:
                completed, remainder = _KeyCounts.merge(pending_runs).split_at(
                    part["key"][-1]
                )
                pending_runs, flush_threshold = [
                    remainder
                ], limit + 2 * remainder.keys.nbytes
                yield completed
        yield _KeyCounts.merge(pending_runs)


def _prefix_counts(chunk: _KeyCounts, min_count: int) -> Iterator[pa.RecordBatch]:
    """Count a chunk's prefixes. The first and last of each length are ``partial``, as other chunks may add to them."""
    data, offsets = arrays.get_data_and_offsets(chunk.keys)
    spaces = np.flatnonzero(data == ord(" "))
    field_offsets = np.searchsorted(spaces, offsets)
    for n_fields in range(1, np.diff(field_offsets).max(initial=0) + 1):
        key_indices = np.flatnonzero(np.diff(field_offsets) >= n_fields)
        prefix_offsets = np.column_stack(
            [
                offsets[key_indices],
                spaces[field_offsets[key_indices] + n_fields - 1] + 1,
            ]
        ).ravel()
        prefixes = arrays.binary_array_from_buffers(data, prefix_offsets).take(
            np.arange(0, len(prefix_offsets), 2)
        )
        run = _KeyCounts(prefixes, chunk.counts[key_indices]).summed()
        is_partial = np.zeros(len(run.keys), bool)
        is_partial[[0, -1]] = True
        columns = {
            "key": run.keys.cast(pa.binary()),
            "fields": np.full(len(is_partial), n_fields, np.int32),
        }
        batch = pa.record_batch(columns | {"n": run.counts, "partial": is_partial})
        yield batch.filter(is_partial | (run.counts >= min_count))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted keys with one cursor per key length. At each row, the shorter lengths' cursors point to its prefixes.

    Rows still under a cursor at the end of a batch may have more extensions, so they carry over to the next batch.
    """
    carryover = None
    for batch in batches:
        rows = batch.append_column(
            "extension", pa.array(np.zeros(len(batch), np.int64))
        )
        rows = (
            rows
            if carryover is None
            else pa.concat_batches(
                [carryover.drop_columns("prefixes").cast(rows.schema), rows]
            )
        )
        n_fields, counts, extension = (
            rows[name].to_numpy().copy() for name in ("fields", "n", "extension")
        )
        row_indices = np.arange(len(rows))
        lengths = np.arange(1, n_fields.max() + 1)
        cursors = np.maximum.accumulate(
            np.where(n_fields[:, None] == lengths, row_indices[:, None], 0)
        )

        child_indices = np.flatnonzero(n_fields > 1)
        np.maximum.at(
            extension,
            cursors[child_indices, n_fields[child_indices] - 2],
            counts[child_indices],
        )
        offsets = arrays.lengths_to_offsets(n_fields - 1).astype(np.int32)
        prefixes = pa.ListArray.from_arrays(
            offsets, counts[cursors[lengths < n_fields[:, None]]]
        )
        input_columns = dict(zip(batch.column_names, rows.columns))
        joined = pa.record_batch(
            input_columns | {"extension": extension, "prefixes": prefixes}
        )
        is_pending = np.isin(row_indices, cursors[-1, : n_fields[-1]])
        carryover = joined.filter(is_pending)
        yield joined.filter(~is_pending)
    if carryover is not None:
        yield carryover


def _combine_partial_values(
    stream: DataFrame, value: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Materialize a stream and aggregate the few ``partial`` values at its range and chunk boundaries."""
    materialized = Folder.for_job(stream.sparkSession, "count_stream").write(
        "entries", stream
    )
    complete, partial = (
        materialized.filter(col("partial") == flag).drop("partial")
        for flag in (False, True)
    )
    return complete.unionByName(
        partial.groupBy(complete.drop(value).columns).agg(agg_func(value).alias(value))
    )
