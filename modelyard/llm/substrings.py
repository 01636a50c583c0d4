"""Exact substring deduplication across documents, using super-k-mer partitioning as in k-mer counters.

Each window is partitioned by its minimiser, the smallest hash of its short word n-grams, so identical windows land in
the same bucket. Adjacent windows usually share a minimiser and are shuffled as one string, a super-k-mer. Each word is
therefore shuffled about three times instead of once per window. Each bucket sorts its windows and compares their bytes.

Two steps mitigate skew. Super-k-mers are deduplicated within each block before the shuffle. Bucket sizes are also
counted up front, and windows in hot buckets are repartitioned by the hash of the whole window.

With very many blocks, the shuffle has two stages. Blocks are grouped into cohorts and first shuffled to their cohort's
relays: intermediate partitions that each cover a range of buckets and deduplicate again. Each bucket then receives one
packed record, and one copy of a frequent passage, per cohort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from modelyard.functions import quoted
from modelyard.llm import arrays, parcels
from modelyard.llm.corpus import (
    add_arrow_columns,
    block_bytes,
    estimate_num_blocks,
    group_round_robin,
    select_id_and_text,
    text_bytes,
    text_or_empty,
    make_temp_column_names,
)
from modelyard.llm.ngrams import BLOCKS_PER_COHORT
from modelyard.llm.words import WordIndex
from modelyard.llm.workers import release_memory
from modelyard.storage import materialize_with_metric

_MINIMISER_WORDS = 3
# Caps the list of hot buckets at 8 MB. Only the largest are listed; any others simply remain skewed.
_MAX_HOT_KEYS = 1 << 21
_PACKED_RUNS_SCHEMA = "places binary, strings binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every word in a ``window``-word sequence that also occurs in a document with a smaller id.

    Adds ``kept_text``, ``n_words`` and ``n_removed``. Words are removed with their trailing whitespace; all other text
    is preserved. Windows are matched against the original input, and repeats within a document are kept. Null text is
    treated as empty, and texts shorter than a window are unchanged. Rows with a null id are excluded from matching.
    Rows that share an id count as one document: they are not deduplicated against each other, and the same positions
    are removed from each. Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    join_key, spans_col = make_temp_column_names(docs, "owner", "spans")
    spans_df = find_repeated_spans(docs, window, key, text).repartition("doc_id")
    doc_spans_df = (
        spans_df.groupBy("doc_id")
        .agg(collect_list(struct("start", "end")))
        .toDF(join_key, spans_col)
    )
    joined_df = docs.join(
        doc_spans_df.hint("merge"), col(quoted(key)) == col(join_key), "left"
    )
    schema = "kept_text string, n_words long, n_removed long"
    return add_arrow_columns(
        joined_df, _remove_spans, schema, text_or_empty(text), col(spans_col)
    ).drop(join_key, spans_col)


def find_repeated_spans(
    docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the word spans to remove as ``doc_id``, ``start`` (0-based) and ``end`` (exclusive). Spans may overlap."""
    spark = docs.sparkSession
    texts = select_id_and_text(docs, key, text).filter("doc_id IS NOT NULL")
    num_buckets = estimate_num_blocks(spark, 2 * text_bytes(texts))
    partitioner = _WindowPartitioner(
        window,
        num_buckets,
        block_bytes(spark) // 2,
        BLOCKS_PER_COHORT,
        np.zeros(0, np.int32),
    )

    loads = texts.mapInArrow(partitioner.count_loads, "bucket int, load long").groupBy(
        "bucket"
    )
    loads, total = materialize_with_metric(
        loads.agg(F.sum("load").alias("load")), F.sum("load")
    )
    hot_df = (
        loads.filter(col("load") > 2 * total / num_buckets)
        .orderBy(desc("load"))
        .limit(min(num_buckets, _MAX_HOT_KEYS))
    )
    partitioner = replace(partitioner, crowded=hot_df.toArrow()["bucket"].to_numpy())

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_repeats(batches, window, 4 * partitioner.block_bytes)

    bucketed_df = partitioner.to_buckets(texts)
    return group_round_robin(bucketed_df, "bucket").applyInArrow(
        find_repeats, "doc_id long, start int, end int"
    )


@dataclass(frozen=True)
class _SuperKmers:
    """Runs of consecutive windows: document id, first word position, word count and space-terminated words.

    An empty string marks a run that is already known to duplicate an earlier document.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    strings: pa.LargeBinaryArray

    def take(self, rows: np.ndarray) -> _SuperKmers:
        return _SuperKmers(
            self.doc_ids[rows],
            self.starts[rows],
            self.lengths[rows],
            self.strings.take(rows),
        )

    def pack(self, offsets: np.ndarray) -> dict[str, pa.Array]:
        sizes = np.diff(arrays.get_data_and_offsets(self.strings)[1])
        return {
            "places": parcels.pack(
                [
                    parcels.delta_encode(self.doc_ids, offsets),
                    self.starts,
                    self.lengths,
                    sizes,
                ],
                offsets,
            ),
            "strings": parcels.compress_texts(
                arrays.concatenate_segments(self.strings, offsets)
            ),
        }

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> _SuperKmers:
        (deltas, starts, lengths, sizes), offsets = parcels.unpack(batch["places"], 4)
        data, _ = arrays.get_data_and_offsets(
            parcels.decompress_texts(batch["strings"])
        )
        strings = arrays.binary_array_from_buffers(
            data, arrays.lengths_to_offsets(sizes)
        )
        return cls(
            parcels.delta_decode(deltas, offsets).view(np.int64),
            starts,
            lengths,
            strings,
        )

    @classmethod
    def concatenate(cls, parts: list[_SuperKmers]) -> _SuperKmers:
        *numeric_fields, strings = zip(*(vars(part).values() for part in parts))
        return cls(*map(np.concatenate, numeric_fields), pa.concat_arrays(strings))


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets by content alone, so identical windows are always co-located."""

    window: int
    buckets: int
    block_bytes: int
    cohort_blocks: int
    crowded: np.ndarray

    def count_loads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, words in self._blocks(batches):
            bucket_ids, loads = np.unique(
                self._by_minimiser(words, words.windows(self.window)),
                return_counts=True,
            )
            yield pa.record_batch({"bucket": bucket_ids, "load": loads})

    @property
    def cohorts(self) -> int:
        """The number of cohorts, using the bucket count as an estimate of the block count."""
        return math.ceil(self.buckets / self.cohort_blocks)

    def to_buckets(self, texts: DataFrame) -> DataFrame:
        """Return packed runs keyed by destination ``bucket``."""
        if self.cohorts == 1:
            return texts.mapInArrow(self._send, f"bucket int, {_PACKED_RUNS_SCHEMA}")

        def deduplicate_relay(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            release_memory()
            batch = pa.concat_batches(list(batches))
            (buckets,), _ = parcels.unpack(batch["buckets"], 1)
            yield _partition_runs(
                *self._settle_copies(
                    _SuperKmers.unpack(batch), buckets.astype(np.int32)
                )
            )

        return group_round_robin(self.to_relays(texts), "relay").applyInArrow(
            deduplicate_relay, f"bucket int, {_PACKED_RUNS_SCHEMA}"
        )

    def to_relays(self, texts: DataFrame) -> DataFrame:
        """Return packed runs keyed by ``relay``, along with their destination ``buckets``."""
        return texts.mapInArrow(
            self._send_to_relays, f"relay int, buckets binary, {_PACKED_RUNS_SCHEMA}"
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, words in self._blocks(batches):
            yield _partition_runs(*self._super_kmers(doc_ids, words))

    def _send_to_relays(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign blocks to cohorts round-robin, starting from the partition id so task retries are deterministic."""
        for block_idx, (doc_ids, words) in enumerate(
            self._blocks(batches), TaskContext.get().partitionId()
        ):
            runs, buckets = self._super_kmers(doc_ids, words)
            order = np.argsort(buckets, kind="stable")
            offsets = arrays.find_run_offsets(
                relays := buckets[order] // self.cohorts * self.cohorts
                + block_idx % self.cohorts
            )
            routing_columns = {
                "relay": relays[offsets[:-1]],
                "buckets": parcels.pack([buckets[order]], offsets),
            }
            yield pa.record_batch(routing_columns | runs.take(order).pack(offsets))

    def _super_kmers(
        self, doc_ids: np.ndarray, words: WordIndex
    ) -> tuple[_SuperKmers, np.ndarray]:
        windows = words.windows(self.window)
        buckets = self._by_minimiser(words, windows)
        hot_indices = np.flatnonzero(np.isin(buckets, self.crowded))
        if len(hot_indices):
            buckets[hot_indices] = arrays.assign_buckets(
                words.window_hashes(self.window)[windows[hot_indices]], self.buckets
            )

        run_offsets = arrays.find_run_offsets(buckets, words.text_of[windows])
        first_words = windows[run_offsets[:-1]]
        lengths = np.diff(run_offsets) + self.window - 1
        buckets = buckets[run_offsets[:-1]]
        text_ids = words.text_of[first_words]
        run_words = words.spaced.take(arrays.concatenate_ranges(first_words, lengths))
        strings = arrays.concatenate_segments(
            run_words, arrays.lengths_to_offsets(lengths)
        )
        runs = _SuperKmers(
            doc_ids[text_ids], first_words - words.bounds[text_ids], lengths, strings
        )
        runs, buckets = self._settle_copies(runs, buckets)

        # Merge consecutive duplicate runs so that a duplicated passage is shuffled as a single span.
        is_duplicate = np.diff(arrays.get_data_and_offsets(runs.strings)[1]) == 0
        span_offsets = arrays.find_run_offsets(
            np.where(is_duplicate, -1, first_words), text_ids
        )
        return (
            replace(
                runs.take(span_offsets[:-1]),
                lengths=np.diff(run_offsets[span_offsets]) + self.window - 1,
            ),
            buckets[span_offsets[:-1]],
        )

    def _settle_copies(
        self, runs: _SuperKmers, buckets: np.ndarray
    ) -> tuple[_SuperKmers, np.ndarray]:
        """Clear the text of runs that also occur in an earlier document.

        These duplicates need no further comparison, so they are bucketed by document id.
        """
        strings = runs.strings.dictionary_encode()
        string_ids = strings.indices.to_numpy()
        min_doc_ids = np.full(len(strings.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, string_ids, runs.doc_ids)
        is_duplicate = runs.doc_ids > min_doc_ids[string_ids]
        deduped_strings = strings.dictionary.take(
            pa.array(string_ids, mask=is_duplicate)
        ).fill_null(b"")
        doc_buckets = arrays.assign_buckets(arrays.mix64(runs.doc_ids), self.buckets)
        return replace(runs, strings=deduped_strings), np.where(
            is_duplicate, doc_buckets, buckets
        )

    def _by_minimiser(self, words: WordIndex, windows: np.ndarray) -> np.ndarray:
        width = min(_MINIMISER_WORDS, self.window)
        min_hashes = words.window_hashes(width)
        covered = 1
        num_candidates = self.window - width + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return arrays.assign_buckets(arrays.mix64(min_hashes[windows]), self.buckets)

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, WordIndex]]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            texts = arrays.to_binary_array(batch["text"])
            for rows in arrays.iter_segment_batches(
                arrays.get_data_and_offsets(texts)[1], self.block_bytes
            ):
                release_memory()
                yield doc_ids[rows], WordIndex(texts[rows])


def _partition_runs(runs: _SuperKmers, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack the runs into one record per non-empty bucket."""
    order = np.argsort(buckets, kind="stable")
    offsets = arrays.find_run_offsets(buckets[order])
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]], **runs.take(order).pack(offsets)}
    )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], window: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one bucket.

    A frequent passage arrives once per block or cohort, so the buffer is deduplicated whenever ``limit`` bytes have
    accumulated. Only runs that still contain the earliest occurrence of some window are retained.
    """
    buffer, remaining_bytes = [], limit
    for batch in batches:
        for rows in arrays.iter_segment_batches(
            arrays.get_data_and_offsets(arrays.to_binary_array(batch["strings"]))[1],
            limit // 4,
        ):
            buffer.append(_SuperKmers.unpack(batch[rows]))
            remaining_bytes -= buffer[-1].strings.nbytes
            if remaining_bytes < 0:
                spans, retained_runs = _deduplicate_windows(
                    _SuperKmers.concatenate(buffer), window
                )
                buffer = [retained_runs]
                remaining_bytes = max(limit, retained_runs.strings.nbytes)
                yield spans
    yield _deduplicate_windows(_SuperKmers.concatenate(buffer), window)[0]


def _deduplicate_windows(
    runs: _SuperKmers, window: int
) -> tuple[pa.RecordBatch, _SuperKmers]:
    """Return the spans that duplicate an earlier document, and the runs with at least one non-duplicate window."""
    release_memory()
    words = WordIndex(runs.strings)
    windows, group_offsets = words.equal_windows(window)
    doc_ids = runs.doc_ids[words.text_of[windows]]
    duplicates = np.sort(
        windows[
            doc_ids
            > np.repeat(
                np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
            )
        ]
    )

    span_offsets = arrays.find_run_offsets(
        duplicates - np.arange(len(duplicates)), words.text_of[duplicates]
    )
    first_words = duplicates[span_offsets[:-1]]
    duplicate_runs = np.flatnonzero(words.counts == 0)
    run_ids = np.append(words.text_of[first_words], duplicate_runs)
    starts = runs.starts[run_ids] + np.pad(
        first_words - words.bounds[words.text_of[first_words]], (0, len(duplicate_runs))
    )
    ends = starts + np.append(
        np.diff(span_offsets) + window - 1, runs.lengths[duplicate_runs]
    )
    spans = {
        "doc_id": runs.doc_ids[run_ids],
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }

    keep_mask = (
        np.bincount(words.text_of[duplicates], minlength=len(words.counts))
        < words.counts - window + 1
    )
    return pa.record_batch(spans), runs.take(np.flatnonzero(keep_mask))


def _remove_spans(
    texts: pa.LargeBinaryArray, spans: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    words, (spans, span_offsets) = WordIndex(texts), arrays.flatten_lists(spans)
    text_ids = arrays.offsets_to_segment_ids(span_offsets)
    starts, ends = (
        words.bounds[text_ids]
        + np.minimum(spans.field(field_name).to_numpy(), words.counts[text_ids])
        for field_name in ("start", "end")
    )
    removed = np.flatnonzero(arrays.range_coverage_mask(starts, ends, len(words)))

    # Byte offsets in ``words`` include one separator for each preceding text.
    data, offsets = arrays.get_data_and_offsets(texts)
    text_ids = words.text_of[removed]
    byte_starts = words.starts[removed] - text_ids
    next_starts = np.append(words.starts, len(words.data))[removed + 1] - text_ids
    sizes = np.minimum(next_starts, offsets[text_ids + 1]) - byte_starts
    removed_offsets = np.searchsorted(removed, words.bounds)
    kept_offsets = offsets - arrays.lengths_to_offsets(sizes)[removed_offsets]
    kept_texts = arrays.binary_array_from_buffers(
        np.delete(data, arrays.concatenate_ranges(byte_starts, sizes)), kept_offsets
    )
    return {
        "kept_text": kept_texts.view(pa.large_string()),
        "n_words": words.counts,
        "n_removed": np.diff(removed_offsets),
    }
