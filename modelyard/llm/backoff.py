"""Document scoring with a stupid backoff n-gram model (Brants et al., 2007), implemented as a distributed join.

The model is a hash-partitioned table of n-gram counts that is never collected on a single machine. The documents'
exploded n-grams are joined to it bucket by bucket, and the log scores of the words are summed per document.

N-grams are keyed by a 64-bit hash, so with a trillion distinct n-grams about one in 18 million has a hash collision.
``exact_backoff`` compares the n-grams directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from modelyard.llm import arrays
from modelyard.llm.corpus import estimate_num_blocks, group_round_robin
from modelyard.llm.ngrams import (
    PAYLOAD_SCHEMA,
    TextBlocks,
    Entries,
    ShufflePlan,
    combine_and_rebucket,
    pack_entries,
)
from modelyard.llm.words import WordIndex
from modelyard.storage import Folder

BACKOFF = 0.4
# Larger blocks contain more duplicate n-grams, which are pre-aggregated and shuffled only once.
_BLOCK_SCALE = 1.5


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    backoff: float = BACKOFF,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score each document with leave-one-out n-gram counts, since including its own would never trigger backoff.

    See ``NgramCounts.score`` for the output. Duplicate rows count as separate documents and raise each other's scores.
    """
    blocks = TextBlocks.of(docs, key, text, _BLOCK_SCALE)
    shuffle = _route(blocks, order)
    # The count table and the n-grams are co-partitioned, so each bucket is aggregated and joined in the same task.
    lookup_results = group_round_robin(shuffle.to_buckets(), "bucket").applyInArrow(
        _count_and_look_up, PAYLOAD_SCHEMA
    )
    return _aggregate_document_scores(
        blocks, shuffle.to_blocks(lookup_results), order, backoff, leave_out_own=True
    )


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts of a reference corpus up to a given order, used to score other documents."""

    table: DataFrame
    order: int
    buckets: int

    @classmethod
    def fit(
        cls, corpus: DataFrame, order: int = 3, key: str = "doc_id", text: str = "text"
    ) -> NgramCounts:
        shuffle = _route(TextBlocks.of(corpus, key, text, _BLOCK_SCALE), order)
        table = group_round_robin(shuffle.to_buckets(), "bucket").applyInArrow(
            _count, "bucket int, parcel binary"
        )
        return cls(table, order, shuffle.buckets)

    def score(
        self,
        docs: DataFrame,
        backoff: float = BACKOFF,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` for each input row.

        Words are ASCII-lowercased. A word's score is the count of the longest known n-gram ending at it, divided by
        the count of that n-gram's context and multiplied by ``backoff`` for each context word dropped. An
        out-of-vocabulary word backs off once more, to ``1 / (total word count + 1)``.

        A null or empty text has no words, a score of 0 and a null perplexity. Ids are passed through, so they may be
        null or duplicated. Empty input gives empty output. Other input columns are dropped.
        """
        blocks = TextBlocks.of(docs, key, text, _BLOCK_SCALE)
        shuffle = _route(blocks, self.order, self.buckets)
        counts = self.table
        if shuffle.buckets != self.buckets:
            counts = combine_and_rebucket(
                counts.withColumn("cohort", lit(0)), shuffle.buckets
            )
        cogrouped = group_round_robin(shuffle.to_buckets(), "bucket").cogroup(
            group_round_robin(counts, "bucket")
        )
        lookup_results = shuffle.to_blocks(
            cogrouped.applyInArrow(_look_up_counts, PAYLOAD_SCHEMA)
        )
        return _aggregate_document_scores(
            blocks, lookup_results, self.order, backoff, leave_out_own=False
        )

    def save(self, folder: Folder) -> None:
        folder.write("counts", self.table)
        folder.write_json("layout.json", {"order": self.order, "buckets": self.buckets})

    @classmethod
    def load(cls, folder: Folder) -> NgramCounts:
        return cls(folder.read("counts"), **folder.read_json("layout.json"))


def add_perplexity(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _route(blocks: TextBlocks, order: int, least_buckets: int = 1) -> ShufflePlan:
    """Plan the shuffle of the exploded n-grams, sizing the bucket count to their estimated volume."""
    num_buckets = estimate_num_blocks(
        blocks.rows.sparkSession, blocks.text_bytes * order / 3
    )
    return ShufflePlan.of(
        blocks, partial(_count_ngrams, order=order), max(num_buckets, least_buckets)
    )


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-gram keys and their counts. Key 0 is the empty n-gram and holds the total word count."""
    words = WordIndex(texts, lower_case=True)
    run_offsets = arrays.find_run_offsets(keys := np.sort(_keys(words, order)))
    return np.insert(keys[run_offsets[:-1]], 0, 0), np.insert(
        np.diff(run_offsets), 0, len(words)
    )


def _keys(words: WordIndex, order: int) -> np.ndarray:
    """Return the hash keys of all unigrams, then all bigrams, and so on up to ``order``."""
    hashes = np.concatenate(
        [words.window_hashes(n)[words.windows(n)] for n in range(1, order + 1)]
    )
    return np.maximum(hashes, np.uint64(1))


def _aggregate_document_scores(
    blocks: TextBlocks,
    lookup_results: DataFrame,
    order: int,
    backoff: float,
    leave_out_own: bool,
) -> DataFrame:
    def sum_by_document(block: pa.Table, counts: np.ndarray) -> pa.Table:
        words = WordIndex(block["text"], lower_case=True)
        count_matrix = _counts_by_order(words, counts, order, leave_out_own)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_unknown": arrays.segment_sums(count_matrix[1] == 0, words.bounds),
                "log10_score": arrays.segment_sums(
                    _log_scores(words, count_matrix, backoff), words.bounds, np.float64
                ),
            }
        )

    schema = "doc_id long, n_words long, n_unknown long, log10_score double"
    return add_perplexity(blocks.join(lookup_results, sum_by_document, schema))


def _counts_by_order(
    words: WordIndex, key_counts: np.ndarray, order: int, leave_out_own: bool
) -> np.ndarray:
    """Return a matrix whose row ``n`` holds the count of the n-gram ending at each word."""
    keys = _keys(words, order)
    sort_order = arrays.argsort_hashes(keys)
    keys = keys[sort_order]
    counts = np.repeat(key_counts[1:], np.diff(arrays.find_run_offsets(keys)))
    flat_indices = np.concatenate(
        [n * len(words) + words.windows(n) + n - 1 for n in range(1, order + 1)]
    )[sort_order]
    count_matrix = np.zeros((order + 1, len(words)), np.int64)
    count_matrix[0] = key_counts[0]
    if leave_out_own:
        in_doc_counts = np.diff(
            arrays.find_run_offsets(
                keys, np.tile(words.text_of, order + 1)[flat_indices]
            )
        )
        counts -= np.repeat(in_doc_counts, in_doc_counts)
        count_matrix[0] -= words.counts[words.text_of]
    count_matrix.ravel()[flat_indices] = counts
    return np.maximum(count_matrix, 0, out=count_matrix)


def _count(bucket: pa.Table) -> pa.Table:
    """Sum one bucket's counts by key and pack them into a single binary payload for the count table."""
    entries = Entries(bucket, 1)
    payload = pack_entries(
        entries.keys,
        [entries.sum_by_key(entries.values[0])],
        np.array([0, len(entries.keys)]),
    )
    return pa.table({"bucket": bucket["bucket"][:1], "parcel": payload})


def _count_and_look_up(bucket: pa.Table) -> pa.Table:
    entries = Entries(bucket, 1)
    return entries.answer(entries.sum_by_key(entries.values[0]))


def _look_up_counts(exploded: pa.Table, counts: pa.Table) -> pa.Table:
    """Left-join one bucket's n-grams to its counts, filling missing counts with 0."""
    query = Entries(exploded, 1)
    reference = Entries(counts, 1)
    positions = np.searchsorted(query.keys, reference.keys)
    matches = np.flatnonzero(positions < len(query.keys))
    matches = matches[query.keys[positions[matches]] == reference.keys[matches]]
    query_counts = np.zeros(len(query.keys), np.int64)
    query_counts[positions[matches]] = reference.sum_by_key(reference.values[0])[
        matches
    ]
    return query.answer(query_counts)


def _log_scores(words: WordIndex, counts: np.ndarray, backoff: float) -> np.ndarray:
    scores = 1 / (counts[0] + 1)
    matched_order = np.zeros(len(words), np.int64)
    for n in range(1, len(counts)):
        matches = np.flatnonzero(counts[n])
        context_counts = counts[0, matches] if n == 1 else counts[n - 1, matches - 1]
        scores[matches], matched_order[matches] = (
            counts[n, matches] / np.maximum(context_counts, counts[n, matches]),
            n,
        )
    max_order = np.minimum(
        np.arange(len(words)) - words.bounds[words.text_of] + 1, len(counts) - 1
    )
    return np.log10(scores) + (max_order - matched_order) * np.log10(backoff)
