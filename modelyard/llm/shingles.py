"""Encode a corpus's shingle sets as weighted tokens, globally ordered by ascending document frequency.

Shingles that occur in exactly the same documents are interchangeable in every intersection, so they are merged into
one token weighted by their count. A shingle that occurs in a single document contributes only to the size of its set.
Two near duplicates of a thousand words therefore have only a token or two, and a mostly unique document has none.

Shingles are identified by a 64-bit hash, and tokens by a 48-bit hash of their document set. A similarity is incorrect
only if there is a hash collision within the two documents being compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.llm import arrays
from modelyard.llm.corpus import estimate_num_blocks, group_round_robin
from modelyard.llm.ngrams import PAYLOAD_SCHEMA, TextBlocks, Entries, ShufflePlan
from modelyard.llm.words import WordIndex

_TOKEN_SETS_SCHEMA = (
    "doc_id long, n_shingles long, tokens array<long>, weights array<int>"
)
_UNSHARED_TOKEN = 0


def build_token_sets(
    docs: DataFrame, width: int, threshold_pct: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ascending ``tokens`` and their ``weights`` for each row.

    A row cannot match and gets no tokens if its id is null or it shares less than ``threshold_pct`` percent of its
    shingles with the rest of the corpus.
    """

    def summarize_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct shingles with their block-local document frequencies and document set ids."""
        shingles, text_ids = _build_postings(texts, width)
        text_hashes = np.zeros(len(texts), np.uint64)
        np.add.at(text_hashes, text_ids, shingles)
        run_offsets = arrays.find_run_offsets(shingles)
        doc_sets = pa.array(
            np.add.reduceat(arrays.mix64(text_hashes)[text_ids], run_offsets[:-1])
        ).dictionary_encode()
        return (
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            doc_sets.indices.to_numpy(),
        )

    def encode_block(block: pa.Table, shingle_tokens: np.ndarray) -> pa.Table:
        shingles, text_ids = _build_postings(block["text"], width)
        tokens = np.repeat(shingle_tokens, np.diff(arrays.find_run_offsets(shingles)))
        is_shared = tokens != _UNSHARED_TOKEN
        set_sizes = np.bincount(text_ids, minlength=len(block))
        is_candidate = (
            100 * np.bincount(text_ids[is_shared], minlength=len(block))
            >= threshold_pct * set_sizes
        )
        keep_mask = (
            is_shared & (is_candidate & block["doc_id"].is_valid().to_numpy())[text_ids]
        )
        vocabulary, codes = np.unique(tokens[keep_mask], return_inverse=True)
        entries, weights = np.unique(
            text_ids[keep_mask].astype(np.int64) << 32 | codes, return_counts=True
        )
        offsets = np.searchsorted(entries >> 32, np.arange(len(block) + 1)).astype(
            np.int32
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": set_sizes,
                "tokens": pa.ListArray.from_arrays(
                    offsets, vocabulary[entries & 0xFFFFFFFF]
                ),
                "weights": pa.ListArray.from_arrays(offsets, weights.astype(np.int32)),
            }
        )

    blocks = TextBlocks.of(docs, id_col, text_col)
    plan = ShufflePlan.of(
        blocks,
        summarize_block,
        estimate_num_blocks(docs.sparkSession, blocks.text_bytes / 2),
        n_values=2,
    )
    tokens = group_round_robin(
        plan.to_buckets(_combine_postings), "bucket"
    ).applyInArrow(_assign_token_ids, PAYLOAD_SCHEMA)
    return blocks.join(plan.to_blocks(tokens), encode_block, _TOKEN_SETS_SCHEMA)


def _build_postings(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs, sorted by hash."""
    words = WordIndex(texts, lower_case=True)
    windows = words.windows(width)
    short_ids = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_hashes = np.zeros(len(short_ids), np.uint64)
    for i in range(width - 1):
        has_word = words.counts[short_ids] > i
        short_hashes[has_word] = arrays.mix64(
            short_hashes[has_word] + words.hashes[words.bounds[short_ids[has_word]] + i]
        )
    shingles = np.append(words.window_hashes(width)[windows], short_hashes)
    text_ids = np.append(words.text_of[windows], short_ids)
    order = arrays.argsort_hashes(shingles)
    shingles = shingles[order]
    text_ids = text_ids[order]
    distinct_indices = arrays.find_run_offsets(shingles, text_ids)[:-1]
    return shingles[distinct_indices], text_ids[distinct_indices]


def _summarize_postings(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's document frequency and a hash of its document set."""
    counts, doc_set_ids = entries.values
    return entries.sum_by_key(counts), entries.sum_by_key(
        arrays.mix64(entries.senders() + 1 << 32 | doc_set_ids)
    )


def _combine_postings(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    doc_freq, doc_set_hashes = _summarize_postings(entries)
    return doc_freq, np.unique(doc_set_hashes, return_inverse=True)[1]


def _assign_token_ids(bucket: pa.Table) -> pa.Table:
    """Assign each shingle a token id: 15 bits of log document frequency, followed by a hash of its document set."""
    entries = Entries(bucket, 2)
    doc_freq, doc_set_hashes = _summarize_postings(entries)
    tokens = (512 * np.log2(doc_freq)).astype(np.int64) << 48 | (
        doc_set_hashes >> np.uint64(16)
    ).view(np.int64)
    return entries.answer(np.where(doc_freq > 1, tokens, _UNSHARED_TOKEN))
