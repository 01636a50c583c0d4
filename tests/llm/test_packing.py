import itertools
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm import arrays
from modelyard.llm.jobs import pack_documents
from modelyard.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    split_into_pieces,
    minimum_slack_patterns,
    pack,
)
from modelyard.llm.tokens import ID_TYPE, library_encoder, tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns

HISTOGRAM_STRATEGY = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    return reference_encoder(Path(tokenizer_dir, "byte_bpe_50k.json"))


def reference_encoder(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def check_and_count_sequence_tokens(pieces, capacity):
    """Return the token count per sequence, asserting contiguous sequence IDs and offsets and no overflow."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


def test_packs_sample_losslessly_with_high_utilization(
    spark, small_dir, sample_texts, ids_of, any_size
):
    pieces = sorted(pack_documents(spark, small_dir).collect())
    expected = {doc_id: ids_of(text) + [0] for doc_id, text in sample_texts.items()}
    packed_counts = Counter()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], ID_TYPE).tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert np.mean(check_and_count_sequence_tokens(pieces, 1024)) > 0.99 * 1024


def test_edge_case_texts_round_trip_through_sequences(odd_docs, ids_of):
    pieces = split_into_pieces(
        tokenize(with_clashing_columns(odd_docs, "token_ids", "length", "ids")),
        64,
        end_id=7,
    )
    packed = pack(with_clashing_columns(pieces, "OFFSET", "sequence_id", "piece"), 64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=9).collect()
    }
    actual = {doc_id: [] for doc_id in range(len(EDGE_CASE_TEXTS))}
    for piece in packed.orderBy("doc_id", "start").collect():
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.token_ids, ID_TYPE)
        assert (
            len(ids) == 64
            and set(ids[sequence.n_tokens :]) <= {9}
            and piece.offset in sequence.offsets
        )
        actual[piece.doc_id] += ids[piece.offset :][: piece.length].tolist()
    assert actual == {
        doc_id: ids_of(text) + [7] for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, no_docs, any_size):
    docs = documents(spark, [(None, "a b"), (None, None), *[(1, "a b")] * 4])
    assert check_and_count_sequence_tokens(
        pack(split_into_pieces(tokenize(docs), 8, 0), 8).collect(), 8
    ) == [7, 6, 3]
    assert pack(split_into_pieces(tokenize(no_docs), 8, 0), 8).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(pieces, 8)


def test_tokenizer_with_different_word_boundaries_encodes_whole_texts(tokenizer_dir):
    path = Path(tokenizer_dir, "word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[:12]
    actual = library_encoder(path.read_bytes())(
        arrays.to_binary_array(pa.array(texts))
    ).to_pylist()
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == list(
        map(reference_encoder(path), texts)
    )


@settings(deadline=None, database=None)
@given(HISTOGRAM_STRATEGY, st.integers(0, 90))
def test_subset_sum_matches_brute_force(available, capacity):
    chosen = solve_subset_sum(available, capacity)
    choices = itertools.product(
        *(range(0, length * count + 1, length) for length, count in available.items())
    )
    assert sum(chosen.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert chosen <= Counter(available)


@settings(deadline=None, database=None)
@given(HISTOGRAM_STRATEGY, st.sampled_from([1, 10**12]))
def test_patterns_cover_all_pieces_with_bounded_pattern_count(histogram, scale):
    histogram, used = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    patterns = list(minimum_slack_patterns(histogram, 40))
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 40
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == histogram and len(patterns) <= 7 * len(histogram)


def test_each_sequence_takes_longest_remaining_piece_and_minimizes_slack(spark):
    rows = [
        (doc_id, 0, int(length))
        for doc_id, length in enumerate(np.random.default_rng(0).integers(17, 64, 60))
    ]
    packed = pack(
        spark.createDataFrame(rows, "doc_id long, start long, length long"), 64
    ).toPandas()
    remaining = sorted(packed["length"])
    for _, lengths in packed.groupby("sequence_id")["length"]:
        *others, longest = remaining
        sums = (
            longest + sum(chosen)
            for size in range(3)
            for chosen in itertools.combinations(others, size)
        )
        assert (lengths.max(), lengths.sum()) == (
            longest,
            max(total for total in sums if total <= 64),
        )
        remaining = sorted((Counter(remaining) - Counter(lengths)).elements())
