import hashlib

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import parcels, substrings
from modelyard.llm.jobs import deduplicate_passages
from modelyard.llm.substrings import remove_repeated_passages, find_repeated_spans
from modelyard.llm.words import WordIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
    deduplicate_word_spans,
    split_words,
)


def assert_matches_reference(docs, texts, width=13):
    actual = collect_by_id(
        remove_repeated_passages(docs, width), "kept_text", "n_words", "n_removed"
    )
    assert actual.keys() == texts.keys()
    for doc_id, kept_words in deduplicate_word_spans(texts, width).items():
        text, n_words, n_removed = actual[doc_id]
        assert (split_words(text), n_words - n_removed, n_words) == (
            kept_words,
            len(kept_words),
            len(split_words(texts[doc_id])),
        )


def test_sample_matches_reference(spark, small_dir, sample_texts):
    expected = {
        doc_id: (
            len(split_words(sample_texts[doc_id])) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words in deduplicate_word_spans(sample_texts).items()
    }
    assert (
        collect_by_id(
            deduplicate_passages(spark, small_dir), "n_removed", "kept_sha256"
        )
        == expected
    )


def test_handles_edge_case_texts(odd_docs):
    assert_matches_reference(
        with_clashing_columns(odd_docs, "kept_text", "start", "end"),
        dict(enumerate(EDGE_CASE_TEXTS)),
    )


@pytest.mark.parametrize("width", [1, 2, 4, 13])
def test_handles_small_vocabulary_across_many_buckets(spark, tiny_blocks, width):
    texts = {
        seed - 30: prose(seed * 3, seed, vocabulary=2 + 40 // width**2)
        for seed in range(60)
    }
    assert_matches_reference(documents(spark, texts.items()), texts, width)


def test_deduplicates_passage_shared_by_most_documents(spark, tiny_blocks):
    passage = prose(30, -1)
    texts = {
        n: f"{prose(n % 9, n + 9)} {replace_random_words(passage, n % 2, n)} {prose(n % 5, -n - 9)}"
        for n in range(2500)
    }
    assert_matches_reference(documents(spark, texts.items()), texts)


def test_two_stage_shuffle_matches_reference(spark, tiny_blocks, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCKS_PER_COHORT", 16)
    passage = prose(30, -1)
    overlapping_texts = [
        f"{prose(n % 40, n + 9)} {replace_random_words(passage, n % 2, n)} {prose(20, -2 - n % 150)}"
        for n in range(600)
    ]
    texts = dict(
        enumerate(
            [*overlapping_texts, None, "", "too short", *overlapping_texts[:50]], -300
        )
    )
    assert_matches_reference(documents(spark, reversed(texts.items())), texts)


def test_two_stage_shuffle_bounds_task_input_for_frequent_passage(spark):
    passage = prose(13, 1000)
    docs = documents(
        spark, [(n, prose(150, n) if n % 2 else passage) for n in range(128)]
    )
    docs = docs.coalesce(1).sortWithinPartitions("doc_id")
    # Each document gets its own block.
    direct, two_stage = (
        substrings._WindowPartitioner(13, 128, 1, n_blocks, np.zeros(0, np.int32))
        for n_blocks in (128, 16)
    )

    def measure_shuffle_load(partitioner):
        records = partitioner.to_buckets(docs).toArrow()
        n_copies = b"".join(
            parcels.decompress_texts(records["strings"]).to_pylist()
        ).count(passage.encode())
        return np.bincount(records["bucket"]).max(), n_copies

    assert min(measure_shuffle_load(direct)) == 64 and measure_shuffle_load(
        two_stage
    ) == (8, 4)
    assert np.bincount(two_stage.to_relays(docs).toArrow()["relay"]).max() == 16


def test_duplicates_within_block_produce_one_span_each(spark):
    docs = documents(spark, enumerate([prose(200, 0)] * 3)).coalesce(1)
    assert sorted(find_repeated_spans(docs).collect()) == [(1, 0, 200), (2, 0, 200)]


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, [(1, "b c d"), (2, " a\n\nb\tc  d\ne \n f"), (3, "x y z x y z")]
    )
    assert collect_by_id(remove_repeated_passages(docs, 3), "kept_text") == {
        1: "b c d",
        2: " a\n\ne \n f",
        3: "x y z x y z",
    }


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, no_docs):
    docs = documents(
        spark,
        [(None, "a b"), (1, "a b"), (1, "a b"), (2, "c a b"), (2, "c a b"), (2, "d")],
    )
    expected = {(None, "a b"): 1, (1, "a b"): 2, (2, "c "): 2, (2, "d"): 1}
    assert (
        collect_multiset(remove_repeated_passages(docs, 2), "doc_id", "kept_text")
        == expected
    )
    assert remove_repeated_passages(no_docs).collect() == []


def test_hash_collisions_do_not_merge_distinct_windows():
    words = WordIndex(pa.array(["a b c a b", "ab c a\tb"]))
    words.hashes = np.zeros(len(words), np.uint64)
    windows, offsets = words.equal_windows(2)
    assert sorted(group.tolist() for group in np.split(windows, offsets[1:-1])) == [
        [0, 3, 7],
        [1],
        [2, 6],
        [5],
    ]
