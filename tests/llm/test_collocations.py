import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col

from modelyard.llm import count_streams, jobs
from modelyard.llm.collocations import CollocationExtractor, cohesion_score
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lower_words_of,
    prose,
    sliding_windows,
    with_clashing_columns,
)

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reference_candidates(rows, extractor):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for words in map(lower_words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            lang_counts = counts_by_lang["und" if lang is None else lang]
            lang_counts[()] += len(words)
            lang_counts.update(
                ngram
                for size in range(1, extractor.max_words + 1)
                for ngram in sliding_windows(words, size)
            )
    for lang, counts in counts_by_lang.items():
        frequent = [
            ngram
            for ngram in counts
            if len(ngram) > 1 and counts[ngram] >= extractor.min_count
        ]
        max_superphrase_counts = Counter()
        for ngram in frequent:
            for subphrase in (
                subphrase
                for size in range(2, len(ngram))
                for subphrase in sliding_windows(ngram, size)
            ):
                max_superphrase_counts[subphrase] = max(
                    max_superphrase_counts[subphrase], counts[ngram]
                )
        for ngram in frequent:
            splits = [
                (split_at, counts[ngram[:split_at]], counts[ngram[split_at:]])
                for split_at in range(1, len(ngram))
            ]
            weakest_split = min(
                (10**6 * counts[ngram] ** 2 // (left * right), split_at, left, right)
                for split_at, left, right in splits
            )
            is_subsumed = (
                100 * max_superphrase_counts[ngram]
                >= extractor.absorb_percent * counts[ngram]
            )
            yield lang, " ".join(ngram), counts[ngram], *weakest_split, counts[
                ()
            ], is_subsumed


def create_docs_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def assert_finds_all_candidates(docs, rows, extractor):
    expected = sorted(reference_candidates(rows, extractor))
    assert (
        expected
        and sorted(map(tuple, extractor.candidates(docs).collect())) == expected
    )


def generate_skewed_sentences(seed):
    """Generate synthetic sentences in which one word makes up about a third of all words."""
    rng = random.Random(seed)
    words = [
        "THE" if rng.random() < 0.33 else word
        for word in prose(120, seed, vocabulary=25).split()
    ]
    return "".join(
        word + rng.choice([" "] * 12 + ["\t", ". ", ",", "\n", " ?! "])
        for word in words
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "37")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def test_sample_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            (Path(jobs.__file__).parent / "sql/strongest_phrases.sql").read_text()
        ).fetchall()
    assert expected and sorted(
        map(tuple, jobs.strongest_phrases(spark, small_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    "packed_ranges, max_words", [(1000, 3), (0, 5)], ids=["parcels", "rows"]
)
def test_counts_are_aggregated_across_blocks_ranges_and_batches(
    spark, tiny_blocks, tiny_batches, monkeypatch, packed_ranges, max_words
):
    monkeypatch.setattr(count_streams, "PACKED_RANGES", packed_ranges)
    rows = [
        (("a", "a", "ab")[seed % 3], generate_skewed_sentences(seed))
        for seed in range(300)
    ]
    assert_finds_all_candidates(
        create_docs_df(spark, rows),
        rows,
        CollocationExtractor(max_words, min_count=3, absorb_percent=30),
    )


def test_frequent_word_does_not_skew_range_partitions(spark, monkeypatch):
    original_in_key_order = count_streams._in_key_order
    range_sizes_per_call = []

    def record_range_sizes(df):
        range_sizes_per_call.append(
            [row["count"] for row in df.groupBy("range").count().collect()]
        )
        return original_in_key_order(df)

    monkeypatch.setattr(count_streams, "PACKED_RANGES", 0)
    monkeypatch.setattr(count_streams, "_in_key_order", record_range_sizes)
    docs = spark.range(6000).selectExpr(
        "'a' AS lang", "concat('of the w', id, '. w', id, ' of the') AS text"
    )
    assert CollocationExtractor(min_count=1).candidates(docs).count() == 4 * 6000 + 1
    assert len(range_sizes_per_call) == 3 and all(
        max(sizes) < sum(sizes) / 5 for sizes in range_sizes_per_call
    )


def test_handles_edge_case_texts_languages_and_duplicate_rows(spark):
    languages = [None, "und", "", "two words", "日本"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\x00 b a\x01 b a b",
        "...",
        f"{'x' * 60}a b {'x' * 60}c b",
        "a.b,c;d:e!f?g\x0bh\x0ci\rj",
    ]
    rows = [(languages[index % 5], text) for index, text in enumerate(texts)]
    rows += [row for row in rows if len(row[1] or "") < 100_000]
    docs = with_clashing_columns(
        create_docs_df(spark, rows), "key", "n", "phrase", "fields"
    )
    assert_finds_all_candidates(docs, rows, CollocationExtractor(min_count=2))


def test_ranking_breaks_ties_and_applies_limit(spark):
    copies_by_text = {
        "New York City": 10,
        "new york": 11,
        "é b": 10,
        "z y": 10,
        "q r": 12,
        "too rare": 9,
        "no. phrase": 20,
    }
    rows = [
        ("en", text) for text, copies in copies_by_text.items() for _ in range(copies)
    ] + [(None, "la " * 11)]
    actual = (
        CollocationExtractor()
        .strongest(create_docs_df(spark, rows), limit=5)
        .orderBy("lang", "rank")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        ("en", 1, "new york", 21, 21, 21, 174, 1_000_000),
        ("en", 2, "q r", 12, 12, 12, 174, 1_000_000),
        ("en", 3, "z y", 10, 10, 10, 174, 1_000_000),
        ("en", 4, "é b", 10, 10, 10, 174, 1_000_000),
        ("en", 5, "new york city", 10, 21, 10, 174, 476_190),
        ("und", 1, "la la", 10, 11, 11, 11, 826_446),
    ]
    assert (
        CollocationExtractor().strongest(create_docs_df(spark, rows), limit=2).count()
        == 3
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**14, 6 * 10**14, 3 * 10**14),
        (10, 2**62, 2**62),
    ]
    scored_df = spark.createDataFrame(counts, "a long, l long, r long").select(
        cohesion_score(*map(col, "alr"))
    )
    assert [row[0] for row in scored_df.collect()] == [999_999, 500_000, 0]


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " . ")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_collocations(spark, rows):
    assert CollocationExtractor().strongest(create_docs_df(spark, rows)).collect() == []
