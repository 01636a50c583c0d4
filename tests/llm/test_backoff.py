import math
from collections import Counter

import pytest

from modelyard.llm import backoff, ngrams
from modelyard.llm.backoff import NgramCounts, score_corpus
from modelyard.llm.exact_backoff import score_exactly
from modelyard.llm.jobs import score_document_perplexity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_words_of,
    prose,
    read_texts,
    sliding_windows,
    with_clashing_columns,
)


def reference_ngram_counts(texts, order):
    counts = Counter()
    for words in map(lower_words_of, texts):
        counts[()] += len(words)
        counts.update(
            ngram for n in range(1, order + 1) for ngram in sliding_windows(words, n)
        )
    return counts


def reference_score(text, counts, order, leave_one_out):
    excluded_counts = reference_ngram_counts([text] * leave_one_out, order)
    words = lower_words_of(text)

    def score(ngram):
        if not ngram:
            return 1 / (counts[()] - excluded_counts[()] + 1)
        if count := counts[ngram] - excluded_counts[ngram]:
            return count / (counts[ngram[:-1]] - excluded_counts[ngram[:-1]])
        return 0.4 * score(ngram[1:])

    return sum(
        math.log10(score(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


def reference_scores(texts, order=3):
    counts = reference_ngram_counts(texts.values(), order)
    return pytest.approx(
        {
            doc_id: reference_score(text, counts, order, True)
            for doc_id, text in texts.items()
        }
    )


def test_sample_scores_match_reference_model(spark, tiny_dir):
    assert collect_by_id(
        score_document_perplexity(spark, tiny_dir), "log10_score"
    ) == reference_scores(read_texts(tiny_dir))


def test_texts_and_ngrams_are_each_shuffled_once(spark, tiny_dir, capsys):
    scores = score_document_perplexity(spark, tiny_dir)
    scores.collect()
    scores.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan") == plan.count("explode_block") == 1
        and "hashpartitioning" not in plan
    )


def test_scores_match_hand_computed_example(spark):
    scores = score_corpus(documents(spark, [(1, "a b c"), (2, "A b d b c"), (3, "")]))
    actual = collect_by_id(scores, "n_words", "n_unknown", "log10_score", "perplexity")
    product = 1 / 5 * 1 / 1 * (0.4 * 1 / 2)
    assert actual[1] == pytest.approx((3, 0, math.log10(product), product ** (-1 / 3)))
    assert actual[2][:2] == (5, 1) and actual[3] == (0, 0, 0, None)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_non_default_orders_match_reference_across_blocks(spark, tiny_blocks, order):
    texts = {seed: prose(seed, seed, vocabulary=7) for seed in range(250)}
    assert collect_by_id(
        score_corpus(documents(spark, texts.items()), order), "log10_score"
    ) == reference_scores(texts, order)


def test_handles_edge_case_texts(odd_docs):
    result_df = score_corpus(with_clashing_columns(odd_docs, "n_words", "parcel"))
    assert collect_by_id(result_df, "log10_score") == reference_scores(
        dict(enumerate(EDGE_CASE_TEXTS))
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, no_docs):
    actual = (
        score_corpus(documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in actual] == [None, 1, 1]
    assert [row.log10_score for row in actual] == pytest.approx([math.log10(0.5)] * 3)
    assert score_corpus(no_docs).collect() == []


def test_saved_counts_score_unseen_documents(spark, out):
    corpus = [prose(200, seed, 30) for seed in range(20)]
    texts = {n: prose(50, 100 + n, 40) for n in range(9)}
    NgramCounts.fit(documents(spark, enumerate(corpus))).save(out)
    expected = {
        doc_id: reference_score(text, reference_ngram_counts(corpus, 3), 3, False)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(
        NgramCounts.load(out).score(documents(spark, texts.items())), "log10_score"
    ) == pytest.approx(expected)


def test_small_corpus_uses_full_width_hash_keys(spark):
    # The hashes of these synthetic words share their first 48 bits.
    assert collect_by_id(
        score_corpus(documents(spark, [(1, "wdklda"), (2, "qthlic")])), "n_unknown"
    ) == {1: 1, 2: 1}


def test_exact_scoring_is_unaffected_by_hash_collisions(spark, no_docs, monkeypatch):
    original_keys = backoff._keys
    monkeypatch.setattr(
        backoff,
        "_keys",
        lambda words, order: original_keys(words, order) >> 58 << 58 | 1,
    )
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                *(prose(seed, seed, vocabulary=9) for seed in range(40)),
            ]
        )
    )
    docs = with_clashing_columns(documents(spark, texts.items()), "row", "words")
    corpus = [prose(99, 0, 6)]
    assert (
        collect_by_id(score_exactly(docs), "log10_score")
        == reference_scores(texts)
        != collect_by_id(score_corpus(docs), "log10_score")
    )
    expected = {
        doc_id: reference_score(text, reference_ngram_counts(corpus, 2), 2, False)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(
        score_exactly(docs, documents(spark, enumerate(corpus)), 2), "log10_score"
    ) == pytest.approx(expected)
    assert score_exactly(no_docs).collect() == []


def test_two_stage_shuffle_bounds_task_fan_in_even_for_small_model(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(ngrams, "BLOCKS_PER_COHORT", 8)
    original_route, routes = backoff._route, []
    monkeypatch.setattr(
        backoff,
        "_route",
        lambda *args: routes.append(original_route(*args)) or routes[-1],
    )
    texts = {seed: prose(200, seed, vocabulary=30) for seed in range(250)}
    corpus = [prose(500, -1, 20)]
    docs = documents(spark, texts.items())
    counts = reference_ngram_counts(corpus, 3)
    model = NgramCounts.fit(documents(spark, enumerate(corpus)))
    expected = {
        doc_id: reference_score(text, counts, 3, False)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(model.score(docs), "log10_score") == pytest.approx(expected)
    assert collect_by_id(score_corpus(docs), "log10_score") == reference_scores(texts)

    assert routes[1].buckets == routes[2].buckets > 50 > 8 == model.buckets
    for task_groups in (
        routes[1].from_blocks.groupBy("bucket", "cohort"),
        routes[1].to_buckets().groupBy("bucket"),
    ):
        assert task_groups.count().filter("count > 8").isEmpty()
