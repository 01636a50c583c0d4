import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg, col

from modelyard.llm import arrays
from modelyard.llm.jobs import evaluate_document_quality
from modelyard.llm.quality import (
    DEFAULT_RULES,
    RuleCascade,
    TextMetrics,
    QualityRule,
    find_first_failed_rule,
    order_by_rejection_per_cost,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    documents,
    prose,
    sliding_windows,
    with_clashing_columns,
    split_words,
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 5)
    window_counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_quality_flags(text):
    """Return whether the text fails either of the two base rules, and whether it passes all rules."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = plain_counts(text)
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    n_uppercase, n_digits = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[0-9]")
    )
    base_failed = n_words < 10 or 5 * n_repeat_words > n_words
    other_failures = [
        2 * n_dup_lines > n_lines,
        10 * n_symbols > n_words,
        2 * max(n_uppercase, n_digits) > n_chars,
    ]
    return (
        base_failed,
        not (base_failed or any(other_failures))
        and 2 * n_words <= n_chars <= 20 * n_words,
    )


def test_sample_metrics_and_flags_match_reference(spark, small_dir, sample_texts):
    quality_df = evaluate_document_quality(spark, small_dir).cache()
    assert collect_by_id(quality_df, *COUNTS) == {
        doc_id: plain_counts(text) for doc_id, text in sample_texts.items()
    }
    assert collect_by_id(quality_df, "base_failed", "kept") == {
        key: reference_quality_flags(text) for key, text in sample_texts.items()
    }
    assert (
        quality_df.filter("base_failed").count()
        > 0
        == quality_df.filter("base_failed AND kept").count()
    )
    labelled_df = quality_df.join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    ).filter("NOT base_failed")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_handles_edge_case_texts(odd_docs):
    quality_df = RuleCascade.fit(odd_docs).apply(
        with_clashing_columns(odd_docs, "KEPT", "n_words"), report=COUNTS
    )
    assert collect_by_id(quality_df, *COUNTS) == dict(
        enumerate(map(plain_counts, EDGE_CASE_TEXTS))
    )
    passed = collect_by_id(quality_df, "kept")
    assert not passed[0] and not passed[1] and passed[len(EDGE_CASE_TEXTS) - 1]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, no_docs):
    docs = documents(spark, [(None, prose(30, 0)), (1, "short"), (1, "short")])
    quality_df = RuleCascade(DEFAULT_RULES).apply(docs)
    assert collect_multiset(quality_df, "doc_id", "rejected_by") == {
        (None, None): 1,
        (1, "few_words"): 2,
    }
    cascade = RuleCascade.fit(no_docs)
    assert (
        tuple(cascade.rules) == DEFAULT_RULES and cascade.apply(no_docs).collect() == []
    )


def test_each_rule_rejects_matching_low_quality_text():
    # Synthetic texts, deliberately corrupted for this test.
    texts_by_rule = {
        "few_words": "far too short",
        "repeated_phrases": "buy it now or never " * 9,
        "repeated_lines": "".join(
            f"menu\nhome\n{prose(9, seed)}\n" for seed in range(9)
        ),
        "many_symbols": prose(30, 0).replace(" ", " | "),
        "odd_word_length": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "mostly_capitals": prose(30, 0).upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1030))),
    }
    metrics = TextMetrics(
        arrays.to_binary_array(pa.array([*texts_by_rule.values(), prose(30, 0)]))
    )
    *rule_indices, clean_index = find_first_failed_rule(DEFAULT_RULES, metrics)
    assert [DEFAULT_RULES[i].name for i in rule_indices] == list(
        texts_by_rule
    ) and clean_index == len(DEFAULT_RULES)


def test_later_rules_skip_rejected_texts():
    seen = []

    def spy(metrics):
        seen.extend(metrics.texts.to_pylist())
        return np.zeros(len(metrics.texts), bool)

    rules = [QualityRule("single", lambda m: m.n_words == 1), QualityRule("watch", spy)]
    assert list(
        find_first_failed_rule(
            rules, TextMetrics(arrays.to_binary_array(pa.array(["a", "b c", "d"])))
        )
    ) == [0, 2, 0]
    assert seen == [b"b c"]


def test_rule_ordering_counts_only_marginal_rejections():
    outcomes = {0b011: 50, 0b100: 10, 0b000: 40}
    assert order_by_rejection_per_cost(outcomes, [2.0, 1.0, 1.0]) == [1, 2, 0]
    assert order_by_rejection_per_cost(outcomes, [20.0, 10.0, 1.0]) == [2, 1, 0]


def test_fit_orders_rules_by_cost_and_selectivity(spark):
    def slow_predicate(metrics):
        sum(range(2_000_000))
        return metrics.n_words % 4 == 1

    rules = [
        QualityRule("idle", lambda m: m.n_words < 0),
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda m: m.n_words % 4 == 0),
    ]
    docs = documents(spark, [(size, prose(size, size)) for size in range(100)])
    assert [rule.name for rule in RuleCascade.fit(docs, rules).rules] == [
        "quick",
        "slow",
        "idle",
    ]
