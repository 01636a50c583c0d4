"""Stupid backoff on raw n-grams instead of their hashes, for when hash collisions are unacceptable.

N-grams are plain rows here, so this shuffles several times as much data as ``backoff`` does. The scores are the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log10,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from modelyard.llm.backoff import BACKOFF, add_perplexity
from modelyard.llm.corpus import select_id_and_text
from modelyard.operators.joins import Lookup
from modelyard.storage import materialize_with_metric


def score_exactly(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = BACKOFF,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score like ``NgramCounts.score`` with counts from ``corpus``, or ``score_corpus`` if None, edge cases included."""
    tokenized_docs, total_words = _words(docs, key, text)
    tokenized_corpus, total_words = (
        (tokenized_docs, total_words) if corpus is None else _words(corpus, key, text)
    )
    counts = Lookup.of(_explode_ngrams(tokenized_corpus, order).groupBy("gram").count())
    leave_one_out = int(corpus is None)

    occurrences = (
        _explode_ngrams(tokenized_docs, order)
        .groupBy("row", "n", "gram")
        .agg(collect_list("end").alias("ends"))
    )
    adjusted_count = (coalesce("count", lit(0)) - leave_one_out * size("ends")).alias(
        "seen"
    )
    matched = (
        counts.attach(occurrences, ["gram"])
        .select("row", "n", adjusted_count, explode("ends").alias("end"))
        .filter("seen > 0")
    )
    # Each n-gram supplies the numerator for its last word and the context count for the next word.
    roles = matched.selectExpr(
        "row", "n", "seen", "stack(2, end, true, end + 1, false) AS (end, is_evidence)"
    )
    longest_match = F.max(when(col("is_evidence"), struct("n", "seen"))).alias(
        "longest"
    )
    context_counts = map_from_entries(
        collect_list(when(~col("is_evidence"), struct("n", "seen")))
    )
    word_stats = (
        roles.groupBy("row", "end")
        .agg(longest_match, context_counts.alias("contexts"))
        .filter("longest IS NOT NULL")
    )
    doc_stats = (
        word_stats.select("row", "contexts", "longest.*")
        .groupBy("row")
        .agg(
            F.sum(
                log10(col("seen") / coalesce(col("contexts")[col("n") - 1], lit(1)))
            ).alias("logs"),
            count("*").alias("n_known"),
            count_if(col("n") == 1).alias("n_alone"),
            F.sum("n").alias("n_matched"),
        )
    )

    joined = (
        tokenized_docs.drop("words")
        .join(doc_stats, "row", "left")
        .fillna(0, doc_stats.columns[1:])
    )
    n_words = col("n_words")
    n_corpus_words = total_words - leave_one_out * col("n_words")
    n_unknown = n_words - col("n_known")
    n_possible = sum(greatest(n_words - n, lit(0)) for n in range(order))
    unigram_log_norm = col("n_alone") * log10(
        greatest(n_corpus_words, lit(1))
    ) + n_unknown * log10(n_corpus_words + 1)
    score = (
        col("logs")
        - unigram_log_norm
        + (n_possible - col("n_matched")) * log10(lit(backoff))
    )
    return add_perplexity(
        joined.select(
            "doc_id", n_words, n_unknown.alias("n_unknown"), score.alias("log10_score")
        )
    )


def _words(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """Split documents into words. Return the materialized rows, each with a unique id, and the total word count."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    new_columns = {
        "words": array_remove(split(lowercased, r"[ \t-\r]+"), ""),
        "row": monotonically_increasing_id(),
    }
    tokenized_docs = (
        select_id_and_text(docs, key, text).withColumns(new_columns).drop("text")
    )
    return materialize_with_metric(
        tokenized_docs.withColumn("n_words", size("words").cast("long")),
        F.sum("n_words"),
    )


def _explode_ngrams(tokenized_docs: DataFrame, order: int) -> DataFrame:
    """Return one row per ``gram``, with its length ``n`` and the position of its last word."""

    def shift_words(offset: int) -> Column:
        return F.slice("words", offset + 1, size("words")).alias(f"word{offset}")

    windows = tokenized_docs.select(
        "row",
        posexplode(arrays_zip(*map(shift_words, range(order)))).alias(
            "start", "window"
        ),
    )
    words = array_compact(array(*(f"window.word{offset}" for offset in range(order))))
    ngrams = windows.withColumn("words", words).withColumn(
        "n", explode(sequence(lit(1), size("words")))
    )
    return ngrams.selectExpr(
        "row",
        "n",
        "start + n - 1 AS end",
        "array_join(slice(words, 1, n), ' ') AS gram",
    )
