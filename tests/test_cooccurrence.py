"""Tests for co-occurrence word vectors against a NumPy reference implementation."""

import numpy as np
import pytest

from modelyard.operators.cooccurrence import (
    count_cooccurrences,
    fit_word_vectors,
    mutual_information,
)
from modelyard.operators.vocabulary import Texts
from modelyard.storage import materialize

VOCAB_SIZE = 40
TEXTS = Texts(
    "id",
    {"a": "ids1", "b": "ids2"},
    filler="none",
    num_words=VOCAB_SIZE + 1,
    length=9,
    is_later=None,
)


@pytest.fixture(scope="module")
def sentences():
    """Generate sentences that each use one of four topics, where a token's topic is its ID modulo 4."""
    rng = np.random.default_rng(0)
    sampled_ids = [
        4 * rng.integers(10, size=rng.integers(9)) + n % 7 % 4 for n in range(900)
    ]
    return [*(ids.tolist() for ids in sampled_ids), [VOCAB_SIZE], []]


@pytest.fixture(scope="module")
def encoded(spark, sentences):
    rows = list(zip(sentences[::2], sentences[1::2]))
    return materialize(spark.createDataFrame(rows, "ids1 array<int>, ids2 array<int>"))


def reference_ppmi_matrix(sentences, window=5):
    counts = np.zeros((VOCAB_SIZE, VOCAB_SIZE))
    for ids in sentences:
        for offset in range(1, window + 1):
            np.add.at(
                counts,
                (np.array(ids[:-offset], int), np.array(ids[offset:], int)),
                window + 1 - offset,
            )
    counts += counts.T
    return np.log(
        np.maximum(
            counts * counts.sum() / np.outer(counts.sum(axis=0), counts.sum(axis=0)), 1
        )
    )


def as_array(vectors):
    return np.array([row.vector for row in vectors.orderBy("token_id").collect()])


def test_vectors_match_truncated_svd_of_ppmi_matrix(sentences, encoded, any_size):
    vectors = as_array(fit_word_vectors(encoded, TEXTS, dim=4, products=4))
    u, singular_values, _ = np.linalg.svd(reference_ppmi_matrix(sentences))
    np.testing.assert_allclose(
        vectors @ vectors.T, u[:, :4] * singular_values[:4] @ u[:, :4].T, atol=0.02
    )


def test_vectors_are_deterministic_even_when_dim_exceeds_vocab_size(sentences, encoded):
    first, second = (
        as_array(fit_word_vectors(df, TEXTS, dim=64))
        for df in (encoded, encoded.repartition(5))
    )
    np.testing.assert_array_equal(first, second)
    singular_values = np.linalg.svd(reference_ppmi_matrix(sentences), compute_uv=False)
    np.testing.assert_allclose(
        np.square(first).sum(axis=0), np.pad(singular_values, (0, 24)), atol=1e-3
    )


def test_partition_count_grows_with_pair_count(spark):
    def count_partitions(n_pairs):
        counts = spark.range(n_pairs).selectExpr(
            "int(id div 300) AS word", "int(id % 5000) AS context", "1L AS n"
        )
        return mutual_information(counts, dim=256).rdd.getNumPartitions()

    assert (
        count_partitions(1000) < count_partitions(200_000) < count_partitions(600_000)
    )


def test_words_without_cooccurrences_get_no_vector(encoded):
    isolated_df = encoded.filter(f"ids1 = array({VOCAB_SIZE})")
    assert (
        count_cooccurrences(isolated_df, TEXTS).count()
        == fit_word_vectors(isolated_df, TEXTS, dim=4).count()
        == 0
    )
