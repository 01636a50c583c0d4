"""Train word vectors by factorising a corpus's positive pointwise mutual information (PPMI; Levy and Goldberg, 2014).

The corpus is scanned once, with one task per partition, to count word co-occurrences. The counts form a sparse matrix
with one table row per word. Its leading singular vectors are computed by seeded randomized SVD (Halko, Martinsson and
Tropp, 2011), so only a small square matrix is ever decomposed on the driver.

Counts are integers and sums have a fixed order, so the vectors don't depend on how the corpus is partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from modelyard.operators.embeddings import broadcast_vectors, may_broadcast
from modelyard.operators.joins import Lookup
from modelyard.operators.matrices import Matrix
from modelyard.operators.partitioning import partitions_for
from modelyard.operators.vocabulary import Texts
from modelyard.storage import materialize, materialize_with_metric

WINDOW = 5
_WORDS_PER_BLOCK = 4096
# Oversample the random projection so that no leading singular vector is missed by chance.
_SVD_OVERSAMPLING = 8
# Singular values below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-5


def fit_word_vectors(
    encoded: DataFrame,
    texts: Texts,
    dim: int,
    window: int = WINDOW,
    products: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``token_id`` and ``vector`` for every word with a co-occurrence.

    ``products`` is the number of power iterations; more iterations give a more accurate factorisation.
    """
    matrix = mutual_information(count_cooccurrences(encoded, texts, window), dim)
    return factorise(matrix, texts, dim, products, seed)


def count_cooccurrences(
    encoded: DataFrame, texts: Texts, window: int = WINDOW
) -> DataFrame:
    """Return the distance-weighted count ``n`` for each ``word`` and ``context`` pair, with the smaller id first.

    Adjacent words contribute ``window``, and the weight decreases by one for each intervening word.
    """
    sentences = encoded.select(explode(array(*texts.columns.values())).alias("ids"))
    offsets = sentences.withColumn("step", explode(sequence(lit(1), lit(window))))
    context_ids = F.slice("ids", col("step") + 1, size("ids"))
    pairs = offsets.select(
        "step", inline(arrays_zip("ids", context_ids)).alias("a", "b")
    ).filter("b IS NOT NULL")
    grouped_pairs = pairs.groupBy(
        least("a", "b").alias("word"), greatest("a", "b").alias("context")
    )
    return grouped_pairs.agg(F.sum(window + 1 - col("step")).alias("n"))


def mutual_information(counts: DataFrame, dim: int) -> DataFrame:
    """Materialize the symmetric PPMI matrix: one row per ``token_id``, with sorted ``contexts`` and their ``weights``.

    The vocabulary limit bounds the row size. The partition count scales with the cost of multiplying by a matrix
    with ``dim`` columns.
    """
    pairs, n_pairs = materialize_with_metric(counts)
    transposed = pairs.filter("word != context").select("context", "word", "n")
    symmetric = pairs.withColumn("n", expr("IF(word = context, 2 * n, n)")).union(
        transposed
    )
    totals = Lookup.of(
        symmetric.groupBy("word").agg(F.sum("n").cast("double").alias("total"))
    )
    grand_total = lit(totals.table.agg(F.sum("total")).first()[0])
    for key in ("word", "context"):
        symmetric = Lookup(
            totals.table.toDF(key, f"{key}_total"), totals.is_small
        ).attach(symmetric, [key])
    pmi = log(col("n") * grand_total / (col("word_total") * col("context_total"))).cast(
        "float"
    )
    entries = symmetric.withColumn("weight", pmi).filter("weight > 0")
    by_word = entries.repartition(
        partitions_for(n_pairs * dim // 4, held=8 * n_pairs), "word"
    ).groupBy("word")
    rows = by_word.agg(
        sort_array(collect_list(struct("context", "weight"))).alias("cells")
    )
    return materialize(
        rows.selectExpr(
            "word AS token_id", "cells.context AS contexts", "cells.weight AS weights"
        )
    )


def factorise(
    matrix: DataFrame, texts: Texts, dim: int, products: int = 3, seed: int = 0
) -> DataFrame:
    """Return a symmetric matrix's top ``dim`` singular vectors, scaled by the square roots of their singular values."""
    width = dim + _SVD_OVERSAMPLING
    random_signs = f"transform(sequence(1, {width}), place -> float(signum(xxhash64(token_id, place, {seed}))))"
    factor = matrix.selectExpr("token_id", f"{random_signs} AS vector")
    for iteration in range(1, products + 1):
        product = _multiply(matrix, factor, texts, width)
        factor = _scaled_singular_vectors(
            product, width, power=0.5 if iteration == products else 0.0
        )
    return materialize(factor.withColumn("vector", F.slice("vector", 1, dim)))


def _multiply(
    matrix: DataFrame, factor: DataFrame, texts: Texts, dim: int
) -> DataFrame:
    """Materialize ``matrix @ factor``, broadcasting the factor if possible and falling back to a join otherwise."""
    if not may_broadcast(matrix.sparkSession, texts, dim):
        entries = matrix.select(
            "token_id",
            inline(arrays_zip("contexts", "weights")).alias("context", "weight"),
        )
        terms = Lookup.of(factor.toDF("context", "vector")).attach(entries, ["context"])
        scaled = array_to_vector(
            transform("vector", lambda value: value.cast("double") * col("weight"))
        )
        total = vector_to_array(Summarizer.sum(scaled), "float32")
        return materialize(terms.groupBy("token_id").agg(total.alias("vector")))
    broadcast_factor = broadcast_vectors(factor, texts, dim)

    def compute_weighted_sums(
        contexts: pa.ListArray, weights: pa.ListArray
    ) -> np.ndarray:
        id_to_row, vectors = broadcast_factor.value
        rows = (
            (ids.values.to_numpy(), values.values.to_numpy())
            for ids, values in zip(contexts, weights)
        )
        return np.array([values @ vectors[id_to_row[ids]] for ids, values in rows])

    try:
        product = Matrix([col("contexts"), col("weights")], compute_weighted_sums, dim)
        return materialize(
            matrix.select("token_id", product.to_column().alias("vector"))
        )
    finally:
        broadcast_factor.destroy()


def _scaled_singular_vectors(vectors: DataFrame, dim: int, power: float) -> DataFrame:
    """Return a tall matrix's left singular vectors, ordered by descending singular value.

    Each vector is scaled by its singular value raised to ``power``.
    """
    blocks = vectors.withColumn(
        "block", floor(col("token_id") / _WORDS_PER_BLOCK)
    ).groupBy("block")
    partials = blocks.applyInArrow(
        _gram_matrix, "block long, gram array<double>"
    ).toArrow()
    gram = (
        partials.sort_by("block")["gram"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dim, dim)
        .sum(axis=0)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    sigma = np.sqrt(eigenvalues.clip(0))
    scales = np.power(
        sigma, power - 1, out=np.zeros(dim), where=sigma > _RANK_TOLERANCE * sigma[-1]
    )
    projection = np.ascontiguousarray((eigenvectors * scales)[:, ::-1])
    projected = Matrix.of_array("vector", dim).then(lambda block: block @ projection)
    return vectors.select("token_id", projected.to_column().alias("vector"))


def _gram_matrix(block: pa.Table) -> pa.Table:
    values = block.sort_by("token_id")["vector"].combine_chunks().flatten().to_numpy()
    rows = values.astype(np.float64).reshape(len(block), -1)
    return pa.table({"block": block["block"][:1], "gram": [(rows.T @ rows).ravel()]})
