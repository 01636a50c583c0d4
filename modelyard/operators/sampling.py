"""Exact-size sampling, splitting, fold assignment and batching.

Randomness is derived from a seeded hash of each row's unique key, so results are independent of input ordering
and partitioning, and stay the same when partitions are recomputed after an executor failure.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    col,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from modelyard.functions.categories import is_distinct_from
from modelyard.functions.numbers import seeded_hash
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import (
    BucketedOrder,
    add_row_number,
    bucket_count,
    order_from_boundaries,
    choose_order,
    random_order,
    running_sum,
)
from modelyard.session import single_task_rows
from modelyard.storage import materialize

FIT, VALID, TEST = "fit", "valid", "test"
BATCH_KEYS = ("batch_range", "batch_no")

_HISTOGRAM_BITS = 10


class ExactSample(NamedTuple):
    """A filter predicate that selects exactly ``size`` out of ``population`` rows."""

    chosen: Column
    size: int
    population: int


def plan_exact_sample(
    df: DataFrame,
    size: int | Callable[[int], int],
    key: str,
    seed: int = 0,
    purpose: str = "sample",
) -> ExactSample:
    """Build a predicate that samples exactly ``size`` rows without replacement.

    ``size`` may be a function of the row count. The rows with the smallest hashes are selected. The cutoff hash
    is found by refining histograms that read only the key column, so the full table is only filtered, never
    shuffled or sorted.
    """
    key_hash = seeded_hash(key, seed, purpose)
    sort_key = struct(key_hash.alias("ticket"), col(key).alias("key"))
    shift = 64 - _HISTOGRAM_BITS
    histogram = _count_by_hash_prefix(df, key_hash, shift)
    population = sum(count for _, count in histogram)
    size = size(population) if callable(size) else size
    if not 0 <= size <= population:
        raise ValueError(f"can't draw {size} of {population} rows")
    if size in (0, population):
        return ExactSample(lit(size > 0), size, population)

    cutoff_rank = size
    while True:
        for prefix, count in histogram:
            if cutoff_rank <= count:
                break
            cutoff_rank -= count
        candidates = df.filter(shiftright(key_hash, shift) == prefix)
        if (
            count <= max(single_task_rows(df.sparkSession), 1)
            or shift < _HISTOGRAM_BITS
        ):
            break
        shift -= _HISTOGRAM_BITS
        histogram = _count_by_hash_prefix(candidates, key_hash, shift)
    cutoff_row = (
        candidates.select(sort_key.alias("entry"))
        .orderBy("entry")
        .offset(cutoff_rank - 1)
        .first()
        .entry
    )
    cutoff = struct(
        lit(cutoff_row.ticket).cast("long").alias("ticket"),
        lit(cutoff_row.key).alias("key"),
    )
    return ExactSample(
        sort_key <= cutoff.cast(df.select(sort_key).schema[0].dataType),
        size,
        population,
    )


def sample_n(
    df: DataFrame, size: int | Callable[[int], int], key: str, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of exactly ``size`` rows. Raises ``ValueError`` if ``df`` has fewer."""
    return df.filter(plan_exact_sample(df, size, key, seed).chosen)


def sample_fraction(
    df: DataFrame, fraction: float, key: str, seed: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Sample an exact fraction of the table or of each group, rounding the sample size half to even."""
    if not by:
        return sample_n(
            df,
            lambda row_count: round(row_count * _to_exact_fraction(fraction)),
            key,
            seed,
        )
    order = random_order(df, key, seed, "sample")
    numbered = add_row_number(df, order, by, output="_place", total="_rows")
    return numbered.filter(col("_place") < _sample_size(col("_rows"), fraction)).drop(
        "_place", "_rows"
    )


def sample_chunks(
    df: DataFrame, fraction: float, chunk_rows: int, key: str, seed: int = 0
) -> DataFrame:
    """Split the table into chunks in key order, numbered by ``chunk_no``, and sample ``fraction`` of each.

    Numbering and sampling use only the key column. The sampled keys are then joined back to the full rows.
    """
    return df.join(
        Lookup.of(sample_chunk_keys(df, fraction, chunk_rows, key, seed)).hinted(), key
    )


def sample_chunk_keys(
    df: DataFrame, fraction: float, chunk_rows: int, key: str, seed: int = 0
) -> DataFrame:
    """Return the key and ``chunk_no`` of each row sampled by :func:`sample_chunks`."""
    numbered = add_row_number(df.select(key), key, output="_row", total="_rows")
    chunks = numbered.withColumn("chunk_no", _integer_divide(col("_row"), chunk_rows))
    chunk_size = least(col("_rows") - col("chunk_no") * chunk_rows, lit(chunk_rows))
    rank = row_number().over(
        Window.partitionBy("chunk_no").orderBy(seeded_hash(key, seed, "sample"), key)
    )
    # A constant rank limit lets Spark discard most unsampled rows before the shuffle by chunk.
    candidates = chunks.withColumn("_place", rank).filter(
        col("_place") <= round(chunk_rows * _to_exact_fraction(fraction))
    )
    return candidates.filter(col("_place") <= _sample_size(chunk_size, fraction)).drop(
        "_row", "_rows", "_place"
    )


def downsample_negatives(
    df: DataFrame, label: str, key: str, ratio: int = 3, seed: int = 0
) -> tuple[DataFrame, dict[str, int]]:
    """Keep all positives (label 1) and sample ``ratio`` negatives per positive, or all if there are fewer.

    Also returns both class sizes before downsampling and the number of negatives sampled.
    """
    is_negative = is_distinct_from(label, 1)
    n_positive = df.filter(col(label) == 1).count()
    negative_sample = plan_exact_sample(
        df.filter(is_negative),
        lambda row_count: min(row_count, ratio * n_positive),
        key,
        seed,
        "balance",
    )
    class_sizes = {
        "n_positive": n_positive,
        "n_other": negative_sample.population,
        "n_drawn": negative_sample.size,
    }
    return df.filter(~is_negative | negative_sample.chosen), class_sizes


def shuffle_rows(
    df: DataFrame, key: str, seed: int = 0, purpose: str = "shuffle"
) -> DataFrame:
    """Add ``row_no``, a consecutive zero-based row number in random order."""
    return add_row_number(df, random_order(df, key, seed, purpose))


def random_split_expr(
    df: DataFrame, fit_size: float | Callable[[int], int], key: str, seed: int = 0
) -> Column:
    """Return an expression that assigns an exact number of random rows to ``'fit'`` and the rest to ``'valid'``.

    If ``fit_size`` is a fraction, the resulting row count is rounded down.
    """
    size = (
        fit_size
        if callable(fit_size)
        else lambda row_count: math.floor(row_count * _to_exact_fraction(fit_size))
    )
    return when(plan_exact_sample(df, size, key, seed, "split").chosen, FIT).otherwise(
        VALID
    )


def split_random(
    df: DataFrame, fit_size: float | Callable[[int], int], key: str, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column computed by :func:`random_split_expr`."""
    return df.withColumn("split", random_split_expr(df, fit_size, key, seed))


def split_tail(df: DataFrame, valid_fraction: float, order_by: str) -> DataFrame:
    """Hold out the last rows in sort order. Adds ``row_no``, ``split`` and ``n_fit``, the number of fit rows."""
    fit_fraction = 1 - _to_exact_fraction(valid_fraction)
    numbered = add_row_number(df, order_by, total="_rows")
    with_fit_count = numbered.withColumn(
        "n_fit",
        _integer_divide(
            col("_rows") * fit_fraction.numerator, fit_fraction.denominator
        ),
    )
    return with_fit_count.withColumn(
        "split", when(col("row_no") < col("n_fit"), FIT).otherwise(VALID)
    ).drop("_rows")


def tail_split_expr(df: DataFrame, valid_fraction: float, order_by: str) -> Column:
    """Express :func:`split_tail` as a comparison with a boundary key, to avoid shuffling wide rows."""
    valid_keys = split_tail(df.select(order_by), valid_fraction, order_by).filter(
        col("split") == VALID
    )
    boundary = valid_keys.agg(F.min(order_by)).first()[0]
    return when(col(order_by) >= lit(boundary), VALID).otherwise(FIT)


def assign_folds(
    df: DataFrame, folds: int, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``fold``, splitting each ``by`` group into contiguous folds.

    Fold sizes within a group differ by at most one row, with the larger folds first.
    """
    numbered = add_row_number(df, order_by, by, output="_row", total="_rows")
    row_no = col("_row")
    base_size = _integer_divide(col("_rows"), folds)
    n_large_folds = col("_rows") % folds
    fold = when(
        row_no < n_large_folds * (base_size + 1), _integer_divide(row_no, base_size + 1)
    ).otherwise(_integer_divide(row_no - n_large_folds, base_size))
    return numbered.withColumn("fold", fold.cast("int")).drop("_row", "_rows")


def fold_expr(df: DataFrame, folds: int, order_by: str, label: str) -> Column:
    """Express :func:`assign_folds` as comparisons with boundary keys, to avoid shuffling wide rows.

    Folds are stratified by ``label``, which should have low cardinality.
    """
    assignments = assign_folds(
        materialize(df.select(order_by, label)), folds, order_by, [label]
    )
    boundaries = (
        assignments.filter("fold > 0")
        .groupBy(label, "fold")
        .agg(F.min(order_by))
        .collect()
    )
    conditions = (
        (col(label) == value) & (col(order_by) >= boundary)
        for value, _, boundary in boundaries
    )
    return sum((condition.cast("int") for condition in conditions), lit(0))


def batch_number(
    row_no: Column, batch_size: int, row_count: Column | None = None
) -> Column:
    """Map a zero-based row number to its batch. If ``row_count`` is given, an incomplete last batch maps to null."""
    batch_no = _integer_divide(row_no, batch_size)
    return (
        batch_no
        if row_count is None
        else when(batch_no < _integer_divide(row_count, batch_size), batch_no)
    )


def assign_batches(
    df: DataFrame,
    batch_size: int,
    order_by: str | BucketedOrder,
    drop_last: bool = False,
) -> DataFrame:
    """Add ``row_no`` and ``batch_no``. With ``drop_last``, ``batch_no`` is null in an incomplete last batch."""
    numbered = add_row_number(df, order_by, total="_rows")
    batch_no = batch_number(
        col("row_no"), batch_size, col("_rows") if drop_last else None
    )
    return numbered.withColumn("batch_no", batch_no).drop("_rows")


def repartition_into_batches(
    df: DataFrame, batch_size: int, order_by: str
) -> DataFrame:
    """Assign batches like :func:`assign_batches`, colocating each batch with a single shuffle of the full rows.

    Only the keys are numbered at first, to find range boundaries aligned with batches. Downstream windows or
    aggregations by ``BATCH_KEYS`` need no further shuffle.
    """
    keys = df.select(order_by)
    range_size = batch_size * max(
        1, math.ceil(keys.count() / batch_size / bucket_count(df))
    )
    contains_boundary = f"({{high}} - 1) div {range_size} * {range_size} >= {{low}}"
    numbered = running_sum(
        keys, lit(1), choose_order(keys, order_by), wanted=contains_boundary
    )
    ranges = order_from_boundaries(
        numbered.filter(f"sum_before > 0 AND sum_before % {range_size} = 0"), [order_by]
    )
    offset = row_number().over(Window.partitionBy("batch_range").orderBy(order_by)) - 1
    partitioned = ranges.add_tiers(df, ["batch_range"]).withColumn(
        "row_no", col("batch_range").cast("long") * range_size + offset
    )
    return partitioned.withColumn("batch_no", batch_number(col("row_no"), batch_size))


def _count_by_hash_prefix(
    df: DataFrame, key_hash: Column, shift: int
) -> list[tuple[int, int]]:
    """Count rows per hash prefix. Collects at most 1,024 pairs, as all hashes in ``df`` share their higher bits."""
    return sorted(map(tuple, df.groupBy(shiftright(key_hash, shift)).count().collect()))


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float to a rational to avoid floating-point error, so that 0.95 of 20 rows is exactly 19."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"{fraction} is not a fraction between 0 and 1")
    return Fraction(fraction).limit_denominator(1_000_000)


def _sample_size(row_count: Column, fraction: float) -> Column:
    exact_fraction = _to_exact_fraction(fraction)
    return bround(row_count * exact_fraction.numerator / exact_fraction.denominator)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))
