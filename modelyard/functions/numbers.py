"""Numeric feature expressions. Undefined results are null, never infinity or an error."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    floor,
    lit,
    ln,
    radians,
    sin,
    try_divide,
    when,
    xxhash64,
)

from modelyard.functions import ColumnLike, as_column

EARTH_RADIUS_KM = 6371


def log_transform(column: ColumnLike, plus_one: bool = False) -> Column:
    """Compute ``ln(x)``, or ``ln(x + 1)`` if ``plus_one``. Return null if the log's argument is not positive."""
    value = as_column(column).cast("double")
    return ln(value + 1 if plus_one else value)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning null where the denominator is 0."""
    return try_divide(numerator, denominator)


def row_sum(*columns: ColumnLike) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def floor_bin(column: ColumnLike, width: float) -> Column:
    """Return the fixed-width bin index. Negative values also round down."""
    return floor(as_column(column) / width)


def scale_by(columns: Mapping[str, tuple[ColumnLike, float]]) -> dict[str, Column]:
    """Divide each column by its constant divisor and return the results keyed by output name."""
    return {
        name: as_column(column) / divisor for name, (column, divisor) in columns.items()
    }


def clip(column: ColumnLike, low: Column | float, high: Column | float) -> Column:
    """Clip values to ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def manhattan_distance(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    to_radians: bool = False,
) -> Column:
    """Sum the latitude and longitude arc lengths on a sphere with the Earth's radius.

    By default the coordinate differences are not converted to radians, so inputs in degrees give a feature about
    57 times the distance in kilometres. Set ``to_radians`` to get kilometres.
    """

    def arc_length(start: ColumnLike, end: ColumnLike) -> Column:
        angle = as_column(end) - as_column(start)
        return (
            EARTH_RADIUS_KM
            * 2
            * asin(F.abs(sin((radians(angle) if to_radians else angle) / 2)))
        )

    return arc_length(lat1, lat2) + arc_length(lon1, lon2)


def majority_vote(*votes: ColumnLike) -> Column:
    """Return 1 if more than half of the binary votes are 1, else 0."""
    return (2 * row_sum(*votes) > len(votes)).cast("int")


def seeded_hash(key: ColumnLike, seed: int, salt: str) -> Column:
    """Return a deterministic 64-bit hash of the key, for pseudorandom values that are stable across task retries.

    Different salts give independent hashes for the same seed, so whether a row is sampled is uncorrelated with
    its position in a later shuffle.
    """
    return xxhash64(lit(f"{salt}:{seed}"), as_column(key))
