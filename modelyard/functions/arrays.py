"""Column expressions for pixel arrays, id sequences and class probabilities."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from modelyard.functions import ColumnLike, as_column

MAX_PIXEL_VALUE = 255
PADDING_ID = 0


def scale_pixels(column: ColumnLike, signed: bool = False) -> Column:
    """Scale greyscale values to floats in [0, 1], or in [-1, 1] if ``signed``."""

    def scale(pixel: Column) -> Column:
        return (
            pixel / MAX_PIXEL_VALUE * 2 - 1 if signed else pixel / MAX_PIXEL_VALUE
        ).cast("float")

    return transform(column, scale)


def reshape_image(column: ColumnLike, height: int, width: int) -> Column:
    """Reshape a flat, row-major array into ``height`` rows.

    Pass a materialized column, because the expression is evaluated once per image row.
    """
    return array(*(F.slice(column, row * width + 1, width) for row in range(height)))


def one_hot_array(column: ColumnLike, num_classes: int) -> Column:
    """One-hot encode a zero-based class label. Out-of-range labels return null."""
    label = as_column(column)
    indicators = array(*((label == index).cast("int") for index in range(num_classes)))
    return when(label.between(0, num_classes - 1), indicators)


def pad_sequences(column: ColumnLike, length: int) -> Column:
    """Keep the last ``length`` ids, left-padding shorter sequences with zeros."""
    return F.slice(
        concat(array_repeat(lit(PADDING_ID), length), as_column(column)),
        -length,
        length,
    )


def rank_classes(column: ColumnLike) -> Column:
    """Return class indices sorted by descending probability, breaking ties by lowest index."""
    entries = transform(
        column,
        lambda value, index: struct((-value).alias("cost"), index.alias("place")),
    )
    return sort_array(entries)["place"]


def argmax(column: ColumnLike) -> Column:
    """Return the zero-based index of the first maximum."""
    return (array_position(column, array_max(column)) - 1).cast("int")


def class_probability(column: ColumnLike, index: int = 1) -> Column:
    """Extract a class probability from a Spark ML vector. Classes unseen in training return 0."""
    return coalesce(get(vector_to_array(as_column(column)), index), lit(0.0))
