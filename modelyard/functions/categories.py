"""Stateless categorical encodings that do not need to be fitted to the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from modelyard.functions import ColumnLike, as_column

UNKNOWN = -1


def _map_values(value: Column, mapping: Mapping[Any, Any], default: Column) -> Column:
    result = default
    for old, new in reversed(list(mapping.items())):
        result = when(value.eqNullSafe(old), lit(new)).otherwise(result)
    return result


def replace_values(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Replace exact matches and leave other values unchanged. ``None`` is allowed as a mapping key or value."""
    return _map_values(as_column(column), mapping, as_column(column))


def encode_fixed(
    column: ColumnLike, codes: Mapping[Any, int], null_code: int | None = None
) -> Column:
    """Encode values with a fixed mapping. Nulls become ``null_code`` and unmapped values become null."""
    return _map_values(as_column(column), {**codes, None: null_code}, lit(None)).cast(
        "int"
    )


def presence_flag(column: ColumnLike) -> Column:
    """Return 1 if the value is not null, else 0."""
    return as_column(column).isNotNull().cast("int")


def indicator(column: ColumnLike, value: Any) -> Column:
    """Return 1 if the column equals ``value``, else 0. The result is never null."""
    return as_column(column).eqNullSafe(value).cast("int")


def is_distinct_from(column: ColumnLike, value: Any) -> Column:
    """Test null-safe inequality. Unlike ``!=``, null differs from any non-null value, so filters keep null rows."""
    return ~as_column(column).eqNullSafe(value)


def one_hot_columns(name: str, levels: Sequence[Any]) -> dict[str, Column]:
    """Return one indicator column per level, named ``<name>_<level>``. Unlisted values encode as all zeros."""
    return {f"{name}_{level}": indicator(name, level) for level in levels}


def fill_unknown(column: ColumnLike) -> Column:
    """Fill nulls with -1, since models do not accept missing inputs."""
    return coalesce(as_column(column), lit(UNKNOWN))
