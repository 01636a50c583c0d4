"""Categorical encoders that are fitted on training data and can be applied to any DataFrame.

Fitted mappings remain DataFrames because they can have as many entries as the data has distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from modelyard.functions.categories import UNKNOWN, fill_unknown
from modelyard.operators.frequencies import value_counts
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import add_rank


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_count: int = 2
) -> DataFrame:
    """Return ``column_name``, ``value`` and count ``n`` for values that occur at least ``min_count`` times."""
    return value_counts(df, columns).filter(col("n") >= min_count)


def distinct_values(
    df: DataFrame, columns: Sequence[str], keep_null_columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``value_counts``, but also count nulls in ``keep_null_columns``."""
    values = df.unpivot([], list(columns), "column_name", "value")
    filtered = values.filter(
        col("value").isNotNull() | col("column_name").isin(*keep_null_columns)
    )
    return filtered.groupBy("column_name", "value").agg(count("*").alias("n"))


@dataclass(frozen=True)
class FrequentCodes:
    """Integer codes that are frequent in the training data. All other codes map to -1."""

    entries: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], min_count: int = 2
    ) -> FrequentCodes:
        return cls(Lookup.of(frequent_values(df, columns, min_count)))

    @classmethod
    def from_table(cls, table: DataFrame) -> FrequentCodes:
        """Restore the codes from a stored :attr:`table`."""
        return cls(Lookup.of(table.selectExpr("column_name", "code AS value", "n")))

    @property
    def table(self) -> DataFrame:
        """The frequent codes, with columns ``column_name``, ``code`` and ``n`` (count)."""
        return self.entries.table.selectExpr("column_name", "value AS code", "n")

    def collapse_rare(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace rare, unseen and null codes with -1."""
        for name in columns:
            lookup = _build_column_lookup(self.entries, name, "value", f"_kept_{name}")
            df = (
                lookup.attach(df, [name])
                .withColumn(name, fill_unknown(f"_kept_{name}"))
                .drop(f"_kept_{name}")
            )
        return df


@dataclass(frozen=True)
class Dictionary:
    """Ordinal encoder that assigns consecutive codes to each column's sorted distinct training values, nulls first."""

    entries: Lookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        keep_null_columns: Sequence[str] = (),
        first_code: int = 0,
    ) -> Dictionary:
        values = distinct_values(df, columns, keep_null_columns)
        return cls(
            Lookup.of(
                add_rank(
                    values, ["value"], ["column_name"], start=first_code, output="code"
                )
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Dictionary:
        """Restore the dictionaries from a stored :attr:`table`."""
        return cls(
            Lookup.of(
                table.selectExpr(
                    "dictionary AS column_name", "value_text AS value", "n", "code"
                )
            )
        )

    @property
    def table(self) -> DataFrame:
        """The mappings, with columns ``dictionary`` (source column), ``code``, ``value_text`` and ``n`` (count)."""
        return self.entries.table.selectExpr(
            "column_name AS dictionary", "code", "value AS value_text", "n"
        )

    def encode(
        self, df: DataFrame, column: str, output: str, unknown: int = UNKNOWN
    ) -> DataFrame:
        """Encode ``column`` into ``output``, using ``unknown`` for values not seen during training."""
        encoded = _build_column_lookup(self.entries, column, "code", output).attach(
            df, [column], null_matches=True
        )
        return encoded.withColumn(output, coalesce(output, lit(unknown)))


def _build_column_lookup(
    entries: Lookup, column: str, result: str, output: str
) -> Lookup:
    """Build a lookup of one column's entries, with that column as the join key."""
    projection = [col("value").alias(column), col(result).alias(output)]
    return entries.part(
        lambda table: table.filter(col("column_name") == column).select(*projection)
    )
