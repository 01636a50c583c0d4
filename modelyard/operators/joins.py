"""Joins between a large table and a lookup table with one row per key.

The lookup table's estimated size determines the join strategy. Small tables use a broadcast join, which is unaffected
by skew. Large tables use a shuffle join in which each skewed key is salted in proportion to its share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)

from modelyard.functions import quoted
from modelyard.session import broadcast_bytes, shuffle_partitions
from modelyard.storage import materialize, materialize_with_metric

# Skewed keys are detected from a sample. Sampling affects only the partitioning, never the join result.
_SKEW_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Lookup:
    """A materialized table with at most one row per key, and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        row_size_sql = " + ".join(
            _estimated_size_sql(quoted(field.name), field.dataType)
            for field in df.schema
        )
        table, size_bytes = materialize_with_metric(
            df, expr(f"sum(16L + {row_size_sql})")
        )
        return cls(table, size_bytes <= broadcast_bytes(df.sparkSession))

    def part(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Filter or project the lookup. A large table's size is re-estimated, as the result may be broadcastable."""
        return (
            replace(self, table=transform(self.table))
            if self.is_small
            else Lookup.of(transform(self.table))
        )

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if small, else a merge hint. Use when the join keys are not skewed."""
        return self.table.hint("broadcast" if self.is_small else "merge")

    def attach(
        self, df: DataFrame, on: Sequence[str], null_matches: bool = False
    ) -> DataFrame:
        """Left join ``df`` to the lookup table. Null join keys match only if ``null_matches`` is set."""
        if self.is_small:
            return _left_join(df, self.hinted(), on, null_matches)
        salt_counts = broadcast(_get_skewed_key_salts(df, on))
        left, right = (
            _left_join(side, salt_counts, on, True).fillna({"_n_salts": 1})
            for side in (df, self.table)
        )
        # Hashing the partition ID also spreads exact duplicates, and the ID is stable across task retries.
        left = left.withColumn(
            "_salt", pmod(xxhash64(spark_partition_id(), *df.columns), "_n_salts")
        )
        right = right.withColumn(
            "_salt", explode(sequence(lit(0), col("_n_salts") - 1))
        )
        joined_df = _left_join(
            left.drop("_n_salts"),
            right.drop("_n_salts").hint("merge"),
            [*on, "_salt"],
            null_matches,
        )
        return joined_df.drop("_salt")


def add_group_count(
    df: DataFrame, keys: Sequence[str], column: str, output: str
) -> DataFrame:
    """Add an ``output`` column with the non-null count of ``column`` in each row's group."""
    counts_df = df.groupBy(*keys).agg(count(column).alias(output))
    return Lookup.of(counts_df).attach(df, keys)


def update_columns_by_key(
    target_df: DataFrame, updates_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Update ``target_df`` from ``updates_df`` by key, never by position. The join key must be unique in both.

    All target rows are preserved, and existing values are kept where the update is missing or null.
    """
    update_cols = [name for name in updates_df.columns if name not in join_keys]
    aliases = {
        name: f"_given_{name}" for name in update_cols if name in target_df.columns
    }
    joined_df = target_df.join(
        updates_df.withColumnsRenamed(aliases), list(join_keys), "left"
    )
    return joined_df.withColumns(
        {name: coalesce(alias, name) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def _left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], null_matches: bool
) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in on}
    operator = "<=>" if null_matches else "="
    condition = expr(
        " AND ".join(
            f"{quoted(name)} {operator} {quoted(alias)}"
            for name, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _get_skewed_key_salts(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return salt counts for keys that would fill over half a shuffle partition (at most 2 * partitions keys)."""
    counts_df = (
        df.select(*on)
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(*on)
        .agg(count("*").alias("_rows"))
    )
    counts_df, sample_size = materialize_with_metric(counts_df, F.sum("_rows"))
    n_salts = ceil(
        col("_rows") * (2 * shuffle_partitions(df.sparkSession) / max(sample_size, 1))
    )
    return materialize(
        counts_df.select(*on, n_salts.alias("_n_salts")).filter("_n_salts > 1")
    )


def _estimated_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's size within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({value_sql})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_size = f"8L * array_size({value_sql})"
    elif isinstance(data_type, (ArrayType, MapType, StructType, UserDefinedType)):
        payload_size = f"octet_length(CAST({value_sql} AS string))"
    else:
        return "8"
    return f"8L + coalesce({payload_size}, 0)"
