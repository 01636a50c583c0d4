"""Tests that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from modelyard.operators.joins import Lookup, add_group_count, update_columns_by_key
from modelyard.session import BROADCAST_BYTES


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    join_key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 60_000, 1, 16).withColumn("key", join_key)


def test_lookup_join_handles_skewed_and_null_keys(spark, skewed, any_size):
    lookup_df = spark.createDataFrame(
        [(-1, "hot"), (None, "missing"), (4, "cold")], "key long, word string"
    )
    counts_df = (
        Lookup.of(lookup_df)
        .attach(skewed, ["key"], null_matches=True)
        .groupBy("word")
        .count()
    )
    assert dict(counts_df.collect()) == {
        "hot": 20_000,
        "missing": 20_000,
        "cold": 1,
        None: 19_999,
    }
    counts_df = Lookup.of(lookup_df).attach(skewed, ["key"]).groupBy("word").count()
    assert dict(counts_df.collect()) == {"hot": 20_000, "cold": 1, None: 39_999}


def test_hot_keys_are_distributed_across_partitions(spark, skewed, as_if_huge):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_pdf = (
            add_group_count(skewed, ["key"], "id", "n")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert joined_pdf["task"].value_counts().max() < len(joined_pdf) / 3
    assert joined_pdf["n"].fillna(0).value_counts().to_dict() == {
        20_000: 20_000,
        1: 20_000,
        0: 20_000,
    }


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    spark.conf.set(BROADCAST_BYTES, "10000")
    try:
        assert Lookup.of(spark.range(100)).is_small
        assert Lookup.of(spark.range(0)).is_small
        assert not Lookup.of(
            spark.range(2).withColumn("text", repeat(lit("x"), 6000))
        ).is_small
        assert not Lookup.of(
            spark.range(2).withColumn("vector", array_repeat(lit(0.5), 1000))
        ).is_small
    finally:
        spark.conf.unset(BROADCAST_BYTES)


def test_update_by_key_preserves_template_rows_and_ignores_null_updates(spark):
    template_df = spark.createDataFrame(
        [(1, 0.5), (2, 0.5), (3, 0.5)], "id long, score double"
    )
    updates_df = spark.createDataFrame(
        [(3, 0.9), (2, None), (4, 0.1)], "id long, score double"
    )
    assert dict(update_columns_by_key(template_df, updates_df, ["id"]).collect()) == {
        1: 0.5,
        2: 0.5,
        3: 0.9,
    }
