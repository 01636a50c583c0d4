"""Tests that samples and splits have exact sizes, are unbiased, and don't depend on partitioning."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from modelyard.operators import sampling
from modelyard.plans.clicks.features import click_balanced_features, click_chunk_sample
from modelyard.plans.comments.features import comment_random_split
from modelyard.plans.digits.features import digit_shuffled_batches
from modelyard.plans.trips.features import trip_fixed_size_sample
from tests.compare import read_pandas_table


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def assert_uniform_sample(sample, population):
    """Assert that each decile of the population is sampled roughly in proportion to its size."""
    for decile in np.array_split(np.sort(population), 10):
        expected = len(sample) * len(decile) / len(population)
        assert abs(pd.Series(decile).isin(sample).sum() - expected) <= 5 * math.sqrt(
            expected
        )


def assert_uncorrelated(x, y):
    assert abs(
        np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]
    ) < 5 / math.sqrt(len(x))


@pytest.mark.parametrize("size", [0, 1, 3333, 10_000])
def test_sample_n_is_exact_and_independent_of_partitioning(spark, any_size, size):
    sampled_ids = ids(sampling.sample_n(spark.range(10_000), size, "id", seed=1))
    assert len(sampled_ids) == size
    assert sampled_ids == ids(
        sampling.sample_n(spark.range(9999, -1, -1, 3), size, "id", seed=1)
    )


def test_sample_n_varies_by_seed_and_rejects_oversized_sample(spark):
    assert ids(sampling.sample_n(spark.range(99), 9, "id", 1)) != ids(
        sampling.sample_n(spark.range(99), 9, "id", 2)
    )
    with pytest.raises(ValueError, match="can't draw 6 of 5"):
        sampling.sample_n(spark.range(5), 6, "id")


def test_sample_fraction_rounds_half_to_even(spark):
    df = spark.range(650).withColumn(
        "team", when(col("id") < 50, 0).when(col("id") < 300, 1).otherwise(2)
    )
    sample_df = sampling.sample_fraction(df, 0.01, "id", by=["team"])
    assert dict(sample_df.groupBy("team").count().collect()) == {1: 2, 2: 4}
    assert sampling.sample_fraction(df, 0.01, "id").count() == 6


@pytest.mark.parametrize(("positives", "kept"), [(0, 0), (2, 8), (9, 20)])
def test_downsampling_treats_null_labels_as_negatives(spark, positives, kept):
    label = when(col("id") < positives, 1).when(col("id") < 12, 0)
    sample_df, class_sizes = sampling.downsample_negatives(
        spark.range(20).withColumn("label", label), "label", "id"
    )
    assert (sample_df.count(), sample_df.where("label = 1").count()) == (
        kept,
        positives,
    )
    assert class_sizes == {
        "n_positive": positives,
        "n_other": 20 - positives,
        "n_drawn": kept - positives,
    }


@pytest.mark.parametrize("rows", [3, 17])
def test_folds_are_contiguous_with_larger_folds_first(spark, rows):
    folds = [
        row.fold
        for row in sampling.assign_folds(spark.range(rows), 5, "id")
        .orderBy("id")
        .collect()
    ]
    assert folds == [
        fold
        for fold, indices in enumerate(np.array_split(range(rows), 5))
        for _ in indices
    ]


def test_tail_split_and_batch_assignment(spark):
    df = spark.range(0, 70, 7)
    assert ids(df.where(sampling.tail_split_expr(df, 0.25, "id") == "valid")) == [
        49,
        56,
        63,
    ]
    batches = sampling.assign_batches(df, 4, "id", drop_last=True).orderBy("id")
    assert [row.batch_no for row in batches.collect()] == [0] * 4 + [1] * 4 + [None] * 2


def test_click_balanced_features(spark, small_dir, out):
    result = (
        click_balanced_features(spark, small_dir, out_dir=out.root)
        .toPandas()
        .set_index("click_id")
    )
    train = (
        read_pandas_table(small_dir, "ad_clicks")
        .query("not is_test")
        .set_index("click_id")
    )
    is_positive = train["is_attributed"] == 1
    sample = train.loc[result.index]
    assert result["label"].value_counts().to_dict() == {
        1: is_positive.sum(),
        0: 3 * is_positive.sum(),
    }
    assert tuple(out.read("class_sizes").first())[:2] == (
        is_positive.sum(),
        (~is_positive).sum(),
    )
    assert sorted(result["row_no"]) == list(range(len(result)))
    assert_uniform_sample(result.query("label == 0").index, train.index[~is_positive])
    assert_uncorrelated(result["row_no"], result["label"])
    assert_uncorrelated(result["row_no"], result.index)
    assert list(result["channels_on_ip"]) == list(
        sample.groupby("ip")["channel"].transform("count")
    )
    assert list(result["hod"]) == list(sample["click_time"].dt.hour)
    for name in ("app", "device", "os", "channel"):
        assert list(result[name]) == list(
            sample[name].where(sample[name].map(sample[name].value_counts()) >= 2, -1)
        )


def test_chunk_sample_is_proportional_and_uniform(spark, small_dir):
    result = click_chunk_sample(spark, small_dir, chunk_rows=5000).toPandas()
    train_ids = np.sort(
        read_pandas_table(small_dir, "ad_clicks").query("not is_test")["click_id"]
    )
    assert list(result["chunk_no"]) == list(
        np.searchsorted(train_ids, result["click_id"]) // 5000
    )
    assert list(np.bincount(result["chunk_no"])) == [
        round(n / 100) for n in np.bincount(np.arange(len(train_ids)) // 5000)
    ]
    assert_uniform_sample(result["click_id"], train_ids)


def test_trip_sample_and_comment_split(spark, small_dir):
    trip_ids = read_pandas_table(small_dir, "taxi_trips").query("not is_test")[
        "trip_id"
    ]
    sampled_ids = trip_fixed_size_sample(spark, small_dir).toPandas()["trip_id"]
    assert sampled_ids.nunique() == len(sampled_ids) == len(trip_ids) // 2
    assert_uniform_sample(sampled_ids, trip_ids)
    with pytest.raises(ValueError):
        trip_fixed_size_sample(spark, small_dir, size=len(trip_ids) + 1)
    n = len(read_pandas_table(small_dir, "forum_comments").query("not is_test"))
    split_sizes = dict(
        comment_random_split(spark, small_dir).groupBy("split").count().collect()
    )
    assert split_sizes == {"fit": 95 * n // 100, "valid": n - 95 * n // 100}


def test_each_epoch_is_shuffled_independently(spark, small_dir):
    result = digit_shuffled_batches(spark, small_dir).toPandas()
    permutations = result.pivot(index="image_id", columns="pass_no", values="row_no")
    assert (
        sorted(permutations[0])
        == sorted(permutations[1])
        == list(range(len(permutations)))
    )
    assert list(result["batch_no"]) == list(result["row_no"] // 128)
    assert_uncorrelated(permutations[0], permutations[1])
    assert_uncorrelated(permutations[1], permutations.index)


@pytest.mark.parametrize("size", [1, 7, 5000])
def test_repartition_into_batches_follows_key_order_and_colocates_batches(
    spark, any_size, size
):
    df = (
        spark.range(3000)
        .selectExpr("id AS place", "id * id * 9 - 70000 AS key")
        .repartition(3)
    )
    batched = (
        sampling.repartition_into_batches(df, size, "key")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert list(batched["row_no"]) == list(batched["place"]) and len(batched) == 3000
    assert list(batched["batch_no"]) == list(batched["place"] // size)
    assert batched.groupby("batch_no")["task"].nunique().max() == 1
    assert batched.groupby("batch_range").size().max() <= size + 3000 / 128
