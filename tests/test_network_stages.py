"""Tests for neural networks as Spark ML pipeline stages and for versioned model publishing."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from modelyard.models.network_stages import PIPELINE_DIR, ImageFilters
from modelyard.models.persistence import load_model, publish_model
from modelyard.operators.images import FilterBank
from modelyard.plans.clicks.conversion import click_conversion_network
from modelyard.plans.clicks.features import read_clicks
from modelyard.plans.digits.classifiers import (
    TWO_EPOCH_SCHEDULE,
    digit_network_scoring,
    digit_network_training,
)
from modelyard.plans.digits.features import read_images
from modelyard.storage import Folder


def test_publish_model_is_atomic(spark, out, monkeypatch):
    old_bank, new_bank = (FilterBank.random([2, 3], seed=seed) for seed in (0, 1))

    def publish(bank):
        publish_model(
            PipelineModel([ImageFilters(bank, inputCol="pixels")]), out, spark.range(3)
        )

    def fail_write(*_):
        raise OSError("stopped by the test")

    publish(old_bank)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Folder, "write_json", fail_write)
        publish(new_bank)
    np.testing.assert_equal(load_model(out).stages[0].state.stages, old_bank.stages)
    publish(new_bank)
    np.testing.assert_equal(load_model(out).stages[0].state.stages, new_bank.stages)


def test_click_pipeline_scores_raw_clicks_with_null_categories(spark, tiny_dir, out):
    expected = click_conversion_network(spark, tiny_dir, out_dir=out.root, iterations=2)
    clicks_df = read_clicks(spark, tiny_dir).where(
        "device IS NULL OR os IS NULL OR channel IS NULL"
    )
    scored_df = load_model(out.child(f"model/{PIPELINE_DIR}")).transform(clicks_df)
    actual = set(scored_df.selectExpr("click_id", "float(probability[1])").collect())
    assert actual and actual < set(expected.select("click_id", "probability").collect())


def test_digit_pipeline_scores_without_training_images_or_seed(
    spark, tiny_dir, out, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        digit_network_scoring(spark, tiny_dir, out.path("model"))
    schedule = replace(TWO_EPOCH_SCHEDULE, epochs=1, iterations=2, seed=7)
    training_result = digit_network_training(
        spark, tiny_dir, model_dir=out.path("model"), schedule=schedule
    )
    out.write("digit_images.parquet", read_images(spark, tiny_dir).where("is_test"))
    monkeypatch.delattr(FilterBank, "random")

    actual = (
        digit_network_scoring(spark, out.root, out.path("model"))
        .orderBy("image_id")
        .toPandas()
    )
    expected = training_result.where("is_test").orderBy("image_id").toPandas()
    assert actual[["image_id", "predicted"]].equals(expected[["image_id", "predicted"]])
    np.testing.assert_allclose(
        np.stack(actual["probabilities"]), np.stack(expected["probabilities"])
    )
