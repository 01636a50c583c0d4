"""Tests for image features and the saved network against NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, reverse, sequence, transform

from modelyard.models.tensors import read_tensors
from modelyard.operators.images import FilterBank, pixel_matrix
from modelyard.operators.matrices import score_external
from modelyard.plans.digits.classifiers import (
    digit_saved_network_evaluation,
    digit_saved_network_scoring,
)
from modelyard.plans.digits.features import (
    NETWORK_SHAPES,
    digit_conv_features,
    digit_kernel_features,
)
from modelyard.sources.tables import read_table
from modelyard.sources.submissions import read_predictions
from tests.compare import read_pandas_table


@pytest.fixture(scope="module")
def images(small_dir):
    """Return all images, with reference features and class probabilities for those that have 784 pixels."""
    weight_rows = read_pandas_table(small_dir, "digit_net_weights").itertuples()
    tensors = {row.tensor_name: row.weights.reshape(row.dims) for row in weight_rows}
    images_pdf = (
        read_pandas_table(small_dir, "digit_images").set_index("image_id").sort_index()
    )
    valid_pdf = images_pdf[images_pdf["pixels"].map(len) == 784].copy()
    feature_maps = np.stack(valid_pdf["pixels"]).reshape(-1, 1, 28, 28) / 255 * 2 - 1
    for layer in ("conv1", "conv2"):
        filters = tensors[f"{layer}_w"]
        out_size = feature_maps.shape[-1] - 4
        conv_output = np.empty((len(feature_maps), len(filters), out_size, out_size))
        for row, column in np.ndindex(out_size, out_size):
            patch = feature_maps[:, :, row : row + 5, column : column + 5].reshape(
                len(feature_maps), -1
            )
            conv_output[:, :, row, column] = (
                patch @ filters.reshape(len(filters), -1).T + tensors[f"{layer}_b"]
            )
        feature_maps = (
            conv_output.clip(0)
            .reshape(len(feature_maps), -1, out_size // 2, 2, out_size // 2, 2)
            .max(axis=(3, 5))
        )
    features = feature_maps.reshape(len(feature_maps), -1)
    exp_logits = np.exp(features @ tensors["dense_w"].T + tensors["dense_b"])
    valid_pdf["features"], valid_pdf["probabilities"] = list(features), list(
        exp_logits / exp_logits.sum(axis=1, keepdims=True)
    )
    return images_pdf.join(valid_pdf[["features", "probabilities"]])


def test_convolution_features(spark, small_dir, images):
    result = (
        digit_conv_features(spark, small_dir).orderBy("image_id").toArrow().to_pandas()
    )
    np.testing.assert_allclose(
        np.stack(result["features"]), np.stack(images["features"].dropna()), atol=1e-5
    )


def test_saved_network_scores_every_test_image(spark, small_dir, images, out):
    result = (
        digit_saved_network_scoring(spark, small_dir, out_dir=out.root)
        .orderBy("image_id")
        .collect()
    )
    expected = images.query("is_test")
    assert [(row.image_id, row.image_no) for row in result] == list(
        zip(expected.index, range(1, len(expected) + 1))
    )
    for row, image in zip(result, expected.itertuples()):
        if len(image.pixels) != 784:
            assert row.probabilities is row.ranking is row.predicted is None
            continue
        np.testing.assert_allclose(row.probabilities, image.probabilities, rtol=1e-9)
        assert (
            row.ranking == list(np.argsort(-image.probabilities, kind="stable"))
            and row.predicted == row.ranking[0]
        )
    submission_df = read_predictions(spark, out.path("submission"))
    assert (submission_df.columns, submission_df.count()) == (
        ["ImageId", "Label"],
        len(expected),
    )


def test_saved_network_evaluation(spark, small_dir, images):
    labelled_pdf = images.query("not is_test").dropna()
    probabilities = np.stack(labelled_pdf["probabilities"])
    digits = labelled_pdf["digit"].to_numpy(int)
    is_correct = probabilities.argmax(axis=1) == digits
    loss = -np.log(
        probabilities[np.arange(len(digits)), digits].clip(1e-7, 1 - 1e-7)
    ).mean()
    result = digit_saved_network_evaluation(spark, small_dir).first()
    assert tuple(result) == pytest.approx(
        (len(digits), is_correct.sum(), is_correct.mean(), loss)
    )


def test_invalid_tensors_are_rejected(spark, small_dir):
    weights_df = read_table(spark, small_dir, "digit_net_weights")
    for invalid_df in (
        weights_df.where("tensor_name != 'dense_b'"),
        weights_df.union(weights_df),
        weights_df.withColumn("dims", reverse("dims")),
        weights_df.withColumn("weights", F.slice("weights", 1, 10)),
    ):
        with pytest.raises(ValueError):
            read_tensors(invalid_df, NETWORK_SHAPES)


def test_duplicate_images_have_bitwise_identical_features_across_partitions(spark):
    pixels = transform(
        sequence(lit(1), lit(784)), lambda i: i * (1 + col("id") % 3) % 256
    )
    features = (
        FilterBank.random([6, 10]).features(pixel_matrix(pixels)).to_column("double")
    )
    assert spark.range(0, 1001, 1, 3).select(features).distinct().count() == 3


def test_dot_products_approximate_rbf_kernel(spark, small_dir, images):
    result = (
        digit_kernel_features(spark, small_dir)
        .orderBy("image_id")
        .toArrow()
        .to_pandas()
    )

    def pairwise_squared_distances(rows):
        return (
            np.add.outer((rows * rows).sum(axis=1), (rows * rows).sum(axis=1))
            - 2 * rows @ rows.T
        )

    features = np.stack(result["features"]).astype(float)
    kernel = np.exp(
        -pairwise_squared_distances(
            np.stack(images.loc[result["image_id"], "pixels"]) / 255
        )
        / 784
    )
    assert features.shape == (images["features"].count(), 1024)
    assert np.abs(features @ features.T - kernel).max() < 0.1
    assert (
        np.isclose(
            pairwise_squared_distances(features), 2 - 2 * kernel, rtol=0.25, atol=1e-9
        ).mean()
        > 0.999
    )


def test_external_model_scores_tensors(spark):
    df = spark.range(5).select("id", array("id", lit(1), lit(2), lit(3)).alias("x"))
    scored_df = score_external(
        df, "x", [2, 2], lambda: lambda batch: batch.sum(axis=2) / 2, batch_size=2
    )
    assert dict(scored_df.select("id", "scores").collect()) == {
        key: [(key + 1) / 2, 2.5] for key in range(5)
    }
