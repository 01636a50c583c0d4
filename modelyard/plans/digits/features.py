"""Feature preparation for handwritten digit images."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct

from modelyard.functions.arrays import one_hot_array, reshape_image, scale_pixels
from modelyard.models.kernels import rbf_features
from modelyard.models.tensors import read_tensors
from modelyard.operators.images import (
    NUM_PIXELS,
    IMAGE_SIZE,
    FilterBank,
    is_complete_image,
    pixel_matrix,
)
from modelyard.operators.ordering import add_row_number, random_order
from modelyard.operators.sampling import batch_number
from modelyard.sources.tables import read_table, train_rows

NUM_CLASSES = 10

# Expected tensor shapes of the saved network. Convolution weights are laid out as (filter, input channel, row, column).
NETWORK_SHAPES = {
    "conv1_w": (20, 1, 5, 5),
    "conv1_b": (20,),
    "conv2_w": (50, 20, 5, 5),
    "conv2_b": (50,),
    "dense_w": (10, 800),
    "dense_b": (10,),
}


def read_images(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "digit_images", spread)


def is_labelled() -> Column:
    """Return a predicate that matches training images with a valid digit label."""
    return ~col("is_test") & col("digit").between(0, NUM_CLASSES - 1)


def read_network(spark: SparkSession, data_dir: str) -> dict[str, np.ndarray]:
    """Read the saved network's tensors and validate their shapes."""
    return read_tensors(
        read_table(spark, data_dir, "digit_net_weights"), NETWORK_SHAPES
    )


def build_filter_bank(tensors: Mapping[str, np.ndarray]) -> FilterBank:
    return FilterBank(
        [(tensors[f"{stage}_w"], tensors[f"{stage}_b"]) for stage in ("conv1", "conv2")]
    )


def digit_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete images to network inputs: a scaled pixel grid, signed pixels and a one-hot label."""
    images = read_images(spark, data_dir, spread=True).filter(
        is_complete_image("pixels")
    )
    return images.withColumn("shades", scale_pixels("pixels")).select(
        "image_id",
        reshape_image("shades", IMAGE_SIZE, IMAGE_SIZE).alias("grid"),
        scale_pixels("pixels", signed=True).alias("signed_pixels"),
        one_hot_array("digit", NUM_CLASSES).alias("one_hot"),
    )


def digit_conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 800 features from each complete image with the saved network's two convolution stages."""
    features = build_filter_bank(read_network(spark, data_dir)).features(
        pixel_matrix("pixels", signed=True)
    )
    images = read_images(spark, data_dir, spread=True).filter(
        is_complete_image("pixels")
    )
    return images.select("image_id", features.to_column().alias("features"))


def digit_kernel_features(
    spark: SparkSession, data_dir: str, *, dim: int = 1024, seed: int = 0
) -> DataFrame:
    """Map complete images to random features that let a linear model approximate an RBF kernel model on the pixels."""
    features = rbf_features(pixel_matrix("pixels"), 1 / NUM_PIXELS, dim, seed)
    images = read_images(spark, data_dir, spread=True).filter(
        is_complete_image("pixels")
    )
    return images.select("image_id", features.to_column().alias("features"))


def digit_shuffled_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    passes: int = 2,
    batch_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Randomly reorder the training images for each epoch and assign them to mini-batches."""
    pass_no = explode(lit(list(range(passes)))).alias("pass_no")
    epoch_images = train_rows(read_images(spark, data_dir)).select(pass_no, "image_id")
    sort_key = random_order(epoch_images, struct("pass_no", "image_id"), seed)
    return add_row_number(epoch_images, sort_key, ["pass_no"]).withColumn(
        "batch_no", batch_number(col("row_no"), batch_size)
    )
