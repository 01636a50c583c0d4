"""Feature extraction for 28x28 grayscale images stored as flat pixel arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import size

from modelyard.functions import ColumnLike
from modelyard.functions.arrays import MAX_PIXEL_VALUE
from modelyard.operators.matrices import Matrix

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE

# Small enough for a batch's convolution patches to fit in the CPU cache.
_IMAGES_PER_BATCH = 12


def is_complete_image(pixels: ColumnLike) -> Column:
    """Return true for images with exactly 784 pixels."""
    return size(pixels) == NUM_PIXELS


def pixel_matrix(pixels: ColumnLike, signed: bool = False) -> Matrix:
    """Scale pixel values to [0, 1], or to [-1, 1] if ``signed``."""
    raw_pixels = Matrix.of_array(pixels, NUM_PIXELS)
    return raw_pixels.then(
        lambda block: (
            block / MAX_PIXEL_VALUE * 2 - 1 if signed else block / MAX_PIXEL_VALUE
        )
    )


@dataclass(frozen=True)
class FilterBank:
    """Stages of convolution, ReLU and 2x2 max pooling with fixed filters.

    Each stage is a ``(weights, bias)`` pair: weights of shape (filters, channels, height, width) and one bias per filter.
    """

    stages: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def random(
        cls, filter_counts: Sequence[int], kernel_size: int = 5, seed: int = 0
    ) -> FilterBank:
        """Create random zero-mean filters, which respond to edges and strokes without training."""
        rng = np.random.default_rng(seed)
        stages = []
        for n_channels, n_filters in zip([1, *filter_counts], filter_counts):
            weights = rng.standard_normal(
                (n_filters, n_channels, kernel_size, kernel_size)
            ) / (kernel_size * np.sqrt(n_channels))
            stages.append(
                (
                    weights - weights.mean(axis=(1, 2, 3), keepdims=True),
                    np.zeros(n_filters),
                )
            )
        return cls(stages)

    @property
    def width(self) -> int:
        """The number of features per image."""
        map_size = IMAGE_SIZE
        for weights, _ in self.stages:
            map_size = (map_size - weights.shape[-1] + 1) // 2
        return len(self.stages[-1][1]) * map_size * map_size

    def features(self, images: Matrix) -> Matrix:
        """Return each image's final feature maps, flattened in (filter, row, column) order."""
        stages = self.stages

        def extract_features(block: np.ndarray) -> np.ndarray:
            outputs = []
            for start in range(0, len(block), _IMAGES_PER_BATCH):
                feature_maps = block[start : start + _IMAGES_PER_BATCH].reshape(
                    -1, IMAGE_SIZE, IMAGE_SIZE, 1
                )
                for weights, bias in stages:
                    feature_maps = _convolve_and_pool(feature_maps, weights, bias)
                outputs.append(
                    feature_maps.transpose(0, 3, 1, 2).reshape(len(feature_maps), -1)
                )
            return np.concatenate(outputs)

        return images.then(extract_features, self.width)


def _convolve_and_pool(
    feature_maps: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Apply convolution, ReLU and max pooling to NHWC feature maps, without kernel flipping or padding."""
    patches = sliding_window_view(feature_maps, weights.shape[2:], axis=(1, 2))
    convolved = np.tensordot(patches, weights, axes=([4, 5, 3], [2, 3, 1]))
    row_pooled = np.maximum(convolved[:, :-1:2], convolved[:, 1::2])
    return np.maximum(
        np.maximum(row_pooled[:, :, :-1:2], row_pooled[:, :, 1::2]) + bias, 0
    )
