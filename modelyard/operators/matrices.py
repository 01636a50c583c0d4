"""Dense per-row vectors, computed with NumPy on Arrow batches.

Spark SQL has no matrix multiplication. A :class:`Matrix` defines the transforms from a row's columns to its vector
and runs them together in the task that holds the row, so wide intermediate vectors are never serialized to the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from modelyard.functions import ColumnLike, as_column

BlockTransform = Callable[[np.ndarray], np.ndarray]

# Transforms always receive this many rows, padded if necessary. BLAS then sums in the same order for every row, so
# identical rows give bitwise-identical results regardless of the other rows in their block.
BLOCK_ROWS = 192
# Spark sizes batches by their input, but a few token IDs can expand to thousands of values. Wide vectors are therefore
# computed and returned in chunks of roughly this many elements.
_CELLS_PER_CHUNK = 1 << 19
_WIDE_MATRIX_THRESHOLD = 64

_NUMPY_TYPES = {"float": np.float32, "double": np.float64, "int": np.int32}


@dataclass(frozen=True)
class Matrix:
    """One vector of length ``width`` per row. ``read`` converts the inputs to a block, then ``steps`` transform it."""

    inputs: Sequence[Column]
    read: Callable[..., np.ndarray]
    width: int
    steps: Sequence[BlockTransform] = ()

    @classmethod
    def of_columns(cls, columns: Sequence[ColumnLike]) -> Matrix:
        """Build a matrix from scalar columns. Nulls become NaN."""

        def read_block(*arrays: pa.Array) -> np.ndarray:
            return np.column_stack(
                [array.to_numpy(zero_copy_only=False) for array in arrays]
            )

        return cls(
            [as_column(column).cast("double") for column in columns],
            read_block,
            len(columns),
        )

    @classmethod
    def of_array(cls, column: ColumnLike, width: int) -> Matrix:
        """Build a matrix from an array column. Null or wrong-length arrays become rows of NaN."""

        def read_block(arrays: pa.ListArray) -> np.ndarray:
            valid_mask = arrays.value_lengths().fill_null(-1).to_numpy() == width
            block = np.full((len(arrays), width), np.nan)
            valid_arrays = arrays if valid_mask.all() else arrays.filter(valid_mask)
            block[valid_mask] = (
                valid_arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            )
            return block

        return cls([as_column(column)], read_block, width)

    def then(self, step: BlockTransform, width: int | None = None) -> Matrix:
        """Append a transform that maps each row of a block independently to a vector of length ``width``."""
        return replace(self, steps=[*self.steps, step], width=width or self.width)

    def evaluator(self, element_type: str) -> Callable[..., np.ndarray]:
        """Return an executor-side function that computes all vectors from the input Arrow arrays."""
        read_block = self.read
        steps = self.steps
        width = self.width
        dtype = _NUMPY_TYPES[element_type]

        def evaluate(*arrays: pa.Array) -> np.ndarray:
            result = np.empty((len(arrays[0]), width), dtype)
            for start in range(0, len(result), BLOCK_ROWS):
                block = read_block(
                    *(array.slice(start, BLOCK_ROWS) for array in arrays)
                )
                n_rows = len(block)
                if steps and n_rows < BLOCK_ROWS:
                    block = np.pad(block, [(0, BLOCK_ROWS - n_rows), (0, 0)])
                for step in steps:
                    block = step(block)
                result[start : start + n_rows] = block[:n_rows]
            return result

        return evaluate

    def to_column(self, element_type: str = "float") -> Column:
        """Return the vectors as an array column of ``float``, ``double`` or ``int``."""
        evaluate = self.evaluator(element_type)
        width = self.width

        def evaluate_batch(*arrays: pa.Array) -> pa.Array:
            values = evaluate(*arrays).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, width, dtype=np.int32), values
            )

        def evaluate_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for arrays in iter_chunks(
                    batch if isinstance(batch, tuple) else [batch], width
                ):
                    yield evaluate_batch(*arrays)

        return arrow_udf(
            evaluate_chunks if width > _WIDE_MATRIX_THRESHOLD else evaluate_batch,
            f"array<{element_type}>",
        )(*self.inputs)


def iter_chunks(arrays: Sequence[pa.Array], width: int) -> Iterator[list[pa.Array]]:
    """Split an input batch into block-aligned chunks whose output vectors of length ``width`` take a few megabytes."""
    chunk_rows = BLOCK_ROWS * max(1, _CELLS_PER_CHUNK // (BLOCK_ROWS * width))
    for start in range(0, len(arrays[0]), chunk_rows):
        yield [array.slice(start, chunk_rows) for array in arrays]


def score_external(
    df: DataFrame,
    column: str,
    shape: Sequence[int],
    load_model: Callable[[], BlockTransform],
    batch_size: int = 1024,
) -> DataFrame:
    """Add ``scores`` from a model of any framework, given an array column with one tensor per row.

    ``load_model`` is called once per worker. It returns a function that maps a batch of tensors of the given
    ``shape`` to one score vector per tensor.
    """
    predict_udf = predict_batch_udf(
        load_model,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[list(shape)],
    )
    return df.withColumn("scores", predict_udf(column))
