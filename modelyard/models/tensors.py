"""Convert named tensors to and from table rows, the format used to save and exchange neural networks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

TENSOR_SCHEMA = "tensor_name string, dims array<int>, weights array<double>"


def tensors_to_rows(tensors: Mapping[str, ArrayLike]) -> list[dict]:
    """Serialize each tensor to one row, flattening its values in row-major order."""
    return [
        {
            "tensor_name": name,
            "dims": list(np.shape(tensor)),
            "weights": np.ravel(tensor).astype(np.float64),
        }
        for name, tensor in tensors.items()
    ]


def rows_to_tensors(rows: Iterable[Mapping]) -> dict[str, np.ndarray]:
    return {row["tensor_name"]: np.reshape(row["weights"], row["dims"]) for row in rows}


def read_tensors(
    df: DataFrame, shapes: Mapping[str, Sequence[int] | None]
) -> dict[str, np.ndarray]:
    """Read and validate the tensors named in ``shapes``.

    Raises ``ValueError`` if a tensor is missing, duplicated or incomplete, or differs from its expected shape, if any.
    """
    rows = df.filter(col("tensor_name").isin(*shapes)).take(len(shapes) + 1)
    if sorted(row.tensor_name for row in rows) != sorted(shapes):
        raise ValueError(f"expected one row for each of the tensors {sorted(shapes)}")
    for row in rows:
        shape = list(shapes[row.tensor_name] or row.dims)
        if (
            row.dims != shape
            or len(row.weights) != math.prod(shape)
            or None in row.weights
        ):
            raise ValueError(
                f"{row.tensor_name} must have shape {shape}: got {row.dims}, {len(row.weights)} values"
            )
    return rows_to_tensors(rows)
