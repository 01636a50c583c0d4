"""Tests for operations whose output rows are much wider than their input rows."""

import numpy as np
from modelyard.operators.matrices import Matrix


def test_wide_vectors_are_computed_in_bounded_batches(spark, monkeypatch):
    original_evaluator = Matrix.evaluator

    def make_bounded_evaluator(matrix, element):
        evaluate = original_evaluator(matrix, element)
        return lambda *arrays: evaluate(*arrays) * (len(arrays[0]) <= 500)

    monkeypatch.setattr(Matrix, "evaluator", make_bounded_evaluator)
    for columns in (["id"], ["id", "id"]):
        wide_matrix = Matrix.of_columns(columns).then(
            lambda block: block[:, :1] + np.arange(1200), 1200
        )
        last_elements = (
            spark.range(0, 1000, 1, 1)
            .select("id", wide_matrix.to_column()[1199])
            .collect()
        )
        assert [tuple(row) for row in last_elements] == [
            (i, i + 1199) for i in range(1000)
        ]
