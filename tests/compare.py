"""Helpers for comparing results against DuckDB, and reference implementations of the metrics."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from modelyard.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result, ignoring row order and floating-point rounding."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    scalars = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalars, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_column_equal(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_column_equal(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_column_equal(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    actual_values, expected_values = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        tolerance = 1e-9 if actual.type == pa.float64() else 2e-7
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=tolerance, atol=1e-10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def auc(labels, scores) -> float:
    """Compute ROC AUC, the fraction of correctly ranked positive-negative pairs, using average ranks for ties."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def tree_depths(ensemble) -> list[int]:
    """Compute the depth of each tree in an ensemble's first forest from its stored nodes."""
    max_depths = []
    for trees in ensemble.forests[0]:
        node_depths = {}
        for node in trees.nodes.orderBy("tree", "node").collect():
            if node.node == 0:
                node_depths, max_depths = {0: 0}, [*max_depths, 0]
            max_depths[-1] = max(max_depths[-1], node_depths[node.node])
            node_depths |= dict.fromkeys(
                [node.left, node.right], node_depths[node.node] + 1
            )
    return max_depths
