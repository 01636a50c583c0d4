"""Tests that bucketed row numbering and running aggregates match the results of a global sort."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.operators.ordering import (
    add_row_number,
    head,
    id_order,
    running_min,
    running_sum,
    value_order,
)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(0)
    ids = np.unique(
        np.concatenate(
            [rng.integers(-(2**63), 2**63 - 1, 500), np.arange(-40_000, 40_000, 40)]
        )
    )
    columns = {
        "id": ids,
        "team": rng.choice(["hot", "hot", "hot", "a", "b"], len(ids)),
        "name": [f"{row_id % 977}-é-{row_id}" for row_id in ids],
        "amount": rng.integers(0, 1000, len(ids)),
    }
    return pd.DataFrame(columns).sample(frac=1, random_state=0)


@pytest.mark.parametrize("key", ["id", "name"])
@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers(spark, frame, any_size, key, by):
    result = (
        add_row_number(spark.createDataFrame(frame), key, by, start=1, total="size")
        .toPandas()
        .sort_values(key)
    )
    groups = result.groupby(by or (lambda _: 0))
    assert len(result) == len(frame) and list(result) == [*frame, "row_no", "size"]
    assert list(result["row_no"]) == list(groups.cumcount() + 1)
    assert list(result["size"]) == list(groups[key].transform("size"))


def test_running_sum_and_minimum(spark, frame):
    df = running_min(
        spark.createDataFrame(frame), "amount", id_order("id"), ["team"], "lowest"
    )
    result = (
        running_sum(df, "amount", id_order("id"), ["team"]).toPandas().sort_values("id")
    )
    amounts = result.groupby("team")["amount"]
    assert list(result["lowest"]) == list(amounts.cummin())
    assert list(result["sum_before"]) == list(amounts.cumsum() - result["amount"])


def test_skewed_group_is_split_into_small_buckets(spark, frame, as_if_huge):
    df = spark.createDataFrame(frame)
    bucketed_df = value_order(df, ["name"], ["team"]).add_tiers(df, ["bucket"])
    assert (
        bucketed_df.groupBy("team", "bucket").count().agg(F.max("count")).first()[0]
        < len(frame) / 10
    )


@pytest.mark.parametrize(
    ("key", "n"), [("id", 300), ("id", 0), ("id", 10**6), ("name", 7)]
)
def test_head(spark, frame, key, n):
    assert [
        row[key] for row in head(spark.createDataFrame(frame), n, key).collect()
    ] == sorted(frame[key])[:n]
