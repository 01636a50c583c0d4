"""Tests for the physical plan properties that determine how a job scales."""

import re

import pytest

from modelyard.cli import discover_jobs
from modelyard.operators.frequencies import top_values
from modelyard.operators.sampling import sample_chunk_keys
from modelyard.plans.clicks.features import read_clicks


def final_plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        "click_features",
        "click_calendar_features",
        "click_chunk_sample",
        "passenger_features",
        "loan_derived_columns",
        "trip_features",
        "trip_date_codes",
        "trip_fixed_size_sample",
        "comment_random_split",
    ],
)
def test_row_level_jobs_scan_once_without_shuffle_or_python_udfs(spark, tiny_dir, job):
    plan = final_plan(discover_jobs()[job](spark, tiny_dir))
    assert (
        "ShuffleQueryStage" not in plan
        and "Python" not in plan
        and plan.count("FileScan") == 1
    )


def test_counts_and_totals_share_one_pruned_scan(spark, tiny_dir):
    (scan,) = re.findall(
        "FileScan.*",
        final_plan(discover_jobs()["click_dominant_values"](spark, tiny_dir)),
    )
    assert "EqualTo(is_test,true)" in scan and "click_time" not in scan


def test_shares_by_outcome_reuse_materialized_counts(spark, tiny_dir):
    assert "FileScan" not in final_plan(
        discover_jobs()["click_shares_by_outcome"](spark, tiny_dir)
    )


def test_file_prefix_pushes_down_max_id_predicate(spark, small_dir):
    assert "LessThanOrEqual(click_id," in final_plan(
        discover_jobs()["click_file_prefix"](spark, small_dir, rows=10)
    )


def test_chunk_sampling_reads_only_id_column(spark, tiny_dir):
    plan = final_plan(
        sample_chunk_keys(read_clicks(spark, tiny_dir), 0.01, 1000, "click_id")
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {"struct<click_id:bigint>"}


def test_large_top_n_is_ranked_in_range_buckets(spark, as_if_huge):
    top_df = top_values(spark.range(3000), ["id"], 1500)
    assert sorted(map(tuple, top_df.select("value", "place").collect())) == [
        (n, n + 1) for n in range(1500)
    ]
    assert re.search(r"hashpartitioning\(column_name#\d+, _tier0", final_plan(top_df))


def test_batch_normalize_uses_single_shuffle(spark, small_dir):
    plan = final_plan(discover_jobs()["click_batch_normalize"](spark, small_dir))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(batch_range"]
