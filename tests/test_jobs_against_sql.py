"""Tests that every job with exact results matches its SQL specification."""

from pathlib import Path

import pytest

from modelyard import plans
from modelyard.cli import discover_jobs
from tests.compare import assert_matches_sql

SQL_SPEC_FILES = sorted(Path(plans.__file__).parent.rglob("*.sql"))
parametrize_jobs = pytest.mark.parametrize(
    "file", SQL_SPEC_FILES, ids=lambda file: file.stem
)


def assert_job_matches_sql(spark, sql_file, data_dir):
    result_df = discover_jobs()[sql_file.stem](spark, data_dir)
    assert_matches_sql(
        result_df.toArrow(), sql_file.read_text(encoding="utf-8"), data_dir
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, tiny_dir, file):
    assert_job_matches_sql(spark, file, tiny_dir)


@parametrize_jobs
def test_large_table_code_path_matches_sql_on_edge_cases(
    spark, odd_dir, as_if_huge, file
):
    assert_job_matches_sql(spark, file, odd_dir)
