"""Ingest question pair CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.csv_files import HeaderMapping, read_train_and_test
from modelyard.sources.tables import SCHEMAS
from modelyard.storage import Folder

# The ID header is usually "id" in training files and "test_id" in test files and templates.
HEADER_MAPPING = {"id": "pair_id", "test_id": "pair_id"}


def ingest_pairs(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_MAPPING,
    line_end: str = "\n",
) -> DataFrame:
    """Ingest question pair CSV files unmodified into a table for downstream jobs. Rerunning overwrites it."""
    schema = SCHEMAS["question_pairs"]
    df = read_train_and_test(
        spark, train_path, test_path, schema, ["is_duplicate"], line_end, headings
    )
    return Folder.for_job(spark, "ingest_pairs", out_dir).replace(
        "question_pairs.parquet", df
    )
