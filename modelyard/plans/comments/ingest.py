"""Ingest comment CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.comments.features import LABELS
from modelyard.sources.csv_files import HeaderMapping, read_train_and_test
from modelyard.sources.tables import SCHEMAS
from modelyard.storage import Folder

# Comment files and submission templates usually name the ID column "id".
HEADER_ALIASES = {"id": "comment_id"}


def ingest_comments(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_ALIASES,
    line_end: str = "\n",
) -> DataFrame:
    """Load multiline comment CSV files into the table used by downstream jobs, leaving the text unchanged."""
    comments = read_train_and_test(
        spark,
        train_path,
        test_path,
        SCHEMAS["forum_comments"],
        LABELS,
        line_end,
        headings,
    )
    return Folder.for_job(spark, "ingest_comments", out_dir).replace(
        "forum_comments.parquet", comments
    )
