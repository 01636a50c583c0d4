"""Ingest loan exports and profile CSV files that have no schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.operators.reshaping import union_rows
from modelyard.session import run_concurrently
from modelyard.sources.csv_files import (
    HeaderMapping,
    infer_column_types,
    read_csv,
    read_csv_text,
)
from modelyard.sources.tables import SCHEMAS
from modelyard.storage import Folder

# Default mapping from loan and region CSV headers to column names.
HEADER_MAPPING = {
    "id": "loan_id",
    "use": "loan_use",
    "date": "loan_date",
    "region": "region_name",
}


def profile_csv_columns(
    spark: SparkSession, path: str, *, line_end: str = "\n"
) -> DataFrame:
    """Report the inferred type and completeness of each CSV column, based on a full scan."""
    return infer_column_types(read_csv_text(spark, path, line_end))


def ingest_loans(
    spark: SparkSession,
    loans_path: str,
    regions_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_MAPPING,
) -> DataFrame:
    """Ingest loan and lending region CSV exports into two tables for downstream jobs.

    Duplicate and empty records are preserved. Rerunning overwrites both tables. Returns their union, tagged with
    ``table_name``.
    """
    out = Folder.for_job(spark, "ingest_loans", out_dir)
    paths = {"loans": loans_path, "loan_regions": regions_path}
    # Validate both headers before overwriting either table.
    reads = [
        partial(read_csv, spark, path, SCHEMAS[name], headings=headings)
        for name, path in paths.items()
    ]
    writes = [
        partial(out.replace, f"{name}.parquet", df)
        for name, df in zip(paths, run_concurrently(spark, reads))
    ]
    written_tables = zip(paths, run_concurrently(spark, writes))
    return union_rows(
        df.select(lit(name).alias("table_name"), "*") for name, df in written_tables
    )
