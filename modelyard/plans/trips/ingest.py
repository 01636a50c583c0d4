"""Ingestion of taxi trip CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.trips.features import (
    TRAIN_ONLY_COLUMNS,
    add_features,
    has_all_features,
)
from modelyard.sources.csv_files import HeaderMapping, read_train_and_test
from modelyard.sources.tables import SCHEMAS
from modelyard.storage import Folder

# Source files usually name the trip ID column "id".
HEADER_MAPPING = {"id": "trip_id"}


def ingest_trips(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_MAPPING,
    line_end: str = "\n",
) -> DataFrame:
    """Load trip CSV files into the table used by downstream jobs, flagging trips with all features as ``usable``.

    Timestamps are kept as raw strings. Rerunning the job overwrites the table.
    """
    trips = read_train_and_test(
        spark,
        train_path,
        test_path,
        SCHEMAS["taxi_trips"],
        TRAIN_ONLY_COLUMNS,
        line_end,
        headings,
    )
    flagged_df = add_features(trips).select(*trips.columns, has_all_features())
    return Folder.for_job(spark, "ingest_trips", out_dir).replace(
        "taxi_trips.parquet", flagged_df
    )
