"""Ingest passenger CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.csv_files import HeaderMapping, read_train_and_test
from modelyard.sources.tables import SCHEMAS
from modelyard.storage import Folder

# Default mapping from passenger CSV headers to column names.
HEADER_MAPPING = {
    "PassengerId": "passenger_id",
    "Survived": "survived",
    "Pclass": "pclass",
    "Name": "full_name",
    "Sex": "sex",
    "Age": "age",
    "SibSp": "sibsp",
    "Parch": "parch",
    "Ticket": "ticket",
    "Fare": "fare",
    "Cabin": "cabin",
    "Embarked": "embarked",
}


def ingest_passengers(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_MAPPING,
    line_end: str = "\n",
) -> DataFrame:
    """Ingest passenger CSV files for downstream jobs, matching columns by header. Rerunning overwrites the table."""
    df = read_train_and_test(
        spark,
        train_path,
        test_path,
        SCHEMAS["passengers"],
        ["survived"],
        line_end,
        headings,
    )
    return Folder.for_job(spark, "ingest_passengers", out_dir).replace(
        "passengers.parquet", df
    )
