"""Exploratory report on passenger demographics and survival."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.numbers import floor_bin
from modelyard.operators.distributions import Distribution
from modelyard.operators.frequencies import value_counts_by_subset, scatter_counts
from modelyard.operators.profiles import describe, numeric_columns, table_info
from modelyard.operators.reports import Section, profile_report
from modelyard.plans.passengers.features import AGE_BIN_WIDTH, read_passengers
from modelyard.session import run_concurrently
from modelyard.sources.tables import train_rows
from modelyard.storage import Folder


def passenger_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write an exploratory report and return survivor and death counts by outcome, class, port and age bin."""
    passengers = train_rows(read_passengers(spark, data_dir)).drop("is_test")
    sections = {
        "counts": Section(
            _counts_by_outcome, ["age"], ["survived", "pclass", "embarked"]
        ),
        "summaries": Section(describe, numeric_columns(passengers)),
        "age_density": Section(_age_density, ["age"], ["pclass"]),
        "age_by_outcome": Section(
            partial(scatter_counts, x="survived", y="age", y_width=1),
            ["age"],
            ["survived"],
        ),
    }
    out = Folder.for_job(spark, "passenger_report", out_dir)
    writes = [
        partial(profile_report, passengers, sections, out),
        partial(out.write, "columns", table_info(passengers)),
    ]
    return run_concurrently(spark, writes)[0]["counts"]


def _age_density(passengers: DataFrame, points: int = 100) -> DataFrame:
    return (
        Distribution.of(passengers, ["age"], ["pclass"]).kde(points).drop("column_name")
    )


def _counts_by_outcome(passengers: DataFrame) -> DataFrame:
    dimensions = {name: col(name) for name in ("survived", "pclass", "embarked")}
    dimensions["age_band"] = floor_bin("age", AGE_BIN_WIDTH) * AGE_BIN_WIDTH
    outcomes = {"n_survived": col("survived") == 1, "n_died": col("survived") == 0}
    counts = value_counts_by_subset(
        passengers,
        {name: column.cast("string") for name, column in dimensions.items()},
        outcomes,
    )
    return counts.withColumnsRenamed({"column_name": "section", "value": "value_text"})


def passenger_age_density(
    spark: SparkSession, data_dir: str, *, points: int = 100
) -> DataFrame:
    """Compute a kernel density estimate of age per passenger class in the training set."""
    return _age_density(train_rows(read_passengers(spark, data_dir)), points)


def passenger_age_by_outcome(
    spark: SparkSession, data_dir: str, *, years: int = 1
) -> DataFrame:
    """Count survivors and deaths per age bin, so the scatter plot stays readable at any data size."""
    return scatter_counts(
        train_rows(read_passengers(spark, data_dir)), "survived", "age", years
    )
