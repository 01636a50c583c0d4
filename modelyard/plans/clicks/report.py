"""Click log profiling: most frequent values, time coverage, and distributions by download outcome."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from modelyard.functions.times import period_start, to_period
from modelyard.operators.distributions import Distribution
from modelyard.operators.frequencies import (
    add_shares,
    dominant_values,
    rank_groups,
    shares_by_outcome,
    value_counts,
)
from modelyard.operators.ordering import head
from modelyard.operators.profiles import describe, distinct_counts, numeric_columns
from modelyard.operators.reports import Section, profile_report
from modelyard.operators.reshaping import to_named_columns, union_rows
from modelyard.operators.sketches import approx_distinct_counts, approx_top_values
from modelyard.plans.clicks.features import CODES, RAW_FEATURES, read_clicks
from modelyard.session import run_concurrently
from modelyard.sources.tables import train_rows, unlabelled_rows
from modelyard.storage import Folder

OUTCOME_CODES = ("app", "device", "os")


def click_log_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, top: int = 20
) -> DataFrame:
    """Write a profiling report. Returns the most frequent codes and click times, plus the top codes among downloads."""
    clicks = read_clicks(spark, data_dir)
    out = Folder.for_job(spark, "click_log_report", out_dir)
    outcome_keys = ["is_test", "is_attributed"]
    sections = {
        "top_values": Section(
            lambda df: _top_values(train_rows(df), top),
            [*CODES, "click_time"],
            outcome_keys,
        ),
        "summaries": Section(
            partial(describe, by=["is_test"]), numeric_columns(clicks), ["is_test"]
        ),
        "dominant_apps": Section(
            lambda df: dominant_values(train_rows(df), ["app"]), ["app"], ["is_test"]
        ),
        "densities": Section(_densities, CODES, outcome_keys),
    }
    standalone_scans = {
        "first_rows": lambda: click_file_prefix(spark, data_dir, rows=10),
        "distinct_counts": lambda: click_distinct_counts(spark, data_dir),
    }
    scan_tasks = [
        partial(profile_report, clicks, sections, out, clicks.count()),
        partial(out.write_all, standalone_scans),
    ]
    return run_concurrently(spark, scan_tasks)[0]["top_values"]


def _top_values(clicks: DataFrame, top: int) -> DataFrame:
    downloads = clicks.filter(col("is_attributed") == 1)
    code_text = col("value").cast("string")
    time_text = to_period("value", "second")
    scoped_counts = [
        ("all", value_counts(clicks, CODES), code_text),
        ("all", value_counts(clicks, ["click_time"]), time_text),
        ("attributed", value_counts(downloads, OUTCOME_CODES), code_text),
    ]
    return union_rows(
        rank_groups(add_shares(counts, {"share": "n"}), "n", top).select(
            lit(scope).alias("scope"),
            "column_name",
            "place",
            text_expr.alias("value_text"),
            "n",
            "share",
        )
        for scope, counts, text_expr in scoped_counts
    )


def click_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns of the training and test clicks, with exact quartiles."""
    return describe(read_clicks(spark, data_dir), by=["is_test"])


def click_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test clicks per day and per hour. A count is null if that set has no clicks in the period."""
    hourly_counts = (
        read_clicks(spark, data_dir)
        .groupBy("is_test", period_start("click_time", "hour").alias("hour"))
        .count()
    )
    period_cols = [period_start("hour", "day").alias("day"), "hour"]
    periods = hourly_counts.unpivot(
        ["is_test", "count"], period_cols, "unit", "period_start"
    )
    return periods.groupBy("unit", "period_start").agg(
        F.sum(when(~col("is_test"), col("count"))).alias("n_train"),
        F.sum(when(col("is_test"), col("count"))).alias("n_test"),
    )


def click_file_prefix(
    spark: SparkSession, data_dir: str, *, rows: int = 10_000
) -> DataFrame:
    """Preview the first rows of the training and test sets, in arrival order."""
    clicks = read_clicks(spark, data_dir)
    previews = run_concurrently(
        spark,
        [
            lambda filter_fn=filter_fn: head(filter_fn(clicks), rows, "click_id")
            for filter_fn in (train_rows, unlabelled_rows)
        ],
    )
    row_no = (
        row_number()
        .over(Window.partitionBy("is_test").orderBy("click_id"))
        .cast("long")
        .alias("row_no")
    )
    return union_rows(
        df.select("click_id", "is_test", row_no, *clicks.columns[2:]) for df in previews
    )


def click_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column for the training and test sets, and flag missing values."""
    return distinct_counts(read_clicks(spark, data_dir), by=["is_test"]).drop(
        "column_no"
    )


def click_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column for the training and test sets, without shuffling the values."""
    return approx_distinct_counts(read_clicks(spark, data_dir), by=["is_test"]).drop(
        "column_no"
    )


def click_top_values_approx(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Estimate the most frequent IPs and click times (to the second) in the training set, using bounded memory."""
    clicks = train_rows(read_clicks(spark, data_dir))
    text_exprs = {
        "ip": col("value").cast("string"),
        "click_time": to_period("value", "second"),
    }
    return union_rows(
        approx_top_values(clicks, name, top).select(
            "column_name", "place", text_expr.alias("value_text"), "n_estimate"
        )
        for name, text_expr in text_exprs.items()
    )


def click_dominant_values(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.05
) -> DataFrame:
    """Find the IPs and codes that each account for more than ``min_share`` of the training clicks."""
    dominant_df = dominant_values(
        train_rows(read_clicks(spark, data_dir)), RAW_FEATURES, min_share
    )
    return dominant_df.withColumnRenamed("value", "code")


def click_shares_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of downloads with the share of all training clicks for each app, device and OS."""
    shares = shares_by_outcome(
        train_rows(read_clicks(spark, data_dir)),
        OUTCOME_CODES,
        col("is_attributed") == 1,
    )
    column_mapping = {
        "code": "value",
        "n_all": "n",
        "n_attributed": "n_positive",
        "share_all": "share",
        "share_attributed": "share_positive",
    }
    return shares.select("column_name", *to_named_columns(column_mapping))


def click_code_density_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the four code columns for training clicks with and without a download."""
    return _densities(read_clicks(spark, data_dir))


def _densities(clicks: DataFrame) -> DataFrame:
    labelled_df = train_rows(clicks).filter(col("is_attributed").isin(0, 1))
    bins = Distribution.of(labelled_df, CODES, ["is_attributed"]).density_histogram()
    return bins.select("column_name", *bins.drop("column_name").columns)
