"""Distributions and time trends of loan amounts, lender counts and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from modelyard.functions.numbers import log_transform
from modelyard.operators.distributions import Distribution
from modelyard.operators.profiles import describe
from modelyard.operators.reports import section
from modelyard.operators.sketches import approx_quartiles
from modelyard.operators.trends import (
    bootstrap_intervals,
    mean_intervals,
    period_counts,
)
from modelyard.plans.loans.columns import (
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    PERIODS,
    read_loans,
)

# Cutoff for the raw lender count histogram; without it, a few outliers would push all other loans into one bin.
MAX_PLOTTED_LENDERS = 1000

_DENSITY_COLUMNS = ("loan_amount_log", "lender_count_log")
_BOXPLOT_COLUMNS = ("loan_amount_log", "funded_amount_log", "term_in_months")
_TREND_MEASURES = ("loan_amount", "term_in_months")
_TREND_GROUPS = ("loan_month", "repayment_interval")


@section(each=MEASURE_COLUMNS)
def summaries(loans: DataFrame) -> DataFrame:
    return describe(loans, MEASURE_COLUMNS)


@section(each=MEASURE_COLUMNS)
def density_histograms(loans: DataFrame) -> DataFrame:
    series = {
        **{
            f"log_{name}": log_transform(name, plus_one=True)
            for name in MEASURE_COLUMNS
        },
        "lender_count": when(
            col("lender_count") < MAX_PLOTTED_LENDERS, col("lender_count")
        ),
        "term_in_months": "term_in_months",
    }
    return _select_series_first(Distribution.of(loans, series).density_histogram())


@section(each=_DENSITY_COLUMNS, by=["repayment_interval"])
def density_curves(loans: DataFrame, points: int = 100) -> DataFrame:
    return _select_series_first(
        Distribution.of(loans, _DENSITY_COLUMNS, ["repayment_interval"]).kde(points)
    )


@section(each=_BOXPLOT_COLUMNS, by=["sector"])
def sector_box_stats(loans: DataFrame) -> DataFrame:
    return _select_series_first(
        Distribution.of(loans, _BOXPLOT_COLUMNS, ["sector"]).box_stats()
    )


@section(each=list(DATE_COLUMNS.values()))
def periods(loans: DataFrame) -> DataFrame:
    return period_counts(loans, list(DATE_COLUMNS.values()), PERIODS)


@section(each=_TREND_MEASURES, by=_TREND_GROUPS)
def monthly_trend(loans: DataFrame) -> DataFrame:
    return mean_intervals(loans, _TREND_MEASURES, _TREND_GROUPS)


def loan_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for amounts, terms and lender counts."""
    return summaries(read_loans(spark, data_dir))


def loan_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of amounts, terms and lender counts per sector in one pass with bounded memory."""
    return approx_quartiles(read_loans(spark, data_dir), MEASURE_COLUMNS, ["sector"])


def loan_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the log-transformed measures and of raw lender counts and terms."""
    return density_histograms(read_loans(spark, data_dir))


def loan_density_curves(
    spark: SparkSession, data_dir: str, *, points: int = 100
) -> DataFrame:
    """Compute kernel density estimates of log amount and log lender count per repayment interval."""
    return density_curves(read_loans(spark, data_dir), points=points)


def loan_sector_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of terms and log amounts per sector."""
    return sector_box_stats(read_loans(spark, data_dir))


def loan_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by month and year of their loan, posted and funded dates."""
    return periods(read_loans(spark, data_dir))


def loan_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean amount and term by month and repayment interval, with standard-error confidence intervals."""
    return monthly_trend(read_loans(spark, data_dir))


def loan_monthly_trend_bootstrap(
    spark: SparkSession, data_dir: str, *, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute mean amount and term by month and repayment interval, with bootstrap confidence intervals."""
    return bootstrap_intervals(
        read_loans(spark, data_dir), _TREND_MEASURES, _TREND_GROUPS, resamples, seed
    )


def _select_series_first(df: DataFrame) -> DataFrame:
    return df.select(
        col("column_name").alias("series"), *df.drop("column_name").columns
    )
