"""Loan frequencies, rankings and crosstabs by borrower gender, location and purpose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from modelyard.operators.bands import BandedCrosstab
from modelyard.operators.frequencies import (
    densify_counts,
    crosstab,
    pair_counts,
    percent_of_rows,
    top_groups_by_mean,
    top_values,
    value_counts,
)
from modelyard.operators.reports import section
from modelyard.operators.reshaping import to_named_columns, union_rows
from modelyard.plans.loans.columns import read_loans
from modelyard.sources.tables import read_table
from modelyard.storage import Folder, materialize

REPAYMENT_INTERVALS = ("monthly", "irregular", "at_maturity", "weekly")
# Rank countries only on loans below this amount, since a single outlier could put a small country at the top.
TYPICAL_AMOUNT_LIMIT = 20_000

FREQUENCY_COLUMNS = (
    "activity",
    "country",
    "currency",
    "sector",
    "repayment_interval",
    "lender_count",
    "term_in_months",
)


def frequencies(loans: DataFrame, regions: DataFrame) -> DataFrame:
    text_counts = [
        top_values(
            loans,
            ["activity", "country", "currency"],
            {"activity": 30, "country": 35, "currency": 35},
        ),
        top_values(loans, ["sector", "repayment_interval"], None),
        top_values(regions, ["world_region"], None),
    ]
    numeric_counts = top_values(
        loans, ["lender_count", "term_in_months"], 40
    ).withColumnRenamed("value", "value_number")
    counts = union_rows(
        [
            union_rows(text_counts).withColumnRenamed("value", "value_text"),
            numeric_counts,
        ]
    )
    return counts.select(
        "column_name", col("place").cast("int"), "value_text", "value_number", "n"
    )


@section(each=["sector", "activity", "country"], by=["loan_amount"])
def mean_rankings(loans: DataFrame) -> DataFrame:
    columns = {
        "activity": "activity",
        "country": when(col("loan_amount") < TYPICAL_AMOUNT_LIMIT, col("country")),
    }
    rankings = [
        top_groups_by_mean(loans, ["sector"], "loan_amount", None),
        top_groups_by_mean(
            loans, columns, "loan_amount", {"activity": 30, "country": 35}
        ),
    ]
    output_columns = {
        "place": col("place").cast("int"),
        "value_text": "value",
        "n": "n",
        "mean_amount": "mean",
    }
    return union_rows(rankings).select("column_name", *to_named_columns(output_columns))


@section(each=["sector", "country"], by=["repayment_interval"])
def repayment_crosstab(loans: DataFrame) -> DataFrame:
    counts = value_counts(loans, ["sector", "country"], ["repayment_interval"])
    pivoted = crosstab(
        counts,
        ["column_name", "value"],
        "repayment_interval",
        REPAYMENT_INTERVALS,
        "other_interval",
    )
    return pivoted.withColumnRenamed("value", "value_text")


def country_by_sector(loans: DataFrame, out: Folder) -> DataFrame:
    counts = materialize(
        densify_counts(
            materialize(pair_counts(loans, "country", "sector")), "country", "sector"
        )
    )
    BandedCrosstab.write(counts, "country", "sector", out.child("country_by_sector"))
    return counts


@section(each=["first_gender"], by=["loan_amount"])
def gender_summary(loans: DataFrame) -> DataFrame:
    output_columns = {
        "first_gender": "value",
        "n": "n",
        "percent_of_rows": percent_of_rows("n", loans),
        "mean_amount": "mean",
        "place": col("place").cast("int"),
    }
    return top_groups_by_mean(loans, ["first_gender"], "loan_amount", None).select(
        *to_named_columns(output_columns)
    )


@section(each=["sector", "repayment_interval"], by=["first_gender"])
def gender_breakdown(loans: DataFrame) -> DataFrame:
    sector = when(col("first_gender").isin("male", "female"), col("sector"))
    counts = value_counts(
        loans,
        {"sector": sector, "repayment_interval": "repayment_interval"},
        ["first_gender"],
    )
    return counts.select(
        "column_name", col("value").alias("value_text"), "first_gender", "n"
    )


def loan_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent loan categories, lender counts, terms and lending regions."""
    return frequencies(
        read_loans(spark, data_dir), read_table(spark, data_dir, "loan_regions")
    )


def loan_mean_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sectors, the top 30 activities and the top 35 countries by their mean loan amount."""
    return mean_rankings(read_loans(spark, data_dir))


def loan_repayment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans per sector and per country, pivoted by repayment interval."""
    return repayment_crosstab(read_loans(spark, data_dir))


def loan_country_sector_crosstab(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a country-by-sector crosstab of loans and return the counts in long format.

    ``country_by_sector`` contains one column band per 500 sectors and an index of each sector's location.
    """
    out = Folder.for_job(spark, "loan_country_sector_crosstab", out_dir)
    return country_by_sector(read_loans(spark, data_dir), out)


def loan_gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, percentage of all loans and mean amount by the first borrower's gender."""
    return gender_summary(read_loans(spark, data_dir))


def loan_gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by the first borrower's gender, per sector (male and female only) and per repayment interval."""
    return gender_breakdown(read_loans(spark, data_dir))
