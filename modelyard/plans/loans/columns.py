"""Derived columns for the loan report. Rows in the export are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.categories import replace_values
from modelyard.functions.numbers import log_transform, safe_divide
from modelyard.functions.strings import first_item
from modelyard.functions.times import to_period
from modelyard.sources.tables import read_table

# Abbreviations for country names that are too long for axis labels.
SHORT_COUNTRY_NAMES = {
    "The Democratic Republic of the Congo": "Republic of Congo",
    "Saint Vincent and Grenadines": "S Vinc e Grenadi",
}

MEASURE_COLUMNS = ("funded_amount", "loan_amount", "term_in_months", "lender_count")
DATE_COLUMNS = {"loan": "loan_date", "posted": "posted_time", "funded": "funded_time"}
PERIODS = ("month", "year")


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans table with all derived columns. Spark prunes any that a job does not use."""
    return read_table(spark, data_dir, "loans").withColumns(_derived_columns())


def loan_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each loan's log measures, funding ratio, short country name, first borrower gender, months and years."""
    columns = _derived_columns()
    return (
        read_table(spark, data_dir, "loans")
        .withColumns(columns)
        .select("loan_id", *columns)
    )


def _derived_columns() -> dict:
    return {
        "loan_amount_log": log_transform("loan_amount"),
        "funded_amount_log": log_transform("funded_amount"),
        "lender_count_log": log_transform("lender_count", plus_one=True),
        "diff_fund": safe_divide("loan_amount", "funded_amount"),
        "country": replace_values("country", SHORT_COUNTRY_NAMES),
        "first_gender": replace_values(first_item("borrower_genders"), {"nan": None}),
        **{
            f"{event}_{unit}": to_period(column, unit)
            for event, column in DATE_COLUMNS.items()
            for unit in PERIODS
        },
    }
