"""Build the full exploratory loan report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.operators.profiles import column_profile
from modelyard.operators.reports import Section, profile_report
from modelyard.plans.loans import amounts, categories
from modelyard.plans.loans.columns import DATE_COLUMNS, read_loans
from modelyard.plans.loans.ingest import HEADER_MAPPING, ingest_loans
from modelyard.session import run_concurrently
from modelyard.sources.csv_files import HeaderMapping
from modelyard.sources.tables import read_table
from modelyard.storage import Folder


def loan_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness and distinct count of each column in the loans table."""
    return column_profile(read_table(spark, data_dir, "loans"))


def loan_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all loan summaries, distributions, rankings, crosstabs and trends, and return the frequencies.

    The loans table is scanned twice: once for per-column distinct counts and once for all other sections.
    """
    out = Folder.for_job(spark, "loan_report", out_dir)
    regions = read_table(spark, data_dir, "loan_regions")
    sections = {
        "frequencies": Section(
            partial(categories.frequencies, regions=regions),
            categories.FREQUENCY_COLUMNS,
        ),
        "summaries": amounts.summaries,
        "density_histograms": amounts.density_histograms,
        "density_curves": amounts.density_curves,
        "sector_box_stats": amounts.sector_box_stats,
        "mean_rankings": categories.mean_rankings,
        "country_sector_cells": Section(
            partial(categories.country_by_sector, out=out), ["sector"], ["country"]
        ),
        "repayment_crosstab": categories.repayment_crosstab,
        "gender_summary": categories.gender_summary,
        "gender_breakdown": categories.gender_breakdown,
        "period_counts": amounts.periods,
        "monthly_trend": amounts.monthly_trend,
    }
    # Cast to date: no section needs the time of day, and grouping by it would yield nearly one group per loan.
    loans = read_loans(spark, data_dir).withColumns(
        {name: col(name).cast("date") for name in DATE_COLUMNS.values()}
    )
    write_profile = partial(out.write, "columns", loan_table_profile(spark, data_dir))
    return run_concurrently(
        spark, [partial(profile_report, loans, sections, out), write_profile]
    )[0]["frequencies"]


def loan_files_to_report(
    spark: SparkSession,
    loans_path: str,
    regions_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_MAPPING,
) -> DataFrame:
    """Ingest loan and region CSV exports, write the ``report`` and return the ingested records.

    Rerunning fully overwrites each table and the report.
    """
    out = Folder.for_job(spark, "loan_files_to_report", out_dir)
    records = ingest_loans(
        spark, loans_path, regions_path, out_dir=out.root, headings=headings
    )
    out.publish("report", lambda path: loan_report(spark, out.root, out_dir=path))
    return records
