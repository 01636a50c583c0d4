"""Tests that read back report output tables and compare them with pandas results."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from modelyard import plans
from modelyard.operators.bands import BandedCrosstab
from modelyard.plans.clicks import report as clicks
from modelyard.plans.clicks.features import click_chunk_sample
from modelyard.plans.loans.categories import loan_country_sector_crosstab
from modelyard.plans.loans.report import loan_report
from modelyard.plans.pairs.report import pair_report
from modelyard.plans.passengers.report import passenger_report
from tests.compare import assert_matches_sql, read_pandas_table

# Map each loan and click report section to the job whose reference SQL defines its expected contents.
LOAN_SECTIONS = {
    "frequencies": "loan_report",
    "columns": "loan_table_profile",
    "summaries": "loan_describe",
    "country_sector_cells": "loan_country_sector_crosstab",
    "density_histograms": "loan_density_histograms",
    "density_curves": "loan_density_curves",
    "sector_box_stats": "loan_sector_box_stats",
    "mean_rankings": "loan_mean_rankings",
    "repayment_crosstab": "loan_repayment_crosstab",
    "gender_summary": "loan_gender_summary",
    "gender_breakdown": "loan_gender_breakdown",
    "period_counts": "loan_period_counts",
    "monthly_trend": "loan_monthly_trend",
}
CLICK_SECTIONS = {
    "summaries": "click_describe",
    "densities": "click_code_density_by_outcome",
}


def column_by_key(df, key_cols, value_col):
    """Collect one column of a small DataFrame into a dict keyed by `key_cols`."""
    return df.toPandas().set_index(key_cols)[value_col].to_dict()


def assert_describes(summary_df, source_pdf):
    actual = summary_df.toPandas().set_index("column_name")
    expected = source_pdf[list(actual.index)].describe().T
    np.testing.assert_allclose(
        actual[["n", "mean", "std", "minimum", "q1", "median", "q3", "maximum"]],
        expected,
    )


def test_loan_report_matches_pandas(spark, tiny_dir, out):
    loan_report(spark, tiny_dir, out_dir=out.root)
    loans = read_pandas_table(tiny_dir, "loans")
    loans["month"] = loans["loan_date"].astype(str).str[:7]
    loans["gender"] = loans["borrower_genders"].str.split(",").str[0]
    by_sector = loans.groupby("sector")

    def read_section(name, column=None):
        return out.read(name).where(f"column_name = '{column}'" if column else "true")

    assert_describes(read_section("summaries"), loans)
    assert (
        column_by_key(read_section("columns"), "column_name", "n_distinct").items()
        <= loans.nunique().to_dict().items()
    )
    assert (
        column_by_key(read_section("frequencies", "sector"), "value_text", "n")
        == by_sector.size().to_dict()
    )
    means = by_sector["loan_amount"].mean().to_dict()
    assert column_by_key(
        read_section("mean_rankings", "sector"), "value_text", "mean_amount"
    ) == pytest.approx(means)
    medians = by_sector["term_in_months"].median().dropna().to_dict()
    assert (
        column_by_key(
            read_section("sector_box_stats").where("series = 'term_in_months'"),
            "sector",
            "median",
        )
        == medians
    )
    monthly = pd.crosstab(loans["sector"], loans["repayment_interval"])[
        "monthly"
    ].to_dict()
    assert (
        column_by_key(
            read_section("repayment_crosstab", "sector"), "value_text", "monthly"
        )
        == monthly
    )
    trend = (
        loans.groupby(["month", "repayment_interval"])["loan_amount"].mean().to_dict()
    )
    actual = column_by_key(
        read_section("monthly_trend", "loan_amount"),
        ["loan_month", "repayment_interval"],
        "mean",
    )
    assert actual == pytest.approx(trend)
    months = read_section("period_counts", "loan_date").where("unit = 'month'")
    assert (
        column_by_key(months, "period_label", "n")
        == loans["month"].value_counts().to_dict()
    )

    genders = loans.query("gender != 'nan'")
    assert (
        column_by_key(read_section("gender_summary"), "first_gender", "n")
        == genders["gender"].value_counts().to_dict()
    )
    by_gender = column_by_key(
        read_section("gender_breakdown", "sector").where("n > 0"),
        ["value_text", "first_gender"],
        "n",
    )
    assert (
        by_gender
        and by_gender.items()
        <= genders.groupby(["sector", "gender"]).size().to_dict().items()
    )

    crosstab = read_section("country_by_sector/band-0").toPandas().set_index("country")
    expected_crosstab = pd.crosstab(loans.country, loans.sector)
    assert sorted(map(tuple, crosstab.to_numpy())) == sorted(
        map(tuple, expected_crosstab.to_numpy())
    )
    assert sorted(read_section("country_sector_cells").toPandas()["n"]) == sorted(
        expected_crosstab.to_numpy().ravel()
    )
    bins = (
        read_section("density_histograms")
        .toPandas()
        .eval("area = density * (bin_end - bin_start)")
    )
    np.testing.assert_allclose(bins.groupby("series")["area"].sum(), 1)
    for _, curve in (
        read_section("density_curves")
        .toPandas()
        .groupby(["series", "repayment_interval"])
    ):
        assert curve["density"].mean() * np.ptp(curve["x"]) == pytest.approx(
            1, abs=0.02
        )


def assert_sections_match_sql(out, sections, data_dir):
    for name, job in sections.items():
        (sql_path,) = Path(plans.__file__).parent.rglob(f"{job}.sql")
        assert_matches_sql(
            out.read(name).toArrow(), sql_path.read_text(encoding="utf-8"), data_dir
        )


def test_click_report_sections_match_standalone_jobs(spark, tiny_dir, out):
    clicks.click_log_report(spark, tiny_dir, out_dir=out.root)
    assert_sections_match_sql(out, CLICK_SECTIONS, tiny_dir)
    standalone_df = clicks.click_dominant_values(spark, tiny_dir).where(
        "column_name = 'app'"
    )
    assert sorted(out.read("dominant_apps").collect()) == sorted(
        standalone_df.collect()
    )


def test_crosstab_handles_high_cardinality_sectors(spark, out):
    out.write(
        "loans.parquet",
        spark.range(20_000).selectExpr(
            "string(id % 2) AS country", "string(id) AS sector"
        ),
    )
    cells = loan_country_sector_crosstab(spark, out.root, out_dir=out.root)
    assert (
        cells.where("n = int(int(sector) % 2 = int(country))").count()
        == cells.count()
        == 40_000
    )

    index = BandedCrosstab(out.child("country_by_sector")).index().toPandas()
    stored_cells = {}
    for band_id, entries in index.groupby("band"):
        band = pd.read_parquet(out.path(f"country_by_sector/band-{band_id}")).set_index(
            "country"
        )
        stored_cells |= (
            band.rename(columns=dict(zip(entries["column_name"], entries["level"])))
            .stack()
            .to_dict()
        )
    assert index["band"].nunique() == 40 and stored_cells == column_by_key(
        cells, ["country", "sector"], "n"
    )


def test_banded_crosstab_round_trips_special_and_colliding_column_names(
    spark, out, as_if_huge
):
    levels = ["", "A", "a", "a.b`c", "band", "Town", "z"]
    cells = spark.createDataFrame(
        list(enumerate(levels)), "n long, trade string"
    ).withColumn("town", lit("here"))
    crosstab = BandedCrosstab.write(cells, "town", "trade", out, band_columns=4)
    assert crosstab.band(0).columns == ["town", "_2", "A", "Town_2", "a_2"]
    assert crosstab.select(levels[::-1]).collect() == [("here", 6, 5, 4, 3, 2, 1, 0)]


def test_passenger_report_matches_pandas(spark, tiny_dir, out):
    passenger_report(spark, tiny_dir, out_dir=out.root)
    train = (
        read_pandas_table(tiny_dir, "passengers")
        .query("not is_test")
        .drop(columns="is_test")
    )
    assert_describes(out.read("summaries"), train)
    assert (
        column_by_key(out.read("columns"), "column_name", "n_filled")
        == train.count().to_dict()
    )
    survivors = train.groupby(train["pclass"].astype(str))["survived"].sum().to_dict()
    assert (
        column_by_key(
            out.read("counts").where("section = 'pclass'"), "value_text", "n_survived"
        )
        == survivors
    )
    age_counts = train.groupby(["survived", train["age"] // 1]).size().to_dict()
    assert (
        column_by_key(out.read("age_by_outcome"), ["survived", "band_start"], "n")
        == age_counts
    )
    for pclass, curve in out.read("age_density").toPandas().groupby("pclass"):
        mean_age = train.loc[train["pclass"] == pclass, "age"].mean()
        assert np.average(curve["x"], weights=curve["density"]) == pytest.approx(
            mean_age, abs=0.01
        )


def test_pair_report_matches_pandas(spark, tiny_dir, out):
    pair_report(spark, tiny_dir, out_dir=out.root)
    pairs = read_pandas_table(tiny_dir, "question_pairs").sort_values("pair_id")
    train = pairs.query("not is_test")
    assert set(out.read("first_rows").toPandas()["pair_id"]) == set(
        pairs.groupby("is_test").head(5)["pair_id"]
    )
    assert (
        column_by_key(out.read("class_sizes"), "value", "n")
        == train["is_duplicate"].value_counts().to_dict()
    )
    has_nulls = train.drop(columns="is_test").isna().any().to_dict()
    assert (
        column_by_key(out.read("nulls").where("NOT is_test"), "column_name", "has_null")
        == has_nulls
    )
    lengths = (
        pd.concat([train["question1"], train["question2"]]).fillna("null").str.len()
    )
    counts, edges = np.histogram(lengths, range(0, 401, 10))
    assert column_by_key(
        out.read("lengths").where("unit = 'characters'"), "bin_start", "n"
    ) == dict(zip(edges, counts))


def test_click_reports_match_pandas(spark, tiny_dir):
    train = read_pandas_table(tiny_dir, "ad_clicks").query("not is_test")
    distinct = column_by_key(
        clicks.click_distinct_counts(spark, tiny_dir).where("NOT is_test"),
        "column_name",
        "n_distinct",
    )
    assert distinct == train[list(distinct)].nunique().to_dict()
    apps = clicks.click_shares_by_outcome(spark, tiny_dir).where("column_name = 'app'")
    assert column_by_key(apps, "code", "share_all") == pytest.approx(
        train["app"].value_counts(normalize=True).to_dict()
    )
    assert_describes(clicks.click_describe(spark, tiny_dir).where("NOT is_test"), train)


def test_chunk_sample_takes_exact_fraction_of_each_chunk(spark, tiny_dir, any_size):
    train = (
        read_pandas_table(tiny_dir, "ad_clicks")
        .query("not is_test")
        .sort_values("click_id")
    )
    train["chunk_no"] = np.arange(len(train)) // 700
    sample = (
        click_chunk_sample(spark, tiny_dir, chunk_rows=700)
        .select("click_id", "chunk_no", "ip", "app")
        .toPandas()
    )
    expected = (train.groupby("chunk_no").size() / 100).round()
    assert (
        sample.merge(train).groupby("chunk_no").size().to_dict()
        == expected[expected > 0].to_dict()
    )
