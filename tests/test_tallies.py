"""Tests for reports on tables with high-cardinality columns."""

from functools import partial

from modelyard.operators import reports
from modelyard.operators.frequencies import value_counts
from modelyard.operators.reports import Section, profile_report


def test_report_with_bounded_partitions_matches_direct_counts(spark, out, monkeypatch):
    df = spark.range(900).selectExpr(
        "id % 800 AS id", "nullif(id % 5, 0) AS code", "id % 2 = 0 AS flag"
    )
    group_cols = ["flag"]
    sections = {
        name: Section(
            partial(value_counts, columns=[name], by=group_cols), [name], group_cols
        )
        for name in ("id", "code")
    }
    count_fn, count_dfs = reports._counts_by_piece, []
    monkeypatch.setattr(reports, "_ROWS_PER_PIECE", 300)
    monkeypatch.setattr(
        reports,
        "_counts_by_piece",
        lambda *args: count_dfs.append(count_fn(*args)) or count_dfs[-1],
    )
    for name, section_df in profile_report(df, sections, out, rows=900).items():
        assert sorted(section_df.collect()) == sorted(sections[name](df).collect())
    assert (
        count_dfs[0].rdd.getNumPartitions() == 3
        and max(count_dfs[0].rdd.glom().map(len).collect()) < 400
    )
