"""Exploratory report on question pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from modelyard.functions.strings import text_length
from modelyard.operators.frequencies import histogram, value_counts
from modelyard.operators.ordering import head
from modelyard.operators.profiles import null_report
from modelyard.operators.reshaping import union_rows
from modelyard.plans.pairs.features import QUESTIONS, read_pairs
from modelyard.sources.tables import train_rows, unlabelled_rows
from modelyard.storage import Folder


def pair_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write an exploratory report and return the histogram of training question lengths in characters and words."""
    pairs = read_pairs(spark, data_dir, spread=False)
    sections = {
        "lengths": lambda: _length_histogram(train_rows(pairs)),
        "first_rows": lambda: union_rows(
            head(get_split(pairs), 5, "pair_id")
            for get_split in (train_rows, unlabelled_rows)
        ),
        "nulls": lambda: null_report(pairs, by=["is_test"]),
        "class_sizes": lambda: value_counts(train_rows(pairs), ["is_duplicate"]),
    }
    return Folder.for_job(spark, "pair_report", out_dir).write_all(sections)["lengths"]


def _length_histogram(pairs: DataFrame) -> DataFrame:
    questions = pairs.select(explode(array(*QUESTIONS.columns)).alias("text")).fillna(
        QUESTIONS.filler
    )
    lengths = {unit: text_length("text", unit) for unit in ("characters", "words")}
    bins = histogram(questions, lengths, low=0, high=400, bins=40)
    return bins.select(
        col("column_name").alias("unit"), col("bin_start").cast("int"), "n"
    )
