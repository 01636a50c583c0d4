"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory under one root.

Tables with an ``is_test`` column are the union of a task's training set and its unlabelled test set.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.storage import Folder

SCHEMAS = {
    "ad_clicks": """
        click_id long, is_test boolean, ip long, app int, device int, os int, channel int,
        click_time timestamp_ntz, attributed_time timestamp_ntz, is_attributed int""",
    "passengers": """
        passenger_id long, is_test boolean, survived int, pclass int, full_name string, sex string, age double,
        sibsp int, parch int, ticket string, fare double, cabin string, embarked string""",
    "loans": """
        loan_id long, funded_amount double, loan_amount double, activity string, sector string, loan_use string,
        country string, currency string, posted_time timestamp_ntz, funded_time timestamp_ntz,
        term_in_months double, lender_count int, borrower_genders string, repayment_interval string,
        loan_date date""",
    "loan_regions": "region_name string, country string, world_region string",
    "taxi_trips": """
        trip_id string, is_test boolean, vendor_id int, pickup_datetime string, dropoff_datetime string,
        passenger_count int, pickup_longitude double, pickup_latitude double, dropoff_longitude double,
        dropoff_latitude double, store_and_fwd_flag string, trip_duration int""",
    "question_pairs": "pair_id long, is_test boolean, question1 string, question2 string, is_duplicate int",
    "forum_comments": """
        comment_id long, is_test boolean, comment_text string,
        toxic int, severe_toxic int, obscene int, threat int, insult int, identity_hate int""",
    "word_vector_lines": "line_no long, line_text string",
    "digit_images": "image_id long, is_test boolean, digit int, pixels array<int>",
    "digit_net_weights": "tensor_name string, dims array<int>, weights array<double>",
    "validation_scores": """
        model_id long, epoch_no int, example_id long, target_name string, is_binary boolean,
        truth double, score double""",
    "training_log": """
        run_id long, epoch_no int, logged_at timestamp_ntz, train_loss double, val_loss double, val_error double""",
}

# A scan can't split a Parquet row group, so tables with fewer bytes per core than this tend to leave cores idle.
_BYTES_PER_CORE = 32 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, repartition_if_small: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Use ``repartition_if_small`` for compute-heavy jobs: a table too small to provide one partition per core
    is repartitioned by its first column. Large tables are never shuffled by this option.
    """
    folder = Folder(spark, data_dir)
    file = f"{name}.parquet"
    # Select only the declared columns, since partition discovery can add others.
    table = folder.read(file, SCHEMAS[name]).select(
        re.findall(r"(\w+) \w", SCHEMAS[name])
    )
    cores = spark.sparkContext.defaultParallelism
    if repartition_if_small and folder.size_in_bytes(file) < cores * _BYTES_PER_CORE:
        return table.repartition(cores, table.columns[0])
    return table


def train_rows(table: DataFrame) -> DataFrame:
    return table.filter(~col("is_test"))


def unlabelled_rows(table: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return table.filter(col("is_test"))
