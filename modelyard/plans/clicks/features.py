"""Feature engineering for the click log. Duplicate and late-arriving clicks are not filtered out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from modelyard.functions.categories import indicator, fill_unknown
from modelyard.functions.times import calendar_parts
from modelyard.operators.encoding import FrequentCodes
from modelyard.operators.joins import add_group_count
from modelyard.operators.reshaping import to_named_columns, union_rows
from modelyard.operators.sampling import (
    BATCH_KEYS,
    downsample_negatives,
    repartition_into_batches,
    sample_chunks,
    shuffle_rows,
)
from modelyard.operators.scaling import batch_normalize
from modelyard.session import run_concurrently
from modelyard.sources.tables import read_table, train_rows, unlabelled_rows
from modelyard.storage import Folder, materialize, create_small_table

log = logging.getLogger(__name__)

CODES = ("app", "device", "os", "channel")
RAW_FEATURES = ("ip", *CODES)
ENGINEERED_FEATURES = (*RAW_FEATURES, "hod", "channels_on_ip")


def read_clicks(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks", spread)


def build_raw_examples(clicks: DataFrame) -> DataFrame:
    """Select the five raw features, with nulls filled with -1, and a binary ``label`` that is 1 for downloads."""
    features = to_named_columns({name: fill_unknown(name) for name in RAW_FEATURES})
    return clicks.select(
        "click_id", "is_test", *features, indicator("is_attributed", 1).alias("label")
    )


def add_click_context(clicks: DataFrame) -> DataFrame:
    """Add ``hod`` (hour of day) and ``channels_on_ip`` (clicks with a non-null channel per IP and ``is_test``)."""
    with_ip_counts = add_group_count(
        clicks, ["is_test", "ip"], "channel", "channels_on_ip"
    )
    return with_ip_counts.withColumn("hod", hour("click_time"))


def fit_features(clicks: DataFrame) -> tuple[DataFrame, FrequentCodes]:
    """Return the clicks with the seven engineered features, and the frequent codes fitted on training data only."""
    enriched, codes = run_concurrently(
        clicks.sparkSession,
        [
            lambda: add_click_context(clicks),
            lambda: FrequentCodes.fit(train_rows(clicks), CODES),
        ],
    )
    return codes.collapse_rare(enriched, CODES), codes


def apply_features(clicks: DataFrame, codes: FrequentCodes) -> DataFrame:
    """Compute the seven engineered features for new clicks, using previously fitted frequent codes."""
    return codes.collapse_rare(add_click_context(clicks), CODES)


def balance_clicks(clicks: DataFrame, out: Folder, ratio: int, seed: int) -> DataFrame:
    """Downsample the training clicks to ``ratio`` negatives per download, add ``label``, and report class sizes."""
    sampled, class_sizes = downsample_negatives(
        train_rows(clicks), "is_attributed", "click_id", ratio, seed
    )
    log.info("class sizes before the draw: %s", class_sizes)
    examples = sampled.select(
        "click_id",
        "is_test",
        *RAW_FEATURES,
        "click_time",
        indicator("is_attributed", 1).alias("label"),
    )
    report = create_small_table(
        out.spark, [class_sizes], "n_positive long, n_other long, n_drawn long"
    )
    return run_concurrently(
        out.spark,
        [lambda: materialize(examples), lambda: out.write("class_sizes", report)],
    )[0]


def click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hour of day and per-IP click count, and collapse codes that are rare in the training data."""
    features_df, _ = fit_features(read_clicks(spark, data_dir))
    return features_df.select(
        "click_id", "is_test", *ENGINEERED_FEATURES, "is_attributed"
    )


def click_balanced_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    ratio: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Write a shuffled training table with negatives downsampled to reduce class imbalance.

    Features are computed after downsampling, so per-IP counts are lower than in the full log.
    """
    out = Folder.for_job(spark, "click_balanced_features", out_dir)
    features_df, _ = fit_features(
        balance_clicks(read_clicks(spark, data_dir), out, ratio, seed)
    )
    shuffled = shuffle_rows(materialize(features_df), "click_id", seed)
    return out.write(
        "training_table",
        shuffled.select("click_id", "row_no", *ENGINEERED_FEATURES, "label"),
    )


def click_frequent_codes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a lookup table of the app, device, OS and channel codes that occur more than once in the training data."""
    codes = FrequentCodes.fit(train_rows(read_clicks(spark, data_dir)), CODES).table
    return Folder.for_job(spark, "click_frequent_codes", out_dir).write(
        "frequent_codes", codes
    )


def click_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each click's day of week, day of year, days until month end and hour."""
    return read_clicks(spark, data_dir).select(
        "click_id", *to_named_columns(calendar_parts("click_time"))
    )


def click_chunk_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.01,
    chunk_rows: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample evenly across the training log by taking the same fraction of every chunk."""
    columns = [*RAW_FEATURES, "click_time", "is_attributed"]
    clicks = train_rows(read_clicks(spark, data_dir)).select("click_id", *columns)
    sampled = sample_chunks(clicks, fraction, chunk_rows, "click_id", seed)
    return sampled.select("click_id", col("chunk_no").cast("int"), *columns)


def click_batch_normalize(
    spark: SparkSession, data_dir: str, *, batch_size: int = 128
) -> DataFrame:
    """Normalize the five raw features within each training batch. The test clicks form one batch, numbered -1."""
    clicks = read_clicks(spark, data_dir).select("click_id", "is_test", *RAW_FEATURES)
    train_df = batch_normalize(
        repartition_into_batches(train_rows(clicks), batch_size, "click_id"),
        RAW_FEATURES,
        [*BATCH_KEYS],
    )
    test_df = batch_normalize(unlabelled_rows(clicks), RAW_FEATURES).withColumn(
        "batch_no", lit(-1)
    )
    return union_rows([train_df, test_df]).select(
        "click_id", "batch_no", *(f"{name}_norm" for name in RAW_FEATURES)
    )
