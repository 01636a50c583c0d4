"""Profiling, sampling and feature engineering for taxi trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.categories import encode_fixed
from modelyard.functions.numbers import manhattan_distance, scale_by
from modelyard.functions.times import date_text, parse_timestamp, time_parts
from modelyard.operators.encoding import Dictionary
from modelyard.operators.profiles import profile
from modelyard.operators.reshaping import all_not_null
from modelyard.operators.sampling import sample_n
from modelyard.sources.tables import read_table, train_rows
from modelyard.storage import Folder

FEATURES = (
    "vendor",
    "passengers",
    "pickup_lon",
    "pickup_lat",
    "dropoff_lon",
    "dropoff_lat",
    "flag",
    "date_week",
    "date_hour",
    "date_min",
    "distance",
)
# These columns leak the target, so the test file omits them.
TRAIN_ONLY_COLUMNS = ("dropoff_datetime", "trip_duration")
DEFAULT_SAMPLE_SIZE = 100_000


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def add_features(trips: DataFrame) -> DataFrame:
    """Add the 11 ``FEATURES``. An invalid or missing input nulls only the features that depend on it."""
    pickup_parts = time_parts("pickup_time")
    scaled_features = scale_by(
        {
            "vendor": ("vendor_id", 2),
            "passengers": ("passenger_count", 9),
            "pickup_lon": ("pickup_longitude", 180),
            "pickup_lat": ("pickup_latitude", 90),
            "dropoff_lon": ("dropoff_longitude", 180),
            "dropoff_lat": ("dropoff_latitude", 90),
            "date_week": (pickup_parts["weekday"], 7),
            "date_hour": (pickup_parts["hour"], 24),
            "date_min": (pickup_parts["minute"], 59),
        }
    )
    distance = manhattan_distance(
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
    )
    flag = encode_fixed("store_and_fwd_flag", {"N": 0, "Y": 1})
    parsed_df = trips.withColumn("pickup_time", parse_timestamp("pickup_datetime"))
    return parsed_df.withColumns(
        {**scaled_features, "flag": flag, "distance": distance}
    )


def has_all_features() -> Column:
    """Return a boolean ``usable`` column that is true when no feature is null."""
    return all_not_null(FEATURES).alias("usable")


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 11 features for each trip, including time, location, distance and passenger count."""
    return add_features(read_trips(spark, data_dir)).select("trip_id", *FEATURES)


def trip_date_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pickup date as its 1-based index among the training dates. Unseen dates map to 0."""
    dates_df = read_trips(spark, data_dir).withColumn(
        "date_text", date_text("pickup_datetime")
    )
    dictionary = Dictionary.fit(train_rows(dates_df), ["date_text"], first_code=1)
    encoded_df = dictionary.encode(dates_df, "date_text", "date_code", unknown=0)
    return encoded_df.select("trip_id", "date_text", col("date_code").cast("int"))


def trip_fixed_size_sample(
    spark: SparkSession, data_dir: str, *, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Deterministically sample exactly ``size`` training trips. Defaults to half of them, capped at 100,000."""
    sample_size = (
        (lambda row_count: min(DEFAULT_SAMPLE_SIZE, row_count // 2))
        if size is None
        else size
    )
    sample_df = sample_n(
        train_rows(read_trips(spark, data_dir)), sample_size, "trip_id", seed
    )
    return sample_df.select("trip_id", "vendor_id", "pickup_datetime", "trip_duration")


def trip_profile_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the type, completeness and summary statistics of each column in the training and test sets."""
    profile_df = profile(read_trips(spark, data_dir), by=["is_test"]).drop("column_no")
    report_df = profile_df.filter(
        ~(col("is_test") & col("column_name").isin(*TRAIN_ONLY_COLUMNS))
    )
    return Folder.for_job(spark, "trip_profile_report", out_dir).write(
        "profile", report_df
    )
