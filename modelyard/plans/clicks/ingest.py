"""Ingest raw click files into the typed table used by the other click jobs."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    raise_error,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from modelyard.operators.reshaping import union_rows
from modelyard.plans.clicks.features import RAW_FEATURES
from modelyard.session import run_concurrently
from modelyard.sources.csv_files import MALFORMED, HeaderMapping, parse_csv_lines
from modelyard.sources.tables import SCHEMAS
from modelyard.sources.text_files import read_headed_lines
from modelyard.storage import Folder, materialize, create_small_table

_CLICK_FIELDS = (
    "ip long, app int, device int, os int, channel int, click_time timestamp_ntz"
)
TRAIN_FILE_SCHEMA = f"{_CLICK_FIELDS}, attributed_time timestamp_ntz, is_attributed int"
TEST_FILE_SCHEMA = f"click_id long, {_CLICK_FIELDS}"
HEADER_ALIASES: HeaderMapping = {"id": "click_id"}

LOADED = "ad_clicks.parquet"
REJECTED = "rejected_clicks"
_STORED_SCHEMA = f"{SCHEMAS['ad_clicks']}, row_no long, reason string, line_text string, click_date date"

# Training rows have no source IDs. Generated IDs start far below any test ID, with a separate range per delivery.
_FIRST_TRAIN_ID = -(1 << 53)
_IDS_PER_DELIVERY = 1 << 38


def ingest_clicks(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_ALIASES,
) -> DataFrame:
    """Load click CSV files into date partitions, quarantine invalid rows, and return counts of the stored data.

    Writes two tables to ``out_dir``: ``ad_clicks`` for downstream jobs, and ``rejected_clicks`` with a ``reason``
    for each row. Columns are resolved from each file's own header, and unused columns are ignored.
    """
    out = Folder.for_job(spark, "ingest_clicks", out_dir)
    load_deliveries(out, train_path, test_path, headings)
    is_valid = col("reason").isNull()
    return (
        read_stored_lines(out)
        .groupBy("is_test", "click_date")
        .agg(
            count_if(is_valid).alias("n_loaded"),
            count_if(~is_valid).alias("n_rejected"),
            count_if(is_valid & (col("is_attributed") == 1)).alias("n_attributed"),
            count_distinct(when(is_valid, col("ip"))).alias("n_ips"),
        )
    )


def load_deliveries(
    out: Folder,
    train_path: str,
    test_path: str,
    headings: HeaderMapping = HEADER_ALIASES,
) -> None:
    """Load the files at each path into a numbered ``delivery`` partition of both tables.

    Reloading a path, in any equivalent form, overwrites its entire partition and assigns the same IDs.
    Late-arriving clicks from a new path do not affect existing deliveries.
    """
    load_tasks = [
        partial(
            _load_delivery,
            out,
            path,
            is_test,
            _get_delivery_number(out, path),
            headings,
        )
        for path, is_test in [(train_path, False), (test_path, True)]
    ]
    run_concurrently(out.spark, load_tasks)


def read_stored_lines(out: Folder) -> DataFrame:
    """Return all loaded and rejected rows with their ``row_no``. ``reason`` is null for loaded rows."""
    return union_rows(out.read(table, _STORED_SCHEMA) for table in (LOADED, REJECTED))


def header_line(is_test: bool) -> str:
    return ",".join(
        StructType.fromDDL(TEST_FILE_SCHEMA if is_test else TRAIN_FILE_SCHEMA).names
    )


def parse_clicks(
    lines: DataFrame, is_test: bool, headings: HeaderMapping = HEADER_ALIASES
) -> DataFrame:
    """Parse numbered CSV lines into columns and add a rejection ``reason``, which is null for valid rows."""
    parsed_df = parse_csv_lines(
        lines, TEST_FILE_SCHEMA if is_test else TRAIN_FILE_SCHEMA, headings
    )
    required_cols = [*(["click_id"] if is_test else []), *RAW_FEATURES, "click_time"]
    reasons = [when(col(MALFORMED), "malformed record")]
    reasons += [when(col(name).isNull(), f"missing {name}") for name in required_cols]
    if not is_test:
        reasons.append(
            when(col("is_attributed").isin(0, 1), None).otherwise("label is not 0 or 1")
        )
    return parsed_df.withColumns(
        {"is_test": lit(is_test), "reason": coalesce(*reasons)}
    ).drop(MALFORMED)


def _get_delivery_number(out: Folder, path: str) -> int:
    """Return the path's zero-based delivery number, registering the next number if the path is new."""
    source_uri = Folder(out.spark, path).address()
    record_path = (
        f"deliveries/source={hashlib.sha256(source_uri.encode()).hexdigest()[:16]}"
    )
    if out.exists(record_path):
        return out.read(record_path).first().delivery
    delivery = len(out.find("deliveries/source=*"))
    if _FIRST_TRAIN_ID + delivery * _IDS_PER_DELIVERY >= 0:
        raise ValueError(f"{out.root} has no ids left for another delivery")
    out.replace(
        record_path,
        create_small_table(
            out.spark,
            [{"delivery": delivery, "path": source_uri}],
            "delivery int, path string",
        ),
    )
    return delivery


def _load_delivery(
    out: Folder, path: str, is_test: bool, delivery: int, headings: HeaderMapping
) -> None:
    parsed_df = parse_clicks(read_headed_lines(out.spark, path), is_test, headings)
    clicks = (
        parsed_df.filter("line_no IS NOT NULL")
        .drop("file")
        .withColumnRenamed("line_no", "row_no")
    )
    if is_test:
        missing_cols = {"attributed_time": "timestamp_ntz", "is_attributed": "int"}
        clicks = clicks.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in missing_cols.items()}
        )
    else:
        clicks = clicks.withColumn("click_id", _train_id(delivery))
    derived_cols = {
        "click_date": to_date("click_time"),
        "line_text": expr("IF(reason IS NULL, NULL, line_text)"),
    }
    clicks = materialize(clicks.withColumns(derived_cols))
    tables = {
        LOADED: clicks.filter("reason IS NULL").drop("reason", "line_text"),
        REJECTED: clicks.dropna(subset="reason"),
    }
    for table, df in tables.items():
        out.publish(
            f"{table}/delivery={delivery}", df.write.partitionBy("click_date").parquet
        )


def _train_id(delivery: int) -> Column:
    overflow_error = raise_error(
        f"a delivery must have fewer than {_IDS_PER_DELIVERY} lines; load it in several"
    )
    offset = when(col("row_no") < _IDS_PER_DELIVERY, col("row_no")).otherwise(
        overflow_error
    )
    return offset + (_FIRST_TRAIN_ID + delivery * _IDS_PER_DELIVERY)
