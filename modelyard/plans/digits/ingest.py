"""Ingest digit image CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from modelyard.operators.reshaping import union_rows
from modelyard.session import run_concurrently
from modelyard.sources.csv_files import HeaderMapping
from modelyard.sources.pixel_files import HEADER_MAPPING, read_pixel_table
from modelyard.storage import Folder, materialize


def ingest_digits(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_MAPPING,
) -> DataFrame:
    """Ingest image CSV files with one field per pixel into numbered rows with a pixel array.

    Valid images are written to ``digit_images`` for downstream jobs, with an ``image_id`` derived from ``is_test``
    and ``row_no``. Invalid lines go to ``rejected_lines`` with a ``reason``. Rerunning overwrites both tables.
    """

    def read_split(path: str, is_test: bool) -> DataFrame:
        parsed = read_pixel_table(spark, path, not is_test, headings).withColumn(
            "is_test", lit(is_test)
        )
        return materialize(
            parsed.withColumn(
                "line_text", when(col("reason").isNotNull(), col("line_text"))
            )
        )

    out = Folder.for_job(spark, "ingest_digits", out_dir)
    lines = union_rows(
        run_concurrently(
            spark,
            [
                partial(read_split, train_path, False),
                partial(read_split, test_path, True),
            ],
        )
    )
    image_id = (2 * col("row_no") + col("is_test").cast("long")).alias("image_id")
    images = lines.filter("reason IS NULL").select(
        image_id, "is_test", "row_no", "digit", "pixels"
    )
    rejected = lines.filter("reason IS NOT NULL").select(
        "is_test", "row_no", "reason", "line_text"
    )
    writes = [
        partial(out.replace, "digit_images.parquet", images),
        partial(out.replace, "rejected_lines", rejected),
    ]
    return run_concurrently(spark, writes)[0].drop("image_id")
