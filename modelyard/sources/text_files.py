"""Readers for text files where line order matters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from modelyard.operators.joins import Lookup
from modelyard.storage import materialize

_SPLIT_KEYS = ("file", "offset")


def read_numbered_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as ``line_no`` and ``line_text``, numbered from 1 across files in file name order.

    If ``line_end`` is omitted, LF, CR and CRLF are all treated as line separators.
    """
    return number_lines(
        add_file_metadata(spark.read.text(path, lineSep=line_end))
    ).drop("file")


def read_headed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with headers as ``file``, ``line_no`` and ``line_text``. Headers have a null ``line_no``."""
    return number_lines(add_file_metadata(spark.read.text(path)), header=True)


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line_text`` of a batch or streaming text source with its ``file`` and file split ``offset``."""
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*_SPLIT_KEYS, "line_text")


def number_lines(
    df: DataFrame, header: bool = False, per_file: bool = False
) -> DataFrame:
    """Return ``file``, ``line_no`` and ``line_text``, numbered globally or per file. Headers have a null ``line_no``.

    The lines don't need sorting: each file split is read sequentially by one task, so a line's number is its position
    in the split plus the line counts of all preceding splits.
    """
    # Materialize to pin the file split boundaries, which can differ between scans.
    lines = materialize(df.withColumn("arrival", monotonically_increasing_id()))
    header_count = (lit(header) & (col("offset") == 0)).cast("int")
    first_line_id = F.min("arrival") + header_count
    line_count = count("*") - header_count
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        first_line_id.alias("first"), line_count.alias("size")
    )
    # This window has only one row per file split, so it is comparable in size to the scan's task list.
    line_offset = F.sum("size").over(
        Window.partitionBy(["file"] if per_file else []).orderBy(*_SPLIT_KEYS)
    ) - col("size")
    joined_df = Lookup.of(
        split_stats.select(*_SPLIT_KEYS, "first", line_offset.alias("earlier"))
    ).attach(lines, _SPLIT_KEYS)
    line_no = when(
        col("arrival") >= col("first"),
        col("earlier") + col("arrival") - col("first") + 1,
    )
    return joined_df.select("file", line_no.alias("line_no"), "line_text")
