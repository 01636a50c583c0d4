"""Reader for CSV files with one image per line and one field per pixel. Images are identified only by row number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    instr,
    lit,
    nullif,
    substr,
    when,
)

from modelyard.functions.arrays import MAX_PIXEL_VALUE
from modelyard.functions.strings import first_item
from modelyard.operators.images import NUM_PIXELS
from modelyard.sources.csv_files import (
    HeaderMapping,
    align_fields_by_header,
    find_column_indices,
)
from modelyard.sources.text_files import read_headed_lines

HEADER_MAPPING: HeaderMapping = {"digit": "label"}
_PIXEL_NAMES = [f"pixel{index}" for index in range(NUM_PIXELS)]


def read_pixel_table(
    spark: SparkSession,
    path: str,
    labelled: bool,
    headings: HeaderMapping = HEADER_MAPPING,
) -> DataFrame:
    """Parse each data line into ``row_no``, ``digit`` and ``pixels``. Labelled files may contain empty labels.

    If a file's header contains ``pixel0`` through ``pixel783``, those columns and ``label`` are resolved by name and
    other columns are skipped. Otherwise, fields are read by position: the label, if any, followed by the pixels.

    Invalid lines are kept with their row number, ``line_text`` and an error ``reason``, which is null for valid lines.
    """

    def resolve_indices(header: list[str], file: str) -> list[int]:
        if not {
            headings.get(raw_name, raw_name).lower() for raw_name in header
        }.issuperset(_PIXEL_NAMES):
            return list(range(len(header)))
        return find_column_indices(
            header,
            ["label", *_PIXEL_NAMES] if labelled else _PIXEL_NAMES,
            headings,
            file,
        )

    line = col("record")
    label = nullif(first_item(line), lit("")) if labelled else lit(None).cast("string")
    pixel_csv = substr(line, instr(line, ",") + 1) if labelled else line
    # Parsing the fields in place as a JSON array is several times faster than splitting and casting.
    pixel_json = concat(lit("["), when(~pixel_csv.contains("]"), pixel_csv), lit("]"))
    pixels = from_json(pixel_json, "array<int>", {"allowNumericLeadingZeros": "true"})
    lines = align_fields_by_header(
        read_headed_lines(spark, path), resolve_indices
    ).filter("line_no IS NOT NULL")
    parsed_df = lines.withColumns({"digit": label.try_cast("int"), "pixels": pixels})
    # array_contains returns null if any pixel is null, so those rows fail validation too.
    pixels_in_range = (
        (array_min("pixels") >= 0)
        & (array_max("pixels") <= MAX_PIXEL_VALUE)
        & ~array_contains("pixels", -1)
    )
    reason = (
        when(
            col("ragged") | (array_size("pixels") != NUM_PIXELS),
            f"not {NUM_PIXELS} pixels",
        )
        .when(~coalesce(pixels_in_range, lit(False)), "a pixel is not a grey value")
        .when(label.isNotNull() & col("digit").isNull(), "the label is not a number")
    )
    return parsed_df.select(
        col("line_no").alias("row_no"),
        "digit",
        "pixels",
        reason.alias("reason"),
        "line_text",
    )
