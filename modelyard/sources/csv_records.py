"""Parallel record boundary detection for CSV files with multiline quoted fields.

Spark reads such a file in a single task, because a task that starts mid-file can't know whether it is inside quotes.
This module speculatively scans each segment of lines from both initial quote states. A segment either preserves its
initial state, toggles it (an odd number of quotes), or ends in the same state regardless. A prefix scan over these
transitions gives each segment's actual initial state and the number of preceding records. Only records that cross a
segment boundary are shuffled.

As in Spark's CSV reader, a quote opens a quoted field only at the start of the field, and blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lag,
    last,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from modelyard.operators.joins import Lookup
from modelyard.sources.text_files import add_file_metadata
from modelyard.storage import Folder, VersionedOutput, materialize

MAX_LAYOUTS = 1000

# An Arrow regex for a line that ends in an unclosed quoted field, and a Spark regex for a field and its trailing comma.
_ENDS_IN_QUOTES = r'^(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*$'
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'

_SCAN_RESULT_TYPE = "struct<ends: array<int>, in_quotes: boolean>"
_SEGMENT_SCHEMA = f"file string, offset long, text binary, from_outside {_SCAN_RESULT_TYPE}, from_inside {_SCAN_RESULT_TYPE}"
_RECORD_SCHEMA = "file string, record_no long, record binary"


@dataclass(frozen=True)
class CsvRecords:
    rows: DataFrame
    """One row per record: ``file``, ``record_no`` (1-based per file) and ``fields``, with quotes preserved."""
    headers: DataFrame
    """One row per ``file``, with its ``header`` and record count (``records``)."""
    layouts: Mapping[str, list[str]]
    """Distinct headers, each keyed by the first file that uses it."""

    @classmethod
    def read(cls, spark: SparkSession, path: str, line_end: str = "\n") -> CsvRecords:
        """Read CSV records. An LF ``line_end`` also handles CRLF files. Fails if a file ends inside a quoted field."""
        text_df = spark.read.text(
            VersionedOutput(Folder(spark, path)).current(), lineSep=line_end[-1]
        )
        lines = add_file_metadata(text_df).withColumn(
            "line_text", col("line_text").cast("binary")
        )
        scanned_df = lines.mapInArrow(
            partial(_scan_segments, line_end=line_end[-1].encode()), _SEGMENT_SCHEMA
        )
        segments = materialize(
            scanned_df.withColumn("stretch", monotonically_increasing_id())
        )
        end_offsets = when(col("begins_inside"), col("from_inside.ends")).otherwise(
            col("from_outside.ends")
        )
        resolved_df = segments.join(
            Lookup.of(_resolve_segment_starts(segments)).hinted(), "stretch"
        ).withColumn("ends", end_offsets)

        boundary_records = materialize(_stitch_boundary_records(resolved_df))
        inner_records = resolved_df.select(
            "file", "earlier", "ends", "text"
        ).mapInArrow(_extract_inner_records, _RECORD_SCHEMA)
        record_counts = boundary_records.groupBy("file").agg(
            (F.max("record_no") - 1).alias("records")
        )
        headers = _parse_records(boundary_records.filter("record_no = 0")).select(
            "file", transform("fields", unquoted).alias("header")
        )
        layouts = collect_distinct_headers(headers)
        return cls(
            _parse_records(
                inner_records.union(boundary_records.filter("record_no > 0"))
            ),
            headers.join(record_counts, "file"),
            layouts,
        )

    def first_header(self) -> tuple[str, list[str]]:
        """Return ``(file, header)`` for the first file that has a header."""
        if not self.layouts:
            raise ValueError("there is no file with a header")
        return next(iter(self.layouts.items()))

    def numbered(self) -> DataFrame:
        """Return the rows with a 1-based ``row_no``, assigned across files in file name order."""
        # This unpartitioned window has only one row per file.
        row_offset = F.sum("records").over(Window.orderBy("file")) - col("records")
        joined_df = Lookup.of(
            self.headers.select("file", row_offset.alias("row_no"))
        ).attach(self.rows, ["file"])
        return joined_df.withColumn("row_no", col("row_no") + col("record_no"))


def collect_distinct_headers(headers: DataFrame) -> dict[str, list[str]]:
    """Collect the distinct ``header`` values, each keyed by the first ``file`` that uses it."""
    distinct_headers = (
        headers.groupBy("header").agg(F.min("file")).take(MAX_LAYOUTS + 1)
    )
    if len(distinct_headers) > MAX_LAYOUTS:
        raise ValueError(
            f"files such as {distinct_headers[0][1]} begin in over {MAX_LAYOUTS} ways; do they have headers?"
        )
    return dict(sorted((file, header) for header, file in distinct_headers))


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def _scan_segments(
    batches: Iterator[pa.RecordBatch], line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield one row per file split in a batch, with record end offsets and final quote state for each initial state."""
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        offsets = batch["offset"].to_numpy()
        split_boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(offsets)) + 1
        for start, stop in pairwise([0, *split_boundaries, len(batch)]):
            lines = batch["line_text"][start:stop]
            opens_quote, stays_quoted = (
                pc.match_substring_regex(text, _ENDS_IN_QUOTES).to_numpy(
                    zero_copy_only=False
                )
                for text in (lines, pc.binary_join_element_wise(b'"', lines, b""))
            )
            is_blank = pc.is_in(lines, pa.array([b"", b"\r"], lines.type)).to_numpy(
                zero_copy_only=False
            )
            terminated_lines = pc.binary_join_element_wise(lines, line_end, b"")
            end_offsets = np.cumsum(pc.binary_length(terminated_lines), dtype=np.int32)
            row = {name: batch[name][start : start + 1] for name in ("file", "offset")}
            row["text"] = pc.binary_join(
                pa.ListArray.from_arrays([0, len(terminated_lines)], terminated_lines),
                b"",
            )
            for name, starts_in_quotes in (
                ("from_outside", False),
                ("from_inside", True),
            ):
                in_quotes = _compute_quote_states(
                    opens_quote, stays_quoted, starts_in_quotes
                )
                scan_result = [
                    pa.array(
                        [end_offsets[~(is_blank | in_quotes)]], pa.list_(pa.int32())
                    ),
                    pa.array(in_quotes[-1:]),
                ]
                row[name] = pa.StructArray.from_arrays(
                    scan_result, ["ends", "in_quotes"]
                )
            yield pa.record_batch(row)


def _compute_quote_states(
    opens_quote: np.ndarray, stays_quoted: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes, from the last state reset and the parity of subsequent toggles."""
    parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_reset_index = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), -1)
    )
    return (
        np.where(
            last_reset_index >= 0,
            (opens_quote ^ parity)[last_reset_index],
            starts_in_quotes,
        )
        ^ parity
    )


def _resolve_segment_starts(segments: DataFrame) -> DataFrame:
    """Compute each segment's initial quote state (``begins_inside``) and preceding record count (``earlier``).

    Uses the same prefix scan as :func:`_compute_quote_states`, over segments instead of lines.
    """
    file_window = Window.partitionBy("file").orderBy("offset", "stretch")
    opens_quote, stays_quoted, parity, n_ends = map(
        col, ("opens", "stays", "parity", "n_ends")
    )
    last_reset = last(
        when(opens_quote == stays_quoted, opens_quote != parity), ignorenulls=True
    ).over(file_window)
    has_unclosed_quote = col("ends_inside") & lead("stretch").over(file_window).isNull()
    quote_error = raise_error(concat("file", lit(" ends inside a quoted field")))
    derived_cols = {
        "opens": col("from_outside.in_quotes"),
        "stays": col("from_inside.in_quotes"),
        "choices": array(size("from_outside.ends"), size("from_inside.ends")),
        "parity": count_if(opens_quote & ~stays_quoted).over(file_window) % 2 == 1,
        "ends_inside": coalesce(last_reset, lit(False)) != parity,
        "begins_inside": lag("ends_inside", 1, False).over(file_window),
        "n_ends": col("choices")[col("begins_inside").cast("int")],
        "earlier": when(has_unclosed_quote, quote_error).otherwise(
            F.sum(n_ends).over(file_window) - n_ends
        ),
    }
    for name, expr in derived_cols.items():
        segments = segments.withColumn(name, expr)
    return segments.select("stretch", "begins_inside", "earlier")


def _stitch_boundary_records(segments: DataFrame) -> DataFrame:
    """Reassemble records from each segment's leading and trailing fragments. Each file's last record is blank."""
    first_end, last_end = (
        coalesce(try_element_at("ends", lit(index)), length("text"))
        for index in (1, -1)
    )
    fragments = array(
        struct(
            col("earlier").alias("record_no"),
            substr("text", lit(1), first_end).alias("part"),
        ),
        struct(
            (col("earlier") + size("ends")).alias("record_no"),
            substr("text", last_end + 1).alias("part"),
        ),
    )
    grouped_fragments = segments.select(
        "file", "offset", "stretch", inline(fragments)
    ).groupBy("file", "record_no")
    sorted_fragments = sort_array(collect_list(struct("offset", "stretch", "part")))[
        "part"
    ]
    return grouped_fragments.agg(
        array_join(sorted_fragments.cast("array<string>"), "")
        .cast("binary")
        .alias("record")
    )


def _extract_inner_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the records between each segment's first and last record boundaries as zero-copy views of its text."""
    for batch in batches:
        for file, preceding_count, end_offsets, text in zip(*batch.columns):
            if (count := len(end_offsets) - 1) > 0:
                buffers = [
                    None,
                    pa.py_buffer(end_offsets.values.to_numpy()),
                    text.as_buffer(),
                ]
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file, count),
                        "record_no": preceding_count.as_py() + 1 + np.arange(count),
                        "record": pa.Array.from_buffers(pa.binary(), count, buffers),
                    }
                )


def _parse_records(records: DataFrame) -> DataFrame:
    trimmed_df = records.withColumn(
        "record", btrim(col("record").cast("string"), lit("\r\n"))
    )
    return trimmed_df.filter("record != ''").select(
        "file", "record_no", split_fields(col("record")).alias("fields")
    )
