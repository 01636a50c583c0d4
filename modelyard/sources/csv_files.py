"""CSV files with a header, in which quotes inside a quoted field are doubled and a backslash is ordinary."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    count,
    format_string,
    from_csv,
    get,
    inline,
    isnull,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from modelyard.functions import quoted
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import head
from modelyard.operators.profiles import aggregate_per_column
from modelyard.operators.reshaping import union_rows
from modelyard.session import run_concurrently
from modelyard.sources.csv_records import (
    CsvRecords,
    split_fields,
    collect_distinct_headers,
    unquoted,
)
from modelyard.storage import materialize, create_small_table

MALFORMED = "malformed"
MISSING_MARKERS = ("", "NA")

INTEGER_PATTERN = r"[+-]?+\d++"
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LAYOUT_SCHEMA = "header array<string>, width int, places array<int>"

HeaderMapping = Mapping[str, str]
"""Maps header names to column names where they differ. To skip a column, map it to an unused or empty name."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    headings: HeaderMapping | None = None,
    line_end: str = "\n",
    missing: Sequence[str] = MISSING_MARKERS,
    verbatim: Sequence[str] = (),
    row_no: str | None = None,
) -> DataFrame:
    """Read CSV files into typed columns. If ``schema`` is omitted, it is inferred with :func:`infer_column_types`.

    Quoted fields may span lines and are preserved exactly, and a single large file is still read in parallel. Columns
    are resolved by name from each file's own header, in any order, and unrequested columns are skipped.

    Fails if a file lacks a column, a record has the wrong field count, or a value can't be cast to its type.
    String columns in ``verbatim``, such as IDs, are never converted to null. ``row_no`` names an optional column of
    1-based row numbers, assigned across files in file name order.
    """
    records = CsvRecords.read(spark, path, line_end)
    if schema is None:
        inferred = (
            infer_column_types(_select_all_columns(records, headings), missing)
            .orderBy("column_no")
            .collect()
        )
        ddl_types = {"integer": "long", "float": "double", "other": "string"}
        schema = StructType(
            [
                StructField(row.column_name, DataType.fromDDL(ddl_types[row.kind]))
                for row in inferred
            ]
        )
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def cast_field(field: StructField) -> Column:
        text = col(quoted(field.name))
        return (
            text if field.name in verbatim else _missing_to_null(text, ["", *missing])
        ).cast(field.dataType)

    return _select_columns(records, fields.names, headings, row_no).withColumns(
        {field.name: cast_field(field) for field in fields}
    )


def find_column_indices(
    header: Sequence[str],
    names: Sequence[str],
    headings: HeaderMapping | None,
    file: str,
) -> list[int]:
    """Return each column's index in the header, ignoring case. Fails if a column is missing or ambiguous."""
    index_by_name = {
        name.lower(): index
        for index, name in enumerate(_column_names(header, headings))
    }
    if unresolved := [name for name in names if name.lower() not in index_by_name]:
        raise ValueError(
            f"{file} has no column, or several, for {', '.join(unresolved)}; its header is {header}"
        )
    return [index_by_name[name.lower()] for name in names]


def align_fields_by_header(
    lines: DataFrame, resolve_indices: Callable[[list[str], str], list[int]]
) -> DataFrame:
    """Add a ``record`` column containing the requested fields, and a ``ragged`` flag, to numbered CSV lines.

    Each file's header is the line with a null ``line_no``. ``resolve_indices`` takes the header and file name and
    returns the indices of the requested fields. If a file has exactly those columns in order, its lines pass through
    without validation. Otherwise, a line is ragged if its field count differs from the header's.
    """
    header = transform(split_fields(col("line_text")), unquoted).alias("header")
    headers = materialize(lines.filter("line_no IS NULL").select("file", header))
    layouts = [
        {"header": names, "width": len(names), "places": indices}
        for file, names in collect_distinct_headers(headers).items()
        if (indices := resolve_indices(names, file)) != list(range(len(names)))
    ]
    passthrough = struct(col("line_text").alias("record"), lit(False).alias("ragged"))
    if not layouts:
        return lines.withColumns(
            {name: passthrough[name] for name in ("record", "ragged")}
        )

    def align_fields(fields: Column) -> Column:
        record = array_join(
            transform("places", lambda index: get(fields, index)), ",", ""
        )
        return struct(
            record.alias("record"), (size(fields) != col("width")).alias("ragged")
        )

    layouts_df = create_small_table(lines.sparkSession, layouts, _LAYOUT_SCHEMA)
    joined_df = Lookup.of(headers.join(layouts_df, "header").drop("header")).attach(
        lines, ["file"]
    )
    # Bind the fields to a lambda argument so that each line is split once instead of once per index.
    aligned = transform(array(split_fields(col("line_text"))), align_fields)
    return joined_df.select(
        *lines.columns,
        inline(when(isnull("places"), array(passthrough)).otherwise(aligned)),
    )


def parse_csv_lines(
    lines: DataFrame,
    schema: str,
    headings: HeaderMapping | None = None,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Parse numbered lines into typed columns using each file's header, and add a ``malformed`` flag.

    A record is malformed if it has the wrong field count or a value that can't be cast. Its valid fields are kept.
    Fails if a file lacks a column.
    """
    fields = StructType.fromDDL(schema)
    records = align_fields_by_header(
        lines,
        lambda header, file: find_column_indices(header, fields.names, headings, file),
    )
    options = {"escape": DIALECT["escape"], "columnNameOfCorruptRecord": MALFORMED}
    parsed_df = records.withColumn(
        "record",
        from_csv(
            "record", _build_string_schema([*fields.names, MALFORMED]).toDDL(), options
        ),
    )
    raw_cols = {
        name: _missing_to_null(col("record")[name], missing) for name in fields.names
    }
    typed_cols = {
        field.name: raw_cols[field.name].try_cast(field.dataType) for field in fields
    }
    cast_failed = array_contains(
        array(
            *(
                raw_cols[name].isNotNull() & typed_cols[name].isNull()
                for name in typed_cols
            )
        ),
        True,
    )
    is_malformed = col("ragged") | col("record")[MALFORMED].isNotNull() | cast_failed
    return parsed_df.withColumns({**typed_cols, MALFORMED: is_malformed}).drop(
        "record", "ragged"
    )


def read_first_records(
    spark: SparkSession, path: str, schema: StructType | str, n: int, order_by: str
) -> DataFrame:
    """Read the first ``n`` records ordered by a unique column, since multi-file input has no inherent order."""
    return head(read_csv(spark, path, schema), n, order_by)


def read_csv_text(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read all fields as strings, with column names from the first file's header. Field counts aren't validated."""
    return _select_all_columns(CsvRecords.read(spark, path, line_end), None)


def read_train_and_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    schema: str,
    label_cols: Sequence[str],
    line_end: str = "\n",
    headings: HeaderMapping | None = None,
) -> DataFrame:
    """Union the training and test files into one DataFrame with ``schema``, flagging test rows with ``is_test``.

    The first column is the ID, which is never converted to null.
    """
    table_schema = StructType.fromDDL(schema)

    def read_dataset(path: str, is_test: bool) -> DataFrame:
        file_schema = StructType(
            [
                field
                for field in table_schema
                if field.name not in ["is_test", *(label_cols if is_test else ())]
            ]
        )
        df = read_csv(
            spark,
            path,
            file_schema,
            headings=headings,
            line_end=line_end,
            verbatim=file_schema.names[:1],
        )
        return df.withColumn("is_test", lit(is_test))

    datasets = run_concurrently(
        spark,
        [
            partial(read_dataset, train_path, False),
            partial(read_dataset, test_path, True),
        ],
    )
    return union_rows(datasets).select(*table_schema.names)


def infer_column_types(df: DataFrame, missing: Sequence[str] = ("",)) -> DataFrame:
    """Infer each string column's type from all its values, reporting ``kind`` as ``integer``, ``float`` or ``other``."""

    def build_aggregates(column: Column, _: DataType) -> dict[str, Column]:
        text = _missing_to_null(column, missing)
        type_rank = when(text.rlike(rf"^{INTEGER_PATTERN}\z"), 0).when(
            text.rlike(rf"^{NUMBER_PATTERN}\z"), 1
        )
        max_rank = F.max(type_rank.when(text.isNotNull(), 2))
        inferred_type = (
            when(max_rank == 0, "integer")
            .when(max_rank == 1, "float")
            .otherwise("other")
        )
        return {"kind": inferred_type, "n_rows": count("*"), "n_filled": count(text)}

    return aggregate_per_column(df, build_aggregates)


def _select_all_columns(
    records: CsvRecords, headings: HeaderMapping | None
) -> DataFrame:
    return _select_columns(
        records,
        _column_names(records.first_header()[1], headings),
        headings,
        strict=False,
    )


def _select_columns(
    records: CsvRecords,
    names: Sequence[str],
    headings: HeaderMapping | None,
    row_no: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Select the named columns as strings. Column indices are literals unless the files have different headers."""
    df = records.numbered() if row_no else records.rows
    layouts = [
        {
            "header": header,
            "width": len(header),
            "places": find_column_indices(header, names, headings, file),
        }
        for file, header in records.layouts.items()
    ]
    if len(layouts) == 1:
        df = df.withColumns(
            {name: lit(layouts[0][name]) for name in ("width", "places")}
        )
    else:
        layouts_df = create_small_table(df.sparkSession, layouts, _LAYOUT_SCHEMA)
        df = Lookup.of(
            records.headers.join(layouts_df, "header").drop("header")
        ).attach(df, ["file"])
    field_count_error = raise_error(
        format_string(
            "record %d of %s doesn't have %d fields", "record_no", "file", "width"
        )
    )
    if strict:
        df = df.withColumn(
            "fields",
            when(size("fields") == col("width"), col("fields")).otherwise(
                field_count_error
            ),
        )
    raw_cols = [
        unquoted(get("fields", col("places")[index])).alias(name)
        for index, name in enumerate(names)
    ]
    return df.select(*raw_cols, *([col("row_no").alias(row_no)] if row_no else []))


def _column_names(header: Sequence[str], headings: HeaderMapping | None) -> list[str]:
    """Map a header to column names, disambiguating empty and duplicate names by index as Spark's CSV reader does."""
    names = [
        (headings or {}).get(raw_name, raw_name) or f"_c{index}"
        for index, raw_name in enumerate(header)
    ]
    name_counts = Counter(map(str.lower, names))
    return [
        f"{name}{index}" if name_counts[name.lower()] > 1 else name
        for index, name in enumerate(names)
    ]


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _missing_to_null(text: Column, missing: Sequence[str]) -> Column:
    return when(~text.isin(*missing), text)
