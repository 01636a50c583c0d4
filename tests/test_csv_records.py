"""Tests for parallel reads of a multiline CSV file. All file contents, including malformed ones, are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from modelyard.sources.csv_files import read_csv, read_csv_text

SCHEMA = "id long, a string, b string"
SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
}


@pytest.fixture
def small_pieces(spark):
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in SETTINGS:
        spark.conf.unset(name)


def generate_edge_case_records():
    """Generate records with embedded quotes and newlines, including a CSV-like field that spans several splits."""
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        '",\n"',
        "\\",
        " ",
        "#",
        "é😀",
        "word",
        "7,x,y\n",
    ]
    records = [
        [i, *("".join(rng.choices(tokens, k=rng.randrange(9))) for _ in "ab")]
        for i in range(500)
    ]
    records[250][1] = '1,"one",two\n\n' * 500
    return records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_preserves_special_characters(
    spark, tmp_path, small_pieces, line_end
):
    records = generate_edge_case_records()
    path = str(tmp_path / "one.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows([["id", "a", "b"], *records])
    actual = (
        read_csv(spark, path, SCHEMA, row_no="row_no")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    single_task_df = spark.read.csv(
        path, SCHEMA, header=True, escape='"', multiLine=True, lineSep=line_end
    )

    assert sorted(row[:4] for row in actual) == [
        (key, a or None, b or None, key + 1) for key, a, b in records
    ]
    assert sorted(row[:3] for row in actual) == sorted(
        map(tuple, single_task_df.collect())
    )
    assert len({row.task for row in actual}) > 10


def test_parallel_read_handles_unescaped_quotes_and_blank_lines(
    spark, tmp_path, small_pieces
):
    lines = [f'{i},a 5" nail,"two\nlines"\n' + "\r\n" * (i % 3) for i in range(300)]
    (tmp_path / "one.csv").write_bytes(
        ("﻿\nid,a,b\n" + "".join(lines) + "300,no line end,").encode()
    )
    actual = read_csv(
        spark, str(tmp_path / "one.csv"), SCHEMA, row_no="row_no"
    ).collect()
    expected = [(i, 'a 5" nail', "two\nlines", i + 1) for i in range(300)]
    assert sorted(map(tuple, actual)) == [*expected, (300, "no line end", None, 301)]


def test_headers_are_resolved_per_file(spark, tmp_path):
    files = [
        "id,a,b\n1,x,y\n",
        "",
        "b,a,id\n",
        '"skip\nme",B,Key,a\n?,q,2,p\n?,s,3,r\n',
    ]
    for file_no, content in enumerate(files):
        (tmp_path / f"{file_no}.csv").write_text(content)
    actual = read_csv(
        spark, str(tmp_path), SCHEMA, headings={"Key": "id"}, row_no="row_no"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, "x", "y", 1),
        (2, "p", "q", 2),
        (3, "r", "s", 3),
    ]


def test_reads_gzip_with_large_field_ragged_records_and_blank_or_duplicate_headers(
    spark, tmp_path
):
    (tmp_path / "one.csv.gz").write_bytes(
        gzip.compress(b'a,,A\n1,"' + b'""x,' * 300_000 + b'"\n2,b,c,d\n')
    )
    df = read_csv_text(spark, str(tmp_path))
    assert df.columns == ["a0", "_c1", "A2"]
    assert sorted(df.collect()) == [("1", '"x,' * 300_000, None), ("2", "b", "c")]
