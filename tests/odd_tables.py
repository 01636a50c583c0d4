"""Small input tables covering edge cases. All names, texts and malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.tables import SCHEMAS

LEAP_DAY = datetime(2024, 2, 29, 23, 59, 59)
# This local time doesn't exist in the test session's time zone (daylight saving gap).
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
CONGO = "The Democratic Republic of the Congo"
LONG_TEXT = " ".join(["zu", "ba", "kil"] * 150)


def format_vector_line(word: str, first_value: float, width: int = 300) -> str:
    return " ".join(
        [word, *(f"{first_value - index / 100:.2f}" for index in range(width))]
    )


def _make_loan_row(
    loan_id,
    funded_amount,
    amount,
    sector,
    country,
    term,
    lender_count,
    genders,
    repayment_interval,
):
    funded_time = LEAP_DAY if funded_amount == amount else None
    activity = sector and f"{sector} work"
    use = 'to buy "seed",\r\nand tools'
    details = (
        DST_GAP_TIME,
        funded_time,
        term,
        lender_count,
        genders,
        repayment_interval,
        date(2023 + loan_id % 2, 12, 31),
    )
    return (
        loan_id,
        funded_amount,
        amount,
        activity,
        sector,
        use,
        country,
        "QAA",
        *details,
    )


ROWS = {
    "ad_clicks": [
        (-(2**61), False, 7, 1, 1, 5, 9, LEAP_DAY, LEAP_DAY, 1),
        (-1, False, 7, 1, 1, 5, 9, LEAP_DAY, None, 0),
        (2, False, 7, 2, None, 1, None, DST_GAP_TIME, None, None),
        (16_384, False, 8, 3, 1, None, None, DST_GAP_TIME, None, 0),
        (16_385, False, 2**40, 1, 4, 5, 3, datetime(1969, 12, 31, 23, 0, 1), None, 2),
        (2**62, False, 9, 4, 1, 6, 3, datetime(2024, 12, 31), None, 1),
        (5, True, 7, 3, 4, 1, 8, LEAP_DAY, None, None),
        (6, True, 7, 3, 4, None, 8, datetime(2024, 3, 11), None, None),
    ],
    "passengers": [
        (
            1,
            False,
            1,
            1,
            'Åbel, Mrs. Ina "Nan"',
            "female",
            30.5,
            1,
            0,
            "0012",
            80.0,
            "B1 B2",
            "S",
        ),
        (
            2,
            False,
            0,
            3,
            "Oro, Vas, Mr. J. Pel",
            "male",
            None,
            0,
            0,
            "A 1",
            0.0,
            None,
            "s",
        ),
        (4, False, None, 3, "Nameless", "Male", 0.5, 0, 2, "7", None, None, None),
        (5, False, 0, 3, "Kim, no stop", "male", 41.0, 3, 1, "NA", 7.25, "", "Q"),
        (
            9,
            False,
            1,
            2,
            "Line\nbreak 😀, Dr. X",
            "female",
            20.0,
            0,
            0,
            " 8 ",
            12.5,
            "😀",
            "C",
        ),
        (10, False, 0, 2, ", . ", "male", 20.0, 0, 0, "9", 12.5, "￮", "C "),
        (
            11,
            True,
            None,
            4,
            "New, Dona. Eva",
            "female",
            None,
            0,
            0,
            "10",
            None,
            "Z9",
            "S",
        ),
        (12, True, None, 1, "Old, Dr. Ugo", "male", None, 1, 1, "11", 9.0, None, None),
    ],
    "loans": [
        _make_loan_row(
            1, 100.0, 100.0, "Farming", CONGO, 8.0, 4, "female, male", "monthly"
        ),
        _make_loan_row(
            1, 100.0, 100.0, "Farming", CONGO, 8.0, 4, "female, male", "monthly"
        ),
        _make_loan_row(
            2, 0.0, 20_000.0, "farming", "Republic of Congo", 8.0, 0, "nan", "monthly"
        ),
        _make_loan_row(3, None, 50.0, "Farming", None, None, None, None, None),
        _make_loan_row(
            4, 75.0, 100.0, "Water & Power", "Bekosil", 8.0, 1000, " female", "Weekly"
        ),
        _make_loan_row(5, 25.0, 0.0, None, "Bekosil", 8.0, 1, ",male", "irregular"),
        _make_loan_row(
            6, 9000.0, 9000.0, "Farming", "Zofimund", 60.0, 300, "male", "monthly"
        ),
        _make_loan_row(
            7, 125.0, 125.0, "Farming", "Zofimund", 8.0, 5, "male, male", "monthly"
        ),
    ],
    "loan_regions": [
        ("Dazo", "Bekosil", "North"),
        ("Dazo", None, "East"),
        (None, None, None),
    ],
    "taxi_trips": [
        (
            "a",
            False,
            1,
            " 2024-03-10 02:59:00\t",
            "2024-03-10 03:10:00",
            1,
            -63.4,
            41.2,
            -63.5,
            41.3,
            "N",
            660,
        ),
        (
            "b",
            False,
            2,
            "2024-02-30 10:00:00",
            None,
            None,
            0.0,
            0.0,
            -63.5,
            41.3,
            "n",
            86_000,
        ),
        ("c", False, 2, "2024-02-29", None, 0, -63.4, None, -63.4, 41.2, None, None),
        ("d", False, 1, "2024-1-5  7:00:00", None, 9, -63.4, 41.2, -63.4, 41.2, "Y", 1),
        (
            "e",
            True,
            1,
            "2024-06-30T23:59:59",
            None,
            None,
            -63.4,
            41.2,
            -63.3,
            41.1,
            "Y",
            None,
        ),
        (
            "f",
            True,
            1,
            "2024-06-30 23:59:59",
            None,
            None,
            -63.4,
            41.2,
            -63.3,
            41.1,
            "N",
            None,
        ),
    ],
    "question_pairs": [
        (-5, True, "Early but test: zu?", "ZU zu", None),
        (1, False, "Don't ZU-ba, KIL!", None, 1),
        (2, False, "", "?!...", 0),
        (3, False, "ВЛОМ влом é\r\nba\tNA", LONG_TEXT, None),
        (2**62, False, "x" * 400, "y" * 401, 0),
    ],
    "forum_comments": [
        (
            1,
            False,
            ' "Quoted", back\\slash\\"\r\nba\rkil\n\nzu 😀 ',
            1,
            0,
            1,
            0,
            0,
            None,
        ),
        (2, False, None, 0, 0, 0, 0, 0, 0),
        (3, False, "", 0, 0, 0, 0, 0, 0),
        (4, False, "NA", None, 0, 0, 0, 1, 0),
        (6, True, LONG_TEXT, None, None, None, None, None, None),
        (7, True, "#hash\r", None, None, None, None, None, None),
        (8, True, "  ", None, None, None, None, None, None),
    ],
    "word_vector_lines": [
        (1, "9 300"),
        (2, format_vector_line("zu", 9.0)),
        (3, format_vector_line("ba", 1.0) + " \t"),
        (4, ""),
        (5, format_vector_line("zu", -0.5)),
        (6, format_vector_line("zu", 3.0, width=299)),
        (7, format_vector_line("kil", 0.25, width=298) + " +1.5E-2 .5"),
        (8, format_vector_line("null", 2.0)),
        (9, format_vector_line("ZU", 4.0)),
        (10, format_vector_line("ba", 5.0, width=299) + " nan"),
        (11, format_vector_line("ba", 5.0, width=299) + " 1f"),
        (12, format_vector_line("", 6.0)),
        (13, format_vector_line("kil ", 7.0)),
    ],
    "digit_images": [
        (1, False, 0, [index % 256 for index in range(784)]),
        (2, False, 12, [0] * 784),
        (3, False, 4, [255] * 783),
        (5, False, None, [255] * 784),
        (7, True, None, []),
        (8, True, None, [index % 7 for index in range(784)]),
    ],
    "validation_scores": [
        (1, 1, 1, "toxic", True, 1.0, 0.0),
        (1, 1, 2, "toxic", True, 0.0, 0.5),
        (1, 1, 2, "toxic", True, 0.0, 0.5),
        (1, 1, 3, "toxic", True, 1.0, 0.5),
        (1, 1, 4, "toxic", True, 1.0, 1.0),
        (1, 1, 5, "toxic", True, 0.0, -0.0),
        (1, 2, 1, "toxic", True, 1.0, None),
        (1, 2, 2, "toxic", True, None, 0.125),
        (1, 1, 1, "threat", True, 0.0, 1.0),
        (1, 1, 1, "Threat", True, 0.5, 0.25),
        (2, 1, 1, "age", False, 30.0, -0.5),
        (2, 2, 1, "age", False, 0.0, 28.0),
    ],
    "training_log": [
        (1, 1, LEAP_DAY, 0.5, 0.5, 0.25),
        (1, 2, LEAP_DAY, 0.5, 0.1, 0.25),
        (1, 2, DST_GAP_TIME, 0.5, 0.5, 0.25),
        (1, 40_000, LEAP_DAY, 0.5, 0.75, 0.25),
        (1, 40_001, LEAP_DAY, 0.5, 0.25, None),
        (1, 40_001, LEAP_DAY, 0.5, 0.25, 0.125),
        (1, 40_001, DST_GAP_TIME, 0.5, None, 0.5),
        (2, 1, LEAP_DAY, 0.5, None, 0.5),
        *((3, epoch * 10_000, LEAP_DAY, None, 0.5, None) for epoch in range(1, 9)),
    ],
}


def write_table(
    output_dir: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    output_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / f"{file_name or name}.parquet")


def write_edge_case_tables(output_dir: Path) -> str:
    for name, rows in ROWS.items():
        write_table(output_dir, name, rows)
    return str(output_dir)
