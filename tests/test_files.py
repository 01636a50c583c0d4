"""Tests for file ingestion and submission export. All file contents, including malformed ones, are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from modelyard.plans.clicks.features import click_features, read_clicks
from modelyard.plans.clicks.ingest import ingest_clicks
from modelyard.plans.comments.features import LABELS
from modelyard.plans.comments.ingest import ingest_comments
from modelyard.plans.digits.ingest import ingest_digits
from modelyard.plans.loans.categories import loan_frequencies
from modelyard.plans.loans.ingest import ingest_loans, profile_csv_columns
from modelyard.plans.loans.report import loan_files_to_report
from modelyard.plans.passengers.ingest import ingest_passengers
from modelyard.plans.scores.export import export_submissions
from modelyard.plans.trips.features import trip_features
from modelyard.plans.trips.ingest import ingest_trips
from modelyard.sources.csv_files import read_csv, read_first_records
from modelyard.sources.pixel_files import read_pixel_table
from modelyard.sources.submissions import Template, write_predictions
from modelyard.sources.tables import read_table
from modelyard.storage import Folder, VersionedOutput
from tests.compare import read_pandas_table

EDGE_CASE_TEXTS = [
    'say "hi", go',
    "a\r\nb\rc\nd",
    " pad\t",
    "back\\",
    '\\"',
    '"',
    '""',
    "\n",
    "#x",
    "é😀",
    "end\r",
    " ",
]
CLICK_HEADER = "ip,app,device,os,channel,click_time"


@pytest.fixture
def deliver(tmp_path):
    def write_csv_files(name, *files):
        (tmp_path / name).mkdir()
        for file_no, content in enumerate(files):
            (tmp_path / name / f"{file_no:03d}.csv").write_bytes(content.encode())
        return str(tmp_path / name)

    return write_csv_files


def test_round_trip_preserves_special_characters(spark, out):
    df = spark.createDataFrame(
        list(enumerate([*EDGE_CASE_TEXTS, None])), "id long, text string"
    )
    write_predictions(df, out.root, df.columns)
    assert (
        sorted(read_csv(spark, out.root, df.schema, line_end="\n").collect())
        == df.collect()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_comments_handles_multiline_text(spark, deliver, line_end):
    test_lines = [
        f'{key},"' + text.replace('"', '""') + '"'
        for key, text in enumerate(EDGE_CASE_TEXTS)
    ]
    train_lines = [
        ",".join(["comment_id", "comment_text", *LABELS]),
        "-1,NA,1,0,0,0,0,",
        '-2,"",0,0,0,0,0,1',
        "",
    ]
    train = deliver("train", line_end.join(train_lines))
    test = deliver("test", line_end.join(["comment_id,comment_text", *test_lines, ""]))
    rows = (
        ingest_comments(spark, train, test, line_end=line_end)
        .orderBy("comment_id")
        .collect()
    )
    assert [row.comment_text for row in rows] == [None, None, *EDGE_CASE_TEXTS]
    assert [(row.is_test, row.toxic, row.identity_hate) for row in rows[:3]] == [
        (False, 0, 1),
        (False, 1, None),
        (True, None, None),
    ]


def test_ingest_passengers_handles_crlf_line_endings(spark, deliver, out):
    feature_header = (
        "pclass,full_name,sex,age,sibsp,parch,ticket,fare,cabin,embarked\r\n"
    )
    train = deliver(
        "train",
        f'passenger_id,survived,{feature_header}1,0,3,"Åbel, Mr. ""Bo""",male,NA,0,1,007,7.25,,S\r\n',
    )
    test = deliver(
        "test", f"passenger_id,{feature_header}2,1,Oro,female,0.5,0,0, 9,,NA,\r\n"
    )
    ingest_passengers(spark, train, test, out_dir=out.root)
    assert sorted(map(tuple, read_table(spark, out.root, "passengers").collect())) == [
        (1, False, 0, 3, 'Åbel, Mr. "Bo"', "male", None, 0, 1, "007", 7.25, None, "S"),
        (2, True, None, 1, "Oro", "female", 0.5, 0, 0, " 9", None, None, None),
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("a,c\n1,2\n", "no column, or several, for b"),
        ("a,b,a\n1,2,3\n", "no column, or several, for a"),
        ("a,b\n1,x\n", "CAST_INVALID_INPUT"),
        ("a,b\n1,2,3\n", "record 1 of .* doesn't have 2 fields"),
        ('a,b\n1,"2\n3,4\n', "ends inside a quoted field"),
    ],
)
def test_read_csv_raises_on_schema_mismatch(spark, deliver, content, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, deliver("bad", content), "a int, b int").collect()


def test_loan_ingestion_is_idempotent_and_feeds_report(spark, tiny_dir, tmp_path, out):
    paths = []
    column_mapping = {
        "loan_id": "id",
        "loan_use": "use",
        "loan_date": "date",
        "region_name": "region",
    }
    for name in ("loans", "loan_regions"):
        export_pdf = (
            read_pandas_table(tiny_dir, name)
            .convert_dtypes()
            .rename(columns=column_mapping)
            .assign(tags="#a, #b")
        )
        export_pdf.iloc[:, ::-1].to_csv(
            path := tmp_path / f"{name}.csv", index=False, lineterminator="\r\n"
        )
        paths.append(str(path))
    ingest_loans(spark, *paths, out_dir=out.root)
    records_df = loan_files_to_report(spark, *paths, out_dir=out.root)
    for name in ("loans", "loan_regions"):
        expected_df = read_table(spark, tiny_dir, name).replace(["", "NA"], None)
        actual_df = read_table(spark, out.root, name)
        assert Counter(expected_df.collect()) == Counter(actual_df.collect())
        assert (
            records_df.where(col("table_name") == name).count() == expected_df.count()
        )
    report = Folder(spark, *VersionedOutput(out.child("report")).current())
    assert sorted(report.read("frequencies").collect()) == sorted(
        loan_frequencies(spark, out.root).collect()
    )


def test_schema_inference_uses_all_records(spark, deliver):
    path = deliver(
        "loans", "a,b.c,d,e\n" + "1,2,3,\n" * 500, 'a,b.c,d,e\n-4,1.0E7,"5\n",\n'
    )
    assert [tuple(row) for row in profile_csv_columns(spark, path).collect()] == [
        ("a", 1, "integer", 501, 501),
        ("b.c", 2, "float", 501, 501),
        ("d", 3, "other", 501, 501),
        ("e", 4, "other", 501, 0),
    ]
    assert [dtype for _, dtype in read_csv(spark, path, line_end="\n").dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]


def test_read_first_records_spans_files(spark, deliver):
    path = deliver("log", "a\n9\n2\n", "a\n1\n")
    assert [
        row.a for row in read_first_records(spark, path, "a long", 2, "a").collect()
    ] == [1, 2]


def test_click_ingestion_is_idempotent_for_valid_and_rejected_rows(spark, deliver, out):
    header = f"{CLICK_HEADER},attributed_time,is_attributed\n"
    valid_fields = "7,1,1,1,1,2024-03-10 02:30:00"
    lines = [
        f"{valid_fields},,1",
        f"{valid_fields},,1",
        f"{valid_fields},,",
        f"{valid_fields},never,0",
        "7,1,,1,1,2024-03-10 09:00:00,,0",
        "8,1",
    ]
    train = deliver("train", header + "\n".join(lines))
    test = deliver("test", f"click_id,{CLICK_HEADER}\n1,{valid_fields}\n")
    day = date(2024, 3, 10)
    expected = {
        (False, day, 2, 3, 2, 1),
        (False, None, 0, 1, 0, 0),
        (True, day, 1, 0, 0, 1),
    }
    for _ in range(2):
        assert (
            set(
                map(
                    tuple, ingest_clicks(spark, train, test, out_dir=out.root).collect()
                )
            )
            == expected
        )
    reasons = dict(out.read("rejected_clicks").groupBy("reason").count().collect())
    assert reasons == {
        "label is not 0 or 1": 1,
        "malformed record": 2,
        "missing device": 1,
    }

    late_path = deliver("late", f"{header}{valid_fields},,0\n")
    assert (False, day, 3, 3, 2, 1) in map(
        tuple, ingest_clicks(spark, late_path, test, out_dir=out.root).collect()
    )


def test_reingesting_corrected_file_or_equivalent_path_replaces_previous_load(
    spark, deliver, tmp_path, out
):
    header = f"{CLICK_HEADER},attributed_time,is_attributed\n"
    valid_fields = "7,1,1,1,1,2024-03-10 02:30:00"
    train = deliver("train", f"{header}{valid_fields},,1\n{valid_fields},,\n")
    test = deliver("test", f"click_id,{CLICK_HEADER}\n1,{valid_fields}\n")

    def load(path):
        counts = (
            ingest_clicks(spark, path, test, out_dir=out.root)
            .where("NOT is_test")
            .first()
        )
        return (
            counts.n_loaded,
            counts.n_rejected,
            {row.click_id for row in read_clicks(spark, out.root).collect()},
        )

    *counts, first_ids = load(train)
    assert counts == [1, 1]
    (tmp_path / "train" / "000.csv").write_text(
        f"{header}{valid_fields},,1\n{valid_fields},,0\n"
    )
    *counts, ids = load(train)
    assert counts == [2, 0] and first_ids < ids and len(ids) == 3
    assert load(f"file://{train}/../train/") == (2, 0, ids)
    *counts, ids = load(deliver("late", f"{header}{valid_fields},,0\n"))
    assert counts == [3, 0] and len(ids) == 4
    assert sorted(
        row.channels_on_ip for row in click_features(spark, out.root).collect()
    ) == [1, 3, 3, 3]
    with pytest.raises(ValueError, match="no column, or several, for ip;"):
        load(deliver("renamed", f"address{header[2:]}{valid_fields},,0\n"))


def test_click_headers_are_resolved_per_file(spark, deliver, out):
    click_time = "2024-03-10 02:30:00"
    standard_csv = (
        f"{CLICK_HEADER},attributed_time,is_attributed\n1,2,3,4,5,{click_time},,0\n"
    )
    header = 'Is_Attributed,note,"app",address,device,os,channel,click_time,attributed_time\n'
    ragged_lines = [f"1,x,2,7,3,4,5,{click_time}", f"1,x,2,8,3,4,5,{click_time},,"]
    train = deliver(
        "train",
        standard_csv,
        header + "\n".join([f'1,"a, ""b""",2,"6",3,4,5,{click_time},', *ragged_lines]),
        header,
        standard_csv,
    )
    test = deliver("test", f"{CLICK_HEADER},click_id\n9,2,3,4,5,{click_time},40\n")
    ingest_clicks(spark, train, test, out_dir=out.root, headings={"address": "ip"})
    clicks = read_clicks(spark, out.root).orderBy("click_id").collect()
    assert [(row.ip, row.is_attributed) for row in clicks] == [
        (1, 0),
        (6, 1),
        (1, 0),
        (9, None),
    ]
    assert {(row.app, row.device, row.os, row.channel) for row in clicks} == {
        (2, 3, 4, 5)
    } and clicks[-1][0] == 40
    rejected = (
        out.read("rejected_clicks")
        .select("row_no", "ip", "reason", "line_text")
        .collect()
    )
    assert sorted(rejected) == [
        (3, 7, "malformed record", ragged_lines[0]),
        (4, 8, "malformed record", ragged_lines[1]),
    ]


def test_trip_ingestion_is_idempotent_and_feeds_downstream_jobs(spark, deliver, out):
    shared_header = "passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag"
    header = (
        f"id,vendor_id,pickup_datetime,dropoff_datetime,{shared_header},trip_duration"
    )
    train = deliver(
        "train",
        f"{header}\nNA,1, 2024-03-10 02:30:00 ,NA,9,-0.30000000000000004,2,3,4,N,60\n",
    )
    test = deliver(
        "test",
        f"id,vendor_id,pickup_datetime,{shared_header}\nb,2,2024-02-30 00:00:00,,1,2,3,4,y\n",
    )
    for _ in range(2):
        assert sorted(
            map(tuple, ingest_trips(spark, train, test, out_dir=out.root).collect())
        ) == [
            (
                "NA",
                False,
                1,
                " 2024-03-10 02:30:00 ",
                None,
                9,
                -0.30000000000000004,
                2,
                3,
                4,
                "N",
                60,
                True,
            ),
            (
                "b",
                True,
                2,
                "2024-02-30 00:00:00",
                None,
                None,
                1,
                2,
                3,
                4,
                "y",
                None,
                False,
            ),
        ]
    assert dict(
        trip_features(spark, out.root).select("trip_id", "passengers").collect()
    ) == {"NA": 1, "b": None}


def test_images_are_numbered_across_files_and_splits(spark, deliver, out):
    def make_pixel_line(intensity, size=784):
        return ",".join([str(intensity)] * size) + "\n"

    first_csv = "header\n" + "".join(
        f"{intensity % 10}," + make_pixel_line(intensity) for intensity in range(40)
    )
    train = deliver(
        "train",
        first_csv,
        "header\n",
        f"header\n1,{make_pixel_line(0, 783)},{make_pixel_line(41)}2,{make_pixel_line(256)}3,x,{make_pixel_line(0, 783)}",
    )
    test = deliver(
        "test",
        f"header\r\n\r\n{make_pixel_line(1).strip()}\r\n{make_pixel_line(2, 785)}",
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = (
            ingest_digits(spark, train, test, out_dir=out.root)
            .orderBy("is_test", "row_no")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (False, intensity + 1, intensity % 10, [intensity] * 784)
        for intensity in range(40)
    ]
    assert [tuple(row) for row in rows] == [
        *expected,
        (False, 42, None, [41] * 784),
        (True, 2, None, [1] * 784),
    ]
    assert sorted(row.row_no for row in out.read("rejected_lines").collect()) == [
        1,
        3,
        41,
        43,
        44,
    ]


def test_pixel_columns_are_resolved_by_name(spark, deliver):
    pixel_cols = [f"pixel{i}" for i in range(784)]
    pixels = [i % 251 for i in range(784)]

    def to_csv(*records):
        return "".join(",".join(map(str, fields)) + "\n" for fields in records)

    reversed_record = ['"a,b"', *reversed(pixels), 7]
    reversed_csv = to_csv(
        ["id", *reversed(pixel_cols), "digit"], reversed_record, [*reversed_record, 0]
    )
    path = deliver("train", to_csv(["label", *pixel_cols], [3, *pixels]), reversed_csv)
    rows = read_pixel_table(spark, path, labelled=True).orderBy("row_no").collect()
    assert [row.reason for row in rows] == [None, None, "not 784 pixels"]
    assert [(row.digit, row.pixels) for row in rows[:2]] == [(3, pixels), (7, pixels)]
    with pytest.raises(ValueError, match="no column, or several, for label;"):
        read_pixel_table(
            spark,
            deliver("unnamed", to_csv([*pixel_cols, "target"], [*pixels, 1])),
            labelled=True,
        )


def test_template_preserves_header_row_order_and_extra_columns(spark, deliver, out):
    header = "p.1,note,Id\n"
    path = deliver(
        "template",
        header + '0.5,"a, ""b""\nc",09\n0.5,NA,3\n',
        header + "0.5,,7\n0.5, x ,3\n0.5,y,none\n",
    )
    template = Template.read(spark, path, ["id", "p"], {"Id": "id", "p.1": "p"})
    submission_df = template.submit(
        spark.createDataFrame([(3, 0.25), (9, 1.0), (4, 0.0)], "id long, p float"),
        out.root,
    )
    lines = [
        file.read_text().removeprefix(header)
        for file in sorted(Path(out.root).rglob("*.csv"))
    ]
    assert (
        "".join(lines)
        == '1.0,"a, ""b""\nc",09\n0.25,NA,3\n0.5,,7\n0.25, x ,3\n0.5,y,none\n'
    )
    assert submission_df.orderBy("row_no").collect() == [
        (9, 1, 1),
        (3, 0.25, 2),
        (7, 0.5, 3),
        (3, 0.25, 4),
        (None, 0.5, 5),
    ]
    with pytest.raises(ValueError, match="no column, or several, for p;"):
        Template.read(spark, path, ["id", "p"])


def test_single_file_submission_is_sorted(spark, tmp_path):
    df = spark.range(11, 8, -1).withColumn("p", col("id") / 4)
    output_path = write_predictions(
        df, str(tmp_path / "csv"), {"Id": "id", "Score": "p"}, single_file=True
    )
    assert [file.read_text() for file in Path(output_path).glob("*.csv")] == [
        "Id,Score\n9,2.25\n10,2.5\n11,2.75\n"
    ]


def test_export_replaces_previous_version(spark, odd_dir, tmp_path):
    scores_df = read_table(spark, odd_dir, "validation_scores")
    template_df = spark.createDataFrame(
        [(1, 9, 0.5), (1, 2, 0.5), (1, 1, 0.5), (2, 1, 0.5)],
        "model_id long, example_id long, toxic double",
    )
    for single_file in (False, True):
        result_df = export_submissions(
            template_df, scores_df, str(tmp_path / "csv"), single_file
        )
        assert sorted(map(tuple, result_df.collect())) == [
            (1, 1, 0.0),
            (1, 2, 0.125),
            (1, 9, 0.5),
            (2, 1, 0.5),
        ]
    files = tmp_path.glob("csv/submissions/_versions/00000002-*/model_id=1/*.csv")
    assert [file.read_text() for file in files] == [
        "example_id,toxic\n1,0.0\n2,0.125\n9,0.5\n"
    ]
    subset_df = export_submissions(
        template_df.where("example_id = 9"), scores_df, str(tmp_path / "csv")
    )
    assert subset_df.collect() == [(1, 9, 0.5)]
    assert [
        path.name
        for path in tmp_path.glob("csv/submissions/_versions/00000003-*/model_id=*")
    ] == ["model_id=1"]
