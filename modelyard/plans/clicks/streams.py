"""Streaming click jobs. Each run processes only the data added since the last run with the same ``out_dir``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    regexp_extract,
    url_decode,
    when,
)

from modelyard.models.persistence import load_pipeline
from modelyard.operators.reshaping import to_named_columns
from modelyard.operators.sampling import batch_number
from modelyard.plans.clicks.conversion import RAW_TASK, score_clicks
from modelyard.plans.clicks.features import (
    RAW_FEATURES,
    build_raw_examples,
    read_clicks,
)
from modelyard.plans.clicks.ingest import HEADER_ALIASES, parse_clicks
from modelyard.sources.csv_files import HeaderMapping
from modelyard.sources.tables import SCHEMAS, train_rows, unlabelled_rows
from modelyard.sources.text_files import add_file_metadata, number_lines
from modelyard.storage import Folder, materialize
from modelyard.streaming.batches import (
    BATCH_ID,
    FILES_PER_BATCH,
    BatchTable,
    KeyedTable,
    append_stream,
    for_each_batch,
    stream_files,
)
from modelyard.streaming.incremental import MAX_CHUNKS_PER_PASS, fit_incremental
from modelyard.streaming.replay import ChunkLog

CHUNK_ROWS = 102_400
# Captures the last run of digits before the first dot in a file name, e.g. 00017 in clicks-2024-00017.csv.bz2.
FILE_NUMBER = r"/[^/.]*?(\d+)[^/.\d]*(?:\.[^/]*)?$"


def stream_examples(
    spark: SparkSession,
    input_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the feature vector and label of each new training click to a table, and record micro-batch sizes."""
    out = Folder.for_job(spark, "stream_examples", out_dir)
    examples = BatchTable(
        out, "examples", "click_id long, features array<long>, label int"
    )
    batch_sizes = BatchTable(out, "batch_sizes", "n_rows long")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        examples.write(batch_df, batch_id)
        batch_sizes.write(
            examples.read([batch_id]).agg(count("*").alias("n_rows")), batch_id
        )

    clicks = build_raw_examples(
        train_rows(
            stream_files(spark, input_dir, SCHEMAS["ad_clicks"], files_per_batch)
        )
    )
    for_each_batch(
        clicks.select("click_id", array(*RAW_FEATURES).alias("features"), "label"),
        write_batch,
        out,
    )
    return examples.read().drop(BATCH_ID)


def stream_ip_counts(
    spark: SparkSession,
    input_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running click counts per ``(is_test, ip)``, upserting only the keys that changed."""
    out = Folder.for_job(spark, "stream_ip_counts", out_dir)
    key_cols = ["is_test", "ip"]
    schema = "is_test boolean, ip long, n_clicks long, channels_on_ip long"
    table = KeyedTable(BatchTable(out, "ip_counts", schema), key_cols)
    clicks_by_ip = stream_files(
        spark, input_dir, SCHEMAS["ad_clicks"], files_per_batch
    ).groupBy(*key_cols)
    counts = clicks_by_ip.agg(
        count("*").alias("n_clicks"), count("channel").alias("channels_on_ip")
    )
    for_each_batch(counts, table.upsert, out, output_mode="update")
    return table.read()


def stream_scores(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new test clicks with a saved pipeline and append their download probabilities to a table."""
    clicks = unlabelled_rows(
        stream_files(spark, input_dir, SCHEMAS["ad_clicks"], files_per_batch)
    )
    scores = score_clicks(load_pipeline(Folder(spark, model_dir)), clicks)
    return append_stream(
        scores, Folder.for_job(spark, "stream_scores", out_dir), "scores"
    )


def click_incremental_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
    chunks_at_once: int = MAX_CHUNKS_PER_PASS,
) -> DataFrame:
    """Incrementally fit a logistic download model by streaming the training log in chunks, in a single pass.

    The first chunk is held out and scored after every update. A small log is split into ten chunks. Each micro-batch
    reads ``chunks_at_once`` chunks, capped at a third of the log. Later runs train on clicks with higher IDs.
    """
    out = Folder.for_job(spark, "click_incremental_fit", out_dir)
    examples = build_raw_examples(train_rows(read_clicks(spark, data_dir))).drop(
        "is_test"
    )
    chunk_log = ChunkLog(examples, "click_id", out.child("chunks"))
    n_chunks = chunk_log.append_new_rows(
        lambda n_rows: min(chunk_rows, math.ceil(n_rows / 10))
    )
    stream = chunk_log.stream(max(1, min(chunks_at_once, math.ceil(n_chunks / 3))))

    def prepare_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return batch_df.drop("click_id").withColumns(
            {"chunk_no": lit(0), "rejected": lit(False)}
        )

    history = fit_incremental(stream, prepare_batch, RAW_TASK, out, chunks_at_once)
    return history.selectExpr("file_no AS chunk_no", "rows_seen", "weights", "accuracy")


def stream_learning(
    spark: SparkSession,
    input_dir: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_ALIASES,
    file_number: str = FILE_NUMBER,
    chunk_rows: int = CHUNK_ROWS,
    files_per_batch: int = FILES_PER_BATCH,
    chunks_at_once: int = MAX_CHUNKS_PER_PASS,
) -> DataFrame:
    """Incrementally fit the logistic download model on raw training CSV files, ordered by file sequence number.

    ``file_number`` is a regex whose first group captures that number from the path. Numbering starts at 0, and a file
    is processed only after all earlier ones. Files are split into chunks, and the first chunk overall is held out.
    Invalid lines go to ``rejected_lines``. Returns the weights and holdout accuracy after each chunk, across all runs.
    """
    out = Folder.for_job(spark, "stream_learning", out_dir)
    rejected_table = BatchTable(
        out,
        "rejected_lines",
        "file_no int, line_no long, reason string, line_text string",
    )

    def prepare_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        clicks = parse_clicks(
            number_lines(batch_df, header=True, per_file=True),
            is_test=False,
            headings=headings,
        )
        derived_cols = {
            "file_no": regexp_extract(url_decode("file"), file_number, 1).try_cast(
                "int"
            ),
            "chunk_no": batch_number(col("line_no") - 1, chunk_rows).cast("int"),
            "rejected": isnotnull("reason"),
            "label": "is_attributed",
            "line_text": when(isnotnull("reason"), col("line_text")),
        }
        prepared_df = materialize(
            clicks.select(
                *RAW_FEATURES, "line_no", "reason", *to_named_columns(derived_cols)
            )
        )
        rejected_table.write(
            prepared_df.select("file_no", "line_no", "reason", "line_text").dropna(),
            batch_id,
        )
        return prepared_df.drop("line_no", "reason", "line_text")

    lines = add_file_metadata(
        stream_files(spark, input_dir, "value string", files_per_batch, "text")
    )
    return fit_incremental(lines, prepare_batch, RAW_TASK, out, chunks_at_once)
