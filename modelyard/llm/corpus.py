"""Corpus readers, and the helpers that operators use to partition and batch text across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions import quoted
from modelyard.llm import arrays
from modelyard.llm.workers import release_memory
from modelyard.operators.joins import Lookup
from modelyard.session import shuffle_partitions
from modelyard.storage import Folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

BLOCK_BYTES_CONF = "spark.modelyard.llm.blockBytes"


def read_documents(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the documents table. With ``spread``, repartition it across all cores if it is under one block per core."""
    return _read(spark, data_dir, "documents.parquet", DOCUMENTS_SCHEMA, spread)


def read_pages(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return _read(spark, data_dir, "pages.parquet", PAGES_SCHEMA, spread)


def block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a task processes at once. Memory use is about 50x this; results don't depend on it."""
    return int(spark.conf.get(BLOCK_BYTES_CONF, str(4 << 20)))


def estimate_num_blocks(spark: SparkSession, total_bytes: float) -> int:
    """Return the number of blocks or buckets needed for ``total_bytes``, with at least one per shuffle partition."""
    return max(shuffle_partitions(spark), math.ceil(total_bytes / block_bytes(spark)))


def group_round_robin(df: DataFrame, bucket_col: str, *other_cols: str) -> GroupedData:
    """Group by a block or bucket id, assigning consecutive ids to partitions round-robin.

    Each partition holds only a few of these large groups, so hash partitioning would cause skew.
    """
    return df.repartitionById(shuffle_partitions(df.sparkSession), bucket_col).groupBy(
        bucket_col, *other_cols
    )


def text_or_empty(name: str) -> Column:
    return coalesce(col(quoted(name)).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so that other columns cannot collide with temporary ones."""
    return docs.select(
        col(quoted(key)).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )


def text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    prefix = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
    return [prefix + base_name for base_name in base_names]


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def add_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column,
    repeatable: bool = False,
) -> DataFrame:
    """Add the columns that ``compute`` derives row by row from Arrow arrays of ``inputs``, without a shuffle.

    The first input must be string or binary and is passed as bytes, one block at a time. Other columns stay in the JVM.
    Setting ``repeatable`` marks the UDF as deterministic, which lets Spark reuse a downstream shuffle across consumers,
    but also makes it re-evaluate the UDF for every filter on its output.
    """
    output_type = StructType.fromDDL(schema)
    max_bytes = block_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(output_type)

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_input, *other_inputs = batch.flatten()
            texts = arrays.to_binary_array(first_input)
            for row_slice in arrays.iter_segment_batches(
                arrays.get_data_and_offsets(texts)[1], max_bytes
            ):
                columns = compute(
                    texts[row_slice], *(values[row_slice] for values in other_inputs)
                )
                yield pa.record_batch(dict(columns), arrow_schema).to_struct_array()
                release_memory()
            # Drop these references now; otherwise this batch stays in memory while the next one is read.
            del batch, first_input, other_inputs, texts

    udf = arrow_udf(compute_blocks, output_type)
    input_struct = struct(
        *(column.alias(f"input{index}") for index, column in enumerate(inputs))
    )
    computed = (udf if repeatable else udf.asNondeterministic())(input_struct)
    [temp_col] = make_temp_column_names(df, "computed")
    return flatten_struct(df.withColumn(temp_col, computed), temp_col)


def sample_texts(
    texts: DataFrame, sample_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample about ``sample_size`` distinct ``text`` values per group, each with its sampling hash in ``ticket``.

    The hash depends only on the text, so neither row order nor duplicates affect the sample.
    """
    hashed = texts.select(*by, "text", pmod(xxhash64("text"), 1 << 52).alias("ticket"))
    counts = hashed.groupBy(*by).agg(approx_count_distinct("ticket").alias("_texts"))
    with_counts = (
        Lookup.of(counts).attach(hashed, by)
        if by
        else hashed.withColumn("_texts", lit(counts.first()[0]))
    )
    sampled = with_counts.where(col("ticket") / (1 << 52) * col("_texts") < sample_size)
    return sampled.select(*by, "text", "ticket").distinct()


def _read(
    spark: SparkSession, data_dir: str, file: str, schema: str, spread: bool
) -> DataFrame:
    folder = Folder(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    df = folder.read(file, schema)
    if spread and folder.size_in_bytes(file) < n_cores * block_bytes(spark):
        return df.repartition(n_cores, df.columns[0])
    return df
