"""Exact deduplication using only built-in Spark functions.

Rows are shuffled once, on a 128-bit hash of their content. Within a hash they are grouped by the content itself, so a
collision can't merge different texts. Groups that are skewed by row count or bytes are salted across several tasks;
their canonical row is chosen up front, from one pre-aggregated row per salt. The salt is derived from the row id. If
duplicate ids still leave a task overloaded, skewed groups are materialized with unique row numbers and salted on those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    replace,
    row_number,
    struct,
    unhex,
    xxhash64,
)

from modelyard.functions import quoted
from modelyard.llm.corpus import text_or_empty, make_temp_column_names
from modelyard.session import shuffle_partitions
from modelyard.storage import materialize, materialize_with_metric

WHITE_SPACE = "\t\n\x0b\x0c\r "
_MIN_ROWS_PER_SALT = 64
_MIN_BYTES_PER_SALT = 1 << 20
# Expressed as a multiple of the target load per salt.
_MAX_LOAD_PER_SALT = 3


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    fingerprint: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Texts are duplicates if equal after ``normalize``.

    Each group keeps the text with the most code points, breaking ties by smallest id, nulls last. Null text is
    treated as empty. Exactly one row per group is ``kept``, even if that row is itself duplicated. Empty input gives
    empty output, and existing columns with the output names are overwritten. Skewed groups are salted across tasks,
    even if their rows are identical or have null ids.
    """
    temp_cols = make_temp_column_names(
        docs, "hash", "salts", "salt", "copy", "local", "outcome"
    )
    hash_col, n_salts_col, salt_col, row_id_col, local_result_col, global_result_col = (
        temp_cols
    )
    raw_text = text_or_empty(text)
    doc_id = col(quoted(key))
    content = normalize(raw_text)
    n_bytes = octet_length(raw_text)
    sort_key = struct(
        (-length(raw_text)).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(raw_text).alias("spelling"),
        col(row_id_col).alias("copy"),
    )

    rows = docs.withColumn(hash_col, fingerprint(content))
    load_agg = _build_load_aggregator(docs, n_bytes)
    # The salt counts total fewer than eight per partition, which bounds the size of both broadcast tables.
    salt_counts = rows.groupBy(hash_col).agg(ceil(load_agg(n_bytes)).alias(n_salts_col))
    skewed_hashes, n_skewed = materialize_with_metric(
        salt_counts.filter(col(n_salts_col) > 1)
    )
    rows = rows.join(broadcast(skewed_hashes), hash_col, "left").withColumn(
        row_id_col, lit(0).cast("long")
    )
    is_skewed = col(n_salts_col).isNotNull()
    salt = pmod(xxhash64(doc_id, col(row_id_col)), col(n_salts_col))

    def resolve_groups(skewed_rows: DataFrame) -> tuple[DataFrame, float]:
        salted = skewed_rows.select(hash_col, salt, content, sort_key, n_bytes)
        return _resolve_skewed_groups(
            salted.toDF("hash", "salt", "content", "claim", "bytes"), load_agg
        )

    if n_skewed:
        resolved, max_load = resolve_groups(rows.filter(is_skewed))
        if max_load > _MAX_LOAD_PER_SALT:
            # Materialize the generated row ids so that they are stable across task retries.
            numbered = materialize(
                rows.filter(is_skewed).withColumn(
                    row_id_col, monotonically_increasing_id()
                )
            )
            rows, (resolved, _) = rows.filter(~is_skewed).unionByName(
                numbered
            ), resolve_groups(numbered)

    window = Window.partitionBy(hash_col, salt_col, content).orderBy(sort_key)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_stats = struct(
        first(sort_key).over(unbounded_window).alias("winner"),
        count("*").over(unbounded_window).alias("size"),
        (row_number().over(window) == 1).alias("leads"),
    )
    marked = (
        rows.withColumn(salt_col, salt)
        .repartition(hash_col, salt_col)
        .withColumn(local_result_col, window_stats)
    )
    local_result = col(local_result_col)
    if n_skewed:
        group_results = resolved.select(
            struct("leader", "winner", "size").alias(global_result_col)
        )
        global_result = col(global_result_col)
        marked = marked.join(
            broadcast(group_results),
            global_result["leader"] == local_result["winner"],
            "left",
        )
        winner = coalesce(global_result["winner"], local_result["winner"])
        size = coalesce(global_result["size"], local_result["size"])
    else:
        winner = local_result["winner"]
        size = local_result["size"]
    output_columns = {
        "keep_id": winner["id"],
        "group_size": size,
        "kept": local_result["leads"] & (local_result["winner"] == winner),
    }
    return marked.withColumns(output_columns).drop(*temp_cols)


def _build_load_aggregator(
    docs: DataFrame, n_bytes: Column
) -> Callable[[Column], Column]:
    """Build an aggregate over row sizes that measures a group's load in half partitions, by row count or bytes."""
    n_half_partitions = 2 * shuffle_partitions(docs.sparkSession)
    total_rows, total_bytes = docs.agg(count("*"), F.sum(n_bytes)).first()
    rows_per_salt = max(_MIN_ROWS_PER_SALT, total_rows / n_half_partitions)
    bytes_per_salt = max(_MIN_BYTES_PER_SALT, (total_bytes or 0) / n_half_partitions)
    return lambda sizes: greatest(
        count("*") / rows_per_salt, F.sum(sizes) / bytes_per_salt
    )


def _resolve_skewed_groups(
    rows: DataFrame, load_agg: Callable[[Column], Column]
) -> tuple[DataFrame, float]:
    """Return each salted subgroup's ``leader`` with its full group's ``winner`` and ``size``, and the maximum load."""
    aggregates = [
        F.min("claim").alias("leader"),
        count("*").alias("rows"),
        load_agg(col("bytes")).alias("load"),
    ]
    subgroups = rows.groupBy("hash", "salt", "content").agg(*aggregates)
    window = Window.partitionBy("hash", "content")
    group_stats = [
        F.min("leader").over(window).alias("winner"),
        F.sum("rows").over(window).alias("size"),
    ]
    return materialize_with_metric(
        subgroups.select("leader", "load", *group_stats), F.max("load")
    )
