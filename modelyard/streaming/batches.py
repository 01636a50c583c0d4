"""Streaming file sources and idempotent micro-batch sinks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from modelyard.storage import Folder, VersionedOutput, create_small_table

BATCH_ID = "batch_id"
FILES_PER_BATCH = 1000


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int,
    file_format: str = "parquet",
    nested: bool = False,
) -> DataFrame:
    """Stream files from a folder, oldest first, recursing into subfolders if ``nested``. CSV files need a header."""
    options = {
        "header": True,
        "escape": '"',
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": nested,
    }
    return spark.readStream.load(path, file_format, schema, **options)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: Folder,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch of the data that has arrived since the last run, then stop."""
    _run_available_batches(
        stream.writeStream.outputMode(output_mode).foreachBatch(handler), folder
    )


def append_stream(stream: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Append all rows that have arrived since the last run to a table, exactly once, and return the table."""
    _run_available_batches(
        stream.writeStream.format("parquet").option("path", folder.path(name)), folder
    )
    return folder.read(name, stream.schema)


def _run_available_batches(writer: DataStreamWriter, folder: Folder) -> None:
    query = (
        writer.option("checkpointLocation", folder.path("progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch ID. Rewriting a batch replaces only that batch's rows."""

    folder: Folder
    name: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.folder.publish(f"{self.name}/{BATCH_ID}={batch_id}", df.write.parquet)

    def batch_ids(self) -> list[int]:
        return list(self._paths("*"))

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or only the given batch IDs without listing the other partitions."""
        spark = self.folder.spark
        root = self.folder.path(self.name)
        schema = f"{self.schema}, {BATCH_ID} long"
        paths = (
            self._paths("*").values()
            if batches is None
            else [self._paths(batch)[batch] for batch in batches]
        )
        if not paths:
            return create_small_table(spark, [], schema)
        return spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def _paths(self, pattern: int | str) -> dict[int, str]:
        """Map each committed batch ID that matches ``pattern`` to the path of its current version."""
        versions = VersionedOutput(
            self.folder.child(f"{self.name}/{BATCH_ID}={pattern}")
        ).history()
        return {
            int(re.findall(rf"/{BATCH_ID}=(\d+)/", path)[-1]): path for path in versions
        }


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, backed by plain Parquet.

    An upsert writes only the changed rows, and reads return the latest row for each key. Every
    ``snapshot_every``-th batch writes a full snapshot, which bounds the number of batches a read has to scan.
    """

    versions: BatchTable
    key: Sequence[str]
    snapshot_every: int = 50

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.snapshot_every == 0:
            versioned_df = updates_df.withColumn(BATCH_ID, lit(batch_id))
            updates_df = self._latest(
                versioned_df.unionByName(self._since_snapshot(batch_id))
            )
        self.versions.write(updates_df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally considering only batch IDs less than ``before``."""
        return self._latest(self._since_snapshot(before))

    def _since_snapshot(self, before: int | None) -> DataFrame:
        last_batch_id = (
            max(self.versions.batch_ids(), default=-1) if before is None else before - 1
        )
        return self.versions.read(
            range(
                max(0, last_batch_id - last_batch_id % self.snapshot_every),
                last_batch_id + 1,
            )
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in versioned_df.columns if name not in (*self.key, BATCH_ID)
        ]
        return versioned_df.groupBy(*self.key).agg(
            *(max_by(name, BATCH_ID).alias(name) for name in value_cols)
        )
