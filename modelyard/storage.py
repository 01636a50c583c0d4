"""Storage for intermediate results and job outputs.

All data goes to durable storage that survives executor loss. Nothing is ever deleted: a job fails if its output
already exists, unless it is designed to be rerun, in which case it adds a new version.
"""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.session import run_concurrently

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHARED_FOLDER_LOCK = threading.Lock()
_VERSIONS_DIR = "_versions"
_COMMIT_MARKER = ".committed"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _SHARED_FOLDER_LOCK:
        if context.getCheckpointDir() is None:
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="modelyard-")
            )
    return configured_dir or context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute one aggregate (the row count by default) in the same pass."""
    metric = count("*") if metric is None else metric
    # An Observation object would leave the session unserializable in Spark 4.1, which breaks Spark ML models.
    observed_df = df.observe("measure", metric)
    stored_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics()
    # Spark drops the metric if it detects an empty result early. Recompute it in that case rather than assume a value.
    value = (
        metrics.apply("measure").get(0)
        if metrics.contains("measure")
        else stored_df.agg(metric).first()[0]
    )
    return stored_df, value or 0


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side data, such as model weights."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    ).coalesce(1)


@dataclass(frozen=True)
class Folder:
    """A folder of named Parquet tables and other outputs, on any file system that Spark supports."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, root: str | None = None
    ) -> Folder:
        """Return the folder at ``root``, defaulting to a unique folder for this run under the shared folder."""
        return cls(
            spark,
            root
            or f"{get_shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}",
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def child(self, name: str, instead: str | None = None) -> Folder:
        """Return the subfolder ``name``, or the folder at the override path ``instead`` if given."""
        return Folder(self.spark, instead or self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read an unversioned table, or the current version of a published one."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        # Separately published partitions have their partition directories under different parent paths.
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(
            *VersionedOutput(self.child(name)).current()
        )

    def write(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write a new table and read it back, so that downstream steps don't recompute it."""
        df.write.partitionBy(*by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Publish a new version of ``name``; see :meth:`VersionedOutput.publish`."""
        return VersionedOutput(self.child(name)).publish(write_fn)

    def replace(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Idempotently overwrite a table by publishing a new version, partitioned on ``by``, and read it back."""
        self.publish(name, df.write.partitionBy(*by).parquet)
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, such as the sections of a report."""
        write_tasks = [
            lambda name=name: self.write(name, builders[name]()) for name in builders
        ]
        return dict(zip(builders, run_concurrently(self.spark, write_tasks)))

    def exists(self, name: str) -> bool:
        fs, path = self._locate(self.path(name))
        return fs.exists(path)

    def address(self) -> str:
        """Return the folder's normalized, fully qualified URI."""
        fs, path = self._locate(self.root)
        return fs.makeQualified(path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the table ``name`` has any committed data files."""
        return bool(self.find(f"{name}/*.parquet"))

    def find(self, pattern: str) -> list[str]:
        """List the paths under this folder that match a glob pattern."""
        fs, path = self._locate(self.path(pattern))
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def is_folder(self) -> bool:
        fs, path = self._locate(self.root)
        return fs.isDirectory(path)

    def size_in_bytes(self, name: str) -> int:
        resolved_paths = map(self._locate, VersionedOutput(self.child(name)).current())
        return sum(
            fs.getContentSummary(path).getLength() for fs, path in resolved_paths
        )

    def create(self, name: str, content: bytes = b"") -> None:
        """Create a small file. Fails if it already exists."""
        fs, path = self._locate(self.path(name))
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file atomically."""
        self.create(
            staging_file := f"_incoming-{uuid.uuid4().hex[:12]}",
            json.dumps(value, indent=1).encode(),
        )
        self.move(staging_file, name)

    def read_json(self, name: str) -> Any:
        if not self.exists(name):
            raise FileNotFoundError(f"no {name} in {self.root}")
        fs, path = self._locate(self.path(name))
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        (fs, source), (_, target) = self._locate(self.path(old_name)), self._locate(
            self.path(new_name)
        )
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.root}")

    def _locate(self, location: str) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class VersionedOutput:
    """An output that is replaced atomically, on any file system or object store.

    Each version is written once to its own numbered folder under ``_versions`` and is never moved. It is committed
    by creating an empty marker file next to it. If a writer fails, readers therefore see either the old version or
    the new one, and reads in progress are unaffected. With concurrent writers, one complete version wins.
    """

    folder: Folder

    def publish(self, write_fn: Callable[[str], object]) -> str:
        """Write a new version with ``write_fn``, commit it as the current version, and return its path."""
        version_numbers = (
            int(path.rpartition("/")[2].partition("-")[0]) for path in self.history()
        )
        version = f"{_VERSIONS_DIR}/{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
        write_fn(self.folder.path(version))
        self.folder.create(version + _COMMIT_MARKER)
        return self.folder.path(version)

    def history(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return sorted(
            marker.removesuffix(_COMMIT_MARKER)
            for marker in self.folder.find(f"{_VERSIONS_DIR}/*{_COMMIT_MARKER}")
        )

    def current(self) -> list[str]:
        """Return the paths of the latest version, overall or per partition, or the root path if unversioned."""
        if not self.folder.is_folder():
            return [self.folder.root]
        versions = self.history() or VersionedOutput(self.folder.child("*=*")).history()
        if (
            not versions
            and self.folder.exists(_VERSIONS_DIR)
            and not self.folder.find("[^_.]*")
        ):
            raise FileNotFoundError(
                f"no version of {self.folder.root} has been committed"
            )
        return list({path.rpartition("/")[0]: path for path in versions}.values()) or [
            self.folder.root
        ]
