"""Save and load Spark ML pipelines with a manifest that links their artifacts to each other and to the training data.

A model that uses a dictionary or vocabulary from another fit silently produces wrong scores. To prevent this, the
manifest is written last with a digest of every artifact, and a folder that doesn't match it exactly is rejected.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.param import Params
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, isnull, split, xxhash64

from modelyard.session import run_concurrently
from modelyard.storage import Folder, VersionedOutput

MANIFEST = "manifest.json"


class ModelMismatchError(ValueError):
    """Raised when a saved artifact comes from another fit, or the model was trained on different data."""


@dataclass(frozen=True)
class Fingerprint:
    """A table's row count and a digest of its values that is independent of row order."""

    rows: int
    digest: str

    @classmethod
    def of(cls, df: DataFrame) -> Fingerprint:
        renamed_df = df.toDF(*(f"value{i}" for i in range(len(df.columns))))
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*renamed_df.columns, *map(isnull, renamed_df.columns))
        row_count, hash_sum = renamed_df.agg(
            count("*"), F.sum(row_hash.cast("decimal(38)"))
        ).first()
        return cls(row_count, _to_hex64(hash_sum))


def save_model(model: PipelineModel, folder: Folder, fitted_on: DataFrame) -> None:
    """Save a model and its manifest to a new folder. ``PipelineModel.load`` can read it too, but skips validation."""
    write_metadata(
        model,
        {"stageUids": [stage.uid for stage in model.stages], "language": "Python"},
        folder,
    )
    get_stage_path = partial(
        PipelineSharedReadWrite.getStagePath,
        numStages=len(model.stages),
        stagesDir="stages",
    )
    save_tasks = [
        partial(stage.save, folder.path(get_stage_path(stage.uid, i)))
        for i, stage in enumerate(model.stages)
    ]
    fingerprint, *_ = run_concurrently(
        folder.spark, [partial(Fingerprint.of, fitted_on), *save_tasks]
    )
    folder.write_json(
        MANIFEST,
        {
            "fit": model.uid,
            "fitted_on": vars(fingerprint),
            "parts": _compute_digests(folder),
        },
    )


def publish_model(model: PipelineModel, folder: Folder, fitted_on: DataFrame) -> None:
    """Publish a model as the folder's next version. Readers see the previous version until the write completes."""
    VersionedOutput(folder).publish(
        lambda path: save_model(model, Folder(folder.spark, path), fitted_on)
    )


def load_model(folder: Folder, fitted_on: DataFrame | None = None) -> PipelineModel:
    """Load and validate a saved model, or the current version of a published one. Also works on a copied folder.

    Raises ``FileNotFoundError`` if an artifact is missing, and ``ModelMismatchError`` if one was added or replaced,
    or if ``fitted_on`` is given and doesn't match the training data.
    """
    folder = Folder(folder.spark, *VersionedOutput(folder).current())
    manifest = folder.read_json(MANIFEST)
    expected = manifest["parts"]
    actual = _compute_digests(folder)
    if mismatched := sorted(
        artifact
        for artifact, digest in actual.items()
        if expected.get(artifact) != digest
    ):
        raise ModelMismatchError(
            f"in {folder.root}, {', '.join(mismatched)} is not what the fit {manifest['fit']} saved"
        )
    if missing := sorted(expected.keys() - actual.keys()):
        raise FileNotFoundError(f"no saved {', '.join(missing)} in {folder.root}")
    if (
        fitted_on is not None
        and (fingerprint := vars(Fingerprint.of(fitted_on))) != manifest["fitted_on"]
    ):
        raise ModelMismatchError(
            f"{folder.root} was fitted on {manifest['fitted_on']}, not on {fingerprint}"
        )
    return load_pipeline(folder)


def load_pipeline(folder: Folder) -> PipelineModel:
    """Load any saved Spark ML pipeline, with or without a manifest. Raises ``FileNotFoundError`` if none is found."""
    if not folder.find("metadata/part-*"):
        raise FileNotFoundError(f"no saved model in {folder.root}")
    return PipelineModel.load(folder.root)


def write_metadata(stage: Params, params: Mapping[str, object], folder: Folder) -> None:
    """Write the JSON metadata Spark ML needs to load a stage, avoiding the job that Spark's own writer would run."""
    metadata = {
        "class": f"{stage.__module__}.{type(stage).__name__}",
        "timestamp": time.time_ns() // 10**6,
        "sparkVersion": folder.spark.version,
        "uid": stage.uid,
        "paramMap": params,
        "defaultParamMap": {},
    }
    folder.create("metadata/part-00000", json.dumps(metadata).encode())


def _compute_digests(folder: Folder) -> dict[str, str]:
    """Hash file names and contents on the executors, returning one digest per metadata directory and stage table."""
    files_df = folder.spark.read.load(
        folder.root, "binaryFile", recursiveFileLookup=True
    )
    root_depth = len(re.split("/+", folder.address()))
    relative_segments = F.filter(
        split("path", "/+"), lambda _, level: level >= root_depth
    )
    files_by_artifact = files_df.groupBy(
        array_join(F.slice(relative_segments, 1, 3), "/")
    )
    hash_sums = files_by_artifact.agg(
        F.sum(xxhash64(relative_segments, "content").cast("decimal(38)"))
    ).collect()
    return {
        artifact: _to_hex64(hash_sum)
        for artifact, hash_sum in sorted(hash_sums)
        if artifact != MANIFEST
    }


def _to_hex64(value: int | None) -> str:
    return f"{int(value or 0) % 2**64:016x}"
