"""Fitted models kept as versions: a new fit never disturbs who uses an earlier one."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from feedworks.sinks.versioned import VersionedStore


def save_model(spark: SparkSession, model: PipelineModel, root: str) -> int:
    """Store ``model`` as the next version and return its number.

    The version is a row that names the model's folder, written once the folder is complete.
    """
    folder = f"{root}/models/{uuid.uuid4().hex}"
    model.save(folder)
    store = VersionedStore(spark, f"{root}/versions")
    store.write(spark.createDataFrame([(folder,)], "folder string"))
    return store.complete_versions()[-1][0]


def load_model(spark: SparkSession, root: str, version: int | None = None) -> PipelineModel:
    """The stored model of that version, or the newest one."""
    found = dict(VersionedStore(spark, f"{root}/versions").complete_versions())
    if not found or version is not None and version not in found:
        raise FileNotFoundError(f"no model version {version or ''} under {root}")
    return PipelineModel.load(spark.read.parquet(found[version or max(found)]).first()["folder"])
