"""Versioned stores: models and tables are saved under increasing version numbers and the latest is loaded.

A store is a small append-only Parquet table of (version, path) beside the saved
versions in the shared work folder; nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kiln.sources.workspace import job_dir, read_stored


def latest_entry(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Version and path of the latest entry, or None if there is none."""
    log = read_stored(spark, f"{store}/registry", "version int, path string")
    row = log.orderBy(F.col("version").desc()).first() if log is not None else None
    return (row["version"], row["path"]) if row else None


def add_entry(spark: SparkSession, store: str, save: Callable[[str], None]) -> tuple[int, str]:
    """Has `save` write to a new path, then records it as version latest + 1."""
    version = (latest_entry(spark, store) or (0,))[0] + 1
    path = f"{store}/v{version:06d}-{uuid.uuid4().hex}"  # free even after a save that broke off
    save(path)
    spark.createDataFrame([(version, path)], "version int, path string").write.mode("append").parquet(f"{store}/registry")
    return version, path


def _model_store(spark: SparkSession, name: str) -> str:
    return job_dir(spark, f"models/{name}")


def latest_version(spark: SparkSession, name: str) -> int:
    return (latest_entry(spark, _model_store(spark, name)) or (0,))[0]


def save_version(spark: SparkSession, name: str, model: PipelineModel) -> int:
    """Save `model` as version latest + 1 and record it; returns the new version."""
    return add_entry(spark, _model_store(spark, name), lambda path: model.write().save(path))[0]


def load_latest(spark: SparkSession, name: str) -> tuple[int, PipelineModel]:
    version, path = latest_entry(spark, _model_store(spark, name))
    return version, PipelineModel.load(path)
