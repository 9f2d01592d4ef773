"""The shared folder that jobs write tables, models and stream state into.

On a cluster this is the folder named by `spark.checkpoint.dir`, which every
executor can reach. A local session without that setting gets a fresh
temporary folder, since there is only one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="kiln-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job; nothing is ever overwritten."""
    return f"{work_root(spark)}/kiln/{label}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, label: str) -> str:
    """A stable folder for state that later runs of the same job reuse (models, ingest logs)."""
    return f"{work_root(spark)}/kiln/{label}"


def read_stored(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    """The Parquet table of a folder, or None if nothing was stored there yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df, label: str):
    """Write an intermediate result once to the shared folder and read it back.

    Later steps (several passes, quantile probes, joins) then read the stored
    rows instead of recomputing their lineage, and a lost executor costs a
    re-read rather than a recomputation from the sources.
    """
    spark = df.sparkSession
    folder = run_dir(spark, label)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
