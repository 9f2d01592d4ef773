"""Reading tables as file streams and running streaming queries to completion with checkpoints.

A stream reads the Parquet files of one table, stored as a file or a folder, and
each query writes to a file sink whose commit log, together with the
checkpoint, makes a stop and restart lose and repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, folder: str, glob: str, schema: str, files_per_batch: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{glob}*")
    )


def run_to_files(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append the stream to Parquet files at `path`, processing everything available, then stop."""
    q = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode(
        "append"
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
