"""Folders of whole files as tables of (path, content), read and written in parallel by Spark tasks.

Paths are relative to the folder, with '/' between their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path, content) of every file in the folder and its sub-folders whose name fits the glob pattern.

    content is binary. Spark leaves out empty files.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
    root = F.lit(folder.split(":")[-1].strip("/") + "/")
    return found.select(F.substr("path", F.instr("path", root) + F.length(root)).alias("path"), "content")


def read_text_files(spark: SparkSession, folder: str, pattern: str = "*.txt", encoding: str = "UTF-8") -> DataFrame:
    """(path, text): each file's whole content, line ends and outer white space included. Bytes that the encoding doesn't know fail the read."""
    return read_files(spark, folder, pattern).select("path", F.decode("content", encoding).alias("text"))


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def write_files(files: DataFrame, folder: str) -> None:
    """Writes each row (path, content) as a file below the folder. A task that runs again writes the same files."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        made = set()
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"], strict=True):
                parent, _, name = f"{root}/{path}".rpartition("/")
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                with store.open_output_stream(f"{parent}/{name}") as out:
                    out.write(content)
            yield pd.DataFrame({"n": [len(frame)]})

    files.select("path", "content").mapInPandas(write, "n long").agg(F.sum("n")).collect()
