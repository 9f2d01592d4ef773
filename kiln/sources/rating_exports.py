"""Delimited rating exports: one rating per line, with item, user and rating at chosen positions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_rating_exports(
    spark: SparkSession, folder: str, item: int = 0, user: int = 1, rating: int = 2, delimiter: str = "\t", extension: str = ".txt"
) -> DataFrame:
    """(user_id, movie_id, rating) of every line of the files directly in `folder` that end in `extension`.

    Positions count from 0. White space around a line is ignored, as are further
    fields. A line with fewer than three fields, or without a number where one
    belongs, fails the load with the name of its file.
    """
    lines = spark.read.text(f"{folder.rstrip('/')}/*{extension}").select(F.trim(F.regexp_replace("value", r"^\s+|\s+$", "")).alias("line"), F.col("_metadata.file_path").alias("file"))
    fields = F.split("line", re.escape(delimiter), -1)
    value = lambda at, kind: F.trim(F.try_element_at(fields, F.lit(at + 1))).try_cast(kind)
    rows = lines.select("file", "line", value(user, "long").alias("user_id"), value(item, "long").alias("movie_id"), value(rating, "double").alias("rating"), F.size(fields).alias("n"))
    whole = (F.col("n") >= max(3, item + 1, user + 1, rating + 1)) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    refused = F.raise_error(F.concat(F.lit("short or unreadable line in "), "file", F.lit(": "), "line"))
    return rows.where(F.when(whole, True).otherwise(refused.cast("boolean"))).select("user_id", "movie_id", "rating")
