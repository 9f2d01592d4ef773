"""Labelled image data sets from folders with one sub-folder per class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.ranking import add_position_in_order
from kiln.sources.files import file_name, read_files, write_files


def byte_values(content: Column) -> Column:
    """The bytes of a binary column as an array of numbers from 0 to 255."""
    each = F.regexp_extract_all(F.hex(content), F.lit("(..)"), F.lit(1))
    return F.transform(each, lambda pair: F.conv(pair, 16, 10).cast("int"))


def read_image_folder(spark: SparkSession, root: str, train_share: float = 0.8, pattern: str = "*") -> DataFrame:
    """(path, class_name, class_id, split, content) of the files below `root`.

    The class is the name of a file's folder, its id the rank of that name, from 0,
    in binary order. In each class the first files by name, a share of
    `train_share` rounded to the nearest whole number, are 'train', the others 'val'.
    """
    files = read_files(spark, root, pattern)
    named = files.select("path", F.element_at(F.split("path", "/"), -2).alias("class_name"), file_name(F.col("path")).alias("_name"))
    placed = add_position_in_order(named, ["class_name"], ["_name", "path"])
    # one row per class
    classes = named.groupBy("class_name").agg(F.count("*").alias("_n"))
    classes = classes.withColumn("class_id", F.row_number().over(Window.orderBy("class_name")) - 1)
    split = F.when(F.col("position") < F.floor(F.col("_n") * train_share + 0.5), "train").otherwise("val")
    labelled = placed.join(classes, "class_name").select("path", "class_name", "class_id", split.alias("split"))
    return labelled.join(files, "path")


def write_split_folders(images: DataFrame, root: str) -> DataFrame:
    """Writes the files again as <split>/<class>/<file> below `root`, and counts them per split and class."""
    path = F.concat_ws("/", "split", "class_name", file_name(F.col("path")))
    write_files(images.select(path.alias("path"), "content"), root)
    return images.groupBy("split", "class_name").agg(F.count("*").alias("n_files"))
