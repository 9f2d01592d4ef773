"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs at most one stage.

Each row is a document of its own, also without a doc_id or with one that other
rows have; of equal rows, one is kept. The first stage numbers the rows, and the
next three tell them apart by that number. Null texts count as empty, an empty
table passes through all stages, and columns other than those of `documents` are
dropped by the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import packing, queries, simhash, source_mixing, suffix_dedup, toxicity
from kiln.sources.tables import read_table
from kiln.sources.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Names under which operators take the row number for the document's id, and back.
BY_ROW, BY_ID = {"doc_id": "id", "row": "doc_id"}, {"doc_id": "row", "id": "doc_id"}


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, scores below one half, numbered by `row`."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    clean = docs.select(COLUMNS).where(toxicity.toxicity_score(model, F.col("text"), spark) < 0.5)
    return clean.withColumn("row", F.monotonically_increasing_id())


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least doc_id, null last."""
    groups = simhash.near_duplicates(docs.select(F.col("row").alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(docs.select("row", "doc_id"), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    others = docs.select("row").join(first.select("first.row"), "row", "left_anti")
    return docs.join(materialize(others, "near-duplicates"), "row", "left_anti").select(*COLUMNS, "row")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts without passages of 200 bytes and more that occur elsewhere too."""
    cut = suffix_dedup.remove_repeats(docs.withColumnsRenamed(BY_ROW), as_text=True).withColumnsRenamed(BY_ID)
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(*COLUMNS, "row")


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in as many copies as the mix of their sources takes; none where it takes no copy."""
    sized = docs.withColumnsRenamed(BY_ROW).withColumn("size", source_mixing.n_words(F.col("text")))
    mix = queries.fit_source_mix(materialize(sized.select("doc_id", "source", "size"), "mixing-sizes"))
    copied = source_mixing.with_copies(sized, mix).where("copies > 0").withColumnsRenamed(BY_ID)
    return copied.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences made from the table `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
