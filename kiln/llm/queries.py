"""Corpus jobs over the named tables of a data folder, one function (spark, data_dir) -> DataFrame per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import chat_format, collision_search, conversation_repair, metric_tree, packing, phrase_dedup, ppm, simhash, source_mixing, suffix_dedup, toxicity, url_filter
from kiln.sources.tables import read_table
from kiln.sources.workspace import materialize


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def turn_records(conversations: DataFrame) -> DataFrame:
    """Chat rows as the records that the formatter takes."""
    filled = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.select("conv_id", "turn", F.to_variant_object(filled).alias("record"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained text of each conversation, read back from its formatted text."""
    restored = chat_format.read_conversations(chat_format.format_conversations(turn_records(conversations)))
    told = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t.trained), lambda t: t.text), "")
    return restored.withColumn("trained", trained).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversation_digests(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation, with a digest of its repaired turns."""
    told = F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text))
    repaired = conversation_repair.repair_conversations(turns, conv_ids)
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(told, "\n"), 256)).drop("repaired")


URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """The toxicity model, learnt without the fifth of documents that is held out."""
    return toxicity.fit_toxicity(docs, labels.where(~held_out(5)))


def held_out(parts: int) -> Column:
    """Whether a document belongs to the part that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(5).alias("held_out"), toxicity.toxicity_score(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_source_mix(sized: DataFrame) -> source_mixing.Mix:
    """The mix in which sources weigh 1, 2, 3 and so on in turn, with at most three copies of a document."""
    sources = source_mixing.cyclic_weights(source_mixing.source_sizes(sized))
    return source_mixing.fit_mix(sized, materialize(source_mixing.share_targets(sources), "mixing-targets"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of sources with target shares."""
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", source_mixing.n_words(F.col("text")).alias("size")), "mixing-sizes")
    mixed = source_mixing.with_copies(sized, fit_source_mix(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without phrases of 35 words that occur more than once."""
    cut = phrase_dedup.remove_phrases(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, found by collision counting."""
    return collision_search.nearest_by_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def exact_top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among whole-number embeddings."""
    return metric_tree.top_by_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model and under PPM, learnt without the tenth that is held out."""
    scored = ppm.score_texts(read_table(spark, data_dir, "documents"), ~held_out(10))
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", held_out(10).alias("held_out"), *names)
