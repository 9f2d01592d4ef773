"""Text preparation jobs over whole corpora: vocabularies, id sequences, n-grams, masking, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.random import uniform
from kiln.functions.text import word_bigrams
from kiln.operators.ranking import add_position
from kiln.sources.workspace import materialize


def token_counts(df: DataFrame, tokens: str) -> DataFrame:
    """(token, count) over all rows; partial aggregation keeps hot tokens cheap."""
    return df.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(df: DataFrame, tokens: str, min_count: int = 5, max_size: int = 20000, first_id: int = 2) -> DataFrame:
    """Tokens with count >= min_count, by count descending then token; ids from first_id; at most max_size.

    The ordered limit keeps at most max_size rows per task before the final
    merge, so numbering them in one window is bounded by max_size.
    """
    counts = token_counts(df, tokens).where(F.col("count") >= min_count)
    top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(max_size)
    w = Window.orderBy(F.col("count").desc(), F.col("token").asc())
    return top.select("token", "count", (F.row_number().over(w) - 1 + first_id).cast("int").alias("token_id"))


def token_ids(df: DataFrame, key: str, tokens: str, vocab: DataFrame, unknown: int = 1) -> DataFrame:
    """(key, ids): the id of each token, in order.

    The vocabulary has at most max_size rows, so it is broadcast; the exploded
    rows are regrouped on the key the input is already partitioned by.
    """
    head = df.select(key, F.posexplode(tokens).alias("_pos", "token"))
    ids = head.join(F.broadcast(vocab.select("token", "token_id")), "token", "left")
    per_row = ids.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("token_id", F.lit(unknown)).alias("id")))).alias("_ids")
    )
    full = df.select(key).join(per_row, key, "left")
    return full.select(key, F.coalesce(F.transform("_ids", lambda s: s["id"]), F.array().cast("array<int>")).alias("ids"))


def pad_ids(ids: Column, length: Column, pad: int = 0) -> list[Column]:
    """input_ids, filled up to `length`, and attention_mask."""
    padded = F.concat(ids, F.array_repeat(F.lit(pad), length - F.size(ids))).cast("array<int>")
    return [padded.alias("input_ids"), F.transform(padded, lambda x: F.when(x != pad, 1).otherwise(0)).alias("attention_mask")]


def encode_tokens(df: DataFrame, key: str, tokens: str, vocab: DataFrame, length: int, unknown: int = 1, pad: int = 0) -> DataFrame:
    """(key, input_ids, attention_mask): the first `length` token ids, padded at the end."""
    ids = token_ids(df.withColumn(tokens, F.slice(tokens, 1, length)), key, tokens, vocab, unknown)
    return ids.select(key, *pad_ids(F.col("ids"), F.lit(length), pad))


def padded_batches(df: DataFrame, key: str, tokens: str, vocab: DataFrame, batches: DataFrame) -> DataFrame:
    """(key, batch_id, input_ids, attention_mask): all token ids, padded to the longest row of each batch (key, batch_id)."""
    ids = materialize(token_ids(df, key, tokens, vocab).join(batches.select(key, "batch_id"), key), "batch-token-ids")
    longest = ids.groupBy("batch_id").agg(F.max(F.size("ids")).alias("_longest"))
    return ids.join(longest, "batch_id").select(key, "batch_id", *pad_ids(F.col("ids"), F.col("_longest")))


def character_ngrams(words: DataFrame, shortest: int = 3, longest: int = 6, buckets: int = 2_000_000) -> DataFrame:
    """(word, ngram, count, bucket): runs of characters of each `word` between the marks < and >."""
    marked = F.concat(F.lit("<"), F.col("word"), F.lit(">"))
    of_size = lambda n: F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: F.substring(marked, i, n))
    none = F.array().cast("array<string>")
    grams = F.concat(*(F.when(F.length(marked) >= n, of_size(n)).otherwise(none) for n in range(shortest, longest + 1)))
    counted = words.select("word", F.explode(grams).alias("ngram")).groupBy("word", "ngram").agg(F.count("*").cast("int").alias("count"))
    return counted.withColumn("bucket", F.pmod(F.xxhash64("ngram"), F.lit(buckets)).cast("int"))


def hashed_bigrams(df: DataFrame, key: str, tokens: str, buckets: int = 2_000_000) -> DataFrame:
    """(key, bigram, count, bucket): word bigrams per row with a deterministic hash bucket."""
    grams = df.select(key, F.explode(word_bigrams(F.col(tokens))).alias("bigram"))
    counted = grams.groupBy(key, "bigram").agg(F.count(F.lit(1)).cast("int").alias("count"))
    return counted.withColumn("bucket", F.pmod(F.xxhash64("bigram"), F.lit(buckets)).cast("int"))


def describe_by_group(df: DataFrame, by: str, value: str) -> DataFrame:
    """Per group: non-NULL count, distinct values, most frequent value (ties: smallest) and its frequency."""
    per_value = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    present = F.col(value).isNotNull()
    agg = per_value.groupBy(by).agg(
        F.sum(F.when(present, F.col("_c")).otherwise(0)).alias("count"),
        F.count_if(present).alias("unique"),
        F.min_by(F.when(present, F.col(value)), F.when(present, F.struct((-F.col("_c")).alias("c"), F.col(value).alias("v")))).alias("top"),
        F.max(F.when(present, F.col("_c")).otherwise(0)).alias("freq"),
    )
    return agg.select(by, F.col("count").cast("long"), F.col("unique").cast("long"), "top", F.col("freq").cast("long"))


def mlm_mask(
    df: DataFrame,
    key: str,
    ids: str,
    seed: int,
    vocab_size: int,
    p: float = 0.15,
    random_share: float = 0.1,
    keep_share: float = 0.1,
    max_len: int = 512,
    pad: int = 0,
    bos: int = 2,
    eos: int = 3,
    mask: int = 4,
    first_word_id: int = 5,
) -> DataFrame:
    """Masked-language-model rows: BOS + ids + EOS; max(int(p*n + U), 1) inner positions chosen at random.

    Longer sequences are cut into blocks of max_len - 2 ids, one row each, numbered from 0.

    Of the chosen positions about 80% become `mask`, `random_share` a random
    word id and `keep_share` keep their token; labels hold the original id at
    chosen positions and `pad` elsewhere.
    """
    size = max_len - 2
    last = F.greatest(F.ceil(F.size(ids) / size).cast("int") - 1, F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(F.col(ids), b * size + 1, size))
    df = df.select(key, F.posexplode(blocks).alias("block", ids))
    inner = F.col(ids)
    seq = F.concat(F.array(F.lit(bos)), inner, F.array(F.lit(eos)))
    n = F.size(inner)
    k = F.when(n == 0, F.lit(0)).otherwise(
        F.greatest(F.floor(F.lit(p) * n + uniform(seed, "mlm_count", F.col(key), F.col("block"))).cast("int"), F.lit(1))
    )
    positions = F.when(n > 0, F.sequence(F.lit(2), n + 1)).otherwise(F.array().cast("array<int>"))
    keyed = F.transform(positions, lambda i: F.struct(uniform(seed, "mlm_pick", F.col(key), F.col("block"), i).alias("u"), i.alias("i")))
    chosen = F.transform(F.slice(F.array_sort(keyed), 1, F.greatest(k, F.lit(0))), lambda s: s["i"])
    rows = df.select(key, "block", seq.alias("_seq"), chosen.alias("_chosen"))

    def new_id(x: Column, i: Column) -> Column:
        v = uniform(seed, "mlm_kind", F.col(key), F.col("block"), i)
        rand_id = F.lit(first_word_id) + F.floor(uniform(seed, "mlm_random", F.col(key), F.col("block"), i) * F.lit(vocab_size)).cast("int")
        return (
            F.when(~F.array_contains("_chosen", i), x)
            .when(v < 1.0 - random_share - keep_share, F.lit(mask))
            .when(v < 1.0 - keep_share, rand_id)
            .otherwise(x)
        )

    masked = F.transform("_seq", lambda x, j: new_id(x, j + 1))
    labels = F.transform("_seq", lambda x, j: F.when(F.array_contains("_chosen", j + 1), x).otherwise(F.lit(pad)))
    return rows.select(
        key,
        "block",
        masked.cast("array<int>").alias("input_ids"),
        labels.cast("array<int>").alias("labels"),
        F.size("_chosen").alias("n_masked"),
    )


def rank_tokens_by_count(counts: DataFrame, name: str = "rank") -> DataFrame:
    """0-based rank of each distinct token by count descending, then token."""
    keyed = counts.withColumn("_neg", -F.col("count").cast("double"))
    return add_position(keyed, [F.col("count").desc(), F.col("token").asc()], "_neg", name=name).drop("_neg")


def document_frequencies(texts: DataFrame, terms: str) -> DataFrame:
    """(term, df): in how many rows of the array column `terms` each term occurs."""
    return texts.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").agg(F.count("*").alias("df"))


def tfidf(texts: DataFrame, key: str, terms: str, frequencies: DataFrame, n: int) -> DataFrame:
    """(key, features): each known term of a row once, in binary order, with count * ln((n + 1) / (df + 1)).

    frequencies: (term, df) over n rows. Terms in at least a hundredth of them are
    few, so they are broadcast; that way no task gets all rows of a common word.
    """
    counts = texts.select(key, F.explode(terms).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
    common = F.col("df") * 100 >= n
    # a row has some hundred terms, so there are at most some ten thousand common ones
    told = counts.join(F.broadcast(frequencies.where(common)), "term", "left")
    weight = F.col("n") * F.log(F.lit(n + 1.0) / (F.col("df") + 1))
    feature = F.struct("term", weight.alias("weight"))
    frequent = told.where(F.col("df").isNotNull()).select(key, feature.alias("f"))
    rare = told.where(F.col("df").isNull()).drop("df").join(frequencies.where(~common), "term").select(key, feature.alias("f"))
    found = frequent.unionAll(rare).groupBy(key).agg(F.sort_array(F.collect_list("f")).alias("features"))
    none = F.array().cast(found.schema["features"].dataType)
    return texts.select(key).join(found, key, "left").withColumn("features", F.coalesce("features", none))
