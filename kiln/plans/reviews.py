"""Product reviews: polarity corpora, text normalisation, encodings for text models, augmentation.

Input: the `reviews` table (one row per parsed review; exact copies of a
review_id occur and are dropped first).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.random import uniform
from kiln.functions.text import (
    CHAR_ALPHABET,
    STOP_WORDS,
    char_ids,
    collapse_whitespace,
    join_parts,
    letters_only,
    normalize_punctuation,
    polarity,
    strip_markup,
    tokens,
    word_bigrams,
)
from kiln.functions.udfs import ascii_fold, chunk_text, unescape_html
from kiln.operators import augment_text, text, vectors
from kiln.operators.parallel import spread
from kiln.operators.ranking import add_position
from kiln.operators.splits import weighted_split
from kiln.operators.word_vectors import skip_gram_vectors
from kiln.sources.tables import read_table
from kiln.sources.workspace import materialize, run_dir

SEED = 42


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").dropDuplicates(["review_id"])


def clean_page_text(html: Column) -> Column:
    """Visible text: markup removed, entities decoded, lower case, white space collapsed and trimmed."""
    return collapse_whitespace(F.lower(unescape_html(strip_markup(html))))


def reviews_class_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each polarity label (0 negative, 1 positive, -1 neutral or unrated)."""
    r = distinct_reviews(spark, data_dir).select(polarity(F.col("overall")).alias("label"))
    counts = r.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = r.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.col("label").cast("int"), "count", (F.col("count") / total).alias("share"))


def polarity_corpus(spark: SparkSession, data_dir: str, min_chars: int = 100) -> DataFrame:
    """(review_id, label, text): cleaned summary + body of polar reviews longer than min_chars."""
    r = distinct_reviews(spark, data_dir)
    labelled = r.select(
        "review_id",
        polarity(F.col("overall")).alias("label"),
        clean_page_text(join_parts(F.col("summary"), F.col("review_text"))).alias("text"),
    )
    return labelled.where(F.col("label").isin(0, 1) & (F.length("text") > min_chars))


def balanced_corpus(corpus: DataFrame, seed: int = SEED) -> DataFrame:
    """Keep every negative and each positive with probability min(1, n0/n1); halves to train and test."""
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    n0 = counts.where("label = 0").select("n").scalar()
    n1 = counts.where("label = 1").select("n").scalar()
    ratio = F.least(F.lit(1.0), F.coalesce(n0, F.lit(0)).cast("double") / F.greatest(F.coalesce(n1, F.lit(0)), F.lit(1)))
    keep = (F.col("label") == 0) | (uniform(seed, "balance", F.col("review_id")) < ratio)
    split = F.when(uniform(seed, "half", F.col("review_id")) < 0.5, "train").otherwise("test")
    return corpus.where(keep).withColumn("split", split)


def reviews_balanced_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, length-filtered, class-balanced polarity corpus, half train and half test.

    The label tally before balancing and the corpus (JSON lines per split) are written out.
    """
    corpus = polarity_corpus(spark, data_dir)
    folder = run_dir(spark, "reviews_balanced_corpus")
    corpus.groupBy("label").agg(F.count(F.lit(1)).alias("count")).write.parquet(f"{folder}/tally")
    out = balanced_corpus(corpus)
    out.write.partitionBy("split").json(f"{folder}/corpus")
    return spark.read.schema("review_id bigint, label int, text string, split string").json(f"{folder}/corpus").select(
        "review_id", "label", "text", "split"
    )


def reviews_char_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """1014 character ids per review (reversed, lower-cased, alphabet position + 2, 0 unknown or padding)."""
    r = distinct_reviews(spark, data_dir)
    return r.select("review_id", char_ids(join_parts(F.col("summary"), F.col("review_text"))).alias("char_ids"))


def reviews_char_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse one-hot coordinates (position, channel) of the character encoding."""
    enc = reviews_char_encode(spark, data_dir)
    cells = enc.select("review_id", F.posexplode("char_ids").alias("position", "char_id"))
    return cells.where(F.col("char_id") > 0).select(
        "review_id", F.col("position").cast("int"), (F.col("char_id") - 2).cast("int").alias("channel")
    )


def labelled_lines(df: DataFrame) -> DataFrame:
    no_commas = [F.translate(F.coalesce(F.col(c), F.lit("")), ",", " ") for c in ("summary", "review_text")]
    line = F.concat(F.lit("__label__"), F.col("overall").cast("int").cast("string"), F.lit(" , "), no_commas[0], F.lit(" , "), no_commas[1])
    return df.where(F.col("overall").isNotNull()).select("review_id", line.alias("line"))


def reviews_labelled_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """'__label__<class> , title , body' lines; written as one text file set per train/test half."""
    lines = labelled_lines(distinct_reviews(spark, data_dir))
    split = F.when(uniform(SEED, "export_half", F.col("review_id")) < 0.5, "train").otherwise("test")
    folder = run_dir(spark, "reviews_labelled_export")
    lines.withColumn("split", split).select("split", "line").write.partitionBy("split").text(folder)
    return lines


def reviews_normalize_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    r = distinct_reviews(spark, data_dir)
    return r.select("review_id", normalize_punctuation(F.col("review_text")).alias("text"))


def reviews_ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFKD, then non-ASCII code points dropped (an Arrow-batched helper; Spark SQL has no normalize)."""
    r = distinct_reviews(spark, data_dir)
    ascii_only = F.col("review_text").rlike(r"^[\x00-\x7F]*$")
    return r.select("review_id", F.when(ascii_only, F.col("review_text")).otherwise(ascii_fold(F.col("review_text"))).alias("text"))


def letters_only_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    r = distinct_reviews(spark, data_dir)
    return r.select("review_id", "overall", letters_only(F.col("review_text")).alias("text"))


def reviews_letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return letters_only_reviews(spark, data_dir).select("review_id", "text")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return letters_only_reviews(spark, data_dir).select("review_id", "overall", tokens(F.col("text")).alias("tokens"))


def reviews_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-stop words of each review, in order of first occurrence."""
    t = review_tokens(spark, data_dir)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return t.select("review_id", F.array_except("tokens", stop).alias("words"))


def reviews_describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating (NULL its own group): summaries counted, distinct, most frequent and its count."""
    return text.describe_by_group(distinct_reviews(spark, data_dir), "overall", "summary")


def reviews_hashed_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word bigrams per review, their counts and a hashed bucket in [0, 2,000,000)."""
    return text.hashed_bigrams(review_tokens(spark, data_dir), "review_id", "tokens")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = text.vocabulary(review_tokens(spark, data_dir), "tokens", min_count=5, max_size=20000)
    folder = run_dir(spark, "reviews_vocabulary")
    vocab.write.parquet(folder)
    return spark.read.parquet(folder)


def reviews_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens seen at least 5 times, by count then token, at most 20,000, ids from 2 (saved as a table)."""
    return build_vocabulary(spark, data_dir)


def reviews_pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """128 token ids per review (1 unknown, 0 padding) and the attention mask."""
    vocab = build_vocabulary(spark, data_dir)
    return text.encode_tokens(review_tokens(spark, data_dir), "review_id", "tokens", vocab, length=128)


def reviews_padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all reviews in batches of 64, padded to the longest review of each batch."""
    rows = review_tokens(spark, data_dir)
    batches = shuffle_batches(rows.select("review_id"), "review_id", seed=SEED, epoch=0, drop_last=False)
    return text.padded_batches(rows, "review_id", "tokens", build_vocabulary(spark, data_dir), batches)


def reviews_char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character 3- to 6-grams of every word seen at least 5 times, with a bucket for each."""
    words = text.token_counts(review_tokens(spark, data_dir), "tokens").where(F.col("count") >= 5)
    return text.character_ngrams(words.select(F.col("token").alias("word")))


def reviews_mlm_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked-language-model rows: [BOS] ids [EOS], about 15% of inner positions masked, labels set.

    A review of more than 510 tokens gives several rows, numbered by block.

    Ids: 0 padding, 1 unknown, 2 BOS, 3 EOS, 4 MASK, words from 5 (vocabulary id + 3).
    """
    vocab = build_vocabulary(spark, data_dir)
    vocab_size = vocab.count()
    t = review_tokens(spark, data_dir)
    exploded = t.select("review_id", F.posexplode("tokens").alias("_pos", "token"))
    ids = exploded.join(F.broadcast(vocab.select("token", "token_id")), "token", "left")  # at most 20,000 rows
    seqs = ids.groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("_pos", F.coalesce(F.col("token_id") + 3, F.lit(1)).alias("id")))).alias("_s")
    )
    full = t.select("review_id").join(seqs, "review_id", "left").select(
        "review_id", F.coalesce(F.transform("_s", lambda s: s["id"]), F.array().cast("array<int>")).alias("ids")
    )
    return text.mlm_mask(full, "review_id", "ids", seed=SEED, vocab_size=vocab_size)


def reviews_weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star class in review_id order: train, valid, test by weights 0.47, 0.33, 0.2 (laid out as split/class)."""
    r = distinct_reviews(spark, data_dir).where(F.col("overall").isNotNull()).select("review_id", "overall")
    out = weighted_split(r, "overall", "review_id", [0.47, 0.33, 0.2], ["train", "valid", "test"])
    folder = run_dir(spark, "reviews_weighted_split")
    out.write.partitionBy("split", "overall").parquet(folder)
    return out.select("review_id", "overall", "split")


def shuffle_batches(df: DataFrame, key: str, seed: int, epoch: int, size: int = 64, drop_last: bool = True) -> DataFrame:
    """A keyed random permutation (position) and its batch; a final partial batch is dropped with drop_last."""
    drawn = df.withColumn("_u", uniform(seed, f"epoch{epoch}", F.col(key)))
    ranked = add_position(drawn, ["_u", key], "_u", uniform_key=True, name="position").drop("_u")
    out = ranked.withColumn("batch_id", F.floor(F.col("position") / size).cast("long"))
    if drop_last:
        n = df.agg(F.count(F.lit(1))).scalar()
        out = out.where(F.col("position") < F.floor(n / size) * size)
    return out


def reviews_shuffle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded epoch order of the reviews and their batch of 64 (partial last batch dropped)."""
    r = distinct_reviews(spark, data_dir).select("review_id")
    return shuffle_batches(r, "review_id", seed=SEED, epoch=0).select("review_id", "position", "batch_id")


def reviews_chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of at most 500 characters, cut at paragraph, line, word, then character boundaries."""
    r = spread(distinct_reviews(spark, data_dir).where(F.length("review_text") > 0), "review_id")
    chunks = r.select("review_id", F.explode(chunk_text(F.col("review_text"), 500)).alias("c"))
    return chunks.select("review_id", "c.chunk_index", "c.start", "c.chunk")


def with_terms(corpus: DataFrame) -> DataFrame:
    """Adds `terms`: the words of `text`, split on spaces, and its pairs of neighbouring words."""
    words = F.split("text", " ")
    return corpus.withColumn("terms", F.concat(words, word_bigrams(words)))


def reviews_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of all words and word pairs of the balanced corpus; document frequencies of the train half are stored."""
    corpus = materialize(with_terms(balanced_corpus(polarity_corpus(spark, data_dir))), "balanced-terms")
    train = corpus.where("split = 'train'")
    folder = run_dir(spark, "reviews_document_frequencies")
    text.document_frequencies(train, "terms").write.parquet(folder)
    features = text.tfidf(corpus, "review_id", "terms", spark.read.parquet(folder), train.count())
    return corpus.select("review_id", "label", "split").join(features, "review_id")


def text_classifiers() -> dict[str, Estimator]:
    """Classifiers to choose from; of equally good ones the first."""
    bayes = lambda smoothing: NaiveBayes(labelCol="label", featuresCol="features", smoothing=smoothing)
    regression = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001, standardization=False)
    return {"bayes": bayes(0.001), "smooth bayes": bayes(0.1), "regression": regression}


def reviews_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A classifier of words and word pairs, trained on the train half; the test half is predicted.

    Of several classifiers, the one that is right most often over three folds of the
    train half is fitted to all of it. Model, fold accuracy and test accuracy are
    written out.
    """
    corpus = with_terms(balanced_corpus(polarity_corpus(spark, data_dir))).withColumn("fold", F.floor(3 * uniform(SEED, "fold", F.col("review_id"))))
    data = materialize(corpus.select("review_id", "label", "split", "terms", "fold"), "classifier-terms")
    train = data.where("split = 'train'")
    present = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 18, binary=True)

    def right(name: str, fold: int) -> int:
        model = Pipeline(stages=[present, classifiers[name]]).fit(train.where(F.col("fold") != fold))
        return model.transform(train.where(F.col("fold") == fold)).where(F.col("prediction") == F.col("label")).count()

    classifiers = text_classifiers()
    with ThreadPoolExecutor(4) as pool:
        found = {name: [pool.submit(right, name, fold) for fold in range(3)] for name in classifiers}
        hits = {name: sum(f.result() for f in each) for name, each in found.items()}
    best = max(hits, key=hits.get)
    model = Pipeline(stages=[present, classifiers[best]]).fit(train)
    prob = vector_to_array("probability").getItem(1)
    scored = model.transform(data.where("split = 'test'"))
    out = scored.select("review_id", F.col("label").cast("int"), F.when(prob > 0.5, 1).otherwise(0).alias("predicted"), prob.alias("probability"))
    folder = run_dir(spark, "reviews_text_classifier")
    model.write().save(f"{folder}/model")
    out.write.parquet(f"{folder}/predictions")
    out = spark.read.parquet(f"{folder}/predictions")
    accuracy = F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("test_accuracy")
    out.agg(F.lit(best).alias("classifier"), F.lit(hits[best] / max(1, train.count())).alias("fold_accuracy"), accuracy).write.json(f"{folder}/metrics")
    return out


def reviews_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-dimensional skip-gram vectors (window 5) of every word seen at least 5 times; reruns agree."""
    t = review_tokens(spark, data_dir).where(F.size("tokens") > 0)
    return skip_gram_vectors(t, "review_id", "tokens", seed=SEED)


# Augmentation of review text.


def _synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synonym table, written once per run so that later joins read it instead of recomputing it."""
    folder = run_dir(spark, "review_synonyms")
    augment_text.synonym_pairs(review_tokens(spark, data_dir), "tokens").write.parquet(folder)
    return spark.read.parquet(folder)


def _joined(df: DataFrame) -> DataFrame:
    return df.select("review_id", F.array_join("tokens", " ").alias("text"))


def text_synonym_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    t = review_tokens(spark, data_dir)
    return _joined(augment_text.synonym_replace(t, ["review_id"], "tokens", _synonyms(spark, data_dir), SEED))


def text_random_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = review_tokens(spark, data_dir)
    return _joined(augment_text.random_insert(t, "review_id", "tokens", _synonyms(spark, data_dir), SEED))


def text_random_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(augment_text.random_swap(review_tokens(spark, data_dir), "review_id", "tokens", SEED))


def text_random_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(augment_text.random_delete(review_tokens(spark, data_dir), ["review_id"], "tokens", SEED, p=0.1))


def text_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine variants per rated review from the four techniques; written as label-tab-text lines."""
    t = review_tokens(spark, data_dir).where(F.col("overall").isNotNull()).withColumnRenamed("overall", "label")
    out = augment_text.augment(t, "review_id", "tokens", _synonyms(spark, data_dir), SEED)
    out = out.select("review_id", "variant", "technique", "label", F.array_join("tokens", " ").alias("text"))
    out = materialize(out, "text_augment_variants")
    folder = run_dir(spark, "text_augment")
    out.select(F.concat_ws("\t", F.col("label").cast("string"), "text")).write.text(folder)
    return out


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.

_REVIEWS = "r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)"
_LETTERS = (
    "regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(review_text, '[''’]', '', 'g')), "
    "'[^a-z ]', ' ', 'g'), ' +', ' ', 'g'), '^ ', '')"
)
_TOKENS = (
    _REVIEWS
    + f""",
t AS (SELECT review_id, overall, list_filter(string_split(coalesce({_LETTERS}, ''), ' '), lambda x: x <> '') AS toks FROM r)"""
)
_ALPHABET_SQL = CHAR_ALPHABET.replace("'", "''")
_STOP_SQL = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


def _u_sql(text_expr: str) -> str:
    return f"(('0x' || substr(md5({text_expr}), 1, 8))::BIGINT / 4294967296.0)"


CLASS_TALLY_SQL = f"""
WITH {_REVIEWS},
l AS (SELECT CASE WHEN overall < 3 THEN 0 WHEN overall > 3 THEN 1 ELSE -1 END AS label FROM r)
SELECT label, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY label
"""

CHAR_IDS_SQL = f"""
WITH {_REVIEWS},
s AS (SELECT review_id, lower(reverse(substr(coalesce(summary, '') || ' ' || coalesce(review_text, ''), 1, 1014))) AS x FROM r)
SELECT review_id, list_resize(list_transform(string_split(x, ''),
         lambda c: CASE WHEN c <> '' AND instr('{_ALPHABET_SQL}', c) > 0 THEN instr('{_ALPHABET_SQL}', c) + 1 ELSE 0 END),
         1014, 0)::INT[] AS char_ids
FROM s
"""

CHAR_ONE_HOT_SQL = f"""
WITH c AS ({CHAR_IDS_SQL}),
e AS (SELECT review_id, unnest(char_ids) AS char_id, unnest(range(0, len(char_ids))) AS position FROM c)
SELECT review_id, position::INT AS position, (char_id - 2)::INT AS channel FROM e WHERE char_id > 0
"""

LABELLED_LINES_SQL = f"""
WITH {_REVIEWS}
SELECT review_id, '__label__' || overall::INT || ' , ' || replace(coalesce(summary, ''), ',', ' ') || ' , '
       || replace(coalesce(review_text, ''), ',', ' ') AS line
FROM r WHERE overall IS NOT NULL
"""

NORMALIZED_PUNCTUATION_SQL = f"""
WITH {_REVIEWS}
SELECT review_id, lower(translate(regexp_replace(replace(review_text, '"', ''), '([''.()!?])', ' \\1 ', 'g'), ':;,', '   ')) AS text
FROM r
"""

LETTERS_ONLY_SQL = f"WITH {_REVIEWS} SELECT review_id, {_LETTERS} AS text FROM r"

CONTENT_WORDS_SQL = f"""
WITH {_TOKENS}
SELECT review_id, list_filter(toks, lambda x, i: NOT list_contains({_STOP_SQL}, x) AND list_position(toks, x) = i) AS words
FROM t
"""

SUMMARY_PROFILE_SQL = f"""
WITH {_REVIEWS},
c AS (SELECT overall, summary, count(*) AS c FROM r GROUP BY ALL)
SELECT overall, coalesce(sum(c) FILTER (summary IS NOT NULL), 0)::BIGINT AS count,
       count(*) FILTER (summary IS NOT NULL) AS unique,
       arg_min(summary, (-c, summary)) FILTER (summary IS NOT NULL) AS top,
       coalesce(max(c) FILTER (summary IS NOT NULL), 0)::BIGINT AS freq
FROM c GROUP BY overall
"""

_VOCAB = (
    _TOKENS
    + """,
vc AS (SELECT tok AS token, count(*) AS count FROM (SELECT unnest(toks) AS tok FROM t) GROUP BY 1 HAVING count(*) >= 5),
v AS (SELECT token, count, (row_number() OVER (ORDER BY count DESC, token) + 1)::INT AS token_id FROM vc
      QUALIFY token_id <= 20001)"""
)

VOCABULARY_SQL = f"WITH {_VOCAB} SELECT token, count, token_id FROM v"

PADDED_IDS_SQL = f"""
WITH {_VOCAB},
e AS (SELECT review_id, unnest(toks[1:128]) AS token, unnest(range(1, len(toks[1:128]) + 1)) AS pos FROM t),
j AS (SELECT e.review_id, list(coalesce(v.token_id, 1) ORDER BY pos) AS ids FROM e LEFT JOIN v USING (token) GROUP BY 1),
p AS (SELECT t.review_id, list_resize(coalesce(j.ids, []::INT[]), 128, 0)::INT[] AS input_ids FROM t LEFT JOIN j USING (review_id))
SELECT review_id, input_ids, list_transform(input_ids, lambda x: CASE WHEN x <> 0 THEN 1 ELSE 0 END)::INT[] AS attention_mask
FROM p
"""

WEIGHTED_SPLIT_SQL = f"""
WITH {_REVIEWS},
p AS (SELECT review_id, overall, row_number() OVER (PARTITION BY overall ORDER BY review_id) - 1 AS pos,
             count(*) OVER (PARTITION BY overall) AS n FROM r WHERE overall IS NOT NULL),
b AS (SELECT *, floor(0.47 * n) AS f1, 0.47 * n - floor(0.47 * n) AS d1, floor(0.80 * n) AS f2, 0.80 * n - floor(0.80 * n) AS d2 FROM p),
c AS (SELECT *, f1 + CASE WHEN d1 > 0.5 OR (d1 = 0.5 AND f1 % 2 = 1) THEN 1 ELSE 0 END AS cut1,
                f2 + CASE WHEN d2 > 0.5 OR (d2 = 0.5 AND f2 % 2 = 1) THEN 1 ELSE 0 END AS cut2 FROM b)
SELECT review_id, overall, CASE WHEN pos < cut1 THEN 'train' WHEN pos < cut2 THEN 'valid' ELSE 'test' END AS split FROM c
"""

SHUFFLE_BATCHES_SQL = f"""
WITH {_REVIEWS},
p AS (SELECT review_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:epoch0:' || review_id), 1, 8))::BIGINT, review_id) - 1 AS position,
             count(*) OVER () AS n FROM r)
SELECT review_id, position, position // 64 AS batch_id FROM p WHERE position < (n // 64) * 64
"""

RANDOM_DELETE_SQL = f"""
WITH {_TOKENS},
k AS (SELECT review_id, toks, list_filter(toks, lambda x, i: {_u_sql("'42:rd:' || review_id || ':' || (i - 1)")} > 0.1) AS kept FROM t)
SELECT review_id, array_to_string(CASE WHEN len(toks) <= 1 THEN toks WHEN len(kept) = 0
         THEN [toks[floor({_u_sql("'42:rd/keep:' || review_id")} * len(toks))::INT + 1]] ELSE kept END, ' ') AS text
FROM k
"""


def word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other words of each learned word vector, by L1 and by L2 (ties by word)."""
    vecs = reviews_word_vectors(spark, data_dir)
    # ids ascend in word order, so ties on distance break by word
    numbered = materialize(vecs.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "numbered-words")
    near = vectors.knn(numbered.select("id", F.col("vector").alias("vec")), numbered.select("id", F.col("vector").alias("vec")),
                       k=10, metrics=("l1", "l2"))
    words = numbered.select("id", "word")
    out = near.join(words.withColumnRenamed("id", "query_id"), "query_id").join(
        words.select(F.col("id").alias("neighbour_id"), F.col("word").alias("neighbour")), "neighbour_id"
    )
    return out.select("word", "metric", "rank", "neighbour", "distance")
