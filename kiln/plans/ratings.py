"""Movie ratings: statistics, joins with titles, splits, id dictionaries, baselines and ALS.

Inputs: `movie_ratings` (long-form events, epoch-second times), `movie_titles`
(the catalogue) and `rating_files` (raw per-movie files, parsed here).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kiln.functions.random import uniform
from kiln.operators.encoders import dense_ids
from kiln.operators.parallel import spread
from kiln.operators.ranking import add_position
from kiln.operators.recommend import fit_rating_model, predict_ratings, rating_errors, recommend_for_all, useful_strength
from kiln.sources.rating_files import parse_rating_files
from kiln.sources.tables import read_table
from kiln.sources.workspace import job_dir, materialize, read_stored, run_dir

SEED = 42


def utc_year(epoch_seconds: Column) -> Column:
    """Calendar year (UTC) of an epoch-second value, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int")))


def ratings_interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC year: ratings, distinct users and movies, first and last rating time."""
    r = read_table(spark, data_dir, "movie_ratings")
    return r.groupBy(utc_year(F.col("rated_ts")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.min("rated_ts").alias("first_ts"),
        F.max("rated_ts").alias("last_ts"),
    )


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie's title and release year (NULL when the movie is unknown)."""
    r = read_table(spark, data_dir, "movie_ratings")
    t = read_table(spark, data_dir, "movie_titles").select("movie_id", "title", "release_year")
    return r.join(t, "movie_id", "left").select("user_id", "movie_id", "rating", "rated_ts", "title", "release_year")


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated movies of each UTC year, with title and mean rating."""
    r = read_table(spark, data_dir, "movie_ratings")
    per = r.groupBy(utc_year(F.col("rated_ts")).alias("year"), "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    w = Window.partitionBy("year").orderBy(F.col("n_ratings").desc(), F.col("movie_id").asc())
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
    t = read_table(spark, data_dir, "movie_titles").select("movie_id", "title")
    return top.join(t, "movie_id", "left").select(
        "year", F.col("rank").cast("int"), "movie_id", "title", "n_ratings", "mean_rating"
    )


def movie_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie and a sketch-based estimate of distinct raters, exact to a few per mille for small movies."""
    r = read_table(spark, data_dir, "movie_ratings")
    return r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("double").alias("approx_users"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest, ties by the larger rating."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max_by("rating", F.struct("rated_ts", "rating")).alias("rating"))
    )


def user_interaction_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted (movie_id, rating) list per user, as a rating model consumes it.

    A list holds at most one entry per catalogue movie, so its size is bounded
    by the catalogue, not by the data volume.
    """
    latest = latest_ratings(read_table(spark, data_dir, "movie_ratings"))
    per_user = latest.groupBy("user_id").agg(F.collect_list(F.struct("movie_id", "rating")).alias("items"))
    return per_user.select("user_id", F.array_sort("items").alias("items"), F.size("items").alias("n_items"))


def movielens_per_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in time order: the first floor(0.7 n) ratings train; the user's tail wholly valid or test.

    Users with fewer than 2 ratings are dropped; evaluation rows of movies
    that never occur in train are dropped. The three parts are written as folders.
    """
    r = read_table(spark, data_dir, "movie_ratings").where(F.col("rating").isNotNull())
    counts = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    keyed = r.join(counts, "user_id", "inner")
    order = ["rated_ts", "movie_id", "rating"]
    ranked = add_position(keyed, order, "rated_ts", by=["user_id"], name="_pos")
    n_train = F.floor(F.lit(0.7) * F.col("_n").cast("double"))
    tail = F.when(uniform(SEED, "per_user_tail", F.col("user_id")) < 0.5, "valid").otherwise("test")
    marked = ranked.withColumn("split", F.when(F.col("_pos") < n_train, "train").otherwise(tail))
    train_movies = marked.where(F.col("split") == "train").select("movie_id").distinct()
    evaluation = marked.where(F.col("split") != "train").join(train_movies, "movie_id", "left_semi")
    out = marked.where(F.col("split") == "train").unionByName(evaluation)
    out = out.select("user_id", "movie_id", "rating", "rated_ts", "split")
    folder = run_dir(spark, "movielens_split")
    out.write.partitionBy("split").parquet(folder)
    return spark.read.parquet(folder).select("user_id", "movie_id", "rating", "rated_ts", "split")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating of each user and movie, the higher one of equal times."""
    latest = F.max(F.struct("rated_ts", "rating")).alias("latest")
    return ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(latest).select("user_id", "movie_id", "latest.*")


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies that each user has not rated and is predicted to like best.

    A first model is fitted on the earlier nine tenths of the ratings. Half of the
    others tell how much personal terms count, also in the model of all ratings that
    recommends; the other half measure it. Recommendations and quality are stored
    side by side.
    """
    rows = read_table(spark, data_dir, "movie_ratings")
    ratings = materialize(latest_ratings(rows), "latest-ratings")
    folder = run_dir(spark, "movie_recommendations")
    until = ratings.approxQuantile("rated_ts", [0.9], 0.001)[0]
    early, late = ratings.where(F.col("rated_ts") <= until), ratings.where(F.col("rated_ts") > until)
    tuning = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(2)) == 0
    measured = fit_rating_model(early, strength=1.0)
    measured.strength = useful_strength(measured, late.where(tuning))
    rating_errors(measured, late.where(~tuning)).write.parquet(f"{folder}/quality")
    measured.release()
    model = fit_rating_model(ratings, strength=measured.strength)
    titles = read_table(spark, data_dir, "movie_titles").select("movie_id", "title")
    best = recommend_for_all(model, rows.select("user_id", "movie_id")).join(titles, "movie_id", "left")
    best.select("user_id", "rank", "movie_id", "title", "score").write.parquet(f"{folder}/recommendations")
    model.release()
    return spark.read.parquet(f"{folder}/recommendations")


# Rating files: ingest, named time ranges, dictionaries, baselines, ALS.

RANGES = [
    ("nf", "1999-12-01", "2005-11-30", "2005-12-01", "2005-12-31"),
    ("n3m", "2005-09-01", "2005-11-30", "2005-12-01", "2005-12-31"),
    ("n6m", "2005-06-01", "2005-11-30", "2005-12-01", "2005-12-31"),
    ("n1y", "2004-06-01", "2005-05-31", "2005-06-01", "2005-06-30"),
]


def _source_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def _lines_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{job_dir(spark, f'netflix_ingest/{_source_key(data_dir)}')}/lines"


LINES = (
    "movie_id long, user_id long, rating int, rated_on date, file_name string, line_no int, line string, reason string, kept boolean"
)


def netflix_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse new rating files into the ratings table; quarantine malformed lines; skip files seen before.

    Ratings (kept=true) and quarantined lines (kept=false) are partitions of one
    table in a stable folder per source. One write adds both, and the files seen
    are those with lines in it, so neither a rerun nor one after a crash adds a
    line twice.
    """
    folder = _lines_folder(spark, data_dir)
    files = read_table(spark, data_dir, "rating_files")
    stored = read_stored(spark, folder, LINES)
    if stored is not None:
        files = files.join(stored.select("file_name").distinct(), "file_name", "left_anti")
    parsed = parse_rating_files(files).withColumn("kept", F.col("reason").isNull())
    parsed.write.mode("append").partitionBy("kept").parquet(folder)
    ratings = spark.read.schema(LINES).parquet(folder).where("kept")
    return ratings.select("movie_id", "user_id", "rating", "rated_on", "file_name")


def refused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that earlier ingests set aside, with the file and the reason."""
    stored = spark.read.schema(LINES).parquet(_lines_folder(spark, data_dir))
    return stored.where(~F.col("kept")).select("file_name", "line_no", "line", "reason")


def well_formed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable ratings, parsed once and stored: splits, dictionaries and models go over them many times."""
    parsed = parse_rating_files(spread(read_table(spark, data_dir, "rating_files")))
    kept = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "movie_id", "user_id", "rating", "rated_on")
    return materialize(kept, "well-formed-ratings")


def named_range(name: str) -> list[tuple[str, str, str, str, str]]:
    return [r for r in RANGES if r[0] == name]


def time_split(ratings: DataFrame, ranges=RANGES, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected cold-start rows) of all named ranges; rows carry range_name and split."""
    d = F.col("rated_on")
    # every rating is tagged with each named range it falls in, as train or as evaluation; no join is needed
    tags = F.array(
        *[
            F.when(
                d.between(F.lit(tf).cast("date"), F.lit(tt).cast("date")) | d.between(F.lit(ef).cast("date"), F.lit(et).cast("date")),
                F.struct(F.lit(name).alias("range_name"), d.between(F.lit(tf).cast("date"), F.lit(tt).cast("date")).alias("_train")),
            )
            for name, tf, tt, ef, et in ranges
        ]
    )
    tagged = ratings.select("*", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_tag"))
    tagged = tagged.select(*ratings.columns, "_tag.range_name", "_tag._train")
    train = tagged.where("_train").withColumn("split", F.lit("train")).drop("_train")
    evaluation = tagged.where(~F.col("_train")).drop("_train")
    users = train.select("range_name", "user_id").distinct()
    movies = train.select("range_name", "movie_id").distinct()
    draw = uniform(seed, "netflix_eval", F.col("range_name"), F.col("file_name"), F.col("line_no"))
    known_user = evaluation.join(users, ["range_name", "user_id"], "left_semi")
    drawn = known_user.withColumn("split", F.when(draw < 0.5, "valid").otherwise("test"))
    kept = drawn.join(movies, ["range_name", "movie_id"], "left_semi")
    rejected = evaluation.join(users, ["range_name", "user_id"], "left_anti").withColumn("reason", F.lit("unknown user"))
    rejected = rejected.unionByName(
        drawn.join(movies, ["range_name", "movie_id"], "left_anti").drop("split").withColumn("reason", F.lit("unknown movie"))
    )
    return train.unionByName(kept), rejected


def netflix_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named date ranges cut into train, valid and test; evaluation keeps only known users and movies.

    Each range and split is written as tab-separated user, item, rating lines;
    rejected cold-start rows are written beside them.
    """
    rows, rejected = time_split(well_formed_ratings(spark, data_dir))
    rows = materialize(rows.select("range_name", "user_id", "movie_id", "rating", "rated_on", "split"), "time-split-ratings")
    folder = run_dir(spark, "netflix_time_split")
    rows.select("range_name", "split", "user_id", "movie_id", "rating").write.partitionBy("range_name", "split").option(
        "sep", "\t"
    ).csv(f"{folder}/splits")
    rejected.select("range_name", "user_id", "movie_id", "rating", "rated_on", "reason").write.parquet(f"{folder}/rejected")
    return rows


def netflix_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense user and item dictionaries of the full training range, saved and reused for evaluation rows."""
    nf, _ = time_split(well_formed_ratings(spark, data_dir), named_range("nf"))
    train = nf.where(F.col("split") == "train")
    folder = run_dir(spark, "netflix_id_maps")
    dense_ids(train, "user_id").write.parquet(f"{folder}/users")
    dense_ids(train, "movie_id").write.parquet(f"{folder}/items")
    users = spark.read.parquet(f"{folder}/users")
    items = spark.read.parquet(f"{folder}/items")
    evaluation = nf.where(F.col("split") != "train")
    coded = apply_id_maps(evaluation, users, items)
    coded.select("split", "user_dense", "item_dense", "rating").write.parquet(f"{folder}/evaluation_coded")
    return users.select(F.lit("user").alias("kind"), "raw_id", "dense_id").unionByName(
        items.select(F.lit("item").alias("kind"), "raw_id", "dense_id")
    )


def apply_id_maps(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Dense ids for (user_id, movie_id); rows with an unknown user or movie are dropped."""
    u = users.select(F.col("raw_id").alias("user_id"), F.col("dense_id").alias("user_dense"))
    i = items.select(F.col("raw_id").alias("movie_id"), F.col("dense_id").alias("item_dense"))
    return df.join(u, "user_id", "inner").join(i, "movie_id", "inner")


def netflix_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each range's movie-mean prediction on its evaluation rows, plain and rounded half-even."""
    rows, _ = time_split(well_formed_ratings(spark, data_dir))
    means = rows.where(F.col("split") == "train").groupBy("range_name", "movie_id").agg(
        F.avg("rating").alias("prediction")
    )
    evaluation = rows.where(F.col("split") != "train").join(means, ["range_name", "movie_id"], "inner")
    diff = F.col("prediction") - F.col("rating")
    rounded = F.bround(F.col("prediction"), 0) - F.col("rating")
    return evaluation.groupBy("range_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.sqrt(F.avg(rounded * rounded)).alias("rmse_rounded"),
    )


def netflix_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS trained on the three-month range; every scorable validation rating with its prediction.

    Predictions are written as tab-separated user, item, prediction, rating.
    """
    rows, _ = time_split(well_formed_ratings(spark, data_dir), named_range("n3m"))
    n3m = materialize(rows.withColumn("rating", F.col("rating").cast("double")), "three-month-ratings")
    model = fit_rating_model(n3m.where(F.col("split") == "train"))
    scored = predict_ratings(model, n3m.where(F.col("split") == "valid"))
    out = scored.select("user_id", "movie_id", F.col("prediction").cast("double").alias("prediction"), "rating")
    folder = run_dir(spark, "netflix_rating_model")
    out.write.option("sep", "\t").csv(folder)
    model.release()
    return spark.read.schema("user_id bigint, movie_id bigint, prediction double, rating double").option("sep", "\t").csv(folder)


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.

_UTC_YEAR = "year(DATE '1970-01-01' + CAST(floor(rated_ts / 86400) AS INTEGER))"

INTERACTION_STATS_BY_YEAR_SQL = f"""
SELECT {_UTC_YEAR}::INT AS year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, min(rated_ts) AS first_ts, max(rated_ts) AS last_ts
FROM movie_ratings GROUP BY 1
"""

RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_ts, t.title, t.release_year
FROM movie_ratings r LEFT JOIN movie_titles t USING (movie_id)
"""

TOP_MOVIES_PER_YEAR_SQL = f"""
WITH per AS (SELECT {_UTC_YEAR}::INT AS year, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
             FROM movie_ratings GROUP BY 1, 2),
top AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_ratings DESC, movie_id) AS rank FROM per)
SELECT year, rank::INT AS rank, movie_id, t.title, n_ratings, mean_rating
FROM top LEFT JOIN movie_titles t USING (movie_id) WHERE rank <= 10
"""

USER_INTERACTION_VECTORS_SQL = """
WITH latest AS (SELECT user_id, movie_id, arg_max(rating, (rated_ts, rating)) AS rating
                FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT user_id, list({'movie_id': movie_id, 'rating': rating} ORDER BY movie_id) AS items, count(*)::INT AS n_items
FROM latest GROUP BY user_id
"""

PER_USER_SPLIT_SQL = """
WITH r AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL),
n AS (SELECT r.*, count(*) OVER (PARTITION BY user_id) AS n,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_ts, movie_id, rating) - 1 AS pos FROM r),
m AS (SELECT user_id, movie_id, rating, rated_ts,
             CASE WHEN pos < floor(0.7::DOUBLE * n) THEN 'train'
                  WHEN ('0x' || substr(md5('42:per_user_tail:' || user_id), 1, 8))::BIGINT / 4294967296.0 < 0.5 THEN 'valid'
                  ELSE 'test' END AS split
      FROM n WHERE n >= 2)
SELECT * FROM m WHERE split = 'train'
   OR movie_id IN (SELECT movie_id FROM m WHERE split = 'train')
"""

_PARSED_FILES = r"""
lines AS (SELECT file_name, regexp_extract(content, '^\s*(\d+)\s*:', 1) AS hdr,
                 unnest(string_split_regex(content, '\r?\n')) AS line,
                 unnest(range(0, len(string_split_regex(content, '\r?\n')))) AS line_no
          FROM rating_files),
body AS (SELECT file_name, TRY_CAST(hdr AS BIGINT) AS movie_id, line_no::INT AS line_no, line,
                string_split(line, ',') AS parts FROM lines WHERE line_no > 0 AND length(line) > 0),
typed AS (SELECT *, CASE WHEN regexp_full_match(parts[1], '-?\d{1,18}') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
                 CASE WHEN regexp_full_match(parts[2], '\d{1,2}') THEN parts[2]::INT END AS rating,
                 CASE WHEN regexp_full_match(parts[3], '\d{4}-\d{2}-\d{2}')
                      THEN try_strptime(parts[3], '%Y-%m-%d')::DATE END AS rated_on FROM body),
good AS (SELECT file_name, line_no, movie_id, user_id, rating, rated_on FROM typed
         WHERE len(parts) = 3 AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND rated_on IS NOT NULL
           AND movie_id IS NOT NULL)"""

NETFLIX_INGEST_SQL = f"WITH {_PARSED_FILES} SELECT movie_id, user_id, rating, rated_on, file_name FROM good"

_TIME_SPLIT = (
    _PARSED_FILES
    + """,
spec AS (SELECT * FROM (VALUES
    ('nf', DATE '1999-12-01', DATE '2005-11-30', DATE '2005-12-01', DATE '2005-12-31'),
    ('n3m', DATE '2005-09-01', DATE '2005-11-30', DATE '2005-12-01', DATE '2005-12-31'),
    ('n6m', DATE '2005-06-01', DATE '2005-11-30', DATE '2005-12-01', DATE '2005-12-31'),
    ('n1y', DATE '2004-06-01', DATE '2005-05-31', DATE '2005-06-01', DATE '2005-06-30'))
    s(range_name, train_from, train_to, eval_from, eval_to)),
tr AS (SELECT range_name, g.* FROM good g JOIN spec ON rated_on BETWEEN train_from AND train_to),
ev AS (SELECT range_name, g.* FROM good g JOIN spec ON rated_on BETWEEN eval_from AND eval_to),
ev2 AS (SELECT ev.*, CASE WHEN ('0x' || substr(md5('42:netflix_eval:' || range_name || ':' || file_name || ':' || line_no),
                              1, 8))::BIGINT / 4294967296.0 < 0.5 THEN 'valid' ELSE 'test' END AS split
        FROM ev WHERE (range_name, user_id) IN (SELECT range_name, user_id FROM tr)
                  AND (range_name, movie_id) IN (SELECT range_name, movie_id FROM tr)),
split_rows AS (SELECT range_name, user_id, movie_id, rating, rated_on, 'train' AS split FROM tr
               UNION ALL SELECT range_name, user_id, movie_id, rating, rated_on, split FROM ev2)"""
)

NETFLIX_TIME_SPLIT_SQL = f"WITH {_TIME_SPLIT} SELECT * FROM split_rows"

NETFLIX_ID_MAPS_SQL = f"""
WITH {_TIME_SPLIT},
t AS (SELECT * FROM split_rows WHERE range_name = 'nf' AND split = 'train')
SELECT 'user' AS kind, user_id AS raw_id, (row_number() OVER (ORDER BY user_id) - 1)::INT AS dense_id
FROM (SELECT DISTINCT user_id FROM t)
UNION ALL
SELECT 'item', movie_id, (row_number() OVER (ORDER BY movie_id) - 1)::INT FROM (SELECT DISTINCT movie_id FROM t)
"""

MOVIE_MEAN_BASELINE_RMSE_SQL = f"""
WITH {_TIME_SPLIT},
means AS (SELECT range_name, movie_id, avg(rating) AS prediction FROM split_rows WHERE split = 'train' GROUP BY 1, 2),
e AS (SELECT s.range_name, s.rating, m.prediction FROM split_rows s JOIN means m USING (range_name, movie_id)
      WHERE s.split <> 'train')
SELECT range_name, count(*) AS n, sqrt(avg(pow(prediction - rating, 2))) AS rmse,
       sqrt(avg(pow(round_even(prediction, 0) - rating, 2))) AS rmse_rounded
FROM e GROUP BY range_name
"""
