import tempfile

from pyspark.sql import functions as F

from kiln.operators.recommend import fit_rating_model, predict_ratings
from kiln.plans import ratings
from kiln.sources.rating_files import file_lines
from tests.oracle import assert_matches

CASES = [
    ("ratings_interaction_stats", ratings.INTERACTION_STATS_BY_YEAR_SQL),
    ("ratings_with_titles", ratings.RATINGS_WITH_TITLES_SQL),
    ("top_movies_per_year", ratings.TOP_MOVIES_PER_YEAR_SQL),
    ("user_interaction_vectors", ratings.USER_INTERACTION_VECTORS_SQL),
    ("movielens_per_user_split", ratings.PER_USER_SPLIT_SQL),
    ("netflix_ingest", ratings.NETFLIX_INGEST_SQL),
    ("netflix_time_split", ratings.NETFLIX_TIME_SPLIT_SQL),
    ("netflix_id_maps", ratings.NETFLIX_ID_MAPS_SQL),
    ("netflix_baseline_rmse", ratings.MOVIE_MEAN_BASELINE_RMSE_SQL),
]


def test_against_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for name, sql in CASES:
            assert_matches(getattr(ratings, name)(spark, data_dir), data_dir, sql)


def test_content_of_a_file_is_not_carried_to_each_of_its_lines(spark):
    """Made-up file. Otherwise time grows with the square of a file's length."""
    files = spark.createDataFrame([("a.txt", "7:\n1,4,2003-03-08\n2,5,2004-01-02")], "file_name string, content string")
    lines = file_lines(files)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert [x for x in plan.splitlines() if "Generate" in x] and not any("content" in x for x in plan.splitlines() if "Generate" in x)
    assert [(r.movie_id, r.line_no, r.line) for r in lines.collect()] == [(7, 1, "1,4,2003-03-08"), (7, 2, "2,5,2004-01-02")]


def test_ingest_is_idempotent(spark, sf001):
    first = ratings.netflix_ingest(spark, sf001).count()
    again = ratings.netflix_ingest(spark, sf001).count()
    assert first == again > 0


def test_files_that_arrive_later_are_added_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="kiln-ratings-")
    files = spark.read.parquet(f"{sf001}/rating_files.parquet")
    early = F.crc32("file_name") % 2 == 0
    for arrived in (files.where(early), files.where(~early)):
        arrived.write.mode("append").parquet(f"{folder}/rating_files.parquet")
        got = ratings.netflix_ingest(spark, folder).count()
        assert got == ratings.well_formed_ratings(spark, folder).count() > 0


def test_short_and_long_lines_are_quarantined_with_file_and_text(spark):
    folder = tempfile.mkdtemp(prefix="kiln-ratings-")
    content = "7:\n11\n12,4\n13,4,2005-01-02\n14,4,2005-01-02,x\n,5,2005-01-02\n"  # made up for the test
    spark.createDataFrame([("mv_0000007.txt", content)], "file_name string, content string").write.parquet(f"{folder}/rating_files.parquet")
    loaded = ratings.netflix_ingest(spark, folder).collect()
    assert [(r.movie_id, r.user_id, r.rating) for r in loaded] == [(7, 13, 4)]
    refused = ratings.refused_lines(spark, folder).collect()
    assert {(r.file_name, r.line) for r in refused} == {("mv_0000007.txt", x) for x in ("11", "12,4", "14,4,2005-01-02,x", ",5,2005-01-02")}


def test_reach_within_tolerance(spark, sf001):
    approx = ratings.movie_reach_approx(spark, sf001)
    exact = ratings.read_table(spark, sf001, "movie_ratings").groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("exact")
    )
    bad = approx.join(exact, "movie_id").where(F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0


def test_rating_model_predictions(spark, sf001):
    out = ratings.netflix_rating_model(spark, sf001)
    assert out.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    assert out.count() > 0


def test_rating_model_uses_tastes_and_ignores_noise(spark):
    """Made-up ratings: once users and movies decide them, once chance alone does."""
    pairs = spark.range(6000).select((F.col("id") % 100).alias("user_id"), (F.floor(F.col("id") / 100) + 3 * (1 << 40)).alias("movie_id"))
    chance = F.pmod(F.xxhash64("user_id", "movie_id", F.lit("noise")), F.lit(5)) + 1.0
    tastes = F.col("user_id") % 3 + F.col("movie_id") % 3 + 1.0
    unseen = F.pmod(F.xxhash64("movie_id", "user_id"), F.lit(4)) == 0
    ratio = {}
    for name, rating in (("tastes", tastes), ("chance", chance)):
        rated = pairs.withColumn("rating", rating)
        model = fit_rating_model(rated.where(~unseen))
        error = lambda guess: F.sqrt(F.avg((guess - F.col("rating")) ** 2))
        ours, mean = predict_ratings(model, rated.where(unseen)).agg(error(F.col("prediction")), error(F.lit(model.mean))).first()
        ratio[name] = ours / mean
        assert predict_ratings(model, rated.where(unseen)).where(F.col("movie_id") > 1 << 40).count() > 1000
    assert ratio["tastes"] < 0.6
    assert ratio["chance"] <= 1.01


def test_per_user_split_double_precision_floor():
    assert int(0.7 * 90) == 62
