"""Positions, splits and AUC don't depend on how many buckets the rows are cut into."""

from pyspark.sql import functions as F

from kiln.operators import metrics, ranking, splits


def test_results_are_equal_for_any_number_of_buckets(spark):
    df = spark.range(5000).select("id", (F.xxhash64("id") % 700).alias("v"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    found = []
    for n in (None, 1, 64, 1000):
        places = ranking.add_position(df, ["v", "id"], "v", n_buckets=n).select("id", "position")
        split = splits.stratified_split(df, "id", "label", n_buckets=n)
        found.append([sorted(map(tuple, x.collect())) for x in (places, split, metrics.roc_auc(df, "label", "v", n_buckets=n))])
    assert all(f == found[0] for f in found)
    assert [p for _, p in sorted(found[0][0], key=lambda r: r[1])] == list(range(5000))


def test_buckets_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 10)
    assert (ranking.bucket_count(spark.range(100)), ranking.bucket_count(spark.range(5000))) == (64, 500)
