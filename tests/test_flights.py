from pyspark.sql import functions as F

from kiln.operators.encoders import first_appearance_dictionary
from kiln.operators.splits import weighted_split
from kiln.plans import flights
from tests.oracle import assert_matches

CASES = [
    ("flights_delay_dataset", flights.DELAY_DATASET_SQL),
    ("flights_random_split", flights.DELAY_RANDOM_SPLIT_SQL),
    ("flights_bootstrap_bags", flights.BOOTSTRAP_BAGS_SQL),
    ("flights_split_impurity", flights.DELAY_SPLIT_IMPURITY_SQL),
    ("prediction_clip", flights.PREDICTION_CLIP_SQL),
]


def test_against_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for name, sql in CASES:
            assert_matches(getattr(flights, name)(spark, data_dir), data_dir, sql)


def test_dictionary_known_answers(spark):
    df = spark.createDataFrame([(0, "a", "c"), (1, "b", "d"), (2, "c", "e")], "r long, x string, y string")
    shared = {r.value: r.id for r in first_appearance_dictionary(df, ["x", "y"], F.col("r"), [F.col("r")]).collect()}
    assert [shared[v] for v in "abc"] == [0, 1, 2] and [shared[v] for v in "cde"] == [2, 3, 4]
    single = {r.value: r.id for r in first_appearance_dictionary(df, ["x"], F.col("r"), [F.col("r")]).collect()}
    assert single == {"a": 0, "b": 1, "c": 2}


def test_weighted_split_known_answer(spark):
    df = spark.createDataFrame([(i, 1) for i in range(7)], "id long, c int")
    out = weighted_split(df, "c", "id", [0.47, 0.33, 0.2], ["train", "valid", "test"])
    parts = {}
    for r in out.collect():
        parts.setdefault(r.split, []).append(r.id)
    assert sorted(parts["train"]) == [0, 1, 2] and sorted(parts["valid"]) == [3, 4, 5] and parts["test"] == [6]


def test_split_counts_and_bags(spark, sf001):
    split = flights.flights_random_split(spark, sf001)
    n = split.count()
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] == int(0.6 * n) and counts["valid"] == int(0.8 * n) - int(0.6 * n)
    bags = flights.flights_bootstrap_bags(spark, sf001)
    totals = [r.total for r in bags.groupBy("bag").agg(F.sum("copies").alias("total")).collect()]
    assert len(totals) == 10 and all(abs(t - 0.6 * n) <= 5 * (0.6 * n) ** 0.5 for t in totals)


def test_tree_models(spark, sf001):
    tree = flights.flights_decision_tree(spark, sf001).first()
    assert tree.depth <= 5 and tree.leaves <= 32
    test = flights.flights_random_split(spark, sf001).where("split = 'test'")
    share = test.agg(F.avg("label")).first()[0]
    assert tree.test_accuracy >= max(share, 1 - share) - 0.01
    grid = flights.flights_decision_grid(spark, sf001)
    assert grid.count() == 40000 and {r.predicted for r in grid.select("predicted").distinct().collect()} <= {0, 1}
