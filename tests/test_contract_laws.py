"""Laws of single jobs that need rows made for the purpose."""

import tempfile

import numpy as np
from pyspark.sql import functions as F
from kiln.plans import flights, ratings, series


def test_missing_prices_stay_missing_when_scaled(spark):
    rows = spark.createDataFrame([(None, 2.0, 2.0), (2.0, 2.0, 2.0), (3.0, 2.0, 4.0)], "p double, lo double, hi double")
    assert [r[0] for r in rows.select(series.scale(F.col("p"), F.col("lo"), F.col("hi"))).collect()] == [None, 0.0, 0.5]


def test_every_ticker_has_a_forecast_row(spark, sf001):
    folder = tempfile.mkdtemp(prefix="kiln-prices-")
    prices = spark.read.parquet(f"{sf001}/stock_prices.parquet")
    short = prices.orderBy("trade_date").limit(3).withColumn("ticker", F.lit("SHORT"))
    prices.unionByName(short).write.parquet(f"{folder}/stock_prices.parquet")
    rows = {r.ticker: r for r in series.stock_forecast(spark, folder).collect()}
    assert set(rows) == {r[0] for r in prices.select("ticker").distinct().collect()} | {"SHORT"}
    assert (rows["SHORT"].n_test, rows["SHORT"].rmse_test) == (0, None)


def test_grid_spans_known_distances(spark, data_root):
    """This table has flights without a distance."""
    folder = f"{data_root}/sf0.1"
    least = spark.read.parquet(f"{folder}/flights.parquet").agg(F.min("distance")).first()[0]
    assert flights.flights_decision_grid(spark, folder).agg(F.min("distance")).first()[0] >= least - 1


def test_reach_of_small_movies_is_close(spark):
    folder = tempfile.mkdtemp(prefix="kiln-reach-")
    rows = spark.range(60_000).select((F.col("id") % 4000).alias("movie_id"), F.xxhash64("id").alias("user_id"))
    rows.write.parquet(f"{folder}/movie_ratings.parquet")
    assert ratings.movie_reach_approx(spark, folder).where(F.abs(F.col("approx_users") - 15) > 0.75).count() == 0
