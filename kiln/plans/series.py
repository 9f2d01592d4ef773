"""Daily stock prices and three-axis motion recordings: features, splits, windows, forecasts, augmentation.

Inputs: `stock_prices` (one row per ticker and trading day; exact copies
occur) and `sensor_readings` (one row per series and step; exact copies occur).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.random import normal
from kiln.operators import series
from kiln.operators.splits import dec
from kiln.sources.tables import read_table
from kiln.sources.workspace import materialize, run_dir

SEED = 42
CHANNELS = ["x", "y", "z"]
TEST_SHARE = 0.3


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices").dropDuplicates(["ticker", "trade_date"])


def daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    d = trading_days(spark, data_dir)
    return d.select("ticker", "trade_date", series.row_mean([F.col(c) for c in ("open", "high", "low", "close")]).alias("price"))


def stock_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-missing open, high, low and close of each trading day."""
    return daily_price(spark, data_dir)


def stock_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the last 30 closing prices per ticker (missing ones skipped), to one decimal."""
    d = trading_days(spark, data_dir)
    return d.select("ticker", "trade_date", series.rolling_mean(d, ["ticker"], ["trade_date"], "close", 30).alias("rolling_close"))


def with_positions(df: DataFrame) -> DataFrame:
    """Adds i (0-based day index), n (days of the ticker) and split (last ceil(0.3 n) days are test)."""
    w = Window.partitionBy("ticker")
    out = df.withColumn("i", F.row_number().over(Window.partitionBy("ticker").orderBy("trade_date")) - 1).withColumn(
        "n", F.count(F.lit(1)).over(w)
    )
    n_test = F.ceil(dec(TEST_SHARE) * F.col("n")).cast("long")
    return out.withColumn("split", F.when(F.col("i") < F.col("n") - n_test, "train").otherwise("test"))


def stock_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's last 30% of trading days (rounded up) are test, the rest train."""
    return with_positions(trading_days(spark, data_dir).select("ticker", "trade_date")).select("ticker", "trade_date", "split")


def fit_bounds(prices: DataFrame) -> DataFrame:
    """Per ticker: lo and hi of the non-missing training-day prices."""
    train = prices.where(F.col("split") == "train")
    return train.groupBy("ticker").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))


def scale(price: Column, lo: Column, hi: Column) -> Column:
    return F.when(price.isNotNull(), F.when(hi == lo, F.lit(0.0)).otherwise((price - lo) / (hi - lo)))


def unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    return lo + scaled * (hi - lo)


def scaled_prices(spark: SparkSession, data_dir: str, keep_bounds: bool = False) -> DataFrame:
    prices = with_positions(daily_price(spark, data_dir))
    bounds = fit_bounds(prices)
    out = prices.join(bounds, "ticker", "left").withColumn("scaled", scale(F.col("price"), F.col("lo"), F.col("hi")))
    return out if keep_bounds else out.drop("lo", "hi")


def stock_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean price scaled to [0, 1] by each ticker's training-day bounds (saved for the inverse)."""
    prices = with_positions(daily_price(spark, data_dir))
    bounds = fit_bounds(prices)
    folder = run_dir(spark, "stock_minmax_bounds")
    bounds.write.parquet(folder)
    bounds = spark.read.parquet(folder)
    out = prices.join(bounds, "ticker", "left")
    return out.select("ticker", "trade_date", scale(F.col("price"), F.col("lo"), F.col("hi")).alias("scaled"))


def lag_windows(df: DataFrame, value: str, step: int = 1) -> DataFrame:
    """Windows of `step` consecutive values and the next as target; the last possible window is dropped."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    lags = F.array(*[F.lead(value, j).over(w) for j in range(step)])
    out = df.select(
        "ticker", F.col("trade_date").alias("start_date"), "i", "n",
        lags.alias("lags"), F.lead(value, step).over(w).alias("target"), F.lead("trade_date", step).over(w).alias("target_date"),
    )
    return out.where(F.col("i") < F.col("n") - step - 1)


def stock_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One previous scaled price as input and the next as target, per ticker."""
    s = scaled_prices(spark, data_dir)
    return lag_windows(s, "scaled").select("ticker", "start_date", F.col("lags").cast("array<double>"), "target", "target_date")


def multi_lag_windows(spark: SparkSession, data_dir: str, lags: int = 5) -> DataFrame:
    """Windows of `lags` scaled prices and the next one, cut within the training and within the test days."""
    s = scaled_prices(spark, data_dir, keep_bounds=True)
    part = Window.partitionBy("ticker", "split")
    day = part.orderBy("trade_date")
    ahead = lambda column, days: F.lead(column, days).over(day)
    rows = s.select(
        "ticker", "split", F.col("trade_date").alias("start_date"), "lo", "hi",
        F.array(*(ahead("scaled", j) for j in range(lags))).alias("lags"),
        ahead("scaled", lags).alias("target"), ahead("trade_date", lags).alias("target_date"), ahead("price", lags).alias("price"),
        (F.row_number().over(day) - 1).alias("_i"), F.count("*").over(part).alias("_m"),
    )
    return rows.where(F.col("_i") < F.col("_m") - lags - 1).drop("_i", "_m")


def stock_multi_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five consecutive scaled prices as input and the next as target, per ticker and split."""
    return multi_lag_windows(spark, data_dir).select("ticker", "split", "start_date", "lags", "target", "target_date")


def stock_multi_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test day's mean price beside its forecast from the five days before, by least squares per ticker.

    Train and test errors per ticker are stored with the forecasts.
    """
    windows = materialize(multi_lag_windows(spark, data_dir), "lag-windows")
    model = series.least_squares(windows.where("split = 'train'"), "ticker", "lags", "target", n_inputs=5)
    told = F.aggregate(F.zip_with("lags", "weights", lambda x, w: x * w), F.col("intercept"), lambda a, b: a + b)
    scored = windows.join(model, "ticker", "left").withColumn("predicted", unscale(told, F.col("lo"), F.col("hi")))
    folder = run_dir(spark, "stock_multi_lag_forecast")
    scored.select("ticker", "split", "target_date", "price", "predicted").write.partitionBy("split").parquet(f"{folder}/forecasts")
    stored = spark.read.parquet(f"{folder}/forecasts")
    stored.groupBy("ticker", "split").agg(F.sqrt(F.avg((F.col("predicted") - F.col("price")) ** 2)).alias("rmse")).write.parquet(f"{folder}/errors")
    return stored.where("split = 'test'").select("ticker", "target_date", "price", "predicted")


def line_fit(pairs: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Least-squares slope and intercept per group; NULL with fewer than 2 pairs or constant x."""
    kept = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = kept.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")
    )
    return fit.withColumns(
        {c: F.when((F.col("n") >= 2) & F.col("slope").isNotNull(), F.col(c)) for c in ("slope", "intercept")}
    )


def stock_one_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line from today's mean price to tomorrow's, per ticker, with its RMSE."""
    p = daily_price(spark, data_dir)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    pairs = p.select("ticker", F.col("price").alias("px"), F.lead("price", 1).over(w).alias("py"))
    fit = line_fit(pairs, "ticker", "px", "py")
    resid = pairs.where(F.col("px").isNotNull() & F.col("py").isNotNull()).join(fit, "ticker", "inner")
    err = resid.groupBy("ticker").agg(
        F.sqrt(F.avg(F.pow(F.col("py") - F.col("intercept") - F.col("slope") * F.col("px"), 2))).alias("rmse")
    )
    counts = pairs.groupBy("ticker").agg(F.count_if(F.col("px").isNotNull() & F.col("py").isNotNull()).alias("n"))
    out = counts.join(fit.drop("n"), "ticker", "left").join(err, "ticker", "left")
    return out.select("ticker", "n", "slope", "intercept", F.when(F.col("slope").isNotNull(), F.col("rmse")).alias("rmse"))


def stock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: a one-lag linear forecaster fitted on scaled training windows; RMSE in price units.

    Windows are cut separately inside the training days and inside the test
    days, each losing its last possible window. Test predictions are written
    beside the true prices on the date axis.
    """
    s = scaled_prices(spark, data_dir, keep_bounds=True)
    seg = Window.partitionBy("ticker", "split").orderBy("trade_date")
    seg_n = Window.partitionBy("ticker", "split")
    rows = s.select(
        "ticker", "split", "trade_date", "lo", "hi", "price",
        F.col("scaled").alias("x"), F.lead("scaled", 1).over(seg).alias("y"), F.lead("price", 1).over(seg).alias("y_price"),
        F.lead("trade_date", 1).over(seg).alias("target_date"),
        (F.row_number().over(seg) - 1).alias("j"), F.count(F.lit(1)).over(seg_n).alias("m"),
    )
    windows = rows.where(F.col("j") < F.col("m") - 2)
    fit = line_fit(windows.where(F.col("split") == "train"), "ticker", "x", "y").drop("n")
    means = windows.where((F.col("split") == "train") & F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("ticker").agg(
        F.avg("y").alias("mean_y")
    )
    model = fit.join(means, "ticker", "outer")
    pred_scaled = F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.when(F.col("x").isNotNull(), F.col("mean_y")))
    scored = windows.join(model, "ticker", "left").withColumn("prediction", unscale(pred_scaled, F.col("lo"), F.col("hi")))
    folder = run_dir(spark, "stock_forecast")
    scored.where(F.col("split") == "test").select("ticker", "target_date", F.col("y_price").alias("price"), "prediction").write.parquet(folder)
    sq = F.pow(F.col("prediction") - F.col("y_price"), 2)
    errors = scored.groupBy("ticker").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("split") == "train", sq))).alias("rmse_train"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", sq))).alias("rmse_test"),
    )
    # A ticker with too few days for a window has no errors, but keeps its row.
    return s.select("ticker").distinct().join(errors, "ticker", "left").fillna(0, ["n_train", "n_test"])


# Motion recordings.


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings").dropDuplicates(["series_id", "step"]).select("series_id", "step", *CHANNELS)


def sensor_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent N(0, 0.05) noise added to every non-missing reading."""
    r = recordings(spark, data_dir)
    noisy = {c: F.col(c) + normal(SEED, f"jitter/{c}", F.col("series_id"), F.col("step"), sd=0.05) for c in CHANNELS}
    return r.withColumns(noisy)


def sensor_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel of each series multiplied by one N(1, 0.1) factor."""
    r = recordings(spark, data_dir)
    return r.withColumns({c: F.col(c) * normal(SEED, f"scale/{c}", F.col("series_id"), mean=1.0, sd=0.1) for c in CHANNELS})


def sensor_magnitude_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.magnitude_warp(recordings(spark, data_dir), "series_id", "step", CHANNELS, SEED, sigma=0.2, knot=4)


def sensor_time_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.time_warp(recordings(spark, data_dir), "series_id", "step", CHANNELS, SEED, sigma=0.2, knot=4)


def sensor_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rotate(recordings(spark, data_dir), "series_id", CHANNELS, SEED).select("series_id", "step", *CHANNELS)


def sensor_permute(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.permute_segments(recordings(spark, data_dir), "series_id", "step", SEED).select("series_id", "step", *CHANNELS)


def sensor_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    out = series.random_sample_interpolate(recordings(spark, data_dir), "series_id", "step", CHANNELS, SEED, m=1000)
    return out.select("series_id", "step", *CHANNELS)


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.

_DAYS = "d AS (SELECT * FROM stock_prices QUALIFY row_number() OVER (PARTITION BY ticker, trade_date) = 1)"
_PRICE = (
    _DAYS
    + """,
p AS (SELECT ticker, trade_date, CASE WHEN len(list_filter([open, high, low, close], lambda v: v IS NOT NULL)) > 0
        THEN list_avg(list_filter([open, high, low, close], lambda v: v IS NOT NULL)) END AS price FROM d),
pos AS (SELECT p.*, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS i,
               count(*) OVER (PARTITION BY ticker) AS n FROM p),
sp AS (SELECT pos.*, CASE WHEN i < n - ceil(0.3 * n) THEN 'train' ELSE 'test' END AS split FROM pos),
b AS (SELECT ticker, min(price) AS lo, max(price) AS hi FROM sp WHERE split = 'train' GROUP BY ticker),
sc AS (SELECT sp.*, CASE WHEN hi = lo THEN 0.0 ELSE (price - lo) / (hi - lo) END AS scaled FROM sp LEFT JOIN b USING (ticker))"""
)

ROW_MEAN_PRICE_SQL = f"WITH {_PRICE} SELECT ticker, trade_date, price FROM p"

ROLLING_CLOSE_SQL = f"""
WITH {_DAYS}
SELECT ticker, trade_date, round(avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 1) AS rolling_close
FROM d
"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {_PRICE} SELECT ticker, trade_date, split FROM sp"

MINMAX_SCALED_SQL = f"WITH {_PRICE} SELECT ticker, trade_date, scaled FROM sc"

LAG_WINDOWS_SQL = f"""
WITH {_PRICE},
w AS (SELECT ticker, trade_date AS start_date, i, n, [scaled]::DOUBLE[] AS lags,
             lead(scaled, 1) OVER (PARTITION BY ticker ORDER BY trade_date) AS target,
             lead(trade_date, 1) OVER (PARTITION BY ticker ORDER BY trade_date) AS target_date FROM sc)
SELECT ticker, start_date, lags, target, target_date FROM w WHERE i < n - 2
"""

ONE_LAG_LINE_SQL = f"""
WITH {_PRICE},
pairs AS (SELECT ticker, price AS px, lead(price, 1) OVER (PARTITION BY ticker ORDER BY trade_date) AS py FROM p),
ok AS (SELECT * FROM pairs WHERE px IS NOT NULL AND py IS NOT NULL),
fit AS (SELECT ticker, count(*) AS n, regr_slope(py, px) AS slope, regr_intercept(py, px) AS intercept FROM ok GROUP BY ticker),
fit2 AS (SELECT ticker, CASE WHEN n >= 2 AND var_pop(px) > 0 THEN regr_slope(py, px) END AS slope,
                CASE WHEN n >= 2 AND var_pop(px) > 0 THEN regr_intercept(py, px) END AS intercept
         FROM ok JOIN (SELECT ticker, count(*) AS n FROM ok GROUP BY ticker) USING (ticker) GROUP BY ticker, n),
err AS (SELECT ticker, sqrt(avg(pow(py - intercept - slope * px, 2))) AS rmse FROM ok JOIN fit2 USING (ticker) GROUP BY ticker),
cnt AS (SELECT ticker, count(*) FILTER (px IS NOT NULL AND py IS NOT NULL) AS n FROM pairs GROUP BY ticker)
SELECT ticker, n, slope, intercept, CASE WHEN slope IS NOT NULL THEN rmse END AS rmse
FROM cnt LEFT JOIN fit2 USING (ticker) LEFT JOIN err USING (ticker)
"""

_SENSORS = "r AS (SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY series_id, step) = 1)"


def _normal_sql(salt: str, keys: str, mean: str = "0", sd: str = "1") -> str:
    def h(part: str) -> str:
        return f"('0x' || substr(md5('42:{salt}/{part}:' || {keys}), 1, 8))::BIGINT"

    return f"({mean} + {sd} * sqrt(-2 * ln(({h('r')} + 0.5) / 4294967296.0)) * cos(6.283185307179586::DOUBLE * {h('t')} / 4294967296.0))"


JITTER_SQL = f"""
WITH {_SENSORS}
SELECT series_id, step,
       x + {_normal_sql('jitter/x', "series_id || ':' || step", sd='0.05')} AS x,
       y + {_normal_sql('jitter/y', "series_id || ':' || step", sd='0.05')} AS y,
       z + {_normal_sql('jitter/z', "series_id || ':' || step", sd='0.05')} AS z
FROM r
"""

SCALE_SQL = f"""
WITH {_SENSORS}
SELECT series_id, step,
       x * {_normal_sql('scale/x', 'series_id', mean='1', sd='0.1')} AS x,
       y * {_normal_sql('scale/y', 'series_id', mean='1', sd='0.1')} AS y,
       z * {_normal_sql('scale/z', 'series_id', mean='1', sd='0.1')} AS z
FROM r
"""
