import math

import numpy as np

from kiln.plans import series
from tests.oracle import assert_matches

CASES = [
    ("stock_row_mean", series.ROW_MEAN_PRICE_SQL),
    ("stock_rolling_mean", series.ROLLING_CLOSE_SQL),
    ("stock_chronological_split", series.CHRONOLOGICAL_SPLIT_SQL),
    ("stock_minmax_scale", series.MINMAX_SCALED_SQL),
    ("stock_lag_windows", series.LAG_WINDOWS_SQL),
    ("stock_one_lag_regression", series.ONE_LAG_LINE_SQL),
    ("sensor_jitter", series.JITTER_SQL),
    ("sensor_scale", series.SCALE_SQL),
]


def test_against_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for name, sql in CASES:
            assert_matches(getattr(series, name)(spark, data_dir), data_dir, sql)


def _by_key(df):
    return {(r.series_id, r.step): (r.x, r.y, r.z) for r in df.collect()}


def test_augmentation_laws(spark, sf001):
    base = _by_key(series.recordings(spark, sf001))
    rot = _by_key(series.sensor_rotate(spark, sf001))
    for k, v in base.items():
        if None not in v:
            n0 = math.sqrt(sum(c * c for c in v))
            n1 = math.sqrt(sum(c * c for c in rot[k]))
            assert abs(n0 - n1) <= 1e-9 * max(1.0, n0)
    perm = series.sensor_permute(spark, sf001)
    assert perm.count() == len(base)
    by_series = {}
    for (sid, _), v in base.items():
        by_series.setdefault(sid, []).append(v)
    got = {}
    for r in perm.collect():
        got.setdefault(r.series_id, []).append((r.x, r.y, r.z))
    assert all(sorted(map(repr, by_series[s])) == sorted(map(repr, got[s])) for s in by_series)
    warped = _by_key(series.sensor_time_warp(spark, sf001))
    firsts = {}
    for (sid, step), v in base.items():
        if sid not in firsts or step < firsts[sid][0]:
            firsts[sid] = (step, v)
    for sid, (step, v) in firsts.items():
        assert warped[(sid, step)] == v
    sampled = _by_key(series.sensor_random_sample(spark, sf001))
    for ch in range(3):
        for sid in by_series:
            steps = sorted(s for (i, s) in base if i == sid)
            same = sum(1 for s in steps if sampled[(sid, s)][ch] == base[(sid, s)][ch])
            assert same >= min(len(steps), 1000)


def test_forecast_counts(spark, sf001):
    out = series.stock_forecast(spark, sf001).collect()
    split = series.stock_chronological_split(spark, sf001)
    counts = {(r.ticker, r.split): r["count"] for r in split.groupBy("ticker", "split").count().collect()}
    for r in out:
        assert r.n_train == counts[(r.ticker, "train")] - 2 and r.n_test == counts[(r.ticker, "test")] - 2
        assert r.rmse_train is not None and r.rmse_test is not None


def test_several_lags(spark, sf001, odd):
    """Windows against a loop over each part of a ticker's days; forecasts against least squares by NumPy."""
    for data_dir in (sf001, odd):
        prices = series.scaled_prices(spark, data_dir, keep_bounds=True).toPandas().sort_values(["ticker", "trade_date"])
        wanted = {}
        for (ticker, split), days in prices.groupby(["ticker", "split"]):
            x, dates = days.scaled.to_numpy(), days.trade_date.to_list()
            for i in range(max(0, len(days) - 6)):
                wanted[ticker, dates[i]] = (split, x[i : i + 5], x[i + 5], dates[i + 5])
        windows = series.stock_multi_lag_windows(spark, data_dir).collect()
        assert len(windows) == len(wanted)
        for r in windows:
            split, lags, target, date = wanted[r.ticker, r.start_date]
            assert (r.split, r.target_date) == (split, date)
            assert np.allclose(np.array([*r.lags, r.target], float), [*lags, target], equal_nan=True)
        found = series.stock_multi_lag_forecast(spark, data_dir).toPandas().set_index(["ticker", "target_date"])
        assert len(found) == sum(w[0] == "test" for w in wanted.values())
        for ticker, bounds in prices.groupby("ticker")[["lo", "hi"]].first().iterrows():
            own = [w for (t, _), w in wanted.items() if t == ticker]
            train = np.array([[*w[1], 1, w[2]] for w in own if w[0] == "train"], float).reshape(-1, 7)
            train = train[~np.isnan(train).any(axis=1)]
            weights = np.linalg.lstsq(train[:, :6], train[:, 6], rcond=None)[0] if len(train) else np.full(6, np.nan)
            for w in own:
                if w[0] == "test":
                    told = bounds.lo + (np.append(w[1], 1) @ weights) * (bounds.hi - bounds.lo)
                    assert np.isclose(float(found.predicted[ticker, w[3]]), told, rtol=1e-5, equal_nan=True)
