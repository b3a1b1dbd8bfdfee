"""Features, least squares and the forecasting jobs on invented rows and
against brute-force NumPy fits."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from quotecast.operators.features import add_bar_features
from quotecast.operators.regression import fit_grouped_ols, rolling_ols
from quotecast.plans import forecasting

D = dt.date
T0 = dt.datetime(2024, 3, 1, 18, 0, tzinfo=dt.timezone.utc)

# Invented session closes for one symbol: a weekend gap and a zero close.
CLOSES = [(D(2024, 3, 1), 100.0), (D(2024, 3, 4), 102.0), (D(2024, 3, 5), 99.0),
          (D(2024, 3, 6), 105.0), (D(2024, 3, 7), 0.0), (D(2024, 3, 8), 110.0)]


def _bar_rows(closes, symbol="S"):
    return [(symbol, d, c, c + 1, c - 1, c, 10.0, 1.0, T0) for d, c in closes]


def test_features_on_invented_rows(spark):
    rows = _bar_rows(CLOSES)
    random.Random(7).shuffle(rows)
    from quotecast.sources.schemas import PRICE_BARS
    bars = spark.createDataFrame(rows, PRICE_BARS).repartition(3)
    got = {r.trading_date: r for r in add_bar_features(bars).collect()}
    assert got[D(2024, 3, 1)].prev_close is None
    assert got[D(2024, 3, 5)].change == -3.0 and got[D(2024, 3, 5)].pct_change == -2.94
    assert got[D(2024, 3, 5)].lagged_avg == 100.67
    assert got[D(2024, 3, 6)].pct_change == 6.06 and got[D(2024, 3, 6)].lagged_avg == 101.0
    assert got[D(2024, 3, 7)].pct_change == -100.0
    assert got[D(2024, 3, 8)].pct_change is None and got[D(2024, 3, 8)].change == 110.0
    assert got[D(2024, 3, 8)].lagged_avg == 70.0
    plain = {r.trading_date: r.lagged_avg for r in add_bar_features(bars, lags=(1, 2, 3)).collect()}
    assert plain[D(2024, 3, 6)] == 100.33 and plain[D(2024, 3, 8)] == 68.0


def test_grouped_least_squares_recovers_exact_plane(spark):
    rows = [("a", 0.0, 0.0, 5.0), ("a", 1.0, 0.0, 7.0), ("a", 0.0, 1.0, 2.0),
            ("a", 2.0, 1.0, 6.0), ("a", 3.0, 4.0, -1.0)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double")
    fit = fit_grouped_ols(df, ["g"], ["x1", "x2"], "y").collect()[0]
    assert fit.intercept == pytest.approx(5.0, abs=1e-9)
    assert fit.coefficients == pytest.approx([2.0, -3.0], abs=1e-9)
    assert fit.intercept + 10 * fit.coefficients[0] + 2 * fit.coefficients[1] == pytest.approx(19.0)
    # A collinear third feature keeps the predictions.
    df3 = df.withColumn("x3", df.x1 + df.x2)
    fit3 = fit_grouped_ols(df3, ["g"], ["x1", "x2", "x3"], "y").collect()[0]
    pred = fit3.intercept + np.dot(fit3.coefficients, [10.0, 2.0, 12.0])
    assert pred == pytest.approx(19.0, abs=1e-6)


def _history_pdf(root: str) -> pd.DataFrame:
    bars = pd.read_parquet(os.path.join(root, "price_bars.parquet"))
    bars = bars.sort_values(["symbol", "trading_date", "loaded_at", "open", "close"])
    return bars.groupby(["symbol", "trading_date"], as_index=False).tail(1)


def test_rolling_fit_matches_lstsq_per_window(spark):
    rng = np.random.default_rng(3)
    n, frame = 60, 10
    x1 = rng.normal(1000, 50, n)
    x2 = rng.normal(0, 5, n)
    y = 3.0 + 0.9 * x1 - 2.0 * x2 + rng.normal(0, 1, n)
    rows = [("s", D(2020, 1, 1) + dt.timedelta(days=i), float(x1[i]), float(x2[i]), float(y[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, trading_date date, a double, b double, y double")
    got = {r.trading_date: r for r in rolling_ols(df, ["a", "b"], "y", frame, 4).collect()}
    for i in range(4, n):
        lo = max(0, i - frame)
        X = np.column_stack([np.ones(i - lo), x1[lo:i], x2[lo:i]])
        beta = np.linalg.lstsq(X, y[lo:i], rcond=None)[0]
        want = beta @ [1.0, x1[i], x2[i]]
        r = got[rows[i][1]]
        assert r.train_rows == i - lo
        assert r.prediction == pytest.approx(want, rel=1e-8)


def test_forecast_last_session_matches_brute_force(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = {r.symbol: r for r in forecasting.forecast_last_session(spark, root, store=False).collect()}
    hist = _history_pdf(root)
    for sym, g in hist.groupby("symbol"):
        g = g.sort_values("trading_date").reset_index(drop=True)
        held = g.iloc[-1]
        h = g.iloc[:-1].copy()
        h["prev_close"] = h["close"].shift(1)
        h["change"] = (h["close"] - h["prev_close"]).round(2)
        h["pct"] = np.where(h["prev_close"] == 0, np.nan, (h["close"] - h["prev_close"]) / h["prev_close"])
        feats = ["open", "high", "low", "close", "prev_close", "change"]
        ok = h[feats + ["pct"]].notna().all(axis=1)
        train = h[ok].tail(210)
        X = np.column_stack([np.ones(len(train))] + [train[c].to_numpy() for c in feats])
        beta = np.linalg.lstsq(X, train["close"].to_numpy(), rcond=None)[0]
        last = train.iloc[-1]
        want = round(float(beta @ np.r_[1.0, last[feats].to_numpy(dtype=float)]), 2)
        r = got[sym]
        assert r.feature_date == last["trading_date"]
        assert r.prediction_date == held["trading_date"]
        assert r.predicted_close == pytest.approx(want, abs=0.011)
        assert r.predicted_close == pytest.approx(last["close"], abs=0.011)
        if not np.isnan(held["close"]):
            assert r.abs_error == pytest.approx(abs(r.predicted_close - held["close"]), abs=1e-9)


def test_holdout_matches_brute_force(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = forecasting.next_session_backtest(spark, root, cutoff="2026-06-30", store=False).toPandas()
    hist = _history_pdf(root)
    for sym, g in hist.groupby("symbol"):
        g = g.sort_values("trading_date").reset_index(drop=True)
        g["prev_close"] = g["close"].shift(1)
        g["change"] = (g["close"] - g["prev_close"]).round(2)
        g["lagged_avg"] = ((g["close"].shift(1) + g["close"].shift(2) + g["close"].shift(2)) / 3).round(2)
        g["label"] = g["close"].shift(-1)
        g["label_date"] = g["trading_date"].shift(-1)
        cols = ["prev_close", "change", "lagged_avg", "label"]
        g = g[g[cols].notna().all(axis=1)]
        train = g[g["label_date"] <= D(2026, 6, 30)]
        test = g[g["label_date"] > D(2026, 6, 30)]
        X = np.column_stack([np.ones(len(train))] + [train[c] for c in cols[:3]])
        beta = np.linalg.lstsq(X, train["label"].to_numpy(), rcond=None)[0]
        want = np.column_stack([np.ones(len(test))] + [test[c] for c in cols[:3]]) @ beta
        mine = got[got.symbol == sym].sort_values("trading_date")
        assert len(mine) == len(test)
        np.testing.assert_allclose(mine["prediction"].to_numpy(), want, rtol=1e-7)


def test_train_rolling_models_stores_one_model_per_symbol(spark, out_root):
    root = os.path.join(data_dir(), "sf0.01")
    fitted = forecasting.train_rolling_models(spark, root, out_root=out_root).collect()
    stored = spark.read.parquet(os.path.join(out_root, "models", "rolling")).collect()
    assert sorted(r.symbol for r in stored) == sorted(r.symbol for r in fitted)
    assert all(r.feature_names == forecasting.SIX_FEATURES for r in stored)
    assert all(r.train_rows == 210 for r in fitted)


def test_refitting_one_symbol_leaves_the_others(spark, out_root):
    root = os.path.join(data_dir(), "sf0.01")
    fitted = forecasting.train_rolling_models(spark, root, out_root=out_root)
    path = os.path.join(out_root, "models", "rolling")
    before = {r.symbol: r.trained_at for r in spark.read.parquet(path).collect()}
    one = sorted(before)[0]
    forecasting.store_models(fitted.where(fitted.symbol == one), out_root, "rolling", 0)
    after = {r.symbol: r.trained_at for r in spark.read.parquet(path).collect()}
    assert set(after) == set(before)
    assert after[one] > before[one]
    assert all(after[s] == before[s] for s in before if s != one)
