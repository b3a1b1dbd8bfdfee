"""Jobs without a SQL statement, checked against brute-force NumPy / Python
versions on the regular table set."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from quotecast.plans import cycle, forecasting, ingest, predictions
from html_reading import quote_fields

CUTOFF = dt.date(2025, 11, 30)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def _current_bars(root):
    bars = pd.read_parquet(os.path.join(root, "price_bars.parquet"))
    bars = bars.sort_values(["symbol", "trading_date", "loaded_at", "open", "close"])
    return bars.groupby(["symbol", "trading_date"], as_index=False).tail(1)


def _three_features(g, horizon):
    g = g.sort_values("trading_date").reset_index(drop=True).copy()
    prev = g["close"].shift(1)
    g["prev_close"] = prev
    g["change"] = np.round(g["close"] - prev, 2)
    g["pct"] = np.where(prev == 0, np.nan, (g["close"] - prev) / prev)
    g["lagged_avg"] = np.round((g["close"].shift(1) + 2 * g["close"].shift(2)) / 3, 2)
    if horizon:
        g["label"] = g["close"].shift(-1)
        g["label_date"] = g["trading_date"].shift(-1)
        need = ["prev_close", "change", "lagged_avg", "label"]
    else:
        g["label"], g["label_date"] = g["close"], g["trading_date"]
        need = ["open", "high", "low", "close", "prev_close", "change", "pct", "lagged_avg"]
    return g[g[need].notna().all(axis=1)]


def _fit_predict(train, test):
    cols = ["prev_close", "change", "lagged_avg"]
    X = np.column_stack([np.ones(len(train))] + [train[c] for c in cols])
    beta = np.linalg.lstsq(X, train["label"].to_numpy(dtype=float), rcond=None)[0]
    return np.column_stack([np.ones(len(test))] + [test[c] for c in cols]) @ beta


@pytest.mark.parametrize("horizon", [0, 1])
def test_holdout_errors_match_brute_force(spark, root, horizon):
    if horizon:
        got = forecasting.next_session_rmse_by_symbol(spark, root).toPandas().set_index("symbol")
    else:
        got = forecasting.holdout_rmse_by_symbol(spark, root).toPandas().set_index("symbol")
    expect = {}
    for sym, g in _current_bars(root).groupby("symbol"):
        rows = _three_features(g, horizon)
        train, test = rows[rows["label_date"] <= CUTOFF], rows[rows["label_date"] > CUTOFF]
        if len(train) < 4 or len(test) == 0:
            continue
        err = test["label"].to_numpy(dtype=float) - _fit_predict(train, test)
        expect[sym] = (len(test), np.sqrt(np.mean(err ** 2)), np.mean(np.abs(err)))
    assert set(got.index) == set(expect)
    for sym, (n, rmse, mae) in expect.items():
        assert got.loc[sym, "n_test"] == n
        # The same-session label leaks, so its errors are rounding noise.
        assert got.loc[sym, "rmse"] == pytest.approx(rmse, rel=1e-6, abs=1e-6)
        if horizon:
            assert got.loc[sym, "mae"] == pytest.approx(mae, rel=1e-6)


def test_walk_forward_refit_matches_brute_force(spark, root):
    got = forecasting.walk_forward_refit(spark, root).toPandas()
    bars = _current_bars(root)
    sym = sorted(bars["symbol"].unique())[0]
    rows = _three_features(bars[bars.symbol == sym], 1).reset_index(drop=True)
    mine = got[got.symbol == sym].set_index("trading_date")
    checked = 0
    for t in range(4, len(rows), 7):
        train = rows.iloc[max(0, t - 210):t]
        want = _fit_predict(train, rows.iloc[[t]])[0]
        r = mine.loc[rows.loc[t, "trading_date"]]
        assert r.train_rows == len(train)
        assert r.prediction == pytest.approx(want, rel=1e-6)
        checked += 1
    assert checked > 10


def test_training_window_choice_matches_brute_force(spark, root):
    got = forecasting.training_window_choice(spark, root).toPandas()
    bars = pd.read_parquet(os.path.join(root, "price_bars.parquet"))
    bars = bars[(bars["low"] <= bars["close"]) & (bars["close"] <= bars["high"])]
    bars = bars.sort_values("loaded_at").groupby(["symbol", "trading_date"], as_index=False).tail(1)
    scored = {}
    for sym, g in bars.groupby("symbol"):
        rows = _three_features(g, 1)
        if len(rows) > 210:
            scored[sym] = rows
    assert set(got["symbol"]) == set(scored) and len(got) == 3 * len(scored)
    for sym in sorted(scored, key=lambda s: len(scored[s]))[:2]:
        rows, mine = scored[sym], got[got["symbol"] == sym].set_index("window")
        tested = rows.iloc[210:]
        for n in (60, 120, 210):
            found = [_fit_predict(rows.iloc[t - n:t], rows.iloc[[t]])[0] for t in range(210, len(rows))]
            assert mine.loc[n, "n_scored"] == len(tested)
            assert mine.loc[n, "rmse"] == pytest.approx(np.sqrt(np.mean((tested["label"] - found) ** 2)), rel=1e-6)
            assert mine.loc[n, "naive_rmse"] == pytest.approx(
                np.sqrt(np.mean((tested["label"] - tested["close"]) ** 2)), rel=1e-9)
        assert mine.index[mine["best"]].tolist() == [mine["rmse"].idxmin()]


def _rank_ok(values, q, got):
    s = np.sort(values)
    n = len(s)
    idx = np.nonzero(np.isclose(s, got, rtol=0, atol=1e-12))[0]
    return idx.size > 0 and np.min(np.abs(idx + 1 - q * n)) <= 0.01 * n + 1


def test_return_quantiles_within_rank_error(spark, root):
    got = predictions.approx_return_quantiles(spark, root).toPandas().set_index("symbol")
    for sym, g in _current_bars(root).groupby("symbol"):
        g = g.sort_values("trading_date")
        prev = g["close"].shift(1)
        r = ((g["close"] - prev) / prev.where(prev != 0) * 100).dropna().to_numpy()
        assert got.loc[sym, "n"] == len(r)
        for q, col in zip([0.01, 0.05, 0.5, 0.95, 0.99], ["q01", "q05", "q50", "q95", "q99"]):
            assert _rank_ok(r, q, got.loc[sym, col]), (sym, col)


def test_distinct_symbols_by_month_within_error(spark, root):
    got = predictions.approx_distinct_symbols_by_month(spark, root).toPandas().set_index("month")
    exact = duckdb.sql(f"""select date_trunc('month', timezone('UTC', fetched_at))::DATE m, count(*) n,
                               count(distinct symbol) d from '{root}/feed_bars.parquet' group by 1""").fetchall()
    assert len(got) == len(exact)
    for m, n, d in exact:
        assert got.loc[m, "n_rows"] == n
        assert abs(got.loc[m, "n_symbols"] - d) <= max(1, 0.05 * d)


def test_page_audit_and_day_bars_match_html_parser(spark, root):
    pages = duckdb.sql(f"select page_id, symbol, fetched_at, html from '{root}/quote_pages.parquet'").df()
    audit = {r.page_id: r for r in ingest.page_quote_audit(spark, root).collect()}
    quotes = []
    for page_id, symbol, fetched_at, markup in pages.itertuples(index=False):
        close, _, low, high, _, _ = quote_fields(markup)
        r = audit[page_id]
        assert (r.close, r.low, r.high) == (close, low, high), page_id
        status = ("unreadable" if None in (close, low, high)
                  else "outside_range" if close < low or close > high else "ok")
        assert r.status == status
        if close is not None:
            quotes.append((symbol, fetched_at, page_id, close))
    q = pd.DataFrame(quotes, columns=["symbol", "fetched_at", "page_id", "quote"])
    q["bar_date"] = q["fetched_at"].dt.tz_convert("UTC").dt.date
    q = q.sort_values(["symbol", "bar_date", "fetched_at", "page_id"])
    want = q.groupby(["symbol", "bar_date"]).agg(open=("quote", "first"), close=("quote", "last"),
                                                 high=("quote", "max"), low=("quote", "min"),
                                                 n=("quote", "size"))
    got = ingest.page_quote_bars(spark, root).toPandas().set_index(["symbol", "bar_date"])
    assert len(got) == len(want)
    for key, w in want.iterrows():
        g = got.loc[key]
        assert (g.open, g.close, g.high, g.low, g.n_quotes) == (w.open, w.close, w.high, w.low, w.n)


def test_rolling_models_echo_the_close(spark, root):
    fitted = forecasting.train_rolling_models(spark, root, store=False).collect()
    bars = _current_bars(root).set_index(["symbol", "trading_date"])
    for r in fitted:
        assert r.fitted_last == pytest.approx(bars.loc[(r.symbol, r.last_date), "close"], abs=1e-6)


def test_daily_cycle_stages_read_each_other(spark, root, out_root):
    rows = cycle.daily_forecast_cycle(spark, root, out_root=out_root).collect()
    base = os.path.join(out_root, "daily_cycle")
    for stage in ["history", "models", "predictions", "evaluations"]:
        assert os.path.isdir(os.path.join(base, stage))
    # Landed runs are evaluated as well; this run's own rows name their features' day.
    own = [r for r in rows if r.feature_date]
    assert own and all(r.feature_date < r.run_date == r.prediction_date for r in own)
    assert all(r.abs_error == pytest.approx(abs(r.predicted_close - r.actual_close)) for r in rows)
    # The same-session model echoes the close of the newest complete bar.
    assert all(r.abs_error < 0.011 for r in rows if r.feature_date == r.prediction_date)
    again = cycle.daily_forecast_cycle(spark, root, out_root=out_root).collect()

    def key(r):
        return r.symbol, r.predicted_close, r.actual_close

    assert sorted(map(key, again)) == sorted(map(key, rows))
