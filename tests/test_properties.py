"""Properties of the per-symbol jobs: input order and partitioning do not
matter, symbols do not affect each other, and no feature or forecast of a
session depends on a later bar."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import write_tables
from quotecast.plans import forecasting

UTC = dt.timezone.utc
START = dt.date(2023, 1, 2)


def _series(symbol: str, n: int, seed: int, level: float = 100.0):
    rng = np.random.default_rng(seed)
    closes = np.round(level * np.exp(np.cumsum(rng.normal(0, 0.01, n))), 2)
    rows, day = [], START
    for i, c in enumerate(closes):
        day += dt.timedelta(days=1 + (i % 5 == 4) * 2)
        loaded = dt.datetime.combine(day, dt.time(18), tzinfo=UTC)
        c = float(c)
        rows.append((symbol, day, c - 0.5, c + 1.0, c - 1.0, c, 1000.0, 1.0, loaded))
    return rows


def _by_key(df, cols):
    return {(r.symbol, r.trading_date): tuple(getattr(r, c) for c in cols) for r in df.collect()}


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_row_order_and_other_symbols_do_not_matter(spark, tmp_path_factory, seed):
    a, b = _series("A", 40, seed), _series("B", 40, seed + 1, level=5000.0)
    rng = np.random.default_rng(seed)
    mixed = [r for i in rng.permutation(80) for r in [(a + b)[i]]]
    alone = write_tables(str(tmp_path_factory.mktemp("alone")), {"price_bars": a})
    both = write_tables(str(tmp_path_factory.mktemp("both")), {"price_bars": mixed})
    cols = ["prev_close", "change", "pct_change", "lagged_avg"]
    got_alone = _by_key(forecasting.bar_features(spark, alone), cols)
    got_both = _by_key(forecasting.bar_features(spark, both), cols)
    assert got_alone == {k: v for k, v in got_both.items() if k[0] == "A"}


def test_a_later_bar_changes_nothing_before_it(spark, tmp_path_factory):
    rows = _series("A", 60, 7)
    changed = rows[:-1] + [rows[-1][:5] + (rows[-1][5] * 3,) + rows[-1][6:]]
    base = write_tables(str(tmp_path_factory.mktemp("base")), {"price_bars": rows})
    alt = write_tables(str(tmp_path_factory.mktemp("alt")), {"price_bars": changed})
    last = rows[-1][1]

    def earlier(d):
        return {k: v for k, v in d.items() if k[1] < last}

    for job, cols in [(forecasting.bar_features, ["prev_close", "change", "lagged_avg"]),
                      (forecasting.walk_forward_one_feature, ["slope", "intercept", "prediction"])]:
        assert earlier(_by_key(job(spark, base), cols)) == earlier(_by_key(job(spark, alt), cols))
    # A next-session forecast made at a session uses no label dated after it:
    # the last bar is the label of the session before it, so only that
    # session's label (not its prediction) may change.
    refit_base = _by_key(forecasting.walk_forward_refit(spark, base), ["prediction", "train_rows"])
    refit_alt = _by_key(forecasting.walk_forward_refit(spark, alt), ["prediction", "train_rows"])
    assert set(refit_base) == set(refit_alt)
    for key, (pred, n) in refit_base.items():
        assert refit_alt[key][1] == n
        assert refit_alt[key][0] == pytest.approx(pred, rel=1e-12)


def test_stored_models_score_by_feature_name(spark, table_root):
    rows = _series("A", 10, 3) + _series("B", 10, 4) + _series("C", 10, 5)
    t = dt.datetime(2023, 1, 1, tzinfo=UTC)
    later = t + dt.timedelta(days=1)
    models = [
        # Made-up stored models: A's newest one names its features out of
        # order, B's newest one has a coefficient too few, C names a feature
        # that does not exist.
        (1, "A", t, ["close"], [1.0], 0.0, 10, START, 0),
        (2, "A", later, ["prev_close", "close"], [0.0, 2.0], 1.0, 10, START, 0),
        (3, "B", later, ["open", "close"], [1.0], 0.0, 10, START, 0),
        (4, "C", later, ["close", "volume"], [1.0, 1.0], 0.0, 10, START, 0),
    ]
    root = write_tables(table_root, {"price_bars": rows, "linear_models": models})
    got = forecasting.score_stored_models(spark, root).collect()
    assert {r.symbol for r in got} == {"A"}
    closes = {r[1]: r[5] for r in rows if r[0] == "A"}
    first = min(closes)
    for r in got:
        assert r.model_id == 2 and r.trading_date != first
        assert r.prediction == pytest.approx(1.0 + 2.0 * closes[r.trading_date])
