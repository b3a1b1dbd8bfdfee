"""Moments that merge and subtract, and models kept up to date with them."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from quotecast.operators import moments
from quotecast.plans.forecasting import train_rolling_models
from quotecast.plans.model_refresh import refresh_rolling_models

START = dt.date(2023, 1, 2)


def test_moments_merge_and_subtract(spark):
    """Far from zero, where sums of squares would lose all digits."""
    rows = np.random.default_rng(5).normal(1e8, 1.0, (40, 3))
    made = spark.createDataFrame([(rows[:25].tolist(), rows[25:].tolist(), rows.tolist())],
                                 "one array<array<double>>, other array<array<double>>, every array<array<double>>")
    of = lambda name: moments.moments_of(F.col(name), 3)
    found = made.select(of("one").alias("one"), of("other").alias("other"), of("every").alias("every")).select(
        moments.merge(F.col("one"), F.col("other")).alias("merged"),
        moments.subtract(F.col("every"), F.col("other")).alias("left"),
        moments.subtract(F.col("one"), F.col("one")).alias("none")).first()
    for got, want in ((found.merged, rows), (found.left, rows[:25])):
        assert got.n == len(want)
        assert np.allclose(got.means, want.mean(axis=0), rtol=1e-15)
        assert np.allclose(got.spreads, (np.cov(want.T, bias=True) * len(want)).ravel(), atol=1e-6)
    assert found.none.n == 0


def _bars(days, seed=0):
    """Invented walks of two symbols; some bars lack a price."""
    draw = np.random.default_rng(seed)
    close = {"S": 100.0, "T": 25_000.0}
    for day in days:
        for symbol in close:
            close[symbol] = round(close[symbol] * (1 + draw.normal(0, 0.01)), 2)
            low, high = round(close[symbol] * 0.99, 2), round(close[symbol] * 1.02, 2)
            missing = draw.random() < 0.05
            yield (symbol, START + dt.timedelta(days=day), None if missing else low, high, low, close[symbol], 1.0, 1.0,
                   dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day))


def test_equals_a_full_fit_after_every_landing(spark, table_root, out_root):
    every = list(_bars(range(70)))
    corrected = (*every[90][:5], every[90][5] + 1, *every[90][6:8], every[90][8] + dt.timedelta(days=99))
    landings = [every[:100], every[100:102], every[102:130], [corrected], every[130:], every[:4]]
    for number, rows in enumerate(landings):
        more = write_tables(os.path.join(table_root, f"more-{number}"), {"price_bars": rows})
        os.rename(os.path.join(more, "price_bars.parquet"), os.path.join(table_root, f"price_bars-{number}.parquet"))
        got = {row.symbol: row for row in refresh_rolling_models(spark, table_root, n=30, out_root=out_root).collect()}
        want = {row.symbol: row for row in train_rolling_models(spark, table_root, n=30, store=False).collect()}
        assert got.keys() == want.keys() == {"S", "T"}
        for symbol, row in want.items():
            same = got[symbol]
            assert (same.train_rows, same.first_date, same.last_date) == (row.train_rows, row.first_date, row.last_date)
            assert same.fitted_last == pytest.approx(row.fitted_last, rel=1e-9)
            assert same.coefficients == pytest.approx(row.coefficients, rel=1e-6, abs=1e-9)
