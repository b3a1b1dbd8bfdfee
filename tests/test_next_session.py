"""Forecasts of the next session against a plain reading of the landed rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from conftest import write_tables
from quotecast.plans.next_session import next_session_forecast, replay_forecast_cycle


def rounded(value: float, how=ROUND_HALF_UP) -> float:
    return value if math.isnan(value) else float(Decimal(repr(float(value))).quantize(Decimal("0.01"), how))


def plain_forecast(bars: list[tuple], n: int = 210):
    """(date of the newest usable row, training rows, forecast) of (date, close) rows in order."""
    rows = []
    for i in range(2, len(bars)):
        before, previous, close = (bars[k][1] for k in (i - 2, i - 1, i))
        x = [previous, rounded(close - previous), rounded((previous + before + before) / 3)]
        if not any(map(math.isnan, x)):
            rows.append((bars[i][0], x, bars[i + 1][1] if i + 1 < len(bars) else math.nan))
    trained = [row for row in rows if not math.isnan(row[2])][-n:]
    if len(trained) < 4:
        return None
    x = np.array([[1.0, *row[1]] for row in trained])
    weights = np.linalg.lstsq(x, np.array([row[2] for row in trained]), rcond=None)[0]
    return rows[-1][0], len(trained), float(np.array([1.0, *rows[-1][1]]) @ weights)


def is_sound(row) -> bool:
    prices = [row.open, row.high, row.low, row.close]
    return (all(price > 0 for price in prices) and row.low <= row.open <= row.high
            and row.low <= row.close <= row.high and row.day.isoweekday() != 7
            and not (row.open == 25000.0 and getattr(row, "shares_traded", None) == 0))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_forecast_equals_plain_reading(spark, tables, request, out_root):
    root = request.getfixturevalue(tables)
    clean: dict[tuple, tuple] = {}
    for name, day, landed in (("feed_bars", "bar_date", "fetched_at"), ("price_bars", "trading_date", "loaded_at")):
        rows = pd.read_parquet(os.path.join(root, f"{name}.parquet")).rename(columns={day: "day"})
        for row in rows.sort_values(landed).itertuples():
            if is_sound(row):
                close = row.close if name == "price_bars" else rounded(row.close, ROUND_HALF_EVEN)
                clean[row.symbol, row.day] = close
    expected = {}
    for symbol in {symbol for symbol, _ in clean}:
        bars = sorted((day, close) for (own, day), close in clean.items() if own == symbol)
        if found := plain_forecast(bars):
            expected[symbol] = (found[0], bars[-1][1], found[1], found[2])
    got = {row.symbol: tuple(row)[1:] for row in next_session_forecast(spark, root, out_root=out_root).collect()}
    assert got.keys() == expected.keys() and expected
    for symbol, row in got.items():
        assert row[:3] == expected[symbol][:3]
        assert row[3] == pytest.approx(expected[symbol][3], abs=0.0051)


def test_replay_equals_plain_reading_of_known_loads(spark, sf0001, out_root):
    loads = pd.read_parquet(os.path.join(sf0001, "price_bars.parquet")).sort_values("loaded_at")
    loads["known"] = loads.loaded_at.dt.date
    expected = {}
    for symbol, own in loads.groupby("symbol"):
        rows = list(zip(own.trading_date, own.known, own.close))
        for day in sorted(set(own.trading_date))[::7]:
            known = {date: close for date, known, close in rows if known <= day and date <= day}
            if found := plain_forecast(sorted(known.items())):
                expected[symbol, day] = found[0], found[2]
    replayed = replay_forecast_cycle(spark, sf0001, sorted({day for _, day in expected}), out_root=out_root)
    got = {(row.symbol, row.run_date): row for row in replayed.collect()}
    assert expected and expected.keys() <= got.keys()
    for key, (feature_date, predicted) in expected.items():
        assert got[key].feature_date == feature_date
        assert got[key].predicted_close == pytest.approx(predicted, rel=1e-7)


def session(day: int, close: float, landed: int | None = None, open_: float | None = None) -> tuple:
    """An invented bar of January 2024, landed on its own day unless said otherwise."""
    return ("AAA", dt.date(2024, 1, day), open_ or close, max(close, open_ or 0), min(close, open_ or close), close,
            0.0 if open_ else 10.0, 1.0, dt.datetime(2024, 1, landed or day, 18, tzinfo=dt.timezone.utc))


DAYS = [1, 2, 3, 4, 5, 8, 9, 10, 11, 12]
BARS = [session(day, 100.0 + day * day % 7) for day in DAYS]


def test_new_landings_join_the_stored_history(spark, table_root, out_root):
    write_tables(table_root, {"price_bars": [*BARS, session(15, 99.0, open_=25000.0)], "feed_bars": []})
    first = next_session_forecast(spark, table_root, out_root=out_root).first()
    assert (first.feature_date.day, first.train_rows) == (12, 7)
    # The placeholder is replaced by the feed's bar, which lands later.
    stamp = dt.datetime(2024, 1, 15, 18, tzinfo=dt.timezone.utc)
    later = write_tables(os.path.join(table_root, "later"), {
        "feed_bars": [("AAA", stamp, dt.date(2024, 1, 15), 104.0, 105.0, 103.0, 104.126, 0.0)]})
    os.link(os.path.join(later, "feed_bars.parquet"), os.path.join(table_root, "feed_bars-0002.parquet"))
    second = next_session_forecast(spark, table_root, out_root=out_root).first()
    assert (second.feature_date.day, second.last_close, second.train_rows) == (15, 104.13, 8)
    base = os.path.join(out_root, "next_session")
    assert spark.read.parquet(os.path.join(base, "quarantine", "price_bars")).count() == 1
    assert spark.read.parquet(os.path.join(base, "forecasts")).count() == 2


def test_late_actual_is_evaluated_and_a_replayed_day_replaces_itself(spark, table_root, out_root):
    write_tables(table_root, {"price_bars": BARS})
    before = {row.run_date.day: row for row in replay_forecast_cycle(spark, table_root, out_root=out_root).collect()}
    assert sorted(before) == [9, 10, 11, 12] and before[12].actual_date is None
    # Monday's bar lands on Wednesday, with a correction of an earlier one.
    write_tables(table_root, {"price_bars": [*BARS, session(15, 103.0, landed=17), session(9, 90.0, landed=10)]})
    after = {row.run_date.day: row for row in
             replay_forecast_cycle(spark, table_root, ["2024-01-11"], out_root=out_root).collect()}
    assert after[10].predicted_close == before[10].predicted_close
    assert after[11].predicted_close != before[11].predicted_close
    assert (after[12].actual_close, after[12].known_on) == (103.0, dt.date(2024, 1, 17))
    stored = spark.read.parquet(os.path.join(out_root, "replay", "evaluations"))
    assert stored.count() == 4


def test_tables_without_rows_give_no_forecasts(spark, table_root, out_root):
    write_tables(table_root, {"price_bars": [], "feed_bars": []})
    assert next_session_forecast(spark, table_root, out_root=out_root).isEmpty()
    assert replay_forecast_cycle(spark, table_root, out_root=out_root).isEmpty()
