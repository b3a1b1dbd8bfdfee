"""What reruns, late landings and emptied runs leave in stored tables.  All
rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from conftest import assert_same_rows, data_dir, write_tables
from quotecast.functions.html import read_quote_texts
from quotecast.plans import cycle, forecasting, ingest, predictions, sales
from quotecast.sources.tables import read_table
from quotecast.sources.upsert import upsert
from quotecast.streaming import jobs

D = dt.date
UTC = dt.timezone.utc
NOON = dt.datetime(2024, 3, 4, 12, tzinfo=UTC)


def _bar(symbol, day, close, loaded_at=NOON):
    return symbol, day, close - 1, close + 2, close - 2, close, 10.0, 5.0, loaded_at


def _days(count, first=D(2024, 1, 1)):
    days = (first + dt.timedelta(days=i) for i in range(3 * count))
    return [day for day in days if day.weekday() < 5][:count]


def _series(symbol, days):
    return [_bar(symbol, day, 100.0 + i % 7 + i / 10) for i, day in enumerate(days)]


def _land(root, name, number, rows):
    """Land more rows of a table as a further file."""
    part = write_tables(os.path.join(root, f"landing-{number}"), {name: rows})
    shutil.move(os.path.join(part, f"{name}.parquet"), os.path.join(root, f"{name}-{number:04d}.parquet"))


def test_only_landings_of_a_table_are_read(spark, table_root):
    root = write_tables(table_root, {"sales_log": [(D(2024, 1, 1), 1, 1.0, 5.0)]})
    shutil.copy(os.path.join(root, "sales_log.parquet"), os.path.join(root, "sales_log_backup.parquet"))
    assert read_table(spark, root, "sales_log").count() == 1
    _land(root, "sales_log", 2, [(D(2024, 1, 2), 1, 1.0, 5.0)])
    assert read_table(spark, root, "sales_log").count() == 2
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "products")


def test_polls_landing_in_any_order_equal_the_batch_log(spark, table_root, out_root):
    poll = lambda month, day, close: ("S", dt.datetime(2024, month, 5, 12, tzinfo=UTC), D(2024, month, day),
                                      close, close, close, close, 1.0)
    landings = [[poll(6, 4, 200.0)], [poll(3, 4, 90.0), poll(3, 5, 99.0)], [poll(6, 5, 210.0)]]
    write_tables(table_root, {"feed_bars": landings[0]})
    for number, rows in enumerate(landings):
        if number:
            _land(table_root, "feed_bars", number, rows)
        streamed = jobs.stream_feed_log(spark, table_root, out_root=out_root).collect()
        stored = ingest.ingest_feed_snapshots(spark, table_root, out_root=out_root).collect()
        want = [tuple(r) for r in ingest.ingest_feed_snapshots(spark, table_root, store=False).collect()]
        assert_same_rows(streamed, want)
        assert_same_rows(stored, want)
    assert sorted(r.close for r in stored) == [99.0, 210.0]


def test_a_run_without_rows_replaces_the_run_before(spark, table_root, out_root):
    days = _days(8)
    model = (1, "S", NOON, ["close"], [1.0], 0.0, 5, days[-1], 0)
    root = write_tables(table_root, {"price_bars": _series("S", days), "linear_models": [model]})
    day = D(2024, 3, 5)
    run = lambda: forecasting.predict_latest_close(spark, root, day, out_root=out_root).count()
    assert forecasting.predict_latest_close(spark, root, D(2023, 1, 1), out_root=out_root).count() == 0
    assert run() == 1
    write_tables(root, {"linear_models": []})
    assert run() == 0
    assert spark.read.parquet(os.path.join(out_root, "predictions")).count() == 0


def test_evaluations_whose_actual_disappears_are_removed(spark, table_root, out_root):
    written = [(1, D(2024, 3, 4), "S", D(2024, 3, 4), 105.0, None, NOON), (2, D(2024, 3, 5), "S", D(2024, 3, 5), 95.0, None, NOON)]
    root = write_tables(table_root, {"predictions": written,
                                     "price_bars": [_bar("S", D(2024, 3, 4), 102.0), _bar("S", D(2024, 3, 5), 99.0)]})
    one = lambda: predictions.evaluate_predictions(spark, root, "2024-03-05", out_root=out_root).count()
    every = lambda: predictions.evaluation_backfill(spark, root, out_root=out_root).count()
    stored = lambda name: spark.read.parquet(os.path.join(out_root, name)).count()
    assert (one(), every()) == (1, 2)
    write_tables(root, {"price_bars": [_bar("S", D(2024, 3, 4), 102.0)]})
    assert (one(), every(), stored("evaluations"), stored("evaluation_backfill")) == (0, 1, 0, 1)


def test_a_rewrite_to_a_day_without_session_removes_the_streamed_evaluation(spark, table_root, out_root):
    write_tables(table_root, {"price_bars": [_bar("S", D(2024, 3, 4), 102.0)],
                              "predictions": [(1, D(2024, 3, 4), "S", D(2024, 3, 4), 105.0, None, NOON)]})
    assert jobs.stream_evaluate_predictions(spark, table_root, out_root=out_root).count() == 1
    later = NOON + dt.timedelta(hours=1)
    _land(table_root, "predictions", 1, [(2, D(2024, 3, 4), "S", D(2024, 3, 9), 105.0, None, later)])
    assert jobs.stream_evaluate_predictions(spark, table_root, out_root=out_root).count() == 0


@pytest.mark.parametrize("markup", [
    '<div class="px-last"><div>1,2</div><div>34.50</div></div>',
    '<!-- <b class="px-last">9</b> --><b class="px-last">1,234.50</b>',
    '<script>"<b class=\'px-last\'>9</b>"</script><b class="px-last">1,234.50</b>',
    "<b class=px-last>1,234.50</b>", '<b CLASS="px-last">1,234.50</b>',
    '<b title="a > b" class="px-last">1,234.50</b>', '<b class="px-last-x">9</b><b class="big px-last">1,2<i>34</i>.50</b>',
])
def test_markup_around_a_close(spark, markup):
    page = spark.createDataFrame([(f"<html>{markup}<p>after</p>",)], "html string")
    assert read_quote_texts(page).first().quote_texts[0] == "1,234.50"


def test_daily_runs_over_a_weekend_with_a_late_actual(spark, table_root, out_root):
    days = _days(30)
    monday = next(day for day in days[20:] if day.weekday() == 0)
    friday, saturday = monday - dt.timedelta(days=3), monday - dt.timedelta(days=2)
    before = [day for day in days if day < friday]
    page = ('<b class="px-last">500</b><b class="px-stat">400</b><b class="px-stat">1 - 900</b>')
    root = write_tables(table_root, {
        "price_bars": _series("S", before), "predictions": [], "linear_models": [],
        "quote_pages": [(1, "S", dt.datetime.combine(before[-1], dt.time(20), UTC), page)]})
    run = lambda day: cycle.daily_forecast_cycle(spark, root, day, out_root=out_root).collect()
    assert run(friday) == [] and run(saturday) == []
    _land(root, "price_bars", 1, [_bar("S", friday, 150.0), _bar("S", monday, 160.0)])
    found = {r.run_date: (r.feature_date, r.actual_close, r.abs_error) for r in run(monday)}
    last = _series("S", before)[-1][5]
    assert found[friday][:2] == (before[-1], 150.0) and found[friday][2] == pytest.approx(150 - last, abs=0.02)
    assert found[monday][:2] == (friday, 160.0) and saturday not in found
    stored = spark.read.parquet(os.path.join(out_root, "daily_cycle", "history"))
    assert stored.where(stored.close == 500).count() == 0


def test_a_forecast_stays_when_only_another_symbol_moves_on(spark, table_root, out_root):
    days = _days(12)
    root = write_tables(table_root, {"price_bars": _series("A", days[:-1]) + _series("B", days[:-1])})
    forecasting.forecast_last_session(spark, root, out_root=out_root)
    write_tables(root, {"price_bars": _series("A", days[:-1]) + _series("B", days)})
    forecasting.forecast_last_session(spark, root, out_root=out_root)
    stored = spark.read.parquet(os.path.join(out_root, "last_session", "predictions"))
    assert sorted((r.symbol, r.run_date) for r in stored.collect()) == [
        ("A", days[-2]), ("B", days[-2]), ("B", days[-1])]


def test_another_layout_of_a_stored_table_is_refused(spark, out_root):
    rows = spark.createDataFrame([("a", D(2024, 1, 1), 1)], "symbol string, day date, version int")
    path = os.path.join(out_root, "table")
    store = lambda **layout: upsert(spark, path, rows, ["symbol", "day"], ["version"], period_col="day", **layout)
    store()
    for layout in ({"buckets": 4}, {"grain": "month"}):
        with pytest.raises(ValueError):
            store(**layout)
    assert spark.read.parquet(path).count() == 1


def test_holdout_scans_the_history_once(spark):
    scored = forecasting.holdout_rmse_by_symbol(spark, os.path.join(data_dir(), "sf0.01"))
    scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 or "ReusedExchange" in plan


def test_holdout_rows_of_one_symbol(spark, table_root):
    import numpy as np

    days = _days(40)
    bars = _series("S", days)
    root = write_tables(table_root, {"price_bars": bars})
    got = forecasting.holdout_backtest(spark, root, days[29], store=False).orderBy("trading_date").collect()
    close = np.array([bar[5] for bar in bars])
    features = np.array([(close[i - 1], round(close[i] - close[i - 1], 2), round((close[i - 1] + 2 * close[i - 2]) / 3, 2), 1)
                         for i in range(2, 40)])
    solved = np.linalg.lstsq(features[:28], close[2:30], rcond=None)[0]
    assert [r.trading_date for r in got] == days[30:]
    assert [r.prediction for r in got] == pytest.approx((features[28:] @ solved).tolist(), abs=1e-6)


def test_counts_of_an_unknown_product_are_zero(spark, table_root):
    root = write_tables(table_root, {"sales_log": [(D(2024, 1, 1), 1, 1.0, 5.0)], "products": [(1, "one")]})
    assert tuple(sales.join_row_counts(spark, root, 77).first()) == (77, 0, 0, 0, 0)


def test_accuracy_of_the_daily_refit(spark):
    root = os.path.join(data_dir(), "sf0.01")
    rows = forecasting.walk_forward_refit(spark, root).toPandas()
    bars = forecasting.bar_features(spark, root).select("symbol", "trading_date", "close").toPandas()
    rows = rows.merge(bars, on=["symbol", "trading_date"])
    for got in forecasting.walk_forward_accuracy_by_symbol(spark, root).collect():
        own = rows[rows.symbol == got.symbol]
        error = (own.label - own.prediction).abs()
        hit = (own.label - own.close) * (own.prediction - own.close) > 0
        assert tuple(got)[1:] == pytest.approx((len(own), error.mean(), (error ** 2).mean() ** 0.5, hit.mean()))


def test_approximate_error_ranks(spark):
    root = os.path.join(data_dir(), "sf0.01")
    errors = predictions.evaluation_backfill(spark, root, store=False).toPandas().dropna(subset=["abs_error"])
    for row in predictions.approx_abs_error_median_by_symbol(spark, root).collect():
        own = errors[errors.symbol == row.symbol].abs_error
        values = [value for value in tuple(row)[1:] if isinstance(value, float)]
        for value, rank in zip(values, (0.5, 0.9)):
            assert (own < value).mean() - 0.01 <= rank <= (own <= value).mean() + 0.01
