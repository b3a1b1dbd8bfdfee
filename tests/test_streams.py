"""Streams fed in several landings: late actuals, rewritten predictions and
restarts give the same tables as the batch jobs over everything landed."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Row

from conftest import assert_same_rows, data_dir, write_tables
from quotecast.streaming import jobs
from quotecast.streaming.evaluation import Evaluations, FramedEvaluations, framed

D = dt.date
UTC = dt.timezone.utc


def _split(src: str, table: str, dest: str, parts: int) -> None:
    """Land a table as several files, each a later landing of new rows."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        name = f"{table}.parquet" if i == 0 else f"{table}-{i:04d}.parquet"
        pq.write_table(t.slice(i * step, step), os.path.join(dest, name))


def test_evaluations_follow_late_actuals_and_rewrites(spark, table_root, out_root):
    # Made-up bars and predictions for one symbol.
    t = dt.datetime(2024, 3, 4, 18, tzinfo=UTC)
    bars = [("S", D(2024, 3, 4), 1.0, 1.0, 1.0, 102.0, 0.0, 0.0, t)]
    preds = [(1, D(2024, 3, 4), "S", D(2024, 3, 4), 105.0, None, t),
             (2, D(2024, 3, 5), "S", D(2024, 3, 5), 95.0, None, t)]
    root = write_tables(table_root, {"predictions": preds})
    # Predictions land before any actual: nothing to evaluate yet.
    assert jobs.stream_evaluate_predictions(spark, root, out_root=out_root).count() == 0
    write_tables(root, {"price_bars": bars})
    first = {r.run_date: r.abs_error for r in
             jobs.stream_evaluate_predictions(spark, root, out_root=out_root).collect()}
    assert first == {D(2024, 3, 4): 3.0}
    # A late actual for the second run and a rewrite of the first run land.
    later = t + dt.timedelta(hours=3)
    pq.write_table(pq.read_table(os.path.join(root, "price_bars.parquet")).slice(0, 0),
                   os.path.join(root, "price_bars-0000.parquet"))
    late = os.path.join(table_root, "late")
    write_tables(late, {"price_bars": [("S", D(2024, 3, 5), 1.0, 1.0, 1.0, 99.0, 0.0, 0.0, later)],
                        "predictions": [(3, D(2024, 3, 4), "S", D(2024, 3, 4), 101.0, None, later)]})
    for table in ("price_bars", "predictions"):
        pq.write_table(pq.read_table(os.path.join(late, f"{table}.parquet")),
                       os.path.join(root, f"{table}-0001.parquet"))
    final = {r.run_date: r.abs_error for r in
             jobs.stream_evaluate_predictions(spark, root, out_root=out_root).collect()}
    assert final == {D(2024, 3, 4): 1.0, D(2024, 3, 5): 4.0}


class CountedMap(dict):
    """Map state in memory that counts the calls made to it."""

    calls = 0

    def exists(self):
        self.calls += 1
        return bool(self)

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_long_histories_take_few_state_calls():
    # Made-up closes and predictions of one symbol over four years.
    maps: dict[str, CountedMap] = {}
    state = Evaluations()
    state.init(_handle(maps))
    row = lambda day, value, run=None: Row(symbol="S", day=day, stamp=1, value=value,
                                           prediction_id=run and 1, run_date=run)
    calls = lambda: sum(found.calls for found in maps.values())
    days = [D(2020, 1, 1) + dt.timedelta(i) for i in range(1461)]
    # Each run predicts the next day; closes land first, then the runs, then one corrected close.
    assert not list(state.handleInputRows(("S",), iter([row(day, 2.0) for day in days]), None))
    runs = [row(day + dt.timedelta(1), 3.0, day) for day in days]
    found = list(state.handleInputRows(("S",), iter(runs), None))
    assert [(r.run_date, r.prediction_date, r.actual_close) for r in found] == [
        (day, day + dt.timedelta(1), 2.0 if day < days[-1] else None) for day in days]
    assert calls() < 200
    before = calls()
    late = Row(symbol="S", day=D(2021, 1, 1), stamp=2, value=5.0, prediction_id=None, run_date=None)
    found = list(state.handleInputRows(("S",), iter([late]), None))
    assert [(r.run_date, r.actual_close) for r in found] == [(D(2020, 12, 31), 5.0)]
    assert calls() - before < 12


def _handle(maps: dict[str, CountedMap]) -> SimpleNamespace:
    return SimpleNamespace(getMapState=lambda name, key, value: maps.setdefault(name, CountedMap()))


def test_frames_keep_nulls_nans_and_large_numbers(spark):
    # Made-up rows: two predictions of a run whose ids a float can't tell apart, and odd closes.
    large, nan = 2 ** 62, float("nan")
    rows = [("S", D(2024, 3, 4), 1, 3.0, large + 1, D(2024, 3, 4)), ("S", D(2024, 3, 5), 1, 2.0, large, D(2024, 3, 4)),
            ("S", D(2024, 3, 5), None, nan, 7, D(2024, 3, 5)), ("S", D(2024, 3, 6), 1, None, 8, D(2024, 3, 6)),
            ("S", D(2024, 3, 4), 1, None, None, None), ("S", D(2024, 3, 5), 1, nan, None, None)]
    frame = framed(spark.createDataFrame(
        rows, "symbol string, day date, stamp long, value double, prediction_id long, run_date date")).toPandas()
    state, maps = FramedEvaluations(), {}
    state.init(_handle(maps))
    found, = state.handleInputRows(("S",), iter([frame[:3], frame[3:]]), None)
    assert isinstance(found, pd.DataFrame)
    assert str(found["actual_close"].array.__arrow_array__().to_pylist()) == "[None, nan, None]"
    assert str(found["predicted_close"].array.__arrow_array__().to_pylist()) == "[3.0, nan, None]"
    assert found["has_actual"].tolist() == [True, True, False]
    ids = [number for _, _, numbers, *_ in maps["runs"].values() for number in numbers]
    assert sorted(ids) == [7, 8, large + 1]
    assert maps["runs"][(D(2024, 1, 1),)][1][ids.index(7)] is None


def test_streamed_evaluations_tell_null_from_nan(spark, table_root, out_root):
    # Made-up closes and predictions, some missing; one symbol has no name.
    t, nan = dt.datetime(2024, 3, 4, 18, tzinfo=UTC), float("nan")
    bar = lambda symbol, day, close: (symbol, D(2024, 3, day), 1.0, 1.0, 1.0, close, 0.0, 0.0, t)
    run = lambda number, symbol, day, close: (number, D(2024, 3, day), symbol, D(2024, 3, day), close, None, t)
    root = write_tables(table_root, {
        "price_bars": [bar("S", 4, nan), bar("S", 5, None), bar("S", 6, 1.0), bar(None, 4, 3.0)],
        "predictions": [run(1, "S", 4, 1.0), run(2, "S", 5, 1.0), run(3, "S", 6, None), run(4, "S", 7, 1.0),
                        run(5, None, 4, nan)]})
    found = jobs.stream_evaluate_predictions(spark, root, out_root=out_root).collect()
    assert sorted(str((r.symbol, r.run_date.day, r.predicted_close, r.actual_close, r.abs_error)) for r in found) == [
        "('S', 4, 1.0, nan, nan)", "('S', 5, 1.0, None, None)", "('S', 6, None, 1.0, None)", "(None, 4, nan, 3.0, nan)"]


def test_feed_log_from_several_landings_equals_batch(spark, table_root, out_root):
    src = os.path.join(data_dir(), "sf0.01")
    _split(src, "feed_bars", table_root, 3)
    streamed = jobs.stream_feed_log(spark, table_root, out_root=out_root).collect()
    from quotecast.plans import ingest
    batch = ingest.ingest_feed_snapshots(spark, src, store=False).collect()
    assert_same_rows(streamed, [tuple(r) for r in batch])


def test_feed_log_keeps_odd_polls_over_landings(spark, table_root, out_root):
    # Made-up polls: repeats, two closes on one date, bars without a date, a symbol without a name.
    bar = lambda symbol, hour, day, close: (symbol, dt.datetime(2024, 3, 5, hour, tzinfo=UTC), day and D(2024, 3, day),
                                            None, close, close, close, 1.0)
    landings = [[bar("S", 1, 4, 90.0), bar("S", 1, 4, 90.0), bar("S", 1, 4, 95.0), bar("S", 1, 5, 99.0),
                 bar("S", 2, None, 50.0), bar("S", 2, 4, 60.0), bar(None, 1, 4, 7.0)],
                [bar("S", 1, 6, 100.0)]]
    expected = [[("S", 1, 5, 99.0, 4.0, 4.21), ("S", 2, 4, 60.0, 10.0, 20.0), (None, 1, 4, 7.0, 0.0, 0.0)],
                [("S", 1, 6, 100.0, 1.0, 1.01), ("S", 2, 4, 60.0, 10.0, 20.0), (None, 1, 4, 7.0, 0.0, 0.0)]]
    for number, (rows, want) in enumerate(zip(landings, expected)):
        write_tables(os.path.join(out_root, "landed"), {"feed_bars": rows})
        pq.write_table(pq.read_table(os.path.join(out_root, "landed", "feed_bars.parquet")),
                       os.path.join(table_root, f"feed_bars-{number:04d}.parquet"))
        log = jobs.stream_feed_log(spark, table_root, out_root=out_root).selectExpr(
            "symbol", "hour(source_timestamp)", "day(date)", "close", "change", "percent_change").collect()
        assert_same_rows(log, want)


def test_reduced_polls_are_shuffled_once_for_the_log(spark):
    from quotecast.plans import ingest
    from quotecast.sources.schemas import FEED_BARS

    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    bars = ingest.poll_bars(spark.createDataFrame([], FEED_BARS))
    log = ingest.feed_snapshots(spark.createDataFrame([], bars.schema), reduced=True)
    assert plan(log).count("Exchange") == 1


def test_dedup_and_page_bars_from_several_landings(spark, table_root, out_root):
    import duckdb

    from quotecast.plans import ingest

    src = os.path.join(data_dir(), "sf0.01")
    _split(src, "feed_bars", table_root, 3)
    _split(src, "quote_pages", table_root, 3)
    deduped = jobs.stream_dedup_feed_polls(spark, table_root, out_root=out_root).collect()
    distinct = duckdb.sql(f"select distinct * from '{src}/feed_bars.parquet'").fetchall()
    assert_same_rows(deduped, distinct)
    bars = jobs.stream_page_daily_bars(spark, table_root, out_root=out_root).collect()
    assert_same_rows(bars, [tuple(r) for r in ingest.page_quote_bars(spark, src).collect()])


def test_streams_with_state_store_one_file_a_partition(spark, table_root, out_root):
    src = os.path.join(data_dir(), "sf0.01")
    for table in ("quote_pages", "predictions", "price_bars"):
        _split(src, table, table_root, 1)
    for job in (jobs.stream_page_daily_bars, jobs.stream_evaluate_predictions):
        files = job(spark, table_root, out_root=out_root).inputFiles()
        assert files
        assert len({os.path.dirname(file) for file in files}) == len(files)
