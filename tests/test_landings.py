"""Jobs that take in only what landed since their last run."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from quotecast.plans import ingest
from quotecast.sources.versions import add_rows, read_version, unused_folders
from quotecast.streaming.jobs import stream_dedup_feed_polls

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, 9, 30, tzinfo=UTC)
DAY = dt.date(2024, 3, 4)
# Made-up markup of a quote page.
PAGE = ('<b class="px-last">{}</b><p class="px-stat">9</p><p class="px-stat">8 - 12</p>')


def _land(root: str, name: str, number: int, rows: list[tuple]) -> None:
    """Land further rows of a table beside those that are there."""
    more = write_tables(os.path.join(root, f"more-{number}"), {name: rows})
    os.rename(os.path.join(more, f"{name}.parquet"), os.path.join(root, f"{name}-{number}.parquet"))


def test_history_takes_in_new_pages_and_loads(spark, table_root, out_root):
    bar = ("S", DAY, 1.0, 2.0, 0.5, 1.5, 10.0, 3.0, T0)
    root = write_tables(table_root, {"quote_pages": [(1, "S", T0, PAGE.format(10)), (2, "S", T0, "")], "price_bars": [bar, bar]})
    closes = lambda: sorted(row.close for row in ingest.ingest_quote_pages(spark, root, out_root=out_root).collect())
    assert closes() == [1.5, 1.5, 10.0]
    folder = os.path.join(out_root, "bar_history", "rows")
    before = set(os.listdir(folder))
    assert closes() == [1.5, 1.5, 10.0] and set(os.listdir(folder)) == before
    _land(root, "quote_pages", 2, [(3, "S", T0, PAGE.format(11)), (4, "S", T0, "n/a")])
    assert closes() == [1.5, 1.5, 10.0, 11.0]
    new = set(os.listdir(folder)) - before
    assert spark.read.parquet(*[os.path.join(folder, name) for name in new]).count() == 1
    assert {row.page_id for row in spark.read.parquet(os.path.join(out_root, "rejected_pages")).collect()} == {2, 4}


def test_feed_log_reads_only_new_polls(spark, table_root, out_root):
    poll = lambda symbol, hour, close: (symbol, T0 + dt.timedelta(hours=hour), DAY, 1.0, 9.0, 1.0, close, 5.0)
    root = write_tables(table_root, {"feed_bars": [poll("S", 0, 2.0), poll("S", 1, 3.0)]})
    log = lambda: {(row.symbol, row.close) for row in ingest.ingest_feed_snapshots(spark, root, out_root=out_root).collect()}
    assert log() == {("S", 2.0), ("S", 3.0)}
    table = os.path.join(out_root, "feed_log", "table")
    files = lambda: {os.path.join(where, name) for where, _, names in os.walk(table) for name in names}
    before = files()
    assert log() == {("S", 2.0), ("S", 3.0)} and files() == before
    _land(root, "feed_bars", 2, [poll("T", 0, 4.0)])
    assert log() == {("S", 2.0), ("S", 3.0), ("T", 4.0)}


def test_versions(spark, out_root):
    schema = "n long"
    rows = lambda *values: spark.createDataFrame([(value,) for value in values], schema)
    found = lambda: sorted(row.n for row in read_version(spark, out_root, rows().schema).collect())
    assert found() == [] and unused_folders(spark, out_root) == []
    add_rows(rows(1, 1), out_root, "a", most_folders=3)
    add_rows(rows(1, 1), out_root, "a", most_folders=3)
    with pytest.raises(Exception, match="stopped"):
        add_rows(rows(2).select(F.raise_error(F.lit("stopped")).cast("long").alias("n")), out_root, "b")
    assert found() == [1, 1]
    for number in range(2, 6):
        add_rows(rows(number), out_root, f"batch {number}", most_folders=3)
        assert found() == [1, 1, *range(2, number + 1)]
    assert len(unused_folders(spark, out_root, keep=1)) == 3 and unused_folders(spark, out_root, keep=9) == []


def test_repeats_are_forgotten_after_a_while(spark, table_root, out_root):
    poll = lambda symbol: (symbol, T0, DAY, 1.0, 9.0, 1.0, 2.0, 5.0)
    root = write_tables(table_root, {"feed_bars": [poll("A"), poll("A"), poll("B")]})
    passed = lambda: sorted(row.symbol for row in stream_dedup_feed_polls(
        spark, root, out_root=out_root, remember="2 seconds").collect())
    state = os.path.join(out_root, "streams", "dedup_feed_polls", "checkpoint")
    held = lambda: spark.read.format("statestore").load(state).count()
    assert passed() == ["A", "B"] == passed() and held() == 2
    for number in (2, 3):
        time.sleep(2.5)
        _land(root, "feed_bars", number, [poll(f"C{number}")])
        passed()
    assert passed() == ["A", "B", "C2", "C3"] and held() < 4
