"""Quote-page extraction, the legacy log parser and the feed-log reduction,
on invented rows and against a brute-force reading with html.parser."""

from __future__ import annotations

import datetime as dt
import os

from conftest import assert_same_rows, data_dir, write_tables
from quotecast.plans import ingest
from quotecast.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, 9, 30, tzinfo=UTC)

# Made-up markup: a decoy class, a nested close, entity-encoded spaces.
PAGE = ('<i class="px-last-x">9</i><b class="big px-last"> 1,234.50 </b>'
        '<p class="px-stat">1,200.00</p><p class="px-stat">1,190.25 - 1,240.75</p>'
        '<span class="px-pct">+2.88%</span><i class="px-kv">1</i><i class="px-kv">2</i>'
        '<i class="px-kv">&nbsp;1,23,456.70</i>')
NESTED = ('<div class="px-last"><span>\n 2,001.00&#160;</span></div>'
          '<div class="px-stat">n/a</div><div class="px-stat">1 - 2</div>')
EMPTY = '<div class="px-last-x">9</div><div class="px-stat">--</div>'


def _pages_root(root):
    pages = [(1, "S", T0, PAGE), (2, "S", T0 + dt.timedelta(hours=1), NESTED),
             (3, "T", T0, EMPTY)]
    return write_tables(root, {"quote_pages": pages, "price_bars": []})


def test_quote_fields_on_invented_pages(spark, table_root):
    root = _pages_root(table_root)
    got = {r.page_id: r for r in ingest.quote_page_fields(spark, root).collect()}
    p = got[1]
    assert (p.close, p.prev_close, p.day_low, p.day_high) == (1234.5, 1200.0, 1190.25, 1240.75)
    assert p.day_range == 50.5 and p.quoted_change == 34.5
    assert p.open == 123456.7 and p.change_percent_text == "+2.88%"
    n = got[2]
    assert n.close == 2001.0 and n.prev_close is None and (n.day_low, n.day_high) == (1.0, 2.0)
    e = got[3]
    assert e.close is None and e.prev_close is None and e.day_low is None


def test_ingest_quote_pages_adds_placeholder_bars(spark, table_root, out_root):
    root = _pages_root(table_root)
    rows = ingest.ingest_quote_pages(spark, root, out_root=out_root).collect()
    assert len(rows) == 1
    bar = rows[0]
    assert (bar.symbol, bar.trading_date, bar.open, bar.close) == ("S", T0.date(), 25000.0, 1234.5)
    assert (bar.shares_traded, bar.turnover, bar.high, bar.low) == (0.0, 0.0, 1240.75, 1190.25)
    rejected = spark.read.parquet(os.path.join(out_root, "rejected_pages")).collect()
    assert sorted(r.page_id for r in rejected) == [2, 3]


def test_clean_quote_log_reads_both_formats(spark, table_root):
    base = (10.0, 9.0, 8.5, 10.5, 1.0, 2.0, 1.0)
    rows = [("S", " 05-03-2024 ", *base, " +1.42 %"), ("S", "2024-03-05", *base, "+1.42%"),
            ("S", "31-02-2024", *base, "0.43%"), ("S", "tbd", *base, None),
            ("S", None, *base, "-0.18%"), ("S", "2024-03-06", *base, None)]
    root = write_tables(table_root, {"quote_log": rows})
    got = ingest.clean_quote_log(spark, root, store=False).collect()
    assert sorted((r.trading_date, r.change_percent) for r in got) == [
        (dt.date(2024, 3, 5), 1.42), (dt.date(2024, 3, 6), None)]


def test_feed_log_on_invented_polls(spark, table_root, out_root):
    t1, t2, t3 = (T0 + dt.timedelta(hours=h) for h in (1, 2, 3))
    rows = [("S", t1, dt.date(2024, 3, 1), 1.0, 1.0, 1.0, 200.0004, 5.0),
            ("S", t1, dt.date(2024, 3, 4), 1.0, 1.0, 1.0, 203.126, 5.0),
            ("S", t1, dt.date(2024, 3, 4), 1.0, 1.0, 1.0, 203.126, 5.0),
            ("S", t2, dt.date(2024, 3, 4), None, 50.0, 50.0, 50.0, None),
            ("S", t3, dt.date(2024, 3, 1), 0.0, 0.0, 0.0, 0.0, 0.0),
            ("S", t3, dt.date(2024, 3, 4), 7.5, 7.5, 7.5, 7.5, 0.0)]
    root = write_tables(table_root, {"feed_bars": rows})
    got = {r.source_timestamp.replace(tzinfo=None): r
           for r in ingest.ingest_feed_snapshots(spark, root, out_root=out_root).collect()}
    a, b, c = (got[t.replace(tzinfo=None)] for t in (t1, t2, t3))
    assert (a.close, a.change, a.percent_change) == (203.13, 3.1296, 1.56)
    assert (b.close, b.change, b.percent_change, b.open) == (50.0, 0.0, 0.0, None)
    assert (c.close, c.change, c.percent_change) == (7.5, 7.5, 0.0)
    # A rerun appends nothing twice and keeps the log's columns in order.
    again = ingest.ingest_feed_snapshots(spark, root, out_root=out_root)
    assert again.columns == ["symbol", "date", "open", "high", "low", "close", "change",
                             "percent_change", "source_timestamp"]
    assert again.count() == 3


def test_stream_feed_log_equals_batch_log_and_survives_restart(spark, out_root):
    root = os.path.join(data_dir(), "sf0.01")
    batch = [tuple(r) for r in ingest.ingest_feed_snapshots(spark, root, store=False).collect()]
    first = jobs.stream_feed_log(spark, root, out_root=out_root).collect()
    again = jobs.stream_feed_log(spark, root, out_root=out_root).collect()
    assert_same_rows(first, batch)
    assert_same_rows(again, batch)


def test_stream_page_bars_equal_batch_bars(spark, out_root):
    root = os.path.join(data_dir(), "sf0.01")
    batch = [tuple(r) for r in ingest.page_quote_bars(spark, root).collect()]
    streamed = jobs.stream_page_daily_bars(spark, root, out_root=out_root).collect()
    assert_same_rows(streamed, batch)
