"""Ingest jobs: quote pages, feed polls and the legacy quote log.

Pages (see ``functions.html``) and the legacy log are parsed with built-in
expressions; feed polls are reduced per (poll, bar date) with map-side
combining, then per poll.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast.functions.html import quote_fields, quote_text, read_quote_texts, split_range
from quotecast.functions.numeric import round_half_even, utc_date
from quotecast.functions.text import (
    parse_day_month_or_iso_date, parse_grouped_number, parse_signed_percent,
)
from quotecast.operators.validation import PLACEHOLDER_OPEN
from quotecast.session import output_root
from quotecast.sources.landings import run_stream, table_stream
from quotecast.sources.schemas import BAR_COLUMNS, FEED_BARS, PRICE_BARS
from quotecast.sources.sinks import path_exists, read_stored, write_partitions, write_snapshot
from quotecast.sources.tables import read_table
from quotecast.sources.upsert import upsert
from quotecast.sources.versions import add_rows, read_version


def quote_page_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed quote fields of every landed page, null where missing or
    unreadable; day_range and quoted_change rounded half-to-even."""
    pages = read_quote_texts(read_table(spark, root, "quote_pages"))
    fields = quote_fields()
    parsed = pages.select("page_id", "symbol", "fetched_at",
                          *[c.alias(n) for n, c in fields.items()])
    return parsed.select(
        "page_id", "symbol", "fetched_at", "close", "prev_close", "day_low", "day_high",
        round_half_even(F.col("day_high") - F.col("day_low"), 2).alias("day_range"),
        round_half_even(F.col("close") - F.col("prev_close"), 2).alias("quoted_change"),
        "open", "change_percent_text",
    )


def page_quote_audit(spark: SparkSession, root: str) -> DataFrame:
    """Flag pages whose extracted close lies outside the day range printed on
    the same page; an outside close usually means the first close on the page
    belongs to a related instrument."""
    pages = read_quote_texts(read_table(spark, root, "quote_pages"))
    low_t, high_t = split_range(quote_text("px-stat", 1))
    parsed = pages.select(
        "page_id", "symbol",
        parse_grouped_number(quote_text("px-last", 0)).alias("close"),
        parse_grouped_number(low_t).alias("low"),
        parse_grouped_number(high_t).alias("high"),
    )
    status = (F.when(F.col("close").isNull() | F.col("low").isNull() | F.col("high").isNull(),
                     "unreadable")
              .when((F.col("close") < F.col("low")) | (F.col("close") > F.col("high")), "outside_range")
              .otherwise("ok"))
    return parsed.withColumn("status", status)


def page_close_quotes(pages: DataFrame) -> DataFrame:
    """(page_id, symbol, fetched_at, bar_date, quote) for pages with a
    readable close; bar_date is the UTC date of the fetch."""
    quote = parse_grouped_number(quote_text("px-last", 0))
    return (read_quote_texts(pages).select("page_id", "symbol", "fetched_at",
                         utc_date("fetched_at").alias("bar_date"), quote.alias("quote"))
            .where(F.col("quote").isNotNull()))


def daily_bars_from_quotes(quotes: DataFrame) -> DataFrame:
    """Open/high/low/close per symbol and UTC day from page quotes.

    Open is the earliest fetch's quote and close the latest's; equal fetch
    times open with the smaller page id and close with the larger.
    """
    order = F.struct("fetched_at", "page_id")
    return quotes.groupBy("symbol", "bar_date").agg(
        F.min_by("quote", order).alias("open"),
        F.max("quote").alias("high"),
        F.min("quote").alias("low"),
        F.max_by("quote", order).alias("close"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def page_quote_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per symbol from the quotes read off the day's pages."""
    return daily_bars_from_quotes(page_close_quotes(read_table(spark, root, "quote_pages")))


def intraday_page_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day, how far the closes read off that day's pages
    spread: n_quotes, lowest, highest and mean quote, spread_pct = (highest -
    lowest) / mean * 100 (null when the mean is 0), and n_outside = pages
    whose close lies outside the day range printed on the same page.

    A wide spread or many outside pages flag a day whose scraped quotes mix
    in another instrument's price.
    """
    pages = read_quote_texts(read_table(spark, root, "quote_pages"))
    low_t, high_t = split_range(quote_text("px-stat", 1))
    quote = parse_grouped_number(quote_text("px-last", 0))
    read = pages.select("symbol", utc_date("fetched_at").alias("bar_date"), quote.alias("quote"),
                        parse_grouped_number(low_t).alias("low"),
                        parse_grouped_number(high_t).alias("high")).where(F.col("quote").isNotNull())
    outside = (F.col("quote") < F.col("low")) | (F.col("quote") > F.col("high"))
    days = read.groupBy("symbol", "bar_date").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("quote").alias("lowest"),
        F.max("quote").alias("highest"),
        F.avg("quote").alias("mean_quote"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("n_outside"))
    spread = F.try_divide(F.col("highest") - F.col("lowest"), F.col("mean_quote")) * 100
    return days.select("symbol", "bar_date", "n_quotes", "lowest", "highest", "mean_quote",
                       spread.alias("spread_pct"), "n_outside")


def _gives_bar() -> Column:
    return (F.col("close").isNotNull() & F.col("prev_close").isNotNull()
            & F.col("day_low").isNotNull() & F.col("day_high").isNotNull())


def page_bars(parsed: DataFrame) -> DataFrame:
    """A bar per page whose close, previous close, low and high all parse,
    with the scraper's fill values for open, volume and turnover."""
    return parsed.where(_gives_bar()).select(
        "symbol", utc_date("fetched_at").alias("trading_date"),
        F.lit(PLACEHOLDER_OPEN).alias("open"),
        F.col("day_high").alias("high"), F.col("day_low").alias("low"), "close",
        F.lit(0.0).alias("shares_traded"), F.lit(0.0).alias("turnover"),
        F.col("fetched_at").alias("loaded_at"),
    )


def ingest_quote_pages(spark: SparkSession, root: str, store: bool = True,
                       out_root: str | None = None) -> DataFrame:
    """Turn each landed quote page into a bar dated on its fetch day and add
    it to the bar history; repeats are kept.

    With ``store`` only loads and pages that landed since the last run are read.
    They are added to the stored history as its next version, never over a table
    being read; pages that yield no bar are set aside with their page id.
    """
    fields = quote_fields()
    columns = ["page_id", "symbol", "fetched_at",
               *[fields[n].alias(n) for n in ["close", "prev_close", "day_low", "day_high"]]]
    if not store:
        pages = read_quote_texts(read_table(spark, root, "quote_pages")).select(*columns)
        return read_table(spark, root, "price_bars").select(*BAR_COLUMNS).unionByName(page_bars(pages))
    out_root = out_root or output_root(spark, root)
    history = os.path.join(out_root, "bar_history")

    def add_loads(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch.select(*BAR_COLUMNS), history, f"loads-{batch_id}")

    def add_pages(batch: DataFrame, batch_id: int) -> None:
        parsed = read_quote_texts(batch).select(*columns).checkpoint()
        rejected = parsed.where(~_gives_bar()).select("page_id", "symbol", "fetched_at")
        write_partitions(rejected.withColumn("batch", F.lit(batch_id)), os.path.join(out_root, "rejected_pages"), ["batch"])
        add_rows(page_bars(parsed), history, f"pages-{batch_id}")

    for name, add in (("price_bars", add_loads), ("quote_pages", add_pages)):
        run_stream(table_stream(spark, root, name).writeStream.foreachBatch(add),
                   os.path.join(history, "progress", name))
    return read_version(spark, history, PRICE_BARS).select(*BAR_COLUMNS)


# ---------------------------------------------------------------------------
# Feed polls

def poll_bars(feed: DataFrame) -> DataFrame:
    """One row per (poll, bar_date), a poll being (symbol, fetched_at).

    Exact repeats collapse; distinct rows on one date keep the largest
    close.  The reduction combines map-side before its shuffle, so a poll
    landed many times is collapsed before it reaches one task; the per-poll
    window then shuffles only the reduced rows (a few per poll).
    """
    best = F.max(F.struct("close", "open", "high", "low", "volume")).alias("b")
    return (feed.groupBy("symbol", "fetched_at", "bar_date").agg(best)
            .select("symbol", "fetched_at", "bar_date", "b.*"))


def feed_snapshots(feed: DataFrame, reduced: bool = False) -> DataFrame:
    """One log row per poll: its last bar rounded half-to-even, and the
    change against the poll's previous bar's unrounded close.

    ``reduced`` says that ``feed`` holds rows as ``poll_bars`` gives them."""
    bars = feed if reduced else poll_bars(feed)
    last_first = Window.partitionBy("symbol", "fetched_at").orderBy(F.col("bar_date").desc())
    staged = bars.select(
        "*", F.lead("close").over(last_first).alias("__prev"),
        F.row_number().over(last_first).alias("__rn"),
    ).where(F.col("__rn") == 1)
    rc = round_half_even("close", 2)
    prev = F.col("__prev")
    change = F.when(prev.isNull(), F.lit(0.0)).otherwise(round_half_even(rc - prev, 4))
    pct = (F.when(prev.isNull() | (prev == 0), F.lit(0.0))
           .otherwise(round_half_even(F.try_divide(rc - prev, prev) * 100, 2)))
    return staged.select(
        "symbol", F.col("bar_date").alias("date"),
        *[round_half_even(c, 2).alias(c) for c in ["open", "high", "low", "close"]],
        change.alias("change"), pct.alias("percent_change"),
        F.col("fetched_at").alias("source_timestamp"),
    )


def update_feed_log(spark: SparkSession, root: str, base: str, available_now: bool = True) -> DataFrame:
    """Take the polls that landed since the last call into the feed log below
    ``base`` and return the whole log.

    A poll's rows may land apart.  Each batch adds its bars to a stored table of
    polls, and only the log rows of the polls it touched are derived anew.  Both
    writes give the same table when a batch is repeated after a failure.
    """
    table, polls = os.path.join(base, "table"), os.path.join(base, "polls")
    poll, values = ["symbol", "fetched_at"], ["close", "open", "high", "low", "volume"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        bars = poll_bars(batch).checkpoint()
        if bars.isEmpty():
            return
        grown = path_exists(spark, polls)
        upsert(spark, polls, bars, [*poll, "bar_date"], values, period_col="fetched_at", materialise=False, unique=True)
        touched = bars if not grown else read_stored(spark, polls).join(bars.select(*poll).distinct(), poll, "left_semi")
        upsert(spark, table, feed_snapshots(touched, reduced=True).withColumn("__batch", F.lit(batch_id)),
               ["symbol", "source_timestamp"], ["__batch"], period_col="source_timestamp", skip_unchanged=False, unique=True)

    run_stream(table_stream(spark, root, "feed_bars").writeStream.foreachBatch(apply),
               os.path.join(base, "checkpoint"), available_now)
    log = feed_snapshots(spark.createDataFrame([], FEED_BARS))
    return read_stored(spark, table, log.schema).select(*log.columns)


def ingest_feed_snapshots(spark: SparkSession, root: str, store: bool = True,
                          out_root: str | None = None) -> DataFrame:
    """Reduce every landed feed poll to one log row.

    With ``store`` only polls that landed since the last run are read; the row of a
    poll that has grown is replaced, and the whole stored log is returned.
    """
    if not store:
        return feed_snapshots(read_table(spark, root, "feed_bars"))
    return update_feed_log(spark, root, os.path.join(out_root or output_root(spark, root), "feed_log"))


def feed_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per symbol and session: the version seen by the latest poll,
    unrounded, with the number of polls that returned it."""
    feed = read_table(spark, root, "feed_bars")
    latest = F.max(F.struct("fetched_at", "open", "high", "low", "close", "volume")).alias("b")
    return (feed.groupBy("symbol", "bar_date")
            .agg(latest, F.count_distinct("fetched_at").alias("n_polls"))
            .select("symbol", "bar_date", "b.open", "b.high", "b.low", "b.close", "b.volume",
                    "n_polls", F.col("b.fetched_at").alias("last_fetched_at")))


# ---------------------------------------------------------------------------
# Legacy quote log

QUOTE_LOG_VALUES = ["close", "prev_close", "day_low", "day_high", "change", "day_range",
                    "change_in_index"]


def clean_quote_log(spark: SparkSession, root: str, store: bool = True,
                    out_root: str | None = None) -> DataFrame:
    """Typed distinct rows of the legacy quote log.

    Dates are read as dd-MM-yyyy or yyyy-MM-dd; percent text as a signed
    number.  Rows whose date cannot be read are quarantined (with ``store``)
    and left out; rows that differ only in date format or padding collapse.
    """
    log = read_table(spark, root, "quote_log")
    parsed = log.select(
        "symbol", parse_day_month_or_iso_date("trading_date").alias("parsed_date"),
        "trading_date", *QUOTE_LOG_VALUES,
        parse_signed_percent("change_percent").alias("parsed_percent"), "change_percent")
    good = parsed.where(F.col("parsed_date").isNotNull()).select(
        "symbol", F.col("parsed_date").alias("trading_date"), *QUOTE_LOG_VALUES,
        F.col("parsed_percent").alias("change_percent")).distinct()
    if store:
        out_root = out_root or output_root(spark, root)
        bad = parsed.where(F.col("parsed_date").isNull()).select(
            "symbol", "trading_date", *QUOTE_LOG_VALUES, "change_percent")
        write_snapshot(bad, out_root, "quote_log_quarantine")
    return good


def _issue(cond: Column, name: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def quote_log_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Every legacy log row with the ordered list of its internal
    inconsistencies (change, index change, range, low above high, close
    outside the range, percent)."""
    log = read_table(spark, root, "quote_log")
    c = F.col
    pct = parse_signed_percent("change_percent")
    implied_pct = F.try_divide(c("change"), c("prev_close")) * 100
    issues = F.array(
        _issue(F.abs(c("change") - (c("close") - c("prev_close"))) > 0.011, "change_mismatch"),
        _issue(c("change_in_index") != c("change"), "index_change_mismatch"),
        _issue(F.abs(c("day_range") - (c("day_high") - c("day_low"))) > 0.011, "range_mismatch"),
        _issue(c("day_low") > c("day_high"), "low_above_high"),
        _issue((c("close") < c("day_low")) | (c("close") > c("day_high")), "close_outside_range"),
        _issue((c("prev_close") != 0) & (F.abs(pct - implied_pct) > 0.011), "percent_mismatch"),
    )
    return log.withColumn("issues", F.filter(issues, lambda x: x.isNotNull()))
