"""Incremental jobs on Structured Streaming.

Each job reads a landed table as a file stream, keeps its progress (and any
operator state) in a checkpoint folder, and writes with an idempotent or
exactly-once sink, so a restart after a stop neither loses nor repeats work.
By default a job processes whatever has landed (``availableNow``) and
returns the sink table; with ``available_now=False`` the same query keeps
running on a processing-time trigger.

Checkpoints and sinks live below the output root of the table set.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.plans.ingest import daily_bars_from_quotes, page_close_quotes, update_feed_log
from quotecast.session import ROCKSDB, STATE_STORE, output_root
from quotecast.sources.landings import run_stream, table_stream
from quotecast.sources.schemas import BAR_COLUMNS, FEED_BARS, TABLES
from quotecast.sources.sinks import path_exists, read_stored
from quotecast.sources.upsert import upsert
from quotecast.streaming.evaluation import OUTPUT, FramedEvaluations, framed

PAGE_BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "n_quotes",
                    "first_fetched_at", "last_fetched_at"]
EVALUATION_COLUMNS = ["symbol", "run_date", "prediction_date", "predicted_close",
                      "actual_close", "abs_error"]

# Spark turns this off in the session of a stream with state.  Tables written from its batches
# need it: without, rows aren't gathered by partition, and every task adds a file to each.
ADAPTIVE = "spark.sql.adaptive.enabled"


def _locations(spark: SparkSession, root: str, job: str, out_root: str | None) -> tuple[str, str]:
    base = os.path.join(out_root or output_root(spark, root), "streams", job)
    return os.path.join(base, "checkpoint"), os.path.join(base, "table")


def _stored(spark: SparkSession, path: str, columns: list[str], schema_like: DataFrame) -> DataFrame:
    if path_exists(spark, path):
        return read_stored(spark, path).select(*columns)
    return schema_like.limit(0)


# ---------------------------------------------------------------------------

def stream_dedup_feed_polls(spark: SparkSession, root: str, out_root: str | None = None,
                            available_now: bool = True, remember: str | None = None) -> DataFrame:
    """Pass landed feed rows on with exact repeats removed.

    Streaming de-duplication keeps every row seen in checkpointed state, and
    the file sink commits each micro-batch exactly once, so a restart neither
    re-emits nor loses rows.  Different polls of one bar differ in
    ``fetched_at`` and are kept.

    With ``remember`` (such as ``"7 days"``) a row is forgotten that long after it
    landed, so state stops growing with the feed.  No new row is lost by that, however
    old its poll; a repeat that lands later still is passed on again.
    """
    checkpoint, table = _locations(spark, root, "dedup_feed_polls", out_root)
    feed = table_stream(spark, root, "feed_bars")
    cols = [f.name for f in FEED_BARS.fields]
    if remember is None:
        distinct = feed.dropDuplicates(cols)
    else:
        landed = feed.withColumn("landed_at", F.current_timestamp()).withWatermark("landed_at", remember)
        distinct = landed.dropDuplicatesWithinWatermark(cols).drop("landed_at")
    writer = distinct.writeStream.format("parquet").option("path", table)
    run_stream(writer.outputMode("append"), checkpoint, available_now)
    return _stored(spark, table, cols, spark.createDataFrame([], FEED_BARS))


def stream_history_upsert(spark: SparkSession, root: str, out_root: str | None = None,
                          available_now: bool = True) -> DataFrame:
    """Keep the current bar history up to date as loads arrive.

    Each micro-batch is upserted into the bucketed history (latest load per
    symbol and session wins).  The upsert is idempotent, so a batch replayed
    after a failure changes nothing, and a late row with an older load time
    never replaces the stored one.
    """
    checkpoint, table = _locations(spark, root, "history_upsert", out_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table, batch.select(*BAR_COLUMNS), ["symbol", "trading_date"], ["loaded_at"],
               period_col="trading_date")

    writer = table_stream(spark, root, "price_bars").writeStream.foreachBatch(apply)
    run_stream(writer, checkpoint, available_now)
    return _stored(spark, table, BAR_COLUMNS, spark.createDataFrame([], TABLES["price_bars"]))


def stream_feed_log(spark: SparkSession, root: str, out_root: str | None = None,
                    available_now: bool = True) -> DataFrame:
    """Keep the feed log current as polls land, however late."""
    base = os.path.join(out_root or output_root(spark, root), "streams", "feed_log")
    return update_feed_log(spark, root, base, available_now)


def stream_page_daily_bars(spark: SparkSession, root: str, out_root: str | None = None,
                           available_now: bool = True) -> DataFrame:
    """Maintain daily bars from quote pages as they land, late pages included.

    The quote is read off each page on the executors; a streaming
    aggregation keeps one state row per symbol and day and emits the days a
    micro-batch changed, which are upserted into the stored bars.  Without a
    watermark a page landing days late still updates its day.
    """
    checkpoint, table = _locations(spark, root, "page_daily_bars", out_root)
    quotes = page_close_quotes(table_stream(spark, root, "quote_pages"))
    days = daily_bars_from_quotes(quotes)

    def apply(batch: DataFrame, batch_id: int) -> None:
        with _setting(batch.sparkSession, ADAPTIVE, "true"):
            upsert(spark, table, batch.withColumn("__batch", F.lit(batch_id)),
                   ["symbol", "bar_date"], ["__batch"], period_col="bar_date", skip_unchanged=False)

    writer = days.writeStream.outputMode("update").foreachBatch(apply)
    run_stream(writer, checkpoint, available_now)
    return _stored(spark, table, PAGE_BAR_COLUMNS, days.sparkSession.createDataFrame(
        [], "symbol string, bar_date date, open double, high double, low double, close double, "
            "n_quotes bigint, first_fetched_at timestamp, last_fetched_at timestamp"))


def stream_evaluate_predictions(spark: SparkSession, root: str, out_root: str | None = None,
                                available_now: bool = True) -> DataFrame:
    """Evaluate predictions as they are written and as actual bars arrive.

    Both tables are read as one stream whose state holds each symbol's current
    predictions and closes (see ``evaluation``).  A batch gives the evaluations it
    changed, however late their actual came, and these replace the stored ones.
    """
    # State kept in folders named otherwise can't be read on: by single dates in evaluate_predictions,
    # by an operator on single rows in evaluate_predictions_by_quarter.
    checkpoint, table = _locations(spark, root, "evaluate_predictions_framed", out_root)
    nothing = lambda kind: F.lit(None).cast(kind)
    preds = table_stream(spark, root, "predictions").select(
        "symbol", F.col("prediction_date").alias("day"), F.unix_micros("written_at").alias("stamp"),
        F.col("predicted_close").alias("value"), "prediction_id", "run_date")
    loads = table_stream(spark, root, "price_bars").select(
        "symbol", F.col("trading_date").alias("day"), F.unix_micros("loaded_at").alias("stamp"),
        F.col("close").alias("value"), nothing("long").alias("prediction_id"), nothing("date").alias("run_date"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint()
        evaluated = changed.where("has_actual").select(
            "symbol", "run_date", "prediction_date", "predicted_close", "actual_close",
            F.abs(F.col("predicted_close") - F.col("actual_close")).alias("abs_error"), F.lit(batch_id).alias("__batch"))
        with _setting(batch.sparkSession, ADAPTIVE, "true"):
            upsert(spark, table, evaluated, ["symbol", "run_date"], ["__batch"], period_col="run_date",
                   delete_keys=changed.select("symbol", "run_date"), materialise=False)

    evaluations = framed(preds.unionByName(loads)).groupBy("symbol").transformWithStateInPandas(
        FramedEvaluations(), OUTPUT, "Update", "None")
    with _setting(spark, STATE_STORE, ROCKSDB):  # state of several maps needs it
        run_stream(evaluations.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)
    return _stored(spark, table, EVALUATION_COLUMNS, spark.createDataFrame(
        [], "symbol string, run_date date, prediction_date date, predicted_close double, "
            "actual_close double, abs_error double"))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of a session for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)
