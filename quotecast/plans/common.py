"""Shared inputs of the jobs: the current bar history and its features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators.dedup import current_bars
from quotecast.sources.tables import read_table


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def history(spark: SparkSession, root: str, cluster_by_symbol: bool = False,
            through: str | _dt.date | None = None,
            columns: list[str] | None = None) -> DataFrame:
    """The bar history, one row per (symbol, trading_date), latest load wins.

    ``through`` keeps sessions on or before that date; the filter reaches the
    Parquet scan.  ``columns`` (value columns besides the key and load time)
    prunes the scan to what a job reads.

    By default the loads are reduced per (symbol, trading_date) with
    map-side partial aggregation before any shuffle, so a symbol with a huge
    number of repeated loads is collapsed before it meets a single task; the
    per-symbol windows that follow then shuffle only the reduced rows, one
    per session.  ``cluster_by_symbol`` instead partitions the raw loads by
    symbol once and lets the windows reuse that partitioning (one shuffle
    instead of two), for inputs known to carry few repeats.
    """
    bars = read_table(spark, root, "price_bars")
    if columns is not None:
        bars = bars.select("symbol", "trading_date", *columns, "loaded_at")
    if through is not None:
        bars = bars.where(F.col("trading_date") <= F.lit(as_date(through)))
    return current_bars(bars, cluster_by_symbol=cluster_by_symbol)


def newest_session(spark: SparkSession, root: str) -> _dt.date:
    """The newest trading date in the bar table (one scalar aggregate)."""
    return read_table(spark, root, "price_bars").agg(F.max("trading_date")).first()[0]
