"""Latest-version selection: reduce repeated loads, polls and writes to the
current row per key.

Selection is an aggregation, not a window: ``max`` over a struct that leads
with the ordering columns is combined map-side before the shuffle, so a hot
key with many repeated loads is mostly collapsed before it reaches a single
task.  The remaining columns of the struct break ties among distinct rows
that share the latest time, which makes the winner deterministic; exact
repeats collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "__latest"


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                   cluster_by: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` values.

    ``cluster_by`` (a prefix of the keys) first hash-partitions the input on
    those columns.  A later window or join on the same columns then reuses
    the partitioning instead of shuffling again; use it when the grouped
    series per ``cluster_by`` value is bounded (a symbol's daily sessions).
    """
    others = [c for c in df.columns if c not in keys and c not in order_by]
    source = df.repartition(*cluster_by) if cluster_by else df
    packed = F.max(F.struct(*[F.col(c) for c in order_by + others])).alias(_PACKED)
    grouped = source.groupBy(*keys).agg(packed)
    return grouped.select(*[F.col(c) if c in keys else F.col(f"{_PACKED}.{c}").alias(c)
                            for c in df.columns])


def current_bars(price_bars: DataFrame, cluster_by_symbol: bool = False) -> DataFrame:
    """The bar history: one row per (symbol, trading_date), latest load wins."""
    return latest_per_key(price_bars, ["symbol", "trading_date"], ["loaded_at"],
                          cluster_by=["symbol"] if cluster_by_symbol else None)


def current_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per (symbol, run_date): a rerun later the same day
    replaces the earlier write; equal write times go to the larger id."""
    return latest_per_key(predictions, ["symbol", "run_date"], ["written_at", "prediction_id"])


def current_models(linear_models: DataFrame) -> DataFrame:
    """The current model per symbol: latest ``trained_at``, then larger id."""
    return latest_per_key(linear_models, ["symbol"], ["trained_at", "model_id"])


def final_feed_bars(feed_bars: DataFrame) -> DataFrame:
    """One feed bar per (symbol, bar_date): the version seen by the latest poll."""
    return latest_per_key(feed_bars, ["symbol", "bar_date"], ["fetched_at"])
