"""Forecasts of the session that hasn't happened yet: tomorrow's, and those
that every past day would have made from what was known by then."""

from __future__ import annotations

import datetime as _dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.numeric import round_half_even, round_half_up, utc_date
from quotecast.operators.dedup import latest_per_key
from quotecast.operators.features import THREE_FEATURES, add_bar_features, series_window
from quotecast.operators.regression import fit_grouped_ols, linear_score
from quotecast.operators.validation import PRICES, with_reasons
from quotecast.plans.common import as_date
from quotecast.plans.forecasting import MIN_TRAIN_ROWS, TRAIN_SESSIONS, newest_first, store_models
from quotecast.session import output_root
from quotecast.sources.landings import run_stream, table_stream
from quotecast.sources.sinks import path_exists, read_stored, write_partitions, write_snapshot
from quotecast.sources.tables import read_table
from quotecast.sources.upsert import upsert

BAR = ["symbol", "trading_date"]
CLEAN_BARS = ("symbol string, trading_date date, is_load boolean, landed_at timestamp, "
              "open double, high double, low double, close double")


def take_in_new_rows(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Add the bar loads and feed bars that landed since the last call to the
    stored clean history below ``base`` and return it.

    Loads go before feed bars, later rows before earlier ones.  Rows that
    break a price rule are kept aside in ``quarantine``, with their reasons.
    """
    history = os.path.join(base, "clean_bars")

    def intake(name: str):
        def apply(batch: DataFrame, batch_id: int) -> None:
            checked = with_reasons(batch).checkpoint()
            write_partitions(checked.where("not valid").drop("valid").withColumn("batch", F.lit(batch_id)),
                             os.path.join(base, "quarantine", name), ["batch"])
            is_load = name == "price_bars"
            prices = [F.col(c) if is_load else round_half_even(c, 2).alias(c) for c in PRICES]
            sound = checked.where("valid").select(*BAR, F.lit(is_load).alias("is_load"), "landed_at", *prices)
            upsert(spark, history, latest_per_key(sound, BAR, ["is_load", "landed_at"]), BAR,
                   ["is_load", "landed_at"], period_col="trading_date")
        return apply

    loads = table_stream(spark, root, "price_bars").withColumnRenamed("loaded_at", "landed_at")
    # The feed has no placeholder bars, and an index reports no volume.
    feed = (table_stream(spark, root, "feed_bars")
            .withColumnsRenamed({"bar_date": "trading_date", "fetched_at": "landed_at"})
            .withColumn("shares_traded", F.lit(None).cast("double")))
    for name, rows in (("price_bars", loads), ("feed_bars", feed)):
        run_stream(rows.writeStream.foreachBatch(intake(name)), os.path.join(base, "progress", name))
    if not path_exists(spark, history):
        return spark.createDataFrame([], CLEAN_BARS)
    return read_stored(spark, history).select(*spark.createDataFrame([], CLEAN_BARS).columns)


def next_session_forecast(spark: SparkSession, root: str, n: int = TRAIN_SESSIONS,
                          out_root: str | None = None) -> DataFrame:
    """From raw loads to tomorrow's close.

    New rows are cleaned into the stored history, whose snapshot trains one
    three-feature model per symbol on its ``n`` newest sessions with a known
    next close; the model then forecasts the close after the newest session.
    Models are stored by symbol, forecasts by symbol and newest session, each
    replacing only its own.  Symbols with too few sessions have no forecast.
    """
    base = os.path.join(out_root or output_root(spark, root), "next_session")
    snapshot = write_snapshot(take_in_new_rows(spark, root, base), base, "history")
    feats = add_bar_features(read_stored(spark, snapshot).select(*BAR, "close"), with_pct=False, label_horizon=1)
    # Clean bars have every feature from a symbol's third session on, and only the newest has no label.
    rows = feats.where(F.col("lagged_avg").isNotNull()).withColumn("age", F.row_number().over(newest_first()))
    trained = F.col("age").between(2, n + 1)
    newest = F.max(F.struct("trading_date", "close", *THREE_FEATURES))
    models = fit_grouped_ols(rows, ["symbol"], THREE_FEATURES, "label", min_rows=MIN_TRAIN_ROWS, where=trained,
                             extra={"newest": newest, "last_date": F.max(F.when(trained, F.col("trading_date")))}
                             ).checkpoint()
    store_models(models, base, "next_session", horizon=1)
    values = F.array(*[F.col(f"newest.{name}") for name in THREE_FEATURES])
    found = models.select(
        "symbol", F.col("newest.trading_date").alias("feature_date"), F.col("newest.close").alias("last_close"),
        "train_rows", round_half_up(linear_score("intercept", "coefficients", values), 2).alias("predicted_close"))
    upsert(spark, os.path.join(base, "forecasts"), found.withColumn("written_at", F.current_timestamp()),
           ["symbol", "feature_date"], ["written_at"], period_col="feature_date", skip_unchanged=False,
           materialise=False)
    return found


def _half_up(values: np.ndarray) -> np.ndarray:
    """Two places, ties away from zero; the small term undoes binary noise."""
    return np.sign(values) * np.floor(np.abs(values) * 100 + 0.5 + 1e-6) / 100


def forecast_from(closes: np.ndarray, n: int) -> tuple[int, float] | None:
    """Place of the newest row with all features in a series of closes, and the
    close forecast to follow it; none with too few rows to learn from."""
    previous = closes[1:-1]
    features = np.stack([previous, _half_up(closes[2:] - previous),
                         _half_up((previous + 2 * closes[:-2]) / 3)], axis=1)
    usable = ~np.isnan(features).any(1)
    trained = np.flatnonzero(usable[:-1] & ~np.isnan(closes[3:]))[-n:]
    if len(trained) < MIN_TRAIN_ROWS:
        return None
    newest = np.flatnonzero(usable)[-1]
    x, y = features[trained], closes[trained + 3]
    weights = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    return int(newest) + 2, float(y.mean() + (features[newest] - x.mean(0)) @ weights)


def replay_forecasts(versions: DataFrame, n: int = TRAIN_SESSIONS) -> DataFrame:
    """(symbol, run_date, feature_date, predicted_close) for every session of
    every symbol, from the versions (symbol, trading_date, known_on, close) of
    its bars known that day; the last two are null where they don't suffice.

    One task holds a symbol's versions, at most one for each session and day.
    """
    def replay(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("known")
        days, places = np.unique(found["day"].to_numpy(), return_inverse=True)
        values, known_by = found["close"].to_numpy(float), np.searchsorted(found["known"], days, "right")
        closes, known, at, rows = np.full(len(days), np.nan), np.zeros(len(days), bool), 0, []
        for run, until in enumerate(known_by):
            closes[places[at:until]] = values[at:until]
            known[places[at:until]] = True
            at = until
            seen = np.flatnonzero(known[:run + 1])
            made = forecast_from(closes[seen], n) if len(seen) > MIN_TRAIN_ROWS else None
            rows.append((days[run], days[seen[made[0]]], made[1]) if made else (days[run], None, None))
        out = pd.DataFrame(rows, columns=["run", "feature", "predicted_close"])
        return out.assign(symbol=found["symbol"].iloc[0], feature=out["feature"].astype("Int32"))

    date = lambda name: F.date_from_unix_date(name)
    return (versions.select("symbol", F.unix_date("trading_date").alias("day"),
                            F.unix_date("known_on").alias("known"), "close")
            .groupBy("symbol").applyInPandas(replay, "symbol string, run int, feature int, predicted_close double")
            .select("symbol", date("run").alias("run_date"), date("feature").alias("feature_date"),
                    "predicted_close"))


def replay_forecast_cycle(spark: SparkSession, root: str, days: list[str | _dt.date] | None = None,
                          n: int = TRAIN_SESSIONS, out_root: str | None = None) -> DataFrame:
    """Replay the daily forecast over all past sessions, or those in ``days``,
    and evaluate every stored forecast whose actual has arrived.

    A run knows the loads up to its date, so late and corrected bars count from
    the day they landed.  Forecasts and evaluations are stored apart, by symbol
    and run date; replaying a day replaces only that day.
    """
    base = os.path.join(out_root or output_root(spark, root), "replay")
    run, stamp = ["symbol", "run_date"], F.current_timestamp()
    loads = read_table(spark, root, "price_bars").select(
        *BAR, "close", "loaded_at", utc_date("loaded_at").alias("known_on"))
    # Of the loads of a session on one day, later runs only ever see the last.
    versions = latest_per_key(loads, [*BAR, "known_on"], ["loaded_at"]).checkpoint()
    made = replay_forecasts(versions, n)
    if days is not None:
        made = made.where(F.col("run_date").isin([as_date(day) for day in days]))
    forecasts = os.path.join(base, "forecasts")
    upsert(spark, forecasts, made.withColumn("written_at", stamp), run, ["written_at"], period_col="run_date",
           skip_unchanged=False)

    sessions = versions.groupBy(*BAR).agg(F.max(F.struct("loaded_at", "close")).alias("latest"),
                                          F.min("known_on").alias("known_on"))
    following = lambda value: F.lead(value).over(series_window())
    actuals = sessions.select("symbol", F.col("trading_date").alias("run_date"),
                              following("trading_date").alias("actual_date"),
                              following("latest.close").alias("actual_close"),
                              following("known_on").alias("known_on"))
    stored = read_stored(spark, forecasts) if path_exists(spark, forecasts) else made
    judged = (stored.where("predicted_close is not null")
              .select(*run, "feature_date", "predicted_close").join(actuals, run)
              .withColumn("abs_error", F.abs(F.col("predicted_close") - F.col("actual_close")))).checkpoint()
    evaluations, arrived = os.path.join(base, "evaluations"), judged.where("actual_date is not null")
    if path_exists(spark, evaluations):
        arrived = arrived.subtract(read_stored(spark, evaluations).select(*judged.columns))
    upsert(spark, evaluations, arrived.withColumn("written_at", stamp), run, ["written_at"],
           period_col="run_date", skip_unchanged=False)
    return judged
