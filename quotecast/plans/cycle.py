"""The scheduled daily run: ingest, retrain, predict, evaluate.

Each stage reads the stored output of the stage before it, as the separate
separately scheduled scripts would, so any stage can be rerun on its own:

1. ingest: bar loads are upserted into the stored history (latest load per
   symbol and session), and bars read off quote pages fill sessions that no
   load covers;
2. train: one six-feature model per symbol from the sessions before the run
   date, stored with its feature names and an id;
3. predict: each symbol's newest complete bar before the run date scored with
   its model, or with the landed one where there was too little to fit, and
   written as the run date's prediction partition;
4. evaluate: every run whose actual bar has arrived by now, late ones and
   landed ones included; only runs whose rows changed are written.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.html import quote_fields, read_quote_texts
from quotecast.functions.numeric import utc_date
from quotecast.operators.dedup import current_models, current_predictions
from quotecast.plans.common import as_date
from quotecast.plans.forecasting import TRAIN_SESSIONS, rolling_models, score_latest
from quotecast.plans.ingest import page_bars
from quotecast.session import output_root
from quotecast.sources.landings import run_stream, table_stream
from quotecast.sources.schemas import BAR_COLUMNS, PRICE_BARS
from quotecast.sources.sinks import QUARTER, read_stored, replace_runs, with_quarter, write_changed_partitions
from quotecast.sources.tables import read_table
from quotecast.sources.upsert import upsert


def _take_in(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Add newly landed loads and page bars to the stored history and return it.  A
    page's placeholder bar never replaces a loaded one."""
    path, fields = os.path.join(base, "history"), quote_fields()
    columns = [fields[name].alias(name) for name in ["close", "prev_close", "day_low", "day_high"]]

    def add(bars: DataFrame, loaded: bool) -> None:
        upsert(spark, path, bars.select(*BAR_COLUMNS, F.lit(loaded).alias("loaded")), ["symbol", "trading_date"],
               ["loaded", "loaded_at"], period_col="trading_date")

    def add_loads(batch: DataFrame, _: int) -> None:
        add(batch, True)

    def add_pages(batch: DataFrame, _: int) -> None:
        add(page_bars(read_quote_texts(batch).select("symbol", "fetched_at", *columns)), False)

    for name, apply in (("price_bars", add_loads), ("quote_pages", add_pages)):
        run_stream(table_stream(spark, root, name).writeStream.foreachBatch(apply), os.path.join(base, "progress", name))
    return read_stored(spark, path, PRICE_BARS).select(*BAR_COLUMNS)


def daily_forecast_cycle(spark: SparkSession, root: str, as_of: str | _dt.date | None = None,
                         n: int = TRAIN_SESSIONS, out_root: str | None = None) -> DataFrame:
    """Run the four stages for one run date and return the evaluations of all
    runs so far (symbol, run_date, prediction_date, feature_date, model_id,
    predicted_close, actual_close, abs_error).

    Without ``as_of`` the run date is the newest session in the ingested
    history.
    """
    base = os.path.join(out_root or output_root(spark, root), "daily_cycle")

    # 1. ingest what landed since the last run.
    history = _take_in(spark, root, base)
    day = as_date(as_of) if as_of is not None else history.agg(F.max("trading_date")).first()[0]
    known = history.where(F.col("trading_date") < F.lit(day))

    # 2. train: store one model per symbol, replacing that symbol's model.
    models_path = os.path.join(base, "models")
    fitted = rolling_models(known, n).select(
        "symbol", "feature_names", "coefficients", "intercept", "train_rows",
        F.col("last_date").alias("train_end"),
        F.lit(day).alias("trained_for"),
        F.abs(F.xxhash64("symbol", F.lit(day))).alias("model_id")).checkpoint()
    upsert(spark, models_path, fitted, ["symbol"], ["trained_for"], skip_unchanged=False, materialise=False)
    model = ["symbol", "model_id", "feature_names", "coefficients", "intercept"]
    landed = current_models(read_table(spark, root, "linear_models").where(utc_date("trained_at") < F.lit(day)))
    models = fitted.select(*model).unionByName(
        landed.select(*model).join(fitted.select("symbol"), "symbol", "left_anti"))

    # 3. predict: the run's partition of the prediction table.
    preds_path = os.path.join(base, "predictions")
    own = replace_runs(score_latest(known, models, day).withColumn("run_date", F.lit(day)), preds_path, [day])
    own = read_stored(spark, preds_path, own.schema).select(*own.columns)

    # 4. evaluate every run against the actual bars of its prediction dates.
    earlier = current_predictions(read_table(spark, root, "predictions").where(F.col("run_date") < F.lit(day)))
    runs = own.unionByName(earlier.select(
        "symbol", "prediction_date", F.lit(None).cast("date").alias("feature_date"), "model_id",
        "predicted_close", "run_date").join(own.select("symbol", "run_date"), ["symbol", "run_date"], "left_anti"))
    actual = history.where(F.col("trading_date") <= F.lit(day)).select(
        "symbol", F.col("trading_date").alias("prediction_date"), F.col("close").alias("actual_close"))
    evaluated = runs.join(actual, ["symbol", "prediction_date"]).where(
        F.col("predicted_close").isNotNull() & F.col("actual_close").isNotNull()).select(
        "symbol", "run_date", "prediction_date", "feature_date", "model_id", "predicted_close",
        "actual_close", F.abs(F.col("predicted_close") - F.col("actual_close")).alias("abs_error")).checkpoint()
    write_changed_partitions(with_quarter(evaluated), os.path.join(base, "evaluations"), [QUARTER])
    return evaluated
