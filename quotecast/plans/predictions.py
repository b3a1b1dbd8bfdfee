"""Prediction-run jobs: current runs, evaluation against actual bars,
accuracy reports, stored-model checks and approximate distributions."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast.functions.numeric import (
    all_present, first_of_month, is_present, percent_change, utc_date,
)
from quotecast.functions.text import format_run_keys
from quotecast.operators.dedup import current_bars, current_models, current_predictions
from quotecast.plans.common import as_date, history
from quotecast.session import output_root
from quotecast.sources.sinks import QUARTER, replace_runs, with_quarter, write_changed_partitions
from quotecast.sources.tables import read_table

# Rank accuracy of the approximate percentiles: the relative rank error is at
# most 1 / APPROX_ACCURACY, well inside one percent of the row count.
APPROX_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct count.
APPROX_RSD = 0.01


def _newest_run(spark: SparkSession, root: str) -> _dt.date:
    return read_table(spark, root, "predictions").agg(F.max("run_date")).first()[0]


def _run_rows(spark: SparkSession, root: str, run_date) -> DataFrame:
    day = as_date(run_date) if run_date is not None else _newest_run(spark, root)
    preds = read_table(spark, root, "predictions").where(F.col("run_date") == F.lit(day))
    return current_predictions(preds)


def prediction_run(spark: SparkSession, root: str, run_date: str | _dt.date | None = None) -> DataFrame:
    """One run date's current predictions: per symbol the latest write of that
    day (a rerun replaces the earlier write).  Defaults to the newest run."""
    return _run_rows(spark, root, run_date).select(
        "symbol", "prediction_id", "prediction_date", "predicted_close", "model_id", "written_at")


def prediction_run_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each run date with its ISO text, its folder key ('prediction_'
    followed by yyyyMMdd) and the number of symbols predicted."""
    iso, key = format_run_keys("run_date")
    return (read_table(spark, root, "predictions").groupBy("run_date")
            .agg(F.count_distinct("symbol").alias("n_symbols"))
            .select("run_date", iso.alias("iso_date"), key.alias("run_key"), "n_symbols"))


def _bars_for(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Current bars of the (symbol, trading_date) keys only.

    The semi-join prunes the loads before the latest-load reduction; the
    result per key is unchanged because the reduction is per key.
    """
    loads = read_table(spark, root, "price_bars").join(keys, ["symbol", "trading_date"], "left_semi")
    return current_bars(loads)


def _abs_error(pred: str, actual: str):
    return F.abs(F.col(pred) - F.col(actual))


def evaluate_predictions(spark: SparkSession, root: str, run_date: str | _dt.date | None = None,
                         store: bool = True, out_root: str | None = None) -> DataFrame:
    """Join one run's current predictions to the actual bars of their
    prediction dates and record each absolute error (unrounded).

    A prediction without a bar gives no row; an empty result is not an
    error.  With ``store`` the rows are written under an evaluation root of
    their own, replacing only that run.
    """
    day = as_date(run_date) if run_date is not None else _newest_run(spark, root)
    preds = _run_rows(spark, root, day)
    keys = preds.select("symbol", F.col("prediction_date").alias("trading_date")).distinct()
    bars = _bars_for(spark, root, keys)
    joined = preds.join(bars, (preds.symbol == bars.symbol)
                        & (preds.prediction_date == bars.trading_date))
    out = joined.select(
        preds.symbol, "run_date", "prediction_date", "predicted_close",
        "open", "high", "low", "close", "shares_traded", "turnover",
        _abs_error("predicted_close", "close").alias("abs_error"),
    )
    if store:
        out_root = out_root or output_root(spark, root)
        out = replace_runs(out, os.path.join(out_root, "evaluations"), [day])
    return out


def _current_evaluations(spark: SparkSession, root: str) -> DataFrame:
    preds = current_predictions(read_table(spark, root, "predictions"))
    bars = history(spark, root, cluster_by_symbol=False, columns=["close"])
    return preds.join(bars.withColumnRenamed("trading_date", "prediction_date"),
                      ["symbol", "prediction_date"])


def evaluation_backfill(spark: SparkSession, root: str, store: bool = True,
                        out_root: str | None = None) -> DataFrame:
    """Evaluate every current prediction whose actual session exists, so late
    actuals are scored too.  With ``store`` the evaluations are written
    partitioned by the quarter of their run; only quarters in which a row changed
    (a late actual, a corrected load, a rewritten prediction) are replaced."""
    out = _current_evaluations(spark, root).select(
        "symbol", "run_date", "prediction_date", "predicted_close",
        F.col("close").alias("actual_close"),
        _abs_error("predicted_close", "close").alias("abs_error"))
    if store:
        out_root = out_root or output_root(spark, root)
        out = out.checkpoint()
        write_changed_partitions(with_quarter(out), os.path.join(out_root, "evaluation_backfill"), [QUARTER])
    return out


def pending_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Current predictions whose prediction date has no session bar:
    'awaiting' when it is after the symbol's newest bar (or the symbol has
    none), else 'no_session' (a weekend, holiday or gap that will not fill)."""
    preds = current_predictions(read_table(spark, root, "predictions"))
    # Distinct sessions first: repeated loads collapse map-side before the
    # anti-join and the per-symbol maximum shuffle them.
    bars = read_table(spark, root, "price_bars").select("symbol", "trading_date").distinct()
    unmatched = preds.join(bars.withColumnRenamed("trading_date", "prediction_date"),
                           ["symbol", "prediction_date"], "left_anti")
    newest = bars.groupBy("symbol").agg(F.max("trading_date").alias("__last"))
    status = F.when(F.col("__last").isNull() | (F.col("prediction_date") > F.col("__last")),
                    "awaiting").otherwise("no_session")
    return (unmatched.join(newest, "symbol", "left")
            .select("symbol", "run_date", "prediction_date", "predicted_close",
                    status.alias("status")))


def _evaluated_rows(spark: SparkSession, root: str, with_ref: bool = False) -> DataFrame:
    preds = current_predictions(read_table(spark, root, "predictions"))
    bars = history(spark, root, cluster_by_symbol=with_ref, columns=["close"])
    if with_ref:
        bars = bars.withColumn("__ref", F.lag("close").over(
            Window.partitionBy("symbol").orderBy("trading_date")))
    joined = preds.join(bars.withColumnRenamed("trading_date", "prediction_date"),
                        ["symbol", "prediction_date"])
    joined = joined.where(all_present(["predicted_close", "close"]))
    return joined.withColumn("__err", _abs_error("predicted_close", "close"))


def prediction_accuracy_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol over all evaluated predictions: count, mean absolute error,
    root mean squared error and direction hit rate against the previous
    session's close."""
    rows = _evaluated_rows(spark, root, with_ref=True)
    has_ref = is_present("__ref")
    hit = has_ref & (F.signum(F.col("predicted_close") - F.col("__ref"))
                     == F.signum(F.col("close") - F.col("__ref")))
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_evaluated"),
        F.avg("__err").alias("mae"),
        F.sqrt(F.avg(F.col("__err") * F.col("__err"))).alias("rmse"),
        F.count_if(has_ref).alias("n_direction"),
        F.count_if(hit).alias("__hits"),
    )
    return agg.select("symbol", "n_evaluated", "mae", "rmse", "n_direction",
                      F.when(F.col("n_direction") > 0,
                             F.col("__hits") / F.col("n_direction")).alias("direction_accuracy"))


def monthly_error_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and month of the predicted session: count, mean absolute
    error and root mean squared error of evaluated predictions."""
    rows = _evaluated_rows(spark, root)
    return rows.groupBy("symbol", first_of_month("prediction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("__err").alias("mae"),
        F.sqrt(F.avg(F.col("__err") * F.col("__err"))).alias("rmse"),
    )


def approx_abs_error_median_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: exact count and approximate median and 90th percentile of
    the absolute prediction error."""
    rows = _evaluated_rows(spark, root)
    q = F.percentile_approx("__err", [0.5, 0.9], APPROX_ACCURACY)
    return (rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("symbol", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: exact count and approximate 1, 5, 50, 95 and 99 percent
    quantiles of the unrounded daily percent change."""
    bars = history(spark, root, columns=["close"])
    r = percent_change("close", F.lag("close").over(Window.partitionBy("symbol").orderBy("trading_date")))
    rets = bars.select("symbol", r.alias("r")).where(is_present("r"))
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    q = F.percentile_approx("r", probs, APPROX_ACCURACY)
    names = ["q01", "q05", "q50", "q95", "q99"]
    return (rets.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("symbol", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]))


def approx_distinct_symbols_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of the poll time: exact feed row count and approximate
    number of distinct symbols polled."""
    feed = read_table(spark, root, "feed_bars")
    return (feed.groupBy(first_of_month(utc_date("fetched_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("symbol", APPROX_RSD).alias("n_symbols")))


def latest_model_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The current stored model per symbol and whether it can score (an
    intercept and as many coefficients as feature names)."""
    models = current_models(read_table(spark, root, "linear_models"))
    usable = F.coalesce(F.col("intercept").isNotNull()
                        & (F.size("coefficients") == F.size("feature_names")), F.lit(False))
    return models.select("symbol", "model_id", "trained_at", "feature_names", "coefficients",
                         "intercept", "horizon", usable.alias("usable"))


def model_feature_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stored models whose coefficient count differs from their feature list."""
    models = read_table(spark, root, "linear_models")
    nf, nc = F.size("feature_names"), F.size("coefficients")
    return models.where(nf != nc).select("model_id", "symbol", "trained_at",
                                         nf.alias("n_features"), nc.alias("n_coefficients"))


def model_drift_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """How much each stored model moved from the symbol's previous model with
    the same feature list: one row per model that has a predecessor, with the
    largest absolute coefficient change, the Euclidean norm of the changes,
    the intercept change and the days between the two fits.

    Models whose coefficient count differs from their feature count, or from
    their predecessor's, are left out (they cannot be compared).  A symbol's
    refits are few, so the per-(symbol, feature list) window stays small.
    """
    models = read_table(spark, root, "linear_models").where(
        F.size("coefficients") == F.size("feature_names"))
    w = Window.partitionBy("symbol", "feature_names").orderBy("trained_at", "model_id")
    staged = models.select(
        "model_id", "symbol", "feature_names", "trained_at", "coefficients", "intercept",
        F.lag("model_id").over(w).alias("previous_model_id"),
        F.lag("coefficients").over(w).alias("__prev"),
        F.lag("intercept").over(w).alias("__prev_intercept"),
        F.lag("trained_at").over(w).alias("__prev_at"))
    paired = staged.where(F.col("previous_model_id").isNotNull()
                          & (F.size("__prev") == F.size("coefficients")))
    diffs = F.zip_with("coefficients", "__prev", lambda a, b: a - b)
    return paired.select(
        "symbol", "model_id", "previous_model_id", "feature_names", "trained_at",
        F.array_max(F.transform(diffs, lambda d: F.abs(d))).alias("max_abs_change"),
        F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d)).alias("l2_change"),
        (F.col("intercept") - F.col("__prev_intercept")).alias("intercept_change"),
        F.datediff(utc_date("trained_at"), utc_date("__prev_at")).alias("days_between"))


def prediction_model_check(spark: SparkSession, root: str) -> DataFrame:
    """For every written prediction, whether it names a stored model of its
    own symbol that existed by the run date."""
    preds = read_table(spark, root, "predictions")
    models = read_table(spark, root, "linear_models").select(
        "model_id", F.col("symbol").alias("__msym"), utc_date("trained_at").alias("__mday"))
    joined = preds.join(models, "model_id", "left")
    status = (F.when(F.col("model_id").isNull(), "no_model_id")
              .when(F.col("__msym").isNull(), "unknown_model")
              .when(F.col("__msym") != F.col("symbol"), "other_symbol")
              .when(F.col("__mday") > F.col("run_date"), "trained_after_run")
              .otherwise("ok"))
    return joined.select("prediction_id", "symbol", "model_id", status.alias("status"))
