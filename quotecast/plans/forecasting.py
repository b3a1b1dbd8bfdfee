"""Model jobs: features, per-symbol fits, backtests, scoring and the entry
forecast of each symbol's last session.

Every job reads the bar history (latest load per symbol and session), builds
features with one window per symbol and fits one least-squares model per
symbol from grouped moments.  A symbol's daily series is bounded by the
calendar, so per-symbol windows stay small however many instruments there
are; the number of instruments is what grows.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast.functions.numeric import all_present, dot, round_half_up, utc_date
from quotecast.operators.dedup import current_bars, current_models
from quotecast.operators.features import (
    DEFAULT_LAGS, SIX_FEATURES, THREE_FEATURES, add_bar_features, series_window,
)
from quotecast.operators.regression import (
    fit_grouped_ols, linear_score, rolling_ols, trailing_moments,
)
from quotecast.plans.common import as_date, history, newest_session
from quotecast.session import output_root
from quotecast.sources.sinks import replace_runs
from quotecast.sources.tables import read_table
from quotecast.sources.upsert import upsert

OHLC = ["open", "high", "low", "close"]
TRAIN_SESSIONS = 210
# Lengths of training window that are compared with each other.
TRAIN_WINDOWS = (60, 120, 210)
HOLDOUT_CUTOFF = "2025-11-30"
MIN_TRAIN_ROWS = 4


def newest_first() -> Window:
    return Window.partitionBy("symbol").orderBy(F.col("trading_date").desc())


def store_models(models: DataFrame, out_root: str, model_set: str, horizon: int) -> None:
    """Store one model per symbol, replacing that symbol's previous model only.

    The model table is kept in hash buckets of the symbol and upserted by
    symbol (newest training time wins), so a refit of some symbols rewrites
    only their buckets and thousands of instruments do not become thousands
    of one-row files.  Each model carries its feature names, so a scorer can
    match coefficients to features whatever set the model was fitted on.
    ``models`` is a checkpointed frame (one row per symbol), so the upsert
    reads it again instead of materialising it once more.
    """
    stored = models.select(
        "symbol",
        F.current_timestamp().alias("trained_at"),
        "feature_names", "coefficients", "intercept", "train_rows",
        F.col("last_date").alias("train_end"),
        F.lit(horizon).alias("horizon"),
    )
    upsert(models.sparkSession, os.path.join(out_root, "models", model_set), stored,
           ["symbol"], ["trained_at"], skip_unchanged=False, materialise=False)


def bar_features(spark: SparkSession, root: str, lags: tuple[int, ...] = DEFAULT_LAGS) -> DataFrame:
    """Per-session features for every symbol: prev_close, change,
    pct_change and the lagged average of closes at ``lags`` rows back."""
    feats = add_bar_features(history(spark, root, columns=["close"]), lags=lags)
    return feats.select("symbol", "trading_date", "close", "prev_close", "change",
                        "pct_change", "lagged_avg")


def train_rolling_models(spark: SparkSession, root: str, n: int = TRAIN_SESSIONS,
                         store: bool = True, out_root: str | None = None) -> DataFrame:
    """Fit one six-feature model per symbol on its newest ``n`` complete
    sessions, with the same session's close as label (horizon 0).

    A row is complete when open, high, low, close, prev_close, change and
    pct_change are present.  Output has the model and ``fitted_last``, its
    value on the newest training row.  With ``out_root`` each symbol's model
    replaces its stored predecessor; other symbols' models stay.
    """
    out = rolling_models(history(spark, root, columns=OHLC), n)
    if store:
        out_root = out_root or output_root(spark, root)
        out = out.checkpoint()
        store_models(out, out_root, "rolling", horizon=0)
    return out


def rolling_models(bars: DataFrame, n: int = TRAIN_SESSIONS) -> DataFrame:
    """The six-feature same-session models of a bar history (one row per
    (symbol, trading_date)); see ``train_rolling_models``."""
    feats = add_bar_features(bars, lags=None)
    complete = feats.where(all_present(SIX_FEATURES + ["pct_change"]))
    train = complete.withColumn("__rn", F.row_number().over(newest_first())).where(F.col("__rn") <= n)
    last_row = F.max_by(F.array(*[F.col(c) for c in SIX_FEATURES]), F.col("trading_date"))
    models = fit_grouped_ols(train, ["symbol"], SIX_FEATURES, "close", extra={
        "first_date": F.min("trading_date"),
        "last_date": F.max("trading_date"),
        "__last_row": last_row,
    })
    return models.select(
        "symbol", "train_rows", "first_date", "last_date", "feature_names", "intercept",
        "coefficients",
        linear_score("intercept", "coefficients", F.col("__last_row")).alias("fitted_last"),
    )


def _score_by_name(features: list[str]):
    """Value of a model on a row: coefficients matched to features by name."""
    values = F.map_from_arrays(F.array(*[F.lit(f) for f in features]),
                               F.array(*[F.col(f).cast("double") for f in features]))
    named = F.transform(F.col("feature_names"), lambda name: F.try_element_at(values, name))
    return named


SCORING_FEATURES = ["open", "high", "low", "close", "prev_close", "change", "pct_change", "lagged_avg"]


def score_latest(bars: DataFrame, models: DataFrame, day: _dt.date) -> DataFrame:
    """Score each symbol's newest complete bar with its model (one row per
    symbol: model_id, feature_names, coefficients, intercept), dated ``day``.

    Coefficients are matched to features by name; the value is rounded
    half-up to 2 places and is null for an unusable model.
    """
    feats = add_bar_features(bars, lags=DEFAULT_LAGS)
    complete = feats.where(all_present(SCORING_FEATURES))
    newest = (complete.groupBy("symbol")
              .agg(F.max(F.struct("trading_date", *SCORING_FEATURES)).alias("r"))
              .select("symbol", F.col("r.trading_date").alias("feature_date"),
                      *[F.col(f"r.{c}").alias(c) for c in SCORING_FEATURES]))
    joined = newest.join(models, "symbol")
    values = _score_by_name(SCORING_FEATURES)
    score = F.when(F.size("coefficients") == F.size("feature_names"),
                   F.col("intercept") + dot("coefficients", values))
    return joined.select(
        "symbol", F.lit(day).alias("prediction_date"), "feature_date", "model_id",
        round_half_up(score, 2).alias("predicted_close"),
    )


def predict_latest_close(spark: SparkSession, root: str, as_of: str | _dt.date | None = None,
                         store: bool = True, out_root: str | None = None) -> DataFrame:
    """Score each symbol's newest complete bar on or before ``as_of`` with its
    current stored model and date the prediction on ``as_of``.

    The current model is the latest trained on or before ``as_of`` (UTC
    date); coefficients are matched to features by name, so six- and
    three-feature models both score.  The rows are stored as the ``as_of``
    run partition, replacing only that run.  Without ``as_of`` the run is
    dated on the newest session in the bar table.
    """
    day = as_date(as_of) if as_of is not None else newest_session(spark, root)
    models = read_table(spark, root, "linear_models").where(utc_date("trained_at") <= F.lit(day))
    out = score_latest(history(spark, root, through=day, columns=OHLC), current_models(models), day)
    if store:
        out_root = out_root or output_root(spark, root)
        path = os.path.join(out_root, "predictions")
        out = replace_runs(out.withColumn("run_date", F.lit(day)), path, [day]).drop("run_date")
    return out


def _three_feature_frame(spark: SparkSession, root: str, horizon: int) -> DataFrame:
    feats = add_bar_features(history(spark, root, columns=OHLC if horizon == 0 else ["close"]),
                             lags=DEFAULT_LAGS, with_pct=horizon == 0, label_horizon=horizon)
    if horizon == 0:
        usable = feats.where(all_present(["open", "high", "low", "close", "prev_close", "change",
                                          "pct_change", "lagged_avg"]))
        return usable.withColumn("label", F.col("close")).withColumn("label_date", F.col("trading_date"))
    return feats.where(all_present(THREE_FEATURES + ["label"]))


def _holdout(spark: SparkSession, root: str, cutoff: str | _dt.date, horizon: int,
             store: bool, out_root: str | None, model_set: str) -> DataFrame:
    """Fit the three-feature model on rows whose label is dated on or before
    the cutoff and score the later ones; one row per test row."""
    cut = F.lit(as_date(cutoff))
    # The join below needs symbols anyway; asking for them here lets the fit and
    # the test rows share one scan and shuffle of the history.
    rows = _three_feature_frame(spark, root, horizon).where(F.col("symbol").isNotNull())
    is_train = F.col("label_date") <= cut
    models = fit_grouped_ols(rows, ["symbol"], THREE_FEATURES, "label",
                             min_rows=MIN_TRAIN_ROWS, where=is_train,
                             extra={"last_date": F.max(F.when(is_train, F.col("label_date")))})
    if store:
        out_root = out_root or output_root(spark, root)
        models = models.checkpoint()
        store_models(models, out_root, model_set, horizon=horizon)
    test = rows.where(F.col("label_date") > cut)
    scored = test.join(models.select("symbol", "intercept", "coefficients"), "symbol")
    features = F.array(*[F.col(c) for c in THREE_FEATURES])
    return scored.withColumn("prediction", linear_score("intercept", "coefficients", features))


def holdout_backtest(spark: SparkSession, root: str, cutoff: str | _dt.date = HOLDOUT_CUTOFF,
                     store: bool = True, out_root: str | None = None) -> DataFrame:
    """Per symbol, fit close on (prev_close, change, lagged_avg) over complete
    sessions up to ``cutoff`` and score every later complete session.

    Features are computed on the whole series before splitting.  The label
    leaks through prev_close + change, so the errors are near zero by
    construction; see ``next_session_backtest`` for a genuine forecast.
    """
    scored = _holdout(spark, root, cutoff, 0, store, out_root, "holdout")
    return scored.select("symbol", "trading_date", "label", "prediction")


def _rmse_by_symbol(scored: DataFrame) -> DataFrame:
    err = F.col("label") - F.col("prediction")
    return scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def holdout_rmse_by_symbol(spark: SparkSession, root: str,
                           cutoff: str | _dt.date = HOLDOUT_CUTOFF) -> DataFrame:
    """Root mean squared error of the cutoff holdout per symbol."""
    return _rmse_by_symbol(_holdout(spark, root, cutoff, 0, False, None, "holdout")).select("symbol", "n_test", "rmse")


def next_session_backtest(spark: SparkSession, root: str, cutoff: str | _dt.date = HOLDOUT_CUTOFF,
                          store: bool = True, out_root: str | None = None) -> DataFrame:
    """Holdout with the next session's close as label, split on the label's
    date so that no training label lies after the cutoff."""
    scored = _holdout(spark, root, cutoff, 1, store, out_root, "next_session")
    return scored.select("symbol", "trading_date", "label_date", "label", "prediction")


def next_session_rmse_by_symbol(spark: SparkSession, root: str,
                                cutoff: str | _dt.date = HOLDOUT_CUTOFF) -> DataFrame:
    """Honest holdout error per symbol of the next-session model: n_test,
    mean absolute error and root mean squared error."""
    return _rmse_by_symbol(_holdout(spark, root, cutoff, 1, False, None, "next_session"))


def walk_forward_one_feature(spark: SparkSession, root: str, n: int = TRAIN_SESSIONS) -> DataFrame:
    """Refit close ~ prev_close for every session at once over the ``n``
    sessions before it, and predict the session from its prev_close.

    The frame moments come from running sums (see ``trailing_moments``), so
    the cost per session does not grow with ``n``; pairs with a missing or
    NaN value are skipped.  Slope and intercept are null with fewer than two
    pairs or when prev_close does not vary in the frame.
    """
    feats = history(spark, root, columns=["close"]).withColumn(
        "prev_close", F.lag("close").over(series_window()))
    moments = trailing_moments(feats.select("symbol", "trading_date", "prev_close", "close"),
                               ["prev_close"], "close", n)
    var_x, cov_xy = F.col("__c0_0"), F.col("__cy0")
    # Treat a variance below the rounding noise of the centred sums as zero.
    scale = F.try_divide(F.col("__f0_0"), F.col("__n"))
    varies = (F.col("__n") >= 2) & (var_x > F.lit(1e-9) * scale)
    slope = F.when(varies, cov_xy / var_x)
    intercept = F.col("__my") - slope * F.col("__m0")
    return moments.select(
        "symbol", "trading_date", F.col("__n").cast("long").alias("n_pairs"),
        slope.alias("slope"), intercept.alias("intercept"),
        (intercept + slope * F.col("prev_close")).alias("prediction"),
    )


def walk_forward_refit(spark: SparkSession, root: str, n: int = TRAIN_SESSIONS) -> DataFrame:
    """Refit the three-feature next-session model at every session on the
    ``n`` newest usable rows whose label was known by then, and predict that
    session's next close.

    A row's label is the next row's close, so the usable rows strictly before
    a session are exactly those whose label date is on or before it.
    """
    rows = _three_feature_frame(spark, root, horizon=1)
    fitted = rolling_ols(rows.select("symbol", "trading_date", "label_date", "label", *THREE_FEATURES),
                         THREE_FEATURES, "label", n, MIN_TRAIN_ROWS)
    return (fitted.where(F.col("train_rows") >= MIN_TRAIN_ROWS)
            .select("symbol", "trading_date", "label_date", "label", "prediction", "train_rows"))


def walk_forward_accuracy_by_symbol(spark: SparkSession, root: str, n: int = TRAIN_SESSIONS) -> DataFrame:
    """Honest skill of the daily refit per symbol: number of next-session
    forecasts, mean absolute and root mean squared error, and the share that
    saw the direction from the session's own close (an unchanged close is a
    miss)."""
    rows = _three_feature_frame(spark, root, horizon=1)
    fitted = rolling_ols(rows.select("symbol", "trading_date", "label_date", "label", "close", *THREE_FEATURES),
                         THREE_FEATURES, "label", n, MIN_TRAIN_ROWS).where(F.col("train_rows") >= MIN_TRAIN_ROWS)
    moved, foreseen = (F.signum(F.col(c) - F.col("close")) for c in ("label", "prediction"))
    err = F.col("label") - F.col("prediction")
    return fitted.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(((moved == foreseen) & (moved != 0)).cast("double")).alias("direction_accuracy"))


def training_window_choice(spark: SparkSession, root: str,
                           windows: tuple[int, ...] = TRAIN_WINDOWS) -> DataFrame:
    """Sweep the length of the training window per symbol: how well does the
    daily refit foresee the next close with each, how well does repeating the
    last close, and which length is best.

    Bars whose close lies outside their own range don't count.  All lengths
    are judged on the same sessions, those with enough earlier rows for the
    longest; of equally good lengths the longest is best.
    """
    bars = read_table(spark, root, "price_bars").select("symbol", "trading_date", "low", "high", "close", "loaded_at")
    sound = all_present(["low", "high", "close"]) & F.col("close").between(F.col("low"), F.col("high"))
    feats = add_bar_features(current_bars(bars.where(sound)), lags=DEFAULT_LAGS, with_pct=False, label_horizon=1)
    rows = feats.where(all_present(THREE_FEATURES + ["label"])).select(
        "symbol", "trading_date", "close", "label", *THREE_FEATURES,
        (F.row_number().over(series_window()) > max(windows)).alias("scored"))
    sweeps = [rolling_ols(rows, THREE_FEATURES, "label", n, MIN_TRAIN_ROWS).where("scored")
              .select("symbol", F.lit(n).alias("window"), "label", "close", "prediction") for n in windows]
    errors = {"rmse": F.col("label") - F.col("prediction"), "naive_rmse": F.col("label") - F.col("close")}
    found = reduce(DataFrame.unionByName, sweeps).groupBy("symbol", "window").agg(
        F.count(F.lit(1)).alias("n_scored"),
        *[F.sqrt(F.avg(error * error)).alias(name) for name, error in errors.items()])
    best_first = Window.partitionBy("symbol").orderBy("rmse", F.desc("window"))
    return found.withColumn("best", F.row_number().over(best_first) == 1)


def score_stored_models(spark: SparkSession, root: str) -> DataFrame:
    """Score every session of every symbol with the symbol's current stored
    model, matching coefficients to features by name; unusable models (null
    intercept, mismatched arrays) are skipped."""
    feature_pool = ["open", "high", "low", "close", "prev_close", "change", "lagged_avg"]
    feats = add_bar_features(history(spark, root, columns=OHLC), lags=DEFAULT_LAGS, with_pct=False)
    models = current_models(read_table(spark, root, "linear_models"))
    models = models.where(F.col("intercept").isNotNull()
                          & (F.size("coefficients") == F.size("feature_names")))
    joined = feats.join(models.select("symbol", "model_id", "feature_names", "coefficients",
                                      "intercept"), "symbol")
    values = _score_by_name(feature_pool)
    joined = joined.withColumn("__x", values)
    present = F.forall(F.col("__x"), lambda v: v.isNotNull() & ~F.isnan(v))
    return (joined.where(present)
            .select("symbol", "trading_date", "model_id",
                    (F.col("intercept") + dot("coefficients", "__x")).alias("prediction")))


def forecast_last_session(spark: SparkSession, root: str, n: int = TRAIN_SESSIONS,
                          store: bool = True, out_root: str | None = None) -> DataFrame:
    """Entry job: per symbol, hold back the newest session, fit the six-feature
    model on the ``n`` newest complete earlier sessions, predict the held-back
    session and measure the error.

    Everything per symbol comes out of one aggregation over the feature rows:
    the training moments (conditional on the row rank), the newest complete
    row to score and the held-back bar.  With ``store`` the models, predictions
    and evaluations are stored, the latter two by symbol and held-back session.
    """
    feats = add_bar_features(history(spark, root, columns=OHLC), lags=None)
    w_all = Window.partitionBy("symbol")
    feats = feats.withColumn("__held", F.col("trading_date") == F.max("trading_date").over(w_all))
    complete = all_present(SIX_FEATURES + ["pct_change"]) & ~F.col("__held")
    # Rank complete history rows newest first; incomplete rows get no rank.
    rank = F.sum(F.when(complete, 1).otherwise(0)).over(
        newest_first().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    feats = feats.withColumn("__train", complete & (rank <= n))
    newest_row = F.max_by(F.struct("trading_date", *SIX_FEATURES),
                          F.when(F.col("__train"), F.col("trading_date")))
    held_row = F.max_by(F.struct("trading_date", "close"), F.col("trading_date"))
    models = fit_grouped_ols(feats, ["symbol"], SIX_FEATURES, "close", where=F.col("__train"),
                             extra={"__newest": newest_row, "__held_row": held_row,
                                    "last_date": F.max(F.when(F.col("__train"), F.col("trading_date")))})
    x = F.array(*[F.col(f"__newest.{c}") for c in SIX_FEATURES])
    predicted = round_half_up(linear_score("intercept", "coefficients", x), 2)
    out = models.select(
        "symbol", "feature_names", "coefficients", "intercept", "train_rows", "last_date",
        F.col("__held_row.trading_date").alias("prediction_date"),
        F.col("__newest.trading_date").alias("feature_date"),
        predicted.alias("predicted_close"),
        F.col("__held_row.close").alias("actual_close"),
    ).withColumn("abs_error", F.abs(F.col("predicted_close") - F.col("actual_close")))
    if store:
        out_root = out_root or output_root(spark, root)
        out = out.checkpoint()
        store_models(out, out_root, "last_session", horizon=0)
        run = out.withColumn("run_date", F.col("prediction_date")).withColumn(
            "written_at", F.current_timestamp())
        # Symbols move on at different dates, so a run date holds some symbols'
        # older forecasts: each is replaced by itself.
        for table, values in (("predictions", ["feature_date", "predicted_close"]),
                              ("evaluations", ["predicted_close", "actual_close", "abs_error"])):
            upsert(spark, os.path.join(out_root, "last_session", table),
                   run.select("run_date", "symbol", "prediction_date", *values, "written_at"),
                   ["symbol", "run_date"], ["written_at"], period_col="run_date",
                   skip_unchanged=False, materialise=False)
    return out.select("symbol", "prediction_date", "feature_date", "predicted_close",
                      "actual_close", "abs_error")
