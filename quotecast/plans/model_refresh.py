"""Keeping each instrument's model up to date from newly landed sessions alone.

Beside the model, its training rows and their moments are stored.  A new session
adds its row to the moments and takes the oldest one out, so neither the history nor
the rows in between are read again.  Only instruments for which a session landed late
or was corrected are built anew from their own history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.numeric import all_present
from quotecast.operators import moments
from quotecast.operators.dedup import current_bars
from quotecast.operators.features import SIX_FEATURES, add_bar_features
from quotecast.operators.regression import fit_moments, linear_score, moment_names
from quotecast.plans.forecasting import OHLC, TRAIN_SESSIONS, store_models
from quotecast.session import output_root
from quotecast.sources.landings import run_stream, table_stream
from quotecast.sources.sinks import read_stored
from quotecast.sources.tables import read_table
from quotecast.sources.upsert import upsert

# The label, the same session's close, goes last.
VALUES = [*SIX_FEATURES, "close"]
ROW = "struct<trading_date:date,values:array<double>>"
# ``last`` is the newest bar, complete or not: the next one's change is measured from it.
STATE = (f"symbol string, last struct<trading_date:date,close:double>, rows array<{ROW}>, moments {moments.TYPE}, "
         "batch long")


def _new_rows(bars: DataFrame) -> DataFrame:
    """Per symbol its newest bar and the complete training rows, in order of date.  A bar
    of which only the close is known is the one before the first."""
    complete = all_present([*SIX_FEATURES, "pct_change"])
    row = F.struct("trading_date", F.array(*[F.col(name) for name in VALUES]).alias("values"))
    return add_bar_features(bars, lags=None).groupBy("symbol").agg(
        F.max_by(F.struct("trading_date", "close"), "trading_date").alias("last"),
        F.array_sort(F.collect_list(F.when(complete, row))).alias("more"))


def _moved_on(states: DataFrame, more: DataFrame, n: int) -> DataFrame:
    """States with further rows, of which the newest ``n`` count."""
    values = lambda rows: F.transform(rows, lambda row: row["values"])
    gone = F.greatest(F.size("every") - n, F.lit(0))
    width = len(VALUES)
    more = more.withColumn("more", F.slice("more", F.greatest(F.size("more") - n, F.lit(0)) + 1, F.lit(n)))
    return (more.join(states.select("symbol", "rows", "moments"), "symbol", "left")
            .select("symbol", "last", "more", F.concat(F.coalesce("rows", F.array().cast(f"array<{ROW}>")), "more").alias("every"),
                    F.coalesce("moments", moments.no_moments(width).cast(moments.TYPE)).alias("before"))
            .select("symbol", "last", F.slice("every", gone + 1, F.lit(n)).alias("rows"), "before",
                    moments.moments_of(values(F.col("more")), width).alias("added"),
                    moments.moments_of(values(F.slice("every", F.lit(1), gone)), width).alias("removed"))
            .select("symbol", "last", "rows", "removed", moments.merge(F.col("before"), F.col("added")).alias("merged"))
            .select("symbol", "last", "rows", moments.subtract(F.col("merged"), F.col("removed")).cast(moments.TYPE)
                    .alias("moments")))


def _models(states: DataFrame) -> DataFrame:
    k, width = len(SIX_FEATURES), len(VALUES)
    spread = lambda one, other: F.get("moments.spreads", F.lit(one * width + other)) / F.col("moments.n")
    mean = lambda at: F.get("moments.means", F.lit(at))
    pairs = [(one, other) for one in range(k) for other in range(one, k)] + [(one, k) for one in range(k)]
    found = dict(zip(moment_names(k), [F.col("moments.n"), mean(k), *map(mean, range(k)),
                                       *[spread(one, other) for one, other in pairs]]))
    newest = F.element_at("rows", -1)
    passed = {"first_date": F.get("rows.trading_date", F.lit(0)), "last_date": newest["trading_date"],
              "__last_row": F.slice(newest["values"], 1, k)}
    fitted = fit_moments(states.where(F.size("rows") > 0).select("symbol", *[
        value.alias(name) for name, value in (passed | found).items()]), ["symbol", *passed], SIX_FEATURES)
    return fitted.select("symbol", "train_rows", "first_date", "last_date", "feature_names", "intercept", "coefficients",
                         linear_score("intercept", "coefficients", F.col("__last_row")).alias("fitted_last"))


def refresh_rolling_models(spark: SparkSession, root: str, n: int = TRAIN_SESSIONS,
                           out_root: str | None = None) -> DataFrame:
    """One six-feature model per symbol on its newest ``n`` complete sessions, as
    ``train_rolling_models`` fits it, brought up to date with what landed since the
    last call.  Returns the models of all symbols."""
    base = os.path.join(out_root or output_root(spark, root), "model_refresh", str(n))
    path = os.path.join(base, "states")
    empty = spark.createDataFrame([], STATE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        bars = current_bars(batch.select("symbol", "trading_date", *OHLC, "loaded_at")).drop("loaded_at").checkpoint()
        states = read_stored(spark, path, empty.schema).join(bars.select("symbol").distinct(), "symbol", "left_semi")
        ends = states.select("symbol", F.col("last.trading_date").alias("end"), F.col("last.close").alias("end_close"))
        # A repeated batch finds its own sessions there already and builds those symbols anew.
        late = bars.join(ends, "symbol").where("trading_date <= end").select("symbol").distinct().checkpoint()
        before = ends.select("symbol", F.col("end").alias("trading_date"), *[
            (F.col("end_close") if name == "close" else F.lit(None).cast("double")).alias(name) for name in OHLC])
        moved = _moved_on(states, _new_rows(bars.unionByName(before).join(late, "symbol", "left_anti")), n)
        if not late.isEmpty():
            loads = read_table(spark, root, "price_bars").select("symbol", "trading_date", *OHLC, "loaded_at")
            again = current_bars(loads.join(late, "symbol", "left_semi")).drop("loaded_at")
            moved = moved.unionByName(_moved_on(empty, _new_rows(again), n))
        upsert(spark, path, moved.withColumn("batch", F.lit(batch_id).cast("long")), ["symbol"], ["batch"], skip_unchanged=False)

    run_stream(table_stream(spark, root, "price_bars").writeStream.foreachBatch(apply), os.path.join(base, "progress"))
    models = _models(read_stored(spark, path, empty.schema)).checkpoint()
    store_models(models, base, "rolling", horizon=0)
    return models
