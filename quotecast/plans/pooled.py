"""One next-session model for all instruments together.

New listings have too little history for a model of their own.  Features and target
are ratios, so instruments of any price level share one fit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators.dedup import current_bars
from quotecast.operators.features import series_window
from quotecast.operators.regression import fit_grouped_ols, linear_score
from quotecast.plans.common import as_date
from quotecast.plans.forecasting import HOLDOUT_CUTOFF, store_models
from quotecast.session import output_root
from quotecast.sources.tables import read_table

FEATURES = ["last_change", "average_ratio"]
# The name that the shared model is stored under in place of a symbol.
EVERY_SYMBOL = "*"


def pooled_forecast(spark: SparkSession, root: str, cutoff: str | _dt.date = HOLDOUT_CUTOFF,
                    store: bool = True, out_root: str | None = None) -> DataFrame:
    """Fit on all sessions whose next close was known by ``cutoff`` and forecast the
    close after every later one, also for symbols without a session before it.

    Sessions count if their close is positive and inside the day's range.  Without any
    to learn from there are no forecasts.
    """
    finite = [~F.isnan(name) & (F.abs(name) < float("inf")) for name in ("close", "low", "high")]
    sound = finite[0] & finite[1] & finite[2] & (F.col("close") > 0) & F.col("close").between(F.col("low"), F.col("high"))
    bars = current_bars(read_table(spark, root, "price_bars").select(
        "symbol", "trading_date", "low", "high", "close", "loaded_at").where(sound))
    series, close = series_window(), F.col("close")
    one, two = F.lag("close", 1).over(series), F.lag("close", 2).over(series)
    rows = bars.select(
        "symbol", "trading_date", "close", (close / one - 1).alias("last_change"),
        ((one + two + two) / (3 * close) - 1).alias("average_ratio"), F.lead("close").over(series).alias("label"),
        F.lead("trading_date").over(series).alias("label_date")).where("average_ratio is not null and label is not null")
    known = F.col("label_date") <= F.lit(as_date(cutoff))
    learn = rows.where(known).select(F.lit(EVERY_SYMBOL).alias("symbol"), *FEATURES, "label_date",
                                     (F.col("label") / close - 1).alias("target"))
    model = fit_grouped_ols(learn, ["symbol"], FEATURES, "target", extra={"last_date": F.max("label_date")}).checkpoint()
    if store:
        store_models(model, out_root or output_root(spark, root), "pooled", horizon=1)
    # A single row, or none.
    found = model.select("intercept", "coefficients").first()
    intercept, coefficients = found or (None, [None] * len(FEATURES))
    fitted = linear_score(F.lit(intercept).cast("double"), F.array(*[F.lit(value).cast("double") for value in coefficients]),
                          F.array(*FEATURES))
    later = rows.where(~known) if found else rows.limit(0)
    return later.select("symbol", "trading_date", "label_date", "close", "label", (close * (1 + fitted)).alias("prediction"))
