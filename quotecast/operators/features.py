"""Per-session features of a bar history.

Time is counted in rows, not days: the previous session is the previous row
of the symbol's series ordered by date, whatever the calendar gap.  All lags
share one window specification, so Spark plans them as a single Window
operator over one sort per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.numeric import percent_change, round_half_up

SIX_FEATURES = ["open", "high", "low", "close", "prev_close", "change"]
THREE_FEATURES = ["prev_close", "change", "lagged_avg"]
DEFAULT_LAGS = (1, 2, 2)


def series_window(key: str = "symbol", order: str = "trading_date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def lagged_average(close: str, lags: tuple[int, ...], w: Window) -> Column:
    """Sum of the closes at ``lags`` rows back, over the number of lags.

    The default (1, 2, 2) counts lag 2 twice, the legacy definition;
    (1, 2, 3) gives the plain three-session mean.  Null while any lag is
    missing.
    """
    total = None
    for k in lags:
        term = F.lag(close, k).over(w)
        total = term if total is None else total + term
    return round_half_up(total / F.lit(float(len(lags))), 2)


def add_bar_features(bars: DataFrame, lags: tuple[int, ...] | None = DEFAULT_LAGS,
                     with_pct: bool = True, label_horizon: int = 0) -> DataFrame:
    """Add prev_close, change, pct_change, lagged_avg and optionally a label.

    change = close - prev_close rounded half-up to 2 places; pct_change uses
    the unrounded change, is rounded half-up to 2 and is null when prev_close
    is 0.  With ``label_horizon`` h > 0, label is the close h rows ahead and
    label_date its date (null at the end of the series).
    """
    w = series_window()
    prev = F.lag("close", 1).over(w)
    cols = {"prev_close": prev}
    out = bars.withColumns(cols)
    derived = {"change": round_half_up(F.col("close") - F.col("prev_close"), 2)}
    if with_pct:
        derived["pct_change"] = round_half_up(percent_change("close", "prev_close"), 2)
    if lags:
        derived["lagged_avg"] = lagged_average("close", tuple(lags), w)
    if label_horizon:
        derived["label"] = F.lead("close", label_horizon).over(w)
        derived["label_date"] = F.lead("trading_date", label_horizon).over(w)
    return out.withColumns(derived)
