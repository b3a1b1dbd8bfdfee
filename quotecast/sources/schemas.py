"""Declared schemas of the landed and stored tables.

Every reader passes one of these so that no job pays for schema inference and
a drifting file fails loudly instead of changing types downstream.
"""

from pyspark.sql import types as T

_D = T.DoubleType()

PRICE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trading_date", T.DateType()),
    T.StructField("open", _D),
    T.StructField("high", _D),
    T.StructField("low", _D),
    T.StructField("close", _D),
    T.StructField("shares_traded", _D),
    T.StructField("turnover", _D),
    T.StructField("loaded_at", T.TimestampType()),
])

FEED_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", _D),
    T.StructField("high", _D),
    T.StructField("low", _D),
    T.StructField("close", _D),
    T.StructField("volume", _D),
])

QUOTE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

QUOTE_LOG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trading_date", T.StringType()),
    T.StructField("close", _D),
    T.StructField("prev_close", _D),
    T.StructField("day_low", _D),
    T.StructField("day_high", _D),
    T.StructField("change", _D),
    T.StructField("day_range", _D),
    T.StructField("change_in_index", _D),
    T.StructField("change_percent", T.StringType()),
])

LINEAR_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(_D)),
    T.StructField("intercept", _D),
    T.StructField("train_rows", T.IntegerType()),
    T.StructField("train_end", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
])

PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("prediction_date", T.DateType()),
    T.StructField("predicted_close", _D),
    T.StructField("model_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
])

SALES_LOG = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity_sold", _D),
    T.StructField("revenue", _D),
])

TABLES = {
    "price_bars": PRICE_BARS,
    "feed_bars": FEED_BARS,
    "quote_pages": QUOTE_PAGES,
    "quote_log": QUOTE_LOG,
    "linear_models": LINEAR_MODELS,
    "predictions": PREDICTIONS,
    "products": PRODUCTS,
    "sales_log": SALES_LOG,
}

BAR_COLUMNS = [f.name for f in PRICE_BARS.fields]
