"""Taking over an archive of prediction runs kept as dated CSV folders.

A run lies in ``prediction_yyyyMMdd``, and what was later found about it in the
folder ``Estimations.csv`` inside.  Its date is only in the folder's name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecast.operators.dedup import current_bars
from quotecast.sources.sinks import QUARTER, any_match, read_stored, with_quarter, write_partitions
from quotecast.sources.tables import read_csv, snake_case_columns, trim_column_names

RUN = "Symbol string, `Prediction Date` date, `Predicted Close` double"


def read_run_folders(spark: SparkSession, path: str, inside: str = "", schema: str = RUN) -> DataFrame:
    """All dated runs below ``path``, or what lies in the folder ``inside`` of each,
    with ``run_date`` and lower-case column names."""
    # The nested folder's name ends like a file's.
    files = os.path.join(path, "prediction_" + "[0-9]" * 8, inside, "part-*.csv")
    if any_match(spark, files):
        day = F.regexp_extract(F.col("_metadata.file_path"), r"/prediction_(\d{8})/", 1)
        rows = read_csv(spark, files, StructType.fromDDL(schema)).select("*", F.to_date(day, "yyyyMMdd").alias("run_date"))
    else:
        rows = spark.createDataFrame([], schema + ", run_date date")
    return snake_case_columns(trim_column_names(rows))


def audit_run_archive(spark: SparkSession, path: str, bars: DataFrame, out_root: str) -> DataFrame:
    """Load an archive into a typed table and find recorded errors that no longer hold.

    ``recorded_error`` is the error written down beside a run, ``current_error`` the
    same against the bar loaded last; ``restated`` says whether they differ.  Both are
    null for predictions without a bar.
    """
    key = ["symbol", "run_date"]
    recorded = read_run_folders(spark, path, "Estimations.csv", RUN + ", RMSE double")
    runs = read_run_folders(spark, path).join(
        recorded.select(*key, F.col("rmse").alias("recorded_error")), key, "left")
    table = os.path.join(out_root, "archived_runs")
    write_partitions(with_quarter(runs), table, [QUARTER])
    stored = read_stored(spark, table, runs.schema)
    actual = current_bars(bars).select("symbol", F.col("trading_date").alias("prediction_date"), "close")
    current = F.abs(F.col("predicted_close") - F.col("close"))
    return stored.join(actual, ["symbol", "prediction_date"], "left").select(
        *key, "prediction_date", "predicted_close", "recorded_error", current.alias("current_error"),
        (~F.col("recorded_error").eqNullSafe(current)).alias("restated"))
