"""Readers and helpers for files kept outside the landed tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quotecast.sources.tables import read_bar_history_csv, snake_case_columns, trim_column_names

# Made-up bar history in the legacy CSV layout (padded header names,
# newest first, a rupee sign in one header).
CSV = """Trading Date ,Open ,High ,Low ,Close ,Shares Traded ,Turnover (₹ Cr)
2024-03-05,101.5,103.0,100.0,102.25,1200.0,12.5
2024-03-04,100.0,102.0,99.5,101.0,1000.0,10.0
"""


def test_csv_bar_history_reads_into_canonical_bars(spark, table_root):
    path = os.path.join(table_root, "history.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV)
    bars = read_bar_history_csv(spark, path, symbol="IDX").orderBy("trading_date").collect()
    assert [b.trading_date for b in bars] == [dt.date(2024, 3, 4), dt.date(2024, 3, 5)]
    assert bars[1].close == 102.25 and bars[1].turnover == 12.5 and bars[0].symbol == "IDX"


def test_prediction_run_csv_round_trip(spark, out_root):
    from pyspark.sql import types as T

    from quotecast.sources.sinks import write_csv
    from quotecast.sources.tables import read_csv

    schema = T.StructType([T.StructField("run_date", T.DateType()),
                           T.StructField("prediction_date", T.DateType()),
                           T.StructField("predicted_close", T.DoubleType())])
    rows = [(dt.date(2024, 3, 4), dt.date(2024, 3, 4), 26328.55),
            (dt.date(2024, 3, 5), dt.date(2024, 3, 5), None)]
    path = os.path.join(out_root, "runs_csv")
    write_csv(spark.createDataFrame(rows, schema), path, single_file=True, partition_cols=["run_date"])
    day = os.path.join(path, "run_date=2024-03-04")
    assert len([f for f in os.listdir(day) if f.endswith(".csv")]) == 1
    back = read_csv(spark, path, schema=T.StructType(schema.fields[1:])).collect()
    got = sorted((r.prediction_date, r.predicted_close, r.run_date) for r in back)
    assert got == [(dt.date(2024, 3, 4), 26328.55, dt.date(2024, 3, 4)),
                   (dt.date(2024, 3, 5), None, dt.date(2024, 3, 5))]


def test_mllib_model_folder_reads_into_the_model_table(spark, out_root):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from quotecast.sources.models import read_mllib_linear_model

    rows = [(0.0, 0.0, 5.0), (1.0, 0.0, 7.0), (0.0, 1.0, 2.0), (2.0, 1.0, 6.0), (3.0, 4.0, -1.0)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, label double")
    train = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)
    path = os.path.join(out_root, "mllib_model")
    LinearRegression().fit(train).write().overwrite().save(path)
    model = read_mllib_linear_model(spark, path, "IDX", 7, feature_names=["x1", "x2"]).collect()[0]
    assert model.feature_names == ["x1", "x2"] and model.model_id == 7
    assert model.intercept == pytest.approx(5.0, abs=1e-6)
    assert model.coefficients == pytest.approx([2.0, -3.0], abs=1e-6)


def test_column_name_helpers(spark):
    df = spark.createDataFrame([(1, 2)], ["  Prev Close ", "Turnover (₹ Cr)"])
    assert trim_column_names(df).columns == ["Prev Close", "Turnover (₹ Cr)"]
    assert snake_case_columns(df).columns == ["__prev_close_", "turnover_(₹_cr)"]
