"""Histories and prediction runs taken over from CSV files, written here by hand."""

from __future__ import annotations

import datetime as dt
import os

from quotecast.plans.csv_history import load_csv_history
from quotecast.plans.run_archive import audit_run_archive
from quotecast.sources.schemas import PRICE_BARS

D = dt.date(2024, 3, 4)


def _write(root: str, name: str, text: str) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_broken_lines_are_reported_and_set_aside(spark, table_root, out_root):
    header = " Trading Date ,Open, High,Low ,Close,Shares Traded,Turnover (₹ Cr)\n"
    _write(table_root, "symbol=007/a.csv", header + "2024-03-04,1.5,2,1,1.25,100,3\n2024-03-05,,2,1,1.25,,3\n")
    _write(table_root, "symbol=007/b.csv", header + "2024-03-04,1.5,2,1,1.25,100\n2024-03-04,1,2,3,4,5,6,7\n")
    _write(table_root, "symbol=%5EX/a.csv", header + "2024-03-04,n/a,2,1,1.25,100,3\nnever,1,2,1,1.25,100,3\n")
    rows = load_csv_history(spark, table_root, out_root).collect()
    sound = ("007", D, 1.5, 2.0, 1.0, 1.25, 100.0, 3.0, None)
    assert [tuple(row) for row in rows if row.problem is None and row.open] == [sound]
    assert sorted((row.symbol, row.problem or "") for row in rows) == [
        ("007", ""), ("007", ""), ("007", "field_count"), ("007", "field_count"), ("^X", "bad_value"), ("^X", "bad_value")]
    assert all(row[1:8] == (None,) * 7 for row in rows if row.problem)
    aside = spark.read.parquet(os.path.join(out_root, "csv_history_broken")).where("problem = 'bad_value'").collect()
    assert {row.line for row in aside} == {"2024-03-04,n/a,2,1,1.25,100,3", "never,1,2,1,1.25,100,3"}
    assert all(row.file.endswith("a.csv") for row in aside)


def test_restated_errors_in_an_archive(spark, table_root, out_root):
    header = "Symbol,Prediction Date,Predicted Close"
    _write(table_root, "prediction_20240304/part-0.csv", f"{header}\nS,2024-03-04,10\nT,2024-03-04,10\nU,2024-03-04,\n")
    _write(table_root, "prediction_20240304/Estimations.csv/part-0.csv",
           f"{header},RMSE\nS,2024-03-04,10,2\nT,2024-03-04,10,1\nU,2024-03-04,,\n")
    _write(table_root, "prediction_20240305/part-0.csv", f"{header}\nS,2024-03-05,11\n")
    stamp = lambda hour: dt.datetime(2024, 3, 4, hour, tzinfo=dt.timezone.utc)
    bar = lambda symbol, close, hour: (symbol, D, 1.0, 1.0, 1.0, close, 1.0, 1.0, stamp(hour))
    bars = spark.createDataFrame([bar("S", 12.0, 1), bar("S", 13.0, 2), bar("T", 9.0, 1), bar("U", 9.0, 1)], PRICE_BARS)
    found = audit_run_archive(spark, table_root, bars, out_root).collect()
    assert sorted((row.symbol, row.run_date.day, row.recorded_error, row.current_error, row.restated) for row in found) == [
        ("S", 4, 2.0, 3.0, True), ("S", 5, None, None, False), ("T", 4, 1.0, 1.0, False), ("U", 4, None, None, False)]
