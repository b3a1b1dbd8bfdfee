"""Sales reports on invented rows (null cases included), and the storage
laws of the jobs: run partitions, upserts and empty evaluations."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import write_tables
from quotecast.plans import predictions, sales
from quotecast.sources.schemas import PRICE_BARS
from quotecast.sources.sinks import write_run_partition
from quotecast.sources.upsert import upsert

D = dt.date
UTC = dt.timezone.utc

# Made-up sales and products: a repeated sale, a repeated product row, two
# ids sharing a name and a sale without a product id.
SALES = [(D(2023, 1, 10), 100, 2.0, 20.0), (D(2023, 1, 10), 100, 2.0, 20.0),
         (D(2024, 1, 5), 200, 5.0, 40.0), (D(2024, 2, 1), 300, 1.0, 15.0),
         (D(2024, 2, 2), None, 3.0, 9.0)]
PRODUCTS = [(100, "bolt"), (100, "bolt"), (200, "nut"), (300, "nut")]


@pytest.fixture()
def sales_root(table_root):
    return write_tables(table_root, {"sales_log": SALES, "products": PRODUCTS})


def test_sales_reports(spark, sales_root):
    r = sales_root
    kept = sales.exclude_products(spark, r).collect()
    assert sorted((x.product_id or 0) for x in kept) == [0, 300]
    assert {x.product_id: x.revenue for x in sales.revenue_by_product(spark, r).collect()} == {
        100: 40.0, 200: 40.0, 300: 15.0}
    top = sales.top_revenue_product(spark, r).collect()
    assert [(t.product_id, t.revenue) for t in top] == [(100, 40.0)]
    assert sales.max_product_quantity(spark, r).collect()[0].max_quantity == 5.0
    assert {x.month: x.quantity for x in sales.quantity_by_year_month(spark, r).collect()} == {
        D(2023, 1, 1): 4.0, D(2024, 1, 1): 5.0, D(2024, 2, 1): 4.0}
    assert {x.month_of_year: x.quantity for x in sales.quantity_by_month_of_year(spark, r).collect()} == {
        1: 9.0, 2: 4.0}
    assert sales.sales_with_product_names(spark, r).count() == 6
    assert sales.distinct_sales_product_rows(spark, r).count() == 3
    assert {x.product_name: x.revenue for x in sales.revenue_by_product_name(spark, r).collect()} == {
        "bolt": 80.0, "nut": 55.0}
    counts = sales.join_row_counts(spark, r).collect()[0]
    assert (counts.sales_rows, counts.product_rows, counts.joined_rows,
            counts.distinct_joined_rows) == (2, 2, 4, 1)


def test_all_null_revenue_sums_to_zero(spark, table_root):
    root = write_tables(table_root, {"sales_log": [(D(2024, 1, 1), 7, None, None)],
                                     "products": [(7, None)]})
    assert sales.revenue_by_product(spark, root).collect()[0].revenue == 0.0
    assert sales.revenue_by_product_name(spark, root).count() == 0
    orphan = sales.sales_orphan_products(spark, root).collect()
    assert orphan == []


def test_rerun_replaces_only_its_own_run(spark, out_root):
    path = os.path.join(out_root, "runs")
    day1 = spark.createDataFrame([(D(2024, 1, 1), "a", 1.0)], "run_date date, symbol string, v double")
    day2 = spark.createDataFrame([(D(2024, 1, 2), "a", 2.0)], "run_date date, symbol string, v double")
    write_run_partition(day1, path)
    write_run_partition(day2, path)
    write_run_partition(day1.withColumn("v", day1.v + 10), path)
    got = {r.run_date: r.v for r in spark.read.parquet(path).collect()}
    assert got == {D(2024, 1, 1): 11.0, D(2024, 1, 2): 2.0}


def _loads(spark, rows):
    return spark.createDataFrame(rows, PRICE_BARS)


def test_upsert_is_idempotent_and_order_free(spark, out_root):
    t = [dt.datetime(2024, 1, 1, h, tzinfo=UTC) for h in range(3)]
    rows = [("a", D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, t[0]),
            ("a", D(2024, 1, 1), 2.0, 2.0, 2.0, 2.0, 0.0, 0.0, t[2]),
            ("b", D(2024, 1, 1), 3.0, 3.0, 3.0, 3.0, 0.0, 0.0, t[1]),
            ("a", D(2024, 1, 2), None, None, None, float("nan"), None, None, t[1])]
    keys = ["symbol", "trading_date"]
    once, parts = os.path.join(out_root, "once"), os.path.join(out_root, "parts")
    upsert(spark, once, _loads(spark, rows), keys, ["loaded_at"])
    for chunk in ([rows[1]], [rows[3], rows[0]], [rows[2]], rows):
        upsert(spark, parts, _loads(spark, chunk), keys, ["loaded_at"])
    cols = [c for c in PRICE_BARS.fieldNames()]
    a = sorted(str(tuple(r)) for r in spark.read.parquet(once).select(*cols).collect())
    b = sorted(str(tuple(r)) for r in spark.read.parquet(parts).select(*cols).collect())
    assert a == b and len(a) == 3
    assert {r.close for r in spark.read.parquet(once).where("symbol = 'a'").collect()} >= {2.0}


def test_evaluation_without_actual_is_empty(spark, table_root, out_root):
    t = dt.datetime(2024, 3, 4, 18, tzinfo=UTC)
    bars = [("S", D(2024, 3, 4), 1.0, 1.0, 1.0, 102.0, 0.0, 0.0, t),
            ("S", D(2024, 3, 5), 1.0, 1.0, 1.0, 99.0, 0.0, 0.0, t)]
    preds = [(1, D(2024, 3, 2), "S", D(2024, 3, 2), 100.0, None, t)]
    root = write_tables(table_root, {"price_bars": bars, "predictions": preds})
    assert predictions.evaluate_predictions(spark, root, "2024-03-02", out_root=out_root).count() == 0
    preds += [(2, D(2024, 3, 4), "S", D(2024, 3, 4), 105.0, None, t),
              (3, D(2024, 3, 5), "S", D(2024, 3, 5), 95.0, None, t)]
    root = write_tables(table_root, {"predictions": preds})
    errors = [r.abs_error for r in predictions.evaluation_backfill(spark, root, store=False).collect()]
    assert sorted(errors) == [3.0, 4.0]


def test_changed_runs_only_are_rewritten(spark, out_root):
    from quotecast.sources.sinks import write_changed_partitions

    path = os.path.join(out_root, "evals")
    schema = "run_date date, symbol string, err double"
    first = spark.createDataFrame([(D(2024, 1, 1), "a", 1.0), (D(2024, 1, 2), "a", 2.0),
                                   (D(2024, 1, 2), "b", None)], schema)
    write_changed_partitions(first, path, ["run_date"])
    untouched = os.path.join(path, "run_date=2024-01-01")
    before = sorted(os.listdir(untouched))
    second = spark.createDataFrame([(D(2024, 1, 1), "a", 1.0), (D(2024, 1, 2), "a", 2.5),
                                    (D(2024, 1, 2), "b", None)], schema)
    write_changed_partitions(second, path, ["run_date"])
    assert sorted(os.listdir(untouched)) == before
    got = sorted((r.run_date, r.symbol, r.err) for r in spark.read.parquet(path).collect())
    assert got == [(D(2024, 1, 1), "a", 1.0), (D(2024, 1, 2), "a", 2.5), (D(2024, 1, 2), "b", None)]


def test_upsert_rewrites_only_touched_periods(spark, out_root):
    t = dt.datetime(2025, 6, 1, tzinfo=UTC)
    path = os.path.join(out_root, "history")
    old = [("a", D(2024, 5, 2), 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, t)]
    new = [("a", D(2025, 5, 2), 2.0, 2.0, 2.0, 2.0, 0.0, 0.0, t)]
    keys = ["symbol", "trading_date"]
    upsert(spark, path, _loads(spark, old + new), keys, ["loaded_at"], period_col="trading_date")
    buckets = [d for d in os.listdir(path) if d.startswith("bucket=")]
    year_2024 = os.path.join(path, buckets[0], "period=2024-01-01")
    before = sorted(os.listdir(year_2024))
    later = [("a", D(2025, 5, 2), 3.0, 3.0, 3.0, 3.0, 0.0, 0.0, t + dt.timedelta(days=1))]
    upsert(spark, path, _loads(spark, later), keys, ["loaded_at"], period_col="trading_date")
    assert sorted(os.listdir(year_2024)) == before
    got = sorted((r.trading_date, r.close) for r in spark.read.parquet(path).collect())
    assert got == [(D(2024, 5, 2), 1.0), (D(2025, 5, 2), 3.0)]


def test_years_of_runs_share_few_files(spark, out_root):
    """A backfill of a run a day writes tens of files; one day can still be replaced alone."""
    from quotecast.sources.sinks import replace_runs

    runs = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(1400)]
    values = lambda days, value: spark.createDataFrame([(day, value) for day in days], "run_date date, v int")
    assert replace_runs(values(runs, 1), out_root, runs).count() == 1400
    files = [name for _, _, names in os.walk(out_root) for name in names if name.endswith(".parquet")]
    assert len(files) < 50
    assert [row.v for row in replace_runs(values(runs[7:8], 2), out_root, runs[7:8]).collect()] == [2]
    assert replace_runs(values([], 0), out_root, runs[9:11]).count() == 0
    stored = {row.run_date: row.v for row in spark.read.parquet(out_root).collect()}
    assert stored == {day: 2 if day == runs[7] else 1 for day in runs if day not in runs[9:11]}
