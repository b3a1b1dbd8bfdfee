"""Plan shape: keyed jobs spread over symbols, stay on the JVM and read only
the columns they use."""

from __future__ import annotations

import os

from conftest import data_dir
from quotecast.plans import forecasting, predictions, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_keyed_and_jvm_only(spark):
    plan = _plan(forecasting.bar_features(spark, os.path.join(data_dir(), "sf0.01")))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_forecast_plan_reduces_loads_before_the_symbol_shuffle(spark):
    df = forecasting.forecast_last_session(spark, os.path.join(data_dir(), "sf0.01"), store=False)
    plan = _plan(df)
    # One shuffle on (symbol, trading_date) after partial aggregation, one on
    # symbol for the windows and the per-symbol fit; nothing else.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in plan
    assert "partial_max" in plan


def test_repeated_loads_combine_before_every_shuffle(spark):
    from quotecast.plans import ingest

    root = os.path.join(data_dir(), "sf0.01")
    for df in [ingest.ingest_feed_snapshots(spark, root, store=False),
               forecasting.bar_features(spark, root),
               predictions.pending_evaluations(spark, root)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.rfind("Exchange hashpartitioning")
        # Plans print top-down: the line below the deepest (first) shuffle is a
        # partial aggregate.
        assert "partial_" in plan[first_exchange:].split("\n")[1] or "Aggregate" in plan[first_exchange:].split("\n")[1]


def test_scans_read_only_needed_columns(spark):
    root = os.path.join(data_dir(), "sf0.01")
    plan = _plan(forecasting.walk_forward_one_feature(spark, root))
    assert "shares_traded" not in plan and "turnover" not in plan
    plan = _plan(sales.revenue_by_product_name(spark, root))
    assert "quantity_sold" not in plan


def test_run_filter_reaches_the_scan(spark):
    root = os.path.join(data_dir(), "sf0.01")
    plan = _plan(predictions.prediction_run(spark, root, "2026-06-01"))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2026-06-01)" in plan
