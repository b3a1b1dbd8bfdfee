"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from quotecast import cli
from quotecast.plans import forecasting


def test_runner_writes_a_job_result(spark, out_root):
    root = os.path.join(data_dir(), "sf0.001")
    target = os.path.join(out_root, "features")
    cli.main(["bar_features", root, "--out", target])
    assert spark.read.parquet(target).count() == forecasting.bar_features(spark, root).count()


def test_runner_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
