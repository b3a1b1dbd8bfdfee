"""Model folders written by MLlib, read into the model table.

A legacy job that fitted one ``LinearRegression`` and saved it with MLlib keeps
a model folder without feature names.  ``read_mllib_linear_model`` turns
such a folder into one row of the model table (symbol, feature names,
coefficients, intercept), so the scoring jobs can use it next to the models
this package fits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quotecast.sources.schemas import LINEAR_MODELS

# Feature order of the legacy six-feature same-session model.
LEGACY_FEATURES = ["open", "high", "low", "close", "prev_close", "change"]


def read_mllib_linear_model(spark: SparkSession, path: str, symbol: str, model_id: int,
                            feature_names: list[str] | None = None,
                            trained_at: _dt.datetime | None = None,
                            train_end: _dt.date | None = None,
                            horizon: int = 0) -> DataFrame:
    """One model-table row from a saved MLlib ``LinearRegressionModel``.

    The folder does not record feature names, so they are given (by default
    the legacy six features, in its order); their number must match the
    model's.
    """
    from pyspark.ml.regression import LinearRegressionModel

    model = LinearRegressionModel.load(path)
    names = list(feature_names or LEGACY_FEATURES)
    coefficients = [float(c) for c in model.coefficients.toArray()]
    if len(coefficients) != len(names):
        raise ValueError(f"model has {len(coefficients)} coefficients for {len(names)} feature names")
    stamp = trained_at or _dt.datetime.now(_dt.timezone.utc)
    row = (int(model_id), symbol, stamp, names, coefficients, float(model.intercept),
           None, train_end, int(horizon))
    return spark.createDataFrame([row], LINEAR_MODELS)
