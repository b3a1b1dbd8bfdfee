"""Least squares with intercept, one model per group, as Spark aggregates.

A fit needs only the group's means and population covariances, which Spark
computes with partial aggregation (``avg`` and ``covar_pop`` merge
numerically stable running moments).  What reaches Python is one small row
per group (or per window position); the k-by-k system is solved there with
NumPy, vectorised over the rows of each Arrow batch.

The solve standardises the covariance matrix to correlations and applies a
pseudo-inverse with a relative cut-off, so exactly or nearly collinear
features (close, previous close and their change) give the minimum-norm
solution instead of failing; a feature without variance gets coefficient 0.
Predictions are then intercept + coefficients . features, computed on the
JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.numeric import dot

RCOND = 1e-10


def _mx(i: int) -> str:
    return f"__m{i}"


def _cxx(i: int, j: int) -> str:
    return f"__c{i}_{j}"


def _cxy(i: int) -> str:
    return f"__cy{i}"


def moment_columns(features: list[str], label: str, where: Column | None = None) -> list[Column]:
    """Aggregate expressions for n, the means and the population covariances.

    With ``where``, only rows meeting the condition enter the moments, so the
    same aggregation can compute other per-group values over all rows.
    """
    def pick(c: str) -> Column:
        return F.col(c) if where is None else F.when(where, F.col(c))

    k = len(features)
    x = [pick(f) for f in features]
    y = pick(label)
    cols = [F.count(F.lit(1) if where is None else F.when(where, F.lit(1))).alias("__n"),
            F.avg(y).alias("__my")]
    cols += [F.avg(x[i]).alias(_mx(i)) for i in range(k)]
    cols += [F.covar_pop(x[i], x[j]).alias(_cxx(i, j)) for i in range(k) for j in range(i, k)]
    cols += [F.covar_pop(x[i], y).alias(_cxy(i)) for i in range(k)]
    return cols


def moment_names(k: int) -> list[str]:
    return (["__n", "__my"] + [_mx(i) for i in range(k)]
            + [_cxx(i, j) for i in range(k) for j in range(i, k)] + [_cxy(i) for i in range(k)])


def solve_moments(pdf: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts (m,) and coefficients (m, k) from a frame of moment rows."""
    cov = np.zeros((len(pdf), k, k))
    for i in range(k):
        for j in range(i, k):
            v = pdf[_cxx(i, j)].to_numpy(dtype=float)
            cov[:, i, j] = v
            cov[:, j, i] = v
    cxy = np.stack([pdf[_cxy(i)].to_numpy(dtype=float) for i in range(k)], axis=1)
    mx = np.stack([pdf[_mx(i)].to_numpy(dtype=float) for i in range(k)], axis=1)
    my = pdf["__my"].to_numpy(dtype=float)
    cov = np.nan_to_num(cov, nan=0.0)
    cxy = np.nan_to_num(cxy, nan=0.0)
    sd = np.sqrt(np.clip(np.einsum("mii->mi", cov), 0.0, None))
    dead = sd <= 1e-12 * np.maximum(1.0, np.abs(mx))
    scale = np.where(dead, 1.0, sd)
    corr = cov / (scale[:, :, None] * scale[:, None, :])
    corr = np.where(dead[:, :, None] | dead[:, None, :], 0.0, corr)
    rhs = np.where(dead, 0.0, cxy / scale)
    beta_std = np.einsum("mij,mj->mi", np.linalg.pinv(corr, rcond=RCOND), rhs)
    beta = beta_std / scale
    intercept = my - np.einsum("mi,mi->m", beta, mx)
    return intercept, beta


def fit_grouped_ols(df: DataFrame, group_cols: list[str], features: list[str], label: str,
                    min_rows: int = 1, where: Column | None = None,
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Fit label ~ features per group; one row per group with >= min_rows
    training rows.

    Training rows are all rows, or those meeting ``where``; they must have
    every feature and the label present.  ``extra`` names further aggregate
    expressions over all of the group's rows, computed in the same pass and
    carried to the output.  Output: group columns, the extra columns,
    train_rows (int), intercept, coefficients, feature_names.
    """
    extra = extra or {}
    aggs = moment_columns(features, label, where) + [e.alias(n) for n, e in extra.items()]
    moments = df.groupBy(*group_cols).agg(*aggs).where(F.col("__n") >= min_rows)
    return fit_moments(moments, list(group_cols) + list(extra), features)


def fit_moments(moments: DataFrame, passthrough: list[str], features: list[str]) -> DataFrame:
    """One model for every row of moments (see ``moment_columns``), beside the columns
    to pass through: train_rows (int), intercept, coefficients, feature_names."""
    k = len(features)
    fields = {f.name: f for f in moments.schema.fields}
    out_schema = T.StructType([fields[c] for c in passthrough] + [
        T.StructField("train_rows", T.IntegerType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    ])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            intercept, beta = solve_moments(pdf, k)
            out = pdf[passthrough].copy()
            out["train_rows"] = pdf["__n"].astype("int32")
            out["intercept"] = intercept
            out["coefficients"] = [list(map(float, b)) for b in beta]
            yield out

    fitted = moments.mapInPandas(solve, out_schema)
    return fitted.withColumn("feature_names", F.array(*[F.lit(f) for f in features]))


def linear_score(intercept: str | Column, coefficients: str | Column,
                 values: Column) -> Column:
    """intercept + coefficients . values; null if the arrays differ in length
    or the intercept is null."""
    icol = F.col(intercept) if isinstance(intercept, str) else intercept
    ccol = F.col(coefficients) if isinstance(coefficients, str) else coefficients
    return F.when(F.size(ccol) == F.size(values), icol + dot(ccol, values))


def trailing_moments(df: DataFrame, features: list[str], label: str, n: int,
                     key: str = "symbol", order: str = "trading_date") -> DataFrame:
    """Add the moments of the ``n`` rows before each row of a key's ordered
    series: __n (rows with every value present), means and population
    covariances, under the names ``solve_moments`` reads.

    The series is cut into blocks of ``n`` rows.  Within a block, values are
    centred on a fixed reference (the last complete row of the block before)
    and summed with running sums; a frame of ``n`` rows spans at most two
    blocks, so its sums are a block's running sum plus the tail of the block
    before, re-centred on the current block's reference with exact algebra.
    The cost per row does not grow with ``n``, rounding never accumulates
    over more than a block, and the references depend on earlier rows only,
    so a later bar cannot change an earlier fit even in the last bit.
    """
    k = len(features)
    names = list(features) + [label]
    # After numbering the rows, every window orders by (block, date) within
    # the key: the same order as by date, and the one the per-block windows
    # need, so the series is sorted once more and not once per window.
    w_ord = Window.partitionBy(key).orderBy("__blk", order)
    w_blk = Window.partitionBy(key, "__blk").orderBy(order)
    w_blk_run = w_blk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_blk_all = w_blk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    ok = F.lit(True)
    for c in names:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    rn = F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    staged = df.withColumn("__ok", ok).withColumn("__blk", F.floor(rn / F.lit(n)))
    present = {i: F.when(F.col("__ok"), F.col(c)) for i, c in enumerate(names)}
    staged = staged.withColumns(
        {f"__last{i}": F.last(v, ignorenulls=True).over(w_blk_all) for i, v in present.items()}
        | {f"__first{i}": F.first(v, ignorenulls=True).over(w_blk_all) for i, v in present.items()})
    # Reference of a block: the last complete row of the block before (n rows
    # back is always in the block before); the block's own first complete row
    # for the first block or after a block without complete rows.
    staged = staged.withColumns({
        f"__s{i}": F.coalesce(F.lag(f"__last{i}", n).over(w_ord), F.col(f"__first{i}"), F.lit(0.0))
        for i in range(k + 1)})

    centred = [F.when(F.col("__ok"), F.col(c) - F.col(f"__s{i}")) for i, c in enumerate(names)]
    terms = {"": F.when(F.col("__ok"), 1).otherwise(0)}
    for i in range(k + 1):
        terms[f"{i}"] = F.coalesce(centred[i], F.lit(0.0))
        for j in range(i, k + 1):
            terms[f"{i}_{j}"] = F.coalesce(centred[i] * centred[j], F.lit(0.0))
    # Per row: the block's running sum up to it, and the block's sum from it
    # to the block's end.
    staged = staged.withColumns(
        {f"__r{t}": F.sum(e).over(w_blk_run) for t, e in terms.items()}
        | {f"__u{t}": F.sum(e).over(w_blk_all) - F.sum(e).over(w_blk_run) + e
           for t, e in terms.items()})

    def lag(c: str, back: int) -> Column:
        return F.lag(c, back).over(w_ord)

    # The frame of row t is rows t-n .. t-1.  Its part in the block of t-1 is
    # that block's running sum at t-1 (a frame never starts inside the block
    # of t-1 after its first row); its part in the block before, if any, is
    # that block's sum from t-n to its end.
    staged = staged.withColumns(
        {"__two": F.coalesce(lag("__blk", n) != lag("__blk", 1), F.lit(False))}
        | {f"__sb{i}": lag(f"__s{i}", 1) for i in range(k + 1)}
        | {f"__sa{i}": lag(f"__s{i}", n) for i in range(k + 1)}
        | {f"__pb{t}": F.coalesce(lag(f"__r{t}", 1), F.lit(0)) for t in terms}
        | {f"__pa{t}": F.when(F.col("__two"), lag(f"__u{t}", n)).otherwise(F.lit(0))
           for t in terms})

    def zero(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0))

    # Re-centre the earlier block's part on the later block's reference.
    delta = {i: zero(F.col(f"__sa{i}") - F.col(f"__sb{i}")) for i in range(k + 1)}
    frame = {"": F.col("__pa") + F.col("__pb")}
    for i in range(k + 1):
        frame[f"{i}"] = F.col(f"__pa{i}") + F.col("__pa") * delta[i] + F.col(f"__pb{i}")
        for j in range(i, k + 1):
            moved = (F.col(f"__pa{i}_{j}") + delta[j] * F.col(f"__pa{i}")
                     + delta[i] * F.col(f"__pa{j}") + F.col("__pa") * delta[i] * delta[j])
            frame[f"{i}_{j}"] = moved + F.col(f"__pb{i}_{j}")
    staged = staged.withColumns({f"__f{t}": e for t, e in frame.items()})

    cnt = F.col("__f")
    mean = {i: F.try_divide(F.col(f"__f{i}"), cnt) for i in range(k + 1)}

    def cov(i: int, j: int) -> Column:
        return F.try_divide(F.col(f"__f{i}_{j}"), cnt) - mean[i] * mean[j]

    out = {"__n": cnt, "__my": mean[k] + F.col(f"__sb{k}")}
    out.update({_mx(i): mean[i] + F.col(f"__sb{i}") for i in range(k)})
    out.update({_cxx(i, j): cov(i, j) for i in range(k) for j in range(i, k)})
    out.update({_cxy(i): cov(i, k) for i in range(k)})
    staged = staged.withColumns(out)
    # The frame sums of centred values stay available (e.g. as a scale for
    # deciding that a variance is rounding noise).
    return staged.select(*df.columns, *out.keys(), *[f"__f{t}" for t in terms])


def rolling_ols(df: DataFrame, features: list[str], label: str, n: int,
                min_rows: int) -> DataFrame:
    """Fit label ~ features on the ``n`` rows before each row of a symbol's
    series and predict the row itself.

    Adds train_rows (int) and prediction (null when fewer than ``min_rows``
    rows are in the frame).
    """
    k = len(features)
    staged = trailing_moments(df, features, label, n)
    keep = df.columns
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField("train_rows", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
    ])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            n = pdf["__n"].to_numpy(dtype=float)
            ok = n >= min_rows
            pred = np.full(len(pdf), np.nan)
            if ok.any():
                sub = pdf[ok]
                intercept, beta = solve_moments(sub, k)
                x = np.stack([sub[f].to_numpy(dtype=float) for f in features], axis=1)
                pred[ok] = intercept + np.einsum("mi,mi->m", beta, x)
            out = pdf[keep].copy()
            out["train_rows"] = pdf["__n"].astype("int32")
            out["prediction"] = pd.Series(pred, index=pdf.index).where(ok, None)
            yield out

    return staged.mapInPandas(solve, out_schema)
