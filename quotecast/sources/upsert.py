"""Keyed upserts into stored Parquet tables.

A table is stored in partitions of (hash bucket of the symbol, time period
of the key's date), both functions of the key, so every version of a key
lands in the same partition.  An upsert reads only the partitions its
incoming rows touch, merges them with the incoming rows (the greatest
``order_by`` wins per key), checkpoints the merge because it reads the path
it replaces, and rewrites those partitions with dynamic partition overwrite.
A daily load touches the current period of each bucket, not the whole
history.  Upserting the same rows again changes nothing, so a retried
micro-batch or a rerun job is harmless.

The bucket count and the period grain are parameters: size them so that
one partition holds a few hundred megabytes at the data's scale (for
example 256 buckets by month on a large cluster).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.numeric import utc_date
from quotecast.operators.dedup import latest_per_key
from quotecast.sources.sinks import clear_partition, path_exists, read_stored, write_partitions

DEFAULT_BUCKETS = 16
DEFAULT_GRAIN = "year"
BUCKET = "bucket"
PERIOD = "period"


def bucket_of(col: str, n: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")


def period_of(df: DataFrame, col: str, grain: str = DEFAULT_GRAIN) -> Column:
    """First day of the year or month of a date or (UTC) timestamp column."""
    kind = df.schema[col].dataType
    day = utc_date(col) if isinstance(kind, (T.TimestampType, T.TimestampNTZType)) else F.col(col)
    return F.trunc(day, grain)


def _partitions(df: DataFrame, bucket_col: str, buckets: int, period_col: str | None,
                grain: str) -> dict[str, Column]:
    parts = {BUCKET: bucket_of(bucket_col, buckets)}
    if period_col:
        parts[PERIOD] = period_of(df, period_col, grain)
    return parts


def _keep_layout(spark: SparkSession, path: str, layout: tuple) -> None:
    """Store how a table is partitioned beside it, or refuse another way: a key
    would land in a second partition and appear twice."""
    kept = path.rstrip("/") + "_layout"
    if not path_exists(spark, kept):
        columns = "bucket_col string, buckets int, period_col string, grain string"
        spark.createDataFrame([layout], columns).coalesce(1).write.parquet(kept)
    elif (found := tuple(spark.read.parquet(kept).first())) != layout:
        raise ValueError(f"{path} is partitioned by {found}, not {layout}")


def upsert(spark: SparkSession, path: str, incoming: DataFrame, keys: list[str],
           order_by: list[str], bucket_col: str = "symbol", buckets: int = DEFAULT_BUCKETS,
           period_col: str | None = None, grain: str = DEFAULT_GRAIN,
           delete_keys: DataFrame | None = None, skip_unchanged: bool = True,
           materialise: bool = True, unique: bool = False) -> None:
    """Merge ``incoming`` into the table at ``path``.

    ``period_col`` (a key column holding a date or timestamp) adds the time
    period to the partitioning.  ``delete_keys`` (rows of ``keys``) first
    removes stored rows with those keys, so recomputed rows replace them
    outright and keys that no longer qualify disappear.  ``skip_unchanged``
    drops incoming rows already stored as they are; turn it off for rows
    that carry a fresh stamp (a fit time, a batch number) and so never match.
    ``materialise`` checkpoints the incoming rows once, since they are read
    several times; turn it off when they are already a cheap read of
    checkpointed rows.  ``unique`` says that the incoming rows hold each key
    once, so that the first rows of a table are stored without a reduction.
    """
    columns = incoming.columns
    exists = path_exists(spark, path)
    _keep_layout(spark, path, (bucket_col, buckets, period_col, grain if period_col else None))
    parts = _partitions(incoming, bucket_col, buckets, period_col, grain)
    part_cols = list(parts)
    incoming = incoming.withColumns(parts)
    if not exists:
        first = incoming if unique else latest_per_key(incoming, part_cols + keys, order_by)
        if materialise or not unique:
            first = first.checkpoint()
        if not first.isEmpty():
            write_partitions(first, path, part_cols)
        return
    if materialise:
        incoming = incoming.checkpoint()
    if incoming.isEmpty() and (delete_keys is None or delete_keys.isEmpty()):
        return
    if delete_keys is None and skip_unchanged:
        # Rows already stored exactly as they are change nothing; dropping
        # them first makes a rerun with the same loads read but not write,
        # and narrows the rewrite to partitions that really change.
        stored = (read_stored(spark, path)
                  .join(incoming.select(*part_cols).distinct(), part_cols, "left_semi")
                  .select(*columns, *part_cols))
        incoming = incoming.subtract(stored).checkpoint()
        if incoming.isEmpty():
            return
    touched = incoming.select(*part_cols)
    if delete_keys is not None:
        touched = touched.unionByName(delete_keys.select(
            *[c.alias(n) for n, c in _partitions(delete_keys, bucket_col, buckets,
                                                  period_col, grain).items()]))
    stored = read_stored(spark, path).join(touched.distinct(), part_cols, "left_semi")
    if delete_keys is not None:
        stored = stored.join(delete_keys.select(*keys).distinct(), keys, "left_anti")
    combined = stored.select(*columns, *part_cols).unionByName(incoming)
    merged = latest_per_key(combined, part_cols + keys, order_by).checkpoint()
    write_partitions(merged, path, part_cols)
    if delete_keys is not None:
        filled = merged.select(*part_cols).distinct()
        for gone in touched.distinct().join(filled, part_cols, "left_anti").collect():
            clear_partition(merged, path, gone.asDict())
