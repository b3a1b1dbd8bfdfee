"""Writers: history snapshots, dated run partitions.

Every writer returns the path it wrote so that the caller can read the stored
table back; reading back cuts the lineage of a long job at the write.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Partition column of tables that hold one run a day.
QUARTER = "run_quarter"


def new_snapshot_path(root: str, name: str) -> str:
    """A path for a new snapshot of ``name``; never one that already exists."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(root, name, f"snapshot={stamp}-{uuid.uuid4().hex[:12]}")


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and return its path.

    A snapshot is never written over the table it was computed from, so a
    failed job leaves the previous snapshot intact.
    """
    path = new_snapshot_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    Rows are first clustered by the partition columns, so that a small output
    partition is one file; adaptive execution deals a large one out to several
    tasks, which write a file each.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_cols]).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
    return path


def write_run_partition(df: DataFrame, path: str, run_col: str = "run_date") -> str:
    """Write a dated run; a rerun of the same day replaces only that day."""
    return write_partitions(df, path, [run_col])


def clear_partition(df: DataFrame, path: str, values: dict[str, object]) -> None:
    """Leave the partition with these values without rows.

    Dynamic overwrite touches only partitions that have rows to write, so an
    emptied one is overwritten by itself, with an empty file of ``df``'s columns.
    """
    folder = "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in values.items())])
    if path_exists(df.sparkSession, folder):
        df.drop(*values).limit(0).write.mode("overwrite").parquet(folder)


def with_quarter(df: DataFrame, run_col: str = "run_date") -> DataFrame:
    """Add the quarter that a run is stored with: a day's rows are too few for a
    partition of their own."""
    return df.withColumn(QUARTER, F.trunc(run_col, "quarter"))


def replace_runs(df: DataFrame, path: str, runs: list[_dt.date], run_col: str = "run_date") -> DataFrame:
    """Store ``df`` as all rows of the given runs and return them as stored.

    Runs share a partition with the others of their quarter, whose rows are kept.  A
    run without rows any more loses those stored for it; no date is no run.
    """
    spark, runs = df.sparkSession, [run for run in runs if run is not None]
    rows = with_quarter(df, run_col).checkpoint()
    quarters = {_dt.date(run.year, (run.month - 1) // 3 * 3 + 1, 1) for run in runs}
    kept = read_stored(spark, path, rows.schema).select(*rows.columns).where(
        F.col(QUARTER).isin(list(quarters)) & ~F.col(run_col).isin(list(runs)))
    merged = rows.unionByName(kept).checkpoint()
    written = {row[0] for row in merged.select(QUARTER).distinct().collect()}
    if written:
        write_partitions(merged, path, [QUARTER])
    for quarter in quarters - written:
        clear_partition(merged, path, {QUARTER: quarter})
    stored = read_stored(spark, path, rows.schema).where(F.col(QUARTER).isin(list(quarters)))
    return stored.where(F.col(run_col).isin(list(runs))).select(*df.columns)


def write_changed_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Replace only the partitions whose rows differ from the stored ones.

    A backfill recomputes many runs, most of them unchanged.  Beside the
    table a small digest table keeps, per partition, the row count and two
    order-free hashes of its rows (a sum and an XOR of row hashes).  The
    recomputed rows are digested with one aggregation, compared with the
    stored digests, and only the partitions whose digest changed are
    rewritten; the stored table itself is not read.  ``df`` is read more
    than once, so pass a checkpointed frame.  Partitions are written before
    the digests, so a failure in between only makes the next run rewrite
    them again.  ``df`` holds the whole table: a stored partition of which it
    has no row is emptied.
    """
    spark = df.sparkSession
    digests_path = path.rstrip("/") + "_digests"
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    digests = df.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(row_hash, F.lit(2 ** 31))).alias("hash_sum"),
        F.bit_xor(row_hash).alias("hash_xor"),
    ).checkpoint()
    if path_exists(spark, path) and path_exists(spark, digests_path):
        old = spark.read.parquet(digests_path).select(*digests.columns)
        changed = digests.exceptAll(old).select(*partition_cols)
        rows = df.join(changed, partition_cols, "left_semi").select(*df.columns)
        if not rows.isEmpty():
            write_partitions(rows, path, partition_cols)
        for gone in old.join(digests, partition_cols, "left_anti").select(*partition_cols).collect():
            clear_partition(df, path, gone.asDict())
    else:
        write_partitions(df, path, partition_cols)
    digests.coalesce(1).write.mode("overwrite").parquet(digests_path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              partition_cols: list[str] | None = None) -> str:
    """Export a table as CSV with a header, for consumers of
    CSV files (a prediction or evaluation run per dated folder).

    ``single_file`` gathers the rows into one part file per output folder;
    use it only for small exports such as one run, since it funnels the rows
    through one task.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", True)
    if partition_cols:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    writer.csv(path)
    return path


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table written by one of the writers above.  With a schema, a
    table of which nothing was written yet has no rows."""
    if schema is None:
        return spark.read.parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists, through the cluster's file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a glob pattern matches anything, through the cluster's file system."""
    fs, hpath = _fs_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, through the cluster's file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
