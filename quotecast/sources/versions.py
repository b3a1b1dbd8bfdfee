"""Tables that only grow, as a list of versions.

Rows are added as a folder of their own.  Then a version is written that names all
folders of the table, and only then do readers see the new rows: a run that fails
before leaves the current version as it was.  Folders are never changed.  When a
version has too many of them, the next one holds all rows in a single new folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecast.sources.sinks import path_exists

MOST_FOLDERS = 100
# A batch can only be repeated right after it, so older names needn't be known.
MOST_BATCHES = 100
VERSION = "version long, batches array<string>, folders array<string>"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    kept = os.path.join(path, "versions")
    if not path_exists(spark, kept):
        return spark.createDataFrame([], VERSION)
    return spark.read.schema(VERSION).parquet(kept)


def _current(spark: SparkSession, path: str) -> tuple[int, list[str], list[str]]:
    newest = _versions(spark, path).orderBy(F.col("version").desc()).first()
    return tuple(newest) if newest else (0, [], [])


def read_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version of a table; one that has none yet has no rows."""
    _, _, folders = _current(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, "rows", folder) for folder in folders])


def add_rows(rows: DataFrame, path: str, batch: str, most_folders: int = MOST_FOLDERS) -> None:
    """Add a batch of rows to a table, as its next version.

    A batch already in the table isn't added again, so it can be repeated after a
    failure.  One job at a time may add to a table.
    """
    spark = rows.sparkSession
    version, batches, folders = _current(spark, path)
    if batch in batches:
        return
    if len(folders) >= most_folders:
        rows = read_version(spark, path, rows.schema).unionByName(rows)
        folders = []
    folder = f"{version + 1}-{uuid.uuid4().hex}"
    rows.write.parquet(os.path.join(path, "rows", folder))
    (spark.createDataFrame([(version + 1, [*batches, batch][-MOST_BATCHES:], [*folders, folder])], VERSION).coalesce(1)
     .write.mode("append").parquet(os.path.join(path, "versions")))


def unused_folders(spark: SparkSession, path: str, keep: int = 3) -> list[str]:
    """Folders that none of the newest ``keep`` versions needs, for whoever clears the
    storage to delete.  Rows that a failed run left behind are in no version."""
    versions = _versions(spark, path).orderBy(F.col("version").desc())
    needed = {folder for row in versions.limit(keep).collect() for folder in row.folders}
    ever = versions.select(F.explode("folders").alias("folder")).distinct().collect()
    return sorted(os.path.join(path, "rows", row.folder) for row in ever if row.folder not in needed)
