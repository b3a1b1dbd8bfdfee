"""Landed tables read as streams of new files.

A stream's checkpoint lists the files it has taken in, so a job that runs again
reads only what landed since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quotecast.sources.schemas import TABLES
from quotecast.sources.sinks import is_directory
from quotecast.sources.tables import landing_pattern


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of new files, with its declared schema.

    A table landed as a folder (``name.parquet/part-*.parquet``) is streamed
    from that folder; otherwise every file in the root named ``name`` plus
    an optional number (``name.parquet``, ``name-0002.parquet``, ...) is a
    landing of the table.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = os.path.join(root, f"{name}.parquet")
    if is_directory(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", landing_pattern(name)).parquet(root)


def run_stream(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> None:
    """Run a stream from where its checkpoint says it stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
