"""Taking over a bar history that was kept as CSV files.

Files lie in one folder per instrument (``symbol=ABC/...csv``) and have a header
line, whose names may be padded with spaces.  Lines that can't be read whole are
reported and set aside; they neither stop the load nor get lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotecast.sources.schemas import PRICE_BARS
from quotecast.sources.sinks import any_match, read_stored, write_snapshot
from quotecast.sources.tables import CSV_BAR_HEADERS, read_csv, trim_column_names

TEXT = "line"
# One field with the comma ahead of it, quoted or plain.
_FIELD = r'(?:^|,)(?:"(?:[^"]|"")*"|[^,]*)'


def read_bar_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: its symbol, the typed values, its ``file``, and for a broken
    line its ``problem`` and text, with no values.

    ``problem`` is ``field_count`` where fields are missing or too many, else
    ``bad_value`` where a date or number can't be read.  Empty fields are null.
    """
    found = any_match(spark, os.path.join(path, "symbol=*", "*"))
    header = spark.read.options(header=True, recursiveFileLookup=True).csv(path).columns if found else list(CSV_BAR_HEADERS)
    kinds = {name: PRICE_BARS[CSV_BAR_HEADERS[name.strip()]].dataType for name in header}
    schema = StructType([StructField(name, kind) for name, kind in kinds.items()]).add(TEXT, "string").add("symbol", "string")
    lines = trim_column_names(
        read_csv(spark, path, schema, columnNameOfCorruptRecord=TEXT, enforceSchema=False, columnPruning=False)
        .select("*", F.col("_metadata.file_path").alias("file")) if found else
        spark.createDataFrame([], schema.add("file", "string")))
    problem = F.when(F.col(TEXT).isNotNull(), F.when(
        F.regexp_count(TEXT, F.lit(_FIELD)) != len(header), "field_count").otherwise("bad_value"))
    values = [F.when(F.col(TEXT).isNull(), F.col(name)).alias(column) for name, column in CSV_BAR_HEADERS.items()]
    return lines.select("symbol", *values, problem.alias("problem"), "file", TEXT)


def load_csv_history(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Store the sound lines below ``path`` as a typed history and the broken ones,
    with file and text, beside it.  Returns a row for every line."""
    lines = read_bar_lines(spark, path).checkpoint()
    sound, broken = F.col("problem").isNull(), ["symbol", "problem", "file", TEXT]
    history = write_snapshot(lines.where(sound).drop(*broken[1:]), out_root, "csv_history")
    aside = write_snapshot(lines.where(~sound).select(*broken), out_root, "csv_history_broken")
    return read_stored(spark, history).unionByName(
        read_stored(spark, aside).select("symbol", "problem"), allowMissingColumns=True)
