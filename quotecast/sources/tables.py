"""Readers for landed tables and for the CSV files a bar history is kept in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.sources import schemas
from quotecast.sources.sinks import any_match, is_directory


def table_path(root: str, name: str) -> str:
    """Location of a landed table below a table root."""
    return os.path.join(root, f"{name}.parquet")


def landing_pattern(name: str) -> str:
    """Glob for the files that a table landed as: its name alone, or followed
    by a dash and a number of up to twelve digits."""
    numbers = ",".join("-" + "[0-9]" * digits for digits in range(1, 13))
    return f"{name}{{,{numbers}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema.

    A table landed as a folder (``name.parquet/part-*.parquet``) is read from
    that folder; a table landed as files in the root (``name.parquet``,
    ``name-0002.parquet``, ...) is read from all of them, as the streaming
    jobs read it.  A table that has not landed at all raises.  Column pruning
    and filters placed on the result reach the Parquet scan.
    """
    reader = spark.read.schema(schemas.TABLES[name])
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    if not any_match(spark, os.path.join(root, landing_pattern(name))):
        raise FileNotFoundError(f"table {name} has not landed in {root}")
    return reader.option("pathGlobFilter", landing_pattern(name)).parquet(root)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read CSV files with a header; a declared schema skips the inference pass."""
    reader = spark.read.options(header=True, **options)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip white space around every column name."""
    return df.withColumnsRenamed({c: c.strip() for c in df.columns if c != c.strip()})


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case names and turn spaces into underscores (other characters stay)."""
    return df.withColumnsRenamed({c: c.replace(" ", "_").lower() for c in df.columns
                                  if c != c.replace(" ", "_").lower()})


# Header names of a bar history kept in the legacy CSV layout, mapped to the
# canonical bar columns.
CSV_BAR_HEADERS = {
    "Trading Date": "trading_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Shares Traded": "shares_traded",
    "Turnover (₹ Cr)": "turnover",
}


def read_bar_history_csv(spark: SparkSession, path: str, symbol: str,
                         loaded_at: str = "1970-01-01 00:00:00") -> DataFrame:
    """Read a single-instrument CSV bar history into the canonical bar table.

    The file carries no instrument column, so ``symbol`` names it; every row
    is stamped with one ``loaded_at``.
    """
    raw = trim_column_names(read_csv(spark, path, schema=None))
    wanted = {c: CSV_BAR_HEADERS[c] for c in raw.columns if c in CSV_BAR_HEADERS}
    df = raw.withColumnsRenamed(wanted)
    cols = []
    for field in schemas.PRICE_BARS.fields:
        if field.name == "symbol":
            cols.append(F.lit(symbol).alias("symbol"))
        elif field.name == "loaded_at":
            cols.append(F.to_timestamp(F.lit(loaded_at)).alias("loaded_at"))
        elif field.name == "trading_date":
            cols.append(F.try_to_date(F.col("trading_date").cast("string"), "yyyy-MM-dd")
                        .alias("trading_date"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
