"""Shared fixtures: one local session, the table roots and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from quotecast.session import build_session

TABLES = ["price_bars", "feed_bars", "quote_pages", "quote_log", "linear_models",
          "predictions", "products", "sales_log"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="quotecast-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def out_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _plain(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_rows, duck, places=6, rel=1e-9):
    """Same multiset of rows; floats equal within a relative tolerance."""
    a = sorted(([_plain(v) for v in r] for r in spark_rows),
               key=lambda r: tuple((x is None, str(_norm(x, places))) for x in r))
    b = sorted(([_plain(v) for v in r] for r in duck),
               key=lambda r: tuple((x is None, str(_norm(x, places))) for x in r))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(tuple(x), tuple(y), rel)]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"


def write_tables(root: str, tables: dict[str, list[tuple]]) -> str:
    """Write invented rows as single-file Parquet tables with the declared
    schemas, the way landed tables are laid out."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from quotecast.sources.schemas import TABLES as SCHEMAS

    def arrow_type(dt):
        name = dt.simpleString()
        return {
            "string": pa.string(), "date": pa.date32(), "double": pa.float64(),
            "bigint": pa.int64(), "int": pa.int32(), "timestamp": pa.timestamp("us", tz="UTC"),
            "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64()),
        }[name]

    os.makedirs(root, exist_ok=True)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        fields = [pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields]
        cols = list(zip(*rows)) if rows else [[] for _ in fields]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, fields)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)),
                       os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture()
def table_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
