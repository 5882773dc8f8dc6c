import json
import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["sale_messages", "customers", "products", "order_lines", "time_dim",
          "customers_dim", "products_dim", "sales_facts"]


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, bytearray):
        return bytes(value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), repr(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, json_columns=()):
    rows = []
    names = df.columns
    for r in df.collect():
        vals = [r[n] for n in names]
        vals = [json.loads(v) if n in json_columns and v is not None else v for n, v in zip(names, vals)]
        rows.append(tuple(_norm(v) for v in vals))
    return sorted(rows, key=_sort_key)


def rows_of_duck(con, sql, json_columns=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = []
    for r in cur.fetchall():
        vals = [json.loads(v) if n in json_columns and v is not None else v for n, v in zip(names, r)]
        rows.append(tuple(_norm(v) for v in vals))
    return sorted(rows, key=_sort_key)


def assert_same_rows(df, con, sql, json_columns=(), rel=1e-9):
    got = rows_of_spark(df, json_columns)
    want = rows_of_duck(con, sql, json_columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
