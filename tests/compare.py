"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


SPARK_TO_DUCK = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
    "boolean": "BOOLEAN", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE", "decimal(18,2)": "DECIMAL(18,2)",
}


def duck_types(root: str, sql: str) -> list[str]:
    con = duck_views(root)
    try:
        return [r[1] for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    finally:
        con.close()


def spark_types_as_duck(df) -> list[str]:
    return [SPARK_TO_DUCK.get(f.dataType.simpleString(), "nested") for f in df.schema.fields]


def duck_result(root: str, sql: str):
    con = duck_views(root)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        rows = cur.fetchall()
    finally:
        con.close()
    return names, sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_rows(root: str, sql: str):
    return duck_result(root, sql)[1]


def assert_same(df, root: str, sql: str):
    names, want = duck_result(root, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    want_types = duck_types(root, sql)
    for got_t, want_t, name in zip(spark_types_as_duck(df), want_types, names):
        if got_t != "nested":
            assert got_t == want_t, f"type of {name}: {got_t} != {want_t}"
    got = spark_rows(df)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} duckdb {w}"
