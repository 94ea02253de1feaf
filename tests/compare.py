"""Run a report in Spark and its DuckDB statement over the same Parquet
tables, and compare schema and rows without regard to order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "plans",
    "regions",
    "event_identifier",
    "page_hierarchy",
    "campaign_identifier",
    "subscriptions",
    "customer_nodes",
    "customer_transactions",
    "weekly_sales",
    "users",
    "web_events",
)

SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_result(data_dir: str, sql: str):
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    return names, types, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Nine places, or thirteen digits of a number too large to have them.
        return round(v, 9) if abs(v) < 10_000 else float(f"{v:.13g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_types(df):
    out = []
    for f in df.schema.fields:
        s = f.dataType.simpleString()
        out.append(s.upper() if s.startswith("decimal") else SPARK_TO_DUCK.get(s, s))
    return out


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False):
    names, types, duck_rows = duck_result(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    assert spark_types(df) == types, (spark_types(df), types)
    spark_rows = [tuple(r) for r in df.collect()]
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in spark_rows]
        want = [tuple(_norm(v) for v in r) for r in duck_rows]
        assert got == want
    else:
        got, want = normalized(spark_rows), normalized(duck_rows)
        assert len(got) == len(want), (len(got), len(want))
        diffs = [(g, w) for g, w in zip(got, want) if g != w]
        assert not diffs, diffs[:5]
