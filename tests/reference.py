"""Compare a Spark job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

from rosterlink.sources.tables import TABLES, table_path


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLES, "hand_corrections"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def compare(df, con, sql) -> str | None:
    """None when equal as multisets with the same column names, else a message."""
    cols, expected = duck_rows(con, sql)
    if list(cols) != list(df.columns):
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df)
    if got == expected:
        return None
    missing = list((expected - got).items())[:5]
    extra = list((got - expected).items())[:5]
    return (f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}; "
            f"only in sql {missing}; only in spark {extra}")
