"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ("price_rows", "supply_points", "lake_storage", "lake_sites")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _spark_norm(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, "|")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_norm(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP WITH TIME ZONE"):
            cols.append(f"epoch_us({q})")
        elif t.startswith("TIMESTAMP"):
            cols.append(f"strftime({q}, '%Y-%m-%d %H:%M:%S')")
        elif t == "DATE":
            cols.append(f"strftime({q}, '%Y-%m-%d')")
        elif t.endswith("[]"):
            cols.append(f"array_to_string({q}, '|')")
        else:
            cols.append(q)
    con.execute("CREATE OR REPLACE TEMP VIEW _q AS " + sql)
    rows = con.execute(f"SELECT {', '.join(cols)} FROM _q").fetchall()
    return list(rel.columns), [tuple(r) for r in rows]


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the two results; empty when they agree."""
    problems = []
    got = _spark_norm(df)
    names, want = _duck_norm(con, sql)
    if [f.name for f in df.schema.fields] != names:
        problems.append(f"columns {df.columns} != {names}")
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    bad = 0
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w)):
            if bad < 3:
                problems.append(f"row differs: spark={g} duckdb={w}")
            bad += 1
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
