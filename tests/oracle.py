"""Compare a Spark result with a SQL statement of the same result run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from collections import Counter

import duckdb


def duck_frame(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table named in it registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if re.search(rf"\b{name}\b", sql):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    cols = df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()], cols


def assert_same_rows(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None):
    """Multiset equality of rows (floats to 9 significant digits), on ``columns`` or all of Spark's."""
    got, gcols = spark_rows(spark_df)
    exp, ecols = duck_frame(tables_dir, sql)
    cols = columns or gcols
    gi = [gcols.index(c) for c in cols]
    ei = [ecols.index(c) for c in cols]
    g = Counter(tuple(_norm(r[i]) for i in gi) for r in got)
    e = Counter(tuple(_norm(r[i]) for i in ei) for r in exp)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(exp)} expected; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}; columns {cols}")
    return len(got)
