"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["car_sales_raw", "car_sales_lines", "gold_dim_model", "gold_dim_branch", "gold_dim_dealer",
          "gold_dim_date", "gold_fact_sales"]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # Spark returns session-local naive datetimes; the session runs in UTC.
                v = v.replace(tzinfo=dt.timezone.utc)
            vals.append(v)
        out.append(tuple(vals))
    return out


def diff(df, sf_dir: str, sql: str, ordered: bool = False, order_cols: int | None = None) -> str:
    """Empty when the Spark frame and the SQL give the same rows and columns."""
    cols, expected = duckdb_rows(sf_dir, sql)
    got = spark_rows(df)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {df.columns} vs {cols}"
    if ordered:
        # Rows equal in every sort column may come in any order, so only the
        # sequence of sort keys is compared, plus the multiset of whole rows.
        pick = order_cols or list(range(len(cols)))
        a = [tuple(_norm(r[i]) for i in pick) for r in got]
        b = [tuple(_norm(r[i]) for i in pick) for r in expected]
        if normalise(got) != normalise(expected):
            return "rows differ"
        if a != b:
            first = next(i for i, (x, y) in enumerate(zip(a, b)) if x != y) if len(a) == len(b) else -1
            return f"order differs at {first}: {a[first] if first >= 0 else len(a)} vs {b[first] if first >= 0 else len(b)}"
        return ""
    ca, cb = normalise(got), normalise(expected)
    if ca == cb:
        return ""
    extra = list((ca - cb).elements())[:3]
    missing = list((cb - ca).elements())[:3]
    return f"rows differ: {sum(ca.values())} vs {sum(cb.values())}; extra {extra}; missing {missing}"
