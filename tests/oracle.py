"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("txn_feed", "terminal_files", "blacklist_files", "card_snapshots",
          "account_snapshots", "client_snapshots")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Return (ok, message) comparing rows as multisets, columns by name."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    if sorted(cols) != sorted(got_cols):
        return False, f"columns differ: spark={got_cols} sql={cols}"
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return False, (f"spark={sum(a.values())} sql={sum(b.values())}; "
                   f"only in spark: {extra}; only in sql: {missing}")
