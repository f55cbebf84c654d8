"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["log_lines", "song_lines", "object_listing", "json_mappings"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", round(f, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, data_dir: str, sql: str) -> str | None:
    """None when equal as bags (columns by name); otherwise a short description."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: {got_cols} vs {cols}"
    got = normalised([tuple(r) for r in spark_df.collect()])
    exp = normalised(expected)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    return (f"rows {len(got)} vs {len(exp)}; only spark {len(gs - es)} e.g. "
            f"{list(gs - es)[:2]}; only sql {len(es - gs)} e.g. {list(es - gs)[:2]}")
