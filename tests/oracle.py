"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLE_NAMES = ["measurement_log", "feed_pages", "history_archives", "reading_batches", "anomaly_log", "service_logs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x, digits) for x in r) for r in cur.fetchall()]


def compare(df, con, sql: str, digits: int = 6, ordered: bool = False) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets unless ``ordered``)."""
    cols, expected = rows_of_duck(con, sql, digits)
    got = rows_of_spark(df, digits)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    if ordered:
        same = got == expected
    else:
        same = Counter(got) == Counter(expected)
    if same:
        return True, f"{len(got)} rows match"
    g, e = Counter(got), Counter(expected)
    only_g = list((g - e).elements())[:3]
    only_e = list((e - g).elements())[:3]
    return False, f"spark {len(got)} rows, sql {len(expected)}; only spark: {only_g}; only sql: {only_e}"


def sql_comment_free(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)
