"""Filtered reads, top-k listings and dashboard aggregates over the log, latest view and anomalies."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions import keys
from kilowatch.functions.timefns import instant, ts_lit

MAX_LIMIT = 5000


def _given(v) -> bool:
    return v is not None and v != ""


def check_listing(limit: int, order: str) -> bool:
    """Validate a listing request; returns True for descending order."""
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIMIT}, got {limit!r}")
    o = str(order).lower() if order is not None else ""
    if o not in ("asc", "desc"):
        raise ValueError(f"order must be 'asc' or 'desc', got {order!r}")
    return o == "desc"


def filter_series(
    df: DataFrame,
    start: str | _dt.datetime | None = None,
    end: str | _dt.datetime | None = None,
    source: str | None = None,
    metric: str | None = None,
    ukey: str | None = None,
) -> DataFrame:
    """AND of the optional filters; both time bounds are inclusive; empty means no filter.

    On a month-partitioned store the time bounds also prune months.
    """
    cond: Column = F.lit(True)
    if _given(start):
        cond = cond & (F.col("ts") >= ts_lit(start))
        if "month" in df.columns:
            s = instant(start)
            cond = cond & (F.col("month") >= s.year * 100 + s.month)
    if _given(end):
        cond = cond & (F.col("ts") <= ts_lit(end))
        if "month" in df.columns:
            e = instant(end)
            cond = cond & (F.col("month") <= e.year * 100 + e.month)
    if _given(source):
        cond = cond & (F.col("source") == source)
    if _given(metric):
        cond = cond & (F.col("metric") == metric)
    if _given(ukey):
        cond = cond & (F.col("ukey") == ukey)
    return df.filter(cond)


def _top(df: DataFrame, desc: bool, ties: list[Column], limit: int) -> DataFrame:
    ts = F.col("ts").desc() if desc else F.col("ts").asc()
    return df.orderBy(ts, *ties).limit(limit)


def list_measurements(m, start=None, end=None, source=None, metric=None, ukey=None, limit=100, order="desc"):
    """Top-k log rows by ts after the filters; ties by ukey, version, inserted_at ascending."""
    desc = check_listing(limit, order)
    rows = filter_series(m, start, end, source, metric, ukey)
    return _top(rows, desc, [F.col("ukey").asc(), F.col("version").asc(), F.col("inserted_at").asc()], limit)


def list_latest(latest: DataFrame, ukey=None, limit=100, order="desc") -> DataFrame:
    """Top-k latest rows by ts, optionally for one key; ties by ukey ascending."""
    desc = check_listing(limit, order)
    return _top(filter_series(latest, ukey=ukey), desc, [F.col("ukey").asc()], limit)


def list_anomalies(a, start=None, end=None, source=None, metric=None, limit=100, order="desc"):
    """Top-k anomalies by ts; ties by source, metric, inserted_at, then value (NULL first)."""
    desc = check_listing(limit, order)
    rows = filter_series(a, start, end, source, metric)
    ties = [F.col("source").asc(), F.col("metric").asc(), F.col("inserted_at").asc(), F.col("value").asc_nulls_first()]
    return _top(rows, desc, ties, limit)


def insert_volume(m: DataFrame, start, end) -> DataFrame:
    """Rows per exact arrival instant within ``[start, end]``, ascending."""
    rows = m.filter((F.col("inserted_at") >= ts_lit(start)) & (F.col("inserted_at") <= ts_lit(end)))
    return rows.groupBy("inserted_at").agg(F.count("*").alias("n")).orderBy("inserted_at")


LOAD_AND_FORECASTS = ["consommation", "prevision_j", "prevision_j1"]


def load_vs_forecast(m: DataFrame, limit: int = 1000) -> DataFrame:
    """Per ts, the largest stored load and forecasts over every version and source; the
    ``limit`` latest instants, newest first. An instant with only other metrics gets NULLs."""
    rows = m.filter(F.col("value").isNotNull())
    cols = [F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in LOAD_AND_FORECASTS]
    return rows.groupBy("ts").agg(*cols).orderBy(F.col("ts").desc()).limit(limit)


def with_nature(latest: DataFrame) -> DataFrame:
    return latest.withColumn("nature", keys.key_part(F.col("ukey"), "nature"))


def latest_wide(latest: DataFrame) -> DataFrame:
    """One row per ts, source and nature with a map of every metric's latest value; when two
    latest rows collide on a metric the larger non-NULL value wins."""
    per_metric = with_nature(latest).groupBy("ts", "source", "nature", "metric").agg(F.max("value").alias("value"))
    return per_metric.groupBy("ts", "source", "nature").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("values")
    )


def count_measurements(m: DataFrame) -> DataFrame:
    """Total stored rows and whether the store is empty."""
    return m.agg(F.count("*").alias("total")).withColumn("empty", F.col("total") == 0)
