"""The business key of a reading and the parts stored inside it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.functions.timefns import ts_lit


def ukey(ts: Column, metric: Column, nature: Column, perimetre: Column) -> Column:
    """Compact JSON with sorted keys: date (yyyyMMdd), metric, nature, perimetre, time (HH:mm:ss).

    Date and time come from ``ts`` in the UTC session and are truncated to the second, so
    readings within one second share a key. Texts are used as given; non-ASCII characters
    stay unescaped. ``source`` is not part of the key.
    """
    return F.to_json(
        F.struct(
            F.date_format(ts, "yyyyMMdd").alias("date"),
            metric.alias("metric"),
            nature.alias("nature"),
            perimetre.alias("perimetre"),
            F.date_format(ts, "HH:mm:ss").alias("time"),
        ),
        {"ignoreNullFields": "false"},
    )


def key_part(key: Column, part: str) -> Column:
    """One field of a stored key, e.g. ``key_part(col("ukey"), "nature")``."""
    return F.get_json_object(key, f"$.{part}")


def month_of(ts: Column) -> Column:
    """Storage partition of an instant: year * 100 + month, in UTC."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def in_months(ts: Column, months: list[int]) -> Column:
    """``ts`` falls in one of the storage ``months``, as UTC time ranges (one per run of
    consecutive months) that a Parquet scan can use to skip row groups."""

    def start(m: int) -> _dt.datetime:
        return _dt.datetime(m // 100, m % 100, 1, tzinfo=_dt.timezone.utc)

    def after(m: int) -> _dt.datetime:
        y, mo = divmod(m % 100, 12)
        return _dt.datetime(m // 100 + y, mo + 1, 1, tzinfo=_dt.timezone.utc)

    ranges: list[list[int]] = []
    for m in sorted(set(months)):
        if ranges and start(m) == after(ranges[-1][1]):
            ranges[-1][1] = m
        else:
            ranges.append([m, m])
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((ts >= ts_lit(start(lo))) & (ts < ts_lit(after(hi))))
    return cond
