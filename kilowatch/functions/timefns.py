"""Time expressions: lenient ISO parsing, seasonal buckets, flooring and exact differences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


ISO_DATE_TIME = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"


def instant(value: str | _dt.datetime) -> _dt.datetime:
    """A parameter instant as an aware UTC datetime; naive text or datetimes are taken as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def ts_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a parameter instant."""
    return F.lit(instant(value)).cast("timestamp")


def iso_instant(text: Column) -> Column:
    """ISO-8601 date and time to a UTC instant; without an offset it is UTC; NULL for other text.

    The cast alone would also read a lone time of day, as a time on the day of the run."""
    seconds = F.regexp_replace(text, rf"({ISO_DATE_TIME})(?!:)", "$1:00")  # the cast wants them before an offset
    return F.when(text.rlike(ISO_DATE_TIME), seconds.try_cast("timestamp"))


def dow(ts: Column) -> Column:
    """Day of week with Monday 0, as in the stored anomaly rows."""
    return F.weekday(ts).cast("int")


def bucket_columns(ts: Column) -> list[Column]:
    """The seasonal bucket of an instant: dow (Monday 0), hour and raw minute, in UTC."""
    return [dow(ts).alias("dow"), F.hour(ts).cast("int").alias("hour"), F.minute(ts).cast("int").alias("minute")]


def floor_to(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (exact, in microseconds)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, keeping sub-second fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
