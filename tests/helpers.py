"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc

READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("perimetre", T.StringType()),
        T.StructField("nature", T.StringType()),
    ]
)


def t(s: str) -> dt.datetime:
    """UTC instant from ISO text."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def readings(spark, rows):
    """rows: (seq, ts text, source, metric, value, perimetre, nature)."""
    return spark.createDataFrame([(r[0], t(r[1]), *r[2:]) for r in rows], READINGS)


def measurements(spark, rows):
    """rows: (ts text, source, metric, value, ukey, version, inserted_at text)."""
    from kilowatch.schemas import MEASUREMENT

    return spark.createDataFrame([(t(r[0]), r[1], r[2], r[3], r[4], r[5], t(r[6])) for r in rows], MEASUREMENT)


def utc_naive(x: dt.datetime) -> dt.datetime:
    """Collected timestamps as naive UTC, whatever zone the Python process runs in."""
    if x.tzinfo is None:
        x = x.astimezone(UTC)
    return x.astimezone(UTC).replace(tzinfo=None)
