"""Daily coverage of the latest view: which day, source and metric combinations have data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.timefns import floor_to, instant
from kilowatch.schemas import COVERAGE
from kilowatch.session import materialize

SERIES = ["source", "metric"]


def daily_ingestion(latest: DataFrame, *by: str) -> DataFrame:
    """Latest rows per UTC day, source and metric, with their first and last arrival.

    ``by`` names columns that split the groups further."""
    return latest.groupBy(F.to_date("ts").alias("data_day"), "source", "metric", *by).agg(
        F.count("*").alias("rows_ingested"),
        F.min("inserted_at").alias("first_ingested_at"),
        F.max("inserted_at").alias("last_ingested_at"),
    )


def coverage_from_daily(daily: DataFrame, today: str | _dt.date | _dt.datetime) -> DataFrame:
    """The coverage mart from daily counts: every day from the first data day to the later of
    the last data day and ``today``, for every series; missing days get zero rows.

    The day range is global, not per series. ``daily`` is read three times (bounds, series,
    counts), so it is materialised once; it holds one row per day and series, far fewer
    rows than the log.
    """
    spark = daily.sparkSession
    today = today if isinstance(today, _dt.date) and not isinstance(today, _dt.datetime) else instant(today).date()
    daily = materialize(daily)
    bounds = daily.agg(F.min("data_day").alias("lo"), F.max("data_day").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], COVERAGE)
    hi = max(bounds["hi"], today)
    grid = daily.select(*SERIES).distinct().select(
        *SERIES, F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(hi))).alias("data_day")
    )
    joined = grid.join(daily, ["data_day", *SERIES], "left")
    rows = F.coalesce(F.col("rows_ingested"), F.lit(0)).cast("long")
    return joined.select(
        "data_day",
        *SERIES,
        rows.alias("rows_ingested"),
        "first_ingested_at",
        "last_ingested_at",
        (rows > 0).cast("int").alias("has_data"),
        (rows == 0).cast("int").alias("is_missing_day"),
    )


def daily_coverage(latest: DataFrame, today: str | _dt.date | _dt.datetime) -> DataFrame:
    """The coverage mart over a latest view (see :func:`coverage_from_daily`)."""
    return coverage_from_daily(daily_ingestion(latest), today)


def missing_day_runs(coverage: DataFrame) -> DataFrame:
    """Maximal runs of consecutive missing days per series: first_day, last_day, days.

    A series has at most one mart row per day, so its window is bounded by the day range.
    """
    missing = coverage.filter(F.col("is_missing_day") == 1)
    w = Window.partitionBy(*SERIES).orderBy("data_day")
    grouped = missing.withColumn("_grp", F.date_sub(F.col("data_day"), F.row_number().over(w).cast("int")))
    return grouped.groupBy(*SERIES, "_grp").agg(
        F.min("data_day").alias("first_day"), F.max("data_day").alias("last_day"), F.count("*").cast("int").alias("days")
    ).drop("_grp")


def slot_coverage(latest: DataFrame) -> DataFrame:
    """Per day and series: distinct quarter-hour slots holding a non-NULL latest value, the
    expected 96, and latest rows whose ts is off the quarter-hour grid."""
    slot = floor_to(F.col("ts"), 900)
    off = (F.unix_micros("ts") % F.lit(900 * 1_000_000)) != 0
    return latest.groupBy(F.to_date("ts").alias("data_day"), *SERIES).agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), slot)).alias("slots_filled"),
        F.lit(96).alias("slots_expected"),
        F.count_if(off).alias("off_cadence"),
    )
