"""One trusted value per zone, metric and hour, and what is derived from it: features for load
forecasts and the daily generation mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.keys import key_part
from kilowatch.functions.numeric import finite
from kilowatch.functions.timefns import dow, floor_to

#: Natures from the most settled on; all others come last and rank equal.
SETTLED = ["Données définitives", "Données consolidées"]
#: Metrics that add up to a zone's generation; detail metrics are parts of these.
GENERATION = ["fioul", "charbon", "gaz", "nucleaire", "eolien", "solaire", "hydraulique", "bioenergies"]
HOUR = 3600


def _settlement(nature: Column) -> Column:
    rank = F.lit(len(SETTLED))
    for place, name in reversed(list(enumerate(SETTLED))):
        rank = F.when(nature == name, place).otherwise(rank)
    return rank


def settled_hourly(latest: DataFrame) -> DataFrame:
    """Mean value per zone, metric and UTC hour, from the most settled nature at each instant.

    Where natures disagree at one second, only the most settled one that is present counts, with all
    its rows. NULL, NaN and infinite values are left out before, so they never hide another nature's
    value. Every step adds up sums and counts, so a metric that all zones report stays spread out."""
    rows = latest.filter(finite(F.col("value"))).select(
        key_part(F.col("ukey"), "perimetre").alias("zone"),
        "metric",
        floor_to(F.col("ts"), 1).alias("at"),
        _settlement(F.coalesce(key_part(F.col("ukey"), "nature"), F.lit(""))).alias("rank"),
        "value",
    )
    natures = rows.filter("zone is not null").groupBy("zone", "metric", "at", "rank").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    instants = natures.groupBy("zone", "metric", "at").agg(F.min_by(F.struct("total", "n"), "rank").alias("best"))
    hours = instants.groupBy("zone", "metric", floor_to(F.col("at"), HOUR).alias("hour_start"))
    return hours.agg((F.sum("best.total") / F.sum("best.n")).alias("value"), F.sum("best.n").alias("readings"))


def load_features(hourly: DataFrame, metric: str = "consommation") -> DataFrame:
    """Lags, trailing statistics and calendar fields for every zone and hour with a load.

    Lags and windows go by clock time: an absent hour leaves a lag NULL and a window one value
    shorter. The current hour is never part of a window. A zone has one row per hour, so its window
    grows with the years covered, not with the readings."""
    loads = hourly.filter(F.col("metric") == metric).select("zone", "hour_start", F.col("value").alias("load"))
    loads = loads.withColumn("clock", F.floor(F.unix_micros("hour_start") / (HOUR * 1_000_000)))
    by_clock = Window.partitionBy("zone").orderBy("clock")
    before = lambda hours: by_clock.rangeBetween(-hours, -1)
    lag = lambda hours: F.max("load").over(by_clock.rangeBetween(-hours, -hours)).alias(f"lag_{hours}h")
    return loads.select(
        "zone",
        "hour_start",
        "load",
        dow(F.col("hour_start")).alias("dow"),
        F.hour("hour_start").cast("int").alias("hour"),
        *(lag(hours) for hours in (1, 24, 168)),
        F.avg("load").over(before(24)).alias("mean_24h"),
        F.stddev_samp("load").over(before(24)).alias("std_24h"),
        F.avg("load").over(before(168)).alias("mean_168h"),
    )


def generation_mix(hourly: DataFrame) -> DataFrame:
    """Average output of every energy source per zone and day, and its share of the zone's sum.

    Absent hours are left out. A share is NULL where the zone's sum is 0 or less."""
    days = hourly.filter(F.col("metric").isin(GENERATION)).groupBy("zone", F.to_date("hour_start").alias("data_day"), "metric")
    days = days.agg(F.count("*").alias("hours"), F.avg("value").alias("mean_output"))
    total = F.sum("mean_output").over(Window.partitionBy("zone", "data_day"))
    return days.withColumn("share", F.when(total > 0, F.col("mean_output") / total))
