"""Audits of the revision log and the feed: arrival delays, revisions, inventories, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions import keys
from kilowatch.functions.numeric import finite
from kilowatch.functions.timefns import seconds_between
from kilowatch.operators.reads import with_nature
from kilowatch.operators.versioning import compact_measurements, latest_measurements


def metric_inventory(m: DataFrame) -> DataFrame:
    """Per metric: rows, distinct keys and sources, ts range, NULL values and highest version.

    Distinct counts are planned as two-level aggregates, so a metric holding a large share of
    the rows is still counted in parallel.
    """
    return m.groupBy("metric").agg(
        F.count("*").alias("rows"),
        F.count_distinct("ukey").alias("keys"),
        F.count_distinct("source").alias("sources"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.max("version").alias("max_version"),
    )


def source_perimetre_mismatch(m: DataFrame) -> DataFrame:
    """Rows whose source text differs from the zone in their key, per (source, perimetre)."""
    rows = m.select("source", "ukey", keys.key_part(F.col("ukey"), "perimetre").alias("perimetre"))
    return (
        rows.filter(~F.col("source").eqNullSafe(F.col("perimetre")))
        .groupBy("source", "perimetre")
        .agg(F.count("*").alias("rows"), F.count_distinct("ukey").alias("keys"))
    )


def nature_conflicts(latest: DataFrame) -> DataFrame:
    """Instants where several natures hold different latest values for one ts, source, metric."""
    g = with_nature(latest).groupBy("ts", "source", "metric").agg(
        F.count_distinct("nature").alias("natures"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return g.filter((F.col("natures") > 1) & (F.col("distinct_values") > 1))


def ingest_latency(m: DataFrame) -> DataFrame:
    """Arrival delay of first versions per day, source and metric (negative for forecasts
    stored ahead of their time). A key with several first-version rows counts once, with
    its earliest arrival."""
    w = Window.partitionBy("ukey").orderBy(
        F.col("inserted_at").asc(), F.col("ts").asc(), F.col("source").asc_nulls_first(), F.col("metric").asc_nulls_first()
    )
    first = m.filter(F.col("version") == 1).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    delay = seconds_between(F.col("inserted_at"), F.col("ts"))
    return first.groupBy(F.to_date("ts").alias("data_day"), "source", "metric").agg(
        F.count("*").alias("keys"),
        F.min(delay).alias("min_delay_s"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


def late_arrivals(m: DataFrame, min_days: int = 2) -> DataFrame:
    """Compacted versions that arrived ``min_days`` or more calendar days after their event day."""
    c = compact_measurements(m)
    days_late = F.datediff(F.to_date("inserted_at"), F.to_date("ts"))
    return c.withColumn("days_late", days_late).filter(F.col("days_late") >= min_days).select(
        "ukey", "version", "ts", "source", "metric", "value", "inserted_at", "days_late"
    )


def revision_activity(m: DataFrame) -> DataFrame:
    """Per day and metric of each key's latest row: keys, revised keys, highest version,
    erased keys (latest value NULL) and distinct (ukey, version) pairs.

    The latest rows come from the latest view; each key's highest version and number of
    distinct versions come from two aggregates (per ``(ukey, version)``, then per key), both
    combined before their shuffles, so a key with very many rows never sits in one task.
    """
    per_key = (
        m.groupBy("ukey", "version")
        .agg(F.count("*").alias("_copies"))
        .groupBy("ukey")
        .agg(F.max("version").alias("_max_version"), F.count("*").alias("_versions"))
    )
    keyed = latest_measurements(m).join(per_key, "ukey")
    return keyed.groupBy(F.to_date("ts").alias("data_day"), "metric").agg(
        F.count("*").alias("keys"),
        F.count_if(F.col("_max_version") > 1).alias("revised_keys"),
        F.max("_max_version").alias("max_version"),
        F.count_if(F.col("value").isNull()).alias("erased_keys"),
        F.sum("_versions").cast("long").alias("versions"),
    )


HORIZONS = ["prevision_j", "prevision_j1"]


def forecast_accuracy(latest: DataFrame, load_metric: str = "consommation") -> DataFrame:
    """Daily error of each forecast horizon against load, per source, from latest values.

    Load and forecast rows pair on ts, source and nature; both values must be present.
    """
    rows = with_nature(latest).filter(F.col("value").isNotNull())
    load = rows.filter(F.col("metric") == load_metric).select("ts", "source", "nature", F.col("value").alias("load"))
    fc = rows.filter(F.col("metric").isin(HORIZONS)).select(
        "ts", "source", "nature", F.col("metric").alias("horizon"), F.col("value").alias("forecast")
    )
    pairs = load.join(fc, ["ts", "source", "nature"])
    err = F.col("forecast") - F.col("load")
    return pairs.groupBy(F.to_date("ts").alias("data_day"), "source", "horizon").agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(F.when(F.col("load") != 0, F.abs(err) / F.abs(F.col("load")))).alias("mape"),
    )


def approx_daily_keys(m: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct keys per day and metric, from sketches of ``2 ** lg_registers`` registers.

    The relative standard error is about 0.8 % with 14. Groups of a few keys are listed by the sketch
    rather than estimated, so that they are not off by one, which would be much for them."""
    return m.groupBy(F.to_date("ts").alias("data_day"), "metric").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ukey", lg_registers)).cast("double").alias("approx_keys")
    )


def feed_overlap_audit(keyed_readings: DataFrame) -> DataFrame:
    """Per metric: readings, keys, keys delivered by more than one poll, keys seen with more
    than one distinct non-NULL value, and the most polls delivering one key."""
    per_key = keyed_readings.groupBy("metric", "ukey").agg(
        F.count("*").alias("n"),
        F.count_distinct("poll_id").alias("polls"),
        F.count_distinct("value").alias("values"),
    )
    return per_key.groupBy("metric").agg(
        F.sum("n").alias("readings"),
        F.count("*").alias("keys"),
        F.count_if(F.col("polls") > 1).alias("repeated_keys"),
        F.count_if(F.col("values") > 1).alias("revised_keys"),
        F.max("polls").alias("polls_max"),
    )


def settlement_report(archived: DataFrame, latest: DataFrame, live: str = "Données temps réel") -> DataFrame:
    """How archived values differ from those that came live, per zone, metric, nature and month.

    ``archived`` and ``latest`` hold one row per key. An archived value's counterpart has the same key
    but for its nature, which is ``live``; values that are not finite count on neither side."""
    parts = F.from_json("ukey", "date string, metric string, nature string, perimetre string, time string")
    side = lambda m: m.filter(finite(F.col("value"))).select("ts", "value", parts.alias("k"))
    instant_of = ["k.date", "k.time", "k.metric", "k.perimetre"]
    then = side(archived).filter(~F.col("k.nature").eqNullSafe(live)).select(*instant_of, "k.nature", "ts", "value")
    now = side(latest).filter(F.col("k.nature") == live).select(*instant_of, F.col("value").alias("live"))
    gap = F.col("value") - F.col("live")
    return then.join(now, ["date", "time", "metric", "perimetre"], "left").groupBy(
        F.col("perimetre").alias("zone"), "metric", "nature", F.trunc(F.to_date("ts"), "month").alias("month")
    ).agg(
        F.count("*").alias("archived"),
        F.count("live").alias("matched"),
        F.count_if(F.col("value") != F.col("live")).alias("changed"),
        F.avg(gap).alias("bias"),
        F.avg(F.abs(gap)).alias("mae"),
    )
