"""Seasonal load forecasts, residual anomalies and distribution drift per metric.

The forecast is a seasonal profile: for each zone and weekday/time-of-day bucket, the mean of
the latest values over the trailing weeks. Zones are the perimetre recorded in the key, so a
source sent with a different spelling still counts for its zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions import keys
from kilowatch.functions.numeric import nan_to_null
from kilowatch.functions.timefns import bucket_columns, instant, ts_lit

BUCKET = ["dow", "hour", "minute"]


def _series(latest: DataFrame, metric: str, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Latest non-NULL values of one metric with ``start <= ts < end``, with zone and bucket."""
    rows = latest.filter(
        (F.col("metric") == metric) & (F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end))
    ).withColumn("value", nan_to_null(F.col("value")))
    return rows.filter(F.col("value").isNotNull()).select(
        "ts", "metric", "value", keys.key_part(F.col("ukey"), "perimetre").alias("zone"), *bucket_columns(F.col("ts"))
    )


def seasonal_profile(history: DataFrame) -> DataFrame:
    """Mean, sample std and count per zone and bucket."""
    return history.groupBy("zone", *BUCKET).agg(
        F.avg("value").alias("forecast"), F.stddev_samp("value").alias("spread"), F.count("*").alias("samples")
    )


def forecast_load(
    latest: DataFrame,
    as_of: str | _dt.datetime,
    metric: str = "consommation",
    weeks: int = 4,
    horizon_hours: int = 24,
    step_minutes: int = 15,
) -> DataFrame:
    """Forecast each zone's ``metric`` for the ``horizon_hours`` after ``as_of``.

    One row per zone and future instant: the seasonal-profile mean of the trailing ``weeks``
    and a band of 1.96 sample standard deviations. Future instants are generated per zone
    (a fixed number each), then joined to the profile on the bucket.
    """
    t0 = instant(as_of)
    history = _series(latest, metric, t0 - _dt.timedelta(weeks=weeks), t0)
    profile = seasonal_profile(history)
    steps = horizon_hours * 60 // step_minutes
    offsets = F.sequence(F.lit(0), F.lit(steps - 1))
    future = (
        history.select("zone")
        .distinct()
        .select("zone", F.explode(offsets).alias("k"))
        .select("zone", F.timestamp_seconds(F.lit(int(t0.timestamp())) + F.col("k") * (step_minutes * 60)).alias("ts"))
        .select("zone", "ts", *bucket_columns(F.col("ts")))
    )
    band = F.coalesce(F.col("spread"), F.lit(0.0)) * 1.96
    return future.join(profile, ["zone", *BUCKET], "left").select(
        "zone",
        "ts",
        F.lit(metric).alias("metric"),
        "forecast",
        (F.col("forecast") - band).alias("lower"),
        (F.col("forecast") + band).alias("upper"),
        F.coalesce(F.col("samples"), F.lit(0)).alias("samples"),
    )


def residual_anomalies(
    latest: DataFrame,
    as_of: str | _dt.datetime,
    metric: str = "consommation",
    weeks: int = 12,
    eval_hours: int = 24,
    threshold: float = 3.0,
    min_samples: int = 3,
) -> DataFrame:
    """Flag values far from the learned seasonal forecast of their zone.

    The forecast of a value is its zone-and-bucket profile mean over the training weeks before
    the evaluation window; residuals of the training values give each zone's residual scale
    (sample std); evaluated values whose residual reaches ``threshold`` scales are flagged.
    """
    t0 = instant(as_of)
    eval_start = t0 - _dt.timedelta(hours=eval_hours)
    train = _series(latest, metric, eval_start - _dt.timedelta(weeks=weeks), eval_start)
    evaluated = _series(latest, metric, eval_start, t0 + _dt.timedelta(microseconds=1))
    profile = seasonal_profile(train).filter(F.col("samples") >= min_samples).select("zone", *BUCKET, "forecast")
    scale = (
        train.join(profile, ["zone", *BUCKET])
        .groupBy("zone")
        .agg(F.stddev_samp(F.col("value") - F.col("forecast")).alias("scale"))
        .withColumn("scale", F.nullif(F.col("scale"), F.lit(0.0)))
    )
    scored = evaluated.join(profile, ["zone", *BUCKET]).join(scale, "zone")
    residual = F.col("value") - F.col("forecast")
    z = F.try_divide(residual, F.col("scale"))
    return (
        scored.select("ts", "zone", "metric", "value", "forecast", residual.alias("residual"), z.alias("zscore"))
        .withColumn("threshold", F.lit(float(threshold)))
        .filter(F.abs(F.col("zscore")) >= F.col("threshold"))
    )


def drift_monitor(
    m: DataFrame,
    as_of: str | _dt.datetime,
    recent_days: int = 7,
    reference_days: int = 28,
    psi_alert: float = 0.2,
    shift_alert: float = 1.0,
    bins: int = 10,
) -> DataFrame:
    """Compare each metric's values in the last ``recent_days`` with the ``reference_days``
    before them: mean shift in reference standard deviations and the population stability
    index over the reference deciles. ``alert`` is raised when either passes its limit.
    """
    t0 = instant(as_of)
    recent_start = t0 - _dt.timedelta(days=recent_days)
    ref_start = recent_start - _dt.timedelta(days=reference_days)
    rows = (
        m.filter((F.col("ts") >= ts_lit(ref_start)) & (F.col("ts") < ts_lit(t0)))
        .withColumn("value", nan_to_null(F.col("value")))
        .filter(F.col("value").isNotNull())
        .select("metric", "value", (F.col("ts") >= ts_lit(recent_start)).alias("recent"))
    )
    qs = [i / bins for i in range(1, bins)]
    edges = rows.filter(~F.col("recent")).groupBy("metric").agg(
        F.percentile_approx("value", qs, 10_000).alias("edges"),
        F.avg("value").alias("reference_mean"),
        F.stddev_samp("value").alias("reference_std"),
    )
    binned = rows.join(edges, "metric").withColumn(
        "bin", F.aggregate("edges", F.lit(0), lambda acc, e: acc + (F.col("value") > e).cast("int"))
    )
    counts = binned.groupBy("metric", "bin").agg(
        F.count_if(~F.col("recent")).alias("ref_n"), F.count_if("recent").alias("new_n")
    )
    totals = counts.groupBy("metric").agg(F.sum("ref_n").alias("ref_total"), F.sum("new_n").alias("new_total"))
    eps = F.lit(1e-4)
    p_ref = F.greatest(F.col("ref_n") / F.col("ref_total"), eps)
    p_new = F.greatest(F.col("new_n") / F.col("new_total"), eps)
    psi = (
        counts.join(totals, "metric")
        .filter((F.col("ref_total") > 0) & (F.col("new_total") > 0))
        .groupBy("metric", "ref_total", "new_total")
        .agg(F.sum((p_new - p_ref) * F.log(p_new / p_ref)).alias("psi"))
    )
    means = rows.filter("recent").groupBy("metric").agg(F.avg("value").alias("recent_mean"))
    out = psi.join(edges.drop("edges"), "metric").join(means, "metric")
    shift = F.try_divide(F.col("recent_mean") - F.col("reference_mean"), F.nullif(F.col("reference_std"), F.lit(0.0)))
    return out.select(
        "metric",
        F.col("ref_total").alias("reference_rows"),
        F.col("new_total").alias("recent_rows"),
        "reference_mean",
        "recent_mean",
        shift.alias("mean_shift"),
        "psi",
        ((F.col("psi") >= psi_alert) | (F.abs(shift) >= shift_alert)).alias("alert"),
    )
