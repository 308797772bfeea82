"""Z-score anomalies against a weekday and time-of-day baseline.

A bucket is ``(dow, hour, minute)`` of the event time in UTC (Monday 0, raw minute). The
baseline is the mean, sample standard deviation and count of the training values per bucket;
a scored value is flagged when ``|value - mean| / std`` reaches the threshold. The pooled
baseline has at most 7 * 24 * 60 buckets whatever the data size, so it is broadcast; baselines
split by source grow with the number of zones and are joined by the planner's choice instead.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.numeric import finite, nan_to_null
from kilowatch.functions.timefns import bucket_columns, floor_to, instant, ts_lit
from kilowatch.operators.versioning import _reasons, latest_where

BUCKET = ["dow", "hour", "minute"]
ANOMALY_OUTPUT = ["ts", "source", "metric", "value", "zscore", "mean", "std", "threshold", "dow", "hour", "minute"]


@dataclass(frozen=True)
class DetectorParams:
    """Parameters of one detection run; the defaults are the production settings."""

    as_of: _dt.datetime
    metric: str = "consommation"
    lookback_days: int = 84
    eval_hours: int = 24
    threshold: float = 3.0
    min_samples: int = 20

    @property
    def window_start(self) -> _dt.datetime:
        return self.as_of - _dt.timedelta(days=self.lookback_days)

    @property
    def eval_start(self) -> _dt.datetime:
        return self.as_of - _dt.timedelta(hours=self.eval_hours)


def params(as_of, **kwargs) -> DetectorParams:
    return DetectorParams(as_of=instant(as_of), **kwargs)


def anomaly_history(m: DataFrame, p: DetectorParams) -> DataFrame:
    """Rows of the metric with ``ts`` in ``[as_of - lookback, as_of]``: every version, source
    and nature, NULL values included. Both predicates reach the Parquet scan."""
    return m.filter(
        (F.col("metric") == p.metric) & (F.col("ts") >= ts_lit(p.window_start)) & (F.col("ts") <= ts_lit(p.as_of))
    )


def split_train_eval(rows: DataFrame, eval_start: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Drop NULL (and NaN) values; training is ``ts < eval_start``, scoring ``ts >= eval_start``."""
    clean = rows.withColumn("value", nan_to_null(F.col("value"))).filter(F.col("ts").isNotNull() & F.col("value").isNotNull())
    clean = clean.select("*", *bucket_columns(F.col("ts")))
    return clean.filter(F.col("ts") < ts_lit(eval_start)), clean.filter(F.col("ts") >= ts_lit(eval_start))


def seasonal_stats(train: DataFrame, min_samples: int = 20, by: list[str] | None = None) -> DataFrame:
    """Mean, sample std (NULL for one sample or zero spread) and count per bucket, keeping
    buckets with at least ``min_samples`` values."""
    keys = [*(by or []), *BUCKET]
    stats = train.groupBy(*keys).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.count("*").alias("samples")
    )
    return stats.filter(F.col("samples") >= min_samples).withColumn("std", F.nullif(F.col("std"), F.lit(0.0)))


def flag_zscores(joined: DataFrame, threshold: float) -> DataFrame:
    """Score ``(value - mean) / std`` and keep ``|z| >= threshold``; a NULL std never flags."""
    z = F.try_divide(F.col("value") - F.col("mean"), F.col("std"))
    return (
        joined.withColumn("zscore", z)
        .withColumn("threshold", F.lit(float(threshold)))
        .filter(F.abs(F.col("zscore")) >= F.col("threshold"))
    )


@dataclass
class Detection:
    """The parts of one detection run, for reporting as well as the result."""

    rows: DataFrame
    baseline: DataFrame
    scored: DataFrame
    anomalies: DataFrame


def detect(m: DataFrame, p: DetectorParams, by: list[str] | None = None, latest_only: bool = False) -> Detection:
    """One detection run over the log ``m``.

    ``by`` splits the baseline further (``["source"]`` gives one per source); ``latest_only``
    scores and trains on the latest version of each key instead of every stored row.
    """
    source = latest_where(m, F.col("metric") == p.metric) if latest_only else m
    rows = anomaly_history(source, p)
    train, score = split_train_eval(rows, p.eval_start)
    baseline = seasonal_stats(train, p.min_samples, by)
    keys = [*(by or []), *BUCKET]
    ref = baseline if by else F.broadcast(baseline)
    scored = score.join(ref, keys, "inner")
    anomalies = flag_zscores(scored, p.threshold).select(*ANOMALY_OUTPUT)
    return Detection(rows, baseline, scored, anomalies)


def detect_anomalies(m: DataFrame, p: DetectorParams, by: list[str] | None = None, latest_only: bool = False) -> DataFrame:
    """Flagged rows: ts, source, metric, value, zscore, mean, std, threshold, dow, hour, minute."""
    return detect(m, p, by, latest_only).anomalies


def approx_bucket_quantiles(m: DataFrame, p: DetectorParams, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of training values per bucket
    (rank error at most 1/accuracy of the bucket's count), with no minimum-sample pruning."""
    train, _ = split_train_eval(anomaly_history(m, p), p.eval_start)
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        train.groupBy(*BUCKET)
        .agg(F.count("*").alias("samples"), q.alias("q"))
        .select(*BUCKET, "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def _day_number(c: Column) -> Column:
    return F.datediff(c, F.lit(_dt.date(1970, 1, 1)))


def backtest_anomalies(
    m: DataFrame,
    first_as_of: str | _dt.datetime,
    last_as_of: str | _dt.datetime,
    metric: str = "consommation",
    lookback_days: int = 84,
    threshold: float = 3.0,
    min_samples: int = 20,
) -> DataFrame:
    """Daily replay of the detector: one run per midnight from ``first_as_of`` to ``last_as_of``,
    each scoring its last 24 hours against its own trailing baseline.

    Instead of re-reading the window once per run, each bucket's values are reduced once to
    per-day partial sums (count, shifted sum, shifted sum of squares, min, max), and each run's
    baseline is a sliding range over those daily rows. The sums are shifted by the bucket's
    overall mean, so the variance keeps full precision; min equal to max marks zero spread.
    A value at exactly midnight belongs to two runs and is scored in both.
    """
    first = instant(first_as_of)
    last = instant(last_as_of)
    first_dn = (first.date() - _dt.date(1970, 1, 1)).days
    last_dn = (last.date() - _dt.date(1970, 1, 1)).days
    start = first - _dt.timedelta(days=lookback_days)
    rows = (
        m.filter((F.col("metric") == metric) & (F.col("ts") >= ts_lit(start)) & (F.col("ts") <= ts_lit(last)))
        .withColumn("value", nan_to_null(F.col("value")))
        .filter(F.col("value").isNotNull())
        .select("ts", "source", "metric", "value", *bucket_columns(F.col("ts")))
        .withColumn("dn", _day_number(F.to_date("ts")))
    )
    shift = rows.groupBy(*BUCKET).agg(F.avg("value").alias("k"))
    shifted = rows.join(F.broadcast(shift), BUCKET).withColumn("d", F.col("value") - F.col("k"))
    daily = shifted.groupBy(*BUCKET, "dn", "k").agg(
        F.count("*").alias("n"),
        F.sum("d").alias("s1"),
        F.sum(F.col("d") * F.col("d")).alias("s2"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    order = Window.partitionBy(*BUCKET).orderBy("dn")

    def trailing(lo: int, hi: int) -> list[Column]:
        w = order.rangeBetween(lo, hi)
        return [
            F.sum("n").over(w).alias("samples"),
            F.sum("s1").over(w).alias("s1w"),
            F.sum("s2").over(w).alias("s2w"),
            F.min("lo").over(w).alias("low"),
            F.max("hi").over(w).alias("high"),
        ]

    # Run dn + 1 trains on days [dn + 1 - lookback, dn - 1]; run dn (midnight rows) on [dn - lookback, dn - 2].
    next_run = daily.select(*BUCKET, "k", (F.col("dn") + 1).alias("run"), *trailing(-(lookback_days - 1), -1))
    same_run = daily.filter((F.col("hour") == 0) & (F.col("minute") == 0)).select(
        *BUCKET, "k", F.col("dn").alias("run"), *trailing(-lookback_days, -2)
    )
    n = F.col("samples")
    var = F.greatest((F.col("s2w") - F.col("s1w") * F.col("s1w") / n) / (n - 1), F.lit(0.0))
    baseline = (
        next_run.unionByName(same_run)
        .filter(F.col("run").between(first_dn, last_dn) & (n >= min_samples))
        .select(
            *BUCKET,
            "run",
            (F.col("k") + F.col("s1w") / n).alias("mean"),
            F.when((n > 1) & (F.col("high") > F.col("low")), F.sqrt(var)).alias("std"),
        )
    )
    midnight = F.col("ts") == F.to_timestamp(F.to_date("ts"))
    runs = F.when(midnight, F.array(F.col("dn") + 1, F.col("dn"))).otherwise(F.array(F.col("dn") + 1))
    scored = rows.select("*", F.explode(runs).alias("run")).filter(F.col("run").between(first_dn, last_dn))
    flagged = flag_zscores(scored.join(baseline, [*BUCKET, "run"]), threshold)
    as_of = F.to_timestamp(F.date_add(F.lit(_dt.date(1970, 1, 1)), F.col("run").cast("int")))
    return flagged.select(as_of.alias("as_of"), *ANOMALY_OUTPUT)


_MINUTE, _DAY = 60_000_000, 86_400_000_000  # microseconds


def rescore_ticks(m: DataFrame, first_us: int, last_us: int, step_minutes: int = 15, metric: str = "consommation", min_samples: int = 20) -> DataFrame:
    """Run the detector at every tick from ``first_us`` to ``last_us`` (microseconds since 1970).

    A tick lies every ``step_minutes``; it sees the rows that arrived before the next one, scores its
    last 24 hours and trains on the 83 days before those. Returns every anomaly once, with the scores
    of the first tick that flags it and that tick as ``inserted_at``.

    A value's bucket comes back every week, so its baseline is made of the same minute in the weeks
    before and changes from tick to tick only when late rows arrive. Values are reduced to partial sums
    by minute and arrival, and each baseline is a running total over these in order of arrival."""
    step, week, weeks = step_minutes * _MINUTE, 7 * _DAY, 12
    floor = lambda c, unit: c - F.pmod(c, F.lit(unit))
    us = F.unix_micros("ts")
    rows = (
        m.filter((F.col("metric") == metric) & (F.col("ts") >= F.timestamp_micros(F.lit(first_us - (weeks * 7 + 1) * _DAY))) & (F.col("ts") <= F.timestamp_micros(F.lit(last_us))))
        .withColumn("value", nan_to_null(F.col("value")))
        .filter(F.col("value").isNotNull())
        .select("ts", "source", "metric", "value", us.alias("us"), floor(us, _MINUTE).alias("at"), floor(F.unix_micros("inserted_at"), step).alias("seen"))
        .filter(F.col("seen") <= last_us)
        .withColumn("slot", F.pmod("at", F.lit(week)))
    )
    shift = rows.groupBy("slot").agg(F.avg("value").alias("k"))
    d = F.col("value") - F.col("k")
    parts = rows.join(F.broadcast(shift), "slot").groupBy("at", "seen", "k").agg(
        F.count("*").alias("n"), F.sum(d).alias("s1"), F.sum(d * d).alias("s2"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    parts = parts.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(weeks)))).withColumn("at", F.col("at") + F.col("back") * F.lit(week))
    # Only a tick at the value's own time reaches back the full 12 weeks, so it has a baseline of its own.
    opening = parts.filter((F.pmod("at", F.lit(step)) == 0) & (F.col("seen") <= F.col("at"))).withColumn("since", F.col("at"))
    later = parts.filter(F.col("back") < weeks).withColumn("since", F.greatest("seen", floor(F.col("at"), step) + step, F.lit(first_us)))
    parts = opening.withColumn("opening", F.lit(True)).unionByName(later.withColumn("opening", F.lit(False)))
    parts = parts.filter((F.col("since") <= F.least(F.col("at") + _DAY, F.lit(last_us))) & (F.col("at") + _DAY >= first_us))
    sums = [F.sum(c).alias(c) for c in ("n", "s1", "s2")] + [F.min("lo").alias("lo"), F.max("hi").alias("hi")]
    order = Window.partitionBy("at", "opening").orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.when(F.col("opening"), F.col("at")).otherwise(F.coalesce(F.lead("since").over(order) - 1, F.lit(last_us)))
    total = parts.groupBy("at", "opening", "since", "k").agg(*sums).select(
        "at", "since", "k", until.alias("until"), *(F.sum(c).over(so_far).alias(c) for c in ("n", "s1", "s2")), F.min("lo").over(so_far).alias("lo"), F.max("hi").over(so_far).alias("hi")
    )
    n = F.col("n")
    var = F.greatest((F.col("s2") - F.col("s1") * F.col("s1") / n) / (n - 1), F.lit(0.0))
    baseline = total.filter(n >= min_samples).select(
        "at", "since", "until", (F.col("k") + F.col("s1") / n).alias("mean"), F.when((n > 1) & (F.col("hi") > F.col("lo")), F.sqrt(var)).alias("std")
    )
    enter = F.greatest(floor(F.col("us") + step - 1, step), F.col("seen"), F.lit(first_us))
    leave = F.least(floor(F.col("us") + _DAY, step), F.lit(last_us))
    scored = rows.withColumn("enter", enter).withColumn("leave", leave).filter("enter <= leave").join(baseline, "at")
    scored = scored.filter("since <= leave and until >= enter").withColumn("tick", F.greatest("since", "enter"))
    flagged = flag_zscores(scored, DetectorParams.threshold).select("*", *bucket_columns(F.col("ts")))
    scores = [c for c in ANOMALY_OUTPUT if c not in ("ts", "source", "metric", "value")]
    found = flagged.groupBy("ts", "source", "metric", "value").agg(F.min_by(F.struct(*scores), "tick").alias("f"), F.min("tick").alias("tick"))
    return found.select("ts", "source", "metric", "value", "f.*", F.timestamp_micros("tick").alias("inserted_at"))


ANOMALY_REQUIRED = ["ts", "source", "metric", "zscore", "mean", "std", "threshold"]


def validate_anomalies(a: DataFrame) -> DataFrame:
    """Add ``reasons`` (NULL required fields, then out-of-range dow, hour, minute) and ``valid``."""
    checks = [(c, F.col(c).isNull()) for c in ANOMALY_REQUIRED] + [
        ("dow", F.col("dow").isNull() | ~F.col("dow").between(0, 6)),
        ("hour", F.col("hour").isNull() | ~F.col("hour").between(0, 23)),
        ("minute", F.col("minute").isNull() | ~F.col("minute").between(0, 59)),
    ]
    return a.withColumn("reasons", _reasons(checks)).withColumn("valid", F.size("reasons") == 0)


def dedupe_anomalies(a: DataFrame) -> DataFrame:
    """One row per ``(ts, source, metric, value)`` (NULLs equal) with the scores of its first
    delivery, its first and last arrival and the number of deliveries. The aggregate combines
    map-side, so a much-repeated anomaly does not concentrate rows in one task."""
    first = F.min_by(F.struct("zscore", "mean", "std", "threshold", "dow", "hour", "minute"), "inserted_at")
    g = a.groupBy("ts", "source", "metric", "value").agg(
        first.alias("f"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
        F.count("*").alias("deliveries"),
    )
    return g.select(
        "ts", "source", "metric", "value", "f.*", "first_inserted_at", "last_inserted_at", "deliveries"
    )


def alert_points(checked: DataFrame) -> DataFrame:
    """The anomalies that count towards alerts: one row per ``(source, metric, ts)`` with its highest
    and lowest score, from the valid rows of ``validate_anomalies`` whose score is a number."""
    scored = checked.filter(F.col("valid") & ~F.isnan("zscore"))
    return scored.groupBy("source", "metric", "ts").agg(F.max("zscore").alias("highest"), F.min("zscore").alias("lowest"))


def alert_days(points: DataFrame) -> DataFrame:
    """Points summed up per series and UTC day; a point may come several times.

    Two instants of one day are less than 24 hours apart, so a day's anomalies are always in one
    alert, and a series has at most one row a day to put in order, however many anomalies it has."""
    once = points.groupBy("source", "metric", "ts").agg(F.max("highest").alias("highest"), F.min("lowest").alias("lowest"))
    return once.groupBy("source", "metric", F.date_format("ts", "yyyy-MM-dd").alias("day")).agg(
        F.min("ts").alias("opened_at"), F.max("ts").alias("last_at"), F.count("*").alias("anomalies"), F.max("highest").alias("highest"), F.min("lowest").alias("lowest")
    )


def alerts_from_days(days: DataFrame) -> DataFrame:
    """Join a series' days into alerts: a quiet time of more than 24 hours ends one.

    ``peak_zscore`` is the score furthest from 0, the positive one on a tie."""
    order = Window.partitionBy("source", "metric").orderBy("opened_at")
    quiet = F.unix_micros("opened_at") - F.unix_micros(F.lag("last_at").over(order))
    numbered = days.withColumn("opens", F.coalesce((quiet > _DAY).cast("int"), F.lit(1))).withColumn("alert", F.sum("opens").over(order))
    found = numbered.groupBy("source", "metric", "alert").agg(
        F.min("opened_at").alias("opened_at"), F.max("last_at").alias("last_at"), F.sum("anomalies").alias("anomalies"), F.max("highest").alias("highest"), F.min("lowest").alias("lowest")
    )
    peak = F.when(F.col("highest") >= -F.col("lowest"), F.col("highest")).otherwise(F.col("lowest"))
    return found.select("source", "metric", "opened_at", "last_at", "anomalies", peak.alias("peak_zscore"))


def review_anomalies(anomalies: DataFrame, latest: DataFrame) -> DataFrame:
    """Score stored anomalies again with today's values: holds, withdrawn, erased or missing.

    An anomaly is a distinct ``(ts, source, metric, value)`` with finite statistics, taken from its last
    delivery. It is matched with the latest rows of its source and metric at the same second; of
    several natures the score furthest from 0 counts, the positive one on a tie."""
    known = [finite(F.col(name)) for name in ("value", "mean", "std", "threshold")]
    key = ["ts", "source", "metric", "value"]
    last = F.max(F.struct("inserted_at", "mean", "std", "threshold")).alias("last")
    stored = anomalies.filter(known[0] & known[1] & known[2] & known[3] & (F.col("std") > 0)).groupBy(*key).agg(last)
    stored = stored.withColumn("at", floor_to(F.col("ts"), 1))
    now = latest.select("source", "metric", floor_to(F.col("ts"), 1).alias("at"), nan_to_null(F.col("value")).alias("current"), F.lit(True).alias("found"))
    z = (F.col("current") - F.col("last.mean")) / F.col("last.std")
    scored = stored.join(now, ["source", "metric", "at"], "left").withColumn("z", z)
    scored = scored.groupBy(*key, "last").agg(F.max_by("z", F.when(F.col("z").isNotNull(), F.struct(F.abs("z"), F.col("z")))).alias("current_zscore"), F.max("found").alias("found"))
    status = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("current_zscore").isNull(), "erased")
        .when(F.abs("current_zscore") >= F.col("last.threshold"), "holds")
        .otherwise("withdrawn")
    )
    return scored.select(*key, "current_zscore", status.alias("status"))
