"""Forecasts, residuals, drift and estimates on small tables worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from kilowatch.operators.audit import feed_overlap_audit
from kilowatch.operators.forecasting import drift_monitor, forecast_load, residual_anomalies
from kilowatch.plans import jobs
from tests.helpers import measurements, utc_naive

MONDAY = dt.datetime(2024, 4, 29)


def load(spark, extra=()):
    """Twelve Mondays before ``MONDAY`` with 99 and 101 in turn at 10:00 and 11:00, then ``extra``."""
    past = [((MONDAY - dt.timedelta(weeks=w, hours=-h)).isoformat(), 99.0 + 2 * (w % 2)) for w in range(1, 13) for h in (10, 11)]
    rows = [(ts, "A", "consommation", value, '{"perimetre":"A"}', 1, ts) for ts, value in [*past, *extra]]
    return measurements(spark, rows)


def test_forecast_is_the_mean_of_the_same_time_in_the_last_weeks(spark):
    rows = forecast_load(load(spark), "2024-04-29T00:00:00Z").collect()
    assert len(rows) == 96
    found = {utc_naive(r.ts).hour: (r.forecast, r.samples, r.lower < 100 < r.upper) for r in rows if r.forecast is not None}
    assert found == {10: (100.0, 4, True), 11: (100.0, 4, True)}


def test_only_values_far_from_their_forecast_are_flagged(spark):
    seen = load(spark, [("2024-04-29T10:00:00", 150.0), ("2024-04-29T11:00:00", 101.0)])
    (row,) = residual_anomalies(seen, "2024-04-30T00:00:00Z").collect()
    assert (utc_naive(row.ts).hour, row.value, row.forecast, row.residual) == (10, 150.0, 100.0, 50.0)
    assert row.zscore >= row.threshold == 3.0


def test_drift_raises_an_alert_for_the_shifted_metric_alone(spark):
    rows = []
    for i in range(100):
        for day, shift in (("2024-04-01", 0), ("2024-04-25", 1000)):
            ts = (dt.datetime.fromisoformat(day) + dt.timedelta(minutes=i)).isoformat()
            rows += [(ts, "A", "steady", float(i), "k", 1, ts), (ts, "A", "shifted", float(i + shift), "k", 1, ts)]
    found = {r.metric: r for r in drift_monitor(measurements(spark, rows), "2024-05-01T00:00:00Z").collect()}
    assert {name: r.alert for name, r in found.items()} == {"steady": False, "shifted": True}
    assert found["steady"].psi == 0 and found["shifted"].recent_mean - found["shifted"].reference_mean == 1000


def test_feed_overlap_counts_repeats_and_revisions(spark):
    rows = [("m", "a", 1, 1.0), ("m", "a", 2, 1.0), ("m", "a", 3, 2.0), ("m", "b", 1, 1.0), ("m", "b", 1, None), ("n", "c", 1, None), ("n", "c", 2, 5.0)]
    out = feed_overlap_audit(spark.createDataFrame(rows, "metric string, ukey string, poll_id long, value double"))
    found = sorted((r.metric, r.readings, r.keys, r.repeated_keys, r.revised_keys, r.polls_max) for r in out.collect())
    assert found == [("m", 5, 2, 1, 1, 3), ("n", 2, 1, 1, 0, 2)]


def test_estimated_keys_are_close_to_the_exact_count(spark, sf001):
    log = spark.read.parquet(f"{sf001}/measurement_log.parquet")
    exact = log.groupBy(F.to_date("ts").alias("data_day"), "metric").agg(F.count_distinct("ukey").alias("n"))
    both = jobs.approx_daily_keys(spark, sf001).join(exact, ["data_day", "metric"], "full").collect()
    errors = [abs(r.approx_keys - r.n) / r.n for r in both]
    assert max(errors) <= 0.1 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
