"""Alerts do not depend on the order, the batches or the repeats in which anomalies arrive."""

from kilowatch.operators import anomaly as an
from kilowatch.schemas import ANOMALY
from kilowatch.streaming.alerts import anomaly_alerts
from tests.helpers import t, utc_naive
from tests.test_streaming import land, same


def deliver(spark, folder, part, rows):
    """rows: (ts text, source, zscore, dow)."""
    full = [(t(ts), source, "consommation", 1.0, z, 0.0, 1.0, 3.0, dow, 0, 0, t("2024-03-09T00:00:00")) for ts, source, z, dow in rows]
    spark.createDataFrame(full, ANOMALY).coalesce(1).write.mode("append").parquet(f"{folder}/{part}")


def test_late_anomalies_extend_open_and_join_alerts(spark, scratch_dir):
    run = lambda: anomaly_alerts(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/cp")
    found = lambda df: sorted((r.source, utc_naive(r.opened_at).isoformat(), utc_naive(r.last_at).isoformat(), r.anomalies, r.peak_zscore) for r in df.collect())
    deliver(spark, f"{scratch_dir}/in", "a", [
        ("2024-03-01T10:00:00", "A", 4.0, 0), ("2024-03-03T10:00:00.000001", "A", -5.0, 0),
        ("2024-03-01T10:00:00", "A", 4.0, 0), ("2024-03-02T10:00:00", "A", 9.0, 7), ("2024-03-02T10:00:00", "A", float("nan"), 0),
    ])
    assert found(run()) == [
        ("A", "2024-03-01T10:00:00", "2024-03-01T10:00:00", 1, 4.0),
        ("A", "2024-03-03T10:00:00.000001", "2024-03-03T10:00:00.000001", 1, -5.0),
    ]
    # Exactly 24 hours after the first anomaly, and a microsecond more than 24 hours before the last.
    deliver(spark, f"{scratch_dir}/in", "b", [("2024-03-02T10:00:00", "A", 5.0, 0), ("2024-02-01T00:00:00", "a", 3.5, 0)])
    assert found(run()) == [
        ("A", "2024-03-01T10:00:00", "2024-03-02T10:00:00", 2, 5.0),
        ("A", "2024-03-03T10:00:00.000001", "2024-03-03T10:00:00.000001", 1, -5.0),
        ("a", "2024-02-01T00:00:00", "2024-02-01T00:00:00", 1, 3.5),
    ]
    deliver(spark, f"{scratch_dir}/in", "c", [("2024-03-02T23:59:59", "A", 3.0, 0)])
    joined = [("A", "2024-03-01T10:00:00", "2024-03-03T10:00:00.000001", 4, 5.0), ("a", "2024-02-01T00:00:00", "2024-02-01T00:00:00", 1, 3.5)]
    assert found(run()) == joined
    deliver(spark, f"{scratch_dir}/in", "d", [("2024-03-02T23:59:59", "A", 3.0, 0), ("2024-03-04T00:00:00", "A", 3.0, 9)])
    assert found(run()) == joined
    rejected = spark.read.parquet(f"{scratch_dir}/out/quarantine/rows")
    assert [r.reasons for r in rejected.collect()] == [["dow"], ["dow"]]


def test_alerts_without_any_valid_anomaly(spark, scratch_dir):
    deliver(spark, f"{scratch_dir}/in", "a", [("2024-03-01T10:00:00", "A", None, 0)])
    assert anomaly_alerts(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/cp").count() == 0


def test_alerts_equal_those_of_the_whole_log_in_any_order(spark, sf001, scratch_dir):
    land(f"{sf001}/anomaly_log.parquet", f"{scratch_dir}/in", "zscore", 3)
    run = lambda files: anomaly_alerts(spark, f"{scratch_dir}/in/{files}", f"{scratch_dir}/out", f"{scratch_dir}/cp", max_files_per_trigger=1)
    run("part-00[0].parquet")
    out = run("part-*.parquet")
    checked = an.validate_anomalies(spark.read.parquet(f"{sf001}/anomaly_log.parquet"))
    expected = an.alerts_from_days(an.alert_days(an.alert_points(checked)))
    assert expected.count() > 0 and same(out, expected)
