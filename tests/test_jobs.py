"""Whole jobs on small inputs worked out by hand; all rows are made up for the test."""

import io
import json
import zipfile

from pyspark.sql import functions as F

from kilowatch.functions.keys import ukey
from kilowatch.operators import anomaly, audit, hourly, zones
from kilowatch.operators.versioning import latest_measurements
from kilowatch.plans import cycles, jobs
from kilowatch.sources.feed import feed_scan
from kilowatch.sources.history import lines_of, rejects_of, unpack_archives
from tests.helpers import measurements, t, utc_naive

LIVE, SETTLED, FINAL = "Données temps réel", "Données consolidées", "Données définitives"


def log(spark, rows):
    """rows: (ts text, zone, metric, value, nature, version, arrival text)."""
    m = measurements(spark, [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in rows])
    return m.withColumn("ukey", ukey(F.col("ts"), F.col("metric"), F.col("ukey"), F.col("source")))


def archive(lines):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("sheet.xls", "".join("\t".join(line) + "\n" for line in lines).encode("latin-1"))
    return data.getvalue()


def archives(spark, *sheets):
    none = io.BytesIO()
    zipfile.ZipFile(none, "w").close()
    rows = [(i, f"{i}.zip", t("2024-04-01T00:00:00"), bytearray(s)) for i, s in enumerate([*map(archive, sheets), none.getvalue()])]
    return spark.createDataFrame(rows, "archive_id long, file_name string, downloaded_at timestamp, content binary")


HEADER = ["Périmètre", "Nature", "Date", "Heures", "Consommation", "Gaz"]


def test_numbers_stay_as_written_in_feed_records(spark):
    body = '{"total_count": 2, "results": [{"a": 1.50, "b": "say \\"2.0\\", 3", "c": 1e3, "d": null, "e": -0.10}, {"a": 7, "b": "é\\\\"}]}'
    pages = spark.createDataFrame([(1, 1, t("2024-01-01T00:00:00"), t("2024-01-01T00:00:00"), 0, 100, body)], "page_id long, poll_id long, fetched_at timestamp, window_start timestamp, page_offset int, page_limit int, body string")
    records, rejected = feed_scan(pages)
    assert [r.record for r in records.orderBy("pos").collect()] == [{"a": "1.50", "b": 'say "2.0", 3', "c": "1e3", "d": None, "e": "-0.10"}, {"a": "7", "b": "é\\"}]
    assert rejected.count() == 0


def test_anomaly_cycle_counts_rows_without_a_value(spark, scratch_dir):
    days = [(f"2024-01-{d:02d}T12:00:00", "France", "consommation", 10.0 + d % 7 % 2, LIVE, 1, "2024-01-01T00:00:00") for d in range(1, 29)]
    m = log(spark, [*days, ("2024-01-29T12:00:00", "France", "consommation", 99.0, LIVE, 1, "2024-01-29T13:00:00"), ("2024-01-29T13:00:00", "France", "consommation", None, LIVE, 2, "2024-01-29T13:00:00")])
    p = anomaly.params("2024-01-29T14:00:00Z", min_samples=3)
    row = cycles.anomaly_cycle(spark, m, p, "2024-01-29T14:00:00Z", scratch_dir).first()
    assert row.rows_fetched == anomaly.anomaly_history(m, p).count() == 30
    assert row.rows_scored == 1 and row.rejected == 0
    empty = cycles.anomaly_cycle(spark, m.limit(0), p, "2024-01-29T14:00:00Z", f"{scratch_dir}/empty").first()
    assert tuple(empty)[1:] == (0, 0, 0, 0, 0)


def test_settled_values_come_from_the_most_settled_nature(spark):
    at = "2024-03-01T10:15:00"
    rows = [
        (at, "A", "load", 1.0, LIVE, 1, at), (at, "A", "load", 5.0, SETTLED, 1, at), (at, "A", "load", 9.0, FINAL, 1, at),
        ("2024-03-01T10:30:00", "A", "load", 2.0, LIVE, 1, at), ("2024-03-01T10:30:00", "A", "load", 4.0, "other", 1, at), ("2024-03-01T10:30:00", "A", "load", None, FINAL, 1, at),
        ("2024-03-01T11:00:00", "A", "load", float("nan"), FINAL, 1, at), ("2024-03-01T12:00:00", "A", "load", float("inf"), FINAL, 1, at),
    ]
    got = [(r.zone, r.metric, utc_naive(r.hour_start).hour, r.value, r.readings) for r in hourly.settled_hourly(latest_measurements(log(spark, rows))).collect()]
    assert got == [("A", "load", 10, 5.0, 3)]  # 9 at 10:15, 2 and 4 at 10:30


def test_load_features_go_by_clock_time(spark):
    hours = [("A", t(f"2024-03-0{d}T{h:02d}:00:00"), "consommation", v, 1) for d, h, v in [(1, 0, 1.0), (1, 1, 2.0), (1, 3, 4.0), (2, 1, 8.0), (2, 4, 16.0)]]
    table = spark.createDataFrame(hours, "zone string, hour_start timestamp, metric string, value double, readings long")
    got = {r.load: r for r in hourly.load_features(table).collect()}
    assert (got[4.0].lag_1h, got[4.0].mean_24h, got[4.0].std_24h) == (None, 1.5, 0.5**0.5)
    assert (got[8.0].lag_24h, got[8.0].mean_24h, got[8.0].mean_168h, got[8.0].dow) == (2.0, 3.0, 7 / 3, 5)
    assert (got[16.0].lag_24h, got[16.0].mean_24h, got[16.0].std_24h) == (None, 8.0, None)
    assert (got[1.0].mean_168h, got[1.0].std_24h) == (None, None)


def test_missing_days_are_filled_once(spark, scratch_dir):
    at = "2024-03-01T00:00:00"
    m = log(spark, [(at, "A", "consommation", 1.0, SETTLED, 1, at), ("2024-03-03T00:00:00", "A", "consommation", 3.0, SETTLED, 1, at)])
    sheet = [HEADER, *(["A", SETTLED, f"2024-03-0{d}", "12:00", str(10 * d), "5"] for d in (1, 2, 3)), ["footer"]]
    run = lambda: cycles.fill_missing_days(spark, m, archives(spark, sheet), "2024-03-04", "2024-04-15T00:00:00Z", "2024-05-01T00:00:00Z", scratch_dir)
    result = lambda df: {(r.data_day.day, r.source, r.metric): r.versions_stored for r in df.collect()}
    assert result(run()) == {(2, "A", "consommation"): 1, (4, "A", "consommation"): 0}
    assert result(run()) == {(4, "A", "consommation"): 0}


def test_bootstrap_rebuild_and_settlement(spark, scratch_dir):
    sheet = [HEADER, ["A", SETTLED, "2024-03-01", "12:00", "10", ""], ["A", SETTLED, "2024-03-01", "12:15", "ND", "7"], ["A", "", "2024-03-01", "12:30", "1", "1"], ["A", LIVE, "2024-03-01", "12:45", "1", ""]]
    archives(spark, sheet).write.parquet(f"{scratch_dir}/history_archives.parquet")
    at = "2024-03-02T00:00:00"
    log(spark, [("2024-03-01T12:00:00", "A", "consommation", 8.0, LIVE, 1, at), ("2024-03-01T12:15:00", "A", "gaz", None, LIVE, 1, at)]).write.parquet(f"{scratch_dir}/measurement_log.parquet")
    stored = jobs.bootstrap_history(spark, scratch_dir, store_root=f"{scratch_dir}/boot")
    assert sorted((r.metric, r.value, r.version) for r in stored.collect()) == [("consommation", 1.0, 1), ("consommation", 10.0, 1), ("gaz", 7.0, 1)]
    rejected = spark.read.parquet(f"{scratch_dir}/boot/run/quarantine/archives").collect()
    assert [(r.archive_id, r.reason) for r in rejected] == [(1, "no sheet member")]
    report = {r.metric: tuple(r)[4:] for r in jobs.settlement_report(spark, scratch_dir).collect()}
    assert report == {"consommation": (1, 1, 1, 2.0, 2.0), "gaz": (1, 0, 0, None, None)}


def test_models_exports_and_their_checks(spark, scratch_dir):
    at = "2024-03-01T00:00:00"
    m = log(spark, [(at, "A", "consommation", 1.0, LIVE, 1, at), (at, "A", "consommation", None, LIVE, 2, "2024-03-02T00:00:00")])
    checks = cycles.build_models(spark, m, "2024-03-03", f"{scratch_dir}/models").collect()
    assert len(checks) == 18 and [(c.model, c.column_name, c.failures) for c in checks if not c.passed] == [("latest", "value", 1)]
    assert spark.table("measurements_latest").count() == 1 and spark.table("stg_measurements").count() == 2
    m.write.parquet(f"{scratch_dir}/measurement_log.parquet")
    row = jobs.export_json(spark, scratch_dir, out=f"{scratch_dir}/json").first()
    exported = json.loads(row.json)
    assert exported["ukey"] == row.ukey and exported["value"] is None and exported["version"] == 2
    assert exported["ts"] in ("2024-03-01T00:00:00.000+00:00", "2024-03-01T00:00:00.000Z")


def test_stored_anomalies_are_reviewed(spark):
    at, later = "2024-03-01T10:00:00", "2024-03-02T00:00:00"
    anomalies = spark.createDataFrame(
        [(t(at), "A", m, v, 9.0, 10.0, 1.0, 3.0, t(i)) for m, v, i in [("holds", 20.0, at), ("holds", 20.0, later), ("gone", 20.0, at), ("erased", 20.0, at), ("missing", 20.0, at)]],
        "ts timestamp, source string, metric string, value double, zscore double, mean double, std double, threshold double, inserted_at timestamp",
    )
    m = log(spark, [(at, "A", "holds", 6.0, LIVE, 1, at), (at, "A", "holds", 14.0, FINAL, 1, at), (at, "A", "gone", 10.5, LIVE, 1, at), (at, "A", "erased", None, LIVE, 2, at)])
    got = {r.metric: (r.current_zscore, r.status) for r in anomaly.review_anomalies(anomalies, latest_measurements(m)).collect()}
    assert got == {"holds": (4.0, "holds"), "gone": (0.5, "withdrawn"), "erased": (None, "erased"), "missing": (None, "missing")}


def test_spellings_of_a_zone_are_joined(spark):
    names = lambda *x: spark.createDataFrame([(n,) for n in x], "name string")
    got = zones.zone_registry({"stored_rows": names("Île", "Île", "ÎLE", None, " "), "received_rows": names("Île", "Ile", "Île ")}).orderBy("zone").collect()
    assert [tuple(r) for r in got] == [("Ile", ["Ile"], 0, 1), ("Île", ["Île", "ÎLE", "Île", "Île "], 3, 2)]


def test_a_settlement_without_live_values(spark):
    at = "2024-03-01T00:00:00"
    archived = log(spark, [(at, "A", "gaz", 1.0, FINAL, 1, at), (at, "A", "gaz", float("inf"), SETTLED, 1, at)])
    got = audit.settlement_report(archived, archived.limit(0)).first()
    assert (got.zone, got.nature, got.archived, got.matched, got.bias) == ("A", FINAL, 1, 0, None)


def test_a_damaged_sheet_is_rejected_with_its_reason(spark):
    good = archive([HEADER, ["A", SETTLED, "2024-03-01", "12:00", "10", "5"]])
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("sheet.xls", "x" * 100)
    broken = data.getvalue().replace(b"x" * 50, b"y" * 50)
    table = spark.createDataFrame([(1, "a", bytearray(good)), (2, "b", bytearray(broken))], "archive_id long, file_name string, content binary")
    unpacked = unpack_archives(table)
    assert [(r.archive_id, r.reason) for r in rejects_of(unpacked).collect()] == [(2, "damaged sheet member")]
    assert lines_of(unpacked).count() == 2
