"""Rows of one key may lie in different months; nothing may depend on where."""

from pyspark.sql import functions as F

from kilowatch.functions.timefns import iso_instant
from kilowatch.operators.versioning import latest_where, version_readings, with_ukey
from kilowatch.plans import jobs
from kilowatch.sources.feed import parse_pages
from kilowatch.sources.store import BatchTable
from kilowatch.streaming.marts import stream_coverage
from tests.helpers import measurements, readings, t


def test_compaction_merges_copies_in_different_months(spark, scratch_dir):
    measurements(spark, [
        ("2024-01-31T23:45:00", "France", "load", 1.0, "k", 1, "2024-02-01T00:00:00"),
        ("2024-02-01T00:00:00", "France", "load", 2.0, "k", 1, "2024-02-02T00:00:00"),
        ("2024-03-01T00:00:00", "France", "load", 3.0, "other", 1, "2024-03-02T00:00:00"),
    ]).write.parquet(f"{scratch_dir}/measurement_log.parquet")
    got = jobs.compact_measurements(spark, scratch_dir, f"{scratch_dir}/store")
    assert sorted((r.ukey, r.value) for r in got.collect()) == [("k", 2.0), ("other", 3.0)]


def test_versions_go_on_from_a_row_in_another_month(spark):
    received = readings(spark, [(1, "2024-02-01T00:00:00", "France", "load", 5.0, "France", "n")])
    key = with_ukey(received).first().ukey
    log = measurements(spark, [("2024-01-01T00:00:00", "France", "load", 4.0, key, 7, "2024-01-02T00:00:00")])
    versions, _ = version_readings(received, log, "2024-03-01T00:00:00Z")
    assert [r.version for r in versions.collect()] == [8]


def test_coverage_moves_a_key_between_months(spark, scratch_dir):
    for day, row in (("1", ("2024-01-31T00:00:00", "France", "load", 1.0, "k", 1, "2024-02-01T00:00:00")), ("2", ("2024-02-01T00:00:00", "France", "load", 2.0, "k", 2, "2024-02-02T00:00:00"))):
        measurements(spark, [row]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
        got = stream_coverage(spark, f"{scratch_dir}/log", f"{scratch_dir}/mart", f"{scratch_dir}/checkpoint", "2024-02-02")
        assert got.agg(F.sum("rows_ingested")).first()[0] == 1, day


def test_latest_where_keeps_newer_versions_in_force(spark):
    log = measurements(spark, [
        ("2024-01-01T00:00:00", "France", "load", 1.0, "a", 1, "2024-01-02T00:00:00"),
        ("2024-01-01T00:00:00", "France", "other", 2.0, "a", 2, "2024-01-03T00:00:00"),
        ("2024-01-01T00:00:00", "France", "load", 3.0, "b", 1, "2024-01-02T00:00:00"),
    ])
    assert [r.ukey for r in latest_where(log, F.col("metric") == "load").collect()] == ["b"]


def test_only_full_dates_with_times_are_instants(spark):
    texts = ["12:30", "2024", "2024-01-01", "2024-01-01T12:30+01:00", "2024-01-01 12:30:05", "2024-01-01T12:30:00Z", "2024-13-01T00:00", None]
    got = spark.createDataFrame([(x,) for x in texts], "x string").select(iso_instant(F.col("x")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in got] == [False, False, False, True, True, True, False, False]


def test_text_after_a_page_makes_it_invalid(spark):
    good = ['{"results": [{"a": 1}]}', ' {"results": null} ', "null", "[]"]
    bad = ['{"results": []} xyz', '{"results": []}]', '{"results": []}}', '{"results": []}, {}', '{"results": [', "", None]
    rows = [(i, 1, t("2024-01-01T00:00:00"), t("2024-01-01T00:00:00"), 0, 100, body) for i, body in enumerate(good + bad)]
    got = parse_pages(spark.createDataFrame(rows, "page_id long, poll_id long, fetched_at timestamp, window_start timestamp, page_offset int, page_limit int, body string"))
    assert [r.valid for r in got.orderBy("page_id").collect()] == [True] * len(good) + [False] * len(bad)


def test_a_new_checkpoint_does_not_hide_new_batches(spark, scratch_dir):
    from kilowatch.schemas import MEASUREMENT, READING_BATCHES
    from kilowatch.streaming.ingest import stream_versions

    store = BatchTable(spark, f"{scratch_dir}/store", MEASUREMENT)
    for k in (1, 2):
        row = readings(spark, [(k, "2024-02-01T00:00:00", "France", "load", float(k), "France", "n")])
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in READING_BATCHES.fields if f.name not in row.columns]
        row.select("*", *missing).select(*[f.name for f in READING_BATCHES.fields]).write.parquet(f"{scratch_dir}/in{k}")
        got = stream_versions(spark, f"{scratch_dir}/in{k}", store, f"{scratch_dir}/checkpoint{k}", "2024-03-01T00:00:00Z", f"{scratch_dir}/run{k}")
        assert got.count() == k
