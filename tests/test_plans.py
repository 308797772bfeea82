"""The physical plans the jobs rely on at scale."""

import re

from kilowatch.operators import anomaly as an
from kilowatch.operators import coverage as cov
from kilowatch.operators import versioning as ver
from kilowatch.plans import cycles, jobs
from kilowatch.session import materialize
from kilowatch.sources.store import LatestRows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.anomaly_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(metric), IsNotNull(ts), EqualTo(metric,consommation)" in p
    assert "ReadSchema: struct<ts:timestamp,source:string,metric:string,value:double" in p


def test_pooled_baseline_is_broadcast_and_no_python_runs(spark, sf001):
    p = plan(jobs.detect_anomalies(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert python_node not in p


def test_column_pruning_for_counts(spark, sf001):
    p = plan(jobs.insert_volume(spark, sf001))
    assert "ReadSchema: struct<inserted_at:timestamp>" in p


def test_versioning_shuffles_readings_by_key_and_run(spark, sf001):
    versions, _ = ver.version_readings(spark.read.parquet(f"{sf001}/reading_batches.parquet"),
                                       spark.read.parquet(f"{sf001}/measurement_log.parquet"), "2024-05-01T00:00:00")
    p = plan(versions)
    # Readings move by (ukey, run), so one key's readings spread over tasks; only the run
    # summaries and the log's state rows move by ukey alone.
    assert re.search(r"hashpartitioning\(ukey#\d+, _seg0#\d+L?", p)
    for python_node in ["BatchEvalPython", "ArrowEvalPython"]:
        assert python_node not in p


def test_latest_view_limits_each_key_before_the_shuffle(spark, sf001):
    p = spark.read.parquet(f"{sf001}/measurement_log.parquet").transform(ver.latest_measurements)
    text = p._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_compaction_limits_each_version_before_the_shuffle(spark, sf001):
    c = spark.read.parquet(f"{sf001}/measurement_log.parquet").transform(ver.compact_measurements)
    assert "WindowGroupLimit" in c._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"hashpartitioning\(ukey#\d+, version#\d+L?", plan(c))


def test_key_audits_reduce_before_keying(spark, sf001):
    p = plan(ver.version_integrity(spark.read.parquet(f"{sf001}/measurement_log.parquet")))
    assert "partial_count" in p and re.search(r"hashpartitioning\(ukey#\d+, version#\d+L?", p)


def test_feed_keys_are_merged_with_the_log(spark, sf001):
    fed = cycles.feed_readings(spark.read.parquet(f"{sf001}/feed_pages.parquet"))
    readings = materialize(fed.readings)
    log = spark.read.parquet(f"{sf001}/measurement_log.parquet")
    versions, _ = ver.version_readings(readings, ver.rows_of_keys(log, readings), "2024-05-01T00:00:00Z", order=cycles.FEED_ORDER, segment=cycles.FEED_SEGMENT)
    assert "BroadcastExchange" not in plan(versions)


def test_received_keys_are_merged_with_the_log(spark, sf001):
    readings, log = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("reading_batches", "measurement_log"))
    versions, _ = ver.version_readings(readings, log, "2024-05-01T00:00:00Z")
    assert "BroadcastExchange" not in plan(versions)


def test_latest_state_is_merged_with_the_readings(spark, sf001):
    assert "BroadcastExchange" not in plan(jobs.attach_latest_state(spark, sf001))


def test_revision_trail_moves_the_log_twice(spark, sf001):
    # Once to merge copies of a version, once to put a key's versions in order.
    assert plan(jobs.revision_trail(spark, sf001)).count("Exchange hashpartitioning") == 2


def test_readings_of_small_keys_move_once(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/reading_batches.parquet")
    versions, _ = ver.version_readings(readings, None, "2024-05-01T00:00:00Z")
    versions.collect()
    final = plan(versions).split("Initial Plan")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(ukey#", final)) == 1


def test_latest_rows_of_a_batch_are_merged_by_key(spark, sf001, tmp_path):
    latest = LatestRows(spark, str(tmp_path / "latest"))
    log = spark.read.parquet(f"{sf001}/measurement_log.parquet")
    latest.update(log)
    assert "BroadcastExchange" not in plan(latest.of_keys(log))


def test_stored_rows_of_received_keys_are_merged_by_key(spark, sf001):
    readings, log = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("reading_batches", "measurement_log"))
    assert "BroadcastExchange" not in plan(ver.rows_of_keys(log, readings))


def test_late_versions_are_found_without_a_broadcast(spark, sf001):
    readings, log = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("reading_batches", "measurement_log"))
    versions, _ = ver.version_readings(readings, ver.rows_of_keys(log, readings), "2024-05-01T00:00:00Z", extra=["received_at"])
    assert "BroadcastExchange" not in plan(versions.filter("month(ts) < month(received_at)"))
