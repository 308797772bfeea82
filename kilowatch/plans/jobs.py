"""Job entry points: each takes a session and the folder holding the input tables.

The keyword parameters default to a standard run over the tables' span (January to April
2024). Jobs that write (stores, marts, quarantine, exports) do so in a fresh folder under the
session's work root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions import keys
from kilowatch.functions.timefns import ts_lit
from kilowatch.operators import anomaly as an
from kilowatch.operators import audit, coverage as cov, forecasting, hourly, logs, reads, zones
from kilowatch.operators import quality as q
from kilowatch.operators import versioning as ver
from kilowatch.operators.normalize import (
    canonicalize_metrics as _canonicalize,
    history_zones,
    melt_readings as _melt,
    recent_records as _recent,
    resolve_event_time as _resolve,
)
from kilowatch.plans import cycles
from kilowatch.schemas import ANOMALY, ANOMALY_COLUMNS, MEASUREMENT, MEASUREMENT_COLUMNS
from kilowatch.session import configure, materialize, run_dir
from kilowatch.sources import feed as feed_src
from kilowatch.sources import history as hist_src
from kilowatch.sources.store import BatchTable, PublishedTable, write_rows
from kilowatch.sources.tables import read_table, table_path

AS_OF = "2024-04-30T00:00:00Z"
TODAY = "2024-05-02"
INSERTED_AT = "2024-05-01T00:00:00Z"
HISTORY_AS_OF = "2024-04-15T00:00:00Z"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "measurement_log")


def _latest(spark, data_dir) -> DataFrame:
    return ver.latest_measurements(_log(spark, data_dir))


def _table(spark, data_dir, name) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


# Revision log views and audits -------------------------------------------------------------


def scan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view: the log's seven columns, every row."""
    return _log(spark, data_dir).select(*MEASUREMENT_COLUMNS)


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every key."""
    return _latest(spark, data_dir)


def compact_measurements(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge duplicate ``(ukey, version)`` rows, rewriting only the months that hold any; returns the
    compacted log, made of the rewritten months and the others as they are."""
    current = _log(spark, data_dir).withColumn("month", keys.month_of(F.col("ts")))
    copies = current.groupBy("ukey", "version").agg(F.count("*").alias("rows"), F.collect_set("month").alias("months"))
    dup_months = [r["month"] for r in copies.filter("rows > 1").select(F.explode("months").alias("month")).distinct().collect()]
    if not dup_months:
        return current.select(*MEASUREMENT_COLUMNS)
    store = BatchTable(spark, store_root or f"{run_dir(spark, 'compact_measurements')}/store", MEASUREMENT)
    affected = keys.in_months(F.col("ts"), dup_months)
    rewritten = store.append(ver.compact_measurements(current.filter(affected)))
    return current.filter(~affected).select(*MEASUREMENT_COLUMNS).unionByName(rewritten.select(*MEASUREMENT_COLUMNS))


def snapshot_as_of(spark, data_dir, at: str = "2024-03-01T00:00:00Z") -> DataFrame:
    return ver.snapshot_as_of(_log(spark, data_dir), at)


def revision_trail(spark, data_dir) -> DataFrame:
    return ver.revision_trail(_log(spark, data_dir))


def version_integrity(spark, data_dir) -> DataFrame:
    return ver.version_integrity(_log(spark, data_dir))


def count_measurements(spark, data_dir) -> DataFrame:
    return reads.count_measurements(_log(spark, data_dir))


def metric_inventory(spark, data_dir) -> DataFrame:
    return audit.metric_inventory(_log(spark, data_dir))


def source_perimetre_mismatch(spark, data_dir) -> DataFrame:
    return audit.source_perimetre_mismatch(_log(spark, data_dir))


def nature_conflicts(spark, data_dir) -> DataFrame:
    return audit.nature_conflicts(_latest(spark, data_dir))


def ingest_latency(spark, data_dir) -> DataFrame:
    return audit.ingest_latency(_log(spark, data_dir))


def late_arrivals(spark, data_dir) -> DataFrame:
    return audit.late_arrivals(_log(spark, data_dir))


def revision_activity(spark, data_dir) -> DataFrame:
    return audit.revision_activity(_log(spark, data_dir))


def forecast_accuracy(spark, data_dir) -> DataFrame:
    return audit.forecast_accuracy(ver.latest_where(_log(spark, data_dir), F.col("metric").isin("consommation", *audit.HORIZONS)))


def approx_daily_keys(spark, data_dir) -> DataFrame:
    return audit.approx_daily_keys(_log(spark, data_dir))


def check_not_null(spark, data_dir) -> DataFrame:
    """NULL counts of all seven columns of the raw log and of the latest view."""
    m = _log(spark, data_dir).select(*MEASUREMENT_COLUMNS)
    return q.null_counts(m, "staging", MEASUREMENT_COLUMNS).unionByName(
        q.null_counts(ver.latest_measurements(m), "latest", MEASUREMENT_COLUMNS)
    )


# Reads and dashboards -------------------------------------------------------------------------


def filter_series(spark, data_dir, start="2024-03-01T00:00:00Z", end="2024-03-07T23:59:59Z",
                  source="France", metric="consommation", ukey="") -> DataFrame:
    return reads.filter_series(_log(spark, data_dir), start, end, source, metric, ukey)


def list_measurements(spark, data_dir, start=None, end=None, source=None, metric="consommation",
                      ukey=None, limit=100, order="desc") -> DataFrame:
    return reads.list_measurements(_log(spark, data_dir), start, end, source, metric, ukey, limit, order)


def list_latest(spark, data_dir, ukey=None, limit=100, order="desc") -> DataFrame:
    return reads.list_latest(_latest(spark, data_dir), ukey, limit, order)


def list_anomalies(spark, data_dir, start="2024-04-01T00:00:00Z", end=None, source=None,
                   metric="consommation", limit=500, order="asc") -> DataFrame:
    return reads.list_anomalies(_table(spark, data_dir, "anomaly_log"), start, end, source, metric, limit, order)


def insert_volume(spark, data_dir, start="2024-03-01T00:00:00Z", end="2024-03-08T00:00:00Z") -> DataFrame:
    return reads.insert_volume(_log(spark, data_dir), start, end)


def load_vs_forecast(spark, data_dir, limit: int = 1000) -> DataFrame:
    return reads.load_vs_forecast(_log(spark, data_dir), limit)


def latest_wide(spark, data_dir) -> DataFrame:
    return reads.latest_wide(_latest(spark, data_dir))


def export_json(spark, data_dir, metric: str = "consommation", out: str | None = None) -> DataFrame:
    """Write the latest rows of ``metric`` as JSON lines and return ``(ukey, json)`` read back."""
    latest = ver.latest_where(_log(spark, data_dir), F.col("metric") == metric)
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
    doc = F.to_json(
        F.struct(
            F.date_format("ts", iso).alias("ts"),
            "source",
            "metric",
            "value",
            "ukey",
            "version",
            F.date_format("inserted_at", iso).alias("inserted_at"),
        ),
        {"ignoreNullFields": "false"},
    )
    out = out or f"{run_dir(spark, 'export_json')}/json"
    latest.select(doc.alias("value")).write.mode("errorifexists").text(out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$.ukey").alias("ukey"), F.col("value").alias("json"))


# Coverage and models ---------------------------------------------------------------------------


def daily_ingestion(spark, data_dir) -> DataFrame:
    return cov.daily_ingestion(_latest(spark, data_dir))


def daily_coverage(spark, data_dir, today=TODAY, mart_root: str | None = None) -> DataFrame:
    """Build the coverage mart, replace the published table and return it read back."""
    mart = PublishedTable(spark, mart_root or f"{run_dir(spark, 'daily_coverage')}/fct_ingestion_daily_coverage")
    mart.publish(cov.daily_coverage(_latest(spark, data_dir), today))
    return mart.read()


def missing_day_runs(spark, data_dir, today=TODAY) -> DataFrame:
    return cov.missing_day_runs(cov.daily_coverage(_latest(spark, data_dir), today))


def slot_coverage(spark, data_dir) -> DataFrame:
    return cov.slot_coverage(_latest(spark, data_dir))


def build_models(spark, data_dir, today=TODAY) -> DataFrame:
    return cycles.build_models(spark, _log(spark, data_dir), today, run_dir(spark, "build_models"))


# Anomalies -------------------------------------------------------------------------------------


def _params(as_of=AS_OF, **kw) -> an.DetectorParams:
    return an.params(as_of, **kw)


def anomaly_history(spark, data_dir, as_of=AS_OF, metric="consommation", lookback_days=84) -> DataFrame:
    return an.anomaly_history(_log(spark, data_dir), _params(as_of, metric=metric, lookback_days=lookback_days)).select(*MEASUREMENT_COLUMNS)


def seasonal_stats(spark, data_dir, as_of=AS_OF, min_samples=20) -> DataFrame:
    p = _params(as_of, min_samples=min_samples)
    train, _ = an.split_train_eval(an.anomaly_history(_log(spark, data_dir), p), p.eval_start)
    return an.seasonal_stats(train, p.min_samples)


def detect_anomalies(spark, data_dir, as_of=AS_OF, min_samples=20, threshold=3.0) -> DataFrame:
    return an.detect_anomalies(_log(spark, data_dir), _params(as_of, min_samples=min_samples, threshold=threshold))


def detect_anomalies_by_source(spark, data_dir, as_of=AS_OF, min_samples=20) -> DataFrame:
    return an.detect_anomalies(_log(spark, data_dir), _params(as_of, min_samples=min_samples), by=["source"])


def detect_anomalies_latest_only(spark, data_dir, as_of=AS_OF, min_samples=20) -> DataFrame:
    return an.detect_anomalies(_log(spark, data_dir), _params(as_of, min_samples=min_samples), latest_only=True)


def backtest_anomalies(spark, data_dir, first="2024-01-02T00:00:00Z", last="2024-05-01T00:00:00Z", min_samples=20) -> DataFrame:
    return an.backtest_anomalies(_log(spark, data_dir), first, last, min_samples=min_samples)


def approx_bucket_quantiles(spark, data_dir, as_of=AS_OF) -> DataFrame:
    return an.approx_bucket_quantiles(_log(spark, data_dir), _params(as_of))


def anomaly_cycle(spark, data_dir, as_of=AS_OF, inserted_at="2024-04-30T00:00:00Z", min_samples=20) -> DataFrame:
    return cycles.anomaly_cycle(spark, _log(spark, data_dir), _params(as_of, min_samples=min_samples), inserted_at,
                                run_dir(spark, "anomaly_cycle"))


def validate_anomalies(spark, data_dir) -> DataFrame:
    """Every delivered anomaly with its reasons; rejected rows also go to a quarantine table."""
    checked = an.validate_anomalies(_table(spark, data_dir, "anomaly_log").select(*ANOMALY_COLUMNS))
    write_rows(checked.filter(~F.col("valid")), f"{run_dir(spark, 'validate_anomalies')}/quarantine")
    return checked


def append_anomalies(spark, data_dir, store_root: str | None = None) -> DataFrame:
    """Append the valid delivered anomalies to the month-partitioned anomaly store, without
    deduplication; rejected rows go to quarantine. Returns the rows written, with month."""
    root = store_root or run_dir(spark, "append_anomalies")
    checked = materialize(an.validate_anomalies(_table(spark, data_dir, "anomaly_log").select(*ANOMALY_COLUMNS)))
    write_rows(checked.filter(~F.col("valid")), f"{root}/quarantine/{ts_suffix()}")
    store = BatchTable(spark, f"{root}/anomalies", ANOMALY, sort_cols=("metric", "ts", "source"))
    return store.append(checked.filter("valid"))


def ts_suffix() -> str:
    from kilowatch.session import new_id

    return new_id()


def dedupe_anomalies(spark, data_dir) -> DataFrame:
    return an.dedupe_anomalies(_table(spark, data_dir, "anomaly_log"))


def review_anomalies(spark, data_dir) -> DataFrame:
    """Which delivered anomalies still hold against today's values."""
    return an.review_anomalies(_table(spark, data_dir, "anomaly_log"), _latest(spark, data_dir))


def _latest_load(spark, data_dir) -> DataFrame:
    return ver.latest_where(_log(spark, data_dir), F.col("metric") == "consommation")


def forecast_load(spark, data_dir, as_of="2024-05-01T00:00:00Z") -> DataFrame:
    return forecasting.forecast_load(_latest_load(spark, data_dir), as_of)


def residual_anomalies(spark, data_dir, as_of=AS_OF) -> DataFrame:
    return forecasting.residual_anomalies(_latest_load(spark, data_dir), as_of)


def drift_monitor(spark, data_dir, as_of="2024-05-01T00:00:00Z") -> DataFrame:
    return forecasting.drift_monitor(_log(spark, data_dir), as_of)


# Received readings and versioning ---------------------------------------------------------------


def _readings(spark, data_dir) -> DataFrame:
    return _table(spark, data_dir, "reading_batches")


def validate_readings(spark, data_dir) -> DataFrame:
    checked = ver.validate_readings(_readings(spark, data_dir))
    write_rows(checked.filter(~F.col("valid")), f"{run_dir(spark, 'validate_readings')}/quarantine")
    return checked.select("seq", "valid", "reasons")


def sanitize_nulls(spark, data_dir) -> DataFrame:
    return ver.sanitize_nulls(_readings(spark, data_dir)).select("seq", "value")


def with_ukey(spark, data_dir) -> DataFrame:
    return ver.with_ukey(_readings(spark, data_dir)).select("seq", "ukey")


def attach_latest_state(spark, data_dir) -> DataFrame:
    keyed = ver.with_ukey(_readings(spark, data_dir))
    return ver.attach_latest_state(keyed, _log(spark, data_dir)).select("seq", "ukey", "stored_value", "stored_version")


def _versioned_store(spark, data_dir, name, store_root):
    """A store over the log as its read-only base, and its folder."""
    root = store_root or run_dir(spark, name)
    return root, BatchTable(spark, f"{root}/store", MEASUREMENT, base=_log(spark, data_dir))


def _state_for(store: BatchTable, readings: DataFrame) -> DataFrame:
    """The stored rows of the readings' keys, which hold their current state."""
    return ver.rows_of_keys(store.read(), readings)


def version_readings(spark, data_dir, inserted_at=INSERTED_AT, store_root: str | None = None) -> DataFrame:
    """Version the received readings against the log, append them to the store and return
    the versions written; invalid readings are quarantined with their reasons."""
    root, store = _versioned_store(spark, data_dir, "version_readings", store_root)
    received = _readings(spark, data_dir)
    versions, bad = ver.version_readings(received, _state_for(store, received), inserted_at)
    write_rows(bad.select("seq", "reasons"), f"{root}/quarantine")
    written = store.append(versions)
    return written.select(*MEASUREMENT_COLUMNS)


def append_measurements(spark, data_dir, inserted_at=INSERTED_AT, store_root: str | None = None) -> DataFrame:
    """Append the versions of the received readings; one row per month written with its rows."""
    root, store = _versioned_store(spark, data_dir, "append_measurements", store_root)
    received = _readings(spark, data_dir)
    versions, bad = ver.version_readings(received, _state_for(store, received), inserted_at)
    write_rows(bad.select("seq", "reasons"), f"{root}/quarantine")
    written = store.append(versions)
    return written.groupBy("month").agg(F.count("*").alias("rows"))


def apply_late_revisions(spark, data_dir, inserted_at=INSERTED_AT, store_root: str | None = None) -> DataFrame:
    """Versions of readings whose event month precedes their arrival month; only they are
    appended, so only their months are written."""
    root, store = _versioned_store(spark, data_dir, "apply_late_revisions", store_root)
    received = _readings(spark, data_dir)
    versions, _ = ver.version_readings(received, _state_for(store, received), inserted_at, extra=["received_at"])
    late = materialize(versions.filter(keys.month_of(F.col("ts")) < keys.month_of(F.col("received_at"))))
    store.append(late)
    return late


# Feed ------------------------------------------------------------------------------------------


def _pages(spark, data_dir) -> DataFrame:
    return _table(spark, data_dir, "feed_pages")


def _scanned(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """Records and rejected pages of every poll; the pages are decoded once for both."""
    return feed_src.scan_parsed(cycles.decode_pages(_pages(spark, data_dir)))


def _feed_columns(records: DataFrame) -> DataFrame:
    return records.select("poll_id", "page_id", "pos", "window_start", "fetched_at", "record")


def read_feed_pages(spark, data_dir) -> DataFrame:
    records, rejected = feed_src.read_parsed(cycles.decode_pages(_pages(spark, data_dir)))
    write_rows(rejected, f"{run_dir(spark, 'read_feed_pages')}/rejected_pages")
    return _feed_columns(records)


def feed_scan(spark, data_dir) -> DataFrame:
    records, rejected = _scanned(spark, data_dir)
    write_rows(rejected, f"{run_dir(spark, 'feed_scan')}/rejected_pages")
    return _feed_columns(records)


def resolve_event_time(spark, data_dir) -> DataFrame:
    records, _ = _scanned(spark, data_dir)
    accepted, rejected = _resolve(records)
    write_rows(rejected, f"{run_dir(spark, 'resolve_event_time')}/rejected_records")
    return accepted.select("page_id", "pos", "ts")


def recent_records(spark, data_dir) -> DataFrame:
    records, _ = _scanned(spark, data_dir)
    accepted, _ = _resolve(records)
    return _recent(accepted).select("page_id", "pos", "ts")


def melt_readings(spark, data_dir) -> DataFrame:
    records, _ = _scanned(spark, data_dir)
    accepted, _ = _resolve(records)
    return _melt(_recent(accepted)).select("page_id", "pos", "metric", "ts", "source", "perimetre", "nature", "value")


def feed_overlap_audit(spark, data_dir) -> DataFrame:
    records, _ = _scanned(spark, data_dir)
    accepted, _ = _resolve(records)
    return audit.feed_overlap_audit(ver.with_ukey(_melt(_recent(accepted))))


def ingest_cycle(spark, data_dir, inserted_at=INSERTED_AT, store_root: str | None = None) -> DataFrame:
    """One ingest cycle of every feed poll into the store holding the log."""
    root, store = _versioned_store(spark, data_dir, "ingest_cycle", store_root)
    written, _ = cycles.ingest_feed(
        spark, _pages(spark, data_dir), store, inserted_at, f"{root}/run",
        history=_table(spark, data_dir, "history_archives"), history_as_of=HISTORY_AS_OF,
    )
    return written


# History ---------------------------------------------------------------------------------------


def _archives(spark, data_dir) -> DataFrame:
    return _table(spark, data_dir, "history_archives")


def read_history_archives(spark, data_dir) -> DataFrame:
    archives = _archives(spark, data_dir)
    write_rows(hist_src.rejected_archives(archives), f"{run_dir(spark, 'read_history_archives')}/rejected")
    return hist_src.read_history_archives(archives)


def read_history_tsv(spark, data_dir) -> DataFrame:
    return hist_src.read_history_tsv(cycles.history_lines(_archives(spark, data_dir)))


def canonicalize_metrics(spark, data_dir) -> DataFrame:
    lines = cycles.history_lines(_archives(spark, data_dir))
    headers = hist_src.sheet_headers(lines).select(F.explode("headers").alias("header"))
    return _canonicalize(headers)


def bootstrap_history(spark, data_dir, as_of=HISTORY_AS_OF, inserted_at=INSERTED_AT, store_root=None) -> DataFrame:
    """Load the archives into a new, empty store; returns the versions stored."""
    root = store_root or run_dir(spark, "bootstrap_history")
    store = BatchTable(spark, f"{root}/store", MEASUREMENT)
    written, _ = cycles.bootstrap(spark, _archives(spark, data_dir), store, as_of, inserted_at, f"{root}/run")
    return written


def rebuild_store(spark, data_dir, history_as_of=HISTORY_AS_OF, inserted_at=INSERTED_AT, root=None) -> DataFrame:
    written, _ = cycles.rebuild(
        spark, _archives(spark, data_dir), _pages(spark, data_dir), root or run_dir(spark, "rebuild_store"),
        history_as_of, inserted_at,
    )
    return written


def fill_missing_days(spark, data_dir, today=TODAY, as_of=HISTORY_AS_OF, inserted_at=INSERTED_AT, root=None) -> DataFrame:
    """Fill missing days of the coverage mart from the archives; one row per gap."""
    root = root or run_dir(spark, "fill_missing_days")
    return cycles.fill_missing_days(spark, _log(spark, data_dir), _archives(spark, data_dir), today, as_of, inserted_at, root)


def settlement_report(spark, data_dir) -> DataFrame:
    """Archived values against those that came live, per zone, metric, nature and month."""
    archived = materialize(bootstrap_history(spark, data_dir))
    return audit.settlement_report(ver.latest_measurements(archived), _latest(spark, data_dir))


def zone_registry(spark, data_dir) -> DataFrame:
    """All spellings of every zone in stored, live, historical and received data."""
    records, _ = _scanned(spark, data_dir)
    return zones.zone_registry(
        {
            "stored_rows": _log(spark, data_dir).select(F.col("source").alias("name")),
            "feed_records": records.select(F.col("record")["perimetre"].alias("name")),
            "history_lines": history_zones(cycles.history_lines(_archives(spark, data_dir))),
            "received_rows": _readings(spark, data_dir).select(F.col("perimetre").alias("name")),
        }
    )


# Hourly values ---------------------------------------------------------------------------------


def settled_hourly(spark, data_dir) -> DataFrame:
    """One value per zone, metric and hour, from the most settled nature at each instant."""
    return hourly.settled_hourly(_latest(spark, data_dir))


def load_features(spark, data_dir, out: str | None = None) -> DataFrame:
    """The feature table for load forecasts, written and read back."""
    loads = hourly.settled_hourly(_latest_load(spark, data_dir))
    return write_rows(hourly.load_features(loads), out or f"{run_dir(spark, 'load_features')}/features")


def generation_mix(spark, data_dir) -> DataFrame:
    """The share of every energy source in each zone's generation, by day."""
    latest = ver.latest_where(_log(spark, data_dir), F.col("metric").isin(hourly.GENERATION))
    return hourly.generation_mix(hourly.settled_hourly(latest))


# Logs ------------------------------------------------------------------------------------------


def search_logs(spark, data_dir, container="ingest-worker", contains="rejected",
                start="2024-02-01T00:00:00Z", end="2024-02-29T23:59:59Z") -> DataFrame:
    return logs.search_logs(_table(spark, data_dir, "service_logs"), container, contains, start, end)


def log_level_summary(spark, data_dir) -> DataFrame:
    return logs.log_level_summary(_table(spark, data_dir, "service_logs"))


def log_multiline_events(spark, data_dir) -> DataFrame:
    return logs.log_multiline_events(_table(spark, data_dir, "service_logs"))


# Streams ---------------------------------------------------------------------------------------


def _stream_root(spark, name, root):
    return root or run_dir(spark, name)


def stream_ingest(spark, data_dir, inserted_at=INSERTED_AT, root=None) -> DataFrame:
    """Ingest the feed pages as a stream into a store over the log; returns the appended versions."""
    from kilowatch.streaming import file_glob
    from kilowatch.streaming.ingest import stream_ingest as run

    m = _log(spark, data_dir)
    root = _stream_root(spark, "stream_ingest", root)
    store = BatchTable(spark, f"{root}/store", MEASUREMENT, base=m)
    return run(spark, file_glob(table_path(data_dir, "feed_pages")), store, f"{root}/checkpoint", inserted_at, f"{root}/run")


def stream_versions(spark, data_dir, inserted_at=INSERTED_AT, root=None) -> DataFrame:
    """Change capture over the received readings as a stream; returns the emitted versions."""
    from kilowatch.streaming import file_glob
    from kilowatch.streaming.ingest import stream_versions as run

    m = _log(spark, data_dir)
    root = _stream_root(spark, "stream_versions", root)
    store = BatchTable(spark, f"{root}/store", MEASUREMENT, base=m)
    return run(spark, file_glob(table_path(data_dir, "reading_batches")), store, f"{root}/checkpoint", inserted_at, f"{root}/run")


def key_state_at_arrival(spark, data_dir, root=None) -> DataFrame:
    """The stored version and value of each arriving batch's keys, as they stood at its arrival."""
    from kilowatch.streaming import file_glob
    from kilowatch.streaming.ingest import key_state_at_arrival as run

    log = _log(spark, data_dir)
    root = _stream_root(spark, "key_state_at_arrival", root)
    return run(spark, file_glob(table_path(data_dir, "reading_batches")), log, root, f"{root}/checkpoint")


def stream_coverage(spark, data_dir, today=TODAY, root=None) -> DataFrame:
    """Maintain the coverage mart while the log arrives as a stream; returns the final mart."""
    from kilowatch.streaming import file_glob
    from kilowatch.streaming.marts import stream_coverage as run

    configure(spark)
    root = _stream_root(spark, "stream_coverage", root)
    return run(spark, file_glob(table_path(data_dir, "measurement_log")), root, f"{root}/checkpoint", today)


def stream_error_counts(spark, data_dir, minutes=15, root=None) -> DataFrame:
    """Warning and error lines per container and 15-minute window, counted as a stream."""
    from kilowatch.streaming import file_glob
    from kilowatch.streaming.marts import stream_error_counts as run

    configure(spark)
    root = _stream_root(spark, "stream_error_counts", root)
    return run(spark, file_glob(table_path(data_dir, "service_logs")), root, f"{root}/checkpoint", minutes)


def stream_anomalies(spark, data_dir, min_samples=20, root=None) -> DataFrame:
    """Rescore the last 24 hours on each trigger as the log arrives; returns stored anomalies."""
    from kilowatch.streaming import file_glob
    from kilowatch.streaming.marts import stream_anomalies as run

    configure(spark)
    root = _stream_root(spark, "stream_anomalies", root)
    return run(spark, file_glob(table_path(data_dir, "measurement_log")), root, f"{root}/checkpoint", min_samples=min_samples)


def anomaly_alerts(spark, data_dir, root=None) -> DataFrame:
    """One alert per series and disturbance from the stream of anomaly records."""
    from kilowatch.streaming import file_glob
    from kilowatch.streaming.alerts import anomaly_alerts as run

    configure(spark)
    root = _stream_root(spark, "anomaly_alerts", root)
    return run(spark, file_glob(table_path(data_dir, "anomaly_log")), root, f"{root}/checkpoint")
