"""The recurring jobs: ingesting the feed, bootstrapping history, rebuilding the store,
building the models and running an anomaly cycle."""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.operators import anomaly as an
from kilowatch.operators import coverage as cov
from kilowatch.operators import quality as q
from kilowatch.operators.normalize import history_readings, melt_readings, recent_records, resolve_event_time
from kilowatch.operators.versioning import SEGMENT_ROWS, latest_measurements, prepare_readings, rows_of_keys, version_readings
from kilowatch.schemas import ANOMALY, MEASUREMENT, MEASUREMENT_COLUMNS
from kilowatch.session import materialize, new_id
from kilowatch.sources.feed import parse_pages, scan_parsed
from kilowatch.sources.history import lines_of, rejects_of, unpack_archives
from kilowatch.sources.store import BatchTable, LatestRows, PublishedTable, append_run, write_rows
from kilowatch.functions.timefns import instant, ts_lit

# Order of feed readings: the poll's first fetch, then poll, page, record and field position.
FEED_ORDER = ["poll_fetched_at", "poll_id", "page_offset", "pos", "field_pos"]
HISTORY_ORDER = ["archive_id", "line_no", "col_no"]
# Bounded runs of that order for versioning: one page each, however long a poll is and however
# often it repeats a key.
FEED_SEGMENT = ["poll_fetched_at", "poll_id", "page_offset"]


@dataclass
class FeedReadings:
    readings: DataFrame
    rejected_pages: DataFrame
    rejected_records: DataFrame


def decode_pages(pages: DataFrame) -> DataFrame:
    """Feed pages decoded once and written out; pages that are decoded already are returned as they are."""
    return pages if "n_results" in pages.columns else materialize(parse_pages(pages))


def feed_readings(pages: DataFrame) -> FeedReadings:
    """Scan the polls, resolve event times, keep recent records and melt them into readings,
    each with its poll's first fetch time for ordering."""
    pages = decode_pages(pages)
    records, bad_pages = scan_parsed(pages)
    timed, bad_records = resolve_event_time(records)
    readings = melt_readings(recent_records(timed))
    first_fetch = pages.groupBy("poll_id").agg(F.min("fetched_at").alias("poll_fetched_at"))
    return FeedReadings(readings.join(first_fetch, "poll_id"), bad_pages, bad_records)


def _quarantine(run: str, name: str, df: DataFrame) -> int:
    return write_rows(df, f"{run}/quarantine/{name}").count()


def _line_block(line_no: str) -> Column:
    """Bounded runs of an archive's lines for versioning."""
    return F.floor(F.col(line_no) / SEGMENT_ROWS)


def ingest_feed(
    spark: SparkSession,
    pages: DataFrame,
    store: BatchTable,
    inserted_at,
    run: str,
    tag: str | None = None,
    history: DataFrame | None = None,
    history_as_of=None,
    latest: LatestRows | None = None,
) -> tuple[DataFrame, dict]:
    """One ingest cycle of ``pages`` into ``store``; returns (versions written, summary).

    When the store is empty and ``history`` archives are given, they are bootstrapped first. The keys'
    current state comes from ``latest`` if it is given, else from the whole store.
    Rejected pages, records and readings are quarantined with their reasons under ``run``.
    """
    started = time.monotonic()
    summary: dict = {"job": "ingest_cycle", "tag": tag}
    if history is not None and store.read().isEmpty():
        _, boot = bootstrap(spark, history, store, history_as_of, inserted_at, run)
        summary["bootstrap_versions"] = boot["versions"]
    fr = feed_readings(pages)
    state = rows_of_keys(store.read(), fr.readings) if latest is None else latest.of_keys(prepare_readings(fr.readings)[0])
    versions, bad = version_readings(fr.readings, state, inserted_at, order=FEED_ORDER, segment=FEED_SEGMENT)
    # Rejects first: once the versions are committed, a replay of this batch is skipped.
    summary["rejected_pages"] = _quarantine(run, "pages", fr.rejected_pages)
    summary["rejected_records"] = _quarantine(run, "records", fr.rejected_records)
    summary["rejected_readings"] = _quarantine(run, "readings", bad.select("poll_id", "page_id", "pos", "metric", "reasons"))
    written = store.append(versions, tag)
    summary["rows_written"] = written.count()
    summary["duration_s"] = round(time.monotonic() - started, 3)
    append_run(spark, store.root, summary)
    return written.select(*MEASUREMENT_COLUMNS), summary


def history_lines(archives: DataFrame, run: str | None = None) -> DataFrame:
    """Sheet lines of the archives, unpacked once (unzipping is the costly step); archives
    without a sheet are quarantined under ``run`` when one is given."""
    unpacked = materialize(unpack_archives(archives))
    if run is not None:
        _quarantine(run, "archives", rejects_of(unpacked))
    return lines_of(unpacked)


def bootstrap(spark: SparkSession, archives: DataFrame, store: BatchTable, as_of, inserted_at, run: str) -> tuple[DataFrame, dict]:
    """Load history into ``store``: first versions of every sheet reading, in archive and line order."""
    lines = history_lines(archives, run)
    readings = materialize(history_readings(lines, as_of))
    versions, bad = version_readings(readings, None, inserted_at, order=HISTORY_ORDER, segment=["archive_id", _line_block("line_no")])
    _quarantine(run, "history_readings", bad.select(*HISTORY_ORDER, "reasons"))
    written = store.append(versions, "bootstrap")
    summary = {"job": "bootstrap_history", "lines": lines.count(), "readings": readings.count(), "versions": written.count()}
    append_run(spark, store.root, summary)
    return written.select(*MEASUREMENT_COLUMNS), summary


def rebuild(spark: SparkSession, archives: DataFrame, pages: DataFrame, root: str, history_as_of, inserted_at) -> tuple[DataFrame, dict]:
    """Rebuild a store from raw inputs alone: history readings first, then every feed poll,
    versioned as one ordered sequence with no prior state, written to a new store at ``root``."""
    run = f"{root}/run"
    hist = history_readings(history_lines(archives, run), history_as_of)
    fr = feed_readings(pages)
    micros = F.unix_micros(F.col("poll_fetched_at"))
    order_h = F.struct(F.lit(0).cast("long").alias("k"), F.col("archive_id").cast("long").alias("a"),
                       F.col("line_no").cast("long").alias("b"), F.col("col_no").cast("long").alias("c"),
                       F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("e"))
    order_f = F.struct(F.lit(1).cast("long").alias("k"), micros.alias("a"), F.col("poll_id").cast("long").alias("b"),
                       F.col("page_offset").cast("long").alias("c"), F.col("pos").cast("long").alias("d"),
                       F.col("field_pos").cast("long").alias("e"))
    cols = ["ts", "source", "metric", "value", "perimetre", "nature"]
    seq = hist.select(*cols, order_h.alias("seq"), F.lit("history").alias("kind")).unionByName(
        fr.readings.select(*cols, order_f.alias("seq"), F.lit("feed").alias("kind"))
    )
    # Runs: one per block of archive lines (history) or page (feed), in the same order as ``seq``.
    is_feed = F.col("seq.k") == 1
    runs = [F.col("seq.k"), F.col("seq.a"), F.when(is_feed, F.col("seq.b")).otherwise(_line_block("seq.b")), F.when(is_feed, F.col("seq.c")).otherwise(F.lit(0))]
    versions, bad = version_readings(seq, None, inserted_at, order=["seq"], extra=["kind"], segment=runs)
    versions = materialize(versions)
    store = BatchTable(spark, f"{root}/store", MEASUREMENT)
    written = store.append(versions, "rebuild")
    summary = {"job": "rebuild_store"}
    for r in versions.groupBy("kind").count().collect():
        summary[f"versions_{r['kind']}"] = r["count"]
    summary["rejected_pages"] = _quarantine(run, "pages", fr.rejected_pages)
    summary["rejected_records"] = _quarantine(run, "records", fr.rejected_records)
    summary["rejected_readings"] = _quarantine(run, "readings", bad.select("kind", "seq", "reasons"))
    append_run(spark, store.root, summary)
    return written.select(*MEASUREMENT_COLUMNS), summary


STAGING_CHECKED = ["ts", "source", "metric", "ukey", "version"]
COVERAGE_CHECKED = ["data_day", "source", "metric", "rows_ingested"]
COVERAGE_FLAGS = ["has_data", "is_missing_day"]


def build_models(spark: SparkSession, m: DataFrame, today, root: str) -> DataFrame:
    """Publish the staging and latest views, replace the coverage mart, then run the column
    checks on all three and return one row per check."""
    staging = m.select(*MEASUREMENT_COLUMNS)
    staging.createOrReplaceTempView("stg_measurements")
    latest = latest_measurements(staging)
    latest.createOrReplaceTempView("measurements_latest")
    mart = PublishedTable(spark, f"{root}/fct_ingestion_daily_coverage")
    mart.publish(cov.daily_coverage(latest, today))
    coverage = mart.read()
    return q.report(
        [
            q.check_not_null(staging, "staging", STAGING_CHECKED),
            q.check_not_null(latest, "latest", MEASUREMENT_COLUMNS),
            q.check_not_null(coverage, "coverage", COVERAGE_CHECKED),
            q.check_accepted_values(coverage, "coverage", COVERAGE_FLAGS, [0, 1]),
        ]
    )


def anomaly_cycle(spark: SparkSession, m: DataFrame, p: an.DetectorParams, inserted_at, root: str) -> DataFrame:
    """Detect, validate and append anomalies to the store under ``root``, record the run and
    return its one-row summary. An empty baseline gives zero anomalies, not an error."""
    started = time.monotonic()
    det = an.detect(m, p)
    stamped = det.anomalies.withColumn("inserted_at", ts_lit(inserted_at))
    checked = materialize(an.validate_anomalies(stamped))
    store = BatchTable(spark, f"{root}/anomalies", ANOMALY, sort_cols=("metric", "ts", "source"))
    written = store.append(checked.filter("valid"))
    rejected = _quarantine(root, "anomalies", checked.filter(~F.col("valid")))
    row = {
        "as_of": p.as_of,
        "rows_fetched": det.rows.count(),
        "baseline_buckets": det.baseline.count(),
        "rows_scored": det.scored.count(),
        "anomalies": written.count(),
        "rejected": rejected,
    }
    append_run(spark, root, {"job": "anomaly_cycle", **row, "duration_s": round(time.monotonic() - started, 3)})
    schema = "as_of timestamp, rows_fetched bigint, baseline_buckets bigint, rows_scored bigint, anomalies bigint, rejected bigint"
    return spark.createDataFrame([tuple(row.values())], schema)


def fill_missing_days(spark: SparkSession, m: DataFrame, archives: DataFrame, today, as_of, inserted_at, root: str) -> DataFrame:
    """Fill the days that the coverage mart reports missing from the history archives.

    Only readings of a missing day and series are versioned, against the store as it is, so nothing
    outside the gaps changes and a second run finds nothing to add. The mart is replaced after the
    append. Returns every gap with the number of versions stored for it."""
    store = BatchTable(spark, f"{root}/store", MEASUREMENT, base=m)
    mart = PublishedTable(spark, f"{root}/fct_ingestion_daily_coverage")
    mart.publish(cov.daily_coverage(latest_measurements(store.read()), today))
    gap = ["data_day", "source", "metric"]
    gaps = mart.read().filter("is_missing_day = 1").select(*gap)
    run = f"{root}/runs/{new_id()}"
    readings = history_readings(history_lines(archives, run), as_of).withColumn("data_day", F.to_date("ts"))
    readings = materialize(readings.join(gaps, gap, "left_semi"))
    state = rows_of_keys(store.read(), readings)
    versions, bad = version_readings(readings, state, inserted_at, order=HISTORY_ORDER, segment=["archive_id", _line_block("line_no")])
    _quarantine(run, "history_readings", bad.select(*HISTORY_ORDER, "reasons"))
    filled = store.append(versions).groupBy(F.to_date("ts").alias("data_day"), "source", "metric").agg(F.count("*").alias("n"))
    found = materialize(gaps.join(filled, gap, "left").select(*gap, F.coalesce("n", F.lit(0)).alias("versions_stored")))
    mart.publish(cov.daily_coverage(latest_measurements(store.read()), today))
    return found
