"""Continuous ingestion of feed polls and change capture of received readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.operators.versioning import latest_as_of, prepare_readings, version_readings, with_ukey
from kilowatch.plans.cycles import decode_pages, ingest_feed
from kilowatch.schemas import FEED_PAGES, KEY_STATES, MEASUREMENT_COLUMNS, READING_BATCHES
from kilowatch.session import materialize, new_id
from kilowatch.sources.store import BatchTable, LatestRows, write_rows
from kilowatch.streaming import batch_tag, run_available, stream_source


def _latest_rows(store: BatchTable) -> LatestRows:
    """The current state of the store's keys, built from the whole store the first time."""
    latest = LatestRows(store.spark, f"{store.root}/latest")
    if latest.read().isEmpty():
        latest.update(store.read())
    return latest


def split_polls(pages: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The decoded pages that can be ingested, and the raw ``pages`` that have to wait.

    A poll is complete once its stop page (short, empty or broken) and all pages before it are there.
    Polls apply in order of their first fetch, so those after an incomplete one wait with it."""
    stop = (~F.col("valid")) | (F.col("n_results") < F.col("page_limit"))
    polls = parsed.groupBy("poll_id").agg(F.min(F.when(stop, F.col("page_offset"))).alias("last"), F.max("page_limit").alias("step"), F.min("fetched_at").alias("first"))
    read = parsed.join(polls, "poll_id").filter("page_offset <= last").groupBy("poll_id").agg(F.count_distinct("page_offset").alias("pages"))
    polls = materialize(polls.join(read, "poll_id", "left").withColumn("complete", F.coalesce(F.col("pages") > F.col("last") / F.col("step"), F.lit(False))))
    gap = polls.filter("not complete").agg(F.min(F.struct("first", "poll_id")).alias("gap")).first()["gap"]
    if gap is None:
        return parsed, pages.limit(0)
    before = (F.col("first") < F.lit(gap["first"])) | ((F.col("first") == F.lit(gap["first"])) & (F.col("poll_id") < gap["poll_id"]))
    ready = polls.filter(before).select("poll_id")
    return parsed.join(ready, "poll_id", "left_semi"), pages.join(ready, "poll_id", "left_anti")


def stream_ingest(
    spark: SparkSession,
    pages_path: str,
    store: BatchTable,
    checkpoint: str,
    inserted_at,
    run_root: str,
    stream: str = "feed",
    max_files_per_trigger: int | None = None,
    finish: bool = True,
) -> DataFrame:
    """Run one ingest cycle per micro-batch of arriving feed pages against ``store``.

    A poll is held back until its last page has arrived, so the pages of a poll may lie in several
    files and batches. With ``finish``, polls that still wait when no more files are there are taken as
    they are; without it they wait for the next run. Each batch looks up its own keys in the table of
    latest rows, and a replayed batch adds nothing. Returns the versions this stream appended."""
    pages = stream_source(spark, pages_path, FEED_PAGES, max_files_per_trigger)
    waiting = BatchTable(spark, f"{store.root}/waiting", FEED_PAGES, time_col="fetched_at", sort_cols=("poll_id", "page_offset"))
    latest = _latest_rows(store)

    def ingest(parsed: DataFrame, tag: str) -> None:
        if not store.has(tag):
            ingest_feed(spark, parsed, store, inserted_at, f"{run_root}/batches/{new_id()}", tag=tag, latest=latest)
        latest.update(store.appended(tag))

    def held(tag: str | None) -> DataFrame:
        """Pages that the batch ``tag`` left waiting, unless they have been taken since."""
        none = tag is None or store.has(f"{tag}rest;")
        return spark.createDataFrame([], FEED_PAGES) if none else waiting.appended(tag)

    def last_tag(before: str | None = None) -> str | None:
        names = waiting.finished().filter(F.col("name").startswith(f"{stream}:"))
        if before is not None:
            names = names.filter(F.col("name") != before)
        return names.agg(F.max_by("name", "batch")).first()[0]

    def batch(df: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, stream, checkpoint, epoch_id)
        arrived = materialize(df.select(*FEED_PAGES.names).unionByName(held(last_tag(before=tag))))
        ready, rest = split_polls(arrived, decode_pages(arrived))
        if not waiting.has(tag):
            waiting.append(rest, tag)
        ingest(ready, tag)

    run_available(pages.writeStream.foreachBatch(batch), checkpoint)
    last = last_tag()
    if finish and last is not None:
        rest = held(last)
        if not rest.isEmpty():
            ingest(decode_pages(rest), f"{last}rest;")
    return store.appended(f"{stream}:").select(*MEASUREMENT_COLUMNS)


def stream_versions(
    spark: SparkSession,
    readings_path: str,
    store: BatchTable,
    checkpoint: str,
    inserted_at,
    run_root: str,
    stream: str = "readings",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Change capture over arriving readings: each key's current value and version is kept in a
    table of latest rows, of which a batch reads and replaces only the days of its keys.

    Files must arrive in ``seq`` order. Invalid readings are quarantined per batch. Returns
    the versions this stream emitted.
    """
    readings = stream_source(spark, readings_path, READING_BATCHES, max_files_per_trigger)
    latest = _latest_rows(store)

    def batch(df: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, stream, checkpoint, epoch_id)
        if not store.has(tag):
            df = materialize(df)
            versions, bad = version_readings(df, latest.of_keys(prepare_readings(df)[0]), inserted_at)
            # Rejects first, in a folder per attempt: after the append a replay is skipped.
            write_rows(bad.select("seq", "reasons"), f"{run_root}/quarantine/{epoch_id}/attempt={new_id()}")
            store.append(versions, tag)
        latest.update(store.appended(tag))

    run_available(readings.writeStream.foreachBatch(batch), checkpoint)
    return store.appended(f"{stream}:").select(*MEASUREMENT_COLUMNS)


def key_state_at_arrival(
    spark: SparkSession,
    readings_path: str,
    log: DataFrame,
    root: str,
    checkpoint: str,
    stream: str = "states",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The stored state of the keys in every arriving batch, as it stood when the batch arrived.

    The table of latest rows follows the log in order of arrival. A micro-batch takes in the stretch of
    the log that arrived since the one before, and looks its keys up in the table and in that stretch,
    up to each batch's own arrival. Readings that arrive behind that are looked up in the log itself.
    So the answers depend neither on the micro-batches nor on what is stored later. Returns
    ``received_at``, ``ukey`` and the key's ``stored_version``, ``stored_value`` and ``stored_at``."""
    readings = stream_source(spark, readings_path, READING_BATCHES, max_files_per_trigger)
    latest = LatestRows(spark, f"{root}/latest")
    answers = BatchTable(spark, f"{root}/answers", KEY_STATES, time_col="received_at", sort_cols=("received_at", "ukey"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, stream, checkpoint, epoch_id)
        asked = materialize(with_ukey(df).select("received_at", "ukey").distinct())
        # How far the table of latest rows follows the log: the last arrival asked for before this batch.
        since = answers.appended(f"{stream}:", but=tag).agg(F.max("received_at")).first()[0]
        until = asked.agg(F.max("received_at")).first()[0]
        if until is None:
            return
        arrived = log.select(*MEASUREMENT_COLUMNS).filter(F.col("inserted_at") <= F.lit(until))
        if since is not None:
            arrived = arrived.filter(F.col("inserted_at") > F.lit(since))
        if not answers.has(tag):
            late = asked.filter(F.col("received_at") < F.lit(since)) if since is not None else asked.limit(0)
            on_time = asked.join(late, ["received_at", "ukey"], "left_anti")
            known = latest.of_keys(on_time).unionByName(arrived)
            found = latest_as_of(on_time, known).unionByName(latest_as_of(late, log.select(*MEASUREMENT_COLUMNS)))
            answers.append(found, tag)
        if since is None or until > since:
            latest.update(arrived)

    run_available(readings.writeStream.foreachBatch(batch), checkpoint)
    return answers.appended(f"{stream}:").select(*KEY_STATES.names).distinct()
