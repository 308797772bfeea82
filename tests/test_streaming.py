"""Streams equal their batch counterparts, however the input is split and across restarts."""

import pyarrow.parquet as pq

from kilowatch.operators.coverage import daily_coverage
from kilowatch.operators.logs import error_counts
from kilowatch.operators.versioning import latest_measurements, version_readings
from kilowatch.plans.cycles import ingest_feed
from kilowatch.schemas import MEASUREMENT, MEASUREMENT_COLUMNS
from kilowatch.sources.store import BatchTable
from kilowatch.streaming.ingest import key_state_at_arrival, stream_ingest, stream_versions
from kilowatch.streaming.marts import stream_coverage, stream_error_counts
from tests.oracle import rows_of_spark


def land(src_path, folder, key, parts):
    """Write the table as ``parts`` files in ``key`` order, oldest first, as a lander would."""
    import os

    table = pq.read_table(src_path).to_pandas().sort_values(key, kind="stable")
    os.makedirs(folder, exist_ok=True)
    n = len(table)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        part = table.iloc[bounds[i] : bounds[i + 1]]
        part.to_parquet(f"{folder}/part-{i:03d}.parquet", index=False)
        mtime = 1_700_000_000 + i
        os.utime(f"{folder}/part-{i:03d}.parquet", (mtime, mtime))


def land_polls(src_path, folder, parts):
    """Feed pages in whole polls per file, in fetch order."""
    import os

    table = pq.read_table(src_path).to_pandas()
    first = table.groupby("poll_id")["fetched_at"].transform("min")
    table = table.assign(_f=first).sort_values(["_f", "poll_id", "page_offset"])
    polls = list(dict.fromkeys(table.poll_id))
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(polls) // parts))
    for i in range(0, len(polls), size):
        chunk = table[table.poll_id.isin(polls[i : i + size])].drop(columns="_f")
        chunk.to_parquet(f"{folder}/part-{i:04d}.parquet", index=False)
        os.utime(f"{folder}/part-{i:04d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def same(a, b):
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_stream_versions_equals_batch_across_restart(spark, sf001, scratch_dir):
    land(f"{sf001}/reading_batches.parquet", f"{scratch_dir}/in", "seq", 4)
    m = spark.read.parquet(f"{sf001}/measurement_log.parquet")
    store = BatchTable(spark, f"{scratch_dir}/store", MEASUREMENT, base=m)
    cp = f"{scratch_dir}/cp"
    # First run sees half the files, the restart picks up the rest from the checkpoint.
    stream_versions(spark, f"{scratch_dir}/in/part-00[01].parquet", store, cp, "2024-05-01T00:00:00", f"{scratch_dir}/run", max_files_per_trigger=1)
    out = stream_versions(spark, f"{scratch_dir}/in/part-*.parquet", store, cp, "2024-05-01T00:00:00", f"{scratch_dir}/run", max_files_per_trigger=1)
    expected, _ = version_readings(spark.read.parquet(f"{sf001}/reading_batches.parquet"), m, "2024-05-01T00:00:00")
    assert store.finished().count() == 4
    assert same(out, expected)


def test_stream_ingest_equals_one_cycle(spark, sf001, scratch_dir):
    land_polls(f"{sf001}/feed_pages.parquet", f"{scratch_dir}/in", 2)
    m = spark.read.parquet(f"{sf001}/measurement_log.parquet")
    store = BatchTable(spark, f"{scratch_dir}/store", MEASUREMENT, base=m)
    out = stream_ingest(spark, f"{scratch_dir}/in", store, f"{scratch_dir}/cp", "2024-05-01T00:00:00", f"{scratch_dir}/run", max_files_per_trigger=1)
    batch_store = BatchTable(spark, f"{scratch_dir}/batch", MEASUREMENT, base=m)
    expected, _ = ingest_feed(spark, spark.read.parquet(f"{sf001}/feed_pages.parquet"), batch_store, "2024-05-01T00:00:00", f"{scratch_dir}/brun")
    assert store.finished().count() == 2
    assert same(out, expected)


def test_stream_coverage_equals_batch(spark, sf001, scratch_dir):
    land(f"{sf001}/measurement_log.parquet", f"{scratch_dir}/in", "inserted_at", 3)
    out = stream_coverage(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/cp", "2024-05-02", max_files_per_trigger=1)
    m = spark.read.parquet(f"{sf001}/measurement_log.parquet").select(*MEASUREMENT_COLUMNS)
    assert same(out, daily_coverage(latest_measurements(m), "2024-05-02"))


def test_stream_error_counts_equals_batch(spark, sf001, scratch_dir):
    land(f"{sf001}/service_logs.parquet", f"{scratch_dir}/in", "collected_at", 3)
    out = stream_error_counts(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/cp", max_files_per_trigger=1)
    assert same(out, error_counts(spark.read.parquet(f"{sf001}/service_logs.parquet")))


def test_a_poll_split_over_files_and_runs_is_ingested_whole(spark, sf0001, scratch_dir):
    # Files cut polls anywhere; the run stops in the middle of one and goes on later.
    land(f"{sf0001}/feed_pages.parquet", f"{scratch_dir}/in", ["poll_id", "page_offset"], 5)
    m = spark.read.parquet(f"{sf0001}/measurement_log.parquet")
    store = BatchTable(spark, f"{scratch_dir}/store", MEASUREMENT, base=m)
    run = lambda files, finish: stream_ingest(
        spark, f"{scratch_dir}/in/{files}", store, f"{scratch_dir}/cp", "2024-05-01T00:00:00", f"{scratch_dir}/run", max_files_per_trigger=1, finish=finish
    )
    run("part-00[012].parquet", False)
    out = run("part-*.parquet", True)
    alone = BatchTable(spark, f"{scratch_dir}/batch", MEASUREMENT, base=m)
    expected, _ = ingest_feed(spark, spark.read.parquet(f"{sf0001}/feed_pages.parquet"), alone, "2024-05-01T00:00:00", f"{scratch_dir}/brun")
    assert expected.count() > 0 and same(out, expected)


def test_key_states_do_not_depend_on_the_batches(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/measurement_log.parquet")
    answers = []
    for parts in (1, 4):
        land(f"{sf0001}/reading_batches.parquet", f"{scratch_dir}/in{parts}", "seq", parts)
        run = lambda files: key_state_at_arrival(spark, f"{scratch_dir}/in{parts}/{files}", log, f"{scratch_dir}/{parts}", f"{scratch_dir}/cp{parts}", max_files_per_trigger=1)
        run("part-00[0].parquet")
        answers.append(run("part-*.parquet"))
    assert answers[0].filter("stored_version is not null").count() > 0
    assert same(*answers)
