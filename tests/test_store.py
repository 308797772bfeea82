"""Tables of batches and of latest rows: what is read after writes, failures and repeats."""

import glob

from pyspark.sql import functions as F

from kilowatch.schemas import MEASUREMENT
from kilowatch.functions import keys
from kilowatch.sources.store import BatchTable, LatestRows, PublishedTable
from tests.helpers import measurements, t


def rows(spark, spec):
    return measurements(spark, [(ts, "A", "m", v, k, n, "2024-01-01T00:00:00") for ts, v, k, n in spec])


def test_batches_add_to_the_base_by_month(spark, scratch_dir):
    base = rows(spark, [("2024-01-05T00:00:00", 1.0, "k1", 1)])
    store = BatchTable(spark, f"{scratch_dir}/s", MEASUREMENT, base=base)
    assert not store.has("t1") and store.appended().count() == 0
    written = store.append(rows(spark, [("2024-02-01T00:00:00", 2.0, "k2", 1), ("2024-03-01T00:00:00", 3.0, "k3", 1)]), "t1")
    store.append(rows(spark, [("2024-03-02T00:00:00", 4.0, "k4", 1)]), "u1")
    assert sorted(r.month for r in written.collect()) == [202402, 202403]
    assert sorted(r.ukey for r in store.read().collect()) == ["k1", "k2", "k3", "k4"]
    assert store.has("t1") and not store.has("t")
    assert sorted(r.ukey for r in store.appended("t").collect()) == ["k2", "k3"]


def test_rows_of_an_unfinished_batch_are_not_read(spark, scratch_dir):
    store = BatchTable(spark, f"{scratch_dir}/s", MEASUREMENT)
    store.append(rows(spark, [("2024-02-01T00:00:00", 2.0, "k2", 1)]))
    stray = rows(spark, [("2024-02-02T00:00:00", 9.0, "stray", 1)]).withColumn("month", F.lit(202402)).withColumn("batch", F.lit("zzz"))
    stray.write.mode("append").partitionBy("month", "batch").parquet(f"{store.root}/rows")
    assert [r.ukey for r in store.read().collect()] == ["k2"]


def test_latest_rows_replace_only_the_days_of_an_update(spark, scratch_dir):
    key = lambda day, name: f'{{"date":"{day}","metric":"{name}"}}'
    a, b, c = key("20240101", "a"), key("20240101", "b"), key("20240102", "c")
    latest = LatestRows(spark, f"{scratch_dir}/latest")
    latest.update(rows(spark, [("2024-01-01T00:00:00", 1.0, a, 1), ("2024-01-01T00:00:00", 2.0, b, 1), ("2024-01-02T00:00:00", 3.0, c, 1), ("2024-01-02T00:00:00", 0.0, "plain", 1)]))
    files = {day: set(glob.glob(f"{scratch_dir}/latest/day={day}/*")) for day in ("20240101", "20240102")}
    newer = rows(spark, [("2024-01-01T00:00:00", 5.0, a, 2), ("2024-01-01T00:00:00", 4.0, a, 1)])
    for _ in range(2):  # repeating an update changes nothing
        assert latest.update(newer) == ["20240101"]
        assert {r.ukey: r.value for r in latest.read().collect()} == {a: 5.0, b: 2.0, c: 3.0, "plain": 0.0}
    assert set(glob.glob(f"{scratch_dir}/latest/day=20240102/*")) == files["20240102"]
    assert not files["20240101"] & set(glob.glob(f"{scratch_dir}/latest/day=20240101/*"))


def test_published_table_switches_whole_builds(spark, scratch_dir):
    t = PublishedTable(spark, f"{scratch_dir}/mart")
    t.publish(spark.range(3))
    t.publish(spark.range(5))
    assert t.read().count() == 5


def test_month_filter_matches_month_of_across_year_ends(spark):
    instants = [
        "2023-11-30T23:59:59.999", "2023-12-01T00:00:00", "2023-12-31T23:59:59.999", "2024-01-01T00:00:00",
        "2024-01-31T23:59:59", "2024-02-01T00:00:00", "2024-02-29T12:00:00", "2024-03-01T00:00:00",
        "2024-12-31T23:59:59", "2025-01-01T00:00:00",
    ]
    df = spark.createDataFrame([(t(x),) for x in instants], "ts timestamp")
    for months in ([202312, 202401], [202312, 202402], [202402], [202412, 202501], [202311, 202403, 202501]):
        got = sorted(r.ts for r in df.filter(keys.in_months(F.col("ts"), months)).collect())
        expected = sorted(r.ts for r in df.filter(keys.month_of(F.col("ts")).isin(months)).collect())
        assert got == expected, months
