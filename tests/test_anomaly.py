"""Baselines, z-scores, the daily backtest and anomaly delivery checks."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kilowatch.operators import anomaly as an
from kilowatch.schemas import ANOMALY
from tests.helpers import measurements, t


def _log(spark, rows):
    return measurements(spark, [(ts, src, "consommation", v, f"k{i}", 1, "2024-01-01T00:00:00") for i, (ts, src, v) in enumerate(rows)])


def fixture_log(spark):
    rows = []
    training = {"00:00": [90, 100, 110], "00:15": [90, 100, 110], "00:30": [90, 100, 110],
                "00:45": [50, 50, 50], "01:00": [90, None, 110], "01:15": [90, 100, 110]}
    scored = {"00:00": 130, "00:15": 129, "00:30": 70, "00:45": 999, "01:00": 999, "01:15": None}
    for hm, values in training.items():
        for day, v in zip(["2024-01-01", "2024-01-08", "2024-01-15"], values):
            rows.append((f"{day}T{hm}:00", "France", None if v is None else float(v)))
    for hm, v in scored.items():
        rows.append((f"2024-01-22T{hm}:00", "France", None if v is None else float(v)))
    return _log(spark, rows)


def test_fixture_flags_exact_threshold_both_sides(spark):
    p = an.params("2024-01-22T12:00:00", min_samples=3)
    got = sorted((r.hour, r.minute, r.value, round(r.zscore, 9)) for r in an.detect_anomalies(fixture_log(spark), p).collect())
    assert got == [(0, 0, 130.0, 3.0), (0, 30, 70.0, -3.0)]


def test_fixture_default_min_samples_is_empty(spark):
    assert an.detect_anomalies(fixture_log(spark), an.params("2024-01-22T12:00:00")).count() == 0


def test_baseline_nulls_zero_and_single_sample_std(spark):
    p = an.params("2024-01-22T12:00:00", min_samples=1)
    train, _ = an.split_train_eval(an.anomaly_history(fixture_log(spark), p), p.eval_start)
    stats = {(r.hour, r.minute): r for r in an.seasonal_stats(train, 1).collect()}
    assert stats[(0, 45)].std is None and stats[(0, 45)].samples == 3
    assert stats[(1, 0)].samples == 2
    assert abs(stats[(0, 0)].std - 10.0) < 1e-9 and stats[(0, 0)].mean == 100.0


def test_empty_input_gives_empty_result(spark):
    empty = spark.createDataFrame([], measurements(spark, [("2024-01-01T00:00:00", "a", "m", 1.0, "k", 1, "2024-01-01T00:00:00")]).schema)
    assert an.detect_anomalies(empty, an.params("2024-01-22T00:00:00", min_samples=1)).count() == 0


def test_by_source_uses_own_baseline(spark):
    rows = []
    for day in ["2024-01-01", "2024-01-08", "2024-01-15"]:
        rows += [(f"{day}T00:00:00", "A", 100.0), (f"{day}T00:00:00", "B", 1000.0)]
    rows[0] = ("2024-01-01T00:00:00", "A", 90.0)
    rows[2] = ("2024-01-08T00:00:00", "A", 110.0)
    rows[1] = ("2024-01-01T00:00:00", "B", 990.0)
    rows[3] = ("2024-01-08T00:00:00", "B", 1010.0)
    rows += [("2024-01-22T00:00:00", "A", 130.0), ("2024-01-22T00:00:00", "B", 1000.0)]
    p = an.params("2024-01-22T12:00:00", min_samples=3)
    flagged = an.detect_anomalies(_log(spark, rows), p, by=["source"]).collect()
    assert [(r.source, r.value) for r in flagged] == [("A", 130.0)]


def _random_log(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for day in range(70):
        for hm in [(0, 0), (0, 15), (6, 0)]:
            for src in ["A", "B"]:
                ts = start + dt.timedelta(days=day, hours=hm[0], minutes=hm[1])
                v = rnd.gauss(100, 10) if rnd.random() > 0.03 else rnd.choice([None, 400.0, -50.0])
                rows.append((ts.isoformat(), src, v))
    return _log(spark, rows)


def test_backtest_equals_one_detection_per_day(spark):
    m = _random_log(spark)
    first, last = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    got = an.backtest_anomalies(m, first, last, lookback_days=14, min_samples=3, threshold=1.2)
    fast = sorted((r.as_of.isoformat()[:10], r.ts.isoformat(), r.source, round(r.zscore, 6), round(r.mean, 6), round(r.std, 6)) for r in got.collect())
    slow = []
    day = first
    while day <= last:
        p = an.DetectorParams(as_of=day, lookback_days=14, min_samples=3, threshold=1.2)
        for r in an.detect_anomalies(m, p).collect():
            slow.append((day.isoformat()[:10], r.ts.isoformat(), r.source, round(r.zscore, 6), round(r.mean, 6), round(r.std, 6)))
        day += dt.timedelta(days=1)
    assert len(slow) >= 10
    assert fast == sorted(slow)


def test_validate_anomalies_reasons_in_order(spark):
    rows = [
        (t("2024-01-01T00:00:00"), "A", "m", None, 3.1, 1.0, 1.0, 3.0, 0, 0, 0, t("2024-01-01T00:05:00")),
        (t("2024-01-01T00:00:00"), "A", "m", 1.0, None, 1.0, None, 3.0, 7, 24, 60, t("2024-01-01T00:05:00")),
        (None, None, "m", float("nan"), float("nan"), 1.0, 1.0, 3.0, None, 0, 59, t("2024-01-01T00:05:00")),
    ]
    out = an.validate_anomalies(spark.createDataFrame(rows, ANOMALY)).collect()
    assert [list(r.reasons) for r in out] == [[], ["zscore", "std", "dow", "hour", "minute"], ["ts", "source", "dow"]]
    assert [r.valid for r in out] == [True, False, False]


def test_dedupe_keeps_first_delivery_scores(spark):
    base = (t("2024-01-01T00:00:00"), "A", "m", None)
    rows = [
        (*base, 3.5, 1.0, 1.0, 3.0, 0, 0, 0, t("2024-01-01T00:30:00")),
        (*base, 3.1, 1.0, 1.0, 3.0, 0, 0, 0, t("2024-01-01T00:15:00")),
        (*base, 3.1, 1.0, 1.0, 3.0, 0, 0, 0, t("2024-01-01T00:15:00")),
    ]
    out = an.dedupe_anomalies(spark.createDataFrame(rows, ANOMALY)).collect()
    assert len(out) == 1 and out[0].zscore == 3.1 and out[0].deliveries == 3


@pytest.mark.parametrize("q", [0.5, 0.95])
def test_bucket_quantiles_within_rank_error(spark, q):
    m = _random_log(spark, seed=11)
    p = an.DetectorParams(as_of=dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc), lookback_days=60)
    train, _ = an.split_train_eval(an.anomaly_history(m, p), p.eval_start)
    values = {}
    for r in train.collect():
        values.setdefault((r.dow, r.hour, r.minute), []).append(r.value)
    for r in an.approx_bucket_quantiles(m, p).collect():
        vs = sorted(values[(r.dow, r.hour, r.minute)])
        n = len(vs)
        est = r.p50 if q == 0.5 else r.p95
        lo = vs[max(0, int((q - 0.01) * n) - 1)]
        hi = vs[min(n - 1, int((q + 0.01) * n))]
        assert r.samples == n and lo <= est <= hi


def test_every_tick_is_scored_on_the_log_as_it_stood(spark):
    rng = random.Random(3)
    start, hour = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=1)
    step, day = 6 * hour, 24 * hour
    rows = []
    for k in range(4 * 7 * 14):
        for source in "abc":
            ts = start + k * step + (hour / 2 if source == "c" else 0 * hour)
            value = rng.gauss(100, 5) + (60 if rng.random() < 0.04 else 0)
            rows.append((ts, source, "consommation", value, ts + rng.choice([-20, 0, 1, 9, 200]) * hour))
    floor = lambda t: start + (t - start) // step * step
    first, last = floor(min(r[4] for r in rows)), floor(max(r[4] for r in rows))
    want, tick = {}, first
    while tick <= last:
        seen = [r for r in rows if floor(r[4]) <= tick and tick - 84 * day <= r[0] <= tick]
        buckets = defaultdict(list)
        for r in seen:
            if r[0] < tick - day:
                buckets[r[0].weekday(), r[0].hour, r[0].minute].append(r[3])
        for r in seen:
            past = buckets[r[0].weekday(), r[0].hour, r[0].minute]
            if r[0] >= tick - day and len(past) >= 5 and abs(r[3] - statistics.mean(past)) >= 3 * statistics.stdev(past):
                want.setdefault((r[0].timestamp(), r[1]), tick.timestamp())
        tick += step
    log = spark.createDataFrame(rows, "ts timestamp, source string, metric string, value double, inserted_at timestamp")
    micros = lambda t: int(t.timestamp()) * 1_000_000
    found = an.rescore_ticks(log, micros(first), micros(last), 360, min_samples=5)
    got = {(r.at, r.source): r.tick for r in found.selectExpr("double(ts) at", "source", "double(inserted_at) tick").collect()}
    assert len(want) > 10 and got == want
