"""Change capture, versions, latest and compacted views."""

import math
import random

import pytest

from pyspark.sql import functions as F

from kilowatch.functions.keys import ukey
from kilowatch.operators import versioning as ver
from kilowatch.plans import cycles
from tests.helpers import measurements, readings

KEY_TS = "2024-01-01T00:00:00"
NAN = float("nan")


def key_of(spark, ts=KEY_TS, metric="load", nature="Nationale", perimetre="France"):
    from tests.helpers import t

    df = spark.createDataFrame([(t(ts), metric, nature, perimetre)], "ts timestamp, metric string, nature string, perimetre string")
    return df.select(ukey(F.col("ts"), F.col("metric"), F.col("nature"), F.col("perimetre"))).first()[0]


def test_key_format(spark):
    assert key_of(spark) == '{"date":"20240101","metric":"load","nature":"Nationale","perimetre":"France","time":"00:00:00"}'


def test_key_keeps_text_and_escapes_json(spark):
    k = key_of(spark, perimetre='Côtes "d\'Orvane"\\ ', nature="Données temps réel")
    assert '"perimetre":"Côtes \\"d\'Orvane\\"\\\\ "' in k
    assert '"nature":"Données temps réel"' in k


def _stored(spark, pairs, k):
    rows = [(KEY_TS, "France", "load", v, k, n, "2023-12-31T00:00:00") for v, n in pairs]
    return measurements(spark, rows) if rows else None


def _apply(spark, stored_pairs, values, ts=None, sources=None):
    k = key_of(spark)
    m = _stored(spark, stored_pairs, k)
    ts = ts or [KEY_TS] * len(values)
    sources = sources or ["France"] * len(values)
    r = readings(spark, [(i, ts[i], sources[i], "load", v, "France", "Nationale") for i, v in enumerate(values)])
    out, _ = ver.version_readings(r, m, "2024-05-01T00:00:00")
    return [(row.value, row.version) for row in out.orderBy("version").collect()]


def test_new_key(spark):
    assert _apply(spark, [], [10.0]) == [(10.0, 1)]


def test_unchanged_value_stores_nothing(spark):
    assert _apply(spark, [(10.0, 1)], [10.0]) == []


def test_revert_gives_three_versions(spark):
    assert _apply(spark, [], [10.0, 10.0, 11.0, 10.0]) == [(10.0, 1), (11.0, 2), (10.0, 3)]


def test_leading_nulls_and_nan_store_nothing(spark):
    assert _apply(spark, [], [None, NAN, 5.0]) == [(5.0, 1)]


def test_erase_and_restore(spark):
    assert _apply(spark, [(10.0, 3)], [None, None, 10.0]) == [(None, 4), (10.0, 5)]


def test_other_source_same_perimetre(spark):
    assert _apply(spark, [(10.0, 1)], [10.0], sources=["FRANCE"]) == []


def test_same_second_collides(spark):
    assert _apply(spark, [], [1.0, 2.0], ts=["2024-01-01T00:00:00.100", "2024-01-01T00:00:00.900"]) == [(1.0, 1), (2.0, 2)]


def test_replayed_batch_applies_again(spark):
    assert _apply(spark, [(2.0, 2)], [1.0, 2.0]) == [(1.0, 3), (2.0, 4)]


def test_invalid_readings_are_rejected(spark):
    r = readings(spark, [(1, KEY_TS, None, "load", 1.0, "France", "N"), (2, KEY_TS, "France", "load", 1.0, "France", None)])
    out, bad = ver.version_readings(r, None, "2024-05-01T00:00:00")
    assert out.count() == 0
    assert sorted(tuple(b.reasons) for b in bad.collect()) == [("nature",), ("source",)]


def brute_force(stored: dict, stream: list) -> list:
    """Row-at-a-time statement of the rules: stream is (key, value) in order."""
    state = dict(stored)
    out = []
    for key, value in stream:
        if value is not None and math.isnan(value):
            value = None
        last_value, last_version = state.get(key, (None, None))
        if value == last_value or (value is None and last_value is None):
            continue
        version = 1 if last_version is None else last_version + 1
        state[key] = (value, version)
        out.append((key, value, version))
    return out


def _random_case(spark):
    rnd = random.Random(7)
    times = [f"2024-01-01T00:{m:02d}:00" for m in range(0, 60, 15)]
    choices = [None, 1.0, 2.0, 3.0, NAN]
    stream = []
    for seq in range(600):
        stream.append((seq, rnd.choice(times), rnd.choice(["a", "b", "c"]), rnd.choice(choices)))
    stored_rows = []
    stored_state = {}
    for tm in times[:2]:
        for metric in ["a", "b"]:
            k = key_of(spark, ts=tm, metric=metric)
            value = rnd.choice([None, 1.0, 2.0])
            stored_rows.append((tm, "France", metric, value, k, 3, "2023-12-31T00:00:00"))
            stored_state[k] = (value, 3)
    m = measurements(spark, stored_rows)
    r = readings(spark, [(s, tm, "France", metric, v, "France", "Nationale") for s, tm, metric, v in stream])
    keyed = {(tm, metric): key_of(spark, ts=tm, metric=metric) for tm in times for metric in ["a", "b", "c"]}
    expected = brute_force(stored_state, [(keyed[(tm, metric)], v) for _, tm, metric, v in stream])
    return m, r, expected, stored_state


def test_matches_row_at_a_time_rules(spark):
    m, r, expected, stored_state = _random_case(spark)
    out, _ = ver.version_readings(r.repartition(5), m, "2024-05-01T00:00:00")
    got = sorted(((row.ukey, row.value, row.version) for row in out.collect()), key=lambda x: (x[0], x[2]))
    assert got == sorted(expected, key=lambda x: (x[0], x[2]))
    # Laws of the result: contiguous versions per key and adjacent versions differ.
    by_key = {}
    for k, v, n in sorted(expected, key=lambda x: (x[0], x[2])):
        by_key.setdefault(k, []).append((v, n))
    for k, versions in by_key.items():
        start = stored_state.get(k, (None, 0))[1]
        assert [n for _, n in versions] == list(range(start + 1, start + 1 + len(versions)))


def test_many_runs_per_key_match_row_at_a_time_rules(spark):
    # Runs of 7 arrival numbers give each hot key dozens of runs, some with one reading and
    # some starting with a NULL or with the value the previous run ended on.
    m, r, expected, _ = _random_case(spark)
    out, _ = ver.version_readings(r.repartition(5), m, "2024-05-01T00:00:00", order=["seq"],
                                  segment=[F.floor(F.col("seq") / 7)])
    got = sorted(((row.ukey, row.value, row.version) for row in out.collect()), key=lambda x: (x[0], x[2]))
    assert got == sorted(expected, key=lambda x: (x[0], x[2]))


def test_one_run_per_reading_matches_one_run_per_key(spark):
    m, r, expected, _ = _random_case(spark)
    out, _ = ver.version_readings(r, m, "2024-05-01T00:00:00", order=["seq"], segment=[F.col("seq")])
    got = sorted(((row.ukey, row.value, row.version) for row in out.collect()), key=lambda x: (x[0], x[2]))
    assert got == sorted(expected, key=lambda x: (x[0], x[2]))


def test_custom_order_needs_segment(spark):
    m, r, _, _ = _random_case(spark)
    with pytest.raises(ValueError):
        ver.version_readings(r, m, "2024-05-01T00:00:00", order=["seq"])


def test_two_batches_equal_one(spark):
    k_rows = [(i, "2024-01-01T00:00:00", "France", "load", float(v), "France", "N") for i, v in enumerate([1, 1, 2, 3, 3, 1, 2])]
    whole, _ = ver.version_readings(readings(spark, k_rows), None, "2024-05-01T00:00:00")
    first, _ = ver.version_readings(readings(spark, k_rows[:3]), None, "2024-05-01T00:00:00")
    second, _ = ver.version_readings(readings(spark, k_rows[3:]), first, "2024-05-01T00:00:00")
    rows = lambda df: sorted((r.value, r.version) for r in df.collect())
    assert rows(whole) == sorted(rows(first) + rows(second))


def test_latest_and_compaction_pick_newest_duplicate(spark):
    k = key_of(spark)
    m = measurements(
        spark,
        [
            (KEY_TS, "France", "load", 1.0, k, 1, "2024-01-01T00:05:00"),
            (KEY_TS, "France", "load", 2.0, k, 2, "2024-01-01T00:10:00"),
            (KEY_TS, "France", "load", 3.0, k, 2, "2024-01-02T00:00:00"),
        ],
    )
    assert [(r.value, r.version) for r in ver.latest_measurements(m).collect()] == [(3.0, 2)]
    assert sorted((r.value, r.version) for r in ver.compact_measurements(m).collect()) == [(1.0, 1), (3.0, 2)]


def test_version_integrity_flags(spark):
    k1, k2 = key_of(spark, metric="a"), key_of(spark, metric="b")
    m = measurements(
        spark,
        [
            (KEY_TS, "France", "a", None, k1, 1, "2024-01-01T00:05:00"),
            (KEY_TS, "France", "a", None, k1, 3, "2024-01-01T00:06:00"),
            (KEY_TS, "France", "b", 1.0, k2, 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:00:00.250", "France", "b", 2.0, k2, 2, "2024-01-01T00:07:00"),
        ],
    )
    rows = {r.ukey: r for r in ver.version_integrity(m).collect()}
    assert rows[k1].gaps == 1 and rows[k1].unchanged_steps == 1 and rows[k1].null_first
    assert rows[k2].ts_spread_ms == 250 and rows[k2].gaps == 0 and not rows[k2].null_first


def _random_log(spark):
    """A log with copies, gaps, NULLs and unchanged steps; one key holds most of the rows.
    Arrival times are distinct, so the newest copy of a version is unambiguous."""
    rnd = random.Random(11)
    keys = [key_of(spark, metric=m) for m in ["a", "b", "c", "d"]]
    rows = []
    minute = 0
    for k, n_versions in zip(keys, [60, 3, 2, 1]):
        versions = [v for v in range(1, n_versions + 1) if v == 1 or rnd.random() > 0.15]
        for v in versions:
            for _ in range(rnd.choice([1, 1, 1, 2, 3])):
                minute += 1
                value = rnd.choice([None, 1.0, 2.0, 3.0])
                ts = KEY_TS if rnd.random() > 0.1 else "2024-01-01T00:00:00.500"
                inserted = f"2024-01-{1 + minute // 1440:02d}T{(minute // 60) % 24:02d}:{minute % 60:02d}:00"
                rows.append((ts, "France", "load", value, k, v, inserted))
    return rows


def test_trail_and_integrity_match_plain_python(spark):
    rows = _random_log(spark)
    m = measurements(spark, rows)
    newest = {}
    for r in rows:
        key = (r[4], r[5])
        if key not in newest or r[6] > newest[key][6]:
            newest[key] = r
    by_key = {}
    for (k, v), r in sorted(newest.items()):
        by_key.setdefault(k, []).append((v, r[3]))
    expected_trail = set()
    for k, vs in by_key.items():
        for i, (v, value) in enumerate(vs):
            prev = vs[i - 1] if i else (None, None)
            expected_trail.add((k, v, value, prev[0], prev[1]))
    got_trail = {(r.ukey, r.version, r.value, r.previous_version, r.previous_value) for r in ver.revision_trail(m).collect()}
    assert got_trail == expected_trail

    expected = {}
    for k, vs in by_key.items():
        all_rows = [r for r in rows if r[4] == k]
        copies = {}
        for r in all_rows:
            copies[r[5]] = copies.get(r[5], 0) + 1
        same = sum(1 for i in range(1, len(vs)) if vs[i][1] == vs[i - 1][1])
        spread = 500 if len({r[0] for r in all_rows}) > 1 else 0
        gaps = vs[-1][0] - len(vs)
        row = (len(all_rows), len(vs), vs[-1][0], sum(1 for c in copies.values() if c > 1), gaps, same, vs[0][1] is None, spread)
        if row[3] or gaps or same or spread or row[6]:
            expected[k] = row
    got = {
        r.ukey: (r.n_rows, r.n_versions, r.max_version, r.duplicate_versions, r.gaps, r.unchanged_steps, r.null_first, r.ts_spread_ms)
        for r in ver.version_integrity(m).collect()
    }
    assert got == expected


def test_key_repeated_through_one_long_poll(spark):
    rng = random.Random(4)
    values = [rng.choice([1.0, 1.0, 2.0, None]) for _ in range(700)]
    rows = readings(spark, [(i, KEY_TS, "France", "load", v, "France", "Nationale") for i, v in enumerate(values)])
    rows = rows.selectExpr("*", "timestamp '2024-01-02' poll_fetched_at", "1L poll_id", "seq - seq % 100 page_offset", "seq % 100 pos", "0 field_pos")
    found, _ = ver.version_readings(rows, None, "2024-01-02T00:00:00Z", order=cycles.FEED_ORDER, segment=cycles.FEED_SEGMENT)
    expected, last = [], None
    for v in values:
        if v != last:
            expected.append(v)
            last = v
    assert [r.value for r in found.orderBy("version").collect()] == expected


def test_previous_version_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ver, "SEGMENT_ROWS", 3)
    versions = {"a": [1, 2, 3, 4, 5, 6, 7], "b": [2, 3, 11, 12, 30], "c": [-4, 0, 1], "d": [1, 3], "e": [9]}
    rows = [(KEY_TS, "France", "load", None if v % 5 == 0 else float(v), k, v, f"2024-01-01T00:00:{v + 10:02d}") for k, vs in versions.items() for v in vs]
    found = {(r.ukey, r.version): (r.previous_version, r.previous_value, r.delay_seconds) for r in ver.revision_trail(measurements(spark, rows)).collect()}
    expected = {}
    for k, vs in versions.items():
        for p, v in zip([None, *vs], vs):
            expected[k, v] = (None, None, None) if p is None else (p, None if p % 5 == 0 else float(p), float(v - p))
    assert found == expected


def test_small_and_large_keys_of_an_empty_store(spark, monkeypatch):
    monkeypatch.setattr(ver, "SEGMENT_ROWS", 4)
    values = {"A": [None, 1.0, 1.0, 2.0], "B": [5.0, 5.0, None, None, 5.0, 6.0, 6.0, 7.0, 5.0, 5.0]}
    rows = [(10 * i + j, KEY_TS, z, "load", v, z, "Nationale") for j, (z, vs) in enumerate(values.items()) for i, v in enumerate(vs)]
    out, _ = ver.version_readings(readings(spark, rows), None, "2024-05-01T00:00:00")
    found = sorted((r.source, r.version, r.value) for r in out.collect())
    assert found == [("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 5.0), ("B", 2, None), ("B", 3, 5.0), ("B", 4, 6.0), ("B", 5, 7.0), ("B", 6, 5.0)]
