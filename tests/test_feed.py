"""Feed pages: scanning with the stop rule, event times and melting into readings."""

import json

import pyarrow.parquet as pq

from kilowatch.operators.normalize import melt_readings, recent_records, resolve_event_time
from kilowatch.schemas import FEED_PAGES
from kilowatch.sources import feed
from tests.helpers import t

# The page below is made up for the test, including its malformed records.
PAGE = {
    "total_count": 4,
    "results": [
        {"perimetre": "Bretagne", "nature": "live", "date_heure": "2024-01-01T01:00:00+01:00",
         "consommation": 55000, "prevision_j": "54800", "eolien": None, "gaz": "ND"},
        {"nature": "live", "date": "2024-01-01", "heure": "00:15", "consommation": 54000},
        {"nature": "live", "date_heure": "garbage", "date": "2024-01-01", "heure": "00:30", "consommation": 1},
        {"perimetre": "France", "date_heure": "2024-01-01T00:45:00Z", "consommation": 53000},
    ],
}


def pages_df(spark, bodies, limit=100, poll=1):
    rows = [(i, poll, t("2024-01-01T02:00:00"), t("2023-12-31T00:00:00"), i * limit, limit, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_PAGES)


def test_fixture_page(spark):
    records, rejected = feed.read_feed_pages(pages_df(spark, [json.dumps(PAGE)]))
    accepted, bad = resolve_event_time(records)
    assert sorted(r.pos for r in bad.collect()) == [2]
    readings = melt_readings(recent_records(accepted)).collect()
    got = sorted((r.pos, r.ts.isoformat(), r.source, r.metric, r.value, r.nature) for r in readings)
    assert got == [
        (0, "2024-01-01T00:00:00", "Bretagne", "consommation", 55000.0, "live"),
        (0, "2024-01-01T00:00:00", "Bretagne", "prevision_j", 54800.0, "live"),
        (1, "2024-01-01T00:15:00", "France", "consommation", 54000.0, "live"),
        (3, "2024-01-01T00:45:00", "France", "consommation", 53000.0, None),
    ]
    assert rejected.count() == 0


def test_nan_text_gives_null_and_non_numbers_no_reading(spark):
    body = json.dumps({"results": [{"date_heure": "2024-01-01T00:00:00Z", "a": "NaN", "b": "-", "c": " 12 ", "d": "1d", "e": "inf"}]})
    records, _ = feed.read_feed_pages(pages_df(spark, [body]))
    accepted, _ = resolve_event_time(records)
    got = {r.metric: r.value for r in melt_readings(accepted).collect()}
    assert got == {"a": None, "c": 12.0, "e": float("inf")}


def test_scan_stops_at_short_or_invalid_page(spark):
    full = json.dumps({"results": [{"x": str(i)} for i in range(2)]})
    short = json.dumps({"results": [{"x": "9"}]})
    # A cut-off body, made up for the test.
    broken = '{"results": [{"x": "1"'
    pages = pages_df(spark, [full, full, short, full], limit=2, poll=1).unionByName(
        pages_df(spark, [full, broken, full], limit=2, poll=2).selectExpr("page_id + 10 as page_id", "poll_id", "fetched_at", "window_start", "page_offset", "page_limit", "body")
    ).unionByName(
        pages_df(spark, [full, json.dumps({"results": None}), full], limit=2, poll=3).selectExpr("page_id + 20 as page_id", "poll_id", "fetched_at", "window_start", "page_offset", "page_limit", "body")
    )
    records, rejected = feed.feed_scan(pages)
    per_poll = {}
    for r in records.collect():
        per_poll[r.poll_id] = per_poll.get(r.poll_id, 0) + 1
    assert per_poll == {1: 5, 2: 2, 3: 2}
    assert [(r.poll_id, r.page_id) for r in rejected.collect()] == [(2, 11)]


def _python_scan(path):
    """The stop rule, one poll at a time, with the json module."""
    pages = pq.read_table(path).to_pandas().sort_values(["poll_id", "page_offset"])
    out = []
    for _, g in pages.groupby("poll_id"):
        for _, p in g.iterrows():
            try:
                doc = json.loads(p.body)
            except ValueError:
                break
            results = doc.get("results") if isinstance(doc, dict) else None
            results = results or []
            for pos, rec in enumerate(results):
                out.append((int(p.page_id), pos, tuple(rec.keys()), tuple(None if v is None else str(v) for v in rec.values())))
            if len(results) < p.page_limit:
                break
    return sorted(out)


def test_scan_matches_python_over_table(spark, sf001):
    path = f"{sf001}/feed_pages.parquet"
    df = spark.read.parquet(path)
    records, _ = feed.feed_scan(df)
    got = sorted(
        (r.page_id, r.pos, tuple(r.k), tuple(r.v))
        for r in records.selectExpr("page_id", "pos", "map_keys(record) as k", "map_values(record) as v").collect()
    )
    expected = _python_scan(path)
    assert got == expected
    assert len(got) > 0


def test_field_order_is_kept(spark):
    body = '{"results": [{"zz": 1, "date_heure": "", "b": "12:30", "a": "2024-02-03"}]}'
    records, _ = feed.read_feed_pages(pages_df(spark, [body]))
    assert records.selectExpr("map_keys(record) as k").first().k == ["zz", "date_heure", "b", "a"]
    accepted, _ = resolve_event_time(records)
    assert accepted.first().ts.isoformat() == "2024-02-03T12:30:00"
