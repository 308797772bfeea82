"""Log line parsing, search and error events."""

from kilowatch.operators import logs
from kilowatch.schemas import SERVICE_LOGS
from tests.helpers import t

# Log lines made up for the test.
LINES = [
    ("ingest-worker", "2024-02-03 10:00:00,123 ERROR feed.cycle store write failed zone=France", "2024-02-03T10:00:01"),
    ("ingest-worker", "Traceback (most recent call last):", "2024-02-03T10:00:01"),
    ("ingest-worker", '  File "/srv/worker/feed/store.py", line 3, in write', "2024-02-03T10:00:01"),
    ("ingest-worker", "RuntimeError: store returned an error", "2024-02-03T10:00:01"),
    ("ingest-worker", "", "2024-02-03T10:00:01"),
    ("ingest-worker", "2024-02-03 10:05:00,000 WARNING feed.fetch slow response, rejected page", "2024-02-03T10:05:00"),
    ("data-api", 'INFO:     10.0.0.1:5000 - "GET /measurements HTTP/1.1" 200', "2024-02-03T10:06:00"),
    ("data-api", "2024-02-03 10:07:00,000 ERROR api.read", "2024-02-03T10:07:00"),
]


def df(spark):
    return spark.createDataFrame([(c, line, t(ts)) for c, line, ts in LINES], SERVICE_LOGS)


def test_levels_and_summary(spark):
    got = sorted(((r.container, r.level, r.lines) for r in logs.log_level_summary(df(spark)).collect()), key=repr)
    assert got == sorted([("data-api", None, 1), ("data-api", "ERROR", 1), ("ingest-worker", None, 4),
                          ("ingest-worker", "ERROR", 1), ("ingest-worker", "WARNING", 1)], key=repr)


def test_error_events_carry_their_traceback(spark):
    got = sorted(((r.container, r.logger, r.message, r.trace_lines, r.exception) for r in logs.log_multiline_events(df(spark)).collect()), key=repr)
    assert got == sorted([
        ("data-api", "api.read", None, 0, None),
        ("ingest-worker", "feed.cycle", "store write failed zone=France", 3, "RuntimeError"),
    ], key=repr)


def test_search_is_case_sensitive_and_newest_first(spark):
    rows = logs.search_logs(df(spark), "ingest-worker", "rejected", "2024-02-01T00:00:00Z", "2024-02-29T23:59:59Z").collect()
    assert [r.line[:23] for r in rows] == ["2024-02-03 10:05:00,000"]
    assert logs.search_logs(df(spark), "ingest-worker", "Rejected").count() == 0
    assert [r.collected_at.minute for r in logs.search_logs(df(spark), "ingest-worker").collect()][0] == 5
