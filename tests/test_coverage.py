"""Coverage mart, daily counts, missing-day runs and slot coverage."""

import datetime as dt

from kilowatch.operators import coverage as cov
from kilowatch.operators.versioning import latest_measurements
from tests.helpers import measurements


def fixture_latest(spark):
    m = measurements(
        spark,
        [
            ("2024-01-01T00:00:00", "A", "load", 1.0, "a0", 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:00:00", "A", "load", 2.0, "a0", 2, "2024-01-01T06:00:00"),
            ("2024-01-01T00:15:00", "A", "load", 3.0, "a1", 1, "2024-01-01T00:20:00"),
            ("2024-01-03T00:00:00", "B", "load", None, "b0", 1, "2024-01-03T00:05:00"),
        ],
    )
    return latest_measurements(m)


def test_fixture_grid(spark):
    rows = cov.daily_coverage(fixture_latest(spark), "2024-01-04").collect()
    assert len(rows) == 8
    by = {(r.data_day, r.source): r for r in rows}
    a1 = by[(dt.date(2024, 1, 1), "A")]
    assert a1.rows_ingested == 2 and a1.has_data == 1 and a1.is_missing_day == 0
    assert by[(dt.date(2024, 1, 3), "B")].rows_ingested == 1
    missing = [r for r in rows if r.is_missing_day == 1]
    assert len(missing) == 6 and all(r.first_ingested_at is None and r.rows_ingested == 0 for r in missing)


def test_empty_log_gives_no_rows(spark):
    empty = fixture_latest(spark).limit(0)
    assert cov.daily_coverage(empty, "2024-01-04").count() == 0


def test_missing_day_runs(spark):
    runs = sorted((r.source, r.first_day.isoformat(), r.last_day.isoformat(), r.days)
                  for r in cov.missing_day_runs(cov.daily_coverage(fixture_latest(spark), "2024-01-06")).collect())
    assert runs == [("A", "2024-01-02", "2024-01-06", 5), ("B", "2024-01-01", "2024-01-02", 2), ("B", "2024-01-04", "2024-01-06", 3)]


def test_slot_coverage_counts_off_cadence(spark):
    m = measurements(
        spark,
        [
            ("2024-01-01T00:00:00", "A", "load", 1.0, "k1", 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:07:00", "A", "load", 1.0, "k2", 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:15:00.500", "A", "load", None, "k3", 1, "2024-01-01T00:05:00"),
        ],
    )
    r = cov.slot_coverage(m).first()
    assert (r.slots_filled, r.slots_expected, r.off_cadence) == (1, 96, 2)
