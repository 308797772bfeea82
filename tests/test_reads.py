"""Listings, filters and dashboard aggregates."""

import pytest

from kilowatch.operators import reads
from tests.helpers import measurements


def test_pivot_shows_maximum_and_instants_without_the_metrics(spark):
    m = measurements(
        spark,
        [
            ("2024-01-01T00:00:00", "A", "consommation", 100.0, "k1", 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:00:00", "A", "consommation", 90.0, "k1", 2, "2024-01-01T00:10:00"),
            ("2024-01-01T00:00:00", "A", "prevision_j", 95.0, "k2", 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:15:00", "A", "eolien", 5.0, "k3", 1, "2024-01-01T00:20:00"),
        ],
    )
    rows = [(r.ts.minute, r.consommation, r.prevision_j, r.prevision_j1) for r in reads.load_vs_forecast(m).collect()]
    assert rows == [(15, None, None, None), (0, 100.0, 95.0, None)]


@pytest.mark.parametrize("limit,order", [(0, "desc"), (5001, "asc"), (10, "up"), (10, None)])
def test_listing_arguments_are_checked(limit, order):
    with pytest.raises(ValueError):
        reads.check_listing(limit, order)


def test_order_is_case_insensitive():
    assert reads.check_listing(1, "DESC") is True and reads.check_listing(5000, "Asc") is False


def test_filters_combine_and_empty_means_none(spark):
    m = measurements(
        spark,
        [
            ("2024-03-01T00:00:00", "France", "consommation", 1.0, "k1", 1, "2024-03-01T00:05:00"),
            ("2024-03-07T23:59:59", "France", "consommation", 1.0, "k2", 1, "2024-03-01T00:05:00"),
            ("2024-03-08T00:00:00", "France", "consommation", 1.0, "k3", 1, "2024-03-01T00:05:00"),
            ("2024-03-02T00:00:00", "France ", "consommation", 1.0, "k4", 1, "2024-03-01T00:05:00"),
        ],
    )
    got = reads.filter_series(m, "2024-03-01T00:00:00Z", "2024-03-07T23:59:59Z", "France", "consommation", "")
    assert sorted(r.ukey for r in got.collect()) == ["k1", "k2"]
    assert reads.filter_series(m, source="").count() == 4


def test_latest_wide_takes_larger_value(spark):
    k = lambda m: '{"date":"20240101","metric":"%s","nature":"N","perimetre":"A","time":"00:00:00"}' % m
    m = measurements(
        spark,
        [
            ("2024-01-01T00:00:00", "A", "x", 1.0, k("x"), 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:00:00", "A", "x", 3.0, k("x") + " ", 1, "2024-01-01T00:05:00"),
            ("2024-01-01T00:00:00", "A", "y", None, k("y"), 1, "2024-01-01T00:05:00"),
        ],
    )
    rows = reads.latest_wide(m).collect()
    assert len(rows) == 1 and rows[0].nature == "N" and rows[0]["values"] == {"x": 3.0, "y": None}
