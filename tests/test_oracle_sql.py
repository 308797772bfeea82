"""Every job with a SQL statement returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from kilowatch.plans import jobs, sql
from tests.conftest import data_root
from tests.oracle import compare, duck

DATA_SETS = ["sf0.01", "odd"]


def _dirs():
    out = []
    for name in DATA_SETS:
        path = f"{data_root()}/{name}"
        if not os.path.isdir(path):
            path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
        out.append(path)
    return out


@pytest.mark.parametrize("data_dir", _dirs(), ids=DATA_SETS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, name, data_dir):
    if not os.path.isdir(data_dir):
        pytest.skip(f"no data at {data_dir}")
    df = getattr(jobs, name)(spark, data_dir)
    ok, msg = compare(df, duck(data_dir), sql.statement(name))
    assert ok, msg


# On the smaller table sets no bucket reaches 20 training samples, so these jobs return nothing
# there; sf0.1 gives them rows to compare.
BASELINE_JOBS = ["seasonal_stats", "detect_anomalies", "detect_anomalies_latest_only", "backtest_anomalies"]
