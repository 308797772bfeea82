"""DuckDB SQL stating what a job returns, one file per job, over views named after the input
tables. The test suite runs each statement on the same Parquet files and compares it with the
Spark job; the SQL is a specification, never an execution path."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The SQL statement for job ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
