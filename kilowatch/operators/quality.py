"""Column checks on the models: NULL counts and accepted values, reported one row per check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """``(model, column_name, nulls, rows)`` for each column, from a single aggregate pass."""
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])
    return agg.select(F.lit(model).alias("model"), F.explode(entries).alias("e"), "_rows").select(
        "model", "e.column_name", "e.nulls", F.col("_rows").alias("rows")
    )


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """``not_null`` check rows: ``(model, column_name, check_name, failures)``."""
    return null_counts(df, model, columns).select(
        "model", "column_name", F.lit("not_null").alias("check_name"), F.col("nulls").alias("failures")
    )


def check_accepted_values(df: DataFrame, model: str, columns: list[str], values: list) -> DataFrame:
    """``accepted_values`` check rows: rows whose value is outside ``values`` (NULL passes)."""
    agg = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values)).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
    return agg.select(F.explode(entries).alias("e")).select(
        F.lit(model).alias("model"), "e.column_name", F.lit("accepted_values").alias("check_name"), "e.failures"
    )


def report(checks: list[DataFrame]) -> DataFrame:
    """Union the check rows and add ``passed``."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("failures", F.col("failures").cast("long")).withColumn("passed", F.col("failures") == 0)
