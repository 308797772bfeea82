"""Parquet tables that jobs write: batches appended to a log, the latest row of every key, and tables
that are replaced as a whole."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowatch.functions.keys import key_part, month_of
from kilowatch.operators.versioning import latest_measurements, with_keys_of
from kilowatch.schemas import MEASUREMENT
from kilowatch.session import materialize, new_id


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class BatchTable:
    """A table that grows by whole batches, partitioned by the month of ``time_col`` and by batch.

    A batch is written by Spark's partitioned append and then listed as finished. Readers join with
    that list, so rows of a write that failed half-way are never seen and nothing has to be cleaned
    up. A batch may have a name, by which a replay after a failure is recognised. ``base`` is an
    existing table that the batches add to; it is never copied or changed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        base: DataFrame | None = None,
        time_col: str = "ts",
        sort_cols: tuple[str, ...] = ("ukey", "version"),
    ):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base
        self.time_col, self.sort_cols = time_col, sort_cols
        self.columns = [f.name for f in schema.fields]
        self.schema = T.StructType([*schema.fields, T.StructField("month", T.IntegerType()), T.StructField("batch", T.StringType())])

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` as one batch and return its rows as written, with their ``month``."""
        batch = new_id()
        rows = df.select(*self.columns, month_of(F.col(self.time_col)).alias("month"), F.lit(batch).alias("batch"))
        # Few files per month; adaptive execution splits large ones.
        rows = rows.hint("rebalance", "month").sortWithinPartitions("month", *self.sort_cols)
        rows.write.mode("append").partitionBy("month", "batch").parquet(f"{self.root}/rows")
        self.spark.createDataFrame([(batch, name)], "batch string, name string").coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
        return self._rows().filter(F.col("batch") == batch).drop("batch")

    def _rows(self) -> DataFrame:
        return _read(self.spark, f"{self.root}/rows", self.schema)

    def finished(self) -> DataFrame:
        """``batch`` and ``name`` of every finished batch; batches sort by the time of their writing."""
        return _read(self.spark, f"{self.root}/finished", T.StructType([T.StructField("batch", T.StringType()), T.StructField("name", T.StringType())]))

    def has(self, name: str) -> bool:
        return not self.finished().filter(F.col("name") == name).isEmpty()

    def appended(self, prefix: str = "", but: str | None = None) -> DataFrame:
        """Rows of the finished batches, or only of those whose name starts with ``prefix`` and is not ``but``."""
        batches = self.finished()
        if prefix:
            batches = batches.filter(F.col("name").startswith(prefix) & ~F.col("name").eqNullSafe(but))
        return self._rows().join(batches, "batch", "left_semi").select(*self.columns)

    def read(self) -> DataFrame:
        """Every row: the base table's and those of all finished batches."""
        own = self.appended()
        return own if self.base is None else self.base.select(*self.columns).unionByName(own)


class LatestRows:
    """The latest row of every key, in partitions by the date that the key holds.

    Batches hold the keys of a few days, so they read and replace only those days' partitions. An
    update ranks rows as the latest view does, so repeating one changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.schema = T.StructType([*MEASUREMENT.fields, T.StructField("day", T.StringType())])

    def read(self) -> DataFrame:
        return _read(self.spark, self.path, self.schema)

    def of_days(self, keyed: DataFrame) -> tuple[DataFrame, list[str]]:
        """The stored rows of all days that the keys in ``keyed`` belong to, and these days."""
        days = [r["day"] for r in keyed.select(day_of(F.col("ukey")).alias("day")).distinct().collect()]
        return self.read().filter(F.col("day").isin(days)), days

    def of_keys(self, keyed: DataFrame) -> DataFrame:
        """The stored rows of the keys in ``keyed``."""
        stored, _ = self.of_days(keyed)
        return with_keys_of(stored, keyed).select(*MEASUREMENT.names)

    def update(self, rows: DataFrame) -> list[str]:
        """Take ``rows`` of the log in; returns the days whose partitions were replaced."""
        stored, days = self.of_days(rows)
        merged = latest_measurements(stored.select(*MEASUREMENT.names).unionByName(rows.select(*MEASUREMENT.names)))
        replace_days(materialize(merged.withColumn("day", day_of(F.col("ukey")))), self.path)
        return days


def day_of(ukey: Column) -> Column:
    """The date in a key, which names its partition; keys without one share a partition."""
    return F.coalesce(F.nullif(key_part(ukey, "date"), F.lit("")), F.lit("none"))


def replace_days(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the days in ``rows``; all others stay as they are."""
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


class PublishedTable:
    """A table replaced as a whole on every build: each build goes to a new folder and a
    marker makes it current, so readers see either the old or the new build, never a mix."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, df: DataFrame) -> str:
        vid = new_id()
        df.write.mode("errorifexists").parquet(f"{self.root}/builds/{vid}")
        marker = self.spark.createDataFrame([(vid,)], "build string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_current/{vid}")
        return vid

    def current(self) -> str | None:
        try:
            rows = self.spark.read.schema("build string").json(f"{self.root}/_current/*").collect()
        except AnalysisException:
            return None
        builds = sorted(r.build for r in rows if r.build)
        return builds[-1] if builds else None

    def read(self) -> DataFrame:
        vid = self.current()
        if vid is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(f"{self.root}/builds/{vid}")


def write_rows(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder (quarantine, reports) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_run(spark: SparkSession, root: str, summary: dict) -> None:
    """Append one run-summary line (JSON) to the runs table under ``root``."""
    line = json.dumps(summary, default=str, ensure_ascii=False)
    row = spark.createDataFrame([(line,)], "value string")
    row.coalesce(1).write.mode("append").text(f"{root.rstrip('/')}/runs")
