"""Container log analytics: search, level counts and error lines with their exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions import logs as L
from kilowatch.functions.timefns import ts_lit


def search_logs(logs: DataFrame, container: str, contains: str = "", start=None, end=None) -> DataFrame:
    """Lines of one container containing a substring (case-sensitive) within ``[start, end]``,
    newest first."""
    cond = F.col("container") == container
    if contains:
        cond = cond & F.col("line").contains(contains)
    if start is not None:
        cond = cond & (F.col("collected_at") >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col("collected_at") <= ts_lit(end))
    return logs.filter(cond).select("container", "collected_at", "line").orderBy(F.col("collected_at").desc())


def with_level(logs: DataFrame) -> DataFrame:
    return logs.withColumn("level", L.level(F.col("line")))


def log_level_summary(logs: DataFrame) -> DataFrame:
    """Lines per container, UTC day and level (NULL level for lines without the prefix)."""
    return with_level(logs).groupBy("container", F.to_date("collected_at").alias("day"), "level").agg(
        F.count("*").alias("lines")
    )


def log_multiline_events(logs: DataFrame) -> DataFrame:
    """Each ERROR line with the traceback collected with it: the non-blank lines without a
    level sharing its container and collection time, and the (smallest) exception they name."""
    lv = with_level(logs)
    traces = (
        lv.filter(F.col("level").isNull() & (F.trim(F.col("line")) != ""))
        .groupBy("container", "collected_at")
        .agg(F.count("*").alias("trace_lines"), F.min(L.exception_name(F.col("line"))).alias("exception"))
    )
    errors = lv.filter(F.col("level") == "ERROR").select(
        "container",
        "collected_at",
        L.logger(F.col("line")).alias("logger"),
        L.message(F.col("line")).alias("message"),
    )
    return errors.join(traces, ["container", "collected_at"], "left").select(
        "container",
        "collected_at",
        "logger",
        "message",
        F.coalesce(F.col("trace_lines"), F.lit(0)).cast("long").alias("trace_lines"),
        "exception",
    )


ALERT_LEVELS = ["WARNING", "ERROR"]


def error_counts(logs: DataFrame, minutes: int = 15) -> DataFrame:
    """WARNING and ERROR lines per container in tumbling windows of ``minutes``."""
    lv = with_level(logs).filter(F.col("level").isin(ALERT_LEVELS))
    return lv.groupBy("container", F.window("collected_at", f"{minutes} minutes"), "level").agg(
        F.count("*").alias("lines")
    ).select("container", F.col("window.start").alias("window_start"), "level", "lines")
