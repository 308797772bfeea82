"""Streaming upkeep of the coverage mart, log error counts and anomaly rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowatch.operators import anomaly as an
from kilowatch.operators.coverage import coverage_from_daily, daily_ingestion
from kilowatch.operators.logs import error_counts
from kilowatch.schemas import ANOMALY, ANOMALY_COLUMNS, MEASUREMENT, SERVICE_LOGS
from kilowatch.session import materialize
from kilowatch.sources.store import BatchTable, LatestRows, PublishedTable, replace_days
from kilowatch.streaming import batch_tag, run_available, stream_source

DAILY = T.StructType(
    [
        T.StructField("data_day", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("rows_ingested", T.LongType()),
        T.StructField("first_ingested_at", T.TimestampType()),
        T.StructField("last_ingested_at", T.TimestampType()),
        T.StructField("day", T.StringType()),
    ]
)


def stream_coverage(
    spark: SparkSession,
    log_path: str,
    root: str,
    checkpoint: str,
    today,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the coverage mart current while the revision log arrives as a stream.

    State is the latest row of every key and the counts of these rows, both partitioned by the date in
    the key. A batch reads and replaces only the days of its keys: a newer version takes its older one's
    place, whatever day and series it moves to, and the days' counts are taken anew. The mart is then
    added up from the counts, which are far fewer than the rows. Each step can be repeated without
    effect, so a batch replayed after a failure does no harm.
    """
    arrivals = stream_source(spark, log_path, MEASUREMENT, max_files_per_trigger)
    latest, counts = LatestRows(spark, f"{root}/latest"), f"{root}/daily"
    mart = PublishedTable(spark, f"{root}/fct_ingestion_daily_coverage")

    def batch(df: DataFrame, epoch_id: int) -> None:
        days = latest.update(materialize(df))
        changed = latest.read().filter(F.col("day").isin(days))
        replace_days(daily_ingestion(changed, "day"), counts)
        total = spark.read.schema(DAILY).parquet(counts).groupBy("data_day", "source", "metric").agg(
            F.sum("rows_ingested").alias("rows_ingested"), F.min("first_ingested_at").alias("first_ingested_at"), F.max("last_ingested_at").alias("last_ingested_at")
        )
        mart.publish(coverage_from_daily(total, today))

    run_available(arrivals.writeStream.foreachBatch(batch), checkpoint)
    return mart.read()


ERROR_COUNTS = T.StructType(
    [
        T.StructField("container", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def stream_error_counts(
    spark: SparkSession,
    logs_path: str,
    root: str,
    checkpoint: str,
    minutes: int = 15,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """WARNING and ERROR lines per container and tumbling window, counted by a stateful
    streaming aggregate. There is no watermark, since late lines must still count, so window
    state is kept for the life of the query (in the checkpoint). Each batch's updated counts
    are appended to a table; the current count of a window is its most recent update."""
    logs = stream_source(spark, logs_path, SERVICE_LOGS, max_files_per_trigger)
    store = BatchTable(spark, f"{root}/updates", ERROR_COUNTS, time_col="window_start", sort_cols=("container", "window_start"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, "errors", checkpoint, epoch_id)
        if store.has(tag):
            return
        store.append(df.withColumn("epoch", F.lit(epoch_id).cast("long")), tag)

    counts = error_counts(logs, minutes)
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch), checkpoint)
    return current_error_counts(store)


def current_error_counts(store: BatchTable) -> DataFrame:
    w = Window.partitionBy("container", "window_start", "level").orderBy(F.col("epoch").desc())
    updates = store.appended()
    return updates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        "container", "window_start", "level", "lines"
    )


def stream_anomalies(
    spark: SparkSession,
    log_path: str,
    root: str,
    checkpoint: str,
    metric: str = "consommation",
    min_samples: int = 20,
    step_minutes: int = 15,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rescore the last 24 hours every ``step_minutes`` as measurements arrive.

    The clock is the arrival time, since forecasts are stored up to a day ahead of their event time.
    A batch scores every tick from the last arrival before it to its own latest one, each on the log
    as it then stood, so the result does not depend on how the log is cut into batches. An anomaly
    already stored (same ts, source, metric and value) is not appended again.
    """
    arrivals = stream_source(spark, log_path, MEASUREMENT, max_files_per_trigger)
    store = BatchTable(spark, f"{root}/anomalies", ANOMALY, sort_cols=("metric", "ts", "source"))
    step = step_minutes * 60_000_000

    def batch(df: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, "anomalies", checkpoint, epoch_id)
        if store.has(tag):
            return
        first, last = df.agg(F.unix_micros(F.min("inserted_at")), F.unix_micros(F.max("inserted_at"))).first()
        if last is None:
            return
        # Comparisons with instants, not with their microseconds, reach the Parquet scan.
        log = spark.read.schema(MEASUREMENT).parquet(log_path).filter(F.col("inserted_at") <= F.timestamp_micros(F.lit(last)))
        before = log.filter(F.col("inserted_at") < F.timestamp_micros(F.lit(first))).agg(F.unix_micros(F.max("inserted_at"))).first()[0]
        first = first if before is None else before
        found = an.rescore_ticks(log, first // step * step, last // step * step, step_minutes, metric, min_samples)
        known = store.read().select("ts", "source", "metric", "value")
        cond = [found[c].eqNullSafe(known[c]) for c in ["ts", "source", "metric", "value"]]
        new = found.join(known, cond, "left_anti")
        store.append(new, tag)

    run_available(arrivals.writeStream.foreachBatch(batch), checkpoint)
    return store.read().select(*ANOMALY_COLUMNS)
