"""Alerts from the stream of anomaly records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowatch.operators import anomaly as an
from kilowatch.schemas import ANOMALY
from kilowatch.session import materialize
from kilowatch.sources.store import BatchTable, PublishedTable, replace_days
from kilowatch.streaming import batch_tag, run_available, stream_source

POINTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("highest", T.DoubleType()),
        T.StructField("lowest", T.DoubleType()),
    ]
)
DAYS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("anomalies", T.LongType()),
        T.StructField("highest", T.DoubleType()),
        T.StructField("lowest", T.DoubleType()),
        T.StructField("day", T.StringType()),
    ]
)
REJECTED = T.StructType([*ANOMALY.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def anomaly_alerts(spark: SparkSession, anomalies_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per series and disturbance, published anew after every micro-batch.

    A batch appends its anomalies to a table of points and takes the days that they fall on anew from
    that table, so a late record extends, opens or joins alerts like any other and a record
    delivered again changes nothing. A replayed batch finds its points stored and only repeats the
    steps that follow from them. Invalid records go to ``quarantine`` under ``root`` with their reasons.
    """
    arrivals = stream_source(spark, anomalies_path, ANOMALY, max_files_per_trigger)
    points = BatchTable(spark, f"{root}/points", POINTS, sort_cols=("ts", "metric", "source"))
    rejected = BatchTable(spark, f"{root}/quarantine", REJECTED, time_col="inserted_at", sort_cols=("inserted_at",))
    alerts = PublishedTable(spark, f"{root}/alerts")

    def batch(df: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, "alerts", checkpoint, epoch_id)
        checked = an.validate_anomalies(df)
        if not rejected.has(tag):
            rejected.append(checked.filter(~F.col("valid")), tag)
        new = materialize(an.alert_points(checked))
        if not points.has(tag):
            points.append(new, tag)
        day = F.to_date("ts")
        touched = [r["day"] for r in new.select(day.alias("day")).distinct().collect()]
        if touched:
            first, end = F.lit(min(touched)).cast("timestamp"), F.date_add(F.lit(max(touched)), 1).cast("timestamp")
            stored = points.appended().filter((F.col("ts") >= first) & (F.col("ts") < end) & day.isin(touched))
            replace_days(an.alert_days(stored), f"{root}/days")
        if touched or alerts.current() is None:
            days = spark.read.schema(DAYS).parquet(f"{root}/days") if touched else spark.createDataFrame([], DAYS)
            alerts.publish(an.alerts_from_days(days))

    run_available(arrivals.writeStream.foreachBatch(batch), checkpoint)
    return alerts.read()
