"""Stored and exchanged table schemas. All timestamps are UTC instants."""

from pyspark.sql import types as T

MEASUREMENT_COLUMNS = ["ts", "source", "metric", "value", "ukey", "version", "inserted_at"]

MEASUREMENT = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ukey", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

READING_COLUMNS = ["ts", "source", "metric", "value", "perimetre", "nature"]

READING_BATCHES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("perimetre", T.StringType()),
        T.StructField("nature", T.StringType()),
    ]
)

ANOMALY_COLUMNS = [
    "ts", "source", "metric", "value", "zscore", "mean", "std", "threshold",
    "dow", "hour", "minute", "inserted_at",
]

ANOMALY = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("zscore", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

HISTORY_ARCHIVES = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("downloaded_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SERVICE_LOGS = T.StructType(
    [
        T.StructField("container", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

KEY_STATES = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ukey", T.StringType()),
        T.StructField("stored_version", T.LongType()),
        T.StructField("stored_value", T.DoubleType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

COVERAGE = T.StructType(
    [
        T.StructField("data_day", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("rows_ingested", T.LongType()),
        T.StructField("first_ingested_at", T.TimestampType()),
        T.StructField("last_ingested_at", T.TimestampType()),
        T.StructField("has_data", T.IntegerType()),
        T.StructField("is_missing_day", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "measurement_log": MEASUREMENT,
    "reading_batches": READING_BATCHES,
    "anomaly_log": ANOMALY,
    "feed_pages": FEED_PAGES,
    "history_archives": HISTORY_ARCHIVES,
    "service_logs": SERVICE_LOGS,
}
