"""Structured Streaming jobs. Each micro-batch reuses the batch operators inside
``foreachBatch`` and appends its output as a batch named after the stream and micro-batch,
so one replayed after a restart is recognised and skipped: output is exactly-once
even though the sink is plain Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``; the file stream source reads folders and globs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source limits allow,
    then stop. Progress is checkpointed, so a later run resumes after the last batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_tag(spark: SparkSession, stream: str, checkpoint: str, epoch_id: int) -> str:
    """Names a batch by its stream, the id its checkpoint gives the query, and its number.

    A new checkpoint numbers its batches from 0 again; the id keeps them apart from earlier ones."""
    query = spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]
    return f"{stream}:{query}:{epoch_id};"


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
