"""Session settings and the shared work folder used for stores, marts and checkpoints."""

from __future__ import annotations

import datetime as _dt
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for all date parts, and adaptive execution so
# joins switch to broadcast only when the runtime size allows it and skewed partitions split.
# Python workers get long texts in batches of 8 MB, not of 10,000 rows whatever their length.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC session, adaptive execution)."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a fresh temporary folder is created and
    registered, so local runs work without configuration. A cluster session must name a
    shared folder, since executors cannot see one another's local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kilowatch-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_id() -> str:
    """A sortable unique id: UTC time to the microsecond, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of the job ``name``."""
    return f"{work_root(spark)}/kilowatch/{name}/{new_id()}"


def materialize(df):
    """Compute ``df`` once into a Parquet table under the shared work root and read it back.

    Used for intermediate results that a job reads several times; it cuts the lineage, so a
    lost executor re-reads the table instead of recomputing the plan, and unlike an RDD
    checkpoint it runs the plan only once.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/kilowatch/_materialized/{new_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when they run on executors, so
    Python workers need not have this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
