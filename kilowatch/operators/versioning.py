"""The revision log: business keys, change capture with versions, latest and compacted views.

The log holds one row per ``(ukey, version)``. A reading stores a new version only when its
value differs from the key's current value (NULL equals NULL), so ``A, B, A`` gives three
versions.

No step assumes that keys are small. A key can carry a large share of the rows (a reading
delivered again and again, or revised very often): the latest view and compaction rank with
a group limit that drops copies before the shuffle; change capture splits each key's
readings into bounded runs (see :func:`assign_versions`); audits reduce per
``(ukey, version)`` before reducing per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions import keys
from kilowatch.functions.numeric import nan_to_null
from kilowatch.functions.timefns import seconds_between, ts_lit
from kilowatch.schemas import MEASUREMENT_COLUMNS

REQUIRED_READING_FIELDS = ["ts", "source", "metric", "perimetre", "nature"]


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """An array naming, in order, every check that failed."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add ``reasons`` (the required fields that are NULL, in order) and ``valid``."""
    reasons = _reasons([(c, F.col(c).isNull()) for c in REQUIRED_READING_FIELDS])
    return readings.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def sanitize_nulls(readings: DataFrame, column: str = "value") -> DataFrame:
    """NaN becomes NULL; infinities stay."""
    return readings.withColumn(column, nan_to_null(F.col(column)))


def with_ukey(readings: DataFrame) -> DataFrame:
    """Add the business key; rows missing ts, metric, nature or perimetre get none and are dropped."""
    has_parts = F.col("ts").isNotNull() & F.col("metric").isNotNull() & F.col("nature").isNotNull() & F.col("perimetre").isNotNull()
    return readings.filter(has_parts).withColumn(
        "ukey", keys.ukey(F.col("ts"), F.col("metric"), F.col("nature"), F.col("perimetre"))
    )


def _tie_breakers() -> list[Column]:
    """Order among rows of one key that agree on version and arrival, so every view picks the
    same row: later ts, then source, metric and value."""
    return [F.col("ts").desc(), F.col("source").asc_nulls_first(), F.col("metric").asc_nulls_first(), F.col("value").desc_nulls_last()]


def key_window() -> Window:
    """Rows of one key, newest version first (the latest view's order)."""
    return Window.partitionBy("ukey").orderBy(F.col("version").desc(), F.col("inserted_at").desc(), *_tie_breakers())


def latest_measurements(m: DataFrame) -> DataFrame:
    """Highest version of every key; among unmerged duplicates the latest ``inserted_at`` wins.

    Spark plans the rank-1 filter as a per-partition group limit before the shuffle, so only
    candidate rows move.
    """
    return m.withColumn("_rn", F.row_number().over(key_window())).filter(F.col("_rn") == 1).select(*MEASUREMENT_COLUMNS)


def latest_where(m: DataFrame, condition: Column) -> DataFrame:
    """The latest view's rows that meet ``condition``, ranking only keys with a row that does.

    All versions of those keys take part, so a newer version that fails it still hides an older one.
    """
    keys = m.filter(condition).select("ukey").distinct()
    return latest_measurements(m.join(keys, "ukey", "left_semi")).filter(condition)


def with_keys_of(m: DataFrame, keyed: DataFrame) -> DataFrame:
    """The rows of ``m`` whose ``ukey`` occurs in ``keyed``.

    The two are merged by key. Keys are long texts made from columns that compress very well, so Spark
    takes millions of them for a small table and would send them all through its driver."""
    return m.join(keyed.select("ukey").distinct().hint("merge"), "ukey", "left_semi")


def rows_of_keys(m: DataFrame, readings: DataFrame) -> DataFrame:
    """The log's rows of the readings' keys, in whatever months they lie."""
    return with_keys_of(m, with_ukey(readings)).select(*MEASUREMENT_COLUMNS)


def compact_measurements(m: DataFrame) -> DataFrame:
    """One row per ``(ukey, version)``: the newest by ``inserted_at``. Versions keep their gaps.

    Ranked within ``(ukey, version)``, so the rank-1 filter runs as a group limit before the
    shuffle (repeated copies are dropped where they are read) and the versions of one key
    spread over tasks."""
    w = Window.partitionBy("ukey", "version").orderBy(F.col("inserted_at").desc(), *_tie_breakers())
    return m.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*MEASUREMENT_COLUMNS)


def snapshot_as_of(m: DataFrame, at: str | _dt.datetime) -> DataFrame:
    """The latest view as it stood at ``at``: only versions that had arrived by then."""
    return latest_measurements(m.filter(F.col("inserted_at") <= ts_lit(at)))


def latest_as_of(asked: DataFrame, m: DataFrame) -> DataFrame:
    """The latest state of each asked ``ukey`` among the rows of ``m`` that had arrived by ``received_at``.

    Questions and rows of a key are put in one order of time and the highest version so far is carried
    along, so a key asked for and revised very often costs their sum, not their product."""
    state = F.struct("version", "inserted_at", "ts", "value")
    rows = with_keys_of(m, asked).select("ukey", F.col("inserted_at").alias("at"), F.lit(False).alias("asked"), state.alias("state"))
    events = rows.unionByName(asked.select("ukey", F.col("received_at").alias("at"), F.lit(True).alias("asked")), allowMissingColumns=True)
    so_far = Window.partitionBy("ukey").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("state", F.max("state").over(so_far)).filter("asked").select(
        F.col("at").alias("received_at"), "ukey", F.col("state.version").alias("stored_version"), F.col("state.value").alias("stored_value"), F.col("state.inserted_at").alias("stored_at")
    )


def latest_state(m: DataFrame, wanted_keys: DataFrame | None = None) -> DataFrame:
    """``(ukey, stored_value, stored_version)`` from the latest view, optionally only for the
    keys in ``wanted_keys`` (a semi join applied before ranking, so the log is reduced first)."""
    if wanted_keys is not None:
        m = with_keys_of(m, wanted_keys)
    return latest_measurements(m).select(
        "ukey", F.col("value").alias("stored_value"), F.col("version").alias("stored_version")
    )


def attach_latest_state(readings: DataFrame, m: DataFrame) -> DataFrame:
    """Each keyed reading with its key's latest stored value and version (NULLs when unseen)."""
    return readings.join(latest_state(m, readings).hint("merge"), "ukey", "left")


def prepare_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate, turn NaN into NULL and key the readings; return (keyed valid, rejected)."""
    checked = validate_readings(readings)
    rejected = checked.filter(~F.col("valid"))
    valid = sanitize_nulls(checked.filter(F.col("valid")).drop("valid", "reasons"))
    return with_ukey(valid), rejected


# Rows per segment of a numeric arrival sequence (see ``assign_versions``).
SEGMENT_ROWS = 4096


def _stateless(keys: DataFrame) -> DataFrame:
    return keys.withColumn("stored_value", F.lit(None).cast("double")).withColumn(
        "stored_version", F.lit(None).cast("long")
    )


def assign_versions(
    keyed: DataFrame,
    state: DataFrame | None,
    order: list[str | Column],
    segment: list[str | Column],
) -> DataFrame:
    """Keep the readings that change their key's value and number them.

    A reading changes its key when its value differs from the previous reading's value (the
    stored value for the key's first reading; NULL equals NULL). Versions continue from the
    stored version, so an unseen key behaves as state ``(NULL, 0)``: a NULL stores nothing
    and a value stores version 1. ``state`` holds ``(ukey, stored_value, stored_version)``
    (None for an empty store).

    The scan runs in two levels so that no key has to sit in one task, however many of the
    rows it holds. ``segment`` cuts each key's readings into runs that follow ``order`` (a
    delivery unit such as a poll, an archive or a block of arrival numbers), each bounded in
    size. Level one shuffles the readings once by ``(ukey, segment)`` and finds the changes
    inside each run; each run is reduced to its first value, last value and change count.
    Level two orders only those summaries per key (one row per run), joins the stored
    state, and gives every run its starting version. The summaries then return to their
    runs, which have not moved.

    Without stored state, only keys with more than ``SEGMENT_ROWS`` readings are scanned in two
    levels. All others are small enough to be ordered as they are, which moves their readings once.
    """
    if state is None:
        readings = keyed.withColumn("_hash", F.xxhash64("ukey"))
        # Keys that share a hash are counted together: at worst a small key is scanned in two levels.
        busy = readings.groupBy("_hash").count().filter(F.col("count") > SEGMENT_ROWS).select("_hash").hint("broadcast")
        small = _number_changes(readings.join(busy, "_hash", "left_anti").drop("_hash"), order)
        large = readings.join(busy, "_hash", "left_semi").drop("_hash")
        return small.unionByName(_number_runs(large, None, order, segment))
    return _number_runs(keyed, state, order, segment)


def _number_changes(keyed: DataFrame, order: list[str | Column]) -> DataFrame:
    """:func:`assign_versions` for unseen keys with few readings each."""
    by_key = Window.partitionBy("ukey").orderBy(*order)
    changed = keyed.withColumn("_changed", ~F.col("value").eqNullSafe(F.lag("value").over(by_key)))
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changed.withColumn("version", F.sum(F.col("_changed").cast("long")).over(so_far)).filter("_changed").drop("_changed")


def _number_runs(keyed: DataFrame, state: DataFrame | None, order: list[str | Column], segment: list[str | Column]) -> DataFrame:
    """:func:`assign_versions` in two levels: inside the runs of each key, then across them."""
    seg_names = [f"_seg{i}" for i in range(len(segment))]
    seg_cols = [F.col(c) if isinstance(c, str) else c for c in segment]
    rows = keyed.select("*", *[c.alias(n) for c, n in zip(seg_cols, seg_names)])
    run = Window.partitionBy("ukey", *seg_names).orderBy(*order)
    rows = (
        rows.withColumn("_rn", F.row_number().over(run))
        .withColumn("_local", ((F.col("_rn") > 1) & ~F.col("value").eqNullSafe(F.lag("value").over(run))).cast("long"))
        .withColumn("_cum", F.sum("_local").over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    runs = rows.groupBy("ukey", *seg_names).agg(
        F.min_by("value", "_rn").alias("_first"),
        F.max_by("value", "_rn").alias("_last"),
        F.sum("_local").alias("_n"),
    )
    runs = _stateless(runs) if state is None else runs.join(state.hint("merge"), "ukey", "left")
    by_key = Window.partitionBy("ukey").orderBy(*seg_names)
    prev = F.when(F.row_number().over(by_key) == 1, F.col("stored_value")).otherwise(F.lag("_last").over(by_key))
    head = (~F.col("_first").eqNullSafe(prev)).cast("long")
    before = F.sum(F.col("_head") + F.col("_n")).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("_head", head).select(
        "ukey",
        *seg_names,
        "_head",
        (F.coalesce(F.col("stored_version"), F.lit(0)) + F.coalesce(before, F.lit(0))).alias("_base"),
    )
    changed = F.when(F.col("_rn") == 1, F.col("_head") == 1).otherwise(F.col("_local") == 1)
    return (
        rows.join(starts.hint("merge"), ["ukey", *seg_names])
        .filter(changed)
        .withColumn("version", F.col("_base") + F.col("_head") + F.col("_cum"))
        .drop("_rn", "_local", "_cum", "_head", "_base", *seg_names)
    )


def version_readings(
    readings: DataFrame,
    m: DataFrame | None,
    inserted_at: str | _dt.datetime | Column,
    order: list[str | Column] | None = None,
    extra: list[str] | None = None,
    segment: list[str | Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Versions to store for ``readings`` against the log ``m`` (None for an empty store).

    ``order`` gives the order in which readings apply (default ``seq``, a unique arrival
    number) and ``segment`` the bounded runs of that order (default: blocks of
    ``SEGMENT_ROWS`` arrival numbers; see :func:`assign_versions`). ``extra`` names input
    columns to carry into the output. Returns (versions, rejected readings with reasons).
    """
    if order is None:
        order = ["seq"]
        segment = segment or [F.floor(F.col("seq") / SEGMENT_ROWS)]
    if segment is None:
        raise ValueError("a custom order needs a segment: bounded runs of readings in that order")
    keyed, rejected = prepare_readings(readings)
    state = None if m is None else latest_state(m, keyed)
    versions = assign_versions(keyed, state, order, segment)
    stamp = inserted_at if isinstance(inserted_at, Column) else ts_lit(inserted_at)
    out = versions.select(
        "ts", "source", "metric", "value", "ukey", "version", stamp.alias("inserted_at"), *(extra or [])
    )
    return out, rejected


def with_previous(c: DataFrame) -> DataFrame:
    """Compacted rows (one per ``(ukey, version)``) with the previous stored version of their
    key: ``previous_version``, ``previous_value`` and ``previous_inserted_at``.

    The previous version is the highest lower one. Versions are ordered within blocks of
    ``SEGMENT_ROWS`` version numbers, so a key with very many versions still spreads over tasks
    and the log moves once. Only keys with versions outside the first block need a second step:
    the last version of each block is handed to the next block of the key.
    """
    names = {"version": "previous_version", "value": "previous_value", "inserted_at": "previous_inserted_at"}
    rows = c.withColumn("_block", F.floor((F.col("version") - 1) / SEGMENT_ROWS))
    steps = Window.partitionBy("ukey", "_block").orderBy("version")
    before = F.lag(F.struct(*names)).over(steps)
    later = c.filter((F.col("version") < 1) | (F.col("version") > SEGMENT_ROWS)).select("ukey")
    if later.isEmpty():
        rows = rows.withColumn("_before", before)
    else:
        lasts = with_keys_of(rows, later).groupBy("ukey", "_block").agg(F.max(F.struct(*names)).alias("_last"))
        handed = lasts.select("ukey", "_block", F.lag("_last").over(Window.partitionBy("ukey").orderBy("_block")).alias("_handed"))
        rows = rows.withColumn("_before", before).join(handed.hint("merge"), ["ukey", "_block"], "left")
        rows = rows.withColumn("_before", F.coalesce("_before", "_handed"))
    return rows.select(*c.columns, *[F.col(f"_before.{k}").alias(v) for k, v in names.items()])


def revision_trail(m: DataFrame) -> DataFrame:
    """Each compacted version with the previous version's number, value and the delay since it."""
    return with_previous(compact_measurements(m)).select(
        "ukey",
        "version",
        "ts",
        "source",
        "metric",
        "value",
        "previous_version",
        "previous_value",
        "inserted_at",
        seconds_between(F.col("inserted_at"), F.col("previous_inserted_at")).alias("delay_seconds"),
    )


def version_integrity(m: DataFrame) -> DataFrame:
    """Keys whose versions break the log's rules: duplicate or missing versions, unchanged
    steps, a NULL first version, or timestamps that drift within the key.

    Rows are first reduced per ``(ukey, version)`` (copies and time range, combined before
    the shuffle), then per key, so no step holds all rows of one key in one task.
    """
    per_version = m.groupBy("ukey", "version").agg(
        F.count("*").alias("_copies"), F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts")
    )
    steps = with_previous(compact_measurements(m)).select(
        "ukey",
        "version",
        "value",
        (F.col("previous_version").isNotNull() & F.col("value").eqNullSafe(F.col("previous_value"))).alias("_same"),
    )
    per_key = per_version.join(steps, ["ukey", "version"]).groupBy("ukey").agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.max("version").alias("max_version"),
        F.count_if(F.col("_copies") > 1).alias("duplicate_versions"),
        F.count_if("_same").alias("unchanged_steps"),
        F.min_by(F.col("value").isNull(), "version").alias("null_first"),
        ((F.unix_micros(F.max("_max_ts")) - F.unix_micros(F.min("_min_ts"))) / 1000).cast("long").alias("ts_spread_ms"),
    )
    out = per_key.select(
        "ukey",
        "n_rows",
        "n_versions",
        "max_version",
        "duplicate_versions",
        (F.col("max_version") - F.col("n_versions")).alias("gaps"),
        "unchanged_steps",
        "null_first",
        "ts_spread_ms",
    )
    return out.filter(
        (F.col("duplicate_versions") > 0)
        | (F.col("gaps") > 0)
        | (F.col("unchanged_steps") > 0)
        | (F.col("ts_spread_ms") > 0)
        | F.col("null_first")
    )
