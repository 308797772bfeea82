"""From feed records and history sheets to long readings ``(ts, source, metric, value, perimetre, nature)``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.numeric import NUMBER_TEXT, nan_to_null, to_number
from kilowatch.functions.text import canonical_metric
from kilowatch.functions.timefns import instant, iso_instant

DEFAULT_SOURCE = "France"

# Record fields that describe the reading rather than carry a metric value.
METADATA_FIELDS = ["perimetre", "nature", "date", "heure", "date_heure", "total_count", "results"]

# A value that looks like a date (four digits and a hyphen, eight characters or more) or a
# wall-clock time (two digits, a colon, two digits), for records without date_heure.
DATE_LIKE = r"^[0-9]{4}-.{3,}"
TIME_LIKE = r"^[0-9]{2}:[0-9]{2}"


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def resolve_event_time(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each record its UTC event time ``ts``; return (accepted, rejected with reason).

    A non-empty ``date_heure`` is parsed as ISO-8601 (no offset means UTC) with no fallback.
    Otherwise the first date-like and first time-like values, in field order, give
    ``<date>T<time>:00+00:00``, so a local wall clock is read as UTC.
    """
    rec = F.col("record")
    dh = rec.getItem("date_heure")
    has_dh = dh.isNotNull() & (dh != "")
    values = F.transform(F.map_values(rec), _strip)
    date_v = F.try_element_at(F.filter(values, lambda v: v.rlike(DATE_LIKE)), F.lit(1))
    time_v = F.try_element_at(F.filter(values, lambda v: v.rlike(TIME_LIKE)), F.lit(1))
    inferred = iso_instant(F.concat(date_v, F.lit("T"), time_v, F.lit(":00+00:00")))
    ts = F.when(has_dh, iso_instant(dh)).otherwise(inferred)
    reason = (
        F.when(has_dh & ts.isNull(), F.lit("date_heure does not parse"))
        .when(~has_dh & (date_v.isNull() | time_v.isNull()), F.lit("no date and time fields"))
        .when(ts.isNull(), F.lit("date and time do not parse"))
    )
    tagged = records.withColumn("ts", ts).withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull()).select("poll_id", "page_id", "pos", "reason")
    return accepted, rejected


def recent_records(records: DataFrame) -> DataFrame:
    """Records whose event time is strictly after their poll's window start (no upper bound)."""
    return records.filter(F.col("ts") > F.col("window_start"))


def melt_readings(records: DataFrame, default_source: str = DEFAULT_SOURCE) -> DataFrame:
    """One reading per non-metadata field whose value converts to a number.

    JSON nulls and non-numeric text give no reading; NaN gives a NULL value. Field names
    are kept exactly as in the feed. ``source`` and ``perimetre`` are the record's perimetre,
    or ``default_source`` when the field is absent. ``field_pos`` is the field's position.
    """
    rec = F.col("record")
    src = F.when(F.map_contains_key(rec, "perimetre"), rec.getItem("perimetre")).otherwise(F.lit(default_source))
    keep = [c for c in records.columns if c != "record"]
    exploded = records.select(
        *keep,
        src.alias("source"),
        rec.getItem("nature").alias("nature"),
        F.posexplode(rec).alias("field_pos", "metric", "text"),
    )
    numeric = exploded.filter(
        ~F.col("metric").isin(METADATA_FIELDS) & F.col("text").isNotNull() & F.col("text").rlike(NUMBER_TEXT)
    )
    return numeric.select(
        *keep,
        "field_pos",
        "metric",
        "source",
        F.col("source").alias("perimetre"),
        "nature",
        nan_to_null(to_number(F.col("text"))).alias("value"),
    )


def canonicalize_metrics(headers: DataFrame, column: str = "header") -> DataFrame:
    """Map each distinct header text to its canonical metric name: ``(header, metric)``.

    The Unicode slug runs on distinct texts only, so its cost does not grow with the data.
    """
    distinct = headers.select(column).distinct()
    return distinct.select(F.col(column).alias("header"), canonical_metric(F.col(column)).alias("metric"))


def _sheet_columns(lines: DataFrame) -> DataFrame:
    """Data lines with their sheet's canonical column names, ``canon``."""
    from kilowatch.sources.history import data_lines, sheet_headers

    headers = sheet_headers(lines)
    names = canonicalize_metrics(headers.select(F.explode("headers").alias("header")))
    canon = (
        headers.select("archive_id", F.posexplode("headers").alias("i", "header"))
        .join(names, "header")
        .groupBy("archive_id")
        .agg(F.array_sort(F.collect_list(F.struct("i", "metric"))).alias("cols"))
        .select("archive_id", F.transform("cols", lambda c: c["metric"]).alias("canon"))
    )
    return data_lines(lines).join(canon, "archive_id")


def _cell_of(name: str) -> Column:
    """The named cell of a data line; NULL if it is empty or not there."""
    idx = F.array_position(F.col("canon"), name).cast("int")
    return F.when(idx > 0, F.nullif(F.try_element_at("fields", idx), F.lit("")))


def history_zones(lines: DataFrame) -> DataFrame:
    """``name``, the zone cell of every data line that has a nature."""
    named = F.trim(F.regexp_replace(_cell_of("nature"), r"(?U)\s", " ")) != ""
    return _sheet_columns(lines).filter(named).select(_cell_of("perimetre").alias("name"))


def history_readings(lines: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Readings of history sheet lines, with their order ``(archive_id, line_no, col_no)``.

    Lines without a nature cell (including footers) are dropped; ``ts`` is the date and
    heure cells read as UTC wall clock; lines dated after ``as_of`` minus one day are dropped.
    Each other column gives a reading: an empty cell a NULL value, a number its value, NaN a
    NULL value; other text gives no reading.
    """
    per_line = _sheet_columns(lines).select(
        "archive_id",
        "line_no",
        "fields",
        "canon",
        _cell_of("perimetre").alias("perimetre"),
        _cell_of("nature").alias("nature"),
        iso_instant(F.concat(_cell_of("date"), F.lit(" "), _cell_of("heure"))).alias("ts"),
    ).filter(F.col("nature").isNotNull())
    cutoff = (instant(as_of) - _dt.timedelta(days=1)).date()
    per_line = per_line.filter(~(F.to_date("ts") > F.lit(cutoff)) | F.col("ts").isNull())
    cells = per_line.select(
        "archive_id",
        "line_no",
        "ts",
        "perimetre",
        "nature",
        F.posexplode("canon").alias("i", "metric"),
        "fields",
    ).select(
        "archive_id",
        "line_no",
        (F.col("i") + 1).cast("int").alias("col_no"),
        "ts",
        "metric",
        "perimetre",
        "nature",
        F.nullif(F.try_element_at("fields", (F.col("i") + 1).cast("int")), F.lit("")).alias("cell"),
    )
    kept = cells.filter(
        ~F.col("metric").isin(METADATA_FIELDS) & (F.col("cell").isNull() | F.col("cell").rlike(NUMBER_TEXT))
    )
    return kept.select(
        "archive_id",
        "line_no",
        "col_no",
        "ts",
        F.col("perimetre").alias("source"),
        "metric",
        nan_to_null(to_number(F.col("cell"))).alias("value"),
        "perimetre",
        "nature",
    )
