"""The live feed: pages of ``{"total_count": n, "results": [record, ...]}`` fetched per poll.

Records become ``map<string,string>`` columns that keep the feed's field order (event-time
resolution depends on it); JSON null becomes a NULL value, strings lose their quotes and numbers
stay as they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE = "array<struct<results: array<map<string,string>>>>"

PAGE_COLUMNS = ["poll_id", "page_id", "page_offset", "page_limit", "window_start", "fetched_at"]

#: A string as it is, or a number outside strings, together with the next quotation mark.
STRING = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
NUMBER = r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]][^"]*("))'


def quote_numbers(body: Column) -> Column:
    """The JSON text with all its numbers as strings, so that decoding does not rewrite ``1.50`` or ``1e3``."""
    quoted = F.regexp_replace(F.concat(body, F.lit(' "')), f"{STRING}|{NUMBER}", "$1$3$2$3")
    return F.left(quoted, F.length(quoted) - 2)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Decode every page body: ``valid`` (body is JSON), ``results`` and ``n_results``.

    ``from_json`` ignores what follows a complete value, so a body is decoded as the one element of an
    array, where other text after it is an error. That settles every usual page; only bodies
    without results are read again to tell empty pages (``null``, ``[]``) from broken ones.
    """
    parsed = pages.select(*PAGE_COLUMNS, F.from_json(F.concat(F.lit("["), quote_numbers(F.col("body")), F.lit("]")), PAGE).alias("j"), "body")
    alone = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    closed = F.col("body").rlike(r"^\s*[^\s{]|\}\s*$")
    one = alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    results = F.when(F.size("j") == 1, F.col("j")[0]["results"])
    valid = F.coalesce(closed & (results.isNotNull() | one), F.lit(False))
    return parsed.select(*PAGE_COLUMNS, valid.alias("valid"), F.when(valid, results).alias("results")).withColumn(
        "n_results", F.when(F.col("valid"), F.coalesce(F.size("results"), F.lit(0)))
    )


def _records(read_pages: DataFrame) -> DataFrame:
    return read_pages.filter("valid").select(
        "poll_id",
        "page_id",
        "page_offset",
        F.posexplode("results").alias("pos", "record"),
        "window_start",
        "fetched_at",
    ).select("poll_id", "page_id", F.col("pos").cast("int").alias("pos"), "window_start", "fetched_at", "record", "page_offset")


def _rejected(pages: DataFrame) -> DataFrame:
    return pages.filter(~F.col("valid")).select(
        "poll_id", "page_id", F.lit("body is not valid JSON").alias("reason")
    )


def read_feed_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every record of every valid page, and the pages whose body is not valid JSON."""
    return read_parsed(parse_pages(pages))


def read_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`read_feed_pages` over pages already decoded by :func:`parse_pages`."""
    return _records(parsed), _rejected(parsed)


def feed_scan(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records read by paging each poll in offset order until an empty, short or invalid page."""
    return scan_parsed(parse_pages(pages))


def scan_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`feed_scan` over pages already decoded by :func:`parse_pages`.

    The stop page of a poll is found with one aggregate (the lowest offset of a page that is
    invalid or shorter than its limit), so a poll with very many pages never has to sit in one
    sorted partition. Pages after the stop page are not read; an invalid stop page is rejected.
    """
    stop = (~F.col("valid")) | (F.col("n_results") < F.col("page_limit"))
    stops = parsed.filter(stop).groupBy("poll_id").agg(F.min("page_offset").alias("stop_offset"))
    read = parsed.join(stops, "poll_id", "left").filter(
        F.col("stop_offset").isNull() | (F.col("page_offset") <= F.col("stop_offset"))
    )
    return _records(read), _rejected(read)
