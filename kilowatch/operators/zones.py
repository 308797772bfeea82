"""The zone dimension: every spelling of a zone's name, wherever it was seen."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kilowatch.session import ship_by_value


def _same_zone(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip().lower())


def zone_registry(mentions: dict[str, DataFrame]) -> DataFrame:
    """One row per zone with all its spellings and its mentions in each input.

    ``mentions`` maps the name of a count to a table with the column ``name``, one row per mention.
    Spellings mean one zone if they agree in Unicode NFC, without outer white space and in lower
    case. The zone is named by its most frequent spelling, ties by code points. Mentions are counted per
    spelling first, so Python sees every distinct spelling once."""
    parts = [
        table.filter(F.trim(F.regexp_replace("name", r"(?U)\s", " ")) != "").groupBy("name").agg(F.count("*").alias("n")).withColumn("input", F.lit(name))
        for name, table in mentions.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    spelled = counts.groupBy("name").agg(F.sum("n").alias("all"), *(F.sum(F.when(F.col("input") == name, F.col("n")).otherwise(0)).alias(name) for name in mentions))
    zones = spelled.withColumn("key", pandas_udf(_same_zone, "string")("name")).groupBy("key").agg(
        F.min_by("name", F.struct(-F.col("all"), F.col("name"))).alias("zone"),
        F.array_sort(F.collect_list("name")).alias("spellings"),
        *(F.sum(name).alias(name) for name in mentions),
    )
    return zones.drop("key")


ship_by_value(__name__)
