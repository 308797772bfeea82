"""Exact duplicates: frequent texts are settled map-side, all others by one ordinary shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.common import LOWER, UPPER
from kilowatch.session import materialize

#: A text in more than this share of the rows counts as frequent; there are at most 1 / SUPPORT.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as lower-case hex; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def frequent_winners(rows: DataFrame, support: float = SUPPORT) -> DataFrame:
    """For each frequent ``digest`` of ``rows``, its exact count and its largest ``pick``.

    The Misra-Gries summary behind ``freqItems`` names every digest above ``support`` and at most
    ``1 / support`` in all; a second pass counts them exactly."""
    named = rows.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    return rows.join(F.broadcast(named), "digest").groupBy("digest").agg(
        F.max("pick").alias("best"), F.count("*").alias("group_size")
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; NULL and empty texts are equal. The
    row with the largest id stays; of rows that repeat that id too, exactly one. A NULL id is
    below all others. Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``;
    an empty table gives an empty result. Other columns of ``docs`` are not read.

    Each text is read once, into a table of digests. Rows of frequent texts meet their broadcast
    winner (at most ``1 / support`` rows) without moving; the rest is ranked after one shuffle,
    in which no group holds more than ``support`` of all rows."""
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")).withColumn(
            "pick", F.struct("id", F.monotonically_increasing_id().alias("row"))
        )
    )
    winners = materialize(frequent_winners(rows, support))
    frequent = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "*", F.max("pick").over(group).alias("best"), F.count("*").over(group).alias("group_size")
    )
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("pick.row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs``, one for each distinct text, with all their columns.

    The same row stays as in ``copy_groups``. Copies of frequent texts are dropped before the
    shuffle; of the others, each map task sends at most one row per text."""
    digest = text_digest(F.col(text_col))
    digests = materialize(docs.select(F.struct(F.col(id_col).alias("id")).alias("pick"), digest.alias("digest")))
    winners = materialize(frequent_winners(digests, support))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest.alias("digest"))
    rows = rows.join(F.broadcast(winners), "digest", "left").where(F.col("best").isNull() | F.col("id").eqNullSafe(F.col("best.id")))
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last()))
    return rows.withColumn("rank", rank).where("rank = 1").select("row.*")
