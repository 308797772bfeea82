"""Mixing sources to target weights: capped water-filling, then seeded repetition of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm.common import WORD
from kilowatch.session import materialize

MAX_EPOCHS = 3
SEED = 20240501
#: A source is searched for its cut in 2 ** SLICE_BITS slices of its rows.
SLICE_BITS = 10
#: How often a row with too many words may be passed over.
SPANS = 5


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def cycle_weights(sources: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``weight`` to one row per source: the cycle's values in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).cast("double"))


def water_fill(sources: DataFrame, total: int, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the share of ``total`` that each source supplies.

    ``sources`` has ``source``, ``source_size`` and ``weight``. Shares follow the weights, but none
    exceeds ``max_epochs`` times its source's size: such sources are clamped there and their
    excess goes to the others by weight, until none is above. Only three sums reach the driver
    in each pass. If all sources are clamped, the targets sum to less than ``total``."""
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        now = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(full, 1)).alias("clamped"),
        ).first()
        if now["clamped"] == clamped or not now["open"]:
            break
        clamped, level = now["clamped"], (total - now["given"]) / now["open"]
    share = F.least(cap.cast("double"), F.col("weight") * level) if now["open"] else cap.cast("double")
    return sources.withColumn("target", share)


def _placed(rows: DataFrame, seed: int) -> DataFrame:
    """Add each row's seeded place in its source's order, and the slice that holds the place."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id"), F.col("text")), 1)
    return rows.withColumn("place", place).withColumn("slice", F.shiftright("place", 63 - SLICE_BITS))


def repetition_plan(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, how often its rows are taken: ``whole`` times, and once more in some ``spans``.

    Rows follow one another by their seeded place. What is left after the whole repetitions is met
    by the rows at the front of that order, up to one that has more words than are still missing.
    It is passed over, and the next span goes on behind it with rows that are small enough; a few
    spans come within a few words of the target. Sums per slice find the slice in which a span
    stops; only its rows are sorted."""
    size, target = F.col("source_size"), F.col("target")
    plan = sources.withColumn("whole", F.when(size > 0, F.floor(target / size)).otherwise(F.lit(0)))
    plan = plan.withColumn("missing", target - F.col("whole") * size).withColumn("after", F.lit(-1).cast("long"))
    plan = materialize(plan.withColumn("spans", F.array().cast("array<struct<after: bigint, stop: bigint, most: double>>")))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # Rows of one place are taken together, so they have the same sum.
    order = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fits = "r.source <=> p.source and place > after and size <= missing"
    for _ in range(SPANS):
        small = rows.alias("r").join(plan.where("missing >= 1").select("source", "after", "missing").alias("p"), F.expr(fits))
        slices = small.groupBy("r.source", "slice", "after", "missing").agg(F.sum("size").alias("words"))
        slices = slices.withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
        last = slices.where("before <= missing").groupBy("source", "after", "missing").agg(F.max("slice").alias("last"), F.max_by("before", "slice").alias("before"))
        inside = rows.alias("r").join(materialize(last).alias("p"), F.expr(f"{fits} and slice = last")).select("r.*", "missing", "before")
        inside = inside.withColumn("taken", F.col("before") + F.sum("size").over(order))
        over = F.col("taken") > F.col("missing")
        found = inside.groupBy("source").agg(
            F.coalesce(F.min(F.when(over, F.col("place"))), F.lit((1 << 63) - 1)).alias("stop"),
            F.coalesce(F.max(F.when(~over, F.col("taken"))), F.first("before")).alias("taken"),
        )
        span = F.when(F.col("stop").isNotNull(), F.array(F.struct("after", "stop", F.col("missing").alias("most")))).otherwise(F.array())
        plan = materialize(
            plan.alias("p").join(found.alias("f"), F.expr("p.source <=> f.source"), "left").select(
                "p.source", "weight", "source_size", "target", "whole", (F.col("missing") - F.coalesce("taken", F.lit(0))).alias("missing"),
                F.coalesce("stop", "after").alias("after"), F.concat("spans", span).alias("spans"),
            )
        )
    return plan


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Decide how often each row of ``docs`` goes into the mix.

    Returns ``row`` (the input row as a struct, so that no column name can clash), ``size`` (its
    words; 0 for NULL), ``source_size``, ``target`` (its source's share of the words of all rows)
    and ``times``, a whole number up to ``max_epochs``. Each source's words come close to its target
    from below, as far as its rows allow. A NULL source is a source of its own; rows that repeat an id
    and a text are taken together; an empty table gives an empty result. Reruns agree for the same ``seed``."""
    named = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text")]
    wide = _placed(docs.select(F.struct("*").alias("row"), *named), seed).withColumn("size", word_count(F.col("text")))
    rows = materialize(wide.select("source", "size", "place", "slice"))
    sources = materialize(cycle_weights(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    plan = repetition_plan(rows, water_fill(sources, total, max_epochs))
    once = F.exists("spans", lambda s: (F.col("place") > s["after"]) & (F.col("place") < s["stop"]) & (F.col("size") <= s["most"]))
    return (
        wide.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .select("row", "size", "source_size", "target", (F.col("whole") + once.cast("int")).cast("int").alias("times"))
    )


def repeat_rows(docs: DataFrame, **options) -> DataFrame:
    """The mixed data set: each row of ``docs`` as often as ``mix`` takes it."""
    return mix(docs, **options).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
