"""Shards of near-equal size: sampled splitters cut the key order, overfull ranges are cut again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.session import materialize, ship_by_value

ship_by_value(__name__)

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
#: A range of more rows than this is cut again, so that no task orders more.
ROWS_PER_RANGE = 2_000_000


def order_key(text: Column, row_id: Column) -> Column:
    """Place of a row in the key order: equal texts are neighbours, ordered by a hash of the id."""
    group = F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseAND(F.lit(~((1 << 23) - 1)))
    return group.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.lit(7), row_id), 41))


def range_of(key: Column, splitters: np.ndarray) -> Column:
    """The range that ``key`` falls into: the number of splitters that are not above it."""

    @arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return place(key)


def _splitters(rows: DataFrame, step: float) -> np.ndarray:
    """Keys about every ``step`` bytes, from a size-weighted sample of ``rows``.

    A row is drawn in proportion to its size; a row so large that it is always drawn counts by
    its size. The draw hashes the key, so reruns agree."""
    rate = F.col("size") * (SAMPLES_PER_RANGE / step)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(11), F.col("key")), 11) / F.lit(float(1 << 53))
    sample = rows.where(drawn < rate).select("key", F.greatest(rate, F.lit(1.0)).alias("weight")).toArrow()
    keys, weights = (sample[c].to_numpy() for c in ("key", "weight"))
    order = np.argsort(keys, kind="stable")
    steps = np.cumsum(weights[order]) // SAMPLES_PER_RANGE
    return keys[order][np.flatnonzero(np.diff(steps, prepend=0))]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal size in bytes.

    A row's size is its text's UTF-8 bytes (NULL: none) plus 8. Returns ``id_col``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, the row's gapless place in its shard. Rows with equal
    texts share a shard unless its border falls into their group, as it must in a large one. An
    empty table gives an empty result; other columns are not read.

    The sample, the splitters and one sum per range reach the driver: their number follows
    ``shards`` and the rows divided by ``ROWS_PER_RANGE``, never the rows themselves. Rows that
    repeat both id and text share one key and cannot be cut apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), order_key(text, F.col(id_col)).alias("key")
        )
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    step = max(total / (shards * RANGES_PER_SHARD), 1.0)
    splitters = np.unique(_splitters(rows, step))
    while True:
        ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
        found = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"))
        sums = found.orderBy("range").toArrow().to_pydict()
        size, count, low, high = (np.array(sums[c], dtype=np.int64) for c in ("size", "rows", "low", "high"))
        pieces = np.ceil(np.maximum(size / (2 * step), count / ROWS_PER_RANGE))
        over = np.flatnonzero((pieces > 1) & (low < high))
        if not len(over):
            break
        finer = _splitters(ranged.where(F.col("range").isin([sums["range"][i] for i in over])), float(min(step, (size[over] / pieces[over]).min())))
        # The middle of each overfull range joins the sampled keys, so every pass makes progress.
        splitters = np.unique(np.concatenate((splitters, finer, low[over] + (high[over] - low[over] + 1) // 2)))
    middle = np.cumsum(size) - size / 2
    shard = np.minimum(middle * shards // max(total, 1), shards - 1).astype(int)
    ahead = np.cumsum(count) - count
    offset = ahead - ahead[np.searchsorted(shard, shard)] if len(shard) else ahead
    places = [(int(r), int(s), int(o)) for r, s, o in zip(sums["range"], shard, offset)]
    table = rows.sparkSession.createDataFrame(places, "range int, shard int, offset long")
    slot = F.row_number().over(Window.partitionBy("range").orderBy("key", "id")) - 1
    return ranged.withColumn("slot", slot).join(F.broadcast(table), "range").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") + F.col("offset")).alias("slot")
    )
