"""Near-duplicate vectors by a forest of random projection trees with overlapping leaves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.llm.graph import components
from kilowatch.session import materialize, ship_by_value

ship_by_value(__name__)

COSINE = 0.9
#: Trees are grown by so many at a time, until ``MET`` of the pairs at a cosine of 0.9 share a leaf.
TREES = 16
MET = 0.99
LEAF = 1000
#: The most vectors of a large group that are compared with as many others in one step.
GROUP_BLOCK = 16_384
#: The forest's split points are medians over a hashed sample of about this many vectors.
SAMPLE = 20_000
SEED = 17
_BLOCK = 1 << 20  # cells of a similarity matrix computed at a time


def _matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, padded with zeros to ``width``, and their lengths."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True), sizes


@dataclass
class Forest:
    """``directions[tree, level]`` and ``splits[tree, level, node]``; a vector goes right above the split."""

    directions: np.ndarray
    splits: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, seed: int = SEED) -> Forest:
        """Split recursively at the sample's median along a random direction per tree and level."""
        rng = np.random.default_rng(seed)
        trees = TREES if depth else 1
        directions = rng.standard_normal((trees, depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = np.zeros((trees, depth, 1 << max(depth - 1, 0)))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                along = sample @ directions[tree, level]
                order = np.lexsort((along, node))
                ends = np.searchsorted(node[order], np.arange((1 << level) + 1))
                middle = np.minimum((ends[:-1] + ends[1:]) // 2, len(sample) - 1)
                splits[tree, level, : 1 << level] = np.where(np.diff(ends) > 0, along[order][middle], 0)
                node = 2 * node + (along > splits[tree, level, node])
        return cls(directions, splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Two leaves per tree: a vector's own, and the one across its closest split.

        The second is -1 if that split is farther away than near copies usually lie apart."""
        trees, depth = self.directions.shape[:2]
        out = np.full((len(vectors), 2 * trees), -1, np.int32)
        reach = (2 - 2 * COSINE) ** 0.5 / vectors.shape[1] ** 0.5
        for tree in range(trees):
            along = vectors @ self.directions[tree].T
            closest = np.full(len(vectors), -1)
            for turn in range(2 if depth else 1):
                node, margins = np.zeros(len(vectors), np.int64), np.zeros((len(vectors), depth))
                for level in range(depth):
                    margins[:, level] = along[:, level] - self.splits[tree, level, node]
                    node = 2 * node + ((margins[:, level] > 0) ^ (closest == level))
                if turn == 0:
                    out[:, 2 * tree] = (tree << depth) + node
                    closest = np.abs(margins).argmin(1) if depth else closest
                    near = np.abs(margins).min(1) <= reach if depth else None
                else:
                    out[near, 2 * tree + 1] = (tree << depth) + node[near]
        return out


def _forests(sample: np.ndarray, depth: int) -> Iterator[Forest]:
    """As many forests as it takes for ``MET`` of the pairs at a cosine of ``COSINE`` to share a leaf.

    Deeper trees part more pairs, so more of them are needed. The share is measured on the
    sample's vectors, each with a partner that lies from it in the direction in which two others differ."""
    other = sample[np.random.default_rng(SEED).permutation(len(sample))]
    away = other - np.roll(other, 1, axis=0)
    away -= (away * sample).sum(1, keepdims=True) * sample
    length = np.linalg.norm(away, axis=1, keepdims=True)
    turned = COSINE * sample + (1 - COSINE**2) ** 0.5 * away / np.maximum(length, 1e-9)
    partner = np.where(length > 1e-9, turned, sample)
    met, seed = np.zeros(len(sample), bool), SEED
    while True:
        forest = Forest.grow(sample, depth, seed)
        yield forest
        left, right = (forest.leaves(x).reshape(len(sample), len(forest.directions), 2) for x in (sample, partner))
        for across in (right, right[:, :, ::-1]):
            met |= ((left == across) & (left >= 0)).any((1, 2))
        if met.sum() >= MET * len(met):
            break
        seed += 1


def _within_leaf(width: int):
    """Ties every vector of a leaf that has a link there to the smallest id that links reach."""

    def compare(leaf: pa.Table) -> pa.Table:
        leaf = leaf.combine_chunks()
        ids = leaf["id"].to_numpy()
        order = np.argsort(ids)
        vectors, sizes = _matrix(leaf["vector"].chunk(0), width)
        vectors, sizes, ids = (x[order] for x in (vectors, sizes, ids))
        label, linked = np.arange(len(ids)), np.zeros(len(ids), bool)
        step, edges = max(_BLOCK // len(ids), 1), []
        for at in range(0, len(ids), step):
            i, j = np.nonzero(vectors[at : at + step] @ vectors.T >= COSINE)
            i += at
            ok = (i != j) & (sizes[i] == sizes[j])
            edges.append((i[ok], j[ok]))
        i, j = (np.concatenate(x) for x in zip(*edges))
        linked[i] = linked[j] = True
        while True:
            before = label.copy()
            np.minimum.at(label, i, label[j])
            if (label == before).all():
                break
        return pa.table({"id": ids[linked], "peer": ids[label[linked]]})

    return compare


def _met(nodes: DataFrame, forest: Forest, width: int) -> DataFrame:
    """``id`` and ``peer`` of the vectors that are linked within a leaf of ``forest``."""
    # Plain arrays: workers that lack this package could not unpickle the class.
    shared = nodes.sparkSession.sparkContext.broadcast(vars(forest))

    @arrow_udf("array<int>")
    def leaves(vectors: pa.Array) -> pa.Array:
        found = Forest(**shared.value).leaves(_matrix(vectors, width)[0])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.reshape(-1)))

    placed = nodes.select("id", "vector", F.explode(F.array_distinct(leaves("vector"))).alias("leaf")).where("leaf >= 0")
    return materialize(placed.groupBy("leaf").applyInArrow(_within_leaf(width), "id long, peer long"))


def _between_parts(width: int):
    """Counts the links between two parts of a group, or within whole groups."""

    def count(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, rows, group, part = (block[name].to_numpy() for name in ("id", "rows", "component", "part"))
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        vectors, sizes = _matrix(block["vector"].chunk(0), width)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        others, links = vectors[right].T, np.zeros(len(ids), np.int64)
        step = max(_BLOCK // max(len(right), 1), 1)
        for at in range(0, len(left), step):
            some = left[at : at + step]
            near = (vectors[some] @ others >= COSINE) & (sizes[some, None] == sizes[right]) & (group[some, None] == group[right])
            links[some] += near @ rows[right]
            if low < high:
                links[right] += rows[some] @ near
        return pa.table({"id": ids, "links": links - rows if low == high else links})

    return count


def _count_links(nodes: DataFrame, groups: DataFrame, buckets: int, width: int) -> DataFrame:
    """``id`` and ``links``: the rows of other vectors in the same group that each is linked with.

    All members of a group are compared. Small groups share ``buckets`` blocks; a large one is cut
    into parts, and each pair of parts is a block of its own, so one group is spread over many tasks."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = nodes.join(groups.withColumnRenamed("node", "id"), "id").join(sizes, "component")
    parts = F.greatest(F.least(F.ceil(F.col("n") / LEAF), F.lit(2 * TREES)), F.ceil(F.col("n") / GROUP_BLOCK))
    members = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    whole = F.col("parts") == 1
    blocks = members.select(
        "id", "vector", "rows", "component", "part", whole.alias("whole"),
        F.when(whole, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.col("component")).alias("block"),
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
    )
    found = blocks.groupBy("whole", "block", "low", "high").applyInArrow(_between_parts(width), "id long, links long")
    return found.groupBy("id").agg(F.sum("links").alias("links"))


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: no NULL, NaN or infinite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def linked_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of 0.9 or more, and the groups that they form.

    Returns one row per row of ``table``: ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether that is the row's own).
    NULL and zero vectors and those with NULL or non-finite components link with nothing, nor do
    vectors of different lengths. Rows that repeat an id count as one vector each; an empty
    table gives an empty result; other columns are not read.

    Equal vectors are one node from the start. The others meet in the leaves of random trees, each
    about ``LEAF`` vectors large, where all are compared in double precision; what links join there
    is a group. Then all members of each group are compared, so links within a group are counted in
    full however large it is, at a cost of the square of its size. No link below the threshold is
    returned; one above it is missed only if no leaf and no chain of links brings its two ends
    into one group. There are as many trees as it takes for ``MET`` of all pairs at the threshold to
    share a leaf."""
    rows = materialize(table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    usable = F.coalesce(_usable(F.col("vector")), F.lit(False))
    nodes = materialize(rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("rows")).where("id is not null"))
    size = nodes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    depth = max(int(np.ceil(np.log2(max(size["n"], 1) / LEAF))), 0)
    width = size["width"] or 1
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "id"), 11) / F.lit(float(1 << 53))
    sample = nodes.where(draw < SAMPLE / max(size["n"], 1)).orderBy("id").select("vector").toArrow()["vector"].combine_chunks()
    sample = sample.chunk(0) if isinstance(sample, pa.ChunkedArray) and sample.num_chunks else sample
    forests = _forests(_matrix(sample, width)[0] if size["n"] else np.zeros((0, width)), depth)
    found = reduce(DataFrame.union, [_met(nodes, forest, width) for forest in forests])
    groups = materialize(components(found.select(F.col("id").alias("a"), F.col("peer").alias("b"))))
    links = _count_links(nodes, groups, size["n"] // LEAF + 1, width)
    named = nodes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    known = rows.where(usable & F.col("id").isNotNull()).join(named, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable | F.col("id").isNull()).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
