"""Near-duplicate texts by BagMinHash signatures of their word shingles, banded and then verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.llm.common import Words, give_back_memory, mix64, slices
from kilowatch.llm.graph import components
from kilowatch.session import materialize, ship_by_value

ship_by_value(__name__)

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 26, 5
SIGNATURE = BANDS * ROWS
#: Texts of a bucket that all others in it are compared with first.
HUBS = 4
#: Texts of a large bucket that are compared with as many others in one step, and the shingles they
#: may have together: about 4 MB.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
#: Pairs whose signatures agree in fewer places are not verified: five standard deviations below
#: what ``SIMILARITY`` leads one to expect.
AGREE = int(SIGNATURE * SIMILARITY - 5 * (SIGNATURE * SIMILARITY * (1 - SIMILARITY)) ** 0.5)
#: Pairs of one hub that are verified together.
PAIRS_PER_HUB_COPY = 256

SIGNED = "struct<digest long, size int, sketch binary, bands array<long>>"
ITEMS = "struct<digest long, items array<int>>"


def _unit(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


class Bags:
    """The shingle multisets of a run of texts, as one row per text and distinct shingle.

    A text of fewer than ``SHINGLE`` words has one shingle of all its words, and one without words
    has none."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        n = np.diff(words.first)
        owner = np.repeat(np.arange(len(n)), n)
        end = words.first[1:][owner]
        at = np.arange(len(owner))
        padded = np.concatenate((words.hashes, np.zeros(SHINGLE, np.uint64)))
        shingle = np.zeros(len(owner), np.uint64)
        for k in range(SHINGLE):
            shingle = mix64(shingle + np.where(at + k < end, padded[k : k + len(owner)], np.uint64(0)))
        first = (at + SHINGLE <= end) | (at == words.first[:-1][owner])
        self.texts, shingle, owner = len(n), shingle[first], owner[first]
        self.sizes = np.bincount(owner, minlength=self.texts)
        order = np.argsort(mix64(shingle + owner.astype(np.uint64)), kind="stable")
        shingle, owner = shingle[order], owner[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(new)
        self.weight = np.diff(starts, append=len(order))
        self.owner, self.shingle = owner[starts], shingle[starts]

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """One row per text and shingle occurrence: the text, and a hash of shingle and ordinal.

        The overlap of two multisets is then the plain overlap of these sets."""
        ordinal = np.arange(self.weight.sum()) - np.repeat(np.cumsum(self.weight) - self.weight, self.weight)
        return np.repeat(self.owner, self.weight), mix64(np.repeat(self.shingle, self.weight) + ordinal.astype(np.uint64) * np.uint64(0x9E3779B1))

    def digests(self) -> np.ndarray:
        """A 64-bit digest of each text's multiset; equal multisets have equal digests."""
        owner, copy = self.copies()
        out = np.zeros(self.texts, np.uint64)
        np.add.at(out, owner, mix64(copy))
        return mix64(out + self.sizes.astype(np.uint64)).view(np.int64)

    def signatures(self) -> np.ndarray:
        """BagMinHash: equal places of two signatures are as frequent as the multisets are similar.

        The weight axis of every shingle is cut at 1, 2, 4, 8 and so on. Each piece below the
        weight has its own Poisson process of points whose rate is the piece's length; a point has
        a place in the signature and a weight, and counts if that weight is below the shingle's.
        The earliest point of each place is its signature value. Points are drawn only up to a
        time by which all places are likely to be taken; texts with a free place go further."""
        best = np.full((self.texts, SIGNATURE), np.inf)
        until = SIGNATURE * (np.log(SIGNATURE) + 2.5) / np.maximum(self.sizes, 1)
        pieces = np.ceil(np.log2(self.weight)).astype(np.int64) + 1
        source = np.repeat(np.arange(len(pieces)), pieces)
        level = np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
        length = np.maximum(low, 1)
        seed = mix64(self.shingle[source] + level.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        owner, weight = self.owner[source], self.weight[source]
        open_texts = self.sizes > 0
        while open_texts.any():
            live = np.flatnonzero(open_texts[owner])
            time, state = np.zeros(len(live)), seed[live]
            while len(live):
                state = mix64(state + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_unit(state)) / length[live]
                near = time <= until[owner[live]]
                live, time, state = live[near], time[near], state[near]
                point = mix64(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                place = (point % np.uint64(SIGNATURE)).astype(np.int64)
                height = low[live] + _unit(mix64(point)) * length[live]
                taken = height <= weight[live]
                np.minimum.at(best.reshape(-1), owner[live[taken]] * SIGNATURE + place[taken], time[taken])
            open_texts &= np.isinf(best).any(1)
            until = until * 2
        return best.view(np.uint64)


def _sign(texts: pa.Array) -> pa.Array:
    digests, sizes, sketches, bands = [], [], [], []
    for _, part in slices(texts):
        bags = Bags(part)
        values = mix64(bags.signatures())
        band = np.zeros((bags.texts, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            band = mix64(band + values.reshape(bags.texts, BANDS, ROWS)[:, :, k])
        digests.append(bags.digests())
        sizes.append(bags.sizes.astype(np.int32))
        sketches += [row.tobytes() for row in values.astype(np.uint8)]
        bands.append(band.view(np.int64).reshape(-1))
    give_back_memory()
    flat = np.concatenate([*bands, np.zeros(0, np.int64)])
    rows = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(flat))
    whole = lambda parts, kind: pa.array(np.concatenate([*parts, np.zeros(0, kind)]))
    return pa.StructArray.from_arrays([whole(digests, np.int64), whole(sizes, np.int32), pa.array(sketches, pa.binary()), rows], ["digest", "size", "sketch", "bands"])


def _items(texts: pa.Array) -> pa.Array:
    digests, items, ends = [], [], [np.zeros(1, np.int64)]
    for _, part in slices(texts):
        bags = Bags(part)
        owner, copy = bags.copies()
        order = np.argsort(owner, kind="stable")
        digests.append(bags.digests())
        items.append((copy[order] >> np.uint64(32)).astype(np.uint32).view(np.int32))
        ends.append(ends[-1][-1] + np.cumsum(bags.sizes))
    give_back_memory()
    flat = np.concatenate([*items, np.zeros(0, np.int32)])
    rows = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(flat))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([*digests, np.zeros(0, np.int64)])), rows], ["digest", "items"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches agree in ``AGREE`` places or more, with the number of places."""
    for pairs in batches:
        table = [np.frombuffer(b"".join(pairs.column(x).to_pylist()), np.uint8).reshape(-1, SIGNATURE) for x in ("sketch_a", "sketch_b")]
        agree = (table[0] == table[1]).sum(1, dtype=np.int32)
        found = pa.RecordBatch.from_arrays([pairs.column("a"), pairs.column("b"), pa.array(agree)], ["a", "b", "agree"])
        yield found.filter(pa.array(agree >= AGREE))
    give_back_memory()


def _overlaps(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many items each of ``some`` sets has in common with each of ``others``.

    Sets are rows of 0 and 1 over the items that both sides have; their products are taken over a
    few thousand items at a time."""
    common = np.zeros((len(some), len(others)), np.float32)
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(y) for y in x])) for x in (some, others)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    for low in range(0, len(shared), 4096):
        part = shared[low : low + 4096]
        rows = []
        for n, (item, owner) in zip((len(some), len(others)), sides):
            at = np.minimum(np.searchsorted(part, item), len(part) - 1)
            found = part[at] == item
            rows.append(np.zeros((n, len(part)), np.float32))
            rows[-1][owner[found], at[found]] = 1
        common += rows[0] @ rows[1].T
    return common


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that join what all those in the table ``linked`` join, without a circle."""
    free_rows, free_columns, kept = np.ones(len(linked), bool), np.ones(linked.shape[1], bool), []
    for start in range(len(linked)):
        waiting = [start] if free_rows[start] else []
        free_rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & free_columns):
                kept.append((row, column))
                free_columns[column] = False
                found = np.flatnonzero(linked[:, column] & free_rows)
                kept += [(x, column) for x in found]
                free_rows[found] = False
                waiting += found.tolist()
    return kept


def _compare(block: pa.Table) -> pa.Table:
    """Links between the texts of a block outside the bucket's main group and all others in it."""
    sides = [block.filter(pa.compute.equal(block["outside"], x)) for x in (True, False)]
    a, b = (x["digest"].to_numpy() for x in sides)
    links = []
    if len(a) and len(b):
        items = [[y.values.to_numpy() for y in x["items"]] for x in sides]
        size_a, size_b = (np.array([len(y) for y in x]) for x in items)
        common = _overlaps(*items)
        similar = common >= SIMILARITY * (size_a[:, None] + size_b - common)
        similar &= sides[0]["group"].to_numpy()[:, None] != sides[1]["group"].to_numpy()
        links = _forest(similar)
    return pa.table({"a": pa.array([a[x] for x, _ in links], pa.int64()), "b": pa.array([b[y] for _, y in links], pa.int64())})


def _members(bags: DataFrame) -> DataFrame:
    """The bags of every bucket that holds more than one, with their number ``n``."""
    members = bags.select("digest", F.explode("bands").alias("band"))
    return members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets too large to have been compared whole whose texts are in several groups.

    ``group`` is the text's own and ``main`` the one that most texts of the bucket are in."""
    named = groups.select(F.col("node").alias("digest"), "component")
    large = members.where(F.col("n") > HUBS + 1).join(named, "digest", "left").withColumn("group", F.coalesce("component", "digest")).drop("component")
    large = materialize(large)
    mixed = large.groupBy("band", "group").agg(F.count("*").alias("rows")).groupBy("band").agg(F.max_by("group", "rows").alias("main"), F.count("*").alias("groups"))
    return materialize(large.join(mixed.where("groups > 1"), "band").drop("groups"))


def _unmet(mixed: DataFrame, items: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that are left to find in the buckets of ``_mixed``.

    All texts outside a bucket's main group are compared with the whole bucket, block by block. A
    block gives no more links than it has texts, however many of them are similar."""
    rows = mixed.join(items, "digest")
    total = rows.groupBy("band").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.size("items")) / BLOCK_SHINGLES)).alias("parts"))
    rows = rows.join(total, "band").withColumn("part", F.pmod(F.xxhash64("digest"), F.col("parts")))
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    some = rows.where("group <> main").select("band", F.col("part").alias("x"), each.alias("y"), F.lit(True).alias("outside"), "digest", "group", "items")
    others = rows.join(rows.where("group <> main").select("band", F.col("part").alias("x")).distinct(), "band")
    others = others.select("band", "x", F.col("part").alias("y"), F.lit(False).alias("outside"), "digest", "group", "items")
    return some.union(others).groupBy("band", "x", "y").applyInArrow(_compare, "a long, b long").distinct()


def _candidates(bags: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of bags that share a band and may be similar, with their ``agree``.

    In each bucket all members are paired with its ``HUBS`` most central ones, those that meet
    the most texts over all their buckets: an original is more central than its edited copies.
    So the pairs grow with the members of a bucket, not with their square; ``_unmet`` finds what
    is left to compare once these pairs have formed groups."""
    central = members.groupBy("digest").agg(F.sum("n").alias("met"))
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("met"), "digest"))
    hubs = members.join(central, "digest").withColumn("rank", rank).where(F.col("rank") <= HUBS).select("band", F.col("digest").alias("hub"))
    pairs = members.join(hubs, "band").where("digest <> hub").select(F.least("digest", "hub").alias("a"), F.greatest("digest", "hub").alias("b")).distinct()
    side = lambda name: bags.select(F.col("digest").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    # A filter on a column function's result would call the function a second time, in Python workers of its own.
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_agreeing, "a long, b long, agree int")


def _verified(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs whose multisets overlap by ``SIMILARITY``: common shingles over all shingles.

    The busier end of a pair is copied once for every ``PAIRS_PER_HUB_COPY`` of its pairs, so an
    original with very many copies is compared in many tasks."""
    ends = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).groupBy("digest").agg(F.count("*").alias("n"))
    busy = lambda name: ends.select(F.col("digest").alias(name), F.col("n").alias(f"n_{name}"))
    turned = pairs.join(busy("a"), "a").join(busy("b"), "b").select(
        F.when(F.col("n_a") > F.col("n_b"), F.col("a")).otherwise(F.col("b")).alias("hub"),
        F.when(F.col("n_a") > F.col("n_b"), F.col("b")).otherwise(F.col("a")).alias("digest"),
        F.ceil(F.greatest("n_a", "n_b") / PAIRS_PER_HUB_COPY).alias("parts"),
    )
    turned = materialize(turned.withColumn("part", F.pmod(F.xxhash64("digest"), F.col("parts"))))
    hubs = turned.select("hub", "part").distinct().join(items.select(F.col("digest").alias("hub"), F.col("items").alias("hub_items")), "hub")
    common = F.size(F.array_intersect("items", "hub_items"))
    similar = common >= SIMILARITY * (F.size("items") + F.size("hub_items") - common)
    return turned.join(items, "digest").join(hubs, ["hub", "part"]).where(similar).select(F.col("hub").alias("a"), F.col("digest").alias("b"))


def _joined(groups: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join what ``groups`` says is joined, one for each node."""
    return groups.select(F.col("component").alias("a"), F.col("node").alias("b"))


def _numbered(docs: DataFrame, columns: list[str], id_col: str, text_col: str) -> DataFrame:
    """The ``columns`` of every row as ``row``, with its ``id``, ``text`` and a ``number`` that no other row has.

    ``tie`` depends on the columns alone, so an order by it does not change with the number."""
    row = F.struct(*(docs[name] for name in columns))
    rows = materialize(docs.select(row.alias("row"), F.xxhash64(row).alias("tie"), F.monotonically_increasing_id().alias("number")))
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    return rows.select("row", "tie", "number", F.col("row").getField(id_col).alias("id"), text.alias("text"))


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into a class of near copies.

    Two texts are linked if the multisets of their five-word shingles, A-Z lower-cased, overlap by
    0.8 or more; a class is what links join. Returns ``id_col``, ``class_id`` (the smallest id of
    the class), ``class_size`` and ``n_shingles``. NULL texts, empty ones and those of white space
    alone have no shingles and form one class; texts of one to four words have one shingle. Rows
    that repeat an id or have none are all returned; an empty table gives an empty result; other
    columns are not read."""
    found = _classes(_numbered(docs, [id_col, text_col], id_col, text_col))
    return found.select(F.col("id").alias(id_col), "class_id", "class_size", F.col("size").alias("n_shingles"))


def _classes(rows: DataFrame) -> DataFrame:
    """The class of every one of the numbered rows, with its ``component``, which no other class has.

    Texts with equal shingles are one node from the start. Signatures find a linked pair's common
    band with probability above 0.9999. In a bucket of up to ``HUBS`` + 1 texts all pairs are
    compared, in a larger one all texts with the ``HUBS`` most central. Pairs are verified in three
    steps: first each text with its most similar candidate, then only pairs that would still join
    two classes, and last all pairs of larger buckets whose texts are still in different classes."""
    signed = materialize(rows.select("number", "tie", "id", arrow_udf(_sign, SIGNED)("text").alias("s")).select("number", "tie", "id", "s.*"))
    bags = materialize(signed.where("size > 0").groupBy("digest").agg(F.min("number").alias("number"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")))
    members = materialize(_members(bags))
    pairs = materialize(_candidates(bags, members))

    def items_of(digests: DataFrame) -> DataFrame:
        wanted = digests.distinct().join(bags.select("digest", "number"), "digest")
        texts = rows.select("number", "text").join(wanted, "number")
        return materialize(texts.select(arrow_udf(_items, ITEMS)("text").alias("i")).select("i.*"))

    items = items_of(pairs.select(F.col("a").alias("digest")).union(pairs.select("b")))
    ends = pairs.select(F.col("a").alias("node"), F.struct("agree", "a", "b").alias("pair")).union(pairs.select("b", F.struct("agree", "a", "b")))
    first = materialize(ends.groupBy("node").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct())
    groups = components(_verified(first, items))
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    apart = pairs.join(first, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left")
    apart = apart.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    groups = components(_joined(groups).union(_verified(materialize(apart), items)))
    mixed = _mixed(members, groups)
    if not mixed.isEmpty():
        groups = components(_joined(groups).union(_unmet(mixed, items_of(mixed.select("digest")))))
    nodes = signed.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    nodes = materialize(nodes.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    classes = nodes.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("rows").alias("class_size"))
    named = nodes.join(classes, "component").select("digest", "component", "class_id", "class_size")
    return signed.join(named, "digest").select("number", "tie", "id", "size", "component", "class_id", "class_size")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near copies, one with the smallest id, with all its columns.

    Ids may repeat or be NULL: every class keeps a row of its own."""
    rows = _numbered(docs, docs.columns, id_col, text_col)
    first = _classes(rows).where(F.col("id").eqNullSafe(F.col("class_id")))
    kept = first.groupBy("component").agg(F.min_by("number", "tie").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")
