"""Repair of conversations whose turns are out of order of speakers, empty, repeated or cut off.

A repaired conversation is an optional system turn followed by pairs of a user and an assistant
turn. The cheapest edits are found from the last turn to the first: before every turn stands a
vector of the costs still to come, one for each speaker that may have gone before. Less their
minimum, only a few dozen such vectors exist. So for every vector and every block of ``BLOCK``
turns the vector before the block is computed once and looked up from then on."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.session import materialize, ship_by_value

ship_by_value(__name__)

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
BLOCK = 3
#: Turns of a conversation that are gathered in one row before its rows are joined.
RUN = 4096
#: Characters that are white space in a text.
SPACE = " \t\n\x0b\x0c\r"

# States: nothing kept yet, then the speaker of the last turn kept.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next after each state; a system turn may also open the conversation.
NEXT = (USER, USER, ASSISTANT, USER)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: A turn is the initial of its speaker (``o`` for any other), upper-case if its text is cut off,
#: or ``x`` if it must go.
TURNS = "suaoSUAOx"


def _settled(costs: list[float]) -> tuple[float, ...]:
    """The least cost from every state if turns may be inserted first."""
    return tuple(min(costs[s], INSERT + costs[NEXT[s]], 2 * INSERT + costs[NEXT[NEXT[s]]]) for s in range(4))


AT_END = _settled([0, float("inf"), float("inf"), 0])


def _moves(turn: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that settle a turn after ``state``: initial, cost and the state that follows."""
    found = [("D", DELETE, state)]
    if turn != "x":
        extra = UNFINISHED if turn.isupper() else 0
        speaker = SPEAKERS.get(turn.lower())
        if speaker == NEXT[state] or (speaker == SYSTEM and state == START):
            found.append(("K", extra, speaker))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@cache
def _before(after: tuple, turn: str) -> tuple:
    """The costs before ``turn``, given those after it."""
    return _settled([min(cost + after[to] for _, cost, to in _moves(turn, state)) for state in range(4)])


@cache
def _tables() -> tuple[list[tuple], list[dict[str, tuple[int, int]]]]:
    """All cost vectors less their minimum, and for each the vector before every block and its cost."""
    vectors, steps = [AT_END], []
    for vector in vectors:
        step = {}
        for turn in TURNS:
            costs = _before(vector, turn)
            reduced = tuple(c - min(costs) for c in costs)
            if reduced not in vectors:
                vectors.append(reduced)
            step[turn] = vectors.index(reduced), min(costs)
        steps.append(step)
    blocks = []
    for at in range(len(vectors)):
        found = {}
        for turns in map("".join, product(TURNS, repeat=BLOCK)):
            to, cost = at, 0
            for turn in reversed(turns):
                to, more = steps[to][turn]
                cost += more
            found[turns] = to, cost
        blocks.append(found | steps[at])
    return vectors, blocks


@cache
def _edits(after: int, turns: str, state: int) -> tuple[str, tuple[str, ...], int]:
    """The first of the cheapest edits by initials for a block, what is left of every turn, and the next state.

    What is left of a turn is written as ``u`` and ``a`` for turns inserted before it, then ``k`` if
    it stays, ``U`` or ``A`` if it gets that speaker, or nothing."""
    costs = [_tables()[0][after]]
    for turn in reversed(turns):
        costs.append(_before(costs[-1], turn))
    audit, left = "", []
    for turn, here, then in zip(turns, costs[-1:0:-1], costs[-2::-1]):
        lines, edit = "", ""
        while edit in ("", "I"):
            ways = [(*move, then) for move in _moves(turn, state)] + [("I", INSERT, NEXT[state], here)]
            edit, _, to, _ = min(way for way in ways if way[1] + way[3][way[2]] == here[state])
            audit += edit
            lines += {"D": "", "K": "k", "R": " sUA"[to], "I": " sua"[to]}[edit]
            state = to
        left.append(lines)
    return audit, tuple(left), state


def repair_turns(turns: str) -> tuple[int, str, list[str]]:
    """The least cost of repairing ``turns``, the edits' initials, and what is left of every turn.

    Of the cheapest edits those whose initials come first in ASCII order are taken. Turns inserted at
    the end are written behind the last turn."""
    _, blocks = _tables()
    cuts = [*range(0, len(turns) - len(turns) % BLOCK, BLOCK), *range(len(turns) - len(turns) % BLOCK, len(turns))]
    parts = [turns[a:b] for a, b in zip(cuts, [*cuts[1:], len(turns)])]
    after, cost, vector = [], 0, 0
    for part in reversed(parts):
        after.append(vector)
        vector, more = blocks[vector][part]
        cost += more
    total = cost + _tables()[0][vector][START]
    audit, left, state = [], [], START
    for part, vector in zip(parts, reversed(after)):
        found, lines, state = _edits(vector, part, state)
        audit.append(found)
        left += lines
    while AT_END[state]:
        state = NEXT[state]
        audit.append("I")
        left[-1] += " sua"[state]
    return int(total), "".join(audit), left


# How a turn is written in a run: its speaker and whether it is whole, cut off or must go.
WRITTEN = {"whole": "suao", "cut off": "SUAO", "gone": "wxyz"}
_TURN = str.maketrans("wyz", "xxx")
_SPEAKER = str.maketrans("SUAOwxyz", "suaosuao")
FOUND = "struct<illegal long, cost long, audit string, lines array<string>>"


def _repair(runs: pa.Array) -> pa.Array:
    """Repair the conversations whose turns are given in runs; ``lines`` has what is left of each run."""
    found = []
    for of in runs.to_pylist():
        turns = "".join(of)
        speakers = turns.translate(_SPEAKER)
        cost, audit, left = repair_turns(turns.translate(_TURN))
        lines, at = [], 0
        for run in of:
            lines.append(",".join(left[at : at + len(run)]))
            at += len(run)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
        found.append({"illegal": illegal, "cost": cost, "audit": audit, "lines": lines})
    kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("lines", pa.list_(pa.string()))])
    return pa.array(found, kind)


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> tuple[DataFrame, DataFrame]:
    """Repair every conversation in ``turns``, which also has the columns ``role`` and ``text``.

    The first table has a row per conversation: ``gaps`` in its turn numbers, its ``blank``,
    ``duplicate`` and ``truncated`` turns (a turn counts by the first of these it shows), its
    ``illegal`` changes of speaker, the ``cost`` of the cheapest edits and their initials, ``audit``.
    The second has the repaired turns: the conversation, ``place`` and ``step``, which order them,
    ``role`` and ``text``.

    Turns go by number, those without one first, then by role and text; a NULL role or text counts as
    empty; rows with a NULL conversation form one; an empty table gives two empty ones. Rows are
    numbered in sorted order over all tasks, so a conversation with very many turns is spread
    over them; only one letter per turn is ever gathered in one row, as in ``audit`` itself."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = ["conv", F.asc_nulls_first("turn"), "role"]
    rows = rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()))

    first = rows.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("fresh"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("fresh").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    speaker = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    speaker = F.when((speaker > 0) & (F.col("role") != ""), speaker).otherwise(4)
    letters = F.when(F.col("fault").isNull(), WRITTEN["whole"]).when(F.col("fault") == "truncated", WRITTEN["cut off"]).otherwise(WRITTEN["gone"])
    marked = rows.join(first, "place", "left").select("conv", "turn", "place", fault.alias("fault"), speaker.alias("speaker"))
    marked = materialize(marked.select("conv", "turn", "place", "fault", F.substring(letters, F.col("speaker"), F.lit(1)).alias("letter")))

    number = lambda name: F.count_if(F.col("fault") == name).alias(name)
    counts = marked.groupBy("conv", "turn").agg(*(number(name) for name in ("blank", "duplicate", "truncated")))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    counts = counts.groupBy("conv").agg(gaps.alias("gaps"), *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))

    runs = marked.groupBy("conv", F.floor(F.col("place") / RUN).alias("run")).agg(F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("turns"))
    runs = materialize(runs.select("conv", F.col("turns.place").alias("places"), F.array_join("turns.letter", "").alias("letters")))
    whole = runs.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(F.col("places")[0].alias("head"), "letters"))).alias("runs"))
    found = materialize(whole.select("conv", F.col("runs.head").alias("heads"), arrow_udf(_repair, FOUND)("runs.letters").alias("found")))

    same = counts["conv"].eqNullSafe(found["conv"])
    report = counts.join(found, same).select(counts["conv"].alias(conv_col), "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit")

    left = found.select(F.explode(F.arrays_zip(F.col("heads").alias("head"), F.col("found.lines").alias("lines"))).alias("run")).select("run.*")
    left = left.join(runs.withColumn("head", F.col("places")[0]), "head")
    left = left.select(F.explode(F.arrays_zip(F.col("places").alias("place"), F.split("lines", ",").alias("line"))).alias("x")).select("x.*").where("line <> ''")
    lines = rows.join(left, "place").select("conv", "place", "role", "text", F.posexplode(F.split("line", "")).alias("step", "letter")).where("letter <> ''")
    role = F.when(F.col("letter") == "k", F.col("role")).when(F.lower("letter") == "u", "user").otherwise("assistant")
    own = F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text"))
    return report, lines.select(F.col("conv").alias(conv_col), "place", "step", role.alias("role"), own.alias("text"))


def digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of every conversation's turns, written as ``role:text`` and joined by line feeds.

    A digest has to see its text in order, so a conversation passes through one task, a turn at a
    time; nothing of it is gathered."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], [conv_col, "sha256"])
        for batch in batches:
            kind = batch.schema.field(0).type
            for of, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or of != conv:
                    if digest is not None:
                        yield done()
                    conv, digest = of, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
        if digest is not None:
            yield done()

    lines = turns.repartition(conv_col).sortWithinPartitions(conv_col, "place", "step").select(conv_col, F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(stream, f"{conv_col} {turns.schema[conv_col].dataType.simpleString()}, sha256 string")
