"""Repair of conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from kilowatch.llm import conversations

TURNS = "suaoSUAOx"


def search(turns):
    """Cheapest edits by uniform cost search over whole edit strings, least string first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, kept, left = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", kept):
            return cost, audit, kept
        if (at, kept[-1:], audit) in seen or cost > 60:
            continue
        seen.add((at, kept[-1:], audit))
        following = "a" if kept.endswith("u") else "u"
        if len(kept) < len(turns) + 3:
            heapq.heappush(heap, (cost + 3, audit + "I", at, kept + following, left))
        if at < len(turns):
            turn, extra = turns[at], 3 * turns[at].isupper()
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, kept, left))
            if turn != "x":
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, kept + following, left))
                if turn.lower() == following or (turn in "sS" and not kept):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, kept + turn.lower(), left))


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(4)
    cases = ["", *TURNS, *("".join(rng.choice(TURNS) for _ in range(rng.randrange(2, 8))) for _ in range(400))]
    for turns in cases:
        cost, audit, kept = search(turns)
        found = conversations.repair_turns(turns)
        assert found[:2] == (cost, audit), turns
        role = lambda letter, turn: turn.lower() if letter == "k" else letter.lower()
        written = [role(letter, turn) for turn, lines in zip(turns, found[2]) for letter in lines]
        assert sorted(written) == sorted(kept)


def plain_faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(rows):
    """Audit and repaired lines of a conversation, with the edits from the search above."""
    faults = plain_faults(rows)
    turns = "".join("x" if f in ("blank", "duplicate") else c.upper() if f else c for f, c in zip(faults, (r[1][:1] if r[1][:1] in tuple("sua") else "o" for r in rows)))
    cost, audit, _ = search(turns)
    lines, at, last = [], 0, ""
    for edit in audit:
        following = "assistant" if last == "u" else "user"
        if edit == "I":
            lines.append(f"{following}:")
        else:
            if edit != "D":
                lines.append(f"{rows[at][1] if edit == 'K' else following}:{rows[at][2]}")
            at += 1
        last = lines[-1][0] if lines else ""
    return faults, cost, audit, lines


def test_whole_conversations(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Où?", "Yes. ", "long " * 2000 + "."]
    rows = []
    for conv in range(80):
        for turn in range(rng.randrange(1, 8)):
            if rng.random() < 0.9:
                rows.append((conv, None if rng.random() < 0.05 else turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts), 7))
    rows += rng.choices(rows, k=20)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(5)
    report, repaired = conversations.repair(table)
    digests = {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    report = {r.conv_id: r for r in report.collect()}
    assert set(report) == {r[0] for r in rows}
    for conv, r in report.items():
        own = sorted(((t, role, text) for c, t, role, text, _ in rows if c == conv), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2].encode()))
        faults, cost, audit, lines = plain_repair(own)
        numbers = {t for t, _, _ in own if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [role[:1] for _, role, _ in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (r.gaps, r.blank, r.duplicate, r.truncated) == (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")))
        assert (r.illegal, r.cost, r.audit) == (illegal, cost, audit)
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_a_conversation_longer_than_a_run_and_odd_rows(spark):
    n = 3 * conversations.RUN + 5
    turns = [(None, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(n)] + [(5, None, None, None)]
    report, repaired = conversations.repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4))
    long, odd = sorted(report.collect(), key=lambda r: r.conv_id is not None)
    assert (long.gaps, long.illegal, long.cost, long.audit) == (0, 0, 3, "K" * n + "I")
    assert (odd.blank, odd.cost, odd.audit) == (1, 4, "D")
    assert [r.text for r in repaired.orderBy("place", "step").collect()] == [f"{i}." for i in range(n)] + [""]


def test_an_empty_table_gives_empty_ones(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == conversations.digests(repaired).count() == 0
