"""Byte-level BPE encoding and decoding with a rank queue that stays linear on very long pieces."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from kilowatch.llm.common import give_back_memory, slices, worker_state
from kilowatch.session import ship_by_value

ship_by_value(__name__)

#: Splits a text into the pieces that are merged on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts a text into stretches, words with all marks next to them, that no piece reaches across.
STRETCH = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: A long text is worked off in blocks of about this many characters.
BLOCK = 1 << 20
#: With more encoded stretches than this, a task starts to collect them afresh.
KNOWN_STRETCHES = 350_000
#: So many stretches not met before are merged together, or as many as a batch of texts has.
NEW_STRETCHES = 120_000
#: So many pairs of tokens are looked up at a time.
RANKED = 1 << 16
#: About how many bytes of texts are taken out of a batch at a time.
PART = 4 << 20


def _rows(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the ``wanted`` rows one after another; row i has ``sizes[i]`` from ``starts[i]`` on."""
    sizes = sizes[wanted]
    ends = np.cumsum(sizes)
    return values[np.repeat(starts[wanted] - ends + sizes, sizes) + np.arange(sizes.sum())]


class Codec:
    """Encodes texts by a rank file's merges, without special tokens, and decodes ids to bytes.

    Ranks must follow the order in which the merges were learned, as they do in such files: a merge
    then never makes a pair of lower rank, and all pairs of one rank can be merged together."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.ranks, self.none = ranks, max(ranks.values()) + 1  # stands for what lies beyond the end of a piece
        self.lengths = np.zeros(self.none + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)
        self.byte_ids = np.array([ranks[bytes([k])] for k in range(256)], np.int32)
        halves = ((ranks[t[:k]] * (self.none + 1) + ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        pairs, merged = np.fromiter(chain.from_iterable(halves), np.int64).reshape(-1, 2).T
        order = np.argsort(pairs)
        self.pairs, self.merged = pairs[order], merged[order].astype(np.int32)
        self.split, self.stretch = regex.compile(SPLIT), re.compile(STRETCH)
        self.cut = re.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
        self.forget()

    def forget(self) -> None:
        """Start without stretches; each gets the next number when it is first looked up."""
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two tokens, -1 if there is none.

        Worked off in blocks, since pairs and their places take several times the tokens' memory."""
        found = np.full(len(left), -1, np.int32)
        for low in range(0, len(left) if len(self.pairs) else 0, RANKED):
            block = slice(low, low + RANKED)
            pair = left[block].astype(np.int64) * (self.none + 1) + right[block]
            at = np.minimum(self.pairs.searchsorted(pair), len(self.pairs) - 1)
            found[block] = np.where(self.pairs[at] == pair, self.merged[at], -1)
        return found

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has.

        The parts of all pieces form one linked list with a gap between pieces. A queue holds the
        positions of pairs by rank; a bitmap marks the ranks in it and a second one the words of
        the first that are not 0, so the lowest rank takes two find-first-set steps."""
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        n, ends = len(raw), np.cumsum(sizes)
        # Positions fit 32 bits unless the pieces hold 2 GB.
        kind = np.int32 if n < (1 << 31) - 2 else np.int64
        token = np.append(self.byte_ids[raw], np.int32(self.none))
        after, before = np.arange(1, n + 2, dtype=kind), np.arange(-1, n, dtype=kind)
        after[ends - 1] = before[ends - sizes] = n
        after[n], alive = n, np.ones(n, bool)
        pending = np.full(n + 1, -1, np.int32)
        buckets: dict[int, list[np.ndarray]] = {}
        words, top = [0] * ((self.none >> 8) + 1), 0
        new = np.arange(n, dtype=kind)
        while True:
            found = self._rank(token[new], token[after[new]])
            pending[new] = found
            new, found = new[found >= 0], found[found >= 0]
            order = np.argsort(found.astype(np.uint16 if self.none < 1 << 16 else np.int64), kind="stable")
            new, found = new[order], found[order]
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else found
            for rank, start, end in zip(found[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(found)]):
                if rank in buckets:
                    buckets[rank].append(new[start:end])
                else:
                    buckets[rank] = [new[start:end]]
                    words[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
            if not top:
                break
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = (word << 8) + (bits & -bits).bit_length() - 1
            words[word] = bits & (bits - 1)
            if not words[word]:
                top &= top - 1
            at = np.concatenate(buckets.pop(rank))
            at = at[pending[at] == rank]  # entries whose pair has changed are stale
            at.sort()
            at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
            gone = after[at]
            if (gone[:-1] == at[1:]).any():  # in a run of equal tokens every other pair is merged
                taken, free = [], -1
                for i, j in zip(at.tolist(), gone.tolist()):
                    if i != free:
                        taken.append(i)
                        free = j
                at = np.array(taken, kind)
                gone = after[at]
            after[at] = after[gone]
            before[after[at]] = at
            alive[gone], pending[gone], token[at] = False, -1, rank
            new = np.concatenate((at, before[at]))
            new = new[new < n]
        return token[:n][alive], np.add.reduceat(alive.astype(np.int64), ends - sizes)

    def _stretches(self, text: str) -> Iterator[list[str]]:
        at = 0
        while at < len(text):
            cut = self.cut.search(text, at + BLOCK)
            yield self.stretch.findall(text, at, cut.start() if cut else len(text))
            at = cut.start() if cut else len(text)

    def _learn(self) -> None:
        """Merge the pieces of the stretches not met before, all together."""
        new = list(islice(self.number, len(self.sizes), None))
        if not new:
            return
        number: defaultdict[str, int] = defaultdict(count().__next__)
        pieces = [self.split.findall(x) for x in new]
        counts = np.fromiter(map(len, pieces), np.int64, len(new))
        each = np.fromiter(map(number.__getitem__, chain.from_iterable(pieces)), np.int64, counts.sum())
        ids, sizes = self.merge([p.encode() for p in number])
        self.ids = np.concatenate((self.ids, _rows(ids.astype(np.uint32), np.cumsum(sizes) - sizes, sizes, each)))
        self.sizes = np.concatenate((self.sizes, np.add.reduceat(sizes[each], np.cumsum(counts) - counts)))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers.

        Texts are kept as the numbers of their stretches until enough new ones are there to merge."""
        parts: list[list[bytes]] = []
        waiting: list[tuple[int, np.ndarray]] = []

        def finish() -> None:
            self._learn()
            starts = np.cumsum(self.sizes) - self.sizes
            for text, block in waiting:
                parts[text].append(_rows(self.ids, starts, self.sizes, block).astype("<u4").tobytes())
            waiting.clear()
            if len(self.number) > KNOWN_STRETCHES:
                self.forget()

        for at, text in enumerate(texts):
            parts.append([])
            for block in self._stretches(text):
                waiting.append((at, np.fromiter(map(self.number.__getitem__, block), np.int32, len(block))))
                if len(self.number) - len(self.sizes) > NEW_STRETCHES:
                    finish()
        finish()
        return [b"".join(blocks) for blocks in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of packed ids; raises KeyError for an id that the rank file lacks."""
        packed, parts = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(packed), BLOCK):
            block = np.minimum(packed[at : at + BLOCK], self.none)
            if not self.lengths[block].all():
                raise KeyError(int(block[self.lengths[block] == 0][0]))
            parts.append(_rows(self.bytes, self.starts, self.lengths, block).tobytes())
        return b"".join(parts)


def codec(spark: SparkSession, rank_path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``encode(text)`` and ``decode(ids)`` for the rank file at ``rank_path``.

    ``encode`` gives a struct: ``ids``, those of the whole text as binary, four little-endian bytes
    per id, and ``decoded``, the bytes that these ids stand for, so that a round trip can be checked
    without a second pass. ``decode`` gives the bytes of any packed ids. NULL gives NULL and the
    empty text no ids. The file is read once on the driver and sent to the workers."""
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    shared, name = spark.sparkContext.broadcast(rank_file), hashlib.sha256(rank_file).hexdigest()

    @arrow_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = worker_state(name, lambda: Codec(shared.value))
        try:
            for texts in batches:
                ids = own.encode(chain.from_iterable(part.to_pylist() for _, part in slices(texts, PART)))
                columns = [pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())]
                del ids
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"], mask=texts.is_null())
                del columns
                give_back_memory()
        finally:
            own.forget()
            give_back_memory()

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        own = worker_state(name, lambda: Codec(shared.value))
        return pa.array([None if i is None else own.decode(i) for i in ids.to_pylist()], pa.binary())

    return encode, decode
