"""Alignment of the tokens that two tokenizers cut the same text into.

One side is byte-level BPE, the other a sentencepiece model with byte fallback. Both cover a text,
led by a space, byte for byte. So two tokens belong together where their bytes overlap. No token goes
over a single space into the next word, so every different word is encoded and aligned once."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.llm.common import give_back_memory, slices, worker_state
from kilowatch.session import materialize, ship_by_value

ship_by_value(__name__)

#: Up to this many different pairs of tokens, their counts are sent to all executors (about 24
#: bytes each); more are joined by shuffling.
SHARED_PAIRS = 4_000_000

#: About how many bytes of text are aligned together.
PART = 4 << 20
#: Words that a task remembers before it starts anew.
KNOWN_WORDS = 500_000

ALIGNED = "struct<n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair long, n int>>>"
KIND = pa.struct(
    [
        *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")),
        ("groups_sha256", pa.string()),
        ("links", pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int32())]))),
    ]
)


class Vocabulary:
    """The bytes of every token, one after the other, and its id in decimal digits."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.raw = np.frombuffer(b"".join(tokens), np.uint8)
        self.digits = np.array([b"%d" % i for i in range(len(tokens))], "S7").view(np.uint8).reshape(-1, 7)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.raw[np.repeat(self.start[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Side:
    """The tokens of some texts on one side: their ``ids``, their ``text`` and where they ``end``.

    Ends count bytes over all texts, each led by a space. The tokenizer's character spans give them;
    where a token has only a part of a character, the bytes that the tokens decode to do."""

    def __init__(self, tokens: Vocabulary, ids: list, spans: list, texts: list[str], lead: int) -> None:
        n = np.array([len(x) for x in ids])
        self.tokens, self.ids, self.text = tokens, np.concatenate([np.asarray(x, np.int64) for x in ids]), np.repeat(np.arange(len(n)), n)
        raw = np.frombuffer("".join(" " + t for t in texts).encode(), np.uint8)
        chars = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        span = chars[np.concatenate([np.array(x, np.int64).reshape(-1, 2) for x in spans]) + (first[self.text] + lead)[:, None]]
        size = tokens.size[self.ids]
        self.size = np.bincount(self.text, size, len(n)).astype(np.int64)
        decoded = np.cumsum(size) + np.repeat(chars[first[:-1]] - np.cumsum(self.size) + self.size, n)
        self.end = np.where(span[:, 1] - span[:, 0] == size, span[:, 1], decoded)


class Pair:
    """Both tokenizers, ready to encode."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        names = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_tokens = Vocabulary([bytes(letters[c] for c in names.get(i, "")) for i in range(max(names) + 1)])
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_tokens = Vocabulary([bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)])
        #: Whether no piece goes on after a word into the next, so that words are encoded one by one.
        self.by_word = not any(re.search("[^▁]▁", t) for t in names)

    def encode(self, texts: list[str]) -> tuple[Side, Side]:
        """The tokens of both sides for texts led by a space, which side b adds itself."""
        a = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
        b = self.b.encode(texts, return_type="offset_mapping", num_threads=1)
        a = Side(self.a_tokens, [x.ids for x in a], [x.offsets for x in a], texts, 0)
        return a, Side(self.b_tokens, [x["ids"] for x in b], [x["offsets"] for x in b], texts, 1)


#: A single space between two words; neither tokenizer has a token across it.
GAP = re.compile(r"(?<=\S) (?=\S)")
#: Words that are encoded as one text.
TOGETHER = 2048


def _pick(values: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``which`` of ``values``, one after the other."""
    size, start = size[which], start[which]
    return values[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


class Words:
    """The aligned tokens of different words, each led by a space: what texts are put together from.

    ``number`` gives each word's place in the other fields. ``counts`` has its tokens on both sides, its
    groups and its links; words that a tokenizer changes have none. ``links`` are pairs of ids, from
    ``first_link`` on, and ``written`` the groups as text."""

    def __init__(self, pair: Pair) -> None:
        self.pair, self.number, self.written = pair, {}, []
        self.counts, self.first_link, self.links = np.zeros((4, 0), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """The numbers of ``words``; new ones are not aligned before ``learn``."""
        return np.array([self.number.setdefault(w, len(self.number)) for w in words])

    def learn(self) -> None:
        """Align the words found since the last time."""
        new = list(islice(self.number, len(self.written), None))
        if new:
            self._learn(new, alone=False)

    def _learn(self, words: list[str], alone: bool) -> None:
        pair = self.pair
        plain = [not alone and w != "" and not w[0].isspace() and not w[-1].isspace() and "▁" not in w for w in words]
        order = np.argsort(~np.array(plain, bool), kind="stable")
        near = [words[k] for k in order[: sum(plain)]]
        texts = [" ".join(near[k : k + TOGETHER]) for k in range(0, len(near), TOGETHER)] + [words[k] for k in order[len(near) :]]
        a, b = pair.encode(texts)
        size = np.array([len(t.encode()) + 1 for t in texts])
        same = (a.size == size) & (b.size == size)
        raw = np.frombuffer("".join(" " + t for t in texts).encode(), np.uint8)
        of = np.repeat(np.arange(len(texts)), size)
        for side in (a, b):
            differs = np.flatnonzero(side.tokens.decode(side.ids[same[side.text]]) != raw[same[of]])
            same[of[same[of]][differs]] = False
        if not same[: len(texts) - len(words) + len(near)].all():
            return self._learn(words, alone=True)
        for side in (a, b):
            kept = same[side.text]
            side.ids, side.end = side.ids[kept], side.end[kept]

        # A link ends where one of its tokens ends, and a group where both do.
        next_b, next_a = np.searchsorted(b.end, a.end), np.searchsorted(a.end, b.end)
        closes_a, closes_b = b.end[next_b] == a.end, a.end[next_a] == b.end
        stop = np.cumsum([len(words[k].encode()) + 1 for k in order])
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        of_a, of_b = np.searchsorted(stop, a.end), np.searchsorted(stop, b.end)
        count = lambda of: np.bincount(of, minlength=len(words))[place]
        open_b = np.flatnonzero(~closes_b)
        of_link = np.concatenate((of_a, of_b[open_b]))
        links = np.concatenate((a.ids << 20 | b.ids[next_b], a.ids[next_a[open_b]] << 20 | b.ids[open_b]))
        n_links = np.bincount(of_link, minlength=len(words))
        self.first_link = np.concatenate((self.first_link, len(self.links) + (np.cumsum(n_links) - n_links)[place]))
        self.links = np.concatenate((self.links, links[np.argsort(of_link, kind="stable")]))
        self.counts = np.concatenate((self.counts, [count(of_a), count(of_b), count(of_a[closes_a]), n_links[place]]), 1)

        # Groups in order, side a before side b, as digits with the sign that follows them.
        a_group, b_group = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        at_a = np.arange(len(a.ids)) + np.searchsorted(b_group, a_group, "left")
        at_b = np.arange(len(b.ids)) + np.searchsorted(a_group, b_group, "right")
        letters, of = np.zeros((len(at_a) + len(at_b), 8), np.uint8), np.zeros(len(at_a) + len(at_b), np.int64)
        letters[at_a, :7], letters[at_b, :7] = a.tokens.digits[a.ids], b.tokens.digits[b.ids]
        letters[at_a, 7], letters[at_b, 7] = np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))
        of[at_a], of[at_b] = of_a, of_b
        size = np.bincount(of, (letters > 0).sum(1), len(words)).astype(np.int64)
        flat, stop = letters[letters > 0].tobytes(), np.cumsum(size)
        self.written += [flat[x:y] for x, y in zip((stop - size)[place].tolist(), stop[place].tolist())]


def align(words: Words, texts: list[str]) -> pa.StructArray:
    """The aligned tokens of whole texts, none of them empty; see :func:`token_links`."""
    parts = [words.find(GAP.split(text) if words.pair.by_word else [text]) for text in texts]
    words.learn()
    text, part = np.repeat(np.arange(len(texts)), [len(p) for p in parts]), np.concatenate(parts)
    whole = np.bincount(text[words.counts[0, part] == 0], minlength=len(texts)) == 0
    text, part = text[whole[text]], part[whole[text]]
    links = np.repeat(text, words.counts[3, part]) << 40 | _pick(words.links, words.first_link, words.counts[3], part)
    links.sort()
    first = np.flatnonzero(np.concatenate(([True], links[1:] != links[:-1]))[: len(links)])
    n = np.diff(first, append=len(links)).astype(np.int32)
    ends = np.searchsorted(links[first] >> 40, np.arange(len(texts) + 1))
    rows = pa.StructArray.from_arrays([pa.array(links[first] & (1 << 40) - 1), pa.array(n)], ["pair", "n"])
    written = lambda part: hashlib.sha256(b"".join(map(words.written.__getitem__, part.tolist()))[:-1]).hexdigest()
    digests = pa.array([written(p) if kept else "" for p, kept in zip(parts, whole)], pa.string())
    counts = [pa.array(np.bincount(text, of[part], len(texts)).astype(np.int64)) for of in words.counts]
    columns = [*counts, digests, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rows)]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def token_links(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text, led by a space, and rate the links between them.

    ``byte_level_path`` is a byte-level BPE tokenizer in JSON (side a), ``piece_path`` a sentencepiece
    model that leads texts with a space itself (side b). Special tokens inside texts are plain text.
    Tokens that overlap are linked; where both sides end a token, a group ends. Returns ``id_col``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` over the groups' ids, ``count_sum``, for all
    links the number of texts that hold the same two tokens linked, and ``n_best``, the links for
    which no other token of side b is linked to theirs of side a in more texts.

    NULL and empty texts have no tokens, nor have those that a tokenizer changes, so that its tokens
    do not add up to them. Rows may repeat an id or have none; an empty table gives an empty result."""
    spark = docs.sparkSession
    files = []
    for path in (byte_level_path, piece_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared, name = spark.sparkContext.broadcast(files), hashlib.sha256(b"".join(files)).hexdigest()

    @arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(worker_state(name, lambda: Pair(shared.value[0].decode(), shared.value[1])))
        for texts in batches:
            kept = pa.compute.greater(pa.compute.binary_length(texts).fill_null(0), 0)
            parts = [pa.array([], KIND)]
            for _, part in slices(texts.filter(kept), PART):
                parts.append(align(words, part.to_pylist()))
                if len(words.number) > KNOWN_WORDS:
                    words = Words(words.pair)
            kept = kept.to_numpy(zero_copy_only=False)
            yield pa.concat_arrays(parts).take(pa.array(np.cumsum(kept) - 1, mask=~kept))
        del words
        give_back_memory()

    rows = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), aligned(F.col(text_col)).alias("found"))
    rows = materialize(rows.select(id_col, "row", "found.*"))
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = links.groupBy("pair").agg(F.count("*").alias("texts"))
    most = counts.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("texts").alias("most"))
    rated = counts.join(most, F.shiftright("pair", 20) == F.col("a")).select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    rated = materialize(rated)
    if rated.count() <= SHARED_PAIRS:
        rated = F.broadcast(rated)
    sums = links.join(rated, "pair").groupBy("row").agg(F.sum(F.col("n") * F.col("texts")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = rows.drop("links").join(sums, "row", "left")
    return found.select(id_col, *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
