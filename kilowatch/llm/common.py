"""Helpers shared by the corpus operators: stable splits, worker-side state and token hashing."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.session import ship_by_value

ship_by_value(__name__)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def held_out(id_col: Column, modulus: int, remainder: int) -> Column:
    """True for rows kept out of training: crc32 of the id as text leaves ``remainder``.

    A NULL id counts as empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % modulus == remainder


def worker_state(key: Any, build: Callable[[], Any]) -> Any:
    """A value built once per Python worker process and kept across its tasks."""
    kept = sys.__dict__.setdefault("_kilowatch_worker_state", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


def give_back_memory() -> None:
    """Return the memory that this worker has freed to the system.

    A worker lives on after its task, and what it keeps is missing to the tasks that follow."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without copying, and each text's start (NULL: empty).

    The second array has one more entry, the end of the last text."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = int(bounds[0]) if len(texts) else 0
    return raw[first : int(bounds[-1])], bounds.astype(np.int64) - first


def slices(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into runs of about ``most`` bytes, so that work memory follows the run, not
    the batch. A text is never cut; a longer one is a run of its own."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = mix64(np.arange(1, 257, dtype=np.uint64))
_FOLD = _EXACT.copy()
_FOLD[65:91] = _EXACT[97:123]
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(raw: np.ndarray, start: np.ndarray, stop: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from every ``start`` to its ``stop``, A-Z lower-cased if ``fold``."""
    code = _FOLD if fold else _EXACT
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code[raw] * _powers(_BASE, len(raw)))))
    return mix64((sums[stop] - sums[start]) * _powers(_BACK, len(raw) + 1)[start])


class Words:
    """The words of a run of texts, hashed over their bytes, A-Z lower-cased if ``fold``.

    ``hashes`` holds one 64-bit hash per word in text order, ``first`` the index of each text's
    first word (with one more entry, the total), ``start`` and ``stop`` each word's bytes."""

    def __init__(self, texts: pa.Array, fold: bool = True) -> None:
        raw, bounds = text_bytes(texts)
        space = _SPACE[raw]
        word = np.concatenate(([False], ~space, [False]))
        edge = word[1:] != word[:-1]
        # Two texts may meet without white space between them, so each start of a text is an edge.
        opens, closes = edge & word[1:], edge & word[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(raw))]
        joined = inner[word[inner] & word[inner + 1]]
        opens[joined] = closes[joined] = True
        self.raw, self.start, self.stop = raw, np.flatnonzero(opens), np.flatnonzero(closes)
        self.first = np.searchsorted(self.start, bounds)
        self.hashes = span_hashes(raw, self.start, self.stop, fold)
