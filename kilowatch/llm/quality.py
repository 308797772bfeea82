"""Quality rules for texts: fixed limits, then gradient-boosted trees over document statistics.

The trees are grown on a bounded sample of labelled texts and kept as flat arrays, one row per
tree in the order of a heap, so that all trees score a block of texts in a few array steps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.llm.common import Words, mix64, slices, span_hashes, text_bytes
from kilowatch.session import materialize, ship_by_value

ship_by_value(__name__)

#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 8
#: Texts with fewer words fail, as do those with a larger share of repeated words, in percent.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: About how many labelled texts the trees are grown on.
LABELLED_TEXTS = 50_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks", "n_long"]
STATISTICS = "struct<" + ", ".join(f"{name} long" for name in COUNTS) + ">"

#: What the trees see, as shares of words or of their characters. More of those with -1 can only
#: lower a text's score.
FEATURES = {"symbols": -1, "dup_lines": -1, "repeats": -1, "words": 0, "length": 0, "distinct": 1, "capitals": 0, "digits": 0, "marks": 0, "long": 0, "line": 0}


def _count_in(owner: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(owner, minlength=texts).astype(np.int64)


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every item, whether its text holds an equal one before it, and whether it holds one at all."""
    key = mix64(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, group, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return np.stack((first[group] != np.arange(len(key)), n[group] > 1))


def _count(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` per text of a run without NULLs."""
    words = Words(texts, fold=False)
    raw, first, n = words.raw, words.first, len(texts)
    owner = np.repeat(np.arange(n), np.diff(first))
    sums = lambda mask: np.concatenate(([0], np.cumsum(mask)))
    bytes_before = lambda mask: sums(mask)[words.stop] - sums(mask)[words.start]
    inside = lambda mask: np.bincount(owner, bytes_before(mask), n).astype(np.int64)
    length = bytes_before((raw & 0xC0) != 0x80)

    at = np.arange(len(owner))
    starts = np.flatnonzero(at + WINDOW <= first[1:][owner])
    window = np.zeros(len(starts), np.uint64)
    for k in range(WINDOW):
        window = mix64(window + words.hashes[starts + k])
    twice = starts[_repeated(owner[starts], window)[1]]
    covered = np.zeros(len(owner) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    covered = np.cumsum(covered[:-1]) > 0

    # A line starts after a line feed or with its text; lines without a word do not count.
    feed = np.flatnonzero(raw == 10)
    opens = np.concatenate(([True], (owner[1:] != owner[:-1]) | (np.searchsorted(feed, words.start[1:]) != np.searchsorted(feed, words.start[:-1]))))[: len(owner)]
    line_word = words.start[opens]
    text_of = owner[opens]
    bounds = text_bytes(texts)[1]
    after = np.searchsorted(feed, line_word)
    edge = np.concatenate(([-1], feed, [len(raw)]))
    line_start = np.maximum(edge[after] + 1, bounds[text_of])
    line_stop = np.minimum(edge[after + 1], bounds[text_of + 1])
    again = _repeated(text_of, span_hashes(raw, line_start, line_stop))[0]

    among = lambda chars: np.isin(raw, np.frombuffer(chars, np.uint8))
    columns = [
        np.diff(first),
        np.bincount(owner, length, n).astype(np.int64),
        inside(among(b"#*$%&|<>")),
        _count_in(text_of[again], n),
        _count_in(owner[covered], n),
        _count_in(text_of, n),
        _count_in(owner[~_repeated(owner, words.hashes)[0]], n),
        inside((raw >= 65) & (raw <= 90)),
        inside((raw >= 48) & (raw <= 57)),
        inside(among(b"!?")),
        _count_in(owner[length > 20], n),
    ]
    return np.stack(columns, 1)


def _statistics(texts: pa.Array) -> pa.Array:
    found = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(_count(part) for _, part in slices(texts))])
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T.copy()], COUNTS)


def statistics(text: Column) -> Column:
    """A struct of ``COUNTS`` for every whole text; NULL and empty texts have zeros.

    Words are runs of anything but ASCII white space. ``word_chars`` are their code points;
    ``n_symbols`` the characters of ``#*$%&|<>``; ``n_dup_lines`` the lines with a word that equal an
    earlier line of the text; ``n_repeat_words`` the words inside a window of eight words that the
    text holds twice or more, its first occurrence included."""
    return arrow_udf(_statistics, STATISTICS)(text)


def base_failed(stats: Column) -> Column:
    """True for texts that are too short to judge or mostly repeat themselves."""
    return (stats["n_words"] < LEAST_WORDS) | (100 * stats["n_repeat_words"] > MOST_REPEATED * stats["n_words"])


def features(counts: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per row of ``COUNTS``."""
    c = dict(zip(COUNTS, counts.T.astype(np.float64)))
    words, chars, lines = (np.maximum(c[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    columns = [c["n_symbols"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_words"], c["word_chars"] / words, c["n_distinct"] / words,
               c["n_capitals"] / chars, c["n_digits"] / chars, c["n_marks"] / chars, c["n_long"] / words, c["n_words"] / lines]
    return np.stack(columns, 1)


@dataclass
class Trees:
    """Binary trees of one depth as arrays: node k of a tree has the children 2k + 1 and 2k + 2.

    A row goes right where ``feature`` exceeds ``limit``; ``value`` holds the leaves' scores."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of every row that it is good. Rows are taken in blocks."""
        out = np.full(len(rows), self.start)
        depth = int(np.log2(self.value.shape[1])) if self.value.size else 0
        tree = np.arange(len(self.value))
        for low in range(0, len(rows) if depth else 0, 8192):
            part = rows[low : low + 8192]
            node = np.zeros((len(part), len(tree)), np.int64)
            for _ in range(depth):
                seen = part[np.arange(len(part))[:, None], self.feature[tree, node]]
                node = 2 * node + 1 + (seen > self.limit[tree, node])
            out[low : low + 8192] += self.value[tree, node - self.feature.shape[1]].sum(1)
        return out


def grow_trees(rows: np.ndarray, good: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, least: float = 1.0) -> Trees:
    """Boost trees on the logistic loss of ``good`` (0 or 1) over the feature ``rows``.

    Features are cut into ``bins`` by their quantiles. Each level picks every node's best cut from
    sums of gradients per bin. Along a feature with direction 1 or -1 scores never fall or never
    rise: cuts against it are refused, and the middle of a cut's two scores bounds what the nodes
    below may reach. Without rows, or with one class alone, only the constant score is left."""
    share = np.clip(good.mean() if len(good) else 0.5, 1e-4, 1 - 1e-4)
    start = float(np.log(share / (1 - share)))
    inner, d = (1 << depth) - 1, rows.shape[1]
    if len(np.unique(good)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower")
    place = np.stack([np.searchsorted(cuts[:, j], rows[:, j]) for j in range(d)], 1)
    score, grown = np.full(len(rows), start), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = good - p, p * (1 - p)
        feature, limit, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(2 * inner + 1)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            nodes = np.arange((1 << level) - 1, (2 << level) - 1)
            key = ((node - nodes[0])[:, None] * d + np.arange(d)) * bins + place
            total = [np.bincount(key.ravel(), np.repeat(x, d), len(nodes) * d * bins).reshape(-1, d, bins) for x in (slope, bend)]
            left = [np.cumsum(x, 2)[:, :, :-1] for x in total]
            right = [x.sum(2, keepdims=True) - y for x, y in zip(total, left)]
            within = lambda g, h: np.clip(g / (h + 1), low[nodes, None, None], high[nodes, None, None])
            a, b = within(*left), within(*right)
            gain = sum(w * g - w * w * (h + 1) / 2 for w, (g, h) in ((a, left), (b, right)))
            whole = within(*(x.sum(2, keepdims=True) for x in total))
            gain = gain - (whole * total[0].sum(2, keepdims=True) - whole**2 * (total[1].sum(2, keepdims=True) + 1) / 2)
            allowed = (left[1] >= least) & (right[1] >= least) & ((b - a) * directions[None, :, None] >= 0)
            gain = np.where(allowed, gain, 0).reshape(len(nodes), -1)
            for k, at in enumerate(nodes):
                best = int(gain[k].argmax())
                j, cut = divmod(best, bins - 1)
                low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
                value[[2 * at + 1, 2 * at + 2]] = whole[k, 0, 0]
                if gain[k, best] <= 1e-9:
                    continue
                feature[at], limit[at] = j, cuts[cut, j]
                value[2 * at + 1], value[2 * at + 2] = a[k, j, cut], b[k, j, cut]
                if directions[j]:
                    middle = (a[k, j, cut] + b[k, j, cut]) / 2
                    lower, upper = (2 * at + 1, 2 * at + 2) if directions[j] > 0 else (2 * at + 2, 2 * at + 1)
                    high[lower], low[upper] = middle, middle
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        score += rate * value[node]
        for kept, x in zip(grown, (feature, limit, rate * value[inner:])):
            kept.append(x)
    return Trees(*(np.array(x) for x in grown), start)


def train(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", texts: int = LABELLED_TEXTS) -> Trees:
    """Grow trees on the ``stats`` of texts that ``labels`` marks as good (1) or bad (0).

    Of the labelled texts a sample of about ``texts``, drawn by a hash of the id, comes to the
    driver as numbers. Labels that are NULL or have no text are left out."""
    labels = labels.select(id_col, F.col(label_col).alias("good")).dropna()
    share = texts / max(labels.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(11), id_col), 11) / F.lit(float(1 << 53))
    found = stats.join(labels.where(draw < share), id_col).select("stats.*", "good").toArrow()
    counts = np.stack([found[name].to_numpy() for name in COUNTS], 1)
    order = np.lexsort((found["good"].to_numpy(), *counts.T))
    return grow_trees(features(counts[order]), (found["good"].to_numpy()[order] > 0).astype(np.float64), np.array(list(FEATURES.values())))


def verdict(trees: Trees, stats: Column) -> Column:
    """Whether the trees find a text with these ``stats`` at least as likely good as bad."""

    @arrow_udf("boolean")
    def good(stats: pa.Array) -> pa.Array:
        counts = np.stack([stats.field(name).to_numpy(zero_copy_only=False) for name in COUNTS], 1)
        return pa.array(trees.score(features(counts)) >= 0)

    return good(stats)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``stats``, ``base_failed`` and ``kept`` for every row of ``docs``.

    Texts that fail the fixed limits go, NULL and empty ones with them; the trees judge the rest. Without
    labels all of those stay. Rows may repeat an id or have none; other columns are not read."""
    stats = materialize(docs.select(F.col(id_col), statistics(F.col(text_col)).alias("stats")))
    trees = train(stats, labels, id_col)
    failed = base_failed(F.col("stats"))
    return stats.select(id_col, "stats", failed.alias("base_failed"), (~failed & verdict(trees, F.col("stats"))).alias("kept"))
