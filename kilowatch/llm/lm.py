"""A log-bilinear language model trained by noise-contrastive estimation, and unigram counts.

Words fall into ``CLASSES`` classes: the end of a text, the most frequent words (one class each),
the most frequent last two bytes of all other words, and the rest. The neural model predicts a
token's class from the classes of the two tokens before it; within a class, tokens follow their
counts in the corpus, with one share kept for unseen words. All probabilities sum to 1."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.llm.common import Words, slices
from kilowatch.session import materialize, ship_by_value

ship_by_value(__name__)

CLASSES, FREQUENT_WORDS = 128, 62
END, REST, FIRST_WORD = 0, 1, 2
#: At most this many word counts are sent to all workers; the others are looked up by a join.
SHARED_COUNTS = 1 << 18
END_HASH = 0
WIDTH, NOISE, BATCH, STEPS, RATE, SEED = 32, 64, 4096, 1500, 0.01, 5


def _endings(words: Words) -> np.ndarray:
    """The last two bytes of each word, A-Z lower-cased, as one number (one byte: after a 0)."""
    low = np.where((words.raw >= 65) & (words.raw <= 90), words.raw + 32, words.raw).astype(np.int32)
    return np.where(words.stop - words.start > 1, low[words.stop - 2] << 8, 0) + low[words.stop - 1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [Words(part) for _, part in slices(batch.column("text"))]
        hashes, first, n = np.unique(np.concatenate([w.hashes for w in parts]), return_index=True, return_counts=True)
        endings = np.concatenate([_endings(w) for w in parts])[first]
        yield pa.RecordBatch.from_pydict({"word": hashes.view(np.int64), "ending": endings, "n": n})
        yield pa.RecordBatch.from_pydict({"word": [END_HASH], "ending": pa.array([-1], pa.int32()), "n": [batch.num_rows]})


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``ending`` and ``n`` for every token of column ``text``."""
    partial = texts.select("text").mapInArrow(_count_words, "word long, ending int, n long")
    return materialize(partial.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Classes:
    """Maps words to classes: sorted hashes of the frequent words, and a class for each ending."""

    words: np.ndarray
    word_class: np.ndarray
    by_ending: np.ndarray

    def of(self, words: Words) -> np.ndarray:
        found = self.by_ending[_endings(words)]
        at = np.minimum(np.searchsorted(self.words, words.hashes), max(len(self.words) - 1, 0))
        return np.where(self.words[at] == words.hashes, self.word_class[at], found) if len(self.words) else found

    def sequence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The classes of all tokens with each text's end, the context of each as one number, and
        where each text starts."""
        texts = len(words.first) - 1
        starts = words.first[:-1] + np.arange(texts)
        tokens = np.zeros(len(words.hashes) + texts, np.int64)
        owner = np.repeat(np.arange(texts), np.diff(words.first))
        tokens[np.arange(len(owner)) + owner] = self.of(words)
        one, two = np.concatenate(([END], tokens[:-1])), np.concatenate(([END, END], tokens[:-2]))[: len(tokens)]
        two[starts] = END
        return tokens, two * CLASSES + one, starts


def make_classes(counts: DataFrame) -> tuple[Classes, DataFrame]:
    """Choose the classes from word counts; also returns ``counts`` with each word's ``class``."""
    spark = counts.sparkSession
    top = counts.where("ending >= 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().to_pydict()["word"]
    words = spark.createDataFrame([(w, FIRST_WORD + k) for k, w in enumerate(top)], "word long, word_class int")
    rest = counts.join(F.broadcast(words), "word", "left")
    endings = rest.where("ending >= 0 and word_class is null").groupBy("ending").agg(F.sum("n").alias("n"))
    first = FIRST_WORD + FREQUENT_WORDS
    common = endings.orderBy(F.desc("n"), "ending").limit(CLASSES - first).toArrow().to_pydict()["ending"]
    named = spark.createDataFrame([(e, first + k) for k, e in enumerate(common)], "ending int, ending_class int")
    chosen = F.when(F.col("ending") < 0, END).otherwise(F.coalesce("word_class", "ending_class", F.lit(REST)))
    by_ending = np.full(1 << 16, REST, np.int64)
    by_ending[common] = first + np.arange(len(common))
    hashes = np.array(top, np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Classes(hashes[order], FIRST_WORD + order, by_ending), rest.join(F.broadcast(named), "ending", "left").withColumn("class", chosen)


def train(contexts: np.ndarray, following: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Fit the log-bilinear model; returns log10 P(class | context) for every context.

    A context's vector is the sum of its two classes' vectors, each weighted by position; a class
    scores by its product with that vector plus a bias. Training tells observed classes from
    ``NOISE`` ones drawn from the class frequencies, weighted by the counts ``n``."""
    rng = np.random.default_rng(SEED)
    noise = (np.bincount(following, n, CLASSES) + 1) / (n.sum() + CLASSES)
    log_noise = np.log(NOISE * noise)
    shapes = {"inputs": (CLASSES, WIDTH), "outputs": (CLASSES, WIDTH), "place": (2, WIDTH), "bias": (CLASSES,)}
    p = {k: rng.normal(0, 0.1, s) for k, s in shapes.items()}
    p["place"] += 1
    p["bias"] = np.log(noise)
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    cumulated = np.cumsum(n) / max(n.sum(), 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, STEPS + 1 if len(n) else 1):
        drawn = np.minimum(np.searchsorted(cumulated, rng.random(BATCH)), len(n) - 1)
        two, one, true = contexts[drawn] // CLASSES, contexts[drawn] % CLASSES, following[drawn]
        false = np.searchsorted(np.cumsum(noise), rng.random(NOISE)).clip(max=CLASSES - 1)
        context = p["inputs"][two] * p["place"][0] + p["inputs"][one] * p["place"][1]
        right = sigmoid((context * p["outputs"][true]).sum(1) + p["bias"][true] - log_noise[true]) - 1
        wrong = sigmoid(context @ p["outputs"][false].T + p["bias"][false] - log_noise[false])
        to_context = right[:, None] * p["outputs"][true] + wrong @ p["outputs"][false]
        g = {k: np.zeros(s) for k, s in shapes.items()}
        pick = np.zeros((CLASSES, BATCH))
        pick[true, np.arange(BATCH)] = right
        g["outputs"], g["bias"] = pick @ context, pick.sum(1)
        np.add.at(g["outputs"], false, wrong.T @ context)
        np.add.at(g["bias"], false, wrong.sum(0))
        for k, at in enumerate((two, one)):
            pick = np.zeros((CLASSES, BATCH))
            pick[at, np.arange(BATCH)] = 1
            g["inputs"] += pick @ (to_context * p["place"][k])
            g["place"][k] = (to_context * p["inputs"][at]).sum(0)
        rate = RATE * (1 - step / (STEPS + 1))
        for k in p:
            grad = g[k] / BATCH
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            square[k] = 0.99 * square[k] + 0.01 * grad**2
            p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    two, one = np.divmod(np.arange(CLASSES**2), CLASSES)
    scores = (p["inputs"][two] * p["place"][0] + p["inputs"][one] * p["place"][1]) @ p["outputs"].T + p["bias"]
    scores -= scores.max(1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


@dataclass
class Model:
    """All that workers need to score a text, up to the counts of its rarer words."""

    classes: Classes
    table: np.ndarray  # log10 P(class | context)
    inside: np.ndarray  # log10 of each class's tokens, distinct tokens and one; 0 for single words
    single: np.ndarray  # classes of one word, whose counts do not matter inside
    hashes: np.ndarray  # the most frequent words, sorted, and their counts
    counts: np.ndarray


def fit(texts: DataFrame) -> tuple[Model, DataFrame, int, int]:
    """Learn from column ``text`` of all rows; also returns word counts, tokens and distinct tokens."""
    counts = count_words(texts)
    classes, classed = make_classes(counts)
    sums = classed.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pydict()
    total, distinct = sum(sums["n"]), sum(sums["words"])
    single = np.zeros(CLASSES, bool)
    single[[END, *range(FIRST_WORD, FIRST_WORD + FREQUENT_WORDS)]] = True
    inside = np.zeros(CLASSES)
    inside[sums["class"]] = np.log10(np.array(sums["n"]) + np.array(sums["words"]) + 1)
    inside[single] = 0

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, part in slices(batch.column("text")):
                tokens, contexts, _ = classes.sequence(Words(part))
                seen += np.bincount(contexts * CLASSES + tokens, minlength=CLASSES**3)
        found = np.flatnonzero(seen)
        for at in range(0, len(found), 1 << 17):
            yield pa.RecordBatch.from_pydict({"code": found[at : at + (1 << 17)], "n": seen[found[at : at + (1 << 17)]]})

    runs = texts.select("text").mapInArrow(sequences, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    code, n = runs["code"].to_numpy(), runs["n"].to_numpy()
    # Words counted 2 ** k times or more, with the smallest k for which they are few enough.
    level = F.floor(F.log2("n")).cast("int")
    sizes = dict(counts.groupBy(level.alias("level")).count().toArrow().to_pandas().itertuples(index=False))
    least = next((k for k in range(64) if sum(v for x, v in sizes.items() if x >= k) <= SHARED_COUNTS), 64)
    shared = counts.where(level >= least).select("word", "n").toArrow()
    hashes = shared["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = Model(classes, train(code // CLASSES, code % CLASSES, n), inside, single, hashes[order], shared["n"].to_numpy()[order])
    return model, counts.where(level < least), total, distinct


def _partial_scores(spark: SparkSession, model: Model, text: Column) -> Column:
    """Per text: tokens, known ones, the sums over tokens with shared counts, and all other words."""
    # Plain arrays: workers that lack this package could not unpickle the classes.
    shared = spark.sparkContext.broadcast(vars(model) | {"classes": vars(model.classes)})

    @arrow_udf("struct<n_tokens long, n_known long, base double, score double, rare array<long>>")
    def score(texts: pa.Array) -> pa.Array:
        model, parts = Model(**shared.value | {"classes": Classes(**shared.value["classes"])}), []
        for _, part in slices(texts):
            words = Words(part)
            tokens, contexts, starts = model.classes.sequence(words)
            hashes = np.full(len(tokens), END_HASH, np.uint64)
            inner = np.ones(len(tokens), bool)
            inner[np.append(starts[1:], len(tokens)) - 1] = False
            hashes[inner] = words.hashes
            at = np.minimum(np.searchsorted(model.hashes, hashes), max(len(model.hashes) - 1, 0))
            known = model.hashes[at] == hashes if len(model.hashes) else np.zeros(len(hashes), bool)
            weight = np.where(known, np.log10(model.counts[at] + 1), 0) if len(model.hashes) else np.zeros(len(hashes))
            own = model.table[contexts, tokens] - model.inside[tokens] + np.where(model.single[tokens], 0, weight)
            sums = [np.add.reduceat(x, starts) for x in (known.astype(np.int64), weight, own)]
            parts.append((np.diff(words.first) + 1, *sums, hashes[~known].view(np.int64), np.add.reduceat((~known).astype(np.int64), starts)))
        if not parts:
            return pa.array([], pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))]))
        size, known, base, own, rare, n_rare = (np.concatenate(x) for x in zip(*parts))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n_rare))).astype(np.int32)), pa.array(rare))
        return pa.StructArray.from_arrays([pa.array(size), pa.array(known), pa.array(base), pa.array(own), lists], ["n_tokens", "n_known", "base", "score", "rare"])

    return score(text)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row's whole text after learning from the rows where ``learn`` is true.

    A token is a word, A-Z lower-cased, or the end of a text, so NULL and empty texts have one.
    Returns ``id_col``, ``learned``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 under add-one unigram counts) and ``score`` (log10 under the model), one
    row per row of ``docs``. With no row to learn from, all tokens are unknown; an empty table gives
    an empty result; other columns are not read.

    Counts cover all training rows. Scores of frequent words are summed where the text is; only
    the others are shuffled, to be joined with their counts, and no such word is frequent."""
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    model, others, total, distinct = fit(docs.where("learned"))
    parts = docs.select("id", "learned", _partial_scores(docs.sparkSession, model, F.col("text")).alias("s"))
    parts = materialize(parts.select("id", "learned", "s.*", F.monotonically_increasing_id().alias("row")))
    rare = parts.select("row", F.explode("rare").alias("word")).join(others.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found"))
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return parts.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "learned", "n_tokens", (F.col("n_known") + found).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("score") + more).alias("score"),
    )
