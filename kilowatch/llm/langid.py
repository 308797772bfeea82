"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to three bytes long. The next byte is coded in the
longest context seen in that language; an unseen byte costs an escape to the next shorter one.
The counts are frozen after training, so a byte's code length depends only on the three bytes
before it and can be looked up for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kilowatch.llm.common import give_back_memory, text_bytes
from kilowatch.session import ship_by_value

ship_by_value(__name__)

ORDER = 3
#: Training texts per language: the model is fitted on a hashed sample of about this many.
TEXTS_PER_LANGUAGE = 1000
_START = 10  # texts are read as if line feeds came before them


def _blocks(texts: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Walk over the bytes of all texts in blocks of at most ``most``, however long a text is.

    Yields the index of the block's first text, where each of its texts starts in the block, and
    for each byte the three before it and itself."""
    raw, bounds = text_bytes(texts.fill_null(""))
    starts, ends = bounds[:-1], bounds[1:]
    for low in range(0, len(raw), most):
        high = min(low + most, len(raw))
        columns = [raw[low:high]]
        for back in range(1, ORDER + 1):
            before = np.full(high - low, _START, np.uint8)
            source = raw[max(low - back, 0) : high - back]
            before[len(before) - len(source) :] = source
            for k in range(back):
                at = starts[starts + k < ends] + k - low
                before[at[(at >= 0) & (at < len(before))]] = _START
            columns.insert(0, before)
        first = int(np.searchsorted(bounds, low, side="right")) - 1
        yield first, np.maximum(bounds[first : np.searchsorted(bounds, high)], low) - low, columns


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column("text").filter(pa.compute.equal(langs.indices, k))
            for _, _, columns in _blocks(texts):
                gram = sum(c.astype(np.int64) << (8 * (ORDER - i)) for i, c in enumerate(columns))
                grams, n = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": n})


@dataclass
class Model:
    """Frozen code lengths: ``bits[row[contexts], class, language]``."""

    languages: list[str]
    classes: np.ndarray  # byte -> class; class 0 stands for all bytes unseen in training
    row: np.ndarray  # the classes of three bytes -> row of the longest known context
    bits: np.ndarray


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Next-byte probabilities in contexts with these counts, escaping to the shorter context's.

    With q distinct bytes in n counts, an escape has probability q / (n + q); the bytes seen here
    are excluded from the shorter context, so each row still sums to 1."""
    seen = counts > 0
    n, q = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    left = np.where(seen, 0, shorter)
    mass = left.sum(1, keepdims=True)
    n_q = np.maximum(np.where(mass > 0, n + q, n), 1)
    escape = np.where(n > 0, q / n_q, 1.0)
    return np.where(seen, counts / n_q, escape * left / np.where(mass > 0, mass, 1))


def build_model(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Model:
    """Turn the counts of four-byte runs per language into a table of code lengths."""
    byte = [(gram >> (8 * (ORDER - i))) & 255 for i in range(ORDER + 1)]
    seen = np.unique(np.concatenate([*byte, [_START]]))
    classes = np.zeros(256, np.int32)
    classes[seen] = np.arange(1, len(seen) + 1)
    a, c = len(seen) + 1, [classes[b].astype(np.int64) for b in byte]
    unseen = max(256 - len(seen), 1)
    flat = np.full((1, a), 1 / 256)
    flat[0, 0] = unseen / 256
    # Rows: the empty context, then all contexts of one byte, of two, and the known ones of three.
    known = np.unique((c[0] * a + c[1]) * a + c[2])
    first = [0, 1, 1 + a, 1 + a + a * a]
    row = np.tile(np.arange(first[2], first[3], dtype=np.int32), a)
    row[known] = first[3] + np.arange(len(known), dtype=np.int32)
    bits = np.empty((first[3] + len(known), a, len(languages)), np.float32)
    place = np.searchsorted(known, (c[0] * a + c[1]) * a + c[2])
    share = np.where(np.arange(a) == 0, unseen, 1)  # class 0 stands for several bytes
    for k in range(len(languages)):
        own = lang == k

        def counts(context: np.ndarray, rows: int, of: np.ndarray = own) -> np.ndarray:
            return np.bincount(context[of] * a + c[3][of], n[of], rows * a).reshape(rows, a)

        def put(at: int, p: np.ndarray) -> None:
            bits[at : at + len(p), :, k] = -np.log2(np.maximum(p / share, 1e-30))

        p0 = _blend(counts(np.zeros_like(gram), 1), flat)
        p1 = _blend(counts(c[2], a), p0)
        p2 = _blend(counts(c[1] * a + c[2], a * a), np.tile(p1, (a, 1)))
        for at, p in zip(first, (p0, p1, p2)):
            put(at, p)
        # The longest contexts are by far the most; blocks of them keep the driver's memory small.
        rows = max((1 << 18) // a, 1)
        for low in range(0, len(known), rows):
            part = known[low : low + rows]
            inside = own & (place >= low) & (place < low + len(part))
            put(first[3] + low, _blend(counts(place - low, len(part), inside), p2[part % (a * a)]))
    return Model(languages, classes, row, bits)


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit the model on ``text`` and ``lang`` of ``labelled``; rows with a NULL in either are left out.

    Every language contributes a sample of whole texts, about ``texts_per_language`` of them, drawn
    by a hash of the text. Only counts of four-byte runs come to the driver."""
    labelled = labelled.select("text", "lang").dropna()
    share = labelled.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), "text"), 11) / F.lit(float(1 << 53))
    sample = labelled.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("text", "lang")
    grams = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = grams["lang"].combine_chunks().dictionary_encode()
    found = langs.dictionary.to_pylist()
    names = sorted(found)
    lang = np.array([names.index(x) for x in found], np.int64)[langs.indices.to_numpy()]
    model = build_model(names, lang, grams["gram"].to_numpy(), grams["n"].to_numpy())
    del grams, langs, lang
    give_back_memory()
    return model


def code_lengths(model: Model, texts: pa.Array) -> np.ndarray:
    """Bits that each text takes under each language."""
    out = np.zeros((len(texts), len(model.languages)))
    a = model.bits.shape[1]
    for first, starts, columns in _blocks(texts):
        c = [model.classes[x] for x in columns]
        context = model.row[(c[0] * a + c[1]) * a + c[2]].astype(np.int64)
        cost = model.bits.reshape(-1, len(model.languages))[context * a + c[3]]
        full = np.flatnonzero(np.diff(starts, append=len(cost)))
        out[first + full] += np.add.reduceat(cost, starts[full], axis=0, dtype=np.float64)
    return out


def predict(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct for each text: ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``lang_pred`` is the language that codes the whole text in the fewest bits (ties: the first by
    name) and ``score`` its probability against the others. NULL texts and texts without a letter
    get ``und`` and score 0, as do all texts if the model knows no language."""
    # Plain arrays: workers that lack this package could not unpickle the class.
    shared = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        model = Model(**shared.value)
        bits = code_lengths(model, texts)
        best = bits.argmin(1)
        least = bits.min(1)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        size = np.maximum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), 1)
        give_back_memory()
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(least / size)], ["lang_pred", "score", "bits_per_byte"])

    none = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    if not model.languages:
        return none
    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(none)
