"""Each stage of the corpus pipeline on rows made up here, then all of them in a row."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STEMS = {"en": "the river stone of market and cloud paper light", "fr": "été de la rivière où très papier lumière pré"}


def made(rng, lang, n):
    return " ".join("".join(rng.choices(STEMS[lang].split(), k=rng.randrange(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(21)
    rows = [(i, made(rng, ("en", "fr")[i % 2], 60), ("en", "fr")[i % 2], "ab"[i % 3 > 0], 0) for i in range(240)]
    rows += [(1000 + i, rows[i][1].upper() if i == 0 else rows[i][1], "en", "a", 0) for i in range(6)]  # exact copies
    rows += [(2000 + i, rows[i][1] + " edited", "en", "b", 0) for i in range(10, 16)]  # near copies
    rows += [(3000, None, "en", "a", 0), (3001, "123 456", "en", None, 0), (3002, "Съешь же ещё этих мягких французских булок", None, "a", 0), (None, made(rng, "en", 50), None, None, 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def ids(df):
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in df.select("doc_id").collect())


def test_known_languages_stay(spark, docs):
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {3000, 3001, 3002}


def test_one_of_equal_texts_stays(spark, docs):
    kept = ids(pipeline.without_copies(spark, docs, ""))
    assert set(ids(docs)) - set(kept) == set(range(6)) and len(kept) == len(set(kept))


def test_one_of_near_copies_stays(spark, docs):
    kept = ids(pipeline.without_near_copies(spark, docs.where("doc_id < 3000"), ""))
    assert kept == list(range(240))


def test_sources_reach_their_weights(spark, docs):
    mixed = pipeline.mixed_sources(spark, docs.where("doc_id < 240"), "")
    words = {r.source: r.words for r in mixed.groupBy("source").agg({"*": "count"}).withColumnRenamed("count(1)", "words").collect()}
    assert mixed.columns == docs.columns
    assert words["a"] / words["b"] == pytest.approx(5 / 2, rel=0.05)


def test_ids_decode_to_their_texts(spark, docs):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pipeline.token_ids(spark, docs, "").collect():
        found = np.frombuffer(r.ids, "<u4").tolist()
        assert r.n_tokens == len(found) and found == encoder.encode(texts[r.doc_id]).ids


def test_stages_follow_one_another(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = pipeline.run(spark, scratch_dir)
    assert found.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert not set(ids(found)) & {3000, 3001, 3002, *range(6), *range(2010, 2016)}
