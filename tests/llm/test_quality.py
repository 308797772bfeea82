"""Text statistics and quality trees, on texts made up here, against plain statements of both."""

import random
import re

import numpy as np
import pytest

from kilowatch.llm import jobs, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def odd_texts():
    rng = random.Random(5)
    pool = ["river", "stone", "Stone", "é", "日本", "#1", "a|b", "x y", "<b>"]
    made = ["".join(rng.choice(pool) + rng.choice([" ", " ", "\n", "\t", " \n"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    line = "one two three four five six seven eight nine"
    return [None, "", " ", "\n\n", "one", line, f"{line}\n{line}", f"{line}\n {line}\n{line}\r\n{line}", "a " * 5000, "z" * 30_000, "ab\nab", "ab", *made, *made[:3]]


def test_counts_equal_a_plain_count(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, stats int").repartition(3)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.judge(docs, labels).orderBy("doc_id").collect()
    assert [tuple(r.stats[:5]) for r in rows] == [plain_counts(t) for t in texts]
    for r in rows:
        n, repeated = r.stats.n_words, r.stats.n_repeat_words
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert r.kept == (not r.base_failed)  # nothing was labelled


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert quality.judge(empty, empty).count() == 0


def test_trees_learn_a_rule_and_keep_to_their_directions():
    rng = np.random.default_rng(2)
    rows = rng.random((4000, 3))
    good = ((rows[:, 0] < 0.6) & (rows[:, 1] > 0.3)).astype(float)
    noisy = np.where(rng.random(4000) < 0.1, 1 - good, good)
    trees = quality.grow_trees(rows[:3000], noisy[:3000], np.array([-1, 1, 0]))
    assert ((trees.score(rows[3000:]) > 0) == good[3000:]).mean() > 0.97
    line = np.linspace(0, 1, 200)
    for other in rng.random((20, 3)):
        along = np.tile(other, (200, 1))
        for feature, direction in ((0, -1), (1, 1)):
            moved = along.copy()
            moved[:, feature] = line
            assert (np.diff(trees.score(moved)) * direction >= -1e-12).all()


def test_trees_score_like_a_walk_from_node_to_node():
    rng = np.random.default_rng(3)
    rows, good = rng.random((500, 4)), rng.integers(0, 2, 500).astype(float)
    trees = quality.grow_trees(rows, good, np.zeros(4), trees=7, depth=4)
    for row, score in zip(rows[:50], trees.score(rows[:50])):
        total = trees.start
        for feature, limit, value in zip(trees.feature, trees.limit, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > limit[node])
            total += value[node - len(feature)]
        assert total == pytest.approx(score)


@pytest.mark.parametrize("good", [[], [1.0] * 40])
def test_without_two_classes_every_text_scores_alike(good):
    trees = quality.grow_trees(np.ones((len(good), 2)), np.array(good), np.zeros(2))
    assert len(set(trees.score(np.arange(8.0).reshape(4, 2)))) == 1


def test_job_agrees_with_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").dropna()
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = labels.where("doc_id % 4 = 1")
    found = quality.judge(docs, labels.where("doc_id % 4 <> 1")).where("not base_failed").join(held, "doc_id").select("kept", "quality").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in found]) > 0.95
    job = jobs.judge_quality(spark, sf001)
    assert job.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert job.count() == docs.count()
