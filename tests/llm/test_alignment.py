"""Token alignment against a plain comparison of byte ranges, on texts made up here."""

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kilowatch.llm import alignment, jobs

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def spans(ids, sizes):
    at, out = 0, []
    for i, n in zip(ids, sizes):
        out.append((i, at, at + n))
        at += n
    return out


def plain(texts, paths):
    a_side, b_side = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    # The rank file lists the same vocabulary as plain bytes.
    with open(paths[0].replace(".json", ".tiktoken"), "rb") as ranks:
        token_bytes = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks)}
    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        tokens = a_side.encode(" " + text, add_special_tokens=False)
        a_bytes = [token_bytes[i] for i in tokens.ids]
        b_ids = b_side.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b_side.id_to_piece(i)]]
        whole = (" " + text).encode()
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a, b = spans(tokens.ids, map(len, a_bytes)), spans(b_ids, map(len, b_bytes))
        links = [(i, j) for i, x, y in a for j, v, w in b if x < w and v < y]
        cuts = sorted({y for *_, y in a} & {w for *_, w in b})
        groups, low = [], 0
        for cut in cuts:
            inside = lambda side: ",".join(str(i) for i, x, y in side if low <= x and y <= cut)
            groups.append(f"{inside(a)}|{inside(b)}")
            low = cut
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return found


def test_links_and_groups_equal_a_plain_comparison(spark, paths):
    rng = random.Random(3)
    bits = ["stone", " river", "é", "日本", "ß", " ", "  ", "\n", "<|endoftext|>", "<s>", "1234", "☃", "x", ".", "'s", "\t", "é", "ñandú"]
    texts = [None, "", " ", "a", "a▁b", "z" * 400, "\x00", *("".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(60))]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    rows = alignment.token_links(docs, *paths).orderBy("doc_id").collect()
    expected = plain(texts, paths)
    counts = Counter(link for found in expected if found for link in set(found[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    for text, row, found in zip(texts, rows, expected):
        if found is None:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, ""), text
            continue
        links = found[3]
        best = sum(counts[link] == most[link[0]] for link in links)
        assert tuple(row)[1:] == (*found[:3], len(links), best, sum(counts[link] for link in links), found[4]), text


def test_pairs_too_many_to_share_are_joined(spark, paths, monkeypatch):
    docs = spark.createDataFrame([(i, f"the river {i % 7} stone") for i in range(50)], "doc_id long, text string")
    shared = sorted(map(tuple, alignment.token_links(docs, *paths).collect()))
    monkeypatch.setattr(alignment, "SHARED_PAIRS", 0)
    assert sorted(map(tuple, alignment.token_links(docs, *paths).collect())) == shared


def test_an_empty_table_gives_no_rows(spark, paths):
    assert alignment.token_links(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_job_covers_every_document(spark, sf0001):
    found = jobs.align_tokenizers(spark, sf0001)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
