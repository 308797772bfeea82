"""Corpus operators on small rows made up here, against plain statements of what they compute."""

import base64
import hashlib
import io
import math
import os
import random
import re
import struct
import tracemalloc
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from kilowatch.llm import bpe, embeddings, exact, graph, langid, lm, minhash, mixing, pii, sharding, warc

WORDS = "the of and market river stone cloud paper light north winter carry bridge metal garden orange".split()
# "text" aside, the column names clash with those that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, size long, digest string, row string, id int"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def table(spark, texts, sources=None, langs=None):
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else "a", 1, "x", "y", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    rng = random.Random(1)
    plain = [sentence(rng, 40) for _ in range(30)]
    return [None, "", " \n\t", "one", "ONE", "two words", "é à ü", "a" * 50_000, "x " * 20_000, sentence(rng, 5000), *plain, *plain[:5], plain[0].upper()]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def shingles(text):
    w = words(text)
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def overlap(a, b):
    common = sum((a & b).values())
    return common / max(sum(a.values()) + sum(b.values()) - common, 1)


def classes(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    label = classes(400, links)
    assert got == {n: label[n] for pair in links if pair[0] != pair[1] for n in pair}


def test_exact_copies(spark):
    texts = odd_texts() + ["often"] * 300
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id = 3"))  # a row that is there twice
    got = exact.copy_groups(docs).collect()
    last, size = {}, Counter(fold(texts[r.doc_id]) for r in got)
    for i, t in enumerate(texts):
        last[fold(t)] = i
    for r in got:
        key = fold(texts[r.doc_id])
        assert (r.keep_id, r.group_size, r.text_sha256) == (last[key], size[key], hashlib.sha256(key.encode()).hexdigest())
    assert sorted(r.doc_id for r in got if r.kept) == sorted(last.values())
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(last.values())


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(2)
    texts = odd_texts()
    for _ in range(12):
        base = sentence(rng, rng.choice([30, 200])).split()
        for edits in range(0, 7):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    bags = [shingles(t) for t in texts]
    n = len(texts)
    linked = [(a, b) for a in range(n) for b in range(a) if overlap(bags[a], bags[b]) >= 0.8 or not bags[a] and not bags[b]]
    got = {r.doc_id: r.class_id for r in minhash.near_copy_classes(table(spark, texts)).collect()}
    assert got == dict(enumerate(classes(n, linked)))


def test_unlike_texts_with_repeated_and_missing_ids_all_stay(spark):
    rng = random.Random(15)
    texts = [sentence(rng, 60) for _ in range(6)]
    ids = [5, 5, 5, None, None, None]
    rows = [*zip(ids, texts), (4, texts[0] + " edited"), (None, texts[5] + " edited"), (5, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text.removesuffix(" edited")) for r in minhash.drop_near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(zip([4, *ids[1:]], texts), key=str)
    sizes = Counter(r.class_size for r in minhash.near_copy_classes(docs).collect())
    assert sizes == {1: 3, 2: 6}


def test_near_copies_in_one_large_bucket(spark, monkeypatch):
    # Chains of edits: neighbours meet in large buckets, in which the most central text is far from both.
    monkeypatch.setattr(minhash, "HUBS", 1)
    monkeypatch.setattr(minhash, "BLOCK", 8)
    rng = random.Random(12)
    texts = []
    for _ in range(3):
        text = sentence(rng, 120).split()
        for step in range(24):
            texts.append(" ".join(text))
            text[step * 5 : step * 5 + 2] = ["edited", str(rng.random())]
    bags = [shingles(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if overlap(bags[a], bags[b]) >= 0.8]
    got = {r.doc_id: r.class_id for r in minhash.near_copy_classes(table(spark, texts)).collect()}
    assert got == dict(enumerate(classes(len(texts), linked)))


def test_large_buckets_are_compared_across_groups(spark, monkeypatch):
    # Odd and even texts are alike among themselves; ten of them are in one group already.
    monkeypatch.setattr(minhash, "BLOCK", 4)
    members = spark.createDataFrame([(i, 1, 20) for i in range(20)], "digest long, band long, n long")
    items = spark.createDataFrame([(i, [*range(i % 2 * 50, i % 2 * 50 + 9), 1000 + i]) for i in range(20)], "digest long, items array<int>")
    groups = spark.createDataFrame([(i, 0) for i in range(10)], "node long, component long")
    mixed = minhash._mixed(members, groups)
    assert {tuple(r) for r in mixed.select("digest", "group", "main").collect()} == {(i, 0 if i < 10 else i, 0) for i in range(20)}
    got = {frozenset(r) for r in minhash._unmet(mixed, items).collect()}
    assert all(sum(link) % 2 == 0 and max(link) >= 10 for link in got)
    assert classes(20, [*map(tuple, got), *((0, i) for i in range(2, 10, 2)), *((1, i) for i in range(3, 10, 2))]) == [i % 2 for i in range(20)]


def test_links_of_a_large_group_grow_with_its_members(spark):
    # Each text is an original with three to six words changed, so many pairs are just too different.
    rng = random.Random(16)
    base = sentence(rng, 150).split()
    texts = []
    for _ in range(800):
        copy = list(base)
        for at in rng.sample(range(150), rng.choice([3, 4, 5, 6])):
            copy[at] = f"edited{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [set(shingles(t).elements()) for t in texts]
    number = {x: k for k, x in enumerate(set().union(*sets))}
    table_of = np.zeros((len(texts), len(number)), np.float32)
    for k, own in enumerate(sets):
        table_of[k, [number[x] for x in own]] = 1
    common, sizes = table_of @ table_of.T, table_of.sum(1)
    similar = common >= 0.8 * (sizes[:, None] + sizes - common)
    found = minhash._forest(similar)
    assert len(found) < 2 * len(texts)
    expected = classes(len(texts), list(zip(*np.nonzero(similar))))
    assert classes(2 * len(texts), [(a, b + len(texts)) for a, b in found] + [(k, k + len(texts)) for k in range(len(texts))])[: len(texts)] == expected
    got = {r.doc_id: r.class_id for r in minhash.near_copy_classes(table(spark, texts)).collect()}
    assert got == dict(enumerate(expected))


def test_sketches_are_compared_once(spark):
    sketch = lambda same: bytes([1] * same + [2] * (minhash.SIGNATURE - same))
    rows = [(1, sketch(minhash.SIGNATURE), [7]), (2, sketch(minhash.AGREE), [7]), (3, sketch(minhash.AGREE - 1), [7])]
    bags = spark.createDataFrame(rows, "digest long, sketch binary, bands array<long>")
    pairs = minhash._candidates(bags, minhash._members(bags))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython|MapInArrow", plan)) == 1
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, minhash.AGREE), (2, 3, minhash.SIGNATURE - 1)}
    assert minhash._candidates(bags.limit(0), minhash._members(bags.limit(0))).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(3)
    texts = [" ".join([sentence(rng, 12)] * rng.randrange(1, 9) + [sentence(rng, 30)]) for _ in range(60)]
    texts += [t + " " + " ".join(t.split()[: len(t.split()) // 2]) for t in texts]
    values = minhash.Bags(pa.array(texts)).signatures()
    error = [np.mean(values[i] == values[i + 60]) - overlap(shingles(texts[i]), shingles(texts[i + 60])) for i in range(60)]
    assert abs(np.mean(error)) < 0.02 and np.std(error) < 0.07


def test_mixing_reaches_targets(spark):
    rng = random.Random(5)
    sources = [None] * 5 + ["b"] * 400 + ["c"] * 300 + ["d"] * 200
    texts = [None, "", *(sentence(rng, rng.randrange(1, 60)) for _ in sources[2:])]
    docs = table(spark, texts, sources)
    got = mixing.mix(docs).select("row.doc_id", "size", "source_size", "target", "times").collect()
    size = Counter()
    for s, t in zip(sources, texts):
        size[s] += len(words(t))
    total, weights = sum(size.values()), {"b": 5, "c": 2, "d": 1, None: 5}
    target, free = {}, dict(weights)
    while free:  # clamp the sources above their cap, share the rest anew
        rest = total - sum(target.values())
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] >= 3 * size[s]]
        target |= {s: 3 * size[s] for s in over} if over else share
        free = {s: w for s, w in free.items() if over and s not in over}
    taken = Counter()
    for r in got:
        source = sources[r.doc_id]
        assert r.size == len(words(texts[r.doc_id])) and r.source_size == size[source] and r.times <= 3
        assert math.isclose(r.target, target[source])
        taken[source] += r.size * r.times
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)
    again = mixing.repeat_rows(docs)
    assert again.columns == docs.columns and again.count() == sum(r.times for r in got)


def test_mixing_plans_few_joins(spark, monkeypatch):
    # Spark's driver keeps memory for every join that it plans.
    joins, write = [], mixing.materialize

    def counted(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df)

    monkeypatch.setattr(mixing, "materialize", counted)
    assert mixing.mix(table(spark, ["one two", "three", "four five six"], ["a", "b", None])).count() == 3
    assert sum(joins) <= 4 * mixing.SPANS


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(6)
    texts = [None, "", "é", *(sentence(rng, rng.randrange(1, 40)) for _ in range(3000)), *["hot"] * 1500]
    got = sharding.assign_shards(table(spark, texts), 8).toPandas()
    assert sorted(got.doc_id) == list(range(len(texts)))
    assert all(s == len((texts[i] or "").encode()) + 8 for i, s in zip(got.doc_id, got["size"]))
    by_shard = got.groupby("shard")
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in by_shard)
    assert by_shard["size"].sum().between(0.95 * got["size"].sum() / 8, 1.05 * got["size"].sum() / 8).all() and len(by_shard) == 8


def test_language_of_held_out_texts(spark):
    # Made-up languages: each has endings of its own.
    rng = random.Random(7)
    ends = {"aa": ["tion", "ing", "ed"], "bb": ["mente", "ción", "ado"], "cc": ["keit", "ung", "lich"]}
    make = lambda lang, n: " ".join(rng.choice(WORDS) + rng.choice(ends[lang]) for _ in range(n))
    langs = [rng.choice(list(ends)) for _ in range(400)]
    docs = table(spark, [make(x, 20) for x in langs], langs=langs)
    model = langid.train(docs.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("lang", langid.predict(spark, model, F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0.5 < r.p.score <= 1 for r in found)
    odd = table(spark, [None, "", "12 34", "é"]).select(langid.predict(spark, model, F.col("text")).alias("p")).collect()
    assert [r.p.lang_pred == "und" for r in odd] == [True, True, True, False]
    # Code lengths are exact: over all next bytes, the probabilities of every context sum to 1.
    bits = model.bits.astype(float)
    unseen = 256 - (bits.shape[1] - 1)
    total = np.exp2(-bits[:, 1:]).sum(1) + unseen * np.exp2(-bits[:, 0])
    assert np.allclose(total, 1, atol=1e-4)


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_bpe_equals_the_public_encoder(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK", 50)
    monkeypatch.setattr(bpe, "NEW_STRETCHES", 100)
    monkeypatch.setattr(bpe, "KNOWN_STRETCHES", 3000)
    own = bpe.Codec(ranks())
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(8)
    signs = [chr(c) for c in [*range(0x250), 0x1680, 0x180E, 0x2028, 0x3000, 0x4E00, 0x1F600]] + ["a", " ", "  ", "\n", "the", "'s"] * 40
    texts = ["", "a" * 5000, "ab" * 3000, *("".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(3000)), *filter(None, odd_texts())]
    for text, ids in zip(texts, own.encode(texts)):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()
    with pytest.raises(KeyError):
        own.decode(struct.pack("<I", len(own.ranks) + 1000))


def test_bpe_merges_in_little_memory():
    own, rng = bpe.Codec(ranks()), random.Random(10)
    pieces = [bytes(rng.choices(b"abcdefghijklmnop", k=8)) for _ in range(50_000)]
    tracemalloc.start()
    own.merge(pieces)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 70 * 8 * len(pieces)


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            double = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) + sum(digits[::-2])
            ok = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and double % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if ok[kind]:
                yield kind, *m.span()


def test_sure_personal_data_follows_the_plain_patterns():
    # Made-up addresses and numbers.
    rng = random.Random(9)
    bits = ["a.b@c.de", "x@y", "@", ".", "-", " ", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "1.2.3.4", "300.1.1.1", "0001.2.3.4", "7", "é", "_", "+", "(", "word "]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randrange(1, 12)))
        found = [(s["kind"], s["start"], s["end"]) for s in pii.scan(text) if s["kind"] in pii.SURE_KINDS]
        assert found == list(plain_spans(text)), text
    assert pii.scan("a" * 200_000) == [] and pii.scan("1" * 200_000 + "x") == []


def test_checksums_and_context_decide_other_personal_data():
    # Made-up numbers; the account number is the usual documentation example.
    kinds = lambda text: [s["kind"] for s in pii.scan(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"] and kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("my SSN is 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []
    assert kinds("call (555) 010-9999") == ["local_phone"] and kinds("item 555-010-9999") == []


def test_account_numbers_end_where_their_country_says():
    # The usual documentation examples, not real accounts.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466", "GB82 WEST 1234 5698 7654 32"]
    for number in numbers:
        for after in ("", " BIC", " CODE 2024", " 12", " AB1 and", f" {numbers[0]}", ". Then"):
            text = f"REF AB12 {number}{after}"
            found = [text[start:end] for start, end in pii._accounts(text)]
            assert found == [number, *numbers[:1] * (numbers[0] in after)], text


def test_pages_without_an_id_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(None, "http://a", "x"), (None, None, "x"), (3, None, "x"), (4, None, "x")], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, scratch_dir), scratch_dir).select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    assert sorted(map(tuple, got), key=str) == [(3, "revisit", 4, 1), (4, "response", None, 1), (None, "response", None, 1), (None, "response", None, 1)]


def test_archives_round_trip(spark, scratch_dir, monkeypatch):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "<p>a\r\n\r\nb</p>", "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i} é", h, 0) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, scratch_dir), scratch_dir).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        payload, r = (h or "").encode(), got[i]
        keeps = last[h or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if keeps == i else ("revisit", keeps))
        assert r.payload == (payload if keeps == i else None)


def test_zip_directories_with_and_without_zip64(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            package.writestr("a", b"first" * 9)
            package.writestr("packed", b"z" * 99, zipfile.ZIP_DEFLATED)
            with package.open("b", "w", force_zip64=True) as member:
                member.write(b"second")
            package.comment = b"note"
        found = warc.members(out, len(out.getvalue()))
        assert {name: out.getvalue()[at : at + n] for name, (at, n) in found.items()} == {"a": b"first" * 9, "b": b"second"}
    with pytest.raises(ValueError):
        warc.members(io.BytesIO(b"no archive"), 10)


def test_language_model_scores(spark):
    rng = random.Random(10)
    texts = odd_texts() + [" ".join(f"{a} {a}ly" for a in rng.choices(WORDS, k=30)) for _ in range(300)]
    got = {r.doc_id: r for r in lm.score_texts(table(spark, texts), F.col("doc_id") % 3 > 0).collect()}
    tokens = [words(t) + [None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total = sum(seen.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in seen for w in t), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    held = [r for i, r in got.items() if i % 3 == 0 and i > 46]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_linked_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 60)
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + rng.normal(0, 0.15, 16)).tolist() for c in centres for _ in range(20)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string")).orderBy("vec_id").toPandas()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    true = np.concatenate((near.sum(1) - 1, np.zeros(len(odd), int)))
    assert (got.n_links <= true).all() and got.n_links.sum() >= 0.97 * true.sum()
    assert list(got.component_id) == classes(len(rows), [(i, j) for i, j in np.argwhere(near) if i > j])
    assert (got.kept == (got.vec_id == got.component_id)).all()


def test_links_in_a_group_much_larger_than_a_leaf(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 20)
    monkeypatch.setattr(embeddings, "TREES", 4)
    rng = np.random.default_rng(13)
    vectors = rng.standard_normal(16) + rng.normal(0, 0.3, (600, 16))
    vectors = np.concatenate((vectors, rng.standard_normal((40, 16)), vectors[:3]))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    assert true.max() > 200 and (got.n_links <= true).all() and got.n_links.sum() >= 0.999 * true.sum()


def test_deeper_trees_are_more():
    # Unrelated vectors with a mean cosine of 2/3, as in many embeddings.
    rng = np.random.default_rng(14)
    sample = rng.standard_normal((4000, 64)) + 2**0.5 * np.ones(64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    number = [len(list(embeddings._forests(sample, depth))) for depth in (0, 2, 10)]
    assert number[0] == number[1] == 1 < number[2]


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("doc_id < 0")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = warc.archive_folder(spark)
    model = langid.train(docs)
    results = [
        exact.copy_groups(docs), exact.drop_copies(docs), minhash.near_copy_classes(docs), minhash.drop_near_copies(docs), mixing.mix(docs), sharding.assign_shards(docs, 4),
        docs.select(langid.predict(spark, model, F.col("text"))), docs.select(pii.personal_data(F.col("text"))), lm.score_texts(docs, F.lit(True)),
        embeddings.linked_vectors(vectors), warc.read_archives(warc.write_archives(pages, folder), folder),
    ]
    assert [r.count() for r in results] == [0] * len(results)
