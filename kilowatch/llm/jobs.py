"""One job per operator over the ``documents``, ``pages`` and ``embeddings`` tables.

Each takes ``(spark, data_dir)``, reads its whole table and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm import alignment, bpe, embeddings, exact, langid, lm, minhash, mixing, pii, quality, sharding, warc
from kilowatch.llm.common import held_out
from kilowatch.session import configure
from kilowatch.sources.tables import read_table

SHARDS = 24


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), data_dir, name)


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return minhash.near_copy_classes(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into packaged web archives, then read all records back from them."""
    folder = warc.archive_folder(configure(spark))
    packages = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(packages, folder, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model learned from six sevenths of them."""
    held = held_out(F.col("doc_id"), 7, 2)
    scored = lm.score_texts(_table(spark, data_dir, "documents"), ~held)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of personal data in every document, with counts and a digest of the sure kinds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("found", lambda s: s["kind"].isin(*pii.SURE_KINDS))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in pii.SURE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(joined(sure), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = langid.train(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", langid.predict(spark, model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, with near-equal bytes in each shard."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to.

    ``rank_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``$TOKENIZER_DIR``."""
    encode, _ = bpe.codec(spark, rank_path or default_ranks())
    docs = _table(spark, data_dir, "documents").select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("found"))
    return docs.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays."""
    return exact.copy_groups(_table(spark, data_dir, "documents"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, how many others are nearly the same and which group they form."""
    return embeddings.linked_vectors(_table(spark, data_dir, "embeddings"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word statistics of every document and whether it is good enough to train on."""
    found = quality.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *(f"stats.{name}" for name in counts), "base_failed", "kept")


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR`` and holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.token_links(_table(spark, data_dir, "documents"), *files)
