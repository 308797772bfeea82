"""Turn the ``documents`` table into token ids for training.

The stages keep texts in a known language, drop exact and then near copies, repeat what is left
so that the sources reach their target weights, and encode the result. Each stage reads what the
one before it wrote, so a lost executor or a stopped run repeats one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm import bpe, exact, jobs, langid, minhash, mixing
from kilowatch.session import configure, materialize
from kilowatch.sources.tables import read_table

#: Text that takes more bits per byte in every known language is in none of them. Texts in a known
#: language took up to 6.4, most below 3; other languages and random letters took 8 to 21.
MOST_BITS_PER_BYTE = 7.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; NULL and letterless texts go."""
    model = langid.train(docs)
    rows = docs.select(F.struct("*").alias("row"), langid.predict(spark, model, F.col("text")).alias("found"))
    return rows.where((F.col("found.lang_pred") != "und") & (F.col("found.bits_per_byte") <= MOST_BITS_PER_BYTE)).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return minhash.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words reach their target weights."""
    return mixing.repeat_rows(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as packed token ids, with their number; NULL and empty texts have none.

    Ids that do not decode to the text raise."""
    encode, _ = bpe.codec(spark, jobs.default_ranks())
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"), encode(text).alias("found"))
    checked = F.when(F.col("found.decoded") == F.col("text").cast("binary"), F.col("found.ids")).otherwise(F.raise_error(F.lit("ids do not decode to their text")))
    return rows.select("doc_id", "source", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"), checked.alias("ids"))


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next."""
    docs = read_table(configure(spark), sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
