"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last returns the place of every token piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import language, packing, repeats, simhash, toxicity
from sluice.llm.common import documents, written
from sluice.llm.queries import TOXIC, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("score") < TOXIC).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, that is with a language, which fills ``lang`` where that is missing."""
    found = language.identify(docs, language.train(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    learnt = F.when(F.col("lang_pred") != language.UNLEARNT, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", learnt)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id, and of that the least text hash."""
    # Two texts may share an id or have none, so a row goes by both.
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_groups(rows.select(F.col("_key").alias("doc_id"), "text"), shingle=3, distance=3)
    places = rows.groupBy("_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key")).alias("place"))
    members = groups.select("component_id", F.col("doc_id").alias("_key")).distinct()
    first = members.join(places, "_key").groupBy("component_id").agg(F.min("place").alias("place")).select("place._key")
    return rows.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that came earlier; those with nothing left go."""
    left = repeats.remove_repeats(docs, 100).where("octet_length(kept) > 0 or size(removed) = 0")
    # A span may end inside a character; what remains of it is no text.
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.size("removed") > 0, text).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of 2048."""
    return packing.pack(docs, packing.load_tokenizer(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
