"""The corpus operators over whole tables, one function ``(spark, root) -> DataFrame`` each.

``root`` holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and
``embeddings.parquet``.  Tokenizer files come from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, collocations, first_fit, language, order_minhash, packing, pivots, repeats, simhash, templates, toxicity, wordpiece
from sluice.llm.common import crc_remainder, documents

HELD_OUT = 2  # remainder (modulo 4) of the rows no model learns from
TOXIC = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> F.Column:
    return crc_remainder("doc_id", 4) == HELD_OUT


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 100-byte passages seen earlier, and a digest of the rest."""
    found = repeats.remove_repeats(documents(spark, root).select("doc_id", "text"), 100)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, with the spans of its offending sentences."""
    docs = documents(spark, root)
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~_held_out()))
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "offending")


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of greedy word pieces in each document."""
    return wordpiece.count_pieces(documents(spark, root), wordpiece.load(tokenizer_file("word_bpe_49k.json")), ["doc_id"])


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprints of each document and of a half-replaced form of it."""
    return order_minhash.edited_likeness(documents(spark, root)).withColumn(
        "edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by SimHash fingerprints of three-word shingles at most 3 bits apart."""
    found = simhash.near_groups(documents(spark, root), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).select(
        "doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return templates.extract(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-level BPE tokens and of the text decoded from them."""
    codec = byte_bpe.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.decode(byte_bpe.encode(documents(spark, root), codec, ["doc_id"]), codec).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document."""
    docs = documents(spark, root)
    model = language.train(docs.where(~_held_out()))
    return language.identify(docs, model, ["doc_id"]).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector by inner product of 1/256 steps."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite).select("vec_id", whole.alias("vector"))
    return pivots.top_matches(rows, F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document's tokens in sequences of 2048."""
    return packing.pack(documents(spark, root), packing.load_tokenizer(tokenizer_file("word_bpe_49k.json")))


def group_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document's byte-level tokens in sequences of 2048, packed first fit in random groups."""
    return first_fit.pack(documents(spark, root), first_fit.load_tokenizer(tokenizer_file("byte_bpe_50k.json")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose parts are most bound to each other."""
    return collocations.collocations(documents(spark, root), least=100, best=2000)
