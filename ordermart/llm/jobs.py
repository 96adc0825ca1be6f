"""Runnable jobs over the corpus tables.

Each takes a SparkSession and the folder that holds the tables, reads them whole and returns
one row per document (or per piece, or per found neighbour).
"""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    decontaminate,
    language,
    licences,
    ngram_join,
    packing,
    quality,
    sharding,
    simhash,
    surrogates,
    token_alignment,
    vector_search,
)
from ordermart.sources.tables import read_table

SURROGATE_KEY = "spark.ordermart.surrogate.key"


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind the surrogates.  Without one in the session's settings each run draws
    its own, and surrogates of different runs cannot be matched."""
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document benchmark items cover, with a digest of these items."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _held_out(key: Column) -> Column:
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the labelled ones is held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", _held_out(F.col("doc_id")).alias("held_out"))
    learned = language.train(docs.filter("NOT held_out").select("text", "lang"))
    return language.identify(docs, learned, keep=("doc_id", "held_out")).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, model, keep=("doc_id",)).select("doc_id", "quality", "toxic", "accepted")


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and the kinds that were replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key(spark))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a digest of its ids."""
    placed = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of linked documents that each document belongs to."""
    found = ngram_join.similar_texts(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return vector_search.top_scores(read_table(spark, data_dir, "embeddings"), "id % 20 = 0", k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; the shards hold nearly the same number of bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return token_alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
