"""Jobs of the corpus operators as functions of ``(spark, data_dir)``, with digests of their outputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.llm import (bpe, clusters, divergence, lines, mixing, near_copies, nearest, passages, phrase_index, quality, rans, shuffle,
                          vectors)
from scoutkit.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a packed token file and describe what is read back from it."""
    path = fresh_dir(spark, "token-file")
    rans.write_token_file(spark, table(spark, data_dir, "documents"), tokenizer_file(), path)
    return rans.read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle over 40 shards."""
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle.assign_shards(rows, 40, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ids = bpe.encode_documents(spark, docs, tokenizer_file()).drop("text")
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return bpe.decode_documents(spark, ids, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ten-word passages of the benchmark cover each document."""
    found = phrase_index.match_benchmark(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when all repeated passages of 35 words go."""
    found = passages.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_copies.near_copy_groups(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with each line kept only where it stands first, nearly equal lines included."""
    return lines.drop_repeated_lines(table(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str, held_out: Column) -> quality.Classifier:
    """A classifier of ``labels.quality``, fitted to labelled documents that aren't held out."""
    return quality.fit(table(spark, data_dir, "documents").filter(~held_out), table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of them by their ids is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = table(spark, data_dir, "documents")
    model = quality_model(spark, data_dir, held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.LEAST_SCORE).cast("int"))


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them, beside word frequencies alone."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return mixing.score_texts(docs, ~held_out, group="lang").select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of near-equal vectors with the same label, and the group they make, of every embedding."""
    return vectors.link_vectors(table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the greatest inner products for every hundredth embedding."""
    return nearest.greatest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of embeddings after three rounds, and a digest of each cluster's centroid."""
    found = clusters.cluster_vectors(table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word frequencies of each source lie from those of the other sources and of the whole language."""
    return divergence.compare_sources(table(spark, data_dir, "documents"))
