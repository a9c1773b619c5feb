"""The corpus pipeline: from raw documents to token ids, in stages that are each written as Parquet.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that its predecessor kept. All but the last return
the columns of ``documents``. A document without an id can't be told apart by the stages that drop documents by their
ids, so it stays; empty and NULL texts go through all stages, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.llm import bpe, lines, near_copies, phrase_index, quality
from scoutkit.llm.jobs import table, tokenizer_file
from scoutkit.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier of the quality labels rejects.

    Empty and NULL texts, of which it knows nothing, stay. So do all documents where labels don't tell good from bad.
    """
    labels = table(spark, sf_dir, "labels").filter(F.col("quality").isin(0, 1))
    if labels.join(docs, "doc_id", "left_semi").select("quality").distinct().count() < 2:
        return docs
    model = quality.fit(docs, labels)
    empty = F.coalesce(F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")) == 0, F.lit(True))
    return docs.filter(empty | (quality.score(docs, model, F.col("text")) >= quality.LEAST_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line only where it stands first."""
    return lines.drop_repeated_lines(docs).drop("n_dropped").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_copies.near_copy_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = phrase_index.match_benchmark(spark, docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.filter(F.size("spans") > 0).select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    encoded = bpe.encode_documents(spark, docs.select("doc_id", "lang", "source", "text"), tokenizer_file()).drop("text")
    return bpe.decode_documents(spark, encoded, tokenizer_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
