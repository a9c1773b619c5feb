"""Curated tables that resolve versions on read.

A curated table is a folder of committed batches, ``<table>/batch=<name>``, each
an ordinary Parquet write. Writers only ever add a new batch folder; readers take
the committed batches (those with a ``_SUCCESS`` marker) and keep the latest row
per key. This gives idempotent upserts and exactly-once streaming sinks on plain
file systems without rewriting the table: a replayed or repeated batch only adds
copies, and copies collapse on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scoutkit.operators.dedup import latest_per_key


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the table's batch folders whose write committed."""
    fs, root = _fs_and_path(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out)


def append_batch(df: DataFrame, table_dir: str, name: str | None = None) -> str:
    """Write ``df`` as a new batch folder of the table; never touches existing batches."""
    batch = f"{table_dir.rstrip('/')}/batch={name or 'b'}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(batch)
    return batch


def read_all_versions(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """Every stored row of the committed batches (copies included)."""
    paths = committed_batches(spark, table_dir)
    if not paths:
        raise FileNotFoundError(f"no committed batch under {table_dir}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def read_resolved(spark: SparkSession, table_dir: str, key, order_col: str, schema=None) -> DataFrame:
    """The table as of now: the latest stored row per key."""
    return latest_per_key(read_all_versions(spark, table_dir, schema), key, order_col)


def upsert(spark: SparkSession, incoming: DataFrame, table_dir: str, version_key: list[str]) -> str | None:
    """Add the incoming versions the table does not hold yet, as one new batch.

    ``version_key`` identifies a version (for example key and load time). Rows
    already stored are skipped with an anti-join, so rerunning an upsert writes
    nothing. Returns the new batch path, or None when nothing was new.
    """
    fresh = incoming.dropDuplicates(version_key)
    if committed_batches(spark, table_dir):
        stored = read_all_versions(spark, table_dir).select(*version_key)
        fresh = fresh.join(stored, version_key, "left_anti")
    if fresh.isEmpty():
        return None
    return append_batch(fresh, table_dir, "upsert")
