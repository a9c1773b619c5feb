"""A reproducible shuffle of a whole corpus into shards, by computing each row's place.

Rows get the numbers 0 to n-1, and a keyed Feistel network permutes these numbers. The network
works on an even number of bits; a result of n or more is put through it again until it falls
below n (cycle walking), so that the permutation holds exactly 0 to n-1. Place p lies in shard
``p % shards`` at slot ``p // shards``: shards differ by one row at most and have no gaps, and
anyone who knows a row's number can compute where it is without a table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutkit.llm.batches import mix
from scoutkit.session import ship_package

#: Rows that one numbering task sorts, on average.
BUCKET_ROWS = 200_000
ROUNDS = 4


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each number below n in a permutation of 0 to n-1 that ``seed`` picks."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(ROUNDS + 1))
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & low
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & low)
        x = left << half | right
        out[walking] = x
        walking = walking[x >= np.uint64(n)]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, n: int, order: list[str], number: str) -> DataFrame:
    """Number n rows from 0 in a way that depends on their ``order`` columns alone.

    Rows are dealt into buckets by a hash, numbered there, and moved up by the rows of earlier buckets.
    Rows that are equal in all ``order`` columns are interchangeable.
    """
    buckets = -(-max(n, 1) // BUCKET_ROWS)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row per bucket
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(offsets, "_bucket")
            .withColumn(number, F.col("_offset") + F.col("_inside") - 1).drop("_bucket", "_inside", "_offset"))


def assign_shards(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0 upwards in each shard) to all rows.

    Pass only the columns that are needed: all of them are shuffled. NULL is a value like others in ``order``
    columns; an empty table stays empty.
    """
    ship_package(rows.sparkSession)
    n = rows.count()

    @F.arrow_udf("bigint")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), n, seed))

    return (number_rows(rows.drop("shard", "slot"), n, order, "_number").withColumn("_place", place("_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_number", "_place"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder per shard, rows in the order of their slots, to a new path."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
