"""Connected components of a graph of links, as repeated joins that end in stars around the least node."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutkit.session import fresh_dir


def _stars(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones and itself, to the least of them."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", "m")).filter("a != b").distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the least node that links lead to.

    Edges whose ends are equal or NULL are ignored. Each round is written to the shared folder, so that a lost
    executor costs one round; the rounds grow with the logarithm of the longest chain of links.
    """
    spark = edges.sparkSession
    now, seen = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b"), None
    while True:
        path = fresh_dir(spark, "components")
        now.write.parquet(path)
        now = spark.read.parquet(path)
        mark = tuple(now.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, now = mark, _stars(now)


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of n nodes is linked with, for links held in memory."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root
