"""Exact search for the greatest inner products, as a join of Voronoi groups.

Pivots drawn from the queries divide both queries and data into groups of what is nearest to each pivot. Summaries of
the groups give bounds without looking at pairs: with a query group's radius r and a pivot p, the product of any of its
queries q with a vector o lies within r * |o| of p * o. The vectors nearest to each pivot of the data thereby prove
a least score that every query of a group must reach k times over, and only vectors whose own bound reaches that score are
sent to the group. There, blocks of queries meet blocks of vectors, and the best of each block are merged.

Where vectors lie in clusters, most groups need few of them. Where all directions are equally common no bound can exclude
much, and the work is that of comparing every query with every vector, in blocks of bounded size. The result is exact
either way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutkit.llm.batches import lists
from scoutkit.llm.integers import by_width, integer_vectors, matrix, products
from scoutkit.session import fresh_dir, ship_package

#: Queries per pivot to aim at, and the most pivots.
GROUP_QUERIES = 128
MOST_PIVOTS = 1024
#: Queries and vectors that are compared in one block at most, up to the chance of hashing.
BLOCK_QUERIES = 1024
BLOCK_ROWS = 8192


class Pivots:
    """Pivots by the length of their vectors; a length without any has the zero vector."""

    def __init__(self, sample: pa.Array):
        self.points = {width: rows.astype(np.float64) for width, _, rows in by_width(sample)}
        self.least: dict[tuple[int, int], float] = {}
        self.radius: dict[tuple[int, int], float] = {}

    def of(self, width: int) -> np.ndarray:
        return self.points.get(width, np.zeros((1, width)))

    def place(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest pivot of each vector, the distance from it, and the vector's length in space."""
        group, distance, norm = np.zeros(len(vectors), np.int32), np.zeros(len(vectors)), np.zeros(len(vectors))
        for width, at, rows in by_width(vectors):
            points, rows = self.of(width), rows.astype(np.float64)
            group[at] = ((points ** 2).sum(1) - 2 * rows @ points.T).argmin(1)
            distance[at] = np.linalg.norm(rows - points[group[at]], axis=1)
            norm[at] = np.linalg.norm(rows, axis=1)
        return group, distance, norm

    def bound(self, queries: list, data: list, k: int) -> None:
        """Derive each query group's least score from summaries.

        ``queries`` are (width, group, radius, greatest norm), ``data`` (width, group, distance) of the vectors nearest to
        each pivot. Among them may be a query's own, so one more than ``k`` has to reach the score.
        """
        for width in {q[0] for q in queries}:
            points = self.of(width)
            near = np.array([(group, distance) for w, group, distance in data if w == width])
            cells, distance = near[:, 0].astype(int), near[:, 1]
            for _, group, radius, norm in (q for q in queries if q[0] == width):
                sure = (points @ points[group] - radius * np.linalg.norm(points, axis=1))[cells] - norm * distance
                self.least[width, group] = np.sort(sure)[-k - 1] if len(sure) > k else -np.inf
                self.radius[width, group] = radius

    def needed(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and group that may hold one of the group's best."""
        row, group = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for width, at, rows in by_width(vectors):
            groups = np.array([g for w, g in self.least if w == width], np.int64)
            if len(groups):
                rows = rows.astype(np.float64)
                least, radius = (np.array([values[width, g] for g in groups]) for values in (self.least, self.radius))
                most = rows @ self.of(width)[groups].T + np.linalg.norm(rows, axis=1)[:, None] * radius
                i, j = np.nonzero(most * (1 + np.sign(most) * 1e-9) + 1e-3 >= least)
                row.append(at[i])
                group.append(groups[j])
        row, group = np.concatenate(row), np.concatenate(group)
        order = np.argsort(row, kind="stable")
        return row[order], group[order]


def best_of_block(queries: np.ndarray, asked: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query, ties to smaller ids and without the query's own: query, row, score."""
    if not len(queries) or not len(rows):
        return (np.empty(0, np.int64),) * 3
    scores = products(queries, rows)
    some = min(k + 1, len(rows))  # one more, in place of the query's own
    reach = np.partition(scores, len(rows) - some, axis=1)[:, -some]
    q, r = np.nonzero(scores >= reach[:, None])
    other = asked[q] != ids[r]
    q, r = q[other], r[other]
    order = np.lexsort((ids[r], -scores[q, r], q))
    q, r = q[order], r[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    q, r = q[rank < k], r[rank < k]
    return q, r, scores[q, r]


def greatest_products(vectors: DataFrame, asks: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
                      vector: str = "embedding") -> DataFrame:
    """The ``k`` greatest inner products of each row for which ``asks`` holds with all other rows: ``query_id``, ``rank`` from 1,
    the other row's key, and ``score``.

    Components become ``floor(scale * x)`` and scores are exact. Equal scores rank by smaller keys. A query with fewer than
    ``k`` other rows has as many results.

    Vectors that are NULL or hold NULL or non-finite components, and rows without a key, take no part. Vectors meet only
    others of the same length. Rows with one key count as one, with the greatest of their vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[key].dataType.simpleString()
    usable = integer_vectors(vectors.filter(F.col(key).isNotNull()), key, vector, scale, F.coalesce(asks, F.lit(False)).alias("asks"))
    path = fresh_dir(spark, "integer-vectors")
    usable.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks")).withColumn("width", F.size("vector")).write.parquet(path)
    rows = spark.read.parquet(path)
    queries = rows.filter("asks")

    wanted = min(MOST_PIVOTS, -(-queries.count() // GROUP_QUERIES))
    sample = queries.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(wanted).toArrow()["vector"]
    pivots = Pivots(sample.combine_chunks())

    @F.arrow_udf("struct<group int, distance double, norm double>")
    def placed(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in pivots.place(values)], ["group", "distance", "norm"])

    asked = queries.withColumn("at", placed("vector")).select("id", "vector", "width", "at.*")
    groups = asked.groupBy("width", "group").agg(F.max("distance").alias("radius"), F.max("norm").alias("norm"), F.count(F.lit(1)).alias("n")).collect()
    nearest = Window.partitionBy("width", "group").orderBy("distance")
    inner = (rows.withColumn("at", placed("vector")).select("width", "at.group", "at.distance")
             .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k + 1).collect())
    bounds = Pivots(sample.combine_chunks())
    bounds.bound([(g["width"], g["group"], g["radius"], g["norm"]) for g in groups], [(r["width"], r["group"], r["distance"]) for r in inner], k)
    shared = spark.sparkContext.broadcast(bounds)

    @F.arrow_udf("array<int>")
    def needed(values: pa.Array) -> pa.Array:
        row, group = shared.value.needed(values)
        return lists(group.astype(np.int32), np.bincount(row, minlength=len(values)), pa.int32())

    sent = rows.select("id", "vector", "width", F.explode(needed("vector")).alias("group"))
    blocks = (sent.groupBy("width", "group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("down"))
              .join(asked.groupBy("width", "group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("across")), ["width", "group"]))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    down = (sent.join(blocks, ["width", "group"]).withColumn("row", part("down")).withColumn("column", spread("across"))
            .select("width", "group", "row", "column", F.lit(False).alias("asks"), "id", "vector"))
    across = (asked.join(blocks, ["width", "group"]).withColumn("column", part("across")).withColumn("row", spread("down"))
              .select("width", "group", "row", "column", F.lit(True).alias("asks"), "id", "vector"))

    def solve(block: pa.Table) -> pa.Table:
        asks, ids = block["asks"].to_numpy(), block["id"].to_numpy()
        values = matrix(block["vector"], block["width"][0].as_py())
        q, r, score = best_of_block(values[asks], ids[asks], values[~asks], ids[~asks], k)
        return pa.table({"query_id": ids[asks][q], key: ids[~asks][r], "score": score})

    found = down.union(across).groupBy("width", "group", "row", "column").applyInArrow(solve, f"query_id {kind}, `{key}` {kind}, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
