"""Near-duplicate embeddings by product quantisation, with every link confirmed by its exact cosine.

Unit vectors are dealt into coarse inverted lists by their nearest centroid, and what is left of each is coded in
``PARTS`` subspaces. A vector within distance r of a query can only lie in lists whose border with the query's own
list is no farther than r from it, so exactly these are probed. In a list, distances to the codes come from a table
per query; a code can only stand for a neighbour if that distance is at most r plus the code's own error. What passes
is compared by the exact cosine. So no link is lost, however coarse the codes are; they only save exact comparisons.

Lists that hold many vectors are cut into tiles of ``TILE`` vectors by ``TILE`` queries. Equal vectors of one label
are compared once. Rows whose label is NULL, or whose vector is NULL, all zero, or holds NULL or non-finite
components, have no links; vectors link only with those of equal length. Rows with one key count as one vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutkit.llm.components import connected_components, local_roots
from scoutkit.session import fresh_dir, ship_package

PARTS = 8
CODES = 32
TILE = 2048
LIST_ROWS = 1000
MOST_LISTS = 1024


def k_means(rows: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centroids of some rows; k of them, or one for each row if there are fewer."""
    centroids = rows[np.random.default_rng(seed).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        near = nearest(rows, centroids)
        for i in np.unique(near):
            centroids[i] = rows[near == i].mean(0)
    return centroids


def nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows @ centroids.T * -2 + (centroids ** 2).sum(1)).argmin(1)


class Quantiser:
    """Coarse centroids and the codebooks of their residuals' subspaces."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = k_means(sample, lists)
        left = sample - self.coarse[nearest(sample, self.coarse)]
        self.cuts = np.linspace(0, sample.shape[1], PARTS + 1).astype(int)
        self.books = [k_means(left[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:])]
        self.between = np.linalg.norm(self.coarse[:, None] - self.coarse, axis=2)

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and distance to what the codes stand for."""
        own = nearest(rows, self.coarse)
        left, codes = rows - self.coarse[own], np.empty((len(rows), PARTS), np.uint8)
        error = np.zeros(len(rows))
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            codes[:, i] = nearest(left[:, a:b], self.books[i])
            error += ((left[:, a:b] - self.books[i][codes[:, i]]) ** 2).sum(1)
        return own, codes, np.sqrt(error)

    def probes(self, rows: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and list that may hold vectors within ``radius``."""
        squares = rows @ self.coarse.T * -2 + (self.coarse ** 2).sum(1)
        own = squares.argmin(1)
        border = (squares - squares[np.arange(len(rows)), own][:, None]) / (2 * np.maximum(self.between[own], 1e-12))
        return np.nonzero(border <= radius + 1e-6)

    def distances(self, queries: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to the codes of list ``at``, added up from one table per query."""
        left, total = queries - self.coarse[at], np.zeros((len(queries), len(codes)), np.float32)
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            table = ((left[:, None, a:b] - self.books[i]) ** 2).sum(2).astype(np.float32)
            total += table[:, codes[:, i]]
        return np.sqrt(total)


def unit(vectors: pa.Array) -> np.ndarray:
    rows = np.stack([v.values.to_numpy() for v in vectors]).astype(np.float64) if len(vectors) else np.empty((0, 1))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 sample_rows: int = 10_000) -> DataFrame:
    """One row per vector: key, ``n_links`` (other vectors with an equal label and at least this cosine),
    ``component_id`` (the least key that links lead to) and ``kept`` (it is the row's own).

    The quantiser is fitted to ``sample_rows`` vectors at most.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    kind = vectors.schema[key].dataType.simpleString()
    values = F.col(vector).cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("_key"), F.col(label).alias("_label"), values.alias("_vector"),
                          F.coalesce(fine & F.col(label).isNotNull() & F.col(key).isNotNull(), F.lit(False)).alias("_fine"))
    rows = rows.withColumns({"_h1": F.xxhash64("_label", "_vector"), "_h2": F.xxhash64(F.lit(1), "_label", "_vector")})
    path = fresh_dir(spark, "distinct-vectors")
    (rows.filter("_fine").groupBy("_h1", "_h2").agg(F.min("_key").alias("id"), F.countDistinct("_key").alias("n"), F.first("_label").alias("label"),
                                                    F.first("_vector").alias("vector")).withColumn("width", F.size("vector")).write.parquet(path))
    distinct = spark.read.parquet(path)

    links = None
    for width, count in distinct.groupBy("width").count().orderBy("width").toLocalIterator():
        own = distinct.filter(F.col("width") == width)
        sample = own.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toArrow()["vector"].combine_chunks()
        labels = own.select("label").distinct().count()
        quantiser = spark.sparkContext.broadcast(Quantiser(unit(sample), min(MOST_LISTS, max(1, count // (labels * LIST_ROWS)))))
        found = _tiles(own, quantiser, radius, cosine, kind)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(F.col("_key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("_key").alias("component_id"), F.lit(True).alias("kept"))
    path = fresh_dir(spark, "vector-links")
    links.write.parquet(path)
    links = spark.read.parquet(path)
    components = connected_components(links, "id", "root")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("linked"))
    classes = (distinct.select("_h1", "_h2", "id", "n").join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
               .select("_h1", "_h2", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = rows.filter("_fine").join(classes, ["_h1", "_h2"]).select("_key", "n_links", "component_id")
    alone = rows.filter("not _fine").select("_key", F.lit(0).cast("long"), "_key")
    return linked.union(alone).toDF(key, "n_links", "component_id").withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def _tiles(distinct: DataFrame, quantiser, radius: float, cosine: float, kind: str) -> DataFrame:
    """Links counted tile by tile: id, n_links, and a root that is linked with it."""

    @F.arrow_udf("int")
    def own_list(vectors: pa.Array) -> pa.Array:
        return pa.array(nearest(unit(vectors), quantiser.value.coarse), pa.int32())

    @F.arrow_udf("array<int>")
    def probed(vectors: pa.Array) -> pa.Array:
        row, at = quantiser.value.probes(unit(vectors), radius)
        ends = np.searchsorted(row, np.arange(len(vectors) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(at, pa.int32()))

    columns = ["label", "list", "id", "n", "vector"]
    members = distinct.withColumn("list", own_list("vector")).select(*columns)
    queries = distinct.withColumn("list", F.explode(probed("vector"))).select(*columns)
    sizes = members.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("down"))
    asked = queries.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("across"))
    grid = sizes.join(asked, ["label", "list"])
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    left = (members.join(grid, ["label", "list"]).withColumn("row", F.pmod(F.xxhash64("id"), F.col("down"))).withColumn("column", spread(F.col("across")))
            .withColumn("asks", F.lit(False)))
    right = (queries.join(grid, ["label", "list"]).withColumn("column", F.pmod(F.xxhash64("id"), F.col("across"))).withColumn("row", spread(F.col("down")))
             .withColumn("asks", F.lit(True)))
    tiles = left.unionByName(right).select("label", "list", "row", "column", "asks", "id", "n", "vector")

    def compare(tile: pa.Table) -> pa.Table:
        asks = tile["asks"].to_numpy()
        rows, ids, n = unit(tile["vector"].combine_chunks()), tile["id"].to_numpy(), tile["n"].to_numpy()
        q, m = np.flatnonzero(asks), np.flatnonzero(~asks)
        own, codes, error = quantiser.value.encode(rows[m])
        at, a, b = tile["list"][0].as_py(), [], []
        for some in range(0, len(q) if len(m) else 0, 256):
            part = q[some: some + 256]
            i, j = np.nonzero(quantiser.value.distances(rows[part], at, codes) <= radius + error + 1e-3)
            i, j = part[i], m[j]
            for run in range(0, len(i), 1 << 16):
                x, y = i[run: run + (1 << 16)], j[run: run + (1 << 16)]
                near = (np.einsum("ij,ij->i", rows[x], rows[y]) >= cosine) & (ids[x] != ids[y])
                a.append(x[near])
                b.append(y[near])
        a, b = (np.concatenate(s) if s else np.empty(0, np.int64) for s in (a, b))
        same = np.unique(ids, return_inverse=True)[1]  # a vector may be member and query of a tile
        root = local_roots(same[a], same[b], len(ids))[same]
        links = np.bincount(a, n[b], minlength=len(ids)).astype(np.int64)
        used = np.flatnonzero((links > 0) | np.isin(np.arange(len(ids)), b))
        return pa.table({"id": ids[used], "n_links": links[used], "root": np.unique(ids)[root[used]]})

    return tiles.groupBy("label", "list", "row", "column").applyInArrow(compare, f"id {kind}, n_links bigint, root {kind}")
