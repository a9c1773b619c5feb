"""Clustering around centroids with bounds that loosen by how far a centroid has really moved.

Every vector remembers its distance to each centroid from the round in which that distance was last computed. All
centroids of all rounds are kept, so the distance can since have changed by no more than the length of the straight
line between the centroid's place then and now. Summing the drifts of the rounds between would loosen the bounds more,
since centroids turn and come back. Only centroids that may still be as near as a vector's own are looked at again,
exactly. All arithmetic that decides is on whole numbers, so results don't depend on how rows are spread over tasks.

Each round reads the rows of the last one from shared storage and writes them again, so a lost executor costs its
running tasks only. A task ends with one row per cluster that holds the sums of its vectors; only these are gathered.
What reaches the driver and every task is rounds x clusters x components, whatever the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.llm.batches import lists
from scoutkit.llm.integers import integer_vectors, matrix, squared_distances
from scoutkit.session import fresh_dir, ship_package

#: Pairs of vector and centroid that are compared at once.
RUN = 1 << 16


class Centroids:
    """The centroids of all rounds so far, and how far each has moved since each of them."""

    def __init__(self, rounds: list[np.ndarray]):
        self.now = rounds[-1]
        self.round = len(rounds) - 1
        self.moved = np.stack([np.linalg.norm((self.now - then).astype(np.float64), axis=1) for then in rounds])

    def assign(self, rows: np.ndarray, own: np.ndarray, known: np.ndarray, seen: np.ndarray) -> int:
        """Move each row to its nearest centroid, the first of equally near ones.

        ``own`` is the cluster of each row, ``known`` its distance from every centroid as computed in round ``seen``;
        all three are changed in place. Returns how many distances were computed.
        """
        every = np.arange(len(rows))
        slack = self.moved[seen, np.arange(len(self.now))]
        least = known - slack
        most = known[every, own] + slack[every, own]
        near = least <= (most * (1 + 1e-9) + 1e-6)[:, None]
        near[every, own] = False
        open_rows = np.flatnonzero(near.any(1))
        if not len(open_rows):
            return 0
        best = np.full((len(open_rows), len(self.now)), np.iinfo(np.int64).max)
        mine = own[open_rows]
        best[np.arange(len(open_rows)), mine] = self._exact(rows, open_rows, mine)
        most = np.sqrt(best[np.arange(len(open_rows)), mine].astype(np.float64))
        i, k = np.nonzero(near[open_rows] & (least[open_rows] <= (most * (1 + 1e-9) + 1e-6)[:, None]))
        if len(i) * 4 > best.size:
            best = squared_distances(rows[open_rows], self.now)
            known[open_rows], seen[open_rows] = np.sqrt(best.astype(np.float64)), self.round
        else:
            best[i, k] = self._exact(rows, open_rows[i], k)
            for at, c in ((open_rows, mine), (open_rows[i], k)):
                known[at, c], seen[at, c] = np.sqrt(best[np.searchsorted(open_rows, at), c].astype(np.float64)), self.round
        own[open_rows] = best.argmin(1)
        return len(open_rows) + len(i)

    def _exact(self, rows: np.ndarray, at: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        found = np.empty(len(at), np.int64)
        for i in range(0, len(at), RUN):
            off = rows[at[i: i + RUN]] - self.now[clusters[i: i + RUN]]
            found[i: i + RUN] = (off * off).sum(1)
        return found


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector of ``width`` components: key, ``cluster``, squared ``distance`` from its centroid,
    ``cluster_inertia`` and ``inertia`` (the distances summed over its cluster and over all), and ``centroid``.

    Components become ``floor(scale * x)``. The first centroids are the vectors whose key, after ``seed`` and a colon, has
    the least SHA-256. In each round every vector goes to its nearest centroid (of equally near ones, to the smallest
    number), and each centroid to the floor of its vectors' mean; a centroid without vectors stays. A last assignment
    follows. With fewer vectors than clusters there are as many clusters as vectors.

    Vectors that are NULL, of another length, or hold NULL or non-finite components are left out. Repeated rows count as
    often as they stand; a NULL key is hashed as if it were empty. A table without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = integer_vectors(vectors.filter(F.size(vector) == width), key, vector, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.select("vector", digest.alias("digest")).orderBy("digest", "vector").limit(clusters).toArrow()
    kind = vectors.schema[key].dataType
    if not len(first):
        return spark.createDataFrame([], f"`{key}` {kind.simpleString()}, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid array<bigint>")
    history = [matrix(first["vector"], width)]
    n = len(history[0])
    state = usable.select("id", "vector", F.lit(0).alias("cluster"), F.array_repeat(F.lit(0.0), n).alias("known"),
                          F.array_repeat(F.lit(0), n).alias("seen"))
    for _ in range(rounds):
        state, sums = _assign(spark, state, history, kind.simpleString())
        history.append(_means(sums, history[-1]))
    state, _ = _assign(spark, state, history, kind.simpleString())
    return _describe(spark, state, history[-1], key)


def _assign(spark: SparkSession, state: DataFrame, history: list[np.ndarray], kind: str) -> tuple[DataFrame, DataFrame]:
    """Assign all vectors once; the new state, and the sums that each task found."""
    centroids = spark.sparkContext.broadcast(Centroids(history))
    n, width = history[0].shape

    def step(batches):
        now = centroids.value
        sums, last = np.zeros((n, width + 1), np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, last = matrix(batch["vector"], width), batch
            own = batch["cluster"].to_numpy().copy()
            known = batch["known"].flatten().to_numpy().reshape(-1, n).copy()
            seen = batch["seen"].flatten().to_numpy().reshape(-1, n).copy()
            now.assign(rows, own, known, seen)
            for c in np.unique(own):
                mine = rows[own == c]
                sums[c] += np.append(mine.sum(0), len(mine))
            full = np.full(len(rows), n)
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["vector"], pa.array(own), lists(known.ravel(), full, pa.float64()), lists(seen.ravel(), full, pa.int32()),
                pa.nulls(len(rows), pa.list_(pa.int64()))], ["id", "vector", "cluster", "known", "seen", "sums"])
        used = np.flatnonzero(sums[:, -1])
        if len(used):
            no = [pa.nulls(len(used), t) for t in (last["id"].type, last["vector"].type, pa.list_(pa.float64()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([
                no[0], no[1], pa.array(used.astype(np.int32)), no[2], no[3],
                lists(sums[used].ravel(), np.full(len(used), width + 1), pa.int64())], ["id", "vector", "cluster", "known", "seen", "sums"])

    path = fresh_dir(spark, "clusters")
    (state.mapInArrow(step, f"id {kind}, vector array<int>, cluster int, known array<double>, seen array<int>, sums array<bigint>")
     .write.parquet(path))
    centroids.unpersist()
    written = spark.read.parquet(path)
    return written.filter("sums is null").drop("sums"), written.filter("sums is not null").select("cluster", "sums")


def _means(sums: DataFrame, before: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; the centroid before where it has no vectors."""
    width = before.shape[1]
    total = (sums.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
             .agg(F.sum(F.col("part").cast("decimal(19,0)")).alias("total")).collect())
    found = {(r["cluster"], r["place"]): int(r["total"]) for r in total}
    after = before.copy()
    for c in {c for c, _ in found}:
        after[c] = [found[c, i] // found[c, width] for i in range(width)]
    return after


def _describe(spark: SparkSession, state: DataFrame, centroids: np.ndarray, key: str) -> DataFrame:
    @F.arrow_udf("bigint")
    def distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        off = matrix(vectors, centroids.shape[1]) - centroids[clusters.to_numpy()]
        return pa.array((off * off).sum(1))

    rows = state.select(F.col("id").alias(key), "cluster", distance("vector", "cluster").alias("distance"))
    parts = {r["cluster"]: int(r["part"]) for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("part")).collect()}
    most = 2 ** 63 - 1  # sums of distances beyond 64 bits are given as the greatest number of 64 bits
    about = [(c, min(most, part), min(most, sum(parts.values())), centroids[c].tolist()) for c, part in parts.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return rows.join(F.broadcast(about), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
