"""Near-duplicate documents by Order MinHash.

A document is its shingles of five words, each labelled with how often it stood before. A sketch is the
``PICKED`` shingles with the least hashes under one hash function, in the order of the text, so that
documents agree in a sketch if they share these shingles and their order. Documents that agree in one of
``SKETCHES`` sketches are compared by an alignment: the longest chain of equal shingles that ascends in both
texts and stays within a band about the diagonal. They are near copies if the chain holds 0.8 or more of all
shingles of both. Groups are what such links connect.

Documents that agree in a sketch are first compared with three leaders picked at random, which connects most
copies at little cost. Copies can be closer to their original than to each other, so all pairs of a sketch that
these links leave unconnected are then compared too, in tiles of at most about ``TILE`` by ``TILE`` documents.
Only comparisons that can't change a group are left out.

Documents with equal texts form one class and are compared once. NULL counts as the empty text. Texts of fewer
than five words have only equal ones as copies. Rows with one key count as one document.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutkit.llm.batches import WHITE_SPACE, Words, lists, mix, slices
from scoutkit.llm.components import connected_components
from scoutkit.llm.passages import chain_hashes
from scoutkit.session import fresh_dir, ship_package

SHINGLE = 5
SKETCHES = 10
PICKED = 3
LEADERS = 3
TILE = 1000
TILE_BYTES = 8 << 20
PLACE_BITS = 22
_NONE = np.uint64(2**64 - 1)


def labelled_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence numbers, and the number of shingles of each text."""
    hashes, text = chain_hashes(words.hashes(), SHINGLE), words.text_of()
    inside = text[: len(hashes)] == text[SHINGLE - 1:] if len(hashes) else np.empty(0, bool)
    hashes, text = hashes[inside], text[: len(hashes)][inside]
    own = mix(hashes ^ mix(text.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    opens = np.concatenate([[True], np.diff(own[order]) != 0])[: len(own)]
    number = np.empty(len(own), np.uint64)
    number[order] = np.arange(len(own)) - np.maximum.accumulate(np.where(opens, np.arange(len(own)), 0))
    return mix(hashes + number * np.uint64(0x9E3779B97F4A7C15)), np.bincount(text, minlength=len(words.first) - 1)


def order_sketches(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of sketches for each text that has shingles."""
    counts = counts[counts > 0]
    start = np.cumsum(counts) - counts
    out = np.empty((len(counts), SKETCHES), np.uint64)
    place = np.uint64((1 << max(PLACE_BITS, len(shingles).bit_length())) - 1)  # a very long text needs more bits
    for s in range(SKETCHES if len(counts) else 0):
        hashed = mix(shingles ^ mix(np.full(1, s + 1, np.uint64))) & ~place | np.arange(len(shingles), dtype=np.uint64)
        places = np.empty((len(counts), PICKED), np.int64)
        for k in range(PICKED):
            least = np.minimum.reduceat(hashed, start)
            places[:, k] = np.where(least == _NONE, len(shingles), (least & place).astype(np.int64))
            hashed[places[:, k][least != _NONE]] = _NONE
        places.sort(1)
        picked = np.append(shingles, np.uint64(0))[places]
        out[:, s] = np.uint64(s)
        for k in range(PICKED):
            out[:, s] = mix(out[:, s] * np.uint64(0x9E3779B97F4A7C15) + picked[:, k])
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The share of labelled shingles in the longest common chain within the band that ``least`` allows."""
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not len(a):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = int((1 - least) * max(len(a), len(b))) + SHINGLE
    near = np.abs(i - j) <= band
    chain = j[near][np.argsort(i[near])]
    shared = len(chain)
    if shared and (np.diff(chain) < 0).any():
        ends: list[int] = []
        for x in chain.tolist():
            at = bisect_left(ends, x)
            ends[at: at + 1] = [x]
        shared = len(ends)
    return shared / (len(a) + len(b) - shared)


def shingles_of(texts: pa.Array) -> list[np.ndarray]:
    """The labelled shingles of each text."""
    out = []
    for _, some in slices(texts):
        shingles, counts = labelled_shingles(Words(some, WHITE_SPACE))
        out.extend(np.split(shingles, np.cumsum(counts)[:-1]))
    return out


def missing_links(shingles: list[np.ndarray], root: np.ndarray, part: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect all near copies among some documents, given the roots that earlier links lead to.

    Documents of different parts are compared, or all if there is one part. Shingles are counted in 256 bins; the
    counts of two texts differ by no more than the texts do, so pairs whose counts are too far apart have no link.
    """
    root, size = root.copy(), np.array([len(s) for s in shingles])
    bins = np.stack([np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=256) for s in shingles]).astype(np.int32)
    across, links = (part != part[0]).any(), []
    for i in range(len(shingles)):
        other = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
        if across:
            other = other[part[other] != part[i]]
        other = other[np.minimum(size[other], size[i]) >= least * np.maximum(size[other], size[i])]
        apart = np.abs(bins[other] - bins[i]).sum(1)
        for j in other[apart <= (1 - least) / (1 + least) * (size[other] + size[i]) + 1e-6].tolist():
            if root[j] != root[i] and aligned_similarity(shingles[i], shingles[j], least) >= least:
                root[root == root[j]] = root[i]
                links.append((i, j))
    return links


def near_copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per row of ``documents``: its key, ``group_id`` (the least key of its group) and ``kept`` (it has that key, or none)."""
    spark = documents.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias("_key"), F.xxhash64(body).alias("_h1"), F.xxhash64(F.lit(1), body).alias("_h2"), body.alias("_text"))

    @F.arrow_udf("array<bigint>")
    def sketches(texts: pa.Array) -> pa.Array:
        out = []
        for _, some in slices(texts):
            shingles, counts = labelled_shingles(Words(some, WHITE_SPACE))
            out.append(lists(order_sketches(shingles, counts).view(np.int64).ravel(), np.where(counts > 0, SKETCHES, 0), pa.int64()))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    path = fresh_dir(spark, "sketches")
    (rows.withColumn("sketches", sketches("_text")).groupBy("_h1", "_h2").agg(F.min("_key").alias("id"), F.first("sketches").alias("sketches"), F.first(F.octet_length("_text")).alias("bytes"))
     .write.parquet(path))
    classes = spark.read.parquet(path)

    agreed = classes.filter("id is not null").select("id", F.explode("sketches").alias("sketch"))
    leaders = [F.min(F.struct(F.xxhash64(F.lit(i), "id"), "id"))["id"] for i in range(LEADERS)]
    groups = agreed.groupBy("sketch").agg(F.count(F.lit(1)).alias("n"), F.array(*leaders).alias("leaders")).filter("n > 1")
    pairs = (agreed.join(groups, "sketch").select("id", F.explode(F.array_distinct("leaders")).alias("leader")).filter("id != leader")
             .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())
    path = fresh_dir(spark, "pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([aligned_similarity(a, b, similarity) for a, b in zip(shingles_of(left), shingles_of(right))], pa.float64())

    named = pairs.select(F.col("a").alias("_key")).union(pairs.select("b")).distinct()
    path = fresh_dir(spark, "paired-texts")
    rows.join(named, "_key", "left_semi").select(F.col("_key").alias("id"), "_text").dropDuplicates(["id"]).write.parquet(path)
    texts = spark.read.parquet(path)
    links = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
             .select("a", "b", compare("text_a", "text_b").alias("similarity")).filter(F.col("similarity") >= similarity))
    found = connected_components(links, "a", "b")
    path = fresh_dir(spark, "missing-links")
    _links_in_tiles(classes, found, texts, similarity, documents.schema[key].dataType.simpleString()).write.parquet(path)
    found = connected_components(found.toDF("a", "b").union(spark.read.parquet(path)), "a", "b")
    named = (classes.select("_h1", "_h2", "id").join(found, classes["id"] == found["node"], "left")
             .select("_h1", "_h2", F.coalesce("component", "id").alias("group_id")))
    return (rows.select("_key", "_h1", "_h2").join(named, ["_h1", "_h2"])
            .select(F.col("_key").alias(key), "group_id", F.coalesce(F.col("_key") == F.col("group_id"), F.lit(True)).alias("kept")))


def _links_in_tiles(classes: DataFrame, found: DataFrame, texts: DataFrame, similarity: float, kind: str) -> DataFrame:
    """Links between documents that agree in a sketch and aren't in one component of ``found``."""
    placed = (classes.filter("id is not null").join(found, F.col("id") == F.col("node"), "left")
              .select("id", F.coalesce("component", "id").alias("root"), "bytes", F.explode("sketches").alias("sketch")))
    members = [F.bit_xor(F.xxhash64(F.lit(i), "id")).alias(f"_m{i}") for i in range(2)]
    # two members were compared as leaders; sketches with the same members need one comparison
    unsettled = (placed.groupBy("sketch").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"), F.min("root").alias("low"), F.max("root").alias("high"), *members)
                 .filter("n > 2 and low != high").groupBy("n", "bytes", "_m0", "_m1").agg(F.min("sketch").alias("sketch"))
                 .select("sketch", F.ceil(F.greatest(F.col("n") / TILE, F.col("bytes") / TILE_BYTES)).alias("parts")))
    dealt = (placed.drop("bytes").join(unsettled, "sketch").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("sketch", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"), "part", "id", "root"))

    def compare(tile: pa.Table) -> pa.Table:
        root = tile["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        links = missing_links(shingles_of(tile["_text"].combine_chunks()), root, tile["part"].to_numpy(), similarity)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": tile["id"].take(pa.array(a)), "b": tile["id"].take(pa.array(b))})

    return dealt.join(texts, "id").groupBy("sketch", "row", "column").applyInArrow(compare, f"a {kind}, b {kind}")
