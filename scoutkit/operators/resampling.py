"""Reproducible resampling: bootstrap draw counts, k-fold and stratified folds,
seeded permutations.

Randomness comes from hashing ``(seed, replicate, key)``, never from a random
stream, so results do not depend on partitioning, row order or retries of lost
tasks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutkit.session import ship_package

from scoutkit.functions.numeric import col

_GOLDEN = 0x9E3779B97F4A7C15
_MUL1 = 0xBF58476D1CE4E5B9
_MUL2 = 0x94D049BB133111EB

#: Draw counts that a task makes and hands on at a time.
DRAWS_AT_ONCE = 1 << 20


def _mix64(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = z ^ (z >> np.uint64(30))
        z = z * np.uint64(_MUL1)
        z = z ^ (z >> np.uint64(27))
        z = z * np.uint64(_MUL2)
        return z ^ (z >> np.uint64(31))


def uniform_draws(seed: int, reps: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Uniforms in [0, 1), shape (rows, reps), a pure function of (seed, rep, keys)."""
    with np.errstate(over="ignore"):
        base = _mix64(np.array([seed], dtype=np.int64).view(np.uint64) * np.uint64(_GOLDEN) + np.uint64(1))
        rk = _mix64(base ^ (np.asarray(reps, dtype=np.int64).view(np.uint64) * np.uint64(_MUL1)))
        gk = np.full(len(keys[0]), np.uint64(0x2545F4914F6CDD1D))
        for k in keys:
            gk = _mix64(gk ^ np.asarray(k, dtype=np.int64).view(np.uint64))
        z = _mix64(gk[:, None] ^ rk[None, :])
    return (z >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)


def poisson_thresholds(lam: float) -> np.ndarray:
    """Cumulative Poisson(lam) probabilities P(K <= k) until the tail is negligible."""
    out, term, total, k = [], math.exp(-lam), 0.0, 0
    while True:
        total += term
        out.append(total)
        k += 1
        term *= lam / k
        if 1.0 - total < 1e-17 or k > 1000:
            break
    return np.array(out)


def draw_counts(seed: int, reps: np.ndarray, keys: list[np.ndarray], lam: float = 1.0) -> np.ndarray:
    """Bootstrap draw counts (rows, reps): Poisson(lam) per row and replicate.

    With lam = n_size / n this is the Poisson bootstrap: each replicate holds
    n_size draws on average and a row is absent with probability exp(-lam).
    """
    u = uniform_draws(seed, reps, keys)
    return np.searchsorted(poisson_thresholds(lam), u, side="right").astype(np.int32)


def bootstrap_weights(df: DataFrame, seed: int = 0, replicates: int = 1000, lam: float = 1.0,
                      key_cols=("game_id", "side")) -> DataFrame:
    """One row per replicate 1..R and input row: ``rep``, the key columns, ``weight``.

    Generated in Arrow batches per partition from the row keys alone, so the
    same seed gives the same weights on any layout.
    """
    ship_package(df.sparkSession)
    import pyarrow as pa

    keys = list(key_cols)
    reps = np.arange(1, replicates + 1)
    rows = max(1, DRAWS_AT_ONCE // max(1, replicates))
    fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"rep int, {fields}, weight int"

    def gen(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                arrays = [part.column(k).to_numpy(zero_copy_only=False) for k in keys]
                w = draw_counts(seed, reps, arrays, lam)
                out = {"rep": pa.array(np.tile(reps.astype(np.int32), part.num_rows))}
                for k, a in zip(keys, arrays):
                    out[k] = pa.array(np.repeat(a, replicates))
                out["weight"] = pa.array(w.ravel())
                yield pa.RecordBatch.from_pydict(out)

    return df.select(*keys).mapInArrow(gen, schema)


# ---------------------------------------------------------------- folds and permutations

def hash_key(seed: int, *cols) -> F.Column:
    return F.xxhash64(F.lit(seed), *cols)


def kfold(df: DataFrame, k: int = 5, seed: int = 0, group: str = "game_id", fold_col: str = "fold") -> DataFrame:
    """Shuffled k folds of whole groups: groups in seeded hash order take folds
    0, 1, ..., k-1 in turn, so fold sizes (in groups) differ by at most one and
    every row of a group shares its fold. Depends only on the seed and the keys."""
    groups = df.select(col(group)).distinct()
    ranked = dense_positions(groups, [], hash_key(seed, col(group)), [group], pos_col="_pos")
    folds = ranked.select(col(group), F.pmod(F.col("_pos"), F.lit(k)).cast("int").alias(fold_col))
    return df.join(folds, group)


def dense_positions(df: DataFrame, partition_cols: list[str], order: F.Column, tiebreak: list[str],
                    buckets: int | None = None, pos_col: str = "position") -> DataFrame:
    """0-based position of each row within its partition under ``order`` (then
    ``tiebreak``), without sorting a partition in one task.

    ``order`` is a 64-bit hash. Its leading bits deal the rows into buckets, ranks
    are taken within (partition, bucket), and each bucket is offset by the sizes of
    the buckets before it - a table of partitions x buckets rows. A large class
    therefore spreads over many tasks instead of one, and since buckets follow the
    order of the hash, their number changes no position. By default there are at
    least four buckets per shuffle partition (at least 256), so bucket sizes shrink
    as the cluster grows.
    """
    if buckets is None:
        shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(256, 4 * shuffle)
    bits = max(1, (buckets - 1).bit_length())
    parts = list(partition_cols)
    if not parts:
        df = df.withColumn("_whole", F.lit(0))
        parts = ["_whole"]
    keyed = df.withColumn("_ord", order).withColumn("_bkt", F.shiftright("_ord", 64 - bits))
    in_bucket = Window.partitionBy(*[col(c) for c in parts], F.col("_bkt")).orderBy(
        F.col("_ord"), *[col(c) for c in tiebreak])
    ranked = keyed.withColumn("_r", F.row_number().over(in_bucket) - 1)
    sizes = keyed.groupBy(*[col(c) for c in parts], "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[col(c) for c in parts]).orderBy("_bkt") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ranked.join(offsets, [*parts, "_bkt"])
    out = out.withColumn(pos_col, (F.col("_off") + F.col("_r")).cast("bigint")).drop("_ord", "_bkt", "_r", "_off")
    return out.drop("_whole") if not partition_cols else out


def stratified_kfold(df: DataFrame, label: str, k: int = 5, seed: int = 0, group: str = "game_id",
                     tiebreak: list[str] | None = None, fold_col: str = "fold",
                     extra_partition: list[str] | None = None) -> DataFrame:
    """Per label, rows in seeded hash order take folds 0, 1, ..., k-1 in turn, so
    fold sizes of every label differ by at most one. Ordering by the hash of
    ``group`` keeps rows of one group at the same rank in every label."""
    parts = list(extra_partition or []) + [label]
    pos = dense_positions(df, parts, hash_key(seed, col(group)), tiebreak or [group], pos_col="_pos")
    return pos.withColumn(fold_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_pos")


def repeated_stratified_kfold(df: DataFrame, label: str, folds: int = 10, repeats: int = 3, seed: int = 0,
                              group: str = "series_id") -> DataFrame:
    """``repeats`` independent stratified fold assignments; repeat r uses seed + r."""
    rep = df.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    order = F.xxhash64(F.lit(seed), F.col("repeat"), col(group))
    pos = dense_positions(rep, ["repeat", label], order, [group], pos_col="_pos")
    return pos.withColumn("fold", F.pmod(F.col("_pos"), F.lit(folds)).cast("int")).drop("_pos")


def seeded_permutation(df: DataFrame, seed: int, key_cols: list[str], pos_col: str = "position") -> DataFrame:
    """A permutation 0..n-1 of the rows in seeded hash order, independent of layout."""
    return dense_positions(df, [], hash_key(seed, *[col(c) for c in key_cols]), key_cols, pos_col=pos_col)
