"""River measures as features of the oxygen level: repair, transforms, interactions, and out-of-fold predictions.

Columns are found in the data, so further measures pass through. Every statistic of a column comes from one aggregation of
the whole table and travels as a literal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions.numeric import col
from scoutkit.operators.linear import collect_models, fit_from_moments, moment_rows, score_rows
from scoutkit.operators.resampling import kfold
from scoutkit.plans.water import KEY, TARGET, value_columns
from scoutkit.session import fresh_dir, ship_package
from scoutkit.sources.readers import read_water_samples, write_text_table

#: Values above this are keyed in with a misplaced decimal point.
LIMIT = 1000.0
#: Rows whose interactions are formed at once.
RUN = 1024


def water_features(samples: DataFrame, limit: float = LIMIT) -> DataFrame:
    """The samples with every measure c repaired and filled, ``c_sqrt``, and ``c_missing`` (1 where c was NULL).

    A value above ``limit`` becomes the column's greatest value up to it. Missing values become the mean of the repaired
    ones. A column without any value up to the limit stays NULL, as does the root of a negative value.
    """
    measures = value_columns(samples, include_target=False)
    fine = lambda c: F.when(col(c) <= limit, col(c))
    stats = samples.agg(*[f(fine(c)).alias(f"{c}__{name}") for c in measures for name, f in (("max", F.max), ("sum", F.sum), ("count", F.count))],
                        *[F.count(col(c)).alias(f"{c}__all") for c in measures]).first()
    repaired, roots, missing = [], [], []
    for c in measures:
        top, total, known, given = (stats[f"{c}__{name}"] for name in ("max", "sum", "count", "all"))
        mean = None if top is None else (total + (given - known) * top) / given
        value = F.when(col(c).isNull(), F.lit(mean)).when(col(c) > limit, F.lit(top)).otherwise(col(c)).cast("double")
        repaired.append(value.alias(c))
        roots.append(F.when(value >= 0, F.sqrt(value)).alias(f"{c}_sqrt"))
        missing.append(col(c).isNull().cast("int").alias(f"{c}_missing"))
    return samples.select(KEY, TARGET, *repaired, *roots, *missing)


def _interactions(x: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of all column pairs and both their ratios, NaN where they don't exist."""
    a, b = x[:, left], x[:, right]
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.concatenate([a * b, np.where(b == 0, np.nan, a / b), np.where(a == 0, np.nan, b / a)], axis=1)


def interaction_correlations(samples: DataFrame, measures: list[str], target: str = TARGET) -> DataFrame:
    """Pearson correlation with ``target`` of every product (left before right) and ratio (both ways) of two measures.

    ``samples`` counts the rows in which the result and the target exist. The correlation is NULL for fewer than two of
    them, or when either side is constant. Each task passes on one row of centred sums per interaction.
    """
    ship_package(samples.sparkSession)
    left, right = np.triu_indices(len(measures), 1)
    names = [("product", measures[a], measures[b]) for a, b in zip(left, right)]
    names += [("ratio", measures[a], measures[b]) for a, b in zip(left, right)] + [("ratio", measures[b], measures[a]) for a, b in zip(left, right)]
    if not names:
        return samples.sparkSession.createDataFrame([], "left string, operation string, right string, samples bigint, correlation double")

    def sums(batches):
        n, means, squares = np.zeros(len(names)), np.zeros((2, len(names))), np.zeros((3, len(names)))
        low, high = np.full((2, len(names)), np.inf), np.full((2, len(names)), -np.inf)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns], axis=1)
            for i in range(0, len(rows), RUN):
                z, t = _interactions(rows[i: i + RUN, :-1], left, right), rows[i: i + RUN, -1:]
                known = ~np.isnan(z) & ~np.isnan(t)
                more = known.sum(0)
                z, t = np.where(known, z, 0), np.where(known, t, 0)
                mean = np.stack([z.sum(0), t.sum(0)]) / np.maximum(more, 1)
                low = np.minimum(low, [np.where(known, v, np.inf).min(0) for v in (z, t)])
                high = np.maximum(high, [np.where(known, v, -np.inf).max(0) for v in (z, t)])
                dz, dt = np.where(known, z - mean[0], 0), np.where(known, t - mean[1], 0)
                off, both = mean - means, n + more
                share = n * more / np.maximum(both, 1)
                squares += np.stack([(dz * dz).sum(0), (dt * dt).sum(0), (dz * dt).sum(0)]) + share * np.stack([off[0] ** 2, off[1] ** 2, off[0] * off[1]])
                means += off * more / np.maximum(both, 1)
                n = both
        some = np.flatnonzero(n)
        columns = [some.astype(np.int32), n[some], *means[:, some], *squares[:, some], *low[:, some], *high[:, some]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], fields)

    fields = ["at", "n", "z", "t", "zz", "tt", "zt", "z_low", "t_low", "z_high", "t_high"]
    parts = (samples.select(*[col(c).cast("double") for c in measures], col(target).cast("double"))
             .mapInArrow(sums, "at int, " + ", ".join(f"{f} double" for f in fields[1:])))
    # one row per task and interaction: their means meet as weighted values around the overall mean
    every = parts.groupBy("at").agg(F.collect_list(F.struct(*fields[1:])).alias("parts"))
    add = lambda f: F.aggregate("parts", F.lit(0.0), lambda total, p: total + f(p))
    n = add(lambda p: p["n"])
    mean = every.select("at", "parts", n.alias("n"), (add(lambda p: p["n"] * p["z"]) / n).alias("mz"), (add(lambda p: p["n"] * p["t"]) / n).alias("mt"))
    total = mean.select(
        "at", "n", add(lambda p: p["zz"] + p["n"] * (p["z"] - F.col("mz")) ** 2).alias("zz"), add(lambda p: p["tt"] + p["n"] * (p["t"] - F.col("mt")) ** 2).alias("tt"),
        add(lambda p: p["zt"] + p["n"] * (p["z"] - F.col("mz")) * (p["t"] - F.col("mt"))).alias("zt"),
        *[((F.array_max(F.col(f"parts.{c}_high")) > F.array_min(F.col(f"parts.{c}_low")))).alias(f"{c}_varies") for c in "zt"])
    listed = samples.sparkSession.createDataFrame([(i, *name) for i, name in enumerate(names)], "at int, operation string, left string, right string")
    correlation = F.when(F.col("z_varies") & F.col("t_varies"), F.try_divide(F.col("zt"), F.sqrt("zz") * F.sqrt("tt")))
    return listed.join(total, "at", "left").select("left", "operation", "right", F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("samples"),
                                                   correlation.alias("correlation"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def interaction_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each interaction of two repaired and filled measures follows the oxygen level."""
    samples = read_water_samples(spark, data_dir)
    return interaction_correlations(water_features(samples), value_columns(samples, include_target=False))


def oxygen_predictions_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0, alpha: float = 1.0,
                           out_dir: str | None = None) -> DataFrame:
    """Predict every sample's oxygen level by ridge regression on the other folds' samples, and write (id, target).

    Features are the roots of the repaired measures and the marks of missing ones. Rows with a NULL feature are in no fit and get NULL.
    """
    samples = read_water_samples(spark, data_dir)
    measures = value_columns(samples, include_target=False)
    features = [f"{c}_{kind}" for kind in ("sqrt", "missing") for c in measures]
    rows = kfold(water_features(samples), k, seed, group=KEY).select(KEY, "fold", TARGET, *[col(f) for f in features]).persist()
    models = collect_models(fit_from_moments(moment_rows(rows, features, TARGET, "fold"), len(features), alpha, complement=True))
    path = fresh_dir(spark, "oxygen_scores")
    score_rows(rows, features, models, block_col="fold", keep=[KEY, "fold"], outputs=("margin",)).write.parquet(path)
    rows.unpersist()
    scored = spark.read.parquet(path).select(KEY, "fold", F.col("margin").alias("prediction"))
    write_text_table(scored.select(KEY, F.col("prediction").alias(TARGET)), out_dir or fresh_dir(spark, "oxygen_predictions"), sort_by=[KEY])
    return scored
