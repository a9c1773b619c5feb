"""Resampling laws, linear fits against NumPy, and classifier laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from scoutkit.operators.resampling import bootstrap_weights, kfold, repeated_stratified_kfold, seeded_permutation
from scoutkit.plans import ensembles, matchups, sensors
from scoutkit.plans.games import curated_games
from scoutkit.sources.readers import read_seeds


@pytest.fixture(scope="module")
def pairs(spark, sf001):
    p = ensembles.complete_rows(matchups.training_pairs(curated_games(spark, sf001), read_seeds(spark, sf001)))
    return p.persist()


def _design(pdf):
    x = pdf[ensembles.FEATURES].to_numpy(dtype=float)
    return np.column_stack([np.ones(len(x)), x]), pdf["ScoreDiff"].to_numpy(dtype=float)


def test_bootstrap_weight_laws(spark, pairs):
    w = bootstrap_weights(pairs, 3, 50)
    stats = w.groupBy("rep").agg(F.avg((F.col("weight") == 0).cast("double")).alias("z"),
                                 F.avg("weight").alias("m")).toPandas()
    assert abs(stats["z"].mean() - math.exp(-1)) < 0.01
    assert abs(stats["m"].mean() - 1.0) < 0.01
    again = bootstrap_weights(pairs.repartition(7), 3, 50)
    assert w.exceptAll(again).count() == 0


def test_out_of_bag_share_is_about_exp_minus_two(spark, sf001):
    out = ensembles.bootstrap_ensemble_job(spark, sf001, replicates=40).toPandas()
    n_rows = ensembles.complete_rows(matchups.training_pairs_job(spark, sf001)).count()
    share = out["n_oob_rows"].mean() / n_rows
    assert abs(share - math.exp(-2)) < 0.02
    assert (out["oob_r2"] <= 1).all()


def test_kfold_keeps_games_together_and_balanced(spark, pairs):
    folds = kfold(pairs, 5, 1)
    per_game = folds.groupBy("game_id").agg(F.count_distinct("fold").alias("k"))
    assert per_game.filter("k > 1").count() == 0
    sizes = folds.groupBy("fold").agg(F.count_distinct("game_id").alias("g")).toPandas()
    n = pairs.select("game_id").distinct().count()
    assert (abs(sizes["g"] - n / 5) <= 0.01 * n + 5).all()


def test_repeated_stratified_folds(spark):
    labels = spark.createDataFrame([(i, ["a", "b", "c"][i % 3] if i % 7 else "a") for i in range(200)],
                                   "series_id long, surface string")
    out = repeated_stratified_kfold(labels, "surface", 10, 3, 5).toPandas()
    assert len(out) == 600
    for _, grp in out.groupby(["repeat", "surface"]):
        counts = grp.groupby("fold").size().reindex(range(10), fill_value=0)
        assert counts.max() - counts.min() <= 1
    a = out[out["repeat"] == 1].set_index("series_id")["fold"]
    b = out[out["repeat"] == 2].set_index("series_id")["fold"]
    assert (a != b.loc[a.index]).any()


def test_permutation_is_layout_independent(spark, pairs):
    p1 = seeded_permutation(pairs, 9, ["game_id", "side"]).select("game_id", "side", "position")
    p2 = seeded_permutation(pairs.repartition(5), 9, ["game_id", "side"]).select("game_id", "side", "position")
    n = pairs.count()
    assert sorted(r[0] for r in p1.select("position").collect()) == list(range(n))
    assert p1.exceptAll(p2).count() == 0


def test_vote_cross_validation_in_range(spark, sf001):
    out = ensembles.ensemble_cross_validation_job(spark, sf001, replicates=30).toPandas()
    assert len(out) == 5
    assert ((out["log_loss"] >= 0.0202) & (out["log_loss"] <= 3.912)).all()


def test_sensor_summary_skips_nothing(spark, sf001):
    summary = sensors.series_summary_job(spark, sf001)
    n = spark.read.parquet(f"{sf001}/sensor_readings.parquet").select("series_id").distinct().count()
    assert summary.count() == n


def test_small_bootstrap_draws_leave_unfitted_replicates_without_losses(spark, sf001):
    found = ensembles.bootstrap_ensemble_job(spark, sf001, replicates=20, n_size=1).collect()
    assert sorted(r["rep"] for r in found) == list(range(1, 21))
    assert any(r["oob_log_loss"] is None for r in found) and any(r["oob_log_loss"] is not None for r in found)


def test_a_strong_ridge_penalty_changes_the_votes(spark, sf001):
    plain, ridge = ({r["fold"]: r for r in ensembles.ensemble_cross_validation_job(spark, sf001, replicates=20, alpha=a).collect()}
                    for a in (0.0, 1e6))
    assert {f: r["n_rows"] for f, r in plain.items()} == {f: r["n_rows"] for f, r in ridge.items()}
    assert any(plain[f]["log_loss"] != ridge[f]["log_loss"] for f in plain)
