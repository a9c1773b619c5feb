"""Per-game backtest votes agree with a per-year NumPy fit and with the backtest's log loss."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutkit.plans import ensembles
from scoutkit.plans.games import curated_games
from scoutkit.sources.readers import read_seeds

YEARS = (2014, 2015, 2016, 2021)


@pytest.fixture(scope="module")
def single_fit_votes(spark, sf001):
    # replicates=0: each year's ensemble is one unweighted least-squares fit
    return ensembles.backtest_predictions_job(spark, sf001, years=YEARS, replicates=0).toPandas()


def test_votes_match_per_year_least_squares(spark, sf001, single_fit_votes):
    train, test = ensembles.backtest_sets(curated_games(spark, sf001), read_seeds(spark, sf001), list(YEARS))
    train = ensembles.complete_rows(train).toPandas()
    test = test.toPandas()
    got = single_fit_votes.set_index(["year", "game_id", "side"]).sort_index()
    assert len(got) == len(test)
    assert not got.index.duplicated().any()
    checked = 0
    for year, rows in train.groupby("year"):
        a = np.column_stack([np.ones(len(rows)), rows[ensembles.FEATURES].to_numpy(dtype=float)])
        beta = np.linalg.lstsq(a, rows["ScoreDiff"].to_numpy(dtype=float), rcond=None)[0]
        held = test[(test["year"] == year)].dropna(subset=ensembles.FEATURES)
        for _, r in held.iterrows():
            margin = beta[0] + float(np.dot(beta[1:], r[ensembles.FEATURES].to_numpy(dtype=float)))
            if abs(margin) < 1e-6:
                continue
            assert got.loc[(year, r["game_id"], r["side"]), "vote"] == (1.0 if margin > 0 else 0.0)
            checked += 1
    assert checked > 0


def test_pred_is_clipped_vote_and_win_is_truth(single_fit_votes):
    df = single_fit_votes.dropna(subset=["vote"])
    assert ((df["Pred"] >= 0.02) & (df["Pred"] <= 0.98)).all()
    assert (df["Pred"] == df["vote"].clip(0.02, 0.98)).all()
    assert (df["win"] == (df["ScoreDiff"] > 0).astype(int)).all()


def test_mean_clipped_log_loss_is_the_season_backtest(spark, sf001):
    votes = ensembles.backtest_predictions_job(spark, sf001, years=YEARS, replicates=40).toPandas()
    summary = {r["year"]: r for r in
               ensembles.season_backtest_job(spark, sf001, years=YEARS, replicates=40).collect()}
    for year, g in votes.groupby("year"):
        g = g.dropna(subset=["vote"])
        y, p = g["win"].to_numpy(dtype=float), g["Pred"].to_numpy(dtype=float)
        ll = float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))
        assert math.isclose(summary[year]["log_loss"], ll, rel_tol=1e-9)


def test_profiles_with_the_test_season_keep_its_new_teams(spark, sf001):
    games, seeds = curated_games(spark, sf001), read_seeds(spark, sf001)
    _, strict = ensembles.backtest_sets(games, seeds, list(YEARS))
    _, seen = ensembles.backtest_sets(games, seeds, list(YEARS), include_test_season=True)
    strict_keys = {(r["year"], r["game_id"]) for r in strict.select("year", "game_id").collect()}
    seen_keys = {(r["year"], r["game_id"]) for r in seen.select("year", "game_id").collect()}
    # every team playing in season Y has a profile once Y's games are included
    held = games.filter(F.col("Season").isin(list(YEARS))).select("Season", "game_id").collect()
    assert seen_keys == {(r["Season"], r["game_id"]) for r in held}
    assert strict_keys <= seen_keys
