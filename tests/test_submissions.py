"""Every written submission: its clip range, what it can't score, and matchups asked for from both sides."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutkit.plans import baselines, ensembles
from scoutkit.plans.games import curated_games
from scoutkit.sources.readers import read_seeds

SCHEMA = "ID string, Pred double"


@pytest.fixture(scope="module")
def asked(spark, tmp_path_factory):
    """The tables with requests made up for these tests: known matchups from both sides, repeats, unknown teams, bad IDs."""
    source, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), tmp_path_factory.mktemp("requests")
    for name in os.listdir(source):
        if name != "matchup_requests.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    recent = curated_games(spark, source).filter("Season >= 2019 or (source = 'tourney' and Season >= 2010)")
    both_seeded = seeded(recent, read_seeds(spark, source))
    games = both_seeded.select("source", "Season", "WTeamID", "LTeamID").collect()
    ids = [f"{g['Season']}_{a}_{b}" for g in games for a, b in ((g["WTeamID"], g["LTeamID"]), (g["LTeamID"], g["WTeamID"]))]
    bad = ["2022_1_2", "2022-1101-1102", "2022_1101", "", "x_1_2"]
    spark.createDataFrame([(i, 0.5) for i in [*ids, ids[0], *bad]], SCHEMA).write.parquet(str(folder / "matchup_requests.parquet"))
    return str(folder), {f"{g['Season']}_{g['WTeamID']}_{g['LTeamID']}": g["source"] for g in games}, bad


def seeded(games, seeds):
    for team in ("WTeamID", "LTeamID"):
        games = games.join(seeds.select("Season", F.col("TeamID").alias(team)).distinct(), ["Season", team], "left_semi")
    return games


def mirrored(name):
    season, one, other = name.split("_")
    return f"{season}_{other}_{one}"


@pytest.mark.parametrize("job,options,low,high,unfair", [
    (baselines.seed_baseline_job, {}, 0.05, 0.95, None),
    (ensembles.ensemble_predictions_job, {"replicates": 50}, 0.025, 0.975, 0.15),
    (ensembles.ensemble_mean_predictions_job, {"replicates": 50}, 0.025, 0.975, None)])
def test_submissions(spark, asked, job, options, low, high, unfair, tmp_path):
    folder, won, bad = asked
    found = {r["ID"]: r["Pred"] for r in job(spark, folder, out_dir=str(tmp_path / "out"), **options).collect()}
    rejected = {r[0] or "" for r in spark.read.option("header", True).csv(str(tmp_path / "out" / "rejected")).collect()}
    assert set(bad) - {"2022_1_2"} <= rejected and not rejected & set(found)
    assert set(won) <= set(found) | rejected and found.get("2022_1_2") is None
    scored = {k: v for k, v in found.items() if v is not None}
    assert scored and all(low <= p <= high for p in scored.values())
    if unfair is not None:  # a vote's replicates draw both sides of a game apart, so they only nearly agree
        assert np.mean([abs(p + scored[mirrored(k)] - 1) for k, p in scored.items()]) < unfair
    # known games, seen from the winner, of the kind that each model learns from
    tourney = high == 0.95
    wins = np.array([scored[k] for k, source in won.items() if k in scored and (source == "tourney") == tourney])
    if tourney:
        assert -np.log(wins).mean() < math.log(2)
    else:  # a vote is too sure of itself for a good log loss, but it names more winners; so do positive margins
        assert (wins > (low if job is ensembles.ensemble_mean_predictions_job else 0.5)).mean() > 0.55


def test_scores_are_computed_once(spark, tmp_path):
    counter = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(x):
        counter.add(1)
        return float(x)

    preds = spark.range(50).select(F.col("id").cast("string").alias("ID"), score("id").alias("Pred"))
    requests = spark.range(60).select(F.col("id").cast("string").alias("ID"))
    assert ensembles.write_submission(spark, preds, requests, "counted", str(tmp_path / "out")).count() == 50
    assert counter.value == 50
    assert spark.read.option("header", True).csv(str(tmp_path / "out" / "rejected")).count() == 10
