"""Seed-only baseline, stand-in scorers and score tables.

The baseline is a straight line from seed difference to winning margin over
seeded tournament games; its scaled, clipped predictions form a submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions.numeric import clip
from scoutkit.operators.metrics import log_loss, r_squared
from scoutkit.plans import matchups as mu
from scoutkit.plans.ensembles import write_submission
from scoutkit.plans.games import curated_games
from scoutkit.sources.readers import read_matchup_requests, read_seeds

BASELINE_CLIP = (0.05, 0.95)


def seeded_tourney_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner's view of tournament games where both teams are seeded that season:
    x = winner seed - loser seed, y = winning margin."""
    games = curated_games(spark, data_dir, feeds=("tourney",))
    seeded = mu.attach_seeds(games, mu.seed_numbers(read_seeds(spark, data_dir)),
                             [("WTeamID", "ws"), ("LTeamID", "ls")], how="inner")
    return seeded.select("game_id", "Season", "WTeamID", "LTeamID", "ws", "ls",
                         (F.col("ws") - F.col("ls")).alias("x"), (F.col("WScore") - F.col("LScore")).alias("y"))


def line_fit(rows: DataFrame) -> DataFrame:
    """Ordinary least squares of y on x as one aggregation: slope, intercept, n_games."""
    return rows.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                    F.count(F.lit(1)).alias("n_games"))


def seed_margin_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and intercept of margin on seed difference over seeded tournament games."""
    return line_fit(seeded_tourney_rows(spark, data_dir))


def seed_margin_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed line's margin beside the true margin of every game it was fitted on.

    Where all games share one seed difference, the line is flat at their mean margin.
    """
    rows = seeded_tourney_rows(spark, data_dir)
    # the fitted line is two numbers: fetch them once and use them as literals
    fit = rows.agg(F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
                   F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept")).first()
    prediction = F.lit(fit["intercept"]).cast("double") + F.lit(fit["slope"]) * F.col("x")
    return rows.select("game_id", F.col("x").cast("int").alias("SeedDiff"), F.col("y").cast("int").alias("ScoreDiff"),
                       prediction.alias("prediction"))


def fit_diagnostics_job(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Two-way counts of seed difference against winning margin in bins of ``width``."""
    rows = seeded_tourney_rows(spark, data_dir)
    return (rows.groupBy(F.col("x").cast("int").alias("SeedDiff"),
                         (F.lit(width) * F.floor(F.col("y") / F.lit(float(width)))).cast("int").alias("margin_bin"))
                .agg(F.count(F.lit(1)).alias("games")))


def seed_baseline_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score requested matchups with the seed line, divide by the largest score, clip, write."""
    # the fitted line is two numbers: fetch them once and use them as literals
    fit = line_fit(seeded_tourney_rows(spark, data_dir)).first()
    slope, intercept = F.lit(fit["slope"]), F.lit(fit["intercept"])
    requests = read_matchup_requests(spark, data_dir)
    req = mu.valid_requests(requests)
    scored = mu.attach_seeds(req, mu.seed_numbers(read_seeds(spark, data_dir)),
                             [("Team1", "s1"), ("Team2", "s2")], how="inner")
    scored = scored.select("ID", (intercept + slope * (F.col("s1") - F.col("s2"))).alias("raw"))
    top = scored.select(F.max("raw")).scalar()
    preds = scored.select("ID", clip(F.try_divide(F.col("raw"), top), *BASELINE_CLIP).alias("Pred"))
    return write_submission(spark, preds, requests, "seed_baseline", out_dir)


def game_log_loss_job(spark: SparkSession, data_dir: str, lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    """Per fold (Season mod 5), clipped log loss of a seed-gap stand-in probability."""
    rows = seeded_tourney_rows(spark, data_dir)
    low_won = F.col("WTeamID") < F.col("LTeamID")
    seed1 = F.when(low_won, F.col("ws")).otherwise(F.col("ls"))
    seed2 = F.when(low_won, F.col("ls")).otherwise(F.col("ws"))
    preds = rows.select(F.pmod(F.col("Season"), F.lit(5)).alias("fold"), low_won.cast("int").alias("y"),
                        (F.lit(0.5) + F.lit(0.03) * (seed2 - seed1)).alias("p"))
    return log_loss(preds, "y", "p", "fold", lo, hi)


def margin_r_squared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, R^2 of the margin against a field-goal stand-in prediction."""
    games = curated_games(spark, data_dir)
    xy = games.filter(F.col("WFGM").isNotNull() & F.col("LFGM").isNotNull()).select(
        "Season", (F.col("WScore") - F.col("LScore")).alias("y"), (F.lit(2) * (F.col("WFGM") - F.col("LFGM"))).alias("x"))
    return r_squared(xy, "y", "x", "Season", count_name="n_games")
