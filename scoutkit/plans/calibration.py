"""Win probabilities read off a curve of how often each predicted margin won in the past."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions.numeric import clip
from scoutkit.operators.linear import collect_models, score_rows
from scoutkit.plans import matchups as mu
from scoutkit.plans.ensembles import FEATURES, SUBMISSION_CLIP, TARGET, fit_ensemble, write_submission
from scoutkit.plans.games import curated_games
from scoutkit.sources.readers import read_matchup_requests, read_seeds

#: Decimals of a margin; margins that agree in them are one point of the curve.
DECIMALS = 6


def calibrate(past: DataFrame, asked: DataFrame, margin: str = "margin", won: str = "won") -> DataFrame:
    """Add ``chance`` to ``asked``: the share of wins at its margin, on the best curve through ``past`` that never falls.

    The curve has the least squared error of all that don't fall as the margin rises, is straight between margins seen and
    level beyond them. A NULL margin has a NULL chance. Past rows are summed per margin before the fit; without any,
    every chance is NULL.
    """
    point = F.round(F.col(margin), DECIMALS) + F.lit(0.0)
    points = past.filter(F.col(margin).isNotNull()).groupBy(point.alias("_at")).agg(F.avg(won).alias("_won"), F.count(F.lit(1)).cast("double").alias("_rows"))
    if points.isEmpty():
        return asked.withColumn("chance", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="_at", labelCol="_won", weightCol="_rows", predictionCol="chance").fit(points)
    known = asked.withColumn("_at", F.coalesce(point, F.lit(0.0)))
    return model.transform(known).withColumn("chance", F.when(F.col(margin).isNotNull(), F.col("chance"))).drop("_at")


def calibrated_predictions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The linear model's margin of every requested matchup as a calibrated win probability, clipped and written."""
    games, seeds, requests = curated_games(spark, data_dir), read_seeds(spark, data_dir), read_matchup_requests(spark, data_dir)
    profiles = mu.team_profiles(games).persist()
    pairs = mu.training_pairs(games, seeds, profiles=profiles).persist()
    model = collect_models(fit_ensemble(pairs, 0, 0))
    past = score_rows(pairs, FEATURES, model, keep=[TARGET], outputs=("margin",)).withColumn("won", (F.col(TARGET) > 0).cast("int"))
    asked = score_rows(mu.matchup_features(requests, seeds, profiles), FEATURES, model, keep=["ID"], outputs=("margin",))
    found = calibrate(past, asked).select("ID", clip(F.col("chance"), *SUBMISSION_CLIP).alias("Pred"))
    written = write_submission(spark, found, requests, "calibrated_predictions", out_dir)
    for table in (pairs, profiles):
        table.unpersist()
    return written
