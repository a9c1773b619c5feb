"""Linear margin models and bootstrap vote ensembles over matchup features.

The margin model is least squares of ``ScoreDiff`` on the matchup features. An
ensemble is R bootstrap replicates of it; a row's win probability is the share
of replicates predicting a positive margin. All replicates (and all folds or
backtest years) are fitted from one pass over the training rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions import boxscore
from scoutkit.functions.numeric import binary_log_loss_term, clip, col
from scoutkit.operators.aggregate import group_mean_std
from scoutkit.operators.boosting import boosted_votes
from scoutkit.operators.forest import SHARED_BYTES
from scoutkit.operators.linear import (collect_models, fit_from_moments, moment_rows, out_of_bag_sums,
                                       score_rows)
from scoutkit.operators.reshape import mirror_pairs, stack_sides
from scoutkit.operators.resampling import bootstrap_weights, kfold, seeded_permutation
from scoutkit.plans import matchups as mu
from scoutkit.plans.games import curated_games
from scoutkit.session import fresh_dir
from scoutkit.sources.readers import read_matchup_requests, read_seeds, read_text_table, write_text_table
from scoutkit.sources.schemas import SIDE_COUNTS

FEATURES = mu.FEATURES
TARGET = "ScoreDiff"
VALIDATION_CLIP = (0.02, 0.98)
SUBMISSION_CLIP = (0.025, 0.975)


def complete_rows(pairs: DataFrame) -> DataFrame:
    """Training rows usable by the fit: no NULL feature or target."""
    cond = col(TARGET).isNotNull()
    for f in FEATURES:
        cond = cond & col(f).isNotNull()
    return pairs.filter(cond)


def _rate(pairs: DataFrame, n_size: int | None) -> float:
    """Draws per row, so that a replicate draws ``n_size`` of these rows on average."""
    if n_size is None:
        return 1.0
    n = pairs.count()
    return float(n_size) / n if n else 1.0


def fit_ensemble(pairs: DataFrame, replicates: int, seed: int, lam: float | dict = 1.0,
                 block_col: str | None = None, complement: bool = False, alpha: float = 0.0) -> DataFrame:
    moments = moment_rows(pairs, FEATURES, TARGET, block_col, replicates, seed, lam)
    return fit_from_moments(moments, len(FEATURES), alpha, complement)


def log_loss_by(scored: DataFrame, group: str, prob: str = "vote", lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    """n_rows and mean clipped binary log loss per group, truth y = (ScoreDiff > 0).

    Rows without a probability (a feature was NULL) count in neither.
    """
    y = (F.col(TARGET) > 0).cast("double")
    p = clip(F.col(prob), lo, hi)
    loss = F.when(F.col(prob).isNotNull(), binary_log_loss_term(y, p))
    return scored.groupBy(col(group)).agg(F.count(loss).alias("n_rows"), F.avg(loss).alias("log_loss"))


def _inputs(spark: SparkSession, data_dir: str):
    return curated_games(spark, data_dir), read_seeds(spark, data_dir)


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def margin_linear_regression_job(spark: SparkSession, data_dir: str, alpha: float = 0.0) -> DataFrame:
    """Least squares (ridge with ``alpha``) of margin on all features; fitted margin per training row."""
    games, seeds = _inputs(spark, data_dir)
    pairs = mu.training_pairs(games, seeds).persist()
    models = collect_models(fit_ensemble(pairs, 0, 0, alpha=alpha))
    scored = score_rows(pairs, FEATURES, models, keep=["game_id", "side"], outputs=("margin",))
    return scored.select("game_id", "side", F.col("margin").alias("prediction"))


def bootstrap_weights_job(spark: SparkSession, data_dir: str, seed: int = 0, replicates: int = 1000,
                          n_size: int | None = None) -> DataFrame:
    """Per replicate and training row, the number of times the row is drawn."""
    games, seeds = _inputs(spark, data_dir)
    pairs = mu.training_pairs(games, seeds)
    return bootstrap_weights(pairs, seed, replicates, _rate(pairs, n_size))


def kfold_assignment_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Shuffled k-fold assignment by game, both mirrored rows in one fold."""
    games, seeds = _inputs(spark, data_dir)
    return kfold(mu.training_pairs(games, seeds), k, seed).select("game_id", "side", "fold")


def shuffle_training_rows_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Seeded permutation of the training rows."""
    games, seeds = _inputs(spark, data_dir)
    pairs = mu.training_pairs(games, seeds)
    return seeded_permutation(pairs, seed, ["game_id", "side"]).select("game_id", "side", "position")


def bootstrap_ensemble_job(spark: SparkSession, data_dir: str, seed: int = 0, replicates: int = 1000,
                           n_size: int | None = None, alpha: float = 0.0) -> DataFrame:
    """One least-squares model (ridge with ``alpha``) per bootstrap replicate, scored on its out-of-bag games."""
    games, seeds = _inputs(spark, data_dir)
    pairs = complete_rows(mu.training_pairs(games, seeds)).persist()
    lam = _rate(pairs, n_size)
    models = collect_models(fit_ensemble(pairs, replicates, seed, lam, alpha=alpha))
    sums = out_of_bag_sums(pairs, FEATURES, TARGET, models, replicates, seed, lam, lo=VALIDATION_CLIP[0],
                           hi=VALIDATION_CLIP[1])
    tot = sums.groupBy("rep").agg(*[F.sum(c).alias(c) for c in ["n", "ll", "sse", "sy", "syy"]])
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return tot.select("rep", F.col("n").cast("bigint").alias("n_oob_rows"),
                      F.try_divide(F.col("ll"), F.col("n")).alias("oob_log_loss"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("oob_r2"))


def ensemble_cross_validation_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0,
                                  replicates: int = 1000, alpha: float = 0.0) -> DataFrame:
    """Per fold: fit R replicates (ridge with ``alpha``) on the other folds, vote on the fold, clipped log loss."""
    games, seeds = _inputs(spark, data_dir)
    rows = complete_rows(kfold(mu.training_pairs(games, seeds), k, seed)).persist()
    models = collect_models(fit_ensemble(rows, replicates, seed, block_col="fold", complement=True, alpha=alpha))
    scored = score_rows(rows, FEATURES, models, block_col="fold", keep=["fold", TARGET], outputs=("vote",))
    return log_loss_by(scored, "fold", "vote", *VALIDATION_CLIP)


def backtest_sets(games: DataFrame, seeds: DataFrame, years: list[int], trail: int = 5,
                  include_test_season: bool = False):
    """Training and test rows of every backtest year, keyed by ``year``.

    Year Y trains on games of seasons <= Y-1, with profiles from the trailing
    seasons of that history, and tests on the games of season Y with the same
    profiles (teams without one drop out). With ``include_test_season`` the
    profiles also take in season Y itself - the optimistic variant that sees the
    scored season's games. All years share one plan: games are fanned out to the
    years they serve and profiles are one aggregation keyed by (year, TeamID).
    """
    yrs = F.array(*[F.lit(y) for y in years])
    hist = games.select("*", F.explode(F.filter(yrs, lambda y: F.col("Season") <= y - 1)).alias("year"))
    last = 0 if include_test_season else 1
    seen = games.select("*", F.explode(F.filter(yrs, lambda y: F.col("Season") <= y - last)).alias("year"))
    latest = seen.groupBy("year").agg(F.max("Season").alias("_latest"))
    window = seen.join(latest, "year").filter(F.col("Season") >= F.col("_latest") - F.lit(trail)).drop("_latest")
    profiles = _profiles_by_year(window)
    train = _pairs_for(hist, seeds, profiles)
    test_games = games.filter(F.col("Season").isin(list(years))).withColumn("year", F.col("Season"))
    test = _pairs_for(test_games, seeds, profiles)
    return train, test


def _profiles_by_year(window: DataFrame) -> DataFrame:
    src = mu.with_side_metrics(window)
    stems = ["TeamID", "Score"] + SIDE_COUNTS + boxscore.DERIVED_METRICS
    rows = stack_sides(src, stems, ["game_id", "year"])
    return group_mean_std(rows, ["year", "TeamID"], mu.PROFILE_STATS, count_col=None)


def _pairs_for(games: DataFrame, seeds: DataFrame, profiles: DataFrame) -> DataFrame:
    base = games.select("year", "game_id", "Season", F.col("WTeamID").alias("Team1"), F.col("LTeamID").alias("Team2"),
                        (F.col("WScore") - F.col("LScore")).alias("ScoreDiff"))
    out = base
    for team_col, prefix in (("Team1", "p1_"), ("Team2", "p2_")):
        p = profiles.select("year", F.col("TeamID").alias(team_col),
                            *[col(f"{m}_mean").alias(f"{prefix}{m}") for m in mu.PROFILE_STATS])
        out = out.join(p, ["year", team_col], "inner")
    out = mu.attach_seeds(out, mu.seed_numbers(seeds), [("Team1", "s1"), ("Team2", "s2")])
    s1 = F.coalesce(F.col("s1"), F.lit(mu.UNSEEDED))
    s2 = F.coalesce(F.col("s2"), F.lit(mu.UNSEEDED))
    view = out.select("year", "game_id", "Team1", "Team2", "ScoreDiff",
                      (F.greatest(s1, s2) < mu.UNSEEDED).cast("int").alias("Seeded"),
                      (s1 - s2).alias("SeedDiff"), *mu.mean_diffs("p1_", "p2_"))
    return mirror_pairs(view, negate=["ScoreDiff", "SeedDiff"] + mu.MEAN_DIFFS, swap=[("Team1", "Team2")])


def backtest_votes(spark: SparkSession, data_dir: str, years, seed: int, replicates: int,
                   n_size: int | None, trail: int, keep: list[str], include_test_season: bool = False,
                   alpha: float = 0.0) -> DataFrame:
    """Vote share of every held-out game row, from the ensemble of its year.

    All years' replicates are fitted in one pass over the fanned-out history
    and applied to the held-out rows in one Arrow pass; ``keep`` names the
    columns of the test rows carried through.
    """
    games, seeds = _inputs(spark, data_dir)
    train, test = backtest_sets(games, seeds, list(years), trail, include_test_season)
    train = complete_rows(train).persist()
    lam: float | dict = 1.0
    if n_size is not None:
        # one count per backtest year: as many rows as years asked for
        counts = train.groupBy("year").count().collect()
        lam = {r["year"]: float(n_size) / r["count"] for r in counts}
    models = collect_models(fit_ensemble(train, replicates, seed, lam, block_col="year", alpha=alpha))
    return score_rows(test, FEATURES, models, block_col="year", keep=keep, outputs=("vote",))


def season_backtest_job(spark: SparkSession, data_dir: str, years=(2014, 2015, 2016, 2017), seed: int = 0,
                        replicates: int = 1000, n_size: int | None = None, trail: int = 5,
                        include_test_season: bool = False, alpha: float = 0.0) -> DataFrame:
    """Per held-out season: fit (ridge with ``alpha``) on earlier seasons only, vote on every game of the season."""
    scored = backtest_votes(spark, data_dir, years, seed, replicates, n_size, trail, keep=["year", TARGET],
                            include_test_season=include_test_season, alpha=alpha)
    return log_loss_by(scored, "year", "vote", *VALIDATION_CLIP)


def model_type_backtest_job(spark: SparkSession, data_dir: str, years=(2014, 2015, 2016, 2017), seed: int = 0,
                            replicates: int = 1000, alpha: float = 1.0, trees: int = 500, depth: int = 4,
                            rate: float = 0.01, trail: int = 5) -> DataFrame:
    """Log loss per held-out season of the bootstrap vote with linear, ridge (``alpha``) and boosted margin models.

    All three types vote from the same draws of the same training rows. ``best`` marks the type with the lowest log
    loss averaged over the years, ties to the first named.
    """
    games, seeds = _inputs(spark, data_dir)
    train, test = (complete_rows(part).persist() for part in backtest_sets(games, seeds, list(years), trail))
    moments = moment_rows(train, FEATURES, TARGET, "year", replicates, seed).persist()
    votes = {}
    for name, penalty in (("linear", 0.0), ("ridge", alpha)):
        models = collect_models(fit_from_moments(moments, len(FEATURES), penalty))
        votes[name] = score_rows(test, FEATURES, models, block_col="year", keep=["year", TARGET], outputs=("vote",))
    small = (train.count() + test.count()) * len(FEATURES) * 8 <= SHARED_BYTES
    vote = _boosted_votes if small else _boosted_votes_by_replicate
    votes["gbm"] = vote(spark, train, test, replicates, seed, trees, depth, rate)
    losses = reduce(DataFrame.union, [log_loss_by(scored, "year", "vote", *VALIDATION_CLIP).select(F.lit(name).alias("model_type"), "year", "n_rows", "log_loss")
                                      for name, scored in votes.items()])
    found = losses.toPandas()  # one row per type and year
    for table in (train, test, moments):
        table.unpersist()
    means = found.groupby("model_type", sort=False)["log_loss"].mean()
    best = None if means.isna().all() else means.idxmin()
    rows = [(t, int(y), int(n), None if np.isnan(loss) else float(loss), t == best) for t, y, n, loss in found.itertuples(index=False)]
    return spark.createDataFrame(rows, "model_type string, year int, n_rows bigint, log_loss double, best boolean")


def _boosted_votes(spark: SparkSession, train: DataFrame, test: DataFrame, replicates: int, seed: int, trees: int,
                   depth: int, rate: float) -> DataFrame:
    """Votes of boosted replicates on the held-out rows, with the rows of all years shared with every task."""
    columns = ["year", "game_id", "side", TARGET, *FEATURES]
    learn, ask = (dict(iter(part.select(*columns).toPandas().groupby("year"))) for part in (train, test))
    sets = {int(year): (rows[FEATURES].to_numpy(np.float64), rows[TARGET].to_numpy(np.float64),
                        [rows[k].to_numpy() for k in ("game_id", "side")], ask[year][FEATURES].to_numpy(np.float64))
            for year, rows in learn.items() if year in ask}
    truth = [(int(year), i, float(t)) for year, rows in ask.items() for i, t in enumerate(rows[TARGET])]
    votes = boosted_votes(spark, sets, replicates, seed, {}, trees, depth, rate)
    return (spark.createDataFrame(truth, f"year int, row int, {TARGET} double")
            .join(votes.withColumnRenamed("block", "year"), ["year", "row"], "left").select("year", TARGET, "vote"))


def _boosted_votes_by_replicate(spark: SparkSession, train: DataFrame, test: DataFrame, replicates: int, seed: int,
                                trees: int, depth: int, rate: float) -> DataFrame:
    """The same votes from one distributed fit after another, for training rows too many to share."""
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    drawn = bootstrap_weights(train.select("year", "game_id", "side"), seed, replicates, 1.0, ("year", "game_id", "side")).filter("weight > 0")
    scored = []
    for year in [r[0] for r in test.select("year").distinct().collect()]:
        learn, ask = (assemble.transform(part.filter(F.col("year") == year)) for part in (train, test))
        for rep in range(1, replicates + 1):
            rows = learn.join(drawn.filter(F.col("rep") == rep), ["year", "game_id", "side"])
            if not rows.isEmpty():
                model = GBTRegressor(labelCol=TARGET, weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=rate, seed=seed).fit(rows)
                scored.append(model.transform(ask).select("year", "game_id", "side", TARGET, (F.col("prediction") > 0).cast("int").alias("win")))
    return reduce(DataFrame.union, scored).groupBy("year", "game_id", "side", TARGET).agg(F.avg("win").alias("vote"))


def backtest_predictions_job(spark: SparkSession, data_dir: str, years=(2014, 2015, 2016, 2017), seed: int = 0,
                             replicates: int = 1000, n_size: int | None = None, trail: int = 5,
                             include_test_season: bool = False, alpha: float = 0.0) -> DataFrame:
    """Per backtest year and held-out game row (both mirrored sides): the truth and
    the vote share of the ensemble trained on earlier seasons, raw and clipped to
    the validation range. The rows a calibration plot or a per-game error table
    is built from; their mean clipped log loss per year is ``season_backtest``.
    """
    scored = backtest_votes(spark, data_dir, years, seed, replicates, n_size, trail,
                            keep=["year", "game_id", "side", "Team1", "Team2", TARGET],
                            include_test_season=include_test_season, alpha=alpha)
    return scored.select("year", "game_id", "side", "Team1", "Team2", TARGET,
                         (F.col(TARGET) > 0).cast("int").alias("win"), "vote",
                         clip(F.col("vote"), *VALIDATION_CLIP).alias("Pred"))


def _final_scores(spark: SparkSession, data_dir: str, seed: int, replicates: int, output: str) -> DataFrame:
    games, seeds = _inputs(spark, data_dir)
    profiles = mu.team_profiles(games).persist()
    pairs = complete_rows(mu.training_pairs(games, seeds, profiles=profiles))
    models = collect_models(fit_ensemble(pairs, replicates, seed))
    feats = mu.matchup_features(read_matchup_requests(spark, data_dir), seeds, profiles)
    return score_rows(feats, FEATURES, models, keep=["ID"], outputs=(output,))


def write_submission(spark: SparkSession, preds: DataFrame, requests: DataFrame, name: str,
                     out_dir: str | None = None) -> DataFrame:
    """Write (ID, Pred) as headed text in ID order and the unscored request IDs beside it.

    Scores are stored once, before sorting and the search for unscored IDs read them. Returns the submission as
    read back from storage.
    """
    out_dir = out_dir or fresh_dir(spark, name)
    stored = fresh_dir(spark, f"{name}_scores")
    preds.select("ID", "Pred").write.parquet(stored)
    sub = spark.read.parquet(stored)
    write_text_table(sub, f"{out_dir}/submission", sort_by=["ID"])
    rejected = requests.select("ID").dropDuplicates(["ID"]).join(sub.select("ID"), "ID", "left_anti")
    write_text_table(rejected, f"{out_dir}/rejected", sort_by=["ID"])
    return read_text_table(spark, f"{out_dir}/submission", sub.schema)


def ensemble_predictions_job(spark: SparkSession, data_dir: str, seed: int = 0, replicates: int = 1000,
                             out_dir: str | None = None) -> DataFrame:
    """Final vote ensemble on all games; clipped vote share per requested matchup, written."""
    scored = _final_scores(spark, data_dir, seed, replicates, "vote")
    preds = scored.select("ID", clip(F.col("vote"), *SUBMISSION_CLIP).alias("Pred"))
    return write_submission(spark, preds, read_matchup_requests(spark, data_dir), "ensemble_predictions", out_dir)


def ensemble_mean_predictions_job(spark: SparkSession, data_dir: str, seed: int = 0, replicates: int = 1000,
                                  out_dir: str | None = None) -> DataFrame:
    """Mean replicate margin, clipped like a probability, per requested matchup, written."""
    scored = _final_scores(spark, data_dir, seed, replicates, "mean_margin")
    preds = scored.select("ID", clip(F.col("mean_margin"), *SUBMISSION_CLIP).alias("Pred"))
    return write_submission(spark, preds, read_matchup_requests(spark, data_dir), "ensemble_mean_predictions",
                            out_dir)
