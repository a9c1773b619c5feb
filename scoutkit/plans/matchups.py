"""Matchup features: box scores -> team profiles -> pairwise differences.

A team profile is the mean and sample deviation of a team's per-game counts and
derived metrics over a trailing window of seasons. Training rows compare the two
teams of a past game; scoring rows compare the two teams of a requested matchup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions import boxscore
from scoutkit.functions.labels import matchup_parts, seed_number, seed_play_in, seed_region
from scoutkit.functions.numeric import col
from scoutkit.operators.aggregate import group_mean_std, trailing_mean_std
from scoutkit.operators.reshape import mirror_pairs, stack_sides
from scoutkit.plans.games import curated_games
from scoutkit.sources.readers import read_box_scores, read_matchup_requests, read_seeds
from scoutkit.sources.schemas import SIDE_COUNTS

# Per-team statistics that are profiled: the score, the 13 counts and the 11 metrics.
PROFILE_STATS = ["Score"] + SIDE_COUNTS + boxscore.DERIVED_METRICS
MEAN_DIFFS = [f"{m}_meanDiff" for m in PROFILE_STATS]
# Model features of a matchup row, by name (never by position).
FEATURES = ["Seeded", "SeedDiff"] + MEAN_DIFFS
UNSEEDED = 20


# ---------------------------------------------------------------- games and seasons

def trailing_seasons(games: DataFrame, trail: int = 5) -> DataFrame:
    """Games with ``Season >= max(Season) - trail``; trail 5 keeps six seasons.

    The maximum is a scalar subquery planned into the same job, not a value
    collected to the driver.
    """
    latest = games.select(F.max("Season")).scalar()
    return games.filter(F.col("Season") >= latest - F.lit(trail))


def season_split(games: DataFrame, year: int) -> DataFrame:
    """Tag games ``history`` (Season <= year - 1) or ``holdout`` (Season = year); drop later ones."""
    role = F.when(F.col("Season") <= year - 1, F.lit("history")).when(F.col("Season") == year, F.lit("holdout"))
    return games.withColumn("role", role).filter(F.col("role").isNotNull())


# ---------------------------------------------------------------- per-side metrics

def with_side_metrics(games: DataFrame, as_written: bool = False) -> DataFrame:
    """Add ``Pos`` and, per side, ``W<metric>`` / ``L<metric>`` for the 11 metrics."""
    pos = boxscore.possessions()
    extra = [pos.alias("Pos")]
    for own, opp in (("W", "L"), ("L", "W")):
        for name, expr in boxscore.side_metrics(own, opp, F.col("Pos"), as_written).items():
            extra.append(expr.alias(own + name))
    with_pos = games.withColumn("Pos", pos)
    return with_pos.select("*", *extra[1:])


def team_game_rows(games: DataFrame, with_metrics: bool = True, as_written: bool = False) -> DataFrame:
    """Two rows per game, one per side, with side prefixes stripped.

    Columns: game_id, Season, side, TeamID, OppID, Score, the 13 counts and, with
    ``with_metrics``, Pos and the 11 metrics.
    """
    stems = ["TeamID", "Score"] + SIDE_COUNTS
    keep = ["game_id", "Season"]
    src = games
    if with_metrics:
        src = with_side_metrics(games, as_written)
        stems = stems + boxscore.DERIVED_METRICS
        keep = keep + ["Pos"]
    return stack_sides(src, stems, keep, opponent=("TeamID", "OppID"))


def stacked_sides(games: DataFrame) -> DataFrame:
    rows = team_game_rows(games, with_metrics=False)
    return rows.select("game_id", "side", "Season", "TeamID", "OppID", "Score", *[col(c) for c in SIDE_COUNTS])


def box_score_metrics(games: DataFrame, as_written: bool = False) -> DataFrame:
    rows = team_game_rows(games, with_metrics=True, as_written=as_written)
    return rows.select("game_id", "side", "Season", "TeamID", "Pos", *boxscore.DERIVED_METRICS)


# ---------------------------------------------------------------- profiles and seeds

def team_profiles(games: DataFrame, trail: int | None = 5, as_written: bool = False) -> DataFrame:
    """One row per team: game count and mean / sample deviation of the 25 statistics.

    ``trail=None`` profiles over all the games given. Seasons are pooled and
    ratios are averaged per game.
    """
    src = games if trail is None else trailing_seasons(games, trail)
    rows = team_game_rows(src, with_metrics=True, as_written=as_written)
    return group_mean_std(rows, ["TeamID"], PROFILE_STATS, count_col="games")


def season_profiles(games: DataFrame, trail: int = 5) -> DataFrame:
    """One row per (Season, TeamID) for every season present: the team's profile
    over the seasons ``Season - trail`` to ``Season``, as ``team_profiles`` would
    give on the games up to that season. This is the profile a model trained
    after that season sees, for every season in one job.
    """
    rows = team_game_rows(games, with_metrics=True)
    return trailing_mean_std(rows, "TeamID", "Season", PROFILE_STATS, trail, count_col="games")


def distinct_seeds(seeds: DataFrame) -> DataFrame:
    """One seed row per (Season, TeamID); repeated rows are copies."""
    return seeds.dropDuplicates(["Season", "TeamID"])


def seed_table(seeds: DataFrame) -> DataFrame:
    """(Season, TeamID, Seed, region, seed_number, play_in) per distinct team-season."""
    s = distinct_seeds(seeds)
    return s.select("Season", "TeamID", "Seed", seed_region(F.col("Seed")).alias("region"),
                    seed_number(F.col("Seed")).alias("seed_number"),
                    seed_play_in(F.col("Seed")).alias("play_in"))


def seed_numbers(seeds: DataFrame) -> DataFrame:
    return distinct_seeds(seeds).select("Season", "TeamID", seed_number(F.col("Seed")).alias("seed_number"))


def seeds_from_first_game_season(seeds: DataFrame, game_rows: DataFrame) -> DataFrame:
    """Seed numbers of seasons from the first season that has games onward."""
    first = game_rows.select(F.min("Season")).scalar()
    return seed_numbers(seeds).filter(F.col("Season") >= first)


def attach_seeds(df: DataFrame, seeds_num: DataFrame, pairs: list[tuple[str, str]],
                 season: str = "Season", how: str = "left") -> DataFrame:
    """Join the seed number of each team column: ``[(team_col, out_col), ...]``."""
    out = df
    for team_col, out_col in pairs:
        s = seeds_num.select(F.col("Season").alias(season), F.col("TeamID").alias(team_col),
                             F.col("seed_number").alias(out_col))
        out = out.join(s, [season, team_col], how)
    return out


def attach_profiles(df: DataFrame, profiles: DataFrame, pairs: list[tuple[str, str]],
                    how: str = "inner") -> DataFrame:
    """Join the ``_mean`` profile columns for each ``(team_col, prefix)``."""
    out = df
    for team_col, prefix in pairs:
        p = profiles.select(F.col("TeamID").alias(team_col),
                            *[col(f"{m}_mean").alias(f"{prefix}{m}") for m in PROFILE_STATS])
        out = out.join(p, team_col, how)
    return out


def mean_diffs(first: str, second: str) -> list:
    return [(col(f"{first}{m}") - col(f"{second}{m}")).alias(f"{m}_meanDiff") for m in PROFILE_STATS]


# ---------------------------------------------------------------- training and scoring rows

def training_pairs(games: DataFrame, seeds: DataFrame, trail: int = 5,
                   profiles: DataFrame | None = None) -> DataFrame:
    """Two mirrored rows per game whose teams both have a profile.

    Side 1 is the winner's view (Team1 = winner); side -1 swaps the teams and
    negates ScoreDiff, SeedDiff and every difference. A missing seed counts as
    20 and Seeded is 1 when both seeds are below 20.
    """
    profiles = profiles if profiles is not None else team_profiles(games, trail)
    base = games.select("game_id", "Season", F.col("WTeamID").alias("Team1"), F.col("LTeamID").alias("Team2"),
                        (F.col("WScore") - F.col("LScore")).alias("ScoreDiff"))
    withp = attach_profiles(base, profiles, [("Team1", "p1_"), ("Team2", "p2_")], "inner")
    withs = attach_seeds(withp, seed_numbers(seeds), [("Team1", "s1"), ("Team2", "s2")])
    s1 = F.coalesce(F.col("s1"), F.lit(UNSEEDED))
    s2 = F.coalesce(F.col("s2"), F.lit(UNSEEDED))
    winner_view = withs.select(
        "game_id", "Team1", "Team2", "ScoreDiff",
        (F.greatest(s1, s2) < UNSEEDED).cast("int").alias("Seeded"),
        (s1 - s2).alias("SeedDiff"),
        *mean_diffs("p1_", "p2_"))
    mirrored = mirror_pairs(winner_view, negate=["ScoreDiff", "SeedDiff"] + MEAN_DIFFS,
                            swap=[("Team1", "Team2")])
    return mirrored.select("game_id", "side", "Team1", "Team2", "ScoreDiff", "Seeded", "SeedDiff", *MEAN_DIFFS)


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request ID: validity and the parsed season and teams."""
    parts = matchup_parts(F.col("ID"))
    return (requests.select("ID").dropDuplicates(["ID"])
                    .select("ID", parts["valid"].alias("valid"), parts["Season"].alias("Season"),
                            parts["Team1"].alias("Team1"), parts["Team2"].alias("Team2")))


def valid_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).filter("valid").drop("valid")


def matchup_features(requests: DataFrame, seeds: DataFrame, profiles: DataFrame) -> DataFrame:
    """Feature row of every distinct valid request: SeedDiff (NULL when a team is
    unseeded), Seeded = 1 and the 25 profile differences (NULL without a profile)."""
    req = valid_requests(requests)
    withs = attach_seeds(req, seed_numbers(seeds), [("Team1", "s1"), ("Team2", "s2")])
    withp = attach_profiles(withs, profiles, [("Team1", "p1_"), ("Team2", "p2_")], "left")
    return withp.select("ID", "Season", "Team1", "Team2", (F.col("s1") - F.col("s2")).alias("SeedDiff"),
                        F.lit(1).alias("Seeded"), *mean_diffs("p1_", "p2_"))


def classifier_rows(tourney_games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Win and loss rows of tournament games for outcome classifiers.

    Profiles come from all tournament games given. A game is kept when its loser
    is seeded that season and both teams have a profile; an unseeded winner
    gives a NULL SeedDiff.
    """
    profiles = team_profiles(tourney_games, trail=None)
    base = tourney_games.select("game_id", "Season", F.col("WTeamID").alias("Team1"), F.col("LTeamID").alias("Team2"))
    sn = seed_numbers(seeds)
    withs = attach_seeds(base, sn, [("Team2", "s2")], how="inner")
    withs = attach_seeds(withs, sn, [("Team1", "s1")], how="left")
    withp = attach_profiles(withs, profiles, [("Team1", "p1_"), ("Team2", "p2_")], "inner")
    winner_view = withp.select("game_id", "Team1", "Team2", (F.col("s1") - F.col("s2")).alias("SeedDiff"),
                               *mean_diffs("p1_", "p2_"))
    mirrored = mirror_pairs(winner_view, negate=["SeedDiff"] + MEAN_DIFFS, swap=[("Team1", "Team2")],
                            extra={"result": lambda side: (side == 1).cast("int")})
    return mirrored.select("game_id", "side", "Team1", "Team2", "result", "SeedDiff", *MEAN_DIFFS)


def game_seeds(games: DataFrame, seeds: DataFrame) -> DataFrame:
    out = attach_seeds(games.select("game_id", "Season", "WTeamID", "LTeamID"), seed_numbers(seeds),
                       [("WTeamID", "WSeed"), ("LTeamID", "LSeed")])
    return out.select("game_id", "Season", "WTeamID", "LTeamID", "WSeed", "LSeed")


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def trailing_seasons_job(spark: SparkSession, data_dir: str, trail: int = 5) -> DataFrame:
    """Games of the latest ``trail + 1`` seasons."""
    return trailing_seasons(curated_games(spark, data_dir), trail).select("game_id", "Season")


def season_split_job(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """History and holdout games around a cutoff season."""
    return season_split(curated_games(spark, data_dir), year).select("game_id", "Season", "role")


def stack_sides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game as two team rows with side prefixes removed."""
    return stacked_sides(curated_games(spark, data_dir))


def box_score_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possessions and the 11 derived metrics per game and side."""
    return box_score_metrics(curated_games(spark, data_dir))


def team_profiles_job(spark: SparkSession, data_dir: str, trail: int = 5) -> DataFrame:
    """Mean and spread of every team's statistics over the trailing seasons."""
    profiles = team_profiles(curated_games(spark, data_dir), trail)
    return profiles.select("TeamID", "games", *[f"{m}_mean" for m in PROFILE_STATS],
                           *[f"{m}_std" for m in PROFILE_STATS])


def team_season_profiles_job(spark: SparkSession, data_dir: str, trail: int = 5) -> DataFrame:
    """Team profiles as of every season: mean and spread over the trailing window ending there."""
    profiles = season_profiles(curated_games(spark, data_dir), trail)
    return profiles.select("Season", "TeamID", "games", *[f"{m}_mean" for m in PROFILE_STATS],
                           *[f"{m}_std" for m in PROFILE_STATS])


def load_tourney_seeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seeds with the label split into region, number and play-in mark."""
    return seed_table(read_seeds(spark, data_dir))


def parse_matchup_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested matchup IDs parsed into season and teams, invalid ones marked."""
    return parse_requests(read_matchup_requests(spark, data_dir))


def seeds_from_first_game_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed numbers from the first season with games onward."""
    return seeds_from_first_game_season(read_seeds(spark, data_dir), read_box_scores(spark, data_dir))


def game_seeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' seed numbers attached to every game."""
    return game_seeds(curated_games(spark, data_dir), read_seeds(spark, data_dir))


def training_pairs_job(spark: SparkSession, data_dir: str, trail: int = 5) -> DataFrame:
    """Mirrored training rows of every game: margin, seed gap, profile differences."""
    return training_pairs(curated_games(spark, data_dir), read_seeds(spark, data_dir), trail)


def matchup_features_job(spark: SparkSession, data_dir: str, trail: int = 5) -> DataFrame:
    """Feature rows of the requested matchups."""
    games = curated_games(spark, data_dir)
    return matchup_features(read_matchup_requests(spark, data_dir), read_seeds(spark, data_dir),
                            team_profiles(games, trail))


def classifier_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win and loss rows of tournament games with tourney-only profiles."""
    return classifier_rows(curated_games(spark, data_dir, feeds=("tourney",)), read_seeds(spark, data_dir))
