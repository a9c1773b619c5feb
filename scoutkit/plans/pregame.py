"""Training rows that hold only what was known before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutkit.functions.numeric import col
from scoutkit.operators.reshape import mirror_pairs
from scoutkit.plans import matchups as mu
from scoutkit.plans.games import curated_games
from scoutkit.sources.readers import read_seeds


def pregame_profiles(games: DataFrame, trail: int = 5) -> DataFrame:
    """Per team and day on which it played: ``games`` and the mean of each statistic before that day.

    Earlier games are those of the same season before the day, and of the ``trail`` seasons before. Games are first
    summed per team and day, so a team's window holds its days on court, however many rows the feeds bring.
    """
    rows = mu.team_game_rows(games).join(games.select("game_id", "DayNum"), "game_id")
    days = rows.groupBy("TeamID", "Season", "DayNum").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(col(m).cast("double")).alias(f"{m}_sum") for m in mu.PROFILE_STATS], *[F.count(col(m)).alias(f"{m}_n") for m in mu.PROFILE_STATS])
    season = Window.partitionBy("TeamID", "Season").orderBy("DayNum").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("TeamID").orderBy("Season").rangeBetween(-trail, -1)
    earlier = lambda name: F.coalesce(F.sum(name).over(season), F.lit(0)) + F.coalesce(F.sum(name).over(before), F.lit(0))
    return days.select("TeamID", "Season", "DayNum", earlier("games").alias("games"),
                       *[F.try_divide(earlier(f"{m}_sum"), earlier(f"{m}_n")).alias(f"{m}_mean") for m in mu.PROFILE_STATS])


def pregame_pairs(games: DataFrame, seeds: DataFrame, trail: int = 5) -> DataFrame:
    """Two mirrored rows per game, none dropped, with differences of the teams' profiles as of the day before.

    ``games1`` and ``games2`` count the games behind each profile; a difference is NULL where a team has no value yet.
    Seeds count in tournament games only, as they are drawn after the regular season; elsewhere, and where missing, a
    seed is 20.
    """
    profiles = pregame_profiles(games, trail)
    rows = games.select("game_id", "source", "Season", "DayNum", F.col("WTeamID").alias("Team1"), F.col("LTeamID").alias("Team2"),
                        (F.col("WScore") - F.col("LScore")).alias("ScoreDiff"))
    for team, prefix in (("Team1", "p1_"), ("Team2", "p2_")):
        known = profiles.select("Season", "DayNum", F.col("TeamID").alias(team), F.col("games").alias(f"games{team[-1]}"),
                                *[col(f"{m}_mean").alias(f"{prefix}{m}") for m in mu.PROFILE_STATS])
        rows = rows.join(known, ["Season", "DayNum", team])
    rows = mu.attach_seeds(rows, mu.seed_numbers(seeds), [("Team1", "s1"), ("Team2", "s2")])
    s1, s2 = (F.when(F.col("source") == "tourney", F.coalesce(F.col(s), F.lit(mu.UNSEEDED))).otherwise(mu.UNSEEDED) for s in ("s1", "s2"))
    winner_view = rows.select("game_id", "Season", "Team1", "Team2", "games1", "games2", "ScoreDiff",
                              (F.greatest(s1, s2) < mu.UNSEEDED).cast("int").alias("Seeded"), (s1 - s2).alias("SeedDiff"), *mu.mean_diffs("p1_", "p2_"))
    mirrored = mirror_pairs(winner_view, negate=["ScoreDiff", "SeedDiff", *mu.MEAN_DIFFS], swap=[("Team1", "Team2"), ("games1", "games2")])
    return mirrored.select("game_id", "side", "Season", "Team1", "Team2", "games1", "games2", "ScoreDiff", "Seeded", "SeedDiff", *mu.MEAN_DIFFS)


def pregame_pairs_job(spark: SparkSession, data_dir: str, trail: int = 5) -> DataFrame:
    """Mirrored training rows of every game, free of the game itself and of all later ones."""
    return pregame_pairs(curated_games(spark, data_dir), read_seeds(spark, data_dir), trail)
