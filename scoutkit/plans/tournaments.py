"""Season ratings corrected for opponents, and a tournament bracket's odds from pairwise win probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions.labels import matchup_parts, seed_number
from scoutkit.operators.ratings import contest_ratings
from scoutkit.operators.reshape import stack_sides
from scoutkit.plans.games import curated_games
from scoutkit.session import ship_package
from scoutkit.sources.readers import read_seeds

#: Seed lines of a region in bracket order: neighbours meet first, then the winners of neighbouring pairs.
LINES = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)
#: Regions in bracket order: the winners of the first two meet, and those of the last two.
REGIONS = "WXYZ"
ROUNDS = 6
#: Without predictions, each seed line of advantage adds this much to an even chance.
LINE_ADVANTAGE = 0.03


def season_team_ratings(games: DataFrame) -> DataFrame:
    """Per season and team: ``games``, ``mean_margin``, ``schedule`` (the mean rating of its opponents) and ``rating``.

    Ratings are the least-squares fit of all winning margins of the season by rating differences, with a zero sum in
    every group of teams that games link. Games are first summed per pair of teams, so what a season's solver
    holds grows with the pairs that met, not with the games. Games without a score for both sides are left out.
    """
    ship_package(games.sparkSession)
    known = games.filter(F.col("WScore").isNotNull() & F.col("LScore").isNotNull())
    sides = stack_sides(known, ["TeamID", "Score"], ["Season", "WScore", "LScore"], opponent=("TeamID", "Opponent"))
    pairs = sides.groupBy("Season", "TeamID", "Opponent").agg(
        F.count(F.lit(1)).alias("games"), F.sum(2 * F.col("Score") - F.col("WScore") - F.col("LScore")).alias("margin"))

    def rate(season: pa.Table) -> pa.Table:
        ids, place = np.unique(np.concatenate([season["TeamID"].to_numpy(), season["Opponent"].to_numpy()]), return_inverse=True)
        team, opponent = np.split(place, 2)
        games, margin = season["games"].to_numpy(), season["margin"].to_numpy()
        rating = contest_ratings(team, opponent, games, margin, len(ids))
        played = np.bincount(team, games, len(ids))
        return pa.table({
            "Season": np.full(len(ids), season["Season"][0].as_py(), np.int32), "TeamID": ids.astype(np.int32), "games": played.astype(np.int64),
            "mean_margin": np.bincount(team, margin, len(ids)) / played,
            "schedule": np.bincount(team, games * rating[opponent], len(ids)) / played, "rating": rating})

    return pairs.groupBy("Season").applyInArrow(
        rate, "Season int, TeamID int, games bigint, mean_margin double, schedule double, rating double")


def round_chances(place: np.ndarray, beats: np.ndarray) -> np.ndarray:
    """Chance (teams x rounds) that each team wins its game of each round.

    ``place`` numbers the bracket's places; teams that share one first play each other for it. Two teams can only meet in
    the round in which their halves of the bracket join. ``beats[i, j]`` is the chance that i beats j. A team without
    possible opponents in a round moves on.
    """
    apart = place[:, None] ^ place
    meet = np.where(apart == 0, 0, np.frexp(apart.astype(np.float64))[1])
    np.fill_diagonal(meet, -1)
    alive, chances = np.ones(len(place)), []
    for turn in range(ROUNDS + 1):
        against = np.where(meet == turn, alive, 0)
        alive = alive * np.where((meet == turn).any(1), (against * beats).sum(1), 1.0)
        chances.append(alive)
    return np.stack(chances[1:], axis=1)


def best_picks(place: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filled-in bracket that can expect the most points: per team, the games it is named for and what they are worth.

    A right winner earns 1 point in the first round and twice as many in each next one. ``chances`` is that of
    :func:`round_chances`. Going up the bracket, each team's best total as the winner of its game adds the best total
    of the half that it meets; going down from the best champion, the winners behind that total are named.
    """
    rounds = chances.shape[1]
    worth = np.cumsum(chances * 2.0 ** np.arange(rounds), axis=1)
    totals = [np.zeros(len(place))]
    for turn in range(rounds):
        half = place >> turn
        best = np.full(int(half.max()) + 2, -np.inf)
        np.maximum.at(best, half, totals[-1])
        totals.append(totals[-1] + best[half ^ 1] + chances[:, turn] * 2.0 ** turn)
    named, wins = [int(totals[-1].argmax())], np.zeros(len(place), np.int64)
    for turn in reversed(range(rounds)):
        wins[named] = np.maximum(wins[named], turn + 1)
        met = [np.flatnonzero(place >> turn == (place[team] >> turn) ^ 1) for team in named]
        named += [int(half[totals[turn][half].argmax()]) for half in met]
    return wins, np.where(wins > 0, worth[np.arange(len(place)), wins - 1], 0.0)


def _play_brackets(seeds: DataFrame, predictions: DataFrame | None, result, schema: str) -> DataFrame:
    """``result(season, teams, places, beats)`` of every season, with seasons spread over the cluster."""
    spark = seeds.sparkSession
    ship_package(spark)
    places = (seeds.filter(F.col("Seed").rlike(f"^[{REGIONS}](0[1-9]|1[0-6])[a-z]?$"))
              .groupBy("Season", "TeamID").agg(F.min("Seed").alias("Seed"))
              .select("Season", "TeamID", seed_number(F.col("Seed")).alias("line"),
                      F.expr(f"locate(substr(Seed, 1, 1), '{REGIONS}')").alias("region")))
    if predictions is None:
        pairs = spark.createDataFrame([], "Season int, Team1 int, Team2 int, Pred double")
    else:
        parts = matchup_parts(F.col("ID"))
        pairs = predictions.filter(parts["valid"] & F.col("Pred").isNotNull()).select(*[parts[c].alias(c) for c in ("Season", "Team1", "Team2")], "Pred")

    def play(teams: pa.Table, pairs: pa.Table) -> pa.Table:
        ids, line = teams["TeamID"].to_numpy(), teams["line"].to_numpy()
        place = 16 * (teams["region"].to_numpy() - 1) + np.array([LINES.index(n) for n in line], np.int64)
        beats = 0.5 + LINE_ADVANTAGE * (line[None, :] - line[:, None])
        number = {team: i for i, team in enumerate(ids.tolist())}
        for a, b, chance in zip(*(pairs[c].to_pylist() for c in ("Team1", "Team2", "Pred"))):
            if a in number and b in number:
                beats[number[a], number[b]], beats[number[b], number[a]] = chance, 1 - chance
        return result(teams["Season"][0].as_py() if len(ids) else 0, ids, place, beats)

    return places.groupBy("Season").cogroup(pairs.groupBy("Season")).applyInArrow(play, schema)


def bracket_odds(seeds: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """Per season, seeded team and round 1..6: the chance, before the tournament, that the team wins its game of the round.

    ``predictions`` are submission rows (ID, Pred): the chance that the ID's first team beats its second. Pairs that they don't
    cover, and all pairs without them, get an even chance plus ``LINE_ADVANTAGE`` per seed line. Chances of a season's teams
    are carried from round to round through its bracket. Repeated seeds count once; seeds that name no place of the
    bracket are left out.
    """

    def odds(season: int, ids: np.ndarray, place: np.ndarray, beats: np.ndarray) -> pa.Table:
        n = len(ids)
        return pa.table({"Season": np.full(n * ROUNDS, season, np.int32), "TeamID": np.repeat(ids, ROUNDS).astype(np.int32),
                         "round": np.tile(np.arange(1, ROUNDS + 1, dtype=np.int32), n), "probability": round_chances(place, beats).ravel()})

    return _play_brackets(seeds, predictions, odds, "Season int, TeamID int, round int, probability double")


def bracket_picks(seeds: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """The bracket to hand in: per season and team named at least once, ``wins`` and the points that these can expect.

    Chances are those of :func:`bracket_odds`. A season has no rows unless each of its places has one team, or two that play
    for it.
    """

    def picks(season: int, ids: np.ndarray, place: np.ndarray, beats: np.ndarray) -> pa.Table:
        teams = np.bincount(place, minlength=2 ** ROUNDS)
        wins, points = best_picks(place, round_chances(place, beats)) if len(ids) and teams.min() >= 1 and teams.max() <= 2 else (np.zeros(len(ids), np.int64),) * 2
        named = wins > 0
        return pa.table({"Season": np.full(named.sum(), season, np.int32), "TeamID": ids[named].astype(np.int32),
                         "wins": wins[named].astype(np.int32), "expected_points": points[named].astype(np.float64)})

    return _play_brackets(seeds, predictions, picks, "Season int, TeamID int, wins int, expected_points double")


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def season_team_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent-corrected ratings of every team and season."""
    return season_team_ratings(curated_games(spark, data_dir))


def bracket_odds_job(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Every seeded team's chances, round by round, from ``predictions`` or from seed lines alone."""
    return bracket_odds(read_seeds(spark, data_dir), predictions)


def bracket_picks_job(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """The filled-in bracket of every season with the most expected points."""
    return bracket_picks(read_seeds(spark, data_dir), predictions)
