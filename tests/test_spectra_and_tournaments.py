"""Spectra, season ratings and bracket odds against plain NumPy and Python."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutkit.operators.spectra import power_spectra
from scoutkit.plans import tournaments


def plain_power(values, window):
    known = np.array([v for v in values if v is not None])
    x = np.array([0 if v is None else v - known.mean() for v in values])
    n = np.arange(window)
    return {k: abs((x * np.exp(-2j * np.pi * k * n / window)).sum()) ** 2 / window for k in range(1, window // 2 + 1)}


@pytest.mark.parametrize("offset,scale", [(0.0, 1.0), (5.0, 2.0)])
def test_spectra_equal_plain_transforms(spark, offset, scale):
    draw = np.random.default_rng(0)
    rows, windows = [], defaultdict(lambda: [None] * 16)
    for series, length in ((1, 16), (2, 5), (3, 16 * 40 + 3), (4, 16)):
        for at in range(length):
            if draw.random() < 0.1:
                continue  # a gap
            value = None if series == 4 or draw.random() < 0.1 else float(draw.normal())
            rows += [(series, at, None if value is None else offset + scale * value, 7.0)] * (1 + (at % 5 == 0))  # some stand twice
            if value is not None:
                windows[series, at // 16][at % 16] = value
    table = spark.createDataFrame(rows, "series int, at int, a double, flat double").repartition(6)
    found = power_spectra(table, "series", "at", ["a", "flat"], window=16).collect()
    powers = defaultdict(list)
    for (series, _), values in windows.items():
        for k, power in plain_power(values, 16).items():
            powers[series, k].append(power)
    a = {(r["series"], r["frequency"]): (r["windows"], r["power"]) for r in found if r["channel"] == "a"}
    assert a.keys() == powers.keys()
    for key, (count, power) in a.items():
        assert count == len(powers[key]) and power == pytest.approx(scale ** 2 * np.mean(powers[key]), rel=1e-9, abs=1e-12)
    assert {r["power"] for r in found if r["channel"] == "flat"} == {0.0}
    assert {r["series"] for r in found if r["channel"] == "flat"} == {1, 2, 3, 4}


def test_ratings_equal_least_squares(spark):
    draw = np.random.default_rng(1)
    games = [(season, int(a), int(b), int(s), int(t)) for season, group in ((2001, 12), (2002, 30)) for base in (0, 100)
             for a, b, s, t in zip(base + draw.integers(0, group, 60), base + draw.integers(0, group, 60), draw.integers(50, 90, 60), draw.integers(40, 80, 60)) if a != b]
    table = spark.createDataFrame(games, "Season int, WTeamID int, LTeamID int, WScore int, LScore int").repartition(4)
    found = {(r["Season"], r["TeamID"]): r for r in tournaments.season_team_ratings(table).collect()}
    for season in (2001, 2002):
        mine = [g[1:] for g in games if g[0] == season]
        teams = sorted({t for g in mine for t in g[:2]})
        design = np.zeros((len(mine), len(teams)))
        for i, (w, l, _, _) in enumerate(mine):
            design[i, teams.index(w)], design[i, teams.index(l)] = 1, -1
        ratings = np.linalg.lstsq(design, np.array([s - t for _, _, s, t in mine], float), rcond=None)[0]
        assert {t for s, t in found if s == season} == set(teams)
        for team, rating in zip(teams, ratings):
            row = found[season, team]
            assert row["rating"] == pytest.approx(rating, abs=1e-7)
            assert row["rating"] == pytest.approx(row["mean_margin"] + row["schedule"], abs=1e-7)
            assert row["games"] == sum(team in g[:2] for g in mine)
    plus = table.withColumns({"WScore": F.col("WScore") + 9, "LScore": F.col("LScore") + 9})
    assert {(r["Season"], r["TeamID"]): r["rating"] for r in tournaments.season_team_ratings(plus).collect()} == {k: r["rating"] for k, r in found.items()}


def plain_odds(names, beats):
    """Winner distributions of nested pairs; adds up each team's chance to win in each round."""
    chances = defaultdict(dict)

    def winner(node, level):
        if isinstance(node, str):
            return {node: 1.0}
        left, right = (winner(side, level - 1) for side in node)
        found = {a: p * sum(q * beats(a, b) for b, q in other.items()) for own, other in ((left, right), (right, left)) for a, p in own.items()}
        for team, chance in found.items():
            chances[team][level] = chance
        return found

    winner(names, 6)
    return chances


def test_odds_equal_a_walk_through_the_bracket(spark):
    def region(letter):
        level = [f"{letter}{line:02d}" for line in (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)]
        level = [(n + "a", n + "b") if n in ("W16", "Y11") else n for n in level]
        while len(level) > 1:
            level = list(zip(level[::2], level[1::2]))
        return level[0]

    tree = ((region("W"), region("X")), (region("Y"), region("Z")))
    flat = lambda node: [node] if isinstance(node, str) else [n for side in node for n in flat(side)]
    seeds = {name: 1100 + i for i, name in enumerate(sorted(flat(tree)))}
    draw = np.random.default_rng(2)
    some = {(a, b): float(draw.random()) for a in seeds for b in seeds if seeds[a] < seeds[b] and draw.random() < 0.7}

    def beats(a, b):
        if (a, b) in some:
            return some[a, b]
        return 1 - some[b, a] if (b, a) in some else 0.5 + 0.03 * (int(b[1:3]) - int(a[1:3]))

    rows = [(2020, name, team) for name, team in seeds.items()]
    table = spark.createDataFrame([*rows, rows[0], (2020, "?", 1)], "Season int, Seed string, TeamID int")
    predictions = spark.createDataFrame([(f"2020_{seeds[a]}_{seeds[b]}", p) for (a, b), p in some.items()] + [("2019_1_2", 0.5), ("x", 0.1)], "ID string, Pred double")
    found = {(r["TeamID"], r["round"]): r["probability"] for r in tournaments.bracket_odds(table, predictions).collect()}
    expected = plain_odds(tree, beats)
    assert len(found) == len(seeds) * 6
    for name, team in seeds.items():
        for level in range(1, 7):
            assert found[team, level] == pytest.approx(expected[name][level], abs=1e-12)


def test_odds_of_all_seasons_add_up(spark, sf001):
    odds = tournaments.bracket_odds_job(spark, sf001)
    sums = odds.groupBy("Season", "round").agg(F.sum("probability").alias("p")).collect()
    assert all(r["p"] == pytest.approx(2 ** (6 - r["round"])) for r in sums) and len({r["Season"] for r in sums}) == 41


def test_picks_are_the_best_of_all_brackets():
    """Against every way to fill in a bracket of eight places, one of them with a play-in game."""
    draw = np.random.default_rng(4)
    place = np.array([0, 1, 2, 3, 4, 5, 6, 7, 7])
    for _ in range(5):
        chances = draw.random((9, 3))
        games = [[(t,) for t in range(9) if place[t] == p] for p in range(8)]  # ways to fill in a half; the first team won it
        for _ in range(3):
            games = [[(w[0], *named) for one in a for other in b for w, named in ((one, (one, other)), (other, (one, other)))]
                     for a, b in zip(games[::2], games[1::2])]
        total = lambda bracket: sum(chances[w[0], depth] * 2 ** depth for w, depth in walk(bracket, 2))
        def walk(node, depth):
            if depth >= 0:
                yield node, depth
                for half in node[1:]:
                    yield from walk(half, depth - 1)
        best = max(total(b) for b in games[0])
        wins, points = tournaments.best_picks(place, chances)
        assert points.sum() == pytest.approx(best) and wins.sum() == 7 and wins.max() == 3


def test_picks_of_all_seasons(spark, sf001):
    found = tournaments.bracket_picks_job(spark, sf001).toPandas()
    odds = tournaments.bracket_odds_job(spark, sf001).toPandas().set_index(["Season", "TeamID", "round"])["probability"]
    assert found["Season"].nunique() == 41
    for _, season in found.groupby("Season"):
        assert len(season) == 32 and season["wins"].sum() == 63 and (season["wins"] == 6).sum() == 1
    for row in found.itertuples():
        assert row.expected_points == pytest.approx(sum(odds[row.Season, row.TeamID, r] * 2 ** (r - 1) for r in range(1, row.wins + 1)))


def test_a_bracket_with_an_empty_place_has_no_picks(spark):
    seeds = [(2020, f"{region}{line:02d}", 100 * line + i) for i, region in enumerate("WXYZ") for line in range(1, 17)]
    table = spark.createDataFrame([*seeds, *[(2021, s, t) for _, s, t in seeds[1:]]], "Season int, Seed string, TeamID int")
    assert {r["Season"] for r in tournaments.bracket_picks(table).collect()} == {2020}
