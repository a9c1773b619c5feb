"""Reference SQL (DuckDB dialect) for the relational matchup and curation jobs.

Each constant states, over the raw tables registered as views under their own
names, what the job of the same name returns. The tests compare the Spark jobs
with these at small scale. Literals are written as doubles (``0.44e0``) because
a bare ``0.44`` is a decimal, and ratios divide by ``nullif(x, 0)``.
"""

from __future__ import annotations

from scoutkit.functions.labels import WHITE_SPACE
from scoutkit.sources.schemas import SIDE_COUNTS

_DERIVED = ["OffRtg", "DefRtg", "NetRtg", "AstR", "TOR", "TSP", "eFGP", "FTAR", "ORP", "DRP", "RP"]
_PROFILE = ["Score"] + SIDE_COUNTS + _DERIVED
_HEAD = ["Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"]
_COUNTS = [p + c for p in "WL" for c in SIDE_COUNTS]


def _q(name: str) -> str:
    return f'"{name}"'


def _feed(table: str, source: str) -> str:
    cols = ", ".join(_q(c) for c in _HEAD if c != "WLoc")
    counts = ", ".join(_q(c) for c in _COUNTS)
    return (f"SELECT game_id, '{source}' AS source, {cols}, upper(substr(trim(WLoc, '{WHITE_SPACE}'), 1, 1)) AS WLoc, "
            f"{counts}, loaded_at FROM {table}")


def games_cte(feeds=("regular", "tourney")) -> str:
    union = " UNION ALL ".join(_feed(f"{f}_results", f) for f in feeds)
    return (f"raw_games AS ({union}),\n"
            "games AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            "(PARTITION BY game_id ORDER BY loaded_at DESC) AS rn FROM raw_games) WHERE rn = 1)")


GAME_OUTPUT = (["game_id", "source"] + _HEAD + _COUNTS + ["loaded_at"])
_GAME_TYPES = {"game_id": "BIGINT", "source": "VARCHAR", "WLoc": "VARCHAR", "loaded_at": "TIMESTAMPTZ"}


def _game_select() -> str:
    return ", ".join(f"CAST({_q(c)} AS {_GAME_TYPES.get(c, 'INTEGER')}) AS {_q(c)}" for c in GAME_OUTPUT)


LOAD_GAME_RESULTS = f"WITH {games_cte()}\nSELECT {_game_select()} FROM games"


def _pos() -> str:
    side = lambda s: f'0.96e0 * ({s}FGA + "{s}TO" + 0.44e0 * {s}FTA - "{s}OR")'
    return f"(({side('W')}) + ({side('L')})) / 2.0e0"


def _div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0))"


def _side_metrics(s: str, o: str) -> dict[str, str]:
    d = f'({s}FGA + 0.44e0 * {s}FTA + {s}Ast + "{s}TO")'
    off = f"(100.0e0 * {_div(f'{s}Score', 'Pos')})"
    de = f"(100.0e0 * {_div(f'{o}Score', 'Pos')})"
    return {
        "OffRtg": off, "DefRtg": de, "NetRtg": f"({off} - {de})",
        "AstR": f"(100.0e0 * {_div(f'{s}Ast', d)})",
        "TOR": f"(100.0e0 * {_div(chr(34) + s + 'TO' + chr(34), d)})",
        "TSP": f"(100.0e0 * {_div(f'{s}Score', f'(2.0e0 * ({s}FGA + 0.44e0 * {s}FTA))')})",
        "eFGP": _div(f"({s}FGM + 0.5e0 * {s}FGM3)", f"{s}FGA"),
        "FTAR": _div(f"{s}FTA", f"{s}FGA"),
        "ORP": _div(f'"{s}OR"', f'("{s}OR" + {o}DR)'),
        "DRP": _div(f"{s}DR", f'({s}DR + "{o}OR")'),
        "RP": _div(f'("{s}OR" + {s}DR)', f'("{s}OR" + {s}DR + "{o}OR" + {o}DR)'),
    }


def _team_rows(games: str, extra_keep: str = "") -> str:
    parts = []
    for s, o in (("W", "L"), ("L", "W")):
        counts = ", ".join(f'{_q(s + c)} AS {_q(c)}' for c in SIDE_COUNTS)
        mets = ", ".join(f"{expr} AS {_q(n)}" for n, expr in _side_metrics(s, o).items())
        parts.append(f"SELECT game_id, '{s}' AS side, Season{extra_keep}, {s}TeamID AS TeamID, {o}TeamID AS OppID, "
                     f"{s}Score AS Score, {counts}, Pos, {mets} FROM (SELECT *, {_pos()} AS Pos FROM {games})")
    return " UNION ALL ".join(parts)


def team_rows_cte(games: str = "games", name: str = "team_rows", extra_keep: str = "") -> str:
    return f"{name} AS ({_team_rows(games, extra_keep)})"


def _profile_aggs() -> str:
    means = ", ".join(f"avg({_q(m)}) AS {_q(m + '_mean')}" for m in _PROFILE)
    stds = ", ".join(f"stddev_samp({_q(m)}) AS {_q(m + '_std')}" for m in _PROFILE)
    return f"{means}, {stds}"


def trailing_cte(src: str = "games", trail: int = 5, name: str = "recent_games") -> str:
    return f"{name} AS (SELECT * FROM {src} WHERE Season >= (SELECT max(Season) FROM {src}) - {trail})"


def profiles_cte(rows: str = "team_rows", name: str = "profiles") -> str:
    return f"{name} AS (SELECT TeamID, count(*) AS games, {_profile_aggs()} FROM {rows} GROUP BY TeamID)"


def _profile_select() -> str:
    cols = [f'CAST(TeamID AS INTEGER) AS TeamID', 'CAST(games AS BIGINT) AS games']
    cols += [f"CAST({_q(m + '_mean')} AS DOUBLE) AS {_q(m + '_mean')}" for m in _PROFILE]
    cols += [f"CAST({_q(m + '_std')} AS DOUBLE) AS {_q(m + '_std')}" for m in _PROFILE]
    return ", ".join(cols)


TEAM_PROFILES = (f"WITH {games_cte()},\n{trailing_cte()},\n{team_rows_cte("recent_games")},\n{profiles_cte()}\n"
                 f"SELECT {_profile_select()} FROM profiles")

# Profiles as of every season: each season's trailing window joined to the team rows in it.
TEAM_SEASON_PROFILES = (
    f"WITH {games_cte()},\n{team_rows_cte()},\n"
    "seasons AS (SELECT DISTINCT Season AS ProfileSeason FROM games),\n"
    "windowed AS (SELECT s.ProfileSeason, r.* FROM seasons s JOIN team_rows r "
    "ON r.Season BETWEEN s.ProfileSeason - 5 AND s.ProfileSeason),\n"
    f"season_profiles AS (SELECT ProfileSeason, TeamID, count(*) AS games, {_profile_aggs()} "
    "FROM windowed GROUP BY ProfileSeason, TeamID)\n"
    f"SELECT CAST(ProfileSeason AS INTEGER) AS Season, {_profile_select()} FROM season_profiles")

TRAILING_SEASONS = (f"WITH {games_cte()},\n{trailing_cte()}\n"
                    "SELECT CAST(game_id AS BIGINT) AS game_id, CAST(Season AS INTEGER) AS Season FROM recent_games")

SEASON_SPLIT = (f"WITH {games_cte()}\n"
                "SELECT CAST(game_id AS BIGINT) AS game_id, CAST(Season AS INTEGER) AS Season, "
                "CASE WHEN Season <= 2017 - 1 THEN 'history' ELSE 'holdout' END AS role "
                "FROM games WHERE Season <= 2017")

STACK_SIDES = (f"WITH {games_cte()},\n{team_rows_cte()}\n"
               "SELECT CAST(game_id AS BIGINT) AS game_id, side, CAST(Season AS INTEGER) AS Season, "
               "CAST(TeamID AS INTEGER) AS TeamID, CAST(OppID AS INTEGER) AS OppID, CAST(Score AS INTEGER) AS Score, "
               + ", ".join(f"CAST({_q(c)} AS INTEGER) AS {_q(c)}" for c in SIDE_COUNTS) + " FROM team_rows")

BOX_SCORE_METRICS = (f"WITH {games_cte()},\n{team_rows_cte()}\n"
                     "SELECT CAST(game_id AS BIGINT) AS game_id, side, CAST(Season AS INTEGER) AS Season, "
                     "CAST(TeamID AS INTEGER) AS TeamID, CAST(Pos AS DOUBLE) AS Pos, "
                     + ", ".join(f"CAST({_q(c)} AS DOUBLE) AS {_q(c)}" for c in _DERIVED) + " FROM team_rows")

SEEDS_CTE = ("seeds AS (SELECT DISTINCT Season, TeamID, Seed FROM tourney_seeds),\n"
             "seed_numbers AS (SELECT Season, TeamID, CAST(substr(Seed, 2, 2) AS INTEGER) AS seed_number FROM seeds)")

LOAD_TOURNEY_SEEDS = (f"WITH {SEEDS_CTE}\n"
                      "SELECT CAST(Season AS INTEGER) AS Season, CAST(TeamID AS INTEGER) AS TeamID, Seed, "
                      "substr(Seed, 1, 1) AS region, CAST(substr(Seed, 2, 2) AS INTEGER) AS seed_number, "
                      "regexp_matches(substr(Seed, 4, 1), '^[A-Za-z]$') AS play_in FROM seeds")

SEEDS_FROM_FIRST_GAME_SEASON = (
    f"WITH {SEEDS_CTE}\n"
    "SELECT CAST(Season AS INTEGER) AS Season, CAST(TeamID AS INTEGER) AS TeamID, "
    "CAST(seed_number AS INTEGER) AS seed_number FROM seed_numbers WHERE Season >= "
    "(SELECT min(Season) FROM (SELECT Season FROM regular_results UNION ALL SELECT Season FROM tourney_results))")

GAME_SEEDS = (f"WITH {games_cte()},\n{SEEDS_CTE}\n"
              "SELECT CAST(g.game_id AS BIGINT) AS game_id, CAST(g.Season AS INTEGER) AS Season, "
              "CAST(g.WTeamID AS INTEGER) AS WTeamID, CAST(g.LTeamID AS INTEGER) AS LTeamID, "
              "CAST(w.seed_number AS INTEGER) AS WSeed, CAST(l.seed_number AS INTEGER) AS LSeed FROM games g "
              "LEFT JOIN seed_numbers w ON w.Season = g.Season AND w.TeamID = g.WTeamID "
              "LEFT JOIN seed_numbers l ON l.Season = g.Season AND l.TeamID = g.LTeamID")

REQUESTS_CTE = (
    "req_ids AS (SELECT DISTINCT ID FROM matchup_requests),\n"
    "req_parts AS (SELECT ID, string_split(coalesce(ID, ''), '_') AS parts FROM req_ids),\n"
    f"parsed AS (SELECT ID, (len(parts) = 3 AND regexp_full_match(trim(parts[1], '{WHITE_SPACE}'), '[0-9]+') "
    f"AND regexp_full_match(trim(parts[2], '{WHITE_SPACE}'), '[0-9]+') AND regexp_full_match(trim(parts[3], '{WHITE_SPACE}'), '[0-9]+')) AS valid, "
    "parts FROM req_parts),\n"
    f"requests AS (SELECT ID, valid, CASE WHEN valid THEN TRY_CAST(trim(parts[1], '{WHITE_SPACE}') AS INTEGER) END AS Season, "
    f"CASE WHEN valid THEN TRY_CAST(trim(parts[2], '{WHITE_SPACE}') AS INTEGER) END AS Team1, "
    f"CASE WHEN valid THEN TRY_CAST(trim(parts[3], '{WHITE_SPACE}') AS INTEGER) END AS Team2 FROM parsed)")

PARSE_MATCHUP_REQUESTS = (f"WITH {REQUESTS_CTE}\n"
                          "SELECT ID, valid, CAST(Season AS INTEGER) AS Season, CAST(Team1 AS INTEGER) AS Team1, "
                          "CAST(Team2 AS INTEGER) AS Team2 FROM requests")

_DIFFS = [m + "_meanDiff" for m in _PROFILE]


def _diff_select(a: str, b: str, sign: str = "") -> str:
    return ", ".join(f"CAST({sign}({a}.{_q(m + '_mean')} - {b}.{_q(m + '_mean')}) AS DOUBLE) AS {_q(m + '_meanDiff')}"
                     for m in _PROFILE)


TRAINING_PAIRS = (
    f"WITH {games_cte()},\n{trailing_cte()},\n{team_rows_cte("recent_games")},\n{profiles_cte()},\n{SEEDS_CTE},\n"
    "base AS (SELECT g.game_id, g.WTeamID AS T1, g.LTeamID AS T2, g.WScore - g.LScore AS margin, "
    "coalesce(w.seed_number, 20) AS s1, coalesce(l.seed_number, 20) AS s2 FROM games g "
    "JOIN profiles pw ON pw.TeamID = g.WTeamID JOIN profiles pl ON pl.TeamID = g.LTeamID "
    "LEFT JOIN seed_numbers w ON w.Season = g.Season AND w.TeamID = g.WTeamID "
    "LEFT JOIN seed_numbers l ON l.Season = g.Season AND l.TeamID = g.LTeamID),\n"
    "sides AS (SELECT b.*, s.side FROM base b, (VALUES (1), (-1)) s(side))\n"
    "SELECT CAST(x.game_id AS BIGINT) AS game_id, CAST(x.side AS INTEGER) AS side, "
    "CAST(CASE WHEN x.side = 1 THEN x.T1 ELSE x.T2 END AS INTEGER) AS Team1, "
    "CAST(CASE WHEN x.side = 1 THEN x.T2 ELSE x.T1 END AS INTEGER) AS Team2, "
    "CAST(x.side * x.margin AS INTEGER) AS ScoreDiff, CAST(CASE WHEN greatest(x.s1, x.s2) < 20 THEN 1 ELSE 0 END AS INTEGER) AS Seeded, "
    "CAST(x.side * (x.s1 - x.s2) AS INTEGER) AS SeedDiff, "
    + ", ".join(f"CAST(x.side * (p1.{_q(m + '_mean')} - p2.{_q(m + '_mean')}) AS DOUBLE) AS {_q(m + '_meanDiff')}"
                for m in _PROFILE)
    + " FROM sides x JOIN profiles p1 ON p1.TeamID = x.T1 JOIN profiles p2 ON p2.TeamID = x.T2")

# Each team's mean over the games that it had played before the day of the game, joined to both sides of every game.
PREGAME_PAIRS = (
    f"WITH {games_cte()},\n{team_rows_cte(extra_keep=', DayNum')},\n{SEEDS_CTE},\n"
    "played AS (SELECT DISTINCT TeamID, Season, DayNum FROM team_rows),\n"
    "before AS (SELECT d.TeamID, d.Season, d.DayNum, count(r.game_id) AS games, "
    + ", ".join(f"avg(r.{_q(m)}) AS {_q(m + '_mean')}" for m in _PROFILE)
    + " FROM played d LEFT JOIN team_rows r ON r.TeamID = d.TeamID AND (r.Season BETWEEN d.Season - 5 AND d.Season - 1 "
    "OR (r.Season = d.Season AND r.DayNum < d.DayNum)) GROUP BY d.TeamID, d.Season, d.DayNum),\n"
    "base AS (SELECT g.*, g.WScore - g.LScore AS margin, CASE WHEN g.source = 'tourney' THEN coalesce(w.seed_number, 20) ELSE 20 END AS s1, "
    "CASE WHEN g.source = 'tourney' THEN coalesce(l.seed_number, 20) ELSE 20 END AS s2 FROM games g "
    "LEFT JOIN seed_numbers w ON w.Season = g.Season AND w.TeamID = g.WTeamID "
    "LEFT JOIN seed_numbers l ON l.Season = g.Season AND l.TeamID = g.LTeamID),\n"
    "sides AS (SELECT b.*, s.side FROM base b, (VALUES (1), (-1)) s(side))\n"
    "SELECT CAST(x.game_id AS BIGINT) AS game_id, CAST(x.side AS INTEGER) AS side, CAST(x.Season AS INTEGER) AS Season, "
    "CAST(CASE WHEN x.side = 1 THEN x.WTeamID ELSE x.LTeamID END AS INTEGER) AS Team1, "
    "CAST(CASE WHEN x.side = 1 THEN x.LTeamID ELSE x.WTeamID END AS INTEGER) AS Team2, "
    "CAST(CASE WHEN x.side = 1 THEN p1.games ELSE p2.games END AS BIGINT) AS games1, "
    "CAST(CASE WHEN x.side = 1 THEN p2.games ELSE p1.games END AS BIGINT) AS games2, "
    "CAST(x.side * x.margin AS INTEGER) AS ScoreDiff, CAST(CASE WHEN greatest(x.s1, x.s2) < 20 THEN 1 ELSE 0 END AS INTEGER) AS Seeded, "
    "CAST(x.side * (x.s1 - x.s2) AS INTEGER) AS SeedDiff, "
    + ", ".join(f"CAST(x.side * (p1.{_q(m + '_mean')} - p2.{_q(m + '_mean')}) AS DOUBLE) AS {_q(m + '_meanDiff')}"
                for m in _PROFILE)
    + " FROM sides x JOIN before p1 ON p1.TeamID = x.WTeamID AND p1.Season = x.Season AND p1.DayNum = x.DayNum "
    "JOIN before p2 ON p2.TeamID = x.LTeamID AND p2.Season = x.Season AND p2.DayNum = x.DayNum")

MATCHUP_FEATURES = (
    f"WITH {games_cte()},\n{trailing_cte()},\n{team_rows_cte("recent_games")},\n{profiles_cte()},\n{SEEDS_CTE},\n"
    f"{REQUESTS_CTE}\n"
    "SELECT r.ID, CAST(r.Season AS INTEGER) AS Season, CAST(r.Team1 AS INTEGER) AS Team1, "
    "CAST(r.Team2 AS INTEGER) AS Team2, CAST(s1.seed_number - s2.seed_number AS INTEGER) AS SeedDiff, "
    "CAST(1 AS INTEGER) AS Seeded, " + _diff_select("p1", "p2")
    + " FROM requests r LEFT JOIN seed_numbers s1 ON s1.Season = r.Season AND s1.TeamID = r.Team1 "
    "LEFT JOIN seed_numbers s2 ON s2.Season = r.Season AND s2.TeamID = r.Team2 "
    "LEFT JOIN profiles p1 ON p1.TeamID = r.Team1 LEFT JOIN profiles p2 ON p2.TeamID = r.Team2 WHERE r.valid")

CLASSIFIER_ROWS = (
    f"WITH {games_cte(('tourney',))},\n{team_rows_cte('games')},\n{profiles_cte()},\n{SEEDS_CTE},\n"
    "base AS (SELECT g.game_id, g.WTeamID AS T1, g.LTeamID AS T2, w.seed_number - l.seed_number AS sd FROM games g "
    "JOIN seed_numbers l ON l.Season = g.Season AND l.TeamID = g.LTeamID "
    "LEFT JOIN seed_numbers w ON w.Season = g.Season AND w.TeamID = g.WTeamID "
    "JOIN profiles pw ON pw.TeamID = g.WTeamID JOIN profiles pl ON pl.TeamID = g.LTeamID),\n"
    "sides AS (SELECT b.*, s.side FROM base b, (VALUES (1), (-1)) s(side))\n"
    "SELECT CAST(x.game_id AS BIGINT) AS game_id, CAST(x.side AS INTEGER) AS side, "
    "CAST(CASE WHEN x.side = 1 THEN x.T1 ELSE x.T2 END AS INTEGER) AS Team1, "
    "CAST(CASE WHEN x.side = 1 THEN x.T2 ELSE x.T1 END AS INTEGER) AS Team2, "
    "CAST(CASE WHEN x.side = 1 THEN 1 ELSE 0 END AS INTEGER) AS result, CAST(x.side * x.sd AS INTEGER) AS SeedDiff, "
    + ", ".join(f"CAST(x.side * (p1.{_q(m + '_mean')} - p2.{_q(m + '_mean')}) AS DOUBLE) AS {_q(m + '_meanDiff')}"
                for m in _PROFILE)
    + " FROM sides x JOIN profiles p1 ON p1.TeamID = x.T1 JOIN profiles p2 ON p2.TeamID = x.T2")

_SEEDED_TOURNEY = (
    f"{games_cte(('tourney',))},\n{SEEDS_CTE},\n"
    "fit_rows AS (SELECT g.game_id, w.seed_number - l.seed_number AS x, g.WScore - g.LScore AS y FROM games g "
    "JOIN seed_numbers w ON w.Season = g.Season AND w.TeamID = g.WTeamID "
    "JOIN seed_numbers l ON l.Season = g.Season AND l.TeamID = g.LTeamID)")

SEED_MARGIN_FIT = (f"WITH {_SEEDED_TOURNEY}\n"
                   "SELECT CAST(regr_slope(y, x) AS DOUBLE) AS slope, CAST(regr_intercept(y, x) AS DOUBLE) AS intercept, "
                   "CAST(count(*) AS BIGINT) AS n_games FROM fit_rows")

SEED_MARGIN_PREDICTIONS = (
    f"WITH {_SEEDED_TOURNEY},\n"
    "line AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM fit_rows)\n"
    "SELECT game_id, CAST(x AS INTEGER) AS SeedDiff, CAST(y AS INTEGER) AS ScoreDiff, "
    "CAST(intercept + slope * x AS DOUBLE) AS prediction FROM fit_rows, line")

FIT_DIAGNOSTICS = (f"WITH {_SEEDED_TOURNEY}\n"
                   "SELECT CAST(x AS INTEGER) AS SeedDiff, CAST(5 * floor(y / 5.0e0) AS INTEGER) AS margin_bin, "
                   "CAST(count(*) AS BIGINT) AS games FROM fit_rows GROUP BY 1, 2")

SEED_BASELINE = (
    f"WITH {_SEEDED_TOURNEY},\n{REQUESTS_CTE},\n"
    "line AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM fit_rows),\n"
    "scored AS (SELECT r.ID, line.intercept + line.slope * (s1.seed_number - s2.seed_number) AS raw "
    "FROM requests r JOIN seed_numbers s1 ON s1.Season = r.Season AND s1.TeamID = r.Team1 "
    "JOIN seed_numbers s2 ON s2.Season = r.Season AND s2.TeamID = r.Team2, line WHERE r.valid),\n"
    "scaled AS (SELECT ID, raw / (SELECT max(raw) FROM scored) AS p FROM scored)\n"
    "SELECT ID, CAST(CASE WHEN p < 0.05e0 THEN 0.05e0 WHEN p > 0.95e0 THEN 0.95e0 ELSE p END AS DOUBLE) AS Pred "
    "FROM scaled")

GAME_LOG_LOSS = (
    f"WITH {games_cte(('tourney',))},\n{SEEDS_CTE},\n"
    "preds AS (SELECT g.Season % 5 AS fold, CASE WHEN g.WTeamID < g.LTeamID THEN 1.0e0 ELSE 0.0e0 END AS y, "
    "0.5e0 + 0.03e0 * (CASE WHEN g.WTeamID < g.LTeamID THEN l.seed_number - w.seed_number "
    "ELSE w.seed_number - l.seed_number END) AS p0 FROM games g "
    "JOIN seed_numbers w ON w.Season = g.Season AND w.TeamID = g.WTeamID "
    "JOIN seed_numbers l ON l.Season = g.Season AND l.TeamID = g.LTeamID),\n"
    "clipped AS (SELECT fold, y, CASE WHEN p0 < 0.02e0 THEN 0.02e0 WHEN p0 > 0.98e0 THEN 0.98e0 ELSE p0 END AS p FROM preds)\n"
    "SELECT CAST(fold AS INTEGER) AS fold, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS DOUBLE) AS log_loss FROM clipped GROUP BY fold")

MARGIN_R_SQUARED = (
    f"WITH {games_cte()},\n"
    "xy AS (SELECT Season, CAST(WScore - LScore AS DOUBLE) AS y, CAST(2 * (WFGM - LFGM) AS DOUBLE) AS x FROM games "
    "WHERE WFGM IS NOT NULL AND LFGM IS NOT NULL)\n"
    "SELECT CAST(Season AS INTEGER) AS Season, CAST(count(*) AS BIGINT) AS n_games, "
    "CAST(1 - sum((y - x) * (y - x)) / nullif(sum(y * y) - sum(y) * sum(y) / count(*), 0) AS DOUBLE) AS r2 "
    "FROM xy GROUP BY Season")

QUARANTINE_GAME_RESULTS = (
    f"WITH {games_cte()},\nchecked AS (SELECT game_id, source, Season, CASE "
    "WHEN " + " AND ".join(f"{_q(c)} IS NULL" for c in _COUNTS) + " THEN 'missing_counts' "
    "WHEN (WScore > 0 AND " + " AND ".join(f"coalesce({_q('W' + c)} = 0, false)" for c in SIDE_COUNTS) + ") OR "
    "(LScore > 0 AND " + " AND ".join(f"coalesce({_q('L' + c)} = 0, false)" for c in SIDE_COUNTS) + ") THEN 'zero_counts' "
    "WHEN (WFGM IS NOT NULL AND WFGM3 IS NOT NULL AND WFTM IS NOT NULL AND 2 * (WFGM - WFGM3) + 3 * WFGM3 + WFTM <> WScore) "
    "OR (LFGM IS NOT NULL AND LFGM3 IS NOT NULL AND LFTM IS NOT NULL AND 2 * (LFGM - LFGM3) + 3 * LFGM3 + LFTM <> LScore) "
    "THEN 'score_mismatch' END AS reason FROM games)\n"
    "SELECT CAST(game_id AS BIGINT) AS game_id, source, CAST(Season AS INTEGER) AS Season, reason FROM checked "
    "WHERE reason IS NOT NULL")
