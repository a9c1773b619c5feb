"""The relational matchup and curation jobs agree with their reference SQL."""

import pytest

from scoutkit.plans import baselines, games, matchups, matchups_sql, pregame
from tests.compare import assert_same_rows

CASES = [
    ("load_game_results", games.load_game_results, matchups_sql.LOAD_GAME_RESULTS),
    ("quarantine_game_results", games.quarantine_game_results, matchups_sql.QUARANTINE_GAME_RESULTS),
    ("trailing_seasons", matchups.trailing_seasons_job, matchups_sql.TRAILING_SEASONS),
    ("season_split", matchups.season_split_job, matchups_sql.SEASON_SPLIT),
    ("stack_sides", matchups.stack_sides_job, matchups_sql.STACK_SIDES),
    ("box_score_metrics", matchups.box_score_metrics_job, matchups_sql.BOX_SCORE_METRICS),
    ("team_profiles", matchups.team_profiles_job, matchups_sql.TEAM_PROFILES),
    ("team_season_profiles", matchups.team_season_profiles_job, matchups_sql.TEAM_SEASON_PROFILES),
    ("load_tourney_seeds", matchups.load_tourney_seeds_job, matchups_sql.LOAD_TOURNEY_SEEDS),
    ("seeds_from_first_game_season", matchups.seeds_from_first_game_season_job,
     matchups_sql.SEEDS_FROM_FIRST_GAME_SEASON),
    ("game_seeds", matchups.game_seeds_job, matchups_sql.GAME_SEEDS),
    ("parse_matchup_requests", matchups.parse_matchup_requests_job, matchups_sql.PARSE_MATCHUP_REQUESTS),
    ("training_pairs", matchups.training_pairs_job, matchups_sql.TRAINING_PAIRS),
    ("pregame_pairs", pregame.pregame_pairs_job, matchups_sql.PREGAME_PAIRS),
    ("matchup_features", matchups.matchup_features_job, matchups_sql.MATCHUP_FEATURES),
    ("classifier_rows", matchups.classifier_rows_job, matchups_sql.CLASSIFIER_ROWS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert_same_rows(job(spark, sf001), duck.sql(sql))




BASELINE_CASES = [
    ("seed_margin_fit", baselines.seed_margin_fit_job, matchups_sql.SEED_MARGIN_FIT),
    ("seed_margin_predictions", baselines.seed_margin_predictions_job, matchups_sql.SEED_MARGIN_PREDICTIONS),
    ("fit_diagnostics", baselines.fit_diagnostics_job, matchups_sql.FIT_DIAGNOSTICS),
    ("seed_baseline", baselines.seed_baseline_job, matchups_sql.SEED_BASELINE),
    ("game_log_loss", baselines.game_log_loss_job, matchups_sql.GAME_LOG_LOSS),
    ("margin_r_squared", baselines.margin_r_squared_job, matchups_sql.MARGIN_R_SQUARED),
]


@pytest.mark.parametrize("name,job,sql", BASELINE_CASES, ids=[c[0] for c in BASELINE_CASES])
def test_baseline_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert_same_rows(job(spark, sf001), duck.sql(sql))
