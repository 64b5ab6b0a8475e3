"""The season statistics jobs against reference SQL run in DuckDB."""

import pytest

from pennant.plans import evaluation, model_tables, models, pages, reports, season
from pennant.plans import season_sql as Q

from frames import assert_same_rows, duck

CASES = [
    (season.ingest_player_batting, Q.PLAYER_BATTING_SQL, ["league", "season", "player_id", "team"]),
    (season.ingest_player_pitching, Q.PLAYER_PITCHING_SQL, ["league", "season", "player_id", "team"]),
    (season.ingest_team_stats, Q.TEAM_STATS_SQL, ["league", "season", "team"]),
    (season.build_season_features, Q.SEASON_FEATURES_SQL, ["league", "season", "team"]),
    (reports.league_environment, Q.LEAGUE_ENVIRONMENT_SQL, ["league", "season"]),
    (reports.leaderboards, Q.LEADERBOARDS_SQL, ["league", "season", "board", "position"]),
    (season.build_history_features, Q.HISTORY_FEATURES_SQL, ["league", "season", "team"]),
    (season.deviation_features, Q.DEVIATION_FEATURES_SQL, ["league", "season", "team"]),
    (season.exposure_rates, Q.EXPOSURE_RATES_SQL, ["league", "season", "team"]),
    (season.top_contributors, Q.TOP_CONTRIBUTORS_SQL, ["league", "season", "team"]),
    (reports.season_extremes, Q.SEASON_EXTREMES_SQL, ["league", "season", "metric"]),
    (model_tables.build_training_table, Q.TRAINING_TABLE_SQL, ["league", "season", "date", "team"]),
    (model_tables.build_scoring_table, Q.SCORING_TABLE_SQL, ["league", "season", "date", "team"]),
    (model_tables.stack_model_tables, Q.STACK_MODEL_TABLES_SQL, ["source", "league", "season", "date", "team"]),
    (reports.null_profile, Q.NULL_PROFILE_SQL, ["feature"]),
    (reports.label_correlation, Q.LABEL_CORRELATION_SQL, ["feature"]),
    (reports.progress_profile, Q.PROGRESS_PROFILE_SQL, ["feature", "band"]),
    (reports.opening_snapshot, Q.OPENING_SNAPSHOT_SQL, ["league", "season", "team"]),
    (reports.cohort_profile, Q.COHORT_PROFILE_SQL, ["metric"]),
    (reports.team_master, Q.TEAM_MASTER_SQL, ["league", "season", "team"]),
    (models.sample_weights, Q.SAMPLE_WEIGHTS_SQL, ["league", "season", "date", "team"]),
    (models.impute_group_mean, Q.IMPUTE_GROUP_MEAN_SQL, ["side", "league", "season", "date", "team"]),
    (models.impute_rules, Q.IMPUTE_RULES_SQL, ["side", "league", "season", "date", "team"]),
    (models.prepare_features, Q.PREPARE_FEATURES_SQL, ["side", "league", "season", "date", "team"]),
    (reports.trend_direction, Q.TREND_DIRECTION_SQL, ["league", "metric"]),
    (reports.trajectory_class, Q.TRAJECTORY_CLASS_SQL, ["league", "season", "team"]),
    (reports.standings_highlights, Q.STANDINGS_HIGHLIGHTS_SQL, ["league", "season"]),
    (reports.minmax_profile, Q.MINMAX_PROFILE_SQL, ["league", "season", "team", "metric"]),
    (season.prior_profile, Q.PRIOR_PROFILE_SQL, ["league", "season", "team"]),
]

GRID = (evaluation.probability_grid, Q.PROBABILITY_GRID_SQL, ["league", "season", "team", "date"])


def test_probability_grid(spark, sf01):
    job, sql, key = GRID
    assert_same_rows(job(spark, sf01), duck(sf01).execute(sql).df(), key)


# Raw-text merges keep repeated rows, so they are compared as multisets.
BAGS = [
    (pages.merge_extra_columns, Q.MERGE_EXTRA_COLUMNS_SQL),
    (pages.align_pair, Q.ALIGN_PAIR_SQL),
    (pages.append_unseen, Q.APPEND_UNSEEN_SQL),
]


@pytest.mark.parametrize("job,sql", BAGS, ids=[b[0].__name__ for b in BAGS])
def test_bags_match_reference_sql(spark, sf01, job, sql):
    expected = duck(sf01).execute(sql).df()
    got = job(spark, sf01).toPandas()
    assert sorted(got.columns) == sorted(expected.columns)
    cols = list(got.columns)
    norm = lambda df: sorted(tuple("<null>" if v is None or v != v else str(v) for v in r)
                             for r in df[cols].itertuples(index=False))
    assert norm(got) == norm(expected)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql, key):
    expected = duck(sf01).execute(sql).df()
    assert_same_rows(job(spark, sf01), expected, key)


@pytest.mark.parametrize("job,sql,key", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_tables(spark, odd_dir, job, sql, key):
    expected = duck(odd_dir).execute(sql).df()
    assert_same_rows(job(spark, odd_dir), expected, key)
