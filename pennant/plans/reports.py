"""Report jobs behind the dashboards: environments, cohorts, leaders, highlights and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.config import CANDIDATE_FEATURES, PREV_FEATURES, TEAM_SEASON
from pennant.functions import cleaning as C
from pennant.operators import evaluation as EV
from pennant.operators import reports as R
from pennant.operators import scores as S
from pennant.plans import model_tables as MT
from pennant.plans import season as PSE
from pennant.plans import standings as PS
from pennant.sources.tables import RAW_TABLES, read_raw

MASTER_COLUMNS = ["league", "season", "team", "date", "rank", "games", "wins", "losses", "draws",
                  "win_rate", "games_behind", "team_avg", "team_ops", "team_hr", "team_era",
                  "team_whip", "run_differential"]


def team_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each league-season's latest standings joined to the season's team statistics."""
    snap = EV.snapshot_rows(PS.clean_daily(spark, base_dir), ["overall"])
    feats = PSE.build_season_features(spark, base_dir)
    return snap.join(feats, TEAM_SEASON, "left").select(*MASTER_COLUMNS)


def league_environment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring environment of each league-season."""
    return R.league_environment(PSE.build_season_features(spark, base_dir))


def cohort_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualifiers against the rest on ERA, OPS and run differential."""
    return R.cohort_profile(PSE.build_season_features(spark, base_dir), PS.labels(spark, base_dir))


def qualification_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each team qualified, and when."""
    return R.qualification_history(PS.labels(spark, base_dir))


def qualification_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualification rate of each final rank per league."""
    return R.qualification_by_rank(PS.labels(spark, base_dir))


def season_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, best and worst team of three metrics per league-season."""
    return R.season_extremes(PSE.build_season_features(spark, base_dir))


def leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten OPS hitters and ERA pitchers per league-season."""
    return R.leaderboards(PSE.ingest_player_batting(spark, base_dir),
                          PSE.ingest_player_pitching(spark, base_dir))


def rank_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final ranks as a team-by-season matrix, seasons 2016 to 2030."""
    return R.rank_pivot(PS.labels(spark, base_dir))


def trend_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each league's environment improved on the season before."""
    return R.trend_direction(league_environment(spark, base_dir))


def trajectory_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-season course of each running-season team."""
    return R.trajectory_class(PS.labels(spark, base_dir), PS.standings_outlook(spark, base_dir))


def forecast_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline numbers of each running season's outlook."""
    outlook = PS.standings_outlook(spark, base_dir)
    clean = PS.clean_daily(spark, base_dir).select(
        "league", "season", "date", "team", "games", "games_played_ratio")
    rows = outlook.join(clean, ["league", "season", "date", "team"], "left")
    return R.forecast_kpis(rows)


def standings_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline facts of each running league-season."""
    return R.standings_highlights(team_master(spark, base_dir), PS.standings_outlook(spark, base_dir))


def minmax_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior-season strengths scaled within each running league-season."""
    return R.minmax_profile(PSE.build_history_features(spark, base_dir),
                            PS.standings_outlook(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values of the 36 candidate features in the training table."""
    return R.null_profile(MT.build_training_table(spark, base_dir), CANDIDATE_FEATURES)


def label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each candidate feature with the label on final-day rows."""
    table = MT.build_training_table(spark, base_dir).where(F.col("postseason").isNotNull())
    final = EV.latest_row_per_team(table)
    return R.label_correlation(final, CANDIDATE_FEATURES)


def progress_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature means in early, middle and late bands of the season."""
    return R.progress_profile(MT.build_training_table(spark, base_dir), CANDIDATE_FEATURES)


OPENING_COLUMNS = ["rank", "games", "win_rate"] + PREV_FEATURES + ["postseason"]


def opening_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """First known value of each feature per team-season."""
    table = MT.build_training_table(spark, base_dir)
    return S.first_values(table, TEAM_SEASON, OPENING_COLUMNS).select(
        *TEAM_SEASON, "first_date", *OPENING_COLUMNS)


def dataset_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, seasons and latest valid date of every raw table."""
    parts = []
    for name in RAW_TABLES:
        df = read_raw(spark, base_dir, name)
        cols = df.columns
        if name == "standings_daily":
            latest = F.max(C.to_date_lenient("posted"))
        elif "fetched_at" in cols:
            latest = C.utc_date(F.max("fetched_at"))
        else:
            latest = F.lit(None).cast("date")
        seasons = F.countDistinct("season") if "season" in cols else F.lit(None).cast("bigint")
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.lit(len(cols)).alias("columns"), seasons.alias("seasons"), latest.alias("latest_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
