"""Model tables: labelled training rows of closed seasons, unlabelled scoring rows.

Both tables share one plan: cleaned standings with daily features, joined to
the history features of the season and, for training, to the labels.  The
36 candidate features are the 18 daily columns, nine ``prev_`` and nine
``dyn_`` columns, where ``dyn_x`` fades the three-year average of x as the
season progresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.config import CANDIDATE_FEATURES, HISTORY_KEYS, LEAGUE_DAY, TEAM_SEASON
from pennant.operators import daily as D
from pennant.plans import season as PSE
from pennant.operators import standings as ST
from pennant.plans import standings as PS
from pennant.sources.tables import read_raw
from pennant.session import scratch_dir, spread, tasks_for
from pennant.sources.sinks import write_and_read

MODEL_KEY = ["league", "season", "date", "team"]
TRAINING_COLUMNS = MODEL_KEY + CANDIDATE_FEATURES + ["postseason"]
SCORING_COLUMNS = MODEL_KEY + CANDIDATE_FEATURES


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and scoring rows in one pass, flagged by ``_labelled``.

    Rows are cleaned standings of league-seasons whose league has season
    features in the season before (pruned from the raw rows before any
    cleaning work), with daily features, ``prev_`` and ``dyn_`` features and
    the team's label where the league-season has labels.
    """
    lab = PS.labels(spark, base_dir)
    feats = PSE.build_season_features(spark, base_dir)
    # One row per league-season: small tables.
    lab_pairs = F.broadcast(lab.select("league", "season").distinct().withColumn("_labelled", F.lit(True)))
    prior_pairs = F.broadcast(feats.select("league", (F.col("season") + 1).alias("season")).distinct())
    raw = read_raw(spark, base_dir, "standings_daily")
    tasks = tasks_for(raw)
    rows = ST.clean_daily_standings(raw.join(prior_pairs, ["league", "season"], "left_semi"), tasks=tasks)
    hist = PSE.SE.history_features(feats).select(
        *TEAM_SEASON, *["prev_" + k for k in HISTORY_KEYS], *["avg3yr_" + k for k in HISTORY_KEYS])
    # What is known by team joins while rows lie by team; only the cutline needs them by league day.
    out = D.add_lookbacks(rows).join(hist, TEAM_SEASON, "left").join(
        lab.select(*TEAM_SEASON, "postseason"), TEAM_SEASON, "left").join(lab_pairs, ["league", "season"], "left")
    fade = 1 - F.col("games_played_ratio")
    out = out.withColumns({"dyn_" + k: fade * F.col("avg3yr_" + k) for k in HISTORY_KEYS})
    needed = [c for c in TRAINING_COLUMNS if c in out.columns]
    out = out.select(*needed, *[c for c in ("wins", "losses") if c not in needed],
                     F.coalesce(F.col("_labelled"), F.lit(False)).alias("_labelled"))
    return D.add_cutline(spread(out, LEAGUE_DAY, tasks)).select(*TRAINING_COLUMNS, "_labelled")


def training_part(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("_labelled")).select(*TRAINING_COLUMNS)


def scoring_part(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("_labelled")).select(*SCORING_COLUMNS)


def build_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled daily rows of closed seasons with the 36 candidate features.

    League-seasons without labels, or whose league has no season features in
    the season before, are skipped.  ``postseason`` is NULL for a team
    without a label row.
    """
    return training_part(model_rows(spark, base_dir))


def build_scoring_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled daily rows of running seasons with the same 36 candidate features."""
    return scoring_part(model_rows(spark, base_dir))


def stack_model_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and scoring tables stacked by column name, tagged by source (one pass, no union)."""
    rows = model_rows(spark, base_dir)
    source = F.when(F.col("_labelled"), F.lit("train")).otherwise(F.lit("score")).alias("source")
    post = F.when(F.col("_labelled"), F.col("postseason")).alias("postseason")
    return rows.select(source, *[post if c == "postseason" else F.col(c) for c in TRAINING_COLUMNS])


def store_training_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training table written by season."""
    return write_and_read(build_training_table(spark, base_dir), out_dir or scratch_dir(spark, "training-table"))


def store_scoring_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring table written by season."""
    return write_and_read(build_scoring_table(spark, base_dir), out_dir or scratch_dir(spark, "scoring-table"))
