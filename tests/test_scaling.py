"""Steps whose tasks must not grow with a season, a label or the number of stored keys."""

import datetime as dt
import glob

import pandas as pd
from pyspark.sql import functions as F
from test_plans import plan_text

from pennant.config import TEAM_SEASON
from pennant.ml import vote as V
from pennant.operators import daily as D
from pennant.plans import model_tables, standings
from pennant.session import tasks_for
from pennant.sources import sinks
from pennant.sources.tables import read_raw


def test_number_of_tasks_follows_the_rows(spark):
    assert tasks_for(spark.range(10), task_rows=10) is None
    assert tasks_for(spark.range(1000), task_rows=10) == max(100, spark.sparkContext.defaultParallelism)


def test_standings_are_dealt_over_the_given_tasks(spark, sf001):
    raw = read_raw(spark, sf001, "standings_daily")
    clean = standings.ST.clean_daily_standings(raw, tasks=13)
    plan = plan_text(clean)
    assert plan.count("Exchange hashpartitioning") == 1 and ", 13)" in plan
    assert plan_text(D.daily_panel(clean, tasks=17)).count(", 17)") == 1
    want = D.daily_panel(standings.ST.clean_daily_standings(raw))
    assert D.daily_panel(clean, tasks=17).exceptAll(want).isEmpty() and want.count() == clean.count()


def test_training_rows_are_not_joined_by_whole_seasons(spark, sf001, monkeypatch):
    monkeypatch.setattr(model_tables, "tasks_for", lambda raw: 13)
    wide = [line for line in plan_text(model_tables.build_training_table(spark, sf001)).splitlines() if ", 13)" in line]
    assert wide and all("team" in line or "date" in line for line in wide)


def test_fewer_folds_at_once_on_more_rows(spark, monkeypatch):
    assert V.folds_at_once(spark.range(10)) == V.FOLDS_AT_ONCE
    monkeypatch.setattr(V, "ROWS_AT_ONCE", 30)
    assert V.folds_at_once(spark.range(10)) == 3 and V.folds_at_once(spark.range(100)) == 1


def test_backfill_writes_one_file_per_key(spark, tmp_path):
    rows = spark.range(400).select(F.lit("L").alias("league"), (2026 + F.col("id") % 2).cast("int").alias("season"), "id").repartition(8)
    counts = sinks.backfill_missing(rows, str(tmp_path / "store"))
    assert sorted(tuple(r) for r in counts.collect()) == [("L", 2026, 200), ("L", 2027, 200)]
    assert len(glob.glob(f"{tmp_path}/store/*/*/*.parquet")) == 2
