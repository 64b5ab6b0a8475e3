"""Counts and changes worked out by hand."""

import datetime as dt

from pennant.operators.evaluation import error_totals
from pennant.operators.scores import forecast_movers
from pennant.plans.pages import movement_summary, movement_timeline


def test_error_totals_by_season_and_team(spark):
    rows = [("L", 2029, "a", "FP"), ("L", 2029, "b", "FN"), ("L", 2030, "a", "TP"), ("M", 2030, "a", "FN"), ("M", 2030, "c", "TN")]
    got = {tuple(r) for r in error_totals(spark.createDataFrame(rows, "league string, season int, team string, outcome string")).collect()}
    assert got == {("season", 2029, None, None, 2, 1, 1, 2), ("season", 2030, None, None, 3, 0, 1, 1),
                   ("team", None, "L", "a", 2, 1, 0, 1), ("team", None, "L", "b", 1, 0, 1, 1),
                   ("team", None, "M", "a", 1, 0, 1, 1), ("team", None, "M", "c", 1, 0, 0, 0)}


def test_movers_bridge_days_off_but_not_seasons(spark):
    d = dt.date
    rows = [("L", 2031, d(2031, 4, 1), "a", 0.5, 3), ("L", 2031, d(2031, 4, 4), "a", 0.75, 1), ("L", 2032, d(2032, 4, 1), "a", 0.1, 9)]
    got = {r.date: (r.prev_date, r.prob_change, r.rank_change) for r in forecast_movers(spark.createDataFrame(
        rows, "league string, season int, date date, team string, prob_norm double, pred_rank int")).collect()}
    assert got == {d(2031, 4, 1): (None, None, None), d(2031, 4, 4): (d(2031, 4, 1), 0.25, 2), d(2032, 4, 1): (None, None, None)}


def test_timeline_adds_up_to_the_summary(spark):
    d = dt.date
    rows = [("L", 2030, "a", "trade", d(2030, 4, 1)), ("L", 2030, "a", "trade", d(2030, 4, 1)), ("L", 2030, None, None, None),
            ("L", 2030, "b", "trade", d(2030, 5, 1))]
    events = spark.createDataFrame(rows, "league string, season int, team string, event_type string, event_date date")
    got = {tuple(r)[2:] for r in movement_timeline(events).collect()}
    assert got == {("a", "trade", 4, 2), ("-", "-", None, 1), ("b", "trade", 5, 1)}
    assert {r.total for r in movement_summary(events).collect()} == {4}
