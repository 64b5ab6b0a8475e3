"""History features, top-player summaries and page merges on small built tables."""

from pennant.operators import season as SE
from pennant.operators import sets as SETS

KEYS = ["pythagorean_win_rate"]


def test_history_never_bridges_a_gap(spark):
    rows = [("L", 2027, "T", 10.0), ("L", 2028, "T", 20.0), ("L", 2029, "T", 60.0), ("L", 2031, "T", 40.0),
            ("L", 2029, "U", None)]
    df = spark.createDataFrame(rows, "league string, season int, team string, pythagorean_win_rate double")
    got = {(r.team, r.season): (r.prev_pythagorean_win_rate, r.avg3yr_pythagorean_win_rate,
                                r.trend_pythagorean_win_rate)
           for r in SE.history_features(df, KEYS).collect()}
    assert got == {("T", 2028): (10.0, None, None), ("T", 2029): (20.0, None, 10.0),
                   ("T", 2030): (60.0, 30.0, 40.0), ("T", 2032): (40.0, None, None),
                   ("U", 2030): (None, None, None)}


def test_pitcher_summary_ace_rule(spark):
    rows = [("L", 2030, "T", "1", 3.0, 70.0, 1.1, 50), ("L", 2030, "T", "2", 2.0, 59.0, 1.0, 40),
            ("L", 2030, "T", "3", 5.0, None, 1.5, 10), ("L", 2030, "U", "4", 4.0, 10.0, 1.2, 5)]
    df = spark.createDataFrame(rows, "league string, season int, team string, player_id string, era double, "
                                     "ip double, whip double, so int")
    got = {r.team: r for r in SE.pitcher_summary(df).collect()}
    assert got["T"].ace_era == 3.0 and abs(got["T"].top5_pitcher_era_avg - 10 / 3) < 1e-12
    assert got["T"].top5_pitcher_ip_sum == 129.0 and got["U"].ace_era == 4.0


def test_align_pair_and_append_unseen(spark):
    schema = "league string, season int, list_pos string, player_id string, player_name string, team string"
    basic = spark.createDataFrame([
        ("L", 2030, "1", "1", "a", "T"), ("L", 2030, "2", "2", "b", "T"), ("L", 2030, "2", "2", "b", "T"),
        ("L", 2031, "1", "9", "z", "T")], schema)
    detail = spark.createDataFrame([
        ("L", 2030, "1", "2", "b", "T"), ("L", 2030, "3", "3", "c", "T"), ("L", 2030, "10", "4", "d", "T"),
        ("L", 2030, "9", "4", "d2", "T"), ("L", 2031, "1", "8", "y", "T")], schema)
    b, d = SETS.align_pair(basic, detail)
    assert sorted((r.season, r.player_id) for r in b.collect()) == [(2030, "2"), (2030, "2"), (2031, "9")]
    assert sorted((r.season, r.player_id) for r in d.collect()) == [(2030, "2"), (2031, "8")]
    out = SETS.append_unseen(basic, detail).collect()
    sup = sorted((r.season, r.player_id, r.player_name) for r in out if r.source == "supplement")
    assert sup == [(2030, "3", "c"), (2030, "4", "d2"), (2031, "8", "y")]
    assert sum(1 for r in out if r.source == "base") == 4
