"""Conforming the published season statistics tables.

Each published table is mapped onto a declared output schema by one
``select``: cells are cleaned with the shared number rules, absent columns are
padded with typed NULLs, and names are trimmed so keys match across tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.config import TEAM_SEASON
from pennant.functions import cleaning as C

# (output column, source column, kind) per team table; kind is int, double or ip.
TEAM_BATTING_SPEC = [
    ("team_avg", "avg", "double"), ("team_runs", "r", "int"), ("team_hits", "h", "int"),
    ("team_hr", "hr", "int"), ("team_rbi", "rbi", "int"), ("team_tb", "tb", "int"),
    ("team_pa", "pa", "int"), ("team_ab", "ab", "int"), ("team_obp", "obp", "double"),
    ("team_slg", "slg", "double"), ("team_ops", "ops", "double"), ("team_bb", "bb", "int"),
    ("team_so", "so", "int"),
]
TEAM_PITCHING_SPEC = [
    ("team_era", "era", "double"), ("team_whip", "whip", "double"),
    ("team_runs_allowed", "r", "int"), ("team_er", "er", "int"),
    ("team_hr_allowed", "hr", "int"), ("team_bb_allowed", "bb", "int"),
    ("team_so_pitcher", "so", "int"), ("team_ip", "ip", "ip"),
]
TEAM_FIELDING_SPEC = [
    ("team_errors", "e", "int"), ("team_fpct", "fpct", "double"), ("team_dp", "dp", "int"),
    ("team_pb", "pb", "int"), ("team_sb_allowed", "sb", "int"),
    ("team_cs_defense", "cs", "int"), ("team_cs_rate", "cs_pct", "double"),
]
TEAM_RUNNING_SPEC = [
    ("team_sba", "sba", "int"), ("team_sb", "sb", "int"), ("team_cs", "cs", "int"),
    ("team_sb_rate", "sb_pct", "double"), ("team_oob", "oob", "int"),
    ("team_runner_pko", "pko", "int"),
]
TEAM_STATS_COLUMNS = TEAM_SEASON + [
    c for spec in (TEAM_BATTING_SPEC, TEAM_PITCHING_SPEC, TEAM_FIELDING_SPEC, TEAM_RUNNING_SPEC)
    for c, _, _ in spec
]

PLAYER_BATTING_SPEC = [
    ("avg", "double"), ("g", "int"), ("pa", "int"), ("ab", "int"), ("r", "int"), ("h", "int"),
    ("doubles", "int"), ("triples", "int"), ("hr", "int"), ("tb", "int"), ("rbi", "int"),
    ("sac", "int"), ("sf", "int"), ("bb", "int"), ("hbp", "int"), ("so", "int"),
    ("obp", "double"), ("slg", "double"), ("ops", "double"),
]
PLAYER_DETAIL_SPEC = [
    ("xbh", "int"), ("go", "int"), ("ao", "int"), ("go_ao", "double"), ("gw_rbi", "int"),
    ("bb_k", "double"), ("p_pa", "double"), ("isop", "double"), ("xr", "double"), ("gpa", "double"),
]
PLAYER_PITCHING_SPEC = [
    ("era", "double"), ("g", "int"), ("w", "int"), ("l", "int"), ("sv", "int"), ("hld", "int"),
    ("wpct", "double"), ("ip", "ip"), ("h", "int"), ("hr", "int"), ("bb", "int"), ("hbp", "int"),
    ("so", "int"), ("r", "int"), ("er", "int"), ("whip", "double"),
]
PLAYER_KEY = ["league", "season", "player_id", "team"]


def clean_cell(source: str, kind: str) -> Column:
    if kind == "int":
        return C.to_int(source)
    if kind == "double":
        return C.to_double(source)
    if kind == "ip":
        return C.innings(source)
    raise ValueError(kind)


def _typed_null(kind: str) -> Column:
    return F.lit(None).cast("int" if kind == "int" else "double")


def conform(df: DataFrame, key: list[str], spec: list[tuple[str, str, str]]) -> DataFrame:
    """Project ``df`` onto ``key`` + the spec's columns, padding absent sources with NULL."""
    present = set(df.columns)
    cols = [
        (clean_cell(src, kind) if src in present else _typed_null(kind)).alias(out)
        for out, src, kind in spec
    ]
    return df.select(*key, *cols)


def one_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key, the first by ``order`` (deterministic)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def trimmed_team(df: DataFrame) -> DataFrame:
    return df.withColumn("team", C.trim_name("team"))


def team_table(raw: DataFrame, spec) -> DataFrame:
    """One conformed row per (league, season, trimmed team) of a team table."""
    t = trimmed_team(raw)
    t = one_per_key(t, TEAM_SEASON, [C.to_int("list_pos").asc_nulls_last(), F.col("list_pos")])
    return conform(t, TEAM_SEASON, spec)


def clean_player_batting(basic: DataFrame, detail: DataFrame) -> DataFrame:
    """Cleaned batting lines, one per (league, season, player_id, team), with detail columns."""
    # Deduplicate on raw cells first, so the name normalisation (the one Python step) runs only
    # when a caller actually reads player_name; feature jobs prune it away.
    b = basic.withColumn("team", C.trim_name("team"))
    b = one_per_key(b, PLAYER_KEY, [C.to_int("list_pos").asc_nulls_last(), F.col("player_name")])
    b = b.select(*PLAYER_KEY, C.clean_name("player_name").alias("player_name"),
                 *[clean_cell(c, k).alias(c) for c, k in PLAYER_BATTING_SPEC])
    d = detail.withColumn("team", C.trim_name("team"))
    d = one_per_key(d, PLAYER_KEY, [C.to_int("list_pos").asc_nulls_last(), F.col("player_name")])
    d = d.select(*PLAYER_KEY, *[clean_cell(c, k).alias(c) for c, k in PLAYER_DETAIL_SPEC])
    out = b.join(d, PLAYER_KEY, "left")
    return out.select("league", "season", "player_id", "player_name", "team",
                      *[c for c, _ in PLAYER_BATTING_SPEC], *[c for c, _ in PLAYER_DETAIL_SPEC])


def clean_player_pitching(raw: DataFrame) -> DataFrame:
    """Cleaned pitching lines, one per (league, season, player_id, team)."""
    p = raw.withColumn("team", C.trim_name("team"))
    p = one_per_key(p, PLAYER_KEY, [C.to_int("list_pos").asc_nulls_last(), F.col("player_name")])
    return p.select("league", "season", "player_id", C.clean_name("player_name").alias("player_name"), "team",
                    *[clean_cell(c, k).alias(c) for c, k in PLAYER_PITCHING_SPEC])


def batting_from_players(players: DataFrame) -> DataFrame:
    """Team batting rebuilt from player lines (no playing-time floor).

    Sums eleven counters (NULL as 0) per team; AVG = H/AB,
    OBP = (H+BB+HBP)/(AB+BB+HBP+SF), SLG = TB/AB, OPS = OBP+SLG.
    """
    counters = ["r", "h", "hr", "rbi", "tb", "pa", "ab", "bb", "so", "hbp", "sf"]
    sums = players.groupBy(*TEAM_SEASON).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counters])
    h, ab, bb, hbp, sf, tb = (F.col(c) for c in ("h", "ab", "bb", "hbp", "sf", "tb"))
    obp = F.try_divide((h + bb + hbp).cast("double"), ab + bb + hbp + sf)
    slg = F.try_divide(tb.cast("double"), ab)
    return sums.select(
        *TEAM_SEASON,
        F.try_divide(h.cast("double"), ab).alias("team_avg"),
        F.col("r").cast("int").alias("team_runs"),
        h.cast("int").alias("team_hits"),
        F.col("hr").cast("int").alias("team_hr"),
        F.col("rbi").cast("int").alias("team_rbi"),
        tb.cast("int").alias("team_tb"),
        F.col("pa").cast("int").alias("team_pa"),
        ab.cast("int").alias("team_ab"),
        obp.alias("team_obp"),
        slg.alias("team_slg"),
        (obp + slg).alias("team_ops"),
        bb.cast("int").alias("team_bb"),
        F.col("so").cast("int").alias("team_so"),
    )


def team_statistics(batting: DataFrame, pitching: DataFrame, fielding: DataFrame,
                    running: DataFrame, player_batting: DataFrame) -> DataFrame:
    """One row per team with batting, joined to pitching, fielding and running.

    League-seasons that publish no team batting table take batting rebuilt
    from player lines.  Teams without a batting row are absent.
    """
    b = team_table(batting, TEAM_BATTING_SPEC)
    have = b.select("league", "season").distinct()
    missing = player_batting.join(have, ["league", "season"], "left_anti")
    b = b.unionByName(batting_from_players(missing))
    p = team_table(pitching, TEAM_PITCHING_SPEC)
    f = team_table(fielding, TEAM_FIELDING_SPEC)
    r = team_table(running, TEAM_RUNNING_SPEC)
    out = b.join(p, TEAM_SEASON, "left").join(f, TEAM_SEASON, "left").join(r, TEAM_SEASON, "left")
    return out.select(*TEAM_STATS_COLUMNS)
