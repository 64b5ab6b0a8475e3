"""Reference SQL of the season statistics and model-table jobs, for checking them against DuckDB.

Each constant is a complete query over views named like the raw tables.
The tests compare their rows with the Spark jobs of :mod:`pennant.plans.season`
and :mod:`pennant.plans.reports`.
"""

from pennant.plans.standings_sql import (
    CLEAN_DAILY_CTE,
    DAILY_FEATURES_CTE,
    FINAL_STANDINGS_SQL,
    OUTLOOK_SQL,
    _score_ctes,
)
from pennant.config import CANDIDATE_FEATURES, DAILY_FEATURES, FINAL_FEATURES, HISTORY_KEYS, PREV_FEATURES
from pennant.operators.stats import (
    PLAYER_BATTING_SPEC,
    PLAYER_DETAIL_SPEC,
    PLAYER_PITCHING_SPEC,
    TEAM_BATTING_SPEC,
    TEAM_FIELDING_SPEC,
    TEAM_PITCHING_SPEC,
    TEAM_RUNNING_SPEC,
)


def _num(c: str) -> str:
    return f"trim(replace(replace({c}, ',', ''), '%', ''))"


def _cell(c: str, kind: str) -> str:
    if kind == "int":
        return f"TRY_CAST({_num(c)} AS INTEGER)"
    if kind == "double":
        return f"TRY_CAST({_num(c)} AS DOUBLE)"
    s = f"trim(replace({c}, ',', ''))"
    mixed = r"'^(\d+)\s+(\d+)/(\d+)$'"
    frac = r"'^(\d+)/(\d+)$'"
    return (f"CASE WHEN regexp_matches({s}, {mixed}) THEN "
            f"TRY_CAST(regexp_extract({s}, {mixed}, 1) AS DOUBLE) + CASE WHEN TRY_CAST(regexp_extract({s}, {mixed}, 3)"
            f" AS DOUBLE) <> 0 THEN TRY_CAST(regexp_extract({s}, {mixed}, 2) AS DOUBLE) / "
            f"TRY_CAST(regexp_extract({s}, {mixed}, 3) AS DOUBLE) END "
            f"WHEN regexp_matches({s}, {frac}) THEN CASE WHEN TRY_CAST(regexp_extract({s}, {frac}, 2) AS DOUBLE) <> 0 "
            f"THEN TRY_CAST(regexp_extract({s}, {frac}, 1) AS DOUBLE) / TRY_CAST(regexp_extract({s}, {frac}, 2) AS DOUBLE)"
            f" END ELSE TRY_CAST({_num(c)} AS DOUBLE) END")


def _team_table(name: str, spec) -> str:
    cols = ", ".join(f"{_cell(src, kind)} AS {out}" for out, src, kind in spec)
    return f"""SELECT league, season, team_t AS team, {cols} FROM (
  SELECT *, trim(team) AS team_t FROM {name}
  QUALIFY row_number() OVER (PARTITION BY league, season, trim(team)
                             ORDER BY TRY_CAST({_num('list_pos')} AS INTEGER) NULLS LAST, list_pos) = 1)"""


def _players(name: str, spec, extra: str = "") -> str:
    cols = ", ".join(f"{_cell(c, k)} AS {c}" for c, k in spec)
    return f"""SELECT league, season, player_id, name_t AS player_name, team_t AS team, {cols} FROM (
  SELECT *, trim(team) AS team_t, trim(nfc_normalize(player_name)) AS name_t FROM {name}
  QUALIFY row_number() OVER (PARTITION BY league, season, player_id, trim(team)
                             ORDER BY TRY_CAST({_num('list_pos')} AS INTEGER) NULLS LAST, player_name) = 1)"""


_DETAIL = ", ".join(f"{_cell(c, k)} AS {c}" for c, k in PLAYER_DETAIL_SPEC)
_B_COLS = ", ".join(c for c, _ in PLAYER_BATTING_SPEC)
_D_COLS = ", ".join("d." + c for c, _ in PLAYER_DETAIL_SPEC)

STATS_CTE = f"""
pb AS ({_players('player_batting', PLAYER_BATTING_SPEC)}),
pd AS (SELECT league, season, player_id, team_t AS team, {_DETAIL} FROM (
  SELECT *, trim(team) AS team_t FROM player_batting_detail
  QUALIFY row_number() OVER (PARTITION BY league, season, player_id, trim(team)
                             ORDER BY TRY_CAST({_num('list_pos')} AS INTEGER) NULLS LAST, player_name) = 1)),
batting AS (
  SELECT b.league, b.season, b.player_id, b.player_name, b.team, {", ".join("b." + c for c, _ in PLAYER_BATTING_SPEC)},
    {_D_COLS}
  FROM pb b LEFT JOIN pd d ON d.league = b.league AND d.season = b.season AND d.player_id = b.player_id
    AND d.team = b.team),
pitching AS ({_players('player_pitching', PLAYER_PITCHING_SPEC)}),
tb AS ({_team_table('team_batting', TEAM_BATTING_SPEC)}),
tb_missing AS (
  SELECT league, season, team, sum(coalesce(r, 0)) AS r, sum(coalesce(h, 0)) AS h, sum(coalesce(hr, 0)) AS hr,
    sum(coalesce(rbi, 0)) AS rbi, sum(coalesce(tb, 0)) AS tb, sum(coalesce(pa, 0)) AS pa, sum(coalesce(ab, 0)) AS ab,
    sum(coalesce(bb, 0)) AS bb, sum(coalesce(so, 0)) AS so, sum(coalesce(hbp, 0)) AS hbp, sum(coalesce(sf, 0)) AS sf
  FROM batting WHERE (league, season) NOT IN (SELECT DISTINCT league, season FROM tb)
  GROUP BY league, season, team),
tb_rebuilt AS (
  SELECT league, season, team,
    CASE WHEN ab <> 0 THEN h::DOUBLE / ab END AS team_avg, r::INTEGER AS team_runs, h::INTEGER AS team_hits,
    hr::INTEGER AS team_hr, rbi::INTEGER AS team_rbi, tb::INTEGER AS team_tb, pa::INTEGER AS team_pa,
    ab::INTEGER AS team_ab,
    CASE WHEN ab + bb + hbp + sf <> 0 THEN (h + bb + hbp)::DOUBLE / (ab + bb + hbp + sf) END AS team_obp,
    CASE WHEN ab <> 0 THEN tb::DOUBLE / ab END AS team_slg,
    CASE WHEN ab + bb + hbp + sf <> 0 THEN (h + bb + hbp)::DOUBLE / (ab + bb + hbp + sf) END
      + CASE WHEN ab <> 0 THEN tb::DOUBLE / ab END AS team_ops,
    bb::INTEGER AS team_bb, so::INTEGER AS team_so
  FROM tb_missing),
tb_all AS (SELECT * FROM tb UNION ALL SELECT * FROM tb_rebuilt),
tp AS ({_team_table('team_pitching', TEAM_PITCHING_SPEC)}),
tf AS ({_team_table('team_fielding', TEAM_FIELDING_SPEC)}),
tr AS ({_team_table('team_running', TEAM_RUNNING_SPEC)}),
team_stats AS (
  SELECT b.*, {", ".join("p." + o for o, _, _ in TEAM_PITCHING_SPEC)},
    {", ".join("f." + o for o, _, _ in TEAM_FIELDING_SPEC)}, {", ".join("r." + o for o, _, _ in TEAM_RUNNING_SPEC)}
  FROM tb_all b
  LEFT JOIN tp p ON p.league = b.league AND p.season = b.season AND p.team = b.team
  LEFT JOIN tf f ON f.league = b.league AND f.season = b.season AND f.team = b.team
  LEFT JOIN tr r ON r.league = b.league AND r.season = b.season AND r.team = b.team),
hit5 AS (
  SELECT * FROM batting WHERE pa >= 30
  QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY pa DESC NULLS LAST, player_id) <= 5),
hit_rank AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY pa DESC NULLS LAST, player_id) AS rn
  FROM hit5),
hitters AS (
  SELECT league, season, team, avg(avg) AS top5_hitter_avg, coalesce(sum(hr), 0)::BIGINT AS top5_hitter_hr_sum,
    coalesce(sum(rbi), 0)::BIGINT AS top5_hitter_rbi_sum, avg(ops) AS top5_hitter_ops_avg,
    avg(obp) AS top5_hitter_obp_avg, avg(slg) AS top5_hitter_slg_avg,
    avg(ops) FILTER (WHERE rn <= 3) AS top3_hitter_ops_avg,
    CASE WHEN avg(ops) > 0 THEN avg(ops) FILTER (WHERE rn <= 3) / avg(ops) END AS ops_concentration
  FROM hit_rank GROUP BY league, season, team),
pit_rank AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY ip DESC NULLS LAST, player_id) AS rn
  FROM pitching),
pitchers AS (
  SELECT league, season, team, avg(era) FILTER (WHERE rn <= 5) AS top5_pitcher_era_avg,
    avg(whip) FILTER (WHERE rn <= 5) AS top5_pitcher_whip_avg,
    coalesce(sum(ip) FILTER (WHERE rn <= 5), 0.0) AS top5_pitcher_ip_sum,
    coalesce(sum(so) FILTER (WHERE rn <= 5), 0)::BIGINT AS top5_pitcher_so_sum,
    coalesce(min(era) FILTER (WHERE ip >= 60), max(era) FILTER (WHERE rn = 1)) AS ace_era
  FROM pit_rank GROUP BY league, season, team),
sfeat AS (
  SELECT s.*, team_runs - team_runs_allowed AS run_differential,
    CASE WHEN team_runs::DOUBLE * team_runs + team_runs_allowed::DOUBLE * team_runs_allowed <> 0
      THEN team_runs::DOUBLE * team_runs / (team_runs::DOUBLE * team_runs
                                            + team_runs_allowed::DOUBLE * team_runs_allowed) END
      AS pythagorean_win_rate,
    CASE WHEN team_bb_allowed <> 0 THEN team_so_pitcher::DOUBLE / team_bb_allowed END AS k_bb_ratio,
    team_slg - team_avg AS iso,
    CASE WHEN team_pa <> 0 THEN team_bb::DOUBLE / team_pa END AS bb_rate,
    h.top5_hitter_avg, h.top5_hitter_hr_sum, h.top5_hitter_rbi_sum, h.top5_hitter_ops_avg,
    h.top5_hitter_obp_avg, h.top5_hitter_slg_avg, h.top3_hitter_ops_avg, h.ops_concentration,
    p.top5_pitcher_era_avg, p.top5_pitcher_whip_avg, p.top5_pitcher_ip_sum, p.top5_pitcher_so_sum, p.ace_era,
    p.top5_pitcher_era_avg - p.ace_era AS ace_era_gap
  FROM team_stats s
  LEFT JOIN hitters h ON h.league = s.league AND h.season = s.season AND h.team = s.team
  LEFT JOIN pitchers p ON p.league = s.league AND p.season = s.season AND p.team = s.team)
"""

PLAYER_BATTING_SQL = "WITH " + STATS_CTE + "SELECT * FROM batting"
PLAYER_PITCHING_SQL = "WITH " + STATS_CTE + "SELECT * FROM pitching"
TEAM_STATS_SQL = "WITH " + STATS_CTE + "SELECT * FROM team_stats"
SEASON_FEATURES_SQL = "WITH " + STATS_CTE + "SELECT * FROM sfeat"

LEAGUE_ENVIRONMENT_SQL = "WITH " + STATS_CTE + r"""
SELECT league, season, count(*) AS teams, avg(team_avg) AS avg_avg, avg(team_ops) AS avg_ops, avg(team_hr) AS avg_hr,
  avg(team_era) AS avg_era, avg(team_whip) AS avg_whip,
  CASE WHEN sum(team_ip) FILTER (WHERE team_so_pitcher IS NOT NULL AND team_ip IS NOT NULL) <> 0
       THEN 9 * sum(team_so_pitcher) FILTER (WHERE team_so_pitcher IS NOT NULL AND team_ip IS NOT NULL)
            / sum(team_ip) FILTER (WHERE team_so_pitcher IS NOT NULL AND team_ip IS NOT NULL) END AS k_per9
FROM sfeat GROUP BY league, season
"""

LEADERBOARDS_SQL = "WITH " + STATS_CTE + r"""
SELECT league, season, 'ops' AS board, position::INTEGER AS position, player_id, player_name, team, value FROM (
  SELECT *, ops AS value, row_number() OVER (PARTITION BY league, season ORDER BY ops DESC NULLS LAST, player_id, team)
    AS position FROM batting) WHERE position <= 10
UNION ALL
SELECT league, season, 'era', position::INTEGER, player_id, player_name, team, value FROM (
  SELECT *, era AS value, row_number() OVER (PARTITION BY league, season ORDER BY era ASC NULLS LAST, player_id, team)
    AS position FROM pitching) WHERE position <= 10
"""

_HIST = ["pythagorean_win_rate", "run_differential", "team_era", "k_bb_ratio", "top5_hitter_ops_avg", "ace_era",
         "iso", "ops_concentration", "bb_rate", "top5_pitcher_era_avg"]

HISTORY_CTE = STATS_CTE + """,
history AS (
  SELECT f.league, f.season + 1 AS season, f.team,
    """ + ",\n    ".join(f"f.{k}::DOUBLE AS prev_{k}" for k in _HIST) + ",\n    " + ",\n    ".join(
    f"CASE WHEN f.{k} IS NOT NULL AND f2.{k} IS NOT NULL AND f3.{k} IS NOT NULL "
    f"THEN (f.{k}::DOUBLE + f2.{k} + f3.{k}) / 3.0 END AS avg3yr_{k}" for k in _HIST) + ",\n    " + ",\n    ".join(
    f"f.{k}::DOUBLE - f2.{k} AS trend_{k}" for k in _HIST) + """
  FROM sfeat f
  LEFT JOIN sfeat f2 ON f2.league = f.league AND f2.team = f.team AND f2.season = f.season - 1
  LEFT JOIN sfeat f3 ON f3.league = f.league AND f3.team = f.team AND f3.season = f.season - 2)
"""

HISTORY_FEATURES_SQL = "WITH " + HISTORY_CTE + "SELECT * FROM history"

DEVIATION_FEATURES_SQL = "WITH " + HISTORY_CTE + "SELECT league, season, team, " + ", ".join(
    f"prev_{k} - avg3yr_{k} AS dev_{k}" for k in _HIST) + " FROM history"

_GAMES = f"""games AS (SELECT league, season, trim(team) AS team, {_cell('g', 'int')} AS g FROM team_pitching
  QUALIFY row_number() OVER (PARTITION BY league, season, trim(team)
                             ORDER BY TRY_CAST({_num('list_pos')} AS INTEGER) NULLS LAST, list_pos) = 1)"""

EXPOSURE_RATES_SQL = "WITH " + STATS_CTE + ", " + _GAMES + """
SELECT s.league, s.season, s.team, """ + ", ".join(
    f"CASE WHEN g.g <> 0 THEN s.{c}::DOUBLE / g.g END AS {o}" for c, o in [
        ("team_runs", "runs_per_game"), ("team_hr", "hr_per_game"), ("team_rbi", "rbi_per_game"),
        ("team_runs_allowed", "runs_allowed_per_game"), ("team_errors", "errors_per_game"),
        ("team_sb", "sb_per_game")]) + """,
  CASE WHEN s.team_ip <> 0 THEN s.team_so_pitcher::DOUBLE * 9 / s.team_ip END AS so_per9,
  CASE WHEN s.team_ip <> 0 THEN s.team_bb_allowed::DOUBLE * 9 / s.team_ip END AS bb_per9
FROM team_stats s LEFT JOIN games g ON g.league = s.league AND g.season = s.season AND g.team = s.team
"""

TOP_CONTRIBUTORS_SQL = "WITH " + STATS_CTE + r""",
bp AS (SELECT * FROM batting QUALIFY row_number() OVER (PARTITION BY league, season, team
                                                        ORDER BY pa DESC NULLS LAST, player_id) <= 5),
bx AS (SELECT * FROM batting QUALIFY row_number() OVER (PARTITION BY league, season, team
                                                        ORDER BY xr DESC NULLS LAST, player_id) <= 5),
pi AS (SELECT * FROM pitching QUALIFY row_number() OVER (PARTITION BY league, season, team
                                                         ORDER BY ip DESC NULLS LAST, player_id) <= 5),
a AS (SELECT league, season, team, coalesce(sum(hr), 0)::BIGINT AS pa_top5_hr_sum,
        coalesce(sum(rbi), 0)::BIGINT AS pa_top5_rbi_sum, coalesce(sum(h), 0)::BIGINT AS pa_top5_h_sum,
        coalesce(sum(tb), 0)::BIGINT AS pa_top5_tb_sum, coalesce(sum(pa), 0)::BIGINT AS pa_top5_pa_sum
      FROM bp GROUP BY ALL),
b AS (SELECT league, season, team, coalesce(sum(xr), 0.0) AS xr_top5_xr_sum, avg(gpa) AS xr_top5_gpa_avg,
        avg(isop) AS xr_top5_isop_avg FROM bx GROUP BY ALL),
c AS (SELECT league, season, team, coalesce(sum(ip), 0.0) AS ip_top5_ip_sum, coalesce(sum(so), 0)::BIGINT
        AS ip_top5_so_sum, coalesce(sum(bb), 0)::BIGINT AS ip_top5_bb_sum, coalesce(sum(hr), 0)::BIGINT
        AS ip_top5_hr_sum, avg(era) AS ip_top5_era_avg, avg(whip) AS ip_top5_whip_avg FROM pi GROUP BY ALL),
k AS (SELECT league, season, team FROM a UNION SELECT league, season, team FROM c)
SELECT k.league, k.season, k.team, pa_top5_hr_sum, pa_top5_rbi_sum, pa_top5_h_sum, pa_top5_tb_sum, pa_top5_pa_sum,
  xr_top5_xr_sum, xr_top5_gpa_avg, xr_top5_isop_avg, ip_top5_ip_sum, ip_top5_so_sum, ip_top5_bb_sum,
  ip_top5_hr_sum, ip_top5_era_avg, ip_top5_whip_avg
FROM k LEFT JOIN a USING (league, season, team) LEFT JOIN b USING (league, season, team)
  LEFT JOIN c USING (league, season, team)
"""

SEASON_EXTREMES_SQL = "WITH " + STATS_CTE + r""",
long AS (
  SELECT league, season, team, 'team_ops' AS metric, team_ops AS value, true AS hb FROM sfeat
  UNION ALL SELECT league, season, team, 'pythagorean_win_rate', pythagorean_win_rate, true FROM sfeat
  UNION ALL SELECT league, season, team, 'team_era', team_era, false FROM sfeat)
SELECT league, season, metric, avg(value) AS mean,
  arg_min(team, (CASE WHEN hb THEN -value ELSE value END, team)) AS best_team,
  arg_min(value, (CASE WHEN hb THEN -value ELSE value END, team)) AS best_value,
  arg_min(team, (CASE WHEN hb THEN value ELSE -value END, team)) AS worst_team,
  arg_min(value, (CASE WHEN hb THEN value ELSE -value END, team)) AS worst_value
FROM long WHERE value IS NOT NULL GROUP BY league, season, metric
"""


# Training and scoring rows: daily features of league-seasons with season features the season before.
MODEL_ROWS_CTE = DAILY_FEATURES_CTE + ", " + HISTORY_CTE + r""",
labels AS (""" + FINAL_STANDINGS_SQL + r"""),
lab_pairs AS (SELECT DISTINCT league, season, true AS labelled FROM labels),
prior_pairs AS (SELECT DISTINCT league, season + 1 AS season FROM sfeat),
model AS (
  SELECT f.league, f.season, f.date, f.team, """ + ", ".join(
    "f.home_win_rate - f.away_win_rate AS home_away_win_diff" if c == "home_away_win_diff" else "f." + c
    for c in DAILY_FEATURES) + ", " + ", ".join("h.prev_" + k for k in HISTORY_KEYS) + ", " + ", ".join(
    f"(1 - f.games_played_ratio) * h.avg3yr_{k} AS dyn_{k}" for k in HISTORY_KEYS) + r""",
    coalesce(lp.labelled, false) AS labelled, l.postseason
  FROM features f
  JOIN prior_pairs pp ON pp.league = f.league AND pp.season = f.season
  LEFT JOIN history h ON h.league = f.league AND h.season = f.season AND h.team = f.team
  LEFT JOIN lab_pairs lp ON lp.league = f.league AND lp.season = f.season
  LEFT JOIN labels l ON l.league = f.league AND l.season = f.season AND l.team = f.team)
"""

_MODEL_COLS = "league, season, date, team, " + ", ".join(CANDIDATE_FEATURES)

TRAINING_TABLE_SQL = "WITH " + MODEL_ROWS_CTE + "SELECT " + _MODEL_COLS + ", postseason FROM model WHERE labelled"
SCORING_TABLE_SQL = "WITH " + MODEL_ROWS_CTE + "SELECT " + _MODEL_COLS + " FROM model WHERE NOT labelled"
STACK_MODEL_TABLES_SQL = ("WITH " + MODEL_ROWS_CTE + "SELECT CASE WHEN labelled THEN 'train' ELSE 'score' END AS source, "
                          + _MODEL_COLS + ", CASE WHEN labelled THEN postseason END AS postseason FROM model")

NULL_PROFILE_SQL = "WITH " + MODEL_ROWS_CTE + r""",
t AS (SELECT * FROM model WHERE labelled),
n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE """ + " OR ".join(f"{c} IS NULL" for c in CANDIDATE_FEATURES) + r""")
        AS incomplete FROM t)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, n.rows, (SELECT count(*) FROM t WHERE {c} IS NULL) AS nulls, "
    f"(SELECT count(*) FROM t WHERE {c} IS NULL)::DOUBLE / n.rows AS null_rate, "
    f"n.incomplete::DOUBLE / n.rows AS incomplete_share FROM n" for c in CANDIDATE_FEATURES)

_LONG = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, * EXCLUDE ({c}) FROM src"
                           for c in CANDIDATE_FEATURES)

LABEL_CORRELATION_SQL = "WITH " + MODEL_ROWS_CTE + r""",
src AS (SELECT * FROM model WHERE labelled AND postseason IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY date DESC) = 1),
long AS (""" + _LONG + r"""),
names AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in CANDIDATE_FEATURES) + r"""]) AS feature),
agg AS (
  SELECT feature, count(*) AS n,
    CASE WHEN count(*) >= 2 AND stddev_pop(value) * stddev_pop(postseason::DOUBLE) > 0
         THEN covar_pop(value, postseason::DOUBLE) / (stddev_pop(value) * stddev_pop(postseason::DOUBLE)) END AS corr
  FROM long WHERE value IS NOT NULL GROUP BY feature)
SELECT names.feature, coalesce(agg.n, 0) AS n, agg.corr FROM names LEFT JOIN agg USING (feature)
"""

PROGRESS_PROFILE_SQL = "WITH " + MODEL_ROWS_CTE + r""",
src AS (SELECT *, CASE WHEN games_played_ratio <= 0.10 THEN 'early'
                      WHEN games_played_ratio >= 0.25 AND games_played_ratio <= 0.50 THEN 'mid'
                      WHEN games_played_ratio >= 0.90 THEN 'late' END AS band
        FROM model WHERE labelled),
long AS (""" + _LONG + r""")
SELECT feature, band, count(value) AS n, avg(value) AS mean FROM long WHERE band IS NOT NULL GROUP BY feature, band
"""

_OPENING = ["rank", "games", "win_rate"] + PREV_FEATURES + ["postseason"]

OPENING_SNAPSHOT_SQL = "WITH " + MODEL_ROWS_CTE + r"""
SELECT league, season, team, min(date) AS first_date, """ + ", ".join(
    f"arg_min({c}, date) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _OPENING) + r"""
FROM model WHERE labelled GROUP BY league, season, team
"""

COHORT_PROFILE_SQL = "WITH " + STATS_CTE + r""",
labels AS (""" + FINAL_STANDINGS_SQL + r"""),
rows AS (SELECT f.*, l.postseason FROM sfeat f JOIN labels l ON l.league = f.league AND l.season = f.season
         AND l.team = f.team),
long AS (
  SELECT 'team_era' AS metric, team_era::DOUBLE AS value, postseason FROM rows
  UNION ALL SELECT 'team_ops', team_ops::DOUBLE, postseason FROM rows
  UNION ALL SELECT 'run_differential', run_differential::DOUBLE, postseason FROM rows),
agg AS (
  SELECT metric, avg(value) FILTER (WHERE postseason = 1) AS qualifier_mean,
    avg(value) FILTER (WHERE postseason = 0) AS other_mean, avg(value) AS overall_mean,
    stddev_pop(value) AS overall_std
  FROM long WHERE value IS NOT NULL GROUP BY metric)
SELECT metric, qualifier_mean, other_mean, overall_mean, overall_std, qualifier_mean - other_mean AS diff,
  CASE WHEN other_mean IS NOT NULL AND other_mean <> 0 THEN 100 * (qualifier_mean - other_mean) / abs(other_mean) END
    AS pct_diff
FROM agg
"""

TEAM_MASTER_SQL = "WITH " + CLEAN_DAILY_CTE + ", " + STATS_CTE + r""",
last AS (SELECT league, season, max(date) AS date FROM clean GROUP BY league, season)
SELECT c.league, c.season, c.team, c.date, c.rank, c.games, c.wins, c.losses, c.draws, c.win_rate, c.games_behind,
  f.team_avg, f.team_ops, f.team_hr, f.team_era, f.team_whip, f.run_differential
FROM clean c JOIN last ON last.league = c.league AND last.season = c.season AND last.date = c.date
LEFT JOIN sfeat f ON f.league = c.league AND f.season = c.season AND f.team = c.team
"""

SAMPLE_WEIGHTS_SQL = "WITH " + MODEL_ROWS_CTE + r""",
t AS (SELECT * FROM model WHERE labelled AND postseason IS NOT NULL),
g AS (SELECT count(*) AS n, count(*) FILTER (WHERE postseason = 0) AS n0, count(*) FILTER (WHERE postseason = 1) AS n1,
        min(season) AS smin, max(season) AS smax FROM t),
w AS (
  SELECT t.league, t.season, t.date, t.team,
    0.3 + 0.7 * (t.season - g.smin) / greatest(g.smax - g.smin, 1)::DOUBLE AS recency_weight,
    0.4 + 0.6 * t.games_played_ratio AS stage_weight,
    CASE WHEN t.postseason = 1 THEN g.n0::DOUBLE / greatest(g.n1, 1) ELSE 1.0 END AS positive_weight,
    g.n / (2.0 * CASE WHEN t.postseason = 1 THEN g.n1 ELSE g.n0 END) AS balanced_weight
  FROM t, g)
SELECT *, balanced_weight * recency_weight AS forest_weight, positive_weight * recency_weight AS booster_weight,
  balanced_weight AS logistic_weight
FROM w
"""

_PREV_FILL = MODEL_ROWS_CTE + r""",
both_sides AS (SELECT CASE WHEN labelled THEN 'train' ELSE 'score' END AS side, * FROM model),
sm AS (SELECT season, """ + ", ".join(f"avg(prev_{k}) AS m_{k}" for k in HISTORY_KEYS) + r"""
       FROM both_sides WHERE side = 'train' GROUP BY season),
fb AS (SELECT """ + ", ".join(f"avg(m_{k}) AS f_{k}" for k in HISTORY_KEYS) + r""" FROM sm),
filled AS (
  SELECT b.* EXCLUDE (""" + ", ".join(f"prev_{k}" for k in HISTORY_KEYS) + "), " + ", ".join(
    f"coalesce(b.prev_{k}, CASE WHEN sm.season IS NOT NULL THEN sm.m_{k} ELSE fb.f_{k} END) AS prev_{k}"
    for k in HISTORY_KEYS) + r"""
  FROM both_sides b LEFT JOIN sm ON sm.season = b.season, fb)
"""

IMPUTE_GROUP_MEAN_SQL = "WITH " + _PREV_FILL + "SELECT side, league, season, date, team, " + ", ".join(
    f"prev_{k}" for k in HISTORY_KEYS) + " FROM filled"

_ZERO_FIRST = ["dyn_" + k for k in HISTORY_KEYS] + ["win_rate_delta_30d", "rank_delta_30d", "games_behind_5th",
                                                    "wins_to_5th"]


def _rule(c: str) -> str:
    if c in _ZERO_FIRST:
        return f"coalesce({c}::DOUBLE, 0.0) AS {c}"
    if c in ("recent20_win_rate", "recent30_win_rate"):
        return f"coalesce({c}::DOUBLE, win_rate::DOUBLE, 0.5) AS {c}"
    return f"coalesce({c}::DOUBLE, 0.0) AS {c}"


IMPUTE_RULES_SQL = "WITH " + _PREV_FILL + "SELECT side, league, season, date, team, " + ", ".join(
    _rule(c) for c in CANDIDATE_FEATURES) + " FROM filled"


PREPARE_FEATURES_SQL = "WITH " + MODEL_ROWS_CTE + r""",
train AS (SELECT * FROM model WHERE labelled),
med AS (SELECT """ + ", ".join(f"coalesce(median({f}::DOUBLE), 0.0) AS md_{f}" for f in FINAL_FEATURES) + r""" FROM train),
mom AS (SELECT """ + ", ".join(
    f"avg(coalesce({f}::DOUBLE, med.md_{f})) AS mu_{f}, "
    f"CASE WHEN stddev_pop(coalesce({f}::DOUBLE, med.md_{f})) = 0 THEN 1.0 "
    f"ELSE stddev_pop(coalesce({f}::DOUBLE, med.md_{f})) END AS sd_{f}" for f in FINAL_FEATURES) + r"""
  FROM train, med)
SELECT CASE WHEN labelled THEN 'train' ELSE 'score' END AS side, league, season, date, team, """ + ", ".join(
    f"(coalesce({f}::DOUBLE, med.md_{f}) - mom.mu_{f}) / mom.sd_{f} AS {f}" for f in FINAL_FEATURES) + r"""
FROM model, med, mom
"""

MERGE_EXTRA_COLUMNS_SQL = r"""
SELECT b.league, b.season, b.list_pos, b.player_id, b.player_name, b.team, b.avg, b.pa, b.hr, b.ops,
  d.xbh, d.go, d.ao, d.go_ao, d.gw_rbi, d.bb_k, d.p_pa, d.isop, d.xr, d.gpa
FROM player_batting b LEFT JOIN player_batting_detail d
  ON d.league = b.league AND d.season = b.season AND d.player_id = b.player_id AND d.team = b.team
"""

ALIGN_PAIR_SQL = r"""
WITH kb AS (SELECT DISTINCT league, season, player_id, team FROM player_batting),
kd AS (SELECT DISTINCT league, season, player_id, team FROM player_batting_detail),
shared AS (SELECT kb.* FROM kb JOIN kd ON kb.league IS NOT DISTINCT FROM kd.league
  AND kb.season IS NOT DISTINCT FROM kd.season AND kb.player_id IS NOT DISTINCT FROM kd.player_id
  AND kb.team IS NOT DISTINCT FROM kd.team),
scopes AS (SELECT DISTINCT league, season FROM shared),
sides AS (
  SELECT 'basic' AS side, league, season, player_id, player_name, team, list_pos FROM player_batting
  UNION ALL
  SELECT 'detail', league, season, player_id, player_name, team, list_pos FROM player_batting_detail)
SELECT s.* FROM sides s
WHERE NOT EXISTS (SELECT 1 FROM scopes c WHERE c.league = s.league AND c.season = s.season)
   OR EXISTS (SELECT 1 FROM shared k WHERE k.league IS NOT DISTINCT FROM s.league
              AND k.season IS NOT DISTINCT FROM s.season AND k.player_id IS NOT DISTINCT FROM s.player_id
              AND k.team IS NOT DISTINCT FROM s.team)
"""

APPEND_UNSEEN_SQL = r"""
WITH unseen AS (
  SELECT d.* FROM player_batting_detail d
  WHERE NOT EXISTS (SELECT 1 FROM player_batting b WHERE b.league = d.league AND b.season = d.season
                    AND b.player_id = d.player_id AND b.team = d.team)
  QUALIFY row_number() OVER (PARTITION BY league, season, player_id, team
                             ORDER BY TRY_CAST(list_pos AS INTEGER) NULLS LAST, player_name) = 1)
SELECT 'base' AS source, league, season, list_pos, player_id, player_name, team, avg FROM player_batting
UNION ALL
SELECT 'supplement', league, season, list_pos, player_id, player_name, team, avg FROM unseen
"""

TREND_DIRECTION_SQL = "WITH env AS (" + LEAGUE_ENVIRONMENT_SQL + r"""),
r AS (SELECT *, row_number() OVER (PARTITION BY league ORDER BY season DESC) AS n FROM env),
long AS (
  SELECT league, season, n, 'avg_avg' AS metric, avg_avg AS value, true AS hb FROM r WHERE n <= 2
  UNION ALL SELECT league, season, n, 'k_per9', k_per9, true FROM r WHERE n <= 2
  UNION ALL SELECT league, season, n, 'avg_era', avg_era, false FROM r WHERE n <= 2
  UNION ALL SELECT league, season, n, 'avg_whip', avg_whip, false FROM r WHERE n <= 2),
a AS (
  SELECT league, metric, max(season) FILTER (WHERE n = 1) AS season, max(value) FILTER (WHERE n = 1) AS latest,
    CASE WHEN count(*) FILTER (WHERE n = 2) > 0 THEN max(value) FILTER (WHERE n = 2)
         ELSE max(value) FILTER (WHERE n = 1) END AS previous, bool_or(hb) AS hb
  FROM long GROUP BY league, metric)
SELECT league, metric, season, latest, previous, latest - previous AS delta,
  CASE WHEN latest - previous IS NULL THEN NULL WHEN abs(latest - previous) < 1e-9 THEN 'flat'
       WHEN (hb AND latest - previous > 0) OR (NOT hb AND latest - previous < 0) THEN 'improved'
       ELSE 'worsened' END AS direction
FROM a
"""


TRAJECTORY_CLASS_SQL = "WITH o AS (" + OUTLOOK_SQL + "), labels AS (" + FINAL_STANDINGS_SQL + r"""),
recent AS (SELECT league, season FROM (SELECT DISTINCT league, season FROM labels)
           QUALIFY row_number() OVER (PARTITION BY league ORDER BY season DESC) <= 4),
hist AS (
  SELECT l.league, l.team, list(l.final_rank ORDER BY l.season) AS past
  FROM labels l JOIN recent r ON r.league = l.league AND r.season = l.season
  WHERE l.final_rank IS NOT NULL GROUP BY l.league, l.team HAVING count(*) = 4),
j AS (
  SELECT o.league, o.season, o.team, list_append(h.past, o.rank) AS ranks
  FROM o JOIN hist h ON h.league = o.league AND h.team = o.team WHERE o.rank IS NOT NULL),
k AS (
  SELECT *, len(list_filter(ranks, lambda x: x <= 5))::INTEGER AS top5_seasons, ranks[5] AS cur, ranks[4] AS prev,
    list_max(ranks) AS worst, list_min(ranks) AS best FROM j)
SELECT league, season, team, ranks, top5_seasons,
  CASE WHEN top5_seasons = 5 THEN 'steady_top' WHEN cur = 1 THEN 'new_leader'
       WHEN cur <= 5 AND prev > 5 THEN 'rebound' WHEN cur <= 5 AND top5_seasons >= 3 THEN 'top_return'
       WHEN cur <= 5 THEN 'early_top5' WHEN cur >= 9 AND worst >= 9 THEN 'stuck_bottom'
       WHEN worst - best >= 5 THEN 'volatile' ELSE 'middle' END AS trajectory
FROM k
"""

STANDINGS_HIGHLIGHTS_SQL = "WITH o AS (" + OUTLOOK_SQL + "), m AS (" + TEAM_MASTER_SQL + r"""),
j AS (SELECT m.league, m.season, m.team, m.rank, m.win_rate, m.team_era, o.prob_norm, o.pick, o.rank AS o_rank
      FROM m JOIN o ON o.league = m.league AND o.season = m.season AND o.team = m.team),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY league, season ORDER BY rank ASC NULLS LAST, win_rate DESC NULLS LAST, team) AS lead,
    row_number() OVER (PARTITION BY league, season ORDER BY rank DESC NULLS LAST, win_rate ASC NULLS LAST, team) AS last,
    row_number() OVER (PARTITION BY league, season ORDER BY team_era ASC NULLS LAST, team) AS best,
    row_number() OVER (PARTITION BY league, season ORDER BY team_era DESC NULLS LAST, team) AS worst,
    row_number() OVER (PARTITION BY league, season ORDER BY prob_norm DESC NULLS LAST, team) AS p
  FROM j),
a AS (
  SELECT league, season, max(team) FILTER (WHERE lead = 1) AS leader, max(team) FILTER (WHERE last = 1) AS last_place,
    max(team) FILTER (WHERE best = 1) AS best_era_team, max(team) FILTER (WHERE worst = 1) AS worst_era_team,
    list(team ORDER BY p) FILTER (WHERE p <= 4) AS top_four,
    coalesce(max(team) FILTER (WHERE p = 5), arg_max(team, p)) AS bubble,
    arg_min(team, p) FILTER (WHERE o_rank <= 5 AND pick = 0) AS up
  FROM r GROUP BY league, season)
SELECT league, season, leader, last_place, best_era_team, worst_era_team, coalesce(top_four, []) AS top_four, bubble,
  coalesce(up, bubble) AS upset
FROM a
"""

MINMAX_PROFILE_SQL = "WITH o AS (" + OUTLOOK_SQL + "), " + HISTORY_CTE + r""",
pairs AS (SELECT DISTINCT league, season FROM o),
rows AS (SELECT h.* FROM history h JOIN pairs p ON p.league = h.league AND p.season = h.season),
long AS (""" + " UNION ALL ".join(
    f"SELECT league, season, team, '{m}' AS metric, {m} AS value FROM rows" for m in [
        "prev_pythagorean_win_rate", "prev_run_differential", "prev_team_era", "prev_ace_era",
        "prev_top5_hitter_ops_avg", "prev_iso"]) + r"""),
s AS (
  SELECT *, min(value) OVER (PARTITION BY league, season, metric) AS lo,
    max(value) OVER (PARTITION BY league, season, metric) AS hi FROM long),
sc AS (
  SELECT league, season, team, metric, value,
    CASE WHEN value IS NOT NULL AND hi <> lo THEN
      CASE WHEN metric IN ('prev_team_era', 'prev_ace_era') THEN 1 - (value - lo) / (hi - lo)
           ELSE (value - lo) / (hi - lo) END END AS scaled
  FROM s),
pk AS (SELECT league, season, team FROM o WHERE pick = 1)
SELECT sc.*, coalesce(pk.team IS NOT NULL AND sc.scaled IS NOT NULL AND row_number() OVER (
    PARTITION BY sc.league, sc.season, sc.team ORDER BY sc.scaled DESC NULLS LAST, sc.metric) = 1, false)
  AS strongest
FROM sc LEFT JOIN pk ON pk.league = sc.league AND pk.season = sc.season AND pk.team = sc.team
"""

PROBABILITY_GRID_SQL = "WITH " + DAILY_FEATURES_CTE.replace("FROM standings_daily)", """FROM standings_daily
  WHERE (league, season) IN (
    SELECT d.league, d.season FROM (SELECT DISTINCT league, season FROM standings_daily) d
    LEFT JOIN (SELECT league, max(season) AS last FROM standings_final GROUP BY league) l ON l.league = d.league
    WHERE l.last IS NULL OR d.season > l.last))""", 1) + _score_ctes("features") + r""",
normed AS (
  SELECT league, season, date, team, CASE WHEN sum(standing_score) OVER (PARTITION BY league, season, date) <> 0
    THEN 5 * standing_score / sum(standing_score) OVER (PARTITION BY league, season, date) END AS raw_norm
  FROM with_score),
daily AS (SELECT league, season, date, team, CASE WHEN raw_norm > 1 THEN 1.0 ELSE raw_norm END AS prob_norm FROM normed),
teams AS (SELECT DISTINCT league, season, team FROM daily),
dates AS (SELECT DISTINCT league, season, date FROM daily),
last AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY date DESC) = 1),
ord AS (SELECT league, season, team, row_number() OVER (PARTITION BY league, season
                                                      ORDER BY prob_norm DESC NULLS LAST, team)::INTEGER AS team_order
        FROM last)
SELECT t.league, t.season, t.team, d.date, y.prob_norm, o.team_order
FROM teams t JOIN dates d ON d.league = t.league AND d.season = t.season
LEFT JOIN daily y ON y.league = t.league AND y.season = t.season AND y.team = t.team AND y.date = d.date
LEFT JOIN ord o ON o.league = t.league AND o.season = t.season AND o.team = t.team
"""

_EXPOSURE_BODY = EXPOSURE_RATES_SQL[EXPOSURE_RATES_SQL.index("SELECT s.league"):]
_TOP_BODY_START = TOP_CONTRIBUTORS_SQL.index("bp AS (")
_TOP_CTES = TOP_CONTRIBUTORS_SQL[_TOP_BODY_START:TOP_CONTRIBUTORS_SQL.index("SELECT k.league")]
_TOP_SELECT = TOP_CONTRIBUTORS_SQL[TOP_CONTRIBUTORS_SQL.index("SELECT k.league"):]

PRIOR_PROFILE_SQL = "WITH " + STATS_CTE + ", " + _GAMES + ", " + _TOP_CTES + r""",
topc AS (""" + _TOP_SELECT + r"""),
exp AS (""" + _EXPOSURE_BODY + r"""),
labels AS (""" + FINAL_STANDINGS_SQL + r"""),
teams AS (
  SELECT DISTINCT league, season, trim(team) AS team FROM (
    SELECT league, season, team FROM team_batting UNION ALL SELECT league, season, team FROM team_pitching
    UNION ALL SELECT league, season, team FROM team_fielding UNION ALL SELECT league, season, team FROM team_running
    UNION ALL SELECT league, season, team FROM standings_final)),
seasons AS (
  SELECT DISTINCT league, season FROM (
    SELECT league, season FROM standings_daily UNION ALL SELECT league, season FROM standings_final
    UNION ALL SELECT league, season FROM team_batting UNION ALL SELECT league, season FROM team_pitching
    UNION ALL SELECT league, season FROM team_fielding UNION ALL SELECT league, season FROM team_running)),
spine AS (
  SELECT t.league, t.season + 1 AS season, t.team FROM teams t
  JOIN seasons s ON s.league = t.league AND s.season = t.season + 1)
SELECT sp.league, sp.season, sp.team, l.final_rank AS prev_final_rank, l.postseason AS prev_postseason, """ + ", ".join(
    f"e.{c} AS prev_{c}" for c in ["runs_per_game", "hr_per_game", "rbi_per_game", "runs_allowed_per_game",
                                   "errors_per_game", "sb_per_game", "so_per9", "bb_per9"]) + ", " + ", ".join(
    f"tp.{c} AS prev_{c}" for c in ["pa_top5_hr_sum", "pa_top5_rbi_sum", "pa_top5_h_sum", "pa_top5_tb_sum",
                                    "pa_top5_pa_sum", "xr_top5_xr_sum", "xr_top5_gpa_avg", "xr_top5_isop_avg",
                                    "ip_top5_ip_sum", "ip_top5_so_sum", "ip_top5_bb_sum", "ip_top5_hr_sum",
                                    "ip_top5_era_avg", "ip_top5_whip_avg"]) + r"""
FROM spine sp
LEFT JOIN labels l ON l.league = sp.league AND l.season = sp.season - 1 AND l.team = sp.team
LEFT JOIN exp e ON e.league = sp.league AND e.season = sp.season - 1 AND e.team = sp.team
LEFT JOIN topc tp ON tp.league = sp.league AND tp.season = sp.season - 1 AND tp.team = sp.team
"""
