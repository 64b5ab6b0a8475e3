"""Reference SQL of the standings jobs, for checking them against an independent engine.

Each constant is a complete query over views named like the raw tables
(``standings_daily``, ``standings_final``) in DuckDB's dialect.  The tests
run them in DuckDB and compare their rows with the Spark jobs of
:mod:`pennant.plans.standings` and :mod:`pennant.plans.evaluation`.
"""

# Cleaned daily standings: newest delivery per team-day, every cell decoded.
CLEAN_DAILY_CTE = r"""
dated AS (
  SELECT *, trim(team) AS team_t,
    coalesce(try_strptime(trim(posted), '%Y%m%d'), try_strptime(trim(posted), '%Y-%m-%d'),
             try_strptime(trim(posted), '%Y.%m.%d'))::DATE AS d
  FROM standings_daily),
newest AS (
  SELECT * FROM dated WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY league, season, team_t, d ORDER BY fetched_at DESC) = 1),
cells AS (
  SELECT league, season, d AS date, team_t AS team,
    TRY_CAST(trim(replace(replace(rank, ',', ''), '%', '')) AS INTEGER) AS rank,
    TRY_CAST(trim(replace(replace(games, ',', ''), '%', '')) AS INTEGER) AS games,
    TRY_CAST(trim(replace(replace(wins, ',', ''), '%', '')) AS INTEGER) AS wins,
    TRY_CAST(trim(replace(replace(losses, ',', ''), '%', '')) AS INTEGER) AS losses,
    TRY_CAST(trim(replace(replace(draws, ',', ''), '%', '')) AS INTEGER) AS draws,
    TRY_CAST(trim(replace(replace(win_rate, ',', ''), '%', '')) AS DOUBLE) AS win_rate,
    TRY_CAST(trim(replace(replace(games_behind, ',', ''), '%', '')) AS DOUBLE) AS games_behind,
    coalesce(TRY_CAST(regexp_extract(coalesce(recent_10, ''), '(\d+)승', 1) AS INTEGER), 0) AS recent10_wins,
    coalesce(TRY_CAST(regexp_extract(coalesce(recent_10, ''), '(\d+)무', 1) AS INTEGER), 0) AS recent10_draws,
    coalesce(TRY_CAST(regexp_extract(coalesce(recent_10, ''), '(\d+)패', 1) AS INTEGER), 0) AS recent10_losses,
    CASE WHEN contains(coalesce(streak, ''), '승') THEN 1 WHEN contains(coalesce(streak, ''), '패') THEN -1
         ELSE 0 END AS streak_type,
    coalesce(TRY_CAST(regexp_extract(coalesce(streak, ''), '(\d+)', 1) AS INTEGER), 0) AS streak_count,
    CASE WHEN regexp_full_match(trim(coalesce(home_record, '')), '(\d+)-(\d+)-(\d+)')
         THEN trim(home_record) END AS home_t,
    CASE WHEN regexp_full_match(trim(coalesce(away_record, '')), '(\d+)-(\d+)-(\d+)')
         THEN trim(away_record) END AS away_t
  FROM newest),
split AS (
  SELECT *,
    coalesce(TRY_CAST(split_part(home_t, '-', 1) AS INTEGER), 0) AS home_wins,
    coalesce(TRY_CAST(split_part(home_t, '-', 2) AS INTEGER), 0) AS home_draws,
    coalesce(TRY_CAST(split_part(home_t, '-', 3) AS INTEGER), 0) AS home_losses,
    coalesce(TRY_CAST(split_part(away_t, '-', 1) AS INTEGER), 0) AS away_wins,
    coalesce(TRY_CAST(split_part(away_t, '-', 2) AS INTEGER), 0) AS away_draws,
    coalesce(TRY_CAST(split_part(away_t, '-', 3) AS INTEGER), 0) AS away_losses
  FROM cells),
clean AS (
  SELECT league, season, date, team, rank, games, wins, losses, draws, win_rate, games_behind,
    recent10_wins, recent10_draws, recent10_losses,
    CASE WHEN recent10_wins + recent10_draws + recent10_losses > 0
         THEN recent10_wins::DOUBLE / (recent10_wins + recent10_draws + recent10_losses) ELSE 0.0 END
      AS recent10_win_rate,
    streak_type, streak_count, home_wins, home_draws, home_losses,
    CASE WHEN home_wins + home_draws + home_losses > 0
         THEN home_wins::DOUBLE / (home_wins + home_draws + home_losses) ELSE 0.0 END AS home_win_rate,
    away_wins, away_draws, away_losses,
    CASE WHEN away_wins + away_draws + away_losses > 0
         THEN away_wins::DOUBLE / (away_wins + away_draws + away_losses) ELSE 0.0 END AS away_win_rate,
    month(date) AS month,
    games::DOUBLE / 144.0::DOUBLE AS games_played_ratio,
    144 - games AS remaining_games
  FROM split)
"""

DAILY_STANDINGS_SQL = "WITH " + CLEAN_DAILY_CTE + r"""
SELECT league, season, date, team, rank, games, wins, losses, draws, win_rate, games_behind,
  recent10_wins, recent10_draws, recent10_losses, recent10_win_rate, streak_type, streak_count,
  home_wins, home_draws, home_losses, home_win_rate, away_wins, away_draws, away_losses, away_win_rate,
  home_win_rate - away_win_rate AS home_away_win_diff, month, games_played_ratio, remaining_games
FROM clean
"""

FINAL_STANDINGS_SQL = r"""
SELECT league, season, trim(team) AS team, TRY_CAST(trim(rank) AS INTEGER) AS final_rank,
  CASE WHEN TRY_CAST(trim(rank) AS INTEGER) <= 5 THEN 1 ELSE 0 END AS postseason
FROM standings_final
"""

# Point-in-time lookbacks and the rank-5 cutline.
DAILY_FEATURES_CTE = CLEAN_DAILY_CTE + r""",
back AS (
  SELECT c.*,
    max(date) OVER (PARTITION BY league, season, team ORDER BY date
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 30 DAY PRECEDING) AS d30,
    CASE WHEN games IS NOT NULL THEN max(date) OVER (PARTITION BY league, season, team ORDER BY games
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 20 PRECEDING) END AS d20,
    CASE WHEN games IS NOT NULL THEN max(date) OVER (PARTITION BY league, season, team ORDER BY games
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 30 PRECEDING) END AS dd30
  FROM clean c),
cut AS (
  SELECT league, season, date, min(team) AS t5 FROM clean WHERE rank = 5 GROUP BY ALL),
cutrow AS (
  SELECT k.league, k.season, k.date, c.wins AS w5, c.losses AS l5
  FROM cut k JOIN clean c ON c.league = k.league AND c.season = k.season AND c.date = k.date AND c.team = k.t5),
features AS (
  SELECT b.*,
    b.win_rate - p30.win_rate AS win_rate_delta_30d,
    p30.rank - b.rank AS rank_delta_30d,
    CASE WHEN (b.wins - p20.wins) + (b.losses - p20.losses) <> 0
         THEN (b.wins - p20.wins)::DOUBLE / ((b.wins - p20.wins) + (b.losses - p20.losses)) END AS recent20_win_rate,
    CASE WHEN (b.wins - q30.wins) + (b.losses - q30.losses) <> 0
         THEN (b.wins - q30.wins)::DOUBLE / ((b.wins - q30.wins) + (b.losses - q30.losses)) END AS recent30_win_rate,
    ((cr.w5 - b.wins) + (b.losses - cr.l5))::DOUBLE / 2.0::DOUBLE AS games_behind_5th,
    CASE WHEN cr.w5 - b.wins > 0 THEN cr.w5 - b.wins WHEN cr.w5 - b.wins IS NOT NULL THEN 0 END AS wins_to_5th
  FROM back b
  LEFT JOIN clean p30 ON p30.league = b.league AND p30.season = b.season AND p30.team = b.team AND p30.date = b.d30
  LEFT JOIN clean p20 ON p20.league = b.league AND p20.season = b.season AND p20.team = b.team AND p20.date = b.d20
  LEFT JOIN clean q30 ON q30.league = b.league AND q30.season = b.season AND q30.team = b.team AND q30.date = b.dd30
  LEFT JOIN cutrow cr ON cr.league = b.league AND cr.season = b.season AND cr.date = b.date)
"""

DAILY_FEATURES_SQL = "WITH " + DAILY_FEATURES_CTE + r"""
SELECT league, season, date, team, win_rate_delta_30d, rank_delta_30d, recent20_win_rate, recent30_win_rate,
  games_behind_5th, wins_to_5th
FROM features
"""

# The standing score (terms and total clipped to [0, 1]) over a relation of cleaned rows.
def _score_ctes(source: str) -> str:
    return r""",
gb AS (
  SELECT *, max(games_behind) OVER (PARTITION BY league, season, date) AS max_gb,
    CASE WHEN coalesce(win_rate, 0.0) < 0 THEN 0.0 WHEN coalesce(win_rate, 0.0) > 1 THEN 1.0
         ELSE coalesce(win_rate, 0.0) END AS tb
  FROM """ + source + r"""),
terms AS (
  SELECT *,
    CASE WHEN rank IS NULL THEN 0.0
         WHEN 1 - (rank - 1)::DOUBLE / 9.0::DOUBLE < 0 THEN 0.0
         WHEN 1 - (rank - 1)::DOUBLE / 9.0::DOUBLE > 1 THEN 1.0
         ELSE 1 - (rank - 1)::DOUBLE / 9.0::DOUBLE END AS ta,
    CASE WHEN max_gb IS NULL OR max_gb <= 0 THEN 1.0 WHEN games_behind IS NULL THEN 0.0
         WHEN 1 - games_behind / max_gb < 0 THEN 0.0 WHEN 1 - games_behind / max_gb > 1 THEN 1.0
         ELSE 1 - games_behind / max_gb END AS tc,
    CASE WHEN recent10_wins + recent10_losses <> 0
         THEN recent10_wins::DOUBLE / (recent10_wins + recent10_losses) ELSE NULL END AS r10
  FROM gb),
scored AS (
  SELECT *,
    0.42::DOUBLE * ta + 0.28::DOUBLE * tb + 0.20::DOUBLE * tc
      + 0.10::DOUBLE * (CASE WHEN coalesce(r10, tb) < 0 THEN 0.0 WHEN coalesce(r10, tb) > 1 THEN 1.0
                             ELSE coalesce(r10, tb) END) AS total
  FROM terms),
with_score AS (
  SELECT *, CASE WHEN total < 0 THEN 0.0 WHEN total > 1 THEN 1.0 ELSE total END AS standing_score
  FROM scored)
"""


SCORE_CTE = CLEAN_DAILY_CTE + _score_ctes("clean") + r""",
score AS (
  SELECT league, season, date, team, games, games_played_ratio, rank, win_rate, standing_score FROM with_score)
"""

STANDING_SCORE_SQL = "WITH " + SCORE_CTE + "SELECT * FROM score"

STANDINGS_LOGIT_SQL = "WITH " + CLEAN_DAILY_CTE + r""",
z AS (
  SELECT league, season, date, team,
    (5.5 - coalesce(rank::DOUBLE, 10.0)) + 4 * (coalesce(win_rate, 0.5) - 0.5)
      + 1.6::DOUBLE * (coalesce(recent10_win_rate, avg(win_rate) OVER (PARTITION BY league, season, date)) - 0.5)
      - 0.16::DOUBLE * coalesce(games_behind, 10.0) AS z
  FROM clean)
SELECT league, season, date, team,
  1 / (1 + exp(-(CASE WHEN z < -40 THEN -40.0 WHEN z > 40 THEN 40.0 ELSE z END))) AS standings_prob
FROM z
"""

# Standing scores of closed seasons with their labels.
PANEL_CTE = SCORE_CTE + r""",
labels AS (""" + FINAL_STANDINGS_SQL + r"""),
panel AS (
  SELECT s.*, l.postseason AS label, s.standing_score AS score
  FROM score s JOIN labels l ON l.league = s.league AND l.season = s.season AND l.team = s.team)
"""

BINARY_METRICS_SQL = "WITH " + PANEL_CTE + r""",
c AS (
  SELECT season, count(*) AS rows,
    count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
    count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
    avg((score - label) * (score - label)) AS brier,
    avg(-(label * ln(greatest(least(score, 1 - 1e-15), 1e-15))
          + (1 - label) * ln(1 - greatest(least(score, 1 - 1e-15), 1e-15)))) AS log_loss
  FROM panel WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY season)
SELECT season, rows, tp, fp, fn, tn, (tp + tn)::DOUBLE / rows AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
  brier, log_loss
FROM c
"""

ROC_AUC_SQL = "WITH " + PANEL_CTE + r""",
r AS (
  SELECT season, label, rank() OVER (PARTITION BY season ORDER BY score)
    + (count(*) OVER (PARTITION BY season, score) - 1) / 2.0 AS mid
  FROM panel WHERE score IS NOT NULL AND label IS NOT NULL),
a AS (
  SELECT season, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
    sum(mid) FILTER (WHERE label = 1) AS rank_sum
  FROM r GROUP BY season)
SELECT season, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0
       THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives::DOUBLE * negatives) END AS auc
FROM a
"""

TOPK_OVERLAP_SQL = "WITH " + PANEL_CTE + r""",
last AS (
  SELECT * FROM panel QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY date DESC) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY score DESC NULLS LAST, team) AS rn FROM last)
SELECT league, season, (count(*) FILTER (WHERE label = 1))::INTEGER AS qualifiers,
  (count(*) FILTER (WHERE label = 1 AND rn <= 5))::INTEGER AS hits,
  (count(*) FILTER (WHERE label = 1 AND rn <= 5)) / 5.0 AS hit_rate
FROM ranked GROUP BY league, season
"""

QUALIFICATION_HISTORY_SQL = "WITH labels AS (" + FINAL_STANDINGS_SQL + r""")
SELECT league, team, count(*) AS seasons, sum(postseason) AS qualifications,
  sum(postseason)::DOUBLE / count(*) AS rate,
  coalesce(list_sort(list(season) FILTER (WHERE postseason = 1)), []) AS qualified_seasons
FROM labels GROUP BY league, team
"""

QUALIFICATION_BY_RANK_SQL = "WITH labels AS (" + FINAL_STANDINGS_SQL + r""")
SELECT league, final_rank, count(*) AS rows, sum(postseason) AS qualifications,
  sum(postseason)::DOUBLE / count(*) AS rate, count(DISTINCT season) AS seasons
FROM labels WHERE final_rank IS NOT NULL GROUP BY league, final_rank
"""

MILESTONE_ROWS_SQL = "WITH " + CLEAN_DAILY_CTE + r""",
m AS (SELECT unnest([36, 72, 108, 144]) AS milestone),
g AS (SELECT *, max(games) OVER (PARTITION BY league, season, team) AS maxg FROM clean)
SELECT league, season, team, milestone, date, games, rank, win_rate
FROM g JOIN m ON g.games >= least(m.milestone, g.maxg)
QUALIFY row_number() OVER (PARTITION BY league, season, team, milestone ORDER BY date) = 1
"""

# The standings outlook of the running seasons on their latest day.
OUTLOOK_SQL = "WITH " + DAILY_FEATURES_CTE.replace("FROM standings_daily)", """FROM standings_daily
  WHERE (league, season) IN (
    SELECT d.league, d.season FROM (SELECT DISTINCT league, season FROM standings_daily) d
    LEFT JOIN (SELECT league, max(season) AS last FROM standings_final GROUP BY league) l ON l.league = d.league
    WHERE l.last IS NULL OR d.season > l.last))""", 1) + _score_ctes("features") + r""",
normed AS (
  SELECT *, CASE WHEN sum(standing_score) OVER (PARTITION BY league, season, date) <> 0
    THEN 5 * standing_score / sum(standing_score) OVER (PARTITION BY league, season, date) END AS raw_norm
  FROM with_score),
daily AS (
  SELECT *, CASE WHEN raw_norm > 1 THEN 1.0 ELSE raw_norm END AS prob_norm FROM normed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, date ORDER BY prob_norm DESC NULLS LAST, team)
    AS pred_rank FROM daily),
latest AS (
  SELECT league, season, team, max(date) AS date,
    arg_max(rank, date) FILTER (WHERE rank IS NOT NULL) AS rank,
    arg_max(win_rate, date) FILTER (WHERE win_rate IS NOT NULL) AS win_rate,
    arg_max(recent20_win_rate, date) FILTER (WHERE recent20_win_rate IS NOT NULL) AS recent20_win_rate,
    arg_max(games_behind_5th, date) FILTER (WHERE games_behind_5th IS NOT NULL) AS games_behind_5th,
    arg_max(wins_to_5th, date) FILTER (WHERE wins_to_5th IS NOT NULL) AS wins_to_5th,
    arg_max(standing_score, date) FILTER (WHERE standing_score IS NOT NULL) AS standing_score,
    arg_max(prob_norm, date) FILTER (WHERE prob_norm IS NOT NULL) AS prob_norm,
    arg_max(pred_rank, date) FILTER (WHERE pred_rank IS NOT NULL) AS pred_rank
  FROM ranked GROUP BY league, season, team)
SELECT league, season, team, date, rank, win_rate, recent20_win_rate, games_behind_5th, wins_to_5th,
  standing_score, prob_norm, pred_rank, round_even(prob_norm * 100, 1) AS prob_pct,
  CASE WHEN row_number() OVER (PARTITION BY league, season ORDER BY prob_norm DESC NULLS LAST, team) <= 5
       THEN 1 ELSE 0 END AS pick
FROM latest
"""

SNAPSHOT_ASOF_SQL = "WITH " + CLEAN_DAILY_CTE + r""",
dates AS (
  SELECT league, season, max(date) AS overall,
    max(date) FILTER (WHERE month(date) = 4 AND year(date) = season) AS april_within,
    max(date) FILTER (WHERE date <= make_date(season, 4, 30)) AS april_cutoff
  FROM clean GROUP BY league, season),
modes AS (
  SELECT league, season, 'overall' AS mode, overall AS date FROM dates
  UNION ALL SELECT league, season, 'april_within', april_within FROM dates WHERE april_within IS NOT NULL
  UNION ALL SELECT league, season, 'april_cutoff', april_cutoff FROM dates WHERE april_cutoff IS NOT NULL)
SELECT m.mode, c.league, c.season, c.date, c.team, c.rank, c.games, c.wins, c.losses, c.draws, c.win_rate
FROM clean c JOIN modes m ON m.league = c.league AND m.season = c.season AND m.date = c.date
"""

ERROR_ANALYSIS_SQL = "WITH " + PANEL_CTE + r""",
last AS (
  SELECT * FROM panel QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY date DESC) = 1),
ranked AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY league, season ORDER BY score DESC NULLS LAST, team) <= 5
                 THEN 1 ELSE 0 END AS predicted
  FROM last)
SELECT league, season, team, date, score, label, predicted,
  CASE WHEN predicted = 1 AND label = 1 THEN 'TP' WHEN predicted = 1 THEN 'FP' WHEN label = 1 THEN 'FN'
       ELSE 'TN' END AS outcome
FROM ranked
"""

RANK_PIVOT_SQL = "WITH labels AS (" + FINAL_STANDINGS_SQL + ")\nSELECT league, team, " + ", ".join(
    f"min(final_rank) FILTER (WHERE season = {s}) AS r{s}" for s in range(2016, 2031)) + """
FROM labels GROUP BY league, team
"""

SCORE_HISTOGRAM_SQL = "WITH " + PANEL_CTE + r""",
b AS (
  SELECT label, least(floor(score * 20), 19)::INTEGER AS bin FROM panel
  WHERE score IS NOT NULL AND label IS NOT NULL),
c AS (SELECT label, bin, count(*) AS rows FROM b GROUP BY label, bin)
SELECT label, bin, rows, rows / sum(rows) OVER (PARTITION BY label) AS share FROM c
"""

CHECKPOINT_HITS_SQL = "WITH " + PANEL_CTE + r""",
cp AS (SELECT unnest([0.50, 0.75, 0.90, 1.01])::DOUBLE AS checkpoint),
rows_at AS (
  SELECT p.*, cp.checkpoint FROM panel p JOIN cp ON p.games_played_ratio <= cp.checkpoint
  QUALIFY row_number() OVER (PARTITION BY p.league, p.season, p.team, cp.checkpoint ORDER BY p.date DESC) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, checkpoint ORDER BY score DESC NULLS LAST, team) AS rn
  FROM rows_at)
SELECT league, season, checkpoint, count(*) AS teams,
  (count(*) FILTER (WHERE rn <= 5 AND label = 1))::INTEGER AS hits,
  (count(*) FILTER (WHERE rn <= 5 AND label = 1)) / 5.0 AS hit_rate
FROM ranked GROUP BY league, season, checkpoint
"""

CHECKPOINT_SUMMARY_SQL = "WITH hits AS (" + CHECKPOINT_HITS_SQL + r""")
SELECT checkpoint, count(*) AS league_seasons, avg(hits) AS mean_hits, stddev_pop(hits) AS std_hits,
  avg(hit_rate) AS mean_hit_rate
FROM hits GROUP BY checkpoint
"""

ROC_CURVE_SQL = "WITH " + PANEL_CTE + r""",
s AS (
  SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM panel WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY score),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM s),
c AS (
  SELECT threshold, row_number() OVER (ORDER BY threshold DESC) AS point,
    sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
    pos, neg
  FROM s),
pts AS (
  SELECT point::INTEGER AS point, threshold, fp / t.N AS fpr, tp / t.P AS tpr,
    (fp - neg) / t.N AS prev_fpr, (tp - pos) / t.P AS prev_tpr
  FROM c, t),
area AS (SELECT sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2.0) AS auc,
                min(threshold) FILTER (WHERE threshold >= 0.5) AS op FROM pts)
SELECT point, threshold, fpr, tpr, auc, coalesce(threshold = op, false) AS op_point FROM pts, area
UNION ALL
SELECT 0, NULL, 0.0, 0.0, auc, false FROM area
"""

PR_CURVE_SQL = "WITH " + PANEL_CTE + r""",
s AS (
  SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM panel WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY score),
t AS (SELECT sum(pos) AS P, sum(pos) + sum(neg) AS n FROM s),
c AS (
  SELECT threshold, row_number() OVER (ORDER BY threshold DESC) AS point,
    sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp, pos
  FROM s),
pts AS (
  SELECT point::INTEGER AS point, threshold, tp / (tp + fp) AS precision, tp / t.P AS recall,
    t.P / t.n AS prevalence, pos / t.P AS dr
  FROM c, t)
SELECT point, threshold, precision, recall, prevalence, sum(dr * precision) OVER () AS average_precision FROM pts
"""

CALIBRATION_SQL = "WITH " + PANEL_CTE + r""",
p AS (SELECT score, label FROM panel WHERE score IS NOT NULL AND label IS NOT NULL),
e AS (SELECT quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM p),
b AS (
  SELECT p.*, (SELECT count(*) FROM unnest(e.q) AS u(v) WHERE u.v < p.score)::INTEGER AS bin FROM p, e)
SELECT bin, count(*) AS rows, avg(score) AS mean_score, avg(label::DOUBLE) AS observed_rate,
  abs(avg(score) - avg(label::DOUBLE)) >= 0.05 AS gap_flag
FROM b GROUP BY bin
"""

FORM_VS_FORECAST_SQL = "WITH o AS (" + OUTLOOK_SQL + r""")
SELECT league, season, team, win_rate, prob_norm,
  CASE WHEN win_rate IS NULL OR prob_norm IS NULL THEN NULL
       WHEN win_rate >= 0.5 AND prob_norm >= 0.5 THEN 'form_up_forecast_up'
       WHEN win_rate >= 0.5 THEN 'form_up_forecast_down'
       WHEN prob_norm >= 0.5 THEN 'form_down_forecast_up'
       ELSE 'form_down_forecast_down' END AS quadrant,
  CASE WHEN win_rate IS NULL OR prob_norm IS NULL THEN NULL WHEN prob_norm > win_rate THEN 'above'
       WHEN prob_norm < win_rate THEN 'below' ELSE 'on' END AS diagonal
FROM o
"""

FORECAST_KPIS_SQL = "WITH o AS (" + OUTLOOK_SQL + "), " + CLEAN_DAILY_CTE + r""",
j AS (
  SELECT o.*, c.games, c.games_played_ratio,
    row_number() OVER (PARTITION BY o.league, o.season ORDER BY o.prob_norm DESC NULLS LAST, o.team) AS n
  FROM o LEFT JOIN clean c ON c.league = o.league AND c.season = o.season AND c.date = o.date AND c.team = o.team)
SELECT league, season, max(date) AS as_of_date, max(team) FILTER (WHERE n = 1) AS leader,
  avg(games_played_ratio) AS mean_progress, floor(avg(games))::INTEGER AS mean_games,
  avg(prob_norm) FILTER (WHERE n <= 5) AS top5_mean_prob,
  CASE WHEN count(*) > 5 THEN max(prob_norm) FILTER (WHERE n = 5) - max(prob_norm) FILTER (WHERE n = 6) END
    AS cutline_gap
FROM j GROUP BY league, season
"""

EARLY_RANK_SIGNAL_SQL = "WITH " + CLEAN_DAILY_CTE + r""",
labels AS (""" + FINAL_STANDINGS_SQL + r"""),
lab_pairs AS (SELECT DISTINCT league, season FROM labels),
ad AS (
  SELECT c.league, c.season, max(c.date) AS april_date FROM clean c
  JOIN lab_pairs p ON p.league = c.league AND p.season = c.season
  WHERE c.date <= make_date(c.season, 4, 30) GROUP BY c.league, c.season),
pairs AS (
  SELECT a.league, a.season, a.april_date, c.team, c.rank AS april_rank, l.final_rank
  FROM ad a JOIN clean c ON c.league = a.league AND c.season = a.season AND c.date = a.april_date
  JOIN labels l ON l.league = c.league AND l.season = c.season AND l.team = c.team
  WHERE c.rank IS NOT NULL AND l.final_rank IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY league, season ORDER BY april_rank, team) AS ta,
    row_number() OVER (PARTITION BY league, season ORDER BY final_rank, team) AS tf,
    rank() OVER (PARTITION BY league, season ORDER BY april_rank)
      + (count(*) OVER (PARTITION BY league, season, april_rank) - 1) / 2.0 AS ra,
    rank() OVER (PARTITION BY league, season ORDER BY final_rank)
      + (count(*) OVER (PARTITION BY league, season, final_rank) - 1) / 2.0 AS rf
  FROM pairs)
SELECT league, season, max(april_date) AS april_date, count(*)::INTEGER AS pairs,
  (count(*) FILTER (WHERE ta <= 5 AND tf <= 5))::INTEGER AS top5_overlap,
  CASE WHEN count(*) >= 2 AND stddev_pop(ra) * stddev_pop(rf) > 0
       THEN covar_pop(ra, rf) / (stddev_pop(ra) * stddev_pop(rf)) END AS spearman
FROM r GROUP BY league, season
"""

SEASON_METRICS_CTE = PANEL_CTE + r""",
bm AS (
  SELECT season, count(*) AS rows,
    count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
    avg((score - label) * (score - label)) AS brier
  FROM panel WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY season),
rk AS (
  SELECT season, label, rank() OVER (PARTITION BY season ORDER BY score)
    + (count(*) OVER (PARTITION BY season, score) - 1) / 2.0 AS mid
  FROM panel WHERE score IS NOT NULL AND label IS NOT NULL),
au AS (
  SELECT season, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
    sum(mid) FILTER (WHERE label = 1) AS rs FROM rk GROUP BY season),
sm AS (
  SELECT bm.season, (tp + tn)::DOUBLE / rows AS accuracy,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, brier,
    CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P::DOUBLE * N) END AS auc
  FROM bm JOIN au ON au.season = bm.season)
"""

FOLD_SCORECARD_SQL = "WITH " + SEASON_METRICS_CTE + r""",
long AS (
  SELECT season, 'auc' AS metric, auc AS value FROM sm WHERE auc IS NOT NULL
  UNION ALL SELECT season, 'brier', brier FROM sm WHERE auc IS NOT NULL
  UNION ALL SELECT season, 'f1', f1 FROM sm WHERE auc IS NOT NULL
  UNION ALL SELECT season, 'accuracy', accuracy FROM sm WHERE auc IS NOT NULL),
mm AS (
  SELECT *, min(value) OVER (PARTITION BY metric) AS lo, max(value) OVER (PARTITION BY metric) AS hi,
    avg(value) OVER (PARTITION BY metric) AS metric_mean FROM long)
SELECT season, metric, value,
  CASE WHEN metric = 'brier' THEN 1 - (CASE WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END)
       ELSE (CASE WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END) END AS scaled,
  metric_mean
FROM mm
"""

MILESTONE_METRICS_SQL = "WITH ms AS (" + MILESTONE_ROWS_SQL + "), " + PANEL_CTE + r""",
rows_m AS (
  SELECT m.milestone, p.score, p.label FROM ms m
  JOIN panel p ON p.league = m.league AND p.season = m.season AND p.date = m.date AND p.team = m.team
  WHERE p.score IS NOT NULL AND p.label IS NOT NULL),
bm AS (
  SELECT milestone, count(*) AS rows,
    count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
    avg((score - label) * (score - label)) AS brier
  FROM rows_m GROUP BY milestone),
rk AS (
  SELECT milestone, label, rank() OVER (PARTITION BY milestone ORDER BY score)
    + (count(*) OVER (PARTITION BY milestone, score) - 1) / 2.0 AS mid FROM rows_m),
au AS (
  SELECT milestone, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
    sum(mid) FILTER (WHERE label = 1) AS rs FROM rk GROUP BY milestone)
SELECT bm.milestone::INTEGER AS milestone, rows,
  round_even((tp + tn)::DOUBLE / rows, 4) AS accuracy,
  round_even(CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END, 4) AS precision,
  round_even(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END, 4) AS recall,
  round_even(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END, 4) AS f1,
  round_even(brier, 4) AS brier,
  round_even(CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P::DOUBLE * N) END, 4) AS auc
FROM bm JOIN au ON au.milestone = bm.milestone
"""

SLICE_VS_BASELINE_SQL = "WITH " + PANEL_CTE + r""",
dates AS (
  SELECT league, season, max(date) AS final_date,
    max(date) FILTER (WHERE date <= make_date(season, 4, 30)) AS april_date
  FROM panel GROUP BY league, season),
snaps AS (
  SELECT p.*, 'final' AS slice FROM panel p JOIN dates d ON d.league = p.league AND d.season = p.season
    AND p.date = d.final_date
  UNION ALL
  SELECT p.*, 'april' AS slice FROM panel p JOIN dates d ON d.league = p.league AND d.season = p.season
    AND p.date = d.april_date),
allrows AS (SELECT *, 'games10' AS slice FROM panel WHERE games >= 10 UNION ALL SELECT * FROM snaps),
acc AS (
  SELECT season, slice, count(*) AS rows,
    (count(*) FILTER (WHERE score >= 0.5 AND label = 1) + count(*) FILTER (WHERE score < 0.5 AND label = 0))::DOUBLE
      / count(*) AS accuracy
  FROM allrows WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY season, slice),
flags AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, slice ORDER BY score DESC NULLS LAST, team) AS pm,
    row_number() OVER (PARTITION BY league, season, slice ORDER BY rank ASC NULLS LAST, team) AS pb
  FROM snaps),
hits AS (
  SELECT season, slice, (count(*) FILTER (WHERE pm <= 5 AND label = 1))::INTEGER AS model_hits,
    (count(*) FILTER (WHERE pb <= 5 AND label = 1))::INTEGER AS baseline_hits
  FROM flags GROUP BY season, slice)
SELECT a.season, a.slice, a.rows, a.accuracy, h.model_hits, h.baseline_hits
FROM acc a LEFT JOIN hits h ON h.season = a.season AND h.slice = a.slice
"""

DAILY_QUARANTINE_SQL = r"""
SELECT league, season, posted, rank, team, games, wins, losses, draws, win_rate, games_behind, recent_10, streak,
  home_record, away_record, fetched_at
FROM standings_daily
WHERE coalesce(try_strptime(trim(posted), '%Y%m%d'), try_strptime(trim(posted), '%Y-%m-%d'),
               try_strptime(trim(posted), '%Y.%m.%d')) IS NULL
"""

_CENSUS = [
    ("standings_daily", 16, True, "daily"), ("standings_final", 14, True, None), ("team_batting", 28, True, None),
    ("team_pitching", 20, True, None), ("team_fielding", 15, True, None), ("team_running", 11, True, None),
    ("player_batting", 25, True, None), ("player_batting_detail", 17, True, None),
    ("player_pitching", 22, True, None), ("roster_files", 3, False, None), ("roster_feed", 5, True, "fetched"),
    ("stored_pages", 4, False, "fetched"),
]


def _census_part(name: str, columns: int, has_season: bool, latest: str | None) -> str:
    seasons = "count(DISTINCT season)" if has_season else "NULL::BIGINT"
    if latest == "daily":
        lat = ("max(coalesce(try_strptime(trim(posted), '%Y%m%d'), try_strptime(trim(posted), '%Y-%m-%d'), "
               "try_strptime(trim(posted), '%Y.%m.%d'))::DATE)")
    elif latest == "fetched":
        lat = "max(fetched_at AT TIME ZONE 'UTC')::DATE"
    else:
        lat = "NULL::DATE"
    return (f"SELECT '{name}' AS table_name, count(*) AS rows, {columns} AS columns, {seasons} AS seasons, "
            f"{lat} AS latest_date FROM {name}")


DATASET_CENSUS_SQL = "\nUNION ALL\n".join(_census_part(*c) for c in _CENSUS)


def _canonical(name: str) -> str:
    from pennant.sources.tables import SCHEMAS
    parts = []
    for f in SCHEMAS[name].fields:
        t = f.dataType.typeName()
        if t == "binary":
            e = f"lower(hex({f.name}))"
        elif t == "timestamp":
            e = f"strftime({f.name} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
        else:
            e = f"CAST({f.name} AS VARCHAR)"
        parts.append(f"coalesce({e}, '\\N')")
    return "concat_ws(chr(1), " + ", ".join(parts) + ")"


def _digest_part(name: str) -> str:
    return (f"SELECT '{name}' AS table_name, count(*) AS rows, "
            f"coalesce(sum(('0x' || substr(sha256({_canonical(name)}), 1, 15))::UBIGINT), 0)::DECIMAL(38, 0) "
            f"AS digest FROM {name}")


DATASET_FINGERPRINT_SQL = "\nUNION ALL\n".join(_digest_part(c[0]) for c in _CENSUS)

MEAN_ROC_SQL = "WITH " + PANEL_CTE + r""",
s AS (
  SELECT season, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM panel WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY season, score),
t AS (SELECT season, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY season HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (
  SELECT s.season, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, pos, neg
  FROM s WINDOW w AS (PARTITION BY season ORDER BY threshold DESC)),
seg AS (
  SELECT c.season, c.fp::DOUBLE / t.N AS fpr, c.tp::DOUBLE / t.P AS tpr,
    (c.fp - c.neg)::DOUBLE / t.N AS prev_fpr, (c.tp - c.pos)::DOUBLE / t.P AS prev_tpr
  FROM c JOIN t ON t.season = c.season),
grid AS (SELECT g, g::DOUBLE / 99.0::DOUBLE AS x FROM range(100) r(g)),
cand AS (
  SELECT seg.season, grid.g,
    CASE WHEN seg.fpr = grid.x THEN seg.tpr WHEN seg.prev_fpr = grid.x THEN seg.prev_tpr
         WHEN seg.prev_fpr < grid.x AND grid.x < seg.fpr
         THEN seg.prev_tpr + (seg.tpr - seg.prev_tpr) * (grid.x - seg.prev_fpr) / (seg.fpr - seg.prev_fpr) END AS v
  FROM seg JOIN grid ON seg.prev_fpr <= grid.x AND grid.x <= seg.fpr),
per AS (SELECT season, g, CASE WHEN g = 0 THEN 0.0 ELSE max(v) END AS tpr FROM cand GROUP BY season, g),
agg AS (
  SELECT g, avg(tpr) AS mean_tpr, stddev_pop(tpr) AS std_tpr, count(DISTINCT season) AS seasons FROM per GROUP BY g),
pinned AS (
  SELECT g, g::DOUBLE / 99.0::DOUBLE AS fpr, CASE WHEN g = 99 THEN 1.0 ELSE mean_tpr END AS mean_tpr, std_tpr, seasons
  FROM agg),
area AS (
  SELECT *, (fpr - lag(fpr) OVER (ORDER BY g)) * (mean_tpr + lag(mean_tpr) OVER (ORDER BY g)) / 2.0 AS seg_area
  FROM pinned)
SELECT g::INTEGER AS grid_point, fpr, mean_tpr, std_tpr, sum(seg_area) OVER () AS auc,
  (max(seasons) OVER ())::INTEGER AS seasons
FROM area
"""

ROSTER_FEED_SQL = r"""
WITH f AS (
  SELECT *, json_transform(payload, '{"rows": [{"row": [{"Text": "VARCHAR"}]}]}') AS p FROM roster_feed
  QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, fetch_id DESC) = 1),
r AS (SELECT fetch_id, league, season, fetched_at, unnest(p.rows) AS r, generate_subscripts(p.rows, 1) AS pos FROM f),
c AS (SELECT *, list_transform(r.row, lambda x: trim(x.Text)) AS cells FROM r),
k AS (
  SELECT * FROM c WHERE len(cells) >= 5 AND starts_with(cells[1], CAST(season AS VARCHAR)))
SELECT league, season, (row_number() OVER (PARTITION BY fetch_id ORDER BY pos))::INTEGER AS row_no, fetched_at,
  cells[1] AS event_date_text, try_strptime(cells[1], '%Y-%m-%d')::DATE AS event_date, cells[2] AS event_type,
  cells[3] AS team, cells[4] AS player, CASE WHEN cells[5] <> '' THEN cells[5] END AS note
FROM k
"""
