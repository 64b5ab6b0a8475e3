"""Defaults and named feature lists shared by the jobs.

The numbers are parameters of the jobs; these are only their defaults.
"""

# A full regular season, used to express progress as a share of the schedule.
SEASON_GAMES = 144
# Plate appearances a hitter needs to count in the top-hitter summary.
MIN_PLATE_APPEARANCES = 30
# Innings a pitcher needs to be considered for the ace ERA.
ACE_MIN_INNINGS = 60.0
# Number of qualifying slots (teams that reach the postseason).
QUALIFYING_SLOTS = 5

# Keys of a team-season, a standings day and a team-day.
TEAM_SEASON = ["league", "season", "team"]
LEAGUE_SEASON = ["league", "season"]
LEAGUE_DAY = ["league", "season", "date"]
TEAM_DAY = ["league", "season", "date", "team"]

# Season metrics carried forward into later seasons (prev_, avg3yr_, trend_, dyn_).
HISTORY_KEYS = [
    "pythagorean_win_rate",
    "run_differential",
    "team_era",
    "k_bb_ratio",
    "top5_hitter_ops_avg",
    "ace_era",
    "iso",
    "ops_concentration",
    "bb_rate",
]
# History metrics with multi-year averages and trends (the nine keys plus one).
MULTI_YEAR_KEYS = HISTORY_KEYS + ["top5_pitcher_era_avg"]

# Daily standings columns among the 36 candidate features, in table order.
DAILY_FEATURES = [
    "rank",
    "games",
    "win_rate",
    "games_behind",
    "games_behind_5th",
    "remaining_games",
    "recent10_win_rate",
    "recent20_win_rate",
    "recent30_win_rate",
    "home_win_rate",
    "away_win_rate",
    "home_away_win_diff",
    "streak_type",
    "streak_count",
    "games_played_ratio",
    "win_rate_delta_30d",
    "rank_delta_30d",
    "wins_to_5th",
]
PREV_FEATURES = ["prev_" + k for k in HISTORY_KEYS]
DYN_FEATURES = ["dyn_" + k for k in HISTORY_KEYS]
CANDIDATE_FEATURES = DAILY_FEATURES + PREV_FEATURES + DYN_FEATURES

# The 20 features of the shipped four-model vote, in fitting order.
FINAL_FEATURES = [
    "rank",
    "win_rate",
    "games_behind_5th",
    "wins_to_5th",
    "games_behind",
    "home_win_rate",
    "away_win_rate",
    "prev_pythagorean_win_rate",
    "prev_run_differential",
    "prev_team_era",
    "prev_k_bb_ratio",
    "prev_top5_hitter_ops_avg",
    "prev_ace_era",
    "prev_iso",
    "prev_ops_concentration",
    "prev_bb_rate",
    "dyn_run_differential",
    "dyn_bb_rate",
    "dyn_pythagorean_win_rate",
    "dyn_k_bb_ratio",
]

# Roster event types that count as signings or trades ("power" moves).
POWER_EVENT_TYPES = ["FA 계약", "트레이드", "FA 보상선수", "해외 복귀 FA 계약"]

# Stop words removed from news titles before counting keywords.
NEWS_STOP_WORDS = [
    "뉴스", "기자", "관련", "발표", "내용", "경우", "문제", "이후", "이번", "오늘",
    "지난", "최근", "통해", "대해", "위해", "때문", "대한", "이상", "이하", "이용",
]
