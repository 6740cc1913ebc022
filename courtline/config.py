"""Constants that define results. Every operator takes these as parameter defaults."""

# Rolling window of previous games for box-score means, and the minimum non-null count.
ROLLING_WINDOW = 10
ROLLING_MIN_PERIODS = 3
# Window of previous games for the win share ("form"), and its minimum count.
FORM_WINDOW = 5
FORM_MIN_PERIODS = 2
# Rest days assigned to a team's first game.
FIRST_GAME_REST_DAYS = 3

# Elo: starting rating, update factor K, home advantage in rating points, logistic scale.
ELO_START = 1500.0
ELO_K = 20.0
ELO_HOME_ADVANTAGE = 100.0
ELO_SCALE = 400.0

# Box-score statistics averaged over previous games, in model order.
ROLLING_STATS = ["pts", "opp_pts", "fg_pct", "fg3_pct", "reb", "ast", "tov", "stl", "blk"]

# Pre-game state columns and the differential each one feeds.
STATE_TO_DIFF = [(f"roll_{s}", f"diff_{s}") for s in ROLLING_STATS] + [
    ("form", "diff_form"),
    ("streak", "diff_streak"),
    ("rest_days", "diff_rest"),
    ("elo", "diff_elo"),
]
STATE_COLUMNS = [s for s, _ in STATE_TO_DIFF]

# The sixteen model inputs in their fixed order.
FEATURES = [f"diff_{s}" for s in ROLLING_STATS] + [
    "diff_form",
    "diff_streak",
    "diff_rest",
    "diff_roster",
    "diff_elo",
    "is_home",
    "is_b2b",
]
# Features that default to 0 when missing; a row null in any other feature is dropped.
ZERO_FILLED_FEATURES = ["diff_fg3_pct", "diff_stl", "diff_blk", "diff_roster", "diff_elo"]
TARGET = "win"

# Player value weights: PTS + 0.7 REB + AST + 1.5 STL + 1.2 BLK - TOV.
PLAYER_VALUE_WEIGHTS = {"pts": 1.0, "reb": 0.7, "ast": 1.0, "stl": 1.5, "blk": 1.2, "tov": -1.0}
# Weights used by the injury report when stored values are all zero: PTS + 0.7 REB + AST.
REPORT_VALUE_WEIGHTS = {"pts": 1.0, "reb": 0.7, "ast": 1.0}

# Injury status (trimmed, lower-case) to availability factor; any other status is 1.0.
STATUS_FACTORS = {
    "out": 0.0,
    "inactive": 0.0,
    "suspended": 0.0,
    "doubtful": 0.1,
    "questionable": 0.5,
    "game time decision": 0.6,
    "day-to-day": 0.75,
    "probable": 0.9,
}
# A feed entry is available when its factor is above this; games-played factors use the second.
FEED_AVAILABLE_ABOVE = 0.5
GAMES_PLAYED_AVAILABLE_ABOVE = 0.7

# Alias kinds of the team dimension.
CODE_KINDS = ("code", "code_alias")
NAME_KINDS = ("full_name", "name_alias")
FEED_KIND = "feed_alias"
DISPLAY_KIND = "full_name"

# Accepted text formats of current-season game dates.
API_DATE_FORMATS = ("yyyy-MM-dd", "MMM d, yyyy", "MM/dd/yyyy HH:mm:ss")
# Archive dates look like "Sat, Oct 21, 2023"; the weekday is ignored.
ARCHIVE_DATE_FORMAT = "MMM d, yyyy"

# Default reference day, look-ahead and season window of the bundled inputs.
DEFAULT_AS_OF = "2026-02-15"
# Last day of the regular season that the reference day is in.
SEASON_LAST_DAY = "2026-04-12"
DEFAULT_DAYS_AHEAD = 21
DEFAULT_CURRENT_SEASON = 2026
DEFAULT_SEASONS_BACK = 5
DEFAULT_INCREMENTAL_CUTOFF = "2026-01-15 00:00:00"

# Model selection.
TRAIN_FRACTION = 0.8
CV_FOLDS = 5
RANDOM_STATE = 42
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 2000
LOGISTIC_C_GRID = [0.001, 0.01, 0.05, 0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 50.0, 100.0]
# Random forest search space; "None" depth means unlimited, "balanced" weights classes.
FOREST_GRID = {
    "n_estimators": [200, 300, 400, 500, 700, 1000],
    "max_depth": [4, 6, 8, 10, 12, None],
    "min_samples_leaf": [1, 2, 4, 8],
    "min_samples_split": [2, 5, 10, 15, 20],
    "max_features": ["sqrt", "log2", 0.3, 0.5],
    "bootstrap": [True, False],
    "class_weight": [None, "balanced"],
}
FOREST_SEARCH_DRAWS = 50
# Most labelled rows that forest settings are compared on, and that the chosen forest is fitted on.
FOREST_SEARCH_ROWS = 1_000
FOREST_FIT_ROWS = 20_000
# Training rows per partition while models are fitted: small tables fit fastest in one task per pass.
FIT_PARTITION_ROWS = 200_000
# Most training rows per partition, about, while a forest is fitted.
FOREST_PARTITION_ROWS = 1_000_000
MODEL_NAMES = ["Logistic Regression", "Random Forest"]
RETRAIN_MIN_NEW_GAMES = 30
LOGLOSS_EPS = 1e-15
