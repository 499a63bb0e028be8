"""Fixed vocabularies shared by features, training and scoring.

Keeping them here, in one place and in their natural order, means every
column that is derived per pitch type or per count comes out with the same
names and positions no matter which season or input produced it.
"""

# The nine pitch classes, in label order (class index 0..8).
TYPES = (
    "fastball",
    "curveball",
    "sinker",
    "cutter",
    "changeup",
    "slider",
    "splitter",
    "knuckle_curve",
    "other",
)

# Raw type text from the feed mapped to a class; anything else is "other".
# The match is exact: case and surrounding spaces matter.
RAW_TYPE_TO_CLASS = {
    "Four-Seam Fastball": "fastball",
    "Fastball": "fastball",
    "Slider": "slider",
    "Sinker": "sinker",
    "Changeup": "changeup",
    "Curveball": "curveball",
    "Cutter": "cutter",
    "Knuckle Curve": "knuckle_curve",
    "Splitter": "splitter",
}

# Value used for a lag that reaches past the start of the at-bat.
NO_LAG = "none"

# Levels of the lag indicators, sorted by name (the nine types plus "none").
LAG_LEVELS = tuple(sorted(TYPES + (NO_LAG,)))

# Ball-strike counts before a pitch: balls 0-3 by strikes 0-2, balls first.
COUNTS = tuple((b, s) for b in range(4) for s in range(3))

# Minimum season pitches before running rates are reported.
MIN_PITCHES = 100


def count_label(balls: int, strikes: int) -> str:
    """Count label as stored in the feature table, e.g. ``(1,2)``."""
    return f"({balls},{strikes})"


def count_column(balls: int, strikes: int) -> str:
    return f"count_{balls}_{strikes}"


RATE_COLUMNS = tuple(f"{t}_rate" for t in TYPES)
AB_COUNT_COLUMNS = tuple(f"ab_{t}_count" for t in TYPES)
COUNT_COLUMNS = tuple(count_column(b, s) for b, s in COUNTS)
LAG1_COLUMNS = tuple(f"lag_1_{v}" for v in LAG_LEVELS)
LAG2_COLUMNS = tuple(f"lag_2_{v}" for v in LAG_LEVELS)

# Feature sets, in vector order. "simple" feeds the what-if scorer; "full"
# adds the previous two pitch types and per-type at-bat counts; "notebook"
# appends the last-pitch ball and strike flags.
SIMPLE_FEATURES = (
    ("inning", "top", "outs", "runner_1", "runner_2", "runner_3",
     "home_score", "away_score", "pitch_count", "inning_pitch_count",
     "ab_pitch_count", "pitcher_lefty", "batter_lefty")
    + RATE_COLUMNS
    + COUNT_COLUMNS
)
FULL_FEATURES = SIMPLE_FEATURES + LAG1_COLUMNS + LAG2_COLUMNS + AB_COUNT_COLUMNS
NOTEBOOK_FEATURES = FULL_FEATURES + ("lag_1_ball", "lag_1_strike")

FEATURE_SETS = {
    "simple": SIMPLE_FEATURES,
    "full": FULL_FEATURES,
    "notebook": NOTEBOOK_FEATURES,
}

# Feature-table columns a set reads before one-hot encoding; a NULL in any
# of them makes a row unusable for training.
SOURCE_COLUMNS = {
    "simple": tuple(c for c in SIMPLE_FEATURES if c not in COUNT_COLUMNS) + ("count",),
    "full": tuple(c for c in SIMPLE_FEATURES if c not in COUNT_COLUMNS)
    + ("count", "pitch_type_lag_1", "pitch_type_lag_2") + AB_COUNT_COLUMNS,
    "notebook": tuple(c for c in SIMPLE_FEATURES if c not in COUNT_COLUMNS)
    + ("count", "pitch_type_lag_1", "pitch_type_lag_2") + AB_COUNT_COLUMNS
    + ("lag_1_ball", "lag_1_strike"),
}
