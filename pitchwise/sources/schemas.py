"""Explicit schemas for every input table.

Reading with a declared schema means no inference pass over the data and
lets Parquet prune nested fields the jobs never look at: the feed schema
below leaves out play ids, start times and pitch tracking data, so those
bytes are never decoded.
"""

from pyspark.sql import types as T

SEASON_CALENDAR = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("seasons", T.ArrayType(T.StructType([
        T.StructField("regularSeasonStartDate", T.StringType()),
        T.StructField("regularSeasonEndDate", T.StringType()),
    ]))),
])

GAME_SCHEDULE = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("home_name", T.StringType()),
    T.StructField("away_name", T.StringType()),
    T.StructField("status", T.StringType()),
])

_PLAYER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fullName", T.StringType()),
])
_CODE = T.StructType([T.StructField("code", T.StringType())])

PLAY_EVENT = T.StructType([
    T.StructField("isPitch", T.BooleanType()),
    T.StructField("count", T.StructType([
        T.StructField("balls", T.IntegerType()),
        T.StructField("strikes", T.IntegerType()),
        T.StructField("outs", T.IntegerType()),
    ])),
    T.StructField("details", T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("type", T.StructType([T.StructField("description", T.StringType())])),
    ])),
])

PLAY = T.StructType([
    T.StructField("atBatIndex", T.IntegerType()),
    T.StructField("about", T.StructType([
        T.StructField("inning", T.IntegerType()),
        T.StructField("isTopInning", T.BooleanType()),
        T.StructField("atBatIndex", T.IntegerType()),
    ])),
    T.StructField("result", T.StructType([
        T.StructField("homeScore", T.IntegerType()),
        T.StructField("awayScore", T.IntegerType()),
    ])),
    T.StructField("matchup", T.StructType([
        T.StructField("pitcher", _PLAYER),
        T.StructField("pitchHand", _CODE),
        T.StructField("batter", _PLAYER),
        T.StructField("batSide", _CODE),
    ])),
    T.StructField("runners", T.ArrayType(T.StructType([
        T.StructField("movement", T.StructType([
            T.StructField("originBase", T.StringType()),
            T.StructField("end", T.StringType()),
        ])),
    ]))),
    T.StructField("playEvents", T.ArrayType(PLAY_EVENT)),
])

GAME_FEEDS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("allPlays", T.ArrayType(PLAY)),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("pitcher_name", T.StringType()),
    T.StructField("batter_lefty", T.BooleanType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("top", T.BooleanType()),
    T.StructField("outs", T.IntegerType()),
    T.StructField("runner_1", T.BooleanType()),
    T.StructField("runner_2", T.BooleanType()),
    T.StructField("runner_3", T.BooleanType()),
    T.StructField("balls", T.IntegerType()),
    T.StructField("strikes", T.IntegerType()),
    T.StructField("ab_pitch_count", T.LongType()),
    T.StructField("inning_pitch_count", T.LongType()),
    T.StructField("pitch_count", T.LongType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "season_calendar": SEASON_CALENDAR,
    "game_schedule": GAME_SCHEDULE,
    "game_feeds": GAME_FEEDS,
    "scenarios": SCENARIOS,
    "model_weights": MODEL_WEIGHTS,
}
