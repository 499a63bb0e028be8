"""A batter's running season record against each pitch type.

The season before a game comes from per-game totals and prefix sums (see
:func:`pitchwise.operators.features.season_offsets`), the game so far from a
window inside the game, so no task holds a batter's whole season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchwise.functions.vocab import TYPES
from pitchwise.operators.features import season_offsets
from pitchwise.operators.ingest import valid_pitch_arrays

SEEN = tuple(f"{t}_seen" for t in TYPES)
MISSED = tuple(f"{t}_missed" for t in TYPES)
MISS_RATES = tuple(f"{t}_miss_rate" for t in TYPES)
RECORD_COLUMNS = ("season", "game_id", "at_bat_index", "event_idx", "batter_id", *SEEN, *MISS_RATES)


def batter_type_records(at_bat_df: DataFrame) -> DataFrame:
    """Per pitch: earlier pitches of each type the batter saw this season, and the share missed.

    The current pitch never counts. A share is NULL while no pitch of the
    type has been seen. Order within (season, batter_id) is (game_date,
    game_id, at_bat_index, event_idx).
    """
    pitches = (valid_pitch_arrays(at_bat_df)
               .select("season", "game_date", "game_id", "at_bat_index", "batter_id", F.inline_outer("_valid"))
               .filter(F.col("event_idx").isNotNull()))
    of_type = {t: F.col("pitch_type") == t for t in TYPES}
    counts = ([F.count(F.when(of_type[t], 1)) for t in TYPES]
              + [F.count(F.when(of_type[t] & F.col("missed"), 1)) for t in TYPES])
    names = SEEN + MISSED
    per_game = pitches.groupBy("season", "batter_id", "game_date", "game_id").agg(
        *[c.alias(name) for c, name in zip(counts, names)])
    earlier = (Window.partitionBy("game_id", "batter_id").orderBy("at_bat_index", "event_idx")
               .rowsBetween(Window.unboundedPreceding, -1))
    joined = pitches.join(season_offsets(per_game, "batter_id", names), "game_id", "left")
    record = joined.select(
        "season", "game_id", "at_bat_index", "event_idx", "batter_id",
        F.element_at("_offsets", F.col("batter_id")).alias("_before"),
        *[c.over(earlier).alias(f"_{name}") for c, name in zip(counts, names)])
    record = record.withColumns({name: (F.col(f"_before.{name}") + F.col(f"_{name}")).cast("bigint")
                                 for name in names})
    rates = [F.when(F.col(seen) > 0, F.col(missed) / F.col(seen)).alias(rate)
             for seen, missed, rate in zip(SEEN, MISSED, MISS_RATES)]
    return record.select("season", "game_id", "at_bat_index", "event_idx", "batter_id", *SEEN, *rates)
