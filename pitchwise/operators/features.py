"""Per-pitch sequence features: game and inning counters and season rates.

The pitch table arrives hash-partitioned by ``game_id`` (see
:mod:`pitchwise.operators.ingest`), so every window here that is keyed by
game reuses that partitioning without another exchange.

Season-running rates need a pitcher's earlier games, and one pitcher may
hold a large share of all pitches. They are computed as a three-level
prefix sum, so no task ever holds a whole pitcher-season:

1. per (pitcher, game) type totals, aggregated where the game's rows live;
2. exclusive running totals over the pitcher's dates (at most one row per
   calendar day) and over the pitcher's games within a date;
3. a per-game map of those offsets joined back on ``game_id`` alone, so the
   at-bats keep their partitioning, then a window inside the game.

Whole builds do all this on at-bat rows that hold their pitches as an array and
unpack the pitches last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchwise.functions.pitch import leading_team, pitching_lead
from pitchwise.functions.vocab import MIN_PITCHES, NO_LAG, RATE_COLUMNS, TYPES
from pitchwise.operators.ingest import pitch_rows_from_arrays, valid_pitch_arrays

_IN_GAME = ("at_bat_index", "event_idx")


def add_game_counters(pitch_df: DataFrame) -> DataFrame:
    """The pitcher's earlier pitches in this game and in this inning."""
    w_game = Window.partitionBy("game_id", "pitcher_id").orderBy(*_IN_GAME)
    w_inning = Window.partitionBy("game_id", "inning", "pitcher_id").orderBy(*_IN_GAME)
    return pitch_df.select(
        "*",
        (F.row_number().over(w_game) - 1).cast("bigint").alias("pitch_count"),
        (F.row_number().over(w_inning) - 1).cast("bigint").alias("inning_pitch_count"))


def add_batter_boundary_lags(pitch_df: DataFrame) -> DataFrame:
    """Type lags that reset only when the batter changes, within a game.

    Pitches of a game are taken in (at_bat_index, event_idx) order; lag i is
    the type i pitches back when that pitch had the same batter.
    """
    w = Window.partitionBy("game_id").orderBy(*_IN_GAME)
    out = pitch_df
    for i in (1, 2):
        same = F.lag("batter_id", i).over(w).eqNullSafe(F.col("batter_id"))
        out = out.withColumn(
            f"pitch_type_lag_{i}",
            F.when(same, F.lag("pitch_type", i).over(w)).otherwise(F.lit(NO_LAG)))
    return out


_TOTALS = ("total_n",) + tuple(f"{t}_n" for t in TYPES)


def game_totals_from_pitches(pitch_df: DataFrame) -> DataFrame:
    """Per (season, pitcher, game): pitch count and per-type counts."""
    return (pitch_df
            .groupBy("season", "pitcher_id", "game_date", "game_id")
            .agg(F.count(F.lit(1)).alias("total_n"),
                 *[F.count(F.when(F.col("pitch_type") == t, 1)).alias(f"{t}_n")
                   for t in TYPES]))


def _is_type(pitch_type: str):
    return lambda x: x["pitch_type"] == F.lit(pitch_type)


def game_totals_from_arrays(array_df: DataFrame) -> DataFrame:
    """Same totals from at-bat rows holding their ``_valid`` pitch array.

    Counting inside each at-bat row avoids exploding the pitches a second
    time; the aggregate then runs where the game's rows already live.
    """
    per_at_bat = array_df.select(
        "season", "pitcher_id", "game_date", "game_id",
        F.size("_valid").alias("total_n"),
        *[F.size(F.filter("_valid", _is_type(t))).alias(f"{t}_n") for t in TYPES])
    return (per_at_bat.groupBy("season", "pitcher_id", "game_date", "game_id")
            .agg(*[F.sum(c).alias(c) for c in _TOTALS]))


def season_offsets(per_game: DataFrame, player: str = "pitcher_id",
                   totals: tuple[str, ...] = _TOTALS) -> DataFrame:
    """Per game: map from player to the player's season ``totals`` before that game.

    "Before" is (game_date, game_id) order. The per-game totals are
    clustered once by (season, player, game_date). The last game of a date
    has the sums of that date, so both levels read the same exchange and the
    games are counted once.
    """
    # Games without a date have no place in the order; saying so here keeps both levels' exchanges alike.
    dated = F.col("season").isNotNull() & F.col(player).isNotNull() & F.col("game_date").isNotNull()
    per_game = per_game.filter(dated).repartition("season", player, "game_date")
    w_game = Window.partitionBy("season", player, "game_date").orderBy("game_id")
    through = w_game.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    games = per_game.select(
        "season", player, "game_date", "game_id", *totals,
        F.lead("game_id").over(w_game).isNull().alias("_last"),
        *[F.sum(c).over(through).alias(f"g_{c}") for c in totals])
    w_date = (Window.partitionBy("season", player).orderBy("game_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    date_prefix = games.filter("_last").select(
        "season", player, "game_date",
        *[F.coalesce(F.sum(f"g_{c}").over(w_date), F.lit(0)).alias(f"d_{c}") for c in totals])
    offsets = games.join(date_prefix, ["season", player, "game_date"], "inner")
    offset_struct = F.struct(
        *[(F.col(f"d_{c}") + F.col(f"g_{c}") - F.col(c)).alias(c) for c in totals])
    return (offsets.groupBy("game_id")
            .agg(F.map_from_entries(F.collect_list(
                F.struct(F.col(player), offset_struct))).alias("_offsets")))


def season_columns(through: dict[str, Column], nth: Column, include_current: bool = True,
                   min_pitches: int = MIN_PITCHES, previous_rates: bool = False) -> list[Column]:
    """Season pitch number and type shares from counts ``through`` the current pitch.

    With ``include_current`` the share counts the current pitch and is NULL
    below ``min_pitches``; without it only earlier pitches count, divided by
    nth_season_pitch - 1, NULL while that is below ``min_pitches``.
    ``previous_rates`` (with ``include_current``) also adds the earlier-only
    shares as ``prev_<type>_rate``.
    """
    def shares(current: bool, prefix: str = "") -> list[Column]:
        seen = nth if current else nth - 1
        counts = {t: n if current else n - F.col("pitch_type").eqNullSafe(t).cast("long")
                  for t, n in through.items()}
        return [F.when(seen >= min_pitches, counts[t].cast("double") / seen.cast("double")).alias(prefix + rate)
                for t, rate in zip(TYPES, RATE_COLUMNS)]

    earlier = shares(False, "prev_") if previous_rates and include_current else []
    return [nth.alias("nth_season_pitch"), *shares(include_current), *earlier]


def add_season_rates(pitch_df: DataFrame) -> DataFrame:
    """Season pitch number and running type shares for a table of pitch rows.

    Order within (season, pitcher_id) is (game_date, game_id, at_bat_index,
    event_idx); a pitcher restarts at 1 each season.
    """
    offsets = season_offsets(game_totals_from_pitches(pitch_df))
    w_rank = Window.partitionBy("game_id", "pitcher_id").orderBy(*_IN_GAME)
    w = w_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # All window expressions in one projection, so they share one sort.
    running = pitch_df.join(offsets, "game_id", "left").select(
        *pitch_df.columns,
        F.element_at(F.col("_offsets"), F.col("pitcher_id")).alias("_off"),
        F.row_number().over(w_rank).alias("_game_n"),
        *[F.count(F.when(F.col("pitch_type") == t, 1)).over(w).alias(f"_run_{t}")
          for t in TYPES],
    )
    through = {t: F.col(f"_off.{t}_n") + F.col(f"_run_{t}") for t in TYPES}
    nth = (F.col("_off.total_n") + F.col("_game_n")).cast("bigint")
    return running.select(*pitch_df.columns, *season_columns(through, nth))


COUNTS_BEFORE = ("_inning_before", "_game_before", *[f"_{t}_before" for t in TYPES])


def with_counts_before(array_df: DataFrame) -> DataFrame:
    """At-bat rows with what their pitcher threw before them.

    Adds ``_inning_before`` and ``_game_before``, the pitches of the inning and
    of the game, and ``_<type>_before``, those of the game by type. An at-bat has
    one pitcher, so a pitch's own counts are these plus its place in the at-bat,
    and at-bats are sorted instead of the many more and wider pitch rows.
    """
    sizes = {"game": F.size("_valid"), **{t: F.size(F.filter("_valid", _is_type(t))) for t in TYPES}}
    sized = array_df.select("*", *[n.alias(f"_{name}") for name, n in sizes.items()])

    def before(name: str, *group: str) -> Column:
        w = Window.partitionBy(*group).orderBy("at_bat_index").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(f"_{name}").over(w), F.lit(0))

    # The inning comes last in its group, so sorting for it keeps a pitcher's at-bats of a game in order.
    return sized.select(
        *array_df.columns, before("game", "game_id", "pitcher_id", "inning").alias("_inning_before"),
        *[before(name, "game_id", "pitcher_id").alias(f"_{name}_before") for name in sizes])


def counted_pitches(array_df: DataFrame) -> DataFrame:
    """Pitch rows of :func:`with_counts_before` with the pitcher's earlier pitches in the game and the inning."""
    return pitch_rows_from_arrays(array_df).select(
        "*", *[(F.col(f"_{part}_before") + F.col("ab_pitch_count")).alias(name)
               for part, name in (("game", "pitch_count"), ("inning", "inning_pitch_count"))])


def add_pitching_lead(df: DataFrame) -> DataFrame:
    lead = pitching_lead(F.col("top"), F.col("home_score"), F.col("away_score"))
    return (df.withColumn("pitching_lead", lead)
            .withColumn("leading_team", leading_team(F.col("pitching_lead"))))


FEATURE_COLUMNS = (
    "season", "game_date", "game_id", "at_bat_index", "event_idx", "inning", "top",
    "home_score", "away_score", "outs", "pitcher_id", "pitcher_name", "pitcher_lefty",
    "batter_id", "batter_name", "batter_lefty", "runner_1", "runner_2", "runner_3",
    "balls", "strikes", "raw_pitch_type", "pitch_type", "count",
    "pitch_type_lag_1", "pitch_type_lag_2",
    "lag_1_ball", "lag_1_strike", "lag_2_ball", "lag_2_strike", "lag_3_ball", "lag_3_strike",
    "pitch_count", "inning_pitch_count", "ab_pitch_count",
    *[f"ab_{t}_count" for t in TYPES],
    "nth_season_pitch", *RATE_COLUMNS,
)


SOURCE_COLUMN = "source_fetched_at"


def column_type(name: str) -> str:
    """SQL type of a column of the feature table."""
    if name == "game_date":
        return "date"
    if name in ("game_id", "pitcher_id", "batter_id", "nth_season_pitch") or name.endswith("_count"):
        return "bigint"
    if name in ("season", "at_bat_index", "event_idx", "inning", "home_score", "away_score", "outs",
                "balls", "strikes"):
        return "int"
    if name in RATE_COLUMNS:
        return "double"
    if name in ("top", "pitcher_lefty", "batter_lefty") or name.startswith(("runner_", "lag_")):
        return "boolean"
    return "string"


PREVIOUS_RATE_COLUMNS = tuple(f"prev_{c}" for c in RATE_COLUMNS)


def feature_table(at_bat_df: DataFrame, include_current: bool = True,
                  min_pitches: int = MIN_PITCHES, keep_source: bool = False,
                  previous_rates: bool = False) -> DataFrame:
    """The per-pitch feature table, in stored column order, from season at-bats.

    ``at_bat_df`` comes from :func:`pitchwise.operators.ingest.at_bats` over
    documents tagged with season and game_date. With ``keep_source`` the
    fetch time of the document each game came from is kept as
    ``source_fetched_at`` (the store uses it to tell newer documents apart).
    """
    arrays = valid_pitch_arrays(at_bat_df)
    offsets = season_offsets(game_totals_from_arrays(arrays))
    at_bats = with_counts_before(arrays).join(offsets, "game_id", "left")
    pitch_df = counted_pitches(at_bats.withColumn(
        "_off", F.element_at(F.col("_offsets"), F.col("pitcher_id"))).drop("_offsets"))
    through = {t: (F.col(f"_off.{t}_n") + F.col(f"_{t}_before") + F.col(f"ab_{t}_count")
                   + F.col("pitch_type").eqNullSafe(t).cast("long")) for t in TYPES}
    nth = F.col("_off.total_n") + F.col("pitch_count") + 1
    out = pitch_df.select("*", *season_columns(through, nth, include_current, min_pitches, previous_rates))
    extra = list(PREVIOUS_RATE_COLUMNS) if previous_rates and include_current else []
    if keep_source:
        extra.append(F.col("fetched_at").alias(SOURCE_COLUMN))
    return out.select(*FEATURE_COLUMNS, *extra)
