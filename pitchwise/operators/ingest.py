"""From stored feed documents to one row per at-bat and one row per pitch.

Plan shape (one large exchange): valid documents are hash-partitioned by
``game_id`` once, to keep each game's latest document. Everything after
that until the season-running rates is per game, so at-bat and pitch
extraction run on array columns inside each row (higher-order functions,
no sort) and the per-game windows reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchwise.functions.pitch import pitch_class_sql

ALL_STAR_TEAMS = ("American League All-Stars", "National League All-Stars")
FINAL_STATUS = "Final"
AUTOMATIC_BALL = "Automatic Ball"


# ---------------------------------------------------------------------------
# Calendar and schedule
# ---------------------------------------------------------------------------

def season_dates(calendar: DataFrame) -> DataFrame:
    """Regular-season start and end of each season, from its first entry.

    Later entries are ignored; an empty list or unparsable text gives NULL.
    """
    first = F.get(F.col("seasons"), 0)
    return calendar.select(
        F.col("season").cast("int").alias("season"),
        F.try_to_date(first["regularSeasonStartDate"], "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(first["regularSeasonEndDate"], "yyyy-MM-dd").alias("end_date"),
    )


def final_games(schedule: DataFrame) -> DataFrame:
    """Schedule rows of finished games that are not all-star exhibitions."""
    return schedule.filter(
        F.col("status").eqNullSafe(FINAL_STATUS)
        & ~F.coalesce(F.col("home_name").isin(*ALL_STAR_TEAMS), F.lit(False))
    )


def season_games(calendar: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per (season, game_id) of finished regular-season games.

    The calendar has one row per season, so it is broadcast for the range
    join; a repeated listing collapses to its earliest qualifying date.
    """
    dates = season_dates(calendar).filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    games = final_games(schedule).select("game_id", "game_date")
    joined = games.join(
        F.broadcast(dates),
        (games["game_date"] >= dates["start_date"]) & (games["game_date"] <= dates["end_date"]),
        "inner",
    )
    return joined.groupBy("season", "game_id").agg(F.min("game_date").alias("game_date"))


# ---------------------------------------------------------------------------
# Document validation and selection
# ---------------------------------------------------------------------------

_PROBLEMS = (
    ("allPlays IS NULL", "allPlays is null"),
    ("exists(allPlays, p -> p IS NULL)", "null play element"),
    ("exists(allPlays, p -> p.atBatIndex IS NULL)", "play without atBatIndex"),
    ("exists(allPlays, p -> p.about.inning IS NULL OR p.about.isTopInning IS NULL)",
     "play without inning or half"),
    ("exists(allPlays, p -> p.result.homeScore IS NULL OR p.result.awayScore IS NULL)",
     "play without score"),
    ("exists(allPlays, p -> p.matchup.pitcher.id IS NULL)", "play without pitcher"),
    ("exists(allPlays, p -> p.matchup.batter.id IS NULL)", "play without batter"),
    ("exists(allPlays, p -> p.playEvents IS NULL)", "play without playEvents"),
    ("exists(allPlays, p -> exists(p.playEvents, e -> e.isPitch IS NULL))",
     "event without isPitch"),
    ("exists(allPlays, p -> exists(p.playEvents, "
     "e -> e.isPitch AND (e.count.balls IS NULL OR e.count.strikes IS NULL)))",
     "pitch without count"),
)


def document_problem() -> Column:
    """First reason a feed document cannot be used, or NULL when it is valid.

    Every predicate is NULL-free (IS NULL tests and guarded ANDs), so an
    ``exists`` never returns NULL and masks a problem.
    """
    expr = F.lit(None).cast("string")
    for condition, reason in reversed(_PROBLEMS):
        expr = F.when(F.expr(condition), F.lit(reason)).otherwise(expr)
    return expr


def check_documents(feeds: DataFrame) -> DataFrame:
    """Feed rows with a ``problem`` column (NULL for a usable document)."""
    return feeds.withColumn("problem", document_problem())


def invalid_documents(feeds: DataFrame) -> DataFrame:
    """Quarantine list: one row per invalid (game_id, fetched_at) document.

    Only the narrow key columns of invalid rows reach the shuffle that
    collapses repeated deliveries.
    """
    return (check_documents(feeds)
            .filter(F.col("problem").isNotNull())
            .select("game_id", "fetched_at", "problem")
            .dropDuplicates(["game_id", "fetched_at"]))


def valid_documents(feeds: DataFrame) -> DataFrame:
    return check_documents(feeds).filter(F.col("problem").isNull()).drop("problem")


def latest_documents(feeds: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """The latest valid document of each game.

    With ``games`` (season, game_id, game_date), only documents of those
    games are kept and tagged with their season and date; the join and the
    per-game ranking share one hash partitioning on ``game_id``.
    """
    docs = valid_documents(feeds)
    order = [F.col("fetched_at").desc()]
    if games is not None:
        # The documents are the large side and are shuffled on game_id for
        # the ranking anyway; the hint keeps them from being broadcast when
        # their compressed size looks small, and hashes the game list.
        docs = docs.join(games.hint("shuffle_hash"), "game_id", "inner")
        # A game listed in two seasons is assigned to the earlier one, so
        # the pitch key (game_id, at_bat_index, event_idx) stays unique.
        order.append(F.col("season").asc())
    w = Window.partitionBy("game_id").orderBy(*order)
    return (docs.withColumn("_doc_rank", F.row_number().over(w))
            .filter(F.col("_doc_rank") == 1)
            .drop("_doc_rank"))


def reconcile_feeds(calendar: DataFrame, schedule: DataFrame, feeds: DataFrame) -> DataFrame:
    """Games between which schedule and feed disagree, one row each.

    ``missing``: a season game without documents; ``invalid``: a season game
    none of whose documents can be used; ``unscheduled``: a game with
    documents that no schedule row lists. ``documents`` counts fetches.
    """
    games = season_games(calendar, schedule).groupBy("game_id").agg(F.min("game_date").alias("game_date"))
    fetched = (check_documents(feeds)
               .groupBy("game_id", "fetched_at").agg(F.max(F.col("problem").isNull()).alias("usable"))
               .groupBy("game_id").agg(F.count("*").alias("documents"), F.max("usable").alias("usable")))
    listed = schedule.select("game_id", F.lit(True).alias("listed")).distinct()
    problem = (F.when(F.col("game_date").isNotNull() & F.col("documents").isNull(), "missing")
               .when(F.col("game_date").isNotNull() & ~F.col("usable"), "invalid")
               .when(F.col("listed").isNull(), "unscheduled"))
    return (games.join(fetched, "game_id", "full").join(listed, "game_id", "left")
            .select("game_id", problem.alias("problem"), "game_date",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))
            .filter(F.col("problem").isNotNull()))


# ---------------------------------------------------------------------------
# At-bats
# ---------------------------------------------------------------------------

# Plays whose atBatIndex does not occur again later in the same document:
# a corrected play re-sent under a used index replaces the earlier one.
_LAST_PLAY_PER_INDEX = """
filter(
  transform(allPlays, (p, i) -> named_struct('pos', i, 'play', p)),
  x -> NOT exists(
         slice(allPlays, x.pos + 2, greatest(size(allPlays) - x.pos - 1, 0)),
         q -> q.atBatIndex = x.play.atBatIndex))
"""

AT_BAT_COLUMNS = (
    "game_id", "at_bat_index", "inning", "top", "home_score", "away_score", "outs",
    "pitcher_id", "pitcher_name", "pitcher_lefty", "batter_id", "batter_name",
    "batter_lefty", "runner_1", "runner_2", "runner_3",
)


def _runner_from(base: str) -> Column:
    return F.coalesce(
        F.exists(F.col("play.runners"), lambda r: r["movement"]["originBase"].eqNullSafe(base)),
        F.lit(False))


def at_bats(docs: DataFrame) -> DataFrame:
    """One game-state row per at-bat, keeping ``play_events`` for pitch extraction.

    Score, outs, runners and players are fixed for the whole at-bat. The
    score is the one before the at-bat: runs scored in it are taken off the
    batting side.
    """
    carry = [c for c in ("season", "game_date", "fetched_at") if c in docs.columns]
    # inline_outer plus an explicit filter: a plain inline makes the
    # optimizer add a size(...) > 0 filter below the projection, which
    # evaluates the whole array expression a second time.
    plays = docs.select(
        *carry, "game_id",
        F.inline_outer(F.expr(_LAST_PLAY_PER_INDEX)),
    ).filter(F.col("pos").isNotNull())
    # size() of a NULL array is -1 outside ANSI mode, so its length is taken only where there is one.
    scored = F.filter(F.col("play.runners"), lambda r: r["movement"]["end"].eqNullSafe("score"))
    runs = F.when(scored.isNotNull(), F.size(scored)).otherwise(0)
    top = F.col("play.about.isTopInning")
    return plays.select(
        *carry,
        "game_id",
        F.col("play.atBatIndex").alias("at_bat_index"),
        F.col("play.about.inning").alias("inning"),
        top.alias("top"),
        (F.col("play.result.homeScore") - F.when(~top, runs).otherwise(0)).alias("home_score"),
        (F.col("play.result.awayScore") - F.when(top, runs).otherwise(0)).alias("away_score"),
        F.get(F.col("play.playEvents"), 0)["count"]["outs"].alias("outs"),
        F.col("play.matchup.pitcher.id").alias("pitcher_id"),
        F.col("play.matchup.pitcher.fullName").alias("pitcher_name"),
        F.col("play.matchup.pitchHand.code").eqNullSafe("L").alias("pitcher_lefty"),
        F.col("play.matchup.batter.id").alias("batter_id"),
        F.col("play.matchup.batter.fullName").alias("batter_name"),
        F.col("play.matchup.batSide.code").eqNullSafe("L").alias("batter_lefty"),
        _runner_from("1B").alias("runner_1"),
        _runner_from("2B").alias("runner_2"),
        _runner_from("3B").alias("runner_3"),
        F.col("play.playEvents").alias("play_events"),
    )


def at_bat_rows(feeds: DataFrame) -> DataFrame:
    """At-bat table from the latest valid document of every game."""
    return at_bats(latest_documents(feeds)).select(*AT_BAT_COLUMNS)


# ---------------------------------------------------------------------------
# Pitches
# ---------------------------------------------------------------------------

# Pitch events of an at-bat with their position in playEvents and the count
# before the pitch: 0-0 for the first pitch, else the count reported by the
# previous pitch event (non-pitch events never change it).
_PITCH_EVENTS = """
filter(
  transform(play_events, (e, i) -> named_struct(
    'event_idx', i,
    'is_pitch', e.isPitch,
    'balls_after', e.count.balls,
    'strikes_after', e.count.strikes,
    'missed', coalesce(e.details.description IN ('Swinging Strike', 'Swinging Strike (Blocked)'), false),
    'raw_pitch_type', CASE WHEN e.details.description = '{auto}' THEN '{auto}'
                          ELSE e.details.type.description END)),
  x -> x.is_pitch)
""".format(auto=AUTOMATIC_BALL)

_WITH_PRIOR_COUNT = """
filter(
  transform(_pitch_events, (x, j) -> named_struct(
    'event_idx', x.event_idx,
    'balls', CASE WHEN j = 0 THEN 0 ELSE get(_pitch_events, j - 1).balls_after END,
    'strikes', CASE WHEN j = 0 THEN 0 ELSE get(_pitch_events, j - 1).strikes_after END,
    'raw_pitch_type', x.raw_pitch_type,
    'pitch_type', {pitch_class},
    'missed', x.missed)),
  x -> x.balls <= 3 AND x.strikes <= 2)
""".format(pitch_class=pitch_class_sql("x.raw_pitch_type"))


def _at_bat_sequence_sql() -> str:
    """Per surviving pitch: lags, recent ball/strike flags and at-bat counters.

    Works on the array of pitches that survived the count filter, so a
    dropped pitch is never a lag and never counted.
    """
    from pitchwise.functions.vocab import NO_LAG, TYPES

    fields = [
        "'event_idx', x.event_idx",
        "'balls', x.balls",
        "'strikes', x.strikes",
        "'raw_pitch_type', x.raw_pitch_type",
        "'pitch_type', x.pitch_type",
    ]
    for i in (1, 2):
        fields.append(
            f"'pitch_type_lag_{i}', CASE WHEN j >= {i} "
            f"THEN get(_valid, j - {i}).pitch_type ELSE '{NO_LAG}' END")
    for i in (1, 2, 3):
        for part, name in (("balls", "ball"), ("strikes", "strike")):
            fields.append(
                f"'lag_{i}_{name}', CASE WHEN j >= {i} "
                f"THEN x.{part} > get(_valid, j - {i}).{part} ELSE false END")
    fields.append("'ab_pitch_count', CAST(j AS BIGINT)")
    for t in TYPES:
        fields.append(
            f"'ab_{t}_count', CAST(size(filter(slice(_valid, 1, j), "
            f"y -> y.pitch_type = '{t}')) AS BIGINT)")
    return "transform(_valid, (x, j) -> named_struct(" + ", ".join(fields) + "))"


def valid_pitch_arrays(at_bat_df: DataFrame) -> DataFrame:
    """At-bat rows with ``_valid``: the pitches that keep a valid pre-pitch count.

    Each element holds event_idx, balls, strikes, raw_pitch_type, pitch_type
    and missed (the batter swung and missed); the count before a pitch comes from the previous pitch
    event even when that pitch is itself dropped.
    """
    base = [c for c in at_bat_df.columns if c != "play_events"]
    return (at_bat_df
            .withColumn("_pitch_events", F.expr(_PITCH_EVENTS))
            .select(*base, F.expr(_WITH_PRIOR_COUNT).alias("_valid")))


def pitch_rows_from_arrays(array_df: DataFrame) -> DataFrame:
    """One row per pitch with a valid pre-pitch count, plus at-bat features.

    Adds balls, strikes, raw_pitch_type, pitch_type, count, the two type
    lags, the lag ball/strike flags, ab_pitch_count and the nine ab_T_count
    columns. All of it is computed inside the at-bat row, then exploded.
    """
    base = [c for c in array_df.columns if c != "_valid"]
    seq = array_df.select(*base, F.expr(_at_bat_sequence_sql()).alias("_seq"))
    out = seq.select(*base, F.inline_outer("_seq")).filter(F.col("event_idx").isNotNull())
    return out.withColumn(
        "count", F.format_string("(%d,%d)", F.col("balls"), F.col("strikes")))


RAW_PITCH_COLUMNS = (
    "season", "game_date", "game_id", "at_bat_index", "event_idx", "inning", "top",
    "home_score", "away_score", "outs", "pitcher_id", "pitcher_name", "pitcher_lefty",
    "batter_id", "batter_name", "batter_lefty", "runner_1", "runner_2", "runner_3",
    "balls", "strikes", "raw_pitch_type",
)


def pitches(at_bat_df: DataFrame) -> DataFrame:
    """Pitch rows (with at-bat features) straight from at-bat rows."""
    return pitch_rows_from_arrays(valid_pitch_arrays(at_bat_df))


def season_at_bats(calendar: DataFrame, schedule: DataFrame, feeds: DataFrame) -> DataFrame:
    """At-bats of the finished regular-season games, tagged with season and date."""
    games = season_games(calendar, schedule)
    return at_bats(latest_documents(feeds, games))


def season_pitches(calendar: DataFrame, schedule: DataFrame, feeds: DataFrame) -> DataFrame:
    """Pitches of the finished regular-season games, with at-bat features.

    This is the per-game part of the feature table; the per-pitcher game,
    inning and season counters are added in :mod:`pitchwise.operators.features`.
    """
    return pitches(season_at_bats(calendar, schedule, feeds))
