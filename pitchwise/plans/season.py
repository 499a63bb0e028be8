"""Jobs from the input folder to feed-derived tables.

Each job takes ``(spark, data_dir)``: the session and the folder holding the
input tables as Parquet. They read only what they need, with declared
schemas, and return a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.functions.vocab import RATE_COLUMNS, TYPES
from pitchwise.operators import features as feat
from pitchwise.operators import ingest
from pitchwise.operators.analytics import with_leading_team
from pitchwise.sources.tables import Tables

KEY = ["game_id", "at_bat_index", "event_idx"]


def season_at_bats(spark: SparkSession, data_dir: str,
                   seasons: Iterable[int] | None = None,
                   feeds: DataFrame | None = None) -> DataFrame:
    """At-bats of the finished regular-season games, optionally of some seasons.

    ``feeds`` replaces the stored feed table, e.g. with a batch of documents.
    """
    t = Tables(spark, data_dir)
    calendar = t.season_calendar
    if seasons is not None:
        calendar = calendar.filter(F.col("season").isin(sorted(set(seasons))))
    return ingest.season_at_bats(calendar, t.game_schedule,
                                 t.game_feeds if feeds is None else feeds)


def season_features(spark: SparkSession, data_dir: str,
                    seasons: Iterable[int] | None = None,
                    include_current: bool = True, keep_source: bool = False,
                    feeds: DataFrame | None = None,
                    previous_rates: bool = False) -> DataFrame:
    """The per-pitch feature table computed from the feeds.

    ``previous_rates`` adds the earlier-pitches-only shares beside the
    default ones (``prev_<type>_rate``), for comparing the two.
    """
    return feat.feature_table(season_at_bats(spark, data_dir, seasons, feeds),
                              include_current=include_current, keep_source=keep_source,
                              previous_rates=previous_rates)


def season_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season start and end date of every calendar season."""
    return ingest.season_dates(Tables(spark, data_dir).season_calendar)


def season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished regular-season games, one row per (season, game_id)."""
    t = Tables(spark, data_dir)
    return ingest.season_games(t.season_calendar, t.game_schedule)


def invalid_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed documents set aside because pitch extraction needs fields they lack."""
    return ingest.invalid_documents(Tables(spark, data_dir).game_feeds)


def at_bat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One game-state row per at-bat from each game's latest valid document."""
    return ingest.at_bat_rows(Tables(spark, data_dir).game_feeds)


def pitch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pitch table with the count before each pitch."""
    return season_features(spark, data_dir).select(*ingest.RAW_PITCH_COLUMNS)


def pitch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-class pitch type and count label per pitch."""
    return season_features(spark, data_dir).select(
        *KEY, "raw_pitch_type", "pitch_type", "count")


def pitch_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous pitch types and recent ball/strike flags within the at-bat."""
    return season_features(spark, data_dir).select(
        *KEY, "pitch_type_lag_1", "pitch_type_lag_2", "lag_1_ball", "lag_1_strike",
        "lag_2_ball", "lag_2_strike", "lag_3_ball", "lag_3_strike")


def pitch_lags_batter_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type lags that carry over while the same batter is up, within a game."""
    pitches = ingest.pitches(season_at_bats(spark, data_dir))
    return feat.add_batter_boundary_lags(pitches).select(
        *KEY, "pitch_type_lag_1", "pitch_type_lag_2")


def pitch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitcher's earlier pitches in game, inning and at-bat, and per type in the at-bat."""
    return season_features(spark, data_dir).select(
        *KEY, "pitch_count", "inning_pitch_count", "ab_pitch_count",
        *[f"ab_{t}_count" for t in TYPES])


def pitch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season pitch number and running type shares, current pitch included."""
    return season_features(spark, data_dir).select(*KEY, "nth_season_pitch", *RATE_COLUMNS)


def pitch_rates_previous_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free running type shares from the pitcher's earlier pitches only."""
    return season_features(spark, data_dir, include_current=False).select(
        *KEY, "nth_season_pitch", *RATE_COLUMNS)


def pitching_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score margin from the pitching side and whether it leads, trails or is tied."""
    return with_leading_team(season_features(spark, data_dir)).select(
        *KEY, F.col("pitching_lead").cast("int").alias("pitching_lead"), "leading_team")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games to fetch, to fetch again or to add to the schedule before a season is built."""
    t = Tables(spark, data_dir)
    return ingest.reconcile_feeds(t.season_calendar, t.game_schedule, t.game_feeds)
