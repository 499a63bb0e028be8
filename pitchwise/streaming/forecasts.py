"""Forecasts of every pitch while feed documents arrive.

A forecast needs the situation before the pitch, which the document holds, and
the pitcher's profile of the season before, which is read from a profile store.
Documents are kept, replaced and set aside as in
:mod:`pitchwise.streaming.feeds`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.functions.vocab import RATE_COLUMNS, SOURCE_COLUMNS
from pitchwise.operators import ingest
from pitchwise.operators import network as nn
from pitchwise.operators.features import add_game_counters
from pitchwise.operators.prepare import feature_vector
from pitchwise.operators.scenarios import BROADCAST_PROFILE_ROWS, sized_for_join
from pitchwise.plans.model import stored_network
from pitchwise.plans.players import stored_profiles_by_id
from pitchwise.session import scratch_path
from pitchwise.sources.tables import Tables
from pitchwise.streaming.feeds import FeedIngest, run_stream

FORECAST_COLUMNS = ("game_id", "at_bat_index", "event_idx", "season", "pitcher_id", "pitch_type",
                    "probabilities", "predicted")


class PitchForecasts(FeedIngest):
    """Adds forecasts instead of plain pitches to the tables under ``out_dir``.

    ``net`` is a stored network of the simple set and ``profiles`` the stored
    profiles by pitcher id. Both are read once, not per micro-batch.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, net: dict, profiles: DataFrame):
        super().__init__(spark, data_dir, out_dir)
        self.net = net
        self.profiles = sized_for_join(profiles.select(
            (F.col("season") + 1).alias("forecast_season"), "pitcher_id", *RATE_COLUMNS), BROADCAST_PROFILE_ROWS)

    def listed_seasons(self) -> DataFrame:
        """Seasons in which the schedule lists a game, whether it is finished by now or not."""
        t = Tables(self.spark, self.data_dir)
        dates = ingest.season_dates(t.season_calendar)
        return (t.game_schedule.join(F.broadcast(dates), F.col("game_date").between(F.col("start_date"), F.col("end_date")))
                .select("game_id", F.col("season").alias("forecast_season")).distinct())

    def write_rows(self, pitches: DataFrame, batch_id: int, write: Callable[[DataFrame, str], None]) -> None:
        """Forecasts for every season the game may belong to; reading keeps that of its final date."""
        known = (add_game_counters(pitches).join(self.listed_seasons(), "game_id")
                 .join(self.profiles, ["forecast_season", "pitcher_id"]).dropna(subset=SOURCE_COLUMNS["simple"]))
        vectors = known.select("game_id", "fetched_at", "forecast_season", "at_bat_index", "event_idx", "pitcher_id",
                               "pitch_type", feature_vector("simple").alias("features"))
        write(nn.predict(self.spark, vectors, self.net).drop("features"), "forecasts")

    def forecasts(self) -> DataFrame:
        """One row per forecast pitch of the documents in force."""
        rows = self._current("forecasts")
        return rows.where("season = forecast_season").select(*FORECAST_COLUMNS)


def stream_pitch_forecasts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the folder's documents as a stream and forecast each pitch with the stored simple network.

    Works under ``root``; the same call again goes on where the last one stopped.
    """
    root = root or scratch_path(spark, "forecast-stream")
    sink = PitchForecasts(spark, data_dir, f"{root}/out", stored_network(spark, data_dir, "simple"),
                          stored_profiles_by_id(spark, data_dir, f"{root}/profiles"))
    run_stream(sink, f"{data_dir.rstrip('/')}/game_feeds.parquet", f"{root}/checkpoint")
    return sink.forecasts()
