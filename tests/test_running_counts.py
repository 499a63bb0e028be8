"""A pitcher's running counts over at-bats, innings and games, and how much work they take.

All games are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pitchwise.operators import features as feat
from pitchwise.operators import ingest
from pitchwise.plans import model, season
from pitchwise.sources.schemas import GAME_FEEDS, GAME_SCHEDULE, SEASON_CALENDAR
from test_handbuilt_feeds import ANN, BO, CY, T0, _pitch, _play


def _at_bat(index, inning, pitcher, *kinds):
    return _play(index, inning, True, 0, 0, pitcher, "R", CY, "L", [], [_pitch(0, 0, 0, k) for k in kinds])


@pytest.fixture(scope="module")
def games_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("running"))
    spark.createDataFrame(
        [(2020, [{"regularSeasonStartDate": "2020-07-23", "regularSeasonEndDate": "2020-09-27"}])],
        SEASON_CALENDAR).write.parquet(f"{d}/season_calendar.parquet")
    days = {1: 1, 2: 1, 3: 5}  # two games on one date, one later
    spark.createDataFrame([(g, dt.date(2020, 8, day), "Home Club", "Away Club", "Final") for g, day in days.items()],
                          GAME_SCHEDULE).write.parquet(f"{d}/game_schedule.parquet")
    plays = [_at_bat(0, 1, ANN, "Sinker", "Slider"), _at_bat(1, 1, BO, "Sinker"),
             _at_bat(2, 1, ANN, "Sinker"), _at_bat(3, 2, ANN, "Slider", "Slider")]
    spark.createDataFrame([(g, T0, plays) for g in days], GAME_FEEDS).write.parquet(f"{d}/game_feeds.parquet")
    return d


def test_counts_go_on_over_at_bats_innings_and_games(spark, games_dir):
    at_bats = season.season_at_bats(spark, games_dir)
    rows = (feat.feature_table(at_bats, min_pitches=1).where(f"pitcher_id = {ANN['id']}")
            .orderBy("game_id", "at_bat_index", "event_idx").collect())
    assert [r["pitch_count"] for r in rows] == [0, 1, 2, 3, 4] * 3
    assert [r["inning_pitch_count"] for r in rows] == [0, 1, 2, 0, 1] * 3
    assert [r["nth_season_pitch"] for r in rows] == list(range(1, 16))
    sliders = [0, 1, 1, 2, 3, 3, 4, 4, 5, 6, 6, 7, 7, 8, 9]
    assert [r["slider_rate"] for r in rows] == [n / (i + 1) for i, n in enumerate(sliders)]


def test_pitch_rows_get_the_same_counts(spark, games_dir):
    at_bats = season.season_at_bats(spark, games_dir)
    whole = feat.feature_table(at_bats).select(*feat.FEATURE_COLUMNS)
    by_pitch = feat.add_season_rates(feat.add_game_counters(ingest.pitches(at_bats))).select(*feat.FEATURE_COLUMNS)
    assert whole.exceptAll(by_pitch).count() == 0 == by_pitch.exceptAll(whole).count()


def test_pitches_are_unpacked_last_and_never_sorted(spark, games_dir):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # its plans show reused exchanges only after a run
    try:
        plan = season.season_features(spark, games_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    unpacked = [i for i, line in enumerate(plan) if "Generate inline" in line]
    assert len(unpacked) == 3  # the pitches, and the at-bats once for them and once for the season totals
    assert not any("Window" in line or "Sort" in line for line in plan[:unpacked[0]])


def test_evaluation_computes_the_features_once(spark, tiny_dir, monkeypatch):
    plans, rates = [], model._validation_rates
    monkeypatch.setattr(model, "_validation_rates", lambda features: (
        plans.append(features._jdf.queryExecution().optimizedPlan().toString()), rates(features))[1])
    model.evaluate_stored_model(spark, tiny_dir)
    assert len(plans) == 1 and "allPlays" not in plans[0]
