"""Feed documents built by hand, with answers worked out from the rules.

One 2020 game has three documents (all made up for the test): an early
partial fetch, the full fetch (whose first at-bat is re-sent corrected at
the end of the play list) and a later malformed fetch with no pitcher.
The full fetch must win, its corrected at-bat must replace the first one,
and the count before each pitch must follow the reported counts.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pitchwise.plans import season
from pitchwise.sources.schemas import GAME_FEEDS, GAME_SCHEDULE, SEASON_CALENDAR


def _pitch(balls, strikes, outs, kind=None, text=None, is_pitch=True):
    return {"isPitch": is_pitch, "count": {"balls": balls, "strikes": strikes, "outs": outs},
            "details": {"description": text, "type": {"description": kind} if kind else None}}


def _play(index, inning, top, home, away, pitcher, hand, batter, side, runners, events):
    return {"atBatIndex": index,
            "about": {"inning": inning, "isTopInning": top, "atBatIndex": index},
            "result": {"homeScore": home, "awayScore": away},
            "matchup": {"pitcher": pitcher, "pitchHand": {"code": hand},
                        "batter": batter, "batSide": {"code": side}},
            "runners": [{"movement": {"originBase": o, "end": e}} for o, e in runners],
            "playEvents": events}


ANN = {"id": 10, "fullName": "Ann Pitcher"}
BO = {"id": 11, "fullName": "Bo Thrower"}
CY = {"id": 20, "fullName": "Cy Batter"}
DI = {"id": 21, "fullName": "Di Hitter"}

FIRST = _play(0, 1, True, 0, 1, ANN, "R", CY, "L", [(None, "score")],
              [_pitch(0, 1, 0, "Changeup")])
# The corrected first at-bat: a mound visit between pitches, a padded type.
FIRST_CORRECTED = _play(0, 1, True, 0, 1, ANN, "R", CY, "L", [(None, "score")], [
    _pitch(1, 0, 0, "Sinker"),
    _pitch(1, 0, 0, text="Mound visit", is_pitch=False),
    _pitch(1, 1, 0, "Slider "),
    _pitch(1, 2, 0, "Four-Seam Fastball"),
])
# An automatic ball, then a scorer's error reporting four balls too early.
SECOND = _play(1, 1, False, 0, 1, BO, "L", DI, None, [("1B", "2B")], [
    _pitch(1, 0, 0, text="Automatic Ball"),
    _pitch(4, 0, 0, "Curveball"),
    _pitch(4, 1, 0, "Curveball"),
])
BROKEN = _play(0, 1, True, 0, 0, None, "R", CY, "L", [], [_pitch(1, 0, 0, "Sinker")])

T0 = dt.datetime(2020, 8, 1, 20, 0)


@pytest.fixture(scope="module")
def game_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("handbuilt"))
    spark.createDataFrame(
        [(2020, [{"regularSeasonStartDate": "2020-07-23", "regularSeasonEndDate": "2020-09-27"}])],
        SEASON_CALENDAR).write.parquet(f"{d}/season_calendar.parquet")
    spark.createDataFrame(
        [(1, dt.date(2020, 8, 1), "Home Club", "Away Club", "Final")], GAME_SCHEDULE
    ).write.parquet(f"{d}/game_schedule.parquet")
    spark.createDataFrame([
        (1, T0 + dt.timedelta(hours=3), [FIRST, SECOND, FIRST_CORRECTED]),
        (1, T0, [FIRST]),
        (1, T0 + dt.timedelta(days=30), [BROKEN]),
    ], GAME_FEEDS).write.parquet(f"{d}/game_feeds.parquet")
    return d


def test_malformed_document_is_listed(spark, game_dir):
    rows = season.invalid_feed_documents(spark, game_dir).collect()
    assert [(r["game_id"], r["fetched_at"]) for r in rows] == [(1, T0 + dt.timedelta(days=30))]


def test_at_bats_come_from_the_latest_valid_document(spark, game_dir):
    got = sorted(tuple(r) for r in season.at_bat_rows(spark, game_dir).collect())
    assert got == [
        # Top of the first: the batter's run is taken off the away score.
        (1, 0, 1, True, 0, 0, 0, 10, "Ann Pitcher", False, 20, "Cy Batter", True,
         False, False, False),
        (1, 1, 1, False, 0, 1, 0, 11, "Bo Thrower", True, 21, "Di Hitter", False,
         True, False, False),
    ]


def test_pitches_carry_the_count_before_each_pitch(spark, game_dir):
    rows = season.pitch_labels(spark, game_dir).join(
        season.pitch_rows(spark, game_dir).select(
            "game_id", "at_bat_index", "event_idx", "balls", "strikes", "season"),
        ["game_id", "at_bat_index", "event_idx"])
    got = sorted((r["at_bat_index"], r["event_idx"], r["season"], r["balls"], r["strikes"],
                  r["raw_pitch_type"], r["pitch_type"], r["count"]) for r in rows.collect())
    assert got == [
        (0, 0, 2020, 0, 0, "Sinker", "sinker", "(0,0)"),
        (0, 2, 2020, 1, 0, "Slider ", "other", "(1,0)"),
        (0, 3, 2020, 1, 1, "Four-Seam Fastball", "fastball", "(1,1)"),
        (1, 0, 2020, 0, 0, "Automatic Ball", "other", "(0,0)"),
        (1, 1, 2020, 1, 0, "Curveball", "curveball", "(1,0)"),
    ]
