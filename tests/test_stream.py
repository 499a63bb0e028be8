"""Streaming ingest ends with the same rows as the batch build, across a restart.

The dirty documents land in two waves split by a hash of (game, fetch
time), so late partial documents and re-deliveries arrive after the
documents that supersede them. The stream is stopped after the first wave
and restarted from its checkpoint for the second.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchwise.plans import season
from pitchwise.plans.season import season_features
from pitchwise.functions.vocab import RATE_COLUMNS
from pitchwise.operators import network as nn
from pitchwise.operators.prepare import feature_vector
from pitchwise.plans.model import stored_network
from pitchwise.plans.players import stored_profiles_by_id
from pitchwise.streaming import feeds, forecasts
from pitchwise.sources.tables import Tables
from sqlcheck import rows_of_spark


def test_stream_restart_matches_batch_build(spark, odd_dir, scratch):
    docs = Tables(spark, odd_dir).game_feeds
    wave = (F.abs(F.xxhash64("game_id", "fetched_at")) % 2)
    landing = f"{scratch}/landing"
    docs.filter(wave == 0).repartition(3).write.parquet(landing)
    sink = feeds.run_ingest(spark, odd_dir, landing, f"{scratch}/out", f"{scratch}/ckpt",
                            max_files_per_trigger=1)
    assert sink.pitches().count() > 0
    docs.filter(wave == 1).repartition(3).write.mode("append").parquet(landing)
    sink = feeds.run_ingest(spark, odd_dir, landing, f"{scratch}/out", f"{scratch}/ckpt",
                            max_files_per_trigger=2)

    batch = season_features(spark, odd_dir).select(*feeds.PITCH_COLUMNS)
    assert rows_of_spark(sink.pitches()) == rows_of_spark(batch)

    per_type = batch.groupBy("season", "pitcher_id", "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"))
    totals = batch.groupBy("season", "pitcher_id").agg(F.count(F.lit(1)).alias("total"))
    expected = per_type.join(totals, ["season", "pitcher_id"]).select(
        "season", "pitcher_id", "pitch_type", "pitches", "total")
    assert rows_of_spark(sink.pitcher_tallies()) == rows_of_spark(expected)

    invalid = season.invalid_feed_documents(spark, odd_dir).select("game_id", "fetched_at")
    quarantined = sink.quarantine().select("game_id", "fetched_at")
    assert rows_of_spark(quarantined.distinct()) == rows_of_spark(invalid.distinct())


def test_a_retried_micro_batch_leaves_the_same_tables(spark, odd_dir, scratch):
    docs = Tables(spark, odd_dir).game_feeds
    sink = feeds.FeedIngest(spark, odd_dir, f"{scratch}/out")
    sink.merge(docs, 0)
    pitches, bad = rows_of_spark(sink.pitches()), rows_of_spark(sink.quarantine())
    sink.merge(docs, 0)
    assert rows_of_spark(sink.pitches()) == pitches
    assert rows_of_spark(sink.quarantine()) == bad


def test_replaying_the_same_documents_changes_nothing(spark, odd_dir, scratch):
    docs = Tables(spark, odd_dir).game_feeds
    landing = f"{scratch}/landing"
    docs.write.parquet(landing)
    sink = feeds.run_ingest(spark, odd_dir, landing, f"{scratch}/out", f"{scratch}/ckpt")
    before = rows_of_spark(sink.pitches())
    # The same documents delivered again as new files.
    docs.write.mode("append").parquet(landing)
    sink = feeds.run_ingest(spark, odd_dir, landing, f"{scratch}/out", f"{scratch}/ckpt")
    assert rows_of_spark(sink.pitches()) == before


def _folder(spark, scratch, odd_dir, name, status):
    """A data folder whose schedule lists the finished games with the given status for half of them."""
    t = Tables(spark, odd_dir)
    late = F.col("game_id") % 2 == 0
    t.season_calendar.write.parquet(f"{scratch}/{name}/season_calendar.parquet")
    (t.game_schedule.withColumn("status", F.when(late, status).otherwise(F.col("status")) if status
                                else F.col("status"))
     .write.parquet(f"{scratch}/{name}/game_schedule.parquet"))
    return f"{scratch}/{name}"


def test_a_game_that_finishes_after_its_documents_arrived_is_kept(spark, odd_dir, scratch):
    docs = Tables(spark, odd_dir).game_feeds
    sink = feeds.FeedIngest(spark, _folder(spark, scratch, odd_dir, "before", "Scheduled"), f"{scratch}/out")
    sink.merge(docs, 0)
    early = sink.pitches().count()
    sink = feeds.FeedIngest(spark, _folder(spark, scratch, odd_dir, "after", None), f"{scratch}/out")
    expected = season_features(spark, odd_dir).count()
    assert early < expected == sink.pitches().count()


def test_a_newer_document_without_plays_removes_the_older_rows(spark, odd_dir, scratch):
    docs = Tables(spark, odd_dir).game_feeds
    sink = feeds.FeedIngest(spark, odd_dir, f"{scratch}/out")
    sink.merge(docs, 0)
    game = sink.pitches().first()["game_id"]
    # made up for the test: a later fetch of the game that lists no plays
    empty = (docs.filter(F.col("game_id") == game).limit(1)
             .withColumn("fetched_at", F.expr("timestamp'2100-01-01'"))
             .withColumn("allPlays", F.expr("slice(allPlays, 1, 0)")))
    sink.merge(empty, 1)
    assert sink.pitches().filter(F.col("game_id") == game).count() == 0


def test_forecasts_use_the_profile_of_the_season_before(spark, odd_dir, scratch):
    docs = Tables(spark, odd_dir).game_feeds
    net, profiles = stored_network(spark, odd_dir, "simple"), stored_profiles_by_id(spark, odd_dir)
    landing, wave = f"{scratch}/landing", F.abs(F.xxhash64("game_id", "fetched_at")) % 2
    for part in (0, 1):  # the stream is stopped and restarted between two waves of documents
        docs.filter(wave == part).repartition(2).write.mode("append").parquet(landing)
        sink = forecasts.PitchForecasts(spark, odd_dir, f"{scratch}/out", net, profiles)
        feeds.run_stream(sink, landing, f"{scratch}/ckpt", max_files_per_trigger=1)
    earlier = profiles.select((F.col("season") + 1).alias("season"), "pitcher_id", *RATE_COLUMNS)
    rows = (season_features(spark, odd_dir).drop(*RATE_COLUMNS).join(earlier, ["season", "pitcher_id"])
            .withColumn("features", feature_vector("simple")).filter("NOT exists(features, x -> x IS NULL)"))
    expected = nn.predict(spark, rows, net).select(*forecasts.FORECAST_COLUMNS)
    found = rows_of_spark(sink.forecasts())
    assert found == rows_of_spark(expected) and len(found) > 100
