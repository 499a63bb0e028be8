"""Streaming ingest of feed documents into labelled pitch rows and pitcher tallies.

Documents arrive as Parquet files in a landing folder, in any order and any
batching. Each micro-batch (``foreachBatch``) writes a folder of its own, named
by its batch id, in every table under one output folder:

- ``versions``: fetch time of each usable document that was newer than those before it;
- ``pitches``: the labelled pitch rows of these documents;
- ``tallies``: per game, pitcher and type, the number of those pitches;
- ``quarantine``: documents that lack fields the extraction needs.

Which document of a game is in force, and whether the game is finished, is
decided when the tables are read. Late, repeated and superseded documents
therefore change nothing, and a micro-batch that is run again after a failure
replaces its own folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwise.operators import ingest
from pitchwise.session import scratch_path
from pitchwise.sources.schemas import GAME_FEEDS
from pitchwise.sources.store import _fs_path, path_exists
from pitchwise.sources.tables import Tables

PITCH_COLUMNS = ("season", "game_date", "game_id", "at_bat_index", "event_idx", "pitcher_id",
                 "pitcher_name", "balls", "strikes", "raw_pitch_type", "pitch_type", "count")


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    """A streaming DataFrame of feed documents with the declared schema.

    ``path`` is a landing folder; a single Parquet file is also accepted
    (read through a glob on itself, with its folder as the base path).
    """
    reader = spark.readStream.schema(GAME_FEEDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("basePath", str(p.getParent())).parquet(path + "*")
    return reader.parquet(path)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


class FeedIngest:
    """Appends micro-batches of feed documents and reads the current state.

    A batch writes only its own folder of each table, keyed by ``batch_id``:
    the pitches and tallies of its documents, and their ``versions``
    (game_id, fetched_at). Which document is in force, and whether its game
    is finished, is decided when the tables are read, so a game that finishes
    later appears then and a newer document hides the rows of an older one
    even if it has no pitches itself.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.out = out_dir.rstrip("/")

    def table(self, name: str) -> DataFrame | None:
        path = f"{self.out}/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch; applying the same ``batch_id`` again leaves the same tables."""
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{self.out}/{name}/batch_id={batch_id}")

        checked = ingest.check_documents(batch)
        write(checked.filter(F.col("problem").isNotNull()).select("game_id", "fetched_at", "problem"),
              "quarantine")
        incoming = ingest.latest_documents(batch)
        versions = self.table("versions")
        if versions is not None:
            applied = (versions.filter(F.col("batch_id") != batch_id).groupBy("game_id")
                       .agg(F.max("fetched_at").alias("_applied")))
            incoming = (incoming.join(applied, "game_id", "left")
                        .filter(F.col("_applied").isNull() | (F.col("fetched_at") > F.col("_applied")))
                        .drop("_applied"))
        self.write_rows(ingest.pitches(ingest.at_bats(incoming)), batch_id, write)
        # Versions last: rows without one are never read.
        write(incoming.select("game_id", "fetched_at"), "versions")

    def write_rows(self, pitches: DataFrame, batch_id: int, write: Callable[[DataFrame, str], None]) -> None:
        """Write what is kept of a batch's pitches, with ``game_id`` and ``fetched_at`` in every row."""
        write(pitches.select("game_id", "fetched_at",
                             *[c for c in PITCH_COLUMNS if c not in ("season", "game_date", "game_id")]), "pitches")
        written = self.spark.read.parquet(f"{self.out}/pitches/batch_id={batch_id}")
        write(written.groupBy("game_id", "fetched_at", "pitcher_id", "pitch_type")
              .agg(F.count(F.lit(1)).alias("pitches")), "tallies")

    def _current(self, name: str) -> DataFrame | None:
        """Rows of the documents in force of the games finished by now, with season and date."""
        rows, versions = self.table(name), self.table("versions")
        if rows is None or versions is None:
            return None
        t = Tables(self.spark, self.data_dir)
        # A game listed in two seasons belongs to the earlier one.
        games = (ingest.season_games(t.season_calendar, t.game_schedule).groupBy("game_id")
                 .agg(F.min(F.struct("season", "game_date")).alias("g"))
                 .select("game_id", "g.season", "g.game_date"))
        latest = versions.groupBy("game_id").agg(
            F.max(F.struct("fetched_at", "batch_id")).alias("v")).select("game_id", "v.fetched_at", "v.batch_id")
        return rows.join(latest.join(games, "game_id"), ["game_id", "fetched_at", "batch_id"])

    def pitches(self) -> DataFrame:
        rows = self._current("pitches")
        if rows is None:
            return _empty(self.spark, ", ".join(
                f"{c} {t}" for c, t in zip(PITCH_COLUMNS, (
                    "int", "date", "bigint", "int", "int", "bigint", "string", "int", "int",
                    "string", "string", "string"))))
        return rows.select(*PITCH_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """Invalid documents seen so far: game_id, fetched_at, problem."""
        return self.table("quarantine")

    def pitcher_tallies(self) -> DataFrame:
        """Pitches per (season, pitcher_id, pitch_type) and the pitcher-season total."""
        rows = self._current("tallies")
        if rows is None:
            return _empty(self.spark, "season int, pitcher_id bigint, pitch_type string, "
                                      "pitches bigint, total bigint")
        per_type = rows.groupBy("season", "pitcher_id", "pitch_type").agg(
            F.sum("pitches").cast("bigint").alias("pitches"))
        total = F.sum("pitches").over(Window.partitionBy("season", "pitcher_id"))
        return per_type.withColumn("total", total.cast("bigint"))


def run_stream(sink: FeedIngest, source_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Feed every document available under ``source_path`` to ``sink``, then stop.

    Restarting with the same ``checkpoint`` and output folder resumes after
    the last committed micro-batch.
    """
    query = (feed_stream(sink.spark, source_path, max_files_per_trigger).writeStream
             .foreachBatch(sink.merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_ingest(spark: SparkSession, data_dir: str, source_path: str, out_dir: str,
               checkpoint: str, max_files_per_trigger: int | None = None) -> FeedIngest:
    """Ingest every document available under ``source_path`` into ``out_dir``."""
    sink = FeedIngest(spark, data_dir, out_dir)
    run_stream(sink, source_path, checkpoint, max_files_per_trigger)
    return sink


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the folder's feed documents as a stream; the final pitch rows."""
    base = scratch_path(spark, "feed-stream")
    sink = run_ingest(spark, data_dir, f"{data_dir.rstrip('/')}/game_feeds.parquet",
                      f"{base}/out", f"{base}/checkpoint")
    return sink.pitches()


def stream_pitcher_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the folder's feed documents as a stream; the final pitcher tallies."""
    base = scratch_path(spark, "feed-stream")
    sink = run_ingest(spark, data_dir, f"{data_dir.rstrip('/')}/game_feeds.parquet",
                      f"{base}/out", f"{base}/checkpoint")
    return sink.pitcher_tallies()

