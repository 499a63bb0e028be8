"""Season-partitioned Parquet stores for the feature and profile tables.

A store is one folder with ``season=YYYY`` partitions. Writes use dynamic
partition overwrite, so writing a set of seasons replaces exactly those
seasons and leaves the rest alone; a job that stops before committing
leaves no partial season behind. Which seasons exist is read from the
folder listing through the Hadoop FileSystem API, which works the same on
HDFS, object stores and local disks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEASON_PREFIX = "season="
MARKER_DIR = "_built"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_partitions(spark: SparkSession, path: str) -> set[int]:
    """Seasons present under a store folder (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return set()
    seasons = set()
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SEASON_PREFIX):
            value = name[len(SEASON_PREFIX):]
            if value.lstrip("-").isdigit():
                seasons.add(int(value))
    return seasons


class SeasonStore:
    """A Parquet table partitioned by season at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def seasons(self) -> set[int]:
        return list_partitions(self.spark, self.path)

    def write(self, df: DataFrame, max_records_per_file: int = 2_000_000) -> None:
        """Replace the seasons present in ``df`` and keep all others.

        Rows are written from their current partitioning (no repartition by
        season, which would put a whole season in one task).
        """
        (df.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", max_records_per_file)
         .partitionBy("season")
         .parquet(self.path))

    def read(self, seasons: Iterable[int] | None = None) -> DataFrame:
        """Stored rows, columns matched by name across seasons.

        ``mergeSchema`` reconciles seasons written with different column
        sets: a column an older season lacks reads as NULL.
        """
        df = self.spark.read.option("mergeSchema", "true").parquet(self.path)
        if seasons is not None:
            df = df.filter(F.col("season").isin(sorted(set(seasons))))
        return df

    def built_seasons(self) -> set[int]:
        """Seasons marked as complete, which also a season without rows can be."""
        fs, p = _fs_path(self.spark, f"{self.path}/{MARKER_DIR}")
        if not fs.exists(p):
            return set()
        return {int(s.getPath().getName()) for s in fs.listStatus(p)
                if s.getPath().getName().lstrip("-").isdigit()}

    def mark_built(self, seasons: Iterable[int]) -> None:
        for season in seasons:
            fs, p = _fs_path(self.spark, f"{self.path}/{MARKER_DIR}/{season}")
            fs.create(p, True).close()


class MissingSeasonError(ValueError):
    """A requested season has never been built into the store."""
