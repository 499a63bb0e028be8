"""Typical arsenals: pitcher-seasons grouped by their pitch mix with k-means.

Equal mixes are one point that weighs as much as the pitchers sharing it, so
they always end in the same group. Several runs with different seeds compete;
the best one's groups are then settled until every group's centre is the mean
of its members, and a group that lost all of its members gets the point
farthest from any centre.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.functions.vocab import RATE_COLUMNS

STARTS = 5
SETTLED = 1e-6
MAX_ROUNDS = 500


def _squared_distance(centre: np.ndarray) -> Column:
    return sum(((F.col(rate) - F.lit(float(x))) * (F.col(rate) - F.lit(float(x)))
                for rate, x in zip(RATE_COLUMNS, centre)), F.lit(0.0))


def with_nearest(points: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Adds the ``archetype`` (from 1) of the nearest centre and the ``distance`` to it."""
    nearest = F.array_min(F.array(*[F.struct(_squared_distance(c).alias("squared"), F.lit(i).alias("archetype"))
                                    for i, c in enumerate(centres, start=1)]))
    return (points.withColumn("_nearest", nearest).withColumn("archetype", F.col("_nearest.archetype"))
            .withColumn("distance", F.sqrt("_nearest.squared")).drop("_nearest"))


def _first_centres(points: DataFrame, k: int, seed: int) -> list[np.ndarray]:
    """Centres of the best of several k-means runs."""
    vectors = points.select("members", array_to_vector(F.array(*RATE_COLUMNS)).alias("features")).cache()
    try:
        models = [KMeans(k=k, seed=seed + start, maxIter=20, tol=1e-4, weightCol="members").fit(vectors)
                  for start in range(STARTS)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        return [np.asarray(c) for c in best.clusterCenters()]
    finally:
        vectors.unpersist()


def _settled(points: DataFrame, centres: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Move centres to the mean of their members until none moves any more."""
    mean = [(F.sum(F.col(r) * F.col("members")) / F.sum("members")).alias(r) for r in RATE_COLUMNS]
    for _ in range(MAX_ROUNDS):
        near = with_nearest(points, centres)
        found = {row["archetype"]: np.array([row[r] for r in RATE_COLUMNS])
                 for row in near.groupBy("archetype").agg(*mean).collect()}
        moved = [found[i] for i in sorted(found)]
        if len(moved) < k:
            farthest = near.orderBy(F.desc("distance"), *RATE_COLUMNS).select(*RATE_COLUMNS).first()
            centres = [*moved, np.array(farthest)]
        elif len(centres) == k and max(np.abs(a - b).max() for a, b in zip(centres, moved)) < SETTLED:
            return centres
        else:
            centres = moved
    return centres


def pitcher_archetypes(spark: SparkSession, profiles: DataFrame, k: int = 8,
                       seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Every profile's group, and the groups' centres.

    ``profiles`` has ``season``, ``pitcher_id`` and the nine rates, and is read
    several times. With fewer different mixes than ``k``, every mix is a group.
    Centres have ``archetype``, ``members`` and nine mean rates.
    """
    points = profiles.groupBy(*RATE_COLUMNS).agg(F.count("*").cast("double").alias("members")).cache()
    try:
        different = points.count()
        k = min(k, different)
        if k == 0:
            centres = [np.zeros(len(RATE_COLUMNS))]
        elif k == different:
            centres = [np.array(row) for row in points.select(*RATE_COLUMNS).collect()]
        else:
            centres = _settled(points, _first_centres(points, k, seed), k)
    finally:
        points.unpersist()
    grouped = with_nearest(profiles, centres)
    members = grouped.groupBy("archetype").agg(F.count("*").alias("members"),
                                               *[F.avg(r).alias(r) for r in RATE_COLUMNS])
    return grouped.select("season", "pitcher_id", "archetype", "distance"), members
