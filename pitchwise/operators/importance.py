"""How much a stored network relies on each of its inputs.

An input's values are dealt to other rows at random and the network scores the
rows again; the rise in its loss shows what the input contributes. Rows are
dealt to random groups and each takes the values of the next one in its group,
which draws from all rows without joining rows with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwise.functions.vocab import (AB_COUNT_COLUMNS, COUNT_COLUMNS, FEATURE_SETS, LAG1_COLUMNS, LAG2_COLUMNS,
                                       RATE_COLUMNS)
from pitchwise.operators import network as nn

GROUP_ROWS = 50_000
FAMILIES = {"rates": RATE_COLUMNS, "count": COUNT_COLUMNS, "lag_1": LAG1_COLUMNS, "lag_2": LAG2_COLUMNS,
            "ab_type_counts": AB_COUNT_COLUMNS}


def inputs(feature_set: str) -> dict[str, list[int]]:
    """Positions in the vector of each input; families of columns move as one."""
    family = {column: name for name, columns in FAMILIES.items() for column in columns}
    positions = {}
    for at, column in enumerate(FEATURE_SETS[feature_set]):
        positions.setdefault(family.get(column, column), []).append(at)
    return positions


def with_donor(rows: DataFrame, total: int, seed: int = 42) -> DataFrame:
    """Adds ``donor``: the ``features`` of another row, drawn by a hash of the row's key."""
    key = ["game_id", "at_bat_index", "event_idx"]
    drawn = rows.withColumns({
        "_group": F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(max(1, total // GROUP_ROWS))),
        "_place": F.xxhash64(F.lit(seed + 1), *key)})
    group = Window.partitionBy("_group").orderBy("_place", *key)
    first = F.first("features").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (drawn.withColumn("donor", F.coalesce(F.lead("features").over(group), first))
            .drop("_group", "_place"))


def shuffled_losses(spark: SparkSession, rows: DataFrame, net: dict, feature_set: str) -> DataFrame:
    """Loss of the network as it is and with each input shuffled (``feature``, two losses and the ``rise``).

    ``rows`` has the row key, ``label_index`` and unscaled ``features``; it is read twice.
    """
    moved = inputs(feature_set)
    shared = spark.sparkContext.broadcast({k: np.asarray(v) for k, v in net.items()})

    def losses(x: np.ndarray, label: np.ndarray) -> float:
        p = nn.forward(shared.value, x)
        p = p[np.arange(len(label)), label] / p.sum(axis=1)
        return float(-np.log(np.clip(p, nn.CLIP, 1 - nn.CLIP)).sum())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x, donor = (np.stack(batch[c].to_numpy()) for c in ("features", "donor"))
            label, own = batch["label_index"].to_numpy(), None
            own = losses(x, label)
            found = []
            for name, at in moved.items():
                changed = x.copy()
                changed[:, at] = donor[:, at]
                found.append((name, len(x), own, losses(changed, label)))
            yield pd.DataFrame(found, columns=["feature", "n", "own", "shuffled"])

    paired = with_donor(rows, rows.count()).select("label_index", "features", "donor")
    summed = (paired.mapInPandas(run, "feature string, n long, own double, shuffled double")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("own").alias("own"),
                                      F.sum("shuffled").alias("shuffled"),
                                      F.sum(F.col("shuffled") - F.col("own")).alias("change")))
    return summed.select("feature", (F.col("own") / F.col("n")).alias("log_loss"),
                         (F.col("shuffled") / F.col("n")).alias("shuffled_log_loss"),
                         (F.col("change") / F.col("n")).alias("rise"))
