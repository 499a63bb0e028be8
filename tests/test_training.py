"""Data-parallel training, early stopping and the seeded search on built rows.

The rows are made up for the test: four classes decided by the signs of the
first two of six inputs, so a trained network must beat the class prior.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchwise.functions.vocab import SOURCE_COLUMNS
from pitchwise.operators import prepare as prep
from pitchwise.operators.features import column_type
from pitchwise.plans.model import prepare_training_set


def _rows(spark, n: int, seed: int):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    y = (x[:, 0] > 0).astype(int) + 2 * (x[:, 1] > 0)
    return spark.createDataFrame([(int(c), [float(v) for v in r]) for c, r in zip(y, x)],
                                 "label_index int, features array<double>")


@pytest.fixture(scope="module")
def split(spark):
    return _rows(spark, 2000, 1).cache(), _rows(spark, 500, 2).cache()


def test_features_are_computed_once_for_a_scaled_set(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    columns = dict.fromkeys((*prep.KEY, "season", "raw_pitch_type", "pitch_type", *SOURCE_COLUMNS["full"]))
    rows = spark.range(200).select(*[F.col("id").cast("string").cast(column_type(c)).alias(c)
                                     if column_type(c) in ("int", "bigint", "double")
                                     else F.lit("1").cast(column_type(c)).alias(c) for c in columns])
    prepared = prepare_training_set(spark, rows.mapInPandas(count, rows.schema), "full")
    assert prepared.rows.count() == computed.value == 200
    inputs = np.array([r["features"] for r in prepared.train.collect()])
    np.testing.assert_allclose(inputs.mean(axis=0), 0, atol=1e-9)
    assert set(np.round(inputs.std(axis=0), 9)) == {0.0, 1.0}
