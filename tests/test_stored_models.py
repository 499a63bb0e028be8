"""Networks, profiles and season stores that later runs find by name.

The searches are cut down to a few trials and passes, so the tests are quick.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pitchwise.plans import model
from sqlcheck import rows_of_spark


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("product"))


def test_evaluation_writes_its_tables(spark, odd_dir, scratch):
    summary = model.evaluate_pitch_model(spark, odd_dir, output=scratch)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/summary")) == rows_of_spark(summary)
    for name in ("mean_rate_by_observed", "mean_prediction_by_observed"):
        written = spark.read.parquet(f"{scratch}/{name}")
        assert written.agg(F.sum("rows")).first()[0] == summary.first()["validation_rows"]
