"""Exact and approximate quartiles against sorted values, and the seeded cohort draw."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from pitchwise.functions.vocab import TYPES
from pitchwise.operators.analytics import exact_quantiles
from pitchwise.plans import mix


@pytest.mark.parametrize("cells", [1, 2, 1024])
def test_exact_quantiles_match_sorted_values(spark, cells):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.uniform(-5, 90, 501).tolist(),
        "mostly zero": [0.0] * 300 + rng.exponential(3, 101).tolist(),
        "one far value": [*rng.normal(size=200).tolist(), 1e9],
        "ties": [float(v) for v in rng.integers(0, 4, 42)],
        "constant": [7.5] * 6, "pair": [1.0, 2.0], "single": [3.25],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("pair", None), ("only null", None)]
    values = spark.createDataFrame(rows, "g string, x double").repartition(5)
    shares = {"least": 0.0, "low": 0.25, "mid": 0.5, "high": 0.9, "most": 1.0}
    found = {r["g"]: r for r in exact_quantiles(values, ["g"], "x", shares, cells).collect()}
    assert set(found) == set(groups)
    for g, held in groups.items():
        for name, p in shares.items():
            assert found[g][name] == pytest.approx(np.quantile(held, p), rel=1e-12), (g, name)
    assert exact_quantiles(values.limit(0), ["g"], "x", shares, cells).count() == 0


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_quartiles_are_values_within_the_rank_bound(spark, odd_dir, tiny_dir, which):
    d = odd_dir if which == "odd" else tiny_dir
    values = defaultdict(list)
    for r in mix.pitcher_mix_pivot(spark, d).collect():
        for t in TYPES:
            values[(r["season"], t)].append(float(r[t]))
    got = {(r["season"], r["pitch_type"]): r for r in mix.approx_share_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["pitchers"] == n
        assert row["q25"] <= row["q50"] <= row["q75"]
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == pytest.approx(row[col])]
            assert ranks, (key, col)
            assert min(abs(i - exact) for i in ranks) <= 0.01 * n, (key, col)


def test_cohort_draw_is_a_member_with_its_whole_mix(spark, odd_dir):
    drawn = mix.sample_cohort_pitcher(spark, odd_dir).collect()
    assert drawn
    cohort = {(r["season"], r["pitcher_name"]) for r in mix.arsenal_cohort(spark, odd_dir).collect()}
    by_season = defaultdict(set)
    for r in drawn:
        by_season[r["season"]].add(r["pitcher_name"])
    for season, names in by_season.items():
        assert len(names) == 1
        assert (season, next(iter(names))) in cohort
    totals = defaultdict(float)
    for r in drawn:
        totals[r["season"]] += r["fraction"]
    assert all(t == pytest.approx(1.0) for t in totals.values())
    # The same draw on a second run.
    again = sorted(tuple(r) for r in mix.sample_cohort_pitcher(spark, odd_dir).collect())
    assert again == sorted(tuple(r) for r in drawn)
