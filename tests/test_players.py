"""Names, archetypes and input importance against brute force. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchwise.functions.vocab import RATE_COLUMNS
from pitchwise.operators import network as nn
from pitchwise.operators.archetypes import pitcher_archetypes
from pitchwise.operators.importance import inputs, shuffled_losses
from pitchwise.operators.names import plain_name, resolve_pitchers

PROFILE = "season int, pitcher_id bigint, pitcher_name string"


def test_names_mean_the_same_whatever_case_accents_and_spacing():
    same = ["Valentín Okafor-Reyes", " VALENTIN  OKAFOR-REYES", "Valentín Okafor-Reyes　", "valentìn\tokafor-reyes"]
    assert {plain_name(n) for n in same} == {"valentin okafor-reyes"}
    assert plain_name("Łukasz İnan Jr.") == "łukasz inan jr."
    assert plain_name(None) is None and plain_name("  ") == ""


def test_requests_find_their_pitcher_or_all_namesakes(spark):
    profiles = spark.createDataFrame([(2020, 1, "José Luna"), (2020, 2, "JOSE LUNA"), (2020, 3, "Al Bo"),
                                      (2021, 1, "José Luna"), (2021, 4, None)], PROFILE)
    asked = [(1, 2020, "jose luna"), (2, 2020, " al  BO "), (3, 2021, "Jose Luna"), (4, 2020, "Nobody"),
             (5, 2021, None), (3, 2021, "Jose Luna")]
    requests = spark.createDataFrame(asked, "scenario_id bigint, season int, pitcher_name string")
    for most in (100, 0):  # with a small and a large profile table
        found = {r[0]: (r[1], r[2]) for r in resolve_pitchers(requests, profiles, most).collect()}
        assert found == {1: ([1, 2], None), 2: ([3], 3), 3: ([1], 1), 4: ([], None), 5: ([], None)}


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> float:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(100):
        own = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
        centres = np.array([points[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
    return ((points[:, None] - centres) ** 2).sum(-1).min(1).sum()


def test_archetypes_are_as_tight_as_the_best_of_ten_runs(spark):
    rng = np.random.default_rng(1)
    rates = np.concatenate([rng.dirichlet(20 * rng.dirichlet(np.ones(9)) + 0.1, 30) for _ in range(6)])
    rates = np.concatenate([rates, rates[:20]])
    rows = [(2020, i, *map(float, r)) for i, r in enumerate(rates)]
    schema = "season int, pitcher_id bigint, " + ", ".join(f"{c} double" for c in RATE_COLUMNS)
    grouped, centres = pitcher_archetypes(spark, spark.createDataFrame(rows, schema), k=6)
    found = {r["pitcher_id"]: r for r in grouped.collect()}
    group = np.array([found[i]["archetype"] for i in range(len(rates))])
    assert set(group) == set(range(1, 7)) and (group[:20] == group[-20:]).all()
    means = np.array([rates[group == g].mean(0) for g in range(1, 7)])
    apart = np.sqrt(((rates[:, None] - means) ** 2).sum(-1))
    own = apart[np.arange(len(rates)), group - 1]
    assert (own <= apart.min(1) + 0.001).all()
    assert np.allclose(own, [found[i]["distance"] for i in range(len(rates))], atol=1e-4)
    assert (own ** 2).sum() <= 1.5 * min(_k_means(rates, 6, rng) for _ in range(10))
    stored = {r["archetype"]: r for r in centres.collect()}
    assert np.allclose([[stored[g][c] for c in RATE_COLUMNS] for g in range(1, 7)], means)
    assert [stored[g]["members"] for g in range(1, 7)] == [(group == g).sum() for g in range(1, 7)]


def test_fewer_mixes_than_groups_and_no_profiles(spark):
    schema = "season int, pitcher_id bigint, " + ", ".join(f"{c} double" for c in RATE_COLUMNS)
    one, two = [1.0] + [0.0] * 8, [0.5, 0.5] + [0.0] * 7
    rows = spark.createDataFrame([(2020, 1, *one), (2021, 1, *one), (2021, 2, *two)], schema)
    found = {(r[0], r[1]): (r[2], r[3]) for r in pitcher_archetypes(spark, rows)[0].collect()}
    assert found[2020, 1] == found[2021, 1] != found[2021, 2] and {g for g, _ in found.values()} == {1, 2}
    assert all(distance == 0 for _, distance in found.values())
    assert pitcher_archetypes(spark, rows.limit(0))[0].count() == 0


def test_shuffled_loss_is_near_the_mean_over_all_pairings(spark):
    rng = np.random.default_rng(4)
    n, net = 400, nn.init_network(34, 16, 16, 9, np.random.default_rng(2))
    x, label = rng.random((n, 34)) * 3, rng.integers(0, 9, n)
    x[:, 2] = 1.0
    rows = spark.createDataFrame([(i, 0, 0, int(y), [float(v) for v in r]) for i, (r, y) in enumerate(zip(x, label))],
                                 "game_id long, at_bat_index int, event_idx int, label_index int, features array<double>")

    def loss(z, y):
        return -np.log(np.clip(nn.forward(net, z)[np.arange(len(y)), y], nn.CLIP, 1 - nn.CLIP))

    plain = loss(x, label)
    found = {r["feature"]: r for r in shuffled_losses(spark, rows, net, "simple").collect()}
    assert len(found) == 15 and found["outs"]["rise"] == 0
    for name, at in inputs("simple").items():
        changes = np.empty((n, n))
        for donor in range(n):
            changed = x.copy()
            changed[:, at] = x[donor, at]
            changes[donor] = loss(changed, label) - plain
        row = found[name]
        assert row["log_loss"] == pytest.approx(plain.mean())
        assert abs(row["shuffled_log_loss"] - plain.mean() - changes.mean()) <= 5 * changes.std() / n ** 0.5 + 1e-12
        assert row["rise"] == pytest.approx(row["shuffled_log_loss"] - row["log_loss"])
