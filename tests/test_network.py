"""The network arithmetic: gradients against finite differences, scoring, Adam."""

from __future__ import annotations

import numpy as np
import pytest

from pitchwise.operators import network as nn


def _small_net(seed: int = 0) -> dict:
    return nn.init_network(5, 4, 3, 9, np.random.default_rng(seed))


def _data(seed: int = 1, n: int = 7):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, 5)), rng.integers(0, 9, size=n)


def test_gradients_match_finite_differences():
    net = _small_net()
    # Biases off zero, so every ReLU side is exercised.
    for k in ("b1", "b2", "b3"):
        net[k] = np.random.default_rng(3).normal(scale=0.1, size=net[k].shape)
    x, y = _data()
    _, grads = nn.loss_and_grads(net, x, y, 0.0, 0.0, np.random.default_rng(0))
    eps = 1e-6
    for k in nn.LAYERS:
        numeric = np.zeros_like(net[k])
        for idx in np.ndindex(net[k].shape):
            old = net[k][idx]
            net[k][idx] = old + eps
            up, _ = nn.loss_and_grads(net, x, y, 0.0, 0.0, np.random.default_rng(0))
            net[k][idx] = old - eps
            down, _ = nn.loss_and_grads(net, x, y, 0.0, 0.0, np.random.default_rng(0))
            net[k][idx] = old
            numeric[idx] = (up - down) / (2 * eps)
        np.testing.assert_allclose(grads[k], numeric, rtol=1e-4, atol=1e-7, err_msg=k)


def test_dropout_gradients_match_finite_differences_for_a_fixed_mask():
    net = _small_net(5)
    x, y = _data(6)
    _, grads = nn.loss_and_grads(net, x, y, 0.3, 0.2, np.random.default_rng(9))
    eps = 1e-6
    k = "w1"
    numeric = np.zeros_like(net[k])
    for idx in np.ndindex(net[k].shape):
        old = net[k][idx]
        net[k][idx] = old + eps
        up, _ = nn.loss_and_grads(net, x, y, 0.3, 0.2, np.random.default_rng(9))
        net[k][idx] = old - eps
        down, _ = nn.loss_and_grads(net, x, y, 0.3, 0.2, np.random.default_rng(9))
        net[k][idx] = old
        numeric[idx] = (up - down) / (2 * eps)
    np.testing.assert_allclose(grads[k], numeric, rtol=1e-4, atol=1e-7)


def test_forward_is_a_probability_distribution_and_matches_the_loss():
    net = _small_net()
    x, y = _data()
    p = nn.forward(net, x)
    np.testing.assert_allclose(p.sum(axis=1), 1.0)
    loss, _ = nn.loss_and_grads(net, x, y, 0.0, 0.0, np.random.default_rng(0))
    assert loss == pytest.approx(float(-np.log(p[np.arange(len(y)), y]).mean()))


def test_forward_standardises_and_treats_zero_scale_as_one():
    net = _small_net()
    x, _ = _data()
    scaled = dict(net, mean=np.full(5, 2.0), scale=np.array([1.0, 2.0, 0.0, 4.0, 0.5]))
    expected = nn.forward(net, (x - 2.0) / np.array([1.0, 2.0, 1.0, 4.0, 0.5]))
    np.testing.assert_allclose(nn.forward(scaled, x), expected)


def test_adam_steps_reduce_the_loss():
    net = _small_net()
    x, _ = _data(n=64)
    y = (x[:, 0] > 0).astype(int) + 2 * (x[:, 1] > 0)  # learnable: four classes from two signs
    state: dict = {}
    first, _ = nn.loss_and_grads(net, x, y, 0.0, 0.0, np.random.default_rng(0))
    for _ in range(200):
        _, g = nn.loss_and_grads(net, x, y, 0.0, 0.0, np.random.default_rng(0))
        nn.adam_step(net, g, state, 1e-2)
    last, _ = nn.loss_and_grads(net, x, y, 0.0, 0.0, np.random.default_rng(0))
    assert state["t"] == 200
    assert last < first / 2


def test_stored_cells_round_trip():
    net = _small_net()
    back = nn.network_from_cells(nn.network_cells(net))
    assert set(back) == set(net)
    for k in net:
        np.testing.assert_array_equal(np.asarray(back[k]).reshape(net[k].shape), net[k])


def test_spark_scoring_matches_numpy(spark):
    net = _small_net()
    x, _ = _data(n=50)
    rows = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)],
                                 "row_id int, features array<double>")
    scored = nn.predict(spark, rows, net)
    got = {r["row_id"]: r["probabilities"] for r in scored.collect()}
    expected = nn.forward(net, x)
    for i in range(len(x)):
        np.testing.assert_allclose(np.asarray(got[i]), expected[i], rtol=1e-9)


def test_row_log_loss_normalises_and_clips(spark):
    df = spark.createDataFrame([([0.2, 0.2, 0.6], 2), ([1.0, 1.0, 0.0], 2)],
                               "p array<double>, i int")
    got = [r["l"] for r in df.select(nn.row_log_loss(df["p"], df["i"]).alias("l")).collect()]
    assert got[0] == pytest.approx(-np.log(0.6))
    assert got[1] == pytest.approx(-np.log(nn.CLIP))


def test_a_flat_network_takes_the_same_steps_as_its_layers():
    net, state, flat_state = _small_net(), {}, {}
    flat, flat_grads = nn.flat_network(net), np.empty(nn.flat_network(net).shape)
    views, grads = nn.layer_views(flat, 5, 4, 3, 9), nn.layer_views(flat_grads, 5, 4, 3, 9)
    x, y = _data(n=32)
    for step in range(5):
        _, expected = nn.loss_and_grads(net, x, y, 0.3, 0.2, np.random.default_rng(step))
        nn.loss_and_grads(views, x, y, 0.3, 0.2, np.random.default_rng(step), grads=grads)
        nn.adam_step(net, expected, state, 1e-2)
        nn.adam_step({"all": flat}, {"all": flat_grads}, flat_state, 1e-2)
    for layer in nn.LAYERS:
        np.testing.assert_array_equal(views[layer], net[layer])


def test_dropped_units_are_those_with_a_draw_below_the_share():
    for drop in (0.05, 0.1, 0.5):
        kept = nn._kept(3 * nn.DRAWN_TOGETHER + 7, drop, np.random.default_rng(4))
        np.testing.assert_array_equal(kept, np.random.default_rng(4).random(len(kept)) >= drop)
