"""The next-pitch network: two ReLU layers with dropout and a softmax output.

A network is a small dict of NumPy arrays (``w1``, ``b1``, ``w2``, ``b2``,
``w3``, ``b3``, plus ``mean``/``scale`` when its inputs are standardised).
Its size is fixed by the layer widths, never by the data, so it is shipped
to executors whole; the rows never leave them.

Scoring runs in ``predict_batch_udf`` (Arrow batches of rows, one matrix
product per layer). Losses are plain column expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchwise.functions.vocab import TYPES

LAYERS = ("w1", "b1", "w2", "b2", "w3", "b3")
CLIP = 1e-7
# A stored network has at most this many cells; anything larger is not
# a network of this shape and is refused rather than collected.
MAX_WEIGHT_CELLS = 5_000_000
PREDICT_BATCH = 4096
DRAWN_TOGETHER = 8192


# ---------------------------------------------------------------------------
# Arithmetic
# ---------------------------------------------------------------------------

def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def standardise(net: dict, x: np.ndarray) -> np.ndarray:
    if "mean" not in net:
        return x
    scale = np.where(net["scale"] == 0, 1.0, net["scale"])
    return (x - net["mean"]) / scale


def forward(net: dict, x: np.ndarray) -> np.ndarray:
    """Class probabilities for raw (unscaled) input rows ``x``."""
    x = standardise(net, x)
    for w, b in (("w1", "b1"), ("w2", "b2")):
        x = x @ net[w]
        x += net[b]
        np.maximum(x, 0.0, out=x)
    return softmax(x @ net["w3"] + net["b3"])


def init_network(n_in: int, l1: int, l2: int, n_out: int, rng: np.random.Generator) -> dict:
    """Glorot-uniform weights and zero biases."""
    def glorot(a, b):
        lim = np.sqrt(6.0 / (a + b))
        return rng.uniform(-lim, lim, size=(a, b))
    return {"w1": glorot(n_in, l1), "b1": np.zeros(l1),
            "w2": glorot(l1, l2), "b2": np.zeros(l2),
            "w3": glorot(l2, n_out), "b3": np.zeros(n_out)}


class Scratch(dict):
    """Arrays that one mini-batch after another is computed in.

    Arrays of this size are otherwise returned to the system and cleared again
    at every step, which takes longer than the arithmetic.
    """

    def __missing__(self, key: tuple[str, int, int]) -> np.ndarray:
        self[key] = np.empty(key[1:])
        return self[key]


def _kept(units: int, drop: float, rng: np.random.Generator) -> np.ndarray:
    """Which units stay: those where ``rng.random`` would give ``drop`` or more.

    It keeps the upper 53 of 64 random bits, which are compared here as they
    are, a few thousand at a time for the reason given at ``Scratch``.
    """
    kept, least = np.empty(units, dtype=bool), np.uint64(math.ceil(drop * 2**53) << 11)
    for start in range(0, units, DRAWN_TOGETHER):
        part = kept[start:start + DRAWN_TOGETHER]
        np.greater_equal(rng.bit_generator.random_raw(len(part)), least, out=part)
    return kept


def _hidden(name: str, x: np.ndarray, w: np.ndarray, b: np.ndarray, drop: float,
            rng: np.random.Generator, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """Output of a ReLU layer and the factor of each unit, which is 0 where it is negative or dropped."""
    h = np.matmul(x, w, out=scratch[name, len(x), w.shape[1]])
    h += b
    active = h > 0
    if drop > 0:
        active &= _kept(h.size, drop, rng).reshape(h.shape)
    factor = np.multiply(active, 1.0 / (1.0 - drop), out=scratch[name + " factor", *h.shape])
    h *= factor
    return h, factor


def loss_and_grads(net: dict, x: np.ndarray, y: np.ndarray, drop1: float, drop2: float,
                   rng: np.random.Generator, scratch: Scratch | None = None,
                   grads: dict | None = None) -> tuple[float, dict]:
    """Mean cross-entropy of one mini-batch (inputs already scaled) and its gradients.

    Dropout is inverted (kept units are scaled by 1/(1-p)) and is applied
    only here, never when scoring. Pass the same ``scratch`` for all batches.
    Gradients are written to the arrays of ``grads`` if given.
    """
    n = x.shape[0]
    scratch = Scratch() if scratch is None else scratch
    grads = {k: np.empty_like(net[k]) for k in LAYERS} if grads is None else grads
    h1, factor1 = _hidden("h1", x, net["w1"], net["b1"], drop1, rng, scratch)
    h2, factor2 = _hidden("h2", h1, net["w2"], net["b2"], drop2, rng, scratch)
    # One row per class: maxima and sums over nine long rows are faster than over many short ones.
    p = np.matmul(net["w3"].T, h2.T, out=scratch["p", len(net["b3"]), n])
    p += net["b3"][:, None]
    p -= p.max(axis=0)
    np.exp(p, out=p)
    p /= p.sum(axis=0)
    observed = y, np.arange(n)
    loss = float(-np.log(np.clip(p[observed], CLIP, 1.0 - CLIP)).mean())
    p[observed] -= 1.0
    p /= n
    ones = np.ones(n)
    np.matmul(h2.T, p.T, out=grads["w3"])
    np.matmul(p, ones, out=grads["b3"])
    da2 = np.matmul(p.T, net["w3"].T, out=scratch["da2", *h2.shape])
    da2 *= factor2
    np.matmul(h1.T, da2, out=grads["w2"])
    np.matmul(ones, da2, out=grads["b2"])
    da1 = np.matmul(da2, net["w2"].T, out=scratch["da1", *h1.shape])
    da1 *= factor1
    np.matmul(x.T, da1, out=grads["w1"])
    np.matmul(ones, da1, out=grads["b1"])
    return loss, grads


def flat_network(net: dict) -> np.ndarray:
    """All weights of a network in one array."""
    return np.concatenate([net[k].ravel() for k in LAYERS])


def layer_views(flat: np.ndarray, n_in: int, l1: int, l2: int, n_out: int) -> dict:
    """The layers inside an array of :func:`flat_network`; changing one changes the other."""
    shapes = ((n_in, l1), (l1,), (l1, l2), (l2,), (l2, n_out), (n_out,))
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return {k: part.reshape(shape) for k, part, shape in zip(LAYERS, np.split(flat, ends[:-1]), shapes)}


def adam_step(net: dict, grads: dict, state: dict, lr: float,
              beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7) -> None:
    """One Adam update in place of every array in ``grads``; ``state`` holds ``t`` and the moments.

    A network in one flat array takes a few long operations instead of many short ones.
    """
    state["t"] = state.get("t", 0) + 1
    t = state["t"]
    for k, grad in grads.items():
        if "m_" + k not in state:
            state["m_" + k], state["v_" + k] = np.zeros_like(net[k]), np.zeros_like(net[k])
        m, v = state["m_" + k], state["v_" + k]
        m *= beta1
        m += (1 - beta1) * grad
        v *= beta2
        v += (1 - beta2) * grad ** 2
        root = np.sqrt(v / (1 - beta2 ** t))
        root += eps
        step = m / (1 - beta1 ** t)
        step *= lr
        step /= root
        net[k] -= step


# ---------------------------------------------------------------------------
# The stored form: one row per cell (model_name, tensor, row_idx, col_idx, value)
# ---------------------------------------------------------------------------

def network_from_cells(rows) -> dict:
    """Arrays from ``(tensor, row_idx, col_idx, value)`` rows of one model."""
    shapes: dict[str, tuple[int, int]] = {}
    for r in rows:
        h, w = shapes.get(r[0], (0, 0))
        shapes[r[0]] = (max(h, r[1] + 1), max(w, r[2] + 1))
    arrays = {k: np.zeros(s) for k, s in shapes.items()}
    for r in rows:
        arrays[r[0]][r[1], r[2]] = r[3]
    net = {}
    for k, a in arrays.items():
        net[k] = a[0] if k.startswith("b") or k in ("mean", "scale") else a
    return net


def network_cells(net: dict) -> list[tuple[str, int, int, float]]:
    """The inverse of :func:`network_from_cells`."""
    cells = []
    for k, a in net.items():
        a2 = np.atleast_2d(a)
        for i in range(a2.shape[0]):
            for j in range(a2.shape[1]):
                cells.append((k, i, j, float(a2[i, j])))
    return cells


def load_network(weights: DataFrame, model_name: str) -> dict:
    """Collect one model's cells (a fixed-size table) into arrays.

    The cell count is checked before collecting, so a wrong filter can
    never pull a large table to the driver.
    """
    cells = weights.filter(F.col("model_name") == model_name)
    n = cells.count()
    if n == 0:
        raise KeyError(f"no stored network named {model_name!r}")
    if n > MAX_WEIGHT_CELLS:
        raise ValueError(f"network {model_name!r} has {n} cells, above {MAX_WEIGHT_CELLS}")
    rows = cells.select("tensor", "row_idx", "col_idx", "value").collect()
    return network_from_cells([tuple(r) for r in rows])


# ---------------------------------------------------------------------------
# Scoring and losses as DataFrame operations
# ---------------------------------------------------------------------------

def probabilities_udf(spark: SparkSession, net: dict):
    """A batch UDF mapping an ``array<double>`` input to nine probabilities.

    The network is broadcast once; each Python worker reads it on first
    use and scores Arrow batches of up to ``PREDICT_BATCH`` rows.
    """
    from pyspark.ml.functions import predict_batch_udf

    shared = spark.sparkContext.broadcast({k: np.asarray(v) for k, v in net.items()})
    width = int(net["w1"].shape[0])

    def make_predict_fn():
        local = shared.value

        def predict(x: np.ndarray) -> np.ndarray:
            return forward(local, x.reshape(-1, width))
        return predict

    return predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                             batch_size=PREDICT_BATCH, input_tensor_shapes=[[width]])


def predict(spark: SparkSession, rows: DataFrame, net: dict,
            features: str = "features") -> DataFrame:
    """Adds ``probabilities`` (class order) and ``predicted`` to each row."""
    from pitchwise.operators.prepare import decode_label

    scored = rows.withColumn("probabilities", probabilities_udf(spark, net)(F.col(features)))
    return scored.withColumn("predicted", decode_label(F.col("probabilities")))


def row_log_loss(probabilities: Column, index: Column) -> Column:
    """-ln p[index] after normalising the row and clipping to [1e-7, 1 - 1e-7]."""
    total = F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc + p)
    p = F.element_at(probabilities, index + 1) / total
    return -F.log(F.least(F.greatest(p, F.lit(CLIP)), F.lit(1.0 - CLIP)))


def prior_log_loss(train: DataFrame, validation: DataFrame) -> float:
    """Loss on ``validation`` when every row is predicted by train class frequencies."""
    counts = {r["label_index"]: r["n"] for r in
              train.groupBy("label_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    prior = [counts.get(i, 0) / total for i in range(len(TYPES))]
    probs = F.array(*[F.lit(float(p)) for p in prior])
    row = validation.agg(F.avg(row_log_loss(probs, F.col("label_index"))).alias("l")).first()
    return float(row["l"])
