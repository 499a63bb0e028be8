"""Toxicity from subword-bag embeddings and a linear softmax, trained jointly.

A word is the mean of the embeddings of its character n-grams, so a spelling
never seen before still shares most of its vectors with words that were. A few
words in a row are averaged and go through the softmax; a text is as toxic as
its most toxic stretch, so one insult in a long text is not averaged away.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchwise.llm.common import freeing_memory, sampled_by_class

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4, 5)
STRETCH = 3
SPACE = 32


@lru_cache(maxsize=1)
def _in_words() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed bucket of each n-gram of each word, and how many n-grams each word has.

    A word is a run of letters and digits in lower case between two spaces;
    its n-grams of 3 to 5 characters may include either space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(_in_words()[codes], codes, SPACE).astype(np.uint64)
    space = codes == SPACE
    keep = np.concatenate(([True], ~(space[1:] & space[:-1])))
    codes, space = codes[keep], space[keep]
    word = np.cumsum(space) - 1  # a gram belongs to the word that it starts in or before
    buckets, owners = [], []
    inner = np.zeros(len(codes), dtype=bool)  # a space strictly inside the gram
    rolled = codes
    for n in range(2, max(GRAMS) + 1):
        if len(codes) < n:
            break
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n > 2:
            inner = inner[:-1] | space[n - 2:-1]
        else:
            inner = inner[:-1]
        if n in GRAMS:
            whole = np.flatnonzero(~inner)
            buckets.append((rolled[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
            owners.append(word[whole])
    if not buckets:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order].astype(np.int64), np.bincount(owner, minlength=int(space.sum()) - 1)


class ToxicityModel:
    """Log odds of each n-gram bucket: what its embedding and the softmax come to together."""

    def __init__(self, odds: np.ndarray, bias: float):
        self.odds, self.bias = odds.astype(np.float32), bias

    def words(self, text: str) -> np.ndarray:
        """The log odds of each word of a text."""
        buckets, lengths = subwords(text)
        if not len(lengths):
            return np.zeros(0)
        return np.add.reduceat(self.odds[buckets], np.cumsum(lengths) - lengths) / lengths

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic: that of its worst ``STRETCH`` words in a row."""
        total = np.concatenate(([0.0], np.cumsum(self.words(text or ""), dtype=np.float64)))
        if len(total) <= STRETCH:
            worst = total[-1] / STRETCH
        else:
            worst = (total[STRETCH:] - total[:-STRETCH]).max() / STRETCH
        return float(1 / (1 + np.exp(-self.bias - worst)))


def _gather(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several runs, one after another."""
    return np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def _distinct_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """N-gram buckets and n-gram counts of each distinct word; each text as word numbers."""
    found = [subwords(text) for text in texts]
    flat, lengths = (np.concatenate(x) for x in zip(*found))
    mixed = (flat.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    first = np.cumsum(lengths) - lengths
    name = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), first)
    _, seen, index = np.unique(name, return_index=True, return_inverse=True)
    ends = np.cumsum([len(own) for _, own in found])
    return flat[_gather(first[seen], lengths[seen])], lengths[seen], np.split(index, ends[:-1])


def fit(texts: list[str], toxic: np.ndarray, size: int = 8, rounds: int = 12, steps: int = 8,
        stretches: int = 16, rate: float = 0.08, seed: int = 5) -> ToxicityModel:
    """Embeddings and softmax weights by Adam on the class-balanced log loss.

    Each round picks every text's worst ``stretches`` under the model so far
    (at random at first) and takes ``steps`` on them. Within a text the loss
    attends to its stretches by how toxic they look, ever more sharply, so
    the labels of whole texts find the words that earned them.
    """
    if not any(map(str.split, texts)) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(texts) and toxic.min() else -4.0)
    buckets, lengths, texts_words = _distinct_words(texts)
    first, none = np.cumsum(lengths) - lengths, len(lengths)  # `none` fills up short texts
    words = np.concatenate([np.append(w, [none] * STRETCH) for w in texts_words])
    sizes = np.array([max(1, len(w) - STRETCH + 1) for w in texts_words])
    offsets = np.cumsum([0] + [len(w) + STRETCH for w in texts_words])[:-1]
    document = np.repeat(np.arange(len(texts)), sizes)
    stretch_words = words[_gather(offsets, sizes)[:, None] + np.arange(STRETCH)]
    rank = np.arange(len(document)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())

    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 0.5, (size, 2)), np.zeros(2)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    looks = rng.random(len(document))
    for step in range(rounds * steps):
        embeddings, softmax, bias = params
        contrast = softmax[:, 1] - softmax[:, 0]
        if step % steps == 0:
            if step:
                odds = np.add.reduceat((embeddings @ contrast)[buckets], first) / lengths
                looks = np.append(odds, 0.0)[stretch_words].sum(axis=1)
            picked = np.lexsort((-looks, document))[rank < stretches]
            used, local = np.unique(stretch_words[picked], return_inverse=True)
            local = local.reshape(-1, STRETCH)
            used = used[used < none]
            own_lengths = lengths[used]
            own = buckets[_gather(first[used], own_lengths)]
            own_first = np.cumsum(own_lengths) - own_lengths
            owner = document[picked]
            starts = np.searchsorted(owner, np.arange(len(texts)))
        odds = np.append(np.add.reduceat((embeddings @ contrast)[own], own_first) / own_lengths, 0.0)
        value = odds[local].sum(axis=1) / STRETCH
        share = np.exp(20.0 * step / (rounds * steps) * (value - np.maximum.reduceat(value, starts)[owner]))
        share /= np.add.reduceat(share, starts)[owner]
        logit = np.add.reduceat(share * value, starts) + bias[1] - bias[0]
        error = weight * (1 / (1 + np.exp(-logit)) - toxic)
        pull = np.repeat(share * error[owner] / STRETCH, STRETCH)
        on_word = np.bincount(local.ravel(), pull, len(used) + 1)[:-1] / own_lengths
        on_bucket = np.bincount(own, np.repeat(on_word, own_lengths), BUCKETS)
        to_contrast = on_bucket @ embeddings
        gradients = [np.outer(on_bucket, contrast), np.stack((-to_contrast, to_contrast), axis=1),
                     np.array([-error.sum(), error.sum()])]
        for p, g, m, v in zip(params, gradients, means, squares):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.999 ** (step + 1))) + 1e-8)
    embeddings, softmax, bias = params
    return ToxicityModel(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ToxicityModel:
    """Fit on the whole texts of about ``per_class`` documents of each ``toxic`` value.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null teaches nothing).
    Without labels, or with one value only, every text gets the same score.
    """
    chosen = sampled_by_class(labels.select("doc_id", "toxic"), "doc_id", "toxic", per_class)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # two classes' samples
            .orderBy("doc_id").select("text", "toxic").toPandas())
    return fit(rows["text"].fillna("").tolist(), rows["toxic"].to_numpy(dtype=np.int64))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    @freeing_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
