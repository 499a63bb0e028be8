"""Language identification by rank-order n-gram profiles.

Each language's profile lists its most frequent letter n-grams in order. A
text is ranked the same way, and the language whose profile needs the least
moving about of ranks (the out-of-place distance) is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitchwise.llm.common import freeing_memory

PROFILE_SIZE = 300
UNKNOWN = "und"
SPACE = 32
NEAR_ENOUGH = 0.45
LETTERS_TOGETHER = 500_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ranked_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of one to three letters with their counts, the most frequent first.

    A gram is its code points in one integer, 21 bits each; ties go by that
    integer. Everything but letters counts as a single space between words.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    codes = np.where(_letters()[codes], codes, SPACE)
    codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    grams, counts = np.unique(np.concatenate((codes[codes != SPACE], pairs, triples)), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


class Profiles:
    """The learned languages and each one's ranks of the grams in any profile."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.array(sorted({gram for _, gram, _ in rows}), dtype=np.int64)
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, dtype=np.int64)
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), self.languages.index(lang)] = rank

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible one."""
        if not text or not self.languages:
            return UNKNOWN, 0.0
        grams = ranked_ngrams(text)[0][:self.size]
        if not len(grams) or grams.max() == SPACE << 21 | SPACE:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        at[self.grams[at] != grams] = len(self.grams)
        ranks = self.ranks[at]
        moved = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams))[:, None]))
        distance = moved.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(grams))


def _added(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Grams of both with the sums of their counts."""
    grams, at = np.unique(np.concatenate((old[0], new[0])), return_inverse=True)
    return grams, np.bincount(at, np.concatenate((old[1], new[1])), len(grams)).astype(np.int64)


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from the whole texts of all documents with a ``lang``.

    Rows without a language or text teach nothing; without any row the result
    knows no language and answers ``und``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, some in texts.groupby(texts.str.len().cumsum() // LETTERS_TOGETHER):
                    found = ranked_ngrams(" ".join(some))
                    held[lang] = _added(held[lang], found) if lang in held else found
        for lang, (grams, counts) in held.items():
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counts = (docs.where("text is not null and lang is not null").select("lang", "text")
              .mapInPandas(freeing_memory(count), "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("rank", rank).where(F.col("rank") < size)
    return Profiles([(r["lang"], r["gram"], r["rank"]) for r in top.collect()], size)


def language(profiles: Profiles, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1); ``und`` and 0 for texts without letters."""
    @F.pandas_udf("lang_pred string, score double")
    @freeing_memory
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.classify(t) for t in texts], columns=["lang_pred", "score"])

    return classify(text)


def least_score(profiles: Profiles, docs: DataFrame) -> float:
    """The score below which a text is in none of the learned languages.

    That is ``NEAR_ENOUGH`` times the median score (to four decimals) of all
    documents with a ``lang``, in which every language has the same weight.
    They should not be those the profiles were learned from. Without such
    documents it is 0.
    """
    found = (docs.where("text is not null and lang is not null")
             .select("lang", language(profiles, F.col("text")).alias("found"))
             .where(F.col("found.lang_pred") != UNKNOWN))
    counts = found.groupBy("lang", F.round("found.score", 4).alias("score")).count().toPandas()
    if counts.empty:
        return 0.0
    counts["weight"] = counts["count"] / counts.groupby("lang")["count"].transform("sum")
    counts = counts.sort_values("score")
    reached = counts["weight"].cumsum().to_numpy()
    return NEAR_ENOUGH * float(counts["score"].iloc[np.searchsorted(reached, reached[-1] / 2)])
