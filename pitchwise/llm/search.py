"""Exact BM25 top-k search with block-max pruning.

Queries are answered in blocks of bounded size. Every task reads its share of
the documents in shards and inverts each shard for the block's terms. What common
terms add to all scores comes from one matrix product for many queries; with the
few places of rare terms this bounds closely what any document of a run can
score. Runs that cannot reach the k-th best score so far are skipped, the others
are scored exactly. Document frequencies and the average length
are those of the whole corpus, so the shards' best lists merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitchwise.llm.common import materialize

K1, B = 1.2, 0.75
RUN = 64
SHARD = 8192
COMMON = 8  # a term is common in a shard if one document in so many has it
TOGETHER = 64
ROUNDING = 1e-3  # well above the error of single precision
HIT_SCHEMA = "query_id long, doc_id long, score double"


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-case words (hashed to 64 bits) and how often each occurs."""
    words = [xxhash.xxh3_64_intdigest(w) for w in (text or "").lower().split()]
    return np.unique(np.array(words, dtype=np.uint64).view(np.int64), return_counts=True)


class Queries:
    """A block of queries over one sorted vocabulary."""

    def __init__(self, rows: list, frequency: dict[int, int], documents: int):
        self.ids = [r[0] for r in rows]
        counted = [term_counts(r[1]) for r in rows]
        self.terms = np.unique(np.concatenate([t for t, _ in counted]))
        found = np.array([frequency.get(t, 0) for t in self.terms.tolist()], dtype=float)
        idf = np.log(1 + (documents - found + 0.5) / (found + 0.5))
        self.each = [(at := np.searchsorted(self.terms, t), idf[at] * n) for t, n in counted]


class Shard:
    """Inverted index of some documents for the terms of a block of queries."""

    def __init__(self, ids: list[int], counted: list[tuple], terms: np.ndarray, average: float):
        sizes = np.array([n.sum() for _, n in counted], dtype=float)
        order = np.argsort(sizes, kind="stable")  # runs of like lengths have tighter bounds
        self.ids, sizes = np.array(ids)[order], sizes[order]
        counted = [counted[i] for i in order]
        doc = np.repeat(np.arange(len(ids)), [len(t) for t, _ in counted])
        term, n = (np.concatenate(x) for x in zip(*counted))
        at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        known = terms[at] == term
        at, doc, n = at[known], doc[known], n[known]
        order = np.argsort(at, kind="stable")
        term, self.doc, n = at[order], doc[order], n[order]
        self.part = n * (K1 + 1) / (n + K1 * (1 - B + B * sizes[self.doc] / average))
        entry = term * (len(ids) // RUN + 1) + self.doc // RUN
        self.first = np.flatnonzero(np.concatenate((np.ones(min(1, len(entry)), bool), entry[1:] != entry[:-1])))
        self.size = np.diff(np.append(self.first, len(entry)))
        self.run = self.doc[self.first] // RUN
        self.of_term = np.searchsorted(term[self.first], np.arange(len(terms) + 1))
        self.begin = np.searchsorted(term, np.arange(len(terms) + 1))
        common = np.diff(self.begin) >= max(1, len(ids) // COMMON)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.common = np.zeros((common.sum(), len(ids)), dtype=np.float32)
        at = common[term]
        self.common[self.column[term[at]], self.doc[at]] = self.part[at]

    def common_scores(self, queries: list[tuple]) -> np.ndarray:
        """What the common terms add to every document's score, nearly exact, one row per query."""
        weights = np.zeros((len(queries), len(self.common)), dtype=np.float32)
        for row, (terms, weight) in zip(weights, queries):
            column = self.column[terms]
            row[column[column >= 0]] = weight[column >= 0]
        return weights @ self.common

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float,
             common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard's k best documents among those that score at least ``least``.

        ``common`` is the query's row of ``common_scores``.
        """
        rare = self.column[terms] < 0
        first, size = self.begin[terms[rare]], self.begin[terms[rare] + 1] - self.begin[terms[rare]]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        near = np.bincount(self.doc[at], np.repeat(weights[rare], size) * self.part[at], len(self.ids)) + common
        if len(near) >= k:  # k documents score at least this
            least = max(least, np.partition(near, -k)[-k] * (1 - ROUNDING))
        bound = np.maximum.reduceat(near, np.arange(0, len(near), RUN)) * (1 + ROUNDING)
        chosen = (bound > 0) & (bound >= least)
        count = self.of_term[terms + 1] - self.of_term[terms]
        entries = np.repeat(self.of_term[terms] - np.cumsum(count) + count, count) + np.arange(count.sum())
        use = chosen[self.run[entries]]
        size, first = self.size[entries[use]], self.first[entries[use]]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        weight = np.repeat(np.repeat(weights, count)[use], size)
        total = np.bincount(self.doc[at], weight * self.part[at], len(self.ids))
        hit = np.flatnonzero((total > 0) & (total >= least))
        ids, scores = self.ids[hit], total[hit]
        top = np.lexsort((ids, -scores))[:k]
        return ids[top], scores[top]


def _frequencies(docs: DataFrame) -> DataFrame:
    """In how many documents each term occurs (``term``, ``n``); ``words`` adds up to the corpus length."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [term_counts(t) for t in batch["text"]]
            terms, n = np.unique(np.concatenate([t for t, _ in counted]), return_counts=True)
            yield pd.DataFrame({"term": terms, "n": n, "words": 0})
            yield pd.DataFrame({"term": [0], "n": [0], "words": [sum(int(c.sum()) for _, c in counted)]})

    return (docs.select("text").mapInPandas(count, "term long, n long, words long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")))


def search(spark: SparkSession, docs: DataFrame, is_query: Column, k: int = 10,
           block: int = 4096) -> DataFrame:
    """The ``k`` best documents (``rank`` from 1) for every document that ``is_query`` selects.

    The whole text is the query. Equal scores go by ``doc_id``. Texts without
    words find nothing and are never found; a query finds itself as well.
    """
    frequencies = materialize(spark, _frequencies(docs), "term-frequencies")
    documents, words = docs.count(), frequencies.agg(F.sum("words")).first()[0] or 0
    average = max(words / max(documents, 1), 1.0)
    queries = docs.where(is_query).select("doc_id", "text")
    blocks = max(1, -(-queries.count() * 5 // (4 * block)))
    results = []
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == number).orderBy("doc_id").collect()
        rows = [r for r in rows if r["text"] and r["text"].split()]
        if not rows:
            continue
        wanted = spark.createDataFrame(pd.DataFrame({"term": np.unique(np.concatenate(
            [term_counts(r["text"])[0] for r in rows]))}))
        frequency = frequencies.join(F.broadcast(wanted), "term").select("term", "n").toPandas()
        shared = spark.sparkContext.broadcast(Queries(
            rows, dict(zip(frequency["term"].tolist(), frequency["n"].tolist())), documents))

        def score(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            block_ = shared.value
            least = np.zeros(len(block_.ids))
            for batch in batches:
                for start in range(0, len(batch), SHARD):
                    part = batch.iloc[start:start + SHARD]
                    shard = Shard(part["doc_id"].tolist(), [term_counts(t) for t in part["text"]],
                                  block_.terms, average)
                    found = []
                    for i, (terms, weights) in enumerate(block_.each):
                        if i % TOGETHER == 0:
                            common = shard.common_scores(block_.each[i:i + TOGETHER])
                        ids, scores = shard.best(terms, weights, k, least[i], common[i % TOGETHER])
                        if len(ids) == k:
                            least[i] = max(least[i], scores[-1])
                        found.append((np.full(len(ids), block_.ids[i]), ids, scores))
                    yield pd.DataFrame(dict(zip(("query_id", "doc_id", "score"),
                                                (np.concatenate(x) for x in zip(*found)))))

        results.append(materialize(spark, docs.select("doc_id", "text").mapInPandas(score, HIT_SCHEMA), "hits"))
    if not results:
        return spark.createDataFrame([], "query_id long, doc_id long, score double, rank int")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, results).withColumn("rank", rank).where(F.col("rank") <= k)
