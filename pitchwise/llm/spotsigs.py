"""SpotSigs fingerprints: what follows the common words of a text.

Common words (articles, prepositions, auxiliaries) occur in running prose but
hardly in menus and boilerplate. Each occurrence anchors a signature: the
chain of the next content words after it. Where many words in a row have no common
word among them, the one with the smallest hash is an anchor, so that lists and
other languages have signatures, too. The set of a text's signatures is its
fingerprint; two fingerprints are compared by Jaccard similarity, which cannot
pass the ratio of the set sizes, so sets of very different length need no look.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitchwise.llm.bagminhash import GOLDEN, mix
from pitchwise.llm.common import materialize

# The most common function words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
als auf das dem den der die ein eine für ist mit nicht sich und von zu
au avec ce dans des du elle est et il la le les par pour que qui sur un une
con de del el en es las los más no para por se su una y
""".split()
CHAIN = 2
STRETCH = 12  # words in a row, of which at least one is an anchor
WORD = re.compile(r"[^\W_]+")
ANCHOR_HASHES = np.sort(np.array([xxhash.xxh3_64_intdigest(w) for w in set(ANCHORS)], dtype=np.uint64))
FINGERPRINT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, near_edited double, near_next double")


def signatures(text: str) -> np.ndarray:
    """Sorted distinct signature hashes; the start of the text is an anchor, too.

    Words are runs of letters and digits, or of any signs if a text has neither.
    """
    text = text.lower()
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in WORD.findall(text) or text.split()], dtype=np.uint64)
    if not len(words):
        return np.zeros(0, dtype=np.uint32)
    near = np.minimum(np.searchsorted(ANCHOR_HASHES, words), len(ANCHOR_HASHES) - 1)
    common = ANCHOR_HASHES[near] == words
    anchored = common.copy()
    if len(words) >= STRETCH:
        before = np.append(0, np.cumsum(common))
        bare = np.flatnonzero(before[STRETCH:] == before[:-STRETCH])
        stretches = np.lib.stride_tricks.sliding_window_view(words, STRETCH)[bare]
        anchored[bare + stretches.argmin(axis=1)] = True
    content = np.append(words[~common], np.zeros(CHAIN, dtype=np.uint64))
    spots = np.flatnonzero(anchored)
    chain = np.append(0, np.cumsum(~common)[spots])  # content words up to each anchor
    value = np.append(np.uint64(1), words[spots])
    for k in range(CHAIN):
        value = value * GOLDEN + content[chain + k]
    return np.unique((mix(value) >> np.uint64(32)).astype(np.uint32))


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity; 0 without a look if the lengths alone rule out ``least``."""
    longest = max(len(left), len(right))
    if not longest:
        return 1.0
    if min(len(left), len(right)) < least * longest:
        return 0.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared / (len(left) + len(right) - shared)


def written(fingerprint: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits per signature."""
    return fingerprint.astype(">u4").tobytes().hex()


def _neighbours(docs: DataFrame, rows_per_part: int) -> DataFrame:
    """Documents dealt to ranges of ``doc_id``, each range with the document that follows it.

    There are as many ranges as shuffle partitions, and more once they would pass
    ``rows_per_part``; a range is found by binary search. In descending order the next document after a range's last is the first of
    the range below; the lowest range is followed by the highest document.
    """
    ids = docs.select("doc_id")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-ids.count() // rows_per_part))
    edges = ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    edges = np.unique(np.array(edges, dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(doc_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, doc_ids.to_numpy(dtype=np.int64)))

    part = range_of(F.coalesce("doc_id", F.lit(-2**63)))
    tops = {r["part"]: r["top"] for r in ids.groupBy(part.alias("part")).agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(tops)
    follows = docs.sparkSession.createDataFrame(  # one row per range
        [(order[(i + 1) % len(order)], tops[p]) for i, p in enumerate(order)], "also int, doc_id long")
    own = docs.select("doc_id", "text", part.alias("part"), F.lit(False).alias("guest"))
    guests = docs.join(F.broadcast(follows), "doc_id").select("doc_id", "text", F.col("also").alias("part"),
                                                              F.lit(True).alias("guest"))
    return (own.union(guests).repartition(max(len(order), 1), "part")
            .sortWithinPartitions("part", "guest", F.desc("doc_id"), "text"))


def fingerprints(docs: DataFrame, rows_per_part: int = 200_000) -> DataFrame:
    """Fingerprint of every text and of an edited copy of it, with their likeness.

    The edited copy has the last third of the text's characters replaced by as
    many from the start of the next document in descending ``doc_id`` (after
    the last comes the first). Null texts are empty; two texts without words
    are alike (1). A single document is followed by itself.
    """
    def pair(own: tuple, after: tuple) -> tuple:
        doc_id, text, spots = own
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[1][:cut]
        changed = signatures(edited)
        return (doc_id, len(text), sha256(edited.encode()).hexdigest(), written(spots), written(changed),
                likeness(spots, changed), likeness(spots, after[2]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, part = None, None
        for batch in batches:
            out = []
            for doc_id, text, p, guest in zip(batch["doc_id"], batch["text"], batch["part"], batch["guest"]):
                row = (doc_id, text or "", signatures(text or ""))
                if waiting is not None and p == part:
                    out.append(pair(waiting, row))
                waiting, part = (None if guest else row), p
            yield pd.DataFrame(out, columns=[c.split()[0] for c in FINGERPRINT_SCHEMA.split(", ")])

    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], FINGERPRINT_SCHEMA)
    return _neighbours(docs, rows_per_part).mapInPandas(run, FINGERPRINT_SCHEMA)


def like_documents(spark: SparkSession, docs: DataFrame, is_query: Column, least: float = 0.8) -> DataFrame:
    """All documents whose fingerprints are like those of the documents that ``is_query`` selects.

    Returns ``query_id``, ``doc_id`` and ``likeness`` (``least`` or more), without
    the query itself. Signatures are partitioned by the length of their set, and
    a query looks only into the lengths that can reach ``least``. It looks up its
    rarest signatures, as many as make it certain that a like set holds one of
    them. Texts without words (null, empty) match nothing.
    """
    @F.pandas_udf("array<long>")
    def spots(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: signatures(t or "").astype(np.int64))

    length = lambda size: F.floor(F.log(size) / -math.log(least)).cast("int")
    prints = materialize(spark, docs.select("doc_id", spots("text").alias("spots"), is_query.alias("asks"))
                         .withColumn("size", F.size("spots")).where("size > 0").dropDuplicates(["doc_id"]), "spots")
    index = prints.select("doc_id", "size", length(F.col("size")).alias("length"), F.explode("spots").alias("spot"))
    asked = prints.where("asks").select(F.col("doc_id").alias("query_id"), F.col("size").alias("query_size"),
                                        F.explode("spots").alias("spot"))
    rarest = W.partitionBy("query_id").orderBy("n", "spot")
    probes = (asked.join(index.groupBy("spot").agg(F.count("*").alias("n")), "spot")
              .withColumn("place", F.row_number().over(rarest))
              .where(F.col("place") <= F.col("query_size") - F.ceil(F.col("query_size") * least - 1e-9) + 1)
              .withColumn("length", F.explode(F.sequence(length(F.col("query_size")) - 1,
                                                         length(F.col("query_size")) + 1))))
    near = (probes.join(index, ["length", "spot"]).where("query_id != doc_id")
            .where(F.least("size", "query_size") >= F.greatest("size", "query_size") * least - 1e-9)
            .select("query_id", "doc_id").distinct())
    shared = F.size(F.array_intersect("query_spots", "spots"))
    return (near.join(prints.select("doc_id", "spots"), "doc_id")
            .join(prints.where("asks").select(F.col("doc_id").alias("query_id"),
                                              F.col("spots").alias("query_spots")), "query_id")
            .select("query_id", "doc_id",
                    (shared / (F.size("query_spots") + F.size("spots") - shared)).alias("likeness"))
            .where(F.col("likeness") >= least))
