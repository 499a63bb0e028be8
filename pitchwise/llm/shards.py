"""Deal documents to shards of nearly equal bytes, copies of a text together.

Texts are ordered by their hash and every group of equal texts is one atom. A
binary search finds the smallest shard capacity for which a greedy pass over
the atoms in order needs no more than the wanted shards; the cuts follow from
it. The search runs on sums over hash ranges, and only ranges in which a cut
may fall are split further, so it sees a few thousand numbers however many
texts there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.llm.common import gapless_ranks, materialize

BITS = 12


def greedy_ends(totals: list[int], start: int, capacity: int, shards: int) -> list[int]:
    """Where shards end (as indexes into the running totals) if each takes all that fits."""
    ends, at = [], start
    for _ in range(shards):
        at = bisect_right(totals, totals[at] + capacity) - 1
        ends.append(at)
    return ends


def smallest_capacity(totals: list[int], shards: int) -> int:
    """Smallest capacity at which the greedy pass covers everything."""
    low, high = -(-totals[-1] // shards), totals[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(totals, 0, middle, shards)[-1] == len(totals) - 1:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(totals: list[int], shards: int, capacity: int) -> list[int]:
    """Ends of all shards but the last: as even as the capacity and the atoms allow."""
    last, latest = len(totals) - 1, [len(totals) - 1]
    for _ in range(shards - 1):  # the earliest start from which the shards after a cut still suffice
        latest.append(bisect_left(totals, totals[latest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        ideal = totals[at] + (totals[last] - totals[at]) / (left + 1)
        end = bisect_left(totals, ideal)
        if end > 0 and ideal - totals[end - 1] < totals[min(end, last)] - ideal:
            end -= 1
        most = bisect_right(totals, totals[at] + capacity) - 1
        at = min(max(end, latest[left], at), most)
        cuts.append(at)
    return cuts


class Range(NamedTuple):
    """Texts with neighbouring hashes: the first and last hash, and their size."""

    low: int
    high: int
    size: int
    open: bool = True  # a shard of the smallest capacity may end here

    def splits(self) -> bool:
        return self.open and self.low != self.high


def ranges_to_split(atoms: list[Range], totals: list[int], shards: int, capacity: int) -> set[int]:
    """Ranges in which a cut may still move; at first only those far above the average size.

    Whole ranges can raise the smallest capacity by at most the largest of
    them, so the true cuts lie between where the greedy pass stops with that
    much less and that much more.
    """
    heavy = {i for i, a in enumerate(atoms) if a.splits() and a.size > 4 * totals[-1] >> BITS}
    if heavy:
        return heavy
    slack = max((a.size for a in atoms if a.splits()), default=0)
    whole = max((a.size for a in atoms if not a.splits()), default=0)
    least = max(-(-totals[-1] // shards), capacity - slack, whole)
    ends = zip(greedy_ends(totals, 0, least, shards), greedy_ends(totals, 0, capacity + slack, shards))
    near = {i for low, high in ends for i in range(low, min(high + 1, len(atoms)))}
    return {i for i in near if atoms[i].splits()}


def within(ranges: list[Range]) -> Column:
    """True for hashes in one of the ranges; the conditions are paired up, so they nest only a few levels deep."""
    tests = [F.col("hash").between(r.low, r.high) for r in ranges]
    while len(tests) > 1:
        tests = [reduce(or_, tests[at:at + 2]) for at in range(0, len(tests), 2)]
    return tests[0]


def cut_points(texts: DataFrame, shards: int) -> list[int]:
    """First hash of every shard but the first (``texts``: ``hash``, ``size``)."""
    def ranges(rows: DataFrame, bits: int) -> list[Range]:
        cell = F.shiftright("hash", 64 - bits)
        found = rows.groupBy(cell).agg(F.min("hash"), F.max("hash"), F.sum("size"))
        return [Range(*r[1:]) for r in found.collect()]

    bits = BITS
    atoms = sorted(ranges(texts, bits))
    while atoms:
        totals = [0, *accumulate(a.size for a in atoms)]
        capacity = smallest_capacity(totals, shards)
        split = ranges_to_split(atoms, totals, shards, capacity)
        if not split or bits >= 60:
            return [atoms[c].low if c < len(atoms) else atoms[-1].high + 1
                    for c in even_cuts(totals, shards, capacity)]
        bits += BITS
        finer = ranges(texts.where(within([atoms[i] for i in split])), bits)
        only_heavy = all(atoms[i].size > 4 * totals[-1] >> BITS for i in split)
        rest = [a._replace(open=a.open and only_heavy) for i, a in enumerate(atoms) if i not in split]
        atoms = sorted(rest + finer)
    return []


def shard_of(hash_: Column, cuts: list[int]) -> Column:
    return sum((F.when(hash_ >= F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's ``shard`` and its ``slot`` there, numbered from 0 without gaps.

    ``size`` is the text's UTF-8 length plus 1. A null text counts as an empty
    one. An empty table gives no rows; with fewer different texts than shards
    some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(spark, docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")), "shard-sizes")
    dealt = sized.withColumn("shard", shard_of(F.col("hash"), cut_points(sized, shards)))
    return (gapless_ranks(dealt, "shard", ["doc_id", "hash"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
