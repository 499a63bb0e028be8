"""Frequent phrases of a corpus, scored by how strongly their parts belong together.

Counts are kept as stripes: every phrase of up to three words keys a counter of
the words that follow it. The stripe of the empty phrase counts all words. Tasks
build partial stripes, which are merged element by element; the merged stripes
give each phrase's own count, its extensions and the count of both of its parts.

Most phrases of a corpus occur once and would only be shuffled to be dropped. A
first pass therefore adds all phrases to a fixed table of hashed counters. A
phrase whose counter stays below the least count cannot reach it, so leaving it
out changes no result. The table never grows; in a corpus too large for it more
phrases are shuffled than needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitchwise.llm.common import freeing_memory, materialize

LONGEST = 4
BREAKS = ".,;:!?\n\x0B\x0C\r"
TOKEN = re.compile(rf"[^ \t{BREAKS}]+|[{BREAKS}]")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
COUNTED_TOGETHER = 1_000_000
MERGED_TOGETHER = 6_000_000
STRIPES_TOGETHER = 10_000
BLOCKS_TOGETHER = 256
CELL_BITS = 26
BLOCK_BITS = 12
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
STRIPE_SCHEMA = "lang string, prefix string, nexts array<string>, counts array<long>"


class Words(dict):
    """A number for every word met; 0 stands for the end of a piece of text."""

    def __init__(self):
        super().__init__({mark: 0 for mark in BREAKS})
        self.spelled = [""]

    def __missing__(self, written: str) -> int:
        word = written.translate(LOWER)
        if word == written:
            number = len(self.spelled)
            self.spelled.append(word)
        else:
            number = self[word]
        self[written] = number
        return number

    def hashes(self) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(word) for word in self.spelled], dtype=np.uint64)


def numbered_texts(batches: Iterator[pd.DataFrame], together: int) -> Iterator[tuple[Words, dict[str, np.ndarray]]]:
    """Texts as word numbers by language, about ``together`` words at a time and never cut."""
    words, texts, held = Words(), {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            numbers = np.array([*map(words.__getitem__, TOKEN.findall(text)), 0], dtype=np.int32)
            texts.setdefault(lang, []).append(numbers)
            held += len(numbers)
            if held >= together:
                yield words, {lang: np.concatenate(parts) for lang, parts in texts.items()}
                words, texts, held = Words(), {}, 0
    if held:
        yield words, {lang: np.concatenate(parts) for lang, parts in texts.items()}


def phrase_cells(lang: str, numbers: np.ndarray, hashes: np.ndarray,
                 frequent: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the phrases of 1, 2, ... words start, and the counter of each.

    With the table of ``frequent`` counters only phrases that may be frequent
    come out, that is, those whose every part may be.
    """
    starts = np.flatnonzero(numbers).astype(np.int32)
    rolled = hashes[numbers[starts]]
    rolled += np.uint64(xxhash.xxh3_64_intdigest(lang))
    for length in range(1, LONGEST + 1):
        if length > 1:
            following = numbers[starts + length - 1]  # texts end in 0, so this stays inside
            going = following > 0
            if frequent is not None:
                going &= alive[starts + 1]
            starts, rolled = starts[going], rolled[going] * GOLDEN + hashes[following[going]]
        mixed = rolled >> np.uint64(31)
        mixed ^= rolled
        mixed *= MIX
        mixed >>= np.uint64(64 - CELL_BITS)
        cells = mixed.astype(np.int32)
        del mixed
        if frequent is not None:
            known = (frequent[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
            starts, rolled, cells = starts[known], rolled[known], cells[known]
            alive = np.zeros(len(numbers) + 1, dtype=bool)
            alive[starts] = True
        yield starts, cells


def frequent_cells(spark: SparkSession, texts: DataFrame, least: int) -> np.ndarray:
    """One bit per hashed counter: whether its phrases together occur ``least`` times.

    The bits have a fixed size (8 MB). Counters go through the shuffle in
    blocks, only where they are not zero, and stop at ``least``.
    """
    top, block = min(least, 255), 1 << BLOCK_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << CELL_BITS, dtype=np.uint8)
        for words, by_lang in numbered_texts(batches, COUNTED_TOGETHER):
            hashes = words.hashes()
            for lang, numbers in by_lang.items():
                for _, cells in phrase_cells(lang, numbers, hashes):
                    cells, counts = np.unique(cells, return_counts=True)
                    table[cells] = np.minimum(table[cells] + counts, top)
        tables = table.reshape(-1, block)
        for first in range(0, len(tables), BLOCKS_TOGETHER):
            parts = [(b, np.flatnonzero(tables[b])) for b in range(first, min(first + BLOCKS_TOGETHER, len(tables)))]
            yield pd.DataFrame([(b, cells.astype(np.uint16).tobytes(), tables[b][cells].tobytes())
                                for b, cells in parts if len(cells)], columns=["block", "cells", "counts"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for b, cells, counts in zip(batch["block"], batch["cells"], batch["counts"]):
                table = sums.setdefault(b, np.zeros(block, dtype=np.uint16))
                cells = np.frombuffer(cells, dtype=np.uint16)
                table[cells] = np.minimum(table[cells] + np.frombuffer(counts, dtype=np.uint8), top)
        yield pd.DataFrame([(b, np.packbits(table >= top, bitorder="little").tobytes())
                            for b, table in sums.items()], columns=["block", "bits"])

    blocks = (texts.mapInPandas(freeing_memory(count), "block int, cells binary, counts binary").repartition("block")
              .mapInPandas(add, "block int, bits binary").collect())
    bits = np.zeros((1 << CELL_BITS) // 8, dtype=np.uint8).reshape(-1, block // 8)
    for row in blocks:
        bits[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def partial_stripes(lang: str, numbers: np.ndarray, spelled: list[str], hashes: np.ndarray,
                    frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    """Stripes of some numbered texts of one language."""
    yield pd.DataFrame({"lang": [lang], "prefix": [""], "nexts": [[""]], "counts": [[np.count_nonzero(numbers)]]})
    prefix_of, prefixes = np.zeros(len(numbers), dtype=np.int32), np.zeros((1, 0), dtype=np.int32)
    for length, (starts, _) in enumerate(phrase_cells(lang, numbers, hashes, frequent), 1):
        if not len(starts):
            return
        occurring = prefix_of[starts].astype(np.int64)
        occurring *= len(spelled)
        occurring += numbers[starts + length - 1]
        # Looked up afterwards, as np.unique's own inverse takes several more arrays of this length.
        pairs, counts = np.unique(occurring, return_counts=True)
        prefix_of[starts] = np.searchsorted(pairs, occurring)
        del occurring
        owners, nexts = pairs // len(spelled), (pairs % len(spelled)).astype(np.int32)
        yield from spelled_stripes(lang, prefixes, owners, nexts, counts, spelled)
        prefixes = np.column_stack((prefixes[owners], nexts))


def spelled_stripes(lang: str, prefixes: np.ndarray, owners: np.ndarray, nexts: np.ndarray, counts: np.ndarray,
                    spelled: list[str]) -> Iterator[pd.DataFrame]:
    """Words are put in place of numbers for some stripes at a time, as they take many times the memory."""
    edges = np.append(np.flatnonzero(np.diff(owners, prepend=-1)), len(owners))
    for at in range(0, len(edges) - 1, STRIPES_TOGETHER):
        some = edges[at:at + STRIPES_TOGETHER + 1]
        within = [*zip(some[:-1], some[1:])]
        yield pd.DataFrame({
            "lang": lang,
            "prefix": [" ".join([spelled[n] for n in words]) for words in prefixes[owners[some[:-1]]].tolist()],
            "nexts": [[spelled[n] for n in nexts[a:b].tolist()] for a, b in within],
            "counts": [counts[a:b] for a, b in within]})


def stripes(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Partial stripes of the phrases that may be frequent.

    In the stripe of the empty phrase, an empty next word stands for any word.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, by_lang in numbered_texts(batches, MERGED_TOGETHER):
            hashes = words.hashes()
            for lang, numbers in by_lang.items():
                yield from partial_stripes(lang, numbers, words.spelled, hashes, shared.value)

    return texts.mapInPandas(freeing_memory(run), STRIPE_SCHEMA)


def merged_stripes(spark: SparkSession, docs: DataFrame, least: int) -> DataFrame:
    """Count ``f`` of every frequent phrase (``lang``, ``words``, ``phrase``).

    The row without words holds the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    element = stripes(texts, frequent_cells(spark, texts, least)).select(
        "lang", "prefix", F.explode(F.arrays_zip("nexts", "counts")).alias("element"))
    merged = element.groupBy("lang", "prefix", F.col("element.nexts").alias("next")).agg(
        F.sum("element.counts").alias("f"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return merged.where((F.col("f") >= least) | (F.col("next") == "")).select(
        "lang", phrase.alias("phrase"), F.when(phrase != "", F.split(phrase, " ")).alias("words"), "f")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, most_within: int = 80,
                 per_lang: int = 2000) -> DataFrame:
    """The best ``per_lang`` phrases of two to four words in every language.

    Texts are cut at punctuation and line ends, A to Z are lower-cased, and a
    phrase must occur ``least`` times (``a``). Of its cuts in two parts, with
    counts ``l`` and ``r``, the one with the lowest ``score`` counts: 2,000,000
    times a / (l + r), which is 1,000,000 for parts that never stand alone.
    Phrases that mostly (``most_within`` percent) occur inside one longer
    phrase are left out. ``n`` is the number of words of the language. A null
    language is ``und``, a null text is empty, and an empty table gives no rows.
    """
    counted = materialize(spark, merged_stripes(spark, docs, least), "phrases")
    phrases = counted.where("words is not null")
    part = lambda name: phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))
    candidates = phrases.where(F.size("words") > 1)
    cuts = (candidates.select("lang", "phrase", "words", F.col("f").alias("a"),
                              F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("l_part", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
            .withColumn("r_part", F.array_join(F.slice("words", F.col("k") + 1, F.lit(LONGEST)), " "))
            .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
            .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) "
                                        "div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = [F.array_join(F.slice("words", F.lit(at), F.size("words") - 1), " ") for at in (1, 2)]
    longer = (candidates.where(F.size("words") > 2).select("lang", "f", F.explode(F.array(*inner)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100
                                               < F.col("a").cast("decimal(19,0)") * most_within))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    totals = counted.where("words is null").select("lang", F.col("f").alias("n"))
    return (best_ranked(kept, per_lang).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def best_ranked(scored: DataFrame, per_lang: int) -> DataFrame:
    """The first rows of every language, chosen within slices before they meet in one task."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    within = W.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= per_lang)
    return (first.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= per_lang))
