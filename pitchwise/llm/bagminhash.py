"""Near duplicates by weighted MinHash over bags of word shingles.

A text is the bag of its five-word shingles; repeats count. Its signature
comes from Poisson processes: every shingle owns one process for the first
occurrence and one for each doubling after it, and the earliest point that
lands in a signature slot is kept. Points that lie beyond a text's count are
passed over, so two signatures agree in a slot with a probability equal to the
weighted Jaccard similarity of the two bags. The processes are read only until
no later point can matter.

Signatures are cut into bands. Texts that share a band meet a representative
of it, never all of each other, and the true overlap of their bags decides.
Bands in which a text fails, and is not of that class by way of others, are mixed:
their texts get a second signature with more and longer bands. There the texts with
most links represent first, and a band stays whole until all of its texts are of one
class: a text may be unlike a representative, yet like one of its class. What is still
apart after a few representatives is looked up by its rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitchwise.llm.common import freeing_memory, materialize

SHINGLE = 5
SLOTS = 256
BAND_ROWS = 8
SHARP_SLOTS = 2048
SHARP_ROWS = 16
COUNTERS = 1 << 20
TOGETHER = 128
TOGETHER_LENGTH = 400_000
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SKETCH_SCHEMA = "doc_id long, copy binary, bands array<long>, bag binary"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts; a shorter text is one shingle."""
    size = min(size, len(words))
    rolled = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * GOLDEN + words[k:k + len(rolled)]
    return np.unique(mix(rolled), return_counts=True)


def signatures(elements: np.ndarray, counts: np.ndarray, owner: np.ndarray, texts: int,
               slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signatures of several bags at once, one row of ``slots`` values each.

    ``elements`` holds the distinct shingles of all bags, ``counts`` how often
    each occurs in its bag and ``owner`` the bag's number.
    """
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1  # [0,1), [1,2), [2,4), [4,8), ...
    item = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level, 2.0 ** (level - 1), 0.0)
    width = np.where(level, low, 1.0)
    stream, count, owner = mix(elements[item] + level.astype(np.uint64) * GOLDEN), counts[item], owner[item]

    earliest = np.full(texts * slots, np.inf)
    value = np.zeros(texts * slots, dtype=np.uint32)
    latest = np.full(texts, np.inf)
    time, drawn = np.zeros(len(stream)), 0
    while len(stream):
        points = max(1, min(256, 20_000 // len(stream)))
        index = np.arange(drawn, drawn + points, dtype=np.uint64)
        bits = mix(stream[:, None] + (index + np.uint64(1)) * MIX[0])
        more = mix(bits)
        gaps = -np.log(((bits >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53)
        when = time[:, None] + np.cumsum(gaps, axis=1) / width[:, None]
        within = low[:, None] + width[:, None] * (more >> np.uint64(40)).astype(float) / 2.0 ** 24 < count[:, None]
        useful = within & (when < latest[owner][:, None])
        slot = (owner[:, None] * slots + (more & np.uint64(slots - 1)).astype(np.int64))[useful]
        at, what = when[useful], (bits[useful] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        np.minimum.at(earliest, slot, at)
        first = at == earliest[slot]
        value[slot[first]] = what[first]
        latest = earliest.reshape(texts, slots).max(axis=1)
        time, drawn = when[:, -1], drawn + points
        going = time < latest[owner]
        stream, count, owner, low, width, time = (x[going] for x in (stream, count, owner, low, width, time))
    return value.reshape(texts, slots)


def overlap(left: bytes, right: bytes) -> float:
    """Weighted Jaccard similarity of two bags as stored in a sketch."""
    a, b = (np.frombuffer(x, dtype=np.uint32) for x in (left, right))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def _bag(elements: np.ndarray, counts: np.ndarray) -> bytes:
    """The k-th occurrence of a shingle is an element of its own, so bags compare as sets."""
    each = np.repeat(elements, counts)
    nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique((mix(each + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)).tobytes()


def band_hashes(values: np.ndarray, rows: int) -> np.ndarray:
    """One hash for every ``rows`` slots of each signature."""
    bands = values.shape[1] // rows
    band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(values), bands)).copy()
    for k in range(rows):
        band = mix(band * GOLDEN + values[:, k::rows].astype(np.uint64))
    return band.astype(np.int64)


def together(rows: pd.DataFrame, column: str, most: int) -> Iterator[pd.DataFrame]:
    """Rows in small groups, so that the sketches of a group need little memory.

    A group has at most ``most`` rows and, unless it is a single row, at most
    ``TOGETHER_LENGTH`` characters or bytes in ``column``.
    """
    first, held = 0, 0
    for at, value in enumerate(rows[column]):
        size = len(value or "")
        if at > first and (at - first == most or held + size > TOGETHER_LENGTH):
            yield rows.iloc[first:at]
            first, held = at, 0
        held += size
    if len(rows):
        yield rows.iloc[first:]


def sketch(docs: DataFrame) -> DataFrame:
    """Per document: a key that copies share, band hashes and the bag itself.

    A text without words has a key of its own and no bands.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in together(batch, "text", TOGETHER):
                rows, bags, wordless = [], [], []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    words = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").lower().split()],
                                     dtype=np.uint64)
                    if len(words):
                        bags.append(shingles(words))
                        rows.append((doc_id, xxhash.xxh3_128_digest(words.tobytes())))
                    else:
                        wordless.append((doc_id, f"only {doc_id}".encode(), [], b""))
                yield pd.DataFrame(wordless, columns=["doc_id", "copy", "bands", "bag"])
                if not rows:
                    continue
                elements, counts = (np.concatenate(x) for x in zip(*bags))
                owner = np.repeat(np.arange(len(bags)), [len(e) for e, _ in bags])
                bands = band_hashes(signatures(elements, counts, owner, len(bags)), BAND_ROWS)
                yield pd.DataFrame({"doc_id": [r[0] for r in rows], "copy": [r[1] for r in rows],
                                    "bands": list(bands), "bag": [_bag(*b) for b in bags]})

    return docs.select("doc_id", "text").mapInPandas(freeing_memory(run), SKETCH_SCHEMA)


def _linked(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose bags overlap enough."""
    @F.pandas_udf("boolean")
    @freeing_memory
    def similar(both: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in both:
            yield pd.Series([overlap(x, y) >= threshold for x, y in zip(left, right)], dtype=bool)

    of = lambda end: bags.select(F.col("doc_id").alias(end), F.col("bag").alias(f"bag_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(similar("bag_a", "bag_b")).select("a", "b")


def sharper_bands(bags: DataFrame) -> DataFrame:
    """More and longer bands (``doc_id``, ``size`` of the bag, ``bands``) for texts that the first ones mixed up.

    Bags are stored as sets, so every element has weight 1 here.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in together(batch, "bag", TOGETHER // 8):
                sets = [np.frombuffer(b, dtype=np.uint32).astype(np.uint64) for b in part["bag"]]
                sizes = list(map(len, sets))
                owner = np.repeat(np.arange(len(sets)), sizes)
                values = signatures(np.concatenate(sets), np.ones(len(owner), dtype=np.int64), owner,
                                    len(sets), SHARP_SLOTS)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "size": sizes,
                                    "bands": list(band_hashes(values, SHARP_ROWS))})

    return bags.select("doc_id", "bag").mapInPandas(freeing_memory(run), "doc_id long, size long, bands array<long>")


def _with_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the classes of both ends; a text without links is a class of its own."""
    for end in ("a", "b"):
        of = classes.select(F.col("doc_id").alias(end), F.col("class_id").alias("_class"))
        pairs = (pairs.join(of, end, "left").withColumn(f"class_{end}", F.coalesce("_class", end))
                 .drop("_class"))
    return pairs


def text_classes(spark: SparkSession, sketches: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Class (``class_id``, its smallest member) of every text that has a near duplicate.

    ``nodes`` holds ``doc_id`` and ``bands`` of each different text.
    """
    bands = materialize(spark, nodes.select("doc_id", F.posexplode("bands").alias("band", "value")), "bands")
    # every fourth band orders its texts differently, so a text meets several representatives
    order = F.xxhash64("doc_id", F.pmod("band", F.lit(4)))
    hubs = (bands.groupBy("band", "value").agg(F.min(F.struct(order, "doc_id")).alias("first"),
                                               F.count("*").alias("n"))
            .where("n > 1").select("band", "value", F.col("first.doc_id").alias("b")))
    meets = materialize(spark, bands.join(hubs, ["band", "value"]).where("doc_id != b")
                        .withColumnRenamed("doc_id", "a"), "band-pairs")
    met = meets.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    bags = materialize(spark, sketches.select("doc_id", "bag").join(met, "doc_id"), "bags")
    links = materialize(spark, _linked(meets.select("a", "b").distinct(), bags, threshold), "links")
    classes = merged_classes(spark, spark.createDataFrame([], "doc_id long, class_id long"), links)

    mixed = _with_classes(meets, classes).where("class_a != class_b").select("band", "value").distinct()
    members = meets.join(mixed, ["band", "value"]).select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    known = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
    first = W.partitionBy("band", "value").orderBy(F.desc_nulls_last("links"), order, "doc_id")
    waiting = (sharper_bands(bags.join(members, "doc_id")).join(known, "doc_id", "left").join(classes, "doc_id", "left")
               .select("doc_id", "size", "links", "class_id", F.posexplode("bands").alias("band", "value"))
               .withColumn("place", F.row_number().over(first)).drop("links"))
    return _compared_in_bands(spark, waiting, bags, classes, threshold)


def _compared_in_bands(spark: SparkSession, waiting: DataFrame, bags: DataFrame, classes: DataFrame,
                       threshold: float) -> DataFrame:
    """The classes after comparing all texts of a band, except those already of one class.

    ``waiting`` holds each text's ``place`` in its bands. In every round the next
    places represent their band and leave it; a band of one class is finished.
    """
    band = W.partitionBy("band", "value")
    for done, upto in ((0, 1), (1, 16), (16, None)):
        own = F.coalesce("class_id", "doc_id")
        waiting = materialize(spark, waiting.withColumn("class_id", own)
                              .withColumn("low", F.min("class_id").over(band))
                              .withColumn("high", F.max("class_id").over(band))
                              .where("low != high").drop("low", "high"), "bands")
        if waiting.isEmpty():
            return classes
        if upto is None:
            return merged_classes(spark, classes, _linked(_sharing_rarest(spark, waiting, bags, threshold),
                                                          bags, threshold))
        hubs = waiting.where(F.col("place") <= upto).select(
            "band", "value", *[F.col(c).alias(f"hub_{c}") for c in ("doc_id", "size", "class_id", "place")])
        pairs = (waiting.join(hubs, ["band", "value"]).where("place > hub_place and class_id != hub_class_id")
                 .where(F.least("size", "hub_size") >= F.greatest("size", "hub_size") * threshold - 1e-6)
                 .select(F.least("doc_id", "hub_doc_id").alias("a"), F.greatest("doc_id", "hub_doc_id").alias("b")))
        classes = merged_classes(spark, classes, _linked(pairs.distinct(), bags, threshold))
        waiting = waiting.where(F.col("place") > upto).drop("class_id").join(classes, "doc_id", "left")


def _elements(bag: bytes) -> np.ndarray:
    return np.frombuffer(bag, dtype=np.uint32).astype(np.int64)


def _shingle_counts(bags: DataFrame) -> np.ndarray:
    """How many texts hold the shingles of each of ``COUNTERS`` hash cells; its size never grows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for bag in batch["bag"]:
                cell, n = np.unique(_elements(bag) % COUNTERS, return_counts=True)
                held[cell] += n
        cell = np.flatnonzero(held)
        yield pd.DataFrame({"cell": cell, "n": held[cell]})

    cells = (bags.select("bag").mapInPandas(freeing_memory(count), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts


def _sharing_rarest(spark: SparkSession, waiting: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different classes that can be similar, judged by their rarest shingles.

    With shingles ordered from rare to common, two similar bags share one so early
    that enough of both is left after it. Any common order finds every such pair, so
    counts per hash cell will do. In each band only the texts outside its largest
    class ask, which covers every pair of different classes.
    """
    largest = (waiting.groupBy("band", "value", "class_id").agg(F.count("*").alias("n"))
               .groupBy("band", "value").agg(F.max(F.struct("n", "class_id")).alias("largest")))
    texts = (waiting.join(largest, ["band", "value"]).groupBy("doc_id", "class_id", "size")
             .agg(F.some(F.expr("class_id != largest.class_id")).alias("asks")))
    texts = materialize(spark, texts.join(bags, "doc_id"), "asking")
    counts = spark.sparkContext.broadcast(_shingle_counts(texts))

    @F.pandas_udf("array<long>")
    @freeing_memory
    def rarest(bags: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def first(packed: bytes) -> np.ndarray:
            shingle = _elements(packed)
            order = np.lexsort((shingle, counts.value[shingle % COUNTERS]))
            return shingle[order[:int(len(shingle) * (1 - threshold) + 1e-6) + 1]]
        for bag in bags:
            yield bag.map(first)

    early = materialize(spark, texts.select("doc_id", "class_id", "size", "asks",
                                            F.posexplode(rarest("bag")).alias("before", "shingle"))
                        .withColumn("left", F.col("size") - F.col("before")).drop("before"), "rarest")
    counts.unpersist()
    other = early.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "class_id", "size", "left")])
    enough = (F.col("size") + F.col("other_size")) * (threshold / (1 + threshold)) - 1e-6
    return (early.where("asks").join(other, "shingle").where("class_id != other_class_id")
            .where(F.least("left", "other_left") >= enough)
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
            .distinct())


def merged_classes(spark: SparkSession, classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after joining those between which there are new links."""
    between = materialize(spark, _with_classes(links, classes).where("class_a != class_b")
                          .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct(), "links")
    if between.isEmpty():
        return classes
    merged = components(spark, between)
    into = merged.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("into"))
    known = (classes.join(into, "class_id", "left")
             .select("doc_id", F.coalesce("into", "class_id").alias("class_id")))
    return materialize(spark, known.union(merged.join(classes, "doc_id", "left_anti")), "classes")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest member (``class_id``) of each linked text's connected component."""
    both = links.union(links.select("b", "a"))
    label = materialize(spark, both.groupBy(F.col("a").alias("doc_id")).agg(
        F.least(F.min("b"), F.first("a")).alias("class_id")), "labels")
    while True:
        near = (both.join(label.withColumnRenamed("doc_id", "b"), "b")
                .groupBy(F.col("a").alias("doc_id")).agg(F.min("class_id").alias("near")))
        closer = label.join(near, "doc_id").select("doc_id", F.col("class_id").alias("old"),
                                                   F.least("class_id", "near").alias("via"))
        jump = label.select(F.col("doc_id").alias("via"), F.col("class_id").alias("beyond"))
        step = materialize(spark, closer.join(jump, "via", "left").select(
            "doc_id", "old", F.least("via", "beyond").alias("class_id")), "labels")
        label = step.select("doc_id", "class_id")
        if step.where("old != class_id").isEmpty():
            return label


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each document's ``class_id``: the smallest ``doc_id`` among its near duplicates.

    Also ``copies``, the number of documents with the same words in the same
    order. Case and the kind of white space do not matter. A document without
    words (null, empty, blank) is alone in its class. Repeated rows of one
    document come out repeated.
    """
    sketches = materialize(spark, sketch(docs), "sketches")
    texts = materialize(spark, sketches.groupBy("copy").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "texts")
    classes = text_classes(spark, sketches, texts.select("doc_id", "bands"), threshold)
    of_text = (texts.drop("bands").join(classes, "doc_id", "left")
               .select("copy", "copies", F.coalesce("class_id", "doc_id").alias("class_id")))
    return sketches.select("doc_id", "copy").join(of_text, "copy").select("doc_id", "class_id", "copies")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The first row of each class, with all its columns.

    Rows are numbered once and compared by that number, so a repeated row goes
    like any other copy, and rows with equal or null ``doc_id`` are told apart.
    """
    rows = materialize(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                       "numbered")
    classes = near_duplicates(spark, rows.select(F.col("row").alias("doc_id"), "doc.text"), threshold)
    gone = classes.where("doc_id != class_id").select(F.col("doc_id").alias("row"))
    return rows.join(gone, "row", "left_anti").select("doc.*")
