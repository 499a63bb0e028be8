"""Mix sources to target weights, measured in words.

Every document gets a hash-random key. Within its source the documents are
taken in key order until the source's budget is used up, the last one in part;
a source whose budget exceeds its size is gone through several times. Running
totals come from key ranges ("cells") that are summed first: only the one cell
of each source that holds the cut is looked at row by row, so no task ever
receives a source, however large its share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from pitchwise.llm.common import materialize

WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 14
WEIGHTS = (5, 2, 1)
CUT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("source_size", T.LongType()),
    T.StructField("target", T.DoubleType()), T.StructField("epochs", T.LongType()),
    T.StructField("rest", T.LongType())])


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                 most: float = 3.0) -> dict[str | None, float]:
    """Each source's target; together they make up the sum of all sizes.

    Sources in code-point order (null last) take the weights in turn. No
    target passes ``most`` times its source's size; what a source cannot use
    goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", F.lit(seed)).alias("key"))


def _cuts(spark: SparkSession, sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: its target, whole passes, and the key where the last pass ends."""
    sizes = {r["source"]: r["size"] for r in
             sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    rows = []
    for source, target in target_sizes(sizes, weights, most).items():
        epochs, rest = divmod(round(target), sizes[source]) if sizes[source] else (0, 0)
        rows.append((source, sizes[source], float(target), epochs, rest))
    cuts = F.broadcast(spark.createDataFrame(rows, CUT_SCHEMA)).alias("c")  # a row per source

    cell = F.shiftright("key", 64 - CELL_BITS)
    before = W.partitionBy("source").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    cells = (sized.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("n"))
             .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))))
    same = lambda left: F.col(f"{left}.source").eqNullSafe(F.col("c.source"))
    holding = (cells.alias("s").join(cuts, same("s"))
               .where("start <= rest and rest < start + n")
               .select("s.source", "cell", "start", "rest"))
    inside = (sized.withColumn("cell", cell).alias("d")
              .join(F.broadcast(holding).alias("c"), same("d") & (F.col("d.cell") == F.col("c.cell")))
              .groupBy("d.source", "key", "start", "rest").agg(F.sum("size").alias("n")))
    upto = W.partitionBy("source").orderBy("key").rowsBetween(W.unboundedPreceding, -1)
    at = (inside.withColumn("start", F.col("start") + F.coalesce(F.sum("n").over(upto), F.lit(0)))
          .where("start <= rest and rest < start + n")
          .select("source", F.col("key").alias("cut"), (F.col("rest") - F.col("start")).alias("part"),
                  F.col("n").alias("at_cut")))
    found = {r["source"]: (r["cut"], r["part"], r["at_cut"]) for r in at.collect()}
    schema = T.StructType([*CUT_SCHEMA.fields[:4], *(T.StructField(n, T.LongType()) for n in ("cut", "part", "at_cut"))])
    return spark.createDataFrame([(*r[:4], *found.get(r[0], (None, 0, 1))) for r in rows], schema)


def _taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Documents before the cut go in once more; rows that share the key at the cut share the rest."""
    last = (F.when(F.col("key") < F.col("cut"), F.col("size"))
            .when(F.col("key") == F.col("cut"), F.expr("size * part div at_cut"))
            .otherwise(F.lit(0)))
    return (sized.alias("d").join(F.broadcast(cuts).alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .withColumn("taken", F.col("epochs") * F.col("size") + last))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                most: float = 3.0, seed: int = 17) -> DataFrame:
    """Per document: ``size`` in words, ``source_size``, its source's ``target`` and the words ``taken``.

    ``taken`` counts repeats and is at most ``most`` sizes (rounded up to whole
    passes). Null or empty texts have size 0 and take nothing; a null source is
    a source of its own. The same rows and seed give the same mix.
    """
    sized = materialize(spark, _sized(docs, seed), "mix-sizes")
    return _taken(sized, _cuts(spark, sized, weights, most)).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                    most: float = 3.0, seed: int = 17) -> DataFrame:
    """The documents of the mix, whole, each as often as the mix takes it.

    The document at a source's cut goes in if at least half of it was taken.
    Documents without words are dropped: they add nothing to a mix of words.
    All columns of ``docs`` are kept.
    """
    sized = materialize(spark, _sized(docs, seed), "mix-sizes")
    cuts = F.broadcast(_cuts(spark, sized, weights, most)).alias("c")
    whole = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (_taken(whole.where("size > 0"), cuts)
            .select("doc", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*"))
