"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitchwise.session import scratch_path

FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def materialize(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows under the shared checkpoint folder and read them back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def free_unused_memory() -> None:
    """Hand freed memory back to the system, where the C library can (glibc)."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def freeing_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, which maps a task's batches, leaving a small Python worker behind.

    Spark keeps Python workers for later tasks, and they keep what a task has
    freed: often more than the next task needs, beside all others on the executor.
    """
    @wraps(run)
    def freeing(batches: Iterator) -> Iterator:
        yield from run(batches)
        free_unused_memory()

    return freeing


def held_out(key: str) -> Column:
    """True for the fifth of the keys kept away from model fitting."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0


def sampled_by_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label value, picked by a hash of the key.

    The labels are counted first (two narrow columns), so a rare class keeps
    all of its rows however large the table is. Rows without a label go.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled.limit(0)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("fit sample")), F.lit(1_000_000))
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value,
                       F.lit(min(1_000_000, -(-per_class * 1_000_000 // count)))).otherwise(share)
    return labelled.where(draw < share)


def gapless_ranks(rows: DataFrame, group: str, order: list[str], name: str,
                  rows_per_slice: int = 500_000) -> DataFrame:
    """Add each row's 0-based position within its group, without gaps.

    A group may hold most of the table, so no task receives a whole group:
    rows are dealt to hashed slices of the group, ranked inside their slice
    and moved up by the sizes of the slices before it. ``group`` must not be
    null; rows that are equal in all of ``order`` are interchangeable.
    """
    slices = max(64, rows.count() // rows_per_slice)
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = W.partitionBy(group).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.count("*").alias("_n"))
              .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(W.partitionBy(group, "_slice").orderBy(*order)) - 1
    return (sliced.withColumn("_inside", inside).join(starts, [group, "_slice"])
            .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
            .drop("_slice", "_start", "_inside"))
