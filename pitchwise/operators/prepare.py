"""From the feature table to model-ready rows.

Every step is a per-row projection except the scaler statistics, which are
one global aggregate with map-side partial results (a few hundred numbers
reach the driver, whatever the number of rows). Nothing here shuffles the
pitch rows.

The train/validation side of a row is a hash of the seed and the row key,
so it does not depend on partitioning, row order or which other rows exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchwise.functions.vocab import (COUNTS, FEATURE_SETS, LAG_LEVELS, SOURCE_COLUMNS,
                                       TYPES, count_column, count_label)

KEY = ("game_id", "at_bat_index", "event_idx")
SPLIT_SEED = 123
VALIDATION_SHARE = 0.25
TRAIN, VALIDATION = "train", "validation"


def training_rows(features: DataFrame, feature_set: str = "simple") -> DataFrame:
    """Rows usable for training with ``feature_set``.

    Drops rows whose raw type is exactly ``other`` (a NULL raw type stays)
    and rows with a NULL in any column the set reads; the second rule
    removes each pitcher's warm-up pitches, whose rates are NULL.
    ``label`` is the cleaned nine-class type. All feature columns are kept.
    """
    usable = ~F.col("raw_pitch_type").eqNullSafe("other")
    for c in SOURCE_COLUMNS[feature_set]:
        usable = usable & F.col(c).isNotNull()
    return features.filter(usable).withColumn("label", F.col("pitch_type"))


def one_hot_columns(include_lags: bool = True) -> list[Column]:
    """0/1 indicators for the count and, optionally, the two previous types.

    One column per level with none dropped, named ``count_B_S``,
    ``lag_1_V`` and ``lag_2_V``.
    """
    cols = [F.col("count").eqNullSafe(count_label(b, s)).cast("int").alias(count_column(b, s))
            for b, s in COUNTS]
    if include_lags:
        for i in (1, 2):
            cols += [F.col(f"pitch_type_lag_{i}").eqNullSafe(v).cast("int").alias(f"lag_{i}_{v}")
                     for v in LAG_LEVELS]
    return cols


def one_hot_features(features: DataFrame) -> DataFrame:
    return features.select(*KEY, *one_hot_columns())


def label_index(label: Column) -> Column:
    """0-based position of a class name in the fixed class order."""
    classes = F.array(*[F.lit(t) for t in TYPES])
    return (F.array_position(classes, label) - 1).cast("int")


def decode_label(probabilities: Column) -> Column:
    """Class with the largest probability; the lowest index wins ties."""
    classes = F.array(*[F.lit(t) for t in TYPES])
    return F.element_at(classes, F.array_position(probabilities, F.array_max(probabilities))
                        .cast("int"))


def feature_vector(feature_set: str = "simple") -> Column:
    """Ordered ``array<double>`` of a feature set, booleans as 1.0/0.0.

    Count and lag indicators are computed inline, so the vector needs only
    the feature-table columns.
    """
    indicators = {}
    for b, s in COUNTS:
        indicators[count_column(b, s)] = F.col("count").eqNullSafe(count_label(b, s))
    for i in (1, 2):
        for v in LAG_LEVELS:
            indicators[f"lag_{i}_{v}"] = F.col(f"pitch_type_lag_{i}").eqNullSafe(v)
    return F.array(*[(indicators[c] if c in indicators else F.col(c)).cast("double")
                     for c in FEATURE_SETS[feature_set]])


def feature_vectors(rows: DataFrame, feature_set: str = "simple") -> DataFrame:
    return rows.select(*KEY, F.lit(len(FEATURE_SETS[feature_set])).alias("width"),
                       feature_vector(feature_set).alias("features"))


def split_fraction(seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) fixed by the seed and the row key alone."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c) for c in KEY]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_side(seed: int = SPLIT_SEED, validation_share: float = VALIDATION_SHARE) -> Column:
    return F.when(split_fraction(seed) < validation_share, F.lit(VALIDATION)).otherwise(F.lit(TRAIN))


def train_validation_split(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return rows.select(*KEY, split_side(seed).alias("split"))


def scaler_stats(vectors: DataFrame, width: int) -> list[tuple[float, float]]:
    """(mean, population deviation or 1 when 0) per position, in one pass.

    ``vectors`` holds the training rows' ``features`` arrays; the result is
    ``width`` pairs, collected once.
    """
    aggs = []
    for i in range(width):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = vectors.agg(*aggs).first()
    stats = []
    for i in range(width):
        mean, dev = row[f"m{i}"], row[f"s{i}"]
        stats.append((float(mean or 0.0), float(dev) if dev else 1.0))
    return stats


def standard_scale_table(spark, stats: list[tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, m, s) for i, (m, s) in enumerate(stats)],
        "feature_index int, mean double, scale double")


def scale_vector(features: Column, stats: list[tuple[float, float]]) -> Column:
    """Element-wise (x - mean) / scale with the statistics as literals."""
    means = F.array(*[F.lit(float(m)) for m, _ in stats])
    scales = F.array(*[F.lit(float(s) if s else 1.0) for _, s in stats])
    return F.zip_with(F.zip_with(features, means, lambda x, m: x - m), scales,
                      lambda d, s: d / s)


SCALED_SETS = ("full", "notebook")


def training_vectors(features: DataFrame, feature_set: str = "simple", seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows (key, season, split, label_index, features) with unscaled inputs."""
    return training_rows(features, feature_set).select(
        *KEY, "season", split_side(seed).alias("split"),
        label_index(F.col("label")).alias("label_index"),
        feature_vector(feature_set).alias("features"))


def scaled_set(rows: DataFrame, feature_set: str = "simple",
               stats: list[tuple[float, float]] | None = None):
    """``training_vectors`` rows ready for the model, and the scaler.

    Returns ``(rows, stats)``; ``stats`` is None for an unscaled set. The
    scaler is fitted on the train side only, which reads ``rows`` once; pass
    ``stats`` to reuse a stored one.
    """
    if feature_set not in SCALED_SETS:
        return rows, None
    if stats is None:
        stats = scaler_stats(rows.filter(F.col("split") == TRAIN),
                             len(FEATURE_SETS[feature_set]))
    return rows.withColumn("features", scale_vector(F.col("features"), stats)), stats
