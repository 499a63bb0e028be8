"""Pitch-mix questions over the feature table.

Every share here is ``groupBy(keys + pitch_type).count()`` divided by the
group total, computed with a window over at most nine rows per group, so a
hot key only ever costs a partially aggregated count. All functions take the
feature table (or a result derived from it) and return a DataFrame.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchwise.functions.pitch import leading_team, pitching_lead
from pitchwise.functions.vocab import MIN_PITCHES, TYPES

ARSENAL_MIN_PERCENT = 1
COHORT_SIZE = 3
SAMPLE_SEED = 125


def type_counts(features: DataFrame, keys: list[str]) -> DataFrame:
    """Pitches per (keys, pitch_type) with the group total beside them."""
    counts = features.groupBy(*keys, "pitch_type").agg(F.count(F.lit(1)).alias("pitches"))
    total = F.sum("pitches").over(Window.partitionBy(*keys))
    return counts.withColumn("_total", total)


def share(features: DataFrame, keys: list[str], scale: float = 100.0,
          name: str = "percent") -> DataFrame:
    """Share of each pitch type within each group of ``keys``.

    One row per (keys, pitch_type) that occurs; ``scale`` 100 gives a
    percent, 1 a fraction.
    """
    counts = type_counts(features, keys)
    value = F.col("pitches") * F.lit(float(scale)) / F.col("_total")
    return counts.select(*keys, "pitch_type", "pitches", value.alias(name))


def overall_mix(features: DataFrame) -> DataFrame:
    """Percent of each type per season, with a 0-based frequency rank."""
    mix = share(features, ["season"])
    w = Window.partitionBy("season").orderBy(F.col("pitches").desc(), F.col("pitch_type"))
    return mix.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def season_mix_trend(features: DataFrame) -> DataFrame:
    """Per-season type shares and the change from the previous season with rows."""
    mix = share(features, ["season"])
    seasons = mix.select("season").distinct()
    prev = seasons.withColumn(
        "prev_season", F.lag("season").over(Window.orderBy("season")))
    earlier = mix.select(F.col("season").alias("prev_season"), "pitch_type",
                         F.col("percent").alias("prev_percent"))
    return (mix.join(F.broadcast(prev), "season", "left")
            .join(earlier, ["prev_season", "pitch_type"], "left")
            .select("season", "pitch_type", "pitches", "percent",
                    (F.col("percent") - F.col("prev_percent")).alias("change")))


def pitcher_volume(features: DataFrame, key: str = "pitcher_name") -> DataFrame:
    """Pitches per pitcher and season, busiest first."""
    return (features.groupBy("season", key).agg(F.count(F.lit(1)).alias("pitches"))
            .orderBy("season", F.col("pitches").desc(), key))


def mix_by_pitcher(features: DataFrame, key: str = "pitcher_name") -> DataFrame:
    return share(features, ["season", key])


def qualified_pitcher_mix(features: DataFrame, min_pitches: int = MIN_PITCHES,
                          key: str = "pitcher_name") -> DataFrame:
    """Type percents of pitchers with at least ``min_pitches`` in the season."""
    counts = type_counts(features, ["season", key])
    return (counts.filter(F.col("_total") >= min_pitches)
            .select("season", key, "pitch_type", "pitches",
                    (F.col("pitches") * 100.0 / F.col("_total")).alias("percent")))


def mix_by_count(features: DataFrame) -> DataFrame:
    """Type percents per ball-strike count, ordered by season, balls, strikes."""
    mix = share(features, ["season", "count"])
    balls = F.substring("count", 2, 1).cast("int")
    strikes = F.substring("count", 4, 1).cast("int")
    return (mix.select("season", "count", balls.alias("balls"), strikes.alias("strikes"),
                       "pitch_type", "pitches", "percent")
            .orderBy("season", "balls", "strikes", "pitch_type"))


def with_leading_team(features: DataFrame) -> DataFrame:
    lead = pitching_lead(F.col("top"), F.col("home_score"), F.col("away_score"))
    return (features.withColumn("pitching_lead", lead)
            .withColumn("leading_team", leading_team(F.col("pitching_lead"))))


def mix_by_lead(features: DataFrame) -> DataFrame:
    return share(with_leading_team(features), ["season", "leading_team"])


def count_transition_mix(features: DataFrame) -> DataFrame:
    """Type percents given the previous pitch's type in the at-bat and the count.

    ``previous_type`` is the first type lag, ``none`` on an at-bat's first
    pitch; the share is taken within each (season, previous_type, count).
    """
    prior = features.withColumnRenamed("pitch_type_lag_1", "previous_type")
    return share(prior, ["season", "previous_type", "count"])


FATIGUE_BAND = 25


def pitcher_fatigue_mix(features: DataFrame, band: int = FATIGUE_BAND) -> DataFrame:
    """Type percents by how many pitches the pitcher had thrown in the game.

    Band ``band_start`` holds pitches with ``band_start`` to
    ``band_start + band - 1`` earlier pitches in the game, so the first band
    is a pitcher's first ``band`` pitches.
    """
    start = (F.floor(F.col("pitch_count") / F.lit(band)) * F.lit(band)).cast("int")
    banded = features.withColumn("band_start", start)
    mix = share(banded, ["season", "band_start"])
    return mix.select("season", "band_start",
                      (F.col("band_start") + F.lit(band - 1)).alias("band_end"),
                      "pitch_type", "pitches", "percent")


def _pivot_types(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One column per pitch type (fixed order), gaps filled with 0."""
    return (df.groupBy(*keys).pivot("pitch_type", list(TYPES)).agg(F.first(value))
            .na.fill(0.0, list(TYPES))
            .select(*keys, *[F.col(t).cast("double").alias(t) for t in TYPES]))


def pitcher_mix_pivot(features: DataFrame, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Pitcher-by-type percent matrix of qualified pitchers."""
    return _pivot_types(qualified_pitcher_mix(features, min_pitches),
                        ["season", "pitcher_name"], "percent")


def count_mix_pivot(features: DataFrame) -> DataFrame:
    """Count-by-type percent matrix with the season's largest cell."""
    pivot = _pivot_types(share(features, ["season", "count"]), ["season", "count"], "percent")
    row_max = F.greatest(*[F.col(t) for t in TYPES])
    return pivot.withColumn("season_max", F.max(row_max).over(Window.partitionBy("season")))


def _unpivot_types(pivot: DataFrame, keys: list[str]) -> DataFrame:
    return pivot.unpivot(keys, list(TYPES), "pitch_type", "value")


def exact_quantiles(values: DataFrame, keys: list[str], column: str,
                    shares: dict[str, float], cells: int = 1024) -> DataFrame:
    """Linearly interpolated quantiles of ``column`` per group, one column per entry of ``shares``.

    Equal values are counted first. The range of each group is cut into ``cells``
    equal parts, whose sizes tell in which of them a wanted rank lies; only the
    values of those parts are ordered, so no task or buffer holds a whole group.
    ``keys`` must not be null; null values are left out, and a group without
    values has no row.
    """
    counted = values.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    ranges = counted.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                        F.sum("_n").alias("_all"))
    part = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * (cells - 1))).cast("int")
    placed = counted.join(ranges, keys).withColumn("_cell", part)
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy(*keys, "_cell", "_all").agg(F.sum("_n").alias("_size"))
             .withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))))
    last = F.col("_all") - 1
    ranks = {(name, end): rule(last * F.lit(float(share))) for name, share in shares.items()
             for end, rule in (("low", F.floor), ("high", F.ceil))}

    def holds(start: Column, size: Column) -> list[Column]:
        return [(rank >= start) & (rank < start + size) for rank in ranks.values()]

    wanted = sizes.where(reduce(or_, holds(F.col("_start"), F.col("_size")))).drop("_all", "_size")
    inside = (Window.partitionBy(*keys, "_cell").orderBy("_v")
              .rowsBetween(Window.unboundedPreceding, -1))
    ordered = placed.join(wanted, [*keys, "_cell"]).withColumn(
        "_first", F.col("_start") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    found = ordered.groupBy(*keys, "_all").agg(*[
        F.max(F.when(hit, F.col("_v"))).alias(f"_{name}_{end}")
        for (name, end), hit in zip(ranks, holds(F.col("_first"), F.col("_n")))])

    def between(name: str) -> Column:
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        at = last * F.lit(float(shares[name]))
        return F.when(low == high, low).otherwise(
            (F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    return found.select(*keys, *[between(name).alias(name) for name in shares])


def mix_histogram(features: DataFrame, min_pitches: int = MIN_PITCHES,
                  bins: int | None = None) -> DataFrame:
    """Histogram of qualified pitchers' percents per (season, type).

    Bin count: the narrower of the Sturges and Freedman-Diaconis widths
    (Sturges alone when the IQR is 0), or ``bins`` when given. Bins are
    closed on the left and the last also on the right; empty bins appear
    with 0. A constant column gives one bin.
    """
    values = _unpivot_types(pitcher_mix_pivot(features, min_pitches),
                            ["season", "pitcher_name"])
    stats = values.groupBy("season", "pitch_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.join(exact_quantiles(values, ["season", "pitch_type"], "value",
                                       {"_q25": 0.25, "_q75": 0.75}), ["season", "pitch_type"])
    span = F.col("hi") - F.col("lo")
    iqr = F.col("_q75") - F.col("_q25")
    sturges = span / (F.log2(F.col("n")) + 1)
    fd = 2 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    auto_bins = F.when(span == 0, F.lit(1)).otherwise(F.ceil(span / width)).cast("int")
    n_bins = F.when(span == 0, F.lit(1)).otherwise(F.lit(bins)) if bins else auto_bins
    stats = stats.withColumn("b", n_bins).drop("_q25", "_q75")

    def edge(k: Column) -> Column:
        return F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
            F.col("lo") + (F.col("hi") - F.col("lo")) * k / F.col("b"))

    grid = stats.select(
        "season", "pitch_type", "lo", "hi", "b",
        F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("bin"))
    grid = grid.select("season", "pitch_type", F.col("bin").cast("int").alias("bin"),
                       edge(F.col("bin")).alias("bin_low"),
                       edge(F.col("bin") + 1).alias("bin_high"))
    placed = values.join(F.broadcast(stats), ["season", "pitch_type"])
    raw = F.floor((F.col("value") - F.col("lo")) * F.col("b") / (F.col("hi") - F.col("lo")))
    first = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.col("b") - 1))
    placed = placed.withColumn("bin", first.cast("int"))
    counts = placed.groupBy("season", "pitch_type", "bin").agg(
        F.count(F.lit(1)).alias("pitchers"))
    return (grid.join(counts, ["season", "pitch_type", "bin"], "left")
            .select("season", "pitch_type", "bin", "bin_low", "bin_high",
                    F.coalesce("pitchers", F.lit(0)).cast("bigint").alias("pitchers")))


def approx_share_quantiles(features: DataFrame, min_pitches: int = MIN_PITCHES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of qualified pitchers' percents per (season, type).

    One aggregation pass with a mergeable quantile sketch; each quartile is
    one of the input values, within about n / ``accuracy`` ranks of exact.
    """
    values = _unpivot_types(pitcher_mix_pivot(features, min_pitches),
                            ["season", "pitcher_name"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (values.groupBy("season", "pitch_type")
            .agg(F.count(F.lit(1)).alias("pitchers"), q.alias("_q"))
            .select("season", "pitch_type", "pitchers",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def single_pitcher_mix(features: DataFrame, pitcher: str | DataFrame) -> DataFrame:
    """Counts and fractions per type for one pitcher name, per season.

    ``pitcher`` is a name, or a one-column DataFrame of names to keep.
    """
    if isinstance(pitcher, DataFrame):
        rows = features.join(F.broadcast(pitcher.select("pitcher_name").distinct()),
                             "pitcher_name", "left_semi")
    else:
        rows = features.filter(F.col("pitcher_name") == F.lit(pitcher))
    return share(rows, ["season"], scale=1.0, name="fraction")


def _arsenal_flags(features: DataFrame, min_percent: float = ARSENAL_MIN_PERCENT) -> DataFrame:
    """(season, pitcher_name, pitch_type) rows of types in the pitcher's arsenal.

    A type is in when it is at least ``min_percent`` of the pitcher's
    pitches; the test is done in integers so exactly 1% is in.
    """
    counts = type_counts(features, ["season", "pitcher_name"])
    return counts.filter(F.col("pitches") * 100 >= F.col("_total") * F.lit(min_percent))


def arsenal_sizes(features: DataFrame) -> DataFrame:
    return (_arsenal_flags(features).groupBy("season", "pitcher_name")
            .agg(F.count(F.lit(1)).cast("int").alias("arsenal_size"),
                 F.first("_total").alias("pitches")))


def arsenal_size_distribution(features: DataFrame) -> DataFrame:
    return (arsenal_sizes(features).groupBy("season", "arsenal_size")
            .agg(F.count(F.lit(1)).alias("pitchers")))


def arsenal_cohort(features: DataFrame, k: int = COHORT_SIZE) -> DataFrame:
    """Pitchers whose arsenal has exactly ``k`` types, with their volume."""
    return (arsenal_sizes(features).filter(F.col("arsenal_size") == k)
            .select("season", "pitcher_name", "pitches"))


def _cohort_arsenals(features: DataFrame, k: int) -> DataFrame:
    """Arsenal rows of the k-type cohort; a missing name is a pitcher like any other."""
    size = F.count(F.lit(1)).over(Window.partitionBy("season", "pitcher_name"))
    return _arsenal_flags(features).withColumn("_size", size).filter(F.col("_size") == k).drop("_size")


def _of_pitchers(mix: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the chosen (season, pitcher_name) pairs; NULL names match each other."""
    same = ((F.col("m.season") == F.col("c.season"))
            & F.col("m.pitcher_name").eqNullSafe(F.col("c.pitcher_name")))
    extra = [F.col(f"c.{c}") for c in chosen.columns if c not in ("season", "pitcher_name")]
    return mix.alias("m").join(chosen.alias("c"), same).select("m.*", *extra)


def _cohort_size(features: DataFrame, k: int) -> DataFrame:
    return (arsenal_cohort(features, k).groupBy("season")
            .agg(F.count(F.lit(1)).alias("cohort")))


def arsenal_type_prevalence(features: DataFrame, k: int = COHORT_SIZE) -> DataFrame:
    """Share of the k-type cohort with each type in its arsenal (2 decimals, half-even)."""
    have = (_cohort_arsenals(features, k).groupBy("season", "pitch_type")
            .agg(F.count(F.lit(1)).alias("have")))
    return (have.join(_cohort_size(features, k), "season")
            .select("season", "pitch_type",
                    F.bround(F.col("have") / F.col("cohort"), 2).alias("prevalence")))


def arsenal_combinations(features: DataFrame, k: int = COHORT_SIZE, top: int = 10) -> DataFrame:
    """The ``top`` most common type combinations among cohort arsenals, per season."""
    combos = (_cohort_arsenals(features, k).groupBy("season", "pitcher_name")
              .agg(F.array_join(F.sort_array(F.collect_list("pitch_type")), " / ")
                   .alias("combination")))
    counts = combos.groupBy("season", "combination").agg(F.count(F.lit(1)).alias("pitchers"))
    ranked = (counts.join(_cohort_size(features, k), "season")
              .withColumn("fraction", F.col("pitchers") / F.col("cohort")))
    w = Window.partitionBy("season").orderBy(F.col("fraction").desc(), F.col("combination"))
    return (ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
            .select("season", "combination", "pitchers", "fraction"))


def _volume_ranked(features: DataFrame) -> DataFrame:
    volume = features.groupBy("season", "pitcher_name").agg(F.count(F.lit(1)).alias("pitches"))
    w = Window.partitionBy("season").orderBy(F.col("pitches").desc(), F.col("pitcher_name"))
    return volume.withColumn("rank_in_season", F.row_number().over(w).cast("int"))


def top_pitcher_mix(features: DataFrame, top: int = 10,
                    min_pitches: int = MIN_PITCHES) -> DataFrame:
    """Qualified mixes of the ``top`` busiest pitchers of each season."""
    busiest = (_volume_ranked(features).filter(F.col("rank_in_season") <= top)
               .select("season", "pitcher_name", "rank_in_season"))
    mix = qualified_pitcher_mix(features, min_pitches)
    return (_of_pitchers(mix, busiest)
            .select("season", "pitcher_name", "rank_in_season", "pitch_type",
                    "pitches", "percent"))


def nth_busiest_pitcher(features: DataFrame, n: int = 2) -> DataFrame:
    """The pitcher at volume rank ``n`` (1-based) in each season."""
    return (_volume_ranked(features).filter(F.col("rank_in_season") == n)
            .select("season", "pitcher_name", "pitches"))


def busiest_overall(features: DataFrame, n: int = 2) -> DataFrame:
    """The pitcher name at volume rank ``n`` over all rows (ties by name)."""
    volume = features.groupBy("pitcher_name").agg(F.count(F.lit(1)).alias("pitches"))
    top = volume.orderBy(F.col("pitches").desc(), F.col("pitcher_name")).limit(n)
    ranked = top.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("pitches").desc(), F.col("pitcher_name"))))
    return ranked.filter(F.col("_r") == n).select("pitcher_name")


def _seeded_key(seed: int, *cols: str) -> Column:
    """Deterministic pseudo-random order that depends only on the seed and values."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_cohort_pitcher(features: DataFrame, k: int = COHORT_SIZE,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """One seeded draw from each season's k-type cohort, with their whole mix.

    The draw is the member with the smallest seeded hash of its name, so it
    is the same under any partitioning or row order.
    """
    cohort = arsenal_cohort(features, k).withColumn(
        "_h", _seeded_key(seed, "season", "pitcher_name"))
    chosen = (cohort.groupBy("season")
              .agg(F.min(F.struct("_h", "pitcher_name")).alias("_first"))
              .select("season", "_first.pitcher_name"))
    mix = share(features, ["season", "pitcher_name"], scale=1.0, name="fraction")
    return _of_pitchers(mix, chosen).select(
        "season", "pitcher_name", "pitch_type", "pitches", "fraction")


def table_preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` pitches in game order (a top-k, not a full sort)."""
    cols = ["season", "game_date", "game_id", "at_bat_index", "event_idx",
            "pitcher_name", "count", "pitch_type"]
    return (features.select(*cols)
            .orderBy("season", "game_date", "game_id", "at_bat_index", "event_idx")
            .limit(n))
