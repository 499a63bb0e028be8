"""Pitch-mix reports over the feature table, as ``(spark, data_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwise.operators import analytics as A
from pitchwise.operators.profiles import pitcher_profiles
from pitchwise.plans.season import season_features


def overall_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each pitch type per season, with its frequency rank."""
    return A.overall_mix(season_features(spark, data_dir))


def season_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type shares per season and their change from the previous season."""
    return A.season_mix_trend(season_features(spark, data_dir))


def pitcher_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches per pitcher name and season, busiest first."""
    return A.pitcher_volume(season_features(spark, data_dir))


def mix_by_pitcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each pitcher's pitches by type, per season."""
    return A.mix_by_pitcher(season_features(spark, data_dir))


def mix_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of pitch types in each ball-strike count, per season."""
    return A.mix_by_count(season_features(spark, data_dir))


def mix_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of pitch types by whether the pitching team leads, trails or is tied."""
    return A.mix_by_lead(season_features(spark, data_dir))


def count_transition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each next pitch type given the previous type and the count."""
    return A.count_transition_mix(season_features(spark, data_dir))


def pitcher_fatigue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of pitch types by the pitcher's game pitch count, in bands of 25."""
    return A.pitcher_fatigue_mix(season_features(spark, data_dir))


def qualified_pitcher_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type percents of pitchers with at least 100 pitches in the season."""
    return A.qualified_pitcher_mix(season_features(spark, data_dir))


def pitcher_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitcher-by-type percent matrix of qualified pitchers."""
    return A.pitcher_mix_pivot(season_features(spark, data_dir))


def count_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-by-type percent matrix with the largest cell of each season."""
    return A.count_mix_pivot(season_features(spark, data_dir))


def mix_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of qualified pitchers' percent of each type, per season."""
    return A.mix_histogram(season_features(spark, data_dir))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of qualified pitchers' percent of each type."""
    return A.approx_share_quantiles(season_features(spark, data_dir))


def single_pitcher_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of one pitcher per season: by default the second busiest name overall."""
    features = season_features(spark, data_dir)
    return A.single_pitcher_mix(features, A.busiest_overall(features, 2))


def arsenal_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pitchers use 1, 2, 3... types (a type counts from 1% of pitches)."""
    return A.arsenal_size_distribution(season_features(spark, data_dir))


def arsenal_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitchers whose arsenal has exactly three types."""
    return A.arsenal_cohort(season_features(spark, data_dir))


def arsenal_type_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the three-type cohort using each type."""
    return A.arsenal_type_prevalence(season_features(spark, data_dir))


def arsenal_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most common three-type combinations per season."""
    return A.arsenal_combinations(season_features(spark, data_dir))


def top_pitcher_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes of the ten busiest qualified pitchers per season."""
    return A.top_pitcher_mix(season_features(spark, data_dir))


def nth_busiest_pitcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second busiest pitcher of each season."""
    return A.nth_busiest_pitcher(season_features(spark, data_dir))


def sample_cohort_pitcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seeded draw from each season's three-type cohort, with the whole mix."""
    return A.sample_cohort_pitcher(season_features(spark, data_dir))


def pitcher_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted names of the pitchers that can be scored, per season."""
    profiles = pitcher_profiles(season_features(spark, data_dir))
    return profiles.select("season", "pitcher_name").orderBy("season", "pitcher_name")


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five pitches of the feature table in game order."""
    return A.table_preview(season_features(spark, data_dir))
