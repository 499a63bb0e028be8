"""Jobs about pitchers and batters over a whole folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwise.operators import archetypes
from pitchwise.operators.batters import RECORD_COLUMNS, batter_type_records
from pitchwise.operators.names import resolve_pitchers
from pitchwise.operators.profiles import pitcher_profiles_by_id
from pitchwise.plans.season import season_at_bats, season_features
from pitchwise.session import scratch_path
from pitchwise.sources.store import SeasonStore
from pitchwise.sources.tables import Tables


def stored_profiles_by_id(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Profiles keyed by pitcher id of all seasons, written by season to ``path`` and read back."""
    store = SeasonStore(spark, path or scratch_path(spark, "profiles-by-id"))
    profiles = pitcher_profiles_by_id(season_features(spark, data_dir))
    store.write(profiles)
    return store.read().select(*profiles.columns) if store.seasons() else profiles.limit(0)


def pitcher_archetypes(spark: SparkSession, data_dir: str, k: int = 8, centres: str | None = None) -> DataFrame:
    """All pitcher-seasons in ``k`` typical arsenals; writes the arsenals' mean rates to ``centres``."""
    grouped, members = archetypes.pitcher_archetypes(spark, stored_profiles_by_id(spark, data_dir), k)
    members.coalesce(1).write.mode("overwrite").parquet(centres or scratch_path(spark, "archetype-centres"))
    return grouped


def batter_type_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every pitch with the batter's record so far against each pitch type.

    Stored by season at ``path``; joins to the feature table by game, at-bat and event.
    """
    store = SeasonStore(spark, path or scratch_path(spark, "batter-features"))
    records = batter_type_records(season_at_bats(spark, data_dir))
    store.write(records)
    stored = store.read() if store.seasons() else records.limit(0)
    return stored.select(*RECORD_COLUMNS[1:])


def resolve_request_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pitcher each what-if request means, whatever the case, accents and spacing of the name."""
    return resolve_pitchers(Tables(spark, data_dir).scenarios, stored_profiles_by_id(spark, data_dir))
