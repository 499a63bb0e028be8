"""Player names that mean the same despite case, accents and spacing."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchwise.operators.scenarios import BROADCAST_PROFILE_ROWS, distinct_requests, sized_for_join

# Characters with the Unicode property White_Space.
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str | None) -> str | None:
    """The name without accents and capitals and with single spaces.

    Letters that have no accent to take off, such as 'ł', stay as they are.
    """
    if name is None:
        return None
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return SPACE.sub(" ", letters.lower()).strip(" ")


def plain_names(names: Column) -> Column:
    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        known = {name: plain_name(name) for name in values.unique()}
        return values.map(known, na_action="ignore")

    return plain(names)


def resolve_pitchers(requests: DataFrame, profiles: DataFrame,
                     max_broadcast_rows: int = BROADCAST_PROFILE_ROWS) -> DataFrame:
    """The pitcher each request means: all ``candidates`` and, if there is only one, ``pitcher_id``.

    ``profiles`` has one row per season and pitcher. A missing name matches nobody.
    """
    known = (profiles.where("pitcher_name IS NOT NULL")
             .groupBy("season", plain_names(F.col("pitcher_name")).alias("_plain"))
             .agg(F.sort_array(F.collect_set("pitcher_id")).alias("candidates")))
    asked = distinct_requests(requests).select("scenario_id", "season", plain_names(F.col("pitcher_name")).alias("_plain"))
    found = asked.join(sized_for_join(known, max_broadcast_rows), ["season", "_plain"], "left")
    candidates = F.coalesce("candidates", F.array().cast("array<bigint>"))
    return found.select("scenario_id", candidates.alias("candidates"),
                        F.when(F.size(candidates) == 1, candidates[0]).alias("pitcher_id"))
