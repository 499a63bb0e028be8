"""Column expressions for single pitches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchwise.functions.vocab import RAW_TYPE_TO_CLASS


def pitch_class_sql(raw: str) -> str:
    """SQL CASE mapping raw type text to one of the nine classes.

    Exact, case- and space-sensitive match; NULL and unknown text give
    ``other``. Usable inside higher-order function lambdas.
    """
    whens = " ".join(
        f"WHEN {raw} = '{text}' THEN '{cls}'" for text, cls in RAW_TYPE_TO_CLASS.items())
    return f"(CASE {whens} ELSE 'other' END)"


def pitch_class(raw: Column) -> Column:
    expr = F.lit("other")
    for text, cls in reversed(list(RAW_TYPE_TO_CLASS.items())):
        expr = F.when(raw == F.lit(text), F.lit(cls)).otherwise(expr)
    return expr


def count_label(balls: Column, strikes: Column) -> Column:
    """``(balls,strikes)`` with no space."""
    return F.format_string("(%d,%d)", balls, strikes)


def pitching_lead(top: Column, home: Column, away: Column) -> Column:
    """Score margin from the pitching team's side (home pitches in the top half)."""
    return F.when(top, home - away).otherwise(away - home)


def leading_team(lead: Column) -> Column:
    return (F.when(lead == 0, F.lit("Tied"))
            .when(lead < 0, F.lit("Batting Team"))
            .when(lead > 0, F.lit("Pitching Team")))
