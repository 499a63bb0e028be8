"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np

VIEWS = ("season_calendar", "game_schedule", "game_feeds", "scenarios", "model_weights")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in VIEWS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 7) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, digits: int = 7) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(x, digits) for x in r) for r in rel.fetchall()),
                               key=repr)


def assert_same(df, con, sql: str, digits: int = 7) -> None:
    cols, expected = rows_of_sql(con, sql, digits)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df, digits)
    if got == expected:
        return
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set][:3]
    extra = [r for r in got if r not in expected_set][:3]
    raise AssertionError(f"{len(got)} rows, {len(expected)} expected; "
                         f"missing {missing} extra {extra}")
