"""Independent SQL statements (DuckDB dialect) of what the jobs compute.

They take the flat route on purpose: UNNEST the feed and use ordinary SQL
windows over whole tables, so they share no logic with the array-based,
partition-aware Spark code they are compared with in the tests. Each
statement reads the input tables as views named after them
(``season_calendar``, ``game_schedule``, ``game_feeds``, ``scenarios``,
``model_weights``) and is a single query.
"""

from pitchwise.functions.vocab import LAG_LEVELS, RAW_TYPE_TO_CLASS, TYPES

_CLASS_CASE = "CASE " + " ".join(
    f"WHEN raw_pitch_type = '{raw}' THEN '{cls}'" for raw, cls in RAW_TYPE_TO_CLASS.items()
) + " ELSE 'other' END"


def _flag(cond: str) -> str:
    return f"COALESCE(({cond}), false)"


_ANY_PLAY = "COALESCE(len(list_filter(allPlays, lambda p: {cond})), 0) > 0"

# Season dates and finished regular-season games.
SEASON_DATES_SQL = """
SELECT season,
       TRY_CAST(seasons[1].regularSeasonStartDate AS DATE) AS start_date,
       TRY_CAST(seasons[1].regularSeasonEndDate AS DATE) AS end_date
FROM season_calendar
"""

_GAMES_CTE = f"""
dates AS ({SEASON_DATES_SQL}),
games AS (
  SELECT d.season, s.game_id, MIN(s.game_date) AS game_date
  FROM game_schedule s
  JOIN dates d ON s.game_date >= d.start_date AND s.game_date <= d.end_date
  WHERE s.status = 'Final'
    AND (s.home_name IS NULL
         OR s.home_name NOT IN ('American League All-Stars', 'National League All-Stars'))
  GROUP BY d.season, s.game_id
)"""

SEASON_GAMES_SQL = f"WITH {_GAMES_CTE} SELECT season, game_id, game_date FROM games"

_INVALID_CASE = f"""
CASE
  WHEN allPlays IS NULL THEN 'allPlays is null'
  WHEN {_ANY_PLAY.format(cond="p IS NULL")} THEN 'null play element'
  WHEN {_ANY_PLAY.format(cond="p.atBatIndex IS NULL")} THEN 'play without atBatIndex'
  WHEN {_ANY_PLAY.format(cond="p.about IS NULL OR p.about.inning IS NULL OR p.about.isTopInning IS NULL")}
    THEN 'play without inning or half'
  WHEN {_ANY_PLAY.format(cond="p.result IS NULL OR p.result.homeScore IS NULL OR p.result.awayScore IS NULL")}
    THEN 'play without score'
  WHEN {_ANY_PLAY.format(cond="p.matchup IS NULL OR p.matchup.pitcher IS NULL OR p.matchup.pitcher.id IS NULL")}
    THEN 'play without pitcher'
  WHEN {_ANY_PLAY.format(cond="p.matchup IS NULL OR p.matchup.batter IS NULL OR p.matchup.batter.id IS NULL")}
    THEN 'play without batter'
  WHEN {_ANY_PLAY.format(cond="p.playEvents IS NULL")} THEN 'play without playEvents'
  WHEN {_ANY_PLAY.format(cond="COALESCE(len(list_filter(p.playEvents, lambda e: e IS NULL OR e.isPitch IS NULL)), 0) > 0")}
    THEN 'event without isPitch'
  WHEN {_ANY_PLAY.format(cond="COALESCE(len(list_filter(p.playEvents, lambda e: e.isPitch AND (e['count'] IS NULL OR e['count'].balls IS NULL OR e['count'].strikes IS NULL))), 0) > 0")}
    THEN 'pitch without count'
END"""

INVALID_FEED_DOCUMENTS_SQL = f"""
SELECT game_id, fetched_at, ANY_VALUE(problem) AS problem
FROM (SELECT game_id, fetched_at, {_INVALID_CASE} AS problem FROM game_feeds)
WHERE problem IS NOT NULL
GROUP BY game_id, fetched_at
"""

_AT_BAT_SELECT = """
  SELECT game_id, at_bat_index, inning, top,
         home_score_after - CASE WHEN NOT top THEN runs ELSE 0 END AS home_score,
         away_score_after - CASE WHEN top THEN runs ELSE 0 END AS away_score,
         outs, pitcher_id, pitcher_name, pitcher_lefty, batter_id, batter_name, batter_lefty,
         runner_1, runner_2, runner_3{extra}
  FROM (
    SELECT {carry}game_id, p.atBatIndex AS at_bat_index, p.about.inning AS inning,
           p.about.isTopInning AS top,
           p.result.homeScore AS home_score_after, p.result.awayScore AS away_score_after,
           COALESCE(len(list_filter(p.runners, lambda r: r.movement['end'] = 'score')), 0) AS runs,
           p.playEvents[1]['count'].outs AS outs,
           p.matchup.pitcher.id AS pitcher_id, p.matchup.pitcher.fullName AS pitcher_name,
           COALESCE(p.matchup.pitchHand.code = 'L', false) AS pitcher_lefty,
           p.matchup.batter.id AS batter_id, p.matchup.batter.fullName AS batter_name,
           COALESCE(p.matchup.batSide.code = 'L', false) AS batter_lefty,
           COALESCE(len(list_filter(p.runners, lambda r: r.movement.originBase = '1B')), 0) > 0 AS runner_1,
           COALESCE(len(list_filter(p.runners, lambda r: r.movement.originBase = '2B')), 0) > 0 AS runner_2,
           COALESCE(len(list_filter(p.runners, lambda r: r.movement.originBase = '3B')), 0) > 0 AS runner_3,
           p.playEvents AS play_events,
           ROW_NUMBER() OVER (PARTITION BY game_id, p.atBatIndex ORDER BY pos DESC) AS rn
    FROM (SELECT {carry}game_id, UNNEST(allPlays) AS p,
                 generate_subscripts(allPlays, 1) - 1 AS pos
          FROM latest)
  ) WHERE rn = 1
"""

_LATEST_ALL_CTE = f"""
latest AS (
  SELECT game_id, allPlays FROM (
    SELECT game_id, allPlays,
           ROW_NUMBER() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) AS rn
    FROM game_feeds WHERE ({_INVALID_CASE}) IS NULL)
  WHERE rn = 1
)"""

AT_BAT_ROWS_SQL = f"WITH {_LATEST_ALL_CTE} " + _AT_BAT_SELECT.format(carry="", extra="")

_FEATURES_CTE = f"""
{_GAMES_CTE},
latest AS (
  SELECT season, game_date, game_id, allPlays FROM (
    SELECT g.season, g.game_date, f.game_id, f.allPlays,
           ROW_NUMBER() OVER (PARTITION BY f.game_id ORDER BY f.fetched_at DESC, g.season) AS rn
    FROM game_feeds f JOIN games g ON f.game_id = g.game_id
    WHERE ({_INVALID_CASE}) IS NULL)
  WHERE rn = 1
),
ab AS ({_AT_BAT_SELECT.format(carry="season, game_date, ", extra=", season, game_date, play_events")}),
ev AS (
  SELECT * EXCLUDE (e), e.isPitch AS is_pitch,
         e['count'].balls AS balls_after, e['count'].strikes AS strikes_after,
         CASE WHEN e.details.description = 'Automatic Ball' THEN 'Automatic Ball'
              ELSE e.details.type.description END AS raw_pitch_type,
         COALESCE(e.details.description IN ('Swinging Strike', 'Swinging Strike (Blocked)'), false) AS missed
  FROM (SELECT * EXCLUDE (play_events), UNNEST(play_events) AS e,
               CAST(generate_subscripts(play_events, 1) - 1 AS INTEGER) AS event_idx
        FROM ab)
),
raw_pitches AS (
  SELECT * FROM (
    SELECT * EXCLUDE (is_pitch, balls_after, strikes_after),
           CAST(COALESCE(LAG(balls_after) OVER w, 0) AS INTEGER) AS balls,
           CAST(COALESCE(LAG(strikes_after) OVER w, 0) AS INTEGER) AS strikes
    FROM ev WHERE is_pitch
    WINDOW w AS (PARTITION BY game_id, at_bat_index ORDER BY event_idx))
  WHERE balls <= 3 AND strikes <= 2
),
labelled AS (
  SELECT *, {_CLASS_CASE} AS pitch_type,
         '(' || CAST(balls AS VARCHAR) || ',' || CAST(strikes AS VARCHAR) || ')' AS "count"
  FROM raw_pitches
),
features AS (
  SELECT season, game_date, game_id, at_bat_index, event_idx, inning, top, home_score,
         away_score, outs, pitcher_id, pitcher_name, pitcher_lefty, batter_id, batter_name,
         batter_lefty, runner_1, runner_2, runner_3, balls, strikes, raw_pitch_type,
         pitch_type, "count",
         COALESCE(LAG(pitch_type, 1) OVER w_ab, 'none') AS pitch_type_lag_1,
         COALESCE(LAG(pitch_type, 2) OVER w_ab, 'none') AS pitch_type_lag_2,
         COALESCE(balls > LAG(balls, 1) OVER w_ab, false) AS lag_1_ball,
         COALESCE(strikes > LAG(strikes, 1) OVER w_ab, false) AS lag_1_strike,
         COALESCE(balls > LAG(balls, 2) OVER w_ab, false) AS lag_2_ball,
         COALESCE(strikes > LAG(strikes, 2) OVER w_ab, false) AS lag_2_strike,
         COALESCE(balls > LAG(balls, 3) OVER w_ab, false) AS lag_3_ball,
         COALESCE(strikes > LAG(strikes, 3) OVER w_ab, false) AS lag_3_strike,
         ROW_NUMBER() OVER w_game - 1 AS pitch_count,
         ROW_NUMBER() OVER w_inning - 1 AS inning_pitch_count,
         ROW_NUMBER() OVER w_ab - 1 AS ab_pitch_count,
         {", ".join(f"CAST(COALESCE(SUM(CASE WHEN pitch_type = '{t}' THEN 1 ELSE 0 END) OVER w_ab_before, 0) AS BIGINT) AS ab_{t}_count" for t in TYPES)},
         ROW_NUMBER() OVER w_season AS nth_season_pitch,
         {", ".join(f"CASE WHEN ROW_NUMBER() OVER w_season >= 100 THEN CAST(SUM(CASE WHEN pitch_type = '{t}' THEN 1 ELSE 0 END) OVER w_season_run AS DOUBLE) / ROW_NUMBER() OVER w_season END AS {t}_rate" for t in TYPES)}
  FROM labelled
  WINDOW w_ab AS (PARTITION BY game_id, at_bat_index ORDER BY event_idx),
         w_ab_before AS (PARTITION BY game_id, at_bat_index ORDER BY event_idx
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         w_game AS (PARTITION BY game_id, pitcher_id ORDER BY at_bat_index, event_idx),
         w_inning AS (PARTITION BY game_id, inning, pitcher_id ORDER BY at_bat_index, event_idx),
         w_season AS (PARTITION BY season, pitcher_id
                      ORDER BY game_date, game_id, at_bat_index, event_idx),
         w_season_run AS (PARTITION BY season, pitcher_id
                          ORDER BY game_date, game_id, at_bat_index, event_idx
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

FEATURES_WITH = "WITH " + _FEATURES_CTE + "\n"

SEASON_FEATURES_SQL = FEATURES_WITH + "SELECT * FROM features"

PITCH_ROWS_SQL = FEATURES_WITH + """
SELECT season, game_date, game_id, at_bat_index, event_idx, inning, top, home_score,
       away_score, outs, pitcher_id, pitcher_name, pitcher_lefty, batter_id, batter_name,
       batter_lefty, runner_1, runner_2, runner_3, balls, strikes, raw_pitch_type
FROM features"""

PITCH_LABELS_SQL = FEATURES_WITH + """
SELECT game_id, at_bat_index, event_idx, raw_pitch_type, pitch_type, "count" FROM features"""

PITCH_LAGS_SQL = FEATURES_WITH + """
SELECT game_id, at_bat_index, event_idx, pitch_type_lag_1, pitch_type_lag_2,
       lag_1_ball, lag_1_strike, lag_2_ball, lag_2_strike, lag_3_ball, lag_3_strike
FROM features"""

PITCH_COUNTERS_SQL = FEATURES_WITH + f"""
SELECT game_id, at_bat_index, event_idx, pitch_count, inning_pitch_count, ab_pitch_count,
       {", ".join(f"ab_{t}_count" for t in TYPES)}
FROM features"""

PITCH_RATES_SQL = FEATURES_WITH + f"""
SELECT game_id, at_bat_index, event_idx, nth_season_pitch, {", ".join(f"{t}_rate" for t in TYPES)}
FROM features"""

PITCH_RATES_PREVIOUS_ONLY_SQL = FEATURES_WITH + f"""
SELECT game_id, at_bat_index, event_idx, nth_season_pitch,
       {", ".join(f"CASE WHEN nth_season_pitch - 1 >= 100 THEN CAST(COALESCE(SUM(CASE WHEN pitch_type = '{t}' THEN 1 ELSE 0 END) OVER w_prev, 0) AS DOUBLE) / (nth_season_pitch - 1) END AS {t}_rate" for t in TYPES)}
FROM features
WINDOW w_prev AS (PARTITION BY season, pitcher_id
                  ORDER BY game_date, game_id, at_bat_index, event_idx
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PITCH_LAGS_BATTER_BOUNDARY_SQL = FEATURES_WITH + """
SELECT game_id, at_bat_index, event_idx,
       CASE WHEN LAG(batter_id, 1) OVER w = batter_id THEN LAG(pitch_type, 1) OVER w ELSE 'none' END
         AS pitch_type_lag_1,
       CASE WHEN LAG(batter_id, 2) OVER w = batter_id THEN LAG(pitch_type, 2) OVER w ELSE 'none' END
         AS pitch_type_lag_2
FROM features
WINDOW w AS (PARTITION BY game_id ORDER BY at_bat_index, event_idx)"""

PITCHING_LEAD_SQL = FEATURES_WITH + """
SELECT game_id, at_bat_index, event_idx, pitching_lead,
       CASE WHEN pitching_lead = 0 THEN 'Tied' WHEN pitching_lead < 0 THEN 'Batting Team'
            ELSE 'Pitching Team' END AS leading_team
FROM (SELECT *, CASE WHEN top THEN home_score - away_score ELSE away_score - home_score END
               AS pitching_lead FROM features)"""

LAG_LEVELS_SQL_LIST = ", ".join(f"'{v}'" for v in LAG_LEVELS)


# ---------------------------------------------------------------------------
# Pitch-mix reports
# ---------------------------------------------------------------------------

def _share(keys: str, where: str = "", scale: str = "100.0", name: str = "percent") -> str:
    return f"""
SELECT {keys}, pitch_type, pitches, {scale} * pitches / SUM(pitches) OVER (PARTITION BY {keys}) AS {name}
FROM (SELECT {keys}, pitch_type, COUNT(*) AS pitches FROM features {where} GROUP BY {keys}, pitch_type)"""


OVERALL_MIX_SQL = FEATURES_WITH + """
SELECT season, pitch_type, pitches, percent,
       CAST(ROW_NUMBER() OVER (PARTITION BY season ORDER BY pitches DESC, pitch_type) - 1 AS INTEGER) AS rank
FROM (""" + _share("season") + ")"

SEASON_MIX_TREND_SQL = FEATURES_WITH + """
, mix AS (""" + _share("season") + """),
seasons AS (SELECT season, LAG(season) OVER (ORDER BY season) AS prev_season
            FROM (SELECT DISTINCT season FROM mix))
SELECT m.season, m.pitch_type, m.pitches, m.percent, m.percent - p.percent AS change
FROM mix m JOIN seasons s ON m.season = s.season
LEFT JOIN mix p ON p.season = s.prev_season AND p.pitch_type = m.pitch_type"""

PITCHER_VOLUME_SQL = FEATURES_WITH + """
SELECT season, pitcher_name, COUNT(*) AS pitches FROM features GROUP BY season, pitcher_name"""

MIX_BY_PITCHER_SQL = FEATURES_WITH + _share("season, pitcher_name")

MIX_BY_COUNT_SQL = FEATURES_WITH + """
SELECT season, "count", CAST(substr("count", 2, 1) AS INTEGER) AS balls,
       CAST(substr("count", 4, 1) AS INTEGER) AS strikes, pitch_type, pitches, percent
FROM (""" + _share('season, "count"') + ")"

COUNT_TRANSITION_MIX_SQL = FEATURES_WITH + f"""
SELECT season, pitch_type_lag_1 AS previous_type, "count", pitch_type, pitches, percent
FROM ({_share('season, pitch_type_lag_1, "count"')})"""

PITCHER_FATIGUE_MIX_SQL = FEATURES_WITH + """
, banded AS (
  SELECT season, CAST(25 * floor(pitch_count / 25) AS INTEGER) AS band_start, pitch_type
  FROM features)
SELECT season, band_start, band_start + 24 AS band_end, pitch_type, pitches,
       100.0 * pitches / SUM(pitches) OVER (PARTITION BY season, band_start) AS percent
FROM (SELECT season, band_start, pitch_type, COUNT(*) AS pitches
      FROM banded GROUP BY season, band_start, pitch_type)"""

MIX_BY_LEAD_SQL = FEATURES_WITH + """
, led AS (
  SELECT *, CASE WHEN lead = 0 THEN 'Tied' WHEN lead < 0 THEN 'Batting Team' ELSE 'Pitching Team' END
              AS leading_team
  FROM (SELECT *, CASE WHEN top THEN home_score - away_score ELSE away_score - home_score END AS lead
        FROM features))
SELECT season, leading_team, pitch_type, pitches,
       100.0 * pitches / SUM(pitches) OVER (PARTITION BY season, leading_team) AS percent
FROM (SELECT season, leading_team, pitch_type, COUNT(*) AS pitches FROM led
      GROUP BY season, leading_team, pitch_type)"""

_QUALIFIED_CTE = """
, qualified AS (
  SELECT season, pitcher_name, pitch_type, pitches, 100.0 * pitches / total AS percent FROM (
    SELECT *, SUM(pitches) OVER (PARTITION BY season, pitcher_name) AS total
    FROM (SELECT season, pitcher_name, pitch_type, COUNT(*) AS pitches FROM features
          GROUP BY season, pitcher_name, pitch_type))
  WHERE total >= 100)"""

QUALIFIED_PITCHER_MIX_SQL = FEATURES_WITH + _QUALIFIED_CTE + " SELECT * FROM qualified"

_PIVOT_COLS = ", ".join(
    f"COALESCE(MAX(CASE WHEN pitch_type = '{t}' THEN percent END), 0.0) AS {t}" for t in TYPES)

_PIVOT_CTE = _QUALIFIED_CTE + f"""
, pivoted AS (SELECT season, pitcher_name, {_PIVOT_COLS} FROM qualified GROUP BY season, pitcher_name)"""

PITCHER_MIX_PIVOT_SQL = FEATURES_WITH + _PIVOT_CTE + " SELECT * FROM pivoted"

COUNT_MIX_PIVOT_SQL = FEATURES_WITH + f"""
, mix AS ({_share('season, "count"')}),
pivoted AS (SELECT season, "count", {_PIVOT_COLS} FROM mix GROUP BY season, "count")
SELECT *, MAX(GREATEST({", ".join(TYPES)})) OVER (PARTITION BY season) AS season_max FROM pivoted"""

MIX_HISTOGRAM_SQL = FEATURES_WITH + _PIVOT_CTE + f"""
, vals AS (UNPIVOT pivoted ON {", ".join(TYPES)} INTO NAME pitch_type VALUE value),
stats AS (
  SELECT season, pitch_type, COUNT(*) AS n, MIN(value) AS lo, MAX(value) AS hi,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM vals GROUP BY season, pitch_type),
sized AS (
  SELECT *, CASE WHEN hi = lo THEN 1 ELSE CAST(CEIL((hi - lo) / (
              CASE WHEN iqr > 0 THEN LEAST((hi - lo) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3))
                   ELSE (hi - lo) / (log2(n) + 1) END)) AS INTEGER) END AS b
  FROM stats),
grid AS (
  SELECT season, pitch_type, CAST(k AS INTEGER) AS bin,
         CASE WHEN hi = lo THEN lo ELSE lo + (hi - lo) * k / b END AS bin_low,
         CASE WHEN hi = lo THEN lo ELSE lo + (hi - lo) * (k + 1) / b END AS bin_high
  FROM sized, range(0, b) AS r(k)),
placed AS (
  SELECT v.season, v.pitch_type,
         CAST(CASE WHEN s.hi = s.lo THEN 0
                   ELSE LEAST(GREATEST(FLOOR((v.value - s.lo) * s.b / (s.hi - s.lo)), 0), s.b - 1)
              END AS INTEGER) AS bin
  FROM vals v JOIN sized s USING (season, pitch_type))
SELECT g.season, g.pitch_type, g.bin, g.bin_low, g.bin_high, COUNT(p.bin) AS pitchers
FROM grid g LEFT JOIN placed p USING (season, pitch_type, bin)
GROUP BY g.season, g.pitch_type, g.bin, g.bin_low, g.bin_high"""

_VOLUME_RANK_CTE = """
, ranked AS (
  SELECT season, pitcher_name, pitches,
         CAST(ROW_NUMBER() OVER (PARTITION BY season ORDER BY pitches DESC, pitcher_name) AS INTEGER)
           AS rank_in_season
  FROM (SELECT season, pitcher_name, COUNT(*) AS pitches FROM features
        GROUP BY season, pitcher_name))"""

TOP_PITCHER_MIX_SQL = FEATURES_WITH + _QUALIFIED_CTE + _VOLUME_RANK_CTE + """
SELECT q.season, q.pitcher_name, r.rank_in_season, q.pitch_type, q.pitches, q.percent
FROM qualified q JOIN ranked r ON q.season = r.season AND q.pitcher_name IS NOT DISTINCT FROM r.pitcher_name
WHERE r.rank_in_season <= 10"""

NTH_BUSIEST_PITCHER_SQL = FEATURES_WITH + _VOLUME_RANK_CTE + """
SELECT season, pitcher_name, pitches FROM ranked WHERE rank_in_season = 2"""

SINGLE_PITCHER_MIX_SQL = FEATURES_WITH + """
, chosen AS (
  SELECT pitcher_name FROM (SELECT pitcher_name, COUNT(*) AS pitches FROM features GROUP BY pitcher_name)
  ORDER BY pitches DESC, pitcher_name LIMIT 1 OFFSET 1)
SELECT season, pitch_type, pitches, 1.0 * pitches / SUM(pitches) OVER (PARTITION BY season) AS fraction
FROM (SELECT season, pitch_type, COUNT(*) AS pitches FROM features
      WHERE pitcher_name IN (SELECT pitcher_name FROM chosen) GROUP BY season, pitch_type)"""

_ARSENAL_CTE = """
, typed AS (
  SELECT *, CAST(SUM(pitches) OVER (PARTITION BY season, pitcher_name) AS BIGINT) AS total
  FROM (SELECT season, pitcher_name, pitch_type, COUNT(*) AS pitches FROM features
        GROUP BY season, pitcher_name, pitch_type)),
arsenal AS (SELECT * FROM typed WHERE pitches * 100 >= total),
sizes AS (SELECT season, pitcher_name, CAST(COUNT(*) AS INTEGER) AS arsenal_size,
                 ANY_VALUE(total) AS pitches
          FROM arsenal GROUP BY season, pitcher_name),
cohort AS (SELECT season, pitcher_name, pitches FROM sizes WHERE arsenal_size = 3),
cohort_size AS (SELECT season, COUNT(*) AS n FROM cohort GROUP BY season),
cohort_types AS (SELECT a.* FROM arsenal a JOIN cohort c
                 ON a.season = c.season AND a.pitcher_name IS NOT DISTINCT FROM c.pitcher_name)"""

ARSENAL_SIZE_DISTRIBUTION_SQL = FEATURES_WITH + _ARSENAL_CTE + """
SELECT season, arsenal_size, COUNT(*) AS pitchers FROM sizes GROUP BY season, arsenal_size"""

ARSENAL_COHORT_SQL = FEATURES_WITH + _ARSENAL_CTE + " SELECT * FROM cohort"

ARSENAL_TYPE_PREVALENCE_SQL = FEATURES_WITH + _ARSENAL_CTE + """
SELECT t.season, t.pitch_type, round_even(COUNT(*) / ANY_VALUE(s.n), 2) AS prevalence
FROM cohort_types t JOIN cohort_size s USING (season) GROUP BY t.season, t.pitch_type"""

ARSENAL_COMBINATIONS_SQL = FEATURES_WITH + _ARSENAL_CTE + """
, combos AS (
  SELECT season, array_to_string(list_sort(list(pitch_type)), ' / ') AS combination
  FROM cohort_types GROUP BY season, pitcher_name),
counted AS (
  SELECT c.season, c.combination, COUNT(*) AS pitchers, COUNT(*) / ANY_VALUE(s.n) AS fraction
  FROM combos c JOIN cohort_size s USING (season) GROUP BY c.season, c.combination)
SELECT season, combination, pitchers, fraction FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY season ORDER BY fraction DESC, combination) AS r
  FROM counted) WHERE r <= 10"""

TABLE_PREVIEW_SQL = FEATURES_WITH + """
SELECT season, game_date, game_id, at_bat_index, event_idx, pitcher_name, "count", pitch_type
FROM features ORDER BY season, game_date, game_id, at_bat_index, event_idx LIMIT 5"""

_RATE_LIST = ", ".join(f"{t}_rate" for t in TYPES)


def _last_non_null(col: str) -> str:
    return f"arg_max({col}, ord) FILTER (WHERE {col} IS NOT NULL) AS {col}"


_PROFILES_CTE = f"""
, ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY season
                               ORDER BY game_date, game_id, at_bat_index, event_idx) AS ord
  FROM features),
by_name AS (
  SELECT season, pitcher_name, {_last_non_null("pitcher_lefty")}, {_last_non_null("nth_season_pitch")},
         {", ".join(_last_non_null(f"{t}_rate") for t in TYPES)}
  FROM ordered GROUP BY season, pitcher_name),
profiles AS (
  SELECT season, pitcher_name, pitcher_lefty, {_RATE_LIST} FROM by_name
  WHERE nth_season_pitch >= 100 AND NOT ({" AND ".join(f"{t}_rate IS NULL" for t in TYPES)}))"""

BUILD_PITCHER_PROFILES_SQL = FEATURES_WITH + _PROFILES_CTE + " SELECT * FROM profiles"

PITCHER_ROSTER_SQL = FEATURES_WITH + _PROFILES_CTE + """
SELECT season, pitcher_name FROM profiles ORDER BY season, pitcher_name"""

PITCHER_PROFILE_BY_ID_SQL = FEATURES_WITH + f"""
, ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY season
                               ORDER BY game_date, game_id, at_bat_index, event_idx) AS ord
  FROM features),
by_id AS (
  SELECT season, pitcher_id, arg_max(pitcher_name, ord) AS pitcher_name,
         {_last_non_null("pitcher_lefty")}, arg_max(nth_season_pitch, ord) AS nth_season_pitch,
         {", ".join(f"arg_max({t}_rate, ord) AS {t}_rate" for t in TYPES)}
  FROM ordered GROUP BY season, pitcher_id)
SELECT season, pitcher_id, pitcher_name, pitcher_lefty, {_RATE_LIST} FROM by_id
WHERE nth_season_pitch >= 100"""


LOAD_SEASONS_SQL = FEATURES_WITH + """
SELECT season, game_id, at_bat_index, event_idx, pitch_type, "count", nth_season_pitch,
       fastball_rate, * EXCLUDE (season, game_id, at_bat_index, event_idx, pitch_type, "count",
                                 nth_season_pitch, fastball_rate)
FROM features"""

UPSERT_REFETCHED_GAMES_SQL = FEATURES_WITH + """
SELECT season, game_id, at_bat_index, event_idx, pitcher_id, pitch_type, nth_season_pitch,
       fastball_rate, * EXCLUDE (season, game_id, at_bat_index, event_idx, pitcher_id, pitch_type,
                                 nth_season_pitch, fastball_rate)
FROM features"""

FEED_RECONCILIATION_SQL = f"""
WITH {_GAMES_CTE},
docs AS (
  SELECT game_id, COUNT(DISTINCT fetched_at) AS documents, BOOL_OR(({_INVALID_CASE}) IS NULL) AS usable
  FROM game_feeds GROUP BY game_id
),
dated AS (SELECT game_id, MIN(game_date) AS game_date FROM games GROUP BY game_id)
SELECT game_id, 'missing' AS problem, game_date, 0 AS documents
FROM dated WHERE game_id NOT IN (SELECT game_id FROM docs)
UNION ALL
SELECT game_id, 'invalid', game_date, documents FROM dated JOIN docs USING (game_id) WHERE NOT usable
UNION ALL
SELECT game_id, 'unscheduled', NULL, documents
FROM docs WHERE game_id NOT IN (SELECT game_id FROM game_schedule)
"""

BATTER_TYPE_FEATURES_SQL = f"""
WITH {_FEATURES_CTE}
SELECT game_id, at_bat_index, event_idx, batter_id,
       {", ".join(f"COUNT(*) FILTER (pitch_type = '{t}') OVER w AS {t}_seen" for t in TYPES)},
       {", ".join(f"AVG(missed::INT) FILTER (pitch_type = '{t}') OVER w AS {t}_miss_rate" for t in TYPES)}
FROM labelled
WINDOW w AS (PARTITION BY season, batter_id ORDER BY game_date, game_id, at_bat_index, event_idx
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
