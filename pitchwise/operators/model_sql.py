"""Independent SQL (DuckDB dialect) for model preparation, scoring and what-if jobs.

Like :mod:`pitchwise.operators.season_sql`, these read the input tables
as views named after them and take the plain relational route: the network
is evaluated as joins of unnested vectors with weight cells and grouped
sums, and the scaler as a grouped aggregate over unnested positions.
"""

from pitchwise.functions.vocab import COUNTS, FEATURE_SETS, LAG_LEVELS, SOURCE_COLUMNS, TYPES
from pitchwise.operators.season_sql import _PROFILES_CTE, FEATURES_WITH

_KEY = "game_id, at_bat_index, event_idx"
_RATES = [f"{t}_rate" for t in TYPES]
_CLASSES = "[" + ", ".join(f"'{t}'" for t in TYPES) + "]"


def _indicator_sql(name: str) -> str:
    for b, s in COUNTS:
        if name == f"count_{b}_{s}":
            return f"CAST(\"count\" = '({b},{s})' AS DOUBLE)"
    for i in (1, 2):
        for v in LAG_LEVELS:
            if name == f"lag_{i}_{v}":
                return f"CAST(pitch_type_lag_{i} = '{v}' AS DOUBLE)"
    return f"CAST({name} AS DOUBLE)"


def _vector_sql(feature_set: str) -> str:
    return "list_value(" + ", ".join(_indicator_sql(c) for c in FEATURE_SETS[feature_set]) + ")"


def _usable_sql(feature_set: str) -> str:
    cond = " AND ".join(f'"{c}" IS NOT NULL' for c in SOURCE_COLUMNS[feature_set])
    return f"(raw_pitch_type IS NULL OR raw_pitch_type <> 'other') AND {cond}"


_SPLIT_SQL = """CASE WHEN CAST(('0x' || substr(md5('123:' || game_id || ':' || at_bat_index || ':'
    || event_idx), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.25 THEN 'validation' ELSE 'train' END"""

_LABEL_INDEX_SQL = f"CAST(list_position({_CLASSES}, pitch_type) - 1 AS INTEGER)"


def _rows_cte(feature_set: str) -> str:
    return f""",
rows_{feature_set} AS (
  SELECT *, pitch_type AS label, {_LABEL_INDEX_SQL} AS label_index, {_SPLIT_SQL} AS split,
         {_vector_sql(feature_set)} AS vec
  FROM features WHERE {_usable_sql(feature_set)})"""


TRAINING_ROWS_SQL = FEATURES_WITH + _rows_cte("simple") + f"""
SELECT {_KEY}, season, label FROM rows_simple"""

ONE_HOT_FEATURES_SQL = FEATURES_WITH + "SELECT " + _KEY + ", " + ", ".join(
    [f"CAST(\"count\" = '({b},{s})' AS INTEGER) AS count_{b}_{s}" for b, s in COUNTS]
    + [f"CAST(pitch_type_lag_{i} = '{v}' AS INTEGER) AS lag_{i}_{v}"
       for i in (1, 2) for v in LAG_LEVELS]) + " FROM features"

LABEL_ENCODING_SQL = FEATURES_WITH + _rows_cte("simple") + f"""
SELECT {_KEY}, label, label_index FROM rows_simple"""

FEATURE_VECTORS_SQL = FEATURES_WITH + _rows_cte("simple") + f"""
SELECT {_KEY}, 34 AS width, vec AS features FROM rows_simple"""

TRAIN_VALIDATION_SPLIT_SQL = FEATURES_WITH + _rows_cte("simple") + f"""
SELECT {_KEY}, split FROM rows_simple"""

_SCALER_CTE = _rows_cte("full") + """,
cells AS (
  SELECT CAST(generate_subscripts(vec, 1) - 1 AS INTEGER) AS feature_index, unnest(vec) AS v
  FROM rows_full WHERE split = 'train'),
scaler AS (
  SELECT feature_index, avg(v) AS mean,
         CASE WHEN stddev_pop(v) = 0 OR stddev_pop(v) IS NULL THEN 1.0 ELSE stddev_pop(v) END
           AS scale
  FROM cells GROUP BY feature_index)"""

STANDARD_SCALE_SQL = FEATURES_WITH + _SCALER_CTE + " SELECT * FROM scaler"

TRAINING_SET_SQL = FEATURES_WITH + _rows_cte("simple") + f"""
SELECT {_KEY}, split, label_index, vec AS features FROM rows_simple"""


def _network_cte(model: str, source: str) -> str:
    """Probabilities of ``source`` rows (columns: key, vec) from stored weights."""
    scaled = "x.v"
    joins = ""
    if model == "full":
        scaled = "(x.v - mu.value) / CASE WHEN sd.value = 0 THEN 1.0 ELSE sd.value END"
        joins = f"""
    JOIN model_weights mu ON mu.model_name = '{model}' AND mu.tensor = 'mean' AND mu.col_idx = x.r
    JOIN model_weights sd ON sd.model_name = '{model}' AND sd.tensor = 'scale' AND sd.col_idx = x.r"""

    def layer(name: str, inp: str, w: str, b: str, relu: bool) -> str:
        act = "GREATEST(s + b.value, 0.0)" if relu else "s + b.value"
        return f""",
{name} AS (
  SELECT k, c, {act} AS v FROM (
    SELECT i.k, w.col_idx AS c, sum(i.v * w.value) AS s
    FROM {inp} i JOIN model_weights w
      ON w.model_name = '{model}' AND w.tensor = '{w}' AND w.row_idx = i.r
    GROUP BY i.k, w.col_idx) t
  JOIN model_weights b ON b.model_name = '{model}' AND b.tensor = '{b}' AND b.col_idx = t.c)"""

    return f""",
x_cells AS (
  SELECT struct_pack({_KEY}) AS k, CAST(generate_subscripts(vec, 1) - 1 AS INTEGER) AS r,
         unnest(vec) AS v
  FROM {source}),
x_in AS (SELECT x.k, x.r, {scaled} AS v FROM x_cells x{joins})""" + \
        layer("h1_raw", "x_in", "w1", "b1", True) + \
        """, h1 AS (SELECT k, c AS r, v FROM h1_raw)""" + \
        layer("h2_raw", "h1", "w2", "b2", True) + \
        """, h2 AS (SELECT k, c AS r, v FROM h2_raw)""" + \
        layer("z", "h2", "w3", "b3", False) + """,
shifted AS (SELECT k, c, exp(v - max(v) OVER (PARTITION BY k)) AS e FROM z),
soft AS (SELECT k, c, e / sum(e) OVER (PARTITION BY k) AS p FROM shifted),
probs AS (
  SELECT k.game_id AS game_id, k.at_bat_index AS at_bat_index, k.event_idx AS event_idx,
         list(p ORDER BY c) AS probabilities
  FROM soft GROUP BY k)"""


def _predicted_sql() -> str:
    return (f"{_CLASSES}[list_position(probabilities, list_max(probabilities))] AS predicted")


BATCH_PREDICT_SQL = FEATURES_WITH + _rows_cte("simple") + _network_cte("simple", "rows_simple") + f"""
SELECT {_KEY}, probabilities, {_predicted_sql()} FROM probs"""

_ROW_LOSS = """-ln(LEAST(GREATEST(probabilities[label_index + 1] / list_sum(probabilities), 1e-7),
                   1 - 1e-7))"""

MODEL_LOG_LOSS_SQL = FEATURES_WITH + _rows_cte("simple") + _network_cte("simple", "rows_simple") + f"""
SELECT 'simple' AS model_name, count(*) AS "rows", avg({_ROW_LOSS}) AS log_loss
FROM probs JOIN rows_simple USING ({_KEY}) WHERE split = 'validation'"""

MEAN_PREDICTION_BY_OBSERVED_SQL = FEATURES_WITH + _rows_cte("simple") + \
    _network_cte("simple", "rows_simple") + f"""
SELECT label, count(*) AS "rows",
       {", ".join(f"avg(probabilities[{i + 1}]) AS p_{t}" for i, t in enumerate(TYPES))}
FROM probs JOIN rows_simple USING ({_KEY}) WHERE split = 'validation' GROUP BY label"""

CALIBRATION_BY_DECILE_SQL = FEATURES_WITH + _rows_cte("simple") + \
    _network_cte("simple", "rows_simple") + f"""
, per_class AS (
  SELECT label_index, c.i - 1 AS class_index, probabilities[c.i] AS p
  FROM probs JOIN rows_simple USING ({_KEY}), range(1, 10) AS c(i)
  WHERE split = 'validation')
SELECT {_CLASSES}[class_index + 1] AS pitch_type,
       CAST(LEAST(floor(p * 10), 9) AS INTEGER) AS decile, count(*) AS "rows",
       avg(p) AS mean_predicted,
       avg(CASE WHEN label_index = class_index THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM per_class GROUP BY class_index, decile"""

_PREV_RATES = ", ".join(
    f"CASE WHEN nth_season_pitch - 1 >= 100 THEN CAST(COALESCE(SUM(CASE WHEN pitch_type = '{t}' "
    f"THEN 1 ELSE 0 END) OVER w_prev, 0) AS DOUBLE) / (nth_season_pitch - 1) END AS prev_{t}_rate"
    for t in TYPES)

_VALIDATION_RATES_CTE = f""",
with_prev AS (
  SELECT *, {_PREV_RATES} FROM features
  WINDOW w_prev AS (PARTITION BY season, pitcher_id
                    ORDER BY game_date, game_id, at_bat_index, event_idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
val AS (
  SELECT *, pitch_type AS label, {_LABEL_INDEX_SQL} AS label_index,
         list_value({", ".join(_RATES)}) AS cur_p,
         list_value({", ".join("prev_" + r for r in _RATES)}) AS prev_p
  FROM with_prev WHERE {_usable_sql("simple")} AND {_SPLIT_SQL} = 'validation')"""


def _loss_of(p: str) -> str:
    return f"-ln(LEAST(GREATEST({p}[label_index + 1] / list_sum({p}), 1e-7), 1 - 1e-7))"


BASELINE_LOG_LOSS_SQL = FEATURES_WITH + _VALIDATION_RATES_CTE + f"""
SELECT true AS include_current, count(*) AS "rows", avg({_loss_of("cur_p")}) AS log_loss
FROM val WHERE fastball_rate IS NOT NULL
UNION ALL
SELECT false, count(*), avg({_loss_of("prev_p")}) FROM val WHERE prev_fastball_rate IS NOT NULL"""

MEAN_RATE_BY_OBSERVED_SQL = FEATURES_WITH + _VALIDATION_RATES_CTE + f"""
SELECT label, count(*) AS "rows", {", ".join(f"avg({r}) AS {r}" for r in _RATES)}
FROM val GROUP BY label"""

EVALUATE_PITCH_MODEL_SQL = FEATURES_WITH + _rows_cte("simple") + \
    _network_cte("simple", "rows_simple") + _VALIDATION_RATES_CTE + f""",
m AS (SELECT count(*) AS n, avg({_ROW_LOSS}) AS l
      FROM probs JOIN rows_simple USING ({_KEY}) WHERE split = 'validation'),
b AS (SELECT avg({_loss_of("cur_p")}) FILTER (WHERE fastball_rate IS NOT NULL) AS cur,
             avg({_loss_of("prev_p")}) FILTER (WHERE prev_fastball_rate IS NOT NULL) AS prev
      FROM val)
SELECT 'simple' AS model_name, m.n AS validation_rows, m.l AS model_log_loss,
       b.cur AS baseline_log_loss, b.prev AS baseline_previous_only_log_loss
FROM m, b"""


# ---------------------------------------------------------------------------
# What-if requests
# ---------------------------------------------------------------------------

_RANGE_RULES = (("home_score", 0, 20), ("away_score", 0, 20), ("inning", 1, 18), ("outs", 0, 2),
                ("balls", 0, 3), ("strikes", 0, 2), ("ab_pitch_count", 0, 15),
                ("inning_pitch_count", 0, 50), ("pitch_count", 0, 125))

_BROKEN_SQL = "list_filter(list_value(" + ", ".join(
    [f"CASE WHEN NOT COALESCE({c} BETWEEN {lo} AND {hi}, false) THEN '{c}' END"
     for c, lo, hi in _RANGE_RULES]
    + ["CASE WHEN " + " AND ".join(f"{c} IS NOT NULL" for c, _, _ in _RANGE_RULES) +
       " AND NOT (balls + strikes <= ab_pitch_count AND ab_pitch_count <= inning_pitch_count"
       " AND inning_pitch_count <= pitch_count) THEN 'pitch_order' END"]) + "), lambda x: x IS NOT NULL)"

SCENARIO_VALIDATION_SQL = f"""
SELECT scenario_id, len({_BROKEN_SQL}) = 0 AS valid, {_BROKEN_SQL} AS broken FROM scenarios"""

_REQUESTS_CTE = f""",
requests AS (SELECT DISTINCT ON (scenario_id) * FROM scenarios),
looked AS (
  SELECT r.*, p.pitcher_name IS NOT NULL AS found, p.pitcher_lefty AS p_lefty,
         {", ".join(f"p.{c} AS p_{c}" for c in _RATES)},
         len({_BROKEN_SQL}) = 0 AS valid
  FROM requests r LEFT JOIN profiles p
    ON p.season = r.season AND p.pitcher_name = r.pitcher_name)"""

PROFILE_LOOKUP_SQL = FEATURES_WITH + _PROFILES_CTE + _REQUESTS_CTE + f"""
SELECT scenario_id, found, p_lefty AS pitcher_lefty, {", ".join(f"p_{c} AS {c}" for c in _RATES)}
FROM looked"""

_SCENARIO_VEC = "list_value(" + ", ".join(
    [f"CAST({c} AS DOUBLE)" for c in ("inning", "top", "outs", "runner_1", "runner_2", "runner_3",
                                       "home_score", "away_score", "pitch_count",
                                       "inning_pitch_count", "ab_pitch_count")]
    + ["COALESCE(CAST(p_lefty AS DOUBLE), 0.0)", "COALESCE(CAST(batter_lefty AS DOUBLE), 0.0)"]
    + [f"CAST(p_{c} AS DOUBLE)" for c in _RATES]
    + [f"CAST(balls = {b} AND strikes = {s} AS DOUBLE)" for b, s in COUNTS]) + ")"

_SCENARIO_VEC_CTE = f""",
svec AS (SELECT scenario_id, {_SCENARIO_VEC} AS vec FROM looked WHERE valid AND found)"""

SCENARIO_FEATURES_SQL = FEATURES_WITH + _PROFILES_CTE + _REQUESTS_CTE + _SCENARIO_VEC_CTE + """
SELECT scenario_id, vec AS features FROM svec"""

SCORE_SCENARIOS_SQL = FEATURES_WITH + _PROFILES_CTE + _REQUESTS_CTE + _SCENARIO_VEC_CTE + \
    _network_cte("simple", "(SELECT scenario_id AS game_id, 0 AS at_bat_index, 0 AS event_idx, "
                 "vec FROM svec)") + f"""
SELECT game_id AS scenario_id, {_CLASSES}[c + 1] AS pitch_type, p AS probability
FROM (SELECT k.game_id AS game_id, c, p FROM soft)"""

MODEL_STORE_SQL = "SELECT DISTINCT model_name, tensor, row_idx, col_idx, value FROM model_weights"
