"""Model preparation, stored-network scoring and evaluation jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The feature
table is computed from the feeds; rows that several passes read (the split
training set, the scored validation rows) are written once under the
shared checkpoint folder and read back, so later passes neither recompute
the features nor depend on a long lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.functions.vocab import FEATURE_SETS, RATE_COLUMNS, TYPES
from pitchwise.operators import network as nn
from pitchwise.operators import prepare as prep
from pitchwise.operators.features import PREVIOUS_RATE_COLUMNS
from pitchwise.operators.importance import shuffled_losses
from pitchwise.plans.season import season_features
from pitchwise.session import scratch_path
from pitchwise.sources.tables import Tables

KEY = list(prep.KEY)


def _features(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return season_features(spark, data_dir, **kw)


def training_rows(spark: SparkSession, data_dir: str, feature_set: str = "simple") -> DataFrame:
    """Rows usable for training: raw type not literally 'other', no NULL feature."""
    rows = prep.training_rows(_features(spark, data_dir), feature_set)
    return rows.select(*KEY, "season", "label")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and previous-type indicators of every feature row."""
    return prep.one_hot_features(_features(spark, data_dir))


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of each training row's label in the fixed class order."""
    rows = prep.training_rows(_features(spark, data_dir), "simple")
    return rows.select(*KEY, "label", prep.label_index(F.col("label")).alias("label_index"))


def feature_vectors(spark: SparkSession, data_dir: str, feature_set: str = "simple") -> DataFrame:
    """Ordered, unscaled feature vector of each training row."""
    rows = prep.training_rows(_features(spark, data_dir), feature_set)
    return prep.feature_vectors(rows, feature_set)


def train_validation_split(spark: SparkSession, data_dir: str,
                           seed: int = prep.SPLIT_SEED) -> DataFrame:
    """Seeded train/validation side of each training row."""
    rows = prep.training_rows(_features(spark, data_dir), "simple")
    return prep.train_validation_split(rows, seed)


def standard_scale(spark: SparkSession, data_dir: str, feature_set: str = "full",
                   seed: int = prep.SPLIT_SEED) -> DataFrame:
    """Per-position mean and population deviation of the train rows' vectors."""
    rows = prep.training_rows(_features(spark, data_dir), feature_set)
    train = rows.filter(prep.split_side(seed) == prep.TRAIN).select(
        prep.feature_vector(feature_set).alias("features"))
    stats = prep.scaler_stats(train, len(FEATURE_SETS[feature_set]))
    return prep.standard_scale_table(spark, stats)


@dataclass
class PreparedSet:
    """A written training set: its rows (read back and scaled) and the fitted scaler."""
    rows: DataFrame
    stats: list[tuple[float, float]] | None
    feature_set: str
    path: str

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == prep.TRAIN)

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(F.col("split") == prep.VALIDATION)


def prepare_training_set(spark: SparkSession, features: DataFrame, feature_set: str,
                         seed: int = prep.SPLIT_SEED,
                         stats: list[tuple[float, float]] | None = None) -> PreparedSet:
    """Split and encode, write once, then (for scaled sets) standardise.

    Every later pass (the scaler's, each training epoch, each evaluation) reads
    the written rows, so they all see exactly the same rows and sides, and the
    features are computed once.
    """
    path = scratch_path(spark, f"training-set-{feature_set}")
    prep.training_vectors(features, feature_set, seed).write.parquet(path)
    rows, stats = prep.scaled_set(spark.read.parquet(path), feature_set, stats)
    return PreparedSet(rows, stats, feature_set, path)


def training_set(spark: SparkSession, data_dir: str, feature_set: str = "simple") -> DataFrame:
    """Model-ready rows: split, class index and (scaled for 'full') vector."""
    prepared = prepare_training_set(spark, _features(spark, data_dir), feature_set)
    return prepared.rows.select(*KEY, "split", "label_index", "features")


# ---------------------------------------------------------------------------
# Stored networks
# ---------------------------------------------------------------------------

def stored_network(spark: SparkSession, data_dir: str, model_name: str) -> dict:
    return nn.load_network(Tables(spark, data_dir).model_weights, model_name)


def _scored_rows(spark: SparkSession, data_dir: str, model_name: str,
                 features: DataFrame | None = None) -> DataFrame:
    """Training rows of the model's feature set with split, label and probabilities.

    The stored network carries its own scaler, so vectors go in unscaled.
    """
    net = stored_network(spark, data_dir, model_name)
    feats = features if features is not None else _features(spark, data_dir)
    rows = prep.training_rows(feats, model_name).select(
        *KEY, "label", prep.label_index(F.col("label")).alias("label_index"),
        prep.split_side().alias("split"),
        prep.feature_vector(model_name).alias("features"))
    return nn.predict(spark, rows, net)


def batch_predict(spark: SparkSession, data_dir: str, model_name: str = "simple") -> DataFrame:
    """Nine class probabilities and the predicted class for every training row."""
    return _scored_rows(spark, data_dir, model_name).select(*KEY, "probabilities", "predicted")


def log_loss_of(scored_validation: DataFrame, model_name: str) -> DataFrame:
    return scored_validation.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(nn.row_log_loss(F.col("probabilities"), F.col("label_index"))).alias("log_loss"),
    ).select(F.lit(model_name).alias("model_name"), "rows", "log_loss")


def model_log_loss(spark: SparkSession, data_dir: str, model_name: str = "simple") -> DataFrame:
    """Mean cross-entropy of a stored network on the validation rows."""
    scored = _scored_rows(spark, data_dir, model_name)
    return log_loss_of(scored.filter(F.col("split") == prep.VALIDATION), model_name)


def _validation_rates(features: DataFrame) -> DataFrame:
    """Validation training rows (simple set) with both kinds of running rates."""
    rows = prep.training_rows(features, "simple")
    return rows.filter(prep.split_side() == prep.VALIDATION).select(
        *KEY, "label", prep.label_index(F.col("label")).alias("label_index"),
        *RATE_COLUMNS, *PREVIOUS_RATE_COLUMNS)


def baseline_losses(validation_rates: DataFrame) -> DataFrame:
    """Rates-as-prediction loss, one row per include_current value, in one pass."""
    def loss(cols):
        probs = F.array(*[F.col(c) for c in cols])
        present = F.col(cols[0]).isNotNull()
        return (F.count(F.when(present, 1)).alias("rows"),
                F.avg(F.when(present, nn.row_log_loss(probs, F.col("label_index")))).alias("l"))
    cur_rows, cur = loss(RATE_COLUMNS)
    prev_rows, prev = loss(PREVIOUS_RATE_COLUMNS)
    row = validation_rates.agg(cur_rows.alias("cr"), cur.alias("cl"),
                               prev_rows.alias("pr"), prev.alias("pl"))
    return row.select(F.inline(F.array(
        F.struct(F.lit(True).alias("include_current"), F.col("cr").alias("rows"),
                 F.col("cl").alias("log_loss")),
        F.struct(F.lit(False).alias("include_current"), F.col("pr").alias("rows"),
                 F.col("pl").alias("log_loss")))))


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy of the running rates as the prediction, with and without the current pitch."""
    feats = _features(spark, data_dir, previous_rates=True)
    return baseline_losses(_validation_rates(feats))


def rates_by_observed(validation_rates: DataFrame) -> DataFrame:
    return validation_rates.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in RATE_COLUMNS])


def mean_rate_by_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean running rate of each type per observed type, on validation rows."""
    return rates_by_observed(_validation_rates(_features(spark, data_dir, previous_rates=True)))


def predictions_by_observed(scored_validation: DataFrame) -> DataFrame:
    return scored_validation.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col("probabilities")[i]).alias(f"p_{t}") for i, t in enumerate(TYPES)])


def mean_prediction_by_observed(spark: SparkSession, data_dir: str,
                                model_name: str = "simple") -> DataFrame:
    """Soft confusion matrix of a stored network on validation rows."""
    scored = _scored_rows(spark, data_dir, model_name)
    return predictions_by_observed(scored.filter(F.col("split") == prep.VALIDATION))


CALIBRATION_BINS = 10


def calibration(scored_validation: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per class and probability bin: mean predicted probability and observed rate.

    Every row contributes one probability per class; bin ``k`` holds
    probabilities in ``[k / bins, (k + 1) / bins)``, the last bin closed.
    """
    per_class = scored_validation.select(
        "label_index", F.posexplode("probabilities").alias("class_index", "p"))
    decile = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    hit = (F.col("label_index") == F.col("class_index")).cast("double")
    classes = F.array(*[F.lit(t) for t in TYPES])
    return (per_class.groupBy("class_index", decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_predicted"),
                 F.avg(hit).alias("observed_rate"))
            .select(F.element_at(classes, F.col("class_index") + 1).alias("pitch_type"),
                    "decile", "rows", "mean_predicted", "observed_rate"))


def calibration_by_decile(spark: SparkSession, data_dir: str,
                          model_name: str = "simple") -> DataFrame:
    """Reliability table of a stored network: predicted deciles against observed frequency."""
    scored = _scored_rows(spark, data_dir, model_name)
    return calibration(scored.filter(F.col("split") == prep.VALIDATION))


@dataclass
class Evaluation:
    summary: DataFrame
    rates_by_observed: DataFrame
    predictions_by_observed: DataFrame

    def write(self, path: str) -> None:
        """Each table as Parquet in a folder of its name under ``path``."""
        self.summary.coalesce(1).write.mode("overwrite").parquet(f"{path}/summary")
        self.rates_by_observed.write.mode("overwrite").parquet(f"{path}/mean_rate_by_observed")
        self.predictions_by_observed.write.mode("overwrite").parquet(f"{path}/mean_prediction_by_observed")


def evaluate_stored_model(spark: SparkSession, data_dir: str,
                          model_name: str = "simple") -> Evaluation:
    """Model loss beside both baselines and the two 9x9 tables, on one split.

    The feature table is computed once: its validation side is written, and the
    probabilities and rates that all five results need are read from there.
    """
    path = scratch_path(spark, f"evaluation-{model_name}")
    (_features(spark, data_dir, previous_rates=True).filter(prep.split_side() == prep.VALIDATION)
     .write.parquet(f"{path}/features"))
    feats = spark.read.parquet(f"{path}/features")
    scored = (_scored_rows(spark, data_dir, model_name, feats)
              .filter(F.col("split") == prep.VALIDATION)
              .select(*KEY, "label", "label_index", "probabilities"))
    scored.write.parquet(f"{path}/scored")
    _validation_rates(feats).write.parquet(f"{path}/rates")
    scored = spark.read.parquet(f"{path}/scored")
    rates = spark.read.parquet(f"{path}/rates")
    model = log_loss_of(scored, model_name).first()
    base = {r["include_current"]: r["log_loss"] for r in baseline_losses(rates).collect()}
    summary = spark.createDataFrame(
        [(model_name, model["rows"], model["log_loss"], base.get(True), base.get(False))],
        "model_name string, validation_rows bigint, model_log_loss double, "
        "baseline_log_loss double, baseline_previous_only_log_loss double")
    return Evaluation(summary, rates_by_observed(rates), predictions_by_observed(scored))


def evaluate_pitch_model(spark: SparkSession, data_dir: str, model_name: str = "simple",
                         output: str | None = None) -> DataFrame:
    """Whole evaluation run; writes the summary and both per-type tables to ``output``."""
    evaluation = evaluate_stored_model(spark, data_dir, model_name)
    evaluation.write(output or scratch_path(spark, f"evaluation-tables-{model_name}"))
    return evaluation.summary


def feature_importance(spark: SparkSession, data_dir: str, model_name: str = "simple") -> DataFrame:
    """Rise of a stored network's loss when one of its inputs is shuffled across all rows."""
    rows = prep.training_rows(_features(spark, data_dir), model_name).select(
        *KEY, prep.label_index(F.col("label")).alias("label_index"),
        prep.feature_vector(model_name).alias("features"))
    path = scratch_path(spark, f"importance-{model_name}")
    rows.write.parquet(path)
    losses = shuffled_losses(spark, spark.read.parquet(path), stored_network(spark, data_dir, model_name), model_name)
    return losses.select(F.lit(model_name).alias("model_name"), "feature", "log_loss", "shuffled_log_loss", "rise")


# ---------------------------------------------------------------------------
# What-if requests
# ---------------------------------------------------------------------------

def _stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitcher profiles built from the feeds, written to the profile store and read back."""
    from pitchwise.plans.store import store_profiles
    return store_profiles(spark, _features(spark, data_dir), scratch_path(spark, "profiles"))


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with whether it is valid and the rules it breaks."""
    from pitchwise.operators.scenarios import validate
    return validate(Tables(spark, data_dir).scenarios).select("scenario_id", "valid", "broken")


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request with its pitcher's stored hand and rates, when known."""
    from pitchwise.operators.scenarios import profile_lookup as lookup
    return lookup(Tables(spark, data_dir).scenarios, _stored_profiles(spark, data_dir))


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """34-wide vectors of valid requests with a known pitcher."""
    from pitchwise.operators.scenarios import scenario_features as vectors
    return vectors(Tables(spark, data_dir).scenarios, _stored_profiles(spark, data_dir))


@dataclass
class ScoringRun:
    scores: DataFrame
    rejected: DataFrame


def score_requests(spark: SparkSession, requests: DataFrame, profiles: DataFrame,
                   net: dict) -> ScoringRun:
    """Probabilities of each type for every scorable request, and the rejects.

    ``net`` and ``profiles`` are loaded once by the caller and reused for
    every request in the run.
    """
    from pitchwise.operators import scenarios as sc
    vectors = sc.scenario_features(requests, profiles)
    scored = nn.predict(spark, vectors, net)
    return ScoringRun(sc.long_probabilities(scored), sc.rejected_requests(requests, profiles))


def score_scenarios(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whole what-if run with the stored simple network.

    Requests that cannot be scored are written to ``output`` with their broken
    rules or the unknown pitcher.
    """
    t = Tables(spark, data_dir)
    run = score_requests(spark, t.scenarios, _stored_profiles(spark, data_dir),
                         nn.load_network(t.model_weights, "simple"))
    run.rejected.write.mode("overwrite").parquet(output or scratch_path(spark, "rejected-requests"))
    return run.scores


def evaluate_prepared(spark: SparkSession, prepared: PreparedSet, features: DataFrame,
                      net: dict, model_name: str) -> Evaluation:
    """Evaluation tables of a freshly trained network on its own split.

    ``prepared`` vectors are already scaled, so the network is applied
    without its scaler; ``features`` must carry previous-only rates.
    """
    bare = {k: v for k, v in net.items() if k not in ("mean", "scale")}
    classes = F.array(*[F.lit(t) for t in TYPES])
    scored = nn.predict(spark, prepared.validation, bare).select(
        *KEY, F.element_at(classes, F.col("label_index") + 1).alias("label"), "label_index",
        "probabilities")
    path = scratch_path(spark, f"evaluation-{model_name}")
    scored.write.parquet(f"{path}/scored")
    _validation_rates(features).write.parquet(f"{path}/rates")
    scored = spark.read.parquet(f"{path}/scored")
    rates = spark.read.parquet(f"{path}/rates")
    model = log_loss_of(scored, model_name).first()
    base = {r["include_current"]: r["log_loss"] for r in baseline_losses(rates).collect()}
    summary = spark.createDataFrame(
        [(model_name, model["rows"], model["log_loss"], base.get(True), base.get(False))],
        "model_name string, validation_rows bigint, model_log_loss double, "
        "baseline_log_loss double, baseline_previous_only_log_loss double")
    return Evaluation(summary, rates_by_observed(rates), predictions_by_observed(scored))
