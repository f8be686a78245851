"""Named jobs of the model side: tuning, metrics, persistence, scoring, explanation.

Like ``jobs``, each takes a SparkSession and a folder of extracts.  The
champion is trained once (``context.champion``) and every job that needs it loads
the saved folder: one that ``champion_path`` names, or that of ``spark.clinark.home``
or of this application.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import datasets, evaluation, explain, training
from ..models.persistence import classifier_of, load_champion, save_champion
from ..operators.joins import maybe_broadcast
from ..scoring import requests as req
from ..scoring.score import score_feature_rows, score_requests
from . import context


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.warehouse(spark, source_dir).table("encounter_fact")


def _test_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    _, test = datasets.temporal_split(_features(spark, source_dir))
    return test


# ------------------------------------------------------------------ metrics

def hard_label_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard-label AUC on test rows of the rule 'readmitted when aged 65 or more'."""
    test = _test_rows(spark, source_dir)
    scored = test.select(F.when(F.col("readmitted"), 1.0).otherwise(0.0).alias("label"),
                         F.when(F.coalesce(F.col("age_at_encounter"), F.lit(0)) >= 65, 1.0).otherwise(0.0)
                         .alias("prediction"))
    return evaluation.hard_label_auc(scored)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC on test rows of the score 'diagnoses + medications + procedures'."""
    test = _test_rows(spark, source_dir)
    scored = test.select(F.when(F.col("readmitted"), 1.0).otherwise(0.0).alias("label"),
                         (F.col("chronic_dx_count") + F.col("num_meds") + F.col("num_procedures"))
                         .cast("double").alias("score"))
    return evaluation.roc_auc(scored)


# ------------------------------------------------------------------- tuning

def train_readmission_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both families tuned, the champion flagged and saved with its mappings."""
    return context.champion(spark, source_dir).summary


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per C: mean five-fold hard-label AUC and the test AUC of the model refit on all training rows."""
    train, test = training.training_sets(_features(spark, source_dir))
    try:
        results = training.evaluate_grid("logistic", train, test, training.logistic_grid(), refit_all=True)
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame([(float(r.params["C"]), r.cv_score, r.test_auc) for r in results],
                                 "c double, cv_score double, test_auc double")


def _tuned_family(spark: SparkSession, source_dir: str, family: str) -> DataFrame:
    """A family's grid points with their fold scores, and the best one's test AUC."""
    train, test = training.training_sets(_features(spark, source_dir))
    try:
        tuned = training.tune_family(family, train, test)
    finally:
        train.unpersist()
        test.unpersist()
    rows = [(json.dumps(r.params, sort_keys=True), r.cv_score, r.fold_scores, r is tuned.best, r.test_auc)
            for r in tuned.grid]
    return spark.createDataFrame(rows, "params string, cv_score double, fold_scores array<double>, "
                                       "best boolean, test_auc double")


def grid_search_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every grid point of logistic regression by five-fold cross-validation, the best refit on all training rows."""
    return _tuned_family(spark, source_dir, "logistic")


def train_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16-point boosted-tree grid with cross-validated quality, and held-out quality of the best point."""
    return _tuned_family(spark, source_dir, "boosted_trees")


# A forest to compare the built-in families with; of equally good points the first, smallest one wins.
FOREST_GRID = [{"numTrees": trees, "maxDepth": depth} for depth in (3, 6) for trees in (50, 100)]


def tune_custom_estimator(spark: SparkSession, source_dir: str, estimator: Estimator | None = None,
                          grid: list[dict] | None = None, save_to: str | None = None) -> DataFrame:
    """Tune a classifier and grid of the caller's, by default a random forest, and save the best model.

    ``save_to`` names a new folder for the model; by default it is one of this application's.
    """
    estimator = estimator or RandomForestClassifier(featuresCol="features", labelCol="label", seed=training.SEED)
    train, test = training.training_sets(_features(spark, source_dir))
    try:
        tuned = training.tune_estimator(estimator, train, test, grid or FOREST_GRID)
    finally:
        train.unpersist()
        test.unpersist()
    tuned.model.write().save(save_to or f"{context.work_store(spark, source_dir, 'models').root}/custom-{uuid.uuid4().hex}")
    rows = [(r.params.get("numTrees"), r.params.get("maxDepth"), r.cv_score, r is tuned.best, r.test_auc)
            for r in tuned.grid]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, cv_score double, best boolean, test_auc double")


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    train, _ = datasets.temporal_split(_features(spark, source_dir))
    return datasets.stratified_folds(train)


# ------------------------------------------------------ persistence, scoring

def champion_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row scored by the champion and by a copy of it that was saved and loaded again."""
    champion = context.champion(spark, source_dir)
    copy = save_champion(champion.model, champion.mappings, champion.summary, f"{champion.path}-copy-{uuid.uuid4().hex}")
    features = _features(spark, source_dir)
    before = score_feature_rows(champion.model, features).withColumnRenamed("readmission_probability", "before")
    after = score_feature_rows(load_champion(spark, copy).model, features).withColumnRenamed("readmission_probability", "after")
    return before.join(after, "encounter_key", "inner")


def score_feature_table(spark: SparkSession, source_dir: str, champion_path: str | None = None) -> DataFrame:
    saved = context.champion(spark, source_dir, champion_path)
    return score_feature_rows(saved.model, _features(spark, source_dir))


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.extract(spark, source_dir, "score_requests")


def parse_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests whose every field has an acceptable value; the others go to the quarantine table."""
    accepted, rejected = req.parse_requests(_requests(spark, source_dir))
    _quarantine(spark, source_dir, rejected)
    return accepted.drop("received_at")


def _quarantine(spark: SparkSession, source_dir: str, rejected: DataFrame) -> None:
    context.work_store(spark, source_dir, "scoring").replace("quarantine", "rejected_requests", rejected)


def rejected_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    _, rejected = req.parse_requests(_requests(spark, source_dir))
    return rejected.select("request_id", "body", "errors")


def dimension_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return req.dimension_mapping(context.warehouse(spark, source_dir).lookups())


def category_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return req.category_domains(dimension_mapping(spark, source_dir))


def encode_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted, _ = req.parse_requests(_requests(spark, source_dir))
    encoded = req.encode_categories(accepted, dimension_mapping(spark, source_dir))
    return encoded.select("request_id", "gender_key", "race_key", "ethnicity_key")


def request_features(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted, _ = req.parse_requests(_requests(spark, source_dir))
    return req.request_features(accepted, dimension_mapping(spark, source_dir))


def score_request_batch(spark: SparkSession, source_dir: str, champion_path: str | None = None) -> DataFrame:
    """Valid requests scored by the saved champion; rejected ones written to a quarantine table."""
    saved = context.champion(spark, source_dir, champion_path)
    scored, rejected = score_requests(saved.model, saved.mappings, _requests(spark, source_dir))
    _quarantine(spark, source_dir, rejected)
    return scored


def score_request_stream(spark: SparkSession, source_dir: str, champion_path: str | None = None) -> DataFrame:
    """The request table consumed as a stream and scored; the appended output table."""
    from ..streaming.scoring import run_scoring_stream
    saved = context.champion(spark, source_dir, champion_path)
    store = context.work_store(spark, source_dir, "scoring_stream")
    return run_scoring_stream(spark, f"{source_dir.rstrip('/')}/score_requests.parquet", saved.path, store.root)


# -------------------------------------------------------------- explanation

# A fixed logistic model for checking attributions: w_j = 0.01 (j + 1), intercept -2.
FIXED_WEIGHTS = [0.01 * (j + 1) for j in range(22)]
FIXED_INTERCEPT = -2.0


def explain_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributions of the fixed logistic model on the test rows, against the exact training means."""
    train, test = datasets.temporal_split(_features(spark, source_dir))
    return explain.explain_linear(FIXED_WEIGHTS, explain.feature_means(train), test)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return explain.feature_importance(explain_linear(spark, source_dir))


def _champion_attributions(spark: SparkSession, source_dir: str, champion_path: str | None) -> DataFrame:
    saved = context.champion(spark, source_dir, champion_path)
    model = classifier_of(saved.model)
    train, test = datasets.temporal_split(_features(spark, source_dir))
    if hasattr(model, "coefficients"):
        return explain.explain_linear(list(model.coefficients.toArray()), explain.feature_means(train), test)
    from ..models.treeshap import explain_trees as tree_attributions
    return tree_attributions(model, test)


def explain_champion(spark: SparkSession, source_dir: str, champion_path: str | None = None) -> DataFrame:
    """The champion's test-row attributions, each with its feature's rank by mean |attribution|."""
    attributions = _champion_attributions(spark, source_dir, champion_path)
    ranking = explain.feature_importance(attributions)
    return attributions.join(F.broadcast(ranking), "feature", "inner").select(
        "encounter_key", "feature", "value", "contribution", "mean_abs", "rank")


# The boosted-tree model explained on its own, without tuning.
EXPLAINED_TREES = {"trees": 100, "depth": 3, "rate": 0.1, "subsample": 1.0}


def explain_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path-dependent tree attributions of one boosted-tree model on the test rows."""
    from ..models.treeshap import explain_trees as tree_attributions
    train, test = training.training_sets(_features(spark, source_dir))
    try:
        model = training.fit_boosted(train, EXPLAINED_TREES)
    finally:
        train.unpersist()
        test.unpersist()
    return tree_attributions(model, _test_rows(spark, source_dir))


def calibration_by_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Champion calibration on the test rows: per probability decile, mean predicted against observed rate."""
    return evaluation.calibration_by_decile(_scored_test_rows(spark, source_dir), "label", "readmission_probability")


def _scored_test_rows(spark: SparkSession, source_dir: str, champion_path: str | None = None) -> DataFrame:
    """Test rows with the champion's probability, their 0/1 ``label``, start and category keys."""
    test = _test_rows(spark, source_dir).withColumn("label", F.when(F.col("readmitted"), 1.0).otherwise(0.0))
    return score_feature_rows(context.champion(spark, source_dir, champion_path).model, test,
                              ("encounter_key", "encounter_start", "gender_key", "race_key", "ethnicity_key", "label"))


def champion_by_subgroup(spark: SparkSession, source_dir: str, champion_path: str | None = None) -> DataFrame:
    """How well the champion ranks later encounters and matches their outcomes, overall, by year and by patient group.

    ``champion_path`` names the folder of a champion saved by an earlier
    application, or where a new one is to be saved.
    """
    wh = context.warehouse(spark, source_dir)
    rows = _scored_test_rows(spark, source_dir, champion_path).join(
        wh.table("encounter_dim").select("encounter_key", "encounter_class_key"), "encounter_key")
    categories = ("gender", "race", "ethnicity", "encounter_class")
    for name in categories:
        labels = wh.table(f"{name}_dim").select(F.col(f"{name}_key").alias("_key"), F.col("description").alias(name))
        rows = rows.join(maybe_broadcast(labels), F.col(f"{name}_key") == F.col("_key"), "left").drop("_key")
    groups = ", ".join(f"'{name}', coalesce({name}, 'Unknown')" for name in categories)
    stacked = rows.select("label", "readmission_probability", F.expr(
        f"stack(6, 'all', 'all', 'year', date_format(encounter_start, 'yyyy'), {groups})").alias("grouping", "value"))
    return evaluation.quality_by_group(stacked, ["grouping", "value"], "label", "readmission_probability")
