"""Queries that train, tune, compare and apply the delay models."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdshort.errors import TrainingDataError
from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES
from holdshort.models import linear
from holdshort.models.boosting import BoostedClassifier
from holdshort.models.examples import (
    ALL_FEATURES,
    LABEL_COLUMN,
    DELAY_MINUTES_COLUMN,
    NON_TEMPORAL_FEATURES,
    build_examples,
)
from holdshort.models.forests import ForestClassifier, ForestRegressor
from holdshort.models.linear import LinearClassifier, LinearRegressor
from holdshort.models.logistic import fit_logistic, tune_logistic
from holdshort.models.ridge import fit_ridge, fit_ridge_path, tune_ridge
from holdshort.models.trees import TreeLearner
from holdshort.operators.marts import union_with_source
from holdshort.operators.splits import (
    get_train_rows,
    with_fixed_folds,
    with_fixed_split,
)
from holdshort.plans import experiments, scoring
from holdshort.plans.training import (
    CLASSIFIER,
    FOLDS,
    REGRESSOR,
    ModelSpec,
    TrainingResult,
    report_test_metrics,
    train,
)
from holdshort.queries import sql
from holdshort.session import spread
from holdshort.sources.datasets import read_dataset
from holdshort.sources.schemas import RECORD_ID
from holdshort.sources.scratch import materialize, new_scratch_path
from holdshort.sources.small import create_local_df

FEATURE_SETS = {"five": ALL_FEATURES, "three": NON_TEMPORAL_FEATURES}


def _read_examples(
    spark: SparkSession,
    data_dir: str,
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    return build_examples(
        read_dataset(spark, data_dir, "flights"), [RECORD_ID], threshold_minutes
    )


def _materialize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the examples so that jobs that read them repeatedly clean them only once."""
    return materialize(spread(_read_examples(spark, data_dir)), "examples")


def _train(spark: SparkSession, data_dir: str, spec: ModelSpec) -> TrainingResult:
    examples_df = _materialize_examples(spark, data_dir)
    return train(spec, examples_df, RECORD_ID, new_scratch_path(spark, "models"))


def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return each example with its split, the best c and its scores."""
    result = _train(spark, data_dir, CLASSIFIER)
    best_c = lit(result.search.best.setting["c"]).alias("c")
    return result.scored.select(
        RECORD_ID, "split", LABEL_COLUMN, best_c, "probability", "prediction"
    )


def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor and return actual and predicted delays with the split and best alpha."""
    result = _train(spark, data_dir, REGRESSOR)
    best_alpha = lit(result.search.best.setting["alpha"]).alias("alpha")
    return result.scored.select(
        RECORD_ID, "split", DELAY_MINUTES_COLUMN, best_alpha, "prediction"
    )


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor and return the parameters and metrics stored in its run log."""
    models_path = new_scratch_path(spark, "models")
    train(REGRESSOR, _materialize_examples(spark, data_dir), RECORD_ID, models_path)
    return REGRESSOR.experiment(spark, models_path).runs().drop("run_id", "logged_at")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all examples and return its coefficients.

    The result is empty unless both classes are present.
    """
    try:
        return fit_logistic(_materialize_examples(spark, data_dir)).model.coefficients()
    except TrainingDataError:
        return create_local_df(spark, [], "feature STRING, coefficient DOUBLE")


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on all examples and return the coefficients for each alpha.

    The result is empty if there are no examples.
    """
    try:
        models = fit_ridge_path(_read_examples(spark, data_dir))
    except TrainingDataError:
        return create_local_df(
            spark, [], "alpha DOUBLE, feature STRING, coefficient DOUBLE"
        )
    return union_with_source(
        {alpha: model.coefficients() for alpha, model in models.items()}, "alpha"
    )


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold cross-validated log loss for each value of c."""
    folds_df = with_fixed_folds(
        _materialize_examples(spark, data_dir), FOLDS, RECORD_ID
    )
    search = tune_logistic(folds_df, FOLDS)
    rows = [
        (trial.setting["c"], trial.loss, trial is search.best)
        for trial in search.trials
    ]
    return create_local_df(spark, rows, "c DOUBLE, cv_log_loss DOUBLE, is_best BOOLEAN")


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold cross-validated MSE and RMSE for each value of alpha."""
    search = tune_ridge(
        with_fixed_folds(_read_examples(spark, data_dir), FOLDS, RECORD_ID), FOLDS
    )
    rows = [
        (
            trial.setting["alpha"],
            trial.loss,
            math.sqrt(trial.loss),
            trial is search.best,
        )
        for trial in search.trials
    ]
    return create_local_df(
        spark, rows, "alpha DOUBLE, cv_mse DOUBLE, cv_rmse DOUBLE, is_best BOOLEAN"
    )


def _compute_tree_scores(
    spark: SparkSession, data_dir: str, learner: TreeLearner, trees: int, depth: int
) -> DataFrame:
    # Similar examples follow the same tree paths, so sort by features to score them consecutively.
    examples_df = spread(_read_examples(spark, data_dir)).sortWithinPartitions(
        *reversed(ALL_FEATURES)
    )
    split_df = with_fixed_split(materialize(examples_df, "examples"), RECORD_ID)
    model = learner.fit(get_train_rows(split_df), trees, depth)
    scored_df = model.predict(split_df)
    report_test_metrics(type(learner).__name__, scored_df, model.target)
    return scored_df


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest on the training set and score every example."""
    scored_df = _compute_tree_scores(
        spark, data_dir, ForestClassifier(), trees=100, depth=10
    )
    return scored_df.select(
        RECORD_ID, "split", LABEL_COLUMN, "probability", "prediction"
    )


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a boosted tree classifier on the training set and score every example."""
    scored_df = _compute_tree_scores(
        spark, data_dir, BoostedClassifier(), trees=100, depth=6
    )
    return scored_df.select(
        RECORD_ID, "split", LABEL_COLUMN, "probability", "prediction"
    )


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and predict every example's delay in minutes."""
    scored_df = _compute_tree_scores(
        spark, data_dir, ForestRegressor(), trees=100, depth=6
    )
    return scored_df.select(RECORD_ID, "split", DELAY_MINUTES_COLUMN, "prediction")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic, random forest and boosted classifiers on a sample and flag the best by F1."""
    examples_df = _read_examples(spark, data_dir, experiments.THRESHOLD_MINUTES)
    return experiments.compare_classifiers(examples_df, RECORD_ID)


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ridge regression and a random forest on a sample, and compare their test errors."""
    return experiments.compare_regressors(_read_examples(spark, data_dir), RECORD_ID)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge regression test errors with and without the hour and weekday features."""
    split_df = with_fixed_split(_materialize_examples(spark, data_dir), RECORD_ID)
    return experiments.compare_feature_sets(split_df, FEATURE_SETS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge feature importances (normalized absolute coefficients) and export to CSV."""
    importances_df = linear.compute_importances(
        fit_ridge(_read_examples(spark, data_dir)).weights
    )
    linear.export_importances(
        importances_df, new_scratch_path(spark, "feature-importance")
    )
    return importances_df.select("feature", "importance")


def train_then_score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a ridge model, then evaluate it on each subsequent delivery."""
    model_path = new_scratch_path(spark, "model")
    fit_ridge(_read_examples(spark, data_dir)).save(model_path)
    updates_df = read_dataset(spark, data_dir, "flight_updates")
    return scoring.evaluate_per_delivery(
        updates_df, LinearRegressor.load(spark, model_path)
    )


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from the saved classifier and regressor for every scorable flight."""
    weights_df = read_dataset(spark, data_dir, "model_weights")
    return scoring.score(
        read_dataset(spark, data_dir, "flights"),
        LinearClassifier.named(weights_df, CLASSIFIER.name),
        LinearRegressor.named(weights_df, REGRESSOR.name),
        keep=[RECORD_ID],
    )


SCORE_FLIGHTS_SQL = f"""
WITH {sql.MARGINS_CTE}
SELECT record_id, 1 / (1 + exp(-log_odds)) AS probability, (log_odds > 0)::INT AS prediction,
    predicted_minutes
FROM margins
"""


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of each saved linear model."""
    return linear.top_features(
        read_dataset(spark, data_dir, "model_weights"), by=["model"]
    )


TOP_FEATURES_SQL = """
SELECT model,
    (row_number() OVER (PARTITION BY model ORDER BY abs(weight) DESC, feature))::INT AS place,
    feature, weight,
    abs(weight) / nullif(sum(abs(weight)) OVER (PARTITION BY model), 0) AS importance
FROM model_weights WHERE feature <> 'intercept'
QUALIFY place <= 10
"""
