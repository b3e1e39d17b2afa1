"""Training jobs that split the data, then tune, refit, evaluate, save and log a delay model."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, var_pop

from holdshort.models.examples import ALL_FEATURES, LABEL_COLUMN, DELAY_MINUTES_COLUMN
from holdshort.models.linear import export_importances, compute_importances
from holdshort.models.logistic import tune_logistic
from holdshort.models.ridge import tune_ridge
from holdshort.models.search import SearchResult
from holdshort.models.tracking import Experiment, Run
from holdshort.operators.metrics import classification_metrics, regression_metrics
from holdshort.operators.splits import (
    SEED,
    TEST_FRACTION,
    get_test_rows,
    get_train_rows,
    with_split,
)

log = logging.getLogger(__name__)

FOLDS = 3


@dataclass(frozen=True)
class ModelSpec:
    """A model's target column and tuning function, which takes (examples, folds, features)."""

    name: str
    target: str
    tune: Callable[[DataFrame, int, Sequence[str]], SearchResult]
    folds: int = FOLDS

    def experiment(self, spark: SparkSession, models_path: str) -> Experiment:
        """Return the experiment that tracks this model's runs."""
        return Experiment(spark, models_path, f"flight_delay_{self.name}")


CLASSIFIER = ModelSpec(
    "logreg", LABEL_COLUMN, partial(tune_logistic, iteration_limits=(100, 300))
)
REGRESSOR = ModelSpec("ridge", DELAY_MINUTES_COLUMN, tune_ridge)


@dataclass(frozen=True)
class TrainingResult:
    """A completed run with its tuning result, test metrics and all examples, split and scored."""

    run: Run
    search: SearchResult
    metrics: Mapping[str, float | None]
    scored: DataFrame


def evaluate(
    scored_df: DataFrame, target_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute classification metrics if the target is the class label, else regression metrics."""
    score_col = "probability" if target_col == LABEL_COLUMN else "prediction"
    pairs = scored_df.select(
        *by, col(target_col).alias("label"), col(score_col).alias("score")
    )
    if target_col == LABEL_COLUMN:
        return classification_metrics(pairs, by)
    return regression_metrics(pairs, by, var_pop("label").alias("variance"))


def report_test_metrics(
    model_name: str, scored_df: DataFrame, target_col: str
) -> dict[str, float | None]:
    """Compute, log and return a model's metrics on the rows whose ``split`` is 'test'."""
    metrics = evaluate(get_test_rows(scored_df), target_col).first().asDict()
    log.info("%s on the test rows: %s", model_name, metrics)
    return metrics


def train(
    recipe: ModelSpec,
    examples: DataFrame,
    key: str,
    models_path: str,
    *,
    features: Sequence[str] = ALL_FEATURES,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainingResult:
    """Train a model on complete examples, uniquely identified by ``key``, and save it as a new run.

    A random fraction is held out for testing, stratified by class for a classifier. The rest is
    used for cross-validation, then in full to refit with the best hyperparameters. The run is
    logged last, so a logged run always has its model and feature importances.
    """
    stratify_by = LABEL_COLUMN if recipe.target == LABEL_COLUMN else None
    split_df = with_split(examples, key, test_share, seed, stratify_by, recipe.folds)
    search = recipe.tune(get_train_rows(split_df), recipe.folds, features)
    scored_df = search.model.predict(split_df)
    metrics = report_test_metrics(recipe.name, scored_df, recipe.target)

    experiment = recipe.experiment(examples.sparkSession, models_path)
    run = experiment.new_run()
    search.model.save(run.model_path)
    export_importances(compute_importances(search.model.weights), run.importance_path)
    params = {
        "model": recipe.name,
        "features": ", ".join(features),
        "test_size": test_share,
        "seed": seed,
        "folds": recipe.folds,
        **search.best.setting,
    }
    cv_losses = {
        f"cv_{search.loss_name} ({trial.describe()})": trial.loss
        for trial in search.trials
    }
    experiment.log(
        run,
        params,
        {**metrics, f"cv_{search.loss_name}": search.best.loss, **cv_losses},
    )
    return TrainingResult(run, search, metrics, scored_df)
