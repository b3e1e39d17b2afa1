from dataclasses import replace
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from holdshort.errors import MissingModelError
from holdshort.models.examples import LABEL_COLUMN, build_examples
from holdshort.models.linear import LinearRegressor
from holdshort.plans.lakehouse import FEATURE_MART, ROW_KEY, Storage, read_examples
from holdshort.plans.training import REGRESSOR, train
from holdshort.queries import lakehouse, models
from holdshort.queries.gold import GOLD_FEATURE_MART_SQL
from holdshort.sources.datasets import read_dataset
from holdshort.sources.table import Table
from tests import dense_models as dense
from tests.support import pairwise_auc, collect_sorted_rows, run_sql


@pytest.fixture
def examples(spark, small_dir):
    return build_examples(read_dataset(spark, small_dir, "flights"), ["record_id"])


def _join_features(predictions_df, examples_df):
    joined_pdf = predictions_df.toPandas().merge(examples_df.toPandas())
    assert len(joined_pdf) == examples_df.count()
    assert (joined_pdf["split"] == "test").sum() == (len(joined_pdf) + 4) // 5
    return joined_pdf, joined_pdf[joined_pdf["split"] == "train"]


def test_classifier_matches_reference_fit_on_training_set(spark, small_dir, examples):
    scored_pdf, train_pdf = _join_features(
        models.train_delay_classifier(spark, small_dir), examples
    )
    (c,) = set(scored_pdf["c"])
    expected = dense.sigmoid(
        dense.build_design_matrix(scored_pdf, train_pdf) @ dense.logistic(train_pdf, c)
    )
    assert list(scored_pdf["probability"]) == pytest.approx(list(expected), abs=1e-3)
    assert list(scored_pdf["prediction"]) == list(scored_pdf["probability"] > 0.5)
    assert train_pdf[LABEL_COLUMN].sum() == pytest.approx(
        0.8 * scored_pdf[LABEL_COLUMN].sum(), abs=1
    )


def test_regressor_matches_reference_fit_on_training_set(spark, small_dir, examples):
    scored_pdf, train_pdf = _join_features(
        models.train_delay_regressor(spark, small_dir), examples
    )
    (alpha,) = set(scored_pdf["alpha"])
    expected = dense.build_design_matrix(scored_pdf, train_pdf) @ dense.ridge(
        train_pdf, alpha
    )
    assert list(scored_pdf["prediction"]) == pytest.approx(list(expected), abs=1e-8)


def test_run_is_logged_with_model_and_feature_importances(spark, examples, tmp_path):
    experiment = REGRESSOR.experiment(spark, str(tmp_path))
    with pytest.raises(MissingModelError):
        experiment.latest_run()
    _, result = (
        train(REGRESSOR, examples, "record_id", str(tmp_path), seed=seed)
        for seed in (1, 42)
    )
    assert experiment.latest_run() == result.run

    entries = experiment.runs().where(f"run_id = '{result.run.run_id}'").collect()
    logged = {entry.key: entry.text or entry.value for entry in entries}
    expected = {"model": "ridge", "test_size": 0.2, "seed": 42, **result.metrics}
    assert expected.items() <= logged.items()
    saved_model = LinearRegressor.load(spark, result.run.model_path)
    assert collect_sorted_rows(saved_model.weights) == collect_sorted_rows(
        result.search.model.weights
    )
    (importance_file,) = Path(result.run.importance_path).glob("*.csv")
    importances = pd.read_csv(importance_file)["importance"]
    assert importances.is_monotonic_decreasing and importances.sum() == pytest.approx(1)


def test_logged_alpha_has_lowest_cv_mse(spark, odd_dir):
    logged = dict(
        collect_sorted_rows(models.training_run_log(spark, odd_dir), "key", "value")
    )
    errors = {alpha: logged[f"cv_mse (alpha={alpha})"] for alpha in (1, 10, 50, 100)}
    assert logged["cv_mse"] == errors[logged["alpha"]] == min(errors.values())


def _limit_tree_grids(recipes):
    """Return the recipes with smaller tree hyperparameter grids to keep tests fast."""
    linear, *ensembles = recipes
    small_ensembles = (
        replace(recipe, tune=partial(recipe.tune, sizes=(3, 5), depths=(1, 2)))
        for recipe in ensembles
    )
    return linear, *small_ensembles


def test_full_run_populates_all_tables_and_meets_model_baselines(spark, data_dir):
    (summary,) = lakehouse.full_run(spark, data_dir).collect()
    row_counts = {
        name: row_count
        for name, row_count, _ in run_sql(lakehouse.LAKEHOUSE_RERUN_SQL, data_dir)[1]
    }
    tables = ("bronze", "silver", "agg_route_mart", "agg_airline_mart")
    assert list(summary[:4]) == [row_counts[name] for name in tables]
    columns, rows = run_sql(GOLD_FEATURE_MART_SQL, data_dir)
    mart_pdf = pd.DataFrame(rows, columns=columns)
    assert summary.delayed_rows == mart_pdf[LABEL_COLUMN].sum()
    assert (
        summary.roc_auc
        > pairwise_auc(mart_pdf[LABEL_COLUMN], mart_pdf["dep_hour"]) - 0.01
    )
    assert summary.f1 == pytest.approx(2 / (1 / summary.precision + 1 / summary.recall))
    assert summary.mae < summary.rmse and summary.r2 > 0


def test_seeded_training_is_reproducible_across_file_layouts(spark, examples, tmp_path):
    def train_and_get_metrics(file_count):
        storage = Storage(str(tmp_path / str(file_count)))
        mart_df = examples.drop("record_id").repartition(file_count)
        Table(spark, storage.gold(FEATURE_MART)).overwrite(mart_df)
        return train(
            REGRESSOR, read_examples(spark, storage), ROW_KEY, storage.models
        ).metrics

    assert train_and_get_metrics(1) == pytest.approx(train_and_get_metrics(5))
