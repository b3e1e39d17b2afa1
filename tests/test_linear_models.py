import numpy as np
import pytest
from pyspark.sql.functions import col, when

from holdshort.errors import MissingModelError, TrainingDataError
from holdshort.models.encoding import Encoding
from holdshort.models.examples import LABEL_COLUMN, DELAY_MINUTES_COLUMN, build_examples
from holdshort.models.linear import LinearRegressor
from holdshort.models.logistic import fit_logistic, tune_logistic
from holdshort.models.ridge import fit_ridge, tune_ridge
from holdshort.queries import models as queries
from holdshort.sources.datasets import read_dataset
from tests import dense_models as dense
from tests.support import assert_same_rows, collect_sorted_rows

OTHER_FEATURES = [
    ("origin",),
    ("distance",),
    ("level", "origin", "weekday", "dep_hour"),
]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def local(spark, folder):
    return build_examples(
        read_dataset(spark, folder, "flights"), ["record_id"]
    ).toPandas()


@pytest.fixture
def examples(spark, odd_dir):
    """Return examples with an extra constant numeric column and a second categorical column."""
    examples_df = build_examples(read_dataset(spark, odd_dir, "flights"), ["record_id"])
    return examples_df.selectExpr(
        "*", "0.1D AS level", "string(day_of_week) AS weekday"
    )


def test_ridge_matches_closed_form_solution(spark, folder, local):
    actual = queries.ridge_fit(spark, folder).toPandas()
    assert sorted(set(actual["alpha"])) == [1, 10, 50, 100]
    for alpha, group in actual.groupby("alpha"):
        expected = dense.ridge(local, alpha).to_dict()
        assert dict(zip(group["feature"], group["coefficient"])) == pytest.approx(
            expected, abs=1e-8
        )


def test_logistic_regression_converges_to_optimum(spark, folder, local):
    actual = dict(queries.logistic_fit(spark, folder).collect())
    assert actual == pytest.approx(dense.logistic(local, c=1).to_dict(), abs=1e-3)


def test_ridge_grid_search_matches_reference_cross_validation(spark, folder, local):
    def squared_error(pdf, margin):
        return (margin - pdf[DELAY_MINUTES_COLUMN]) ** 2

    alphas = (1, 10, 50, 100)
    errors = {
        alpha: dense.cross_validate(local, dense.ridge, alpha, squared_error)
        for alpha in alphas
    }
    expected = [
        (alpha, mse, mse**0.5, mse == min(errors.values()))
        for alpha, mse in errors.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.ridge_grid_search(spark, folder)), expected
    )


def test_logistic_grid_search_matches_reference_cross_validation(spark, folder, local):
    def log_loss(pdf, margin):
        return np.logaddexp(0, margin) - pdf[LABEL_COLUMN] * margin

    actual = queries.logistic_grid_search(spark, folder).toPandas()
    expected = [
        dense.cross_validate(local, dense.logistic, c, log_loss) for c in (1, 10, 100)
    ]
    assert list(actual["cv_log_loss"]) == pytest.approx(expected, rel=1e-4)
    assert list(actual["is_best"]) == [loss == min(expected) for loss in expected]


@pytest.mark.parametrize("features", OTHER_FEATURES)
def test_fit_supports_numeric_and_categorical_features(examples, features):
    pdf = examples.toPandas().assign(level=1.0)
    ridge = dict(fit_ridge(examples, 10, features).coefficients().collect())
    assert ridge == pytest.approx(dense.ridge(pdf, 10, features).to_dict(), abs=1e-8)
    logistic = dict(fit_logistic(examples, 1, features).model.coefficients().collect())
    assert logistic == pytest.approx(
        dense.logistic(pdf, 1, features).to_dict(), abs=1e-3
    )


def test_logistic_fit_reports_convergence(examples):
    separable_df = examples.withColumn("distance", col(DELAY_MINUTES_COLUMN) ** 2)
    assert not fit_logistic(separable_df, c=100, max_iterations=1).converged
    assert fit_logistic(separable_df, c=100).converged


def test_logistic_fit_converges_with_extreme_outliers(examples):
    distance_with_outliers = when(col("record_id") % 97 == 0, 9e18).otherwise(
        col("distance")
    )
    df = examples.withColumn("distance", distance_with_outliers)
    fit = fit_logistic(df, max_iterations=8)
    assert fit.converged
    expected = dense.logistic(df.toPandas(), c=1).to_dict()
    assert dict(fit.model.coefficients().collect()) == pytest.approx(expected, abs=1e-3)


def test_feature_sets_are_evaluated_on_test_set(spark, folder, local):
    train_pdf = local[local["record_id"] % 5 != 0]
    test_pdf = local[local["record_id"] % 5 == 0]
    expected = []
    for name, features in queries.FEATURE_SETS.items():
        predicted = dense.build_design_matrix(
            test_pdf, train_pdf, features
        ) @ dense.ridge(train_pdf, 1, features)
        error = predicted - test_pdf[DELAY_MINUTES_COLUMN]
        mse = (error**2).mean()
        r2 = 1 - mse / test_pdf[DELAY_MINUTES_COLUMN].var(ddof=0)
        expected.append((name, len(test_pdf), mse**0.5, error.abs().mean(), r2))
    assert_same_rows(
        collect_sorted_rows(queries.compare_feature_sets(spark, folder)), expected
    )


def test_feature_importances_are_normalized_absolute_coefficients(spark, folder, local):
    magnitudes = dense.ridge(local, 1).drop("intercept").abs()
    actual = dict(queries.feature_importance(spark, folder).collect())
    assert actual == pytest.approx((magnitudes / magnitudes.sum()).to_dict(), abs=1e-10)


def test_new_deliveries_are_scored_with_training_statistics(spark, folder, local):
    updates_pdf = build_examples(
        read_dataset(spark, folder, "flight_updates"), ["delivered_on"]
    ).toPandas()
    expected = []
    for day, group in updates_pdf.groupby("delivered_on"):
        predicted = dense.build_design_matrix(group, local) @ dense.ridge(local, 1)
        error = predicted - group[DELAY_MINUTES_COLUMN]
        unseen_count = (~group["origin"].isin(local["origin"])).sum()
        rmse = (error**2).mean() ** 0.5
        expected.append(
            (day, len(group), unseen_count, predicted.mean(), rmse, error.abs().mean())
        )
    assert_same_rows(
        collect_sorted_rows(queries.train_then_score_deliveries(spark, folder)),
        expected,
    )


def test_save_load_round_trip_preserves_predictions(spark, examples, tmp_path):
    with pytest.raises(MissingModelError):
        LinearRegressor.load(spark, str(tmp_path))
    model = fit_ridge(examples)
    model.save(str(tmp_path))
    loaded = LinearRegressor.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.predict(examples)) == collect_sorted_rows(
        model.predict(examples)
    )


@pytest.mark.parametrize("tune", [tune_ridge, tune_logistic])
def test_empty_fold_raises_training_data_error(examples, tune):
    with pytest.raises(TrainingDataError, match="fold 2 is empty"):
        tune(examples.withColumn("fold", col("record_id") % 2), 3)


def test_missing_class_raises_training_data_error(examples):
    with pytest.raises(TrainingDataError, match="both classes"):
        fit_logistic(examples.where(col(LABEL_COLUMN) == 1))
    with pytest.raises(TrainingDataError, match="outside fold 0"):
        tune_logistic(examples.withColumn("fold", col(LABEL_COLUMN)), 2)


@pytest.mark.parametrize("target", [LABEL_COLUMN, DELAY_MINUTES_COLUMN])
def test_encoding_rejects_target_as_feature(examples, target):
    with pytest.raises(ValueError, match="targets"):
        Encoding.fit(examples, ["distance", target])
