"""Naive in-memory reference implementations to test the models against."""

import numpy as np
import pandas as pd

from holdshort.models.examples import ALL_FEATURES, LABEL_COLUMN, DELAY_MINUTES_COLUMN


def build_design_matrix(pdf, training, features=ALL_FEATURES):
    columns = {"intercept": np.ones(len(pdf))}
    for name in features:
        if training[name].dtype == object:
            columns |= {
                f"{name}={category}": pdf[name] == category
                for category in sorted(set(training[name]))
            }
        else:
            columns[name] = (pdf[name] - training[name].mean()) / (
                training[name].std(ddof=0) or 1
            )
    return pd.DataFrame(columns).astype(float)


def _penalty_matrix(design, strength):
    return np.diag([0, *[strength] * (design.shape[1] - 1)])


def ridge(training, alpha, features=ALL_FEATURES):
    design = build_design_matrix(training, training, features)
    normal_matrix = design.T @ design + _penalty_matrix(design, alpha)
    return pd.Series(
        np.linalg.solve(normal_matrix, design.T @ training[DELAY_MINUTES_COLUMN]),
        design.columns,
    )


def logistic(training, c, features=ALL_FEATURES):
    design_pdf = build_design_matrix(training, training, features)
    labels = training[LABEL_COLUMN].to_numpy()
    design = design_pdf.to_numpy()
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (probs - labels))
            + _penalty_matrix(design, 1 / c) @ coefficients
        )
        hessian = design.T * (weights * probs * (1 - probs)) @ design + _penalty_matrix(
            design, 1 / c
        )
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return pd.Series(coefficients, design_pdf.columns)


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def cross_validate(examples, fit_fn, hyperparameter, loss_fn):
    losses = []
    for fold in range(3):
        is_held_out = examples["record_id"] % 3 == fold
        training = examples[~is_held_out]
        held_out = examples[is_held_out]
        losses.append(
            loss_fn(
                held_out,
                build_design_matrix(held_out, training)
                @ fit_fn(training, hyperparameter),
            ).mean()
        )
    return np.mean(losses)
