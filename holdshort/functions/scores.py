"""Column expressions for model scores and confusion matrix metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

DECISION_THRESHOLD = 0.5

# Clipping bound that keeps log loss finite when the true label is given zero probability.
MIN_PROBABILITY = 1e-15


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def predicts_delay(probability: Column) -> Column:
    """Return whether the probability exceeds the decision threshold; exactly 0.5 does not."""
    return probability > DECISION_THRESHOLD


def log_loss(label: Column, probability: Column) -> Column:
    """Return the negative natural log of the probability assigned to the true label."""
    likelihood = when(label == 1, probability).otherwise(1 - probability)
    return 0.0 - log(least(greatest(likelihood, lit(MIN_PROBABILITY)), lit(1.0)))


def confusion_ratios() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from columns ``tp``, ``fp``, ``fn`` and ``tn``.

    These are binary metrics with delayed as the positive class. A zero denominator yields 0.
    """
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    fractions = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: coalesce(try_divide(numerator, denominator), lit(0.0))
        for name, (numerator, denominator) in fractions.items()
    }
