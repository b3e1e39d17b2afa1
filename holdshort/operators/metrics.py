"""Model evaluation metrics, computed per group of label/score pairs.

A pair is a row with the ground truth in ``label`` and the model's prediction in ``score``. For a
classifier these are 0 or 1 and the positive-class probability; for a regressor, both are minutes.

ROC metrics need each group's scores sorted, but a window partitioned only by model would put all
its pairs in one task. Instead, labels are counted per distinct score, the scores are bucketed into
quantile ranges, and windows run only within a range or over a group's range totals.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.window import Window

from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES, is_delayed
from holdshort.functions.scores import confusion_ratios, log_loss, predicts_delay
from holdshort.session import get_parallelism
from holdshort.sources.scratch import materialize

RANGES_PER_CORE = 4
MIN_RANGES, MAX_RANGES = 64, 8_192

# Each class's scores are approximated by this many quantiles, with a rank error of at most
# 1 / accuracy. This bounds the AUC error by 1 / quantiles + 2 / accuracy, here 0.0014.
SKETCH_QUANTILES = 1_000
SKETCH_ACCURACY = 5_000

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
REGRESSION_METRICS = ("rmse", "mae", "r2")


def _join_scores_to_labels(
    scores: DataFrame, flights: DataFrame, task: str, label: Column, keep: Sequence[str]
) -> DataFrame:
    task_scores = scores.where((col("task") == task) & col("score").isNotNull())
    labelled_flights = flights.where(col("arrdelayminutes").isNotNull())
    labels = labelled_flights.select("record_id", label.alias("label"), *keep)
    # Force a sort-merge join: Spark underestimates the size of a narrow projection of a wide table
    # and would broadcast millions of labels.
    return task_scores.join(labels.hint("merge"), "record_id").select(
        "model", *keep, "label", "score"
    )


def build_classifier_pairs(
    scores: DataFrame,
    flights: DataFrame,
    keep: Sequence[str] = (),
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Join logged delay probabilities to each flight's binary delay label."""
    return _join_scores_to_labels(
        scores, flights, "cls", is_delayed(threshold_minutes), keep
    )


def build_regressor_pairs(
    scores: DataFrame, flights: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join logged delay predictions to each flight's actual arrival delay in minutes."""
    return _join_scores_to_labels(scores, flights, "reg", col("arrdelayminutes"), keep)


def confusion_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1."""
    actual = col("label") == 1
    predicted = predicts_delay(col("score"))
    counts = pairs.groupBy(*by).agg(
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    )
    return counts.withColumns(confusion_ratios())


def combine_confusion_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts from `confusion_metrics` per group and recompute the ratios."""
    counts = metrics.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in CONFUSION_COUNTS)
    )
    return counts.withColumns(confusion_ratios())


def pair_count() -> Column:
    """Return an expression for the number of pairs: the sum of a row's confusion matrix counts."""
    return sum(map(col, CONFUSION_COUNTS))


def mean_log_loss(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``pair_count`` and the unweighted mean ``log_loss``."""
    return pairs.groupBy(*by).agg(
        count("*").alias("pair_count"),
        avg(log_loss(col("label"), col("score"))).alias("log_loss"),
    )


def regression_metrics(
    pairs: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``pair_count``, any ``extra_aggs``, ``rmse``, ``mae`` and ``r2``.

    ``r2`` is null when all labels are equal.
    """
    error = col("score") - col("label")
    mse = avg(error * error)
    has_variance = F.max("label") > F.min("label")
    return pairs.groupBy(*by).agg(
        count("*").alias("pair_count"),
        *extra_aggs,
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(has_variance, 1 - try_divide(mse, var_pop("label"))).alias("r2"),
    )


def select_best_by_f1(metrics: DataFrame) -> DataFrame:
    """Return the ``model`` with the highest ``f1`` (first by name on ties), or no rows if empty."""
    best = metrics.agg(
        F.min(struct(-col("f1"), "model", "f1")).alias("best"),
        count("*").alias("models_compared"),
    )
    return best.where(col("models_compared") > 0).select(
        "best.model", "best.f1", "models_compared"
    )


def _count_labels_by_score(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*by, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _count_labels_with_score_range(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count labels per score and add ``score_range``, an ascending equal-frequency bucket index."""
    num_ranges = min(
        max(RANGES_PER_CORE * get_parallelism(pairs.sparkSession), MIN_RANGES),
        MAX_RANGES,
    )
    counts = materialize(_count_labels_by_score(pairs, by), "score-tally")
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    edges = counts.approxQuantile(
        "score", probabilities, relativeError=0.25 / num_ranges
    )
    splits = [-math.inf, *sorted(set(edges or [0.0])), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="score", outputCol="score_range"
    ).transform(counts)
    return bucketed.withColumn("score_range", col("score_range").cast("int"))


def _sum_above(count_col: str, partition_by: Sequence[str], order_by: str) -> Column:
    """Sum ``count_col`` over the window partition's rows with a strictly higher ``order_by``."""
    window = Window.partitionBy(*partition_by).orderBy(desc(order_by))
    return F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(count_col)


def _count_concordant_pairs(partition_by: Sequence[str]) -> Column:
    """Count how often the partition's positives outscore each row's negatives; ties count 0.5."""
    return col("negatives") * (
        _sum_above("positives", partition_by, "score") + col("positives") / 2
    )


def _roc_auc_expr() -> Column:
    comparisons = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum("wins"), comparisons).alias("roc_auc")


def classification_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `confusion_metrics` columns and exact ``roc_auc`` (null if a class is absent)."""
    range_cols = [*by, "score_range"]
    predicted = predicts_delay(col("score")).cast("long")
    range_totals = (
        _count_labels_with_score_range(pairs, by)
        .withColumn("wins", _count_concordant_pairs(range_cols))
        .groupBy(*range_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")),
            F.sum(predicted * col("positives")).alias("tp"),
            F.sum(predicted * col("negatives")).alias("fp"),
        )
    )
    cross_range_concordant = col("negatives").cast("double") * _sum_above(
        "positives", by, "score_range"
    )
    totals = (
        range_totals.withColumn("wins", col("wins") + cross_range_concordant)
        .groupBy(*by)
        .agg(
            F.sum("tp").alias("tp"),
            F.sum("fp").alias("fp"),
            F.sum(col("positives") - col("tp")).alias("fn"),
            F.sum(col("negatives") - col("fp")).alias("tn"),
            _roc_auc_expr(),
        )
    )
    ratios = (ratio.alias(name) for name, ratio in confusion_ratios().items())
    return totals.fillna(0, CONFUSION_COUNTS).select(
        *by, *CONFUSION_COUNTS, *ratios, "roc_auc"
    )


def roc_curve(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a ``threshold``.

    ``tp`` and ``fp`` count the pairs that score at or above the threshold.
    """
    range_cols = [*by, "score_range"]
    counts = _count_labels_with_score_range(pairs, by)
    group_window = Window.partitionBy(*by)
    range_key = struct(*range_cols).alias("range_key")
    offsets = (
        counts.groupBy(*range_cols)
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        .select(
            range_key,
            _sum_above("positives", by, "score_range").alias("positives_above"),
            _sum_above("negatives", by, "score_range").alias("negatives_above"),
            F.sum("positives").over(group_window).alias("all_positives"),
            F.sum("negatives").over(group_window).alias("all_negatives"),
        )
    )
    tp, fp = (
        col(f"{count_col}_above")
        + _sum_above(count_col, ["range_key"], "score")
        + col(count_col)
        for count_col in ("positives", "negatives")
    )
    points = counts.select("*", range_key).join(offsets, "range_key")
    return points.withColumns({"tp": tp, "fp": fp}).select(
        *by,
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "all_positives").alias("recall"),
        try_divide("fp", "all_negatives").alias("false_positive_rate"),
        (col("tp") / (col("tp") + col("fp"))).alias("precision"),
    )


def approximate_roc_auc(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact class sizes and ROC AUC to within 0.0014, in one pass without a full sort.

    Each class is summarized by a fixed number of quantiles. Unlike fixed-width bins, quantiles
    retain resolution where the scores are concentrated.
    """
    midpoints = (
        f"{(index + 0.5) / SKETCH_QUANTILES}D" for index in range(SKETCH_QUANTILES)
    )
    probabilities = expr(f"array({', '.join(midpoints)})")
    sketches = pairs.groupBy(*by, "label").agg(
        count("*").alias("class_size"),
        percentile_approx("score", probabilities, SKETCH_ACCURACY).alias("quantiles"),
    )
    class_sizes = {
        name: F.sum(when(col("label") == label, col("class_size")).otherwise(0))
        for name, label in (("delayed_pairs", 1), ("undelayed_pairs", 0))
    }
    quantile_scores = sketches.withColumns(
        {name: size.over(Window.partitionBy(*by)) for name, size in class_sizes.items()}
    ).withColumn("score", explode("quantiles"))
    group_cols = [*by, *class_sizes]
    counts = _count_labels_by_score(quantile_scores, group_cols).withColumn(
        "wins", _count_concordant_pairs(by)
    )
    return counts.groupBy(*group_cols).agg(_roc_auc_expr())
