"""Linear models represented as weight tables, whether trained by this package or imported."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    substr,
    substring_index,
    try_divide,
)
from pyspark.sql.window import Window

from holdshort.errors import MissingModelError
from holdshort.functions.scores import sigmoid
from holdshort.models.encoding import Encoding, Features, Scale, indicator_name
from holdshort.models.examples import ALL_FEATURES
from holdshort.sources.schemas import WEIGHT_SCHEMA
from holdshort.sources.small import create_local_df
from holdshort.sources.table import Table

INTERCEPT = "intercept"
TOP_FEATURES = 10


@dataclass(frozen=True)
class LinearModel:
    """Model weights with their scaling parameters, categories and input columns.

    ``weights`` has one row per ``feature``: 'intercept', a numeric column's name, or an
    indicator such as 'origin=SJQ'. Missing terms contribute zero.
    """

    weights: DataFrame
    columns: Sequence[str] = ALL_FEATURES

    @classmethod
    def of(cls, spark: SparkSession, encoding: Encoding, coefficients: Sequence[float]):
        """Build a model from the intercept followed by one coefficient per encoded feature."""
        rows = [
            (name, *encoding.scales.get(name, Scale(0.0, 1.0)), float(weight))
            for name, weight in zip(
                [INTERCEPT, *encoding.positions], coefficients, strict=True
            )
        ]
        return cls(create_local_df(spark, rows, WEIGHT_SCHEMA), encoding.columns)

    @classmethod
    def named(
        cls, models_df: DataFrame, name: str, columns: Sequence[str] = ALL_FEATURES
    ):
        """Select one ``model`` by name from a table of weights for multiple models."""
        return cls(
            models_df.where(col("model") == name).select(*WEIGHT_SCHEMA.names), columns
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        """Load the model that `save` wrote to ``path``."""
        table = Table(spark, path)
        if not table.exists():
            raise MissingModelError(f"no trained model has been saved at {path}")
        weights_df = table.read()
        columns = (
            weights_df.select(substring_index("feature", "=", 1)).distinct().collect()
        )
        return cls(weights_df, sorted(name for (name,) in columns if name != INTERCEPT))

    def save(self, path: str) -> None:
        """Save the model with its scaling parameters and categories."""
        Table(self.weights.sparkSession, path).overwrite(self.weights.coalesce(1))

    def coefficients(self) -> DataFrame:
        """Return each ``feature`` with its ``coefficient`` on the standardized scale."""
        return self.weights.select("feature", col("weight").alias("coefficient"))

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the sum of all terms as ``margin``, and ``known_<column>`` per categorical column.

        The few numeric terms are inlined as literals in the query plan. Indicator weights are
        joined, and Spark broadcasts them only if their known size is small enough.
        """
        features = Features.of(df, sorted(self.columns))
        feature = col("feature")
        margin = lit(0.0)
        numeric_terms_df = self.weights.where(
            feature.isin(INTERCEPT, *features.numbers)
        )
        for term in sorted(numeric_terms_df.collect()):
            if term.feature == INTERCEPT:
                margin += term.weight
            else:
                margin += term.weight * (col(term.feature) - term.center) / term.spread
        scored_df = df.withColumn("margin", margin)
        for column in features.texts:
            prefix = indicator_name(column, "")
            indicators_df = self.weights.where(feature.startswith(prefix)).select(
                substr(feature, lit(len(prefix) + 1)).alias("category"),
                col("weight").alias("category_weight"),
            )
            weight = col("category_weight")
            scored_df = (
                scored_df.join(indicators_df, col(column) == col("category"), "left")
                .withColumn("margin", col("margin") + coalesce(weight, lit(0.0)))
                .withColumn(f"known_{column}", weight.isNotNull())
                .drop("category", "category_weight")
            )
        return scored_df


class LinearClassifier(LinearModel):
    """A model whose margin is the log odds of a delay."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the delay ``probability`` and a binary ``prediction`` (1 or 0)."""
        margin = col("margin")
        scores = {
            "probability": sigmoid(margin),
            "prediction": (margin > 0).cast("int"),
        }
        return self.with_margin(df).withColumns(scores).drop("margin")


class LinearRegressor(LinearModel):
    """A model whose margin is the delay in minutes."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which may be negative."""
        return (
            self.with_margin(df).withColumn("prediction", col("margin")).drop("margin")
        )


def compute_importances(weights_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop the intercept and add each feature's share of its model's total absolute weight.

    ``by`` identifies the model. Each window partition holds only one model's coefficients, not
    data rows.
    """
    abs_weight = F.abs("weight")
    importance = try_divide(abs_weight, F.sum(abs_weight).over(Window.partitionBy(*by)))
    return weights_df.where(col("feature") != INTERCEPT).withColumn(
        "importance", importance
    )


def top_features(
    weights_df: DataFrame, by: Sequence[str] = (), top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return each model's most important features, ranked in ``place``; break ties by name."""
    rank_window = Window.partitionBy(*by).orderBy(F.abs("weight").desc(), "feature")
    return (
        compute_importances(weights_df, by)
        .select(
            *by,
            row_number().over(rank_window).alias("place"),
            "feature",
            "weight",
            "importance",
        )
        .where(col("place") <= top_n)
    )


def export_importances(importances_df: DataFrame, path: str) -> None:
    """Write ``feature`` and ``importance`` to one CSV file in a new directory, largest first."""
    sorted_df = importances_df.coalesce(1).sortWithinPartitions(
        desc("importance"), "feature"
    )
    sorted_df.select("feature", "importance").write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
