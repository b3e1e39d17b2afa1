"""Feature encoding: standardized numeric features followed by one-hot category indicators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, lit, stack, stddev_pop
from pyspark.sql.types import NumericType, StringType

from holdshort.models.examples import LABEL_COLUMN, DELAY_MINUTES_COLUMN
from holdshort.sources.small import collect_distinct_values, create_local_df


def indicator_name(column: str, category: str) -> str:
    """Return the one-hot feature name for a category, such as 'origin=SJQ'."""
    return f"{column}={category}"


class Features(NamedTuple):
    """Feature columns by type: numeric (standardized) and categorical (one-hot encoded)."""

    numbers: tuple[str, ...]
    texts: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Features":
        """Split columns by data type. Both targets are rejected to prevent target leakage."""
        if {LABEL_COLUMN, DELAY_MINUTES_COLUMN} & set(columns):
            raise ValueError(
                f"{LABEL_COLUMN} and {DELAY_MINUTES_COLUMN} are targets and cannot be features"
            )
        dtypes = {name: df.schema[name].dataType for name in columns}
        numeric = tuple(
            name for name in dtypes if isinstance(dtypes[name], NumericType)
        )
        categorical = tuple(
            name for name in dtypes if isinstance(dtypes[name], StringType)
        )
        if unsupported := sorted(set(columns) - {*numeric, *categorical}):
            raise ValueError(f"features must be numbers or text, unlike {unsupported}")
        return cls(numeric, categorical)


class Scale(NamedTuple):
    """Standardization parameters: a value x is scaled to (x - center) / spread."""

    center: float | None
    spread: float

    @classmethod
    def of(
        cls, mean: float | None, stddev: float | None, low: float, high: float
    ) -> "Scale":
        """Build a scale from training statistics.

        Constant columns are detected by their range, which is unaffected by rounding error.
        """
        return cls(low, 1.0) if low == high else cls(mean, stddev or 1.0)


@dataclass(frozen=True)
class Encoding:
    """Scales and categories fitted on the training data. Encoding other data never updates them."""

    scales: Mapping[str, Scale]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Encoding":
        """Compute means, population standard deviations and categories, ignoring nulls."""
        features = Features.of(train_df, columns)
        scales = {}
        if features.numbers:
            statistics = (
                array(avg(name), stddev_pop(name), F.min(name), F.max(name))
                for name in features.numbers
            )
            row = train_df.agg(
                *(values.cast("array<double>") for values in statistics)
            ).first()
            scales = {
                name: Scale.of(*values) for name, values in zip(features.numbers, row)
            }
        return cls(
            scales,
            {name: collect_distinct_values(train_df, name) for name in features.texts},
        )

    @property
    def columns(self) -> list[str]:
        """The feature columns that the encoding reads."""
        return [*self.scales, *self.categories]

    @cached_property
    def positions(self) -> dict[str, int]:
        """Each feature's index in the vector. Categories are ordered by code point."""
        indicators = (
            indicator_name(column, category)
            for column, categories in self.categories.items()
            for category in categories
        )
        return {
            name: position for position, name in enumerate([*self.scales, *indicators])
        }

    def standardized(self, column: str) -> Column:
        """Standardize a numeric column; null if the input is null or training had no values."""
        center, scale = self.scales[column]
        return (col(column) - lit(center).cast("double")) / scale

    def with_position(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add column ``name`` with each category's one-hot index, or null for an unknown category.

        Spark knows the size of the lookup table and broadcasts it only if it is small.
        """
        indices = [
            (category, self.positions[indicator_name(column, category)])
            for category in self.categories[column]
        ]
        lookup_df = create_local_df(
            df.sparkSession, indices, f"`{column}` STRING, `{name}` INT"
        )
        return df.join(lookup_df, column, "left").select(*df.columns, name)

    def entries(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return feature vectors in sparse long format: ``position``, ``feature`` and ``value``.

        Each input row produces an entry per numeric feature and a 1 for each known category.
        """
        entries = [
            (lit(self.positions[name]), lit(name), self.standardized(name))
            for name in self.scales
        ]
        for column in self.categories:
            df = self.with_position(df, column, f"{column}_position")
            name = concat(lit(indicator_name(column, "")), column)
            entries.append((col(f"{column}_position"), name, lit(1.0)))
        stacked = stack(
            lit(len(entries)), *(field for entry in entries for field in entry)
        )
        long_df = df.select(*keep, stacked.alias("position", "feature", "value"))
        return long_df.where(col("position").isNotNull())
