"""Feature binning for tree models: one bin code per column, with duplicate rows counted together.

A numeric code identifies the bin between two candidate split thresholds. A categorical code
identifies the active one-hot indicator, so row width does not depend on cardinality.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    isnan,
    isnull,
    lit,
    posexplode,
    raise_error,
    row_number,
    when,
)
from pyspark.sql.window import Window

from holdshort.models.levels import BinLayout


def compute_split_thresholds(
    df: DataFrame, numeric_columns: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Return the candidate split thresholds for each numeric column.

    Thresholds are midpoints between adjacent distinct values. Columns with more than ``max_bins``
    distinct values use only the midpoints nearest to their quantiles.
    """
    if not numeric_columns:
        return {}
    values = array(*(col(name).cast("double") for name in numeric_columns))
    grouped = df.select(posexplode(values).alias("place", "value")).groupBy(
        "place", "value"
    )
    column_window = Window.partitionBy("place")
    ordered_window = column_window.orderBy("value")
    rank = F.sum("count").over(ordered_window) - col("count") / 2
    quantile = floor(rank * max_bins / F.sum("count").over(column_window))
    is_low_cardinality = count("*").over(column_window) <= max_bins
    binned_df = grouped.count().withColumn(
        "bin",
        when(is_low_cardinality, row_number().over(ordered_window)).otherwise(quantile),
    )
    ranges_df = binned_df.groupBy("place", "bin").agg(F.min("value"), F.max("value"))
    thresholds = {name: [] for name in numeric_columns}
    prev_max = {}
    for index, _, low, high in sorted(ranges_df.dropna().collect()):
        if index in prev_max:
            mid = prev_max[index] / 2 + low / 2
            thresholds[numeric_columns[index]].append(
                mid if mid < low else prev_max[index]
            )
        prev_max[index] = high
    return thresholds


def _raise_if_missing(name: str, value: Column) -> Column:
    is_missing = isnull(name) | isnan(name)
    return when(is_missing, raise_error(f"an example has no {name}")).otherwise(value)


@dataclass(frozen=True)
class Bins:
    """Split thresholds for each numeric column and categories for each categorical column."""

    thresholds: Mapping[str, Sequence[float]]
    categories: Mapping[str, Sequence[str]]

    @property
    def feature_count(self) -> int:
        """The total number of numeric features and one-hot indicators."""
        return len(self.thresholds) + sum(map(len, self.categories.values()))

    @cached_property
    def layout(self) -> BinLayout:
        """The code layout: numeric bins, then each column's categories and missing-value code."""
        codes, feature = [], len(self.thresholds)
        for column, thresholds in enumerate(self.thresholds.values()):
            codes += [(column, column, len(codes))] * (len(thresholds) + 1)
        for column, categories in enumerate(
            self.categories.values(), len(self.thresholds)
        ):
            for indicator in [*range(feature, feature + len(categories)), -1]:
                codes.append((column, indicator, len(codes)))
            feature += len(categories)
        return BinLayout(*np.array(codes).T)

    def tally(self, df: DataFrame, target: str) -> DataFrame:
        """Group rows by bin codes and ``label``, with the row count in ``copies``.

        Each categorical column needs a ``<name>_place`` index column. Rows are grouped only if
        their labels are equal and no split can separate them.
        """
        bin_indices = []
        for name, thresholds in self.thresholds.items():
            # A value equal to a threshold belongs in the lower bin; Bucketizer would use the upper.
            edges = [math.nextafter(threshold, math.inf) for threshold in thresholds]
            bin_index = lit(0)
            if edges:
                bucketizer = Bucketizer(inputCol=name, outputCol=f"{name}_bin")
                df = bucketizer.setSplits([-math.inf, *edges, math.inf]).transform(df)
                bin_index = col(f"{name}_bin")
            bin_indices.append(_raise_if_missing(name, bin_index))
        bin_indices += [col(f"{name}_place") for name in self.categories]
        offsets = np.unique(self.layout.column, return_index=True)[1].tolist()
        codes = [
            (bin_index.cast("int") + offset).alias(f"code_{column}")
            for column, (bin_index, offset) in enumerate(zip(bin_indices, offsets))
        ]
        label = _raise_if_missing(target, col(target).cast("double")).alias("label")
        return df.groupBy(*codes, label).agg(count("*").alias("copies"))

    def decode(self, code: int) -> tuple[int, float | None]:
        """Return a code's feature index and upper bin threshold (None for an indicator)."""
        feature = int(self.layout.feature[code])
        thresholds = list(self.thresholds.values())
        is_numeric = feature < len(thresholds)
        return feature, (
            thresholds[feature][code - self.layout.first[code]] if is_numeric else None
        )
