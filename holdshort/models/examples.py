"""Select the rows used for model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES
from holdshort.operators.cleaning import clean, is_readable, with_derived_columns
from holdshort.operators.marts import select_features
from holdshort.sources.schemas import FLIGHT_NUMBER

LABEL_COLUMN = "is_delayed"
DELAY_MINUTES_COLUMN = "arrdelayminutes"

# The feature mart's five features, and a preset that excludes hour and weekday.
ALL_FEATURES = ("distance", FLIGHT_NUMBER, "dep_hour", "day_of_week", "origin")
NON_TEMPORAL_FEATURES = ("distance", FLIGHT_NUMBER, "origin")


def complete(mart_df: DataFrame, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
    """Drop rows that are missing any feature or either target."""
    return mart_df.dropna(subset=[*features, LABEL_COLUMN, DELAY_MINUTES_COLUMN])


def build_examples(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Build complete feature rows from raw flights, passing through the columns in ``keep``."""
    return complete(select_features(clean(raw_df), threshold_minutes, keep))


def scorable(raw_df: DataFrame) -> DataFrame:
    """Return the raw flights with no missing numeric features, regardless of flight outcome."""
    valid_df = raw_df.dropna(subset=["distance", FLIGHT_NUMBER]).where(is_readable())
    return with_derived_columns(valid_df)
