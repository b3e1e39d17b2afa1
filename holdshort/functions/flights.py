"""Column expressions that parse and derive flight fields. None fail on malformed strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, substring, weekday, when

DELAY_THRESHOLD_MINUTES = 15

# Source formats: dates are yyyy-MM-dd (year 0 is invalid), times are HHmm, and
# midnight is encoded as the end of the day.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HOUR_PATTERN = r"\A[0-9](?:[0-9]|\z)"
MIDNIGHT = "2400"


def parse_flight_date() -> Column:
    """Parse ``flightdate``, returning null unless it is a valid date in exact yyyy-MM-dd format."""
    raw_date = col("flightdate")
    return when(raw_date.rlike(DATE_PATTERN), raw_date.try_cast("date"))


def has_departure_hour() -> Column:
    """Return whether ``deptime`` is a single digit or starts with two digits."""
    return col("deptime").rlike(HOUR_PATTERN)


def parse_departure_hour() -> Column:
    """Parse the hour from the first two digits of a ``deptime`` that passes `has_departure_hour`.

    Midnight maps to 0. Malformed values are not corrected: the unpadded '705' returns 70.
    """
    raw_time = col("deptime")
    return when(raw_time == MIDNIGHT, 0).otherwise(
        substring(raw_time, 1, 2).try_cast("int")
    )


def iso_weekday(date: Column) -> Column:
    """Return the ISO day of the week, where Monday is 1 and Sunday is 7."""
    return weekday(date) + 1


def route() -> Column:
    """Concatenate origin and destination, returning null if either is null."""
    return concat("origin", "dest")


def is_delayed(threshold_minutes: float | Column = DELAY_THRESHOLD_MINUTES) -> Column:
    """Return 1 if the arrival delay is at least ``threshold_minutes``, otherwise 0."""
    return when(col("arrdelayminutes") >= threshold_minutes, 1).otherwise(0)
