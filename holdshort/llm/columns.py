"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    transform,
    translate,
    when,
    xxhash64,
)

HASH_COLUMNS = ["hash_high", "hash_low"]


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses the equivalent but much faster `lower`."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def hash_128(*columns: Column) -> list[Column]:
    """Return a 128-bit hash as the two `HASH_COLUMNS`; 64 bits collide over billions of values."""
    return [
        xxhash64(lit(seed), *columns).alias(name)
        for seed, name in enumerate(HASH_COLUMNS)
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would recompute it at each use in a lambda."""
    return transform(array(value), body)[0]
