"""Bounded sampling of labelled text for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)


def sample_excerpts(
    df: DataFrame, label_col: str, max_per_label: int, max_chars: int
) -> DataFrame:
    """Sample up to ``max_per_label`` (label, slot, excerpt) rows for each label.

    Excerpts have at most ``max_chars`` characters. Hashing the text determines its slot, its
    excerpt offset and which text is selected per slot. The sample is therefore independent of ids
    and file layout, duplicates count once, and each task shuffles one row per slot regardless of
    label skew. Rows with a null label or with null or empty text are excluded.
    """
    text_hash = xxhash64("text")
    start = 1 + pmod(F.hash("text"), greatest(length("text") - max_chars + 1, lit(1)))
    candidates = df.where(col(label_col).isNotNull() & (col("text") != "")).select(
        col(label_col).cast("string").alias("label"),
        pmod(text_hash, lit(max_per_label)).alias("slot"),
        struct(text_hash, substring("text", start, max_chars).alias("excerpt")).alias(
            "entry"
        ),
    )
    return candidates.groupBy("label", "slot").agg(
        F.min("entry")["excerpt"].alias("excerpt")
    )
