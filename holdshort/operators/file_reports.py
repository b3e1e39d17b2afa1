"""Maintenance reports for a table too large to inspect file by file.

The reports are read-only and use two DataFrames: the table's commit log (``commit_version``,
``committed_at``, ``file_action``, ``file_path``, ``flightdate``, ``size_bytes``) and its
directory listing (``file_path``, ``size_bytes``, ``modified_at``).
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

TARGET_FILE_BYTES = 100 * 1024 * 1024
RETENTION = timedelta(hours=24)

HIDDEN_PATH_PATTERN = r"(?:\A|/)[._]"


def _get_latest_actions(commits: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each file's latest action, with ``live`` set if it is an add."""
    return commits.groupBy("file_path").agg(
        max_by(col("file_action") == "add", "commit_version").alias("live"),
        *(max_by(name, "commit_version").alias(name) for name in columns),
    )


def find_expired_files(
    listing: DataFrame,
    commits: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return the listed files that are eligible for deletion, with the ``reason``.

    A file is 'removed' if it was removed from the table before the retention cutoff, and
    'untracked' if no commit references it and it was last modified before the cutoff. Hidden
    files are skipped. ``now`` must use the same time zone as the inputs' naive timestamps.
    """
    cutoff = lit((now - retention).isoformat()).cast("timestamp_ntz")
    is_live = col("live")
    reason = when(~is_live & (col("committed_at") < cutoff), "removed").when(
        is_live.isNull() & (col("modified_at") < cutoff), "untracked"
    )
    return (
        listing.where(~col("file_path").rlike(HIDDEN_PATH_PATTERN))
        .join(_get_latest_actions(commits, "committed_at"), "file_path", "left")
        .select("file_path", "size_bytes", reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def small_files(commits: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Summarize live and undersized files per flight date, flagging dates that need compaction."""
    size = col("size_bytes")
    return (
        _get_latest_actions(commits, "flightdate", "size_bytes")
        .where("live")
        .groupBy("flightdate")
        .agg(
            count("*").alias("live_files"),
            F.sum(size).alias("live_bytes"),
            count_if(size < target_bytes).alias("small_files"),
            F.sum(when(size < target_bytes, size).otherwise(0)).alias("small_bytes"),
        )
        .withColumn("needs_compaction", col("small_files") >= 2)
    )
