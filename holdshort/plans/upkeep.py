"""Table maintenance: clustering, compaction and vacuum. None of these change the table's rows.

Rewrites go to new files and are committed atomically, so readers never see partial results.
Replaced files are retained for in-flight readers.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, xxhash64

from holdshort.operators.file_reports import RETENTION, TARGET_FILE_BYTES
from holdshort.session import get_parallelism
from holdshort.sources.small import fetch_summary
from holdshort.sources.table import WRITE_ID_COLUMN, Segment, Table, Version

log = logging.getLogger(__name__)

CLUSTER_BY = ("route",)

# Partitions are rewritten and committed in batches of about this size, which limits both the
# shuffle size and the work lost on failure.
BYTES_PER_WAVE = 1024**4

# Duplicate rows compress to almost nothing, so a byte limit alone would not bound a task's sort.
MAX_SORT_ROWS = 20_000_000


@dataclass(frozen=True)
class VacuumReport:
    """Expired folders, relative to the table path, that were deleted or need manual removal."""

    removed: list[str]
    left_to_remove: list[str]


class _Rewrite(NamedTuple):
    """The segments to rewrite in one partition and the sort order of the output."""

    segments: Sequence[Segment]
    order: tuple[str, ...]
    rows_to_sort: int = 0

    def files(self, target_bytes: int) -> int:
        """Return the number of output files needed, regardless of the number of cores."""
        files_for_row_limit = math.ceil(self.rows_to_sort / MAX_SORT_ROWS)
        return max(
            math.ceil(_total_size_bytes(self.segments) / target_bytes),
            files_for_row_limit,
        )

    def would_shrink(self, target_bytes: int) -> bool:
        """Return whether the rewrite would reduce the file count.

        Allows one extra file for a large partition, as range and partition boundaries may differ.
        """
        num_files = self.files(target_bytes)
        return _total_file_count(self.segments) > (
            num_files + 1 if num_files > 1 else 1
        )


def _total_file_count(segments: Sequence[Segment]) -> int:
    return sum(segment.file_count for segment in segments)


def _total_size_bytes(segments: Sequence[Segment]) -> int:
    return sum(segment.size_bytes for segment in segments)


def _with_row_counts(
    table: Table, version: Version, rewrites: Sequence[_Rewrite]
) -> list[_Rewrite]:
    """Populate ``rows_to_sort``, skipping single-file inputs, which already fit in one task."""
    segments_to_count = [
        r.segments for r in rewrites if r.order and _total_file_count(r.segments) > 1
    ]
    row_counts = Counter()
    if segments_to_count:
        df = table.read(version.only(chain(*segments_to_count)), positions=True)
        folder = regexp_extract("file_name", f".*(data/{WRITE_ID_COLUMN}=.*)/", 1)
        summary = fetch_summary(df.groupBy(folder).count(), "folders").to_pydict()
        row_counts.update(
            {unquote(name): count for name, count in zip(*summary.values())}
        )
    return [
        r._replace(rows_to_sort=sum(row_counts[seg.folder] for seg in r.segments))
        for r in rewrites
    ]


def _repartition_to_single_files(
    table: Table, version: Version, target_bytes: int
) -> DataFrame:
    """Shuffle each table partition into a single task. Each partition must fit in one file."""
    usable_cores = min(get_parallelism(table.spark), len(version.partitions()))
    num_tasks = max(
        math.ceil(_total_size_bytes(version.segments) / target_bytes), usable_cores
    )
    return table.read(version).repartition(num_tasks, *version.partition_by)


def _repartition_by_range(
    table: Table, version: Version, sort_cols: Sequence[str], num_tasks: int
) -> DataFrame:
    """Split large partitions into ranges of ``sort_cols``, each at most about one file in size.

    A hash of each row's file name and position breaks ties, so a skewed key spans adjacent files.
    """
    tiebreaker = xxhash64("file_name", "file_position").alias("place_hash")
    df = table.read(version, positions=True).select(*version.schema.names, tiebreaker)
    repartitioned_df = df.repartitionByRange(
        num_tasks, *version.partition_by, *sort_cols, "place_hash"
    )
    return repartitioned_df.drop("place_hash")


def _batch_rewrites(rewrites: Sequence[_Rewrite]) -> list[list[_Rewrite]]:
    batches, planned_bytes = defaultdict(list), 0
    for rewrite in rewrites:
        batches[planned_bytes // BYTES_PER_WAVE].append(rewrite)
        planned_bytes += _total_size_bytes(rewrite.segments)
    return list(batches.values())


def _execute_rewrites(
    table: Table, version: Version, rewrites: Sequence[_Rewrite], target_bytes: int
) -> None:
    for batch in _batch_rewrites(rewrites):
        rewrites_by_layout = defaultdict(list)
        for rewrite in batch:
            rewrites_by_layout[rewrite.order, rewrite.files(target_bytes) <= 1].append(
                rewrite
            )
        for (sort_cols, fits_one_file), group in rewrites_by_layout.items():
            segments = [segment for rewrite in group for segment in rewrite.segments]
            if fits_one_file:
                df = _repartition_to_single_files(
                    table, version.only(segments), target_bytes
                )
            else:
                num_files = sum(rewrite.files(target_bytes) for rewrite in group)
                df = _repartition_by_range(
                    table, version.only(segments), sort_cols, num_files
                )
            if sort_cols:
                df = df.sortWithinPartitions(*version.partition_by, *sort_cols)
            version = version.changed(
                add=table.stage(df, version, sort_cols), drop=segments
            )
        version = table.publish(version)


def cluster(
    table: Table, by: Sequence[str] = CLUSTER_BY, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Sort each partition by the given columns into files with non-overlapping ranges.

    Partitions with no new rows since they were last clustered are skipped. Returns
    the number of partitions rewritten.
    """
    base_version = table.version()
    sort_cols = tuple(by)
    rewrites = [
        _Rewrite(segments, sort_cols)
        for segments in base_version.partitions().values()
        if len(segments) > 1 or segments[0].clustered_by != sort_cols
    ]
    _execute_rewrites(
        table,
        base_version,
        _with_row_counts(table, base_version, rewrites),
        target_bytes,
    )
    log.info(
        "%s: %d partitions clustered by %s",
        table.path,
        len(rewrites),
        ", ".join(sort_cols),
    )
    return len(rewrites)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact small files within each partition and return the number of partitions rewritten.

    Segments whose files average at least half the target size are skipped. If any input files
    are clustered, the output is clustered by the same columns.
    """
    base_version, rewrites = table.version(), []
    for segments in base_version.partitions().values():
        small_segments = [
            seg
            for seg in segments
            if 2 * seg.size_bytes < seg.file_count * target_bytes
        ]
        sort_cols = max(
            (seg.clustered_by for seg in small_segments), key=len, default=()
        )
        if (rewrite := _Rewrite(small_segments, sort_cols)).would_shrink(target_bytes):
            rewrites.append(rewrite)
    rewrites = [
        r
        for r in _with_row_counts(table, base_version, rewrites)
        if r.would_shrink(target_bytes)
    ]
    _execute_rewrites(table, base_version, rewrites, target_bytes)
    log.info("%s: %d partitions compacted", table.path, len(rewrites))
    return len(rewrites)


def vacuum(
    table: Table, retention: timedelta = RETENTION, now: datetime | None = None
) -> VacuumReport:
    """Clean up expired folders not referenced by any version active during the retention period.

    These hold replaced files and orphan files from failed writes. Only folders that the library
    wrote in the current process are deleted. Expired folders from earlier runs are reported for
    the storage owner to remove.
    """
    cutoff = (now or datetime.now(timezone.utc)) - retention
    referenced_folders = set()
    for version in table.history():
        referenced_folders.update(segment.folder for segment in version.segments)
        if version.published_at < cutoff:
            break
    expired = {
        name
        for name in table.stored_folders()
        if name not in referenced_folders and table.folder.modified_at(name) < cutoff
    }
    removed = table.remove_own(expired)
    log.info(
        "%s: %d folders expired, %d removed", table.path, len(expired), len(removed)
    )
    return VacuumReport(removed, sorted(expired.difference(removed)))


def maintain(
    spark: SparkSession,
    table_path: str,
    *,
    cluster_by: Sequence[str] = CLUSTER_BY,
    target_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
) -> VacuumReport:
    """Run `cluster` (unless ``cluster_by`` is empty), `compact` and `vacuum` on a table."""
    table = Table(spark, table_path)
    if cluster_by:
        cluster(table, cluster_by, target_bytes)
    compact(table, target_bytes)
    return vacuum(table, retention)


def count_data_files(table: Table) -> tuple[int, int]:
    """Return the number of data files in the current version and the total number in storage."""
    active_files = sum(segment.file_count for segment in table.version().segments)
    return active_files, sum(
        table.folder.usage(name)[0] for name in table.stored_folders()
    )
