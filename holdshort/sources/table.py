"""Versioned Parquet tables with atomic commits.

Spark's built-in ``append`` and ``overwrite`` modes expose partial writes when a job fails. Here
every write is staged in a new directory and becomes visible only when a small manifest
references it::

    data/write_id=5f0c.../flightdate=2024-01-05/part-00000-....parquet
    versions/0000000003.json

Manifests list directories rather than files, so they grow with the number of writes and
partitions, not with data volume. A table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from holdshort.errors import (
    ChangedLoadError,
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
)
from holdshort.sources.files import Folder, for_each_file
from holdshort.sources.parquet import read_folders, write_folder
from holdshort.sources.schemas import quoted

WRITE_ID_COLUMN = "write_id"

# Directories written by this process, keyed by table URL. It never deletes any others.
_own_folders: dict[str, set[str]] = {}


class LoadStep(NamedTuple):
    """A numbered step in a named load. Each step is committed once, so retries are idempotent.

    ``extent`` describes the rows loaded up to this step, to verify that a retry has the same input.
    """

    load: str
    number: int = 0
    extent: str = ""


@dataclass(frozen=True)
class Segment:
    """The directory of data files produced by one write to one partition."""

    folder: str
    file_count: int
    size_bytes: int
    clustered_by: tuple[str, ...] = ()

    @property
    def partition(self) -> str:
        """The partition path, such as 'flightdate=2024-01-05'; empty if unpartitioned."""
        return "/".join(self.folder.split("/")[2:])

    def value_of(self, column: str) -> str:
        """Return a partition column's value as a string."""
        return unquote(
            dict(part.split("=") for part in self.partition.split("/"))[column]
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version -1 is the empty state before the first write."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    segments: tuple[Segment, ...] = ()
    progress: Mapping[str, int] = field(default_factory=dict)
    extents: Mapping[str, str] = field(default_factory=dict)
    number: int = -1
    published_at: datetime | None = None

    def includes(self, step: LoadStep | None) -> bool:
        """Return whether the step is committed. Raise if the latest step's extent has changed."""
        if step is None:
            return False
        last_step = self.progress.get(step.load, -1)
        extent = self.extents.get(step.load, step.extent)
        if step.number == last_step and step.extent != extent:
            raise ChangedLoadError(
                f"{step.load!r} has stored {extent}, but now has {step.extent}"
            )
        return step.number <= last_step

    def changed(
        self,
        add: Iterable[Segment] = (),
        drop: Iterable[Segment] = (),
        step: LoadStep | None = None,
    ) -> "Version":
        """Return an uncommitted copy with segments added or dropped and the step recorded."""
        dropped = set(drop)
        retained = (segment for segment in self.segments if segment not in dropped)
        progress = {**self.progress, step.load: step.number} if step else self.progress
        extents = (
            {**self.extents, step.load: step.extent}
            if step and step.extent
            else self.extents
        )
        return replace(
            self, segments=(*retained, *add), progress=progress, extents=extents
        )

    def only(self, segments: Iterable[Segment]) -> "Version":
        """Return a copy for reading only the given segments."""
        return replace(self, segments=tuple(segments))

    def where(self, column: str, predicate: Callable[[str], bool]) -> "Version":
        """Prune partitions whose string value fails ``predicate``; no-op for other columns."""
        if column not in self.partition_by:
            return self
        return self.only(
            segment for segment in self.segments if predicate(segment.value_of(column))
        )

    def partitions(self) -> dict[str, list[Segment]]:
        """Group the segments by partition."""
        by_partition: dict[str, list[Segment]] = {}
        for segment in self.segments:
            by_partition.setdefault(segment.partition, []).append(segment)
        return by_partition

    def to_json(self) -> str:
        """Serialize this version as a JSON manifest."""
        return json.dumps(
            {
                "number": self.number,
                "published_at": self.published_at.isoformat(),
                "schema": self.schema.jsonValue(),
                "partition_by": self.partition_by,
                "progress": self.progress,
                "extents": self.extents,
                "segments": [asdict(segment) for segment in self.segments],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialize a version from a JSON manifest."""
        manifest = json.loads(text)
        return cls(
            number=manifest["number"],
            published_at=datetime.fromisoformat(manifest["published_at"]),
            schema=StructType.fromJson(manifest["schema"]),
            partition_by=tuple(manifest["partition_by"]),
            progress=manifest["progress"],
            extents=manifest.get("extents", {}),
            segments=tuple(
                Segment(**{**entry, "clustered_by": tuple(entry["clustered_by"])})
                for entry in manifest["segments"]
            ),
        )


class News(NamedTuple):
    """The segments a downstream table must process, and the step to commit the result under.

    On the initial load and after a rewrite, this covers the full table and ``increment`` is False.
    """

    version: Version
    increment: bool
    step: LoadStep


def _manifest_name(number: int) -> str:
    return f"versions/{number:010d}.json"


def _column_definitions(schema: StructType) -> set[str]:
    return {f"{column.name} {column.dataType.simpleString()}" for column in schema}


class Table:
    """A versioned table. All state is stored under its path, so any process can open it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)
        # Committed manifests are immutable, so they are safe to cache.
        self._manifest = lru_cache(maxsize=2)(self.folder.read_text)
        self._seen_number = -1

    def _current_number(self) -> int:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self.folder.has(_manifest_name(number))

        latest, stride = self._seen_number, 1
        while not is_missing(latest + stride):
            latest, stride = latest + stride, 2 * stride
        latest += bisect_left(range(latest + 1, latest + stride), True, key=is_missing)
        self._seen_number = latest
        return latest

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.folder.has(_manifest_name(0))

    def version(self, number: int | None = None) -> Version:
        """Load the given version, defaulting to the current one."""
        current = self._current_number()
        number = current if number is None else number
        if not 0 <= number <= current:
            raise MissingTableError(f"there is no such table or version at {self.path}")
        return Version.from_json(self._manifest(_manifest_name(number)))

    def news_for(self, downstream: "Table") -> "News":
        """Return the segments that ``downstream`` must process to catch up with this table."""
        current = self.version()
        step = LoadStep(f"versions of {self.folder.url}", current.number)
        last_synced = (
            downstream.version().progress.get(step.load)
            if downstream.exists()
            else None
        )
        processed = () if last_synced is None else self.version(last_synced).segments
        append_only = last_synced is not None and set(processed) <= set(
            current.segments
        )
        return News(
            current.changed(drop=processed) if append_only else current,
            append_only,
            step,
        )

    def has_taken(self, step: LoadStep | None) -> bool:
        """Return whether the step has already been committed."""
        return step is not None and self.exists() and self.version().includes(step)

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        return map(self.version, range(self.version().number, -1, -1))

    def read(
        self, version: Version | None = None, *, positions: bool = False
    ) -> DataFrame:
        """Read a version, defaulting to the current one. Later writes do not affect the result.

        With ``positions``, add ``file_name`` and ``file_position`` columns that locate each row.
        """
        version = version or self.version()
        read_schema = StructType(
            [*version.schema, StructField(WRITE_ID_COLUMN, StringType())]
        )
        folders = [self.folder.url_of(segment.folder) for segment in version.segments]
        df = read_folders(self.spark, self.folder.url_of("data"), folders, read_schema)
        if not positions:
            return df.selectExpr(*map(quoted, version.schema.names))
        return df.select(
            *map(quoted, version.schema.names),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.row_index").alias("file_position"),
        )

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        step: LoadStep | None = None,
    ) -> None:
        """Append rows, creating the table if needed. Skip steps that are already committed."""
        base = self.base_for(df, partition_by)
        if not base.includes(step):
            self.publish(base.changed(add=self.stage(df, base), step=step))

    def overwrite(self, df: DataFrame, step: LoadStep | None = None) -> None:
        """Replace the table's data, schema and load progress. Old files remain until vacuumed."""
        base = self.version() if self.exists() else Version(df.schema)
        if not base.includes(step):
            truncated = replace(
                base, schema=df.schema, segments=(), progress={}, extents={}
            )
            self.publish(truncated.changed(add=self.stage(df, truncated), step=step))

    def base_for(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Version:
        """Validate the DataFrame's schema and return the base version to append it to.

        ``partition_by`` applies only to a new table; an existing table keeps its partitioning.
        """
        if not self.exists():
            return Version(df.schema, tuple(partition_by))
        base = self.version()
        expected = _column_definitions(base.schema)
        actual = _column_definitions(df.schema)
        if actual != expected:
            raise SchemaMismatchError(
                f"the rows do not fit {self.path}: they lack {sorted(expected - actual)}"
                f" and bring {sorted(actual - expected)}"
            )
        return base

    def stage(
        self, df: DataFrame, base: Version, clustered_by: Sequence[str] = ()
    ) -> list[Segment]:
        """Write rows to a new directory, invisible to readers until its segments are committed."""
        write_dir = f"data/{WRITE_ID_COLUMN}={uuid4().hex}"
        write_folder(
            df, self.folder.url_of(write_dir), base.partition_by, bool(clustered_by)
        )
        folders = self.folder.glob(write_dir + "/*=*" * len(base.partition_by))
        _own_folders.setdefault(self.folder.url, set()).update(folders)
        folder_stats = zip(folders, for_each_file(self.folder.usage, folders))
        return [
            Segment(name, *stats, tuple(clustered_by)) for name, stats in folder_stats
        ]

    def publish(self, pending: Version) -> Version:
        """Commit ``pending`` as the next version. Raise if another writer committed first."""
        version = replace(
            pending, number=pending.number + 1, published_at=datetime.now(timezone.utc)
        )
        if not self.folder.create_text(
            _manifest_name(version.number), version.to_json()
        ):
            raise ConcurrentWriteError(
                f"{self.path} already has a version {version.number}"
            )
        return version

    def stored_folders(self) -> list[str]:
        """List all segment directories: active, superseded, or orphaned by a failed write."""
        completed = self.folder.glob(
            "data" + "/*=*" * (1 + len(self.version().partition_by))
        )
        return completed + self.folder.glob("data/*/_temporary")

    def remove_own(self, unused_folders: Iterable[str]) -> list[str]:
        """Delete and return the ``unused_folders`` that were written by this process."""
        owned_folders = _own_folders.get(self.folder.url, set())
        removed = sorted(owned_folders.intersection(unused_folders))
        for name in removed:
            self.folder.remove(name)
            owned_folders.remove(name)
        return removed
