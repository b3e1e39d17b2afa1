"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is kept there outlives any executor. A job removes the `workspace` that it made, but not
its results: returned DataFrames still read those, so give the folder an expiry rule of its own.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from uuid import uuid4

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from holdshort.errors import HoldshortError
from holdshort.session import defaults
from holdshort.sources.files import Folder
from holdshort.sources.table import Table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STATES_PER_CHECKPOINT = 10

# Shuffle files are not needed once a step is written. Small batches limit Python worker memory.
WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared scratch directory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise HoldshortError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="holdshort-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid4().hex}"


def new_scratch_table(spark: SparkSession, label: str) -> Table:
    """Return a new, unwritten table in the scratch directory."""
    return Table(spark, new_scratch_path(spark, label))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage as Parquet and reading it back."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@dataclass(frozen=True)
class Workspace:
    """A directory for one job's intermediate tables."""

    url: str

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but the result is readable only until the workspace closes."""
        return _write_and_read_back(rows, f"{self.url}/{uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace in the scratch directory and delete it on exit."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"{label}-{uuid4().hex}"
    try:
        with defaults(spark, WORKSPACE_SETTINGS):
            yield Workspace(shared_folder.url_of(name))
    finally:
        shared_folder.remove(name)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_dir = Folder(spark, get_shared_folder(spark)).url
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(checkpoint_dir):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to truncate lineage. Unlike `materialize`, preserve partitioning and order."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def evolving(spark: SparkSession) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that persists the state RDD of each iteration of a loop.

    The caller must materialize each state before creating the next. The last two states stay
    cached. Periodic checkpoints bound recomputation after executor loss, and each checkpoint
    created here is deleted once no state depends on it.
    """
    _ensure_checkpoint_dir(spark)
    persisted_rdds = []
    checkpointed_rdds = []
    iterations = count(1)

    def evict_old_states(num_retained: int) -> None:
        while len(persisted_rdds) > num_retained:
            persisted_rdds.pop(0).unpersist()
        while len(checkpointed_rdds) > num_retained:
            if checkpoint_path := checkpointed_rdds.pop(0).getCheckpointFile():
                parent, name = checkpoint_path.rsplit("/", 1)
                Folder(spark, parent).remove(name)

    def persist_state(state: RDD) -> RDD:
        persisted_rdds.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        if next(iterations) % STATES_PER_CHECKPOINT == 0:
            state.checkpoint()
            checkpointed_rdds.append(state)
        evict_old_states(2)
        return state

    try:
        yield persist_state
    finally:
        evict_old_states(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
