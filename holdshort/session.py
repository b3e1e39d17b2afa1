"""Spark session setup and parallelism helpers."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16
SMALL_INPUT_BYTES_PER_CORE = 1024**2

# Joins and partitioned writes rely on adaptive query execution to split skewed keys and dates.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Number of active contexts using each (session ID, config key) set by `defaults`.
_default_ref_counts: Counter[tuple[str, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("holdshort").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session.

    If contexts overlap, including across threads, the first value set stays in effect until the
    last context using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _defaults_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        managed_keys = [
            key
            for key in settings
            if key in unset_keys or (session_id, key) in _default_ref_counts
        ]
        _default_ref_counts.update((session_id, key) for key in managed_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_ref_counts[session_id, key] -= 1
                if not _default_ref_counts[session_id, key]:
                    del _default_ref_counts[session_id, key]
                    spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is useful for sizing tasks but is not a bound."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work runs on all cores."""
    parallelism = get_parallelism(df.sparkSession)
    is_small = estimate_size_bytes(df) < parallelism * SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(parallelism) if is_small else df


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    This lets one job's straggler tasks overlap with other jobs. If a job fails or is cancelled,
    the remaining jobs are cancelled and its error is raised.
    """
    sc = spark.sparkContext
    tag = f"holdshort-{uuid4().hex}"

    def run_with_tag(job: Callable[[], T]) -> T:
        sc.addJobTag(tag)
        return job()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for job in jobs
        ]
        finished, running = wait(futures, return_when=FIRST_EXCEPTION)
        while running := [future for future in running if not future.cancel()]:
            sc.cancelJobsWithTag(tag)
            running = wait(running, timeout=0.1).not_done
    for future in finished:
        future.result()
    return [future.result() for future in futures]
