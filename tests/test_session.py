import time
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from holdshort.errors import HoldshortError, TooManyRowsError
from holdshort.session import run_concurrently, defaults
from holdshort.sources.scratch import (
    checkpoint,
    materialize,
    get_shared_folder,
    workspace,
)
from holdshort.sources.small import fetch_summary


def test_defaults_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_default_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as stack:
        with defaults(spark, {config_key: "3"}):
            stack.enter_context(defaults(spark, {config_key: "4"}))
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark, "test") as scratch:
        intermediate_df = scratch.store(spark.range(3))
        result_df = materialize(intermediate_df, "result")
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3


def test_run_concurrently_preserves_result_order(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(20)]
    ) == list(range(20))


def test_run_concurrently_cancels_other_jobs_on_failure(spark):
    def fail():
        raise KeyError("first")

    long_running_job = spark.range(10**13).selectExpr("max(hash(id))").collect
    start = time.monotonic()
    with pytest.raises(KeyError, match="first"):
        run_concurrently(spark, [long_running_job, fail])
    assert time.monotonic() - start < 30


def test_fetch_summary_raises_instead_of_truncating(spark):
    assert fetch_summary(spark.range(5), "ids", max_rows=5).num_rows == 5
    with pytest.raises(TooManyRowsError):
        fetch_summary(spark.range(6), "ids", max_rows=5)


def test_checkpoint_and_materialize_write_to_shared_folder(spark):
    shared_dir = urlparse(get_shared_folder(spark)).path
    assert all(
        shared_dir in file for file in materialize(spark.range(3), "ids").inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def _mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(_mock_cluster_session({"spark.checkpoint.dir": "/shared/"}))
        == "/shared"
    )
    with pytest.raises(HoldshortError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_cluster_session({}))
