"""Tests for intermediate file storage and concurrent execution of Spark actions."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from snapledger.errors import MissingSettings
from snapledger.session import broadcast_limit, run_concurrently
from snapledger.workspace import (
    intermediates_removed,
    shared_folder,
    write_intermediate,
)
from tests.support import session_settings


def test_write_intermediate_uses_configured_checkpoint_dir(spark):
    intermediate = write_intermediate(spark.range(3))
    assert spark.conf.get("spark.checkpoint.dir") in intermediate.files.qualified()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(MissingSettings, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_cleanup_removes_only_intermediates_written_inside_context(spark):
    before = write_intermediate(spark.range(1))
    with intermediates_removed(spark):
        (inside,) = run_concurrently(spark, lambda: write_intermediate(spark.range(1)))
    after = write_intermediate(spark.range(1))
    assert [result.files.exists() for result in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_actions_run_concurrently_and_all_finish_before_error_is_raised(spark):
    barrier = Barrier(2, timeout=30)
    on_complete = Mock()

    def fail():
        barrier.wait()
        raise OSError("failed for the test")

    with pytest.raises(OSError, match="failed for the test"):
        run_concurrently(
            spark, fail, lambda: on_complete(barrier.wait(), spark.range(9).count())
        )
    on_complete.assert_called_once()


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("512b", 512), ("10MB", 10 << 20)]
)
def test_broadcast_limit_returns_threshold_in_bytes(spark, setting, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == limit
