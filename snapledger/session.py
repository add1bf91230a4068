"""Spark session creation for the CLI, and session helpers for jobs."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map=DEFAULTS | dict(settings or {})).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share one process's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def split_size(spark: SparkSession) -> int:
    """Return the maximum number of bytes per input partition when reading files."""
    return _get_bytes_setting(spark, "spark.sql.files.maxPartitionBytes")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. An exception is raised only after all actions have finished.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def _get_bytes_setting(spark: SparkSession, name: str) -> int:
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
