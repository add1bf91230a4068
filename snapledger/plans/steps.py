"""Run job steps with checkpoints so that an interrupted run resumes at the failed step."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from snapledger.errors import PermanentError
from snapledger.storage import StoragePath

log = logging.getLogger(__name__)

Step = Callable[[], object]

_END_MARKER = "ended"


@dataclass(frozen=True)
class Retries:
    """Maximum number of retries for a failed step and the delay between attempts."""

    count: int = 2
    delay_seconds: float = 0

    def run(self, step: Step) -> None:
        for retries_left in range(self.count, -1, -1):
            try:
                step()
                return
            except Exception as error:
                if retries_left == 0 or isinstance(error, PermanentError):
                    raise
                log.warning(
                    "%s failed, %d retries left: %s", step.__name__, retries_left, error
                )
                time.sleep(self.delay_seconds)


def resume_or_create_run(spark: SparkSession, runs_dir: str) -> str:
    """Return the latest run's directory if it was interrupted, otherwise the path for a new run."""
    run_ids = [
        name for name in StoragePath(spark, runs_dir).child_names() if name.isdecimal()
    ]
    last_run_id = int(run_ids[-1]) if run_ids else 0
    was_interrupted = (
        run_ids
        and not StoragePath(spark, f"{runs_dir}/{run_ids[-1]}/{_END_MARKER}").exists()
    )
    return f"{runs_dir}/{last_run_id if was_interrupted else last_run_id + 1:06}"


def run_steps(
    spark: SparkSession, run_dir: str, steps: Sequence[Step], retry_policy: Retries
) -> None:
    """Run steps in order, skipping those marked done in `run_dir`, then mark the run as ended.

    Steps must be idempotent, because a run can stop after a step but before its marker is written.
    A PermanentError also ends the run, so that the next run rereads its input.
    """
    end_marker = StoragePath(spark, f"{run_dir}/{_END_MARKER}")
    for step in steps:
        done_marker = StoragePath(spark, f"{run_dir}/steps/{step.__name__}.done")
        if done_marker.exists():
            log.info("%s was done earlier", step.__name__)
            continue
        try:
            retry_policy.run(step)
        except PermanentError as error:
            end_marker.create_text(f"{step.__name__} failed: {error}")
            raise
        done_marker.create_text(datetime.now(UTC).isoformat())
        log.info("%s is done", step.__name__)
    end_marker.create_text("done")
