"""Fetch pages on executors with retries, writing each response to a landing table exactly once."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when, xxhash64

from snapledger.errors import MissingSettings
from snapledger.functions.answers import MASK, mask_api_key, is_success_status
from snapledger.operators.keys import last_per_key
from snapledger.sinks.table import Table
from snapledger.sources.tables import FEED_RESPONSES, ROSTER_RESPONSES

TIMEOUT_SECONDS = 30
RETRIES = 2


@dataclass(frozen=True)
class AttemptConfig:
    """Settings for one attempt at a batch of requests."""

    number: int
    api_key: str | None = field(default=None, repr=False)
    timeout: float = TIMEOUT_SECONDS


# Maps requests (request_id, snapshot_id, url) to responses with the FEED_RESPONSES schema.
Transport = Callable[[DataFrame, AttemptConfig], DataFrame]


def build_page_requests(
    spark: SparkSession, url: str, pages: int, snapshot_id: int
) -> DataFrame:
    """Build a snapshot's requests for pages 1 to `pages`, filling in `{page}` in the URL."""
    page = col("id")
    return spark.range(1, pages + 1).select(
        (lit(snapshot_id << 32) + page).alias("request_id"),
        lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        replace(lit(url), lit("{page}"), page.cast("string")).alias("url"),
    )


def http_transport(
    open_url: Callable = urllib.request.urlopen,
    num_tasks: int | None = None,
    num_threads: int = 8,
) -> Transport:
    """Build a transport that sends GET requests from `num_tasks` tasks of `num_threads` threads.

    The API key is added inside the task, so it never appears in a column or query plan. The task
    code does not depend on this package, so the package need not be installed on the executors.
    """

    def transport(requests: DataFrame, attempt: AttemptConfig) -> DataFrame:
        attempt_number = attempt.number
        api_key = attempt.api_key
        timeout = attempt.timeout
        encoded_key = urllib.parse.quote(api_key or "", safe="")

        def fetch(url: str) -> tuple[int, int | None, str | None, str | None]:
            status = body = error = None
            try:
                parts = urllib.parse.urlsplit(url)
                query = "&".join(
                    filter(None, [parts.query, api_key and f"key={encoded_key}"])
                )
                with open_url(
                    parts._replace(query=query).geturl(), timeout=timeout
                ) as response:
                    charset = response.headers.get_content_charset("utf-8")
                    body = response.read().decode(charset, errors="replace")
                    status = response.status or 200
            except urllib.error.HTTPError as exc:
                status, error = exc.code, f"status {exc.code} from {url}"
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            if error and api_key:
                error = error.replace(encoded_key, MASK).replace(api_key, MASK)
            return time.time_ns() // 1000, status, body, error

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = 4 * num_threads
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_size):
                        chunk = batch.slice(start, chunk_size)
                        fetched_at, status, body, error = zip(
                            *pool.map(fetch, chunk["url"].to_pylist())
                        )
                        yield pa.record_batch(
                            {
                                "request_id": chunk["request_id"],
                                "attempt": pa.array(
                                    [attempt_number] * chunk.num_rows, pa.int32()
                                ),
                                "snapshot_id": chunk["snapshot_id"],
                                "url": chunk["url"],
                                "fetched_at": pa.array(
                                    fetched_at, pa.timestamp("us", "UTC")
                                ),
                                "status": pa.array(status, pa.int32()),
                                "body": pa.array(body, pa.string()),
                                "error": pa.array(error, pa.string()),
                            }
                        )

        # Requests are tiny but I/O-bound, so set the partition count regardless of data size.
        num_partitions = (
            num_tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        return requests.repartition(num_partitions, "request_id").mapInArrow(
            fetch_batches, FEED_RESPONSES.columns
        )

    return transport


def replay_transport(responses: DataFrame) -> Transport:
    """Build a transport that replays recorded responses. Unrecorded attempts return no rows."""

    def transport(requests: DataFrame, attempt: AttemptConfig) -> DataFrame:
        recorded_df = responses.filter(col("attempt") == attempt.number).distinct()
        return recorded_df.join(requests, "request_id", "left_semi")

    return transport


def fetch_pages(
    requests: DataFrame,
    landing_dir: str,
    api_key: str | None,
    transport: Transport | None = None,
    retries: int = RETRIES,
    retry_delay: float = 0,
) -> DataFrame:
    """Send `requests` until each succeeds or exhausts its retries; return all stored attempts.

    Each round of attempts is committed before the next starts, with API keys masked and failed
    response bodies dropped. Reading the result sends no requests, and reruns skip committed rounds.
    """
    if not api_key:
        raise MissingSettings(["API_KEY"])
    transport = transport or http_transport()
    landing = Table(requests.sparkSession, landing_dir, FEED_RESPONSES.columns)
    for attempt_number in range(landing.properties.get("attempts", 0) + 1, retries + 2):
        pending_df = requests.join(
            landing.read().filter(is_success_status()), "request_id", "left_anti"
        )
        if attempt_number > 1 and retry_delay and not pending_df.isEmpty():
            time.sleep(retry_delay)
        responses = transport(
            pending_df, AttemptConfig(attempt_number, api_key)
        ).withColumns(
            {
                "url": mask_api_key("url"),
                "body": when(is_success_status(), col("body")),
                "error": mask_api_key("error"),
            }
        )
        landing.append(responses, attempts=attempt_number)
    return landing.read()


def build_poll_requests(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Build a new poll request (request_id, source_id, url) for each roster source."""
    return spark.createDataFrame(pa.table({"url": list(dict.fromkeys(urls))})).select(
        xxhash64("url", lit(time.time_ns())).alias("request_id"),
        xxhash64("url").alias("source_id"),
        "url",
    )


def poll_sources(
    polls: DataFrame, landing_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Send polls with no stored response; return all responses in the ROSTER_RESPONSES schema.

    Polls use no API key. Failed polls are not retried because they use the fallback roster.
    """
    landing = Table(polls.sparkSession, landing_dir, ROSTER_RESPONSES.columns)
    pending_df = polls.join(landing.read(), "request_id", "left_anti")
    # Transports pass snapshot_id through to the response, so use it to carry source_id.
    requests = pending_df.withColumnRenamed("source_id", "snapshot_id")
    responses = (transport or http_transport())(requests, AttemptConfig(1))
    batch_df = responses.withColumns(
        {"source_id": col("snapshot_id"), "error": mask_api_key("error")}
    )
    landing.add_batch(landing.stage(batch_df))
    return landing.read()


def get_final_responses(attempts: DataFrame) -> DataFrame:
    """Return each request's successful response or last failure from `fetch_pages` output."""
    successes = attempts.filter(is_success_status())
    failures = attempts.filter(~is_success_status()).drop("body")
    final_failures = last_per_key(failures, ["request_id"], ["attempt"]).join(
        successes, "request_id", "left_anti"
    )
    return successes.unionByName(final_failures, allowMissingColumns=True).select(
        "request_id",
        "attempt",
        is_success_status().alias("ok"),
        "status",
        "url",
        "body",
        "error",
    )
