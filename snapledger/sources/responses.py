"""Helpers for the HTTP response log, which has a row per attempt and may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, max_by, when

from snapledger.functions.answers import mask_api_key, is_success_status
from snapledger.operators.keys import last_per_key


def deduplicate_attempts(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per attempt, with `columns`.

    Rows with the same `request_id` and `attempt` are assumed to be exact duplicates.
    """
    return responses.select("request_id", "attempt", *columns).distinct()


def mask_api_keys(responses: DataFrame) -> DataFrame:
    """Mask the API key in the URL and in any error message or error page that echoes it."""
    return responses.withColumns(
        {name: mask_api_key(name) for name in ("url", "body", "error")}
    )


def get_successful_pages(responses: DataFrame) -> DataFrame:
    """Return (snapshot_id, request_id, body) for requests whose latest attempt succeeded."""
    attempts = responses.select(
        "snapshot_id",
        "request_id",
        "attempt",
        "status",
        when(is_success_status(), col("body")).alias("body"),
    )
    latest_df = last_per_key(attempts, ["request_id", "snapshot_id"], ["attempt"])
    return latest_df.filter(is_success_status()).select(
        "snapshot_id", "request_id", "body"
    )


def count_requests(responses: DataFrame) -> DataFrame:
    """Return (snapshot_id, requests, failed_requests), based on each request's latest attempt.

    The `body` column is not read.
    """
    latest_df = responses.groupBy("snapshot_id", "request_id").agg(
        max_by(is_success_status(), "attempt").alias("delivered")
    )
    return latest_df.groupBy("snapshot_id").agg(
        count("*").alias("requests"),
        count_if(~col("delivered")).alias("failed_requests"),
    )
