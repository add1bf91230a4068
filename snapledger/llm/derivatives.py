"""Derive linked metadata and plain-text conversion records from WARC response records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    decode,
    inline,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    trim,
    upper,
    when,
)

from snapledger.llm.lists import let
from snapledger.llm.page_text import page_content
from snapledger.llm.tasks import make_text_udf
from snapledger.llm.warc import digest, header, build_headers, record_id

_CONTENT_SCHEMA = (
    "struct<title: string, text: string, links: array<string>, skipped: string>"
)
_CONTENT_ARROW_TYPE = pa.struct(
    dict(
        title=pa.string(),
        text=pa.string(),
        links=pa.list_(pa.string()),
        skipped=pa.string(),
    )
)
# One character per byte, so character offsets in the decoded text equal byte offsets.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_HTTP_HEADER_PATTERN = r"\AHTTP/[^\n]*+\n(?:[^\r\n][^\n]*+\n)*+\r?\n"


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a `metadata` record for each response, plus a `conversion` record if it has text.

    Output rows are (record_type, record_id, refers_to, target_uri, headers, block), ready for
    `write_warc`. Both records refer to the response, mark each other as concurrent, and carry its
    date, URI and digests along with their own block digest. The metadata block is JSON with the
    response's WARC and HTTP headers in their original order, the digest verification results, and
    the title and links or the reason text extraction was skipped. No shuffle is required.

    Bodies are never truncated. An empty body gives empty text, and a null block is treated as
    empty. Non-response rows and rows without headers are dropped. A missing response id is derived
    from its content. Ids depend only on the response, so duplicate rows produce duplicate records.
    Other columns are ignored, and empty input gives an empty result.
    """
    responses = _parse_responses(records)
    encodings = [
        header("http_headers", f"{kind}-Encoding") for kind in ("Transfer", "Content")
    ]
    content = make_text_udf(
        records.sparkSession, None, _extract_contents, _CONTENT_SCHEMA
    )("body", header("http_headers", "Content-Type"), concat_ws(",", *encodings))
    converted = responses.withColumn("content", content).withColumns(
        {
            "metadata_id": record_id("metadata", col("source_id")),
            "conversion_id": when(
                col("content.text").isNotNull(),
                record_id("conversion", col("source_id")),
            ),
        }
    )
    metadata = struct(
        col("headers").alias("warc_headers"),
        "status",
        "http_headers",
        "block_digest",
        "payload_digest",
        length("body").alias("payload_length"),
        "content.title",
        "content.links",
        "content.skipped",
    )

    def build_record(
        record_type: str, sibling_type: str, media_type: str, text: Column
    ) -> Column:
        return struct(
            lit(record_type).alias("record_type"),
            col(f"{record_type}_id").alias("record_id"),
            col(f"{sibling_type}_id").alias("sibling_id"),
            lit(media_type).alias("media_type"),
            text.cast("binary").alias("block"),
        )

    record_pair = array(
        build_record("metadata", "conversion", "application/json", to_json(metadata)),
        build_record(
            "conversion", "metadata", "text/plain; charset=utf-8", col("content.text")
        ),
    )
    source_cols = ["source_id", "target_uri", "date", "block_digest", "payload_digest"]
    derived = converted.select(*source_cols, inline(record_pair)).filter(
        "record_id IS NOT NULL"
    )
    headers = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("source_id"),
        "WARC-Concurrent-To": col("sibling_id"),
        "WARC-Source-Block-Digest": coalesce(
            "block_digest.stated", "block_digest.actual"
        ),
        "WARC-Source-Payload-Digest": coalesce(
            "payload_digest.stated", "payload_digest.actual"
        ),
        "WARC-Block-Digest": digest("block"),
        "Content-Type": col("media_type"),
        "Content-Length": length("block"),
    }
    return derived.select(
        "record_type",
        "record_id",
        col("source_id").alias("refers_to"),
        "target_uri",
        build_headers(headers).alias("headers"),
        "block",
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse responses into HTTP status, headers and body. A non-HTTP block becomes the body."""
    responses = records.filter(
        lower(header("headers", "WARC-Type")) == "response"
    ).select("headers", coalesce("block", lit(b"")).alias("block"))
    parsed = responses.withColumn(
        "head",
        regexp_extract(decode("block", _SINGLE_BYTE_CHARSET), _HTTP_HEADER_PATTERN, 0),
    )
    parsed = parsed.withColumn("body", substr("block", length("head") + 1))
    unfolded = regexp_replace("head", r"\r?\n[ \t]+", " ")
    http_headers = transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]++:[^\r\n]*+)"), 1),
        lambda line: struct(
            substring_index(line, ":", 1).alias("name"),
            trim(substr(line, instr(line, ":") + 1)).alias("value"),
        ),
    )
    fallback_id = record_id(to_json("headers"), sha1("block"))
    return parsed.select(
        "headers",
        "body",
        http_headers.alias("http_headers"),
        regexp_extract("head", r"\A\S+ ([0-9]{3})", 1).try_cast("int").alias("status"),
        coalesce(header("headers", "WARC-Record-ID"), fallback_id).alias("source_id"),
        header("headers", "WARC-Target-URI").alias("target_uri"),
        header("headers", "WARC-Date").alias("date"),
        _verify_digest("WARC-Block-Digest", "block").alias("block_digest"),
        _verify_digest("WARC-Payload-Digest", "body").alias("payload_digest"),
    )


def _verify_digest(header_name: str, content_col: str) -> Column:
    """Return (stated, actual, matches). `matches` is null unless `stated` is a Base32 SHA-1."""

    def compare(stated: Column, actual: Column) -> Column:
        comparable = stated.rlike(r"(?i)\Asha1:[A-Z2-7]{32}\z")
        matches = when(comparable, upper(stated) == upper(actual))
        return struct(
            stated.alias("stated"), actual.alias("actual"), matches.alias("matches")
        )

    return let(
        array(header("headers", header_name), digest(content_col)),
        lambda x: compare(x[0], x[1]),
    )


def _extract_contents(_: None, *columns: pa.Array) -> pa.Array:
    pages = map(page_content, *(column.to_pylist() for column in columns))
    return pa.array(pages, _CONTENT_ARROW_TYPE)
