"""Read, build and write WARC records (ISO 28500).

A record is a row with `headers`, an ordered list of (name, value), and a binary content `block`.
"""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedIOBase, BufferedReader, BytesIO, RawIOBase
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    translate,
)

from snapledger.llm.lists import let
from snapledger.workspace import ship_library

VERSION = "WARC/1.1"
CRLF = "\r\n"
HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
RECORD_SCHEMA = f"file string, headers {HEADERS_SCHEMA}, block binary, error string"

_HEADER_ARROW_TYPE = pa.struct({"name": pa.string(), "value": pa.string()})
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.list_(_HEADER_ARROW_TYPE),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
# Used to split large files into chunks. Only Content-Length determines where a record really ends.
_RECORD_DELIMITER = b"\nWARC/"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    matches = F.filter(headers, lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def build_headers(fields: Mapping[str, Column | str]) -> Column:
    """Build an ordered header array, dropping null values and replacing line breaks with spaces."""

    def build_field(name: str, value: Column | str) -> Column:
        single_line = regexp_replace(lit(value).cast("string"), "[\r\n]+", " ")
        return struct(lit(name).alias("name"), single_line.alias("value"))

    headers = array([build_field(name, value) for name, value in fields.items()])
    return F.filter(headers, lambda entry: entry["value"].isNotNull())


def digest(content: Column | str) -> Column:
    """Return the WARC-style digest of `content`: `sha1:` followed by its base32-encoded SHA-1."""

    def format_digest(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        padded = concat(*(lpad(group, 8, "0") for group in groups))
        return concat(
            lit("sha1:"), translate(padded, _BASE32HEX_DIGITS, _BASE32_DIGITS)
        )

    return let(sha1(content), format_digest)


def record_id(*parts: Column | str) -> Column:
    """Return a name-based UUID, so record IDs are stable across task retries."""
    name_hash = sha1(to_json(array([lit(part).cast("string") for part in parts])))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def serialise_record(
    headers: Column | str = "headers", block: Column | str = "block"
) -> Column:
    """Serialise a record to bytes, excluding the two CRLFs that terminate it in a file."""
    lines = transform(
        headers, lambda field: concat_ws(": ", field["name"], field["value"])
    )
    header_text = concat(concat_ws(CRLF, lit(VERSION), lines), lit(CRLF * 2))
    return concat(header_text.cast("binary"), block)


def write_warc(
    records: DataFrame, path: str, compress: bool = True, records_per_file: int = 10_000
) -> None:
    """Write WARC files to a new directory, skipping rows with null `headers` or `block`."""
    complete_records = records.dropna(subset=["headers", "block"])
    writer = complete_records.select(serialise_record().cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip" if compress else "none", lineSep=CRLF * 2
    )


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = 64 << 20
) -> DataFrame:
    """Read plain or gzipped WARC files of any size into (file, headers, block, error) rows.

    Files of up to `whole_file_bytes` are loaded whole. Larger files are streamed record by record,
    and are treated as gzipped if their name ends in `.gz`. Corrupt data yields a row with only an
    `error`, and parsing resumes at the next record, if any. Only corrupt compression in a larger
    file fails the job, because Spark decompresses those files itself.
    """
    file = col("_metadata.file_path").alias("file")
    is_small = col("_metadata.file_size") <= whole_file_bytes
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    small_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(is_small)
        .select(file, "content")
    )
    chunks = spark.read.text(path, lineSep=_RECORD_DELIMITER.decode()).filter(~is_small)
    content = col("value").cast("binary").alias("content")
    # Spark may split an uncompressed file inside a record that embeds another, so reassemble it.
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    plain_chunks = chunks.filter(~is_gzipped).select(file, content, position)
    reassembled = (
        plain_chunks.repartition("file")
        .sortWithinPartitions("file", "place")
        .drop("place")
    )
    ordered = small_files.union(chunks.filter(is_gzipped).select(file, content)).union(
        reassembled
    )
    ship_library(spark)
    return ordered.mapInArrow(_parse_files, RECORD_SCHEMA)


class _ReassembledStream(RawIOBase):
    """A byte stream over a file's chunks that restores the record delimiter between them."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._current.readinto(buffer)
        if bytes_read or (chunk := next(self._pieces, None)) is None:
            return bytes_read
        self._current = BytesIO(_RECORD_DELIMITER + chunk)
        return self._current.readinto(buffer)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_chunks = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["content"])
    )
    rows, buffered_bytes = [], 0
    for path, chunks in groupby(file_chunks, itemgetter(0)):
        for row in _parse_file(
            BufferedReader(_ReassembledStream(chunk.as_py() for _, chunk in chunks))
        ):
            rows.append({"file": path, **row})
            buffered_bytes += len(row.get("block", b"")) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _parse_file(file: BufferedReader) -> Iterator[dict]:
    stream = gzip.open(file) if file.peek().startswith(b"\x1f\x8b") else file
    in_sync = True
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                in_sync = "error" not in record
                yield record
            elif in_sync and line.strip():
                in_sync = False
                yield {"error": "not_a_record"}
    except (EOFError, OSError, zlib.error):
        yield {"error": "bad_gzip"}


def _read_record(stream: BufferedIOBase) -> dict:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip(CRLF):
        if line[0] in " \t" and fields:
            fields[-1]["value"] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append({"name": name.strip(), "value": value.strip()})
    length = next(
        (f["value"] for f in fields if f["name"].lower() == "content-length"), ""
    )
    if not (length.isdecimal() and len(length) < 10):
        return {"error": "bad_length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        return {"error": "cut_off"}
    return {"headers": fields, "block": block}
