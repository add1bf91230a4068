"""Test WARC round trips and lineage from derivatives to responses. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections import defaultdict

import pytest

from snapledger.llm.derivatives import build_derivatives
from snapledger.llm.page_text import page_content
from snapledger.llm.warc import read_warc, write_warc
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import get_query_plan, session_settings

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
SAMPLE_HTML = (
    '<html><head><title>Caf&eacute;  list</title><script>var t="</p>";</script></head>'
    "<body><!-- ad --><h1>Thé</h1><p>One <b>bold</b>\nword &lt;3<br>"
    "<a title='a>b' href=\"/x?a&amp;b\">"
    "next</a></body></html>"
)


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(name: str, body: bytes, *http_headers: str, **header_overrides: str):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2025-02-03T04:05:06Z",
        "WARC-Target-URI": f"https://site.example/{name}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(body),
        "Content-Length": str(len(block)),
    }
    return list((headers | header_overrides).items()), block


def as_bytes(record) -> bytes:
    headers, block = record
    lines = ["WARC/1.0", *(f"{name}: {value}" for name, value in headers), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def derive_records(spark, records) -> dict:
    rows = build_derivatives(spark.createDataFrame(records, RECORD_SCHEMA)).collect()
    return {(row.refers_to[10:-1], row.record_type): row for row in rows}


def test_derivatives_are_linked_and_preserve_source_metadata(spark):
    body = SAMPLE_HTML.encode()
    http_headers = [
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2;\r\n path=/",
    ]
    headers, block = source = response("a", body, *http_headers)
    derived = derive_records(spark, [source])
    metadata = derived["a", "metadata"]
    conversion = derived["a", "conversion"]
    for record, sibling in ((metadata, conversion), (conversion, metadata)):
        record_headers = dict(record.headers)
        assert uuid.UUID(record_headers["WARC-Record-ID"][1:-1]).version == 5
        assert record_headers["WARC-Refers-To"] == "<urn:test:a>"
        assert (
            record_headers["WARC-Concurrent-To"]
            == sibling.record_id
            != record.record_id
        )
        assert record_headers["WARC-Date"] == "2025-02-03T04:05:06Z"
        assert record_headers["WARC-Source-Block-Digest"] == sha1(block)
        assert record_headers["WARC-Source-Payload-Digest"] == sha1(body)
        assert record_headers["WARC-Block-Digest"] == sha1(record.block)
        assert record_headers["Content-Length"] == str(len(record.block))
    assert conversion.block.decode() == "Thé\nOne bold word <3\nnext"
    parsed_metadata = json.loads(metadata.block)
    assert [
        tuple(field.values()) for field in parsed_metadata["warc_headers"]
    ] == headers
    assert [f["value"] for f in parsed_metadata["http_headers"]] == [
        "text/html",
        "a=1",
        "b=2; path=/",
    ]
    assert (parsed_metadata["status"], parsed_metadata["title"]) == (200, "Café list")
    assert parsed_metadata["links"] == ["/x?a&b"]
    assert (
        parsed_metadata["block_digest"]["matches"]
        and parsed_metadata["payload_digest"]["matches"]
    )


def test_handles_encodings_non_text_media_and_digest_mismatches(spark):
    compressed = gzip.compress("<p>é".encode("latin-1"))
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    wrong_digest = {"WARC-Block-Digest": sha1(b"")}
    derived = derive_records(
        spark,
        [
            response(
                "packed",
                chunked,
                "content-type: text/html; charset=latin-1",
                *encoding_headers,
            ),
            response("cut", compressed[:12], encoding_headers[1]),
            response("image", b"\x89PNG\r\n\r\n\xff", "Content-Type: image/png"),
            response("wrong", b"<b>", "Content-Type: text/plain", **wrong_digest),
        ],
    )
    texts = {
        key[0]: row.block.decode()
        for key, row in derived.items()
        if "conversion" in key
    }
    assert texts == {"packed": "é", "wrong": "<b>"}
    assert json.loads(derived["cut", "metadata"].block)["skipped"] == "bad_encoding"
    assert json.loads(derived["image", "metadata"].block)["skipped"] == "not_text"
    assert (
        json.loads(derived["wrong", "metadata"].block)["block_digest"]["matches"]
        is False
    )
    assert dict(derived["wrong", "metadata"].headers)[
        "WARC-Source-Block-Digest"
    ] == sha1(b"")


@pytest.mark.parametrize(
    "body, content_type, codings, text",
    [
        (
            zlib.compress(b"<p>bare", wbits=-zlib.MAX_WBITS),
            "text/html",
            "deflate",
            "bare",
        ),
        (zlib.compress(b"<p>wrapped"), "text/html", "deflate", "wrapped"),
        (b"", "text/html", "gzip", ""),
        ("<p>thé".encode("utf-16"), "text/html", "", "thé"),
        ("<p>thé".encode("utf-8-sig"), "text/html; charset=latin-1", "", "thé"),
        ('<meta charset="UTF-16">thé'.encode(), "text/html", "", "thé"),
        ('<meta charset="latin-1">thé'.encode("latin-1"), "text/html", "", "thé"),
    ],
)
def test_body_decoding_matches_browser_behavior(body, content_type, codings, text):
    assert page_content(body, content_type, codings)["text"] == text


def test_handles_oversized_numeric_character_references():
    ones, zeros = "1" * 5000, "0" * 5000
    page = f"<title>&#{zeros}65;</title><a href='&#{ones};'>&#{ones};&#{zeros};&#66;"
    content = page_content(page.encode(), "text/html", "")
    assert content == {"title": "A", "text": "\ufffd\ufffdB", "links": ["\ufffd"]}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(1, 300_000)
    records = [(None, b"x"), ([], None), response("r", b"", **{"WARC-Type": "request"})]
    records += [
        ([("warc-type", "Response"), (None, None)], None),
        response("long", long_text.encode()),
    ]
    records += [response("twice", b"")] * 2
    derived_df = build_derivatives(
        with_clashing_columns(spark.createDataFrame(records, RECORD_SCHEMA))
    )
    rows = derived_df.filter("record_type = 'conversion'").collect()
    assert [row.block.decode() for row in rows] == ["", long_text, "", ""]
    assert rows[0].refers_to.startswith("<urn:uuid:") and rows[2] == rows[3]
    assert "Exchange" not in get_query_plan(derived_df)
    assert derive_records(spark, []) == {}


@pytest.mark.parametrize("compress", [True, False])
def test_files_round_trip(spark, tmp_path, compress):
    adversarial_body = (
        bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    )
    records = [response(str(i), adversarial_body * i) for i in range(9)]
    write_warc(
        spark.createDataFrame(records, RECORD_SCHEMA), f"{tmp_path}/out", compress, 2
    )
    rows = read_warc(spark, f"{tmp_path}/out").collect()
    assert sorted((list(map(tuple, row.headers)), row.block) for row in rows) == sorted(
        records
    )


def test_large_files_are_read_in_chunks_across_splits(spark, tmp_path):
    nested_warc = b"\xff\r\n" + as_bytes(response("inner", b"an archive in an archive"))
    records = [response(str(i), nested_warc * (i % 7)) for i in range(60)]
    serialized_records = list(map(as_bytes, records))
    (tmp_path / "small.warc").write_bytes(serialized_records[0])
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, serialized_records))
    )
    # Deliberately truncate the last record.
    (tmp_path / "plain.warc").write_bytes(
        b"".join(serialized_records) + serialized_records[1][:-5]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        rows = read_warc(spark, str(tmp_path), whole_file_bytes=1000).collect()
    records_by_file = defaultdict(list)
    for row in rows:
        record = row.error or (list(map(tuple, row.headers)), row.block)
        records_by_file[row.file.rpartition("/")[2]].append(record)
    assert records_by_file == {
        "small.warc": records[:1],
        "packed.warc.gz": records,
        "plain.warc": [*records, "cut_off"],
    }


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    record_a, record_b = (as_bytes(response(name, b"body")) for name in "ab")
    # Deliberately corrupted files.
    (tmp_path / "1.warc").write_bytes(
        record_a + b"junk\nmore\nWARC/1.0\r\n\r\n" + record_b + record_b[:-9]
    )
    (tmp_path / "2.warc.gz").write_bytes(
        gzip.compress(record_a) + gzip.compress(record_b)[:-20]
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    plain_errors, gzip_errors = (
        [row.error for row in rows if name in row.file] for name in ("1.w", "2.w")
    )
    assert plain_errors == [None, "not_a_record", "bad_length", None, "cut_off"]
    assert gzip_errors == [None, "bad_gzip"]


@pytest.mark.parametrize("fragment", b'<|<a |<!--|<script>|<p "|<title |&#'.split(b"|"))
def test_unclosed_markup_takes_linear_time(fragment):
    assert "text" in page_content(fragment * 200_000, "text/html", "")
