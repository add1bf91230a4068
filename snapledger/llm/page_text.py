"""Extract the title, plain text and links from an HTTP response body."""

import codecs
import html
import re
import zlib

# Bodies that decompress to more than this are reported as `bad_encoding` rather than truncated.
MAX_DECOMPRESSED_BYTES = 256 << 20

_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
# The HTML spec requires an in-document charset declaration to appear within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Eight significant digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]{1,8})[^\n]*\n")
_HIDDEN_CONTENT_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TITLE_PATTERN = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.I)
_LINK_PATTERN = re.compile(
    r"""<a\s(?:[^<>"']|"[^"<]*+"|'[^'<]*+')*?(?<![\w-])href\s*+=\s*+"""
    r"""(?:"([^"<]*+)"|'([^'<]*+)'|([^\s<>]++))""",
    re.I,
)
_ATTRIBUTES_PATTERN = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
# The elements that start a new line.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header"
    "|hr|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul"
)
_BLOCK_TAG_PATTERN = re.compile(
    rf"</?(?:{_BLOCK_TAG_NAMES})\b{_ATTRIBUTES_PATTERN}", re.I
)
_TAG_PATTERN = re.compile(rf"<[/!?A-Za-z]{_ATTRIBUTES_PATTERN}")


def page_content(body: bytes | None, content_type: str | None, codings: str) -> dict:
    """Return the title, text and links, or a skip reason. The content type defaults to HTML."""
    content_type = (content_type or "text/html").lower()
    if body is None or not content_type.startswith(("text/", "application/xhtml")):
        return {"skipped": "not_text"}
    try:
        text = _decode(_decode_http_codings(body, codings.lower()), content_type)
    except (zlib.error, ValueError):
        return {"skipped": "bad_encoding"}
    if "html" not in content_type:
        return {"text": text}
    markup = _HIDDEN_CONTENT_PATTERN.sub("", text)
    title_match = _TITLE_PATTERN.search(markup)
    with_line_breaks = _BLOCK_TAG_PATTERN.sub(
        "\n", _TITLE_PATTERN.sub("", markup).replace("\n", " ")
    )
    lines = map(_normalize_line, _TAG_PATTERN.sub("", with_line_breaks).split("\n"))
    return {
        "title": title_match and _normalize_line(title_match[1]),
        "text": "\n".join(filter(None, lines)),
        "links": [
            _unescape("".join(groups)) for groups in _LINK_PATTERN.findall(markup)
        ],
    }


def _normalize_line(line: str) -> str:
    return " ".join(_unescape(line).split())


def _unescape(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _decode_http_codings(body: bytes, codings: str) -> bytes:
    if "chunked" in codings and _CHUNK_SIZE_PATTERN.match(body):
        chunks, offset = [], 0
        while (header := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
            size := int(header[1], 16)
        ):
            offset = header.end() + size
            chunks.append(body[header.end() : offset])
        body = b"".join(chunks)
    if not body:
        return body
    if re.search(r"\b(br|zstd|compress)\b", codings):
        raise ValueError("the body is compressed in an unsupported way")
    if "gzip" in codings or "deflate" in codings:
        try:
            return _inflate(body, zlib.MAX_WBITS | 32)
        except zlib.error:
            # Many servers send raw deflate streams without a zlib header.
            return _inflate(body, -zlib.MAX_WBITS)
    return body


def _inflate(body: bytes, window_bits: int) -> bytes:
    decompressor = zlib.decompressobj(window_bits)
    decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("the body is cut off or too large")
    return decompressed


def _detect_charset(body: bytes, content_type: str) -> str:
    """Detect the charset using browser precedence: BOM, HTTP header, in-document declaration."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return charset
    if header_match := _CHARSET_PATTERN.search(content_type.encode()):
        return header_match[1].decode()
    declared = _CHARSET_PATTERN.search(body, 0, _CHARSET_SNIFF_BYTES)
    # A declaration that matched as ASCII bytes cannot be UTF-16 encoded, even if it says so.
    return (
        declared[1].decode()
        if declared and not declared[1].lower().startswith(b"utf-16")
        else "utf-8"
    )


def _decode(body: bytes, content_type: str) -> str:
    try:
        text = body.decode(_detect_charset(body, content_type), "replace")
    except LookupError:
        text = body.decode(errors="replace")
    # Some charsets can decode to lone surrogates, which are invalid in UTF-8.
    return text.encode(errors="replace").decode("utf-8-sig")
