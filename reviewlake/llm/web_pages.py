"""Parse archived HTTP responses into their header and the page's title, links and plain text."""

import html
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.llm.batches import configure_workers

# A payload that expands beyond this limit is treated as a decompression bomb and reported in `problem`.
MAX_DECOMPRESSED_BYTES = 256 * 2**20

_PAGE_TYPE = pa.struct(
    {
        "http_header": pa.string(),
        "payload_start": pa.int32(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "problem": pa.string(),
    }
)

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_FIELD_PATTERN = re.compile(r"\n([\w-]+):[ \t]*([^\r\n]*)")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")
_OVERLONG_ENTITY_PATTERN = re.compile("&#[0-9]{100,};?")

# HTML requires the charset declaration to appear within this many bytes of the start.
_CHARSET_SNIFF_BYTES = 1024

# Elements whose content is not rendered, and block-level elements that start a new line.
_HIDDEN_TAGS = "script|style|title|noscript|template"
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|caption|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|"
    "nav|ol|option|p|pre|section|table|td|th|tr|ul"
)

# Unclosed comments, tags and hidden elements match to the end of the page, so malformed HTML parses in linear time.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |(?P<hidden>{_HIDDEN_TAGS})(?![\w-])[^>]*+>?(?P<content>.*?)(?:</(?P=hidden)\s*>|\Z)
          |(?:/?(?P<block>{_BLOCK_TAGS})(?![\w-])|[a-z/!?])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LINK_PATTERN = re.compile(
    r"""<a\s(?:.*?\s)??href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""",
    re.IGNORECASE | re.DOTALL,
)


def parse_http_response(block: ColumnOrName) -> Column:
    """Parse a block into a struct of ``http_header``, ``payload_start``, ``title``, ``links``, ``text``, ``problem``.

    The payload is dechunked, decompressed and decoded using its charset. The text has one line per block-level
    element, with consecutive whitespace collapsed to a single space. If the payload is not text or cannot be
    decompressed, ``text`` is null and ``problem`` gives the reason. A block without an HTTP header is treated entirely
    as payload, and a null block as empty.
    """
    configure_workers(SparkSession.active())

    def parse_batch(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_page(block or b"") for block in blocks.to_pylist()], _PAGE_TYPE
        )

    return arrow_udf(parse_batch, from_arrow_type(_PAGE_TYPE))(as_column(block))


def _parse_page(block: bytes) -> dict:
    header_end, payload_start = (
        _HEADER_END_PATTERN.search(block).span()
        if block.startswith(b"HTTP/")
        else (0, 0)
    )
    page = {
        "http_header": block[:header_end].decode("latin-1"),
        "payload_start": payload_start,
    }
    headers = dict(_HEADER_FIELD_PATTERN.findall(page["http_header"].lower()))
    content_type = headers.get("content-type", "text/html")
    if not content_type.startswith(("text/", "application/xhtml")):
        return page | {"problem": "not text"}
    payload = (
        _dechunk_payload(block[payload_start:])
        if "chunked" in headers.get("transfer-encoding", "")
        else block[payload_start:]
    )
    if headers.get("content-encoding", "").strip() not in ("", "identity"):
        payload = _decompress_payload(payload)
        if payload is None:
            return page | {"problem": "cannot be unpacked"}
    content = _decode_payload(payload, content_type)
    return page | (
        _extract_html_content(content) if "html" in content_type else {"text": content}
    )


def _dechunk_payload(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the payload but keep the Transfer-Encoding header, so a payload that does not start with a
    chunk size is returned unchanged.
    """
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(payload, position)) and (
        size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + size, len(payload))
        chunks.append(payload[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else payload


def _decompress_payload(payload: bytes) -> bytes | None:
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    return None


def _decode_payload(payload: bytes, content_type: str) -> str:
    charset_match = _CHARSET_PATTERN.search(
        f"{content_type} {payload[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    )
    if charset_match and charset_match[1].lower() != "utf-8":
        try:
            return _SURROGATE_PATTERN.sub(
                "\ufffd", payload.decode(charset_match[1], "replace")
            )
        except (LookupError, UnicodeError):
            pass
    return payload.decode("utf-8-sig", "replace")


def _extract_html_content(markup: str) -> dict:
    titles, links = [], []

    def replace_tag(tag: re.Match) -> str:
        if tag["block"]:
            return "\0"
        if tag["hidden"] and tag["hidden"].lower() == "title":
            titles.append(_to_plain_text(tag["content"]))
        elif link_match := _LINK_PATTERN.match(tag[0]):
            links.append(_to_plain_text(link_match[link_match.lastindex]))
        return ""

    lines = map(_to_plain_text, _MARKUP_PATTERN.sub(replace_tag, markup).split("\0"))
    return {
        "title": next(iter(titles), None),
        "links": links,
        "text": "\n".join(filter(None, lines)),
    }


def _to_plain_text(markup: str) -> str:
    return " ".join(
        html.unescape(_OVERLONG_ENTITY_PATTERN.sub("\ufffd", markup)).split()
    )
