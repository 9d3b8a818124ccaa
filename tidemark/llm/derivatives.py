"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import warc
from tidemark.llm.markup import parse_page
from tidemark.llm.support.workers import map_texts

_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_BODY_HEADERS_PATTERN = re.compile(
    rb"\n(content-type|content-encoding|transfer-encoding):[ \t]*([^\r\n]*)"
)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# A page must declare its charset within this many leading bytes.
_CHARSET_SNIFF_BYTES = 1024
# A body that inflates beyond this is treated as a decompression bomb and reported in ``problem``.
MAX_INFLATED_BYTES = 1 << 28

_RESPONSE_TYPE = pa.struct(
    {
        "http_head": pa.string(),
        "payload_digest": pa.string(),
        "payload_length": pa.int64(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "problem": pa.string(),
    }
)


def derive_records(records: DataFrame, extra_headers: Sequence[str] = ()) -> DataFrame:
    """Derive a metadata and a conversion record from each response record, without a shuffle.

    Both reference the response in ``WARC-Refers-To`` and copy its URI, date, payload digest and
    the headers named in ``extra_headers``. The metadata is JSON with all the response's WARC and
    HTTP headers in order, its digests, title and links, and the conversion record's id. The
    conversion record holds the untruncated visible text in UTF-8; it is empty for an empty or null
    response.

    A response that is not text or cannot be decoded gets no conversion record, and its metadata
    reports the error in ``problem``. Missing headers are omitted. Record ids are derived from the
    response's id, so reruns and duplicate records get the same ids. Empty input gives empty output.
    """
    source_columns = {
        "source_id": warc.header("WARC-Record-ID"),
        "uri": warc.header("WARC-Target-URI"),
        "date": warc.header("WARC-Date"),
        "block_digest": warc.header("WARC-Block-Digest"),
        "stated_digest": warc.header("WARC-Payload-Digest"),
        "response": map_texts(_parse_responses, _RESPONSE_TYPE, F.col("block")),
    }
    source_key = F.coalesce("source_id", F.concat("head", "response.payload_digest"))
    has_text = F.col("response.text").isNotNull()
    payload_digest = F.coalesce("stated_digest", "response.payload_digest")
    inherited_headers = {
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Refers-To": F.col("source_id"),
        "WARC-Refers-To-Payload-Digest": payload_digest,
        **{name: warc.header(name) for name in extra_headers},
    }
    derived_columns = {
        "metadata_id": warc.record_id(source_key, F.lit("metadata")),
        "conversion_id": F.when(
            has_text, warc.record_id(source_key, F.lit("conversion"))
        ),
        "payload_digest": payload_digest,
        "inherited": F.nullif(warc.format_headers(inherited_headers), F.lit("")),
    }
    wat_record = _build_record(
        "warc.wat", "metadata", "application/json", _build_metadata_json()
    )
    wet_record = _build_record(
        "warc.wet", "conversion", "text/plain; charset=utf-8", F.col("response.text")
    )
    return (
        records.select("head", "block")
        .filter(F.lower(warc.header("WARC-Type")) == "response")
        .withColumns(source_columns)
        .withColumns(derived_columns)
        .select(F.inline(F.array(wat_record, wet_record)))
        .filter(F.col("block").isNotNull())
    )


def build_derivatives(
    files: DataFrame,
    folder: str,
    extra_headers: Sequence[str] = (),
    compression: str = "gz",
) -> DataFrame:
    """Run :func:`derive_records` on archives, write to a new folder and return its manifest."""
    derived_df = derive_records(warc.read_archives(files), extra_headers)
    warc.write_archives(derived_df, folder, compression)
    return warc.read_archive_manifest(files.sparkSession, folder)


def _build_record(
    series: str, record_type: str, content_type: str, content: Column
) -> Column:
    record_headers = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": F.col(f"{record_type}_id"),
        "Content-Type": F.lit(content_type),
    }
    return F.struct(
        F.lit(series).alias("series"),
        F.concat_ws("\r\n", warc.format_headers(record_headers), "inherited").alias(
            "head"
        ),
        content.cast("binary").alias("block"),
    )


def _build_metadata_json() -> Column:
    http_head = F.col("response.http_head")
    status = F.regexp_extract(http_head, r"^\S+ +(\d{3})", 1).try_cast("int")
    return F.to_json(
        F.struct(
            F.col("source_id").alias("refers_to"),
            "conversion_id",
            "block_digest",
            "payload_digest",
            "response.payload_length",
            _parse_header_pairs(F.col("head")).alias("warc_headers"),
            status.alias("http_status"),
            _parse_header_pairs(http_head).alias("http_headers"),
            "response.title",
            "response.links",
            "response.problem",
        )
    )


def _parse_header_pairs(head: Column) -> Column:
    """Parse headers into name-value pairs, preserving order, duplicates and continuation lines."""
    fields = F.regexp_extract_all(head, F.lit(r"(?md)^[^\s:]+:.*(?:\n[ \t].*)*+"), 0)

    def split_field(field: Column) -> Column:
        value = F.substr(field, F.instr(field, ":") + 1)
        return F.array(F.substring_index(field, ":", 1), F.btrim(value, F.lit(" \t\r")))

    return F.transform(fields, split_field)


def _parse_responses(blocks: Sequence[bytes]) -> list[dict]:
    return [_parse_response(block) for block in blocks]


def _parse_response(block: bytes) -> dict:
    head, payload = b"", block
    if block.startswith(b"HTTP/"):
        separator = _HEADER_END_PATTERN.search(block)
        head, payload = (
            (block[: separator.start()], block[separator.end() :])
            if separator
            else (block, b"")
        )
    response = {
        "http_head": head.decode(errors="replace"),
        "payload_digest": warc.digest(payload),
        "payload_length": len(payload),
    }
    try:
        return response | _content(
            payload, dict(_BODY_HEADERS_PATTERN.findall(head.lower()))
        )
    except (ValueError, zlib.error) as error:
        return response | {"problem": str(error)}


def _content(body: bytes, headers: dict[bytes, bytes]) -> dict:
    content_type = headers.get(b"content-type", b"text/html")
    is_html = b"html" in content_type
    if not is_html and not content_type.startswith(b"text/"):
        raise ValueError("the content is not text")
    if b"chunked" in headers.get(b"transfer-encoding", b""):
        body = _decode_chunked(body)
    text = _decode_text(
        _decompress_body(body, headers.get(b"content-encoding", b"").strip()),
        content_type,
    )
    if not is_html:
        return {"text": text}
    page = parse_page(text)
    return {
        "title": page.title or None,
        "links": page.links,
        "text": "\n".join(page.lines),
    }


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body without chunk sizes is returned
    unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: bytes) -> bytes:
    if encoding in (b"", b"identity"):
        return body
    if encoding not in (b"gzip", b"x-gzip", b"deflate"):
        raise ValueError(
            f"the content encoding {encoding.decode(errors='replace')} is unknown"
        )
    is_raw_deflate = encoding == b"deflate" and not body.startswith(b"\x78")
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
    )
    decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES + 1)
    if len(decompressed) > MAX_INFLATED_BYTES:
        raise ValueError("the content inflates beyond any page's size")
    return decompressed


def _decode_text(body: bytes, content_type: bytes) -> str:
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body, 0, _CHARSET_SNIFF_BYTES
    )
    charset = charset_match[1].decode().lower() if charset_match else "utf-8"
    try:
        text = body.decode(charset, errors="replace")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")
    # Some codecs can produce lone surrogates, which UTF-8 cannot encode.
    return text if charset == "utf-8" else text.encode(errors="replace").decode()
