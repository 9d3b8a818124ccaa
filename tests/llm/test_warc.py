"""Tests for WARC I/O and WAT/WET derivatives. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import json
import zlib

import pytest

from tests.llm.corpora import random_sentence, table
from tests.support import sort_rows, collect_sorted_rows
from tidemark.llm import warc
from tidemark.llm.derivatives import build_derivatives, derive_records

PAGE = "<title>Café</title><nav><a href='/a?x=1&amp;y=2'>Home</a></nav><p>Hello  there"


def response(name, *headers, body=PAGE.encode()):
    head = (
        f"warc-type: response\r\nWARC-Record-ID: <urn:{name}>\r\n"
        "WARC-Date: 2024-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://a.example/{name}\r\nWARC-IP-Address: 192.0.2.1"
    )
    return head, "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def serialize_warc_record(head, block):
    record_header = f"WARC/1.0\r\n{head}\r\nContent-Length: {len(block)}\r\n\r\n"
    return record_header.encode() + block + b"\r\n\r\n"


def fields(head):
    return dict(line.split(": ", 1) for line in head.split("\r\n"))


def test_derived_records_reference_source_response(spark, tmp_path):
    head, block = response(
        "one", "Set-Cookie: a=1", "Set-Cookie: b=2", "Note: x:\r\n y"
    )
    head += f"\r\nWARC-Block-Digest: {warc.digest(block)}\r\nWARC-Payload-Digest: sha1:STATED"
    records = [
        serialize_warc_record("WARC-Type: request", b"GET /"),
        serialize_warc_record(head, block),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archives_df = warc.find_archives(spark, f"{tmp_path}/*.warc.gz")
    manifest_df = build_derivatives(
        archives_df, f"{tmp_path}/derived", ["WARC-IP-Address"]
    )
    assert collect_sorted_rows(manifest_df, "series", "n_records") == [
        ("warc.wat", 2),
        ("warc.wet", 2),
    ]

    derived_rows = collect_sorted_rows(
        warc.read_archives(manifest_df), "head", "block", "intact"
    )
    assert all(intact for *_, intact in derived_rows)
    by_type = {
        fields(header)["WARC-Type"]: (fields(header), content)
        for header, content, _ in derived_rows
    }
    for derived_headers, _ in (by_type["metadata"], by_type["conversion"]):
        assert derived_headers["WARC-Refers-To"] == "<urn:one>"
        assert derived_headers["WARC-Refers-To-Payload-Digest"] == "sha1:STATED"
        for name in ("WARC-Date", "WARC-Target-URI", "WARC-IP-Address"):
            assert derived_headers[name] == fields(head)[name]
    assert by_type["conversion"][1] == b"Home\nHello there"
    assert json.loads(by_type["metadata"][1]) == {
        "refers_to": "<urn:one>",
        "conversion_id": by_type["conversion"][0]["WARC-Record-ID"],
        "block_digest": warc.digest(block),
        "payload_digest": "sha1:STATED",
        "payload_length": len(PAGE.encode()),
        "warc_headers": [
            *map(list, fields(head).items()),
            ["Content-Length", str(len(block))],
        ],
        "http_status": 200,
        "http_headers": [
            ["Set-Cookie", "a=1"],
            ["Set-Cookie", "b=2"],
            ["Note", "x:\r\n y"],
        ],
        "title": "Café",
        "links": ["/a?x=1&y=2"],
    }


def test_decodes_payloads_and_keeps_metadata_for_unreadable_responses(spark):
    gzipped = gzip.compress(b"<p>zipped")
    long_text = random_sentence(1, 200_000)
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    rows = [
        response(
            "zip", "Transfer-Encoding: chunked", "Content-Encoding: GZIP", body=chunked
        ),
        response(
            "bare", "Content-Encoding: deflate", body=zlib.compress(b"bare")[2:-4]
        ),
        response("latin", body="<meta charset=latin-1>é".encode("latin-1")),
        response(
            "plain", "Content-Type: text/plain; charset=nonsense", body=b"<p> \xff"
        ),
        response("long", body=long_text.encode()),
        response("image", "Content-Type: image/png"),
        response("broken", "Content-Encoding: gzip"),
        response("broken", "Content-Encoding: gzip"),
        ("WARC-Type: response", None),
        (None, None),
    ]
    derived_rows = collect_sorted_rows(
        derive_records(table(spark, rows, "head string, block binary"))
    )
    texts = {
        fields(h).get("WARC-Refers-To"): b.decode()
        for s, h, b in derived_rows
        if s == "warc.wet"
    }
    assert texts == {
        "<urn:zip>": "zipped",
        "<urn:bare>": "bare",
        "<urn:latin>": "é",
        "<urn:plain>": "<p> \ufffd",
        "<urn:long>": long_text,
        None: "",
    }
    wat_records = [
        json.loads(block) for series, _, block in derived_rows if series == "warc.wat"
    ]
    unreadable_ids = sorted(
        record["refers_to"] for record in wat_records if "problem" in record
    )
    assert unreadable_ids == ["<urn:broken>", "<urn:broken>", "<urn:image>"]
    assert (
        len({fields(head)["WARC-Record-ID"] for _, head, _ in derived_rows})
        == len(derived_rows) - 1
        == 14
    )


@pytest.mark.parametrize("compression", ["gz", "zst"])
def test_arbitrary_content_blocks_round_trip(spark, path, compression):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        bytes(range(256)) * 20_000,
    ]
    rows = [
        ("warc", "WARC-Type: resource\r\nContent-Length: 1", block)
        for block in blocks * 2
    ]
    records_df = table(
        spark, [*rows, (None, None, None)], "series string, head string, block binary"
    )
    manifest_df = warc.write_archives(
        records_df.coalesce(1), path, compression, file_bytes=700
    )
    assert manifest_df.count() > 1
    loaded_df = warc.read_archives(warc.read_archive_manifest(spark, path))
    content_df = loaded_df.filter(~warc.header("WARC-Type").eqNullSafe("warcinfo"))
    assert collect_sorted_rows(content_df, "block", "intact") == sort_rows(
        (b, True) for b in [*blocks * 2, b""]
    )


def test_digest_mismatch_is_flagged_and_truncated_file_raises(spark, tmp_path):
    bad_digest_record = serialize_warc_record(
        f"WARC-Block-Digest: {warc.digest(b'a')}", b"b"
    )
    (tmp_path / "whole.warc").write_bytes(
        bad_digest_record + serialize_warc_record("WARC-Type: resource", b"c")
    )
    (tmp_path / "cut.warc").write_bytes(serialize_warc_record(*response("cut"))[:-10])
    records_df = warc.read_archives(warc.find_archives(spark, f"{tmp_path}/whole.warc"))
    assert collect_sorted_rows(records_df, "block", "intact") == [
        (b"b", False),
        (b"c", None),
    ]
    with pytest.raises(Exception, match="cut short"):
        warc.read_archives(warc.find_archives(spark, f"{tmp_path}/cut.warc")).collect()


def test_empty_input_produces_no_files(spark, path):
    warc.write_archives(
        table(spark, [], "series string, head string, block binary"), path
    )
    assert (
        collect_sorted_rows(
            build_derivatives(
                warc.read_archive_manifest(spark, path), f"{path}-derived"
            )
        )
        == []
    )
