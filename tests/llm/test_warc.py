"""Test WARC reading, writing and derived records. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest
from pyspark.sql.functions import left, length, lit

from reviewlake.llm.derivatives import derive_records
from reviewlake.llm.warc import get_header_field, read_warc, write_warc
from reviewlake.llm.web_pages import parse_http_response
from reviewlake.session import settings
from tests.support import assert_rows, get_physical_plan, collect_rows, table

RECORDS_SCHEMA = "header string, block binary"
PAGE = """<!DOCTYPE html><TITLE>Tea &amp; cake</TITLE><script>a = "</p>"</script><!-- <p>no</p> -->
<p class="a>b">Caf&eacute; <b>op</b>en
 1 < 2<br><a data-href=no href='/x?a=1&amp;b'>more</a></p>""".encode()


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def make_warc_record(name, block, *extra_fields, kind="response"):
    fields = [
        f"WARC-Type: {kind}",
        f"warc-record-id: <urn:{name}>",
        "WARC-Date: 2020-02-02T00:00:00Z",
        *extra_fields,
    ]
    return (
        "\r\n".join(
            [
                "WARC/1.0",
                *fields,
                f"WARC-Target-URI: http://{name}/",
                f"Content-Length: {len(block)}",
            ]
        ),
        block,
    )


def serialize_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_reads_arbitrary_blocks_from_plain_and_gzipped_files(spark, tmp_path):
    noise = bytes(random.Random(1).choices(b"\r\n\xff\0", k=300_000))
    blocks = [
        b"",
        b"\r\n",
        b"x\r\n\r\n",
        b"\r\n\r",
        noise,
        serialize_record(*make_warc_record("inner", b"abc")),
        b"last\r\n",
    ]
    records = [
        make_warc_record(str(index), block) for index, block in enumerate(blocks)
    ]
    serialized = [serialize_record(*record) for record in records]
    (tmp_path / "plain.warc").write_bytes(b"".join(serialized))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(serialized)))
    (tmp_path / "each.warc.gz").write_bytes(b"".join(map(gzip.compress, serialized)))
    assert_rows(
        read_warc(spark, str(tmp_path)).drop("file"),
        [(*record, None) for record in records] * 3,
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    header, block = valid_record = make_warc_record("good", b"0123456789")
    content = (
        b"junk"
        + serialize_record(header, b"short")
        + serialize_record(*valid_record)
        + serialize_record(*valid_record)[:-12]
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(content))
    expected = [
        (b"junk", "not a record"),
        (b"short", "wrong length"),
        (block, None),
        (b"01", "wrong length"),
    ]
    assert_rows(read_warc(spark, str(tmp_path)).select("block", "damage"), expected * 2)


@pytest.mark.parametrize("part_bytes", [37, 101])
def test_preserves_record_order_across_file_splits(spark, tmp_path, part_bytes):
    blocks = [
        b"\r\n" * 41,
        b"WWARC/WARWARC/" * 12,
        serialize_record(*make_warc_record("inner", b"abc")) * 2,
        b"",
    ]
    records = [
        make_warc_record(f"{index}/WARC/1.0", block)
        for index, block in enumerate(blocks)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(serialize_record(*record) for record in records)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": part_bytes}):
        assert collect_rows(read_warc(spark, str(tmp_path)).drop("file")) == [
            (*record, None) for record in records
        ]


def test_missing_or_invalid_content_length_does_not_affect_other_records(
    spark, tmp_path
):
    corrupt_records = [
        ("WARC/1.0\r\nContent-Length: 99999999999", b"a"),
        ("WARC/1.0\r\nWARC-Type: response", b"b WARC/ c"),
    ]
    valid_record = make_warc_record("good", b"d")
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            serialize_record(*record) for record in [*corrupt_records, valid_record]
        )
    )
    expected = [
        *((*record, "wrong length") for record in corrupt_records),
        (*valid_record, None),
    ]
    assert_rows(read_warc(spark, str(tmp_path)).drop("file"), expected)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        make_warc_record("small", b"\0"),
        make_warc_record("large", bytes(2**24)),
        make_warc_record("last", b"\xff\r\n"),
    ]
    write_warc(table(spark, records, RECORDS_SCHEMA).coalesce(1), str(tmp_path / "out"))
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [sha1(member) for member in members if member] == [
        sha1(serialize_record(*record)) for record in records
    ]
    lengths = read_warc(spark, str(tmp_path / "out")).select(length("block"), "damage")
    assert_rows(lengths, [(len(block), None) for _, block in records])
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], RECORDS_SCHEMA), str(tmp_path))


def test_header_lookup_is_case_insensitive_and_handles_line_folding(spark):
    header = table(
        spark,
        [("WARC/1.1\r\nempty:\r\nA.b:\r\n  one \r\nAxb: other\r\na.b: two",)],
        "header string",
    )
    assert_rows(
        header.select(
            [get_header_field("header", name) for name in ("a.B", "Empty", "b")]
        ),
        [("one", None, None)],
    )


def test_payloads_are_decompressed_and_decoded(spark):
    compressed = gzip.compress(b"<p>zipped")
    plain_text_header = "Content-Type: text/plain"
    chunks = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = {
        make_http_response(PAGE): "Café open 1 < 2\nmore",
        make_http_response(
            chunks, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ): "zipped",
        make_http_response(
            zlib.compress(b"raw", wbits=-15), "Content-Encoding: deflate"
        ): "raw",
        make_http_response(compressed[:-9], "Content-Encoding: gzip"): None,
        make_http_response(
            b"joined already", "Transfer-Encoding: chunked"
        ): "joined already",
        make_http_response(
            b"<b>caf\xe9 ", f"{plain_text_header}; charset=ISO-8859-1"
        ): "<b>café ",
        make_http_response(b'<meta charset="koi8-r">\xc4\xc1'): "да",
        make_http_response(
            b"a\xff", f"{plain_text_header}; charset=unheard-of"
        ): "a\ufffd",
        make_http_response(b"\x89PNG", "Content-Type: image/png"): None,
        make_http_response(b"x &#" + b"9" * 5000 + b";"): "x \ufffd",
        make_http_response(b"shown" + b"<a <!-- <script " * 50_000): "shown",
        b"no header": "no header",
        None: "",
    }
    texts = table(spark, zip(cases), "block binary").select(
        parse_http_response("block")["text"]
    )
    assert [row[0] for row in collect_rows(texts)] == list(cases.values())


@pytest.fixture(scope="module")
def derived(spark):
    block = make_http_response(PAGE, "Set-Cookie: a=1", "Set-Cookie: b=2;", "\tc")
    records = [
        make_warc_record(
            "page",
            block,
            f"WARC-Block-Digest: {sha1(block)}",
            f"WARC-Payload-Digest: {sha1(PAGE)}",
            "Crawl: 7",
        ),
        make_warc_record(
            "altered",
            make_http_response(b"new"),
            f"WARC-Payload-Digest: {sha1(b'old')}",
        ),
        *[
            make_warc_record(
                "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
            )
        ]
        * 2,
        (make_warc_record("empty", b"")[0], None),
        make_warc_record("asked", b"GET /", kind="request"),
        (None, b"stray"),
    ]
    return derive_records(
        table(spark, records, RECORDS_SCHEMA).withColumn("text", lit("old")),
        copied_fields=["Crawl"],
    )


def test_every_response_is_referenced_by_derived_records(derived):
    assert (
        "Exchange" not in get_physical_plan(derived)
        and get_physical_plan(derived).count("ArrowEvalPython") == 1
    )
    sources = [("page", PAGE, True), ("altered", b"old", False), ("empty", b"", None)]
    paired_records = [
        (f"<urn:{name}>", kind, sha1(payload), intact)
        for name, payload, intact in sources
        for kind in "mc"
    ]
    summary = derived.select(
        "refers_to", left("warc_type", lit(1)), "source_digest", "source_intact"
    )
    assert_rows(
        summary, paired_records + [("<urn:image>", "m", sha1(b"\x89PNG"), None)] * 2
    )


def test_text_and_metadata_records_are_linked_and_preserve_source_fields(derived):
    text, metadata = (
        derived.filter("target_uri = 'http://page/'").orderBy("warc_type").collect()
    )
    assert (text.concurrent_to, metadata.concurrent_to) == (
        metadata.record_id,
        text.record_id,
    )
    assert (
        text.block.decode() == "Café open 1 < 2\nmore"
        and text.record_id != metadata.record_id
    )
    for row in (text, metadata):
        computed_fields = [
            f"WARC-Block-Digest: {sha1(row.block)}",
            f"Content-Length: {len(row.block)}",
        ]
        inherited_fields = [
            "WARC-Refers-To: <urn:page>",
            "WARC-Date: 2020-02-02T00:00:00Z",
            "Crawl: 7",
        ]
        assert {*computed_fields, *inherited_fields} <= set(row.header.split("\r\n"))
    metadata_json = json.loads(metadata.block)
    assert [entry["value"] for entry in metadata_json["http_fields"]] == [
        "a=1",
        "b=2; c",
    ]
    assert len(metadata_json["warc_fields"]) == 8 and metadata_json[
        "payload_digest"
    ] == sha1(PAGE)
    assert (
        metadata_json["http_status"],
        metadata_json["title"],
        metadata_json["links"],
    ) == (200, "Tea & cake", ["/x?a=1&b"])


@pytest.mark.parametrize("compress", [True, False])
def test_derived_records_round_trip(spark, derived, tmp_path, compress):
    write_warc(derived, str(tmp_path / "out"), compress)
    expected = derived.select("header", "block", lit(None))
    assert_rows(read_warc(spark, str(tmp_path / "out")).drop("file"), expected)


def test_empty_archive(spark, tmp_path):
    write_warc(table(spark, [], RECORDS_SCHEMA), str(tmp_path / "out"))
    assert derive_records(read_warc(spark, str(tmp_path / "out"))).isEmpty()
