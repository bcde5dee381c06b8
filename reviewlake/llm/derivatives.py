"""Derive JSON metadata and plain-text records from a web archive (WARC), each linked to its source response."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    substr,
    to_json,
    upper,
    when,
)

from reviewlake.llm.batches import expand_struct
from reviewlake.llm.warc import (
    get_header_field,
    parse_header_fields,
    build_header,
    record_id,
    sha1_digest,
)
from reviewlake.llm.web_pages import parse_http_response

METADATA, CONVERSION = "metadata", "conversion"
CONTENT_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}


def derive_records(records: DataFrame, copied_fields: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record for each response in a DataFrame of ``header`` and ``block``.

    Both reference the response in ``refers_to`` and each other in ``concurrent_to``, and inherit its target URI, date
    and any ``copied_fields``. The metadata lists its WARC and HTTP header fields in order, digests, title and links.
    ``source_digest`` is the declared payload digest, falling back to the computed one. ``source_intact`` indicates
    whether the declared SHA-1 digests match, and is null if there are none. No shuffle is needed, and the result can
    be passed directly to ``write_warc``.

    Non-text responses produce only metadata, and empty responses produce empty text. Other record types, rows without
    a header and extra columns are dropped. IDs depend only on the response, so duplicate input rows produce duplicate
    output rows. A null block is treated as empty, pages are not truncated, and empty input produces empty output.
    """
    responses = records.filter(
        lower(get_header_field("header", "WARC-Type")) == "response"
    )
    responses = responses.select("header", coalesce("block", lit(b"")).alias("block"))
    pages = expand_struct(responses, parse_http_response("block"))
    sources = expand_struct(
        pages,
        struct(
            get_header_field("header", "WARC-Record-ID").alias("refers_to"),
            get_header_field("header", "WARC-Target-URI").alias("target_uri"),
            get_header_field("header", "WARC-Date").alias("warc_date"),
            get_header_field("header", "WARC-Block-Digest").alias("stated_block"),
            get_header_field("header", "WARC-Payload-Digest").alias("stated_payload"),
            sha1_digest("block").alias("actual_block"),
            sha1_digest(substr("block", col("payload_start") + 1)).alias(
                "actual_payload"
            ),
        ),
    )

    record_ids = {
        warc_type: record_id(lit(warc_type), col("header"), col("actual_block"))
        for warc_type in CONTENT_TYPES
    }
    has_text = col("text").isNotNull()
    record_pair = array(
        _build_record(
            METADATA,
            record_ids[METADATA],
            when(has_text, record_ids[CONVERSION]),
            _build_metadata_json(),
        ),
        _build_record(
            CONVERSION, record_ids[CONVERSION], record_ids[METADATA], col("text")
        ),
    )
    derived = sources.select(
        inline(record_pair),
        "refers_to",
        "target_uri",
        "warc_date",
        coalesce("stated_payload", "actual_payload").alias("source_digest"),
        _digests_match().alias("source_intact"),
        "header",
    )
    derived = derived.filter(col("block").isNotNull()).withColumn(
        "block_digest", sha1_digest("block")
    )
    base_fields = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("warc_date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        # The WARC standard allows this field in metadata records, but not in conversion records.
        "WARC-Concurrent-To": when(col("warc_type") == METADATA, col("concurrent_to")),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
    }
    inherited_fields = {
        name: get_header_field("header", name)
        for name in copied_fields
        if name not in base_fields
    }
    return derived.withColumn(
        "header", build_header(base_fields | inherited_fields, "block")
    )


def _build_record(
    warc_type: str, warc_record_id: Column, concurrent_id: Column, content: Column
) -> Column:
    return struct(
        warc_record_id.alias("record_id"),
        lit(warc_type).alias("warc_type"),
        concurrent_id.alias("concurrent_to"),
        lit(CONTENT_TYPES[warc_type]).alias("content_type"),
        content.cast("binary").alias("block"),
    )


def _build_metadata_json() -> Column:
    status = regexp_extract("http_header", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    return to_json(
        struct(
            parse_header_fields("header").alias("warc_fields"),
            status.alias("http_status"),
            parse_header_fields("http_header").alias("http_fields"),
            col("actual_block").alias("block_digest"),
            col("actual_payload").alias("payload_digest"),
            _digests_match().alias("intact"),
            (length("block") - col("payload_start")).alias("payload_length"),
            "title",
            "links",
            "problem",
        )
    )


def _digests_match() -> Column:
    def verify_digest(digest_type: str) -> Column:
        declared_digest = col(f"stated_{digest_type}")
        return when(
            declared_digest.rlike("(?i)^sha1:[A-Z2-7]{32}$"),
            upper(declared_digest) == upper(f"actual_{digest_type}"),
        )

    return least(verify_digest("block"), verify_digest("payload"))
