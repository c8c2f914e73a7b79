"""Write web pages as WARC records with deduplicated payloads, and index the resulting archives."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    when,
)

from reelkin.llm.frames import bind_once, null_to_empty, materialize_step
from reelkin.llm.warc import read_warc, write_warc
from reelkin.operators.frames import lookup_join
from reelkin.operators.ranking import top_k
from reelkin.storage.folders import release_materialized

PAGE_ID_HEADER = "Page-ID"

_HTTP_HEADERS_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The Base32 alphabets of Spark's ``conv`` and of RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id``, ``url``, ``html`` row, with the UTF-8 HTML as payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits that refer to it. Null ids sort last and ties are
    broken by URL; even among identical rows, exactly one is the response. Null HTML is treated as
    empty, and pages are never truncated. A null or empty URL becomes ``about:blank``, and spaces
    and control characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces a directory with no archives.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    pages = pages.selectExpr(
        "*", "length(payload) AS size", "sha2(payload, 256) AS content"
    )
    is_dedup_candidate = col("size") >= min_revisit_bytes
    sort_keys = [isnull("page_id"), "page_id", "url"]

    unique_pages = top_k(
        pages.filter(is_dedup_candidate), ["content"], sort_keys, 1
    ).drop("rank")
    responses = (
        unique_pages.withColumn("record_id", _response_id("content", "page_id"))
        .unionByName(pages.filter(~is_dedup_candidate), allowMissingColumns=True)
        .withColumns(
            {"record_type": lit("response"), "digest": payload_digest("payload")}
        )
    )

    candidates = (
        pages.filter(is_dedup_candidate)
        .withColumn("digest", payload_digest("payload"))
        .drop("payload")
    )
    candidates = materialize_step(
        candidates.withColumn("row_no", monotonically_increasing_id())
    )
    originals = candidates.groupBy("content").agg(
        F.min(struct(*sort_keys, "row_no")).alias("first")
    )
    revisits = lookup_join(candidates, originals, "content").filter(
        "row_no != first.row_no"
    )
    revisits = revisits.withColumns(
        {
            "record_type": lit("revisit"),
            "refers_to": _response_id("content", "first.page_id"),
        }
    )

    records = responses.unionByName(revisits, allowMissingColumns=True)
    write_warc(
        _with_warc_headers(records, captured_at or datetime.now(timezone.utc)), path
    )
    release_materialized(candidates)


def index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return each archived page's payload size and digest, computed from the stored bytes.

    A revisit inherits both values from its response, whose page id is returned as ``refers_to``.
    """

    def read_records(record_type: str, include_payloads: bool) -> DataFrame:
        type_filter = col("record_type") == record_type
        records = read_warc(
            spark,
            path,
            type_filter,
            extra_headers=[PAGE_ID_HEADER],
            payloads=include_payloads,
        )
        return records.withColumn("page_id", col("page_id").cast("long"))

    responses = materialize_step(
        read_records("response", include_payloads=True).select(
            "record_id",
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
            "record_type",
        )
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_records("revisit", include_payloads=False)
    revisits = revisits.selectExpr("refers_to AS record_id", "page_id", "record_type")
    resolved_revisits = lookup_join(revisits, originals, "record_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 of a payload, the conventional WARC digest format."""

    def hex_to_base32(hex_digits: Column) -> Column:
        groups = [
            conv(substring(hex_digits, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        return concat(*(lpad(group, 8, "0") for group in groups))

    return translate(
        bind_once(sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def _response_id(content_hash_col: str, page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive the id without reading the response."""
    hex_digest = md5(concat_ws(" ", content_hash_col, col(page_id_col).cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _with_warc_headers(records: DataFrame, captured_at: datetime) -> DataFrame:
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    encoded_url_parts = transform(
        regexp_extract_all(url, lit(r"[\x00-\x20]|[^\x00-\x20]+"), 0),
        lambda part: when(
            part <= " ", format_string("%%%02X", F.ascii(part))
        ).otherwise(part),
    )
    return records.select(
        "record_type",
        "record_id",
        lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        array_join(encoded_url_parts, "").alias("target_uri"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        "refers_to",
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            lit(PAGE_ID_HEADER),
            col("page_id").cast("string"),
            lit("WARC-Profile"),
            when(isnotnull("refers_to"), _REVISIT_PROFILE),
        ).alias("headers"),
        format_string(_HTTP_HEADERS_TEMPLATE, "size").alias("http_headers"),
        "payload",
    )
