"""A content-addressed web archive.

``payloads/`` stores deduplicated payloads in WARC files, as ``resource`` records addressed by their SHA-256.
``headers/`` is a Parquet table with the exact header of every record and the address of its payload, or null if it
has none. Joining the two restores the records byte for byte.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.ids import domain_uuid
from bidloom.llm.columns import let, or_empty
from bidloom.llm.storage import settle
from bidloom.llm.warc import header_field, make_header, read_warc, write_warc
from bidloom.operators.joins import lookup_join

ADDRESS_PREFIX = "urn:sha256:"
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base 32 alphabets used by Spark and by RFC 4648, respectively.
BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Archive one record per ``(page_id, url, html)`` row, with the UTF-8 encoded html as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the ``response``
    and the rest become ``revisit`` records. Smaller pages are always responses. Null ids sort first, ties go to the
    URL that sorts last, and among duplicate rows one copy is the response. Null html is treated as empty and a null
    URL as ``about:blank``. Empty input produces an empty archive.
    """
    payload = or_empty("html").cast("binary")
    captures = pages.groupBy(
        F.col("page_id").cast("long").alias("page_id"),
        _target_uri(F.col("url")).alias("uri"),
        F.sha2(payload, 256).alias("sha256"),
        F.sha1(payload).alias("sha1"),
        F.length(payload).alias("size"),
    )
    captures = settle(captures.count(), "captures").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    captures = captures.withColumn("own", F.struct("page_id", "uri", "copy", "sha256"))
    responses = (
        captures.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("own").alias("response"))
    )

    is_revisit = F.coalesce(F.col("own") != F.col("response"), F.lit(False))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.to_json("own"), captured_at),
        "WARC-Date": _format_warc_date(captured_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(F.to_json("response"), captured_at)
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("response.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, _format_warc_date(captured_at)),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
    }
    payload_size = F.when(is_revisit, 0).otherwise(F.col("size"))
    headers = lookup_join(captures, responses, "sha256", "left").select(
        make_header(
            fields, payload_size, F.format_string(HTTP_HEADER_TEMPLATE, "size")
        ).alias("header"),
        F.when(payload_size > 0, F.col("sha256")).alias("address"),
    )
    _write_archive(headers, pages.select(payload.alias("payload")), path, captured_at)


def archive_records(records: DataFrame, path: str, stored_at: datetime) -> None:
    """Archive records of any type unchanged, such as those returned by :func:`read_warc`."""
    address = F.when(F.length("payload") > 0, F.sha2("payload", 256))
    _write_archive(
        records.select("header", address.alias("address")),
        records.select("payload"),
        path,
        stored_at,
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived ``(header, payload)`` records. Fails on a missing payload or a checksum mismatch."""
    address = F.col("address")
    payload = F.col("payload")
    resources = read_warc(spark, f"{path}/payloads")
    resources = resources.withColumn(
        "address",
        F.substring_index(header_field("WARC-Target-URI"), ADDRESS_PREFIX, -1),
    )
    verified = F.when(F.sha2(payload, 256) == address, payload).otherwise(
        _raise_payload_error("corrupt payload ", address)
    )
    payloads = resources.select("address", verified.alias("payload"))
    joined = lookup_join(
        spark.read.parquet(f"{path}/headers"), payloads, "address", "left"
    )
    restored = F.when(address.isNull(), F.lit(b"")).when(payload.isNotNull(), payload)
    return joined.select(
        "header",
        restored.otherwise(_raise_payload_error("missing payload ", address)).alias(
            "payload"
        ),
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` for every record.

    The size and base 32 SHA-1 digest are computed from the payload. A revisit takes both from the original record,
    whose page id is ``refers_to``; all three are null if the original is not in ``records``.
    """
    entries = records.select(
        header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("original_id"),
        header_field("WARC-Target-URI").alias("url"),
    )
    entries = settle(entries, "entries").withColumn(
        "own", F.struct("page_id", "size", "sha1")
    )
    originals = entries.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max("own").alias("original")
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_info = F.when(is_revisit, F.col("original")).otherwise(F.col("own"))
    return lookup_join(entries, originals, "original_id", "left").select(
        "page_id",
        payload_info["size"].alias("payload_bytes"),
        _base32(payload_info["sha1"]).alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
        "url",
    )


def _write_archive(
    headers: DataFrame, payloads: DataFrame, path: str, stored_at: datetime
) -> None:
    """Write the headers and deduplicated payloads.

    Payloads are deduplicated on their bytes, so comparing the payload and address counts detects hash collisions.
    """
    uri = F.col("uri")
    distinct_payloads = payloads.where(F.length("payload") > 0).distinct()
    resources = distinct_payloads.withColumn(
        "uri", F.concat(F.lit(ADDRESS_PREFIX), F.sha2("payload", 256))
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": _record_id(uri, stored_at),
        "WARC-Date": _format_warc_date(stored_at),
        "WARC-Target-URI": uri,
        "Content-Type": "application/octet-stream",
    }
    n_payloads = write_warc(
        resources.withColumn("header", make_header(fields, F.length("payload"))),
        f"{path}/payloads",
    )
    headers.write.parquet(f"{path}/headers")
    n_addresses = (
        headers.sparkSession.read.parquet(f"{path}/headers")
        .agg(F.count_distinct("address"))
        .first()[0]
    )
    if n_payloads != n_addresses:
        raise ValueError(
            f"{path} has {n_payloads} payloads for {n_addresses} addresses"
        )


def _target_uri(url: Column) -> Column:
    """Percent-encode the URL characters that would break a header line."""
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _record_id(name: Column, timestamp: datetime) -> Column:
    return F.concat(
        F.lit("<urn:uuid:"),
        domain_uuid(F.concat(F.lit(_format_warc_date(timestamp)), name)),
        F.lit(">"),
    )


def _format_warc_date(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _base32(sha1: Column) -> Column:
    def encode(hex_digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 41, 10)
            )
        )

    return F.translate(let(sha1, encode), *BASE32_DIGITS)


def _raise_payload_error(message: str, address: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), address))
