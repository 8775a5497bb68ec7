import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidloom.llm.archive import (
    archive_pages,
    archive_records,
    index_records,
    restore_records,
)
from bidloom.llm.warc import (
    WarcError,
    header_field,
    parse_records,
    read_warc,
    write_warc,
)
from tests.llm.corpus import collect_multiset, generate_text

NOW = datetime(2025, 4, 8, tzinfo=UTC)
LONG_TEXT = generate_text("long", 300_000)
# Synthetic payload that mimics a WARC record boundary.
NESTED_WARC_TEXT = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é"

# (page_id, url, html, expected record type, expected id of the referenced page)
PAGES = [
    (1, "http://a.example/", "<p>same</p>", "revisit", 9),
    (9, "http://b.example/ x\r\nWARC-Type: other", "<p>same</p>", "response", None),
    (None, "http://c.example/é", "<p>same</p>", "revisit", 9),
    (2, None, None, "revisit", 3),
    (3, "", "", "response", None),
    (4, "http://d.example/", NESTED_WARC_TEXT, "response", None),
    (4, "http://d.example/", NESTED_WARC_TEXT, "revisit", 4),
    (5, "http://e.example/", LONG_TEXT, "response", None),
]


def pages(spark):
    df = spark.createDataFrame(
        [page[:3] for page in PAGES], "page_id long, url string, html string"
    )
    return df.withColumns(
        dict.fromkeys(["payload", "count", "size", "uri", "header"], F.lit("x"))
    )


def compute_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    archive_pages(pages(spark), str(archive_dir), NOW)
    return archive_dir


def test_restores_every_page_as_response_or_revisit(spark, archive):
    records = restore_records(spark, str(archive))
    expected = Counter(
        (page_id, *compute_size_and_digest(html), *outcome)
        for page_id, _, html, *outcome in PAGES
    )
    assert collect_multiset(index_records(records).drop("url")) == expected
    assert len(collect_multiset(records, header_field("WARC-Record-ID"))) == len(PAGES)
    digests = collect_multiset(records, header_field("WARC-Payload-Digest"))
    assert digests == Counter(
        (f"sha1:{compute_size_and_digest(page[2])[1]}",) for page in PAGES
    )


def test_deduplicates_payloads(archive):
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in archive.glob("payloads/*.warc.gz")
    )
    payloads = [
        payload.decode() for _, payload in parse_records(io.BytesIO(warc_bytes))
    ]
    assert Counter(payloads) == Counter(["<p>same</p>", NESTED_WARC_TEXT, LONG_TEXT])


def test_pages_below_min_revisit_bytes_remain_responses(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path), NOW, min_revisit_bytes=12)
    index = index_records(restore_records(spark, str(tmp_path)))
    assert collect_multiset(index.where("record_type = 'revisit'"), "page_id") == {
        (4,): 1
    }


def test_warc_export_and_rearchive_round_trip_preserves_bytes(spark, archive, tmp_path):
    records = restore_records(spark, str(archive))
    assert write_warc(records, str(tmp_path / "files")) == len(PAGES)
    external_record = (
        b"WARC/1.0\r\ncontent-length:  3\r\nX-Odd: \xff\r\nWARC-Type: metadata\r\n\r\n",
        b"\xfe\x00\n",
    )
    (tmp_path / "files" / "foreign.warc").write_bytes(
        b"".join(external_record) + b"\r\n\r\n"
    )
    archive_records(
        read_warc(spark, str(tmp_path / "files")), str(tmp_path / "again"), NOW
    )
    assert collect_multiset(
        restore_records(spark, str(tmp_path / "again"))
    ) == collect_multiset(records) + Counter([external_record])


def test_restore_raises_on_missing_or_corrupt_payloads(spark, archive, tmp_path):
    (tmp_path / "headers").symlink_to(archive / "headers")
    (tmp_path / "payloads").mkdir()
    with pytest.raises(PySparkException, match="missing payload"):
        restore_records(spark, str(tmp_path)).collect()
    # The copies are corrupted on purpose for this test.
    for path in archive.glob("payloads/*.warc.gz"):
        (tmp_path / "payloads" / path.stem).write_bytes(
            gzip.decompress(path.read_bytes()).replace(b"same", b"sane")
        )
    with pytest.raises(PySparkException, match="corrupt payload"):
        restore_records(spark, str(tmp_path)).collect()


# Deliberately malformed byte streams.
@pytest.mark.parametrize(
    "stream",
    [b"<html>", b"WARC/1.1\r\nWARC-Ty", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"],
)
def test_rejects_malformed_warc(stream):
    with pytest.raises(WarcError):
        list(parse_records(io.BytesIO(stream)))
