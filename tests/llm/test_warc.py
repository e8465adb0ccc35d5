import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from lossdev.llm import queries, warc
from tests.llm.conftest import ODD_TEXTS

PAGES = [*ODD_TEXTS, "one", "", None, "é" * 40_000, "é" * 40_000, "<p>a\r\n\r\nWARC/1.1\r\nb</p>"]


def table(spark, pages):
    rows = [(i * 3 + 7, f"http://example.org/{i} ü\r\nx: y" if i % 2 else None, p, "z") for i, p in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, size string").repartition(3)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("archive_bytes", [warc.ARCHIVE_BYTES, 1])
def test_payloads_come_back_in_chunks(spark, tmp_path, archive_bytes):
    """Also when each record has an archive of its own."""
    archives = warc.write_archives(table(spark, PAGES), str(tmp_path), chunk_bytes=1000, archive_bytes=archive_bytes)
    assert archives.agg(F.sum("records")).first()[0] == len(PAGES)
    found, first = {}, {}
    for r in warc.read_archives(archives, chunk_bytes=1000).orderBy("record_id", "chunk").collect():
        found.setdefault(int(r["record_id"].removeprefix(warc.RECORD)), []).append(r)
    for i, page in enumerate(PAGES):
        payload, rows = (page or "").encode(), found[i * 3 + 7]
        whole = first.setdefault(payload, i * 3 + 7) == i * 3 + 7
        assert [r["chunk"] for r in rows] == list(range(len(rows))) and [r["last"] for r in rows] == [False] * (len(rows) - 1) + [True]
        assert (rows[-1]["payload_bytes"], rows[-1]["payload_digest"]) == (len(payload), sha1(payload))
        if whole:
            assert b"".join(r["data"] for r in rows) == payload and max(len(r["data"]) for r in rows) <= 1000
            assert all(r["payload_digest"] == sha1(payload[: r["payload_bytes"]]) for r in rows)
        else:
            assert len(rows) == 1 and rows[0]["data"] is None and rows[0]["refers_to"] == f"{warc.RECORD}{first[payload]}"
        assert {r["record_type"] for r in rows} == {"response" if whole else "revisit"}


def test_small_payloads_can_stay_whole(spark, tmp_path):
    archives = warc.write_archives(table(spark, ["a", "a", "long text", "long text"]), str(tmp_path), least_bytes=5)
    kinds = {r["record_id"]: r["record_type"] for r in warc.read_archives(archives, with_data=False).collect()}
    assert list(dict(sorted(kinds.items())).values()).count("revisit") == 1
    assert warc.write_archives(table(spark, ["a"]).limit(0), str(tmp_path)).count() == 0


def test_text_keys_return(spark, tmp_path):
    rows = [("a b+%/é", "x"), (None, "y"), ("", "z")]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id string, html string").withColumn("url", F.lit(None)), str(tmp_path))
    assert {r[0] for r in warc.read_archives(archives).select(warc.key_of(F.col("record_id"))).collect()} == {"a b+%/é", None}


def test_other_records_and_broken_archives():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <x:1>\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    info = b"WARC/1.0\nWARC-Type: warcinfo\nContent-Length: 0\n\n\n\n"
    stream = gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(info) + gzip.compress(record)))
    assert [(r[0], r[1], r[6], r[8]) for r in warc.record_chunks(stream)] == [(None, "warcinfo", 0, b""), ("x:1", "resource", 5, b"hello")]
    with pytest.raises(EOFError):
        list(warc.record_chunks(io.BytesIO(record[:-6])))
    with pytest.raises(ValueError):
        list(warc.record_chunks(io.BytesIO(b"hello\n")))


def test_archived_pages_query(spark, tmp_path):
    table(spark, ["b", "a", None, "a", ""]).write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.archived_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [tuple(r) for r in rows] == [
        (7, 1, sha1(b"b"), "response", None), (10, 1, sha1(b"a"), "response", None), (13, 0, sha1(b""), "response", None),
        (16, 1, sha1(b"a"), "revisit", 10), (19, 0, sha1(b""), "revisit", 13),
    ]
