"""Web archives: pages written as WARC records and read back as a table of chunks.

A payload of any length passes through as rows of one record and a rising chunk number, at most
``chunk_bytes`` each. Writer and reader hold one batch of such rows, never a whole record, and carry
length and SHA-1 digest from chunk to chunk, so the row marked last has those of the whole payload.

Of records with equal payloads one is kept whole, that with the smallest key; the others become revisit
records, which name it and repeat its digest and HTTP header. Each record is a gzip member of its own.

Each task writes files of its own under new names, and only the names that it returns count. A task that
runs again leaves a file that nothing refers to, and no record appears twice.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.components import stored

CHUNK = 1 << 18
ARCHIVE_BYTES = 1 << 29
BATCH_BYTES, BATCH_ROWS = 1 << 24, 5_000
RECORD = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk int, last boolean, "
    "payload_bytes long, payload_digest string, data binary"
)


def file_system(folder: str):
    """The file system and path behind a folder's name: local, or any store that Arrow knows by its scheme."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", folder)))


def heading(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


class Archive:
    """One archive file under a new name; records are compressed as they pass."""

    def __init__(self, folder: str):
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4()}.warc.gz"
        self.file, self.name = system.open_output_stream(f"{path}/{name}", compression=None), f"{folder.rstrip('/')}/{name}"
        self.records = self.bytes = 0

    def begin(self, fields: dict[str, object], http: bytes) -> None:
        self.packer = zlib.compressobj(wbits=31)
        self.add(heading("WARC/1.1", fields) + http)

    def add(self, data: bytes) -> None:
        self.bytes += self.file.write(self.packer.compress(data))

    def end(self) -> None:
        self.add(b"\r\n\r\n")
        self.bytes += self.file.write(self.packer.flush())
        self.records += 1

    def close(self) -> pa.RecordBatch:
        self.file.close()
        return pa.RecordBatch.from_pydict({"path": [self.name], "records": [self.records], "bytes": [self.bytes]})


def record_fields(row: dict, date: str) -> tuple[dict[str, object], bytes]:
    """A record's header fields and the HTTP header that stands before its payload."""
    revisit = row["refers_to"] is not None
    http = heading("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["size"]})
    url = re.sub(r"[\x00-\x20\x7f-\x9f]", lambda c: quote(c[0]), row["url"] or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD}{quote(row['id'] or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{RECORD}{quote(row['refers_to'], safe='')}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["size"]),
    }
    return fields, http


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, chunk_bytes: int = CHUNK, archive_bytes: int = ARCHIVE_BYTES,
    key: str = "page_id", url: str = "url", payload: str = "html",
) -> DataFrame:
    """Writes a record per page into ``folder``; returns (path, records, bytes) of each archive.

    Payloads are text in UTF-8, a null one is empty. Those of at least ``least_bytes`` bytes are kept once. A row
    that repeats both the key and the payload of the kept one is written whole as well. Keys become text.
    An archive that has reached ``archive_bytes`` takes no further record.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    copies = rows.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.min("id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(copies, ["digest", "size"], "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("kept").eqNullSafe(F.col("id")), F.col("kept"))).drop("kept")
    chunks = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("size") / chunk_bytes), F.lit(1))).otherwise(1).cast("int")
    rows = rows.withColumn("chunks", chunks).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    rows = rows.select(F.col("id").cast("string"), "url", "digest", "size", F.col("refers_to").cast("string"), "chunk", "chunks", data.alias("data"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for at in range(batch.num_rows):  # one row at a time, so that no second copy of the batch arises
                row = {name: batch.column(i)[at].as_py() for i, name in enumerate(batch.schema.names)}
                if row["chunk"] == 0:
                    if archive and archive.bytes >= archive_bytes:
                        yield archive.close()
                        archive = None
                    archive = archive or Archive(folder)
                    archive.begin(*record_fields(row, date))
                archive.add(row["data"] or b"")
                if row["chunk"] == row["chunks"] - 1:
                    archive.end()
        if archive:
            yield archive.close()

    return stored(rows.mapInArrow(write, "path string, records long, bytes long"))


def header_fields(stream, most: int | None = None) -> tuple[dict[str, str], int]:
    """The fields up to the next blank line, by names in lower case, and how many bytes they took, ``most`` at most."""
    fields, taken = {}, 0
    while most is None or taken < most:
        line = stream.readline() if most is None else stream.readline(most - taken)
        taken += len(line)
        if not line.strip():
            break
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields, taken


def record_chunks(stream, chunk_bytes: int = CHUNK) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for each record of an open archive.

    A revisit record has one row without data, with the payload's length and digest as its headers state them.
    Raises ValueError where no record begins and EOFError where one breaks off.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields, _ = header_fields(stream)
        left, http = int(fields["content-length"]), {}
        if fields.get("content-type", "").startswith("application/http"):
            http, taken = header_fields(stream, left)
            left -= taken
        about = [fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
        if about[1] == "revisit":
            size, digest = http.get("content-length"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
            yield *about, 0, True, int(size) if size else None, digest or None, None
            left -= len(stream.read(left))
            continue
        seen, size, chunk = hashlib.sha1(usedforsecurity=False), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if not data and left:
                raise EOFError(f"record {about[0]} breaks off")
            seen.update(data)
            size, left = size + len(data), left - len(data)
            yield *about, chunk, not left, size, base64.b32encode(seen.digest()).decode(), data
            if not left:
                break
            chunk += 1


def read_archives(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK) -> DataFrame:
    """The chunk table of all records in the archives that the column ``path`` names.

    record_id, record_type, target_uri, refers_to (the record that a revisit points to), chunk (from 0), last,
    payload_bytes and payload_digest (bare base32 SHA-1; both up to this chunk's end), data (null without ``with_data``).
    """
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        rows, held = [], 0
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, place = file_system(path)
            with system.open_input_stream(place, compression=None) as file:
                for row in record_chunks(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, chunk_bytes):
                    rows.append(row if with_data else (*row[:-1], None))
                    held += len(row[-1] or b"") * with_data
                    if held >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()

    return archives.select("path").mapInArrow(read, CHUNKS)


def key_of(record: Column) -> Column:
    """The key, as text, of a record that ``write_archives`` named; null for an empty one."""
    return F.nullif(F.url_decode(F.replace(F.substring(record, len(RECORD) + 1, 1 << 30), F.lit("+"), F.lit("%2B"))), F.lit(""))
