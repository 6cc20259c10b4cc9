"""Writing pages to WARC archives and reading them back.

The writer is deterministic: pages are dealt to ranges of their ids, sorted, and
written range by range; a file is closed when its compressed size reaches
``file_bytes`` and the next one begins. Headers, record ids and digests are made
anew from the pages, so the same pages give the same bytes in every run.

Tasks write under temporary names and report what they wrote. When all have
ended, the files of the attempts that counted get their final names, and a
manifest names them. Readers follow the manifest, so files of lost or repeated
attempts never show.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import stored

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
_FILES = "name string, temporary string, records long, bytes long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """``range_bytes``: payload in a range, which one task writes. ``revisit_bytes``: the least payload for
    which an equal later one is written as a revisit. ``date``: the capture date of records."""

    file_bytes: int = 1 << 28
    range_bytes: int = 1 << 26
    revisit_bytes: int = 0
    date: str = "2026-01-01T00:00:00Z"
    level: int = 4


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, archive: Archive) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the HTTP header and leaves out the payload."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": archive.date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page": refers_to}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(data: bytes, level: int) -> bytes:
    """One gzip member without a time stamp."""
    return gzip.compress(data, level, mtime=0)


def _ranges(sizes: DataFrame, archive: Archive) -> tuple[Column, int]:
    """The range of a page, and how many there are: ids are cut where about ``range_bytes`` of payload have passed, by a sample of
    pages that depends on their ids alone."""
    rows, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    count = int(total // archive.range_bytes) + 1
    every = max(1, rows // max(10_000, 20 * count))
    sample = sizes.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id", "size").dropna()
    pages = np.array(sorted(map(tuple, sample.collect())), np.int64).reshape(-1, 2)
    passed = np.cumsum(pages[:, 1])
    if count == 1 or not len(passed):
        return F.lit(0), 1
    cuts = np.unique(pages[np.searchsorted(passed, passed[-1] * np.arange(1, count) / count), 0]).tolist()
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("page_id"))), len(cuts) + 1


def write_archive(pages: DataFrame, folder: str, archive: Archive = Archive()) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into ``folder``, a new folder that all machines see.

    Returns the manifest: ``name``, ``records`` and ``bytes`` of each file. Of
    pages with equal payloads, the one with the smallest id is written in full
    and the others as revisits of it. Null html is an empty payload, a null url
    becomes a URN of the page's id; repeated rows are written as often as they
    occur; other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    full = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    sizes = stored(full.select("page_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1")), "sizes")
    first = sizes.where(F.col("size") >= archive.revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = sizes.join(first, "sha1").where("page_id <> refers_to").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.unhex("sha1").alias("payload"), "refers_to").distinct()
    # A revisit's note sorts before its page, so both meet in one pass and the payload moves once.
    range_, ranges = _ranges(sizes, archive)
    rows = full.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits).withColumn("range", F.coalesce(range_, F.lit(0)))
    rows = rows.repartition(ranges, "range").sortWithinPartitions("range", "page_id", F.col("refers_to").asc_nulls_last(), "url",
                                                          F.sha1("payload"))
    temporary = posixpath.join(folder, f"_temporary-{uuid.uuid4().hex}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(temporary)
        out, range_, roll, records, written = None, None, 0, 0, 0
        page, notes = None, {}

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"name": f"pages-{range_:06d}-{roll:05d}.warc.gz", "temporary": name,
                                                "records": records, "bytes": written}])

        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                for page_id, url, data, refers_to, own in zip(
                        *(c.to_pylist() for c in batch.slice(first, 200).columns), strict=True):
                    if refers_to is not None:
                        page, notes = page_id, (notes if page == page_id else {}) | {data: refers_to}
                        continue
                    if out is not None and (own != range_ or written >= archive.file_bytes):
                        yield closed()
                        out, roll = None, roll + 1 if own == range_ else 0
                    if out is None:
                        range_, records, name = own, 0, uuid.uuid4().hex
                        out = store.open_output_stream(posixpath.join(base, name), compression=None)
                        info = b"software: vigil\r\nformat: WARC File Format 1.1\r\n"
                        head = (f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: {_record_id(range_, str(roll))}\r\n"
                                f"WARC-Date: {archive.date}\r\nContent-Type: application/warc-fields\r\n"
                                f"Content-Length: {len(info)}\r\n\r\n").encode()
                        written = out.write(member := _member(head + info + b"\r\n\r\n", archive.level)) or len(member)
                    to = notes.get(hashlib.sha1(data).digest()) if page == page_id else None
                    member = _member(record(page_id, url, data, to, archive), archive.level)
                    out.write(member)
                    written, records = written + len(member), records + 1
        if out is not None:
            yield closed()

    store, base = fs.FileSystem.from_uri(temporary)
    store.create_dir(base)
    # Stored once: these are the attempts that count.
    files = stored(rows.mapInArrow(run, _FILES), "files").orderBy("name").collect()
    for file in files:
        store.move(posixpath.join(base, file["temporary"]), posixpath.join(posixpath.dirname(base), file["name"]))
    manifest = spark.createDataFrame([(f["name"], f["records"], f["bytes"]) for f in files],
                                     "name string, records long, bytes long").coalesce(1)
    manifest.write.parquet(posixpath.join(folder, "manifest"))
    return spark.read.parquet(posixpath.join(folder, "manifest"))


class _Members:
    """The uncompressed bytes of a multi-member gzip stream, read as asked for."""

    def __init__(self, raw: pa.NativeFile):
        self.raw, self.data, self.rest = raw, bytearray(), b""
        self.inflate = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.inflate.eof:
            self.rest, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
        block = self.rest or self.raw.read(1 << 20)
        self.rest = b""
        self.data += self.inflate.decompress(block)
        return bool(block)

    def until(self, end: bytes) -> bytes:
        """All up to and with ``end``; nothing at the end of the stream."""
        while (at := self.data.find(end)) < 0:
            if not self._more():
                if self.data:
                    raise ValueError("the archive ends within a record")
                return b""
        return self.take(at + len(end))

    def take(self, size: int) -> bytes:
        while len(self.data) < size:
            if not self._more():
                raise ValueError("the archive ends within a record")
        out = bytes(self.data[:size])
        del self.data[:size]
        return out


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)


def parse_records(raw: pa.NativeFile) -> Iterator[dict]:
    """The page records of one archive, with their payloads checked against their digests."""
    data = _Members(raw)
    while head := data.until(b"\r\n\r\n"):
        fields = _fields(head)
        block = data.take(int(fields["Content-Length"]) + 4)[:-4]
        if fields["WARC-Type"] == "warcinfo":
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        response = fields["WARC-Type"] == "response"
        if response and _digest(payload) != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
        page_id, refers_to = (int(fields[n]) if n in fields else None for n in ("Page-ID", "Refers-To-Page"))
        yield {"page_id": page_id, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
               "refers_to": refers_to, "payload_bytes": int(_fields(http)["Content-Length"]),
               "payload_digest": digest, "payload": payload if response else None}


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the archives that the manifest in ``folder`` names, a task per file.

    ``payload`` is null for revisits, and for all records without ``payloads``.
    """
    manifest = spark.read.parquet(posixpath.join(folder, "manifest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        store, base = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            with store.open_input_stream(posixpath.join(base, name), compression=None) as raw:
                rows: list[dict] = []
                for row in parse_records(raw):
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(run, RECORDS)
