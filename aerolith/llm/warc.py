"""Web archives: pages written as WARC files and read back record by record.

Every record is a gzip member of its own. The reader goes through a file once:
it inflates piece by piece, takes each record's length from its header, and
checks the digest of its payload. It never holds more than one record.

A page whose payload occurs already under a smaller id is written as a revisit
that points to that record instead of repeating the payload.

Archives lie on storage that all executors share. A lost task writes its file
anew under another name; only files named in the list of archives count.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.session import file_system, scratch_path
from aerolith.sources.tables import read_table

READ_BYTES = 1 << 18
BATCH_BYTES = 1 << 22
# Records with a smaller payload are always stored in full.
MIN_REVISIT_BYTES = 0
RECORD_DATE = "1970-01-01T00:00:00Z"
_ID = "urn:x-page:"


class DamagedArchive(ValueError):
    """A record that is cut off, malformed or fails its digest."""


class Record(NamedTuple):
    """One record; ``payload`` is empty for a revisit. ``page_id`` and ``refers_to``
    are set for records that this module wrote for a page with an id."""
    record_type: str
    record_id: str
    page_id: int | None
    url: str
    payload: bytes
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding the response, or the revisit, of a page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn if page_id is None else f'{_ID}{page_id}'}>", "WARC-Date": RECORD_DATE,
        # Characters that could end the header line, or are no ASCII, are escaped.
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _page(record_id: str | None) -> int | None:
    """The page that a record id of ours stands for; NULL for any other id."""
    number = (record_id or "").strip("<>").removeprefix(_ID)
    return int(number) if re.fullmatch(r"-?\d+", number, re.ASCII) else None


class _Member:
    """The inflated bytes of one gzip member, read as they are asked for."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self.file, self.raw, self.ready = file, rest, bytearray()
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflate another piece; False at the end of the member."""
        if self.inflate.eof:
            return False
        self.raw = self.raw or self.file.read(READ_BYTES)
        if not self.raw:
            raise DamagedArchive("the archive ends inside a record")
        self.ready += self.inflate.decompress(self.raw, READ_BYTES)
        self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, end: bytes) -> bytes:
        while (at := self.ready.find(end)) < 0:
            if not self.more():
                raise DamagedArchive("a record has no complete header")
        return self.take(at + len(end))

    def take(self, count: int) -> bytes:
        while len(self.ready) < count:
            if not self.more():
                raise DamagedArchive("a record is shorter than its content length")
        out = bytes(self.ready[:count])
        del self.ready[:count]
        return out


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Records of all types in file order; raises ``DamagedArchive``.

    The payload of an HTTP response or request is its body, that of any other
    record the whole block. It is checked if the record names its SHA-1 digest.
    """
    rest = b""
    while rest := rest or file.read(READ_BYTES):
        member = _Member(file, rest)
        try:
            head = member.until(b"\r\n\r\n")
            if not head.startswith(b"WARC/"):
                raise DamagedArchive("not a WARC record")
            fields = _fields(head)
            block = member.take(int(fields["content-length"]))
            end = member.take(4)
            while not member.ready and member.more():
                pass
            if end != b"\r\n\r\n" or member.ready:
                raise DamagedArchive("a record goes on after its content length")
        except (zlib.error, KeyError, UnicodeDecodeError) as error:
            raise DamagedArchive(str(error)) from error
        rest = member.raw
        http, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        record_id, record_type = fields.get("warc-record-id", ""), fields.get("warc-type", "")
        scheme, _, digest = fields.get("warc-payload-digest", "").partition(":")
        size = len(payload)
        if record_type == "revisit":  # the headers tell the size of what is not repeated
            length = _fields(http).get("content-length", "")
            size, payload = int(length) if length.isdecimal() else size, b""
        elif scheme == "sha1" and payload_digest(payload) != digest:
            raise DamagedArchive(f"payload of {record_id} fails its digest")
        yield Record(record_type, record_id.strip("<>"), _page(record_id), fields.get("warc-target-uri", ""),
                     payload, size, digest if scheme == "sha1" else payload_digest(payload),
                     _page(fields.get("warc-refers-to")))


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, payload, refers_to`` of ``page_id, url, html`` pages.

    ``refers_to`` is the smallest page id with an equal payload of at least
    ``min_bytes`` bytes, NULL on that page itself. Only pages that share their
    payload take part in the join; it moves digests and ids. Every row gives one
    record, also rows with a NULL or a repeated id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("sha1"))
    keys = full.filter(F.length("payload") >= min_bytes).select("page_id", "sha1")
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    again = keys.join(first.filter("n > 1"), "sha1").filter(
        ~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        F.col("page_id").alias("id"), F.col("sha1").alias("same"), "refers_to").distinct()
    return full.join(again, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha1") == F.col("same")),
                     "left").select("page_id", "url", "payload", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition into ``folder`` and return their ``path``s.

    ``pages`` has the columns that ``with_revisits`` gives. ``folder`` is a URI
    on storage that every executor reaches. The list of archives is stored
    beside them, so the work is done once.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.warc.gz"
        count = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page in zip(*(c for c in batch.columns)):
                    out.write(write_record(*(value.as_py() for value in page)))
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        else:
            store.delete_file(path)

    listed = pages.select("page_id", "url", "payload", "refers_to").mapInArrow(
        written, "path string, records long")
    listed.write.parquet(f"{folder}/archives.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/archives.parquet")


_READ = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                   ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives, one task per few archives.

    Columns as in ``Record``. A damaged archive fails the job.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    rows: list[dict] = []
                    held = 0
                    for record in read_records(file):
                        rows.append(record._asdict())
                        held += len(record.payload) + 100
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _READ)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _READ)

    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4,
                                                 "path")
    return spread.mapInArrow(records, (
        "record_type string, record_id string, page_id long, url string, payload binary, payload_bytes long, "
        "payload_digest string, refers_to long"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records read back.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``: size
    and digest are those of the full payload, also for revisits. A NULL page
    has an empty payload.
    """
    folder = scratch_path(spark, "archives")
    fs, where = file_system(spark, folder)  # as Spark resolves it
    folder = re.sub("^file:/+", "file:///", fs.makeQualified(where).toString())
    pages = with_revisits(read_table(spark, root, "pages"))
    return read_archives(write_archives(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
