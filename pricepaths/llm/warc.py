"""WARC archives of web pages: written by many tasks, read back record by record.

Every record is a gzip member of its own.  A page whose payload equals that
of another page is stored as a *revisit* that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepaths.llm.texts import utf8
from pricepaths.plans.workspace import materialise, new_run_dir

GZIP = 31
ID_PREFIX = "urn:page:"
ROW_PREFIX = "urn:row:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that is cut off, wrongly framed or does not match its digests."""


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(first: str, fields: dict[str, str | None]) -> bytes:
    """A header block; white space inside a value cannot break it up."""
    lines = [first, *(f"{k}: {' '.join(v.split())}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def record_name(page: str | None, row: int = 0) -> str:
    """The id of a page's record; the row's number tells rows apart that repeat a page or have no id."""
    return f"{ROW_PREFIX}{row}" if page is None else f"{ID_PREFIX}{quote(page, safe='')}#{row}"


def page_of(record: str | None) -> str | None:
    """The page behind a record id."""
    record = (record or "").strip("<>")
    return unquote(record.removeprefix(ID_PREFIX).partition("#")[0]) if record.startswith(ID_PREFIX) else None


def encode_record(name: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; ``refers_to`` names the record that a revisit repeats.

    A revisit keeps the HTTP header, and with it the payload's length, but not the payload.
    """
    revisit = refers_to is not None
    block = _lines(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))},
    ) + (b"" if revisit else payload)
    head = _lines(
        "WARC/1.1",
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<{name}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "WARC-Refers-To": f"<{refers_to}>" if revisit else None,
            "WARC-Payload-Digest": "sha1:" + sha1_base32(payload),
            "WARC-Block-Digest": "sha1:" + sha1_base32(block),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block)),
        },
    )
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO, chunk: int) -> Iterator[bytearray]:
    """The unpacked gzip members of a stream, read and unpacked piece by piece."""
    data = stream.read(chunk)
    while data:
        unpacker, member = zlib.decompressobj(wbits=GZIP), bytearray()
        while not unpacker.eof:
            if not data:
                raise ArchiveError("the archive ends within a record")
            try:
                member += unpacker.decompress(data)
            except zlib.error as problem:
                raise ArchiveError(f"a record cannot be unpacked: {problem}") from problem
            data = unpacker.unused_data if unpacker.eof else stream.read(chunk)
        yield member
        data = data or stream.read(chunk)


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO, chunk: int = 1 << 18) -> Iterator[Record]:
    """The records of one archive in order, each checked against its length and digests."""
    for member in _members(stream, chunk):
        head, mark, rest = bytes(member).partition(b"\r\n\r\n")
        if not mark or not head.startswith(b"WARC/"):
            raise ArchiveError("a record has no WARC header")
        headers = _fields(head)
        length = int(headers.get("content-length", -1))
        block, end = rest[:length], rest[length:]
        if len(block) != length or end != b"\r\n\r\n":
            raise ArchiveError("a record's length differs from its header")
        if headers.get("warc-block-digest") != "sha1:" + sha1_base32(block):
            raise ArchiveError("a record's content differs from its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] != "revisit" and headers["warc-payload-digest"] != "sha1:" + sha1_base32(payload):
            raise ArchiveError("a payload differs from its digest")
        yield Record(headers, _fields(http), payload)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Where a task reads or writes archives: a local or mounted path, hdfs://, s3a:// or gs://."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    page: str = "page_id",
    uri: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write every page as a WARC record; returns the archives' ``path`` and ``records``.

    Of the rows with one payload of at least ``min_revisit_bytes`` bytes, one
    with the smallest page id is stored and all others refer to it, repeated
    rows and rows without an id included.  Null html is an empty payload, an
    empty table gives no archives with records.

    Each task starts a new archive after ``archive_bytes``.  Names are unique
    to the attempt, and only archives of attempts that finished are returned,
    so a task that is lost and run again does no harm.  ``folder`` must be
    reachable from all executors; by default it is a new one in the session's
    shared folder.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc") + "/archives"
    manifest = new_run_dir(pages.sparkSession, "warc")
    named = pages.select(
        F.struct(F.col(page).alias("page"), F.monotonically_increasing_id().alias("row")).alias("name"),
        F.col(uri).cast("string").alias("uri"),
        F.coalesce(utf8(html), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Written, so that a row has the same number in both reads.
    named = materialise(named, f"{manifest}/rows")
    # Only digests that several rows share are joined back; copies of one
    # payload are counted before they are moved.
    first = (
        named.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("name.page").isNull(), "name")).alias("first"), F.count("*").alias("rows"))
        .where("rows > 1")
        .select("digest", F.col("first.name").alias("first"))
    )
    first = materialise(first, f"{manifest}/first")
    rows = named.join(first, "digest", "left").select(
        F.col("name.page").cast("string").alias("page"),
        F.col("name.row").alias("row"),
        "uri",
        "payload",
        F.col("first.page").cast("string").alias("first_page"),
        F.when(F.col("name.row") != F.col("first.row"), F.col("first.row")).alias("first_row"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        out, path, records, size = None, "", 0, 0
        written: list[tuple[str, int]] = []
        for batch in batches:
            for columns in zip(*batch.columns):
                if out is None:
                    path, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{path}")
                name, row, address, payload, first_page, first_row = (c.as_py() for c in columns)
                earlier = None if first_row is None else record_name(first_page, first_row)
                record = encode_record(record_name(name, row), address, payload, earlier, date)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= archive_bytes:
                    out.close()
                    written.append((path, records))
                    out = None
        if out is not None:
            out.close()
            written.append((path, records))
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder}/{p}" for p, _ in written], "records": pa.array([n for _, n in written], pa.int64())},
            pa.schema([("path", pa.string()), ("records", pa.int64())]),
        )

    return materialise(rows.mapInArrow(write, "path string, records long"), f"{manifest}/written")


RECORDS = (
    "page string, uri string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives listed in column ``path``, one row each.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for a revisit, whose own ``payload`` is null.  Archives are read from
    start to end, one task per archive.  A damaged one fails with
    :class:`ArchiveError`.  With ``payloads`` false, payloads are checked but
    not returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = _filesystem(path)
                with store.open_input_stream(place) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        head = record.headers
                        revisit = head["warc-type"] == "revisit"
                        rows.append(
                            {
                                "page": page_of(head.get("warc-record-id")),
                                "uri": head.get("warc-target-uri"),
                                "record_type": head["warc-type"],
                                "refers_to": page_of(head.get("warc-refers-to")),
                                "payload_bytes": int(record.http["content-length"]),
                                "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                                "payload": record.payload if payloads and not revisit else None,
                            }
                        )
                        size += len(record.payload) if payloads else 0
                        if len(rows) >= 10_000 or size >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORDS.split(", "))]
    )
    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)
