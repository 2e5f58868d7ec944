"""Writing web pages into WARC archives and reading archives back.

Every record is a gzip member of its own.  Archives are read from front to end:
bytes are decompressed as they arrive, the record's header tells how long its
block is, and the payload's digest is verified.  No file and no archive is held
in memory, and a member's end is found by decompressing it.  Archives of web
crawlers are read as well, with their records of other types.

Archives are opened through Arrow's file systems, so they may lie wherever the
cluster shares files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.llm.storage import written
from tessera.llm.tokenization import column

# Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
_READ = 1 << 18
_DATE = "1970-01-01T00:00:00Z"


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: of equal payloads of at least ``LEAST_SHARED_BYTES``, all
    refer to the one with the largest page_id, which itself has null."""
    payload = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"),
                         F.when(F.octet_length(payload) >= LEAST_SHARED_BYTES, F.sha2(payload, 256)).alias("content"))
    copied = (known.where("content is not null").groupBy("content")
              .agg(F.max("page_id").alias("last_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("content", "last_id"))
    return (known.join(copied, "content", "left")
            .select("page_id", "url", "html",
                    F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id")).alias("refers_to")))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member.  A revisit keeps the page's HTTP header only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
              f"WARC-Date: {_DATE}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', _escaped, url) if url else name}",
              f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _escaped(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as archives into the new ``folder``.

    Each task writes one archive.  Returns ``path`` and ``records`` of the
    archives of tasks that ended well; only these count, since a task that is
    lost may leave part of a file behind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, records, out = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page in (row for part in _small(batch) for row in part.to_pylist()):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(record(page["page_id"], page["url"], page["html"].encode("utf-8", "replace"), page["refers_to"]))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], ["path", "records"])

    return written(pages.mapInArrow(run, "path string, records long"), "archive-list")


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, 64) for at in range(0, len(batch), 64))


class Members:
    """The decompressed bytes of an archive's gzip members, one after the other."""

    def __init__(self, file: BinaryIO):
        self.file, self.raw, self.ready, self.unpacker = file, b"", b"", None

    def next_member(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        while self.unpacker and not self.unpacker.eof:
            self._more()
        if self.unpacker:
            self.raw = self.unpacker.unused_data
        self.raw = self.raw or self.file.read(_READ)
        self.ready, self.unpacker = b"", zlib.decompressobj(31)
        return bool(self.raw)

    def _more(self) -> None:
        packed = self.unpacker.unconsumed_tail or self.raw or self.file.read(_READ)
        self.raw = b""
        self.ready = self.unpacker.decompress(packed, _READ)
        if not (packed or self.ready or self.unpacker.eof):
            raise ValueError("the archive ends inside a record")

    def read(self, most: int) -> bytes:
        """Up to ``most`` bytes, none at the member's end."""
        while not self.ready and not self.unpacker.eof:
            self._more()
        got, self.ready = self.ready[:most], self.ready[most:]
        return got

    def read_fully(self, count: int) -> bytes:
        """The next ``count`` bytes, fewer only at the member's end."""
        parts = []
        while count > 0 and (got := self.read(count)):
            parts.append(got)
            count -= len(got)
        return b"".join(parts)

    def header(self) -> dict[str, str]:
        """Header lines up to the empty line, by lower-case name."""
        lines = b""
        while b"\r\n\r\n" not in lines:
            if not (got := self.read(_READ)):
                raise ValueError("a record ends inside its header")
            lines += got
        lines, _, rest = lines.partition(b"\r\n\r\n")
        self.ready = rest + self.ready
        return _fields(lines)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in re.split(r"\r?\n", lines.decode("utf-8", "replace"))[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest(named: str) -> tuple[str, str]:
    """Algorithm and hexadecimal digits of a digest, which crawlers write in base32."""
    algorithm, _, digits = named.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(digits) != 2 * hashlib.new(algorithm).digest_size:
        digits = base64.b32decode(digits.upper() + "=" * (-len(digits) % 8)).hex()
    return algorithm, digits.lower()


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Records of one archive, whatever their type.

    The header's length frames a record's block, which must be followed by the
    record's end.  The payload is what follows the HTTP header in an HTTP message
    and the whole block in any other record.  It must have the digest that the
    record's header names; without one its SHA-1 digest is returned.  A revisit has
    no payload of its own, only the length and digest of the one that it refers to,
    each null if not named."""
    members = Members(file)
    while members.next_member():
        header = members.header()
        name, kind, length = header["warc-record-id"], header["warc-type"], int(header["content-length"])
        http, payload = {}, members.read_fully(length)
        if len(payload) < length:
            raise ValueError(f"{name} ends inside its block")
        if header.get("content-type", "").lower().startswith("application/http"):
            lines, *rest = re.split(rb"\r?\n\r?\n", payload, maxsplit=1)
            http, payload = _fields(lines), b"".join(rest)
        named = header.get("warc-payload-digest")
        algorithm, digest = _digest(named) if named else ("sha1", None)
        size = len(payload)
        if kind == "revisit":
            payload, size = None, int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
        else:
            found = hashlib.new(algorithm, payload).hexdigest()
            digest = digest or found
        if members.read_fully(4) != b"\r\n\r\n" or (payload is not None and digest != found):
            raise ValueError(f"{name} doesn't match its header")
        yield {"page_id": _page(name), "url": header.get("warc-target-uri"), "record_type": kind, "payload_bytes": size,
               "payload_digest": digest, "refers_to": _page(header.get("warc-refers-to", "")), "payload": payload}


def _page(name: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name)
    return int(found[1]) if found else None


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of all ``archives``, a table with their ``path``.  ``folder`` names
    the file system.  A damaged record fails the job."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
                        "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in column(batch, "path").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as file:
                for row in read_records(file):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if held > 1 << 22 or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.select("path").mapInArrow(
        run, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write every page into archives in the shared folder, then read them back.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    One record per row.  Null html counts as empty; a page without a url is named
    by its id.  Repeated rows of a page all count as that page, so none of them
    refers to another.  A page without an id may refer to others but has a null
    ``page_id`` in the result.
    """
    folder = run_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(with_first_copies(pages), folder), folder)
