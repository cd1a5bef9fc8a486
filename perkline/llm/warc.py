"""Write web pages as WARC archives and read archives in parallel byte ranges.

An archive holds one gzip member per record. A reader's task gets a byte range of a file.
It looks for the bytes that may start a gzip member, decompresses a candidate's beginning
and takes it for a record only if a WARC header follows; it owns the records that start
within its range and reads the last one to its end. So one large archive is read by many
tasks, without an index.

Of pages with equal content of some size, the one with the largest ``page_id`` is written
whole, the others as revisits that name it. Archives go to a shared folder, each under a
name of its own; the table of written files lists only those of finished tasks, so a
repeated task leaves no double records. Folders are opened through Arrow's file systems.

A null page is an empty one. Rows that share a ``page_id`` are separate records.

Archives of other writers can be read too: records that hold no page are passed over, a
missing digest or length is taken from the content, and records not named after a page have
a null ``page_id``.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.tables import read_table, side, stored
from perkline.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
LEAST_BYTES = 1000
SPLIT_BYTES = 64 << 20
CHUNK, PIECE = 1 << 20, 1 << 14
#: Beyond so many ranges, tasks read several.
MOST_TASKS = 20_000
RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
     ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def record(page_id: int, url: str | None, page: str | None, original: int | None, date: str) -> bytes:
    """One gzip member with the page's record; ``original`` is the page that a revisit names."""
    payload = (page or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # The original length stays in the HTTP header, also where the content is left out.
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    header = ["WARC/1.1", f"WARC-Type: {RESPONSE if original is None else REVISIT}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    header.append(f"WARC-Date: {date}")
    if url is not None:
        header.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        header += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {PROFILE}"]
    header += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    header += [f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + block + b"\r\n\r\n") + packer.flush()


def with_originals(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Add ``original``: for a page whose content a later page has too, the last such page."""
    content = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.when(F.octet_length(content) >= least_bytes, F.sha1(content)).alias("sum"))
    last = rows.where("sum is not null").groupBy("sum").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    last = stored(last.where("n > 1").drop("n"), "originals")
    joined = rows.join(side(last), "sum", "left")
    return joined.select("page_id", "url", "html", F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("original"))


def write(pages: DataFrame, folder: str, crawled: dt.datetime | None = None) -> DataFrame:
    """Write a record per page below ``folder``; returns ``path`` and ``length`` of each archive.

    ``crawled`` dates all records; without it they have the time of writing.
    """
    date = (crawled or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, length = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    length += out.write(record(*row, date))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([length])], ["path", "length"])

    return stored(with_originals(pages).mapInArrow(archive, "path string, length long"), "archives")


def members(source: pa.NativeFile, start: int, end: int, size: int) -> Iterator[bytes]:
    """Decompressed records that start in ``[start, end)``."""
    held, base, at = b"", start, start

    def view(place: int, length: int) -> memoryview:
        """Up to ``length`` bytes of the file from ``place`` on."""
        nonlocal held, base
        if not base <= place <= place + length <= base + len(held):
            source.seek(place)
            held, base = source.read(CHUNK), place
        return memoryview(held)[place - base : place - base + length]

    while at < end:
        view(at, min(PIECE, size - at))
        found = held.find(MAGIC, at - base)
        if found < 0:
            # The last two bytes may begin the next chunk's first match.
            at = max(at + 1, base + len(held) - len(MAGIC) + 1)
            continue
        at = base + found
        if at >= end:
            return
        unpacker, parts, fed = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof and fed < size:
                piece = view(fed, min(PIECE, size - fed))
                fed += len(piece)
                parts.append(unpacker.decompress(piece))
                if not parts[0].startswith(b"WARC/"):
                    break
        except zlib.error:
            parts = []
        if unpacker.eof and parts and parts[0].startswith(b"WARC/"):
            yield b"".join(parts)
            at = fed - len(unpacker.unused_data)
        else:
            at += 1


def page_number(name: str | None) -> int | None:
    """The page that a record's name stands for, if it does."""
    number = (name or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number.removeprefix("-").isdecimal() else None


def named_fields(lines: list[str]) -> dict[str, str]:
    """Header fields by their names in lower case."""
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def fields(text: bytes) -> tuple | None:
    """A record's values in the order of ``FIELDS``; None for a record that holds no page."""
    head, _, block = text.partition(b"\r\n\r\n")
    named = named_fields(head.decode("utf-8", "replace").split("\r\n")[1:])
    kind = named.get("warc-type")
    if kind not in (RESPONSE, REVISIT):
        return None
    http, _, payload = block[: int(named.get("content-length", len(block)))].partition(b"\r\n\r\n")
    whole = kind == RESPONSE
    told = named_fields(http.decode("latin-1").split("\r\n")[1:]).get("content-length")
    length = len(payload) if whole else int(told) if told else None
    method, _, digest = named.get("warc-payload-digest", "").partition(":")
    if method.lower() == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest).hex()
    else:
        digest = hashlib.sha1(payload).hexdigest() if whole else None
    return (
        page_number(named.get("warc-record-id")), named.get("warc-target-uri"), kind, length, digest,
        page_number(named.get("warc-refers-to")), payload if whole else None,
    )


def read(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of ``archives`` (``path``, ``length``), read in ranges of ``split_bytes``.

    Columns as in ``FIELDS``; ``payload`` is null for revisits.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = archives.select("path", "length", F.explode(starts).alias("start"))
    # A number keeps Spark from joining the ranges, whose rows are tiny, into one task.
    ranges = ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows, held = [], 0
                    for text in members(source, start, min(start + split_bytes, length), length):
                        row = fields(text)
                        if row is None:
                            continue
                        rows.append(row)
                        held += len(text)
                        if held > 8 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], FIELDS)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], FIELDS)

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return ranges.mapInArrow(records, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages and list the records as read back."""
    pages = read_table(spark, data_dir, "pages")
    archives = write(pages, new_run_dir(spark, "warc"))
    return read(archives, 8 << 20).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
