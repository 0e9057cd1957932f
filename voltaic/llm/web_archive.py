"""WARC archives with a two-level capture index.

Each task writes its pages to one archive in the shared folder, a compressed member
per record, so a record can be read alone.  A payload that occurs before is written as a
revisit record that refers to the first capture.  The index has two levels: lines
of (reversed-host URL key, file, offset, length), sorted and compressed in blocks; and
a sparse directory of each block's first key.  A lookup searches the directory for
the key, reads one block, then the record's byte range.

A task that runs again writes a new file; the index lists only the files of finished tasks.
"""

from __future__ import annotations

import base64
import bisect
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.shipping import ship_package_code
from voltaic.llm.common import run_folder, stored
from voltaic.sources.tables import read_table

BLOCK_LINES = 1000
MIN_REVISIT_BYTES = 0

Batches = Iterator[pa.RecordBatch]


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that pages of a domain sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url or "", safe=":/?&=")
    query = f"?{parts.query}" if parts.query else ""
    return quote(f"{host}){parts.path or '/'}{query}", safe=",)/?&=%")


def _record(row: dict, date: str) -> bytes:
    """One WARC record; header values can't hold line breaks."""
    data = (row["html"] or "").encode()
    response = row["refers_to"] is None
    head = {
        "WARC-Type": "response" if response else "revisit",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "Content-Type": "text/html; charset=utf-8",
        "WARC-Target-URI": quote(row["url"] or "", safe=":/?&=#%+,;@!$'()*~[]"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "X-Payload-Length": str(len(data)),
    }
    if not response:
        head["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        data = b""
    head["Content-Length"] = str(len(data))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + data + b"\r\n\r\n"


def _writer(folder: str, date: str) -> Callable[[Batches], Batches]:
    def write(batches: Batches) -> Batches:
        out, name, at = None, f"{uuid.uuid4().hex}.warc.gz", 0
        try:
            for batch in batches:
                lines = []
                for row in batch.to_pylist():
                    if out is None:
                        files, root = pyarrow.fs.FileSystem.from_uri(folder)
                        files.create_dir(root, recursive=True)
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(_record(row, date)) + packer.flush()
                    out.write(member)
                    lines.append({"key": url_key(row["url"]), "file": name, "offset": at, "length": len(member)})
                    at += len(member)
                yield pa.RecordBatch.from_pylist(lines, pa.schema(
                    [("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        finally:
            if out is not None:
                out.close()

    return write


def _packed(batches: Batches) -> Batches:
    """Sorted index lines into compressed blocks."""
    lines: list[dict] = []

    def block(rows: list[dict]) -> pa.RecordBatch:
        data = zlib.compress("\n".join(json.dumps([r["key"], r["file"], r["offset"], r["length"]])
                                       for r in rows).encode())
        return pa.RecordBatch.from_pydict({"first_key": [rows[0]["key"]], "last_key": [rows[-1]["key"]],
                                           "block": pa.array([data], pa.binary())})

    for batch in batches:
        lines += batch.to_pylist()
        while len(lines) >= BLOCK_LINES:
            yield block(lines[:BLOCK_LINES])
            lines = lines[BLOCK_LINES:]
    if lines:
        yield block(lines)


def _lines(block: bytes) -> list[list]:
    return [json.loads(x) for x in zlib.decompress(block).decode().split("\n")]


def write_archive(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``folder``; returns the index.

    Of pages with equal payloads of at least ``min_revisit`` bytes, the one with the smallest page_id
    is written whole, and so are rows that share that id; the others refer to it.
    A null html is an empty payload.  The index has ``first_key, last_key, block``.
    """
    ship_package_code()
    text = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(text.cast("binary")).alias("digest"))
    least = pages.where(F.octet_length(text) >= min_revisit).groupBy("digest").agg(F.min("page_id").alias("least"))
    rows = (pages.join(least, "digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("least"), F.col("least"))).drop("least"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = stored(rows.mapInArrow(_writer(f"{_location(folder)}/warc", date),
                                   "key string, file string, offset bigint, length bigint"), folder, "lines")
    index = lines.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return stored(index.mapInArrow(_packed, "first_key string, last_key string, block binary"), folder, "index")


def _location(folder: str) -> str:
    return folder if "://" in folder else f"file://{folder.removeprefix('file:')}"


def _parsed(member: bytes) -> dict:
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])

    def number(name: str) -> int | None:
        text = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return None if text in ("", "None") else int(text)

    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": rest[:int(fields["Content-Length"])]}


RECORD = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
          "refers_to bigint, payload binary")
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """All records that the index lists, with their payloads (empty for revisits)."""
    ship_package_code()
    place = f"{_location(folder)}/warc"

    def unpack(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch["block"]:
                found = _lines(block.as_py())
                yield pa.RecordBatch.from_pydict({n: [x[i] for x in found] for i, n in
                                                  ((1, "file"), (2, "offset"), (3, "length"))})

    def fetch(batches: Batches) -> Batches:
        files, root = pyarrow.fs.FileSystem.from_uri(place)
        opened, source = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for start in range(0, len(rows), 200):
                out = []
                for r in rows[start:start + 200]:
                    if r["file"] != opened:
                        opened, source = r["file"], files.open_input_file(f"{root}/{r['file']}")
                    out.append(_parsed(source.read_at(r["length"], r["offset"])))
                yield pa.RecordBatch.from_pylist(out, _RECORD)

    # Neighbours in a file go to one task, and a large file to several.
    return (index.select("block").mapInArrow(unpack, "file string, offset bigint, length bigint")
            .repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(fetch, RECORD))


def find_captures(index: DataFrame, folder: str, url: str) -> list[dict]:
    """All records of one URL: directory, block, byte range."""
    key = url_key(url)
    files, root = pyarrow.fs.FileSystem.from_uri(f"{_location(folder)}/warc")
    out = []
    for row in index.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        lines = _lines(row["block"])
        keys = [x[0] for x in lines]
        for _, file, offset, length in lines[bisect.bisect_left(keys, key):bisect.bisect_right(keys, key)]:
            with files.open_input_file(f"{root}/{file}") as source:
                out.append(_parsed(source.read_at(length, offset)))
    return out


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read every record back."""
    folder = run_folder(spark, "web_archive")
    index = write_archive(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), folder)
    return read_archive(index, folder).drop("payload")
