"""WARC archives of web pages with a two-level capture index.

Every page becomes a WARC record, compressed on its own, in one of many archive
files; a page whose payload was already captured becomes a revisit record that
refers to the first capture. The index lists the captures by URL with the host
reversed, so that a site's captures lie together. Its sorted lines are stored in
compressed blocks; a directory holds only each block's first and last key. A
lookup searches the directory, unpacks the blocks found, and then reads just the
byte ranges of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.stages import stored
from fleetstream.session import new_work_dir

#: a new archive file is begun beyond this size
ARCHIVE_BYTES = 1 << 27
#: captures per compressed block of the index
BLOCK_LINES = 3000
#: neighbouring blocks that one task searches
SHELF_BLOCKS = 64
COMPRESSION = 3
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
CAPTURE = "key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``http://www.example.com:80/A?b`` gives ``com,example)/A?b``.
    Null gives the empty key."""
    m = re.match(r"(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)", url or "")
    if not m:
        return url or ""
    host = m[1].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (m[2] or "/")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record. A revisit holds no payload, only its digest and length."""
    kind = "response" if refers_to is None else "revisit"
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def parse_record(data: bytes) -> tuple:
    """``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to``
    of a record; the payload's digest is that of the bytes read."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = re.fullmatch(r"<urn:page:(-?\d+)>", fields["WARC-Record-ID"])
    block = rest[:int(fields["Content-Length"])]
    page_id, url = int(page[1]) if page else None, fields.get("WARC-Target-URI")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        refers_to = int(fields["WARC-Refers-To"][len("<urn:page:"):-1])
        return page_id, url, None, int(fields["X-Payload-Length"]), digest, "revisit", refers_to
    payload = block.partition(b"\r\n\r\n")[2]
    if base32_sha1(payload) != digest:
        raise ValueError(f"record of page {page_id} is damaged")
    return page_id, url, payload, len(payload), digest, "response", None


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Write a record for every page and return its place: ``key, page_id, file,
    offset, length``.

    Of pages with equal payloads the one with the least id is the response, the
    others revisit it. A null page counts as empty. Pages without an id are
    responses of their own; rows that repeat an id and a payload are written
    alike; other columns are ignored. Files go to a new folder of the shared
    work folder; a file that a lost task left behind is in no index."""
    folder = new_work_dir(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(source), F.lit("")).cast("binary")
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
    # written before it is joined, so that Spark can split a payload that many pages share
    first = stored(pages.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1 and first is not null").drop("n"), "first_captures")
    linked = pages.join(first, "sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, places = None, "", []

        def listed() -> pd.DataFrame:
            """Close the archive; only then are its records told of."""
            out.close()
            return pd.DataFrame(places, columns=[f.split()[0] for f in CAPTURE.split(", ")]).astype({"page_id": "Int64"})

        for pdf in batches:
            for p, u, body, r in zip(pdf["page_id"], pdf["url"], pdf["payload"], pdf["refers_to"]):
                if out is not None and out.tell() > ARCHIVE_BYTES:
                    yield listed()
                    out, places = None, []
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                p = None if pd.isna(p) else int(p)
                data = record_bytes(p, u, bytes(body), None if pd.isna(r) else int(r), date)
                places.append((url_key(u), p, f"{folder}/{name}", out.tell(), len(data)))
                out.write(data)
        if out is not None:
            yield listed()

    return stored(linked.mapInPandas(write, CAPTURE), "warc_places")


def build_index(places: DataFrame) -> DataFrame:
    """The capture index: ``shelf, first_key, last_key, lines`` with compressed lines. A shelf
    is a run of up to SHELF_BLOCKS neighbouring blocks."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[list] = []
        part, numbers = TaskContext.get().partitionId(), count()

        def block(lines: list[list]) -> pd.DataFrame:
            return pd.DataFrame({"shelf": [f"{part}-{next(numbers) // SHELF_BLOCKS}"],
                                 "first_key": [lines[0][0]], "last_key": [lines[-1][0]],
                                 "lines": [zlib.compress("\n".join(map(json.dumps, lines)).encode())]})

        for pdf in batches:
            held += pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()
            while len(held) >= BLOCK_LINES:
                yield block(held[:BLOCK_LINES])
                held = held[BLOCK_LINES:]
        if held:
            yield block(held)

    ordered = places.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInPandas(pack, "shelf string, first_key string, last_key string, lines binary"), "capture_index")


def look_up(index: DataFrame, urls: DataFrame, url: str = "url") -> DataFrame:
    """The captures of the URLs in a table, each once; URLs without a capture give none.

    The driver knows the shelves: two keys for up to SHELF_BLOCKS * BLOCK_LINES captures. A URL goes to the shelf that
    its key is on (or to several, if its captures fill more than one). There the block directory is searched, only the
    blocks found are unpacked, and their sorted lines are searched in turn."""
    shelves = sorted(tuple(r) for r in index.groupBy("shelf").agg(
        F.min("first_key").alias("first"), F.max("last_key").alias("last")).select("first", "last", "shelf").collect())
    first, last = [s[0] for s in shelves], [s[1] for s in shelves]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys = pdf["url"].map(url_key)
            yield pd.DataFrame([(k, s[2]) for k in keys for s in shelves[bisect_left(last, k):bisect_right(first, k)]],
                               columns=["key", "shelf"])

    def search(blocks: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(blocks) and len(wanted):
            blocks, keys = blocks.sort_values(["first_key", "last_key"]), sorted(set(wanted["key"]))
            for low, high, lines in zip(blocks["first_key"], blocks["last_key"], blocks["lines"]):
                here = keys[bisect_left(keys, low):bisect_right(keys, high)]
                if here:
                    rows = [json.loads(line) for line in zlib.decompress(lines).decode().split("\n")]
                    names = [r[0] for r in rows]
                    found += [r for k in here for r in rows[bisect_left(names, k):bisect_right(names, k)]]
        return pd.DataFrame(found, columns=[f.split()[0] for f in CAPTURE.split(", ")]).astype({"page_id": "Int64"})

    wanted = urls.select(F.col(url).alias("url")).distinct().mapInPandas(place, "key string, shelf string")
    return index.groupBy("shelf").cogroup(wanted.groupBy("shelf")).applyInPandas(search, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """Read the records at the given places, each archive from front to back."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.split()[0] for f in RECORD.split(", ")]
        source, name = None, None
        for pdf in batches:
            rows, size = [], 0
            for file, offset, length in zip(pdf["file"], pdf["offset"], pdf["length"]):
                if file != name:
                    store, path = fs.FileSystem.from_uri(file)
                    source, name = store.open_input_file(path), file
                source.seek(offset)
                rows.append(parse_record(source.read(length)))
                size += rows[-1][3]
                if size > ARCHIVE_BYTES // 4:
                    yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return (captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInPandas(read, RECORD))
