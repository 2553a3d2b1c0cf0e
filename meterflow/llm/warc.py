"""Web archives (WARC) with a two-level index of their captures.

Each task writes one archive file with a gzip member per record, so any
record can be read alone. The captures are indexed by a key that starts with
the reversed host name, which keeps a site's pages together: sorted by key,
they lie in compressed blocks of an index file, and a sparse directory holds
the first key of each block. A lookup searches the list of index files, then
the file's directory, then the block, and reads just the record's bytes.

A payload that occurs several times is stored once, with the largest page id;
the other records are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import Workspace, blocks_for, corpus_table, small_side

#: Captures in a block of the index, and about how many there are in an index file.
LINES_PER_BLOCK, LINES_PER_FILE = 1000, 200_000
CAPTURE = "key string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: str | None, page_id: int | None) -> str:
    """Reversed host and path of the URL, then the page id in sortable form."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        place = f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        place = (url or "").lower()
    return f"{quote(place, safe='/?&=,;:@!$()*+~%')} {'' if page_id is None else f'{page_id + (1 << 63):020d}'}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> bytes:
    """One WARC record; a revisit if the payload is kept by another page's response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = response_id is not None and response_id != page_id
    block = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "WARC-Date": date, "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url),
               "WARC-Payload-Digest": f"sha1:{digest(payload)}",
               "WARC-Refers-To": f"<urn:page:{response_id}>" if revisit else None, "WARC-Profile": SAME_PAYLOAD if revisit else None,
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """What a WARC record says, as a row of RECORD; the digest of a response is taken from its payload."""
    head, _, block = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    response = headers["WARC-Type"] == "response"

    def page(name: str) -> int | None:
        number = headers.get(name, "")[len("<urn:page:"):-1]
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
            "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest(payload) if response else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": page("WARC-Refers-To"), "payload": payload if response else None}


def new_file(folder: str, name: str):
    """A file under a name never used before, so that a repeated task can't touch an earlier one's: path and stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}.gz"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def read_bytes(path: str, offset: int, length: int) -> bytes:
    """A range of a file, unpacked."""
    return gzip.decompress(opened(path).read_at(length, offset))


@lru_cache(maxsize=64)
def opened(path: str):
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str | None = None) -> DataFrame:
    """Write every page as a WARC record under `folder`, and return where each is (`key`, `file`, `offset`, `length`).

    `folder` is an absolute path or URI that all nodes reach. The returned
    table must be saved before use, since computing it writes the files; files
    of tasks that failed are in no capture. A null page is an empty payload.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    hashed = rows.withColumn("sha", F.unhex(F.sha1("html")))
    repeated = (hashed.groupBy("sha").agg(F.count("*").alias("n"), F.max("page_id").alias("response_id"))
                .where("n > 1").select("sha", "response_id"))
    joined = hashed.join(small_side(repeated), "sha", "left").select("page_id", "url", "html", "response_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, offset = None, None, 0
        for batch in batches:
            if path is None:
                path, file = new_file(folder, "pages.warc")
            captures = []
            for page_id, url, html, response_id in zip(*batch.columns):
                page_id, url = page_id.as_py(), url.as_py()
                packed = gzip.compress(record(page_id, url, html.as_py().encode(), response_id.as_py(), date), 6, mtime=0)
                file.write(packed)
                captures.append({"key": capture_key(url, page_id), "file": path, "offset": offset, "length": len(packed)})
                offset += len(packed)
            yield pa.RecordBatch.from_pylist(captures, pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        if file:
            file.close()

    return joined.mapInArrow(run, CAPTURE)


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, int, int]]:
    """Index the captures under `folder`: first key, path, and place of the directory of each index file, in order of key.

    The list has one entry for about every 200,000 captures.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory: list[str] = []
        offset, path, file = 0, None, None

        def write(content: list[str]) -> int:
            packed = gzip.compress("\n".join(content).encode(), 6, mtime=0)
            file.write(packed)
            return len(packed)

        for batch in batches:
            if path is None:
                path, file = new_file(folder, "captures.cdx")
            lines += ["\t".join(map(str, row)) for row in zip(*[column.to_pylist() for column in batch.columns])]
            while len(lines) >= LINES_PER_BLOCK:
                length = write(lines[:LINES_PER_BLOCK])
                directory.append(f"{lines[0].partition('\t')[0]}\t{offset}\t{length}")
                offset, lines = offset + length, lines[LINES_PER_BLOCK:]
        if path is None:
            return
        if lines:
            length = write(lines)
            directory.append(f"{lines[0].partition('\t')[0]}\t{offset}\t{length}")
            offset += length
        length = write(directory)
        file.close()
        yield pa.RecordBatch.from_pylist([{"key": directory[0].partition("\t")[0], "file": path, "offset": offset, "length": length}])

    files = blocks_for(captures.count(), LINES_PER_FILE)
    ordered = captures.repartitionByRange(files, "key").sortWithinPartitions("key")
    return sorted(tuple(row) for row in ordered.mapInArrow(run, CAPTURE).collect())


class CaptureIndex:
    """Lookups in the index files; the directory and the block last used are kept, as keys come in order."""

    def __init__(self, files: list[tuple[str, str, int, int]]):
        self.files = files
        self.first_keys = [key for key, *_ in files]
        self.part = lru_cache(maxsize=4)(self.part)

    def part(self, path: str, offset: int, length: int) -> tuple[list[str], list[list[str]]]:
        """Keys and fields of a directory or block."""
        fields = [line.split("\t") for line in read_bytes(path, offset, length).decode().split("\n")]
        return [f[0] for f in fields], fields

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of every capture with this key."""
        for at in range(max(0, bisect_left(self.first_keys, key) - 1), bisect_right(self.first_keys, key)):
            path = self.files[at][1]
            keys, blocks = self.part(*self.files[at][1:])
            for block in blocks[max(0, bisect_left(keys, key) - 1):bisect_right(keys, key)]:
                found, captures = self.part(path, int(block[1]), int(block[2]))
                for capture in captures[bisect_left(found, key):bisect_right(found, key)]:
                    yield capture[1], int(capture[2]), int(capture[3])


def read_captures(keys: DataFrame, files: list[tuple[str, str, int, int]], payloads: bool = True) -> DataFrame:
    """The records with the given keys (column `key`; see `capture_key`), as rows of RECORD.

    Repeated keys are looked up once; unknown ones give no row. `payload` is
    null for revisits, and for all if `payloads` is false.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(files)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for start in range(0, len(keys), LINES_PER_BLOCK):
                rows = [parsed(read_bytes(*place)) for key in keys[start:start + LINES_PER_BLOCK] for place in index.find(key)]
                yield pa.RecordBatch.from_pylist([row | ({} if payloads else {"payload": None}) for row in rows], schema)

    # Sorted keys let each task read a directory and a block once.
    return keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to an archive, indexed, looked up and read back."""
    with Workspace(spark, "archives") as work:
        captures = work.table(write_archives(corpus_table(spark, root, "pages"), f"{work.path}/warc"), "captures")
        files = write_index(captures, f"{work.path}/index")
        found = read_captures(captures, files, payloads=False)
        return work.keep(found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
