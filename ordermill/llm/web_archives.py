"""Web archives (WARC 1.1): write pages, make archives seekable, read records by their index.

Many archives are one gzip stream, which can only be read from its start. ``normalised``
inflates such a file once, from front to back, and writes every record as a gzip member of its
own, with a sidecar index of offsets beside it. Any record can then be read alone.

A page whose payload an earlier page already has is written as a revisit: the response's HTTP
header, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import IO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm import files

READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
INDEX_COLUMNS = "part long, path string, offset long, n_bytes long, record_id string, kind string"


def _record(page_id: int | None, url: str | None, payload: bytes | None, n_bytes: int, sha1: bytes, first: int | None, date: str) -> bytes:
    """One record; without ``payload``, a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    name = lambda page: f"<{RECORD_ID}{'' if page is None else page}>"
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if payload is None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(first)}
    block = http + (payload or b"")
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a header, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each; return (part,
    path) of each archive.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the smallest
    page_id is the response. Null html is an empty payload; null url leaves the field out.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html")).select(
        "*", F.sha1("html").alias("sha1"), F.octet_length("html").alias("n_bytes")
    )
    firsts = rows.groupBy("sha1", "n_bytes").agg(F.min("page_id").alias("first"))
    again = (F.col("n_bytes") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = rows.join(firsts, ["sha1", "n_bytes"]).select(
        "page_id", "url", F.when(~again, F.col("html")).alias("html"), "n_bytes", F.unhex("sha1").alias("sha1"), "first"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        path = f"{folder}/pages-{part:06d}.warc.gz"
        with files.written(path) as out:
            packer = zlib.compressobj(1, wbits=31)
            while first is not None:
                for page_id, url, payload, *about in zip(*first.columns, strict=True):
                    body = payload.as_py().encode() if payload.is_valid else None
                    out.write(packer.compress(_record(page_id.as_py(), url.as_py(), body, *(x.as_py() for x in about), date)))
                first = next(batches, None)
            out.write(packer.flush())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path]})

    return staging.staged(records.mapInArrow(run, "part long, path string"), "archive-list")


def _inflated(file: IO[bytes]) -> Iterator[bytes]:
    """The content of a gzip file of one or more members."""
    unpacker = zlib.decompressobj(wbits=31)
    while data := file.read(READ_BYTES):
        while data:
            if unpacker.eof:
                unpacker = zlib.decompressobj(wbits=31)
            yield unpacker.decompress(data, READ_BYTES)
            while unpacker.unconsumed_tail:
                yield unpacker.decompress(unpacker.unconsumed_tail, READ_BYTES)
            data = unpacker.unused_data
    if not unpacker.eof:
        raise ValueError("the gzip stream breaks off")


def split_records(content: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, whole record) of each record in an archive's content, one held at a time."""
    held = bytearray()

    def more() -> None:
        some = next(content, None)
        if some is None:
            raise ValueError("the archive ends inside a record")
        held.extend(some)

    while True:
        while not held.strip():
            some = next(content, None)
            if some is None:
                return
            held.extend(some)
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            more()
        fields = _fields(bytes(held[:end]))
        size = end + 8 + int(fields["content-length"])
        while len(held) < size:
            more()
        yield fields, bytes(held[:size])
        del held[:size]


def normalised(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite ``archives`` (part, path) under ``folder`` with a gzip member per record and
    return the offset index: part, path, offset, n_bytes, record_id and kind. The same index lies
    beside each archive as a line of JSON per record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, path in (row for batch in batches for row in zip(*batch.to_pydict().values(), strict=True)):
            target, index, at = f"{folder}/{path.rsplit('/', 1)[1]}", [], 0
            with files.stream(path) as file, files.written(target) as out:
                for fields, record in split_records(_inflated(file)):
                    packer = zlib.compressobj(6, wbits=31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    index.append(
                        {"part": part, "path": target, "offset": at, "n_bytes": len(member), "record_id": fields["warc-record-id"], "kind": fields["warc-type"]}
                    )
                    at += len(member)
            with files.written(f"{target}.index.jsonl") as out:
                out.writelines(json.dumps({k: v for k, v in entry.items() if k not in ("part", "path")}).encode() + b"\n" for entry in index)
            yield pa.RecordBatch.from_pylist(index)

    return staging.staged(archives.repartition(max(1, archives.count()), "path").mapInArrow(run, INDEX_COLUMNS), "archive-index")


def _page(name: str) -> int | None:
    digits = name.strip("<>").removeprefix(RECORD_ID)
    return int(digits) if digits else None


def read_records(index: DataFrame) -> DataFrame:
    """Read each record in ``index`` by its offset: page_id, payload_bytes, payload_digest,
    record_type and refers_to. A revisit's length and digest are those its headers carry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["path"] != path:
                    if file:
                        file.close()
                    path = entry["path"]
                    file = files.seekable(path)
                file.seek(entry["offset"])
                head, _, rest = zlib.decompress(file.read(entry["n_bytes"]), wbits=31).partition(b"\r\n\r\n")
                fields = _fields(head)
                http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append(
                    {
                        "page_id": _page(fields["warc-record-id"]),
                        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
                        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else own,
                        "record_type": fields["warc-type"],
                        "refers_to": _page(fields["warc-refers-to"]) if revisit else None,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, out)
        if file:
            file.close()

    out = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    files_there = index.select("path").distinct().count()
    spread = index.select("path", "offset", "n_bytes").repartition(max(1, files_there), "path").sortWithinPartitions("path", "offset")
    return spread.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(pages: DataFrame, folder: str | None = None, revisit_from: int = 0) -> DataFrame:
    """Archive ``pages``, normalise the archives and return what reading them back gives, one
    row per page: see ``read_records``.

    Rows that repeat a page_id are records of their own, all responses if they share the
    smallest. No pages make no archives. Other columns are ignored. ``folder`` is a folder of
    the session's shared one unless given; the streams as first written lie below it too.
    """
    folder = folder or staging.new_folder(pages.sparkSession, "web-archives")
    return read_records(normalised(write_archives(pages, f"{folder}/streams", revisit_from), f"{folder}/records"))
