"""WARC archives: written by tasks, and read by tasks that each scan a range of bytes.

Every record is a gzip member of its own. A reading task looks for the gzip
magic in its range, accepts a place only if the data there decompress to a WARC
header, and owns all records that start inside the range, reading past its end
to finish the last. So files of any size are read by many tasks without an index.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.work import written

LEAST_REVISIT = 100
_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 20
_FILES = "path string, bytes long"
_RECORDS = """page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,
    payload binary, record_id string, refers_to_record string"""


def _open(path: str):
    """The file system of a path (local, HDFS or an object store) and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record(page: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes) -> bytes:
    """One record as a gzip member; a revisit holds the answer's header only."""
    revisit = refers_to is not None
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if revisit else answer + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        escaped = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {escaped}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    coder = zlib.compressobj(2, zlib.DEFLATED, 31)
    return coder.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + coder.flush()


def _write(folder: str):
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = (f for f in frames if len(f))
        first = next(frames, None)
        if first is None:
            return
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"  # of its own for every attempt; only finished ones are listed
        size = 0
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            while first is not None:
                for page, url, digest, refers, html in zip(first["page_id"].astype(object), first["url"], first["digest"],
                                                           first["refers_to"].astype(object), first["html"], strict=True):
                    size += out.write(_record(None if pd.isna(page) else int(page), url, digest,
                                              None if pd.isna(refers) else int(refers), (html or "").encode()))
                first = next(frames, None)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})
    return write


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``; return the list of files.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest page_id becomes a response and
    the others revisit it. A null html is an empty payload. A null page_id is never revisited. The list is a
    stored table of path and size; files of failed attempts aren't on it.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeats = written(
        rows.where((F.octet_length("html") >= LEAST_REVISIT)).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 AND first IS NOT NULL")
        .select("digest", "first"), "payloads")
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), F.col("first"))
    linked = rows.join(repeats, "digest", "left").withColumn("refers_to", refers).drop("first")
    return written(linked.mapInPandas(_write(folder), _FILES), "warc-files")


class _Bytes:
    """A file read forward in steps from any place."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size
        self.start, self.data = 0, b""

    def at(self, place: int) -> bytes:
        """Bytes from ``place`` on, at least four if the file has them."""
        if not self.start <= place <= self.start + len(self.data) - 4:
            self.start, self.data = place, self.file.read_at(min(_STEP, self.size - place), place)
        return self.data[place - self.start :]


def _member(source: _Bytes, place: int) -> tuple[bytes, int] | None:
    """The record that starts at ``place`` and where its member ends; None if no record starts there."""
    coder = zlib.decompressobj(31)
    parts, held = [], 0
    while not coder.eof:
        data = source.at(place)
        if not data:
            return None
        try:
            part = coder.decompress(data)
        except zlib.error:
            return None
        parts.append(part)
        if held < 5 and not (start := b"".join(parts)[:5]).startswith(b"WARC/"[: len(start)]):
            return None
        held += len(part)
        place += len(data) - len(coder.unused_data)
    return (b"".join(parts), place) if held >= 5 else None


def scan_range(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """All records of a file of ``size`` bytes that start in ``[start, end)``."""
    source, place = _Bytes(file, size), start
    while place < end:
        data = source.at(place)
        found = data.find(_MAGIC)
        if found < 0:
            if place + len(data) >= size:
                return
            place += max(1, len(data) - 2)
            continue
        place += found
        if place >= end:
            return
        member = _member(source, place)
        if member is None:
            place += 1
            continue
        yield member[0]
        place = member[1]


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the space after a colon is optional, and indented lines continue a value."""
    fields: dict[str, str] = {}
    name = ""
    for line in head.decode(errors="replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _page(record_id: str | None) -> int | None:
    """The page id in a record id that this module wrote; None for all others, such as UUIDs."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def _parse(record: bytes) -> dict:
    import hashlib

    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    length = fields.get("content-length", "")
    block = rest[: int(length)] if length.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    answer, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        answer, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    full = _headers(answer).get("content-length", "") if revisit else str(len(payload))
    return {
        "page_id": _page(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"), "refers_to": _page(fields.get("warc-refers-to")),
        "payload_bytes": int(full) if full.isdecimal() else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None if revisit
        else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
        "record_id": fields.get("warc-record-id"), "refers_to_record": fields.get("warc-refers-to"),
    }


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, size, start, end in frame[["path", "bytes", "start", "end"]].itertuples(index=False):
            files, inside = _open(path)
            rows, held = [], 0
            with files.open_input_file(inside) as file:
                for record in scan_range(file, size, start, end):
                    rows.append(_parse(record))
                    held += len(record)
                    if held > 8 << 20:
                        yield _frame(rows)
                        rows, held = [], 0
            if rows:
                yield _frame(rows)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def read_warc(spark: SparkSession, files: DataFrame, *, range_bytes: int = 16 << 20) -> DataFrame:
    """The records of the archives that ``files`` (path, bytes) lists: ids, url, type, size and digest of the full
    payload, and the payload itself for all but revisits. Large files are read by one task for each ``range_bytes``.

    Archives of other writers, with a gzip member for each record, are read too. Page ids are null where a record id
    holds none, ``record_id`` and ``refers_to_record`` give the ids as they stand; a revisit without a digest or length
    has null there, and a digest of another kind than SHA-256 keeps its label. Payloads stay encoded as they were sent.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                                                F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("start") + range_bytes, "bytes"))
    tasks = max(1, ranges.count())
    return ranges.repartition(min(tasks, 10_000), "path", "start").mapInPandas(_read, _RECORDS)
