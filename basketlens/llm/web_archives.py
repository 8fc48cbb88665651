"""Web archives in ZIP packages: writing them, and reading records by range.

A package is a ZIP file with stored (not compressed again) members: ``archive/*.warc.gz``
holds WARC records, each its own gzip member, and ``indexes/*.cdxj`` names each record's
place. A reader parses the ZIP directory, finds the members, takes the record ranges from
the index and reads only those bytes; nothing is unpacked to disk. An archive without an
index is read as one range.

Pages whose payloads are equal are stored once: the page with the largest id is a
``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read_table, reliable_checkpoint, shared_folder
from basketlens.llm.zip_ranges import file_system, members

#: A package is closed once its archive has this many bytes.
PACKAGE_BYTES = 256 << 20
#: Neighbouring records are read together up to this many bytes.
RANGE_BYTES = 8 << 20
_RECORD_ID = "urn:page:"


def _record(kind: str, page_id: int | None, url: str | None, refers_to: int | None, digest: str, size: int, payload: bytes, when: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    shown = lambda value: "" if value is None else value
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_RECORD_ID}{shown(page_id)}>", f"WARC-Date: {when}"]
    lines += [f"WARC-Target-URI: {target}"] if target else []
    if kind == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{_RECORD_ID}{shown(refers_to)}>")
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _packages(rows: Iterator[tuple], folder: str, when: str, most_bytes: int) -> Iterator[tuple[str, int, int]]:
    """Write ``rows`` into packages under ``folder``; name, bytes and records of each."""
    files, base = file_system(folder)
    row = next(rows, None)
    while row is not None:
        name = f"{base}/pages-{uuid.uuid4().hex}.wacz"
        index, offset = [], 0
        with files.open_output_stream(name) as out:
            with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open("archive/pages.warc.gz", "w", force_zip64=True) as archive:
                    while row is not None and offset < most_bytes:
                        page_id, url, payload, digest, size, refers_to, revisit = row
                        kind = "revisit" if revisit else "response"
                        raw = _record(kind, page_id, url, refers_to, digest, size, b"" if revisit else payload or b"", when)
                        packed = gzip.compress(raw, 6, mtime=0)
                        archive.write(packed)
                        place = {"offset": offset, "length": len(packed), "filename": "pages.warc.gz"}
                        index.append(f"{page_id} {when} {json.dumps(place)}\n")
                        offset += len(packed)
                        row = next(rows, None)
                package.writestr("indexes/index.cdxj", "".join(index))
            size = out.tell()
        yield f"{folder}/{name.rpartition('/')[2]}", size, len(index)


def write_packages(
    pages: DataFrame, folder: str, least_revisit_bytes: int = 0, package_bytes: int = PACKAGE_BYTES
) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; ``(path, bytes, records)`` per package.

    The payload is the html in UTF-8; a null one is empty. Of rows with equal payloads of
    at least ``least_revisit_bytes`` bytes the one with the largest id is stored and the
    others refer to it. Tasks write new files only, and the returned table names those
    of tasks that ended, so repeated tasks leave no double records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.unhex(F.sha1("payload")).alias("sha1"), F.octet_length("payload").cast("long").alias("size")
    )
    shared = rows.where(F.col("size") >= least_revisit_bytes).groupBy("sha1")
    shared = shared.agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1")
    planned = rows.join(reliable_checkpoint(shared.drop("copies")), "sha1", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("stored_id")) & F.col("stored_id").isNotNull(), F.lit(False))
    planned = planned.withColumn("revisit", revisit).select(
        "page_id", "url", F.when(~F.col("revisit"), F.col("payload")).alias("payload"), "sha1", "size", "stored_id", "revisit"
    )
    files, base = file_system(folder)
    files.create_dir(base, recursive=True)
    when = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                for page_id, url, body, sha1, size, stored, again in zip(*batch.columns, strict=True):
                    digest = base64.b32encode(sha1.as_py()).decode()
                    yield page_id.as_py(), url.as_py(), body.as_py(), digest, size.as_py(), stored.as_py(), again.as_py()

        for path, size, records in _packages(each(), folder, when, package_bytes):
            yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size, "records": records}])

    return reliable_checkpoint(planned.mapInArrow(run, "path string, bytes long, records long"))


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, bytes)`` of the ``*.wacz`` packages in ``folder``; contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
    return files.select("path", F.col("length").alias("bytes"))


def _record_ranges(path: str, length: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of ``path`` that together hold every archived record once."""
    files, name = file_system(path)
    with files.open_input_file(name) as file:
        found = [m for m in members(file, length) if m.method == 0]
        places: dict[str, list[tuple[int, int]]] = {}
        for index in (m for m in found if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", m.name)):
            file.seek(index.offset)
            text = file.read(index.size)
            text = gzip.decompress(text) if index.name.endswith(".gz") else text
            for line in text.decode().splitlines():
                if "{" in line:
                    place = json.loads(line[line.index("{") :])
                    places.setdefault(place["filename"], []).append((int(place["offset"]), int(place["length"])))
        for archive in (m for m in found if re.fullmatch(r"archive/.*\.warc(\.gz)?", m.name)):
            records = sorted(places.get(archive.name.removeprefix("archive/"), []))
            # An index with gaps is not trusted: the whole archive is one range then.
            whole = records and all(a + n == b for (a, n), (b, _) in zip(records, [*records[1:], (archive.size, 0)], strict=True))
            if not whole or records[0][0]:
                records = [(0, archive.size)] if archive.size else []
            start = total = 0
            for offset, size in records:
                if total and total + size > RANGE_BYTES:
                    yield path, archive.offset + start, total
                    start, total = offset, 0
                total += size
            if total:
                yield path, archive.offset + start, total


class _Range(io.RawIOBase):
    """A part of an open file as a file of its own."""

    def __init__(self, file: pa.NativeFile, offset: int, length: int):
        self.file, self.left = file, length
        file.seek(offset)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self.file.read(min(len(buffer), self.left))
        self.left -= len(data)
        buffer[: len(data)] = data
        return len(data)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline().strip()) != b"":
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(path: str, offset: int, length: int) -> Iterator[dict]:
    """The response and revisit records in a byte range of a package."""
    files, name = file_system(path)
    page = lambda uri: int(i) if uri and (i := uri.strip("<>").removeprefix(_RECORD_ID)) else None
    with files.open_input_file(name) as file:
        part = io.BufferedReader(_Range(file, offset, length), 1 << 20)
        stream = gzip.GzipFile(fileobj=part) if part.peek(2)[:2] == b"\x1f\x8b" else part
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = _headers(stream)
            block = stream.read(int(head["content-length"]))
            if head["warc-type"] not in ("response", "revisit"):
                continue
            body = io.BytesIO(block)
            body.readline()
            http = _headers(body)
            payload = block[body.tell() :]
            stored = head["warc-type"] == "response"
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            named = head.get("warc-payload-digest", f"sha1:{digest}").removeprefix("sha1:")
            if stored and named != digest:
                raise ValueError(f"payload of {head['warc-record-id']} in {path} differs from its digest")
            yield {
                "page_id": page(head["warc-record-id"]),
                "payload_bytes": len(payload) if stored else int(http["content-length"]),
                "payload_digest": named,
                "record_type": head["warc-type"],
                "refers_to": page(head.get("warc-refers-to")),
                "url": head.get("warc-target-uri"),
                "payload": payload if stored else None,
            }


def read_records(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every page record in ``packages(path, bytes)``, read by byte ranges.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload (a
    bare base32 SHA-1), ``record_type``, ``refers_to`` for revisits, ``url`` and, if asked
    for, ``payload`` (null for revisits). A stored payload that differs from its digest, or
    a file without a ZIP directory, is an error.
    """
    spark = packages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, 1)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length in zip(*batch.columns, strict=True):
                found = [*_record_ranges(path.as_py(), length.as_py())]
                if found:
                    columns = map(list, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["path", "offset", "length"])

    listed = packages.select("path", "bytes").repartition(tasks, "path")
    ranges = reliable_checkpoint(listed.mapInArrow(locate, "path string, offset long, length long"))
    # Rows are small but stand for much data: name the task count so that it is kept.
    tasks = max(tasks, -(-ranges.count() // 8))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    schema += ", payload binary" if with_payload else ""
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = pa.schema([(n, {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for record in _records(*(value.as_py() for value in place)):
                    rows.append({n: record[n] for n in names})
                    size += record["payload_bytes"]
                    if size > RANGE_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return ranges.repartition(tasks, "path", "offset").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table in packages on shared storage and list the records read back."""
    packages = write_packages(read_table(spark, folder, "pages"), shared_folder(spark, "web-archives"))
    return read_records(packages, with_payload=False)
