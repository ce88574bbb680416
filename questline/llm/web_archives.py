"""Web pages in WARC records, packed in ZIP archives with an index and read back by byte ranges.

Each archive holds ``archive/data.warc.gz``, one compressed record after the
other, and ``indexes/index.cdxj``, which has the place of every record. Both are
stored in the ZIP without further compression, so a reader finds them from the
archive's directory and reads single records in place.

Of pages with the same payload the one with the smallest id is a response with
the payload; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.tables import read_table, stored
from questline.llm.zip_ranges import content_place, members
from questline.session import work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 256_000_000
UNFETCHED = "1970-01-01T00:00:00Z"  # the date of a record whose page has no fetch time

PAGES_DDL = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload string")


def object_store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a folder as Spark names it; Arrow knows ``s3a`` and ``s3n`` as ``s3``."""
    return fs.FileSystem.from_uri(arrow_address(folder))


def arrow_address(folder: str) -> str:
    return re.sub(r"^s3[an]://", "s3://", folder)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """One WARC record, compressed on its own, and its payload digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if refers_to is None else "revisit"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = answer.encode() + (payload if refers_to is None else b"")
    # A header is one line, so control characters in an address are written as percent codes.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}", f"WARC-Date: {UNFETCHED}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers[3:3] = [f"WARC-Refers-To: <urn:page:{refers_to}>",
                        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join(headers).encode() + b"\r\n\r\n"
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0), digest


def parse_record(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")

    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    warc = fields(head)
    answer, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(answer), payload


def _archive_writer(folder: str, archive_bytes: int):
    """Write the pages of a partition to archives of bounded size; give back one row per archive."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = object_store(folder)
        rows = (dict(zip(batch.schema.names, (value.as_py() for value in row)))
                for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row is not None:
            # A repeated task writes under a new name, and only archives named in a finished task's rows are read.
            path, index, size = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as records:
                    while row is not None and size < archive_bytes:
                        packed, digest = _record(row["page_id"], row["url"], (row["html"] or "").encode(),
                                                 row["refers_to"])
                        records.write(packed)
                        index.append({"page": row["page_id"], "offset": size, "length": len(packed), "digest": digest})
                        size += len(packed)
                        row = next(rows, None)
                archive.writestr(zipfile.ZipInfo(INDEX), "".join(json.dumps(entry) + "\n" for entry in index))
            yield pa.record_batch([pa.array([path]), pa.array([len(index)], pa.int64())], names=["path", "records"])

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; ``(path, records)`` of each archive.

    A null page is an empty one. Pages with payloads under ``least_bytes`` are
    always responses, and so are pages without an id. Repeated rows give repeated
    records; other payloads under a repeated id are kept. No pages give no archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    digests = pages.where(F.length(payload) >= least_bytes).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = digests.join(firsts.where("copies > 1"), "digest").where("page_id <> refers_to").distinct()
    # The digest is part of the key, so that of pages sharing an id only the one with a known payload is a revisit.
    placed = pages.join(revisits, ["page_id", "digest"], "left")
    return stored(placed.mapInArrow(_archive_writer(folder, archive_bytes), "path string, records long"), "archives")


def _archive_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = object_store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.string())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_file(path) as file:
                def at(offset: int, length: int) -> bytes:
                    return file.read_at(length, offset)

                found = members(at, file.size())
                listing, start = found[INDEX], content_place(at, found[RECORDS])
                held, size = [], 0
                for line in at(content_place(at, listing), listing.size).splitlines():
                    entry = json.loads(line)
                    held.append(_page(*parse_record(at(start + entry["offset"], entry["length"]))))
                    size += held[-1]["payload_bytes"]
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return read


def _page(warc: dict[str, str], answer: dict[str, str], payload: bytes) -> dict:
    """A page row from a record; a payload must match its digest."""
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    response = warc["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} does not match its digest")

    def number(header: str) -> int | None:
        digits = warc.get(header, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return {"page_id": number("WARC-Record-ID"), "url": warc["WARC-Target-URI"],
            "payload_bytes": int(answer["Content-Length"]), "payload_digest": digest,
            "record_type": warc["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": payload.decode() if response else None}


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in ``(path, records)``: ids, digest, type, and the payload of responses."""
    n = max(1, archives.count())
    return archives.select("path").repartition(n).mapInArrow(_archive_reader(folder), PAGES_DDL)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives under the shared work folder and list what the archives hold."""
    target = archive_folder(spark)
    archives = write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(archives, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_folder(spark: SparkSession) -> str:
    """A fresh folder for archives under the shared work folder, made through Spark's file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(work_dir(spark, "llm", f"web-{uuid.uuid4().hex}"))
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path)
    return system.makeQualified(path).toString()
