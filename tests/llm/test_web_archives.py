"""Pages written to archives and read back, against a plain reading; all pages are made up for the test."""

import base64
import hashlib
import io
import zipfile

from questline.llm.web_archives import archive_folder, arrow_address, read_archives, write_archives
from questline.llm.zip_ranges import content_place, members

PAGES_DDL = "page_id long, url string, html string, note string"


def test_records_equal_a_plain_reading(spark):
    pages = [(5, "http://a.example/5", "<p>same</p>", "x"), (2, "http://a.example/2", "<p>same</p>", None),
             (9, None, "<p>same</p>", None), (3, "http://b.example/ with\nspaces", "<p>ünïcode \r\n\r\n text</p>", None),
             (4, "http://b.example/4", None, None), (6, "http://b.example/6", "", None),
             (7, "http://c.example/7", "long " * 400_000, None), (5, "http://a.example/5", "<p>other under 5</p>", None),
             (8, "http://c.example/8", "twice", None), (8, "http://c.example/8", "twice", None),
             (None, "http://c.example/", "<p>same</p>", None)]
    first: dict = {}
    for page_id, _, html, _ in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        revisit = page_id is not None and first[html or ""] != page_id
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if revisit else "response", first[html or ""] if revisit else None,
                         None if revisit else html or ""))
    folder = archive_folder(spark)
    archives = write_archives(spark.createDataFrame(pages, PAGES_DDL), folder, archive_bytes=300)
    got = [tuple(r) for r in read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_no_pages(spark):
    folder = archive_folder(spark)
    assert read_archives(write_archives(spark.createDataFrame([], PAGES_DDL), folder), folder).count() == 0


def test_members_with_wide_sizes_are_found(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # sizes beyond it are written as 64-bit values
    held, out = {"short": b"a" * 20, "long": b"b" * 3000, "after": b"c" * 101}, io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in held.items():
            archive.writestr(name, data)
    raw = out.getvalue()

    def read(offset, length):
        return raw[offset:offset + length]

    found = members(read, len(raw))
    assert {n: read(content_place(read, m), m.size) for n, m in found.items()} == held


def test_addresses_of_object_stores():
    assert arrow_address("s3a://pages/archives") == "s3://pages/archives"
    assert arrow_address("file:///pages/s3a://") == "file:///pages/s3a://"
