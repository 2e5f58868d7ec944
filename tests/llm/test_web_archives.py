"""Pages written into archives and read back."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tessera.llm.web_archives import archive_pages, read_records, record

PAGE = "page_id long, url string, html string, payload string"


def test_round_trip(spark):
    shared, large = "é" * 600, "x y" * 400_000
    pages = [(1, "http://a b\r\n/", shared), (2, None, shared), (5, "http://c", shared), (3, "http://d", "small"), (4, "http://d", "small"),
             (6, "http://e", None), (7, "http://f", large), (None, "http://g", shared), (8, "http://h", large), (8, "http://h", large)]
    frame = spark.createDataFrame([(*page, None) for page in pages], PAGE)
    found = archive_pages(frame).collect()
    refers = {1: 5, 2: 5, None: 5, 7: 8}
    assert len(found) == len(pages)
    for r in found:
        html = next((html or "" for page_id, _, html in pages if page_id == r.page_id)).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert r.refers_to == refers.get(r.page_id) and r.record_type == ("revisit" if r.page_id in refers else "response")
        assert r.payload is None if r.refers_to else bytes(r.payload) == html
    assert archive_pages(frame.limit(0)).count() == 0


class Trickle(io.BytesIO):
    """A file that returns one byte at a time."""

    def read(self, size=-1):
        return super().read(1)


def test_records_arrive_in_small_pieces():
    # Payloads longer than the packer's window, so that a record's end is packed byte by byte.
    payloads = [random.Random(i).randbytes(40_000 + i) for i in range(4)]
    archive = b"".join(record(i, "http://a", payload, None) for i, payload in enumerate(payloads))
    assert [r["payload"] for r in read_records(Trickle(archive))] == payloads


def crawled(name, kind, block, *more):
    header = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *more, f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_archives_of_crawlers_are_read():
    # Made-up records as crawlers write them: other types, digests in base32 or none, an HTTP header without a length.
    page, request = b"<p>\r\n\r\n</p>", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"
    answer = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: identity\r\n\r\n"
    digest = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    made = [("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields"),
            ("request", request, "Content-Type: application/http; msgtype=request"),
            ("response", answer + page, "Content-Type: application/http; msgtype=response", digest),
            ("response", answer + page, "Content-Type: application/http; msgtype=response"),
            ("response", b"a 1.2.3.4", "Content-Type: text/dns"),
            ("revisit", b"", "Content-Type: application/http; msgtype=response", digest),
            ("metadata", b"", "WARC-Target-URI: http://a")]
    found = list(read_records(io.BytesIO(b"".join(crawled(i, *parts) for i, parts in enumerate(made)))))
    assert [r["record_type"] for r in found] == [kind for kind, *_ in made]
    assert [r["payload"] for r in found] == [b"software: x\r\n", b"", page, page, b"a 1.2.3.4", None, b""]
    assert {found[i]["payload_digest"] for i in (2, 3, 5)} == {hashlib.sha1(page).hexdigest()}
    assert found[6]["url"] == "http://a" and found[5]["payload_bytes"] is None
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(crawled(0, "response", answer + b"another page", *made[2][2:]))))


def test_damage_is_noticed():
    # Made-up damage: a record whose header names another digest, and one that is cut short.
    good = record(1, "http://a", b"payload" * 1000, None)
    assert [r["page_id"] for r in read_records(io.BytesIO(good + record(2, None, b"", None)))] == [1, 2]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(good[:len(good) // 2])))
