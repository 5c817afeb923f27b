import base64
import gzip
import hashlib
import random
import re
import zlib

import pytest

from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpus import random_text, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.warc_reader import read_chunks, read_records
from tickloom.llm.warc_writer import write_warc
from tickloom.runtime import create_local_dataframe

LONG_PAYLOAD = "é" + random_text(random.Random(0), 200_000)
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    (7, "http://a/7", LONG_PAYLOAD),
    (3, "http://a/3\r\nWARC-Type: x", LONG_PAYLOAD),
    (None, "http://a/", LONG_PAYLOAD),
    (4, None, None),
    (5, "", ""),
    (6, "http://ü/6", WARC_LIKE_PAYLOAD),
    (6, "http://ü/6", WARC_LIKE_PAYLOAD),
]


def pages(spark, rows=PAGES):
    return with_conflicting_columns(
        create_local_dataframe(spark, "page_id long, url string, html string", rows)
    )


def get_length_and_digest(payload: bytes):
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize(
    ("min_revisit_bytes", "originals"),
    [(0, [3, None, 3, None, 4, None, 6]), (100, [3, None, 3, None, None, None, None])],
)
def test_round_trip(spark, tmp_path, min_revisit_bytes, originals):
    output_dir = str(tmp_path / "crawl 100%")
    assert write_warc(pages(spark), output_dir, min_revisit_bytes) == len(PAGES)
    actual = read_records(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
    expected = [
        (
            page_id,
            *get_length_and_digest((html or "").encode()),
            "revisit" if refers_to else "response",
            refers_to,
            True,
        )
        for (page_id, _, html), refers_to in zip(PAGES, originals)
    ]
    assert_rows_equal(actual, expected)


def test_records_are_written_as_gzip_members_and_read_in_chunks(spark, tmp_path):
    output_dir = tmp_path / "crawl"
    write_warc(pages(spark), str(output_dir), chunk_bytes=999)
    remaining = b"".join(file.read_bytes() for file in output_dir.glob("*.warc.gz"))
    n_members = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert (
            block[int(re.search(rb"\nContent-Length: (\d+)", header)[1]) :]
            == b"\r\n\r\n"
        )
        remaining = decompressor.unused_data
        n_members = n_members + 1
    assert n_members == len(PAGES)

    chunks = (
        read_chunks(spark, str(output_dir), 100_000)
        .filter("page_id = 3")
        .orderBy("chunk_no")
    )
    payload = b""
    for chunk in chunks.collect():
        payload += chunk.data
        assert len(chunk.data) <= 100_000
        assert (chunk.payload_bytes, chunk.payload_digest) == get_length_and_digest(
            payload
        )
        assert chunk.is_last == (payload == LONG_PAYLOAD.encode())
    assert payload == LONG_PAYLOAD.encode()


def test_reads_third_party_archives_and_rejects_truncated_ones(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 4\r\n\r\ndata\r\n\r\n"
    )
    dangling_revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <x>\r\nContent-Length: 0\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record + dangling_revisit)
    actual = read_records(spark, str(tmp_path)).select(
        "record_type", "payload_bytes", "page_id"
    )
    assert_rows_equal(actual, [("resource", 4, None), ("revisit", None, None)])

    # Deliberately truncate the record.
    (tmp_path / "torn.warc.gz").write_bytes(gzip.compress(record[:-6]))
    with pytest.raises(Exception, match="torn.warc.gz: the archive ends"):
        read_chunks(spark, str(tmp_path)).collect()


def test_query_returns_record_metadata_for_every_page(spark, market):
    table = run_sql(
        "SELECT page_id, html FROM pages ORDER BY page_id", market
    ).to_pydict()
    first_id_by_html, expected = {}, []
    for page_id, html in zip(*table.values()):
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, *get_length_and_digest(html.encode()), *type_and_ref, True)
        )
    assert_rows_equal(queries.warc_round_trip(spark, market), expected)


def test_empty_table(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path / "crawl")) == 0
    assert read_records(spark, str(tmp_path / "crawl")).isEmpty()
