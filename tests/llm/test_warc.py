import gzip
import json
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import collect_row_counts, create_docs_df, make_edge_case_rows
from tickloom.llm.capture_index import MAX_KEY_CHARACTERS, url_key
from tickloom.llm.warc import WebArchive
from tickloom.llm.warc_records import build_page_record, parse_page_record

CAPTURE_TIME = datetime(2024, 3, 15, tzinfo=UTC)
BUSY = "https://busy.example.com/"
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme",
    "http://exämple.org/ü \r\nWARC-Type: x",
    "http://[::1]:8080/",
]
EDGE_CASE_URLS += [f"http://a.example/{'p' * 900}"]
PAGES = [
    *(
        (
            i,
            BUSY if i % 3 == 0 else f"http://s{i % 7}.example.org/{i}",
            "é" * (498 + i % 4),
        )
        for i in range(200)
    ),
    *(
        (page_id, EDGE_CASE_URLS[n % len(EDGE_CASE_URLS)], html)
        for n, (page_id, html) in enumerate(make_edge_case_rows())
    ),
    (None, "http://a.example/null", "é" * 500),
    *[(300, "http://a.example/tie", "\r\n\r\nWARC/1.1\r\n" * 99)] * 2,
]


def create_pages_df(spark, rows):
    extra_columns = create_docs_df(spark, []).drop("doc_id", "text").columns
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)
    return pages.select(
        "*",
        *(
            lit(0).alias(name)
            for name in [*extra_columns, "payload", "content", "file"]
        ),
    )


def create_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("web") / "an archive")
    return WebArchive.write(
        create_pages_df(spark, PAGES),
        path,
        CAPTURE_TIME,
        file_bytes=10_000,
        block_lines=5,
    )


def test_fetch_returns_all_indexed_pages(spark, archive):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            (i for i, _, other_html in PAGES if other_html == html and i is not None),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected[page_id, len(payload), sha1(payload).hexdigest(), *record_fields] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert (
        collect_row_counts(archive.fetch(create_pages_df(spark, PAGES)), *columns)
        == expected
    )


def test_fetch_finds_key_across_blocks_and_files(spark, archive):
    missing_urls = "http://0", "http://absent.zz"
    lookup_urls = create_urls_df(
        spark,
        "HTTP://www.Busy.example.com:80#top",
        BUSY,
        "http://s1.example.org/1",
        *missing_urls,
    )
    assert sorted(
        row.page_id for row in archive.fetch(lookup_urls).collect()
    ) == sorted([1, *range(0, 200, 3)])


def test_files_parse_sequentially_as_standard_warc(archive):
    record_type_counts = Counter()
    files = list(Path(archive.path, "records").glob("*.warc.gz"))
    for path in files:
        with gzip.open(path) as file:
            while version_line := file.readline():
                headers = dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                file.read(int(headers["Content-Length"]))
                assert (version_line, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                record_type_counts[headers["WARC-Type"]] += 1
    assert record_type_counts.pop("warcinfo") == len(files) > 3
    assert record_type_counts.total() == len(PAGES)


def test_fetch_reads_only_matching_index_block(spark, tmp_path):
    rows = [(i, f"http://a.example/{i:03}", "page") for i in range(400)]
    archive = WebArchive.write(
        create_pages_df(spark, rows), str(tmp_path), CAPTURE_TIME, block_lines=4
    )
    manifest_path = max(
        (tmp_path / "index").glob("*.blocks.json"), key=lambda path: path.stat().st_size
    )
    first_key, offset, length = json.loads(manifest_path.read_text())[1]
    cdx_path = manifest_path.with_name(
        manifest_path.name.replace("blocks.json", "cdx.gz")
    )
    # Erase all other blocks so the lookup can only succeed by reading this one.
    cdx_path.write_bytes(
        bytes(offset) + cdx_path.read_bytes()[offset : offset + length]
    )
    page_id, url, _ = rows[int(first_key[-3:]) + 1]
    assert [
        row.page_id for row in archive.fetch(create_urls_df(spark, url)).collect()
    ] == [page_id]


def test_url_key_reverses_host_and_limits_length(spark):
    urls = create_urls_df(
        spark,
        "https://me@www.Shop.example.com:443/A?b#c",
        "example.com:81",
        EDGE_CASE_URLS[-1],
        EDGE_CASE_URLS[-1] + "q",
    )
    keys = [row[0] for row in urls.select(url_key(col("url"))).collect()]
    assert keys[:2] == ["com,example,shop)/A?b", "com,example:81)/"]
    assert keys[2] != keys[3] and len(keys[2]) == MAX_KEY_CHARACTERS


def test_detects_corrupted_payload():
    record = gzip.decompress(
        build_page_record(
            {"page_id": 1, "url": BUSY, "payload": b"true", "refers_to": None}, "2024"
        )
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_page_record(gzip.compress(record.replace(b"true", b"fake")))


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        WebArchive.write(create_pages_df(spark, []), str(tmp_path), CAPTURE_TIME)
        .fetch(create_urls_df(spark, BUSY))
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        WebArchive.write(create_pages_df(spark, PAGES), str(tmp_path), CAPTURE_TIME)
