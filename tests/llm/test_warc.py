import gzip
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from hexdemand.llm.warc import WarcDataset, coalesce_ranges
from tests.llm.support import fail_first_task_attempt, generate_prose
from tests.support import create_dataframe, collect_sorted_rows, utc

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic payload that mimics the end of one WARC record and the start of the next.
FORGED_WARC_RECORD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00"
)


@pytest.fixture
def archive(spark, tmp_path):
    return WarcDataset(spark, str(tmp_path / "crawl é 1"))


def list_archive_files(archive):
    return sorted(Path(archive.folder, "archives").iterdir())


def test_edge_case_pages_round_trip(spark, archive):
    long_text = generate_prose(1, 300_000)
    pages = [
        (0, "http://example.org/a b\r\nWARC-Type: x", FORGED_WARC_RECORD),
        (7, "http://example.org/7", FORGED_WARC_RECORD),
        (7, "http://example.org/7", FORGED_WARC_RECORD),
        (None, "http://example.org/none", FORGED_WARC_RECORD),
        (None, "http://example.org/alone", "alone"),
        (3, None, None),
        (2, "", ""),
        (5, "http://example.org/é", long_text),
        (5, "http://example.org/é", long_text),
    ]
    colliding_columns = {"payload": lit(1), "refers_to": lit("x"), "content": lit(2.0)}
    archive.write(
        create_dataframe(spark, pages, PAGES_SCHEMA)
        .withColumns(colliding_columns)
        .repartition(3)
    )
    records = archive.read(archive.index())
    assert collect_sorted_rows(
        records, "page_id", "record_type", "refers_to", "payload", "url"
    ) == [
        (None, "response", None, b"alone", "http://example.org/alone"),
        (None, "revisit", 0, None, "http://example.org/none"),
        (
            0,
            "response",
            None,
            FORGED_WARC_RECORD.encode(),
            "http://example.org/a%20b%0D%0AWARC-Type:%20x",
        ),
        (2, "response", None, b"", "about:blank"),
        (3, "revisit", 2, None, "about:blank"),
        *[(5, "response", None, long_text.encode(), "http://example.org/%C3%A9")] * 2,
        *[(7, "revisit", 0, None, "http://example.org/7")] * 2,
    ]
    empty_page_df = archive.index().filter("page_id = 3")
    assert collect_sorted_rows(empty_page_df, "url", "payload_digest") == [
        (None, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")
    ]
    assert collect_sorted_rows(archive.responses_for(empty_page_df), "page_id") == [
        (2,)
    ]


def test_files_are_valid_warc_and_index_ranges_cover_them_exactly(spark, archive):
    pages = [(n, f"http://example.org/{n}", generate_prose(n % 30)) for n in range(40)]
    archive.write(
        create_dataframe(spark, pages, PAGES_SCHEMA),
        captured_at=utc("2025-01-02"),
        file_bytes=3000,
    )
    index = collect_sorted_rows(archive.index(), "file", "offset", "length")
    assert len(index) == 40 and len(list_archive_files(archive)) > 4
    headers = []
    for path in list_archive_files(archive):
        data, position = path.read_bytes(), 0
        for _, offset, length in [entry for entry in index if entry[0] == path.name]:
            assert offset == position
            position += length
            header, body = gzip.decompress(data[offset:position]).split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            assert header.startswith(b"WARC/1.1\r\n")
            assert body[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        assert position == len(data)

    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert (len(headers_by_id), len(revisits)) == (40, 10)
    for header in revisits:
        assert (
            int(headers_by_id[header["WARC-Refers-To"]]["Page-ID"])
            == int(header["Page-ID"]) - 30
        )
        assert header["WARC-Date"] == "2025-01-02T00:00:00Z"


def test_reads_only_selected_records_and_verifies_digests(spark, archive):
    pages = [(n, f"http://example.org/{n}", generate_prose(n)) for n in range(6)]
    archive.write(create_dataframe(spark, pages, PAGES_SCHEMA).coalesce(1))
    (path,), corrupt_entry = (
        list_archive_files(archive),
        archive.index().filter("page_id = 3").first(),
    )
    # Deliberately corrupt the record for page 3 by replacing its payload.
    data = bytearray(path.read_bytes())
    byte_range = slice(
        corrupt_entry.offset, corrupt_entry.offset + corrupt_entry.length
    )
    record = gzip.decompress(data[byte_range]).replace(
        generate_prose(3).encode(), b"x" * len(generate_prose(3).encode())
    )
    data[byte_range] = gzip.compress(record).ljust(corrupt_entry.length, b"\0")
    path.write_bytes(data)

    intact_records = archive.read(
        archive.index().filter("page_id IN (1, 2, 5)"), stripe_bytes=2000
    )
    assert collect_sorted_rows(intact_records, "page_id", "payload") == [
        (n, generate_prose(n).encode()) for n in (1, 2, 5)
    ]
    with pytest.raises(PythonException, match="match its digest"):
        archive.read(archive.index()).collect()


def test_ranges_are_coalesced_across_small_gaps_within_a_stripe():
    byte_ranges = [
        (0, 0, 10),
        (0, 0, 10),
        (0, 10, 5),
        (0, 20, 5),
        (0, 31, 9),
        (1, 40, 5),
    ]
    entries = [
        dict(zip(("stripe", "offset", "length"), byte_range))
        for byte_range in byte_ranges
    ]
    grouped_offsets = [
        [entry["offset"] for entry in group]
        for group in coalesce_ranges(entries, gap_bytes=5)
    ]
    assert grouped_offsets == [[0, 0, 10, 20], [31], [40]]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, archive):
    pages = [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "aé"), (4, "d", "aé")]
    archive.write(create_dataframe(spark, pages, PAGES_SCHEMA), min_revisit_bytes=3)
    assert collect_sorted_rows(archive.index().dropna(), "page_id", "refers_to") == [
        (4, 3)
    ]


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, archive):
    archive.write(create_dataframe(spark, [], PAGES_SCHEMA))
    assert archive.read(archive.index()).collect() == []
    with pytest.raises(FileExistsError):
        archive.write(create_dataframe(spark, [(1, "a", "b")], PAGES_SCHEMA))


def test_task_retry_writes_each_record_exactly_once(small_batches, archive):
    pages = [
        (n, f"http://example.org/{n}", generate_prose(n, 1000)) for n in range(200)
    ]
    archive.write(
        fail_first_task_attempt(
            create_dataframe(small_batches, pages, PAGES_SCHEMA).coalesce(1)
        ),
        file_bytes=50_000,
    )
    records = archive.read(archive.index())
    assert collect_sorted_rows(records, "page_id", "payload") == [
        (n, html.encode()) for n, _, html in pages
    ]
    visible_files = {
        (path.name,)
        for path in list_archive_files(archive)
        if not path.name.startswith("_")
    }
    assert visible_files == set(collect_sorted_rows(archive.index(), "file"))


@pytest.fixture
def crawled():
    """Return synthetic third-party crawler records without this library's custom headers."""

    def build_record(record_type, block, *headers):
        lines = (
            "WARC/1.0",
            f"warc-type:{record_type}",
            "WARC-Record-ID: <urn:x>",
            *headers,
        )
        return "\r\n".join(
            [*lines, f"Content-Length: {len(block.encode())}", "", block, "", ""]
        )

    http_record_headers = (
        "WARC-Target-URI: http://example.org/",
        "Content-Type: application/http",
    )
    return [
        build_record("warcinfo", "software: none").encode(),
        build_record(
            "request", "GET / HTTP/1.1\r\n\r\n", *http_record_headers
        ).encode(),
        build_record(
            "response",
            f"HTTP/1.1 200 OK\r\n\r\n{generate_prose(1, 100_000)}",
            *http_record_headers,
        ).encode(),
        build_record(
            "response", "192.0.2.1", "WARC-Target-URI: dns:example.org"
        ).encode(),
    ]


def write_archive_file(archive, data):
    Path(archive.folder, "archives").mkdir(parents=True, exist_ok=True)
    Path(archive.folder, "archives", "first one.warc.gz").write_bytes(data)


def test_build_index_supports_third_party_archives(archive, crawled):
    gzip_members = [gzip.compress(record) for record in crawled]
    write_archive_file(archive, b"".join(gzip_members))
    archive.build_index()
    assert [
        length for _, length in collect_sorted_rows(archive.index(), "offset", "length")
    ] == [*map(len, gzip_members)]
    assert collect_sorted_rows(
        archive.read(archive.index()), "url", "record_type", "payload"
    ) == [
        (None, "warcinfo", None),
        ("dns:example.org", "response", b"192.0.2.1"),
        ("http://example.org/", "request", None),
        ("http://example.org/", "response", generate_prose(1, 100_000).encode()),
    ]


@pytest.mark.parametrize(
    ("n_lost", "message"), [(9, "cut off"), (0, "exactly one record")]
)
def test_build_index_rejects_truncated_or_multi_record_gzip_members(
    archive, crawled, n_lost, message
):
    # Deliberately compress all records into one gzip member, optionally truncated.
    # Indexing must fail rather than silently drop records.
    data = gzip.compress(b"".join(crawled))
    write_archive_file(archive, data[: len(data) - n_lost])
    with pytest.raises(Exception, match=message):
        archive.build_index()
