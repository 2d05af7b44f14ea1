"""Read and write web pages as indexed WARC 1.1 archives.

Each record is a separate gzip member, as in public crawls. The index is a Parquet table with the
file, offset, length, URL and digest of every record. To read, filter the index and pass the result
to `WarcDataset.read`, which coalesces nearby records and fetches only those byte ranges.
Use `WarcDataset.build_index` to index archives written by a crawler.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    length,
    sha2,
    struct,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hexdemand.llm.columns import to_utf8_bytes
from hexdemand.llm.groups import skew_join_groups
from hexdemand.llm.task_files import (
    TEMP_FILE_FIELD,
    commit,
    create_file,
    resolve_folder_uri,
    generate_file_names,
    open_file,
)
from hexdemand.session import parallelism
from hexdemand.sources.scratch import stage

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
INDEX_SCHEMA = pa.schema(_METADATA_FIELDS + _LOCATION_FIELDS)
RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_FILE_RECORDS = 100_000
_SCAN_BYTES = 64 << 10


@dataclass(frozen=True)
class WarcDataset:
    """A folder with ``archives/*.warc.gz`` and their ``index``, on a PyArrow-supported filesystem."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
        stored as a response and the others as revisits of it. Rows that tie for the smallest id are
        all responses, and a page with a null id is never referenced. A null ``html`` becomes an
        empty payload. In a record, a null URL becomes ``about:blank`` and invalid URI characters
        are percent-encoded; the index keeps the original URL. Other columns are ignored.

        Tasks roll over to a new file after `file_bytes`. `captured_at` defaults to the current time.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(_write_files, self._archives, date, file_bytes)
        records = _mark_duplicate_payloads(pages, min_revisit_bytes)
        entries = records.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA.append(TEMP_FILE_FIELD))
        )
        commit(entries, self._archives, self._index, "file")

    def build_index(self) -> None:
        """Index every record in externally written archives. Each task streams whole files."""
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.warc.gz"
        )
        file_names = reader.load(f"{self.folder}/archives").select(
            substring_index("path", "/", -1)
        )
        scan_partition = partial(_scan_files, self._archives)
        file_names.mapInArrow(
            scan_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._index
        )

    def responses_for(self, entries: DataFrame) -> DataFrame:
        """Return the index rows of the responses whose payload digest appears in `entries`."""
        digests = entries.select("payload_digest").distinct()
        responses = self.index().where(col("record_type") == "response")
        return responses.join(digests, "payload_digest", "left_semi")

    def read(
        self,
        entries: DataFrame,
        *,
        gap_bytes: int = 64 << 10,
        stripe_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Read the record for each index row in `entries`. Only responses have a ``payload``.

        Files are partitioned across tasks in stripes of `stripe_bytes`. Within a stripe, records at
        most `gap_bytes` apart are coalesced into one read. A payload that doesn't match its SHA-1
        digest fails the job.
        """
        stripe = floor(col("offset") / stripe_bytes).alias("stripe")
        read_partition = partial(_read_ranges, self._archives, gap_bytes)
        return (
            entries.select("file", stripe, "offset", "length")
            .repartition(parallelism(self.spark), "file", "stripe")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
        )

    @property
    def _archives(self) -> str:
        return resolve_folder_uri(self.spark, f"{self.folder}/archives")

    @property
    def _index(self) -> str:
        return f"{self.folder}/index"


def coalesce_ranges(entries: Iterable[dict], gap_bytes: int) -> Iterator[list[dict]]:
    """Group one file's entries, sorted by offset, so that each group needs a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["stripe"] != group[-1]["stripe"]
            or entry["offset"] - _end_offset(group[-1]) > gap_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Duplicates are detected using only digests, then joined back to pages."""
    hashed = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    candidates = hashed.where(length("payload") >= min_revisit_bytes)
    digests = stage(candidates.select("page_id", "content"), "payload-digests")
    duplicate_groups = digests.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("n_pages")
    )
    duplicate_groups = stage(duplicate_groups.where("n_pages > 1"), "payload-copies")
    # A struct key makes the join null-safe, because null ids compare equal inside a struct.
    join_key = struct("page_id", "content").alias("page")
    revisits = (
        skew_join_groups(digests, duplicate_groups, ["content"], "n_pages")
        .where("page_id IS DISTINCT FROM refers_to")
        .select(join_key, "refers_to")
        .distinct()
    )
    return (
        hashed.select(join_key, "url", "payload")
        .join(stage(revisits, "revisits"), "page", "left")
        .select("page.page_id", "url", "payload", "refers_to")
    )


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    for file_number, first_page in enumerate(pages):
        (temp_name, final_name), entries, offset = (
            generate_file_names(file_number),
            [],
            0,
        )
        file_names = {"draft": temp_name, "file": f"{final_name}.warc.gz"}
        with create_file(uri, temp_name) as archive:
            for page in chain([first_page], pages):
                payload = page.pop("payload")
                page["payload_digest"] = _payload_digest(payload)
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                member = zlib.compress(
                    _format_record(page, payload, date), wbits=_GZIP_WBITS
                )
                entries.append(
                    page | file_names | {"offset": offset, "length": len(member)}
                )
                offset += archive.write(member)
                if offset >= file_bytes or len(entries) == _MAX_FILE_RECORDS:
                    break
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA.append(TEMP_FILE_FIELD))


def _scan_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_name in chain.from_iterable(batch[0].to_pylist() for batch in batches):
        with open_file(uri, file_name) as archive:
            entries = _iter_index_entries(
                file_name, io.BufferedReader(archive, 64 * _SCAN_BYTES)
            )
            for entry_batch in batched(entries, _MAX_FILE_RECORDS):
                yield pa.RecordBatch.from_pylist(entry_batch, INDEX_SCHEMA)


def _iter_index_entries(file_name: str, stream: io.BufferedReader) -> Iterator[dict]:
    """Yield index entries sequentially, since finding a gzip member's end requires decompression."""
    offset, data = 0, b""
    while data := data or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(data)]
        while not decompressor.eof:
            if not (data := stream.read(_SCAN_BYTES)):
                raise ValueError(
                    f"{file_name} is cut off in the record at byte {offset}"
                )
            chunks.append(decompressor.decompress(data))
        data = decompressor.unused_data
        end = stream.tell() - len(data)
        location = {
            "file": file_name,
            "offset": offset,
            "length": end - offset,
            "payload": None,
        }
        yield _parse_record(b"".join(chunks)) | location
        offset = end


def _read_ranges(
    uri: str, gap_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_name, entries in groupby(_iter_rows(batches), lambda entry: entry["file"]):
        with open_file(uri, file_name) as archive:
            for group in coalesce_ranges(entries, gap_bytes):
                start = group[0]["offset"]
                data = archive.read_at(_end_offset(group[-1]) - start, start)
                members = (
                    data[entry["offset"] - start : _end_offset(entry) - start]
                    for entry in group
                )
                records = [
                    _parse_record(zlib.decompress(member, _GZIP_WBITS))
                    for member in members
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _format_record(page: dict, payload: bytes, date: str) -> bytes:
    digest = page["payload_digest"]
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest, date)
        fields["Refers-To-Page-ID"] = page["refers_to"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    record_id = fields["warc-record-id"]
    content_length = int(fields["content-length"])
    if body[content_length:] != _BLANK_LINE:
        raise ValueError(
            f"The gzip member of {record_id} doesn't hold exactly one record"
        )

    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    digest = digest_match and digest_match[1]
    payload = None
    if fields["warc-type"] == "response":
        payload = body[:content_length]
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        digest = _payload_digest(payload)
        if digest_match and digest != digest_match[1]:
            raise ValueError(f"The payload of {record_id} doesn't match its digest")
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload": payload,
    }


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
