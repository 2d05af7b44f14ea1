"""Readers for monthly JSON trip exports named ``data-YYYY-MM-01.json``.

An export is a file, or a folder of files, in one of three layouts detected from its content:

* ``array``: one JSON array of objects.
* ``lines``: one object per line (JSON Lines).
* ``columns``: one object of fields, each mapping row labels to values, as written by pandas.

Files can be any size. JSON Lines and arrays whose records contain no braces are always split across
tasks. Splitting other files takes several passes, so it is done only above `MAX_UNSPLIT_BYTES`.
"""

from __future__ import annotations

import codecs
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, regexp_extract, xxhash64

from hexdemand.functions.records import extract_trip_fields
from hexdemand.session import run_concurrently, create_local_dataframe
from hexdemand.sources import files, json_layouts
from hexdemand.sources.scratch import stage

log = logging.getLogger(__name__)

# An unsplit file is decoded as one row, which takes many times its size in memory.
MAX_UNSPLIT_BYTES = 1 << 24

_NAME = r"data-[0-9]{4}-(?:0[1-9]|1[0-2])-01\.json"
_OPENS_LIKE_COLUMNS = re.compile(rb'\{\s*"(?:[^"\\]|\\.)*"\s*:\s*\{')
_HEAD_BYTES = 1 << 16
_SPLIT_READER = {
    reader: partial(reader, split=True)
    for reader in (json_layouts.read_array, json_layouts.read_columns)
}
_LAYOUT_OF = {
    json_layouts.read_flat_array: "array",
    json_layouts.read_array: "array",
    json_layouts.read_columns: "columns",
    json_layouts.read_lines: "lines",
}
_LAYOUT_OF |= {split: _LAYOUT_OF[reader] for reader, split in _SPLIT_READER.items()}
_EXPORT_SCHEMA = (
    "trip_id bigint, source_file string, layout string, specified_start_date string, "
    "latitude_start double, longitude_start double"
)


class BrokenExportError(ValueError):
    """An export is truncated, has trailing text, or otherwise fails to parse as a single layout."""


@dataclass(frozen=True)
class ExportScan:
    """The `records` and `layouts` of valid exports, and the failure reason of each `broken` one."""

    records: DataFrame
    layouts: dict[str, str]
    broken: dict[str, str]


def export_name(month: str) -> str:
    return f"data-{month}-01.json"


def read_exports(
    spark: SparkSession,
    folder: str,
    months: Iterable[str] | None = None,
    skip_broken: bool = False,
) -> DataFrame:
    """Read the exports in a folder, adding each record's file name as ``source_file``.

    Months without a file are skipped. A malformed export raises `BrokenExportError`, so that no job
    silently runs on partial data. With `skip_broken`, the entire export is skipped with a warning.
    """
    scan = scan_exports(spark, folder, months)
    if scan.broken and not skip_broken:
        raise BrokenExportError(
            "; ".join(f"{name}: {reason}" for name, reason in scan.broken.items())
        )
    for name, reason in scan.broken.items():
        log.warning("Leaving out %s: %s", name, reason)
    return scan.records


def scan_exports(
    spark: SparkSession, folder: str, months: Iterable[str] | None = None
) -> ExportScan:
    """Parse the exports once into staging tables and classify each as valid or malformed."""
    names = [
        name for name in files.list_names(spark, folder) if re.fullmatch(_NAME, name)
    ]
    if months is not None:
        names = sorted(set(names) & {export_name(month) for month in months})
    pending = {name: _candidate_readers(spark, f"{folder}/{name}") for name in names}
    records, layouts, errors = create_local_dataframe(spark, [], _EXPORT_SCHEMA), {}, {}

    while pending := {
        name: readers
        for name, readers in pending.items()
        if readers and name not in layouts
    }:
        names_by_reader: dict[Callable, list[str]] = {}
        for name, readers in pending.items():
            reader = readers.pop(0)
            if reader in _SPLIT_READER and _is_large(spark, f"{folder}/{name}"):
                reader = _SPLIT_READER[reader]
            errors.setdefault(name, f"broken_{_LAYOUT_OF[reader]}")
            names_by_reader.setdefault(reader, []).append(name)
        read_jobs = [
            partial(_read_complete_exports, spark, folder, *batch)
            for batch in names_by_reader.items()
        ]
        for batch_records, batch_layouts in run_concurrently(spark, read_jobs):
            records, layouts = records.union(batch_records), layouts | batch_layouts
    return ExportScan(
        records,
        layouts,
        {name: reason for name, reason in errors.items() if name not in layouts},
    )


def read_deliveries(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Recursively read the files in `roots` using the ``trip_files`` schema, plus ``path``.

    A file's parent folder identifies its depot, and its modification time is the delivery time.
    A ``<root>/<any batch>/<depot>/<file>`` layout can therefore retain redelivered files.
    """
    escaped_roots = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root) for root in roots]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_roots)
    )
    segments = F.split("path", "/")
    return files_df.select(
        xxhash64("path", "modificationTime").alias("delivery_id"),
        element_at(segments, -2).alias("folder"),
        element_at(segments, -1).alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        col("content").cast("string").alias("file_text"),
        "path",
    )


def _candidate_readers(spark: SparkSession, path: str) -> list[Callable]:
    """Return the readers to try, in order, based on the file's leading bytes."""
    head = (
        files.read_head(spark, path, _HEAD_BYTES).removeprefix(codecs.BOM_UTF8).lstrip()
    )
    if head.startswith(b"["):
        return [json_layouts.read_flat_array, json_layouts.read_array]
    if _OPENS_LIKE_COLUMNS.match(head):
        return [json_layouts.read_columns, json_layouts.read_lines]
    return [json_layouts.read_lines]


def _is_large(spark: SparkSession, path: str) -> bool:
    return files.largest_size(spark, path) > MAX_UNSPLIT_BYTES


def _read_complete_exports(
    spark: SparkSession, folder: str, reader: Callable, names: list[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the records and layouts of the exports that `reader` parses completely."""
    layout = _LAYOUT_OF[reader]
    source_file = regexp_extract("file_path", rf".*/({_NAME})(?:/|$)", 1).alias(
        "source_file"
    )
    rows = stage(
        reader(spark, [f"{folder}/{name}" for name in names]), "export-records"
    )
    malformed_exports = (
        json_layouts.find_malformed_files(rows).select(source_file).distinct()
    )
    valid_names = sorted(set(names) - {name for (name,) in malformed_exports.collect()})
    records = rows.where(col("record").isNotNull()).select(
        "record.TripId", source_file, lit(layout), *extract_trip_fields(col("record"))
    )
    return records.where(col("source_file").isin(valid_names)), dict.fromkeys(
        valid_names, layout
    )
