"""Split JSON files of any size into small JSON documents without any task reading a whole file.

Tasks read byte ranges as comma-delimited fragments. Counting the quotes and brackets before a
fragment determines whether its comma separates two members, and at what nesting depth. A file is
split at some of those commas, and each part is wrapped in the brackets that were open at its
boundaries. A file is therefore well-formed if and only if all its parts are.

A fragment is *plain* if it has no brackets and its quotes are balanced. The depth cannot change
between plain fragments, so the reading task concatenates them into *runs*, which are excluded from
the counting. A run of members is already a complete part, so its text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    sort_array,
    struct,
    trim,
    when,
)

from hexdemand.functions.evaluation import hash_shard
from hexdemand.sources.scratch import stage

MEMBERS_PER_PART = 256

_BLANKS = " \t\r\n"
_SPACE = r"[ \t\r\n]*+"
_FIELD_OPENING = rf'\A{_SPACE}\{{?{_SPACE}("(?:[^"\\]++|\\.)*+"{_SPACE}:{_SPACE}[\[{{])'
_BYTE_ORDER_MARK_BYTES = 3
_RANGE = ["file_path", "range"]
# Parquet is read in batches of thousands of rows, so staged strings must be short.
_BYTES_PER_RUN = 1 << 13


def split_json_arrays(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Split each ``file_path``'s array into smaller arrays in ``text`` (may be null if invalid)."""
    fragments_df, runs_df, unbalanced_df = _read_fragments_with_depth(spark, paths)
    parts_df = _assemble_parts(
        fragments_df, runs_df, 1, _is_separator(1) & _is_sampled()
    )
    prefix = when(col("first_depth") == 1, "[").otherwise("")
    suffix = when(col("last_depth") == 1, "]").otherwise("")
    return _wrap_in_brackets(parts_df, prefix, suffix).unionByName(unbalanced_df, True)


def split_json_objects(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Like `split_json_arrays`, but split into objects that each hold some members of one field."""
    fragments_df, runs_df, unbalanced_df = _read_fragments_with_depth(spark, paths)
    fragments_df = _with_running_sums(
        fragments_df.withColumn("field", _is_separator(1).cast("int")), "field"
    )
    # A field with runs is split at least once, since its first part supplies their prefix.
    is_split_point = _is_separator(1) | _is_separator(2) & (
        _is_sampled() | col("leads")
    )
    parts_df = _assemble_parts(fragments_df, runs_df, 2, is_split_point, "field")

    first_depth = col("first_depth")
    last_depth = col("last_depth")
    headers_df = parts_df.filter((first_depth < 2) & (last_depth == 2)).select(
        "file_path", "field", regexp_extract("text", _FIELD_OPENING, 1).alias("head")
    )
    prefix = (
        when(first_depth == 2, concat(lit("{"), "head"))
        .when(first_depth == 1, "{")
        .otherwise("")
    )
    field_suffix = when(col("head").endswith("["), "]}").otherwise("}}")
    suffix = (
        when(last_depth == 2, field_suffix).when(last_depth == 1, "}").otherwise("")
    )
    parts_df = parts_df.join(
        stage(headers_df, "json-heads"), ["file_path", "field"], "left"
    )
    return _wrap_in_brackets(parts_df, prefix, suffix).unionByName(unbalanced_df, True)


def _read_fragments_with_depth(
    spark: SparkSession, paths: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the individual fragments of balanced files, the runs, and the unbalanced file paths.

    For each fragment, ``in_string`` is whether it starts inside a string, ``step`` is its net
    change in nesting depth, and ``depth`` is the depth at its end.
    """
    staged_df = stage(_read_fragments(spark, paths), "json-pieces")
    runs_df = staged_df.filter(col("leader").isNotNull())
    fragments_df = (
        staged_df.filter(col("leader").isNull())
        .withColumn("marks", _structural_chars("text"))
        .withColumn("n_quotes", _count_chars(col("marks"), '"'))
    )
    structural_chars = concat(when(col("in_string"), '"').otherwise(""), "marks")
    brackets = regexp_replace(structural_chars, r'"[^"]*+"?', "")
    fragments_df = stage(
        _with_running_sums(fragments_df.withColumn("quotes", col("n_quotes")), "quotes")
        .withColumn("in_string", expr("(quotes - n_quotes) % 2 = 1"))
        .withColumn("step", _count_chars(brackets, "[{") - _count_chars(brackets, "]}"))
        .drop("quotes", "marks"),
        "json-steps",
    )
    # A comma at the end of a file produces no fragment, so only the file size check detects it.
    is_balanced_sql = f"""sum(n_quotes) % 2 = 0 AND sum(step) = 0
        AND max(file_size) + 1 - sum(n_bytes + 1) IN (0, {_BYTE_ORDER_MARK_BYTES})"""
    by_file = fragments_df.unionByName(runs_df, True).groupBy("file_path")
    validation_df = by_file.agg(expr(is_balanced_sql).alias("balanced"))
    unbalanced_df = stage(
        validation_df.filter("NOT balanced").select("file_path"), "json-unbalanced"
    )
    fragments_df = fragments_df.join(broadcast(unbalanced_df), "file_path", "left_anti")
    return (
        _with_running_sums(fragments_df.withColumn("depth", col("step")), "depth"),
        runs_df,
        unbalanced_df,
    )


def _read_fragments(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read comma-delimited fragments, merging all but the ends of each plain sequence into runs.

    A run's ``leader`` is the ``place`` of its sequence's first fragment, which has ``leads`` set.
    """
    fragments_df = spark.read.text(paths, lineSep=",").select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("range"),
        monotonically_increasing_id().alias("place"),
        col("value").cast("binary").alias("text"),
        _structural_chars("value").isin("", '"' * 2, '"' * 4).alias("plain"),
    )
    passthrough_columns = [*_RANGE, "file_size", "place"]

    def merge_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            text = batch["text"]
            row_indices = np.arange(len(batch))
            is_plain_pair = pc.and_(batch["plain"][1:], batch["plain"][:-1])
            for name in _RANGE:
                is_plain_pair = pc.and_(
                    is_plain_pair, pc.equal(batch[name][1:], batch[name][:-1])
                )
            is_plain_pair = is_plain_pair.to_numpy(zero_copy_only=False)
            is_interior = np.append(False, is_plain_pair) & np.append(
                is_plain_pair, False
            )
            leader_indices = pa.array(
                np.maximum.accumulate(np.where(is_interior, 0, row_indices)),
                mask=~is_interior,
            )
            byte_buckets = (
                np.cumsum(pc.binary_length(text).to_numpy()) // _BYTES_PER_RUN
            )
            run_ids = np.where(
                is_interior, byte_buckets + row_indices // MEMBERS_PER_PART, -1
            )
            offsets = np.flatnonzero(~is_interior | (np.diff(run_ids, prepend=-1) != 0))
            fragment_groups = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)), text
            )
            yield (
                batch.select(passthrough_columns)
                .take(offsets)
                .append_column(
                    "text", pc.binary_join(fragment_groups, pa.scalar(b",", text.type))
                )
                .append_column(
                    "leader", batch["place"].take(leader_indices.take(offsets))
                )
                .append_column(
                    "leads",
                    pa.array((~is_interior & np.roll(is_interior, -1))[offsets]),
                )
            )

    schema = f"{fragments_df.select(passthrough_columns).schema.toDDL()}, text binary, leader bigint, leads boolean"
    return fragments_df.mapInArrow(merge_into_runs, schema).withColumns(
        {"text": col("text").cast("string"), "n_bytes": octet_length("text")}
    )


def _assemble_parts(
    fragments_df: DataFrame,
    runs_df: DataFrame,
    depth: int,
    is_split_point: Column,
    *keys: str,
) -> DataFrame:
    """Build one part per run of members at `depth`; concatenate the rest between split points."""
    state_columns = ["in_string", "depth", *keys]
    fragments_df = stage(
        fragments_df.select(*_RANGE, "place", "text", "step", "leads", *state_columns),
        "json-nested",
    )
    leaders_df = fragments_df.filter("leads").select(
        col("place").alias("leader"), *state_columns
    )
    runs_df = runs_df.join(stage(leaders_df, "json-leaders"), "leader").withColumn(
        "step", lit(0)
    )
    depth_columns = [lit(depth).alias(name) for name in ("first_depth", "last_depth")]
    member_runs_df = runs_df.filter(_is_separator(depth)).select(
        "file_path", *keys, "text", *depth_columns
    )
    remaining_df = fragments_df.union(
        runs_df.filter(~_is_separator(depth)).select(fragments_df.columns)
    )
    parts_df = _concat_fragments(
        _with_running_sums(
            remaining_df.withColumn("part", is_split_point.cast("int")), "part"
        ),
        *keys,
    )
    return parts_df.drop("part").unionByName(member_runs_df)


def _with_running_sums(fragments_df: DataFrame, *names: str) -> DataFrame:
    """Replace each named column with its per-file running sum, parallelized by byte range."""

    def running_sum(name: str, partition_by: list[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    range_totals_df = fragments_df.groupBy(*_RANGE).agg(
        *[F.sum(name).alias(name) for name in names]
    )
    offsets = [
        (running_sum(name, ["file_path"], "range") - col(name)).alias(name)
        for name in names
    ]
    offsets_df = range_totals_df.select(*_RANGE, struct(*offsets).alias("earlier"))
    sums = {
        name: col("earlier")[name] + running_sum(name, _RANGE, "place")
        for name in names
    }
    return (
        fragments_df.join(broadcast(offsets_df), _RANGE)
        .withColumns(sums)
        .drop("earlier")
    )


def _concat_fragments(fragments_df: DataFrame, *keys: str) -> DataFrame:
    sorted_fragments = sort_array(collect_list(struct("range", "place", "text")))
    first_depth = min_by(expr("depth - step"), struct("range", "place"))
    return fragments_df.groupBy("file_path", "part", *keys).agg(
        array_join(sorted_fragments["text"], ",").alias("text"),
        first_depth.alias("first_depth"),
        (first_depth + F.sum("step")).alias("last_depth"),
    )


def _wrap_in_brackets(parts_df: DataFrame, prefix: Column, suffix: Column) -> DataFrame:
    """Wrap each part in brackets, or return null if that would mask a missing member at a split."""
    text = trim("text", lit(_BLANKS))
    has_valid_start = (prefix == "") | ~left(text, lit(1)).isin("", "]", "}")
    has_valid_end = (suffix == "") | ~right(text, lit(1)).isin("", "[", "{")
    wrapped_text = when(has_valid_start & has_valid_end, concat(prefix, "text", suffix))
    return parts_df.select("file_path", wrapped_text.alias("text"))


def _is_separator(depth: int) -> Column:
    return ~col("in_string") & (col("depth") - col("step") == depth)


def _is_sampled() -> Column:
    """Hash-sample one fragment in `MEMBERS_PER_PART`; a fixed stride may miss all record starts."""
    return hash_shard("place", MEMBERS_PER_PART) == 0


def _structural_chars(text: str) -> Column:
    """Extract the unescaped quotes and brackets from a string column."""
    return regexp_replace(regexp_replace(text, r"\\.", ""), r'[^"\[\]{}]++', "")


def _count_chars(text: Column, characters: str) -> Column:
    stripped = text
    for character in characters:
        stripped = replace(stripped, lit(character))
    return octet_length(text) - octet_length(stripped)
