"""Readers for the JSON layouts of trip exports. Each reader validates the entire file content.

Readers return ``file_path``, ``record`` (null if the text contains no record) and a ``fault``
flag. A file fully conforms to the reader's layout unless `find_malformed_files` reports it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    right,
    struct,
    substr,
    when,
    xxhash64,
)

from hexdemand.functions.evaluation import evaluate_once
from hexdemand.functions.records import (
    FIELD_TYPES,
    decode_columns,
    decode_record,
    decode_records,
)
from hexdemand.session import parallelism
from hexdemand.sources.json_parts import split_json_arrays, split_json_objects

GATHERED_BYTES_PER_TASK = 1 << 25

_FIELDS = {"TripId": "bigint"} | FIELD_TYPES
_RECORD_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
_SPACE = r"[ \t\r\n]*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read JSON Lines files (one object per line). Files are split across tasks."""
    lines_df = spark.read.text(paths).where(~col("value").rlike(rf"\A{_SPACE}\z"))
    parsed_df = lines_df.select("_metadata.file_path", _parse_record(col("value")))
    # A column-oriented file would otherwise be accepted as a single record with mistyped fields.
    is_column_oriented = col("record.SpecifiedStartDate").startswith("{")
    return parsed_df.withColumn("fault", col("record").isNull() | is_column_oriented)


def read_flat_array(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read JSON arrays of flat objects, splitting files across tasks at closing braces.

    A file is a valid array if each fragment is a bracket or comma followed by exactly one object.
    A brace inside a record produces malformed fragments and requires a fallback to `read_array`.
    """
    fragment = col("value")
    prefix = regexp_extract(fragment, rf"\A{_SPACE}[\[,]", 0)
    is_array_end = fragment.rlike(rf"\A{_SPACE}\]{_SPACE}\z")
    position = struct(col("_metadata.file_block_start"), monotonically_increasing_id())
    fragments_df = spark.read.text(paths, lineSep="}").select(
        "_metadata.file_path",
        struct(
            position.alias("place"),
            when(is_array_end, "]").otherwise(right(prefix, lit(1))).alias("mark"),
            octet_length(fragment).alias("n_bytes"),
            col("_metadata.file_size"),
        ).alias("piece"),
        concat(substr(fragment, length(prefix) + 1), lit("}")).alias("text"),
    )
    is_malformed = expr("piece.mark = '' OR piece.mark != ']' AND record IS NULL")
    return fragments_df.select(
        "file_path", "piece", _parse_record(col("text"))
    ).withColumn("fault", is_malformed)


def read_array(spark: SparkSession, paths: list[str], split: bool = False) -> DataFrame:
    """Read JSON arrays of arbitrary objects. One task reads each file unless `split` is set."""
    json_df = (
        split_json_arrays(spark, paths)
        if split
        else _read_whole_text_files(spark, paths)
    )
    records = evaluate_once(decode_records(col("text"), _RECORD_SCHEMA)).alias(
        "records"
    )
    return (
        json_df.select("file_path", records)
        .withColumn("fault", col("records").isNull())
        .select("file_path", "fault", explode_outer("records").alias("record"))
    )


def read_columns(
    spark: SparkSession, paths: list[str], split: bool = False
) -> DataFrame:
    """Read column-oriented JSON, ``{field: {row label: value}}``, as pandas writes by default.

    One task reads each file unless `split` is set. Values are exploded into rows and grouped by
    label. A duplicate label within a field is flagged as malformed, since it would merge two
    records. The shuffle uses a hash of the file path, because the path is much longer than the
    values, and its partition count scales with the total input size.
    """
    json_df = (
        split_json_objects(spark, paths)
        if split
        else _read_whole_text_files(spark, paths)
    )
    path_hash = xxhash64("file_path").alias("file")
    files_df = (
        spark.read.format("binaryFile")
        .load(paths)
        .select("_metadata.file_path", "length")
    )
    (total_bytes,) = files_df.agg(F.sum("length")).first()
    n_partitions = max(
        parallelism(spark), math.ceil((total_bytes or 0) / GATHERED_BYTES_PER_TASK)
    )
    field_structs_sql = ", ".join(
        f"({index} AS field, columns.{name} AS by_label)"
        for index, name in enumerate(_FIELDS)
    )
    passthrough_columns = ("file", "fault", "has_starts")
    values_df = (
        json_df.select(
            path_hash,
            evaluate_once(decode_columns(col("text"), _FIELDS)).alias("columns"),
        )
        .withColumn("fault", col("columns").isNull())
        .withColumn("has_starts", col("columns.SpecifiedStartDate").isNotNull())
        .selectExpr(*passthrough_columns, f"inline(array({field_structs_sql}))")
        .selectExpr(
            *passthrough_columns, "field", "explode_outer(by_label) AS (label, value)"
        )
    )
    # A cast alone would coerce strings and booleans to numbers.
    is_numeric_sql = "schema_of_variant(value) NOT IN ('STRING', 'BOOLEAN')"
    pivot_sql = ", ".join(
        f"""max(if(field = {index} AND {"true" if data_type == "string" else is_numeric_sql},
            try_cast(value AS {data_type}), NULL)) AS {name}"""
        for index, (name, data_type) in enumerate(_FIELDS.items())
    )
    has_duplicates_sql = " OR ".join(
        f"count_if(field = {index}) > 1" for index in range(len(_FIELDS))
    )
    return (
        values_df.repartition(n_partitions, "file", "label")
        .groupBy("file", "label")
        .agg(
            expr(f"if(label IS NULL, NULL, struct({pivot_sql})) AS record"),
            expr(
                f"bool_or(fault) OR label IS NOT NULL AND ({has_duplicates_sql}) AS fault"
            ),
            expr("bool_or(has_starts) AS has_starts"),
        )
        .join(broadcast(files_df.select(path_hash, "file_path").distinct()), "file")
        .select("file_path", "record", "fault", "has_starts")
    )


def find_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return each ``file_path`` in a reader's output that does not fully conform to its layout."""
    is_malformed_sql = "bool_or(fault)"
    if "has_starts" in parsed_df.columns:
        is_malformed_sql += " OR NOT bool_or(has_starts)"
    if "piece" in parsed_df.columns:
        is_malformed_sql += f""" OR min_by(piece.mark, piece.place) != '['
            OR max_by(piece.mark, piece.place) != ']' OR count_if(piece.mark != ',') != 2
            OR max(piece.file_size) + 1 - sum(piece.n_bytes + 1)
                NOT IN (0, {len(_BYTE_ORDER_MARK.encode())})"""
    validation_df = parsed_df.groupBy("file_path").agg(
        expr(is_malformed_sql).alias("faulty")
    )
    return validation_df.where("faulty").select("file_path")


def _parse_record(text: Column) -> Column:
    return evaluate_once(decode_record(text, _RECORD_SCHEMA)).alias("record")


def _read_whole_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    text = ltrim("value", lit(_BYTE_ORDER_MARK)).alias("text")
    return spark.read.text(paths, wholetext=True).select("_metadata.file_path", text)
