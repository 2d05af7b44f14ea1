"""Byte-level BPE encoding and decoding within each partition, without a shuffle.

Results match the ``tokenizers`` library without added special tokens, truncation or padding. Each
input row produces one output row. Null text is treated as empty, and invalid UTF-8 is replaced with
U+FFFD. The columns named in `keep` are passed through; all others are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from hexdemand.llm.columns import to_utf8_bytes
from hexdemand.llm.vocabulary import Vocabulary

# Encoding needs about forty bytes of memory per byte of text.
_SLICE_SIZE = 3 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    match_special: bool = True,
) -> DataFrame:
    """Encode each text as ``token_ids``.

    If `match_special` is false, special tokens are encoded as ordinary text.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [vocabulary.encode(texts, match_special)]

    return _map_slices(
        docs, keep, to_valid_utf8(text), encode_batch, "token_ids array<int>"
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    token_ids: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ids to ``text``, including special tokens. See `Vocabulary.decode`."""
    ids = col(token_ids).cast("array<int>")
    return _map_slices(
        df, keep, ids, lambda id_lists: [vocabulary.decode(id_lists)], "text string"
    )


def encode_and_verify(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode and decode in one pass, so callers can store the ids and verify the round trip.

    The result has ``n_tokens``, the ids as ``token_bytes`` (little-endian unsigned 32-bit integers)
    and the text ``decoded`` from them.
    """

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        buffers = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        token_bytes = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        return [
            ids.value_lengths().cast(pa.int64()),
            token_bytes,
            vocabulary.decode(ids),
        ]

    schema = "n_tokens long, token_bytes binary, decoded string"
    return _map_slices(docs, keep, to_valid_utf8(text), round_trip_batch, schema)


def to_valid_utf8(text: str) -> Column:
    """Convert a text column to the valid UTF-8 bytes that `Vocabulary.encode` expects."""
    return to_utf8_bytes(make_valid_utf8(text))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so the last column holds at most `_SLICE_SIZE` bytes or ids, plus one row."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        totals = np.cumsum(length_fn(values).fill_null(0).to_numpy())
        _, starts, counts = np.unique(
            totals // _SLICE_SIZE, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)
        # Python workers are reused across tasks, so an idle one would retain its peak memory.
        pa.default_memory_pool().release_unused()


def _map_slices(
    df: DataFrame,
    keep: Sequence[str],
    input_column: Column,
    batch_fn: Callable[[pa.Array], list[pa.Array]],
    results: str,
) -> DataFrame:
    """Apply `batch_fn` to slices of `input_column`, passing the `keep` columns through.

    `results` is the DDL schema of the new columns, which replace any of the same name.
    """
    result_schema = StructType.fromDDL(results)
    passthrough_columns = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    output_columns = [*passthrough_columns, *result_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(batch.columns[-1])],
                names=output_columns,
            )

    input_df = df.select(
        *passthrough_columns, input_column.alias(result_schema.names[0])
    )
    return input_df.mapInArrow(
        map_batches, StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    )
