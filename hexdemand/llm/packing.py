"""Pack documents into fixed-length training sequences, stored as NumPy matrices.

Only documents longer than the sequence length are split, into full sequences plus a remainder.
Segments are placed longest first, each in the fullest sequence with enough free space (best-fit
decreasing, as in Ding et al., 2024). Each task packs several million tokens at a time into a shard,
which keeps padding low and avoids a shuffle. A shard consists of three ``.npy`` files:

* ``ids``: a right-padded matrix of token ids with one row per sequence.
* ``cu_seqlens``: cumulative segment lengths over the flattened matrix, from 0 to its size, in the
  format variable-length attention expects. A row's padding counts as a separate segment.
* ``resets``: one bit per token, packed with ``numpy.packbits``, set where the position resets to 0.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from hexdemand.llm.bpe import slice_batches, to_valid_utf8
from hexdemand.llm.task_files import (
    TEMP_FILE_FIELD,
    commit,
    create_file,
    resolve_folder_uri,
    generate_file_names,
    open_file,
)
from hexdemand.llm.vocabulary import Vocabulary
from hexdemand.session import parallelism

INDEX_SCHEMA = pa.schema(
    [
        ("shard", pa.string()),
        ("row", pa.int32()),
        ("n_tokens", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64())),
    ]
)
SEQUENCE_SCHEMA = pa.schema(
    [
        *INDEX_SCHEMA,
        ("cu_seqlens", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int32())),
        ("token_bytes", pa.binary()),
    ]
)

_SUFFIXES = (".ids.npy", ".cu_seqlens.npy", ".resets.npy")
_MAX_SHARD_SEGMENTS = 250_000
_ROWS_PER_BATCH = 512


class Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. `end_id` is both the EOS and padding token. Ids must be below `n_ids`."""

    sequence_length: int
    end_id: int
    n_ids: int
    shard_tokens: int = 1 << 24

    def __post_init__(self):
        if self.sequence_length < 1 or not 0 <= self.end_id < self.n_ids:
            raise ValueError("sequence_length must be positive and end_id below n_ids")

    @property
    def id_type(self) -> str:
        return "<u2" if self.n_ids <= 1 << 16 else "<u4"


@dataclass(frozen=True)
class PackedDataset:
    """A folder containing ``shards/*.npy`` and their ``index``, on a PyArrow-supported filesystem."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        layout: PackingConfig,
        vocabulary: Vocabulary | None = None,
        *,
        id_column: str = "doc_id",
    ) -> None:
        """Pack each row's ``text`` (or ``token_ids`` if `vocabulary` is None) without truncation.

        Special tokens in the input are encoded as plain text, so only the packer ends a document.
        A null or empty document produces just the EOS token. Rows are not deduplicated, and null
        document ids stay null in the index. A token id outside the configured range fails the job.
        """
        content = col("token_ids") if vocabulary is None else to_valid_utf8("text")
        input_df = docs.select(
            col(id_column).cast("long").alias("doc_id"), content.alias("content")
        )
        write_partition = partial(_write_shards, self._shards, layout, vocabulary)
        index_df = input_df.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA.append(TEMP_FILE_FIELD))
        )
        commit(index_df, self._shards, self._index, "shard", _SUFFIXES)

    def index(self) -> DataFrame:
        """Return each sequence's location, with the document id and token offset of each segment."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._index
        )

    def read(self, index_df: DataFrame) -> DataFrame:
        """Return the given index rows with their sequence data, excluding padding.

        ``cu_seqlens`` and ``position_resets`` are relative to the start of the sequence.
        ``token_bytes`` holds the token ids as little-endian unsigned 32-bit integers.
        """
        return (
            index_df.select(INDEX_SCHEMA.names)
            .repartition(parallelism(self.spark), "shard")
            .sortWithinPartitions("shard", "row")
            .mapInArrow(
                partial(_read_shards, self._shards), from_arrow_schema(SEQUENCE_SCHEMA)
            )
        )

    @property
    def _shards(self) -> str:
        return resolve_folder_uri(self.spark, f"{self.folder}/shards")

    @property
    def _index(self) -> str:
        return f"{self.folder}/index"


class FreeSpaceIndex:
    """Index of sequences by free space, backed by a segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_idx: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_idx)
        self._update(free_space)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting sequence and its free space, or None if none fits."""
        if self._most_room[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < required_space)
        free_space = node - self._leaves
        sequence_idx = self._sequences[free_space].pop()
        self._update(free_space)
        return sequence_idx, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._sequences[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack `lengths` (each 1 to `capacity`) and return the segment indices of each sequence."""
    sequences: list[list[int]] = []
    space_index = FreeSpaceIndex(capacity)
    for segment_idx in sorted(
        range(len(lengths)), key=lengths.__getitem__, reverse=True
    ):
        sequence_idx, free_space = space_index.take(lengths[segment_idx]) or (
            len(sequences),
            capacity,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(segment_idx)
        space_index.add(sequence_idx, free_space - lengths[segment_idx])
    return sequences


def position_ids(resets: np.ndarray, sequence_length: int) -> np.ndarray:
    """Compute each token's position within its segment from rows of a shard's ``resets``."""
    columns = np.arange(sequence_length)
    segment_starts = np.unpackbits(resets, axis=-1, count=sequence_length) * columns
    return columns - np.maximum.accumulate(segment_starts, axis=-1)


def _write_shards(
    uri: str,
    layout: PackingConfig,
    vocabulary: Vocabulary | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_idx, segments in enumerate(
        _batch_segments(_iter_segments(layout, vocabulary, batches), layout)
    ):
        (temp_name, shard_name), (arrays, entries) = generate_file_names(
            shard_idx
        ), _pack_shard(segments, layout)
        for suffix, array in zip(_SUFFIXES, arrays, strict=True):
            with create_file(uri, temp_name + suffix) as stream:
                np.save(stream, array)
        index_rows = [
            entry | {"draft": temp_name, "shard": shard_name} for entry in entries
        ]
        yield pa.RecordBatch.from_pylist(
            index_rows, INDEX_SCHEMA.append(TEMP_FILE_FIELD)
        )


def _batch_segments(
    segments: Iterable[Segment], layout: PackingConfig
) -> Iterator[list[Segment]]:
    batch, n_tokens = [], 0
    for segment in segments:
        batch.append(segment)
        n_tokens += len(segment.ids)
        if n_tokens >= layout.shard_tokens or len(batch) == _MAX_SHARD_SEGMENTS:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _iter_segments(
    layout: PackingConfig,
    vocabulary: Vocabulary | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Segment]:
    eos = np.array([layout.end_id], layout.id_type)
    for batch in slice_batches(batches):
        content = batch["content"]
        if vocabulary is not None:
            content = vocabulary.encode(content, match_special=False)
        flat_ids = content.flatten().fill_null(-1).to_numpy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < layout.n_ids:
            raise ValueError(
                f"Token ids must be from 0 to {layout.n_ids - 1} and not null"
            )
        end_offsets = np.cumsum(content.value_lengths().fill_null(0).to_numpy())
        documents = np.split(flat_ids.astype(layout.id_type), end_offsets[:-1])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), documents, strict=True):
            ids_with_eos = np.concatenate([ids, eos])
            for offset in range(0, len(ids_with_eos), layout.sequence_length):
                yield Segment(
                    doc_id,
                    offset,
                    ids_with_eos[offset : offset + layout.sequence_length],
                )


def _pack_shard(
    segments: list[Segment], layout: PackingConfig
) -> tuple[list[np.ndarray], list[dict]]:
    """Pack segments into a shard and return its three arrays and one index entry per row."""
    sequences = best_fit_decreasing(
        [len(segment.ids) for segment in segments], layout.sequence_length
    )
    ids = np.full(
        (len(sequences), layout.sequence_length), layout.end_id, layout.id_type
    )
    resets, entries = np.zeros(ids.shape, bool), []
    for row, segment_indices in enumerate(sequences):
        doc_ids, offsets, token_arrays = zip(
            *(segments[idx] for idx in segment_indices)
        )
        bounds = np.cumsum([0, *map(len, token_arrays)])
        np.concatenate(token_arrays, out=ids[row, : bounds[-1]])
        resets[row, bounds[bounds < layout.sequence_length]] = True
        entries.append(
            dict(row=row, n_tokens=bounds[-1], doc_ids=doc_ids, doc_offsets=offsets)
        )

    cu_seqlens = np.append(np.flatnonzero(resets), ids.size).astype("<i4")
    return [ids, cu_seqlens, np.packbits(resets, axis=1)], entries


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard_name, entries in groupby(rows, lambda entry: entry["shard"]):
        arrays = [_load_array(uri, shard_name + suffix) for suffix in _SUFFIXES]
        for _, chunk in groupby(entries, lambda entry: entry["row"] // _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [_read_sequence(e, *arrays) for e in chunk], SEQUENCE_SCHEMA
            )


def _read_sequence(
    entry: dict, ids: np.ndarray, cu_seqlens: np.ndarray, resets: np.ndarray
) -> dict:
    row, n_tokens = entry["row"], entry["n_tokens"]
    start = np.int32(row * ids.shape[1])
    first, last = np.searchsorted(cu_seqlens, [start, start + n_tokens])
    return entry | {
        "cu_seqlens": (cu_seqlens[first : last + 1] - start).tolist(),
        "position_resets": np.flatnonzero(
            np.unpackbits(resets[row], count=n_tokens)
        ).tolist(),
        "token_bytes": ids[row, :n_tokens].astype("<u4").tobytes(),
    }


def _load_array(uri: str, name: str) -> np.ndarray:
    with open_file(uri, name) as stream:
        return np.load(io.BytesIO(stream.read()))
