"""A byte-level BPE vocabulary that encodes and decodes Arrow arrays within a task.

Two bytes that are never adjacent in any token cannot be merged, so it is safe to split between
them. These boundaries, together with the pre-tokenizer's, break texts into short fragments. BPE
runs once per distinct fragment, and the results are concatenated.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hexdemand.llm.pieces import build_character_classes, find_pretoken_starts

# Bytes that map to their own code point in vocabulary files. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Longer fragments are merged individually with a heap to avoid quadratic time.
_SHORT_FRAGMENT_BYTES = 64
_NO_TOKEN = -1
_NO_MERGE = 1 << 62


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id, and merge rules mapping ``pairs[rank]`` to ``merged[rank]``."""

    tokens: pa.LargeBinaryArray
    special: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    never_adjacent: np.ndarray
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file of plain byte-level BPE. Other kinds raise ValueError."""
        config = json.loads(Path(path).read_bytes())
        _validate_tokenizer_config(config)
        ids = config["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = dict(enumerate(unprintable, 0x100))
        ordinary = {
            name.translate(unicode_to_byte).encode("latin-1"): id_
            for name, id_ in ids.items()
        }
        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {id_: token for token, id_ in (ordinary | special).items()}

        never_adjacent = np.ones(1 << 16, bool)
        never_adjacent[
            [a << 8 | b for token in ordinary for a, b in pairwise(token)]
        ] = False
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        return cls(
            tokens=pa.array(
                [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            special=special,
            byte_ids=np.array(
                [ordinary[bytes([byte])] for byte in range(256)], np.int32
            ),
            pairs=np.array(
                [ids[left] << 32 | ids[right] for left, right in merges], np.int64
            ),
            merged=np.array([ids[left + right] for left, right in merges], np.int32),
            never_adjacent=never_adjacent,
            classes=build_character_classes(),
        )

    def encode(self, texts: pa.Array, match_special: bool = True) -> pa.ListArray:
        """Encode each text as token ids. Texts must be non-null, valid UTF-8.

        If `match_special` is false, special token strings are encoded as ordinary text.
        """
        data, offsets = _to_buffers(texts)
        boundaries = np.flatnonzero(self.fragment_starts(data, offsets, match_special))
        fragments = _to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary, match_special)
        ids = encoded.take(fragments.indices)
        first_fragments = np.searchsorted(boundaries, offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(first_fragments), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. Null and unknown ids are skipped, a null list
        decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        data, offsets = _to_buffers(
            self.tokens.take(pa.array(flat_ids, mask=is_unknown))
        )
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        texts = _to_binary_array(data, offsets[np.append(0, ends)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def fragment_starts(
        self, data: np.ndarray, offsets: np.ndarray, match_special: bool
    ) -> np.ndarray:
        """Return a boolean mask of fragment starts, with an extra entry for the end of `data`."""
        spans = (
            self._special_spans(data, offsets) if match_special and self.special else []
        )
        text_starts = np.zeros(len(data) + 1, bool)
        text_starts[offsets] = text_starts[np.array(spans, int)] = True
        starts = find_pretoken_starts(data, text_starts, self.classes)
        starts[1:-1] |= self.never_adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, end in spans:
            starts[start + 1 : end] = False
        return starts

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        longest_first = sorted(self.special, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        text_bounds = pairwise(offsets.tolist())
        return [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(data, *bounds)
        ]

    def _encode_fragments(
        self, fragments: pa.Array, match_special: bool
    ) -> pa.ListArray:
        """Encode each fragment as token ids.

        While merging, a token's id is stored at its first byte and `_NO_TOKEN` fills the rest.
        """
        data, offsets = _to_buffers(fragments)
        ids, lengths = self.byte_ids[data], np.diff(offsets)
        precomputed = {
            index: self._merge_by_heap(
                ids[offsets[index] : offsets[index + 1]].tolist()
            )
            for index in np.flatnonzero(lengths > _SHORT_FRAGMENT_BYTES)
        }
        if match_special:
            is_special = pc.is_in(
                fragments, pa.array(list(self.special), fragments.type)
            )
            for index in np.flatnonzero(is_special):
                precomputed[index] = [self.special[fragments[index].as_py()]]
        for index in precomputed:
            ids[offsets[index] : offsets[index + 1]] = _NO_TOKEN
        ids = self._merge_in_step(ids, offsets)
        for index, tokens in precomputed.items():
            ids[offsets[index] : offsets[index] + len(tokens)] = tokens
        positions = np.flatnonzero(ids != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), ids[positions]
        )

    def _merge_in_step(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run vectorized BPE, merging each fragment's leftmost lowest-rank pair per iteration."""
        sentinel = len(ids)
        ids = np.append(ids, np.int32(_NO_TOKEN))
        changed = np.arange(sentinel + 1)
        prev_pos, next_pos = changed - 1, changed + 1
        prev_pos[offsets] = next_pos[offsets - 1] = sentinel
        candidates = np.empty(sentinel + 1, np.int64)
        while True:
            pairs = ids[changed].astype(np.int64) << 32 | ids[next_pos[changed]]
            ranks = self._ranks.get_indexer(pairs)
            candidates[changed] = np.where(ranks < 0, _NO_MERGE, ranks << 32 | changed)
            best = np.minimum.reduceat(candidates, offsets)
            best = best[best != _NO_MERGE]
            if not len(best):
                return ids[:-1]
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right], candidates[right] = (
                self.merged[best >> 32],
                _NO_TOKEN,
                _NO_MERGE,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([left, prev_pos[left]])

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        sentinel = len(ids)
        ids.append(_NO_TOKEN)
        prev_pos = [sentinel, *range(sentinel)]
        next_pos = [*range(1, sentinel + 1), sentinel]
        candidates = []

        def rank_at(left: int) -> int | None:
            return self._rank_of.get(ids[left] << 32 | ids[next_pos[left]])

        def push_candidates(positions) -> None:
            for position in positions:
                if (rank := rank_at(position)) is not None:
                    heapq.heappush(candidates, (rank, position))

        push_candidates(range(sentinel))
        while candidates:
            rank, left = heapq.heappop(candidates)
            if rank_at(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self.merged[rank]), _NO_TOKEN
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidates((prev_pos[left], left))
        return ids[:-1]

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or a prefix space is supported"
        )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and value offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
