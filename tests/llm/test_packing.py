import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, count_distinct, lit

from hexdemand.llm.packing import (
    PackingConfig,
    PackedDataset,
    best_fit_decreasing,
    position_ids,
)
from tests.llm.support import DOCS_SCHEMA, generate_prose
from tests.support import create_dataframe

TOKENIZED_SCHEMA = "doc_id bigint, token_ids array<int>"


def read_segments(dataset):
    """Yield (doc_id, offset, token_ids) for every segment in the packed dataset."""
    for row in dataset.read(dataset.index()).collect():
        token_ids = np.frombuffer(row.token_bytes, "<u4").tolist()
        assert [*row.position_resets, row.n_tokens] == row.cu_seqlens and len(
            token_ids
        ) == row.n_tokens
        segments = [token_ids[start:end] for start, end in pairwise(row.cu_seqlens)]
        yield from zip(row.doc_ids, row.doc_offsets, segments, strict=True)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_search(capacity):
    rng = random.Random(capacity)
    lengths = [
        rng.randint(1, rng.choice([capacity, capacity // 3 + 1])) for _ in range(500)
    ]
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    sequences = best_fit_decreasing(lengths, capacity)
    assert sorted(sum(lengths[i] for i in indices) for indices in sequences) == sorted(
        bin_loads
    )
    assert sorted(i for indices in sequences for i in indices) == list(range(500))


def test_shard_files_contain_expected_arrays(spark, folder):
    docs = [(1, [1] * 7), (2, [2, 2, 2]), (None, None), (4, [70_000] * 2)]
    config = PackingConfig(sequence_length=6, end_id=9, n_ids=70_001)
    PackedDataset(spark, folder).write(
        create_dataframe(spark, docs, TOKENIZED_SCHEMA).coalesce(1), config
    )
    cu_seqlens, token_ids, resets = (
        np.load(path) for path in sorted(Path(folder, "shards").iterdir())
    )
    assert token_ids.tolist() == [
        [1] * 6,
        [2, 2, 2, 9, 1, 9],
        [70_000, 70_000, 9, 9, 9, 9],
    ]
    assert cu_seqlens.tolist() == [0, 6, 10, 12, 15, 16, 18]
    assert position_ids(resets, 6).tolist() == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 0, 1],
        [0, 1, 2, 0, 0, 1],
    ]


def test_documents_can_be_reconstructed_from_segments(
    spark, folder, vocabulary, tokenizer
):
    texts = [
        None,
        "",
        "a<|endoftext|>b",
        generate_prose(1, 30_000),
        *(generate_prose(n, n) for n in range(200)),
    ]
    docs = (
        create_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
        .withColumn("content", lit(1))
        .repartition(3)
    )
    dataset = PackedDataset(spark, folder)
    dataset.write(
        docs, PackingConfig(256, 50_256, 50_257, shard_tokens=20_000), vocabulary
    )

    segments_by_doc = defaultdict(list)
    for doc_id, _, token_ids in sorted(read_segments(dataset)):
        segments_by_doc[doc_id].append(token_ids)
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            50_256,
        ]
        assert segments_by_doc[doc_id] == [
            token_ids[start : start + 256] for start in range(0, len(token_ids), 256)
        ]
    n_shards, fill_ratio = (
        dataset.index().agg(count_distinct("shard"), avg("n_tokens") / 256).first()
    )
    assert n_shards > 3 and fill_ratio > 0.97


def test_packing_preserves_duplicate_rows(spark, folder):
    dataset = PackedDataset(spark, folder)
    dataset.write(
        create_dataframe(spark, [(1, [5]), (1, [5]), (None, [])], TOKENIZED_SCHEMA),
        PackingConfig(4, 0, 10),
    )
    assert sorted(read_segments(dataset), key=str) == [
        (1, 0, [5, 0]),
        (1, 0, [5, 0]),
        (None, 0, [0]),
    ]


def test_out_of_range_token_id_raises(spark, folder):
    docs = create_dataframe(spark, [(1, [65_536])], TOKENIZED_SCHEMA)
    with pytest.raises(Exception, match="Token ids must be"):
        PackedDataset(spark, folder).write(docs, PackingConfig(4, 0, 10))
