import os
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hexdemand.llm import bpe
from hexdemand.llm.vocabulary import Vocabulary
from tests.llm.support import DOCS_SCHEMA, generate_prose
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"'sStd  \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u200baé中1\u00b2!.😀",
    *[
        "re",
        "ll",
        "ve",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "a" * 70,
        "the" * 30,
        "=" * 65,
    ],
]


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("match_special", [True, False])
def test_encode_matches_reference_for_edge_cases(vocabulary, tokenizer, match_special):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(10_000)
    ]
    texts += [
        "a" * 100_001,
        " " * 50_000,
        generate_prose(1, 20_000).replace(" ", "").replace(".", ""),
    ]
    tokenizer.encode_special_tokens = not match_special
    ids = vocabulary.encode(pa.array(["skipped", *texts])[1:], match_special)
    assert ids.to_pylist() == reference_token_ids(tokenizer, texts)
    assert vocabulary.decode(ids[1:]).to_pylist() == texts[1:]


def test_encode_matches_reference_across_unicode_planes(vocabulary, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 61),
    ]
    texts = [f"a{chr(cp)}'s 1{chr(cp)}  {chr(cp)}." for cp in code_points]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_splits_word_at_byte_pair_absent_from_vocabulary(vocabulary):
    assert not any(b"qz" in token for token in vocabulary.tokens.to_pylist())
    data = np.frombuffer(b"Iraqzone", np.uint8)
    starts = vocabulary.fragment_starts(data, np.array([0, 8]), match_special=True)
    assert np.flatnonzero(starts).tolist() == [0, 4, 8]


def test_decode_matches_reference_for_arbitrary_ids(vocabulary, tokenizer):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(400), 50_256, 60_000], k=rng.randrange(8))
        for _ in range(5000)
    ]
    decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == tokenizer.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_dataframe_encode_decode_round_trip(spark, vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_SLICE_SIZE", 1000)
    short_text = generate_prose(1)
    long_text = generate_prose(2, 50_000)
    rows = [
        (None, "x<|endoftext|>"),
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (4, long_text),
    ]
    docs = (
        create_dataframe(spark, rows, DOCS_SCHEMA)
        .withColumn("token_ids", lit("clash"))
        .coalesce(1)
    )
    texts = [text or "" for _, text in rows]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows], reference_token_ids(tokenizer, texts), texts
        )
    )

    encoded = bpe.encode(docs, vocabulary, keep=["doc_id", "token_ids"])
    assert collect_sorted_rows(encoded) == [
        (doc_id, ids) for doc_id, ids, _ in expected
    ]
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == [
        (doc_id, text) for doc_id, _, text in expected
    ]
    assert "Exchange" not in get_physical_plan(encoded)
    assert collect_sorted_rows(bpe.encode_and_verify(docs, vocabulary)) == [
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), text)
        for doc_id, ids, text in expected
    ]


def test_handles_invalid_utf8_and_token_ids(spark, vocabulary):
    # These bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff62') AS text")
    assert bpe.encode_and_verify(malformed_df, vocabulary).first().decoded == "a\ufffdb"
    ids_df = create_dataframe(
        spark, [(1, None), (2, [None, 64, -1])], "doc_id long, token_ids array<long>"
    )
    assert collect_sorted_rows(bpe.decode(ids_df, vocabulary)) == [(1, ""), (2, "a")]
