"""End-to-end tests of the queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import math
import struct
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit

import corpus_pipeline
from hexdemand.llm import queries, queries_sql
from hexdemand.llm.tables import SCHEMAS, read_table
from hexdemand.sources.scratch import stage
from tests.llm.support import (
    generate_prose,
    run_sql,
    simhash_of,
    table_rows,
    split_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows

QUERIES = [
    queries.warc_round_trip,
    queries.source_mix,
    queries.license_scan,
    queries.embedding_duplicates,
    queries.packed_sequences,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.simhash_duplicates,
    queries.quality_verdicts,
    corpus_pipeline.run,
]
# Synthetic rows to append to the smallest sample tables.
EDGE_CASE_ROWS = {
    "documents": [
        (None, generate_prose(1), "en", "src0", 1),
        (-1, None, None, None, None),
        (-2, "", "en", "", 0),
        (-3, generate_prose(2, 100_000), "en", None, None),
    ],
    "labels": [(None, 1, 0), (-1, 0, None), (-2, None, 0), (-3, 1, 0), (-3, 1, 0)],
    "embeddings": [
        *[(-10 - n, [1.0] * (64 - 6 * n) + [0.0] * 6 * n, 1) for n in range(5)],
        (-1, None, 1),
        (-2, [math.nan] * 64, 1),
        (-3, [1.0] * 64, None),
        (-4, [1.0] * 64, 1),
    ],
    "pages": [
        (-1, None, None),
        (-2, "a", ""),
        (-3, "b", "é"),
        (-4, "c", "é"),
        (None, "d", "é"),
    ],
}


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def odd_dir(spark, data_root, tmp_path_factory):
    tables = {
        name: table_rows(data_root / "sf0.001", name) + EDGE_CASE_ROWS[name]
        for name in EDGE_CASE_ROWS
    }
    tables["documents"] += tables["documents"][:20]
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_round_trip, "WARC_RECORDS"),
        (queries.embedding_duplicates, "EMBEDDING_GROUPS"),
        (queries.quality_verdicts, "RULE_STATISTICS"),
    ],
)
def test_query_matches_reference_sql(spark, odd_dir, query, statement):
    expected = run_sql(odd_dir, getattr(queries_sql, statement))
    assert_same_rows(query(spark, odd_dir).select(expected.column_names), expected)


def test_source_mix_meets_targets_within_tolerance(spark, odd_dir):
    mix = queries.source_mix(spark, odd_dir).collect()
    sizes = Counter(
        (row[0], len(split_words(row[1]))) for row in table_rows(odd_dir, "documents")
    )
    assert Counter((row.doc_id, row.size) for row in mix) == sizes
    by_source = defaultdict(list)
    for row in mix:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
    total_target = sum(rows[0].target for rows in by_source.values())
    assert total_target == pytest.approx(sum(row.size for row in mix))


def test_license_scan_finds_all_notices_without_false_positives(spark, sample_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    documents = table_rows(sample_dir, "documents")
    expected = [
        (doc_id, license_by_phrase[phrase])
        for doc_id, text, *_ in documents
        for phrase in license_by_phrase
        if phrase in text
    ]
    actual = queries.license_scan(spark, sample_dir).select(
        "doc_id", explode("licenses")
    )
    assert collect_sorted_rows(actual) == sorted(expected) != []


def test_digests_match_tokenizers_library(spark, odd_dir, tokenizer):
    expected = Counter()
    for doc_id, text, *_ in table_rows(odd_dir, "documents"):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, False).encode(),
        )
        expected[
            doc_id,
            len(token_ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        ] += 1
    assert (
        Counter(collect_sorted_rows(queries.bpe_round_trip(spark, odd_dir))) == expected
    )

    packing_stats = queries.packed_sequences(spark, odd_dir).agg(
        F.sum("n_tokens"), avg("n_tokens")
    )
    n_tokens, avg_sequence_length = packing_stats.first()
    assert n_tokens == sum(row[1] + 1 for row in expected.elements())
    assert avg_sequence_length > 0.99 * queries.SEQUENCE_LENGTH


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = stage(queries.quality_scores(spark, sample_dir), "scores")
    held_out_df = scores.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        held_out_df.agg(avg((col("predicted") == col("quality")).cast("int"))).first()[
            0
        ]
        > 0.97
    )

    held_out_ids = {doc_id for (doc_id,) in collect_sorted_rows(held_out_df, "doc_id")}
    labels = [
        (doc_id, quality ^ (doc_id in held_out_ids), t)
        for doc_id, quality, t in table_rows(sample_dir, "labels")
    ]
    documents = [
        (doc_id, text, None, None, None)
        for doc_id, text, *_ in table_rows(sample_dir, "documents")
    ]
    perturbed_dir = write_tables(tmp_path, documents=documents, labels=labels)
    perturbed_scores = queries.quality_scores(spark, perturbed_dir)
    assert dict(
        collect_sorted_rows(perturbed_scores, "doc_id", "score")
    ) == pytest.approx(dict(collect_sorted_rows(scores, "doc_id", "score")), abs=1e-6)


def test_quality_rules_agree_with_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    labelled_df = verdicts.join(read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates_df = labelled_df.groupBy("base_failed", "quality").agg(
        avg(col("kept").cast("int"))
    )
    pass_rates = {
        (failed, quality): rate for failed, quality, rate in pass_rates_df.collect()
    }
    assert pass_rates[True, 0] == pass_rates[True, 1] == 0
    assert pass_rates[False, 0] < 0.02 and pass_rates[False, 1] > 0.99


def test_each_pipeline_stage_transforms_previous_output(spark, odd_dir):
    colliding_columns = {
        name: lit(name) for name in ("statistics", "label", "rank", "mix", "n_tokens")
    }
    tables = [read_table(spark, odd_dir, "documents").withColumns(colliding_columns)]
    for name, transform in corpus_pipeline.STAGES:
        tables.append(stage(transform(spark, tables[-1], odd_dir), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, rule_filtered, classified, deduplicated, mixed = (
        Counter(collect_sorted_rows(table)) for table in tables[:-1]
    )
    assert raw > rule_filtered >= classified > deduplicated

    quality_by_id = {
        doc_id: quality for doc_id, quality, _ in table_rows(odd_dir, "labels")
    }
    clean_ids = {
        row[0]
        for row in raw
        if quality_by_id.get(row[0]) == 1 and len(split_words(row[1])) >= 50
    }
    passed_ids = {row[0] for row in classified}
    assert len(clean_ids - passed_ids) <= 1 and not any(
        quality_by_id.get(doc_id) == 0 for doc_id in passed_ids
    )

    fingerprints = [
        simhash_of(row[1]) for row in deduplicated.elements() if row[0] is not None
    ]
    assert all((a ^ b).bit_count() > 3 for a, b in combinations(fingerprints, 2))
    assert mixed.keys() < deduplicated.keys() and set(mixed.values()) <= {1, 2, 3}
    assert collect_sorted_rows(tables[-1], "doc_id") == collect_sorted_rows(
        tables[-2], "doc_id"
    )
    assert_same_rows(corpus_pipeline.run(spark, odd_dir), tables[-1])


def test_sample_tables_match_documented_schemas(spark, sample_dir):
    for name, schema in SCHEMAS.items():
        dtypes = read_table(spark, sample_dir, name).dtypes
        assert ", ".join(map(" ".join, dtypes)) == schema
