import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, sqrt

from hexdemand.llm import mixing
from hexdemand.llm.mixing import (
    round_robin_weights,
    weights_by_source,
    plan_mix,
    prose_weight,
)
from tests.llm.support import assert_no_python_udfs
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, capping sources at `max_epochs` and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped_weights.values()) or 1)
        over_cap = [
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["a", "B", "é", "𝔞", "ｚ", "", None], [40, 1, 20, 3, 10, 5, 9], k=3000
    )
    rows = [
        (n, source, rng.randrange(200), rng.uniform(0.1, 2))
        for n, source in enumerate(sources)
    ]
    return create_dataframe(spark, rows, SIZED_DOCS_SCHEMA)


@pytest.mark.parametrize("bands", [(1, 4), (8, 8192)])
def test_mix_matches_per_source_sort_and_prefix_sum(docs, monkeypatch, bands):
    monkeypatch.setattr(mixing, "_BANDS_PER_OCTAVE", bands)
    plan = plan_mix(
        docs, round_robin_weights([1, 2, 3]), col("size"), quality=col("quality")
    )
    by_source = defaultdict(list)
    for row in plan.assign(docs).orderBy(plan.key).collect():
        by_source[row.source].append(row)

    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = dict(zip(["", "B", "a", "é", "ｚ", "𝔞", None], [1, 2, 3, 1, 2, 3, 1]))
    targets = reference_budget_allocation(sizes, weights, sum(sizes.values()), 3)
    assert targets["B"] == 3 * sizes["B"] and targets["a"] < sizes["a"] < sum(
        targets.values()
    )
    for source, rows in by_source.items():
        assert rows[0].mix[:2] == (sizes[source], pytest.approx(targets[source]))
        epochs, remaining = divmod(targets[source], sizes[source])
        for row in rows:
            if row.size:
                assert row.mix.copies == epochs + (row.size / 2 <= remaining)
            remaining -= row.size
        assert (
            abs(sum(row.size * row.mix.copies for row in rows) - targets[source]) <= 100
        )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def build_mix(df, seed):
        return plan_mix(df, sqrt("source_size"), col("size"), seed=seed).apply(df)

    baseline_df = build_mix(docs, 1)
    assert_no_python_udfs(baseline_df)
    assert_same_rows(build_mix(docs.repartition(7, "size"), 1), baseline_df)
    assert collect_sorted_rows(build_mix(docs, 2)) != collect_sorted_rows(baseline_df)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = create_dataframe(
        spark, [(n, "a", 1, 1.0 + n % 2 * 2) for n in range(40_000)], SIZED_DOCS_SCHEMA
    )
    mixed_df = plan_mix(
        docs, lit(1), lit(1), quality=col("quality"), budget=2000
    ).apply(docs)
    counts_by_quality = dict(mixed_df.groupBy("quality").count().collect())
    assert sum(counts_by_quality.values()) == 2000
    assert counts_by_quality[3] / counts_by_quality[1] == pytest.approx(3, rel=0.15)


def test_mix_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *[(1, "twice", 10, 1.0)] * 2,
        (None, None, 10, None),
        (2, None, None, float("nan")),
        (3, "empty", 0, 1.0),
        (4, "unwanted", 10, 1.0),
        (5, "ranked", 20, -1.0),
        (6, "ranked", 20, float("inf")),
        (7, "ranked", 20, float("nan")),
    ]
    docs = create_dataframe(spark, rows, SIZED_DOCS_SCHEMA).withColumns(
        {
            name: lit(name)
            for name in ("mix", "mix_source", "mix__quota", "copy", "key", "name")
        }
    )
    weights = weights_by_source({"twice": 1, None: 5, "empty": 1, "ranked": 1})
    plan = plan_mix(
        docs, weights, col("size"), quality=col("quality"), budget=60, max_epochs=2
    )
    mixed_df = plan.apply(docs)
    assert mixed_df.columns == docs.columns and mixed_df.first().mix == "mix"
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 2,
        None: 2,
        2: 2,
        6: 1,
    }


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs = create_dataframe(
        spark, [(1, "a", 10, 1.0), (2, "b", 30, 1.0)], SIZED_DOCS_SCHEMA
    )
    plan = plan_mix(docs, lit(1), col("size"), budget=1e9)
    assert collect_sorted_rows(plan.quotas, "target", "epochs", "last_key") == [
        (30, 3, None),
        (90, 3, None),
    ]


def test_prose_weight_penalizes_symbols(spark):
    texts = create_dataframe(
        spark, [[None], [""], ["plain"], ["#" + "a" * 99]], "text string"
    )
    assert collect_sorted_rows(texts.select(prose_weight("text"))) == [
        (0.5,),
        (1.0,),
        (1.0,),
        (1.0,),
    ]
