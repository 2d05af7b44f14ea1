"""Near-duplicate detection using SimHash fingerprints and BK-trees.

When the 64 bits are split into blocks, fingerprints within Hamming distance r differ in at most r
blocks. Each distinct fingerprint is therefore assigned to one bucket per combination of blocks, and
shares a bucket with each of its neighbours. Buckets are grouped into shards of bounded size, with
one BK-tree per bucket. Skewed buckets are salted across shards, which probe each other's trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    xxhash64,
)

from hexdemand.llm.bk_trees import BKTrees
from hexdemand.llm.columns import unique_column_name, to_utf8_bytes
from hexdemand.llm.components import SpanningForest, with_components
from hexdemand.llm.groups import skew_join_groups, salt_groups
from hexdemand.session import parallelism
from hexdemand.sources.scratch import stage

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16 - 1
_FINGERPRINTS_PER_BUCKET = 256
_MAX_MASKS = 64
_SHARD_KEYS = ["mask", "slot", "part"]
_TREE_SCHEMA = (
    "mask long, slot long, part long, n_parts long, "
    "ids array<long>, prints array<long>, edges array<long>, children array<long>"
)


def fingerprint(text: str | Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Words in a shingle are joined by single spaces, and repeated
    shingles count each time. A text shorter than `shingle_words` is treated as one shingle. Null
    and blank texts return 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words, seed) for value in texts],
            pa.int64(),
        )

    return simhash_udf(to_utf8_bytes(text))


def cluster_by_simhash(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_prints: int = 4096,
) -> DataFrame:
    """Return each row's integer id, hex ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    each connected component is identified by its smallest id. The search is exact. Blank texts all
    have fingerprint 0 and so are connected. Rows with the same id are treated as one document,
    connected through any of its texts. Rows with a null id have no edges and a null component.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 63")
    doc_id = col(id_column).cast("long").alias("id")
    fingerprints_df = stage(
        docs.select(doc_id, fingerprint(text, shingle_words).alias("print")), "prints"
    )
    non_null_df = fingerprints_df.filter(col("id").isNotNull())
    distinct_df = non_null_df.groupBy("print").agg(
        F.min("id").alias("other"), count("*").alias("n_docs")
    )
    distinct_df = stage(distinct_df, "distinct-prints")

    exact_edges_df = skew_join_groups(
        non_null_df, distinct_df.filter("n_docs > 1"), ["print"], "n_docs"
    )
    near_edges_df = find_near_duplicate_edges(
        distinct_df.selectExpr("other AS id", "print"), max_distance, shard_prints
    )
    return with_components(
        fingerprints_df, near_edges_df.unionByName(exact_edges_df.select("id", "other"))
    ).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Return the row with the smallest id in each `cluster_by_simhash` component, unchanged.

    Ties on id are broken by text in ascending order. All rows with a null id are kept.
    """
    clusters_df = cluster_by_simhash(docs, id_column=id_column, text=text, **options)
    duplicates_df = clusters_df.filter(col(id_column) != col("component_id")).select(
        id_column
    )
    rank_column = unique_column_name(docs, "rank")
    window = Window.partitionBy(id_column).orderBy(asc_nulls_last(text))
    unique_df = (
        docs.filter(col(id_column).isNotNull())
        .withColumn(rank_column, row_number().over(window))
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )
    deduped_df = unique_df.join(
        duplicates_df, unique_df[id_column] == duplicates_df[id_column], "left_anti"
    )
    return deduped_df.union(docs.filter(col(id_column).isNull()))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    radius: int,
    shard_prints: int,
    max_broadcast_shards: int = 64,
) -> DataFrame:
    """Return edges (``id``, ``other``) that form the same components as all pairs within `radius`.

    `fingerprints_df` is a staged table of ``id`` and distinct ``print``. The trees of the
    `max_broadcast_shards` most-probed shards are broadcast, at 32 bytes per fingerprint (8 MiB for
    64 shards of 4,096). The remaining shards use a shuffle join, which produces the same edges.
    """
    n_fingerprints = fingerprints_df.count()
    masks = build_bucket_masks(radius, n_fingerprints)
    # Slots are half full on average, so only a skewed bucket makes one overflow into extra shards.
    n_slots = max(1, math.ceil(2 * n_fingerprints / shard_prints))
    slot = pmod(xxhash64(col("print").bitwiseAND(col("mask"))), lit(n_slots))
    exploded_df = fingerprints_df.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    )
    salted_df = salt_groups(
        exploded_df.withColumn("slot", slot), ["mask", "slot"], "print", shard_prints
    )
    trees_df = stage(
        salted_df.groupBy(*_SHARD_KEYS).applyInArrow(_build_trees, _TREE_SCHEMA),
        "bk-trees",
    )
    joined_df = _join_probes_to_trees(trees_df, max_broadcast_shards)
    return joined_df.mapInArrow(partial(_probe_trees, radius), "id long, other long")


def build_bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match under at least one.

    Larger inputs get more and wider masks, which keeps buckets small without affecting results.
    """
    n_blocks = radius + 1
    while (
        n_fingerprints
        > _FINGERPRINTS_PER_BUCKET * 2 ** (_BITS * (n_blocks - radius) / n_blocks)
        and math.comb(n_blocks + 1, radius) <= _MAX_MASKS
    ):
        n_blocks += 1
    bits = [1 << bit for bit in range(_BITS - 1)] + [-(1 << _BITS - 1)]
    blocks = [sum(bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, n_blocks - radius)]


def _join_probes_to_trees(trees_df: DataFrame, max_broadcast_shards: int) -> DataFrame:
    """Join each shard's fingerprints to its own trees and those of earlier shards in its slot."""

    def explode_probes(shards_df: DataFrame) -> DataFrame:
        part_expr = "explode(sequence(0, part)) AS part"
        return shards_df.selectExpr(
            "mask", "slot", part_expr, "ids AS probe_ids", "prints AS probes"
        )

    n_partitions = parallelism(trees_df.sparkSession)
    hot_shards_df = trees_df.orderBy(col("part") - col("n_parts"), *_SHARD_KEYS).limit(
        max_broadcast_shards
    )
    hot_keys_df = broadcast(stage(hot_shards_df.select(_SHARD_KEYS), "shared-shards"))
    hot_trees_df = broadcast(trees_df.join(hot_keys_df, _SHARD_KEYS, "left_semi"))
    hot_slots_df = trees_df.join(
        hot_keys_df, ["mask", "slot"], "left_semi"
    ).repartition(n_partitions, *_SHARD_KEYS)
    shuffle_probes_df = (
        explode_probes(trees_df)
        .join(hot_keys_df, _SHARD_KEYS, "left_anti")
        .repartition(n_partitions, *_SHARD_KEYS)
    )
    return (
        explode_probes(hot_slots_df)
        .join(hot_trees_df, _SHARD_KEYS)
        .union(shuffle_probes_df.join(trees_df.hint("merge"), _SHARD_KEYS))
    )


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _build_trees(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    trees = BKTrees.grow(shard["print"].to_numpy(), shard["mask"][0].as_py())
    arrays = {
        "ids": shard["id"].to_numpy(),
        "prints": trees.prints,
        "edges": trees.edges,
        "children": trees.children,
    }
    list_columns = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in arrays.items()
    }
    return pa.table(
        {name: shard[name][:1] for name in (*_SHARD_KEYS, "n_parts")} | list_columns
    )


def _probe_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, mask in enumerate(batch["mask"].to_pylist()):
            ids, fingerprints, edges, children, probe_ids, probes = (
                batch[name][row].values.to_numpy()
                for name in (
                    "ids",
                    "prints",
                    "edges",
                    "children",
                    "probe_ids",
                    "probes",
                )
            )
            vertex_ids, vertex_indices = np.unique(
                np.concatenate([ids, probe_ids]), return_inverse=True
            )
            forest = SpanningForest(len(vertex_ids))
            for probe_idx, node_idx in BKTrees(
                mask, fingerprints, edges, children
            ).search(probes, radius):
                forest.link(
                    vertex_indices[len(ids) + probe_idx], vertex_indices[node_idx]
                )
            root_ids = vertex_ids[forest.roots]
            is_non_root = vertex_ids != root_ids
            yield pa.record_batch(
                {"id": vertex_ids[is_non_root], "other": root_ids[is_non_root]}
            )
