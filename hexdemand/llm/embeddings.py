"""Near-duplicate detection for embeddings, using exact cosine similarity with PCA-based pruning.

After rotating onto the principal axes, the dot product of two unit vectors is bounded above by the
dot product of their leading dimensions plus the product of their suffix norms. This bound prunes
most pairs early. Each tile pair emits link counts and a spanning forest, so the matching pairs are
never shuffled. The cost is quadratic in the number of distinct vectors per block, so the blocking
key should be a cluster or topic rather than a whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    sequence,
    size,
)

from hexdemand.llm.components import SpanningForest, with_components
from hexdemand.llm.groups import skew_join_groups, salt_groups
from hexdemand.llm.matrices import compute_gram_matrix, to_matrix
from hexdemand.session import parallelism
from hexdemand.sources.scratch import stage

# Higher-dimensional vectors get fewer rows per tile, keeping task memory at about 200 MB.
_MAX_TILE_ELEMENTS = 1 << 21
_STRIP_ROWS = 128
_PRUNING_STEPS = 4
# Bounds are computed in float32. This per-term tolerance prevents rounding errors from pruning a
# pair that passes the final float64 cosine check on the unrotated vectors.
_TOLERANCE_PER_TERM = 4 * float(np.finfo(np.float32).eps)
# Limits the broadcast matrix of principal axes to 32 MiB.
_MAX_PCA_DIMENSIONS = 2048
_TILE_PAIR_KEYS = ["block", "length", "low_part", "high_part"]


def cluster_by_embedding(
    vectors: DataFrame,
    threshold: float,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block: str = "label",
    tile_rows: int = 16_384,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag. Two rows are
    linked if they have the same `block` and vector length and a double-precision cosine similarity
    of at least `threshold`. There are no false negatives. Each component is identified by its
    smallest id, and that row is kept. Identical vectors are deduplicated before comparison.

    A row has no links if its id, block or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. A row with a null id has a null component and is kept. Rows
    with duplicate ids count as separate links, but always belong to the same component.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(block).alias("block"),
        col(vector).alias("vector"),
    )
    is_valid = (
        col("id").isNotNull() & col("block").isNotNull() & _is_finite_nonzero("vector")
    )
    valid_df = df.filter(is_valid)
    distinct_df = valid_df.groupBy("block", "vector").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    metadata_columns = {
        "serial": monotonically_increasing_id(),
        "length": size("vector"),
    }
    distinct_df = stage(distinct_df.withColumns(metadata_columns), "distinct-vectors")
    members = stage(_map_to_distinct_vectors(valid_df, distinct_df), "vector-members")

    tile_links = stage(
        _compare_tiles(distinct_df, threshold, tile_rows), "vector-links"
    )
    neighbour_counts = tile_links.groupBy("serial").agg(F.sum("n_near").alias("n_near"))
    n_links = (col("copies") - 1 + coalesce("n_near", lit(0))).alias("n_links")
    degrees = distinct_df.join(neighbour_counts, "serial", "left").select(
        "serial", "copies", n_links
    )
    member_degrees = skew_join_groups(
        members, stage(degrees, "degrees"), ["serial"], "copies"
    )
    invalid_df = df.filter(~is_valid).select("id", lit(0).cast("long").alias("n_links"))

    links = tile_links.select("id", "other").union(members.select("id", "first_id"))
    return with_components(
        member_degrees.select("id", "n_links").union(invalid_df), links
    ).select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the L2-normalised vectors as columns, by descending eigenvalue.

    Only the most common ``length`` is used. Other lengths are compared unrotated, which is still
    exact.
    """
    eligible_df = vectors.filter(col("length") <= _MAX_PCA_DIMENSIONS)
    n_dims = eligible_df.agg(mode("length", deterministic=True)).first()[0]
    if n_dims is None:
        return np.empty((0, 0))
    gram = compute_gram_matrix(
        vectors.filter(col("length") == n_dims), col("vector"), _l2_normalise, n_dims
    )
    return np.linalg.eigh(gram).eigenvectors[:, ::-1].copy()


def iter_similar_pairs(
    matrix: np.ndarray,
    axes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs (i, j) with a cosine similarity of at least `threshold`.

    Each pair has i in `left`, j in `right` and j > i. Both index arrays must be sorted ascending.
    """
    scaled = _rescale_rows(matrix)
    normalised = _l2_normalise(matrix)
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    factors = _cosine_bound_factors(
        normalised @ axes if len(axes) == matrix.shape[1] else normalised
    )
    min_delta = (
        threshold
        - 1
        - _TOLERANCE_PER_TERM * sum(factor.shape[1] for factor, _ in factors)
    )
    first_right_factor = factors[0][1][right].T.copy()

    for start in range(0, len(left), _STRIP_ROWS):
        rows = left[start : start + _STRIP_ROWS]
        offset = np.searchsorted(right, rows[0], side="right")
        candidates = right[offset:]
        bound_delta = factors[0][0][rows] @ first_right_factor[:, offset:]
        for left_factor, right_factor in factors[1:]:
            unpruned = np.flatnonzero(bound_delta.max(axis=0) >= min_delta)
            candidates = candidates[unpruned]
            bound_delta = bound_delta.take(unpruned, axis=1)
            bound_delta += left_factor[rows] @ right_factor[candidates].T
        candidates = candidates[bound_delta.max(axis=0) >= min_delta]

        norm_products = np.sqrt(
            np.outer(squared_norms[rows], squared_norms[candidates])
        )
        is_similar = scaled[rows] @ scaled[candidates].T / norm_products >= threshold
        i, j = np.nonzero(is_similar & (rows[:, None] < candidates))
        yield rows[i], candidates[j]


def _cosine_bound_factors(rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return two factors per pruning step whose product is the change in the cosine upper bound.

    The bound starts at 1. Each step adds the dot product over its dimensions and the product of the
    suffix norms after them, and subtracts the product of the previous suffix norms, all in a single
    matrix multiplication.
    """
    blocks = np.array_split(rotated, _PRUNING_STEPS, axis=1)
    squared_norms = np.array([np.einsum("ij,ij->i", block, block) for block in blocks])
    suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
    return [
        tuple(
            np.column_stack([block, after, sign * before]).astype(np.float32)
            for sign in (1, -1)
        )
        for block, (before, after) in zip(blocks, pairwise(suffix_norms))
    ]


def _map_to_distinct_vectors(valid_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Map each row to its distinct vector. Only duplicated vectors need a join."""
    duplicates = skew_join_groups(
        valid_df, distinct_df.filter("copies > 1"), ["block", "vector"], "copies"
    )
    singletons = distinct_df.filter("copies = 1").selectExpr(
        "first_id AS id", "first_id", "serial"
    )
    return singletons.union(duplicates.select(singletons.columns))


def _compare_tiles(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each linked vector's neighbour count and spanning forest root, per tile pair."""
    spark = distinct_df.sparkSession
    broadcast_axes = spark.sparkContext.broadcast(compute_principal_axes(distinct_df))

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by("part")
        serials, ids, copies, parts = (
            tiles[name].to_numpy() for name in ("serial", "first_id", "copies", "part")
        )
        left, right = (
            np.flatnonzero(parts == tiles[key][0].as_py())
            for key in _TILE_PAIR_KEYS[2:]
        )
        matrix = to_matrix(tiles["vector"].combine_chunks())
        forest = SpanningForest(len(ids))
        n_neighbours = np.zeros(len(ids), np.int64)
        for i, j in iter_similar_pairs(
            matrix, broadcast_axes.value, left, right, threshold
        ):
            forest.link(i, j)
            np.add.at(n_neighbours, i, copies[j])
            np.add.at(n_neighbours, j, copies[i])
        result = {
            "serial": serials,
            "n_near": n_neighbours,
            "id": ids,
            "other": ids[forest.roots],
        }
        return pa.table(result).filter(n_neighbours > 0)

    other_part = explode(sequence(lit(0), col("n_parts") - 1))
    rows_per_bucket = least(lit(tile_rows), _MAX_TILE_ELEMENTS / col("length"))
    return (
        salt_groups(distinct_df, ["block", "length"], "serial", rows_per_bucket)
        .withColumn("partner", other_part)
        .withColumn("low_part", least("part", "partner"))
        .withColumn("high_part", greatest("part", "partner"))
        .drop("n_parts", "partner")
        .repartition(parallelism(spark), *_TILE_PAIR_KEYS)
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            compare_tile_pair, "serial long, n_near long, id long, other long"
        )
    )


def _is_finite_nonzero(vector: str) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to a magnitude near 1 so squaring cannot overflow. Powers of two keep it exact."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
