"""Weighted mixing of data sources, using only Spark expressions.

Each source is first repeated for as many full epochs as its target allows. The remainder is filled
by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponentially distributed key divided by its quality weight, and documents are selected in key order
until their cumulative size reaches the remainder.

A plan stores the result as one row per source, so applying it does not shuffle any text. Only these
per-source rows are moved to a single partition, where the targets are computed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hexdemand.llm.columns import text_or_empty, unique_column_name
from hexdemand.llm.groups import skew_join_groups
from hexdemand.sources.scratch import stage

# Each source's keys are bucketed into a few hundred coarse bands of 1,024 fine bands each. No fine
# band is expected to contain more than 1 in 30,000 of the source's documents.
_BANDS_PER_OCTAVE = (8, 8192)
_QUALITY_RANGE = (1e-12, 1e12)


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling quotas for a data mixture.

    `quotas` has one row per source with its ``source_size``, ``target``, number of full ``epochs``
    and sampling cutoff ``last_key``. `source` and `key` are expressions over the documents.
    """

    quotas: DataFrame
    source: Column
    key: Column

    def assign(self, docs: DataFrame, output_col: str = "mix") -> DataFrame:
        """Set `output_col` to a struct of ``source_size``, ``target`` and ``copies``."""
        join_key = unique_column_name(docs, f"{output_col}_source")
        quota_col = unique_column_name(docs, f"{output_col}_quota")
        quotas = self.quotas.select(
            col("source").alias(join_key), struct("*").alias(quota_col)
        )
        is_sampled = coalesce(self.key <= col(f"{quota_col}.last_key"), lit(False))
        copies = (col(f"{quota_col}.epochs") + is_sampled.cast("int")).alias("copies")
        return (
            skew_join_groups(
                docs.withColumn(join_key, self.source),
                quotas,
                [join_key],
                f"{quota_col}.n_docs",
            )
            .withColumn(
                output_col,
                struct(f"{quota_col}.source_size", f"{quota_col}.target", copies),
            )
            .drop(join_key, quota_col)
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixture, repeating each row of `docs` unchanged by its assigned copy count."""
        mix_col = unique_column_name(docs, "mix")
        copy_col = unique_column_name(docs, "copy")
        repeats = explode(array_repeat(lit(0), col(f"{mix_col}.copies").cast("int")))
        return (
            self.assign(docs, mix_col)
            .withColumn(copy_col, repeats)
            .drop(mix_col, copy_col)
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    size: Column,
    *,
    quality: Column | None = None,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 42,
) -> MixPlan:
    """Allocate `budget` across sources by weight, and sample documents to meet each target.

    `size` and `quality` are expressions over `docs`; the budget defaults to the sum of all sizes.
    `weight` is an expression over one row per source, with the columns ``name`` and
    ``source_size``: see `weights_by_source` and `round_robin_weights`, or use a power of the size.
    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as a regular source. Null and negative sizes and weights count as 0,
    and a source with zero size or weight contributes nothing. Documents with null, NaN or
    non-positive quality are sampled last. Randomness depends only on `seed` and the `identity`
    columns, so sampling is deterministic, and rows with equal identity and quality are sampled
    together as one document.
    """
    if not 0 < max_epochs < math.inf:
        raise ValueError("max_epochs must be positive and finite")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source).alias("name"))
    key = _sampling_key(identity, lit(1.0) if quality is None else quality, seed)
    size = greatest(size.cast("long"), lit(0))
    keyed_df = stage(
        docs.select(source_key.alias("source"), key.alias("key"), size.alias("size")),
        "keys",
    )

    totals = keyed_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    weighted_df = totals.select("*", "source.name").withColumn(
        "weight", weight.cast("double")
    )
    targets = stage(_with_targets(weighted_df, budget, max_epochs), "targets")
    quotas = targets.join(_find_cutoff_keys(keyed_df, targets), "source", "left")
    return MixPlan(stage(quotas, "quotas"), source_key, key)


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = [
        when(col("name").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to sources sorted by name (code point order, nulls last)."""
    position = row_number().over(Window.orderBy(asc_nulls_last("name"))) - 1
    return get(lit(list(weights)), position % len(weights))


def prose_weight(text: str | Column) -> Column:
    """Return a cheap quality weight from symbol density: 1 for plain prose, 0.5 at 1% of bytes."""
    text = text_or_empty(text)
    n_symbols = regexp_count(text, lit("[#*$%&|<>!]"))
    return 1 / (1 + 100.0 * n_symbols / greatest(octet_length(text), lit(1)))


def _sampling_key(id_columns: Sequence[str], quality: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *id_columns), 12) + 0.5) / 2.0**52
    min_weight, max_weight = map(lit, _QUALITY_RANGE)
    weight = least(
        greatest(nanvl(quality.cast("double"), min_weight), min_weight), max_weight
    )
    return -log(uniform) / weight


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Compute each source's target size by weighted water-filling, subject to its cap.

    Sources saturate in order of cap / weight. Assuming all earlier sources are saturated gives a
    candidate level (size per unit of weight) for the rest, and the true level is their maximum.
    """
    sources = sources.withColumn(
        "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
    )
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    global_window = Window.partitionBy()
    saturation_order = [try_divide(cap, "weight"), col("source")]
    prefix_window = Window.orderBy(*saturation_order)
    suffix_window = Window.orderBy(*[column.desc() for column in saturation_order])

    total_budget = (
        F.sum("source_size").over(global_window)
        if budget is None
        else lit(float(budget))
    )
    remaining_budget = total_budget - (F.sum(cap).over(prefix_window) - cap)
    level = try_divide(remaining_budget, F.sum("weight").over(suffix_window))
    target = least(cap, F.max("level").over(global_window) * col("weight"))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return (
        sources.withColumn("level", level)
        .withColumn("target", greatest(target, lit(0.0)))
        .select("source", "n_docs", "source_size", "target", epochs.alias("epochs"))
    )


def _find_cutoff_keys(keyed_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's key whose cumulative size is closest to the remainder after full epochs.

    The search scans coarse key bands, then the fine bands within the one containing the cutoff, and
    finally the documents of a single fine band. This avoids sorting a whole source in one task.
    """
    remaining_size = col("target") - col("epochs") * col("source_size")
    null_key = lit(None).cast("double")
    remainders = targets.select(
        "source", remaining_size.alias("missing"), null_key.alias("key_before")
    )
    for bands_per_octave in _BANDS_PER_OCTAVE:
        banded_df = keyed_df.withColumn("band", floor(log2("key") * bands_per_octave))
        remainders = stage(_find_cutoff_band(banded_df, remainders), "goals")
        keyed_df = skew_join_groups(
            banded_df, remainders, ["source", "band"], "n_docs"
        ).select(keyed_df.columns)
    cutoff_key = expr("if(band_size / 2 <= missing, band, key_before) AS last_key")
    return _find_cutoff_band(
        keyed_df.withColumn("band", col("key")), remainders
    ).select("source", cutoff_key)


def _find_cutoff_band(banded_df: DataFrame, remainders: DataFrame) -> DataFrame:
    """Return the ``band`` where each source reaches its target, and the size needed from it."""
    window = Window.partitionBy("source").orderBy("band")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    band_stats = banded_df.groupBy("source", "band").agg(
        F.sum("size").alias("band_size"),
        count("*").alias("n_docs"),
        F.max("key").alias("top"),
    )
    return (
        band_stats.join(remainders.select("source", "missing", "key_before"), "source")
        .withColumn(
            "missing",
            col("missing") - zeroifnull(F.sum("band_size").over(preceding_window)),
        )
        .withColumn(
            "key_before", coalesce(F.max("top").over(preceding_window), "key_before")
        )
        .filter("missing > 0 AND missing <= band_size")
    )
