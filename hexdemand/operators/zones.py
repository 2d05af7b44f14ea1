"""Demand zones: connected components of adjacent busy cells on the flat grid."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    inline,
    pmod,
    shiftright,
    struct,
)

from hexdemand.functions import clock
from hexdemand.grids.flat import parse_axial_coordinates
from hexdemand.operators.trips import start_slot
from hexdemand.sources.scratch import stage

# Offsets to three of a cell's six neighbours, so each undirected edge is generated once.
_NEIGHBOURS = ((1, 0), (0, 1), (1, -1))
_COORDINATE_RANGE = 1 << 31


def demand_zones(trips: DataFrame) -> DataFrame:
    """Return one row per month and busy cell, with its zone and the zone's totals.

    A cell is busy if its trip count is at least that month's mean across cells with trips.
    """
    month = clock.month_of(start_slot()).alias("start_month")
    counts = stage(
        trips.groupBy(month, "h3_cell").agg(count("*").alias("n_trips")), "cells"
    )
    # Counts are integers, so ceil(mean) is equivalent. One row per month is safe to broadcast.
    thresholds = counts.groupBy("start_month").agg(
        expr("(sum(n_trips) + count(*) - 1) div count(*)").alias("busy_from")
    )
    busy_cells = counts.join(broadcast(thresholds), "start_month").filter(
        "n_trips >= busy_from"
    )
    labelled_cells = stage(
        label_zones(busy_cells.drop("busy_from"), "start_month"), "zones"
    )
    zone_totals = labelled_cells.groupBy("start_month", "zone_cell").agg(
        count("*").alias("zone_cells"), F.sum("n_trips").alias("zone_trips")
    )
    # Materialize both sides so Spark can apply skew join optimization to very large zones.
    return labelled_cells.join(
        stage(zone_totals, "zone-totals"), ["start_month", "zone_cell"]
    ).select(
        "start_month", "h3_cell", "n_trips", "zone_cell", "zone_cells", "zone_trips"
    )


def label_zones(cells: DataFrame, layer_col: str, tile_side: int = 33) -> DataFrame:
    """Add ``zone_cell``, the minimum cell by (q, r) of each connected component per `layer_col`.

    Components are first merged within tiles of `tile_side` by `tile_side` cells. Each further pass
    scales the tile width by `tile_side` to resolve the remaining cross-tile edges. A task processes
    one tile's edges at a time regardless of zone size, and the number of passes is logarithmic in
    the map's width regardless of path length.
    """
    if tile_side < 3 or tile_side % 2 == 0:
        raise ValueError(
            "tiles nest around the origin only if tile_side is odd and at least 3"
        )
    q, r = parse_axial_coordinates(col("h3_cell"))
    labelled_cells = cells.withColumns(
        {"layer": col(layer_col).cast("string"), "zone": _encode_coordinates(q, r)}
    )
    edges = _build_edges(labelled_cells.select("layer", q.alias("q"), r.alias("r")))

    current_side = tile_side
    while True:
        tile_key = _tile_key("q", "r", current_side)
        is_same_tile = tile_key == _tile_key("other_q", "other_r", current_side)
        zone_mapping = stage(
            _merge_zones_within_tiles(edges.filter(is_same_tile), tile_key),
            "zone-merges",
        )
        labelled_cells = _relabel_zones(labelled_cells, "zone", zone_mapping)
        edges = edges.filter(~is_same_tile)
        if edges.isEmpty():
            break
        edges = stage(
            _relabel_zones(
                _relabel_zones(edges, "zone", zone_mapping), "other_zone", zone_mapping
            ),
            "zone-links",
        )
        current_side *= tile_side
    return labelled_cells.select(
        *cells.columns, _decode_cell_id(col("zone")).alias("zone_cell")
    )


def _build_edges(vertices: DataFrame) -> DataFrame:
    q, r = col("q"), col("r")
    neighbours = [
        struct((q + dq).alias("other_q"), (r + dr).alias("other_r"))
        for dq, dr in _NEIGHBOURS
    ]
    dst_vertices = vertices.toDF("layer", "other_q", "other_r")
    return (
        vertices.select("*", inline(array(*neighbours)))
        .join(dst_vertices, dst_vertices.columns, "left_semi")
        .withColumn("zone", _encode_coordinates(q, r))
        .withColumn("other_zone", _encode_coordinates(col("other_q"), col("other_r")))
    )


def _merge_zones_within_tiles(edges: DataFrame, tile_key: Column) -> DataFrame:
    """Run union-find per tile, mapping each non-root zone to the smallest id in its component."""

    def union_find(tile_edges: pa.Table) -> pa.Table:
        parent: dict[int, int] = {}

        def find_root(zone: int) -> int:
            while (parent_zone := parent.get(zone, zone)) != zone:
                parent[zone] = parent.get(parent_zone, parent_zone)
                zone = parent[zone]
            return zone

        for src, dst in zip(
            tile_edges["zone"].to_pylist(), tile_edges["other_zone"].to_pylist()
        ):
            min_root, max_root = sorted((find_root(src), find_root(dst)))
            if min_root != max_root:
                parent[max_root] = min_root
        merged_zones = list(parent)
        return pa.table(
            {
                "layer": pa.repeat(tile_edges["layer"][0], len(merged_zones)),
                "old": pa.array(merged_zones, pa.int64()),
                "new": pa.array([find_root(zone) for zone in merged_zones], pa.int64()),
            }
        )

    return (
        edges.select("layer", tile_key.alias("tile"), "zone", "other_zone")
        .groupBy("layer", "tile")
        .applyInArrow(union_find, "layer string, old bigint, new bigint")
    )


def _relabel_zones(df: DataFrame, zone_col: str, zone_mapping: DataFrame) -> DataFrame:
    joined = df.join(
        zone_mapping.withColumnRenamed("old", zone_col), ["layer", zone_col], "left"
    )
    return joined.withColumn(zone_col, coalesce("new", zone_col)).drop("new")


def _tile_key(q_col: str, r_col: str, tile_side: int) -> Column:
    return _encode_coordinates(
        *[floor(col(axis) / tile_side + 0.5) for axis in (q_col, r_col)]
    )


def _encode_coordinates(q: Column, r: Column) -> Column:
    """Encode (q, r) as a single integer that preserves their sort order."""
    return q * _COORDINATE_RANGE + r + _COORDINATE_RANGE // 2


def _decode_cell_id(encoded: Column) -> Column:
    q = shiftright(encoded, _COORDINATE_RANGE.bit_length() - 1)
    return concat_ws("_", q, pmod(encoded, _COORDINATE_RANGE) - _COORDINATE_RANGE // 2)
