"""Compute the union and overlap area of each group of shapes without pairwise comparisons.

Each group starts with one tile, its bounding box. The fraction of a tile that each shape covers is
known exactly, and these fractions bound the combined coverage. The bounds coincide unless the tile
contains the boundaries of several shapes. In that case a single task tightens them with a plane
sweep, if the tile has few enough pieces. Only dense tiles are subdivided, until the group's bounds
converge. The result is therefore guaranteed to be within the tolerance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import with_columns_no_pushdown
from reelkin.operators.slabs import sweep_coverage_bounds
from reelkin.operators.trapezoids import CORNERS, explode_trapezoids
from reelkin.storage.scratch import (
    delete_scratch_tables,
    materialize,
    materialize_with_metrics,
    read_scratch_tables,
)

# A tile is split into SPLIT columns and rows. Double precision limits the depth to LEVELS.
SPLIT, LEVELS = 4, 26
PIECES_PER_SWEEP = 4_000
# Floating-point tolerances for comparing tile fractions and areas.
SHARE_NOISE, AREA_NOISE = 1e-7, 1e-11

_MEASURES = ("covered", "overlap")
_BOUND_COLUMNS = [
    f"{bound}_{measure}" for measure in _MEASURES for bound in ("least", "most")
]
_TILE_KEYS = ["group", "column", "row"]
_HEIGHTS, _SIDES = CORNERS[:2], CORNERS[2:]


def compute_coverage(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Compute each ``group``'s ``covered`` and ``overlap`` area to within ``tolerance * covered``.

    ``shapes`` has the columns ``group``, ``shape`` (unique within the group), ``parts`` and
    ``copies``. Groups with no covered area are omitted.
    """
    pieces = _assign_initial_tiles(materialize(explode_trapezoids(shapes)))
    level_totals, results = [], []
    for level in range(LEVELS + 1):
        tiles = _refine_tile_bounds(_tile_bounds(pieces), pieces, tolerance)
        sums = [
            F.sum(F.col(name) * F.col("tile_area")).alias(name)
            for name in _BOUND_COLUMNS
        ]
        totals = tiles.groupBy("group", "is_open").agg(
            F.lit(level).alias("level"), *sums
        )
        level_totals.append(materialize(totals))
        groups, metrics = materialize_with_metrics(
            _group_bounds(read_scratch_tables(level_totals), level, tolerance),
            going_on=F.count_if("goes_on"),
        )
        results.append(groups)
        if not metrics["going_on"]:
            break
        unresolved_tiles = lookup_join(
            tiles.where("is_open"), groups.where("goes_on"), "group", "semi"
        )
        stale_tables = [pieces, tiles]
        pieces = materialize(
            _split(
                lookup_join(pieces, unresolved_tiles[_TILE_KEYS], _TILE_KEYS, "semi")
            )
        )
        delete_scratch_tables(*stale_tables)

    midpoints = [
        ((F.col(f"least_{m}") + F.col(f"most_{m}")) / 2).alias(m) for m in _MEASURES
    ]
    return (
        read_scratch_tables(results)
        .where(~F.col("goes_on"))
        .select("group", *midpoints)
    )


def _assign_initial_tiles(trapezoids: DataFrame) -> DataFrame:
    """Normalize the trapezoids to tile coordinates in [0, 1] and materialize them."""
    bounding_boxes = trapezoids.groupBy("group").agg(
        F.min(F.least(*_SIDES)).alias("x"),
        F.min("bottom").alias("y"),
        (F.max(F.greatest(*_SIDES)) - F.min(F.least(*_SIDES))).alias("width"),
        (F.max("top") - F.min("bottom")).alias("height"),
    )
    scaled_cols = {
        name: F.try_divide(F.col(name) - F.col("x"), "width") for name in _SIDES
    }
    scaled_cols |= {
        name: F.try_divide(F.col(name) - F.col("y"), "height") for name in _HEIGHTS
    }
    zero = F.lit(0).cast("bigint")
    tile_cols = {
        "column": zero,
        "row": zero,
        "tile_area": F.col("width") * F.col("height"),
    }
    normalized = lookup_join(trapezoids, bounding_boxes, "group").withColumns(
        scaled_cols | tile_cols
    )
    return materialize(_with_tile_shares(normalized.drop("x", "y", "width", "height")))


def _split(pieces: DataFrame) -> DataFrame:
    """Explode each trapezoid into the child tiles it intersects, clipped to each tile's height."""

    def explode_tile_range(low: Column, high: Column) -> Column:
        endpoints = (
            F.least(F.floor(_clamp_to_unit(coord) * SPLIT), F.lit(SPLIT - 1))
            for coord in (low, high)
        )
        return F.explode(F.sequence(*endpoints))

    bottom, top, row_offset, col_offset = map(F.col, ("bottom", "top", "up", "across"))
    clipped_y = {
        "bottom": F.greatest(bottom, row_offset / SPLIT),
        "top": F.least(top, (row_offset + 1) / SPLIT),
    }
    row_coords = {name: y * SPLIT - row_offset for name, y in clipped_y.items()}
    for side in ("left", "right"):
        x_bottom = F.col(f"{side}_bottom")
        x_top = F.col(f"{side}_top")
        for base, y in clipped_y.items():
            row_coords[f"{side}_{base}"] = x_bottom + (x_top - x_bottom) * F.try_divide(
                y - bottom, top - bottom
            )
    child_pieces = (
        pieces.withColumn("up", explode_tile_range(bottom, top))
        .withColumns(row_coords | {"row": F.col("row") * SPLIT + row_offset})
        .withColumn("across", explode_tile_range(F.least(*_SIDES), F.greatest(*_SIDES)))
        .withColumns({name: F.col(name) * SPLIT - col_offset for name in _SIDES})
        .withColumn("column", F.col("column") * SPLIT + col_offset)
        .withColumn("tile_area", F.col("tile_area") / SPLIT**2)
    )
    return _with_tile_shares(child_pieces.drop("up", "across")).hint("rebalance")


def _with_tile_shares(pieces: DataFrame) -> DataFrame:
    """Set ``share`` to the fraction of its tile each trapezoid covers, and drop empty pieces."""

    def share_left_of(side: str) -> Column:
        endpoints = (f"{side}_bottom", f"{side}_top")
        low = F.least(*endpoints)
        high = F.greatest(*endpoints)
        inside = (
            (_clamp_to_unit(high) - _clamp_to_unit(low))
            * (_clamp_to_unit(high) + _clamp_to_unit(low))
            / 2
        )
        right_of_tile = F.greatest(high - F.greatest(low, F.lit(1.0)), F.lit(0.0))
        return F.coalesce(
            F.try_divide(inside + right_of_tile, high - low), _clamp_to_unit(low)
        )

    share = (F.col("top") - F.col("bottom")) * (
        share_left_of("right") - share_left_of("left")
    )
    return with_columns_no_pushdown(pieces.drop("share"), share=share).where(
        F.col("share") > 0
    )


def _tile_bounds(pieces: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on the covered and overlapping fractions of each tile."""
    share = F.col("share")
    one = F.lit(1.0)
    is_duplicated = F.col("copies") > 1
    is_full = share >= 1 - SHARE_NOISE
    max_share = F.max(share)
    weighted_sum = F.sum(F.when(is_duplicated, 2 * share).otherwise(share))
    duplicate_overlap = F.zeroifnull(F.max(F.when(is_duplicated, share)))
    full_cover_overlap = F.when(F.count_if(is_full) > 1, max_share).when(
        F.bool_or(is_full), F.max(F.when(~is_full, share))
    )
    max_covered = F.least(F.sum(share), one)
    bounds = [
        max_share,
        max_covered,
        F.greatest(duplicate_overlap, full_cover_overlap),
        F.least(max_covered, weighted_sum - max_share, weighted_sum / 2),
    ]
    return (
        pieces.groupBy(*_TILE_KEYS, "tile_area", "shape", "copies")
        .agg(F.least(F.sum("share"), one).alias("share"), F.count("*").alias("pieces"))
        .groupBy(*_TILE_KEYS, "tile_area")
        .agg(
            F.sum("pieces").alias("pieces"),
            *(b.alias(name) for b, name in zip(bounds, _BOUND_COLUMNS)),
        )
        .withColumn(
            "is_open", _max_bound_gap() > 4 * SHARE_NOISE * F.col("least_covered")
        )
    )


def _refine_tile_bounds(
    tiles: DataFrame, pieces: DataFrame, tolerance: float
) -> DataFrame:
    """Run a plane sweep on each unresolved tile that is not too dense, and materialize all tiles."""
    should_sweep = F.col("is_open") & (F.col("pieces") <= PIECES_PER_SWEEP)
    tiles, metrics = materialize_with_metrics(tiles, swept=F.count_if(should_sweep))
    if not metrics["swept"]:
        return tiles
    keys = [*_TILE_KEYS, "tile_area"]
    # Use half of the group's error budget here and leave the rest for its dense tiles.
    max_gap = max(tolerance, SHARE_NOISE)

    def sweep_tile(tile: pa.Table) -> pa.Table:
        corners = np.column_stack([tile[name].to_numpy() for name in CORNERS])
        bounds = sweep_coverage_bounds(
            corners, np.minimum(tile["copies"].to_numpy(), 2), max_gap
        )
        return pa.table(
            [*tile.select(keys)[:1].columns, *bounds[:, None]],
            names=[*keys, *_BOUND_COLUMNS],
        )

    swept_tiles = (
        lookup_join(
            pieces.drop("shape", "share"),
            tiles.where(should_sweep)[_TILE_KEYS],
            _TILE_KEYS,
            "semi",
        )
        .groupBy(keys)
        .applyInArrow(sweep_tile, tiles.select(*keys, *_BOUND_COLUMNS).schema)
        .withColumn("is_open", F.lit(False))
    )
    refined_tiles = materialize(
        tiles.where(~should_sweep).drop("pieces").unionByName(swept_tiles)
    )
    delete_scratch_tables(tiles)
    return refined_tiles


def _group_bounds(level_totals: DataFrame, level: int, tolerance: float) -> DataFrame:
    """Sum the bounds of groups that reached ``level``; ``goes_on`` flags those to refine further."""
    max_gap = 2 * (tolerance * F.col("least_covered") + AREA_NOISE)
    return (
        level_totals.where(~F.col("is_open") | (F.col("level") == level))
        .groupBy("group")
        .agg(
            F.max("level").alias("level"),
            F.bool_or("is_open").alias("is_open"),
            *(F.sum(name).alias(name) for name in _BOUND_COLUMNS),
        )
        .where(F.col("level") == level)
        .withColumn(
            "goes_on",
            F.col("is_open") & (_max_bound_gap() > max_gap) & F.lit(level < LEVELS),
        )
    )


def _max_bound_gap() -> Column:
    return F.greatest(*(F.col(f"most_{m}") - F.col(f"least_{m}") for m in _MEASURES))


def _clamp_to_unit(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
