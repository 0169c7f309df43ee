"""Find the nearest site to each point on the globe by branch and bound over a hierarchical grid.

Positions are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no
special handling. Every point starts in the root cell, which contains all sites. At each level it
descends into the child cells that could contain a site as close as the nearest found so far.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.storage.scratch import (
    materialize,
    materialize_with_metrics,
    read_scratch_tables,
)

# The Earth's mean radius and the tolerance for treating two distances as tied, in metres.
RADIUS, TIE = 6_371_008.8, 0.001
# Each level halves the cell width HALVINGS times. After the last level, where cells are
# millimetres wide, every site gets its own cell.
HALVINGS, LEVELS = 4, 8

_AXES = ("x", "y", "z")


def find_nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest ``site`` and its ``distance`` for each distinct point (``lon``, ``lat``).

    ``sites`` has the columns ``site`` (unique), ``lon`` and ``lat``. Ties go to the lowest ``site``.
    """
    locations = sites.groupBy("lon", "lat").agg(F.min("site").alias("site"))
    locations = materialize(locations.withColumns(_to_cartesian()))
    initial_cols = {"parent": _grid_cell(0), "bound": F.lit(2 * RADIUS)}
    frontier = (
        points.select("lon", "lat")
        .distinct()
        .withColumns(_to_cartesian() | initial_cols)
    )

    level_results = []
    for level in range(1, LEVELS + 2):
        candidate_cells, metrics = materialize_with_metrics(
            _refine_candidate_cells(frontier, _aggregate_grid_cells(locations, level)),
            crowded=F.count_if(F.col("sites") > 1),
        )
        level_results.append(candidate_cells)
        if not metrics["crowded"]:
            break
        frontier = candidate_cells.where(F.col("sites") > 1).withColumn(
            "parent", F.col("cell")
        )[frontier.columns]

    distance = great_circle_distance(
        F.col("lon"), F.col("lat"), F.col("first.lon"), F.col("first.lat")
    )
    candidate_sites = read_scratch_tables(level_results).where(F.col("sites") == 1)
    candidate_sites = candidate_sites.select(
        "lon", "lat", "first.site", distance.alias("distance")
    )
    min_distances = candidate_sites.groupBy("lon", "lat").agg(
        F.min("distance").alias("least")
    )
    return (
        lookup_join(candidate_sites, min_distances, ["lon", "lat"])
        .where(F.col("distance") <= F.col("least") + TIE)
        .groupBy("lon", "lat")
        .agg(
            F.min("site").alias("site"), F.min_by("distance", "site").alias("distance")
        )
    )


def great_circle_distance(
    lon1: Column, lat1: Column, lon2: Column, lat2: Column
) -> Column:
    """Return the distance in metres, numerically stable for both nearby and antipodal points."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    hav_direct = haversine(lat2 - lat1) + cos_product * haversine(lon2 - lon1)
    hav_antipode = haversine(lat2 + lat1) + cos_product * haversine(lon2 - lon1 + 180)
    return 2 * RADIUS * F.atan2(F.sqrt(hav_direct), F.sqrt(hav_antipode))


def _to_cartesian() -> dict[str, Column]:
    lon, lat = F.radians("lon"), F.radians("lat")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return {axis: RADIUS * component for axis, component in zip(_AXES, unit_vector)}


def _grid_cell(level: int) -> Column:
    if not level:
        return F.array(F.lit(0).cast("bigint"))
    if level > LEVELS:
        return F.array("site")
    width = 2 * RADIUS / 2 ** (HALVINGS * level)
    return F.array(*(F.floor(F.col(axis) / width) for axis in _AXES))


def _aggregate_grid_cells(locations: DataFrame, level: int) -> DataFrame:
    """Return each cell at ``level`` with its ``sites`` count, bounding box and ``first`` site."""
    return locations.groupBy(
        _grid_cell(level - 1).alias("parent"), _grid_cell(level).alias("cell")
    ).agg(
        F.count("*").alias("sites"),
        F.min(F.struct("site", "lon", "lat", *_AXES)).alias("first"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )


def _refine_candidate_cells(frontier: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand the frontier to child cells, tighten each point's ``bound`` and prune by it."""

    def norm(*offsets: Column) -> Column:
        return F.sqrt(sum(offset * offset for offset in offsets))

    def axis_distance_to_box(axis: str) -> Column:
        coord = F.col(axis)
        return F.greatest(
            F.col(f"min_{axis}") - coord, coord - F.col(f"max_{axis}"), F.lit(0.0)
        )

    is_within_bound = (
        norm(*map(axis_distance_to_box, _AXES)) <= F.col("bound") + 2 * TIE
    )
    distance_to_first = norm(*(F.col(axis) - F.col("first")[axis] for axis in _AXES))
    candidates = tiled_join(frontier, cells, "parent").where(is_within_bound)
    bounds = candidates.groupBy("lon", "lat").agg(
        F.min(F.least(distance_to_first, "bound")).alias("bound")
    )
    refined = lookup_join(candidates.drop("bound"), bounds, ["lon", "lat"]).where(
        is_within_bound
    )
    return refined.select("lon", "lat", *_AXES, "bound", "cell", "sites", "first")
