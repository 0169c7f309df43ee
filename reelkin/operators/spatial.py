"""Spatial joins implemented as equi-joins on grid cells, followed by exact per-edge tests.

An *area* is a row with a ``shape`` key and ``parts``, an array of polygons, each an array of
rings. A polygon covers its boundary and the interior of its first ring (the shell), excluding the
interiors of its other rings (the holes).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.numbers import array_sum
from reelkin.functions.planar import (
    bounding_box,
    boxes_intersect,
    edge_bounding_box,
    path_edges,
    edges_intersect,
    cross_product,
)
from reelkin.operators.joins import tiled_join
from reelkin.storage.scratch import materialize, materialize_with_metrics

# Cells grow by this factor from one grid level to the next; the finest are about 1e-9 wide.
GRID_BASE = 4.0
FINEST_LEVEL, COARSEST_LEVEL = -15, 511
EDGES_PER_CHAIN = 16
EDGES_PER_STRIP = 8


def box_join(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each ``probe`` to every ``target`` with an intersecting ``box`` at its level or coarser.

    Each box is assigned to the finest grid whose cells are at least its size, where it touches at
    most four cells. A probe is replicated to its cells on each level at or above its own that has
    targets. To avoid duplicates, a pair is kept only in the cell containing the lower-left corner
    of its intersection.
    """

    def assign_grid_level(df: DataFrame, name: str) -> DataFrame:
        box = F.col("box")
        extent = F.greatest(box["max_x"] - box["min_x"], box["max_y"] - box["min_y"])
        level = F.greatest(F.ceil(F.log(GRID_BASE, extent)), F.lit(FINEST_LEVEL))
        level = F.least(level, F.lit(COARSEST_LEVEL)).cast("int").alias("level")
        return df.select(F.struct("*", level).alias(name))

    def cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / F.pow(F.lit(GRID_BASE), "level"))

    def explode_cells(df: DataFrame, box: Column) -> DataFrame:
        for axis in "xy":
            cell_range = F.sequence(
                cell_index(box[f"min_{axis}"]), cell_index(box[f"max_{axis}"])
            )
            df = df.withColumn(f"cell_{axis}", F.explode(cell_range))
        return df

    probe_box = F.col("probe.box")
    target_box = F.col("target.box")
    target_cells, metrics = materialize_with_metrics(
        explode_cells(
            assign_grid_level(targets, "target").withColumn(
                "level", F.col("target.level")
            ),
            target_box,
        ),
        levels=F.collect_set("level"),
    )
    probes_by_level = (
        assign_grid_level(probes, "probe")
        .withColumn(
            "level", F.explode(F.lit(sorted(metrics["levels"])).cast("array<int>"))
        )
        .where(F.col("level") >= F.col("probe.level"))
    )
    return (
        tiled_join(
            explode_cells(probes_by_level, probe_box),
            target_cells,
            ["level", "cell_x", "cell_y"],
        )
        .where(boxes_intersect(probe_box, target_box))
        .where(
            cell_index(F.greatest(probe_box["min_x"], target_box["min_x"]))
            == F.col("cell_x")
        )
        .where(
            cell_index(F.greatest(probe_box["min_y"], target_box["min_y"]))
            == F.col("cell_y")
        )
        .select("probe", "target")
    )


def find_covering_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the distinct ``point`` and ``shape`` pairs where the area covers the point's ``x, y``.

    Each polygon is split into horizontal strips, and ray casting tests only the edges in the
    point's strip. A polygon with thousands of vertices thus costs no more per point than a small one.
    """

    def strip_index(y: Column) -> Column:
        height = F.col("box.max_y") - F.col("box.min_y")
        return F.floor(
            F.coalesce(F.try_divide(y - F.col("box.min_y"), height), F.lit(0))
            * num_strips
        )

    num_strips = F.col("strips")
    edge = F.col("edge")
    x = F.col("x")
    y = F.col("y")
    min_y = edge_bounding_box(edge)["min_y"]
    max_y = edge_bounding_box(edge)["max_y"]

    polygons = _polygons_with_strip_counts(areas)
    point_boxes = points.withColumn("box", bounding_box(F.array(F.array("x", "y"))))
    candidates = (
        box_join(point_boxes, polygons.drop("rings"))
        .select("probe.point", "probe.x", "probe.y", "target.*")
        .select("point", "x", "y", "shape", "part", strip_index(y).alias("strip"))
    )
    strip_edges = (
        polygons.select("*", F.posexplode("rings").alias("ring", "path"))
        .select(
            "shape",
            "part",
            "ring",
            "box",
            "strips",
            F.explode(path_edges(F.col("path"))),
        )
        .withColumnRenamed("col", "edge")
        .withColumn(
            "strip", F.explode(F.sequence(strip_index(min_y), strip_index(max_y)))
        )
        .drop("box", "strips")
    )

    orientation = cross_product(edge, x, y)
    on_edge = (orientation == 0) & x.between(
        edge_bounding_box(edge)["min_x"], edge_bounding_box(edge)["max_x"]
    )
    is_upward = edge["y2"] > edge["y1"]
    crosses_ray = (y < max_y) & ((orientation > 0) == is_upward)
    is_shell = F.col("ring") == 0
    is_inside = F.col("crossings") % 2 == 1
    is_covered = F.bool_or("on_edge") | (
        F.bool_or(is_shell & is_inside) & ~F.bool_or(~is_shell & is_inside)
    )
    group_keys = ["point", "x", "y", "shape", "part"]
    return (
        tiled_join(strip_edges, candidates, ["shape", "part", "strip"])
        .where(y.between(min_y, max_y))
        .groupBy(*group_keys, "ring")
        .agg(
            F.count_if(crosses_ray).alias("crossings"),
            F.bool_or(on_edge).alias("on_edge"),
        )
        .groupBy(*group_keys)
        .agg(is_covered.alias("covered"))
        .where("covered")
        .select("point", "shape")
        .distinct()
    )


def find_intersecting_areas(areas: DataFrame) -> DataFrame:
    """Return the distinct pairs of intersecting shapes with ``a <= b``, including self-pairs.

    Either their boundaries intersect, or a ring of one is fully contained in the other, in which
    case it is enough to test any one vertex of that ring.
    """
    rings = areas.select("shape", F.explode(F.flatten("parts")).alias("ring"))
    first_vertex = F.col("ring")[0]
    vertices = rings.select(
        F.col("shape").alias("point"),
        first_vertex[0].alias("x"),
        first_vertex[1].alias("y"),
    )
    contained = find_covering_areas(vertices.distinct(), areas)
    return (
        contained.union(_find_intersecting_boundaries(rings))
        .select(
            F.least("point", "shape").alias("a"),
            F.greatest("point", "shape").alias("b"),
        )
        .distinct()
    )


def _polygons_with_strip_counts(areas: DataFrame) -> DataFrame:
    """Compute each polygon's bounding box and a strip count at which few edges span several strips."""
    polygons = areas.select("shape", F.posexplode("parts").alias("part", "rings"))
    edges = F.flatten(F.transform("rings", lambda ring: path_edges(ring)))
    total_edge_height = array_sum(edges, lambda edge: F.abs(edge["y2"] - edge["y1"]))
    height = F.col("box.max_y") - F.col("box.min_y")
    num_strips = (
        F.try_divide(height, total_edge_height)
        * F.size(F.flatten("rings"))
        * 2
        / EDGES_PER_STRIP
    )
    return materialize(
        polygons.withColumn("box", bounding_box(F.flatten("rings"))).withColumn(
            "strips", F.greatest(F.floor(num_strips), F.lit(1))
        )
    )


def _find_intersecting_boundaries(rings: DataFrame) -> DataFrame:
    """Find pairs of different shapes with intersecting edges by joining short edge chains."""
    closed_ring = F.array_append("ring", F.col("ring")[0])
    starts = F.sequence(F.lit(1), F.size("closed") - 1, F.lit(EDGES_PER_CHAIN))
    paths = F.transform(
        starts, lambda start: F.slice("closed", start, EDGES_PER_CHAIN + 1)
    )
    chains = materialize(
        rings.withColumn("closed", closed_ring)
        .select("shape", F.explode(paths).alias("path"))
        .select(
            "shape",
            bounding_box(F.col("path")).alias("box"),
            path_edges(F.col("path"), closed=False).alias("edges"),
        )
    )
    probe, target = F.col("probe"), F.col("target")
    # Chains on the same level match in both directions, so keep only one of the two matches.
    dedup_condition = (probe["level"] < target["level"]) | (
        probe["shape"] < target["shape"]
    )
    return (
        box_join(chains, chains)
        .where(dedup_condition & (probe["shape"] != target["shape"]))
        .select("probe.shape", F.explode("probe.edges").alias("edge"), target)
        .where(boxes_intersect(edge_bounding_box(F.col("edge")), target["box"]))
        .select(
            "shape", "edge", target["shape"].alias("other"), F.explode("target.edges")
        )
        .where(edges_intersect(F.col("edge"), F.col("col")))
        .select("shape", "other")
    )
