"""Cluster locations into zones: the connected components of the graph linking locations within a radius."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from streetgauge.functions.geo import cartesian, cube_of, metres_between
from streetgauge.operators.graph import connected_components
from streetgauge.operators.joins import TILE_ROWS
from streetgauge.operators.spatial import filter_valid_locations, radius_join
from streetgauge.schemas import PLACE
from streetgauge.session import checkpoint

_TOLERANCE_FACTOR = 1.001


def assign_zones(df: DataFrame, radius: float = 100.0) -> DataFrame:
    """Return each distinct valid location with its zone's size and identifier (the zone's minimum location)."""
    locations = checkpoint(
        filter_valid_locations(df.select(*PLACE).distinct()).withColumn(
            "node", grid_node_id(lit(0), radius)
        )
    )
    labelled = checkpoint(
        with_component_id(locations, find_linked_nodes(locations, radius))
    )
    zones = labelled.groupBy("component").agg(
        *(F.min(struct(*PLACE))[name].alias(f"zone_{name}") for name in PLACE),
        count("*").alias("zone_places"),
    )
    with_zones = labelled.join(checkpoint(zones), "component")
    return with_zones.select(*PLACE, "zone_latitude", "zone_longitude", "zone_places")


def grid_node_id(group: Column, radius: float) -> Column:
    """Return the node ID for ``point``: its group and a grid cube whose points are all within ``radius`` of each other.

    Edges connect cubes rather than points, so a dense cluster is one node and its pairs are never enumerated.
    """
    return struct(
        group.alias("group"),
        cube_of(col("point"), radius / math.sqrt(3) / _TOLERANCE_FACTOR).alias("cube"),
    )


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = df.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def find_linked_nodes(locations: DataFrame, radius: float) -> DataFrame:
    """Return the ``(node, other)`` edges between nodes of a group that have points at most ``radius`` apart.

    ``locations`` must have ``node`` and ``point`` columns, and is scanned three times.
    """
    locations = locations.select("node", "point")
    coordinates = cartesian(col("point"))
    cubes = checkpoint(
        locations.groupBy("node").agg(
            count("*").alias("places"),
            F.min("point").alias("point"),
            struct(
                array(*map(F.min, coordinates)).alias("low"),
                array(*map(F.max, coordinates)).alias("high"),
            ).alias("box"),
        )
    )
    queries = cubes.select("*", "node.group")
    sites = cubes.selectExpr(
        "node.group", "node AS other", "box AS other_box", "point AS site"
    )
    # Every point is within one radius of its cube's minimum point, so linked cubes' minimums are within three radii.
    candidate_pairs = checkpoint(
        radius_join(queries, sites, ["group"], 3 * radius)
        .where(
            (col("node") < col("other"))
            & _boxes_within_radius(col("box"), col("other_box"), radius)
        )
        .drop("cell", "group", "point", "site")
    )
    is_confirmed = col("metres") <= radius

    # For the remaining pairs, check only points near the other cube's bounding box. The semi join stops at the first match.
    unconfirmed_pairs = candidate_pairs.where(~is_confirmed).withColumn(
        "shares", ceil(col("places") / TILE_ROWS)
    )
    point_xyz = array(*cartesian(col("point")))
    point_box = struct(point_xyz.alias("low"), point_xyz.alias("high"))
    left_points = (
        locations.join(unconfirmed_pairs, "node")
        .where(_boxes_within_radius(point_box, col("other_box"), radius))
        .select(
            "node",
            "other",
            pmod(xxhash64("point"), col("shares")).alias("share"),
            "point",
        )
    )
    right_points = (
        locations.withColumnRenamed("node", "other")
        .join(unconfirmed_pairs, "other")
        .where(_boxes_within_radius(point_box, col("box"), radius))
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .select(
            struct("node", "other", "share").alias("meeting"),
            col("point").alias("site"),
        )
    )
    salted_keys_match = struct("node", "other", "share") == col("meeting")
    is_within_radius = metres_between(col("point"), col("site")) <= radius
    matched_points = left_points.join(
        right_points, salted_keys_match & is_within_radius, "left_semi"
    )
    return (
        candidate_pairs.where(is_confirmed)
        .select("node", "other")
        .union(matched_points.select("node", "other"))
    )


def _boxes_within_radius(box: Column, other_box: Column, radius: float) -> Column:
    """Return whether two bounding boxes are close enough to contain points within ``radius`` of each other."""
    gaps = [
        greatest(
            box["low"][axis] - other_box["high"][axis],
            other_box["low"][axis] - box["high"][axis],
            lit(0.0),
        )
        for axis in range(3)
    ]
    return sum(gap * gap for gap in gaps) <= (radius * _TOLERANCE_FACTOR) ** 2
