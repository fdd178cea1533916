"""Check grid-based spatial searches against brute-force results, including at the poles and the antimeridian."""

import json
import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from streetgauge import schemas
from streetgauge.operators import graph, maps, spatial, zones
from tests.support import (
    assert_same_rows,
    at,
    metres,
    reading,
    readings_table,
    collect_rows,
    table,
)

SENSOR_TYPES = [("air", False), ("BUS", True)]


def random_places(
    seed: int, count: int = 40, spread: float = 0.008
) -> list[tuple[str, str]]:
    """Generate random coordinates near a town, the antimeridian, the equator, a high latitude and both poles."""
    rng, places = random.Random(seed), set()
    for center_lat, center_lon, lon_scale in [
        (41.23, -5.555, 1),
        (-17, 180, 1),
        (0, 0, 1),
        (85, 20, 11),
        (90, 0, 0),
        (-90, 0, 0),
    ]:
        for _ in range(count):
            lat = center_lat + rng.uniform(-spread, spread)
            lon = (
                center_lon + rng.uniform(-spread, spread) * lon_scale
                if lon_scale
                else rng.uniform(-180, 180)
            )
            lat = math.copysign(180, lat) - lat if abs(lat) > 90 else lat
            places.add((f"{lat:.7f}", f"{(lon + 180) % 360 - 180:.7f}"))
    return sorted(places)


def make_means_df(places, measure="m"):
    return table(
        schemas.MEANS,
        [(measure, at("08:45"), *place, float(n), 1) for n, place in enumerate(places)],
    )


def make_places_df(places):
    return table("latitude string, longitude string", places)


def test_neighbors_are_all_other_places_within_radius():
    places = [*random_places(1), ("41.23", "-5.555"), ("41.230", "-5.555")]
    expected = []
    for i, place in enumerate(places):
        neighbors = [
            j
            for j, other in enumerate(places)
            if j != i and metres(place, other) <= 500
        ]
        if len(neighbors) >= 3:
            expected.append(("m", *place, 1, float(i), float(median(neighbors))))
    assert_same_rows(
        spatial.compare_with_neighbors(
            make_means_df([*places, ("", ""), ("0.0", "0.0")])
        ),
        expected,
    )


def test_mobile_reading_joins_to_nearest_fixed_sensor_mean():
    fixed = [*random_places(2, 5), ("41.230", "-5.555"), ("41.23", "-5.555")]
    mobile = [*random_places(3), ("41.23", "-5.555")]
    rows = [reading(at("08:50"), 0, place=place, tags="BUS") for place in mobile * 2]
    rows += [reading(at("08:45"), n, place=place) for n, place in enumerate(fixed)]
    rows += [
        reading(at("09:00"), 0, place=mobile[0]),
        reading(at("08:50"), 0, place=mobile[0], tags="unknown"),
    ]
    expected = []
    for reading_id, place in enumerate(mobile * 2, 1):
        distance, site = min((metres(place, site), site) for site in fixed)
        if distance <= 500:
            expected.append((reading_id, *site, float(fixed.index(site))))
    result = spatial.compare_mobile_to_fixed(
        readings_table(rows), table(schemas.SENSOR_TYPES, SENSOR_TYPES)
    )
    assert_same_rows(
        result.select("reading_id", "fixed_latitude", "fixed_longitude", "fixed_value"),
        expected,
    )


def test_nearest_neighbor_join_matches_brute_force_in_dense_areas():
    sites = random_places(4, 30)
    query_points = random_places(5, 30, spread=0.012)
    result = spatial.nearest_neighbor_join(
        spatial.filter_valid_locations(make_places_df(query_points)).select("point"),
        spatial.filter_valid_locations(make_places_df(sites)).withColumnRenamed(
            "point", "site"
        ),
        [],
        500,
        crowd=8,
    )
    nearest = {
        place: min((metres(place, site), site) for site in sites)
        for place in query_points
    }
    expected = [
        (float(place[0]), *site)
        for place, (distance, site) in nearest.items()
        if distance <= 500
    ]
    assert_same_rows(result.select("point.lat", "latitude", "longitude"), expected)


def test_zones_match_flood_fill():
    chain = [(f"{50 + 0.00085 * n:.5f}", "8") for n in range(60)]
    dense_places = [(f"41.23{n:04d}", "-5.555") for n in range(50)]
    places = [
        *random_places(6, 60, spread=0.004),
        *chain,
        *dense_places,
        ("41.23", "-5.555"),
    ]
    unvisited, expected = set(places), []
    while unvisited:
        zone = [unvisited.pop()]
        for place in zone:
            neighbors = {other for other in unvisited if metres(place, other) <= 100}
            unvisited -= neighbors
            zone += neighbors
        expected += [(*place, *min(zone), len(zone)) for place in zone]
    assert_same_rows(
        zones.assign_zones(
            make_places_df([*places, *dense_places, (None, "1"), ("41,2", "1")])
        ),
        expected,
    )


def test_connected_components_handles_long_chains(spark):
    even_odd_edges = spark.range(200_000).select(
        col("id").alias("node"), (col("id") + 2).alias("other")
    )
    components = graph.connected_components(even_odd_edges).groupBy("component")
    sizes = components.agg(F.count("*"), collect_set(col("node") % 2))
    assert sorted(collect_rows(sizes)) == [(0, 100_001, [0]), (1, 100_001, [1])]


@pytest.mark.parametrize(
    "places, rows, columns",
    [
        (
            [("41.23", "-5.556"), ("41.2311", "-5.555")],
            range(20_610, 20_620),
            range(-2_785, -2_770),
        ),
        (
            [("10", "179.9995"), ("10.001", "-180")],
            range(4_995, 5_005),
            [*range(89_995, 90_000), *range(-90_000, -89_995)],
        ),
        ([("88.0005", "20")], range(43_995, 44_005), range(9_900, 10_100)),
    ],
)
def test_interpolation_matches_brute_force_inverse_distance_weighting(
    places, rows, columns
):
    expected = []
    for row in rows:
        for column in columns:
            distances = [
                metres(place, (row * 0.002, column * 0.002)) for place in places
            ]
            weights = {
                n: 1 / max(distance, 1) ** 2
                for n, distance in enumerate(distances)
                if distance <= 300
            }
            if weights:
                mean = sum(n * weight for n, weight in weights.items()) / sum(
                    weights.values()
                )
                expected.append((row, column, len(weights), mean))
    surface = maps.interpolate_surface(
        spatial.filter_valid_locations(make_means_df(places))
    )
    assert_same_rows(surface.drop("measure", "bucket_time"), expected)


def test_point_at_pole_contributes_once_to_each_node_in_last_grid_row():
    surface = maps.interpolate_surface(
        spatial.filter_valid_locations(make_means_df([("90", "1")]))
    )
    summary = surface.groupBy("node_row").agg(
        F.min("node_col"), F.max("node_col"), F.count("*"), F.max("points")
    )
    assert collect_rows(summary) == [(44_999, -90_000, 89_999, 180_000, 1)]


def test_plausibility_bounds_are_exclusive():
    values = [-10.0, 20.0, 45.0, None, math.nan, math.inf]
    measures = ("t", "open", "unlisted")
    rows = [
        (name, at("08:45"), "1", str(n), value, 1)
        for name in measures
        for n, value in enumerate(values, 1)
    ]
    units = table(
        schemas.UNITS, [("t", " C", -10.0, 45.0), ("open", None, math.nan, None)]
    )
    plausible_values = defaultdict(set)
    for measure, value in collect_rows(
        maps.filter_plausible_points(table(schemas.MEANS, rows), units),
        "measure",
        "value",
    ):
        plausible_values[measure].add(value)
    assert plausible_values == {
        "t": {20},
        "open": {-10, 20, 45},
        "unlisted": {-10, 20, 45},
    }


def test_layer_is_geojson_sorted_by_coordinate_strings():
    measure = 'élan "PAR"'
    means = table(
        schemas.MEANS,
        [(measure, at("08:45"), lat, "-5.50", 20.26, 1) for lat in ("9", "10")],
    )
    points = maps.filter_plausible_points(
        means, table(schemas.UNITS, [(measure, " ºC", None, None)])
    )
    layers = maps.merge_layer_pages(
        maps.build_layer_pages(points, table(schemas.STATS, []))
    )
    ((count, geojson),) = collect_rows(layers, "points", "geojson")
    properties = {
        "title": 'Élan "PAR"',
        "description": "20.3 ºC",
        "marker-size": "small",
        "marker-color": None,
    }
    features = [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [-5.5, lat]},
            "properties": properties,
        }
        for lat in (10, 9)
    ]
    assert (count, json.loads(geojson)) == (
        2,
        {"type": "FeatureCollection", "features": features},
    )


def test_layer_pages_respect_size_limit_and_merge_in_order():
    places = random_places(7, 100)
    points = maps.filter_plausible_points(
        make_means_df(places), table(schemas.UNITS, [])
    )
    pages = maps.build_layer_pages(points, table(schemas.STATS, []), page_points=4)
    assert all(
        len(json.loads(text)["features"]) == count <= 4
        for count, text in collect_rows(pages, "points", "geojson")
    )
    ((count, geojson),) = collect_rows(
        maps.merge_layer_pages(pages), "points", "geojson"
    )
    coordinates = [
        feature["geometry"]["coordinates"]
        for feature in json.loads(geojson)["features"]
    ]
    assert (count, coordinates) == (
        len(places),
        [[float(lon), float(lat)] for lat, lon in places],
    )
