"""Spatial joins and distance-based comparisons. A grid index limits candidate pairs to nearby locations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from streetgauge.functions.geo import (
    is_mappable,
    latitude_reach,
    longitude_reach,
    metres_between,
    point,
)
from streetgauge.functions.values import is_finite, evaluate_once
from streetgauge.operators.joins import (
    TILE_PART_COLUMNS,
    TILE_ROWS,
    broadcast_if_small,
    find_skewed_keys,
    striped_join,
    tiled_join,
)
from streetgauge.operators.means import bucket_means, with_bucket
from streetgauge.schemas import PLACE
from streetgauge.session import checkpoint

_MEASURE_BUCKET_KEY = ["measure", "bucket_time"]
_MIN_SEARCH_RADIUS = 0.1


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and add them as a numeric ``point`` column."""
    latitude, longitude = (col(name) for name in PLACE)
    # As a plain filter, the regex checks would be pushed down below any join or aggregate and run on every row.
    position = evaluate_once(
        when(is_mappable(latitude, longitude), point(latitude, longitude))
    )
    return df.withColumn("point", position).where(col("point").isNotNull())


def filter_by_mobility(
    readings: DataFrame, sensor_types: DataFrame, *, mobile: bool
) -> DataFrame:
    """Keep readings from either mobile or fixed sensors. Unknown sensor types are always dropped."""
    tags = sensor_types.where(col("mobile") == mobile).select(col("tag").alias("tags"))
    return readings.join(tags, "tags", "left_semi")


def radius_join(
    queries: DataFrame, sites: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Join each query ``point`` to every ``site`` with the same keys within ``radius``, adding ``metres``."""
    return _filter_by_distance(
        tiled_join(*_assign_grid_cells(queries, sites, keys, radius), ["cell", *keys]),
        radius,
    )


def nearest_neighbor_join(
    queries: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    radius: float,
    crowd: int = TILE_ROWS,
) -> DataFrame:
    """For each distinct key and ``point``, return the attributes of the nearest ``site`` within ``radius``.

    Ties are broken by those attributes, ascending. If a cell has more than ``crowd ** 2`` candidate pairs,
    a quarter of the radius is searched first, since a match found there is also the nearest overall.
    """
    query_key = [*keys, "point"]
    join_key = ["cell", *keys]
    attribute_cols = [name for name in sites.columns if name not in (*keys, "site")]

    def select_nearest(pairs: DataFrame) -> DataFrame:
        return (
            pairs.groupBy(*query_key)
            .agg(F.min(struct("metres", *attribute_cols)).alias("best"))
            .select(*query_key, "best.*")
        )

    query_cells, site_cells = _assign_grid_cells(queries, sites, keys, radius)
    if find_skewed_keys(query_cells, site_cells, ["cell"], crowd).isEmpty():
        return select_nearest(
            _filter_by_distance(query_cells.join(site_cells, join_key), radius)
        )
    if radius <= _MIN_SEARCH_RADIUS:
        return select_nearest(radius_join(queries, sites, keys, radius))
    near_matches = checkpoint(
        nearest_neighbor_join(queries, sites, keys, radius / 4, crowd)
    )
    return near_matches.unionByName(
        select_nearest(
            radius_join(
                queries.join(near_matches, query_key, "left_anti"), sites, keys, radius
            )
        )
    )


def compare_mobile_to_fixed(
    readings: DataFrame, sensor_types: DataFrame, radius: float = 500.0
) -> DataFrame:
    """Join each mobile reading to the nearest fixed location's mean for the same measure and time bucket."""
    fixed_means = checkpoint(
        filter_valid_locations(
            bucket_means(filter_by_mobility(readings, sensor_types, mobile=False))
        ).select(
            *_MEASURE_BUCKET_KEY,
            col("point").alias("site"),
            *(col(name).alias(f"fixed_{name}") for name in (*PLACE, "value")),
        )
    )
    # Filter early: most vehicle measures, such as speed, are not reported by any fixed sensor.
    comparable = readings.join(
        broadcast_if_small(fixed_means.select("measure").distinct()),
        "measure",
        "left_semi",
    )
    mobile_readings = with_bucket(
        filter_valid_locations(
            filter_by_mobility(comparable, sensor_types, mobile=True)
        )
    )
    # Deduplicate query points so that a parked vehicle needs one lookup rather than one per reading.
    matches = nearest_neighbor_join(
        checkpoint(mobile_readings.select(*_MEASURE_BUCKET_KEY, "point").distinct()),
        fixed_means,
        _MEASURE_BUCKET_KEY,
        radius,
    )
    return mobile_readings.join(matches, [*_MEASURE_BUCKET_KEY, "point"]).select(
        "reading_id",
        "measure",
        "value",
        "fixed_latitude",
        "fixed_longitude",
        "fixed_value",
        "metres",
    )


def compare_with_neighbors(
    means: DataFrame,
    radius: float = 500.0,
    min_neighbors: int = 3,
    crowd: int = TILE_ROWS,
) -> DataFrame:
    """Per measure and location, compare its mean with the mean of its neighbours' medians in the same buckets.

    Each median is computed in the task that joined its neighbours, for at most about ``crowd`` locations of a cell.
    """
    valid_means = filter_valid_locations(means.where(is_finite(col("value"))))
    sites = valid_means.select(
        *_MEASURE_BUCKET_KEY, *PLACE, col("point").alias("site"), "value"
    )
    neighbors = valid_means.select(
        *_MEASURE_BUCKET_KEY,
        *(col(name).alias(f"other_{name}") for name in (*PLACE, "value")),
        "point",
    )
    neighbor_medians = (
        _filter_by_distance(
            striped_join(
                *_assign_grid_cells(neighbors, sites, _MEASURE_BUCKET_KEY, radius),
                ["cell", *_MEASURE_BUCKET_KEY],
                crowd,
            ),
            radius,
        )
        .where(
            (col("latitude") != col("other_latitude"))
            | (col("longitude") != col("other_longitude"))
        )
        .groupBy("cell", *_MEASURE_BUCKET_KEY, *TILE_PART_COLUMNS, *PLACE, "value")
        .agg(
            F.count("*").alias("neighbors"),
            sort_array(collect_list("other_value")).alias("values"),
        )
        .where(col("neighbors") >= min_neighbors)
        # Over millions of small groups this is faster than the built-in median.
        .withColumn(
            "median",
            expr("(values[(neighbors - 1) div 2] + values[neighbors div 2]) / 2"),
        )
    )
    return neighbor_medians.groupBy("measure", *PLACE).agg(
        F.count("*").alias("buckets"),
        avg("value").alias("own_mean"),
        avg("median").alias("neighbor_mean"),
    )


def _filter_by_distance(candidates: DataFrame, radius: float) -> DataFrame:
    """Keep pairs within ``radius`` and add ``metres``. A bounding-box prefilter avoids most of the trigonometry."""
    query_point = col("point")
    site_point = col("site")
    lat_delta, lon_delta = (
        F.abs(query_point[axis] - site_point[axis]) for axis in ("lat", "lon")
    )
    in_bbox = candidates.where(
        (lat_delta <= latitude_reach(radius))
        & (least(lon_delta, 360 - lon_delta) <= col("sideways"))
    )
    with_distance = in_bbox.drop("sideways").withColumn(
        "metres", evaluate_once(metres_between(query_point, site_point))
    )
    return with_distance.where(col("metres") <= radius)


def _assign_grid_cells(
    queries: DataFrame, sites: DataFrame, keys: Sequence[str], radius: float
) -> tuple[DataFrame, DataFrame]:
    """Assign each site to its grid ``cell``, and replicate each query to the 2x2 cells its radius can overlap.

    Cells are at least twice the radius in height and width, so grid rows have fewer cells towards the poles.
    """
    cell_height = 2 * latitude_reach(radius)
    grid_row = col("row")
    num_columns = col("columns")
    max_lon_delta = longitude_reach(radius, (F.abs(grid_row + 0.5) + 1) * cell_height)

    def with_cells(df: DataFrame, position: Column, span: int) -> DataFrame:
        def explode_indices(index: Column, count: Column) -> Column:
            first_index = floor(index - (span - 1) / 2)
            return explode(sequence(first_index, first_index + count - 1))

        return (
            df.withColumn(
                "row", explode_indices(position["lat"] / cell_height, lit(span))
            )
            .withColumn("sideways", max_lon_delta)
            .withColumn("columns", greatest(floor(180 / col("sideways")), lit(1)))
            .withColumn(
                "column",
                explode_indices(
                    position["lon"] / 360 * num_columns, least(num_columns, lit(span))
                ),
            )
            .withColumn("cell", xxhash64(*keys, grid_row, pmod("column", num_columns)))
            .drop("row", "columns", "column")
        )

    return with_cells(queries, col("point"), 2).drop("sideways"), with_cells(
        sites, col("site"), 1
    )
