"""Build map outputs from stored means: points, colours, GeoJSON layers, heat maps and interpolated surfaces."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from streetgauge.functions.display import (
    feature_collection,
    unwrap_feature_collection,
    marker_color,
    point_feature,
)
from streetgauge.functions.geo import (
    grid_index,
    latitude_reach,
    longitude_reach,
    metres_between,
)
from streetgauge.functions.times import period_start
from streetgauge.functions.values import is_finite, evaluate_once
from streetgauge.operators.ordered import with_row_number
from streetgauge.operators.spatial import filter_valid_locations
from streetgauge.operators.statistics import join_stats
from streetgauge.schemas import PLACE

CELL_DEGREES = 0.002
PAGE_POINTS = 10_000

_LAYER_KEY = ["measure", "bucket_time"]


def filter_plausible_points(means: DataFrame, units: DataFrame) -> DataFrame:
    """Keep the means with a valid location and a plausible value, and add their ``point`` and ``unit``.

    A value is plausible if it is strictly between its measure's bounds. A null or NaN bound is ignored.
    """
    value = col("value")

    def bound_or_default(name: str, default: float) -> Column:
        return coalesce(nanvl(name, lit(default)), lit(default))

    joined = (
        filter_valid_locations(means)
        .where(is_finite(value))
        .join(units, "measure", "left")
    )
    return joined.where(
        (value > bound_or_default("low", -math.inf))
        & (value < bound_or_default("high", math.inf))
    ).drop("low", "high")


def with_color(means: DataFrame, stats: DataFrame) -> DataFrame:
    """Keep the finite means and add their marker ``color``."""
    joined = join_stats(means.where(is_finite(col("value"))), stats, "left")
    return joined.select(
        *means.columns, marker_color(col("value"), col("stddev")).alias("color")
    )


def build_map_features(
    points: DataFrame, stats: DataFrame, page_points: int = PAGE_POINTS
) -> DataFrame:
    """Add each point's ``position`` in its layer (ordered by location), its ``page`` and its GeoJSON ``feature``.

    Positions and pages are 1-based. Sorting and rendering are spread across tasks even for a skewed layer,
    such as one holding a third of all points.
    """
    return _with_geojson_feature(_with_page_number(points, page_points), stats)


def build_layer_pages(
    points: DataFrame, stats: DataFrame, page_points: int = PAGE_POINTS
) -> DataFrame:
    """Paginate each (measure, bucket) layer into FeatureCollections of ``page_points`` points.

    The last ``page`` of a layer may be smaller.
    """
    features = _with_geojson_feature(
        _with_page_number(points, page_points).repartition(*_LAYER_KEY, "page"), stats
    )
    sorted_features = sort_array(collect_list(struct("position", "feature")))
    return features.groupBy(*_LAYER_KEY, "page").agg(
        count("*").alias("points"),
        feature_collection(sorted_features["feature"]).alias("geojson"),
    )


def merge_layer_pages(pages: DataFrame) -> DataFrame:
    """Merge each layer's rendered pages into one FeatureCollection, for consumers that need a single document."""
    sorted_pages = sort_array(
        collect_list(
            struct("page", unwrap_feature_collection(col("geojson")).alias("features"))
        )
    )
    return pages.groupBy(*_LAYER_KEY).agg(
        F.sum("points").alias("points"),
        feature_collection(sorted_pages["features"]).alias("geojson"),
    )


def build_heat_map(points: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Compute the count, mean and maximum per measure, hour and grid cell. Cells include their lower bounds."""
    hour = period_start(col("bucket_time"), 3600)
    cell_row, cell_col = (grid_index(col(name), cell_degrees) for name in PLACE)
    return points.groupBy(
        "measure",
        hour.alias("hour_start"),
        cell_row.alias("cell_row"),
        cell_col.alias("cell_col"),
    ).agg(
        count("*").alias("points"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def interpolate_surface(
    points: DataFrame, radius: float = 300.0, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Interpolate each grid node within ``radius`` metres of a point by inverse distance weighting (power 2).

    Each point is exploded to the nodes in range, so no join is needed and hotspots are partially aggregated
    before the shuffle.
    """
    lat = col("point")["lat"]
    lon = col("point")["lon"]
    node_row = col("node_row")
    num_cols = round(360 / cell_degrees)
    max_row = math.ceil(90 / cell_degrees) - 1

    def explode_node_indices(center: Column, radius_degrees: Column | float) -> Column:
        first = ceil((center - radius_degrees) / cell_degrees)
        last = least(
            floor((center + radius_degrees) / cell_degrees), first + num_cols - 1
        )
        return explode(when(first <= last, sequence(first, last)))

    # Meridians converge, so the same radius spans more grid columns near a pole, and eventually all of them.
    lon_radius = longitude_reach(radius, F.abs(lat) + latitude_reach(radius))
    node = struct(
        (node_row * cell_degrees).alias("lat"),
        (col("node_col") * cell_degrees).alias("lon"),
    )
    weight = 1 / F.pow(greatest("metres", lit(1.0)), 2)
    weighted_mean = F.sum(weight * col("value")) / F.sum(weight)
    return (
        points.withColumn("sideways", lon_radius)
        .withColumn("node_row", explode_node_indices(lat, latitude_reach(radius)))
        .where(F.abs(node_row) <= max_row)
        .withColumn("unwrapped", explode_node_indices(lon, col("sideways")))
        .withColumn(
            "node_col",
            pmod(col("unwrapped") + num_cols // 2, lit(num_cols)) - num_cols // 2,
        )
        .withColumn("metres", evaluate_once(metres_between(col("point"), node)))
        .where(col("metres") <= radius)
        .groupBy(
            "measure",
            "bucket_time",
            *(col(name).cast("int").alias(name) for name in ("node_row", "node_col")),
        )
        .agg(
            count("*").alias("points"),
            least(greatest(weighted_mean, F.min("value")), F.max("value")).alias(
                "value"
            ),
        )
    )


def _with_page_number(points: DataFrame, page_points: int) -> DataFrame:
    if page_points < 1:
        raise ValueError("a page holds at least one point")
    numbered = with_row_number(
        points.select(*_LAYER_KEY, *PLACE, "point", "value", "unit"),
        _LAYER_KEY,
        PLACE,
        "position",
    )
    return numbered.withColumn("page", ceil(col("position") / page_points).cast("int"))


def _with_geojson_feature(points: DataFrame, stats: DataFrame) -> DataFrame:
    feature = point_feature(
        *(col(name) for name in ("point", "measure", "value", "unit", "color"))
    )
    return with_color(points, stats).withColumn("feature", feature)
