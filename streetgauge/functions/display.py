"""Marker colors and GeoJSON expressions for displaying means on a map."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    floor,
    format_string,
    greatest,
    isnan,
    least,
    left,
    length,
    lit,
    split,
    struct,
    substr,
    to_json,
    try_divide,
    upper,
    when,
)

_OPENING = '{"type":"FeatureCollection","features":['
_CLOSING = "]}"


def marker_color(value: Column, stddev: Column) -> Column:
    """Map a value to a ``#rrggbb`` gradient: blue at 0, green at one standard deviation and red at two.

    Returns null unless ``stddev`` is a positive number.
    """
    ratio = least(greatest(try_divide(value, stddev), lit(0.0)), lit(2.0))
    blue = floor(greatest(255 * (1 - ratio), lit(0.0)))
    red = floor(greatest(255 * (ratio - 1), lit(0.0)))
    hex_lookup = split(lit(" ".join(f"{byte:02x}" for byte in range(256))), " ")
    color = concat(
        lit("#"), *(hex_lookup[channel] for channel in (red, 255 - blue - red, blue))
    )
    return when((stddev > 0) & ~isnan(stddev), color)


def point_feature(
    position: Column, measure: Column, value: Column, unit: Column, color: Column
) -> Column:
    """Serialize a GeoJSON Point Feature with simplestyle properties."""
    geometry = struct(
        lit("Point").alias("type"),
        array(position["lon"], position["lat"]).alias("coordinates"),
    )
    properties = struct(
        concat(upper(left(measure, lit(1))), substr(measure, lit(2))).alias("title"),
        concat_ws("", format_string("%.1f", value), unit).alias("description"),
        lit("small").alias("marker-size"),
        color.alias("marker-color"),
    )
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        properties.alias("properties"),
    )
    return to_json(feature, {"ignoreNullFields": "false"})


def feature_collection(features: Column) -> Column:
    """Combine an array of serialized Features into a FeatureCollection string."""
    return concat(lit(_OPENING), array_join(features, ","), lit(_CLOSING))


def unwrap_feature_collection(collection: Column) -> Column:
    """Extract the comma-separated Features from a string built by :func:`feature_collection`."""
    return substr(
        collection,
        lit(len(_OPENING) + 1),
        length(collection) - len(_OPENING + _CLOSING),
    )
