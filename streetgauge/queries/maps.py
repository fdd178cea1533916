"""Map queries: lookups, points, colours, layers, interpolated surfaces and spatial comparisons."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetgauge.operators import events, maps, spatial
from streetgauge.operators.means import bucket_means
from streetgauge.operators.zones import assign_zones
from streetgauge.plans import lookups
from streetgauge.plans import maps as map_jobs
from streetgauge.plans.maintenance import import_table
from streetgauge.schemas import MEAN_KEY
from streetgauge.session import new_workspace_path
from streetgauge.sources.inputs import load, get_input_path
from streetgauge.sources.store import Store


def measure_map(
    spark: SparkSession,
    data_dir: str,
    measure: str = "temperature",
    time: datetime = datetime(2014, 7, 18, 8, 45),
) -> DataFrame:
    """Write the means keyed by measure and time, and look up all locations for one 15-minute bucket."""
    store_path = new_workspace_path(spark)
    import_table(
        spark, get_input_path(data_dir, "stored_means"), store_path, "bucket_means"
    )
    return lookups.measure_map(spark, store_path, measure, time)


def place_series(
    spark: SparkSession,
    data_dir: str,
    measure: str = "temperature",
    latitude: str = "41.23",
    longitude: str = "-5.555",
    start: datetime = datetime(2014, 7, 15),
    end: datetime = datetime(2014, 7, 19),
) -> DataFrame:
    """Write the means keyed by location and time, and look up one location's time series."""
    store_path = new_workspace_path(spark)
    import_table(
        spark, get_input_path(data_dir, "stored_means"), store_path, "place_series"
    )
    return lookups.place_series(
        spark, store_path, measure, latitude, longitude, start, end
    )


def plausible_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored means that are valid for plotting, with numeric coordinates."""
    return _load_plausible_points(spark, data_dir).select(
        *MEAN_KEY, "point.lat", "point.lon", "value"
    )


def colored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite stored mean with its marker colour on a blue-green-red scale."""
    return maps.with_color(
        load(spark, data_dir, "stored_means"), load(spark, data_dir, "stored_stats")
    ).drop("n")


def export_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one coloured GeoJSON layer per measure and 15-minute bucket, and return the written layers."""
    return maps.merge_layer_pages(map_layer_pages(spark, data_dir, maps.PAGE_POINTS))


def map_layer_pages(
    spark: SparkSession, data_dir: str, page_points: int = 20
) -> DataFrame:
    """Export each layer as GeoJSON pages of at most ``page_points`` points, and return the written pages."""
    store_path = new_workspace_path(spark)
    means_path, stats_path, units_path = (
        get_input_path(data_dir, name)
        for name in ("stored_means", "stored_stats", "measure_units")
    )
    map_jobs.export_map_layers(
        spark, means_path, stats_path, units_path, store_path, page_points=page_points
    )
    return Store(spark, store_path)["map_layers"].read()


def current_map_layer(
    spark: SparkSession,
    data_dir: str,
    measure: str = "temperature",
    time: datetime = datetime(2014, 7, 18, 8, 45),
    page_points: int = 20,
) -> DataFrame:
    """Upsert the readings' means into a copy of the stored means, and build one layer directly from that table."""
    store_path = new_workspace_path(spark)
    import_table(
        spark, get_input_path(data_dir, "stored_means"), store_path, "bucket_means"
    )
    Store(spark, store_path)["bucket_means"].upsert(
        bucket_means(load(spark, data_dir, "readings"))
    )
    units_path = get_input_path(data_dir, "measure_units")
    stats_path = get_input_path(data_dir, "stored_stats")
    return lookups.current_layer(
        spark, store_path, units_path, measure, time, stats_path, page_points
    )


def grid_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the map points of fixed and mobile sensors on a regular grid, per measure and hour."""
    return maps.build_heat_map(_load_plausible_points(spark, data_dir))


def interpolated_map(
    spark: SparkSession, data_dir: str, measure: str = "temperature"
) -> DataFrame:
    """Interpolate a surface between the sensors for each 15-minute bucket."""
    points = _load_plausible_points(spark, data_dir).where(col("measure") == measure)
    return maps.interpolate_surface(points).drop("measure")


def neighbor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location with its neighbours to detect bias that the city-wide outlier filter misses."""
    return spatial.compare_with_neighbors(load(spark, data_dir, "stored_means"))


def mobile_against_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mobile reading to the nearest fixed sensor's mean for the same measure and 15-minute bucket."""
    return spatial.compare_mobile_to_fixed(
        load(spark, data_dir, "readings"), load(spark, data_dir, "sensor_types")
    )


def sensor_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fixed sensor locations into zones so that means can be queried by neighbourhood."""
    readings = load(spark, data_dir, "readings")
    sensor_types = load(spark, data_dir, "sensor_types")
    return assign_zones(
        spatial.filter_by_mobility(readings, sensor_types, mobile=False)
    )


def outlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outliers into events by location and time, to distinguish real incidents from single-sensor faults."""
    return events.detect_outlier_events(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stored_stats")
    )


def _load_plausible_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.filter_plausible_points(
        load(spark, data_dir, "stored_means"), load(spark, data_dir, "measure_units")
    )
