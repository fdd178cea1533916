"""Shared SQL fragments for the DuckDB reference queries. They favour simplicity over scalability."""


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that strictly parses a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp, or returns NULL if invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = ({expr}) AND year({parsed}) > 0 THEN {parsed} END"


def field_value_sql(expr: str, kind: str) -> str:
    """Build SQL that extracts a numeric reading from a string field according to the extraction rule's ``kind``."""
    number = f"try_cast(regexp_extract({expr}, '^ *(-?[0-9.]*)', 1) AS DOUBLE)"
    return f"""CASE WHEN {kind} = 'number' AND isfinite({number}) THEN {number}
                    WHEN {kind} = 'icon' AND {expr} = 'parking' THEN 1
                    WHEN {kind} = 'icon' AND {expr} = 'parking_off' THEN 0 END"""


def bucket_means_sql(source: str) -> str:
    """Build a query that averages the readings in ``source`` by measure, time bucket and location."""
    return f"""
    SELECT measure, {BUCKET} AS bucket_time, latitude, longitude, avg(value) AS value, count(*) AS n
    FROM {source} WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""


def measure_stats_sql(source: str) -> str:
    """Build a query for the count, mean and sample standard deviation of each measure in ``source``."""
    return f"""
    SELECT measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev FROM {source} GROUP BY ALL"""


def inliers_sql(source: str, stats: str = "stored_stats") -> str:
    """Build a subquery that selects the readings that pass the outlier filter."""
    return f"""(
    SELECT r.* FROM {source} r JOIN {stats} s USING (measure)
    WHERE abs(r.value - s.mean) < 2 * s.stddev AND NOT isnan(s.stddev))"""


def upsert_sql(target: str, updates: str, key: str) -> str:
    """Build a query that returns the result of upserting ``updates`` into ``target`` on ``key``."""
    return f"SELECT * FROM {updates} UNION ALL SELECT s.* FROM {target} s ANTI JOIN {updates} USING ({key})"


def metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build SQL for the haversine distance between two points, in metres."""
    return f"""2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


BUCKET = "time_bucket(INTERVAL 15 MINUTES, ts)"
MEAN_KEY = "measure, bucket_time, latitude, longitude"
HAS_VALID_COORDINATES = r"""
    regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
    AND abs(try_cast(latitude AS DOUBLE)) <= 90 AND abs(try_cast(longitude AS DOUBLE)) <= 180
    AND try_cast(longitude AS DOUBLE) <> 0"""
COORDINATES = (
    "try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon"
)
