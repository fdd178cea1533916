"""DuckDB SQL equivalents of the queries in :mod:`streetgauge.queries.maps`."""

from streetgauge.queries.common_sql import (
    BUCKET,
    COORDINATES,
    HAS_VALID_COORDINATES,
    MEAN_KEY,
    bucket_means_sql,
    metres,
    upsert_sql,
)

FIXED_READINGS = f"(SELECT * FROM readings WHERE tags IN (SELECT tag FROM sensor_types WHERE NOT mobile) AND {HAS_VALID_COORDINATES})"
MOBILE_READINGS = f"(SELECT * FROM readings WHERE tags IN (SELECT tag FROM sensor_types WHERE mobile) AND {HAS_VALID_COORDINATES})"

MEASURE_MAP = """
SELECT latitude, longitude, value, row_number() OVER (ORDER BY latitude, longitude) AS position
FROM stored_means WHERE measure = 'temperature' AND bucket_time = TIMESTAMP '2014-07-18 08:45:00'"""

PLACE_SERIES = """
SELECT bucket_time, value, row_number() OVER (ORDER BY bucket_time) AS position
FROM stored_means
WHERE measure = 'temperature' AND latitude = '41.23' AND longitude = '-5.555'
  AND bucket_time >= TIMESTAMP '2014-07-15' AND bucket_time < TIMESTAMP '2014-07-19'"""

_IS_PLAUSIBLE = f"""{HAS_VALID_COORDINATES} AND isfinite(value)
  AND (low IS NULL OR isnan(low) OR value > low) AND (high IS NULL OR isnan(high) OR value < high)"""

PLAUSIBLE_POINTS = f"""
SELECT {MEAN_KEY}, {COORDINATES}, value
FROM stored_means LEFT JOIN measure_units USING (measure)
WHERE {_IS_PLAUSIBLE}"""

COLORED_POINTS = f"""
WITH ratios AS (
    SELECT *, least(greatest(value / stddev, 0), 2) AS r
    FROM stored_means LEFT JOIN stored_stats USING (measure) WHERE isfinite(value)),
channels AS (
    SELECT *, floor(greatest(0, 255 * (1 - r)))::INT AS blue, floor(greatest(0, 255 * (r - 1)))::INT AS red
    FROM ratios)
SELECT {MEAN_KEY}, value,
       CASE WHEN stddev > 0 AND NOT isnan(stddev) THEN printf('#%02x%02x%02x', red, 255 - blue - red, blue)
       END AS color
FROM channels"""

GRID_HEAT_MAP = f"""
SELECT measure, date_trunc('hour', bucket_time) AS hour_start,
       floor(try_cast(latitude AS DECIMAL(30, 25)) * 500)::INT AS cell_row,
       floor(try_cast(longitude AS DECIMAL(30, 25)) * 500)::INT AS cell_col,
       count(*) AS points, avg(value) AS mean_value, max(value) AS max_value
FROM ({PLAUSIBLE_POINTS}) GROUP BY ALL"""

# Ten grid columns on each side cover the 300 m search radius at latitudes up to 80 degrees.
INTERPOLATED_MAP = f"""
WITH by_row AS (
    SELECT *, (round(lat * 500) + unnest(range(-3, 4)))::INT AS node_row
    FROM ({PLAUSIBLE_POINTS}) WHERE measure = 'temperature'),
by_node AS (SELECT *, (round(lon * 500) + unnest(range(-10, 11)))::INT AS node_col FROM by_row),
reached AS (
    SELECT *, {metres("lat", "lon", "(node_row * 0.002::DOUBLE)", "(node_col * 0.002::DOUBLE)")} AS d FROM by_node)
SELECT bucket_time, node_row, node_col, count(*) AS points,
       sum(value / pow(greatest(d, 1), 2)) / sum(1 / pow(greatest(d, 1), 2)) AS value
FROM reached WHERE d <= 300 GROUP BY ALL"""

_DISTANCE_METRES = metres("a.lat", "a.lon", "b.lat", "b.lon")

NEIGHBOR_COMPARISON = f"""
WITH points AS (SELECT *, {COORDINATES} FROM stored_means WHERE isfinite(value) AND {HAS_VALID_COORDINATES}),
compared AS (
    SELECT measure, bucket_time, a.latitude, a.longitude, a.value, median(b.value) AS median
    FROM points a JOIN points b USING (measure, bucket_time)
    WHERE (a.latitude <> b.latitude OR a.longitude <> b.longitude) AND {_DISTANCE_METRES} <= 500
    GROUP BY ALL HAVING count(*) >= 3)
SELECT measure, latitude, longitude, count(*) AS buckets, avg(value) AS own_mean, avg(median) AS neighbor_mean
FROM compared GROUP BY ALL"""

MOBILE_AGAINST_FIXED = f"""
WITH fixed AS (SELECT *, {COORDINATES} FROM ({bucket_means_sql(FIXED_READINGS)})),
moving AS (SELECT *, {BUCKET} AS bucket_time, {COORDINATES} FROM {MOBILE_READINGS})
SELECT reading_id, measure, a.value, b.latitude AS fixed_latitude, b.longitude AS fixed_longitude,
       b.value AS fixed_value, {_DISTANCE_METRES} AS metres
FROM moving a JOIN fixed b USING (measure, bucket_time) WHERE metres <= 500
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY metres, b.latitude, b.longitude) = 1"""

SENSOR_ZONES = f"""
WITH RECURSIVE places AS (SELECT DISTINCT [latitude, longitude] AS place, {COORDINATES} FROM {FIXED_READINGS}),
links AS (SELECT a.place, b.place AS other FROM places a JOIN places b ON {_DISTANCE_METRES} <= 100),
reached(place, other) AS (
    SELECT place, place FROM places
    UNION
    SELECT r.place, l.other FROM reached r JOIN links l ON l.place = r.other)
SELECT place[1] AS latitude, place[2] AS longitude,
       min(other)[1] AS zone_latitude, min(other)[2] AS zone_longitude, count(*) AS zone_places
FROM reached GROUP BY place"""

OUTLIER_EVENTS = f"""
WITH RECURSIVE outliers AS (
    SELECT *, if(value > mean, 'high', 'low') AS side, {BUCKET} AS bucket_time, {COORDINATES}
    FROM readings JOIN stored_stats USING (measure)
    WHERE {HAS_VALID_COORDINATES} AND isfinite(mean) AND isfinite(stddev) AND stddev > 0 AND abs(value - mean) >= 2 * stddev),
links AS MATERIALIZED (
    SELECT a.reading_id, b.reading_id AS other FROM outliers a JOIN outliers b USING (measure, side)
    WHERE abs(date_diff('minute', a.bucket_time, b.bucket_time)) <= 15 AND {_DISTANCE_METRES} <= 500),
reached(reading_id, origin) AS (
    SELECT reading_id, reading_id FROM links GROUP BY reading_id HAVING min(other) = reading_id
    UNION
    SELECT other, origin FROM reached JOIN links USING (reading_id))
SELECT event_id, measure, side, min(ts) AS event_start, max(ts) AS event_end, count(*) AS n,
       count(DISTINCT title) AS sensors, if(side = 'high', max(value), min(value)) AS peak
FROM outliers JOIN (SELECT reading_id, min(origin) AS event_id FROM reached GROUP BY ALL) USING (reading_id)
GROUP BY event_id, measure, side"""

# The exact serialization of a GeoJSON feature is unspecified, so this query covers everything else.
CURRENT_MAP_POINTS = f"""
WITH fresh AS ({bucket_means_sql("readings")})
SELECT latitude, longitude, value, row_number() OVER (ORDER BY latitude, longitude) AS position,
       ceil(position / 20)::INT AS page
FROM ({upsert_sql("stored_means", "fresh", MEAN_KEY)}) LEFT JOIN measure_units USING (measure)
WHERE measure = 'temperature' AND bucket_time = TIMESTAMP '2014-07-18 08:45:00' AND {_IS_PLAUSIBLE}"""
