"""DuckDB SQL equivalents of the queries in :mod:`streetgauge.queries.sensors`."""

from streetgauge.queries.common_sql import (
    BUCKET,
    COORDINATES,
    inliers_sql,
    metres,
    measure_stats_sql,
)
from streetgauge.queries.maps_sql import FIXED_READINGS, MOBILE_READINGS

SENSOR_OUTLIER_RATES = f"""
SELECT title, measure, count(*) AS n,
       count(*) FILTER (value <= mean - 2 * stddev) AS too_low,
       count(*) FILTER (value >= mean + 2 * stddev) AS too_high, (too_low + too_high) / count(*) AS outlier_share
FROM readings JOIN ({measure_stats_sql("readings")}) USING (measure)
WHERE title IS NOT NULL AND stddev > 0 GROUP BY title, measure"""

SENSOR_OUTAGES = """
WITH pauses AS (
    SELECT title, ts AS silent_from, lead(ts) OVER (PARTITION BY title ORDER BY ts) AS silent_until
    FROM (SELECT DISTINCT title, ts FROM readings WHERE title IS NOT NULL)),
timed AS (
    SELECT *, date_diff('second', silent_from, coalesce(silent_until, (SELECT max(ts) FROM readings))) AS seconds
    FROM pauses)
SELECT * FROM timed WHERE seconds > 3600"""

STUCK_SENSORS = """
WITH flagged AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY title, measure ORDER BY ts, reading_id) AS differs
    FROM readings WHERE title IS NOT NULL),
numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY title, measure ORDER BY ts, reading_id) AS run FROM flagged)
SELECT title, measure, min(ts) AS run_start, max(ts) AS run_end, min(value) AS value, count(*) AS n
FROM numbered GROUP BY title, measure, run
HAVING count(DISTINCT ts) >= 10 AND date_diff('second', min(ts), max(ts)) >= 3600"""

SENSOR_PLACE_HISTORY = f"""
WITH flagged AS (
    SELECT *, [latitude, longitude] IS DISTINCT FROM lag([latitude, longitude])
                  OVER (PARTITION BY title ORDER BY ts, reading_id) AS moved
    FROM {FIXED_READINGS} WHERE title IS NOT NULL),
numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY title ORDER BY ts, reading_id))::BIGINT AS version FROM flagged)
SELECT title, version, latitude, longitude, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY title ORDER BY version) AS valid_to, count(*) AS n
FROM numbered GROUP BY title, version, latitude, longitude"""

SHARED_PLACES = f"""
WITH by_sensor AS (
    SELECT measure, latitude, longitude, {BUCKET} AS bucket_time, title, avg(value) AS value
    FROM readings WHERE title IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
mixed AS (
    SELECT *, max(value) OVER spot - min(value) OVER spot AS spread FROM by_sensor
    WINDOW spot AS (PARTITION BY measure, latitude, longitude, bucket_time) QUALIFY count(*) OVER spot > 1)
SELECT measure, latitude, longitude, count(DISTINCT bucket_time) AS mixed_buckets, count(DISTINCT title) AS sensors,
       CASE WHEN max(spread) < 0.000001 THEN 0 ELSE max(spread) END AS max_spread
FROM mixed GROUP BY ALL"""

TIME_WEIGHTED_MEANS = f"""
WITH kept AS (
    SELECT title, measure, ts, arg_max(value, reading_id) AS value FROM readings WHERE title IS NOT NULL GROUP BY ALL),
holds AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY title, measure ORDER BY ts), ts + INTERVAL 900 SECONDS) AS until
    FROM kept),
touched AS (SELECT *, unnest([{BUCKET}, {BUCKET} + INTERVAL 15 MINUTES]) AS bucket_time FROM holds),
parts AS (
    SELECT *, date_diff('second', greatest(ts, bucket_time), least(until, bucket_time + INTERVAL 15 MINUTES)) AS held
    FROM touched)
SELECT title, measure, bucket_time, sum(held)::BIGINT AS seconds, sum(held * value) / sum(held) AS value
FROM parts WHERE held > 0 GROUP BY ALL"""

VEHICLE_TRIPS = f"""
WITH fixes AS (
    SELECT title, ts, {COORDINATES} FROM {MOBILE_READINGS} WHERE title IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY title, ts)),
legs AS (
    SELECT *, coalesce(date_diff('second', lag(ts) OVER route, ts) > 900, true) AS starts,
           {metres("lag(lat) OVER route", "lag(lon) OVER route", "lat", "lon")} AS leg
    FROM fixes WINDOW route AS (PARTITION BY title ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY title ORDER BY ts) AS trip FROM legs)
SELECT title, min(ts) AS trip_start, max(ts) AS trip_end, count(*) AS fixes,
       sum(CASE WHEN starts THEN 0 ELSE leg END) AS metres
FROM numbered GROUP BY title, trip"""

LATE_READING_AUDIT = """
SELECT measure, ts::DATE AS day, count(*) AS n, count(*) FILTER (late > 60) AS over_1_minute,
       count(*) FILTER (late > 900) AS over_15_minutes, count(*) FILTER (late > 1800) AS over_30_minutes,
       max(late) AS max_lateness
FROM (SELECT *, date_diff('second', ts, max(ts) OVER (ORDER BY reading_id)) AS late FROM readings)
GROUP BY ALL"""

SENSOR_CALIBRATION = f"""
WITH own AS (
    SELECT title, {BUCKET} AS bucket_time, avg(value) AS y FROM {inliers_sql("readings")}
    WHERE measure = 'temperature' AND title IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT a.title, bucket_time, a.y, avg(b.y) AS x
    FROM own a JOIN own b USING (bucket_time) WHERE a.title <> b.title GROUP BY ALL),
lines AS (
    SELECT title, count(*) AS buckets, regr_slope(y, x) AS gain, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 10 AND max(x) - min(x) > 0.000001),
scored AS (
    SELECT title, buckets, gain, intercept, sqrt(avg(pow(y - gain * x - intercept, 2))) AS rmse
    FROM lines JOIN pairs USING (title) GROUP BY ALL)
SELECT title, buckets, if(abs(gain) < 0.000001, 0, gain) AS gain,
       if(abs(intercept) < 0.000001, 0, intercept) AS intercept, if(rmse < 0.000001, 0, rmse) AS rmse
FROM scored"""
