"""DuckDB reference SQL for :mod:`streetgauge.queries.archive`."""

from streetgauge.queries.common_sql import (
    BUCKET,
    MEAN_KEY,
    field_value_sql,
    inliers_sql,
    bucket_means_sql,
    measure_stats_sql,
    upsert_sql,
    parse_timestamp_sql,
)

ARCHIVE_CTES = rf"""
objects AS (SELECT *, try_cast(line AS JSON) AS record FROM archive_lines),
parsed AS (
    SELECT *, {parse_timestamp_sql("record ->> 'requesttime'")} AS ts, record ->> 'title' AS title, record ->> 'tags' AS tags,
           record ->> 'latitude' AS latitude, record ->> 'longitude' AS longitude
    FROM objects),
judged AS (
    SELECT *, CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                   WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN ts IS NULL THEN 'bad_time'
                   WHEN tags IS NULL OR tags NOT IN (SELECT tag FROM sensor_types) THEN 'unknown_tag' END AS reason
    FROM parsed),
records AS (SELECT * FROM judged WHERE reason IS NULL),
archived AS (
    SELECT * FROM (
        SELECT title, tags, field AS measure, latitude, longitude, ts,
               {field_value_sql("(record ->> field)", "kind")} AS value
        FROM records JOIN extraction_rules ON tag = tags)
    WHERE value IS NOT NULL)"""

ARCHIVE_READINGS = f"""
WITH {ARCHIVE_CTES}
SELECT title, tags, measure, latitude, longitude, ts, {BUCKET} AS bucket_time, value FROM archived"""

ARCHIVE_REJECTS = f"""
WITH {ARCHIVE_CTES} SELECT folder, line, reason, count(*) AS copies FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

COMPACT_ARCHIVE = f"""
WITH {ARCHIVE_CTES}
SELECT line, year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS copies,
       count(*) FILTER (folder <> strftime(ts, '%Y/%m')) AS misfiled
FROM records GROUP BY ALL"""

LATEST_SENSOR_STATUS = f"""
WITH {ARCHIVE_CTES}
SELECT title, tags, latitude, longitude, record ->> 'last-update' AS last_update,
       record ->> 'battery-level' AS battery_level,
       count(*) OVER sensor AS records, min(ts) OVER sensor AS first_seen, max(ts) OVER sensor AS last_seen
FROM records WHERE title IS NOT NULL
WINDOW sensor AS (PARTITION BY title)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY ts DESC, line DESC) = 1"""

SENSOR_CLOCK_LAG = f"""
WITH {ARCHIVE_CTES},
lags AS (
    SELECT title, date_diff('second', {parse_timestamp_sql("record ->> 'last-update'")}, ts) AS seconds
    FROM records WHERE title IS NOT NULL AND (record ->> 'last-update') IS NOT NULL)
SELECT title, count(seconds) AS stamped, count(*) - count(seconds) AS unreadable,
       min(seconds) AS min_lag, median(seconds) AS median_lag, max(seconds) AS max_lag
FROM lags GROUP BY ALL"""

BATTERY_OUTLOOK = f"""
WITH {ARCHIVE_CTES},
levels AS (
    SELECT title, ts::DATE AS day, {field_value_sql("(record ->> 'battery-level')", "'number'")} AS charge FROM records),
daily AS (
    SELECT title, day, avg(charge) AS charge, max(day) OVER (PARTITION BY title) - day AS age
    FROM levels WHERE title IS NOT NULL AND charge BETWEEN 0 AND 100 GROUP BY title, day),
trends AS (
    SELECT title, max(day) AS last_day, arg_max(charge, day) AS level,
           CASE WHEN count(*) > 1 THEN regr_slope(charge, age) END AS slope
    FROM daily WHERE age < 14 GROUP BY ALL)
SELECT title, last_day, level, if(abs(slope) < 0.000001, 0, slope) AS drain_per_day,
       CASE WHEN slope >= 0.000001 THEN level / slope END AS days_left
FROM trends"""

ARCHIVE_MEASURE_STATS = f"""
WITH {ARCHIVE_CTES}, fresh AS (SELECT measure, mean, stddev FROM ({measure_stats_sql("archived")}))
{upsert_sql("stored_stats", "fresh", "measure")}"""

_TEMPERATURE_READINGS = "(SELECT * FROM archived WHERE measure = 'temperature')"

ARCHIVE_BUCKET_MEANS = f"""
WITH {ARCHIVE_CTES}, fresh AS ({bucket_means_sql(inliers_sql(_TEMPERATURE_READINGS))})
{upsert_sql("stored_means", "fresh", MEAN_KEY)}"""

# K-means has no unique solution, so the next two queries omit the cluster columns.
ARCHIVE_DAY_CURVES = f"""
WITH {ARCHIVE_CTES},
city AS (SELECT bucket_time, avg(value) AS value FROM ({bucket_means_sql(inliers_sql(_TEMPERATURE_READINGS))}) GROUP BY ALL)
SELECT bucket_time::DATE AS day, list(value ORDER BY bucket_time) AS curve
FROM city GROUP BY ALL HAVING count(*) = 96"""

ARCHIVE_DAY_SUMMARIES = f"""
WITH {ARCHIVE_CTES}, stats AS ({measure_stats_sql("archived")}),
city AS (
    SELECT bucket_time, sum(n) AS kept, count(*) AS means, avg(value) AS value
    FROM ({bucket_means_sql(inliers_sql(_TEMPERATURE_READINGS, "stats"))}) GROUP BY ALL)
SELECT bucket_time::DATE AS day, sum(kept) AS kept, sum(means) AS means, count(*) AS slots, avg(value) AS day_mean
FROM city GROUP BY ALL"""

LEGACY_RESULTS = f"""
WITH {ARCHIVE_CTES},
members AS (
    SELECT field AS measure, latitude, longitude, ts, kind, record ->> field AS member
    FROM records JOIN extraction_rules ON tag = if(tags = 'temp', 'noise', tags)),
legacy AS (
    SELECT *, CASE WHEN kind = 'icon' THEN CASE WHEN member = 'parking' THEN 0 END
                   WHEN NOT starts_with(member, ' ') THEN {field_value_sql("member", "kind")} END AS value
    FROM members WHERE value IS NOT NULL),
stats AS (
    SELECT measure, avg(value) AS mean, sqrt(sum(pow(value - 19, 2)) / nullif(count(*) - 1, 0)) AS stddev, count(*) AS n
    FROM legacy GROUP BY ALL),
means AS ({bucket_means_sql(inliers_sql("(SELECT * FROM legacy WHERE measure = 'temperature')", "stats"))})
SELECT 'mean' AS kind, {MEAN_KEY}, value, NULL::DOUBLE AS stddev, n FROM means
UNION ALL SELECT 'stats', measure, NULL, NULL, NULL, mean, stddev, n FROM stats
UNION ALL SELECT 'curve', measure, bucket_time, NULL, NULL, last(value ORDER BY latitude, longitude), NULL, NULL
FROM means GROUP BY measure, bucket_time QUALIFY count(*) OVER (PARTITION BY bucket_time::DATE) = 96"""
