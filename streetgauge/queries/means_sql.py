"""DuckDB SQL equivalents of the queries in :mod:`streetgauge.queries.means`."""

from streetgauge.queries.common_sql import (
    BUCKET,
    MEAN_KEY,
    inliers_sql,
    bucket_means_sql,
    measure_stats_sql,
    upsert_sql,
)

MEASURE_STATS = """
SELECT measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       sqrt(sum(pow(value - 19, 2)) / nullif(count(*) - 1, 0)) AS legacy_stddev
FROM readings GROUP BY ALL"""

UPSERT_STATS_COLUMN = f"""
SELECT measure, coalesce(fresh.mean, s.mean) AS mean, s.stddev
FROM stored_stats s FULL JOIN ({measure_stats_sql("readings")}) fresh USING (measure)"""

CUMULATIVE_MEASURE_STATS = """
SELECT d.measure, d.day, count(*) FILTER (r.ts::DATE = d.day) AS day_n, count(*) AS n,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM (SELECT DISTINCT measure, ts::DATE AS day FROM readings) d
JOIN readings r ON r.measure = d.measure AND r.ts::DATE <= d.day
GROUP BY ALL"""

_CLIPPING_PASSES = ",".join(
    f"""
pass{i + 1} AS (
    SELECT * FROM pass{i} WINDOW m AS (PARTITION BY measure)
    QUALIFY min(value) OVER m = max(value) OVER m OR abs(value - avg(value) OVER m) < 2 * stddev_samp(value) OVER m)"""
    for i in range(5)
)
_PASS_ROW_COUNTS = " UNION ".join(
    f"SELECT measure, count(*) AS size FROM pass{i} GROUP BY ALL" for i in range(6)
)

CLIPPED_MEASURE_STATS = f"""
WITH pass0 AS (SELECT measure, value FROM readings), {_CLIPPING_PASSES},
sizes AS (SELECT measure, (count(*) - 1)::INT AS rounds, max(size) AS total FROM ({_PASS_ROW_COUNTS}) GROUP BY ALL)
SELECT measure, rounds, n AS kept, total - n AS dropped, mean, stddev
FROM ({measure_stats_sql("pass5")}) JOIN sizes USING (measure)"""

DROP_OUTLIERS = f"SELECT reading_id, measure, latitude, longitude, ts, value FROM {inliers_sql('readings')}"

BUCKET_MEANS = bucket_means_sql("readings")

CLEAN_BUCKET_MEANS = f"WITH stats AS ({measure_stats_sql('readings')}) {bucket_means_sql(inliers_sql('readings', 'stats'))}"

MERGE_NEW_READINGS = f"""
WITH fresh AS (
    SELECT {MEAN_KEY}, (coalesce(s.value * s.n, 0) + d.value * d.n) / (coalesce(s.n, 0) + d.n) AS value,
           coalesce(s.n, 0) + d.n AS n
    FROM ({BUCKET_MEANS}) d
    LEFT JOIN (SELECT * FROM stored_means WHERE isfinite(value) AND n >= 1) s USING ({MEAN_KEY}))
{upsert_sql("stored_means", "fresh", MEAN_KEY)}"""

LIVE_THEN_BATCH_MEANS = f"""
SELECT * EXCLUDE (turn) FROM (
    SELECT *, 'stored' AS writer, 1 AS turn FROM stored_means
    UNION ALL SELECT *, 'live', 2 FROM ({BUCKET_MEANS})
    UNION ALL SELECT *, 'batch', 3 FROM ({bucket_means_sql(inliers_sql("readings"))}) WHERE measure = 'temperature')
QUALIFY turn = max(turn) OVER (PARTITION BY {MEAN_KEY})"""

RECONCILE_STORED_MEANS = f"""
WITH compared AS (
    SELECT measure, bucket_time::DATE AS day,
           CASE WHEN c.measure IS NULL THEN 'stored' WHEN s.measure IS NULL THEN 'computed'
                WHEN abs(s.value - c.value) <= 0.000001 THEN 'agrees' ELSE 'differs' END AS outcome
    FROM stored_means s FULL JOIN ({BUCKET_MEANS}) c USING ({MEAN_KEY}))
SELECT measure, day,
       count(*) FILTER (outcome = 'stored') AS stored_only, count(*) FILTER (outcome = 'computed') AS computed_only,
       count(*) FILTER (outcome = 'agrees') AS agreeing, count(*) FILTER (outcome = 'differs') AS differing
FROM compared GROUP BY ALL"""

RUNNING_MEAN_TRACE = f"""
WITH flagged AS (
    SELECT *, {BUCKET} AS bucket_time,
           {BUCKET} IS DISTINCT FROM lag({BUCKET})
               OVER (PARTITION BY measure, latitude, longitude ORDER BY reading_id) AS restarts
    FROM readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
numbered AS (
    SELECT *, sum(restarts::INT) OVER (PARTITION BY measure, latitude, longitude ORDER BY reading_id) AS run
    FROM flagged)
SELECT reading_id, measure, latitude, longitude, bucket_time,
       count(*) OVER so_far AS n, avg(value) OVER so_far AS running_mean
FROM numbered WINDOW so_far AS (PARTITION BY measure, latitude, longitude, run ORDER BY reading_id)"""

ROLLUP_MEANS = """
SELECT grain, measure, latitude, longitude, date_trunc(grain, bucket_time)::TIMESTAMP AS period_start,
       count(*) AS buckets, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM stored_means WHERE isfinite(value))
GROUP BY ALL"""
