"""DuckDB SQL equivalents of the final results of :mod:`streetgauge.queries.streams`."""

from streetgauge.queries.archive_sql import ARCHIVE_CTES
from streetgauge.queries.common_sql import (
    BUCKET,
    MEAN_KEY,
    bucket_means_sql,
    measure_stats_sql,
    upsert_sql,
)
from streetgauge.queries.days_sql import DAY_CTES
from streetgauge.queries.feed_sql import (
    MARKER_CTES,
    changed_markers_sql,
    archive_lines_sql,
    extract_readings_sql,
)

_CHANGED_CTES = f"""{MARKER_CTES},
in_time AS (
    SELECT * FROM markers QUALIFY requesttime = max(requesttime) OVER (PARTITION BY title ORDER BY msg_id, pos)),
changed AS ({changed_markers_sql("in_time", "msg_id, pos")})"""

INGEST_FEED_TO_ARCHIVE = f"WITH {_CHANGED_CTES} {archive_lines_sql('changed')}"

LIVE_BUCKET_MEANS = f"""
WITH {_CHANGED_CTES}, fresh AS ({bucket_means_sql(extract_readings_sql("changed"))}) {upsert_sql("stored_means", "fresh", MEAN_KEY)}"""

STREAM_CHANGED_MARKERS = (
    f"WITH {_CHANGED_CTES} SELECT msg_id, pos, title, requesttime, payload FROM changed"
)

PUBLISH_CHANGED_RECORDS = f"""
WITH {_CHANGED_CTES}
SELECT msg_id, requesttime, count(*) AS records, string_agg(line, chr(10) ORDER BY pos) AS body
FROM ({archive_lines_sql("changed", "msg_id, pos, requesttime")}) GROUP BY ALL"""

# The published readings in reading_id order. The ID values themselves depend on micro-batch boundaries.
FEED_READINGS_IN_ORDER = f"""
WITH {_CHANGED_CTES}
SELECT msg_id, pos, r.title, tags, measure, r.latitude, r.longitude, ts, {BUCKET} AS bucket_time, value
FROM {extract_readings_sql("changed")} r JOIN changed USING (msg_id, pos) ORDER BY msg_id, pos, measure"""

MONITOR_LIVE_FEED = f"""
WITH {_CHANGED_CTES},
judged AS (
    SELECT *, coalesce(isfinite(mean) AND isfinite(stddev) AND stddev > 0
                       AND abs(value - mean) >= 2 * stddev, false) AS wild
    FROM {extract_readings_sql("changed")} LEFT JOIN stored_stats USING (measure) WHERE title IS NOT NULL),
flagged AS (
    SELECT *, wild AND lag(wild, 1) OVER own AND lag(wild, 2) OVER own AND NOT lag(wild, 3, false) OVER own AS alert,
           coalesce(date_diff('second', lag(ts) OVER (PARTITION BY title ORDER BY ts), ts) > 1800, true) AS starts
    FROM judged WINDOW own AS (PARTITION BY title, measure ORDER BY msg_id, pos)),
latest AS (
    SELECT title, measure, max(ts) AS ts, last(value ORDER BY msg_id, pos) AS value, count(*) FILTER (alert) AS alerts
    FROM flagged GROUP BY ALL),
spells AS (SELECT title, count(*) AS sessions, max(ts) AS session_start FROM flagged WHERE starts GROUP BY ALL)
SELECT * FROM latest JOIN spells USING (title)"""

STREAM_ARCHIVE_STATS = f"WITH {ARCHIVE_CTES} {measure_stats_sql('archived')}"

STREAM_DISTINCT_READINGS = """
SELECT min(reading_id) AS reading_id, title, tags, measure, latitude, longitude, ts, value FROM readings GROUP BY ALL"""

STREAM_LATEST_VALUES = """
SELECT title, measure, reading_id, ts, latitude, longitude, value FROM readings WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title, measure ORDER BY ts DESC, reading_id DESC) = 1"""

STREAM_OUTLIER_ALERTS = """
WITH judged AS (
    SELECT *, abs(value - mean) >= 2 * stddev AS wild FROM readings JOIN stored_stats USING (measure)
    WHERE title IS NOT NULL AND isfinite(mean) AND isfinite(stddev) AND stddev > 0)
SELECT reading_id, title, measure, ts, value, lag(reading_id, 2) OVER arrivals AS first_reading_id
FROM judged WINDOW arrivals AS (PARTITION BY title, measure ORDER BY reading_id)
QUALIFY wild AND lag(wild, 1) OVER arrivals AND lag(wild, 2) OVER arrivals
    AND NOT lag(wild, 3, false) OVER arrivals"""

STREAM_SENSOR_SESSIONS = """
WITH flagged AS (
    SELECT title, ts, date_diff('second', lag(ts) OVER (PARTITION BY title ORDER BY ts), ts) > 1800 AS starts
    FROM readings WHERE title IS NOT NULL),
numbered AS (SELECT *, sum(if(starts, 1, 0)) OVER (PARTITION BY title ORDER BY ts) AS session FROM flagged)
SELECT title, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n FROM numbered GROUP BY title, session"""

STREAM_DAY_ASSIGNMENT = f"""
WITH {DAY_CTES},
scored AS (
    SELECT day, count(*)::INT AS slots, clusterid, sqrt(sum(pow(value - center[slot + 1], 2) ORDER BY slot)) AS distance
    FROM city LEFT JOIN centers USING (measure) WHERE measure = 'temperature' GROUP BY ALL)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY day ORDER BY distance, clusterid) = 1"""
