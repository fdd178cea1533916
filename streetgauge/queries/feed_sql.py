"""DuckDB SQL equivalents of the queries in :mod:`streetgauge.queries.feed`."""

from streetgauge.queries.common_sql import (
    field_value_sql,
    inliers_sql,
    bucket_means_sql,
    measure_stats_sql,
    parse_timestamp_sql,
)

_LINE_BREAK_PATTERN = r"[\r\n\x{85}\x{2028}\x{2029}]"


def marker_ctes_sql(source: str) -> str:
    """Build the CTEs that parse a topic into ``messages`` and ``markers``."""
    return f"""
halves AS (
    SELECT *, {parse_timestamp_sql("split_part(msg_value, '~', 1)")} AS requesttime,
           try_cast(substr(msg_value, instr(msg_value, '~') + 1) AS JSON) AS body
    FROM {source}),
messages AS (
    SELECT *, CASE WHEN msg_value IS NULL OR NOT contains(msg_value, '~') THEN 'no_separator'
                   WHEN requesttime IS NULL THEN 'bad_time'
                   WHEN json_type(body, '$.markers') IS DISTINCT FROM 'ARRAY'
                     OR NOT list_has_all(['OBJECT'], json_type(body, '$.markers[*]')) THEN 'bad_json' END AS reason
    FROM halves),
listed AS (
    SELECT * EXCLUDE (msg_value, body), unnest(json_extract(body, '$.markers[*]')) AS marker,
           (generate_subscripts(json_extract(body, '$.markers[*]'), 1) - 1)::INT AS pos
    FROM messages WHERE reason IS NULL),
markers AS (
    SELECT *, marker ->> 'title' AS title, marker ->> 'tags' AS tags, marker ->> 'latitude' AS latitude,
           marker ->> 'longitude' AS longitude, concat(marker ->> 'content', marker ->> 'image') AS payload
    FROM listed)"""


def extract_fields_sql(source: str, rules: str = "extraction_rules") -> str:
    """Build a subquery that joins markers to their extraction rules.

    ``raw_text`` is the extracted text; ``member`` falls back to the marker's own JSON field when nothing matched.
    """
    return f"""(
    SELECT *, coalesce(raw_text, marker ->> field) AS member FROM (
        SELECT m.*, r.field, r.kind,
               CASE WHEN r.kind = 'icon' AND contains(payload, 'parking2.png') THEN 'parking'
                    WHEN r.kind = 'icon' AND contains(payload, 'parking_off2.png') THEN 'parking_off'
                    WHEN r.kind <> 'icon' AND contains(payload, r.label)
                    THEN regexp_extract(payload, '[^{_LINE_BREAK_PATTERN[1:]}*' || regexp_escape(r.label) || '([^<]*)', 1)
               END AS raw_text
        FROM {source} m JOIN {rules} r ON r.tag = m.tags WHERE m.tags IN (SELECT tag FROM sensor_types)))"""


def extract_readings_sql(source: str) -> str:
    """Build a subquery that extracts numeric readings from markers."""
    return f"""(
    SELECT * FROM (
        SELECT msg_id, pos, field AS measure, title, latitude, longitude, requesttime AS ts,
               {field_value_sql("member", "kind")} AS value
        FROM {extract_fields_sql(source)})
    WHERE value IS NOT NULL)"""


def archive_lines_sql(
    source: str,
    leading_columns: str = "year(requesttime)::INT AS year, month(requesttime)::INT AS month",
) -> str:
    """Build a query that selects ``leading_columns`` followed by each marker's JSON archive line."""
    return f"""
SELECT {leading_columns},
       '{{' || string_agg(to_json(name) || ':' || coalesce(to_json(text), 'null'), ',' ORDER BY name) || '}}' AS line
FROM (
    SELECT * FROM (
        SELECT msg_id, pos, requesttime, name, marker ->> name AS text, 1 AS layer
        FROM (SELECT *, unnest(json_keys(marker)) AS name FROM {source})
        WHERE name NOT IN ('content', 'image') AND tags IN (SELECT tag FROM sensor_types)
        UNION ALL
        SELECT msg_id, pos, requesttime, field, raw_text, 2 FROM {extract_fields_sql(source)} WHERE raw_text IS NOT NULL
        UNION ALL
        SELECT msg_id, pos, requesttime, 'requesttime', strftime(requesttime, '%Y-%m-%d %H:%M:%S'), 3
        FROM {source} WHERE tags IN (SELECT tag FROM sensor_types))
    QUALIFY layer = max(layer) OVER (PARTITION BY msg_id, pos, name))
GROUP BY msg_id, pos, requesttime"""


def changed_markers_sql(source: str, order_by: str) -> str:
    """Build a query for markers whose payload differs from the sensor's previous one, ordered by ``order_by``."""
    return f"""
    SELECT * FROM {source} QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY title ORDER BY {order_by})"""


MARKER_CTES = marker_ctes_sql("feed_snapshots")
_CHANGED_CTE = (
    f"changed AS ({changed_markers_sql('markers', 'requesttime, msg_id, pos')})"
)

_TIMESTAMPED_MESSAGES = f"""
SELECT url, url || ';' || strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS msg_key,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') || '~' || regexp_replace(body, '{_LINE_BREAK_PATTERN}', '', 'g') AS msg_value
FROM fetched_pages WHERE body IS NOT NULL"""

PUBLISH_FETCHED_PAGES = f"SELECT msg_key, msg_value FROM ({_TIMESTAMPED_MESSAGES})"

SNAPSHOT_MARKERS = f"""
WITH {MARKER_CTES} SELECT msg_id, pos, requesttime, title, tags, latitude, longitude, payload FROM markers"""

SNAPSHOT_REJECTS = f"""
WITH {MARKER_CTES}
SELECT msg_id, -1 AS pos, reason, NULL::VARCHAR AS tags FROM messages WHERE reason IS NOT NULL
UNION ALL
SELECT msg_id, pos, 'unknown_tag', tags FROM markers ANTI JOIN sensor_types ON tag = tags"""

CHANGED_MARKERS = f"WITH {MARKER_CTES}, {_CHANGED_CTE} SELECT msg_id, pos, title, requesttime, payload FROM changed"

SENSOR_CHANGE_RATES = f"""
WITH {MARKER_CTES}, {_CHANGED_CTE},
waits AS (
    SELECT title, date_diff('second', lag(requesttime) OVER (PARTITION BY title ORDER BY requesttime), requesttime) AS s
    FROM changed)
SELECT m.title, polled, count(s) AS changes, avg(s) AS mean_seconds
FROM (SELECT title, count(*) AS polled FROM markers GROUP BY ALL) m JOIN waits w ON m.title IS NOT DISTINCT FROM w.title
GROUP BY ALL"""

EXTRACT_FIELDS = f"""
WITH {MARKER_CTES} SELECT msg_id, pos, field, tags, raw_text FROM {extract_fields_sql("markers")} WHERE raw_text IS NOT NULL"""

EXTRACT_READINGS = f"WITH {MARKER_CTES} SELECT * FROM {extract_readings_sql('markers')}"

LEGACY_RULE_DIFFERENCES = f"""
WITH {MARKER_CTES},
legacy_rules AS (
    SELECT * FROM extraction_rules WHERE tag <> 'temp'
    UNION ALL SELECT * REPLACE ('temp' AS tag) FROM extraction_rules WHERE tag = 'noise'),
legacy AS (
    SELECT msg_id, pos, field AS measure,
           CASE WHEN kind = 'icon' THEN CASE WHEN member = 'parking' THEN 0 END
                WHEN NOT starts_with(member, ' ') THEN {field_value_sql("member", "kind")} END AS legacy_value
    FROM {extract_fields_sql("markers", "legacy_rules")})
SELECT msg_id, pos, measure, tags, value, legacy_value
FROM {extract_readings_sql("markers")} FULL JOIN legacy USING (msg_id, pos, measure) JOIN markers USING (msg_id, pos)
WHERE value IS DISTINCT FROM legacy_value"""

RULE_COVERAGE = f"""
WITH {MARKER_CTES}
SELECT r.tag, r.field, count(f.pos) AS markers, count(f.raw_text) AS matched,
       CASE WHEN r.kind <> 'text' THEN count({field_value_sql("f.raw_text", "r.kind")}) END AS parsed
FROM extraction_rules r LEFT JOIN {extract_fields_sql("markers")} f ON f.tags = r.tag AND f.field = r.field
WHERE r.tag IN (SELECT tag FROM sensor_types)
GROUP BY r.tag, r.field, r.kind"""

UNMATCHED_LABELS = f"""
WITH {MARKER_CTES},
shown AS (
    SELECT DISTINCT msg_id, pos, tags, title, requesttime,
           unnest(regexp_extract_all(marker ->> 'content', '(?:^|>)([A-Za-z][A-Za-z0-9 ]*):', 1)) AS label
    FROM markers WHERE tags IS NOT NULL)
SELECT tags, label, count(*) AS markers, count(DISTINCT title) AS sensors,
       min(requesttime) AS first_seen, max(requesttime) AS last_seen
FROM shown ANTI JOIN extraction_rules r ON r.tag = tags AND trim(r.label, '>: ') = shown.label
GROUP BY ALL"""

FEED_POLL_HEALTH = f"""
WITH {MARKER_CTES},
keyed AS (
    SELECT msg_id, reason, regexp_extract(msg_key, '(?s)^(.*);', 1) AS url,
           {parse_timestamp_sql("regexp_extract(msg_key, ';([^;]*)$', 1)")} AS polled
    FROM messages),
timed AS (
    SELECT *, polled < max(polled) OVER (PARTITION BY url ORDER BY msg_id) AS is_late,
           date_diff('second', lag(polled) OVER (PARTITION BY url, polled::DATE ORDER BY polled), polled) AS gap
    FROM keyed WHERE polled IS NOT NULL)
SELECT url, polled::DATE AS day, count(*) AS messages, count(DISTINCT polled) AS polls,
       count(reason) AS malformed, count(*) FILTER (is_late) AS late, max(nullif(gap, 0)) AS longest_gap_seconds
FROM timed GROUP BY ALL"""

BACKFILL_ARCHIVE = f"WITH {MARKER_CTES}, {_CHANGED_CTE} {archive_lines_sql('changed')}"

PAGES_TO_CLEAN_MEANS = f"""
WITH stamped AS (SELECT dense_rank() OVER (ORDER BY url, msg_value) AS msg_id, msg_value FROM ({_TIMESTAMPED_MESSAGES})),
{marker_ctes_sql("stamped")}, {_CHANGED_CTE},
found AS {extract_readings_sql("changed")},
stats AS ({measure_stats_sql("found")})
{bucket_means_sql(inliers_sql("found", "stats"))}"""
