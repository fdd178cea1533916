"""DuckDB SQL equivalents of the queries in :mod:`streetgauge.queries.days`."""

from streetgauge.queries.common_sql import inliers_sql, bucket_means_sql

DAY_CTES = f"""
means AS ({bucket_means_sql(inliers_sql("readings"))}),
city AS (
    SELECT measure, bucket_time, bucket_time::DATE AS day,
           (hour(bucket_time) * 4 + minute(bucket_time) // 15)::INT AS slot, count(*) AS places,
           avg(value) AS value, last(value ORDER BY latitude, longitude) AS last_place_value
    FROM means GROUP BY ALL),
profiles AS (
    SELECT measure, day, list(value ORDER BY slot) AS curve FROM city GROUP BY ALL HAVING count(*) = 96),
centers AS MATERIALIZED (
    SELECT measure, clusterid, curve AS center FROM stored_centers
    WHERE len(curve) = 96 AND len(list_filter(curve, lambda v: isfinite(v))) = 96)"""


def _assign_clusters_sql(centers: str = "centers") -> str:
    return f"""(
    SELECT measure, day, clusterid, list_distance(curve, center) AS distance, curve
    FROM profiles JOIN {centers} USING (measure)
    QUALIFY row_number() OVER (PARTITION BY measure, day ORDER BY distance, clusterid) = 1)"""


def _update_centers_sql(centers: str) -> str:
    return f"""(
    SELECT measure, clusterid, coalesce(moved.center, c.center) AS center, coalesce(moved.days, 0) AS days
    FROM {centers} c LEFT JOIN (
        SELECT measure, clusterid, list(value ORDER BY slot) AS center, max(days) AS days
        FROM (SELECT measure, clusterid, slot, avg(value) AS value, count(*) AS days
              FROM {_assign_clusters_sql(centers)} JOIN city USING (measure, day) GROUP BY ALL)
        GROUP BY ALL) moved USING (measure, clusterid))"""


CITY_SLOT_VALUES = f"WITH {DAY_CTES} SELECT measure, day, slot, places, value, last_place_value FROM city"

DAY_PROFILES = f"WITH {DAY_CTES} SELECT * FROM profiles"

PLACE_DAY_CURVES = f"""
WITH {DAY_CTES}
SELECT latitude, longitude, bucket_time::DATE AS day, list(value ORDER BY bucket_time) AS curve
FROM means WHERE measure = 'temperature' GROUP BY ALL HAVING count(*) = 96"""

DAY_CURVE = f"""
WITH {DAY_CTES}
SELECT slot, value FROM city SEMI JOIN profiles USING (measure, day)
WHERE measure = 'temperature' AND day = DATE '2014-07-18'"""

INCOMPLETE_DAYS = f"""
WITH {DAY_CTES},
calendar AS (
    SELECT measure, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM city GROUP BY measure),
missing AS (
    SELECT *, slot - row_number() OVER (PARTITION BY measure, day ORDER BY slot) AS gap
    FROM (SELECT *, unnest(range(96))::INT AS slot FROM calendar) ANTI JOIN city USING (measure, day, slot)),
sized AS (SELECT *, count(*) OVER (PARTITION BY measure, day, gap) AS size FROM missing)
SELECT measure, day, (96 - count(*))::INT AS slots, list(slot ORDER BY slot) AS missing_slots,
       max(size)::INT AS longest_gap
FROM sized GROUP BY ALL"""

FILLED_DAY_PROFILES = f"""
WITH {DAY_CTES},
grid AS (
    SELECT measure, unnest(generate_series(min(bucket_time), max(bucket_time), INTERVAL 15 MINUTES)) AS moment
    FROM city GROUP BY measure),
bridged AS (
    SELECT g.measure, moment, a.bucket_time < moment AS is_filled,
           a.value + coalesce((b.value - a.value) * epoch(moment - a.bucket_time)
                              / nullif(epoch(b.bucket_time - a.bucket_time), 0), 0) AS value
    FROM grid g
    ASOF JOIN city a ON a.measure = g.measure AND moment >= a.bucket_time
    ASOF JOIN city b ON b.measure = g.measure AND moment <= b.bucket_time
    WHERE b.bucket_time - a.bucket_time <= INTERVAL 75 MINUTES)
SELECT measure, moment::DATE AS day, list(value ORDER BY moment) AS curve, (count(*) FILTER (is_filled))::INT AS filled
FROM bridged GROUP BY ALL HAVING count(*) = 96"""

WEEKLY_RHYTHM = f"""
WITH {DAY_CTES}
SELECT measure, isodow(day)::INT AS weekday, slot, count(*) AS days,
       avg(value) AS mean_value, median(value) AS median_value
FROM city GROUP BY ALL"""

SIMILAR_DAYS = f"""
WITH {DAY_CTES},
pairs AS (
    SELECT a.measure, a.day, b.day AS other_day, list_distance(a.curve, b.curve) AS distance
    FROM profiles a JOIN profiles b ON a.measure = b.measure AND a.day <> b.day)
SELECT measure, day, (row_number() OVER (PARTITION BY measure, day ORDER BY distance, other_day))::INT AS rank,
       other_day, distance
FROM pairs QUALIFY rank <= 3"""

MEASURE_CORRELATIONS = f"""
WITH {DAY_CTES}
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS buckets,
       CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM city a JOIN city b ON a.bucket_time = b.bucket_time AND a.measure < b.measure
GROUP BY ALL HAVING count(*) >= 3"""

ASSIGN_DAYS = f"WITH {DAY_CTES} SELECT measure, day, clusterid, distance FROM {_assign_clusters_sql()}"

REFINE_CENTERS = f"""
WITH {DAY_CTES}, step1 AS {_update_centers_sql("centers")}, step2 AS {_update_centers_sql("step1")} SELECT * FROM {_update_centers_sql("step2")}"""

CLUSTER_SILHOUETTES = f"""
WITH {DAY_CTES}, assigned AS {_assign_clusters_sql()},
to_clusters AS (
    SELECT p.measure, p.day, p.clusterid, o.clusterid AS other,
           avg(list_distance(p.curve, o.curve)) FILTER (p.day <> o.day) AS mean
    FROM assigned p JOIN assigned o USING (measure) GROUP BY ALL),
sides AS (
    SELECT measure, day, clusterid,
           min(mean) FILTER (other = clusterid) AS a, min(mean) FILTER (other <> clusterid) AS b
    FROM to_clusters GROUP BY ALL)
SELECT measure, day, clusterid,
       CASE WHEN b IS NULL THEN NULL WHEN a IS NULL THEN 0 ELSE (b - a) / greatest(a, b) END AS silhouette
FROM sides"""

DAYS_AGAINST_CENTERS = f"""
WITH {DAY_CTES}
SELECT day, clusterid, slot, strftime(bucket_time, '%H:%M') AS label,
       value AS day_value, center[slot + 1] AS center_value
FROM city JOIN profiles USING (measure, day) JOIN centers USING (measure) WHERE measure = 'temperature'"""

CLUSTER_TRANSITIONS = f"""
WITH {DAY_CTES}, assigned AS {_assign_clusters_sql()}
SELECT a.measure, a.clusterid, b.clusterid AS next_clusterid, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.measure, a.clusterid) AS share
FROM assigned a JOIN assigned b ON b.measure = a.measure AND b.day = a.day + 1
GROUP BY a.measure, a.clusterid, b.clusterid"""

CLUSTER_CALENDAR = f"""
WITH {DAY_CTES},
calendar AS (SELECT unnest(generate_series(DATE '2014-07-01', DATE '2015-04-30', INTERVAL 1 DAY))::DATE AS day)
SELECT date_trunc('month', day)::DATE AS month, day, epoch(day)::BIGINT AS epoch, clusterid
FROM calendar LEFT JOIN (SELECT * FROM {_assign_clusters_sql()} WHERE measure = 'temperature') USING (day)"""
