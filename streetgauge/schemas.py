"""Explicit schema definitions. The library never infers a schema from files."""

PAGES = "url string, fetched_at timestamp_ntz, body string"
MESSAGES = "msg_id bigint, msg_key string, msg_value string"
# Wide enough to encode a timestamp, a partition and an offset. Plain integer IDs are also read as this type.
DECIMAL_MSG_ID = "msg_id decimal(38, 0)"
TOPIC = f"{DECIMAL_MSG_ID}, msg_key string, msg_value string"
ARCHIVE_LINES = "folder string, line string"
READINGS = (
    "reading_id bigint, title string, tags string, measure string, "
    "latitude string, longitude string, ts timestamp_ntz, value double"
)
FEED_READINGS = f"{READINGS}, {DECIMAL_MSG_ID}, pos int"
MEANS = "measure string, bucket_time timestamp_ntz, latitude string, longitude string, value double, n bigint"
STATS = "measure string, mean double, stddev double"
MOMENTS = "n bigint, mean double, squares double, low double, high double"
CENTERS = "measure string, clusterid int, curve array<double>"
SENSOR_TYPES = "tag string, mobile boolean"
EXTRACTION_RULES = "tag string, field string, label string, kind string"
UNITS = "measure string, unit string, low double, high double"

# Locations are keyed by the feed's raw coordinate strings, so "41.23" and "41.230" are different locations.
PLACE = ("latitude", "longitude")
MEAN_KEY = ("measure", "bucket_time", *PLACE)
