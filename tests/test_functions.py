import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from streetgauge.functions import display, fields, messages, times
from tests.support import assert_same_rows, at, table


def check(schema: str, column_fn, cases: dict) -> None:
    """Assert that ``column_fn`` maps each input key in ``cases`` to its expected value."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    input_df = table(
        f"number int, {schema}", [(index, *row) for index, row in enumerate(inputs)]
    )
    result = input_df.select("number", column_fn(*map(col, input_df.columns[1:])))
    assert_same_rows(result, enumerate(cases.values()))


def test_parse_time_accepts_only_valid_timestamps_in_exact_format():
    invalid = [
        *(
            " 2014-07-18 08:45:00",
            "2014-07-18 08:45:00\n",
            "2014-07-18T08:45:00",
            "2014-07-18",
            "2014-7-18 08:45:00",
        ),
        *(
            "2014-02-30 00:00:00",
            "2014-07-18 24:00:00",
            "2014-07-18 08:45:60",
            "0000-01-01 00:00:00",
        ),
        *("2014-07-18 08:45:00.0", "２０１４-07-18 08:45:00", "", None),
    ]
    check(
        "text string",
        times.parse_time,
        {"2014-07-18 08:45:00": at("08:45"), **dict.fromkeys(invalid)},
    )


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted():
    dst_gap_time = datetime(2014, 3, 30, 2, 40, 7)
    seconds = int((dst_gap_time - datetime(1970, 1, 1)).total_seconds())
    check(
        "t timestamp_ntz",
        times.format_time,
        {dst_gap_time.replace(microsecond=999_999): "2014-03-30 02:40:07"},
    )
    check(
        "t timestamp_ntz",
        times.period_start,
        {dst_gap_time: datetime(2014, 3, 30, 2, 30)},
    )
    check("t timestamp_ntz", times.slot_of, {dst_gap_time: 10})
    check("t timestamp_ntz", times.epoch_seconds, {dst_gap_time: seconds})
    check("s bigint", times.from_epoch_seconds, {seconds: dst_gap_time})


def test_buckets_and_slots():
    bucket_starts = {
        at("08:44:59"): at("08:30"),
        at("08:45:00"): at("08:45"),
        at("23:59:59"): at("23:45"),
    }
    before_1970 = {datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 45)}
    check("t timestamp_ntz", times.period_start, bucket_starts | before_1970)
    check(
        "t timestamp_ntz",
        times.slot_of,
        dict(zip(bucket_starts, (34, 35, 95), strict=True)),
    )
    check("slot int", times.slot_label, {0: "00:00", 35: "08:45", 95: "23:45"})
    with pytest.raises(ValueError):
        times.slots_per_day(7)


def test_leading_number_parses_numeric_prefix():
    valid = {
        "21.5 C": 21.5,
        "-3.2": -3.2,
        "5.": 5.0,
        ".5": 0.5,
        "-.5x": -0.5,
        "1,5": 1.0,
        "1e3": 1.0,
        "  12": 12.0,
    }
    invalid = [
        "+4",
        "-",
        ".",
        "-.",
        "1.2.3",
        "12..",
        "--1",
        "N/A",
        "NaN",
        "\t7",
        "x\n7",
        "٣",
        "",
        None,
    ]
    check("text string", fields.leading_number, valid | dict.fromkeys(invalid))


def test_json_parsing_requires_exactly_one_object():
    def parse_field(text):
        return messages.unwrap_envelope(
            messages.parse_in_envelope(text, "map<string, string>")
        )["a"]

    valid = {
        '{"a":"x\\/y"}': "x/y",
        ' {"a":7} ': "7",
        '{"a":true}': "true",
        '{"a":{"b":[1]}}': '{"b":[1]}',
    }
    # These inputs are intentionally malformed.
    invalid = [
        *(
            '{"a":"1"}{"a":"2"}',
            '{"a":"1"},{"a":"2"}',
            '{"a":"1"} x',
            '{"a":"1"}}',
            '{"a":"1"}]}',
            '{"a":"1"',
        ),
        *(
            '[{"a":"1"}]',
            "{'a':'1'}",
            '{"a":"1","b":NaN}',
            '{"a":"1",}',
            '{"a":"1","b":"\t"}',
            "null",
            "",
            None,
        ),
    ]
    check("text string", parse_field, valid | dict.fromkeys(invalid))


def test_marker_colors():
    color_scale = {
        -5: "#0000ff",
        0: "#0000ff",
        20: "#00bd42",
        27: "#00ff00",
        40: "#7a8500",
        99: "#ff0000",
    }
    invalid = {(20, stddev): None for stddev in (None, math.nan, 0, -1)}
    cases = (
        {(value, 27): color for value, color in color_scale.items()}
        | invalid
        | {(20, math.inf): "#0000ff"}
    )
    check("value double, stddev double", display.marker_color, cases)
