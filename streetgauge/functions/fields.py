"""Extract labelled fields from a marker's HTML and parse their numeric values."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    get,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

TEXT = "text"
NUMBER = "number"
ICON = "icon"
LEGACY_NUMBER = "legacy_number"
LEGACY_ICON = "legacy_icon"

# A parking bay's state is only available from its icon filename.
_PARKING = "parking"
_PARKING_ICON = "parking2.png"
_PARKING_OFF = "parking_off"
_PARKING_OFF_ICON = "parking_off2.png"

_LEADING_NUMBER = r"\A *(-?(?:\d++\.?+\d*+|\.\d++))(?!\.)"


def label_pattern(label: str) -> str:
    """Build a regex that captures the text after a label's last occurrence on the first line containing it."""
    return f"(?m)^.*{re.escape(label)}([^<]*)"


def extract_labelled_text(
    payload: Column, rule: Column, is_multiline: Column
) -> Column:
    """Extract the text between a rule's ``label`` and the next ``<``, or null if the label is absent.

    Nearly all payloads are single-line. For those, a substring search is equivalent to the rule's regex
    ``pattern`` and ten times faster.
    """
    regex_match = call_function("regexp_extract", payload, rule["pattern"], lit(1))
    substring_match = substring_index(
        call_function("substring_index", payload, rule["label"], lit(-1)), "<", 1
    )
    return when(
        payload.contains(rule["label"]),
        when(is_multiline, regex_match).otherwise(substring_match),
    )


def extract_text(payload: Column, rule: Column, is_multiline: Column) -> Column:
    """Apply an extraction rule to a payload, returning null if it does not match."""
    icon = when(payload.contains(_PARKING_ICON), _PARKING).when(
        payload.contains(_PARKING_OFF_ICON), _PARKING_OFF
    )
    labelled_text = extract_labelled_text(payload, rule, is_multiline)
    return when(rule["kind"].isin(ICON, LEGACY_ICON), icon).otherwise(labelled_text)


def leading_number(text: Column) -> Column:
    """Parse the decimal number at the start of a string, skipping spaces: ``21.5 C`` is 21.5 and ``1,5`` is 1.

    Returns null for ``N/A``, ``+4`` or ``1.2.3``. Values that overflow a double become infinite.
    """
    # Cast only well-formed numbers, because each failed cast incurs the cost of a Java exception.
    return get(regexp_extract_all(text, lit(_LEADING_NUMBER), 1), 0).try_cast("double")


def parse_field_value(text: Column, rule_kind: Column) -> Column:
    """Convert a field's text to a number according to the rule kind. Only finite results are valid readings."""
    is_number = (rule_kind == NUMBER) | (
        (rule_kind == LEGACY_NUMBER) & ~text.startswith(" ")
    )
    return (
        when(is_number, leading_number(text))
        .when((rule_kind == ICON) & (text == _PARKING), 1.0)
        .when((rule_kind == ICON) & (text == _PARKING_OFF), 0.0)
        .when((rule_kind == LEGACY_ICON) & (text == _PARKING), 0.0)
    )


def extract_labels(html: Column) -> Column:
    """Extract the distinct labels in a marker's HTML: colon-terminated words at the start or right after a tag."""
    return array_distinct(
        regexp_extract_all(html, lit(r"(?:\A|>)([A-Za-z][A-Za-z0-9 ]*+):"), 1)
    )
