"""Sensor types and the extraction rules used to parse their payloads.

The rules are configuration: a few dozen rows embedded in the query plan as a single literal, so a table
of mixed sensor types can be parsed in one pass without a join.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import from_json, lit, try_element_at

from streetgauge.functions.fields import (
    ICON,
    LEGACY_ICON,
    LEGACY_NUMBER,
    NUMBER,
    TEXT,
    label_pattern,
)

MAX_RULES = 50_000

_RULES_BY_TAG_SCHEMA = "map<string, array<struct<field: string, label: string, kind: string, pattern: string>>>"
_LEGACY_KINDS = {NUMBER: LEGACY_NUMBER, ICON: LEGACY_ICON}


@dataclass(frozen=True, order=True)
class Rule:
    """An extraction rule: for sensors of type ``tag``, the value of ``field`` follows the literal text ``label``."""

    tag: str
    field: str
    label: str
    kind: str


@dataclass(frozen=True)
class RuleBook:
    """The known sensor types and their extraction rules. Rules for unknown types are ignored."""

    tags: frozenset[str]
    rules: tuple[Rule, ...]

    @classmethod
    def from_tables(
        cls, sensor_types_df: DataFrame, extraction_rules_df: DataFrame | None = None
    ) -> "RuleBook":
        """Load a rule book from its config tables. Raise ``ValueError`` if either exceeds ``MAX_RULES`` rows."""
        tag_rows = _collect_config_rows(sensor_types_df.select("tag"))
        columns = ("tag", "field", "label", "kind")
        rule_rows = (
            []
            if extraction_rules_df is None
            else _collect_config_rows(extraction_rules_df.select(*columns))
        )
        return cls(
            frozenset(row.tag for row in tag_rows),
            tuple(sorted({Rule(*row) for row in rule_rows})),
        )

    def numeric(self, measures: Collection[str] | None = None) -> "RuleBook":
        """Return only the rules that produce numeric readings, optionally restricted to ``measures``."""
        numeric_rules = (
            r
            for r in self.rules
            if r.kind != TEXT and (measures is None or r.field in measures)
        )
        return replace(self, rules=tuple(numeric_rules))

    def legacy(self) -> "RuleBook":
        """Return the legacy rules that were used to compute historical results.

        They parse ``temp`` sensors as noise sensors, drop numbers preceded by a space, and recognise only one
        parking icon, which they parse as 0.
        """
        rules = [rule for rule in self.rules if rule.tag != "temp"]
        rules += [
            replace(rule, tag="temp") for rule in self.rules if rule.tag == "noise"
        ]
        return replace(
            self,
            rules=tuple(
                replace(r, kind=_LEGACY_KINDS.get(r.kind, r.kind)) for r in rules
            ),
        )

    def knows(self, tag: Column) -> Column:
        """Return a boolean column, never null, indicating whether ``tag`` is a known sensor type."""
        return tag.isNotNull() & tag.isin(sorted(self.tags))

    def by_tag(self) -> Column:
        """Return a constant map column from each known tag to its array of ``(field, label, kind, pattern)``."""
        rules_by_tag = {tag: [] for tag in sorted(self.tags)}
        for rule in self.rules:
            if rule.tag in rules_by_tag:
                rules_by_tag[rule.tag].append(
                    {**asdict(rule), "pattern": label_pattern(rule.label)}
                )
        return from_json(lit(json.dumps(rules_by_tag)), _RULES_BY_TAG_SCHEMA)

    def of(self, tag: Column) -> Column:
        """Look up the rules for ``tag``, returning null if it is unknown."""
        return try_element_at(self.by_tag(), tag)


def _collect_config_rows(config_df: DataFrame) -> list[Row]:
    rows = config_df.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"a table of sensor types or rules may have at most {MAX_RULES} rows"
        )
    return rows


# Labels exactly as they appear in the feed. Case, a leading ">" and the trailing space are all significant:
# the ">" prevents "Temperature" from matching inside "Soil Temperature".
_STATUS_LABELS = {"last-update": "Last update: ", "battery-level": "Battery level: "}
_MOTION_LABELS = {
    "altitude": "Altitude: ",
    "speed": ">Speed: ",
    "course": ">Course: ",
    "odometer": ">Odometer: ",
}
_TRAFFIC_LABELS = {"occupancy": "Occupancy: ", "count": "Count:"}
_CLIMATE_LABELS = {
    "temperature": ">Temperature: ",
    "relative-humidity": "Relative humidity: ",
}
_BUS_LABELS = {
    "co-index": "CO: ",
    "temperature": "Temperature: ",
    "altitude": "Altitude: ",
    "speed": "Speed: ",
    "course": "Course: ",
    "odometer": "Odometer: ",
    "particles": "Particles: ",
    "humidity": "Humidity: ",
}
_NUMBER_LABELS = {
    "air": {"co-index": "Co Index: ", "temperature": "Temperature: "},
    "light": {"luminosity": "Luminosity: ", "temperature": "Temperature: "},
    "noise": {"noise": "Noise: "},
    "temp": {"temperature": "Temperature: "},
    "irrigation": {
        **_CLIMATE_LABELS,
        "soil-moisture": "Soil Moisture: ",
        "soil-temperature": "Soil Temperature: ",
    },
    "agriculture": _CLIMATE_LABELS,
    "env_station": {
        **_CLIMATE_LABELS,
        "soil-moisture": "Soil Moisture: ",
        "solar-radiation": "Solar Radiation: ",
        "rainfall": "Rainfall: ",
        "wind-speed": "Wind Speed: ",
        "atmospheric-pressure": "Atmospheric Pressure: ",
    },
    "parquesyjardines": _MOTION_LABELS,
    "BUS": _BUS_LABELS,
    "MICROBUS": _BUS_LABELS,
    "TAXI": {
        **_MOTION_LABELS,
        "co-index": "CO: ",
        "particles": ">Particles: ",
        "humidity": ">Humidity: ",
    },
    "vehicle_counter": _TRAFFIC_LABELS,
    "vehicle_speed": _TRAFFIC_LABELS,
}

STANDARD_RULES = RuleBook(
    tags=frozenset({*_NUMBER_LABELS, "PARKING", "panel"}),
    rules=(
        *(
            Rule(tag, *entry, NUMBER)
            for tag, labels in _NUMBER_LABELS.items()
            for entry in labels.items()
        ),
        *(
            Rule(tag, *entry, TEXT)
            for tag in _NUMBER_LABELS
            for entry in _STATUS_LABELS.items()
        ),
        Rule("env_station", "wind-direction", "Wind Direction: ", TEXT),
        Rule("env_station", "radiation-PAR", "Radiation PAR: ", TEXT),
        Rule("PARKING", "parking", "parking", ICON),
    ),
)
