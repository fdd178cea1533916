"""Helpers for building small test DataFrames and comparing results."""

import contextlib
import io
import json
import math
import os
from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetgauge import schemas
from streetgauge.sources.inputs import SCHEMAS, get_input_path

MIDNIGHT = datetime(2014, 7, 18)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(
    input_dir: str, table_names: Iterable[str] = tuple(SCHEMAS)
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each named table in ``input_dir``."""
    connection = duckdb.connect()
    for name in table_names:
        connection.read_parquet(get_input_path(input_dir, name)).create_view(name)
    return connection


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(schema: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def at(clock: str, days: int = 0) -> datetime:
    """Return the timestamp for ``clock`` (``HH:mm`` or ``HH:mm:ss``), ``days`` days after 2014-07-18."""
    return datetime.fromisoformat(f"{MIDNIGHT.date()} {clock}") + timedelta(days=days)


def reading(
    ts, value, title="s", measure="temperature", place=("41.23", "-5.555"), tags="air"
) -> tuple:
    """Build a reading row without the ID column."""
    return (title, tags, measure, *place, ts, float(value))


def readings_table(rows: Iterable[tuple], first_id: int = 1) -> DataFrame:
    """Create a readings DataFrame with sequential IDs, so that input order is arrival order."""
    return table(
        schemas.READINGS,
        [(reading_id, *row) for reading_id, row in enumerate(rows, first_id)],
    )


def marker(content, title="s", tags="air", **fields) -> dict:
    return {
        "title": title,
        "tags": tags,
        "latitude": "41.23",
        "longitude": "-5.555",
        "content": content,
        **fields,
    }


def make_snapshot(time: datetime, *markers: dict) -> str:
    return f"{time}~{json.dumps({'markers': markers})}"


def messages_table(values: Iterable[str | None], first_id: int = 1) -> DataFrame:
    """Create a messages DataFrame with sequential IDs, so that input order is arrival order."""
    return table(
        schemas.MESSAGES,
        [
            (message_id, None, value)
            for message_id, value in enumerate(values, first_id)
        ],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    collected = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in collected.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def rmse(predictions, actuals) -> float:
    return math.sqrt(np.mean(np.subtract(predictions, actuals) ** 2))


def metres(place: tuple, other_place: tuple) -> float:
    """Return the great-circle distance in metres between two coordinates, computed from the chord length."""

    def to_unit_vector(latitude, longitude):
        lat = math.radians(float(latitude))
        lon = math.radians(float(longitude))
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(1, math.dist(to_unit_vector(*place), to_unit_vector(*other_place)) / 2)
        )
    )


def assert_good_clustering(points: list[tuple]) -> None:
    """Assert that the ``(curve, clusterid, center)`` rows form a valid clustering.

    Each curve must be assigned to its nearest centre, cluster IDs must be ordered by centre mean, and the
    sum of squared errors must be below the single-cluster baseline unless all curves are identical.
    """
    curves = np.array([curve for curve, _, _ in points])
    centers = dict(
        sorted((clusterid, tuple(center)) for _, clusterid, center in points)
    )
    center_means = [np.mean(center) for center in centers.values()]
    assert np.all(np.diff(center_means) >= -1e-9)
    for curve, clusterid, center in points:
        assert tuple(center) == centers[clusterid]
        assert (
            math.dist(curve, center)
            <= min(math.dist(curve, other) for other in centers.values()) + 1e-9
        )
    if len(np.unique(curves, axis=0)) > 1:
        cost = sum(math.dist(curve, center) ** 2 for curve, _, center in points)
        assert cost < ((curves - curves.mean(axis=0)) ** 2).sum()


def assert_converged(points: list[tuple], k: int) -> None:
    """Assert that the clustering is valid, no cluster is empty, and each centre is the mean of its curves."""
    assert_good_clustering(points)
    expected_k = min(k, len({tuple(curve) for curve, _, _ in points}))
    assert {clusterid for _, clusterid, _ in points} == set(range(1, expected_k + 1))
    for _, clusterid, center in points:
        assert np.allclose(
            center, np.mean([curve for curve, c, _ in points if c == clusterid], axis=0)
        )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
