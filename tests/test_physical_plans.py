"""Tests that physical plans keep the optimisations needed to scale to large inputs."""

import re

import pytest

from streetgauge.operators.spatial import compare_with_neighbors
from streetgauge.queries import days, feed, maps_sql
from streetgauge.sources.inputs import load
from tests.support import assert_same_rows, get_query_plan


def test_messages_are_parsed_once(spark, tables):
    assert get_query_plan(feed.extract_readings(spark, tables)).count("from_json") == 1


def test_scan_pushes_down_measure_filter_and_prunes_columns(spark, tables):
    plan = get_query_plan(days.days_against_centers(spark, tables))
    (scan,) = (block for block in plan.split("\n\n") if "readings.parquet" in block)
    assert (
        "EqualTo(measure,temperature)" in scan
        and "title" not in scan
        and "reading_id" not in scan
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_neighbor_pairs_are_aggregated_before_shuffle(spark, tables, sql, crowd):
    comparison_df = compare_with_neighbors(
        load(spark, tables, "stored_means"), crowd=crowd
    )
    post_join_plan = get_query_plan(comparison_df).partition("Join")[0]
    assert post_join_plan.count("Exchange") == 1
    assert post_join_plan.index("Exchange") < post_join_plan.index(
        "ObjectHashAggregate"
    )
    assert_same_rows(comparison_df, sql(maps_sql.NEIGHBOR_COMPARISON))
