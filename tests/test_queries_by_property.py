"""Check invariants on full tables for queries that have more than one valid result."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from streetgauge.queries import (
    archive,
    archive_sql,
    days,
    days_sql,
    maps,
    maps_sql,
    means,
    means_sql,
    streams,
    streams_sql,
)
from streetgauge.queries.common_sql import bucket_means_sql
from tests.support import (
    assert_good_clustering,
    assert_same_rows,
    assert_converged,
    collect_rows,
)


def test_sample_row_counts_follow_poisson_distribution(spark, tables, sql):
    source = Counter(sql("SELECT folder, line FROM archive_lines"))
    sampled = Counter(collect_rows(archive.sample_archive_lines(spark, tables)))
    unique_rows = [row for row, count in source.items() if count == 1]
    counts = [
        (sampled.total(), 0.1 * source.total()),
        (
            sum(sampled[row] > 1 for row in unique_rows),
            (1 - 1.1 * math.exp(-0.1)) * len(unique_rows),
        ),
    ]
    assert sampled.keys() <= source.keys()
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) for count, expected in counts
    )
    assert sampled == Counter(collect_rows(archive.sample_archive_lines(spark, tables)))


def test_sampled_stats_approximate_full_table_stats(spark, tables, sql):
    sampled = {
        measure: stats
        for measure, *stats in collect_rows(
            archive.sampled_measure_stats(spark, tables)
        )
    }
    full_stats_sql = f"""WITH {archive_sql.ARCHIVE_CTES}
        SELECT measure, count(*), avg(value), stddev_samp(value), max(value) - min(value)
        FROM archived GROUP BY ALL HAVING count(*) > 100"""
    for measure, total, mean, stddev, value_range in sql(full_stats_sql):
        n, sampled_mean, sampled_stddev = sampled[measure]
        tolerance = 6 * stddev / math.sqrt(n) + 10 * value_range / n
        assert abs(n - 0.1 * total) <= 5 * math.sqrt(0.1 * total)
        assert abs(sampled_mean - mean) <= tolerance
        assert abs(sampled_stddev**2 - stddev**2) <= 2 * value_range * tolerance


def test_quantile_rank_error_is_within_one_percent(spark, tables, sql):
    values = {
        (m, day): v
        for m, day, v in sql(
            "SELECT measure, ts::DATE, list(value) FROM readings GROUP BY ALL"
        )
    }
    result = collect_rows(means.approx_value_quantiles(spark, tables))
    assert len(result) == len(values)
    for measure, day, n, *estimates in result:
        group_values = np.array(values[measure, day])
        assert n == len(group_values) and estimates == sorted(estimates)
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in group_values
            assert (group_values < estimate).sum() <= (probability + 0.01) * n + 1
            assert (group_values <= estimate).sum() >= (probability - 0.01) * n - 1


def test_distinct_place_estimates_are_within_five_percent(spark, tables, sql):
    places_by_key = defaultdict(list)
    for measure, day, *place in sql(
        "SELECT measure, ts::DATE, latitude, longitude FROM readings"
    ):
        if None not in place:
            places_by_key[measure, day].append(tuple(place))
    result = collect_rows(means.approx_distinct_places(spark, tables))
    assert len(result) == len(places_by_key)
    for measure, day, n, daily_estimate, cumulative_estimate in result:
        places_to_date = {
            place
            for (m, d), places in places_by_key.items()
            if m == measure and d <= day
            for place in places
        }
        assert n == len(places_by_key[measure, day])
        assert daily_estimate == pytest.approx(
            len(set(places_by_key[measure, day])), rel=0.05
        )
        assert cumulative_estimate == pytest.approx(len(places_to_date), rel=0.05)


def test_archive_days_are_clustered(spark, tables, sql):
    result = collect_rows(archive.archive_day_clusters(spark, tables))
    assert_same_rows([row[:2] for row in result], sql(archive_sql.ARCHIVE_DAY_CURVES))
    assert_good_clustering([row[1:] for row in result])


def test_place_days_are_clustered(spark, tables, sql):
    result = collect_rows(days.cluster_place_days(spark, tables))
    assert_same_rows([row[:4] for row in result], sql(days_sql.PLACE_DAY_CURVES))
    assert_good_clustering([row[3:] for row in result])


def test_refresh_clusters_exactly_the_complete_days(spark, tables, sql):
    result = collect_rows(archive.refresh_results(spark, tables))
    assert_same_rows(
        [row[:-1] for row in result], sql(archive_sql.ARCHIVE_DAY_SUMMARIES)
    )
    for *_, slots, _, cluster_id in result:
        assert cluster_id in (range(1, 7) if slots == 96 else [None])


def test_each_measure_converges_to_six_clusters(spark, tables, sql):
    curves = {
        (measure, day): curve for measure, day, curve in sql(days_sql.DAY_PROFILES)
    }
    by_measure = defaultdict(list)
    for measure, day, cluster_id, center in collect_rows(
        days.fit_day_clusters(spark, tables)
    ):
        by_measure[measure].append((curves.pop((measure, day)), cluster_id, center))
    assert by_measure and not curves
    for points in by_measure.values():
        assert_converged(points, 6)


def test_clustering_converges_and_reports_cost_for_each_k(spark, tables, sql):
    curves = {
        day: curve
        for measure, day, curve in sql(days_sql.DAY_PROFILES)
        if measure == "temperature"
    }
    result = collect_rows(days.choose_cluster_count(spark, tables))
    assert len(result) == 9 * len(curves)
    for k in range(2, 11):
        labels = {day: cluster_id for count, day, cluster_id, _ in result if count == k}
        centers = {
            c: np.mean([curves[day] for day in labels if labels[day] == c], axis=0)
            for c in set(labels.values())
        }
        assert_converged([(curves[day], c, centers[c]) for day, c in labels.items()], k)
        (cost,) = {cost for count, *_, cost in result if count == k}
        assert cost == pytest.approx(
            sum(((curves[day] - centers[c]) ** 2).sum() for day, c in labels.items())
        )


def test_first_cluster_center_is_mean_of_member_curves(spark, tables, sql):
    curves = {
        day: curve
        for measure, day, curve in sql(days_sql.DAY_PROFILES)
        if measure == "temperature"
    }
    members = days.fit_day_clusters(spark, tables).where(
        "measure = 'temperature' AND clusterid = 1"
    )
    mean = np.mean([curves[day] for (day,) in collect_rows(members, "day")], axis=0)
    assert_same_rows(days.fitted_center_curve(spark, tables), enumerate(mean.tolist()))


@pytest.mark.parametrize(
    ("query", "page_points"),
    [(maps.export_map_layers, None), (maps.map_layer_pages, 20)],
)
def test_map_layers_contain_all_plausible_points_in_order(
    spark, tables, sql, query, page_points
):
    expected = defaultdict(list)
    for measure, time, position, *point in sql(f"""
        SELECT measure, bucket_time, row_number() OVER (PARTITION BY measure, bucket_time ORDER BY latitude, longitude),
               lon, lat, p.value, coalesce(unit, ''), color
        FROM ({maps_sql.PLAUSIBLE_POINTS}) p
        JOIN ({maps_sql.COLORED_POINTS}) USING (measure, bucket_time, latitude, longitude)
        LEFT JOIN measure_units USING (measure) ORDER BY latitude, longitude"""):
        page = [math.ceil(position / page_points)] if page_points else []
        expected[measure, time, *page].append(point)
    layers = collect_rows(query(spark, tables))
    assert len(layers) == len(expected)
    for measure, *rest_of_key, point_count, geojson in layers:
        features = json.loads(geojson)["features"]
        assert point_count == len(features)
        for feature, (lon, lat, value, unit, color) in zip(
            features, expected[measure, *rest_of_key], strict=True
        ):
            properties = feature["properties"]
            assert feature["geometry"] == {"type": "Point", "coordinates": [lon, lat]}
            assert (properties["title"], properties["marker-color"]) == (
                measure.capitalize(),
                color,
            )
            assert float(properties["description"].removesuffix(unit)) == pytest.approx(
                value, abs=0.0500001
            )


def test_current_layer_contains_latest_means(spark, tables, sql):
    result = collect_rows(maps.current_map_layer(spark, tables))
    assert_same_rows([row[:-1] for row in result], sql(maps_sql.CURRENT_MAP_POINTS))
    coordinates = [json.loads(row[-1])["geometry"]["coordinates"] for row in result]
    assert (
        coordinates
        == [[float(longitude), float(latitude)] for latitude, longitude, *_ in result]
        != []
    )


def test_published_reading_ids_follow_arrival_order(spark, tables, sql):
    by_id = {
        reading_id: tuple(rest)
        for reading_id, *rest in collect_rows(
            streams.stream_feed_readings(spark, tables)
        )
    }
    assert [by_id[reading_id] for reading_id in sorted(by_id)] == sql(
        streams_sql.FEED_READINGS_IN_ORDER
    )


def test_running_means_drop_only_late_readings(spark, tables, sql):
    on_time_sql = "(SELECT * FROM readings QUALIFY ts >= max(ts) OVER (ORDER BY reading_id) - INTERVAL 30 MINUTES)"
    min_counts = {row[:4]: row[5] for row in sql(bucket_means_sql(on_time_sql))}
    batch_means = {row[:4]: row[4:] for row in sql(means_sql.BUCKET_MEANS)}
    result = {
        row[:4]: row[4:]
        for row in collect_rows(streams.stream_running_means(spark, tables))
    }
    assert min_counts.keys() <= result.keys() <= batch_means.keys()
    for key, (value, n) in result.items():
        assert min_counts.get(key, 1) <= n <= batch_means[key][1]
        assert n < batch_means[key][1] or math.isclose(
            value, batch_means[key][0], abs_tol=1e-9
        )
