from streetgauge.operators import joins
from tests.support import assert_same_rows, get_query_plan, table


def test_broadcasts_only_within_size_limit(spark):
    left_df = spark.range(100)
    right_df = spark.range(100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in get_query_plan(
            left_df.join(joins.broadcast_if_small(right_df), "id")
        )
        shuffle_join_df = left_df.join(
            joins.broadcast_if_small(right_df, limit=50), "id"
        )
        assert (
            "Broadcast" not in get_query_plan(shuffle_join_df)
            and shuffle_join_df.count() == 100
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tiled_join_returns_each_pair_once():
    left = [("crowded", n) for n in range(40)] + [
        ("calm", 1),
        ("calm", 1),
        ("alone", 1),
        (None, 1),
    ]
    right = [("crowded", n) for n in range(25)] + [("calm", 2), (None, 2)]
    input_dfs = table("key string, a int", left), table("key string, b int", right)
    assert_same_rows(
        joins.find_skewed_keys(*input_dfs, ["key"], tile=10), [("crowded", 4, 3)]
    )
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    ]
    assert_same_rows(joins.tiled_join(*input_dfs, ["key"], tile=10), expected)


def test_null_safe_anti_join_matches_null_keys():
    left_df = table("a int, b int", [(1, None), (None, 1), (1, 1)])
    right_df = table("a int, b int", [(1, None)])
    assert_same_rows(
        joins.null_safe_anti_join(left_df, right_df, ["a", "b"]), [(None, 1), (1, 1)]
    )
