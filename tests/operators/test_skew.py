import pytest

from loanlens.operators import skew
from loanlens.operators.cohorts import (
    fit_cohorts,
    with_cohort_statistics,
    with_group_aggregates,
)
from loanlens.operators.columns import derive_columns
from loanlens.operators.joins import BROADCAST_SETTING, Lookup, join_features, semi_join
from loanlens.operators.recipes import build_measures
from tests.support import MANY_PARTITIONS, assert_rows, get_physical_plan, settings


@pytest.fixture
def skewed(spark):
    """9000 rows in 24 partitions: a third share one key, a third have a null key, and the rest have unique keys."""
    no_broadcast = {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(
        spark, {skew.HOT_GROUP_SETTING: 100, **no_broadcast, **MANY_PARTITIONS}
    ):
        yield spark.range(9000, numPartitions=24).selectExpr(
            "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
        )


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def count_rows_by_route(df):
    routed_df = skew.route_by_group_size(
        df,
        ["key"],
        lambda small_df: derive_columns(small_df, {"hot": "false"}),
        lambda hot_df: derive_columns(hot_df, {"hot": "true"}),
    )
    return dict(routed_df.groupBy("hot").count().collect())


def test_routes_each_row_once_and_detects_null_hot_key(skewed):
    assert count_rows_by_route(skewed) == {True: 6000, False: 3000}


def test_routes_all_rows_as_hot_when_max_hot_keys_is_exceeded(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert count_rows_by_route(skewed) == {True: 9000}


def test_sampling_detects_hot_key_at_default_threshold(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key")
    assert skew.hot_keys(df, ["key"])["key"].to_pylist() == [-1]


def test_large_lookup_join_distributes_hot_keys_and_preserves_rows(spark, skewed):
    lookup = Lookup(
        spark.range(-1, 4500).selectExpr("id AS key", "id * 2 AS double_key"), ["key"]
    )
    joined_df = lookup.join_onto(skewed)
    assert not lookup.fits_broadcast
    assert_rows(
        joined_df,
        [
            (key, key * 2 if key is not None and key < 4500 else None)
            for (key,) in skewed.collect()
        ],
    )
    assert largest_task_share(joined_df) < 0.25


def test_repartition_with_salt_splits_only_hot_keys(skewed):
    doubled_df = skewed.union(skewed)
    result_df = skew.repartition_with_salt(doubled_df, ["key"])
    partition_counts_df = (
        result_df.selectExpr("key", "spark_partition_id() AS task")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert {row.key for row in partition_counts_df.where("count > 1").collect()} == {
        -1,
        None,
    }
    assert largest_task_share(result_df) < 0.25


def test_hot_key_in_single_partition_gets_multiple_salts(spark):
    df = spark.range(500_000, numPartitions=1).selectExpr("1 AS key", "id")
    assert (
        skew.salt_hot_keys(df, skew.hot_keys(df, ["key"]), ["key"])
        .select(skew.SALT)
        .distinct()
        .count()
        > 50
    )


def test_small_lookup_is_broadcast_and_size_estimate_includes_string_length(
    spark, table
):
    with settings(spark, {BROADCAST_SETTING: 1000}):
        assert not Lookup(
            table([("x" * 2000, 1)], "key string, n int"), ["key"]
        ).fits_broadcast
        small_lookup = Lookup(table([("x", 1)], "key string, n int"), ["key"])
    assert "hashpartitioning" not in get_physical_plan(
        small_lookup.join_onto(spark.range(9).selectExpr("STRING(id) AS key"))
    )


def test_null_keys_get_null_group_aggregates(table, either_route):
    rows = [(None, 1.0)] * 4 + [(1, 5.0), (1, None), (1, 1.0), (1, 0.0), (2, 4.0)]
    means = {None: None, 1: 2.0, 2: 4.0}
    expected = [(*row, means[row[0]]) for row in rows]
    input_df = table(rows, "key int, x double")
    assert_rows(
        with_cohort_statistics(input_df, ["key"], build_measures("", {"x": ["mean"]})),
        expected,
    )
    assert_rows(
        with_group_aggregates(input_df, ["key"], {"x_mean": "avg(x)"}), expected
    )


def test_fitted_cohorts_apply_to_new_rows(table):
    cohorts = fit_cohorts(
        table([(1, 2.0), (1, 4.0)], "key int, x double"),
        ["key"],
        build_measures("", {"x": ["median"]}),
    )
    assert_rows(
        cohorts.join_onto(table([(1, 99.0), (2, 5.0)], "key int, x double")),
        [(1, 99.0, 3.0), (2, 5.0, None)],
    )


def test_semi_join_does_not_fan_out_or_deduplicate_rows(table, either_route):
    df = table([(1,)] * 5 + [(2,), (None,)], "key int")
    assert_rows(
        semi_join(df, table([(1,), (1,), (3,), (None,)], "key int"), ["key"]),
        [(1,)] * 5,
    )


def test_join_features_preserves_entities_and_rejects_duplicate_columns(table):
    entities_df = table([(1, 0), (2, 0)], "key int, a int")
    assert_rows(
        join_features(entities_df, [table([(1, 5), (3, 6)], "key int, b int")], "key"),
        [(1, 0, 5), (2, 0, None)],
    )
    with pytest.raises(ValueError, match="'a'"):
        join_features(entities_df, [table([], "key int, A int")], "key")


def test_join_features_supports_wide_tables(spark):
    entities_df = spark.range(2).toDF("key")
    wide_df = spark.range(1).selectExpr(
        "id AS key", *(f"{i} AS c{i}" for i in range(150))
    )
    joined_df = join_features(entities_df, [wide_df], "key")
    assert joined_df.columns == wide_df.columns
    assert_rows(joined_df, [(0, *range(150)), (1, *[None] * 150)])
