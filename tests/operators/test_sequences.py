import numpy as np
import pytest
from pyspark import TaskContext

from loanlens.functions.aggregates import (
    first_minus_last,
    first_non_null,
    last_non_null,
)
from loanlens.operators.columns import aggregate
from loanlens.operators.grouped import apply_to_groups
from loanlens.operators.ordering import descending
from loanlens.operators.sequences import (
    top_k_candidates,
    history_trends,
    latest_row_per_group,
    recent_trends,
    top_k_per_group,
)
from tests.support import assert_rows, get_physical_plan, settings

SCHEMA = "key int, t int, x double"


def slope(values):
    return float(np.polyfit(range(len(values)), values, 1)[0])


def test_top_k_sorts_nulls_last_and_gives_ties_distinct_ranks(table, either_route):
    df = table(
        [
            (1, None, 9.0),
            (1, 5, 1.0),
            (1, 5, 1.0),
            (1, 5, 1.0),
            (2, None, 3.0),
            (None, 1, 1.0),
        ],
        SCHEMA,
    )
    assert_rows(
        top_k_per_group(df, ["key"], ["t", "x"], 2),
        [(1, 5, 1.0, 1), (1, 5, 1.0, 2), (2, None, 3.0, 1)],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(9999).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 120
        )
    )
    assert "120, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("map_tasks", [4, 40])
def test_hot_key_final_reducer_input_does_not_grow_with_map_tasks(spark, map_tasks):
    df = spark.range(4000, numPartitions=map_tasks).selectExpr(
        "1 AS key", "id * 37 % 4000 AS x"
    )
    candidates = [
        row.x
        for row in top_k_candidates(df, ["key"], descending("x"), 3, heats=4).collect()
    ]
    assert len(candidates) == 4 * 3 and sorted(candidates)[-3:] == [3997, 3998, 3999]


def test_top_k_salts_only_hot_keys(spark):
    df = spark.range(400_000, numPartitions=6).selectExpr(
        "IF(id < 10, id % 2, 2) AS key", "id"
    )
    result = top_k_per_group(df, ["key"], ["id"], 2)
    assert_rows(
        result,
        [(0, 8, 1), (0, 6, 2), (1, 9, 1), (1, 7, 2), (2, 399_999, 1), (2, 399_998, 2)],
    )
    assert "_salt" in get_physical_plan(result) and "_salt" not in get_physical_plan(
        top_k_per_group(df.where("key < 2"), ["key"], ["id"], 2)
    )


def test_latest_row_per_group_takes_all_columns_from_same_row(table):
    df = table(
        [
            (1, 1, 7.0),
            (1, 2, None),
            (2, 3, None),
            (2, 3, 4.0),
            (2, None, 9.0),
            (3, None, 1.0),
        ],
        SCHEMA,
    )
    assert_rows(latest_row_per_group(df, ["key"], "t"), [(1, 2, None), (2, 3, 4.0)])


def test_first_and_last_skip_null_values_and_sort_null_times_last(table):
    df = table(
        [
            (1, 1, None),
            (1, 2, 5.0),
            (1, 3, 6.0),
            (1, 4, None),
            (1, None, 8.0),
            (2, 1, None),
        ],
        SCHEMA,
    )
    aggregations = {
        "first": first_non_null("x", ["t"]),
        "last": last_non_null("x", ["t"]),
        "change": first_minus_last("x", ["t"]),
        "first_descending": first_non_null("x", ["t"], descending=True),
        "last_descending": last_non_null("x", ["t"], descending=True),
    }
    assert_rows(
        aggregate(df, ["key"], aggregations),
        [(1, 5.0, 8.0, -3.0, 6.0, 8.0), (2, *[None] * 5)],
    )


def test_recent_trends_start_from_latest_row_and_propagate_nulls(table):
    df = table(
        [
            (1, 4, 1.0),
            (1, 3, 4.0),
            (1, 2, 2.0),
            (1, 1, None),
            (2, 1, 5.0),
            (3, 1, None),
        ],
        SCHEMA,
    )
    expected = [
        (1, 3.0, slope([1, 4, 2]), None),
        (2, 0.0, 0.0, 0.0),
        (3, None, None, None),
    ]
    assert_rows(recent_trends(df, ["key"], ["t"], ["x"], [2, 3, 9]), expected)


def test_history_trends_give_duplicate_rows_distinct_positions(table, either_route):
    series = [(t // 3, float(t * t % 7 // 3)) for t in range(40)]
    rows = (
        [(1, *point) for point in series]
        + [(2, 1, 5.0)]
        + [(3, t, 0.1) for t in range(7)]
    )
    expected = [
        (1, 40, slope([x for _, x in sorted(series)])),
        (2, 1, 0.0),
        (3, 7, 0.0),
    ]
    assert_rows(history_trends(table(rows, SCHEMA), ["key"], ["t"], ["x"]), expected)


def test_apply_to_groups_passes_complete_groups_across_arrow_batches(spark, table):
    def summarize_group(group):
        return (
            {"n": len(group), "total": group.x.sum()} if group.x.notna().any() else {}
        )

    rows = [(key, t, float(t)) for key in range(1, 9) for t in range(key)] + [
        (9, 1, None),
        (None, 1, 1.0),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result = apply_to_groups(
            table(rows, SCHEMA), ["key"], summarize_group, "n bigint, total double"
        )
        assert_rows(
            result,
            [(key, key, key * (key - 1) / 2) for key in range(1, 9)]
            + [(9, None, None)],
        )


def test_apply_to_groups_isolates_hot_key_in_one_task_and_prunes_columns(spark):
    def summarize_group(group):
        partition_id = TaskContext.get().partitionId()
        return {
            "n": len(group),
            "total": group.x.sum(),
            "width": group.shape[1],
            "task": partition_id,
        }

    df = spark.range(250_020).selectExpr(
        "greatest(id - 249999, 0) AS key", "id AS x", "'unused' AS note"
    )
    result = apply_to_groups(
        df,
        ["key"],
        summarize_group,
        "n int, total bigint, width int, task int",
        columns=["x"],
    )
    hot_key_row, *other_rows = sorted(result.collect())
    assert hot_key_row[:4] == (0, 250_000, sum(range(250_000)), 2)
    assert len(other_rows) == 20 and hot_key_row.task not in {
        row.task for row in other_rows
    }
