from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from loanlens.operators import ordering
from loanlens.operators.ordering import (
    ascending,
    descending,
    first_rows,
    sorted_runs,
    with_row_index,
)
from tests.support import MANY_PARTITIONS, assert_rows, settings


def nulls_last(value):
    return (value is None, value or 0)


@hypothesis_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.none() | st.integers(-9, 9)),
        min_size=20,
        max_size=80,
    )
)
def test_sorted_runs_returns_run_length_group_size_and_offset(spark, table, rows):
    expected = []
    for (key, value), run_length in Counter(rows).items():
        group = sorted((x for row_key, x in rows if row_key == key), key=nulls_last)
        expected.append((key, value, run_length, len(group), group.index(value)))
    with settings(spark, MANY_PARTITIONS):
        assert_rows(
            sorted_runs(table(rows, "key int, x int"), ["key"], ["x"]), expected
        )


def test_row_index_is_global_without_grouping_keys(spark, many_partitions):
    df = spark.range(500).selectExpr("id", "IF(id % 9 = 0, NULL, id % 4) AS level")
    result = with_row_index(df, [], [*descending("level"), *ascending("id")], "place")
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.level is None, -(row.level or 0), row.id)
    )
    assert result.collect() == [(*row, index) for index, row in enumerate(sorted_rows)]


def test_row_index_restarts_per_group_and_hot_key_spans_partitions(
    spark, many_partitions
):
    df = spark.range(400).selectExpr(
        "id", "CASE WHEN id < 300 THEN 1 WHEN id < 399 THEN NULL ELSE 2 END AS key"
    )
    result = with_row_index(df, ["key"], ascending("id"), "place")
    first_id_by_key = {1: 0, None: 300, 2: 399}
    assert_rows(
        result, [(*row, row.id - first_id_by_key[row.key]) for row in df.collect()]
    )
    assert (
        result.where("key = 1").selectExpr("spark_partition_id()").distinct().count()
        > 3
    )


def test_first_rows_sorts_by_all_columns_and_keeps_duplicates(table):
    df = table([(None, 0), (2, 1), (1, None), (1, 5), (1, 5)], "a int, b int")
    assert first_rows(df, 3).collect() == [(1, 5), (1, 5), (1, None)]


@pytest.mark.parametrize(
    ("limit", "cutoff_rank"),
    [(3, 200), (900, 200), (900, 2)],
    ids=["few", "into the copies", "cutoff too low"],
)
def test_first_rows_handles_large_table_with_many_duplicates(
    spark, monkeypatch, limit, cutoff_rank
):
    monkeypatch.setattr(ordering, "_SAMPLED_UP_TO_CUTOFF", cutoff_rank)
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 1, id % 11) AS a", "IF(id % 3 < 2, NULL, id % 500) AS b"
    )
    expected = sorted(df.collect(), key=lambda row: (row.a, nulls_last(row.b)))[:limit]
    assert first_rows(df, limit).collect() == expected
