import numpy as np
import pandas as pd
import pytest

from loanlens.operators.columns import derive_columns, drop_columns, melt, union_by_name
from loanlens.operators.narrowing import (
    narrow,
    profile_numeric_columns,
    restore_original_types,
)
from loanlens.operators.rowwise import ROW_STATISTICS, with_row_statistics
from tests.support import assert_rows


def test_derived_columns_can_reference_earlier_steps(table):
    assert_rows(
        derive_columns(
            table([(1,)], "a int"), {"a": "a + 1", "b": "a"}, {"c": "a * 10 + b"}
        ),
        [(2, 1, 21)],
    )


def test_drop_columns_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="'typo'"):
        drop_columns(table([], "a int, b int"), ["a", "typo"])


def test_union_by_name_aligns_columns_and_keeps_duplicates(table):
    result = union_by_name(
        [
            table([(1, 2)], "a int, b int"),
            table([(2, 1)], "b int, a int"),
            table([(3,)], "a int"),
        ]
    )
    assert_rows(result, [(1, 2), (1, 2), (3, None)])


def test_melt_keeps_nulls(table):
    result = melt(
        table([(7, 1, None)], "id int, a int, b double"),
        ["id"],
        ["a", "b"],
        "value",
        "DOUBLE",
    )
    assert_rows(result, [(7, "a", 1.0), (7, "b", None)])


def test_row_statistics_match_pandas(table):
    rng = np.random.default_rng(1)
    values = np.where(
        rng.random((60, 6)) < 0.4, np.nan, rng.integers(0, 9, (60, 6)) / 7
    )
    pdf = pd.DataFrame([*values, [np.nan] * 6, [0.1] * 6], columns=list("abcdef"))
    transposed = pdf.T
    expected = pdf.assign(
        count=transposed.count(),
        sum=transposed.sum(),
        strict_sum=transposed.sum(skipna=False),
        min=transposed.min(),
        max=transposed.max(),
        mean=transposed.mean(),
        median=transposed.median(),
        variance=transposed.var(ddof=0),
        kurtosis=transposed.kurtosis(),
    )
    expected_rows = (
        expected.astype(object).where(expected.notna(), None).values.tolist()
    )
    df = table(
        [row[:6] for row in expected_rows], ", ".join(f"{name} double" for name in pdf)
    )
    assert_rows(
        with_row_statistics(df, list(pdf), {name: name for name in ROW_STATISTICS}),
        expected_rows,
    )


DOWNCAST_CASES = {
    "below_edge bigint": ([0, 126], "tinyint"),
    "on_upper_edge int": ([0, 127], "smallint"),
    "on_lower_edge int": ([-128, 0], "smallint"),
    "medium bigint": ([None, 40_000], "int"),
    "huge bigint": ([1, 2**63 - 1], "bigint"),
    "halves double": ([0.5, -2049.0], "float"),
    "tenths double": ([0.1, 1.0], "double"),
    "beyond_float double": ([1e300, 0.0], "double"),
    "no_integers int": ([None, None], "int"),
    "no_doubles double": ([None, None], "double"),
}


def test_downcast_picks_smallest_lossless_type_and_is_reversible(
    spark, table, tmp_path
):
    df = table(
        zip(["a", None], *(values for values, _ in DOWNCAST_CASES.values())),
        ", ".join(["text string", *DOWNCAST_CASES]),
    )
    narrow(df).write.parquet(str(tmp_path / "narrow"))
    stored_df = spark.read.parquet(str(tmp_path / "narrow"))
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "string",
        *(dtype for _, dtype in DOWNCAST_CASES.values()),
    ]
    assert restore_original_types(stored_df).dtypes == df.dtypes
    assert restore_original_types(stored_df).collect() == df.collect()


def test_profiling_handles_empty_table(table):
    assert_rows(
        profile_numeric_columns(table([], "a int, b string")),
        [("a", 0, None, None, "int")],
    )


def test_downcast_leaves_non_numeric_table_unchanged(table):
    assert_rows(narrow(table([("a",)], "text string")), [("a",)])


def test_downcast_profiles_and_writes_rows_in_single_job(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "narrowing")
    try:
        downcast_df = narrow(
            spark.range(300, numPartitions=4).selectExpr("id", "DOUBLE(id) / 2 AS half")
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("narrowing")) == 1
    assert downcast_df.dtypes == [("id", "smallint"), ("half", "float")]
    assert len(downcast_df.inputFiles()) == 4 and all(
        path.endswith(".parquet") for path in downcast_df.inputFiles()
    )
