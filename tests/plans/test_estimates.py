"""Test that approximate jobs match exact results within their error bounds."""

import math

import pytest
from loanlens.plans.payments.profiles import approx_distinct_loans
from tests.support import sample_dir

RANK_ERROR = 0.002


def is_near_quantile(estimate, values, quantile):
    values = sorted(value for value in values if value is not None)
    if not values:
        return estimate is None
    min_rank = max(math.floor((quantile - RANK_ERROR) * len(values)), 1)
    max_rank = min(math.ceil((quantile + RANK_ERROR) * len(values)) + 1, len(values))
    return values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_loans_ignores_duplicates_and_row_order(spark, tmp_path):
    payments_df = spark.read.parquet(
        f"{sample_dir('sf0.1')}/installments_payments.parquet"
    )
    payments_df.union(payments_df).repartition(5).write.parquet(
        f"{tmp_path}/installments_payments.parquet"
    )
    expected_df = approx_distinct_loans(spark, sample_dir("sf0.1"))
    actual_df = approx_distinct_loans(spark, str(tmp_path))
    assert actual_df.drop("n_rows").collect() == expected_df.drop("n_rows").collect()
