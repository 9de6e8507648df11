"""Test the arrears reports against hand-computed results for four loans and one credit card."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanlens.plans.portfolio.arrears import (
    PRODUCTS,
    arrears_roll_rates,
    vintage_curves,
)
from tests.support import assert_rows, sample_dir

# (month, days past due) snapshots, keyed by product and loan ID.
SNAPSHOTS = {
    "loan": {
        1: [(-12, 0), (-11, 0), (-11, 40), (-10, 0)],
        2: [(-5, 0), (-4, 0)],
        3: [(-9, 0), (-8, 30), (-7, None), (-6, 95), (None, 500)],
        4: [(-4, 0), (-1, 0)],
    },
    "card": {1: [(-13, 31)]},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("portfolio")
    for product, table_name in PRODUCTS.items():
        records = [
            {
                "sk_id_prev": loan_id,
                "sk_id_curr": 1,
                "months_balance": month,
                "sk_dpd": days_past_due,
            }
            for loan_id, snapshots in SNAPSHOTS[product].items()
            for month, days_past_due in snapshots
        ]
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), path / f"{table_name}.parquet"
        )
    return str(path)


def test_roll_rates_use_worst_arrears_in_consecutive_months_only(spark, folder):
    expected = [("loan", 1, to_bucket, 1, 1 / 3) for to_bucket in (1, 2, 3)]
    assert_rows(arrears_roll_rates(spark, folder), [*expected, ("loan", 3, 1, 1, 1.0)])


def test_vintage_curves_censor_loans_no_longer_observed(spark, folder):
    expected = [
        ("loan", -12, 1, 1, 4, 0.25),
        ("loan", -12, 3, 1, 2, 1 - 0.75 * 0.5),
        ("card", -24, 0, 1, 1, 1.0),
    ]
    assert_rows(vintage_curves(spark, folder), expected)
