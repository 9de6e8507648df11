"""Test the binned reports against hand-computed results for eight training and four test applications."""

from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanlens.plans.scoring.bands import (
    approval_cutoffs,
    feature_drift,
    weight_of_evidence,
)
from tests.support import assert_rows, sample_dir

# Three of the four lowest-scoring applications default; none of the four highest-scoring do.
TRAINING = [
    (0.1, 1),
    (0.2, 1),
    (0.3, 0),
    (0.4, 1),
    (0.5, 0),
    (0.6, 0),
    (0.7, 0),
    (0.8, 0),
]
NEW_SCORES = [0.15, 0.25, 0.35, None]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("bands")
    for split, rows, first_id in (
        ("train", TRAINING, 0),
        ("test", [(score, None) for score in NEW_SCORES], 100),
    ):
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/application_{split}.parquet")
        records = [
            {
                "sk_id_curr": applicant_id,
                "amt_income_total": 1.0,
                "ext_source_2": score,
                "target": target,
            }
            for applicant_id, (score, target) in enumerate(rows, first_id)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), path / f"application_{split}.parquet"
        )
    return str(path)


def test_weight_of_evidence_uses_smoothed_repaid_and_defaulted_proportions(
    spark, folder
):
    proportions = [(1.5 / 6, 3.5 / 4), (4.5 / 6, 0.5 / 4)]
    low_woe, high_woe = (log(repaid / defaulted) for repaid, defaulted in proportions)
    information_value = 0.625 * (high_woe - low_woe)
    report_df = weight_of_evidence(spark, folder, n_bins=2).where(
        "feature = 'ext_source_2'"
    )
    expected = [
        (1, 0.1, 0.4, 1, 3, low_woe, information_value),
        (2, 0.5, 0.8, 4, 0, high_woe, information_value),
    ]
    assert_rows(report_df.drop("feature", "category"), expected)


def test_feature_drift_detects_new_nulls_and_shift_to_lower_bin(spark, folder):
    proportions = [
        (4.5 / 9.5, 3.5 / 5.5),
        (4.5 / 9.5, 0.5 / 5.5),
        (0.5 / 9.5, 1.5 / 5.5),
    ]
    psi = sum(
        (baseline - current) * log(baseline / current)
        for baseline, current in proportions
    )
    report_df = feature_drift(spark, folder, n_bins=2).where("feature = 'ext_source_2'")
    assert_rows(report_df, [("ext_source_2", 3, 1, 0.0, 0.25, psi)])


def test_upper_bin_cutoff_excludes_all_defaults_and_approves_four_of_five_good_loans(
    spark, folder
):
    expected = [
        ("ext_source_2", 1, 0.1, 8, 1.0, 3 / 8, 0.0),
        ("ext_source_2", 2, 0.5, 4, 0.5, 0.0, 0.8),
    ]
    assert_rows(approval_cutoffs(spark, folder, n_bins=2), expected)
