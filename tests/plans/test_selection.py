"""Test the jobs that bin, prune and blend tables from upstream stages."""

import numpy as np
import pandas as pd
import pytest

from loanlens.modeling.design import FeatureSpec
from loanlens.plans.scoring.selection import bin_table
from tests.support import assert_rows

MEMBERS = ["boosted", "forest", "network"]


def to_pandas_by_applicant(arrow_table):
    return arrow_table.to_pandas().set_index("sk_id_curr").sort_index().astype(float)


def test_saved_bins_apply_to_new_rows_without_refitting(table, outputs):
    feature_spec = FeatureSpec("id", "label", ["kind"])
    schema = "id int, label int, x double, kind int"
    bin_table(table([(1, 0, 1.0, 4), (2, 1, 5.0, 6)], schema), feature_spec, outputs, 8)
    bin_table(
        table([(3, 1, 9.0, 5), (4, None, -9.0, 6)], schema),
        feature_spec,
        outputs,
        8,
        refit=False,
    )
    assert_rows(
        outputs.table("binned_predictors").read(), [(3, 1, 0, 2), (4, None, 2, 1)]
    )
    with pytest.raises(ValueError, match="differ in the predictors"):
        bin_table(table([], schema).drop("x"), feature_spec, outputs, 8, refit=False)
