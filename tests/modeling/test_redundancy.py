import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loanlens.modeling.design import FeatureSpec
from loanlens.modeling.redundancy import SelectionResult, evaluate_predictors
from tests.support import assert_same_rows


def reference_verdicts(features: pd.DataFrame, categorical) -> list[tuple]:
    """Compute the expected feature selection results from pairwise correlations in pandas."""
    non_null = features.notna().astype(int)
    correlations = features.corr()
    overlap = non_null.T @ non_null
    counts = non_null.sum()
    redundant = (correlations.abs() > 0.95) & (
        10 * overlap >= 9 * (np.add.outer(counts.values, counts.values) - overlap)
    )
    selected, results = [], []
    for name in sorted(features, key=lambda name: (-counts[name], name)):
        correlated = (
            set()
            if name in categorical
            else set(redundant.index[redundant[name]]) - set(categorical)
        )
        redundant_with = next(
            (other for other in selected if other in correlated), None
        )
        if features[name].nunique(dropna=False) < 2:
            results.append((name, counts[name], "constant", None, None))
        elif redundant_with:
            results.append(
                (
                    name,
                    counts[name],
                    "redundant",
                    redundant_with,
                    correlations.at[name, redundant_with],
                )
            )
        else:
            selected.append(name)
            results.append((name, counts[name], "kept", None, None))
    return results


def test_classifies_redundant_constant_and_borderline_features(spark):
    rng = np.random.default_rng(2)
    row_index = np.arange(1000)
    x, y = rng.normal(size=(2, 1000))
    columns = {
        "a": x,
        "b_mirror": -x - 0.25 * y,
        "c_twin_of_a_dropped_one": x + 0.5 * y,
        "far_from_zero": 1e9 + x,
        "just_enough": np.where(row_index < 900, x, np.nan),
        "too_few": np.where(row_index < 899, x, np.nan),
        "flat_where_shared_1": np.select(
            [row_index == 0, row_index == 1], [5, np.nan], 0.1
        ),
        "flat_where_shared_2": np.select(
            [row_index == 0, row_index == 1], [np.nan, 5], 0.7
        ),
        "one_value": np.full(1000, 0.1),
        "one_value_or_none": np.where(row_index < 5, 1.0, np.nan),
        "no_value": np.full(1000, np.nan),
        "code": row_index % 7.0,
        "like_the_code": row_index % 7.0,
    }
    features = pd.DataFrame(columns)
    unlabeled = pd.DataFrame(
        rng.normal(size=(50, len(columns))) * 1e6, columns=list(columns)
    )
    pdf = pd.concat(
        [features.assign(label=0.0), unlabeled], ignore_index=True
    ).reset_index(names="id")
    results = evaluate_predictors(
        spark.createDataFrame(pdf).replace(np.nan, None),
        FeatureSpec("id", "label", ["code"]),
    )
    assert_same_rows(
        results, reference_verdicts(features, ["code"]), SelectionResult._fields
    )
    assert {result.feature for result in results if result.twin} == {
        "b_mirror",
        "far_from_zero",
        "just_enough",
    }


def test_all_predictors_are_constant_without_labeled_rows(table):
    df = table([(1, None, 1.0), (2, None, 2.0)], "id int, label int, x double")
    assert evaluate_predictors(df, FeatureSpec("id", "label")) == [
        SelectionResult("x", 0, "constant")
    ]
