from collections import Counter
from itertools import pairwise

import pytest

from loanlens.modeling.folds import FoldConfig


@pytest.fixture
def rows(spark):
    return spark.range(1010).selectExpr(
        "id", "IF(id < 1003, INT(id % 10 = 0), NULL) AS label"
    )


def assign_folds_by_id(df, config):
    return {
        row.id: row.fold for row in sorted(config.assign(df, "id", "label").collect())
    }


def test_folds_are_shuffled_and_remainder_goes_to_first_folds(rows):
    folds = list(assign_folds_by_id(rows, FoldConfig()).values())
    assert Counter(folds) == {1: 201, 2: 201, 3: 201, 4: 200, 5: 200}
    assert 0.15 < sum(a == b for a, b in pairwise(folds)) / len(folds) < 0.25


def test_folds_depend_on_seed_but_not_on_partitioning_or_labels(rows, many_partitions):
    modified_df = rows.selectExpr("id", "1 - label AS label").repartition(7)
    assert (
        assign_folds_by_id(rows, FoldConfig())
        == assign_folds_by_id(modified_df, FoldConfig())
        != assign_folds_by_id(rows, FoldConfig(seed=1))
    )


def test_stratified_folds_split_each_class_evenly(rows, many_partitions):
    sizes = Counter(
        (row.label, row.fold)
        for row in FoldConfig(stratified=True).assign(rows, "id", "label").collect()
    )
    assert [sizes[1, fold] for fold in range(1, 6)] == [21, 20, 20, 20, 20]
    assert [sizes[0, fold] for fold in range(1, 6)] == [181, 181, 180, 180, 180]
