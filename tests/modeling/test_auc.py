import numpy as np
import pytest

from loanlens.modeling import auc
from loanlens.modeling.auc import roc_auc, roc_auc_by_position, approx_roc_auc_by_group
from tests.modeling.planted import pairwise_auc
from tests.support import assert_rows, get_physical_plan, settings


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    labels = (rng.random(3000) < 0.2).astype(int).tolist()
    return {
        "small": [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (None, 0.3), (1, None)],
        "constant": [(0, 1.0), (1, 1.0), (0, 1.0)],
        "one class": [(1, 0.2), (1, 0.4)],
        "signed zeros": [(0, 0.0), (1, -0.0)],
        "smooth": [(label, rng.normal(label)) for label in labels],
        "mostly tied": [
            (label, float(round(rng.normal(label) / 2))) for label in labels
        ],
        "crowded": [(label, 1e6 + rng.normal(label) * 1e-6) for label in labels]
        + [(1, -1e300)],
    }


@pytest.fixture(scope="module")
def scores(table, groups):
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    return table(rows, "name string, label int, score double").repartition(4)


def test_exact_auc_matches_pairwise_reference(scores, groups, many_partitions):
    result = roc_auc(scores, ["name"], "label", "score")
    assert_rows(
        result.select("name", "auc"),
        [(name, pairwise_auc(pairs)) for name, pairs in groups.items()],
    )
    assert_rows(result.where("name = 'small'"), [("small", 2, 2, 3, 0.875)])


def test_exact_auc_without_grouping_keys(scores, groups, many_partitions):
    all_pairs = [pair for pairs in groups.values() for pair in pairs]
    assert roc_auc(scores, [], "label", "score").first().auc == pytest.approx(
        pairwise_auc(all_pairs)
    )


def test_approx_auc_is_within_error_bound_across_distributions(scores, groups):
    estimates = {
        row.name: row.auc
        for row in approx_roc_auc_by_group(scores, ["name"], "label", "score").collect()
    }
    assert estimates == pytest.approx(
        {name: pairwise_auc(pairs) for name, pairs in groups.items()}, abs=0.0012
    )


@pytest.mark.parametrize("band", [0.25, 1000.0])
def test_score_bucketing_gives_same_auc_without_range_partitioning(
    spark, scores, band, many_partitions
):
    for keys in (["name"], []):
        bucketed_df = roc_auc(scores, keys, "label", "score", band)
        assert "rangepartitioning" not in get_physical_plan(bucketed_df)
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
            assert sorted(bucketed_df.collect()) == sorted(
                roc_auc(scores, keys, "label", "score").collect()
            )


@pytest.mark.parametrize("band", [0.25, 1000.0])
def test_auc_is_computed_per_array_position(table, groups, band, many_partitions):
    columns = [groups[name][:3000] for name in ("smooth", "mostly tied", "crowded")]
    rows = [(pairs[0][0], [score for _, score in pairs]) for pairs in zip(*columns)] + [
        (None, [0.0] * 3)
    ]
    result = roc_auc_by_position(
        table(rows, "label int, scores array<double>").repartition(4),
        "label",
        "scores",
        band,
    )
    assert_rows(
        result.select("place", "auc"), list(enumerate(map(pairwise_auc, columns)))
    )
    assert "Generate" not in get_physical_plan(result)


def test_batch_is_shuffled_as_sorted_distinct_scores_with_int32_counts(
    table, monkeypatch
):
    captured, count_pairs = [], auc._pairs_in_arrays
    monkeypatch.setattr(
        auc,
        "_pairs_in_arrays",
        lambda packed, keys: captured.append(packed) or count_pairs(packed, keys),
    )
    rows = [
        (1, [0.5]),
        (0, [0.5]),
        (0, [0.0]),
        (0, [0.5]),
        (1, [-0.0]),
        (1, [0.75]),
        (2, [0.75]),
        (None, [0.25]),
    ]
    result = roc_auc_by_position(
        table(rows, "label int, scores array<double>"), "label", "scores", 1.0
    )
    assert_rows(result, [(0, 3, 3, 3, 5.5 / 9)])
    assert [row[2:] for row in captured[0].collect()] == [
        ([0.0, 0.5, 0.75], [1, 1, 1], [1, 2, 0])
    ]
    assert captured[0].dtypes[3:] == [
        ("positives", "array<int>"),
        ("negatives", "array<int>"),
    ]
