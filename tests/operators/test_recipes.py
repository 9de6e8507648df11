import random
import statistics

import numpy as np
import pytest

from loanlens.operators.recipes import Measure, build_measures, summarize
from tests.support import assert_rows, get_physical_plan

SCHEMA = "entity int, parent int, x double, n bigint"


def central_moment(values, order):
    return np.mean((np.array(values) - np.mean(values)) ** order)


def reference_statistic(statistic, raw_values):
    values = [value for value in raw_values if value is not None]
    moments_defined = len(set(values)) > 1 and len(values) == len(raw_values)
    aggregators = {
        "size": lambda: len(raw_values),
        "count": lambda: len(values),
        "nunique": lambda: len(set(values)),
        "sum": lambda: sum(values),
        "min": lambda: min(values, default=None),
        "max": lambda: max(values, default=None),
        "mean": lambda: statistics.fmean(values) if values else None,
        "median": lambda: statistics.median(values) if values else None,
        "var": lambda: statistics.variance(values) if len(values) > 1 else None,
        "std": lambda: statistics.stdev(values) if len(values) > 1 else None,
        "skew": lambda: (
            central_moment(values, 3) / central_moment(values, 2) ** 1.5
            if moments_defined
            else None
        ),
        "kurt": lambda: (
            central_moment(values, 4) / central_moment(values, 2) ** 2 - 3
            if moments_defined
            else None
        ),
        "iqr": lambda: (
            None
            if None in raw_values
            else np.subtract(*np.percentile(values, [75, 25]))
        ),
    }
    return aggregators[statistic]() if raw_values else None


@pytest.fixture(scope="module")
def history():
    """Return rows for random groups plus single-row, constant, all-null, partly null and null-key groups."""
    rng = random.Random(3)
    rows = [
        (
            rng.randrange(4),
            rng.randrange(3),
            rng.randrange(20) / 4,
            rng.randrange(-70, 70),
        )
        for _ in range(90)
    ]
    rows += [(10, 1, 2.5, 2**40)]
    rows += [(11, parent, 0.1, 5) for parent in (0, 0, 0, 1, 1, 1, 2)]
    rows += [(12, 1, None, None)] * 5
    rows += [(13, 0, 1.0, -1), (13, 0, None, 63), (13, 2, 4.0, -1), (13, 2, 9.0, None)]
    return rows + [(None, 1, 7.0, 7)] * 4


def expected_summary(history, measures):
    def get_values(entity, measure):
        column_index = 2 if measure.value == "`x`" else 3
        return [
            row[column_index]
            for row in history
            if row[0] == entity and (measure.where is None or row[1] == 1)
        ]

    entities = {row[0] for row in history} - {None}
    return [
        (
            entity,
            *(
                reference_statistic(m.statistic, get_values(entity, m))
                for m in measures
            ),
        )
        for entity in entities
    ]


def test_filtered_and_unfiltered_statistics_match_brute_force(
    table, history, either_route
):
    agg_spec = {
        "x": "size count nunique sum min max mean median var std skew kurt iqr".split(),
        "n": ["nunique", "median", "sum"],
    }
    measures = build_measures("all_", agg_spec) + build_measures(
        "some_", agg_spec, "parent = 1"
    )
    result = summarize(table(history, SCHEMA).repartition(3), ["entity"], measures)
    assert result.columns[:3] == ["entity", "all_x_size", "all_x_count"]
    assert_rows(result, expected_summary(history, measures))


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="mode"):
        Measure("x_mode", "x", "mode")


def test_filtered_aggregates_and_distinct_counts_of_unique_column_use_one_shuffle(
    spark,
):
    df = spark.range(100).selectExpr("id", "id % 7 AS entity")
    agg_spec = {"id": ["mean", "sum", "nunique"]}
    measures = [
        measure
        for limit in (10, 20, 30)
        for measure in build_measures(f"below{limit}_", agg_spec, f"id < {limit}")
    ]
    plan = get_physical_plan(summarize(df, ["entity"], measures, unique=["id"]))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
