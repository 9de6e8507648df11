import random
from statistics import fmean, variance

import pytest

from loanlens.operators.as_of import History, with_features_as_of
from loanlens.operators.recipes import build_measures
from tests.support import assert_rows, get_physical_plan

EVENTS = "key int, day double, x double"
MOMENTS = "key int, day int"
REFERENCE_AGGREGATES = {
    "count": len,
    "sum": sum,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
    "mean": lambda values: fmean(values) if values else None,
    "var": lambda values: variance(values) if len(values) > 1 else None,
    "nunique": lambda values: len(set(values)),
}
RECENT_STATISTICS = [name for name in REFERENCE_AGGREGATES if name != "nunique"]


def reference_features(values, statistics):
    non_null = [value for value in values if value is not None]
    return (
        [len(values), *(REFERENCE_AGGREGATES[name](non_null) for name in statistics)]
        if values
        else [None] * (1 + len(statistics))
    )


def test_as_of_features_match_reference_over_prior_events(table, many_partitions):
    rng = random.Random(4)
    days = [None, float("nan"), float("inf"), -1e300, *(i / 2 for i in range(-40, 10))]
    values = [None, *(1e6 + i / 10 for i in range(5))]
    events = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice(days), rng.choice(values))
        for _ in range(150)
    ]
    events += [(4, 0.0, None)]
    observations = [
        (key, day) for key in (1, 1, 2, 3, 4, 5, None) for day in (None, *range(-22, 8))
    ]
    measures_by_lookback = {
        None: build_measures("all_", {"x": ["size", *REFERENCE_AGGREGATES]}),
        3: build_measures("recent_", {"x": ["size", *RECENT_STATISTICS]})
        + build_measures("high_", {"x": ["size", "sum"]}, "x > 1000000.25"),
    }
    expected = []
    for key, day in observations:
        prior_events = [
            (event_day, x)
            for event_key, event_day, x in events
            if event_key == key
            and None not in (key, day, event_day)
            and event_day < day
        ]
        recent = [x for event_day, x in prior_events if event_day >= day - 3]
        high_features = reference_features(
            [x for x in recent if x and x > 1000000.25], ["sum"]
        )
        all_time_features = reference_features(
            [x for _, x in prior_events], REFERENCE_AGGREGATES
        )
        expected.append(
            (
                key,
                day,
                *all_time_features,
                *reference_features(recent, RECENT_STATISTICS),
                *high_features,
            )
        )
    history = History(table(events, EVENTS).repartition(3), "day", measures_by_lookback)
    assert_rows(
        with_features_as_of(table(observations, MOMENTS), "key", "day", [history]),
        expected,
    )


def test_hot_key_is_preaggregated_by_day_without_nested_loop_join(spark):
    df = spark.range(300_000).selectExpr("1 AS key", "INT(id % 100) AS day")
    result = with_features_as_of(
        df,
        "key",
        "day",
        [History(df, "day", {None: build_measures("", {"day": ["size"]})})],
    )
    assert result.where("day_size <=> nullif(day * 3000, 0)").count() == 300_000
    assert (
        "NestedLoop" not in get_physical_plan(result)
        and "partial_count" in get_physical_plan(result).partition("Window")[2]
    )


@pytest.mark.parametrize(("lookback", "statistic"), [(None, "median"), (30, "nunique")])
def test_rejects_non_mergeable_statistics(table, lookback, statistic):
    history = History(
        table([], EVENTS), "day", {lookback: build_measures("", {"x": [statistic]})}
    )
    with pytest.raises(ValueError, match="cannot be merged"):
        with_features_as_of(table([], MOMENTS), "key", "day", [history])
