"""Point-in-time aggregates of an entity's history, using only the rows dated before each as-of day.

To avoid a range join, the history is pre-aggregated per entity and day, unioned with the requested as-of days, and
aggregated with running windows. The task that processes an entity therefore sees only a few rows per calendar day,
regardless of how many events and as-of requests the entity has.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanlens.functions.quoting import quoted
from loanlens.operators.columns import aggregate, derive_columns, project, union_by_name
from loanlens.operators.recipes import Measure, value_where

_TIMELINE_KEYS = ["_key", "_day"]
_TIMELINE_WINDOW = "PARTITION BY _key ORDER BY _day"

# Days are clamped to this magnitude, far beyond any valid as-of day, so window bounds cannot overflow.
_MAX_DAY = 2**40

# Maps each statistic to its daily partial aggregates of {x} and the expression that merges them over window {w}.
_MERGEABLE_STATISTICS = {
    "size": ({}, "sum({rows}) {w}"),
    "count": ({"n": "count({x})"}, "sum({n}) {w}"),
    "sum": ({"total": "sum({x})"}, "coalesce(sum({total}) {w}, 0)"),
    "min": ({"least": "min({x})"}, "min({least}) {w}"),
    "max": ({"most": "max({x})"}, "max({most}) {w}"),
    "mean": (
        {"n": "count({x})", "total": "sum(DOUBLE({x}))"},
        "try_divide(sum({total}) {w}, sum({n}) {w})",
    ),
    # Within-day plus between-day sums of squares, centered on the first day's mean to avoid catastrophic cancellation.
    "var": (
        {"n": "count({x})", "mean": "avg({x})", "squares": "var_pop({x}) * count({x})"},
        "IF(sum({n}) {w} > 1, greatest(sum({squares} + {n} * {shift} * {shift}) {w}"
        " - pow(sum({n} * {shift}) {w}, 2) / sum({n}) {w}, 0) / (sum({n}) {w} - 1), NULL)",
    ),
    "nunique": ({}, "coalesce(sum({new}) {w}, 0)"),
}


class History(NamedTuple):
    """Event rows dated by the numeric expression ``day``, and the measures to compute over them.

    ``wanted`` maps each lookback in days to its measures. A lookback of None covers the full history.
    """

    rows: DataFrame
    day: str
    wanted: Mapping[int | None, Sequence[Measure]]


def with_features_as_of(
    spine_df: DataFrame, key: str, day: str, histories: Sequence[History]
) -> DataFrame:
    """Add point-in-time features to each row, using its entity's events dated strictly before its integer ``day``.

    An n-day lookback includes ``day - n``. Undated events are ignored, and a row with a null key or day has no history.
    Aggregates ignore nulls. If no events match, every aggregate is null, including sums and counts.
    """
    keyed_df = derive_columns(
        spine_df, {"_key": quoted(key), "_day": f"BIGINT({quoted(day)})"}
    )
    as_of_df = project(keyed_df, _TIMELINE_KEYS).dropna().distinct()
    features_df = reduce(
        lambda left, right: left.join(right, _TIMELINE_KEYS),
        (_aggregate_as_of(as_of_df, key, history) for history in histories),
    )
    return keyed_df.join(features_df, _TIMELINE_KEYS, "left").drop(*_TIMELINE_KEYS)


def _aggregate_as_of(as_of_df: DataFrame, key: str, history: History) -> DataFrame:
    """Return one row of aggregates for each key and day in ``as_of_df``."""
    day_expr = f"BIGINT(floor(least(greatest({history.day}, -{_MAX_DAY}), {_MAX_DAY})))"
    valid_df = history.rows.where(
        f"{quoted(key)} IS NOT NULL AND nanvl({history.day}, NULL) IS NOT NULL"
    )
    events_df = derive_columns(valid_df, {"_key": quoted(key), "_day": day_expr})
    daily_aliases = {}
    first_seen_dfs = []
    shift_exprs = {}
    result_exprs = {}

    def register_daily_agg(aggregate_sql: str) -> str:
        return daily_aliases.setdefault(aggregate_sql, f"_daily_{len(daily_aliases)}")

    for lookback, measure in (
        (days, m) for days, measures in history.wanted.items() for m in measures
    ):
        if measure.statistic not in _MERGEABLE_STATISTICS or (
            measure.statistic == "nunique" and lookback is not None
        ):
            raise ValueError(f"{measure.name} cannot be merged from daily results")
        (partial_aggs, merge_template), value_expr = _MERGEABLE_STATISTICS[
            measure.statistic
        ], value_where(measure.value, measure.where)
        template_args = {
            name: register_daily_agg(sql.format(x=value_expr))
            for name, sql in partial_aggs.items()
        }
        template_args |= {
            "rows": register_daily_agg(f"count({value_where('1', measure.where)})"),
            "w": _lookback_window(lookback),
        }
        if measure.statistic == "var":
            template_args["shift"] = f"_shift_{len(shift_exprs)}"
            shift_exprs[template_args["shift"]] = (
                f"{template_args['mean']} - first({template_args['mean']}, true) OVER ({_TIMELINE_WINDOW})"
            )
        if measure.statistic == "nunique":
            template_args["new"] = f"_new_{len(first_seen_dfs)}"
            first_seen_dfs.append(
                _count_first_occurrences(events_df, value_expr, template_args["new"])
            )
        result_exprs[measure.name] = (
            f"IF(sum({{rows}}) {{w}} > 0, {merge_template}, NULL)".format(
                **template_args
            )
        )

    daily_df = aggregate(
        events_df, _TIMELINE_KEYS, {name: sql for sql, name in daily_aliases.items()}
    )
    timeline_df = derive_columns(
        union_by_name(
            [daily_df, *first_seen_dfs, derive_columns(as_of_df, {"_is_asked": "true"})]
        ),
        shift_exprs,
    )
    return (
        project(timeline_df, [*_TIMELINE_KEYS, "_is_asked"], result_exprs)
        .where("_is_asked")
        .drop("_is_asked")
    )


def _lookback_window(lookback: int | None) -> str:
    start = "UNBOUNDED" if lookback is None else lookback
    return f"OVER ({_TIMELINE_WINDOW} RANGE BETWEEN {start} PRECEDING AND 1 PRECEDING)"


def _count_first_occurrences(
    events_df: DataFrame, value_expr: str, output_column: str
) -> DataFrame:
    """Count the distinct values first seen on each day, per entity."""
    values_df = project(events_df, _TIMELINE_KEYS, {"_value": value_expr}).dropna()
    return aggregate(
        aggregate(values_df, ["_key", "_value"], {"_day": "min(_day)"}),
        _TIMELINE_KEYS,
        {output_column: "count(*)"},
    )
