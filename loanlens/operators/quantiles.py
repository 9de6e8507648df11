"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanlens.functions.quoting import array_of, literal, quoted
from loanlens.operators.columns import ColumnDefinitions, aggregate, keys_not_null, melt
from loanlens.operators.ordering import sorted_runs
from loanlens.operators.skew import route_by_group_size


class Quantile(NamedTuple):
    """The linearly interpolated value at index ``share * (n - 1)`` of a column's n sorted values."""

    column: str
    share: float


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: ColumnDefinitions,
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Return one row per non-null key with the given aggregates and named quantiles.

    Small groups buffer their values within a single aggregation. Hot groups use a distributed sort instead.
    """
    percentile_exprs = {}
    for name, (column, probability) in quantiles.items():
        # Request all of a column's quantiles in one call so they share an aggregation buffer.
        probabilities = [
            quantile.share
            for quantile in quantiles.values()
            if quantile.column == column
        ]
        percentile_exprs[name] = (
            f"percentile({quoted(column)}, {array_of(map(str, probabilities), 'DOUBLE')})[{probabilities.index(probability)}]"
        )

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        return aggregate(small_df, keys, {**aggregates, **percentile_exprs})

    def aggregate_hot_groups(hot_df: DataFrame) -> DataFrame:
        return aggregate(hot_df, keys, aggregates).join(
            _sorted_quantiles(hot_df, keys, quantiles), list(keys), "left"
        )

    return route_by_group_size(
        df.where(keys_not_null(keys)),
        keys,
        aggregate_small_groups,
        aggregate_hot_groups,
    )


def _sorted_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute quantiles for each group with a non-null value, using one distributed sort for all columns."""
    columns = sorted({quantile.column for quantile in quantiles.values()})
    melted = melt(df, keys, columns, "_value", "DOUBLE").where("_value IS NOT NULL")
    runs = sorted_runs(melted, [*keys, "column_name"], ["_value"])
    return aggregate(
        runs,
        keys,
        {name: _interpolation_expr(quantile) for name, quantile in quantiles.items()},
    )


def _interpolation_expr(quantile: Quantile) -> str:
    """Build SQL that linearly interpolates a quantile from sorted runs.

    A run containing the target index has weight 1. Otherwise, each adjacent run has weight 1 minus its distance.
    """
    target_index = f"{literal(quantile.share)} * (group_size - 1)"
    weight = (
        f"least(1, {target_index} - position + 1, position + copies - {target_index})"
    )
    return f"sum(IF(column_name = {literal(quantile.column)} AND {weight} > 0, _value * {weight}, NULL))"
