"""Add group-level statistics to each row. Rows with a null key get null statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanlens.functions.quoting import join_column_names, quoted
from loanlens.operators.columns import (
    ColumnDefinitions,
    aggregate,
    derive_columns,
    keys_not_null,
)
from loanlens.operators.joins import Lookup
from loanlens.operators.recipes import Measure, summarize
from loanlens.operators.skew import route_by_group_size


def fit_cohorts(
    peers: DataFrame, keys: Sequence[str], wanted: Sequence[Measure]
) -> Lookup:
    """Build a lookup of per-cohort statistics from ``peers`` that can be joined to the same data or to new data."""
    return Lookup(summarize(peers, keys, wanted), keys)


def with_cohort_statistics(
    df: DataFrame, keys: Sequence[str], wanted: Sequence[Measure]
) -> DataFrame:
    """Add statistics for a few large groups. The input is not shuffled if the statistics are small enough to broadcast."""
    return fit_cohorts(df, keys, wanted).join_onto(df)


def with_window_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: ColumnDefinitions
) -> DataFrame:
    """Add window aggregates. Each must be a single function call, and every group must fit in one task."""
    window = f"OVER (PARTITION BY {join_column_names(keys)})"
    return derive_columns(
        df,
        {
            name: f"IF({keys_not_null(keys)}, {agg_expr} {window}, NULL)"
            for name, agg_expr in aggregates.items()
        },
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: ColumnDefinitions,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add aggregates for many, mostly small groups. Each aggregate must be a single function call.

    Small groups use one shuffle and a window; hot keys are aggregated separately and joined back.
    ``cluster_by`` is the subset of ``keys`` to partition by, so a later grouping on it needs no extra shuffle.
    """
    cluster_by = cluster_by or keys
    return route_by_group_size(
        df,
        cluster_by,
        lambda small_df: with_window_aggregates(
            small_df.repartition(*map(quoted, cluster_by)), keys, aggregates
        ),
        lambda hot_df: Lookup(aggregate(hot_df, keys, aggregates), keys).join_onto(
            hot_df
        ),
    )
