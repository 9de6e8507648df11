"""Compare the feature distributions of two populations using exact equal-frequency bins.

Duplicate values are pre-aggregated before any shuffle and then range-partitioned, so neither a heavily skewed column
nor a high-cardinality one ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanlens.functions.quoting import literal, quoted
from loanlens.operators.columns import (
    ColumnDefinitions,
    aggregate,
    derive_columns,
    project,
    string_columns,
)
from loanlens.operators.joins import Lookup
from loanlens.operators.ordering import with_run_positions
from loanlens.runtime import checkpoint

DEFAULT_BINS = 10

# Additive smoothing for both counts of every bin, which keeps the log ratio finite when either is 0.
_SMOOTHING = "0.5D"


def binned_counts(
    df: DataFrame,
    columns: Sequence[str],
    count_conditions: ColumnDefinitions,
    fit_condition: str = "true",
    n_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Count the rows matching each of ``count_conditions`` per ``feature`` and non-empty bin.

    Numeric values get a ``bin`` from 1 to ``n_bins`` based on the fraction of ``fit_condition`` rows below them, with
    ``low`` and ``high`` giving its value range. Ties are never split, so bin numbers may have gaps. Each distinct string
    is its own ``category``. Missing values have a null ``bin`` and ``category``. The input is scanned once.
    """
    if n_bins < 1 or not columns:
        raise ValueError("Binning needs a column and a positive number of bins")
    categorical_columns = set(string_columns(df))

    def build_stack_args(name: str) -> str:
        number, category = (
            ("NULL", quoted(name))
            if name in categorical_columns
            else (quoted(name), "NULL")
        )
        return f"{literal(name)}, DOUBLE({number}), STRING({category})"

    conditions = {**count_conditions, "copies": fit_condition}
    long_df = df.selectExpr(
        *(f"{condition} AS {quoted(name)}" for name, condition in conditions.items()),
        f"stack({len(columns)}, {', '.join(map(build_stack_args, columns))}) AS (feature, number, category)",
    )
    count_aggs = {name: f"count_if({quoted(name)})" for name in conditions}
    value_counts = derive_columns(
        aggregate(long_df, ["feature", "number", "category"], count_aggs),
        {"is_number": "number IS NOT NULL"},
    )
    ranked_df = with_run_positions(
        value_counts, ["feature", "is_number"], ["number", "category"]
    )
    bin_number = f"IF(is_number, INT(least(position * {n_bins} DIV greatest(group_size, 1) + 1, {n_bins})), NULL)"
    bin_aggs = {
        "low": "min(number)",
        "high": "max(number)",
        **{name: f"sum({quoted(name)})" for name in count_conditions},
    }
    return aggregate(
        derive_columns(ranked_df, {"bin": bin_number}),
        ["feature", "bin", "category"],
        bin_aggs,
    )


def with_divergence(
    bins_df: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    """Add the per-bin ``log_ratio`` and per-feature ``divergence`` between the distributions of two count columns.

    Divergence is the sum of (p - q) * ln(p / q) over the bin proportions: the information value (IV) between classes,
    or the population stability index (PSI) between periods. Both columns are null if either count is 0 in all bins.
    """
    bins_df = checkpoint(bins_df)
    count_columns = {"_first": quoted(first_column), "_second": quoted(second_column)}
    total_aggs = {
        alias: f"nullif(sum({count}), 0) + {_SMOOTHING} * count(*)"
        for alias, count in count_columns.items()
    }
    with_totals = Lookup(
        aggregate(bins_df, ["feature"], total_aggs), ["feature"]
    ).join_onto(bins_df)
    proportions = {
        alias: f"({count} + {_SMOOTHING}) / {alias}"
        for alias, count in count_columns.items()
    }
    ratios_df = derive_columns(
        with_totals, proportions, {"log_ratio": "ln(_first / _second)"}
    )
    divergence_df = aggregate(
        ratios_df, ["feature"], {"divergence": "sum((_first - _second) * log_ratio)"}
    )
    return project(
        Lookup(divergence_df, ["feature"]).join_onto(ratios_df),
        [*bins_df.columns, "log_ratio", "divergence"],
    )
