"""Aggregate expressions, and the single source of truth for each statistic's null handling."""

from collections.abc import Sequence

# Statistics that Spark merges from fixed-size partial aggregates, so they scale to any group size.
# The min/max comparison suppresses floating-point error from merging partial aggregates in constant groups.
_TEMPLATES = {
    "size": "count(*)",
    "count": "count({x})",
    "nunique": "count(DISTINCT {x})",
    "sum": "coalesce(sum({x}), 0)",
    "min": "min({x})",
    "max": "max({x})",
    "mean": "avg({x})",
    "var": "var_samp({x}) * INT(min({x}) < max({x}))",
    "std": "stddev_samp({x}) * INT(min({x}) < max({x}))",
    "skew": "IF(min({x}) < max({x}), skewness({x}), NULL)",
    "kurt": "IF(min({x}) < max({x}), kurtosis({x}), NULL)",
    "approx_median": "percentile_approx({x}, 0.5, {accuracy})",
}

# Statistics that require sorting a group's values, as {quantile: coefficient}.
ORDER_STATISTICS = {"median": {0.5: 1}, "iqr": {0.75: 1, 0.25: -1}}

STATISTICS = (*_TEMPLATES, *ORDER_STATISTICS)

# These return 0 instead of null when all values are null.
ZERO_DEFAULT_STATISTICS = ("size", "count", "nunique", "sum")

# These return null if any value is null; all other statistics ignore nulls.
NEED_ALL_VALUES = ("skew", "kurt", "iqr")

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# Log2 of the HyperLogLog register count, which gives distinct counts a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def statistic(name: str, value: str) -> str:
    """Return the aggregate expression for a name in ``STATISTICS``, excluding order statistics."""
    return _TEMPLATES[name].format(x=value, accuracy=SKETCH_ACCURACY)


def first_non_null(
    value: str, order_by: Sequence[str], descending: bool = False
) -> str:
    """Return a group's first non-null value when sorted by ``order_by``, nulls last."""
    return _non_null_by_order(
        "max_by" if descending else "min_by", value, order_by, descending
    )


def last_non_null(value: str, order_by: Sequence[str], descending: bool = False) -> str:
    """Return a group's last non-null value when sorted by ``order_by``, nulls last."""
    return _non_null_by_order(
        "min_by" if descending else "max_by", value, order_by, descending
    )


def first_minus_last(value: str, order_by: Sequence[str]) -> str:
    """Return the first non-null value minus the last, sorted ascending by ``order_by``."""
    return f"({first_non_null(value, order_by)} - {last_non_null(value, order_by)})"


def ascending_sort_key(order_by: Sequence[str]) -> str:
    """Build a struct key that sorts rows ascending by ``order_by``, nulls last."""
    return (
        "struct("
        + ", ".join(f"{column} IS NULL, {column}" for column in order_by)
        + ")"
    )


def _non_null_by_order(
    agg_func: str, value: str, order_by: Sequence[str], descending: bool
) -> str:
    # Null struct fields sort lowest, so they already come last in descending order.
    sort_key = (
        f"struct({', '.join(order_by)})" if descending else ascending_sort_key(order_by)
    )
    return f"{agg_func}({value}, IF({value} IS NULL, NULL, {sort_key}))"


def trend_slope(value: str, position: str, weight: str = "1") -> str:
    """Return the least-squares slope of a value against row positions 0 to n-1 within a group.

    The slope is null if any value is null, and 0 for a single row or constant values. Each row represents ``weight``
    identical rows starting at ``position``; rows with a null weight are excluded.
    """
    included_value = f"IF({weight} IS NULL, NULL, {value})"
    n = f"DOUBLE(sum({weight}))"
    weighted_value = f"DOUBLE({value}) * {weight}"
    sum_xy = f"sum({weighted_value} * ({position} + ({weight} - 1) / 2))"
    slope = f"try_divide({sum_xy} - sum({weighted_value}) * ({n} - 1) / 2, {n} * ({n} * {n} - 1) / 12)"
    return (
        f"CASE WHEN count({included_value}) < count({weight}) THEN NULL "
        f"WHEN min({included_value}) = max({included_value}) THEN 0 ELSE {slope} END"
    )


def distinct_sketch(value: str) -> str:
    """Build a fixed-size, mergeable HyperLogLog sketch of a group's distinct integers or strings."""
    return f"hll_sketch_agg({value}, {_DISTINCT_SKETCH_BITS})"


def approx_distinct(sketch: str) -> str:
    """Estimate the distinct count from the union of a group's sketches."""
    merged = f"hll_union_agg({sketch})"
    # An unmerged sketch's estimate depends on input order. Union it with itself to remove that dependency.
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"
