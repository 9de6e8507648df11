"""Aggregation specs: compute many statistics over filtered slices of a table in a single group-by.

Missing data has three distinct cases. Rows with a null key are excluded. A slice with only null values has
sums and counts of 0. An empty slice returns null for every statistic, including sums and counts.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from loanlens.functions.aggregates import (
    NEED_ALL_VALUES,
    ORDER_STATISTICS,
    STATISTICS,
    ZERO_DEFAULT_STATISTICS,
    statistic,
)
from loanlens.functions.quoting import quoted
from loanlens.functions.scalars import weighted_sum
from loanlens.operators.columns import (
    ColumnDefinitions,
    aggregate,
    derive_columns,
    keys_not_null,
    project,
)
from loanlens.operators.quantiles import Quantile, aggregate_with_quantiles

AggregationSpec = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Measure:
    """An output column: a statistic of the SQL expression ``value`` over the rows matching ``where``."""

    name: str
    value: str
    statistic: str
    where: str | None = None

    def __post_init__(self) -> None:
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"Unknown statistic {self.statistic!r} for {self.name}; choose from {STATISTICS}"
            )


def build_measures(
    prefix: str,
    spec: AggregationSpec,
    where: str | None = None,
    inputs: ColumnDefinitions | None = None,
) -> list[Measure]:
    """Expand ``{input: [statistic, ...]}`` into measures named ``{prefix}{input}_{statistic}``.

    Each input is treated as a column name unless ``inputs`` maps it to an expression.
    """
    inputs = inputs or {}
    return [
        Measure(f"{prefix}{name}_{stat}", inputs.get(name, quoted(name)), stat, where)
        for name, statistics in spec.items()
        for stat in statistics
    ]


def temp_column_names(prefix: str, expressions: Iterable[str | None]) -> dict[str, str]:
    """Map each distinct expression to a temporary column name, so it is computed only once per row."""
    return {
        sql: f"_{prefix}_{index}"
        for index, sql in enumerate(dict.fromkeys(filter(None, expressions)))
    }


def value_where(value: str, condition: str | None) -> str:
    """Build SQL that returns ``value`` where ``condition`` holds and null elsewhere, so aggregates skip other rows."""
    return f"IF({condition}, {value}, NULL)" if condition else value


def null_if_empty(agg_expr: str, condition: str | None) -> str:
    """Wrap a sum or count so it returns null when no row in the group matches ``condition``."""
    return f"IF(bool_or({condition}), {agg_expr}, NULL)" if condition else agg_expr


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    extra_aggs: ColumnDefinitions | None = None,
    unique: Collection[str] = (),
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group with ``measures`` followed by ``extra_aggs``.

    ``unique`` lists columns with no duplicate values, whose distinct counts need no additional shuffle.
    Set ``few_values`` if all other distinct counts have low cardinality per group; Spark's native plan is then cheaper.
    """
    df, measures = _with_temp_columns(
        df.where(keys_not_null(keys)), _simplify_distinct_counts(measures, unique)
    )
    order_stats = [
        measure for measure in measures if measure.statistic in ORDER_STATISTICS
    ]
    distinct_measures = [
        measure
        for measure in measures
        if measure.statistic == "nunique" and not few_values
    ]
    mergeable_aggs = {
        measure.name: _mergeable_agg_expr(measure)
        for measure in measures
        if measure not in order_stats + distinct_measures
    }
    # The row count keeps the aggregation valid when there are no other mergeable aggregates. It is pruned if unused.
    aggregates = {**mergeable_aggs, **(extra_aggs or {}), "_rows": "count(*)"}
    if order_stats and distinct_measures:
        counts = _with_distinct_counts(df, keys, {}, distinct_measures)
        summary = _with_order_statistics(df, keys, aggregates, order_stats).join(
            counts, list(keys)
        )
    elif order_stats:
        summary = _with_order_statistics(df, keys, aggregates, order_stats)
    elif distinct_measures:
        summary = _with_distinct_counts(df, keys, aggregates, distinct_measures)
    else:
        summary = aggregate(df, keys, aggregates)
    return project(
        summary, [*keys, *(measure.name for measure in measures), *(extra_aggs or {})]
    )


def _simplify_distinct_counts(
    measures: Sequence[Measure], unique: Collection[str]
) -> list[Measure]:
    columns = {quoted(name) for name in unique}
    return [
        (
            replace(measure, statistic="count")
            if measure.statistic == "nunique" and measure.value in columns
            else measure
        )
        for measure in measures
    ]


def _with_temp_columns(
    df: DataFrame, measures: Sequence[Measure]
) -> tuple[DataFrame, list[Measure]]:
    """Add a column for each distinct value and filter expression, and rewrite the measures to reference them."""
    value_columns = temp_column_names("value", (measure.value for measure in measures))
    filter_columns = temp_column_names("slice", (measure.where for measure in measures))
    temp_columns = {
        name: sql for sql, name in (*value_columns.items(), *filter_columns.items())
    }
    rewritten = [
        replace(
            measure,
            value=value_columns[measure.value],
            where=filter_columns.get(measure.where),
        )
        for measure in measures
    ]
    return derive_columns(df, temp_columns), rewritten


def _mergeable_agg_expr(measure: Measure) -> str:
    if measure.statistic == "size":
        result = statistic("count", value_where("1", measure.where))
    else:
        result = statistic(measure.statistic, value_where(measure.value, measure.where))
    if measure.statistic in NEED_ALL_VALUES:
        return f"IF({_has_null_expr(measure)}, NULL, {result})"
    return (
        null_if_empty(result, measure.where)
        if measure.statistic in ZERO_DEFAULT_STATISTICS
        else result
    )


def _has_null_expr(measure: Measure) -> str:
    return f"bool_or({value_where(f'{measure.value} IS NULL', measure.where)})"


def _with_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    mergeable_aggs: ColumnDefinitions,
    measures: Sequence[Measure],
) -> DataFrame:
    """Compute distinct counts and mergeable aggregates in one scan by emulating grouping sets.

    Copy 0 of each row is grouped by key, and one more copy per distinct count is grouped by key and value.
    Spark's native plan would carry the partial results of all other aggregates for every distinct value.
    Here they are null in the extra copies, so they add almost no shuffle cost.
    """
    flag_exprs, bitmap_exprs, count_exprs = {}, {}, {}
    for copy_id, measure in enumerate(measures, 1):
        flag_column = f"_counted_{copy_id}"
        value = f"IF(_counted_{copy_id}, {measure.value}, NULL)"
        flag_exprs[flag_column] = f"_copy = {copy_id} AND {measure.where or 'true'}"
        if isinstance(df.schema[measure.value].dataType, IntegralType):
            # Pack integers into 64-bit bitmaps so that adjacent values are shuffled as a single row.
            bitmap_exprs |= {
                f"_word_{copy_id}": f"shiftright({value}, 6)",
                f"_bit_{copy_id}": f"shiftleft(1L, INT({value} & 63))",
            }
        else:
            bitmap_exprs |= {
                f"_word_{copy_id}": value,
                f"_bit_{copy_id}": f"INT({value} IS NOT NULL)",
            }
        count_exprs[measure.name] = null_if_empty(
            f"coalesce(bit_count(bit_or(_bit_{copy_id})), 0)", flag_column
        )
    masked_exprs = {
        name: value_where(quoted(name), "_copy = 0")
        for name in df.columns
        if name not in keys
    }
    expanded = derive_columns(
        df,
        {"_copy": f"explode(sequence(0, {len(measures)}))"},
        flag_exprs,
        bitmap_exprs | masked_exprs,
    )
    bucket_columns = [name for name in bitmap_exprs if name.startswith("_word")]
    grouped = aggregate(
        expanded, [*keys, "_copy", *bucket_columns], {**mergeable_aggs, **count_exprs}
    )
    passthrough_aggs = {
        name: f"any_value({value_where(quoted(name), '_copy = 0')}, true)"
        for name in mergeable_aggs
    }
    return aggregate(
        grouped,
        keys,
        passthrough_aggs | {name: f"sum({quoted(name)})" for name in count_exprs},
    )


def _with_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    mergeable_aggs: ColumnDefinitions,
    measures: Sequence[Measure],
) -> DataFrame:
    """Compute the mergeable aggregates and required quantiles, then derive the order statistics from the quantiles."""
    columns = temp_column_names(
        "ordered", (value_where(measure.value, measure.where) for measure in measures)
    )
    aggregates = dict(mergeable_aggs)
    quantiles = {}
    output_exprs = {}
    for index, measure in enumerate(measures):
        terms = {}
        for probability, coefficient in ORDER_STATISTICS[measure.statistic].items():
            name = f"_quantile_{len(quantiles)}"
            quantiles[name] = Quantile(
                columns[value_where(measure.value, measure.where)], probability
            )
            terms[name] = coefficient
        output_exprs[measure.name] = weighted_sum(terms)
        if measure.statistic in NEED_ALL_VALUES:
            aggregates[f"_gap_{index}"] = _has_null_expr(measure)
            output_exprs[measure.name] = (
                f"IF(_gap_{index}, NULL, {weighted_sum(terms)})"
            )
    inputs = derive_columns(df, {name: sql for sql, name in columns.items()})
    return derive_columns(
        aggregate_with_quantiles(inputs, keys, aggregates, quantiles), output_exprs
    )
