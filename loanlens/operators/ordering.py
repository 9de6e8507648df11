"""Distributed row numbering and running totals for groups of any size, up to a whole table.

A window function would sort each group in a single task. These operators range-partition the rows instead,
count each partition independently, and combine only those counts to compute each partition's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.aggregates import ascending_sort_key
from loanlens.functions.quoting import join_column_names, quoted
from loanlens.operators.columns import aggregate, derive_columns, project
from loanlens.operators.skew import null_safe_join
from loanlens.runtime import checkpoint

RANGE = "_range"

# About 100 sampled rows fall within the limit, so the 200th sampled row almost certainly falls beyond it.
_SAMPLED_UP_TO_LIMIT = 100
_SAMPLED_UP_TO_CUTOFF = 200


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(quoted(name)) for name in names]


def descending(*names: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(quoted(name)) for name in names]


def first_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by all columns, so the result is independent of storage layout.

    A sort with a limit sends ``limit`` rows from every task to a single task. To avoid that, sample a cutoff
    row slightly past the limit and, if enough rows precede it, sort only those.
    """
    order = ascending(*rows.columns)
    sample = rows.sample(
        fraction=_SAMPLED_UP_TO_LIMIT / max(limit, _SAMPLED_UP_TO_LIMIT), seed=0
    )
    sample_head = sample.orderBy(*order).limit(_SAMPLED_UP_TO_CUTOFF).toArrow()
    if sample_head.num_rows == _SAMPLED_UP_TO_CUTOFF:
        cutoff = rows.sparkSession.createDataFrame(
            sample_head.slice(sample_head.num_rows - 1), rows.schema
        )
        candidates = checkpoint(_filter_to_cutoff(rows, cutoff, limit))
        if candidates.count() >= limit:
            rows = candidates
    return rows.orderBy(*order).limit(limit)


def _filter_to_cutoff(rows: DataFrame, cutoff: DataFrame, max_copies: int) -> DataFrame:
    """Keep rows that sort at or before the single ``cutoff`` row, with at most ``max_copies`` of each."""
    sort_key = F.expr(ascending_sort_key([quoted(name) for name in rows.columns]))
    # Avoid a plain filter: Catalyst infers exponentially many constraints from a predicate on every column.
    filtered = rows.select(
        "*",
        F.explode(
            F.when(sort_key <= cutoff.select(sort_key).scalar(), F.array(F.lit(1)))
        ).alias("_kept"),
    )
    row_counts = aggregate(filtered, rows.columns, {"_copies": "count(*)"})
    exploded = project(
        row_counts,
        rows.columns,
        {"_copy": f"explode(sequence(1L, least(_copies, {max_copies})))"},
    )
    return exploded.drop("_copy")


def range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` into similarly sized partitions, with ascending IDs in ``RANGE``.

    Partition boundaries are sampled, so checkpoint the result before reading it more than once.
    """
    return derive_columns(
        rows.repartitionByRange(*ascending(*keys), *order),
        {RANGE: "spark_partition_id()"},
    )


def sum_of_preceding_ranges(column: str, keys: Sequence[str]) -> str:
    """Build SQL that sums ``column`` over a group's preceding ranges. Expects one row per group and range."""
    return f"(sum({column}) OVER ({_partition_by(keys)} ORDER BY {RANGE}) - {column})"


def with_row_index(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a zero-based row index within each group, sorted by ``order``, which must have no ties.

    With no keys, the whole table is one group and the output is also sorted by ``order``.
    """
    sorted_df = range_partition(rows, keys, order).sortWithinPartitions(
        *ascending(*keys), *order
    )
    numbered = checkpoint(
        derive_columns(sorted_df, {"_serial": "monotonically_increasing_id()"})
    )
    range_stats = aggregate(
        numbered, [RANGE, *keys], {"_rows": "count(*)", "_first_serial": "min(_serial)"}
    )
    offsets = project(
        range_stats,
        [RANGE, *keys],
        {"_shift": f"{sum_of_preceding_ranges('_rows', keys)} - _first_serial"},
    )
    if not keys:
        # Safe to broadcast: there is only one row per partition.
        offsets = F.broadcast(offsets)
    return project(
        null_safe_join(numbered, offsets, [RANGE, *keys]),
        rows.columns,
        {name: "_serial + _shift"},
    )


def sorted_runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Run-length encode each group's rows in ascending ``order``.

    The result has the key and order columns, plus ``copies`` (the run length), ``position`` (the zero-based
    index of the run's first row) and ``group_size``.
    """
    return with_run_positions(
        aggregate(rows, [*keys, *order], {"copies": "count(*)"}), keys, order
    )


def with_run_positions(
    runs: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` (see ``sorted_runs``) to distinct rows with a ``copies`` count."""
    partitioned = checkpoint(range_partition(runs, keys, ascending(*order)))
    offsets = project(
        aggregate(partitioned, [RANGE, *keys], {"_rows": "sum(copies)"}),
        [RANGE, *keys],
        {
            "_start": sum_of_preceding_ranges("_rows", keys),
            "group_size": f"sum(_rows) OVER ({_partition_by(keys)})",
        },
    )
    window = Window.partitionBy(RANGE, *map(quoted, keys)).orderBy(*ascending(*order))
    cumulative = partitioned.withColumn(
        "_so_far",
        F.sum("copies").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    joined = null_safe_join(cumulative, offsets, [RANGE, *keys])
    return project(
        joined, [*runs.columns, "group_size"], {"position": "_start + _so_far - copies"}
    )


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {join_column_names(keys)}" if keys else ""
