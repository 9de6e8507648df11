"""Operators on ordered rows within each group: top-k, latest row and trends."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.aggregates import trend_slope
from loanlens.functions.quoting import join_column_names, quoted
from loanlens.operators.columns import aggregate, derive_columns, keys_not_null, project
from loanlens.operators.ordering import ascending, descending, sorted_runs
from loanlens.operators.skew import SALT, route_by_group_size

# Roughly the square root of a very large table's partition count, which balances the two top-k stages.
_TOP_K_BUCKETS = 512


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``order`` (nulls last), numbered from 1 in ``rank``.

    Small groups are shuffled once. Hot groups use a two-stage top-k.
    """
    kwargs = {"keys": keys, "order": descending(*order), "k": k, "rank": rank}
    strategies = (
        partial(strategy, **kwargs)
        for strategy in (top_rows_by_window, top_rows_in_two_levels)
    )
    return route_by_group_size(rows.where(keys_not_null(keys)), keys, *strategies)


def top_rows_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group using a window, which processes each group in a single task.

    For k up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each map task applies the limit before
    the shuffle, so it sends at most k rows per group.
    """
    ranked = rows.withColumn(
        rank,
        F.row_number().over(Window.partitionBy(*map(quoted, keys)).orderBy(*order)),
    )
    return ranked.where(f"{quoted(rank)} <= {k}")


def top_rows_in_two_levels(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Run ``top_rows_by_window`` in two stages, for groups that span a large number of partitions."""
    return top_rows_by_window(
        top_k_candidates(rows, keys, order, k), keys, order, k, rank
    )


def top_k_candidates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    heats: int = _TOP_K_BUCKETS,
) -> DataFrame:
    """Salt rows into ``heats`` buckets by partition ID, and return the top ``k`` rows per group and bucket."""
    salted = derive_columns(rows, {SALT: f"spark_partition_id() % {heats}"})
    return top_rows_by_window(salted, [*keys, SALT], order, k, "_place").drop(
        SALT, "_place"
    )


def latest_row_per_group(
    rows: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the row with the greatest non-null ``time_column`` per group. Supports batch and streaming input.

    Ties are broken by the remaining columns in turn, descending with nulls last.
    """
    sort_columns = [
        time_column,
        *(name for name in rows.columns if name not in (*keys, time_column)),
    ]
    latest = aggregate(
        rows.where(keys_not_null([*keys, time_column])),
        keys,
        {"_row": f"max(struct({join_column_names(sort_columns)}))"},
    )
    return project(latest.selectExpr(*map(quoted, keys), "_row.*"), rows.columns)


def recent_trends(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    window_sizes: Sequence[int],
    skip_skew_check: bool = False,
) -> DataFrame:
    """Compute ``trend_{k}_{column}``, the slope over each group's latest k rows by ``order``, for each window size k.

    The latest row has position 0, so a positive slope means the value decreases over time.
    Set ``skip_skew_check`` to skip hot key detection if the caller has already removed the hot groups.
    """
    if skip_skew_check:
        latest = top_rows_by_window(
            rows.where(keys_not_null(keys)),
            keys,
            descending(*order),
            max(window_sizes),
            "_recency",
        )
    else:
        latest = top_k_per_group(rows, keys, order, max(window_sizes), "_recency")
    slopes = {
        f"trend_{k}_{name}": trend_slope(
            quoted(name), "_recency - 1", f"IF(_recency <= {k}, 1, NULL)"
        )
        for k in window_sizes
        for name in columns
    }
    return aggregate(latest, keys, slopes)


def history_trends(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and ``{column}_trend``, the slope over each group's full history in ascending ``order``."""
    order = list(dict.fromkeys([*order, *columns]))

    def compute_slopes(runs: DataFrame) -> DataFrame:
        trends = {
            f"{name}_trend": trend_slope(quoted(name), "position", "copies")
            for name in columns
        }
        return aggregate(runs, keys, {"n_rows": "sum(copies)", **trends})

    def compute_slopes_by_window(small_df: DataFrame) -> DataFrame:
        position = (
            F.row_number().over(
                Window.partitionBy(*map(quoted, keys)).orderBy(*ascending(*order))
            )
            - 1
        )
        return compute_slopes(
            small_df.withColumns({"position": position, "copies": F.lit(1)})
        )

    valid_df = rows.where(keys_not_null(keys))
    return route_by_group_size(
        valid_df,
        keys,
        compute_slopes_by_window,
        lambda hot_df: compute_slopes(sorted_runs(hot_df, keys, order)),
    )
