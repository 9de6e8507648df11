"""Handle data skew by detecting groups that are too large for one task and processing them separately.

Sampling only determines which strategy handles a group. Every row is processed by exactly one strategy and
both strategies are exact, so results never depend on the sample.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.quoting import literal, join_column_names, quoted
from loanlens.operators.columns import aggregate, derive_columns, project

HOT_GROUP_SETTING = "spark.loanlens.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Cap the number of hot keys so that they are always safe to broadcast.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a group at the threshold. A group twice that size is reliably detected.
_SAMPLED_AT_THRESHOLD = 100

# Use more salt buckets than a hot group needs tasks, to limit skew when several buckets hash to the same task.
_SALTS_PER_TASK = 16
_MAX_SALTS = 10_000
_HASHED_COLUMNS = 4

SALT = "_salt"
_SALT_COUNT = f"least(coalesce(_tasks * {_SALTS_PER_TASK}, 1), {_MAX_SALTS})"

Route = Callable[[DataFrame], DataFrame]


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Return up to ``MAX_HOT_KEYS`` hot keys, largest group first, with each one's estimated task count in ``_tasks``."""
    threshold = hot_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_AT_THRESHOLD / threshold)
    sample = project(rows, keys).sample(fraction=fraction, seed=0)
    task_counts = aggregate(
        sample, keys, {"_tasks": f"ceil(count(*) / {literal(threshold * fraction)})"}
    )
    return (
        task_counts.where("_tasks > 1")
        .orderBy(F.desc("_tasks"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def route_by_group_size(
    rows: DataFrame, keys: Sequence[str], small: Route, large: Route
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and ``large`` to hot groups, then union the results.

    ``small`` may process a whole group in one task, as a window does. ``large`` must give the same result
    without doing so, for groups of any size: it receives all rows if the hot key count reaches ``MAX_HOT_KEYS``.
    """
    hot = hot_keys(rows, keys)
    if hot.num_rows == 0:
        return small(rows)
    if hot.num_rows == MAX_HOT_KEYS:
        return large(rows)
    hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot))
    small_df = null_safe_join(rows, hot_keys_df, keys, "left_anti")
    hot_df = null_safe_join(rows, hot_keys_df, keys, "left_semi")
    return small(small_df).unionByName(large(hot_df))


def salt_hot_keys(rows: DataFrame, hot: pa.Table, keys: Sequence[str]) -> DataFrame:
    """Add a ``SALT`` column that splits each hot group into buckets according to its size. Other groups get 0.

    Hashing a few non-key columns splits a group within a single partition, and hashing the partition ID
    separates identical rows in different partitions. Both are stable across task retries.
    """
    hash_columns = [
        name for name, dtype in rows.dtypes if name not in keys and "map<" not in dtype
    ][:_HASHED_COLUMNS]
    hash_expr = (
        f"xxhash64(spark_partition_id(), {join_column_names([*keys, *hash_columns])})"
    )
    return _with_salt(rows, hot, keys, f"pmod({hash_expr}, {_SALT_COUNT})")


def replicate_for_salts(
    rows: DataFrame, hot: pa.Table, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once for every ``SALT`` value that ``salt_hot_keys`` can assign to its key."""
    return _with_salt(rows, hot, keys, f"explode(sequence(0L, {_SALT_COUNT} - 1))")


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], key_source: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them across multiple tasks.

    Use this before an aggregation whose partial results are much wider than its input rows. Small groups
    scattered across partitions would otherwise shuffle about one partial result per row. ``key_source`` is a
    DataFrame with the same keys that is cheaper to sample, such as the raw input.
    """
    hot = hot_keys(rows if key_source is None else key_source, keys)
    if hot.num_rows == 0:
        return rows.repartition(*map(quoted, keys))
    return (
        salt_hot_keys(rows, hot, keys).repartition(*map(quoted, keys), SALT).drop(SALT)
    )


def _with_salt(
    rows: DataFrame, hot: pa.Table, keys: Sequence[str], salt_expr: str
) -> DataFrame:
    joined = null_safe_join(
        rows, F.broadcast(rows.sparkSession.createDataFrame(hot)), keys, "left"
    )
    return derive_columns(joined, {SALT: salt_expr}).drop("_tasks")
