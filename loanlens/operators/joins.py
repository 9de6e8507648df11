"""Skew-tolerant joins that add columns to a DataFrame while preserving its rows."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.quoting import literal, join_column_names, quoted
from loanlens.operators.columns import aggregate, project, string_columns
from loanlens.operators.ordering import RANGE
from loanlens.operators.skew import SALT, replicate_for_salts, salt_hot_keys, hot_keys
from loanlens.runtime import checkpoint

BROADCAST_SETTING = "spark.loanlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 8
_MAX_PUSHDOWN_RANGES = 32

# Up to this many columns, whole-stage codegen fuses a chain of joins into one generated function.
_MAX_UNPACKED_COLUMNS = 100


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which is compared against a table's measured size."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def join_features(
    entities_df: DataFrame, feature_tables: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join feature tables that have at most one row per ``key``, raising on duplicate column names."""
    feature_tables = list(feature_tables)
    name_counts = Counter(
        name.lower()
        for table in (entities_df, *feature_tables)
        for name in table.columns
        if name != key
    )
    duplicate_columns = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_columns:
        raise ValueError(f"More than one table has the columns {duplicate_columns}")
    if len(name_counts) <= _MAX_UNPACKED_COLUMNS:
        return _left_join_all([entities_df, *feature_tables], key)
    # Pack columns into structs: each join copies columns one by one, but copies a struct as a single block.
    packed_tables = [
        project(
            table,
            [key],
            {
                f"_part_{index}": f"struct({join_column_names(name for name in table.columns if name != key)})"
            },
        )
        for index, table in enumerate([entities_df, *feature_tables])
    ]
    return _left_join_all(packed_tables, key).selectExpr(
        quoted(key), *(f"_part_{index}.*" for index in range(len(packed_tables)))
    )


def _left_join_all(tables: Sequence[DataFrame], key: str) -> DataFrame:
    return reduce(lambda left, right: left.join(right, key, "left"), tables)


class Lookup:
    """A lookup table of scalar columns with one row per key, checkpointed and sized to choose a join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = checkpoint(table)
        self.keys = list(keys)
        self.fits_broadcast = _size_in_bytes(self.table) <= broadcast_bytes(
            table.sparkSession
        )

    def join_onto(self, df: DataFrame) -> DataFrame:
        """Left-join onto ``df``, broadcasting the lookup if it fits and otherwise shuffling with hot keys salted."""
        if self.fits_broadcast:
            joined_df = df.join(F.broadcast(self.table), self.keys, "left")
        else:
            joined_df = _salted_left_join(df, self.table, self.keys)
        return project(
            joined_df,
            [
                *df.columns,
                *(name for name in self.table.columns if name not in self.keys),
            ],
        )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``keys_df``."""
    distinct_keys_df = project(keys_df, keys, {"_wanted": "true"}).distinct()
    return Lookup(distinct_keys_df, keys).join_onto(df).where("_wanted").drop("_wanted")


def build_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the integer keys in ``keys_df``, with no shuffle for small key sets.

    A few range predicates covering the keys are pushed down to the scan, so files sorted by the key are mostly skipped.
    """
    key_lookup = Lookup(
        project(keys_df, [key], {"_wanted": "true"}).dropna().distinct(), [key]
    )
    partitioned_df = key_lookup.table.repartitionByRange(
        _MAX_PUSHDOWN_RANGES, quoted(key)
    ).withColumn(RANGE, F.spark_partition_id())
    bounds = aggregate(
        partitioned_df,
        [RANGE],
        {"low": f"min({quoted(key)})", "high": f"max({quoted(key)})"},
    ).collect()
    range_predicate = " OR ".join(
        f"{quoted(key)} BETWEEN {literal(low)} AND {literal(high)}"
        for _, low, high in sorted(bounds)
    )
    return (
        lambda df: key_lookup.join_onto(df.where(range_predicate or "false"))
        .where("_wanted")
        .drop("_wanted")
    )


def _size_in_bytes(table: DataFrame) -> int:
    string_size_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in string_columns(table)
    ]
    row_size_expr = " + ".join(
        [str(_BYTES_PER_FIELD * (len(table.columns) + 1)), *string_size_exprs]
    )
    return table.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def _salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join, salting hot keys to spread them across tasks and replicating their lookup rows for each salt."""
    if df.isStreaming or (hot_key_table := hot_keys(df, keys)).num_rows == 0:
        return df.join(lookup_df, keys, "left")
    return (
        salt_hot_keys(df, hot_key_table, keys)
        .join(
            replicate_for_salts(lookup_df, hot_key_table, keys), [*keys, SALT], "left"
        )
        .drop(SALT)
    )
