"""Salted joins and aggregations for skewed keys.

Each group is split into as many salt buckets as there are shuffle partitions, by hashing a column that distinguishes
its rows. Only the (key, salt) pairs that exist are looked up, which avoids needless replication for small groups, and
a task that gathers a whole key sees just one row per salt. Keys must not be null. The input is read twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.skew import SALT


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``lookup`` on salted keys. The lookup table must have one row per key."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(*keys, SALT).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, SALT], "left").drop(SALT)


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    output_col: str,
    agg_func: Callable[..., Column],
    value: Column,
) -> DataFrame:
    """Add each group's ``agg_func(value)``. The aggregate must also merge its partial results, as sum and min do."""
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(*keys, SALT).agg(agg_func(value).alias(output_col))
    totals = partials.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(totals, [*keys, SALT]).drop(SALT)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, F.pmod(F.xxhash64(salt_by), F.lit(n_partitions)))
