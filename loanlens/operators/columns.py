"""Projection, aggregation and union helpers. Columns are defined by mappings of name to SQL expression."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from loanlens.functions.quoting import literal, quoted

ColumnDefinitions = Mapping[str, str]


def to_select_exprs(definitions: ColumnDefinitions) -> list[str]:
    """Return an ``expression AS name`` string for each definition.

    A column is never aliased to itself, because that can prevent Spark from reusing a shuffle across plan branches.
    """
    return [
        sql if sql == quoted(name) else f"{sql} AS {quoted(name)}"
        for name, sql in definitions.items()
    ]


def derive_columns(df: DataFrame, *projections: ColumnDefinitions) -> DataFrame:
    """Add or replace columns. Projections are applied in order, so each can reference columns from earlier ones."""
    for definitions in projections:
        df = df.withColumns({name: F.expr(sql) for name, sql in definitions.items()})
    return df


def project(
    df: DataFrame, columns: Iterable[str], definitions: ColumnDefinitions | None = None
) -> DataFrame:
    """Select ``columns``, followed by the derived columns in ``definitions``."""
    return df.selectExpr(*map(quoted, columns), *to_select_exprs(definitions or {}))


def aggregate(
    df: DataFrame, keys: Sequence[str], definitions: ColumnDefinitions
) -> DataFrame:
    """Group by ``keys`` and compute the aggregates in ``definitions``."""
    return df.groupBy(*map(quoted, keys)).agg(
        *map(F.expr, to_select_exprs(definitions))
    )


def keys_not_null(keys: Sequence[str]) -> str:
    """Return a SQL predicate requiring all keys to be non-null. Rows with a null key belong to no group."""
    return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys) or "true"


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {missing}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising if any is missing, since that usually means the input schema has changed."""
    require_columns(df, columns)
    return df.drop(*columns)


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    value_name: str,
    value_type: str,
) -> DataFrame:
    """Unpivot ``value_columns`` to long format, preserving nulls. ``column_name`` identifies the source column."""
    stack_args = ", ".join(
        f"{literal(name)}, CAST({quoted(name)} AS {value_type})"
        for name in value_columns
    )
    return df.selectExpr(
        *map(quoted, id_columns),
        f"stack({len(value_columns)}, {stack_args}) AS (column_name, {value_name})",
    )
