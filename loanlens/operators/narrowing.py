"""Losslessly downcast numeric columns for storage, and restore their original types on read."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from loanlens.functions.quoting import array_of, literal, quoted
from loanlens.operators.columns import to_select_exprs, project
from loanlens.sources.files import materialize_to_parquet

_TYPES = {
    "tinyint": ByteType(),
    "smallint": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
}
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_WIDE_TYPES = ("int", "bigint", "double")

# Column metadata key for a downcast column's original type. The metadata is preserved in Parquet files.
_ORIGINAL_TYPE = "original_type"

_PROFILE_TYPE = "struct<column_name string, n_missing bigint, min_value double, max_value double, narrow_type string>"


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, min, max and ``narrow_type`` of each int, bigint and double column in one aggregation."""

    def profile_expr(name: str, narrow_type_expr: str) -> str:
        column = quoted(name)
        return f"struct({literal(name)}, count(*) - count({column}), min({column}), max({column}), {narrow_type_expr})"

    profiles = array_of(
        (profile_expr(*item) for item in _narrow_type_exprs(df).items()), _PROFILE_TYPE
    )
    return df.selectExpr(f"{profiles} AS profiles").selectExpr("inline(profiles)")


def infer_narrow_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest safe type for each int, bigint and double column in one aggregation."""
    type_exprs = _narrow_type_exprs(df)
    return (
        df.selectExpr(*to_select_exprs(type_exprs)).first().asDict()
        if type_exprs
        else {}
    )


def narrow(df: DataFrame, narrow_types: Mapping[str, str] | None = None) -> DataFrame:
    """Downcast columns to ``narrow_types``. If omitted, the types are inferred while materializing ``df``."""
    if narrow_types is None:
        df, narrow_types = _materialize_and_infer_types(df)

    def narrow_field(field: StructField) -> StructField:
        metadata = {_ORIGINAL_TYPE: field.dataType.simpleString()}
        return StructField(
            field.name, _TYPES[narrow_types[field.name]], metadata=metadata
        )

    return df.to(
        StructType(
            [
                narrow_field(field) if field.name in narrow_types else field
                for field in df.schema
            ]
        )
    )


def narrowed_types(df: DataFrame) -> dict[str, str]:
    """Return the current type of each column cast by ``narrow``."""
    return {
        field.name: field.dataType.simpleString()
        for field in df.schema
        if _ORIGINAL_TYPE in field.metadata
    }


def restore_original_types(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Undo ``narrow`` for ``columns`` (default: all), so arithmetic gives the same results on saved and fresh tables."""
    fields = (field for field in df.schema if columns is None or field.name in columns)
    original_types = {
        field.name: field.metadata[_ORIGINAL_TYPE]
        for field in fields
        if _ORIGINAL_TYPE in field.metadata
    }
    if not original_types:
        return df
    casts = {
        name: f"CAST({quoted(name)} AS {dtype})"
        for name, dtype in original_types.items()
    }
    return project(df, [], {name: casts.get(name, quoted(name)) for name in df.columns})


def _materialize_and_infer_types(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Materialize to Parquet and infer narrow types during the write. Task retries do not affect the min or max."""
    if not (type_exprs := _narrow_type_exprs(df)):
        return df, {}
    observation = Observation()
    saved_df = materialize_to_parquet(
        df.observe(
            observation, F.expr(array_of(type_exprs.values(), "STRING")).alias("types")
        )
    )
    return saved_df, dict(zip(type_exprs, observation.get["types"]))


def _narrow_type_exprs(df: DataFrame) -> dict[str, str]:
    """Build aggregate expressions that return each column's narrow type name.

    An integer type's range must strictly contain the min and max. Float must represent every value exactly.
    """

    def type_expr(column: str, dtype: str) -> str:
        if dtype == "double":
            return (
                f"IF(bool_and(DOUBLE(FLOAT({column})) = {column}), 'float', 'double')"
            )
        when_clauses = (
            f"WHEN min({column}) > {-(2 ** (bits - 1))} AND max({column}) < {2 ** (bits - 1) - 1} THEN '{name}'"
            for name, bits in _INTEGER_BITS.items()
        )
        return f"CASE WHEN min({column}) IS NULL THEN '{dtype}' {' '.join(when_clauses)} ELSE 'bigint' END"

    return {
        name: type_expr(quoted(name), dtype)
        for name, dtype in df.dtypes
        if dtype in _WIDE_TYPES
    }
