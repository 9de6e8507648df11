"""Validate CSV lines stored in a DataFrame and parse them into typed columns.

Spark's CSV reader repairs stray quotes and accepts padded numbers. Input validation must reject both, so fields
are extracted with regular expressions. The patterns never backtrack, regardless of line length.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from loanlens.functions.quoting import literal, quoted
from loanlens.operators.columns import aggregate, derive_columns, melt, project
from loanlens.sources.schemas import NULL_STRINGS, Schema

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_TYPES = ("int", "bigint")
_FLOAT_TYPES = ("float", "double")


def matches_type(field: str, data_type: str) -> str:
    """Build SQL that checks whether a field strictly matches a type's format; it yields null for a missing number."""
    if data_type == "string":
        return "true"
    if data_type in _FLOAT_TYPES:
        return f"{field} RLIKE {literal(_DECIMAL_PATTERN)}"
    return f"({field} RLIKE {literal(_INTEGER_PATTERN)} AND ({field} IS NULL OR try_cast({field} AS {data_type}) IS NOT NULL))"


def split_records(text: str) -> str:
    """Build SQL that splits a file into records at unquoted line breaks, dropping line terminators and empty lines."""
    return f"regexp_extract_all({text}, {literal(_RECORD_PATTERN)}, 0)"


def split_fields(record: str) -> str:
    """Build SQL that splits a well-formed record into raw fields."""
    return f"regexp_extract_all(',' || {record}, {literal(f',({_FIELD_PATTERN})')}, 1)"


def with_fields(lines: DataFrame, text_column: str, n_fields: int) -> DataFrame:
    """Add a ``fields`` column with each line's raw fields, or null if the line is malformed.

    A line is well formed if it has ``n_fields`` fields and quotes only enclose whole fields.
    """
    column = quoted(text_column)
    well_formed = f"{column} RLIKE " + literal(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    return derive_columns(
        lines, {"fields": f"IF({well_formed}, {split_fields(column)}, NULL)"}
    )


def null_if_missing(text: str) -> str:
    """Build SQL that replaces any value in ``NULL_STRINGS`` with null."""
    return f"IF(array_contains(array({', '.join(map(literal, NULL_STRINGS))}), {text}), NULL, {text})"


def unquote(field: str) -> str:
    """Build SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, {field})"""


def field_value(field: str) -> str:
    """Build SQL that unquotes a field and converts missing-value markers to null."""
    return null_if_missing(unquote(field))


def parse_lines(
    lines: DataFrame, text_column: str, schema: Schema, required: Collection[str]
) -> DataFrame:
    """Add a ``problem`` column with any validation error, and the schema's typed columns (all null for invalid lines)."""
    checks = [f"WHEN fields IS NULL THEN 'not {len(schema)} well-quoted fields'"]
    field_exprs, cast_exprs = {}, {}
    for index, (name, data_type) in enumerate(schema.items()):
        field_column = f"_text_{index}"
        field_exprs[field_column] = field_value(f"fields[{index}]")
        cast_exprs[name] = (
            f"IF(problem IS NULL, try_cast({field_column} AS {data_type}), NULL)"
        )
        if name in required:
            checks.append(
                f"WHEN {field_column} IS NULL THEN {literal(f'{name} is missing')}"
            )
        checks.append(
            f"WHEN NOT {matches_type(field_column, data_type)} THEN {literal(f'{name} is not a {data_type}')}"
        )
    validated_df = derive_columns(
        with_fields(lines, text_column, len(schema)),
        field_exprs,
        {"problem": f"CASE {' '.join(checks)} END"},
    )
    return project(validated_df, [*lines.columns, "problem"], cast_exprs)


def infer_types(fields_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``inferred_type``, ``n_values`` and ``n_missing`` per group from the strings in the ``field`` column.

    Integers with no nulls are ``bigint``. Other numeric groups and all-null groups are ``double``.
    """
    type_expr = (
        f"CASE WHEN bool_and(coalesce({matches_type('field', 'bigint')}, false)) THEN 'bigint' "
        f"WHEN bool_and(coalesce({matches_type('field', 'double')}, true)) THEN 'double' ELSE 'string' END"
    )
    return aggregate(
        fields_df,
        keys,
        {
            "inferred_type": type_expr,
            "n_values": "count(field)",
            "n_missing": "count_if(field IS NULL)",
        },
    )


def cast_columns(df: DataFrame, names: Sequence[str], schema: Schema) -> DataFrame:
    """Cast the named string columns to their declared types, inferring undeclared types from all their values.

    In Spark's default ANSI mode, a value that does not fit its declared type fails the job.
    """
    types = dict(schema)
    if undeclared := [name for name in names if name not in schema]:
        inferred = infer_types(
            melt(df, [], undeclared, "field", "STRING"), ["column_name"]
        )
        types.update(project(inferred, ["column_name", "inferred_type"]).collect())
    return derive_columns(
        df, {name: _cast_expr(name, types.get(name, "double")) for name in names}
    )


def validate_number_format(name: str, data_type: str) -> str:
    """Build SQL that passes a string column through, failing on malformed numbers even if a cast would accept them."""
    column = quoted(name)
    if data_type not in (*_INTEGER_TYPES, *_FLOAT_TYPES):
        return column
    error = f"raise_error({literal(f'Malformed CSV value in {name}, which is no {data_type} - ')} || {column})"
    return f"IF(NOT {matches_type(_strip_zero_fraction(column, data_type), data_type)}, {error}, {column})"


def _strip_zero_fraction(text: str, data_type: str) -> str:
    """Strip a trailing ``.0`` for integer types, since tools that store nullable integers as floats write -12 as -12.0."""
    if data_type not in _INTEGER_TYPES:
        return text
    return f"IF(endswith({text}, '.0'), substr({text}, 1, length({text}) - 2), {text})"


def _cast_expr(name: str, data_type: str) -> str:
    return f"CAST({_strip_zero_fraction(quoted(name), data_type)} AS {data_type})"
