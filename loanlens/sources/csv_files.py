"""Read CSV files with headers into one typed table, even if their columns differ in order, case and number.

Spark's reader applies one header to all files, repairs stray quotes, and reads a multiline file in a single task.
This reader uses each file's own header, rejects malformed input, and supports files of any size.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.quoting import literal
from loanlens.operators.columns import derive_columns, project
from loanlens.sources.csv_ranges import CHUNK_BYTES, records_with_header, read_chunks
from loanlens.sources.csv_text import (
    field_value,
    split_fields,
    split_records,
    validate_number_format,
    unquote,
    cast_columns,
)
from loanlens.sources.files import materialize_to_parquet
from loanlens.sources.schemas import Schema

MAX_COLUMNS = 10_000

_MAX_PREVIEW_CHARS = 500


def read_csv_files(
    spark: SparkSession, folder: str, schema: Schema, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all files in a folder with the same rules as ``parse_files``, adding each record's ``file_path``."""
    return _parse_records(
        records_with_header(read_chunks(spark, folder, chunk_bytes)),
        ["file_path"],
        schema,
        MAX_COLUMNS,
    )


def parse_files(
    files_df: DataFrame, schema: Schema, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Parse each ``file_text`` into one row per CSV record.

    The output has the other columns of ``files_df``, then the schema's columns, then undeclared columns sorted by name.
    Header names are lowercased. A ``files_df`` column that collides with one is prefixed with underscores. Missing
    values and columns absent from a file are null. Types of undeclared columns are inferred across all files.

    The job fails on a stray quote, a record whose field count differs from its header's, a duplicate header name,
    or a value that does not strictly match the format of its declared type.
    """
    metadata_columns = [name for name in files_df.columns if name != "file_text"]
    split_df = project(
        files_df,
        metadata_columns,
        {"records": f"explode(array({split_records('file_text')}))"},
    ).where("size(records) > 0")
    raw_df = derive_columns(
        split_df,
        {"header": "records[0]", "records": "slice(records, 2, size(records))"},
    )
    return _parse_records(raw_df, metadata_columns, schema, max_columns)


def _parse_records(
    raw_df: DataFrame, metadata_columns: list[str], schema: Schema, max_columns: int
) -> DataFrame:
    """Parse rows holding a raw ``header`` and an array of raw ``records`` into a typed table."""
    header_fields = _validate_fields(split_fields("header"), "header")
    normalized_df = derive_columns(
        raw_df,
        {"header": f"transform({header_fields}, name -> lower({unquote('name')}))"},
    )
    header_names = (
        normalized_df.selectExpr("explode(header)")
        .distinct()
        .limit(max_columns + 1)
        .collect()
    )
    if len(header_names) > max_columns:
        raise ValueError(
            f"The files name over {max_columns} columns; some may lack their header"
        )
    names = [*schema, *sorted({name for (name,) in header_names} - set(schema))]

    indexed_df = derive_columns(
        normalized_df,
        {"places": "map_from_arrays(header, sequence(0, size(header) - 1))"},
    )
    layout_exprs = {
        "width": "size(header)",
        "places": f"array({', '.join(f'places[{literal(name)}]' for name in names)})",
    }
    records_df = derive_columns(
        project(indexed_df, [*metadata_columns, "records"], layout_exprs),
        {"record": "explode(records)"},
    )
    validated_df = derive_columns(
        records_df,
        {"fields": split_fields("record")},
        {"fields": _validate_fields("fields", "record", "width")},
    )
    field_exprs = {
        name: field_value(f"fields[places[{index}]]")
        for index, name in enumerate(names)
    }
    renames = {
        name: _unique_name(
            name, [*names, *(other for other in metadata_columns if other != name)]
        )
        for name in metadata_columns
    }
    fields_df = project(
        validated_df.withColumnsRenamed(renames), renames.values(), field_exprs
    )
    format_checks = {
        name: validate_number_format(name, data_type)
        for name, data_type in schema.items()
    }
    return cast_columns(
        materialize_to_parquet(derive_columns(fields_df, format_checks)), names, schema
    )


def _validate_fields(fields: str, record: str, n_fields: str | None = None) -> str:
    """Build SQL that returns the fields, failing unless they cover the whole record and match ``n_fields``, if given."""
    is_valid = f"array_join({fields}, ',') = {record}" + (
        f" AND size({fields}) = {n_fields}" if n_fields else ""
    )
    return f"IF({is_valid}, {fields}, raise_error('Malformed CSV {record}: ' || left({record}, {_MAX_PREVIEW_CHARS})))"


def _unique_name(name: str, existing_names: list[str]) -> str:
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
