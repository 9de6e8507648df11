"""Ingest bureau loans from CSV files staged as one row per line or one row per file."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.quoting import array_of, literal, quoted
from loanlens.operators.columns import project
from loanlens.runtime import checkpoint
from loanlens.sources.csv_files import parse_files, read_csv_files
from loanlens.sources.csv_text import field_value, infer_types, parse_lines, with_fields
from loanlens.sources.inputs import read_table
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY, SCHEMAS, Schema

SCHEMA = SCHEMAS["bureau"]

_INFERRED_TYPES = ("bigint", "double", "string")
_EXTRA_COLUMN_TYPE = f"struct<name string, type string, {', '.join(f'{dtype}_value {dtype}' for dtype in _INFERRED_TYPES)}>"


def _read_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau_csv_lines").where(
        "line_no > 1 AND line_text != ''"
    )


def bureau_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load bureau CSV lines into a typed table, and quarantine invalid lines with their rejection reason."""
    parsed_df = checkpoint(
        parse_lines(
            _read_record_lines(spark, data_dir),
            "line_text",
            SCHEMA,
            [BUREAU_LOAN_KEY, APPLICANT_KEY],
        )
    )
    outputs = Outputs(spark, output_dir)
    outputs.table("bureau_accepted").replace(
        project(parsed_df.where("problem IS NULL"), SCHEMA)
    )
    outputs.table("bureau_quarantine").replace(
        parsed_df.where("problem IS NOT NULL").drop(*SCHEMA)
    )
    return parsed_df.selectExpr("line_id", "problem IS NULL AS accepted", *SCHEMA)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its well-formed lines, to detect schema drift."""
    records = with_fields(_read_record_lines(spark, data_dir), "line_text", len(SCHEMA))
    raw_fields = records.selectExpr(
        "file_name", "posexplode(fields) AS (index, spelling)"
    )
    parsed_fields = project(
        raw_fields,
        ["file_name"],
        {"field_no": "index + 1", "field": field_value("spelling")},
    )
    return infer_types(parsed_fields, ["file_name", "field_no"])


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declared: Schema = SCHEMA,
    as_files: bool = False,
) -> DataFrame:
    """Merge bureau CSV files with different headers into one typed table, and save it.

    By default, each row of ``bureau_csv_files`` holds one file, identified by ``file_id``. With ``as_files``, CSV files
    of any size are read directly from ``data_dir`` and identified by ``file_path``.

    The saved ``bureau_records`` table has the union of all files' columns. To keep the returned schema stable,
    undeclared columns are packed into ``extras`` as structs of name, type and typed value.
    """
    if as_files:
        source_column = "file_path"
        parsed_df = read_csv_files(spark, data_dir, declared)
    else:
        source_column = "file_id"
        files_df = read_table(spark, data_dir, "bureau_csv_files")
        parsed_df = parse_files(
            project(files_df, [source_column, "file_text"]), declared
        )
    records = Outputs(spark, output_dir).save("bureau_records", parsed_df)

    def build_extra_struct(name: str, dtype: str) -> str:
        values = (
            quoted(name) if field_type == dtype else "NULL"
            for field_type in _INFERRED_TYPES
        )
        return f"struct({literal(name)}, '{dtype}', {', '.join(values)})"

    extras_expr = array_of(
        (build_extra_struct(*column) for column in records.dtypes[1 + len(declared) :]),
        _EXTRA_COLUMN_TYPE,
    )
    base_exprs = {
        source_column: quoted(records.columns[0]),
        **{name: quoted(name) for name in declared},
    }
    return project(records, [], {**base_exprs, "extras": extras_expr})
