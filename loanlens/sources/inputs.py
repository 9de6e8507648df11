"""Read raw Parquet or CSV (with header) inputs and normalize them to the schema that all jobs expect."""

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.quoting import quoted
from loanlens.operators.columns import project, require_columns
from loanlens.operators.ordering import first_rows
from loanlens.sources import files
from loanlens.sources.csv_text import null_if_missing, cast_columns
from loanlens.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, Schema, to_ddl

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FLOAT_TYPES = ("float", "double")


@dataclass(frozen=True)
class CsvDialect:
    """Parsing options for CSV inputs.

    Attributes:
        line_breaks: Whether quoted fields may contain line breaks. Spark cannot split multiline files across tasks;
            ``csv_files.read_csv_files`` can, so use it to convert very large files to Parquet first.
        verbatim_text: Whether to keep strings such as ``NA`` in declared string columns instead of reading them as null.
    """

    line_breaks: bool = False
    verbatim_text: bool = False


@dataclass(frozen=True)
class Inputs:
    """An input directory with a ``<table>.parquet`` or ``<table>.csv`` file or subdirectory for each table.

    ``row_limit`` limits every table to its first N rows, for trial runs.
    """

    spark: SparkSession
    folder: str
    row_limit: int | None = None
    csv: CsvDialect = CsvDialect()
    _prepared: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _locks: dict[str, threading.Lock] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, table: str, where: str = "true") -> DataFrame:
        """Like ``read_table``, but materialize CSV and row-limited tables once and reuse them across jobs."""
        if self.row_limit is None and not _is_csv(
            _find_table_path(self.spark, self.folder, table)
        ):
            return read_table(self.spark, self.folder, table, where)
        with self._locks.setdefault(table, threading.Lock()):
            if table not in self._prepared:
                df = read_table(self.spark, self.folder, table, csv=self.csv)
                limited_df = (
                    df if self.row_limit is None else first_rows(df, self.row_limit)
                )
                self._prepared[table] = files.materialize_to_parquet(limited_df)
        return self._prepared[table].where(where)

    def size_in_bytes(self) -> int:
        """Return the total on-disk size of the declared tables present in the directory."""
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name.lower().split(".")[0] in SCHEMAS
        )
        return sum(
            files.size_in_bytes(self.spark, f"{self.folder}/{name}") for name in names
        )


def read_table(
    spark: SparkSession,
    folder: str,
    table: str,
    where: str = "true",
    csv: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read a table, lowercase its column names, cast to the declared types and replace NaN with null.

    Columns are matched by name. Declared columns are required unless marked optional; undeclared ones pass through.

    Replacing NaN blocks predicate pushdown for later filters on doubles, so ``where`` is also applied before the
    replacement. This is safe for any predicate that rejects missing numeric values.
    """
    schema = SCHEMAS.get(table, {})
    path = _find_table_path(spark, folder, table)
    raw_df = (
        read_csv(spark, path, schema, csv)
        if _is_csv(path)
        else spark.read.parquet(path)
    )
    typed_df = _with_declared_types(raw_df, schema)
    require_columns(
        typed_df, [name for name in schema if name not in OPTIONAL_COLUMNS], table
    )
    return _nan_to_null(typed_df.where(where)).where(where)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read CSV files that share a header, casting to ``schema`` and inferring other column types from all values."""
    strict_reader = spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    raw_df = strict_reader.csv(path, multiLine=dialect.line_breaks)
    verbatim_columns = {
        name
        for name, dtype in schema.items()
        if dtype == "string" and dialect.verbatim_text
    }
    quoted_columns = {name.lower(): quoted(name) for name in raw_df.columns}
    string_exprs = {
        name: expr if name in verbatim_columns else null_if_missing(expr)
        for name, expr in quoted_columns.items()
    }
    return cast_columns(project(raw_df, [], string_exprs), list(string_exprs), schema)


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of Parquet files arriving in a directory."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _nan_to_null(reader.parquet(folder))


def _find_table_path(spark: SparkSession, folder: str, table: str) -> str:
    parquet_path = f"{folder}/{table}.parquet"
    if files.exists(spark, parquet_path):
        return parquet_path
    for name in files.list_names(spark, folder):
        if name.lower() in (f"{table}.parquet", f"{table}.csv"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"{folder} holds neither {table}.parquet nor {table}.csv")


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


def _with_declared_types(df: DataFrame, schema: Schema) -> DataFrame:
    exprs = {}
    for name, source_type in df.dtypes:
        target_type = schema.get(name.lower(), source_type)
        exprs[name.lower()] = (
            quoted(name)
            if target_type == source_type
            else f"CAST({quoted(name)} AS {target_type})"
        )
        if source_type in _FLOAT_TYPES and target_type not in _FLOAT_TYPES:
            exprs[name.lower()] = f"CAST(nanvl({quoted(name)}, NULL) AS {target_type})"
    return project(df, [], exprs)


def _nan_to_null(df: DataFrame) -> DataFrame:
    float_exprs = {
        name: f"nanvl({quoted(name)}, NULL)"
        for name, dtype in df.dtypes
        if dtype in _FLOAT_TYPES
    }
    return project(
        df, [], {name: float_exprs.get(name, quoted(name)) for name in df.columns}
    )
