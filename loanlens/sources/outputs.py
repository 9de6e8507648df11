"""Versioned Parquet tables and CSV exports.

Each write creates a new version directory that becomes visible only once Spark writes its ``_SUCCESS`` marker.
A failed job therefore leaves the previous version current, and nothing is ever overwritten or deleted.
Concurrent writes to the same table are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from loanlens.operators.columns import (
    derive_columns,
    keys_not_null,
    project,
    union_by_name,
)
from loanlens.operators.narrowing import narrow, restore_original_types
from loanlens.operators.ordering import descending
from loanlens.operators.sequences import top_rows_by_window
from loanlens.runtime import new_scratch_path
from loanlens.sources import files
from loanlens.sources.buckets import BucketSpec
from loanlens.sources.inputs import CSV_OPTIONS

# Maximum number of deltas to merge on read; beyond this the table is compacted into a new snapshot.
MAX_CHANGE_SETS = 16

_SNAPSHOT = "whole"
_DELTA = "changes"
_VERSION_PATTERN = re.compile(
    rf"\d+-(?:(?P<buckets>\d+)-buckets-)?(?:{_SNAPSHOT}|{_DELTA})"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class SavedTable:
    """A versioned Parquet table that supports full replacement and, if it has ``keys``, upserts.

    ``sorted_by`` sorts the data by one column, so selective reads can skip most files.
    ``n_buckets`` buckets it by the first key instead, so tables with the same bucket count join without a shuffle.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    sorted_by: str | None = None
    n_buckets: int | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self.versions())

    def versions(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the deltas committed since, oldest first."""
        committed_paths = []
        for name in reversed(_list_versions(self.spark, self.path)):
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                committed_paths.append(f"{self.path}/{name}")
                if name.endswith(_SNAPSHOT):
                    return committed_paths[::-1]
        return []

    def saved_buckets(self) -> int | None:
        """Return the current snapshot's bucket count, or None if the table is missing or not bucketed."""
        return next(map(_bucket_count, self.versions()), None)

    def read(
        self, cut: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows, restoring narrowed columns to their original types.

        ``cut`` filters rows before versions are merged, so it must only use columns that upserts never change.
        """
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No finished table at {self.path}")
        snapshot_df, *delta_dfs = (
            restore_original_types(self._read_version(path)) for path in versions
        )
        snapshot_df = cut(snapshot_df)
        if not delta_dfs:
            return snapshot_df
        changes_df = cut(
            union_by_name(
                derive_columns(df, {"_version": str(version)})
                for version, df in enumerate(delta_dfs)
            )
        )
        latest_df = top_rows_by_window(
            changes_df.where(keys_not_null(self.keys)),
            self.keys,
            descending("_version"),
            1,
            "_rank",
        )
        return project(
            union_by_name(
                [snapshot_df.join(changes_df, list(self.keys), "left_anti"), latest_df]
            ),
            snapshot_df.columns,
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a new snapshot."""
        self._write(rows, _SNAPSHOT)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace one row per non-null key, writing only those rows. This operation is idempotent."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        versions = self.versions()
        self._write(rows, _DELTA if versions else _SNAPSHOT)
        if len(versions) > MAX_CHANGE_SETS:
            self.replace(narrow(self.read()))

    def _read_version(self, path: str) -> DataFrame:
        if self.keys and (n_buckets := _bucket_count(path)):
            return BucketSpec(self.keys[0], n_buckets).read(self.spark, path)
        return self.spark.read.parquet(path)

    def _write(self, rows: DataFrame, kind: str) -> None:
        # A bucketed write of an empty DataFrame produces no files, which would lose the schema.
        if self.n_buckets and kind == _SNAPSHOT and not rows.isEmpty():
            path = _next_version_path(
                self.spark, self.path, f"{self.n_buckets}-buckets-{kind}"
            )
            BucketSpec(self.keys[0], self.n_buckets).write(
                restore_original_types(rows, self.keys[:1]),
                path,
                **_SUCCESS_MARKER_OPTIONS,
            )
        else:
            sorted_df = rows.orderBy(self.sorted_by) if self.sorted_by else rows
            _write_version(
                self.spark, sorted_df.write.format("parquet"), self.path, kind
            )


class Outputs:
    """A job's output directory. Defaults to a new scratch directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, keys: Sequence[str] = (), sorted_by: str | None = None
    ) -> SavedTable:
        return SavedTable(self.spark, self.path(name), keys, sorted_by)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents and read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Write CSV files with headers and return their directory. File names sort in row order."""
        return _write_version(
            self.spark,
            rows.write.format("csv").options(**CSV_OPTIONS),
            self.path(name),
            _SNAPSHOT,
        )


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def _bucket_count(version: str) -> int | None:
    n_buckets = _VERSION_PATTERN.fullmatch(version.rpartition("/")[2])["buckets"]
    return int(n_buckets) if n_buckets else None


def _next_version_path(spark: SparkSession, folder: str, kind: str) -> str:
    existing_versions = [
        int(name.partition("-")[0]) for name in _list_versions(spark, folder)
    ]
    return f"{folder}/{max(existing_versions, default=0) + 1:09d}-{kind}"


def _write_version(
    spark: SparkSession, writer: DataFrameWriter, folder: str, kind: str
) -> str:
    path = _next_version_path(spark, folder, kind)
    writer.options(**_SUCCESS_MARKER_OPTIONS).mode("errorifexists").save(path)
    return path
