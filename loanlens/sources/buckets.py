"""Parquet folders that are hash-bucketed by a key, so they can be joined without a shuffle.

Spark tracks bucketing only in its catalog. A folder is registered there as an external table just long enough to
write it or plan a scan. The data therefore needs no permanent catalog entry, and any session can read it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.quoting import quoted
from loanlens.sources.files import qualify_path


class BucketSpec(NamedTuple):
    """A folder's bucket layout. Tables join without a shuffle if their ``count`` and the type of their ``key`` match."""

    key: str
    count: int

    def write(self, rows: DataFrame, path: str, **options: object) -> None:
        """Write one sorted file per bucket into a new folder."""
        writer = (
            rows.repartition(self.count, quoted(self.key))
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temp_table_name(rows.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", path=qualify_path(rows.sparkSession, path), **options
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a folder that was written with this bucket layout."""
        schema = spark.read.parquet(path).schema
        key = quoted(self.key)
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS"
        )
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(name).to(schema)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"loanlens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
