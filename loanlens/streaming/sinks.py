"""Streaming sinks with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loanlens.runtime import local_table
from loanlens.sources import files
from loanlens.sources.outputs import Outputs, SavedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and trigger interval. With no ``interval``, process available files and stop."""

    files_per_batch: int = 1000
    interval: str | None = None


def upsert_changes(
    aggregated_df: DataFrame,
    table: SavedTable,
    trigger_config: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation into a table, and return its contents.

    Spark replays an uncommitted micro-batch with the same files and state, so the same rows are upserted again
    and nothing is double-counted. ``transform`` maps updated groups to table rows and must also be idempotent.
    """
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(transform(batch_df))
    )
    _run_query(writer, table.path, trigger_config)
    if not table.exists():
        table.replace(
            transform(local_table(table.spark, [], aggregated_df.schema.toDDL()))
        )
    return table.read()


def append_rows(
    stream_df: DataFrame, outputs: Outputs, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Append a stream to a Parquet table and read it back. The sink's metadata log excludes files from failed batches."""
    path = outputs.path(name)
    _run_query(
        stream_df.writeStream.format("parquet").option("path", path),
        path,
        trigger_config,
    )
    return outputs.spark.read.schema(stream_df.schema).parquet(path)


def append_batches(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    trigger_config: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to a table, and return its contents.

    Each micro-batch is saved as its own table under its batch ID, so a replayed batch is skipped if already committed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_table = outputs.table(f"{name}/batch-{batch_id:09d}")
        if not batch_table.exists():
            batch_table.replace(transform(batch_df))

    spark, path = outputs.spark, outputs.path(name)
    _run_query(stream_df.writeStream.foreachBatch(write_batch), path, trigger_config)
    batch_tables = (
        outputs.table(f"{name}/{batch_name}")
        for batch_name in files.list_names(spark, path)
    )
    version_paths = [
        version_path
        for batch_table in batch_tables
        for version_path in batch_table.versions()
    ]
    return (
        spark.read.parquet(*version_paths)
        if version_paths
        else transform(local_table(spark, [], stream_df.schema.toDDL()))
    )


def _run_query(
    writer: DataStreamWriter, table_path: str, trigger_config: TriggerConfig
) -> None:
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{table_path}_checkpoint")
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
