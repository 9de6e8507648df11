"""Split CSV files with multiline quoted fields into records, using multiple tasks per file.

A task that starts mid-file cannot tell whether its first line break ends a record. That depends only on the parity of
the preceding quote count, since an escaped (doubled) quote counts twice. Files are therefore read as chunks of lines,
a prefix sum of the quote counts identifies chunks that start inside a field, and each chunk is split independently.
Only the few records that cross a chunk boundary are shuffled for reassembly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.quoting import literal
from loanlens.operators.columns import aggregate, derive_columns, project, union_by_name
from loanlens.operators.joins import Lookup
from loanlens.sources.csv_text import split_records
from loanlens.sources.files import materialize_to_parquet

CHUNK_BYTES = 2**16

_CHUNK_SCHEMA = "file_path string, range_start long, chunk long, text string"
_BOUNDARY_FLAGS = ["begins_inside", "ends_inside", "is_first"]

# Metrics computed from a chunk's own text. ``can_close`` means that a record open at the chunk's start also ends in it.
_CHUNK_METRICS = {
    "quotes": """regexp_count(text, '"')""",
    "is_blank": "NOT text RLIKE " + literal(r"[^\r\n]|\r[^\n]"),
    "can_close": "text RLIKE " + literal(r'\A[^"]*+"(?:[^"\n]++|"[^"]*+")*+\n'),
}


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read files as chunks of whole lines in ``text``, each with a unique ``chunk`` id.

    Spark splits a file into byte ranges. Sorting by ``range_start`` and then ``chunk`` restores the file order.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
            chunk_indices = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // chunk_bytes
            )
            is_chunk_start = np.diff(
                [file_ids, batch["range_start"].to_numpy(), chunk_indices], prepend=-1
            ).any(axis=0)
            offsets = np.flatnonzero(is_chunk_start)
            chunk_lines = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)).astype(np.int32), batch["text"]
            )
            yield batch.drop_columns("text").take(offsets).append_column(
                "text", pc.binary_join(chunk_lines, "")
            )

    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS range_start",
        "monotonically_increasing_id() AS chunk",
        r"value || '\n' AS text",
    )
    return lines.mapInArrow(concat_lines, _CHUNK_SCHEMA)


def records_with_header(chunks: DataFrame) -> DataFrame:
    """Return all data records, batched into ``records`` arrays with their ``file_path`` and that file's ``header``."""
    chunks = materialize_to_parquet(derive_columns(chunks, _CHUNK_METRICS))
    # The lookup is usually small: in most files, only the first chunk has a boundary flag set.
    boundary_lookup = Lookup(
        _compute_chunk_states(chunks).where(" OR ".join(_BOUNDARY_FLAGS)), ["chunk"]
    )
    flagged_df = boundary_lookup.join_onto(chunks).fillna(False, _BOUNDARY_FLAGS)

    def split_chunks(df: DataFrame) -> DataFrame:
        """Split chunks into records, prepending a quote to restore the parser state of those that start inside a field."""
        return derive_columns(
            df,
            {
                "records": f"""explode(array({split_records('''IF(begins_inside, '"', '') || text''')}))"""
            },
        )

    boundary_df = materialize_to_parquet(
        _reassemble_boundary_records(
            split_chunks(flagged_df.where(" OR ".join(_BOUNDARY_FLAGS)))
        )
    )
    n_skipped = "INT(begins_inside OR is_first)"
    complete_records = {
        "records": f"slice(records, 1 + {n_skipped}, greatest(size(records) - {n_skipped} - INT(ends_inside), 0))"
    }
    reassembled_df = project(
        boundary_df.where("NOT is_header"), ["file_path"], {"records": "array(record)"}
    )
    header_lookup = Lookup(
        project(boundary_df.where("is_header"), ["file_path"], {"header": "record"}),
        ["file_path"],
    )
    return header_lookup.join_onto(
        union_by_name(
            [
                project(split_chunks(flagged_df), ["file_path"], complete_records),
                reassembled_df,
            ]
        )
    )


def _compute_chunk_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's ``_BOUNDARY_FLAGS`` and ``opener``, the last preceding chunk to start a multi-chunk record."""
    file_window = "PARTITION BY file_path ORDER BY range_start, chunk"
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    unclosed_quote_error = "raise_error('Malformed CSV file, in which a quote is never closed: ' || file_path)"
    flagged_df = derive_columns(
        chunks.drop("text"),
        {
            "begins_inside": f"coalesce(sum(quotes) {over_preceding}, 0) % 2 = 1",
            "is_first": f"NOT is_blank AND count_if(NOT is_blank) {over_preceding} = 0",
            "is_last": f"lead(chunk) OVER ({file_window}) IS NULL",
        },
        {
            "ends_inside": f"IF(begins_inside = (quotes % 2 = 1), false, IF(is_last, {unclosed_quote_error}, true))"
        },
        {
            "opener": f"last(IF(ends_inside AND (can_close OR NOT begins_inside), chunk, NULL), true) {over_preceding}"
        },
    )
    return project(flagged_df, ["chunk", "opener", *_BOUNDARY_FLAGS])


def _reassemble_boundary_records(chunks: DataFrame) -> DataFrame:
    """Reassemble each ``record`` that crosses a chunk boundary or is a header (``is_header``) from its fragments."""
    fragment_flags = {
        "continues": "at = 0 AND begins_inside",
        "is_header": "at = 0 AND is_first",
        "goes_on": "at = size(records) - 1 AND ends_inside",
    }
    boundary_df = derive_columns(
        chunks,
        {"at": "explode(array_distinct(array(0, size(records) - 1)))"},
        fragment_flags,
    )
    record_keys = {
        "began_in": "IF(continues, opener, chunk)",
        "crosses": "continues OR goes_on",
    }
    fragments_df = derive_columns(
        boundary_df.where(" OR ".join(fragment_flags)),
        {"part": "substr(records[at], 1 + INT(continues))", **record_keys},
    )
    record_expr = "array_join(sort_array(collect_list(struct(range_start, chunk, part))).part, '')"
    return aggregate(
        fragments_df,
        ["file_path", *record_keys],
        {"record": record_expr, "is_header": "bool_or(is_header)"},
    )
