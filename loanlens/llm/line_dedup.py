"""Deduplicate runs of consecutive lines across a corpus using winnowing (Schleimer et al., 2003).

Each line starts a window: the shortest run that meets the minimum length. The line with the lowest hash in a window
is its fingerprint. Every qualifying run contains a full window, so all its occurrences share a fingerprint. Shared
fingerprints are then extended in both directions, up to the window length; longer matches are covered by
overlapping extensions. Matches are found by grouping identical extensions instead of comparing pairs, so the cost
of a passage is linear in its number of occurrences.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.salting import with_group_total
from loanlens.llm.texts import document_key, let, text_or_empty, word_count
from loanlens.runtime import checkpoint
from loanlens.sources.files import scratch_folder

_TRIM_CHARS = " \t\r\v\f"


@dataclass(frozen=True)
class RunLength:
    """Minimum length of a run to deduplicate. A run qualifies if it reaches either ``lines`` or ``words``."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if self.lines < 2:
            raise ValueError(
                "lines must be at least 2; words=1 deletes every repeated line"
            )

    def is_reached(self, run: list[Column]) -> Column:
        """Check whether consecutive lines meet the minimum length. Out-of-bounds lines in ``run`` are null."""
        n_words = sum(line["words"] for line in run)
        return n_words.isNotNull() if len(run) >= self.lines else n_words >= self.words


def delete_repeated_runs(
    documents: DataFrame, min_run: RunLength = RunLength()
) -> DataFrame:
    """Remove duplicate runs from ``text`` and add or replace ``deleted_lines`` (0-based), keeping all rows and columns.

    A line is deleted if and only if it is in a run of at least ``min_run`` that also starts earlier, either in a
    document with a smaller ``doc_id`` or in the same document. The first occurrence of each line is therefore kept.
    Lines are compared by word count and 64-bit hash after trimming whitespace. Blank lines are ignored when
    matching and are only removed from inside a deleted run.

    Null and empty texts are unchanged. Null ids sort last, different texts with the same id are ordered by hash, and
    duplicate rows are treated as one document and get the same result. Empty input returns no rows.
    Texts are processed whole, and each needs about 10 times its size in memory, plus 200 bytes per line.
    """
    spark = documents.sparkSession
    contexts = let(_parse_lines(), lambda lines: _winnow(lines, min_run))
    positions = documents.select(
        document_key().alias("document"), F.explode(contexts).alias("around")
    )
    with scratch_folder(spark) as temp_dir:
        positions.withColumn(
            "fingerprint", F.col("around")[min_run.lines - 1]["hash"]
        ).write.parquet(temp_dir)
        deletions = checkpoint(
            _find_duplicate_runs(
                _filter_shared_fingerprints(spark.read.parquet(temp_dir)), min_run
            )
        )

    keyed_documents = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    # Use a shuffle hash join, building on the small line number arrays, to avoid sorting the texts.
    joined = keyed_documents.join(deletions.hint("shuffle_hash"), "document", "left")
    text = F.when(F.isnull("deleted"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), _join_remaining_lines)
    )
    deleted_lines = F.coalesce("deleted", F.array().cast("array<int>"))
    updated_row = (
        F.col("row").withField("text", text).withField("deleted_lines", deleted_lines)
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def _parse_lines() -> Column:
    """Return the ``hash``, word count (``words``) and line ``number`` of each non-blank line."""

    def parse_line(line: Column, index: Column) -> Column:
        line_hash = F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))
        return F.struct(
            line_hash.alias("hash"),
            word_count(line).alias("words"),
            index.alias("number"),
        )

    return F.filter(
        F.transform(F.split(text_or_empty(), "\n"), parse_line),
        lambda line: line["words"] > 0,
    )


def _winnow(lines: Column, min_run: RunLength) -> Column:
    """Select the fingerprint lines and return each one centered in the context needed to extend a match."""

    def window_argmin(_: Column, start: Column) -> Column:
        run = [F.get(lines, start + offset) for offset in range(min_run.lines)]
        hashes = [
            F.struct(line["hash"].alias("hash"), (start + offset).alias("place"))
            for offset, line in enumerate(run)
        ]
        sizes = range(1, min_run.lines + 1)
        minima = (
            F.when(min_run.is_reached(run[:size]), F.array_min(F.array(*hashes[:size])))
            for size in sizes
        )
        return F.coalesce(*minima)["place"]

    indices = F.array_distinct(
        F.filter(F.transform(lines, window_argmin), lambda index: index.isNotNull())
    )
    context_offsets = range(1 - min_run.lines, min_run.lines)
    return F.transform(
        indices,
        lambda index: F.array(
            *(F.get(lines, index + offset) for offset in context_offsets)
        ),
    )


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    with_counts = with_group_total(
        positions, ["fingerprint"], "document", "n_positions", F.sum, F.lit(1)
    )
    return with_counts.where("n_positions > 1")


def _find_duplicate_runs(positions: DataFrame, min_run: RunLength) -> DataFrame:
    """Return each ``document`` that contains a duplicate run, with the line numbers to remove in ``deleted``."""
    center, extensions = min_run.lines - 1, []
    for first in range(center + 1):
        for last in range(center, first + min_run.lines):
            run = [F.col("around")[index] for index in range(first, last + 1)]
            run_key = F.array(
                *(line["hash"] for line in run), sum(line["words"] for line in run)
            )
            extension = F.struct(
                run_key.alias("run"),
                run[0]["number"].alias("first"),
                run[-1]["number"].alias("last"),
            )
            extensions.append(F.when(min_run.is_reached(run), extension))
    runs = checkpoint(
        positions.select("document", F.inline(F.array_compact(F.array(*extensions))))
    )
    start = F.struct("document", "first")
    duplicates = with_group_total(
        runs, ["run"], "document", "earliest", F.min, start
    ).where(start > F.col("earliest"))
    line_numbers = duplicates.select(
        "document", F.explode(F.sequence("first", "last")).alias("number")
    )
    return line_numbers.groupBy("document").agg(
        F.sort_array(F.collect_set("number")).alias("deleted")
    )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )
