"""Column expressions for document tables, which have at least ``doc_id`` and ``text`` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches one or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD))


def document_key() -> Column:
    """Build a sortable document key that handles duplicate or null ids: the id (nulls last), then the text hash."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one terminator byte per text."""
    return documents.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
