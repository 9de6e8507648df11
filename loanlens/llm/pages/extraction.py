"""Infer one wrapper per host from all its pages, and use it to extract each page's main text.

Inference shuffles only wrappers, never pages. Each task first pre-aggregates its pages by host and shape. A host's
shapes are then aligned in many independent groups whose results are merged in turn (a tree aggregation), so the final
task receives a bounded number of rows regardless of the host's size.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanlens.llm.pages.article import extract_article_text
from loanlens.llm.pages.markup import read_page
from loanlens.llm.pages.wrappers import Node, absorb, prune_wrapper, dumps, loads
from loanlens.operators.joins import Lookup

# The number of groups per host in each pass; each count divides the previous one.
_GROUP_COUNTS = (4096, 64, 1)
_MAX_WRAPPERS_IN_MEMORY = 256
_WRAPPER_SCHEMA = "host string, shape long, wrapper string"
_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from ``url`` and ``html``, independent of row order and partitioning.

    Duplicate rows count as separate pages. Pages without a host or html are skipped, and empty input returns no rows.
    """
    valid_pages = pages.select(_extract_host().alias("host"), "html").dropna()
    wrappers = valid_pages.mapInArrow(_build_page_wrappers, _WRAPPER_SCHEMA)
    for n_groups in _GROUP_COUNTS:
        grouped = wrappers.withColumn("part", F.col("shape") % n_groups).repartition(
            "host", "part"
        )
        wrappers = grouped.sortWithinPartitions("host", "part", "shape").mapInArrow(
            _align_groups, _WRAPPER_SCHEMA
        )
    return wrappers.drop("shape")


def with_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the article in each row's full ``html``, preserving all rows and other columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by blank lines.
    Null or empty html yields an empty text. A page with no host or no matching wrapper is used as its own wrapper.
    Wrappers may come from an earlier crawl, since each is generalised to match the current page. If two elements are
    equally likely to be the article, the first is used. A page needs about 30 times its size in memory.
    """

    @F.arrow_udf("string")
    def extract(html_array: pa.Array, wrapper_array: pa.Array) -> pa.Array:
        texts = [
            _extract_main_text(html.as_py(), wrapper.as_py())
            for html, wrapper in zip(html_array, wrapper_array)
        ]
        return pa.array(texts, pa.string())

    keyed_pages = pages.select(
        _extract_host().alias("host"), F.struct("*").alias("row")
    )
    joined = (
        Lookup(wrappers, ["host"])
        .join_onto(keyed_pages)
        .withColumn("text", extract("row.html", "wrapper"))
    )
    return joined.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _extract_main_text(html: str | None, wrapper_json: str | None) -> str:
    page = read_page(html or "")
    return extract_article_text(
        absorb(loads(wrapper_json), page) if wrapper_json else page
    )


def _build_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pages by host and shape. These align node for node, so the merge order does not matter."""
    buffer: dict[tuple[str, int], Node] = {}
    for host, html in _rows(batches, "host", "html"):
        page = prune_wrapper(read_page(html))
        for node in page.walk():
            node.blocks = None
        key = (host, xxh64_intdigest(str(page).encode()) >> 1)
        buffer[key] = absorb(buffer[key], page) if key in buffer else page
        if len(buffer) == _MAX_WRAPPERS_IN_MEMORY:
            yield _to_record_batch(buffer.items())
            buffer = {}
    if buffer:
        yield _to_record_batch(buffer.items())


def _align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same ``host`` and ``part`` into one wrapper, with ``part`` as its ``shape``."""

    def merge_group(rows: Iterator[tuple]) -> Node:
        shapes = (
            reduce(absorb, (loads(row[-1]) for row in group))
            for _, group in groupby(rows, itemgetter(2))
        )
        return reduce(lambda acc, shape: prune_wrapper(absorb(acc, shape)), shapes)

    groups = groupby(
        _rows(batches, "host", "part", "shape", "wrapper"), itemgetter(0, 1)
    )
    wrappers = ((key, merge_group(rows)) for key, rows in groups)
    while chunk := list(islice(wrappers, _MAX_WRAPPERS_IN_MEMORY)):
        yield _to_record_batch(chunk)


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*((value.as_py() for value in batch[name]) for name in columns))


def _to_record_batch(
    wrappers: Iterable[tuple[tuple[str, int], Node]],
) -> pa.RecordBatch:
    rows = [
        {"host": host, "shape": shape, "wrapper": dumps(wrapper)}
        for (host, shape), wrapper in wrappers
    ]
    return pa.RecordBatch.from_pylist(rows)
