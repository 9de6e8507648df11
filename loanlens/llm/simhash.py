"""Detect near-duplicate documents using SimHash fingerprints (Charikar, 2002).

Texts are read once and only their fingerprints are shuffled. Exact duplicates share a fingerprint, so any number of
them enters the similarity search as a single row.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from loanlens.llm.components import connected_components
from loanlens.llm.hamming import hamming_links
from loanlens.llm.salting import salted_left_join, with_group_total
from loanlens.llm.texts import document_key, text_or_empty
from loanlens.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3

_HASH_SEED = 42
# The largest chunk that cannot overflow a 16-bit counter.
_SHINGLES_PER_CHUNK = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates. The text is
    lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    bit_counts = np.zeros(64, np.int64)
    while hashes := [
        xxh64_digest(shingle, _HASH_SEED)
        for shingle in islice(shingles, _SHINGLES_PER_CHUNK)
    ]:
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other. Every input row produces an output row, including duplicates.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty input
    gives empty output. Each text is processed whole, using about 50 times its size in memory.
    """
    components = _with_component_roots(documents, shingle_words, max_distance)
    labeled = with_group_total(
        components,
        ["root"],
        "document",
        "component_id",
        F.min,
        F.col("document.doc_id"),
    )
    return labeled.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, from each of the ``near_duplicate_components``."""
    components = _with_component_roots(documents, shingle_words, max_distance)
    canonical_keys = components.groupBy("root").agg(F.min("document").alias("document"))
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return (
        keyed.withColumn("copy", row_number)
        .where("copy = 1")
        .join(canonical_keys, "document", "left_semi")
        .select("row.*")
    )


def _with_component_roots(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, and the ``root`` fingerprint of its component."""

    @F.arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    fingerprint_col = compute_fingerprints(text_or_empty().cast("binary"))
    fingerprints = checkpoint(
        documents.select(
            document_key().alias("document"), fingerprint_col.alias("fingerprint")
        )
    )
    roots = connected_components(hamming_links(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined = salted_left_join(fingerprints, roots, ["fingerprint"], "document")
    return checkpoint(joined.withColumn("root", F.coalesce("root", "fingerprint")))
