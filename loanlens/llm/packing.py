"""Pack tokenized documents into training sequences of near-equal length.

Documents are hash-partitioned into shards, which also mixes the sources. Each shard is tokenized and packed block by
block, so the text is shuffled once, token ids are never shuffled, and a task holds only one block in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import to_binary_array, split_batches, lengths_to_offsets
from loanlens.llm.differencing import fit_windows
from loanlens.llm.texts import total_text_bytes, text_or_empty
from loanlens.llm.tokenization import Encoder, Tokenization

_BLOCK_BYTES = 4 * 2**20
_SHARD_BYTES = 64 * 2**20
_MIN_SHARDS = 8
_ID_BYTES = 4
_MIN_FILL_RATIO = 0.97
_MAX_SPLIT_ROUNDS = 3
_PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(
    documents: DataFrame,
    tokenization: Tokenization,
    capacity: int,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document longer than a sequence is split into full sequences and a remainder. Shorter documents are split only
    when their block would otherwise need over 3% padding, e.g. when each is just over half a sequence long.

    Each piece has a ``doc_id``, a ``start`` position within the document's ``doc_tokens`` tokens, a ``length``, its
    ``ids`` as little-endian unsigned 32-bit integers, a ``sequence_id`` (unique, not consecutive) and an ``offset``
    within that sequence. The result does not depend on input order or partitioning. Sequence lengths are balanced
    within blocks of about ``block_bytes`` of text.

    A null or empty text yields only the end token. Every row is packed, including those with a null or duplicate id.
    Other columns are ignored, and empty input returns no rows. A text needs about 20 times its size in memory.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    total_bytes = total_text_bytes(documents)
    n_shards = max(
        math.ceil(total_bytes / _SHARD_BYTES),
        min(total_bytes // block_bytes + 1, _MIN_SHARDS),
    )
    broadcast_config = documents.sparkSession.sparkContext.broadcast(vars(tokenization))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Tokenization(**broadcast_config.value))
        next_sequence_id = TaskContext.get().partitionId() << 32
        for block in split_batches(batches, "text", block_bytes):
            pieces = _pack_block(
                block["doc_id"],
                *encoder.encode(block["text"]),
                capacity,
                next_sequence_id,
            )
            next_sequence_id = pieces["sequence_id"].to_numpy().max() + 1
            yield pieces

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    # Sort deterministically so that a retried task produces the same blocks.
    sharded = texts.repartition(n_shards, "doc_id", "text").sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    )
    return sharded.mapInArrow(
        pack_shard, f"doc_id {dict(texts.dtypes)['doc_id']}, {_PIECE_COLUMNS}"
    )


def build_padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity``, ``n_tokens`` and ``piece_offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def split_and_pack(
    doc_tokens: np.ndarray, capacity: int
) -> tuple[np.ndarray, list[list[int]]]:
    """Split and pack documents, returning the piece lengths in order and the piece indexes in each window.

    While there is too much padding, each piece is split at the largest half, quarter, eighth, etc. of a window that
    it contains. These prefixes fill windows exactly, and the small remainders balance them.
    """
    n_full, remainders = np.divmod(doc_tokens, capacity)
    lengths = np.full((n_full + 1).sum(), capacity)
    lengths[np.cumsum(n_full + 1) - 1] = remainders
    split_sizes = np.unique(capacity >> np.arange(capacity.bit_length()))
    target_windows = max(
        math.ceil(doc_tokens.sum() / capacity),
        doc_tokens.sum() / (capacity * _MIN_FILL_RATIO),
    )
    attempts = []
    for _ in range(1 + _MAX_SPLIT_ROUNDS):
        lengths = lengths[lengths > 0]
        attempts.append((lengths, windows := fit_windows(lengths.tolist(), capacity)))
        if len(windows) <= target_windows:
            break
        prefix_lengths = split_sizes[
            np.searchsorted(split_sizes, lengths, side="right") - 1
        ]
        lengths = np.column_stack([prefix_lengths, lengths - prefix_lengths]).ravel()
    return min(attempts, key=lambda attempt: len(attempt[1]))


def _pack_block(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    capacity: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    lengths, windows = split_and_pack(doc_tokens, capacity)
    window_indexes, offsets = _place(lengths, windows)
    positions = lengths_to_offsets(lengths)[:-1]
    doc_starts = lengths_to_offsets(doc_tokens)
    doc_indexes = np.searchsorted(doc_starts, positions, side="right") - 1
    starts = positions - doc_starts[doc_indexes]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indexes),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ),
            "doc_tokens": doc_tokens[doc_indexes],
            "sequence_id": first_sequence_id + window_indexes,
            "offset": offsets,
        }
    )


def _place(
    lengths: np.ndarray, windows: list[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window index and its offset within that window."""
    piece_indexes = np.concatenate(windows)
    piece_counts = [len(window) for window in windows]
    window_indexes = np.repeat(np.arange(len(windows)), piece_counts)
    positions = lengths_to_offsets(lengths[piece_indexes])
    offsets = (
        positions[:-1] - positions[lengths_to_offsets(piece_counts)[window_indexes]]
    )
    piece_order = np.argsort(piece_indexes)
    return window_indexes[piece_order], offsets[piece_order]
