"""Score documents by cross-entropy difference between two n-gram models (Moore and Lewis, 2010).

The target model is trained on in-domain examples and the background model on all documents. Both use the same
vocabulary, order and smoothing, and the counts of the larger corpus are scaled down to the size of the smaller.

The n-gram tables grow with the corpus, so they are never collected. Documents are hash-partitioned into blocks. Each
block sends its distinct n-grams and their counts to the shards that own them, and each shard responds with the
global totals. A block sends each n-gram once, regardless of its frequency.

The vocabulary also grows, so only frequent tokens (the head) are broadcast. The rest (the tail) are looked up by join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh128_digest

from loanlens.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack_varints,
    unpack_varints,
)
from loanlens.llm.count_exchange import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    Routing,
    exchange_counts,
    factorize_limbs,
    choose_fan_out,
)
from loanlens.llm.texts import document_key, total_text_bytes, text_or_empty
from loanlens.llm.word_tokens import split_tokens
from loanlens.runtime import checkpoint

# Ids start at 1 so that n-grams of different lengths never encode to the same key.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_BLOCK_BYTES = 4 * 2**20
_BATCH_BYTES = 2**20
_MAX_KEY_BYTES = 48
_HEAD_FILL = 0.25


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Attributes:
        order: Maximum n-gram length.
        min_count: Minimum count in the target for a token to be in the vocabulary. Others map to the unknown token.
        broadcast_frequency: Tokens with at least this relative frequency in the target are broadcast, so at most
            ``1 / broadcast_frequency`` are. Rarer tokens are added until a quarter of that limit is reached.
            Affects performance only, not scores.
        prior_weight: Pseudo-count given to the lower-order estimate when smoothing.
    """

    order: int = 2
    min_count: int = 2
    broadcast_frequency: float = 1e-6
    prior_weight: float = 200.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.broadcast_frequency <= 0:
            raise ValueError("order and broadcast_frequency must be positive")


@dataclass(frozen=True)
class Vocabulary:
    """The UTF-8 encoded tokens known to both models.

    Attributes:
        head: Tokens to broadcast, in descending order of frequency. Their ids are derived from their indices.
        tail: The ``token`` and ``id`` of all remaining tokens.
        size: Total number of tokens in the head and tail.
        id_limit: Exclusive upper bound on token ids.
    """

    head: pa.Array
    tail: DataFrame
    size: int
    id_limit: int


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    settings: NgramSettings = NgramSettings(),
    block_bytes: int = _BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_entropy``, ``background_entropy`` and their difference, ``score``.

    Entropies are in bits per token, over the ``split_tokens`` of the full text plus an end token. Lower scores mean
    closer to the target. Scoring is leave-one-out: a document's own n-grams are excluded from both models, so
    ``target`` can be a subset of ``documents`` without biasing the scores.

    Both inputs need ``doc_id`` and ``text``; other columns are ignored. Every row of ``documents`` is scored, even
    if its id is null. A null or empty text consists of just the end token, and duplicate rows are excluded together.
    If the target is empty, both models are uniform and all scores are 0. Empty ``documents`` returns no rows. Texts
    are processed whole, and each needs about 50 times its size in memory.
    """
    n_blocks = (
        total_text_bytes(documents) + total_text_bytes(target)
    ) // block_bytes + 1
    vocabulary = build_shared_vocabulary(target, settings, n_blocks)
    base = vocabulary.id_limit
    layout = _NgramKeyLayout(
        settings,
        base,
        choose_fan_out(n_blocks, base, max_fan_out),
        vocabulary.size + _FIRST_WORD - 1,
    )

    texts = _select_texts_with_owner(documents, False).unionByName(
        _select_texts_with_owner(target, True).drop("doc_id"), True
    )
    blocks = _encode_texts(texts, vocabulary.head, n_blocks).groupBy("block")
    tail_ids = blocks.applyInArrow(
        _build_token_requests, "sender long, token binary"
    ).join(vocabulary.tail, "token")
    # Both cogroup steps resolve the tail ids themselves, since filling them in beforehand would need another shuffle.
    requests = blocks.cogroup(tail_ids.groupBy("sender")).applyInArrow(
        lambda rows, ids: _build_count_requests(rows, ids, layout), REQUEST_SCHEMA
    )
    totals = exchange_counts(requests, n_blocks, layout.n_shards, layout.n_limbs)
    score_schema = (
        "n_tokens long, target_entropy double, background_entropy double, score double"
    )
    return blocks.cogroup(
        totals.unionByName(tail_ids, allowMissingColumns=True).groupBy("sender")
    ).applyInArrow(
        lambda rows, responses: _score(rows, responses, layout),
        f"doc_id {dict(texts.dtypes)['doc_id']}, {score_schema}",
    )


def build_shared_vocabulary(
    target: DataFrame, settings: NgramSettings, n_partitions: int = 1
) -> Vocabulary:
    """Build the vocabulary of tokens that occur at least ``min_count`` times in the target.

    Tail ids are assigned independently in each of ``n_partitions`` partitions.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            tokens, _ = _vocabulary_keys(batch["text"])
            yield pa.record_batch(
                pc.value_counts(tokens).flatten(), names=["token", "count"]
            )

    partial_counts = (
        _select_texts_with_owner(target, True)
        .select("text")
        .mapInArrow(count_tokens, "token binary, count long")
    )
    counts = checkpoint(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    broadcast_threshold = _min_broadcast_count(counts, settings.broadcast_frequency)
    vocab_counts = counts.where(F.col("count") >= settings.min_count)
    is_frequent = F.col("count") >= broadcast_threshold
    head_counts = vocab_counts.where(is_frequent).toArrow()
    head = head_counts.sort_by([("count", "descending"), ("token", "ascending")])[
        "token"
    ].combine_chunks()

    first_id = _FIRST_WORD + len(head)
    partition = F.pmod(F.xxhash64("token"), F.lit(n_partitions))
    index = (
        F.row_number().over(Window.partitionBy(partition).orderBy("token")).cast("long")
        - 1
    )
    tail = checkpoint(
        vocab_counts.where(~is_frequent).select(
            "token", (first_id + index * n_partitions + partition).alias("id")
        )
    )
    tail_size, id_limit = tail.agg(F.count("id"), F.max("id") + 1).first()
    return Vocabulary(head, tail, len(head) + tail_size, id_limit or first_id)


def _min_broadcast_count(counts: DataFrame, frequency: float) -> float:
    """Return the minimum count for a token to be broadcast.

    Far fewer than ``1 / frequency`` tokens reach ``frequency`` in practice, so the threshold is lowered to fill the
    head. Any token that is not broadcast has to be carried as raw bytes in every block that uses it.
    """
    # The unpartitioned window is small: there are at most sqrt(2 * total tokens) distinct counts.
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    ranked = histogram.withColumn(
        "rank", F.sum("tokens").over(Window.orderBy(F.desc("count")))
    )
    fill_threshold = F.min(
        F.when(F.col("rank") <= _HEAD_FILL / frequency, F.col("count"))
    )
    return (
        ranked.agg(
            F.least(F.sum(F.col("count") * F.col("tokens")) * frequency, fill_threshold)
        ).first()[0]
        or 0
    )


@dataclass(frozen=True)
class _NgramKeyLayout:
    """Layout of an n-gram key: an integer with one digit in ``base`` per token, split into 62-bit limbs.

    ``n_ids`` is the number of token ids in use, and ``n_shards`` is the number of shards a block sends counts to.
    """

    settings: NgramSettings
    base: int
    n_shards: int
    n_ids: int

    @property
    def limb_digits(self) -> int:
        return max(
            digits
            for digits in range(1, self.settings.order + 1)
            if self.base**digits < 2**62
        )

    @property
    def n_limbs(self) -> int:
        return math.ceil(self.settings.order / self.limb_digits)


class _Block:
    """A block's documents as a flat token array, with the n-grams of length 0 to ``order`` ending at each token."""

    def __init__(
        self, rows: pa.Table, tail_ids: pa.Table, layout: _NgramKeyLayout
    ) -> None:
        tokens, self.offsets = unpack_varints(rows["tokens"])
        tail_indices = pc.index_in(
            pc.list_flatten(rows["rare"]), tail_ids["token"].combine_chunks()
        )
        tokens[tokens == _UNKNOWN] = (
            tail_ids["id"].take(tail_indices).fill_null(_UNKNOWN).to_numpy()
        )
        self.lengths = np.diff(self.offsets)
        target_mask = np.repeat(rows["is_target"].to_numpy(), self.lengths)
        self.corpora = (target_mask, ~target_mask)
        order = layout.settings.order
        limb_digits = layout.limb_digits
        ngrams = np.zeros((layout.n_limbs, order + 1, len(tokens)), np.int64)
        for lag in range(order):
            limb, digit = divmod(lag, limb_digits)
            ngrams[limb, lag + 1 :] += tokens * layout.base**digit
            tokens = self.preceding(tokens, _BOUNDARY)
        codes, distinct_keys = factorize_limbs(ngrams.reshape(len(ngrams), -1))
        self.codes = codes.reshape(order + 1, -1)
        self.n_distinct = len(distinct_keys[0])
        self.routing = Routing(distinct_keys, layout.n_shards)

    def preceding(self, values: np.ndarray, fill_value: int | np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def _select_texts_with_owner(documents: DataFrame, is_target: bool) -> DataFrame:
    doc_hash = F.xxhash64(document_key())
    text = text_or_empty().cast("binary")
    return documents.select(
        "doc_id",
        doc_hash.alias("owner"),
        F.lit(is_target).alias("is_target"),
        text.alias("text"),
    )


def _vocabulary_keys(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize with ``split_tokens``, hashing very long tokens to bound the vocabulary's size in bytes."""
    tokens, lengths = split_tokens(texts)
    is_long = pc.greater(pc.binary_length(tokens), _MAX_KEY_BYTES)
    if digests := [
        xxh128_digest(token) for token in tokens.filter(is_long).to_pylist()
    ]:
        tokens = pc.replace_with_mask(tokens, is_long, pa.array(digests))
    return tokens, lengths


def _encode_texts(texts: DataFrame, head_tokens: pa.Array, n_blocks: int) -> DataFrame:
    """Assign each row a ``block`` and replace ``text`` with ``tokens``: packed ids ending in the boundary token.

    Tokens missing from ``head_tokens`` are encoded as unknown and listed in ``rare`` for a later lookup.
    """
    head = texts.sparkSession.sparkContext.broadcast(head_tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            tokens, lengths = _vocabulary_keys(batch["text"])
            ids = (
                pc.add(pc.index_in(tokens, head.value).cast(pa.int64()), _FIRST_WORD)
                .fill_null(_UNKNOWN)
                .to_numpy()
            )
            rare_indices = np.flatnonzero(ids == _UNKNOWN)
            rare_tokens = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, lengths_to_offsets(lengths)),
                tokens.take(rare_indices),
            )
            packed_ids = pack_varints(
                np.insert(ids, np.cumsum(lengths), _BOUNDARY),
                lengths_to_offsets(lengths + 1),
            )
            yield batch.drop_columns("text").append_column(
                "tokens", packed_ids
            ).append_column("rare", rare_tokens)

    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, owner long, is_target boolean, block long, tokens binary"
    with_block_ids = texts.withColumn("block", F.pmod("owner", F.lit(n_blocks)))
    return with_block_ids.mapInArrow(encode, f"{schema}, rare array<binary>")


def _build_token_requests(rows: pa.Table) -> pa.Table:
    """Build one lookup request for each distinct token in the block that is missing from the vocabulary head."""
    tokens = pc.unique(pc.list_flatten(rows["rare"]))
    return pa.table(
        {"sender": pa.repeat(rows["block"][0], len(tokens)), "token": tokens}
    )


def _build_count_requests(
    rows: pa.Table, tail_ids: pa.Table, layout: _NgramKeyLayout
) -> pa.Table:
    """Build shard requests with the block's target and background counts for each of its n-grams."""
    block = _Block(rows, tail_ids, layout)
    counts = [
        np.bincount(block.codes[:, mask].ravel(), minlength=block.n_distinct)
        for mask in block.corpora
    ]
    return block.routing.reports(counts, rows["block"][0].as_py())


def _score(rows: pa.Table, responses: pa.Table, layout: _NgramKeyLayout) -> pa.Table:
    tail_ids, shard_totals = (
        responses.select(columns).drop_null()
        for columns in (["token", "id"], ["shard", "totals"])
    )
    block = _Block(rows, tail_ids, layout)
    totals = block.routing.totals(shard_totals)
    doc_codes = np.repeat(pd.factorize(rows["owner"].to_numpy())[0], block.lengths)
    counts = np.empty((2, *block.codes.shape), np.int64)
    for length, codes in enumerate(block.codes):
        doc_ngrams = pd.factorize(doc_codes * len(totals) + codes)[0]
        for model, mask in enumerate(block.corpora):
            counts[model, length] = (
                totals[codes, model]
                - np.bincount(doc_ngrams[mask], minlength=len(doc_ngrams))[doc_ngrams]
            )
    min_corpus_size = counts[:, 0].min(axis=0)
    target_entropy, background_entropy = (
        _compute_cross_entropy(block, model_counts, min_corpus_size, layout)
        for model_counts in counts
    )
    scores = {
        "doc_id": rows["doc_id"],
        "n_tokens": block.lengths,
        "target_entropy": target_entropy,
        "background_entropy": background_entropy,
        "score": target_entropy - background_entropy,
    }
    return pa.table(scores).filter(~rows["is_target"].to_numpy())


def _compute_cross_entropy(
    block: _Block,
    counts: np.ndarray,
    min_corpus_size: np.ndarray,
    layout: _NgramKeyLayout,
) -> np.ndarray:
    """Return each document's cross-entropy in bits per token.

    Unigrams use add-one smoothing, and longer n-grams are interpolated with the next lower order.
    """
    scale = min_corpus_size / np.maximum(counts[0], 1)
    n_ids = layout.n_ids
    probability = (scale * counts[1] + 1) / (min_corpus_size + n_ids)
    n_documents = counts[1, block.offsets[1:] - 1]
    prior_weight = layout.settings.prior_weight
    for length in range(2, len(counts)):
        context_counts = block.preceding(counts[length - 1], n_documents)
        probability = (scale * counts[length] + prior_weight * probability) / (
            scale * context_counts + prior_weight
        )
    return np.add.reduceat(-np.log2(probability), block.offsets[:-1]) / block.lengths
