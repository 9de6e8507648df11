"""Find all frequent phrases by dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split into shards that are scanned round-robin, one per step. Unigrams are counted from the first step. A
longer phrase is activated once its prefix and suffix (the phrase without its last or first word) have both reached the
threshold, and is then counted for exactly one cycle. Phrases of all lengths therefore share the same scans. Candidates
are never materialized: each scan infers them from the steps at which their prefix and suffix became frequent.

Counters are keyed by fingerprint, pre-aggregated in each task, and shuffled into buckets of bounded size, so a hot
phrase costs one counter per task. A final pass recovers the text of the frequent phrases and verifies exact counts.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.functions.quoting import quoted
from loanlens.llm.arrays import split_batches, lengths_to_offsets, row_lengths
from loanlens.llm.phrases.counters import (
    MAX_COUNT,
    NEVER,
    PACKED_SCHEMA,
    Counters,
    build_counter_keys,
)
from loanlens.llm.phrases.words import Occurrences, Words
from loanlens.llm.texts import text_or_empty
from loanlens.operators.joins import broadcast_bytes
from loanlens.runtime import local_table
from loanlens.sources.files import scratch_folder, materialize_to_parquet

logger = logging.getLogger(__name__)

_BLOCK_BYTES = 4 * 2**20
_BUCKET_BYTES = 16 * 2**20
_BUFFERED_COUNTERS = 2**21
_COUNTER_BYTES = 9
_STORED_SCHEMA = f"{PACKED_SCHEMA}, is_frequent boolean, activates boolean"
_PHRASE_COUNT_SCHEMA = "group binary, phrase binary, count long"
_REQUEST_SCHEMA = f"{PACKED_SCHEMA}, sender long"


@dataclass(frozen=True)
class PhraseSettings:
    """Thresholds and partitioning settings for phrase counting. Only the first two affect the result.

    Attributes:
        min_count: Minimum occurrences within a group for a phrase to be frequent.
        max_words: Maximum phrase length in words.
        n_shards: Steps per cycle. More shards activate phrases sooner, but counters are merged more often.
        block_bytes: Bytes of text that a task holds in memory at a time.
        bucket_bytes: Bytes of text per counter bucket.
    """

    min_count: int = 30
    max_words: int = 4
    n_shards: int = 3
    block_bytes: int = _BLOCK_BYTES
    bucket_bytes: int = _BUCKET_BYTES

    def __post_init__(self) -> None:
        if (
            min(vars(self).values()) < 1
            or self.min_count > MAX_COUNT
            or (self.max_words + 1) * self.n_shards >= NEVER
        ):
            raise ValueError(
                f"Settings must be positive, and allow fewer than {NEVER} steps"
            )


class _ActivationSteps:
    """Lookup from each frequent counter's key to the first step after it reached the threshold."""

    def __init__(
        self, frequent: Counters, keys: Callable[[Occurrences], np.ndarray]
    ) -> None:
        self._index = pd.Index(frequent.keys)
        self._steps = np.append(frequent.steps, np.uint8(NEVER))
        self._keys = keys

    def levels(
        self, words: Words, max_length: int
    ) -> Iterator[tuple[Occurrences, np.ndarray]]:
        """For each length, yield the occurrences of frequent phrases and the steps at which they became frequent."""
        ngrams, activated_at = words.singles(), 0
        for length in range(1, max_length + 1):
            # A phrase that collides with a frequent key must not count as frequent before its own activation.
            frequent_since = np.maximum(
                self._steps[self._index.get_indexer(self._keys(ngrams))], activated_at
            )
            ngrams = ngrams.where(frequent_since < NEVER)
            frequent_since = frequent_since[frequent_since < NEVER]
            yield ngrams, frequent_since
            if length < max_length:
                ngrams, activated_at = _generate_candidates(
                    words, ngrams, frequent_since
                )


def _generate_candidates(
    words: Words, ngrams: Occurrences, frequent_since: np.ndarray
) -> tuple[Occurrences, np.ndarray]:
    """Return the candidate phrases formed from two overlapping frequent n-grams, and their activation steps."""
    candidates, prefix_indices = words.joined(ngrams)
    return candidates, np.maximum(
        frequent_since[prefix_indices], frequent_since[prefix_indices + 1]
    )


Visit = Callable[[Iterable[tuple[Words, _ActivationSteps]]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class _Layout:
    """The settings and bucket layout that tasks need to count phrases."""

    settings: PhraseSettings
    n_buckets: int

    def keys(self, ngrams: Occurrences) -> np.ndarray:
        return build_counter_keys(
            ngrams.fingerprints, self.n_buckets, ngrams.length < self.settings.max_words
        )

    def count(
        self, blocks: Iterable[tuple[Words, _ActivationSteps]], step: int
    ) -> Iterator[pa.RecordBatch]:
        """Count the phrases that are active at this step. Each counter stores its cycle's exclusive end step."""
        cycle_length, buffered = self.settings.n_shards, []
        for words, activation_steps in blocks:
            if step < cycle_length:
                buffered.append(Counters.of(self.keys(words.singles()), cycle_length))
            for level in activation_steps.levels(words, self.settings.max_words - 1):
                candidates, first_step = _generate_candidates(words, *level)
                is_active = first_step + cycle_length > step
                buffered.append(
                    Counters.of(
                        self.keys(candidates.where(is_active)),
                        first_step[is_active] + cycle_length,
                    )
                )
            if sum(len(counters.keys) for counters in buffered) >= _BUFFERED_COUNTERS:
                yield from Counters.merged(buffered).packed().to_batches()
                buffered = []
        if buffered:
            yield from Counters.merged(buffered).packed().to_batches()

    def settle(self, table: pa.Table, next_step: int) -> pa.Table:
        """Merge a bucket's counters, marking those that reach the threshold as frequent and pruning expired ones."""
        already_frequent = Counters.merged(
            [Counters.unpacked(table.filter(table["is_frequent"]))]
        )
        totals = Counters.merged([Counters.unpacked(table)])
        meets_threshold = totals.counts >= self.settings.min_count
        frequent = totals.where(meets_threshold)
        pending = totals.where(~meets_threshold & (totals.steps > next_step))
        frequent.steps[:] = next_step
        frequent.steps[np.searchsorted(frequent.keys, already_frequent.keys)] = (
            already_frequent.steps
        )
        activates = bool((frequent.keys[frequent.steps == next_step] % 2).any())
        parts = {True: frequent.packed(), False: pending.packed()}
        return pa.concat_tables(
            _with_constant_columns(part, is_frequent=is_frequent, activates=activates)
            for is_frequent, part in parts.items()
        )

    def ask(self, table: pa.Table, max_length: int) -> pa.Table:
        """Build lookup requests for the distinct phrase keys in a block."""
        words = Words(table)
        levels = [words.singles()]
        while len(levels) < max_length:
            levels.append(words.joined(levels[-1])[0])
        requested = Counters.of(
            np.concatenate([self.keys(ngrams) for ngrams in levels]), 0
        )
        return _with_constant_columns(
            requested._replace(counts=np.zeros_like(requested.counts)).packed(),
            sender=table["block"][0].as_py(),
        )


class CyclicCount:
    """A sharded corpus and its counter state after ``step`` calls to ``advance``."""

    def __init__(
        self, documents: DataFrame, group: str, settings: PhraseSettings
    ) -> None:
        self.spark, self.step = documents.sparkSession, 0
        self._last_step = settings.n_shards
        self._n_frequent = 0
        group_key = F.coalesce(
            F.concat(F.lit(":"), F.col(quoted(group)).cast("string")), F.lit("")
        )
        texts = documents.select(
            group_key.cast("binary").alias("group"),
            text_or_empty().cast("binary").alias("text"),
        )
        size_observation = Observation()
        numbered = texts.observe(
            size_observation, F.sum(F.octet_length("text") + 1).alias("bytes")
        )
        numbered = numbered.withColumn(
            "serial", F.xxhash64(F.monotonically_increasing_id())
        )
        # With one column per shard, column pruning limits each scan to its own texts and the write needs no sort.
        n_shards = settings.n_shards
        shard_exprs = (
            f"IF(pmod(serial, {n_shards}) = {shard}, text, NULL) AS shard_{shard}"
            for shard in range(n_shards)
        )
        self._corpus = materialize_to_parquet(
            numbered.selectExpr(
                f"serial DIV {n_shards} AS serial", "group", *shard_exprs
            )
        )
        self._n_bytes = size_observation.get["bytes"] or 0
        self._layout = _Layout(settings, self._n_bytes // settings.bucket_bytes + 1)
        self.counters = self.frequent = local_table(self.spark, [], _STORED_SCHEMA)
        self._scratch = ExitStack()

    @property
    def is_complete(self) -> bool:
        """Whether every activated phrase has been counted for a full cycle."""
        return self.step >= self._last_step

    def advance(self) -> None:
        """Scan the next shard and replace the stored counters with the updated ones."""
        layout = self._layout
        step = self.step
        cycle_length = self._layout.settings.n_shards
        max_prefix_length = layout.settings.max_words - 1
        shard_counts = self._scan(
            [step % cycle_length],
            max_prefix_length,
            lambda blocks: layout.count(blocks, step),
            PACKED_SCHEMA,
        )
        combined = self.counters.drop("activates").unionByName(
            shard_counts.withColumn("is_frequent", F.lit(False))
        )
        merged = combined.groupBy("bucket").applyInArrow(
            lambda table: layout.settle(table, step + 1), _STORED_SCHEMA
        )
        with self._scratch.pop_all():
            folder = self._scratch.enter_context(scratch_folder(self.spark))
            merged.write.parquet(folder)
        self.counters, self.step = (
            self.spark.read.schema(_STORED_SCHEMA).parquet(folder),
            step + 1,
        )
        self.frequent = self.counters.where("is_frequent")
        summary = self.frequent.selectExpr(
            "bool_or(activates)", "coalesce(sum(length(steps)), 0)"
        )
        activates, self._n_frequent = summary.first()
        if activates:
            self._last_step = self.step + cycle_length
        logger.info(
            "Step %d of at least %d: %d frequent phrases",
            self.step,
            self._last_step,
            self._n_frequent,
        )

    def spelled(self) -> DataFrame:
        """Return the ``group``, ``phrase`` and exact ``count`` of each frequent phrase and of the empty phrase."""
        settings = self._layout.settings

        def count_exact(
            blocks: Iterable[tuple[Words, _ActivationSteps]],
        ) -> Iterator[pa.RecordBatch]:
            for words, activation_steps in blocks:
                yield from words.spelled(
                    [
                        ngrams
                        for ngrams, _ in activation_steps.levels(
                            words, settings.max_words
                        )
                    ]
                )

        partial_counts = self._scan(
            range(settings.n_shards),
            settings.max_words,
            count_exact,
            _PHRASE_COUNT_SCHEMA,
        )
        totals = partial_counts.groupBy("group", "phrase").agg(
            F.sum("count").alias("count")
        )
        return totals.where(
            f"count >= {settings.min_count} OR length(phrase) = 0"
        ).selectExpr(
            "IF(length(group) = 0, NULL, STRING(substr(group, 2))) AS group",
            "STRING(phrase) AS phrase",
            "count",
        )

    def close(self) -> None:
        """Release the scratch storage that holds the counters."""
        self._scratch.close()

    def _scan(
        self, shards: Iterable[int], max_length: int, visit: Visit, schema: str
    ) -> DataFrame:
        """Apply ``visit`` to the shards' blocks, with the activation steps of phrases of up to ``max_length`` words.

        The activation steps are broadcast if their measured size is within the broadcast threshold. Otherwise, each
        block looks up its keys in the counter buckets through a shuffle.
        """
        layout = self._layout
        columns = [f"shard_{shard}" for shard in shards]
        block_bytes = layout.settings.block_bytes
        texts = self._corpus.select(
            "serial", "group", F.coalesce(*columns).alias("text")
        ).where("text IS NOT NULL")
        if self._n_frequent * _COUNTER_BYTES <= broadcast_bytes(self.spark):
            frequent_broadcast = self.spark.sparkContext.broadcast(
                self.frequent.toArrow()
            )

            def visit_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                activation_steps = _ActivationSteps(
                    Counters.unpacked(frequent_broadcast.value), layout.keys
                )
                return visit(
                    (Words(batch), activation_steps)
                    for batch in split_batches(batches, "text", block_bytes)
                )

            return texts.drop("serial").mapInArrow(visit_partition, schema)

        n_blocks = (
            self._n_bytes * len(columns) // (layout.settings.n_shards * block_bytes) + 1
        )
        blocks = texts.selectExpr(f"pmod(serial, {n_blocks}) AS block", "group", "text")
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        requests = blocks.groupBy("block").applyInArrow(
            lambda table: layout.ask(table, max_length), _REQUEST_SCHEMA
        )
        responses = (
            requests.groupBy("bucket")
            .cogroup(self.frequent.groupBy("bucket"))
            .applyInArrow(_lookup_frequent_counters, _REQUEST_SCHEMA)
        )

        def visit_block(text_rows: pa.Table, frequent_rows: pa.Table) -> pa.Table:
            block = Words(text_rows), _ActivationSteps(
                Counters.unpacked(frequent_rows), layout.keys
            )
            return pa.Table.from_batches(visit([block]), arrow_schema)

        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(visit_block, schema)
        )


def frequent_phrases(
    documents: DataFrame, group: str, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return the ``group``, ``phrase`` and ``count`` of every word and phrase that reaches ``min_count`` in a group.

    Texts are lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and tokenized on spaces and
    tabs. A phrase is a space-joined sequence of consecutive words within one segment, and overlapping occurrences all
    count. Each group also has a row for the empty phrase, which holds the group's total word count.

    Null texts are treated as empty, and null is a valid group. Duplicate rows are each counted, other columns are
    ignored, and empty input gives empty output. Each text is processed whole, using about 30 times its size in memory.
    """
    with closing(CyclicCount(documents, group, settings)) as counter:
        while not counter.is_complete:
            counter.advance()
        return materialize_to_parquet(counter.spelled())


def _lookup_frequent_counters(asked: pa.Table, frequent_rows: pa.Table) -> pa.Table:
    """For each requesting block, return the bucket's frequent counters that match its requested keys."""
    frequent = Counters.unpacked(frequent_rows)
    indices = pd.Index(frequent.keys).get_indexer(Counters.unpacked(asked).keys)
    senders = np.repeat(asked["sender"].to_numpy(), row_lengths(asked["steps"]))[
        indices >= 0
    ]
    matched = frequent.where(indices[indices >= 0])
    response = matched._replace(counts=np.zeros_like(matched.counts)).packed(
        np.flatnonzero(np.diff(senders)) + 1
    )
    return response.append_column(
        "sender",
        pa.array(senders[lengths_to_offsets(row_lengths(response["steps"]))[:-1]]),
    )


def _with_constant_columns(table: pa.Table, **constants: bool | int) -> pa.Table:
    for name, value in constants.items():
        table = table.append_column(name, pa.repeat(value, table.num_rows))
    return table
