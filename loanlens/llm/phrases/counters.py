"""Task-local phrase counters stored as parallel arrays, with a packed format for shuffles and files.

A counter key is a bucket id followed by 32 bits of the phrase's fingerprint. The number of buckets scales with the
corpus, so the collision rate stays equally low at any size. A collision can only cause an overcount.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loanlens.llm.arrays import to_binary_array, row_lengths

PACKED_SCHEMA = "bucket long, keys binary, counts binary, steps binary"

_KEY_BITS = np.uint64(32)
_PACKED_TYPES = {"keys": np.uint32, "counts": np.uint32, "steps": np.uint8}
_COUNTERS_PER_ROW = 2**14

# Sentinel for a step that is never reached.
NEVER = np.iinfo(_PACKED_TYPES["steps"]).max
MAX_COUNT = np.iinfo(_PACKED_TYPES["counts"]).max


def build_counter_keys(
    fingerprints: np.ndarray, n_buckets: int, is_extendable: bool
) -> np.ndarray:
    """Build counter keys from fingerprints. The lowest bit flags phrases that can be extended into longer ones."""
    buckets = ((fingerprints >> _KEY_BITS) * np.uint64(n_buckets)) & np.uint64(
        0xFFFFFFFF00000000
    )
    return buckets | (fingerprints & np.uint64(0xFFFFFFFE)) | np.uint64(is_extendable)


class Counters(NamedTuple):
    """Parallel arrays of ascending ``keys``, their ``counts``, and ``steps`` whose meaning the caller defines."""

    keys: np.ndarray
    counts: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, steps: np.ndarray | int) -> "Counters":
        """Count the occurrences of each (key, step) pair."""
        composite_keys, counts = np.unique(
            (keys << np.uint64(8)) | np.uint64(steps), return_counts=True
        )
        return cls(
            composite_keys >> np.uint64(8), counts, composite_keys.astype(np.uint8)
        )

    @classmethod
    def merged(cls, partials: Iterable["Counters"]) -> "Counters":
        """Merge counters by key, summing the counts and keeping the latest step."""
        keys, counts, steps = map(np.concatenate, zip(*partials))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        return cls(
            keys[starts],
            np.minimum(totals, MAX_COUNT),
            np.maximum.reduceat(steps[order], starts),
        )

    @classmethod
    def unpacked(cls, table: pa.Table) -> "Counters":
        """Deserialize packed rows and concatenate their counters in row order."""
        buffers = {name: b"".join(table[name].to_numpy()) for name in _PACKED_TYPES}
        low_bits, counts, steps = (
            np.frombuffer(buffers[name], dtype) for name, dtype in _PACKED_TYPES.items()
        )
        buckets = np.repeat(
            table["bucket"].to_numpy().astype(np.uint64), row_lengths(table["steps"])
        )
        return cls((buckets << _KEY_BITS) | low_bits, counts, steps)

    def packed(self, boundaries: np.ndarray | None = None) -> pa.Table:
        """Serialize to bounded-size ``PACKED_SCHEMA`` rows, split at ``boundaries`` (by default, between buckets)."""
        buckets = (self.keys >> _KEY_BITS).astype(np.int64)
        boundaries = (
            np.flatnonzero(np.diff(buckets)) + 1 if boundaries is None else boundaries
        )
        starts = np.union1d(boundaries, np.arange(0, len(buckets), _COUNTERS_PER_ROW))
        offsets = np.append(starts, len(buckets))
        packed = {
            name: to_binary_array(getattr(self, name).astype(dtype), offsets)
            for name, dtype in _PACKED_TYPES.items()
        }
        return pa.table({"bucket": buckets[starts], **packed})

    def where(self, indexer: np.ndarray) -> "Counters":
        return Counters(*(values[indexer] for values in self))
