"""Aggregate counts across many senders and return to each sender the global totals for only its own keys.

A sender routes its distinct keys to a bounded number of shards, one packed request row per shard, and receives the
totals in the same order. If the senders exceed a shard's fan-in limit, tree aggregation is used: the shards of each
sender group compute partial sums and forward them to the next level. The row count therefore grows linearly with the
number of senders, and each task handles a bounded number of rows, even for a hot key shared by every sender.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.llm.arrays import lengths_to_offsets, pack_varints, unpack_varints

MAX_FAN_OUT = 512

# ``route`` encodes the path of shards that a row's keys have passed through so far.
REQUEST_SCHEMA = "sender long, route long, shard long, entries binary"
_RESPONSE_SCHEMA = "sender long, route long, shard long, totals binary"
_N_COUNTS = 2


def choose_fan_out(
    n_senders: int, key_base: int, max_fan_out: int = MAX_FAN_OUT
) -> int:
    """Return the number of shards per sender that minimizes tree depth, with ``max_fan_out`` as a soft limit.

    The result is coprime with ``key_base``; otherwise, keys ending in a frequent digit would be skewed to a few shards.
    """
    n_levels = next(levels for levels in count(1) if max_fan_out**levels >= n_senders)
    return next(
        shards
        for shards in count(1)
        if shards**n_levels >= n_senders and math.gcd(shards, key_base) == 1
    )


def factorize_limbs(limbs: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Apply ``pd.factorize`` to multi-limb integers, given as one array per limb."""
    codes, *uniques = pd.factorize(limbs[0])
    for limb in limbs[1:]:
        limb_codes, values = pd.factorize(limb)
        codes, pairs = pd.factorize(codes * len(values) + limb_codes)
        uniques = [
            *(lower_limb[pairs // len(values)] for lower_limb in uniques),
            values[pairs % len(values)],
        ]
    return codes, uniques


class Routing:
    """Assigns a sender's distinct keys to shards.

    A key's shard is the sum of its limbs modulo ``n_shards``, so the encoded key can omit that remainder.
    """

    def __init__(self, keys: Sequence[np.ndarray], n_shards: int) -> None:
        self._shards = sum(limb % n_shards for limb in keys) % n_shards
        self._names = [low_limb := keys[0] // n_shards, *keys[1:]]
        if len(keys) == 1:
            self._order = np.argsort(self._shards * (low_limb.max() + 1) + low_limb)
        else:
            self._order = np.lexsort([*self._names, self._shards])

    def reports(
        self, counts: Sequence[np.ndarray], sender: int, route: int = 0
    ) -> pa.Table:
        """Build one request row per shard, containing its encoded keys and both counts for each key."""
        entries = np.column_stack([*self._names, *counts])[self._order]
        shards, sizes = np.unique(self._shards, return_counts=True)
        origin = {
            "sender": np.full(len(shards), sender),
            "route": np.full(len(shards), route),
        }
        packed = pack_varints(
            entries.ravel(), lengths_to_offsets(sizes) * entries.shape[1]
        )
        return pa.table({**origin, "shard": shards, "entries": packed})

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Decode the responses to all requests into both totals for each key, in the original key order."""
        totals = np.empty((len(self._order), _N_COUNTS), np.int64)
        totals[self._order] = unpack_varints(responses.sort_by("shard")["totals"])[
            0
        ].reshape(-1, _N_COUNTS)
        return totals


class _Shard:
    """Per-key counts summed over the requests in one group."""

    def __init__(self, requests: pa.Table, n_limbs: int) -> None:
        values, offsets = unpack_varints(requests["entries"])
        width = n_limbs + _N_COUNTS
        key_limbs, counts = np.split(values.reshape(-1, width).T, [n_limbs])
        self._origins = requests.select(["sender", "route", "shard"])
        self._offsets = offsets // width * _N_COUNTS
        self._codes, self.keys = factorize_limbs(key_limbs)
        self.counts = [
            np.bincount(self._codes, weights).astype(np.int64) for weights in counts
        ]

    def answers(self, totals: np.ndarray) -> pa.Table:
        return self._origins.append_column(
            "totals", pack_varints(totals[self._codes].ravel(), self._offsets)
        )


def exchange_counts(
    requests: DataFrame, n_senders: int, n_shards: int, n_limbs: int
) -> DataFrame:
    """Return one response per request, with ``sender``, ``shard`` and ``totals``. Senders must be numbered from 0."""

    def build_responses(shard_requests: pa.Table) -> pa.Table:
        shard = _Shard(shard_requests, n_limbs)
        return shard.answers(np.column_stack(shard.counts))

    def forward_requests(
        group_key: tuple[pa.Scalar, pa.Scalar], shard_requests: pa.Table
    ) -> pa.Table:
        shard = _Shard(shard_requests, n_limbs)
        return Routing(shard.keys, n_shards).reports(
            shard.counts, *(scalar.as_py() for scalar in group_key)
        )

    def relay_responses(shard_requests: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(shard_requests, n_limbs)
        return shard.answers(Routing(shard.keys, n_shards).totals(responses))

    if n_senders <= n_shards:
        return requests.groupBy("route", "shard").applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )
    routed = requests.selectExpr(
        "*",
        f"sender DIV {n_shards} AS district",
        f"route * {n_shards} + shard AS onward",
    )
    grouped = routed.groupBy("district", "onward")
    parent_totals = exchange_counts(
        grouped.applyInArrow(forward_requests, REQUEST_SCHEMA),
        -(-n_senders // n_shards),
        n_shards,
        n_limbs,
    )
    return grouped.cogroup(parent_totals.groupBy("sender", "route")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )
