"""Find all pairs of 64-bit fingerprints within a Hamming distance, using multi-index hashing (Norouzi et al., 2012).

Two fingerprints that differ in at most d bits differ in at most d // 2 bits in one of their halves. Each half is
therefore used as an index key. Every fingerprint probes the small Hamming ball around each of its halves, and the
candidates are verified on all 64 bits.

Many near duplicates can create a hot bucket. Hot buckets and their neighbours are reindexed with longer keys that add
the other half with d of its eight nibbles masked out, in every combination. One of these keys masks all differing bits
of a matching pair, and no key can hold more than 16^d fingerprints. This bounds bucket size without missing any pair.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.salting import salted_left_join
from loanlens.runtime import checkpoint

MAX_DISTANCE = 5

_SEGMENT_BITS = 32
_SEGMENTS = (0, 1)
_HOT_BUCKET_SIZE = 1024


def hamming_links(
    fingerprints: DataFrame, max_distance: int, hot_bucket_size: int = _HOT_BUCKET_SIZE
) -> DataFrame:
    """Return ``nodes`` arrays, each a distinct ``fingerprint`` followed by others within ``max_distance`` bits of it.

    Every matching pair appears in at least one row. ``hot_bucket_size`` affects only how pairs are found, not which.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    value, mask = F.col("fingerprint"), F.col("mask")
    flip_masks = _patterns_for_segment(
        lambda segment: _hamming_ball(segment, max_distance // 2)
    )
    indexed = checkpoint(
        _build_index_entries(
            fingerprints.select(value).distinct(),
            flip_masks,
            max_distance,
            hot_bucket_size,
        )
    )
    buckets = indexed.groupBy("mask", value.bitwiseAND(mask).alias("key")).agg(
        F.collect_list(value).alias("members")
    )

    exploded = indexed.select(value, mask, F.explode(flip_masks).alias("flip"))
    probes = exploded.select(
        value, mask, value.bitwiseXOR(F.col("flip")).bitwiseAND(mask).alias("key")
    )
    # Probe each pair only from the side with the larger key, which halves the lookups.
    candidates = probes.where(F.col("key") <= value.bitwiseAND(mask)).join(
        buckets, ["mask", "key"]
    )
    matches = F.filter(
        "members",
        lambda other: F.bit_count(other.bitwiseXOR(value)).between(1, max_distance),
    )
    return candidates.select(
        F.concat(F.array(value), F.sort_array(matches)).alias("nodes")
    ).where(F.size("nodes") > 1)


def _build_index_entries(
    fingerprints: DataFrame, flip_masks: Column, max_distance: int, hot_bucket_size: int
) -> DataFrame:
    """Expand distinct fingerprints to one row per ``fingerprint``, ``segment`` and index key ``mask``."""
    short_masks = _patterns_for_segment(lambda segment: [_segment_mask(segment)])
    long_masks = _patterns_for_segment(
        lambda segment: _long_masks(segment, max_distance)
    )
    segments = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(_SEGMENTS))).alias("segment")
    )
    entries = segments.withColumn(
        "key", F.col("fingerprint").bitwiseAND(short_masks[0])
    )
    hot_buckets = (
        entries.groupBy("segment", "key")
        .count()
        .where(F.col("count") > hot_bucket_size)
    )
    buckets_to_reindex = (
        hot_buckets.withColumn("flip", F.explode(flip_masks))
        .groupBy("segment", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
        .agg(F.bool_or(F.col("flip") == 0).alias("is_crowded"))
    )
    flagged_entries = salted_left_join(
        entries, buckets_to_reindex, ["segment", "key"], "fingerprint"
    )
    masks = (
        F.when(F.isnull("is_crowded"), short_masks)
        .when(F.col("is_crowded"), long_masks)
        .otherwise(F.concat(short_masks, long_masks))
    )
    return flagged_entries.select(
        "fingerprint", "segment", F.explode(masks).alias("mask")
    )


def _patterns_for_segment(get_patterns: Callable[[int], list[int]]) -> Column:
    """Return the bit patterns for a row's ``segment`` as signed longs."""
    signed = (
        [(bits + 2**63) % 2**64 - 2**63 for bits in get_patterns(segment)]
        for segment in _SEGMENTS
    )
    return F.array(*(F.lit(longs).cast("array<long>") for longs in signed))[
        F.col("segment")
    ]


def _segment_mask(segment: int) -> int:
    return (2**_SEGMENT_BITS - 1) << segment * _SEGMENT_BITS


def _hamming_ball(segment: int, radius: int) -> list[int]:
    bits = [1 << segment * _SEGMENT_BITS + bit for bit in range(_SEGMENT_BITS)]
    return [
        sum(flipped)
        for n_flips in range(radius + 1)
        for flipped in combinations(bits, n_flips)
    ]


def _long_masks(segment: int, n_masked_nibbles: int) -> list[int]:
    nibbles = [
        0xF << (1 - segment) * _SEGMENT_BITS + shift
        for shift in range(0, _SEGMENT_BITS, 4)
    ]
    return [~sum(masked) for masked in combinations(nibbles, n_masked_nibbles)]
