"""ROC AUC per group, computed as the fraction of (positive, negative) pairs that the score ranks correctly.

Tied pairs count as 0.5. Rows with a null label or score are ignored, and a group with only one class has a null AUC.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanlens.functions.quoting import literal, join_column_names, quoted
from loanlens.operators.columns import aggregate, derive_columns, project
from loanlens.operators.ordering import (
    RANGE,
    ascending,
    range_partition,
    sum_of_preceding_ranges,
)

# Approximating each class with this many quantiles keeps the AUC error below 1/points + 2/accuracy.
_GRID_POINTS = 1000
_GRID_ACCURACY = 10_000

_BATCHES_PER_BLOCK = 25
_PACKED_COLUMNS = ("_score", "positives", "negatives")
_PACKED_FIELDS = (
    "_score array<double>, positives array<bigint>, negatives array<bigint>"
)
_BATCH_FIELDS = "_score array<double>, positives array<int>, negatives array<int>"
_RANGE_FIELDS = "positives bigint, negatives bigint, scores bigint, pairs double"


def roc_auc(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    band: float | None = None,
) -> DataFrame:
    """Compute the exact ``auc`` per group, along with ``n_positive``, ``n_negative`` and ``n_distinct`` scores.

    Tied scores are pre-aggregated before any shuffle. Pairs are then counted within each score range,
    and across ranges using the per-range totals, so no task sorts an entire group.

    If the score scale is known, set ``band`` to use ranges of that width instead of sampled boundaries. The result is
    identical and much cheaper, but the distinct scores of each (group, band) must fit in a Python worker's memory.
    """
    scored_df = _select_scored_rows(rows, keys, label, score)
    range_counts = (
        _count_pairs_by_band(scored_df, keys, band)
        if band
        else _count_pairs_by_sampled_range(scored_df, keys)
    )
    return _merge_range_counts(range_counts, keys)


def roc_auc_by_position(
    rows: DataFrame, label: str, scores: str, band: float
) -> DataFrame:
    """Compute ``roc_auc`` with a ``band`` for each index (``place``) of the ``scores`` array column.

    The arrays must have equal lengths and finite values. They are never exploded into one row per score.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = batch["_label"].to_numpy()
            for position, column in enumerate(
                batch["_score"].flatten().to_numpy().reshape(len(batch), -1).T
            ):
                values, *counts = _class_counts(column, labels)
                bands, offsets = np.unique(
                    np.floor(values / band).astype(np.int64), return_index=True
                )
                list_arrays = (
                    pa.ListArray.from_arrays(np.append(offsets, len(values)), array)
                    for array in (values, *counts)
                )
                positions = np.full(len(bands), position, np.int32)
                yield pa.record_batch(
                    [bands, positions, *list_arrays], [RANGE, "place", *_PACKED_COLUMNS]
                )

    labelled_df = project(rows, [], {"_label": label, "_score": scores}).where(
        "_label IS NOT NULL"
    )
    packed = labelled_df.mapInArrow(
        pack_batches, f"{RANGE} bigint, place int, {_BATCH_FIELDS}"
    )
    return _merge_range_counts(_pairs_in_arrays(packed, ["place"]), ["place"])


def approx_roc_auc_by_group(
    rows: DataFrame, keys: Sequence[str], label: str, score: str
) -> DataFrame:
    """Approximate each group's ``auc`` to within 0.0012 for any score distribution.

    ``n_positive`` and ``n_negative`` are exact. Scans the input once and shuffles only a quantile sketch per class.
    """
    grid = ", ".join(
        f"{(point + 0.5) / _GRID_POINTS}D" for point in range(_GRID_POINTS)
    )
    sketch_aggs = {
        "_rows": "count(*)",
        "_points": f"percentile_approx(_score, array({grid}), {_GRID_ACCURACY})",
    }
    class_sketches = aggregate(
        _select_scored_rows(rows, keys, label, score), [*keys, "_label"], sketch_aggs
    )
    pivot_aggs = {}
    for name, value in (("positive", 1), ("negative", 0)):
        pivot_aggs[f"n_{name}"] = f"sum(IF(_label = {value}, _rows, 0))"
        pivot_aggs[name] = f"max(IF(_label = {value}, _points, NULL))"
    doubled_u_statistic = "aggregate(positive, 0L, (a, p) -> aggregate(negative, a, (b, n) -> b + INT(p > n) + INT(p >= n)))"
    auc = {"auc": f"{doubled_u_statistic} / {2 * _GRID_POINTS**2}"}
    return project(
        aggregate(class_sketches, keys, pivot_aggs),
        [*keys, "n_positive", "n_negative"],
        auc,
    )


def _select_scored_rows(
    rows: DataFrame, keys: Sequence[str], label: str, score: str
) -> DataFrame:
    return project(rows, keys, {"_label": label, "_score": score}).where(
        "_label IS NOT NULL AND _score IS NOT NULL"
    )


def _class_counts(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's sorted distinct scores and the positive and negative counts for each.

    Sorting scores alone is much cheaper than ranking rows, so negatives (the majority class) are counted by subtraction.
    """
    values, totals = np.unique(scores, return_counts=True)
    positives, non_negatives = (
        np.bincount(
            np.searchsorted(values, np.sort(scores[mask])), minlength=len(values)
        )
        for mask in (labels == 1, labels != 0)
    )
    return values, positives.astype(np.int32), (totals - non_negatives).astype(np.int32)


def _merge_range_counts(range_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranges_df = derive_columns(
        range_counts,
        {
            "pairs": f"pairs + DOUBLE(positives) * {sum_of_preceding_ranges('negatives', keys)}"
        },
    )
    group_aggs = {
        "n_positive": "sum(positives)",
        "n_negative": "sum(negatives)",
        "n_distinct": "sum(scores)",
        "auc": "try_divide(sum(pairs), DOUBLE(sum(positives)) * sum(negatives))",
    }
    return aggregate(ranges_df, keys, group_aggs)


def _count_pairs_by_sampled_range(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    class_counts = {
        "positives": "count_if(_label = 1)",
        "negatives": "count_if(_label = 0)",
    }
    partitioned_df = range_partition(
        aggregate(scored_df, [*keys, "_score"], class_counts), keys, ascending("_score")
    )
    cumulative_window = f"OVER (PARTITION BY {join_column_names([RANGE, *keys])} ORDER BY _score ROWS UNBOUNDED PRECEDING)"
    range_aggs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "scores": "count(*)",
        "pairs": "sum(positives * negatives_beaten)",
    }
    cumulative_df = derive_columns(
        partitioned_df,
        {"negatives_beaten": f"sum(negatives) {cumulative_window} - negatives / 2"},
    )
    return aggregate(cumulative_df, [RANGE, *keys], range_aggs)


def _count_pairs_by_band(
    scored_df: DataFrame, keys: Sequence[str], band: float
) -> DataFrame:
    """Count pairs per band in a single shuffle, packing each block's scores into one row of arrays per group and band."""
    group_keys = [RANGE, *keys]
    class_flags = {
        "positives": "TINYINT(_label = 1)",
        "negatives": "TINYINT(_label = 0)",
    }
    banded_df = project(
        scored_df,
        keys,
        {
            RANGE: f"floor(_score / {literal(band)})",
            "_score": "DOUBLE(_score)",
            **class_flags,
        },
    )

    def aggregate_table(table: pa.Table, by: list[str], agg_func: str) -> pa.Table:
        value_columns = [name for name in _PACKED_COLUMNS if name not in by]
        aggregated = table.group_by(by, use_threads=False).aggregate(
            [(name, agg_func) for name in value_columns]
        )
        return aggregated.select(
            [*by, *(f"{name}_{agg_func}" for name in value_columns)]
        ).rename_columns([*by, *value_columns])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, _BATCHES_PER_BLOCK)):
            score_counts = aggregate_table(
                pa.Table.from_batches(block), [*group_keys, "_score"], "sum"
            )
            yield from aggregate_table(score_counts, group_keys, "list").to_batches()

    return _pairs_in_arrays(
        banded_df.mapInArrow(
            pack_batches,
            f"{project(banded_df, group_keys).schema.toDDL()}, {_PACKED_FIELDS}",
        ),
        keys,
    )


def _pairs_in_arrays(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_keys = [RANGE, *keys]

    def count_pairs(group: pa.Table) -> pa.Table:
        scores, *counts = (
            pc.list_flatten(group[name]).to_numpy() for name in _PACKED_COLUMNS
        )
        # return_index=True makes NumPy use a stable sort, which only has to merge runs that are already sorted.
        score_indices = np.unique(scores, return_index=True, return_inverse=True)[2]
        positives, negatives = (np.bincount(score_indices, count) for count in counts)
        totals = {
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            "scores": [len(positives)],
            "pairs": [np.sum(positives * (np.cumsum(negatives) - negatives / 2))],
        }
        return pa.table({name: group[name][:1] for name in group_keys} | totals)

    schema = f"{project(packed, group_keys).schema.toDDL()}, {_RANGE_FIELDS}"
    return packed.groupBy(*map(quoted, group_keys)).applyInArrow(count_pairs, schema)
