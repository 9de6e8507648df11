"""Feature selection: identify constant and highly correlated predictors.

Correlations use pairwise-complete observations. The required sums come from four matrix products per block of rows,
so a single pass covers every pair and only the per-pair sums are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.functions.quoting import literal
from loanlens.modeling.design import FeatureSpec
from loanlens.modeling.sketches import Sketch, matrix_blocks, sketch_columns
from loanlens.operators.columns import aggregate, derive_columns, keys_not_null

SELECTION_RESULT_SCHEMA = (
    "feature string, n_present bigint, verdict string, twin string, correlation double"
)
KEPT = "kept"
CONSTANT = "constant"
REDUNDANT = "redundant"

_SKETCH_CAPACITY = 64
# Limits memory use: the matrix products need several copies of a block in each of an executor's Python workers.
_BLOCK_CELLS = 2**20
_SUMS = ("n", "x", "y", "xx", "yy", "xy", "n_either")


@dataclass(frozen=True)
class RedundancyThresholds:
    """Thresholds for treating a pair of predictors as redundant.

    Attributes:
        correlation: Value the absolute Pearson correlation must exceed, over the rows where both are non-null.
        shared_percent: Minimum overlap: rows where both are non-null, as a percentage of rows where either is.
    """

    correlation: float = 0.95
    shared_percent: int = 90

    def __post_init__(self) -> None:
        if not 60 <= self.shared_percent <= 100:
            raise ValueError("shared_percent must be from 60 to 100")


class SelectionResult(NamedTuple):
    """Selection outcome for a predictor. If it is redundant, ``twin`` names the kept predictor it correlates with."""

    feature: str
    n_present: int
    verdict: str
    twin: str | None = None
    correlation: float | None = None


def evaluate_predictors(
    df: DataFrame,
    spec: FeatureSpec,
    thresholds: RedundancyThresholds = RedundancyThresholds(),
) -> list[SelectionResult]:
    """Classify each predictor, fewest nulls first, using the labelled rows of a saved or checkpointed table.

    A predictor is constant if it has one distinct value (counting null as a value), and redundant if it is highly
    correlated with one already kept. Categorical columns are excluded from the correlation check.
    """
    names = spec.predictor_names(df)
    matrix = spec.matrix(df.where(keys_not_null([spec.label]))).select("predictors")
    n_rows = matrix.count()
    sketches = sketch_columns(
        matrix, "predictors", [_SKETCH_CAPACITY] * len(names), _BLOCK_CELLS
    )
    candidate_medians = {
        index: _median(sketch)
        for index, sketch in enumerate(sketches)
        if _count_distinct_values(sketch) > 1 and names[index] not in spec.categories
    }
    correlations = defaultdict(dict)
    for first, second, correlation in find_correlated_pairs(
        matrix, candidate_medians, thresholds
    ).collect():
        correlations[first][second] = correlations[second][first] = correlation

    selection_order, results = {}, []
    for index in sorted(
        range(len(names)), key=lambda index: (-sketches[index].n_rows, names[index])
    ):
        name = names[index]
        n_present = sketches[index].n_rows
        if _count_distinct_values(sketches[index]) + (n_present < n_rows) < 2:
            results.append(SelectionResult(name, n_present, CONSTANT))
        elif selected_matches := selection_order.keys() & correlations[index].keys():
            match_index = min(selected_matches, key=selection_order.get)
            results.append(
                SelectionResult(
                    name,
                    n_present,
                    REDUNDANT,
                    names[match_index],
                    correlations[index][match_index],
                )
            )
        else:
            selection_order[index] = len(selection_order)
            results.append(SelectionResult(name, n_present, KEPT))
    return results


def find_correlated_pairs(
    matrix: DataFrame, medians: Mapping[int, float], thresholds: RedundancyThresholds
) -> DataFrame:
    """Return the array indices (``first``, ``second``) and ``correlation`` of each pair that meets the thresholds.

    Only indices in ``medians`` are compared. Values are median-centered to avoid catastrophic cancellation in the sums
    of squares. A predictor constant on a candidate pair's shared rows equals its median there, so its variance is exactly 0.
    """
    indices = np.array(list(medians), np.int32)
    centers = np.array(list(medians.values()))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, len(indices), len(indices)))
        for block in matrix_blocks(batches, _BLOCK_CELLS):
            is_present = ~np.isnan(block[:, indices])
            values = np.where(is_present, block[:, indices] - centers, 0)
            present = is_present.astype(float)
            totals += [
                present.T @ present,
                values.T @ present,
                np.square(values).T @ present,
                values.T @ values,
            ]
        if totals.any():
            yield _build_pair_sums_batch(indices, *totals)

    schema = ", ".join(["first int, second int", *(f"{name} double" for name in _SUMS)])
    sums_df = aggregate(
        matrix.mapInArrow(sum_partition, schema),
        ["first", "second"],
        {s: f"sum({s})" for s in _SUMS},
    )
    overlapping_df = sums_df.where(f"100 * n >= {thresholds.shared_percent} * n_either")
    pearson = "nanvl(try_divide(n * xy - x * y, sqrt(n * xx - x * x) * sqrt(n * yy - y * y)), NULL)"
    correlated_df = derive_columns(overlapping_df, {"r": pearson}).where(
        f"abs(r) > {literal(thresholds.correlation)}"
    )
    return correlated_df.selectExpr(
        "first", "second", "least(greatest(r, -1), 1) AS correlation"
    )


def _build_pair_sums_batch(
    indices: np.ndarray, n: np.ndarray, x: np.ndarray, xx: np.ndarray, xy: np.ndarray
) -> pa.RecordBatch:
    first, second = pairs = np.triu_indices(len(indices), 1)
    n_either = np.add.outer(n.diagonal(), n.diagonal()) - n
    sums = (matrix[pairs] for matrix in (n, x, x.T, xx, xx.T, xy, n_either))
    return pa.record_batch(
        [indices[first], indices[second], *sums], ["first", "second", *_SUMS]
    )


def _count_distinct_values(sketch: Sketch) -> int:
    """Return the distinct count, or a lower bound greater than 1 if the sketch is approximate."""
    return len(sketch.values) + (not sketch.is_exact)


def _median(sketch: Sketch) -> float:
    return float(
        sketch.values[np.searchsorted(np.cumsum(sketch.counts), sketch.n_rows / 2)]
    )
