"""Exact top-k search by inner product, pruned with segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of n components, with means m and standard deviations s. Their squared distance is
at least the sum of n * ((m1 - m2)^2 + (s1 - s2)^2), and shorter segments give a tighter bound. That sum is the
squared distance between two summaries, which have the same norms as the vectors. A lower bound on the distance is
therefore an upper bound on the inner product: the inner product of the summaries.

Queries and candidates are partitioned into blocks, and each pair of blocks is cogrouped. Neither side is broadcast.
Each query scores the candidates with the highest bounds first, and its k-th best score in the first block becomes
its pruning threshold (``floor``) for the remaining blocks.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.arrays import row_lengths
from loanlens.runtime import checkpoint

# Ordered from coarse to fine; each length must divide the first.
SEGMENT_LENGTHS = (32, 8, 2)

_BLOCK_COMPONENTS = 2**21
_QUERY_TILE_ROWS = 128
_CANDIDATE_TILE_ROWS = 2048
# Multiplied by k to get the number of seed candidates scored for a query's initial threshold.
_SEEDS_PER_RESULT = 4
_GATHERED_COMPONENTS = 2**17
# Bounds are padded by this fraction of the product of the norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
# Above this fraction of a tile's pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSE_SHARE = 1 / 32
_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null for a null vector or a null or non-finite value."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = _BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to k top candidates per query.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Self-matches
    are excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped, and ids are
    deduplicated by keeping the lexicographically smallest vector. Shorter vectors are zero-padded, and scores are
    clamped to int64. If either input is empty, so is the result. Each block holds about ``block_components`` values.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    n_rows, n_columns = (
        _block_count(df, block_components) for df in (queries, candidates)
    )
    query_grid = _replicate_across_grid(
        queries, "grid_row", n_rows, "grid_column", n_columns
    )
    candidate_grid = _replicate_across_grid(
        candidates, "grid_column", n_columns, "grid_row", n_rows
    )

    def search(query_df: DataFrame, cell_filter: str) -> DataFrame:
        left, right = (
            df.where(cell_filter).groupBy("grid_row", "grid_column")
            for df in (query_df, candidate_grid)
        )
        return left.cogroup(right).applyInArrow(
            lambda lhs, rhs: search_block(lhs, rhs, k)[0], _RESULT_SCHEMA
        )

    def top_k(results: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )

    initial = top_k(
        search(
            query_grid.withColumn("floor", F.lit(None).cast("long")), "grid_column = 0"
        )
    )
    if n_columns == 1:
        return initial
    initial = checkpoint(initial)
    thresholds = initial.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return top_k(
        search(
            query_grid.join(thresholds, "vec_id", "left"), "grid_column > 0"
        ).unionByName(initial.drop("rank"))
    )


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top k candidates scoring at least its ``floor``, and the number of pairs scored exactly."""
    results = [(np.empty((3, 0), np.int64), 0)]
    if queries.num_rows and candidates.num_rows:
        max_length = max(
            row_lengths(table["vector"]).max(initial=1)
            for table in (queries, candidates)
        )
        width = math.ceil(max_length / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
        candidate_tiles = _build_tiles(candidates, width, _CANDIDATE_TILE_ROWS)
        for tile in _build_tiles(queries, width, _QUERY_TILE_ROWS):
            thresholds = queries["floor"].take(
                pc.index_in(tile.ids, queries["vec_id"].combine_chunks())
            )
            results.append(
                _search_tiles(
                    tile,
                    thresholds.fill_null(_LONG.min).to_numpy().copy(),
                    candidate_tiles,
                    k,
                )
            )
    matches, n_scored = zip(*results)
    return pa.table(
        list(np.hstack(matches)), names=["query_id", "vec_id", "score"]
    ), sum(n_scored)


def summarize_segments(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment summaries whose inner products are upper bounds on those of the original vectors."""
    segments = vectors.reshape(len(vectors), -1, segment_length).astype(np.float64)
    statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segment_length
    )
    return np.column_stack(
        [statistics, np.linalg.norm(statistics, axis=1) * math.sqrt(_BOUND_TOLERANCE)]
    )


class _Tile(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    summaries: list[np.ndarray]
    largest_norm: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.where(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _block_count(df: DataFrame, block_components: int) -> int:
    return (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // block_components + 1


def _replicate_across_grid(
    df: DataFrame, block_axis: str, n_blocks: int, copy_axis: str, n_copies: int
) -> DataFrame:
    """Hash rows into blocks along one grid axis and replicate each block along the other."""
    block_index = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    copy_index = F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
    return df.select("*", block_index.alias(block_axis), copy_index.alias(copy_axis))


def _build_tiles(block: pa.Table, width: int, tile_rows: int) -> list[_Tile]:
    """Sort and deduplicate a block by id, then split it into tiles with summaries for every segment length."""
    padded = np.zeros((block.num_rows, width), np.int64)
    padded[np.arange(width) < row_lengths(block["vector"])[:, None]] = pc.list_flatten(
        block["vector"]
    ).to_numpy()
    sorted_rows = np.unique(
        np.column_stack([block["vec_id"].to_numpy(), padded]), axis=0
    )
    deduplicated = sorted_rows[np.unique(sorted_rows[:, 0], return_index=True)[1]]
    tiles = []
    for chunk in np.array_split(deduplicated, math.ceil(len(deduplicated) / tile_rows)):
        summaries = [
            summarize_segments(chunk[:, 1:], length) for length in SEGMENT_LENGTHS
        ]
        tiles.append(
            _Tile(
                chunk[:, 0],
                chunk[:, 1:],
                summaries,
                np.linalg.norm(summaries[0], axis=1).max(),
            )
        )
    return tiles


def _search_tiles(
    queries: _Tile, thresholds: np.ndarray, candidates: list[_Tile], k: int
) -> tuple[np.ndarray, int]:
    """Return the top-k query ids, candidate ids and scores, and the number of pairs scored exactly.

    Each query's running k-th best score is its pruning threshold.
    """
    top_k, n_scored = np.empty((3, 0), np.int64), 0
    for tile in candidates:
        for pair_mask in _build_pair_masks(queries, tile, thresholds, k):
            rows, columns = np.nonzero(pair_mask)
            for query_summary, candidate_summary in zip(
                queries.summaries, tile.summaries
            ):
                bounds = _compute_upper_bounds(
                    query_summary, candidate_summary, rows, columns
                )
                meets_threshold = np.maximum(bounds, _LONG.min) >= thresholds[rows]
                rows = rows[meets_threshold]
                columns = columns[meets_threshold]
            scores = _exact_scores(queries, tile, rows, columns)
            n_scored = n_scored + len(rows)
            top_k = np.hstack(
                [
                    top_k,
                    np.array([rows, tile.ids[columns], scores])[
                        :, scores >= thresholds[rows]
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
            top_k = top_k[:, rank < k]
    return np.array([queries.ids[top_k[0]], top_k[1], top_k[2]]), n_scored


def _build_pair_masks(
    queries: _Tile, candidates: _Tile, thresholds: np.ndarray, k: int
) -> list[np.ndarray]:
    """Build masks of all pairs except self-matches, with the highest bounds first if any query lacks a threshold."""
    pair_mask = queries.ids[:, None] != candidates.ids
    n_seeds = _SEEDS_PER_RESULT * k
    if (thresholds > _LONG.min).all() or len(candidates.ids) <= n_seeds:
        return [pair_mask]
    bounds = queries.summaries[-1] @ candidates.summaries[-1].T
    is_seed = bounds >= np.partition(bounds, -n_seeds, axis=1)[:, [-n_seeds]]
    return [pair_mask & is_seed, pair_mask & ~is_seed]


def _compute_upper_bounds(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    if len(rows) > _DENSE_SHARE * len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return _pair_products(left, right, rows, columns)


def _exact_scores(
    queries: _Tile, candidates: _Tile, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    if queries.largest_norm * candidates.largest_norm < _LONG.max:
        return _pair_products(queries.vectors, candidates.vectors, rows, columns)
    unclamped = _pair_products(
        queries.vectors.astype(object), candidates.vectors.astype(object), rows, columns
    )
    return unclamped.clip(_LONG.min, _LONG.max).astype(np.int64)


def _pair_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = math.ceil(_GATHERED_COMPONENTS / left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products
