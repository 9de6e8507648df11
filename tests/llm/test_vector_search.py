import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm.jobs import nearest_embeddings
from loanlens.llm.statements import NEAREST_EMBEDDINGS_SQL
from loanlens.llm.vector_search import (
    SEGMENT_LENGTHS,
    quantize,
    search_block,
    summarize_segments,
    top_inner_products,
)
from tests.llm.corpus import with_extra_columns
from tests.support import assert_matches_sql, assert_rows, sample_dir

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_shorter_segments_give_tighter_distance_lower_bounds():
    vectors = np.random.default_rng(0).integers(-99, 99, (50, 64))
    summaries = [summarize_segments(vectors, length) for length in SEGMENT_LENGTHS]
    distances = [
        np.linalg.norm(matrix[1:] - matrix[0], axis=1)
        for matrix in (*summaries, vectors)
    ]
    assert (np.diff(distances, axis=0) > 0).all()


@pytest.mark.parametrize("spread", [1, 1000], ids=["many ties", "few ties"])
def test_block_search_with_pruning_matches_brute_force(table, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (6000, 9))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result = top_inner_products(table(rows[::100], SCHEMA), table(rows, SCHEMA), 10)
    assert_rows(result, brute_force_top_k(rows[::100], rows, 10))
    small_block_result = top_inner_products(
        table(rows[:30], SCHEMA), table(rows[:90], SCHEMA), 3, block_components=100
    )
    assert_rows(small_block_result, brute_force_top_k(rows[:30], rows[:90], 3))


def test_pruning_skips_most_pairs_of_clustered_vectors_and_score_threshold_skips_more():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-900, 900, (40, 64))[np.arange(2000) % 40] + rng.integers(
        -90, 90, (2000, 64)
    )
    rows = list(enumerate(vectors.tolist()))
    candidates = pa.table({"vec_id": range(2000), "vector": vectors.tolist()})

    def run_search(min_score):
        return search_block(
            candidates[:20].append_column(
                "floor", pa.array([min_score] * 20, pa.int64())
            ),
            candidates,
            5,
        )

    result, n_scored = run_search(None)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:20], rows, 5)
    ]
    assert (
        list(zip(*result.to_pydict().values())) == expected
        and n_scored < 0.05 * 20 * 2000
    )
    assert run_search(10**9)[1] == 0


def test_search_handles_edge_case_rows_and_empty_inputs(table):
    valid_rows = [(1, [2, 3]), (2, [4]), (3, []), (4, [-1] * 70), (-5, [2**31, 2**31])]
    invalid_rows = [(1, [2, 3]), (2, [9]), (6, None), (7, [1, None]), (None, [1])]
    df = with_extra_columns(
        table(valid_rows + invalid_rows, SCHEMA), "score rank grid_row query_id"
    )
    assert_rows(
        top_inner_products(df, df, 10), brute_force_top_k(valid_rows, valid_rows, 10)
    )
    assert top_inner_products(df, table([], SCHEMA), 3).collect() == []
    assert top_inner_products(table([], SCHEMA), df, 3).collect() == []


def test_overflowing_scores_are_clamped_to_int64_range(table):
    df = table([(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [3])], SCHEMA)
    expected = [(1, 1, 2, 2**63 - 1), (1, 2, 4, 3 * 2**40), (1, 3, 3, -(2**63))]
    assert_rows(top_inner_products(df.where("vec_id = 1"), df, 5), expected)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(table):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    result = table([(vector,) for vector in vectors], "x array<float>").select(
        quantize(F.col("x"), 1024)
    )
    assert [row[0] for row in result.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_job_matches_sql(spark):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir("sf0.1")),
        NEAREST_EMBEDDINGS_SQL,
        sample_dir("sf0.1"),
    )
