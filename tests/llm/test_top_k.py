"""Test exact top-k search against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.errors import JobError
from quarterbook.llm.impact_index import ImpactIndex
from quarterbook.llm.top_k import quantize, run_search_embeddings, search_top_k
from quarterbook.plain_sql import plain_sql
from tests.llm.support import assert_matches_sql, with_colliding_columns
from tests.support.tables import collect_sorted_rows, table

EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_top_k(vectors, query_id, k):
    scored = [
        (-int(vector @ vectors[query_id]), vec_id)
        for vec_id, vector in enumerate(vectors)
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


@settings(deadline=None, database=None, max_examples=300)
@given(
    seed=st.integers(0, 10**6),
    shape=st.tuples(st.integers(1, 200), st.integers(0, 12)),
    largest=st.sampled_from([0, 1, 3, 200, 10**8]),
    density=st.sampled_from([0.1, 1]),
    k=st.integers(1, 8),
)
def test_index_search_matches_brute_force_including_ties(
    seed, shape, largest, density, k
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-largest, largest + 1, shape) * (rng.random(shape) < density)
    ids, scores = ImpactIndex(np.arange(len(vectors)), vectors).search(
        vectors[0], k, own_id=0
    )
    assert list(zip(ids, scores)) == brute_force_top_k(vectors, 0, k)


def test_search_terminates_early_and_rescores_few_rows():
    vectors = np.floor(32 * np.random.default_rng(0).normal(size=(4000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    for query_id in range(20):
        assert list(
            zip(*index.search(vectors[query_id], 5, query_id))
        ) == brute_force_top_k(vectors, query_id, 5)
    assert (
        index.postings_read < 0.85 * 20 * vectors.size
        and index.rows_rescored < 0.06 * 20 * len(vectors)
    )


def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark, large_scale):
    vectors = np.random.default_rng(1).integers(-9, 10, (300, 6))
    vectors[::3] = vectors[0]
    quantized_df = quantize(
        table(spark, EMBEDDINGS, list(enumerate((vectors / 256).tolist())))
    )
    result_df = search_top_k(
        quantized_df,
        quantized_df.filter("vec_id % 10 = 0"),
        5,
        shard_rows=70,
        block_rows=12,
    )
    expected = [
        (q, rank, *hit)
        for q in range(0, 300, 10)
        for rank, hit in enumerate(brute_force_top_k(vectors, q, 5), 1)
    ]
    assert collect_sorted_rows(result_df) == expected


def test_handles_invalid_duplicate_and_short_vectors(spark):
    invalid_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (7, [1, float("nan")]),
        (8, [float("-inf"), 1]),
    ]
    rows = [
        (0, [1, -0.5]),
        (1, [2, 1]),
        (1, [2, 1]),
        (1, [0, 0]),
        (2, [3]),
        (3, []),
        (4, [-1, 1, 5]),
        *invalid_rows,
    ]
    vectors_df = quantize(
        with_colliding_columns(table(spark, EMBEDDINGS, rows), "vector", "shard"),
        scale=1,
    )
    query_df = vectors_df.filter("vec_id = 0")
    assert collect_sorted_rows(search_top_k(vectors_df, query_df, 9)) == [
        (0, 1, 2, 3),
        (0, 2, 1, 1),
        (0, 3, 3, 0),
        (0, 4, 4, -2),
    ]
    assert collect_sorted_rows(
        search_top_k(vectors_df, query_df, 2, skip_own_id=False)
    ) == [(0, 1, 2, 3), (0, 2, 0, 2)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_df, empty_df = (
        quantize(table(spark, EMBEDDINGS, rows)) for rows in ([(1, [1])], [])
    )
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert search_top_k(vectors_df, queries_df, 5).collect() == []


def test_raises_when_scores_could_overflow(spark):
    vectors_df = quantize(table(spark, EMBEDDINGS, [(0, [1e30]), (1, [-1e30])]))
    with pytest.raises(JobError, match="64 bits"):
        search_top_k(vectors_df, vectors_df, 1)


def test_search_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        run_search_embeddings(spark, sample_dir),
        plain_sql("search_embeddings"),
        sample_dir,
    )
