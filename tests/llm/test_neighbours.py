"""Test LSH forest nearest-neighbour search against brute force."""

import numpy as np
import pytest

from tests.llm.corpora import frame, with_conflicting_columns
from tests.support import read_input_rows, values
from tradeloom.llm.jobs import nearest_embeddings
from tradeloom.llm.neighbours import build_forest, search_forest


def table(spark, rows):
    return frame(spark, rows, "vec_id long, embedding array<double>")


def recall_at_k(result_df, vectors, k):
    """Return mean recall@k, asserting that the returned scores and ranks are exact."""
    by_query = {}
    for query_id, rank, vec_id, score in values(result_df):
        by_query.setdefault(query_id, []).append((-score, vec_id))
        assert rank == len(by_query[query_id]) and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], 1e-12
        )
    hits = 0
    for query_id, neighbours in by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        true_top_k = [
            other_id
            for other_id in np.argsort(-vectors @ vectors[query_id])
            if other_id != query_id
        ][:k]
        hits += len({vec_id for _, vec_id in neighbours} & set(true_top_k))
    return hits / k / len(by_query)


def test_recall_on_sample_embeddings(spark, samples):
    rows = sorted(
        read_input_rows(samples / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = nearest_embeddings(spark, str(samples / "sf0.1"))
    assert (
        recall_at_k(result_df, np.array([row["embedding"] for row in rows]), 20) >= 0.9
    )


def test_recall_across_shards_and_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((12, 16))
    vectors = (
        centroids[np.arange(1_200) % 12] + 0.4 * rng.standard_normal((1_200, 16))
    ) * rng.lognormal(size=(1_200, 1))
    df = table(spark, list(enumerate(vectors.tolist())))
    result_df = search_forest(
        build_forest(df, shard_rows=400), df.filter("vec_id % 11 = 0"), 5, block_rows=40
    )
    assert recall_at_k(result_df, vectors, 5) >= 0.9


def test_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        *[(1, [2.0, 1.0])] * 2,
        (2, [2.0, 1.0]),
        (3, [-1.0, 5.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    rows = with_conflicting_columns(
        table(spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)])
    )
    result_df = search_forest(
        build_forest(rows), rows.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert values(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = table(spark, [(n, [0.1, 0.7, -0.3]) for n in range(500)])
    result_df = search_forest(
        build_forest(df, shard_rows=100), df.filter("vec_id = 1"), 3
    )
    assert values(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_index_or_queries(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert (
        search_forest(build_forest(empty_df), single_row_df, 3).collect()
        == search_forest(build_forest(single_row_df), empty_df, 3).collect()
        == []
    )
