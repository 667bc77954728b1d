"""Test the dual-tree search against brute-force scoring of every pair."""

import math

import numpy as np
import pytest

from tests.llm.texts import create_df, add_conflicting_columns
from tests.rows import values
from touchmark.llm.corpus import read_table
from touchmark.llm.cover_tree import CoverTree, DualTreeSearch
from touchmark.llm.neighbours import top_k_inner_products
from touchmark.llm.queries import nearest_embeddings

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
HIT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(query_ids, vectors: np.ndarray, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return hits


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(3000), np.random.default_rng(0).integers(-99, 99, (3000, 3))
    )
    assert sorted(tree.ids) == list(range(3000)) and len(tree.radius) > 50
    for (start, end), children, radius in zip(tree.members, tree.children, tree.radius):
        assert np.linalg.norm(
            tree.vectors[start:end] - tree.vectors[start], axis=1
        ).max() == pytest.approx(radius)
        if len(centres := tree.members[slice(*children), 0]):
            distances = np.linalg.norm(
                tree.vectors[centres, None] - tree.vectors[centres], axis=2
            )
            assert (
                centres[0] == start
                and distances[distances > 0].min()
                >= tree.radius[slice(*children)].max()
            )


@pytest.mark.parametrize(
    ("limit", "dimensions", "most_scored"),
    [(1000, 3, 0.25), (2, 4, 0.5), (50, 64, 1), (2**29, 2, 0.25), (0, 2, 1)],
)
def test_search_is_exact_with_ties_and_prunes_when_possible(
    limit, dimensions, most_scored
):
    vectors = np.random.default_rng(0).integers(-limit, limit + 1, (8000, dimensions))
    ids = np.arange(8000)
    search = DualTreeSearch(
        CoverTree.build(ids[::8], vectors[::8]),
        CoverTree.build(ids[::-1], vectors[::-1]),
        5,
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(ids[::8], vectors, 5)
    ]
    assert sorted(zip(*search.results())) == sorted(expected)
    assert search.products <= most_scored * 1000 * 8000


def test_merged_block_results_are_exact_with_many_duplicate_vectors(
    spark, like_a_cluster
):
    vectors = np.random.default_rng(0).integers(-129, 129, (900, 6))
    vectors[::3] = 128
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    hits_df = top_k_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 4, block_rows=100
    )
    assert values(hits_df, *HIT_COLUMNS) == brute_force_top_k(
        range(0, 900, 4), vectors, 4
    )


def test_nearest_embeddings_matches_brute_force_on_sample(spark, sample):
    rows = values(read_table(spark, sample, "embeddings"), "vec_id", "embedding")
    vectors = np.floor(256 * np.array([embedding for _, embedding in rows])).astype(
        np.int64
    )
    assert values(nearest_embeddings(spark, sample), *HIT_COLUMNS) == brute_force_top_k(
        range(0, len(rows), 50), vectors, 5
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, [1.0] + [0.0] * 5000),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, None),
        (50, [1.0, None]),
        (100, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (6, [-math.inf, 1.0]),
    ]
    create_df(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert values(nearest_embeddings(spark, tmp_path), *HIT_COLUMNS) == [
        (0, 1, 1, 65536),
        (0, 2, 2, 65536),
        (0, 3, 3, 0),
    ]

    single_row_df = add_conflicting_columns(
        create_df(spark, [(1, [1])], VECTORS_SCHEMA), "block", "score"
    )
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert [
        top_k_inner_products(*inputs, 5).collect()
        for inputs in [
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        ]
    ] == [[]] * 3


def test_raises_when_scores_could_overflow():
    tree = CoverTree.build(np.arange(2), np.full((2, 2), 2**40))
    with pytest.raises(OverflowError):
        DualTreeSearch(tree, tree, 1)
