import math

import numpy as np
import pytest

from streamlearn.llm.jobs import nearest_embeddings
from streamlearn.llm.jobs_sql import NEAREST_EMBEDDINGS
from streamlearn.llm.mtree import NO_CHILD, MTree, BestFirstSearch
from streamlearn.llm.search import VectorIndex
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import create_df, get_test_data_folder, read_test_rows


def brute_force_search(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, n, -score) for rank, (score, n) in top_k]
    return results


def generate_clustered_vectors(count, spread):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (30, 6))
    return centroids[rng.integers(0, 30, count)] + rng.integers(
        -spread, spread + 1, (count, 6)
    )


@pytest.mark.parametrize("page_size", [2, 16])
@pytest.mark.parametrize("spread", [0, 20, 2000])
def test_mtree_search_matches_brute_force(spread, page_size):
    vectors = generate_clustered_vectors(600, spread)
    ids = np.arange(600)[::-1]
    actual = BestFirstSearch(
        MTree.build(ids, vectors, page_size), ids[:25], vectors[:25], 7
    ).run()
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, n, score)
        for query_id, _, n, score in brute_force_search(rows, rows[:25], 7)
    ]
    assert list(zip(*actual)) == expected


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors():
    vectors = generate_clustered_vectors(6000, 20)
    ids = np.arange(6000)
    search = BestFirstSearch(MTree.build(ids, vectors, 32), ids[:100], vectors[:100], 5)
    search.run()
    assert search.computed < 0.1 * 100 * 6000


def test_min_score_prunes_dot_products_without_losing_qualifying_matches():
    vectors = generate_clustered_vectors(6000, 2000)
    ids = np.arange(6000)
    tree = MTree.build(ids, vectors, 32)
    baseline_search = BestFirstSearch(tree, ids[:100], vectors[:100], 50)
    matches = np.column_stack(baseline_search.run())
    min_scores = matches[2::50, 2]
    thresholded_search = BestFirstSearch(tree, ids[:100], vectors[:100], 50, min_scores)
    expected = matches[matches[:, 2] >= min_scores[matches[:, 0]]]
    assert np.column_stack(thresholded_search.run()).tolist() == expected.tolist()
    assert thresholded_search.computed < baseline_search.computed


def test_pages_respect_size_limit_and_store_each_vector_once():
    vectors = np.concatenate(
        [generate_clustered_vectors(300, 20), np.ones((900, 6), np.int64)]
    )
    tree = MTree.build(np.arange(1200), vectors, 8)
    assert np.bincount(tree.page).max() <= 8
    assert sorted(tree.id[tree.child == NO_CHILD]) == list(range(1200))


@pytest.mark.parametrize("number", ["long", "double"])
def test_shards_and_blocks_do_not_change_the_result(spark, number):
    vectors = generate_clustered_vectors(200, 3).astype(number).tolist()
    rows = [*enumerate(vectors), (5, vectors[5]), (200, []), (201, vectors[0][:2])]
    invalid_rows = [(202, None), (203, [vectors[0][0], None]), (None, vectors[1])]
    df = create_df(
        spark, rows + invalid_rows, f"vec_id long, embedding array<{number}>"
    )
    df = df.selectExpr("*", "1 AS shard", "2 AS id", "3 AS score")
    index = VectorIndex.build(df, page_size=4, shard_numbers=500)
    result = index.top_k(
        df.filter("vec_id IS NULL OR vec_id > 180"), k=9, block_numbers=50
    )
    assert index.shards == 3
    assert_rows(
        result, brute_force_search(rows, [row for row in rows if row[0] > 180], 9)
    )


@pytest.mark.parametrize("number, k", [("long", 5), ("double", 70)])
def test_later_search_rounds_keep_ties_and_queries_without_min_score(spark, number, k):
    rows = list(enumerate(generate_clustered_vectors(480, 0).astype(number).tolist()))
    df = create_df(spark, rows, f"vec_id long, embedding array<{number}>")
    index = VectorIndex.build(df, page_size=4, shard_numbers=48)
    assert index.shards == 70
    assert_rows(
        index.top_k(df.filter("vec_id < 30"), k), brute_force_search(rows, rows[:30], k)
    )


def test_integer_scores_are_exact_beyond_float_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3])]
    df = create_df(
        spark, [*rows, (3, [2**40, 0])], "vec_id long, embedding array<long>"
    )
    assert_rows(
        VectorIndex.build(df).top_k(df, k=20), brute_force_search(rows, rows, 20)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0]), (20, [math.nan]), (1, [math.inf]), (2, [None]), (3, None)]],
)
def test_query_without_candidates_returns_no_rows(spark, tmp_path, rows):
    df = create_df(spark, rows, "vec_id long, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert nearest_embeddings(spark, str(tmp_path)).collect() == []


def test_nearest_embeddings(spark):
    embeddings = read_test_rows("embeddings", "vec_id", "embedding")
    rows = [(n, [math.floor(64 * x) for x in vector]) for n, vector in embeddings]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 20 == 0], 20)
    result = nearest_embeddings(spark, get_test_data_folder())
    assert_rows(result, expected)
    assert_matches_sql(result, NEAREST_EMBEDDINGS, get_test_data_folder())
