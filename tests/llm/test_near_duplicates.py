import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from streamlearn.llm.components import find_connected_components
from streamlearn.llm.jobs import near_duplicate_classes
from streamlearn.llm.jobs_sql import NEAR_DUPLICATE_CLASSES
from streamlearn.llm.minmax_hash import SimilaritySettings
from streamlearn.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from streamlearn.llm.scratch import Scratch
from streamlearn.llm.texts import Texts
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    get_test_data_folder,
    read_test_rows,
    lowered,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words(lowered(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def least_reachable(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def reference_duplicate_clusters(docs, width, threshold_pct):
    shingle_sets = [(n, shingles(text, width)) for n, text in docs]
    candidates = [
        (n, shingle_set)
        for n, shingle_set in shingle_sets
        if shingle_set and n is not None
    ]
    find_root = least_reachable(
        (n, m)
        for (n, a), (m, b) in combinations(candidates, 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    )
    return [
        (n, len(shingle_set), find_root(n), find_root(n) == n)
        for n, shingle_set in shingle_sets
    ]


def generate_near_duplicates(seed, count, words=100):
    """Generate copies of a text with 0 to 7 edits, so many pairs are near the Jaccard threshold."""
    return [
        replace_random_words(generate_text(seed, words), 1000 * seed + n, n % 8)
        for n in range(count)
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    similarity = SimilaritySettings()
    rng = np.random.default_rng(0)
    shingle_hashes = rng.integers(0, 2**64, (500, 100), np.uint64)
    offsets = 80 * np.arange(500)
    overlapping_sets = shingle_hashes[:, :80], shingle_hashes[:, 20:]
    left, right = (
        similarity.signatures(sets.ravel(), offsets) for sets in overlapping_sets
    )
    assert len(left) == similarity.bands * similarity.band_rows
    for matches in np.split(left == right, 2):
        assert matches.mean() == pytest.approx(0.6, abs=0.01)
    assert (left == right).mean(axis=0).var() < 1.2 * 0.6 * 0.4 / len(left)
    same_bucket = similarity.buckets(left) == similarity.buckets(right)
    assert same_bucket.mean() == pytest.approx(0.6**similarity.band_rows, rel=0.1)


def test_clustering_within_tile_matches_reference():
    texts = (
        generate_near_duplicates(1, 150)
        + generate_near_duplicates(2, 9, words=400)
        + EDGE_CASE_TEXTS
    )
    random.Random(0).shuffle(texts)
    similarity = SimilaritySettings(3, 0.85)
    roots = similarity.first_linked(similarity.shingle_sets(Texts.of(pa.array(texts))))
    assert roots.tolist() == [
        row[2] for row in reference_duplicate_clusters(enumerate(texts), 3, 85)
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[101:]),
    ]
    find_root = least_reachable(edges)
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    with Scratch(spark, "test") as scratch:
        expected = [
            (node, find_root(node)) for node in nodes if find_root(node) != node
        ]
        assert_rows(find_connected_components(edges_df, scratch), expected)


def test_handles_multi_block_clusters_and_edge_cases(spark):
    chain = [
        " ".join(generate_text(3, 200).split()[n : n + 100]) for n in range(0, 60, 6)
    ]
    # Sharing 17 of 20 shingles meets the 0.85 threshold exactly; 16 of 19 falls below it.
    boundary_texts = [
        generate_text(4, 22),
        generate_text(4, 19),
        generate_text(5, 21),
        generate_text(5, 18),
    ]
    texts = (
        generate_near_duplicates(1, 120)
        + generate_near_duplicates(2, 9, words=20_000)
        + chain
        + boundary_texts
        + 2 * EDGE_CASE_TEXTS
    )
    texts += ["ONE", "two\nWORDS", "a a a a a", "a a a"]
    ids = random.Random(0).sample(range(-(2**62), 2**62 - 1), len(texts))
    docs = [*zip(ids, texts), (ids[0], texts[0]), (None, texts[0]), (None, None)]
    df = create_df(spark, docs).selectExpr("*", "1 AS node", "2 AS bucket", "3 AS kept")
    result = find_near_duplicates(df, SimilaritySettings(3, 0.85), block_shingles=4000)
    assert_rows(result, reference_duplicate_clusters(docs, 3, 85))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 0, 1)),
        (3, None),
        (4, None),
        (None, text),
    ]
    result = drop_near_duplicates(
        create_df(spark, docs).selectExpr("*", "doc_id + 1 AS n")
    )
    assert_rows(result, [(1, text, 2), (3, None, 4), (4, None, 5), (None, text, None)])


@pytest.mark.parametrize("shared", [[], [5]])
def test_deduplication_keeps_distinct_texts_with_duplicate_ids(spark, shared):
    text_a, text_b, text_c = (generate_text(n, 200) for n in range(3))
    expected = [
        (3, text_a),
        (4, text_b),
        (6, ""),
        (None, text_a),
        (None, text_a),
        *((n, text_c) for n in shared),
    ]
    duplicates = [
        (n, text)
        for n in shared
        for text in (text_a, replace_random_words(text_b, 0, 1), text_c)
    ]
    df = create_df(spark, [*expected, *duplicates, (9, text_b)]).selectExpr(
        "*", "map(1, 2) AS `a.node`"
    )
    result = drop_near_duplicates(df)
    assert result.dtypes == df.dtypes
    assert_rows(result.select("doc_id", "text"), expected)


def test_near_duplicate_classes(spark):
    expected = reference_duplicate_clusters(
        read_test_rows("documents", "doc_id", "text"), 3, 85
    )
    assert not all(is_kept for *_, is_kept in expected)
    result = near_duplicate_classes(spark, get_test_data_folder())
    assert_rows(result, expected)
    assert_matches_sql(result, NEAR_DUPLICATE_CLASSES, get_test_data_folder())
