import random
from collections import Counter

import numpy as np
import pytest

from streamlearn.llm.arrays import mix64, run_offsets
from streamlearn.llm.jobs import repeated_passages
from streamlearn.llm.jobs_sql import REPEATED_PASSAGES
from streamlearn.llm.recompression import compute_window_anchors
from streamlearn.llm.repeats import remove_repeats
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    get_test_data_folder,
    read_test_rows,
    generate_text,
    sha256,
    split_words,
)


def reference_remove_repeats(docs, width):
    """Yield each document's ID, word count, removed word count and remaining words."""

    def hash_windows(words):
        return [
            hash(tuple(words[n : n + width])) for n in range(len(words) - width + 1)
        ]

    docs = [(n, split_words(text)) for n, text in docs]
    counts = Counter(window for _, words in docs for window in hash_windows(words))
    for doc_id, words in docs:
        starts = [
            n for n, window in enumerate(hash_windows(words)) if counts[window] > 1
        ]
        removed_indices = {n for start in starts for n in range(start, start + width)}
        yield doc_id, len(words), len(removed_indices), [
            w for n, w in enumerate(words) if n not in removed_indices
        ]


@pytest.mark.parametrize(
    "letters, width", [(1, 5), (2, 1), (2, 12), (2, 35), (3, 8), (900, 35)]
)
def test_identical_windows_have_same_anchor(letters, width):
    rng = np.random.default_rng(0)
    text = np.repeat(rng.integers(0, letters, 6000), rng.choice([1, 1, 1, 2, 9], 6000))
    duplicates = [
        text[start : start + width + 3] for start in rng.integers(0, 6000, 500)
    ]
    word_hashes = mix64(np.concatenate([text, *duplicates]).astype(np.uint64))
    anchor_ids, positions = compute_window_anchors(word_hashes, width)
    anchor_by_window = {}
    for start in range(len(word_hashes) - width + 1):
        anchor = anchor_ids[start], positions[start] - start
        assert (
            anchor_by_window.setdefault(
                word_hashes[start : start + width].tobytes(), anchor
            )
            == anchor
        )


@pytest.mark.parametrize("letters", [1, 3, 900])
@pytest.mark.parametrize("strip_windows", [7, 500])
def test_chunking_does_not_change_anchors(letters, strip_windows):
    word_hashes = mix64(
        np.random.default_rng(0).integers(0, letters, 2000).astype(np.uint64)
    )
    for expected, actual in zip(
        compute_window_anchors(word_hashes, 35),
        compute_window_anchors(word_hashes, 35, strip_windows),
    ):
        assert expected[:-34].tolist() == actual[:-34].tolist()


def test_many_windows_share_an_anchor():
    _, positions = compute_window_anchors(mix64(np.arange(50_000, dtype=np.uint64)), 35)
    assert len(run_offsets(positions)) < 50_000 / 9


@pytest.mark.parametrize("width", [1, 8, 35])
def test_removes_repeats_within_and_across_documents(spark, width):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 20)}\n{generate_text('just enough', width)} {generate_text(-n, 9)}"
            for n in (1, 2)
        ),
        *(
            f"{generate_text(n, 50)} {generate_text('too short', width - 1)}"
            for n in (3, 4)
        ),
        *(
            f"{generate_text('in many', 60)}\t{generate_text(n, n)}"
            for n in range(10, 70)
        ),
        *(" ".join(rng.choices("ab", k=150)) for _ in range(4)),
        f"{generate_text(5, 40)} between {generate_text(5, 40)}",
        "x " * width,
        "y " * (width + 1),
        "p q r " * 40,
        generate_text(6, 60_000),
        replace_random_words(generate_text(6, 60_000), 0, 1500),
        generate_text(7, 50),
        generate_text(7, 50).upper(),
    ]
    docs = [
        *enumerate(texts),
        (None, generate_text(99, 45)),
        (900, generate_text(9, 45)),
    ]
    docs += 2 * [(900, generate_text(8, 40))]
    rows = remove_repeats(create_df(spark, docs), width).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_remove_repeats(docs, width), key=repr
    )


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    docs = [
        (1, " keep\n\nthis a b c  and\tthat\n"),
        (2, "só a b\nc\n"),
        (3, None),
        (4, " "),
    ]
    df = create_df(spark, docs).selectExpr("*", "7 AS text_hash", "'old' AS n_words")
    assert_rows(
        remove_repeats(df, width=3).drop("text"),
        [
            (1, 7, 7, " keep\n\nthis and\tthat\n", 3, [(2, 5)]),
            (2, 7, 4, "só ", 3, [(1, 4)]),
            (3, 7, 0, None, 0, []),
            (4, 7, 0, " ", 0, []),
        ],
    )


def test_repeated_passages(spark):
    expected = reference_remove_repeats(
        read_test_rows("documents", "doc_id", "text"), 35
    )
    digests = [
        (*counts, sha256(" ".join(remaining_words)))
        for *counts, remaining_words in expected
    ]
    result = repeated_passages(spark, get_test_data_folder())
    assert_rows(result, digests)
    assert_matches_sql(result, REPEATED_PASSAGES, get_test_data_folder())
