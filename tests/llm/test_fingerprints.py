import random

from streamlearn.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    digest_similarity,
    with_fingerprints,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    generate_text,
)

PAIRS_SCHEMA = "n long, one string, other string"


def reference_distance(left, right):
    def parse_digest(digest):
        header = [int(digest[a:b], 16) for a, b in ((0, 2), (2, 4), (4, 5), (5, 6))]
        return header, [
            int(digit, 16) >> shift & 3 for digit in digest[6:] for shift in (2, 0)
        ]

    (checksum_diff, *field_diffs), code_diffs = (
        [abs(a - b) for a, b in zip(*pair)]
        for pair in zip(parse_digest(left), parse_digest(right))
    )
    header_distance = bool(checksum_diff) + sum(
        1 + 12 * (diff - 1) for diff in field_diffs if diff
    )
    return min(
        header_distance + sum([0, 1, 2, 6][diff] for diff in code_diffs), MAX_DISTANCE
    )


def compute_fingerprints(spark, texts, partitions=3):
    df = with_fingerprints(create_df(spark, enumerate(texts), partitions=partitions))
    return [row.fingerprint for row in sorted(df.drop("text").collect())]


def test_digest_is_independent_of_row_order_and_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 10**n) for n in range(6))]
    digests = compute_fingerprints(spark, texts)
    assert digests == compute_fingerprints(spark, texts[::-1], partitions=1)[::-1]
    assert digests[0] == digests[1] == "0" * 134
    assert len(set(digests)) == len(texts) - 1


def test_long_text_buckets_split_evenly_into_quartiles(spark):
    (digest,) = compute_fingerprints(spark, [generate_text(0, 200_000)])
    codes = [int(digit, 16) >> shift & 3 for digit in digest[6:] for shift in (2, 0)]
    assert all(62 <= codes.count(code) <= 66 for code in range(4))


def test_distance_increases_with_edit_size_regardless_of_position(spark):
    text = generate_text(0, 600)
    suffix_edited = text[:2400] + generate_text(1, 600)[2400:]
    variants = [
        text,
        text,
        replace_random_words(text, 0, 3),
        suffix_edited,
        generate_text(2, 600),
        "12345 " * 600,
    ]
    base_digest, *variant_digests = compute_fingerprints(spark, variants)
    distances = [reference_distance(base_digest, digest) for digest in variant_digests]
    assert distances[0] == 0
    assert distances == sorted(set(distances))


def test_distances_are_bounded_and_match_reference(spark):
    rng, pairs = random.Random(0), []
    for num_edits in range(0, 400, 4):
        original = rng.choices("0123456789abcdef", k=134)
        mutated = list(original)
        for index in rng.choices(range(134), k=num_edits):
            mutated[index] = rng.choice("0123456789abcdef")
        pairs.append((num_edits, "".join(original), "".join(mutated)))
    expected = [(n, reference_distance(*pair)) for n, *pair in pairs]
    assert {0, MAX_DISTANCE} < {dist for _, dist in expected}
    df = create_df(spark, [*pairs, (-1, None, "0" * 134)], PAIRS_SCHEMA)
    assert_rows(
        df.select(
            "n", digest_distance("one", "other"), digest_similarity("other", "one")
        ),
        [
            (-1, None, None),
            *((n, dist, 1 - dist / MAX_DISTANCE) for n, dist in expected),
        ],
    )


def test_overwrites_existing_fingerprint_column_on_empty_input(spark):
    result_df = with_fingerprints(
        create_df(spark, []).selectExpr("*", "1 AS fingerprint")
    )
    assert result_df.dtypes[2:] == [("fingerprint", "string")]
    assert result_df.collect() == []
