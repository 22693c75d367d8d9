from collections import Counter

from streamlearn.plans import text_features
from tests.brute_force import (
    bucket_counts,
    count_matrix,
    group_by_key,
    get_labels,
    murmur3,
    tokenize,
)
from tests.compare import assert_rows, collect_in_key_order


def test_tokenize_texts(run, data):
    rows = data.rows("unlabelled_texts")
    expected = [
        (row.id, None if row.text is None else tokenize(row.text)) for row in rows
    ]
    assert_rows(run(text_features.tokenize_texts), expected)


def test_hashed_term_counts(run, data):
    expected = [
        (*row.key, bucket_no, row.label, count)
        for row in data.records("training_messages")
        if row.reason is None
        for bucket_no, count in bucket_counts(row.words).items()
    ]
    assert_rows(run(text_features.hashed_term_counts), expected)


def test_featurize_message_stream(run, data):
    term_counts = [(row.key, bucket_counts(row.words)) for row in data.messages()]
    expected = [
        (*key, list(counts), list(counts.values())) for key, counts in term_counts
    ]
    assert_rows(run(text_features.featurize_message_stream), expected)


def test_bucket_feature_statistics(run, data):
    counts = count_matrix(data.examples)
    labels = get_labels(data.examples)
    expected = zip(
        range(1000),
        (counts > 0).sum(axis=0),
        (counts[labels == 1] > 0).sum(axis=0),
        counts.mean(axis=0),
        counts.std(axis=0, ddof=1),
    )
    assert_rows(run(text_features.bucket_feature_statistics), expected)


def test_bucket_collisions(run, data):
    counts = Counter(token for row in data.messages() for token in tokenize(row.words))
    expected = []
    for num_buckets in (1000, 16384, 262144):
        buckets = group_by_key(
            counts, lambda token: murmur3(token) % num_buckets
        ).values()
        top_token_total = sum(
            max(counts[token] for token in bucket) for bucket in buckets
        )
        bucket_sizes = list(map(len, buckets))
        expected.append(
            (
                num_buckets,
                len(counts),
                len(bucket_sizes),
                max(bucket_sizes),
                counts.total() - top_token_total,
            )
        )
    assert_rows(run(text_features.bucket_collisions), expected)


def test_bucket_load_estimate(run, data):
    occurrences = [
        (row.topic, token) for row in data.messages() for token in tokenize(row.words)
    ]
    buckets = group_by_key(occurrences, lambda pair: (pair[0], murmur3(pair[1]) % 1000))
    result = run(text_features.bucket_load_estimate)
    outlier_count = 0
    for tokens, row in zip(
        buckets.values(), collect_in_key_order(buckets, result, "topic", "bucket_no")
    ):
        assert 1 <= row.distinct_estimate <= row.occurrences == len(tokens)
        outlier_count += abs(row.distinct_estimate - len(set(tokens))) > max(
            2, len(set(tokens)) / 10
        )
    assert outlier_count <= len(buckets) / 100


def test_live_feature_drift(run, data):
    def compute_distribution(rows):
        counts = count_matrix(rows).sum(axis=0)
        return counts / counts.sum()

    vocabulary = {token for row in data.examples for token in tokenize(row.words)}
    expected = []
    baseline = compute_distribution(data.examples)
    for key, rows in group_by_key(
        data.messages(), lambda r: (r.topic, r.msg_ts // 30_000_000)
    ).items():
        if tokens := [token for row in rows for token in tokenize(row.words)]:
            unseen_count = sum(token not in vocabulary for token in tokens)
            expected.append(
                (
                    *key,
                    len(tokens),
                    unseen_count,
                    abs(compute_distribution(rows) - baseline).sum() / 2,
                )
            )
    assert_rows(run(text_features.live_feature_drift), expected)
