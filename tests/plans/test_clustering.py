import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from streamlearn.plans import clustering
from tests.brute_force import (
    get_state_as_of,
    features_of,
    group_by_key,
    kmeans_history,
    kmeans_update,
    find_nearest_centre,
)
from tests.compare import assert_quantile, assert_rows, collect_in_key_order


def compute_kmeans_history(data, decay_of=lambda _: 0):
    return kmeans_history(*data.centres("near"), data.points("vector_lines"), decay_of)


def compute_online_assignments(data):
    """Return (point, cluster, squared distance) per test point, using the centres after its batch."""
    history = compute_kmeans_history(data)
    initial_state = data.centres("near")
    return [
        (
            point,
            *find_nearest_centre(
                point.features,
                get_state_as_of(history, point.batch_id, initial_state)[0],
            ),
        )
        for point in data.points("point_lines")
    ]


def build_cluster_rows(centres, *columns):
    return [
        (n, *centre, *rest) for n, (centre, *rest) in enumerate(zip(centres, *columns))
    ]


def compute_squared_distances(centres, points):
    return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)


def test_online_kmeans_train_and_predict(run, data):
    expected = [
        (*p.key, p.batch_id, p.label, cluster)
        for p, cluster, _ in compute_online_assignments(data)
    ]
    assert_rows(run(clustering.online_kmeans_train_and_predict), expected)


def test_kmeans_label_by_cluster(run, data):
    expected = []
    for key, members in group_by_key(
        compute_online_assignments(data), lambda a: (a[0].batch_id, a[1])
    ).items():
        counts = Counter(point.label for point, _, _ in members)
        majority_label = min(counts, key=lambda label: (-counts[label], label))
        expected += [
            (*key, label, count, label == majority_label)
            for label, count in counts.items()
        ]
    assert_rows(run(clustering.kmeans_label_by_cluster), expected)


def test_kmeans_farthest_points(run, data):
    farthest_first = sorted(
        compute_online_assignments(data), key=lambda a: (-a[2], a[0].key)
    )
    expected = [
        (batch_id, rank_no, *point.key, cluster, math.sqrt(squared_distance))
        for batch_id, batch in group_by_key(
            farthest_first, lambda a: a[0].batch_id
        ).items()
        for rank_no, (point, cluster, squared_distance) in enumerate(batch[:12], 1)
    ]
    assert_rows(run(clustering.kmeans_farthest_points), expected)


def test_online_kmeans_random_start(run, data):
    result = run(clustering.online_kmeans_random_start)
    states = group_by_key(sorted(result.collect()), lambda row: row.state_no)
    assert [row.weight for row in states[0]] == [0.5] * 4

    expected = list(states[0])
    batches = group_by_key(data.points("vector_lines"), lambda row: row.batch_id)
    for state_no, batch in enumerate(batches.values()):
        prev_state = [row[2:5] for row in states[state_no]], [
            row.weight for row in states[state_no]
        ]
        next_state = kmeans_update(
            *prev_state, [row.features for row in batch], decay=0
        )
        expected += [
            (state_no + 1, *row) for row in build_cluster_rows(*next_state[:2])
        ]
    assert_rows(result, expected)


@pytest.mark.parametrize(
    "job, decay_of",
    [
        (clustering.kmeans_centre_history, lambda points: 0),
        (clustering.kmeans_half_life_batches, lambda points: 0.5 ** (1 / 2)),
        (clustering.kmeans_half_life_points, lambda points: 0.5 ** (points / 20_000)),
    ],
)
def test_centre_histories(run, data, job, decay_of):
    expected = [
        (batch_id, *row)
        for batch_id, state in compute_kmeans_history(data, decay_of).items()
        for row in build_cluster_rows(*state[:3])
    ]
    assert_rows(run(job), expected)


def test_kmeans_decay_comparison(run, data):
    batches = group_by_key(data.points("vector_lines"), lambda row: row.batch_id)
    expected = []
    for pct in (0, 50, 100):
        history = compute_kmeans_history(data, lambda _: pct / 100)
        for batch_id, batch in batches.items():
            states = (
                get_state_as_of(history, n, data.centres("near"))
                for n in (batch_id - 1, batch_id)
            )
            costs = [
                compute_squared_distances(s[0], features_of(batch)).min(axis=1).mean()
                for s in states
            ]
            expected.append((pct, batch_id, len(batch), *costs))
    assert_rows(run(clustering.kmeans_decay_comparison), expected)


def test_kmeans_score_against_live_state(run, data):
    states = [data.centres("near"), *compute_kmeans_history(data).values()]
    points = data.points("point_lines")
    result = run(clustering.kmeans_score_against_live_state)
    rows = collect_in_key_order(
        [point.key for point in points], result, "file_id", "line_no"
    )
    assert max(row.state_no for row in rows) >= 1
    for point, row in zip(points, rows):
        assert row.label == point.label
        assert row[4:] == pytest.approx(
            find_nearest_centre(point.features, states[row.state_no][0])
        )


def test_kmeans_embedding_stream(run, data):
    vectors = [
        SimpleNamespace(batch_id=row.vec_id % 4, features=row.embedding)
        for row in sorted(data.rows("embeddings"), key=lambda row: row.vec_id)
        if len(row.embedding or []) == 64
        and all(x is not None and math.isfinite(x) for x in row.embedding)
    ]
    initial_centres = [vector.features for vector in vectors[:4]]
    centres, weights, *_ = kmeans_history(
        initial_centres, [0.5] * 4, vectors, lambda _: 0.5
    )[3]
    expected = [
        (n, dim, centres[n][dim], weights[n]) for n in range(4) for dim in range(64)
    ]
    assert_rows(run(clustering.kmeans_embedding_stream), expected)


def test_kmeans_revive_dying_cluster(run, data):
    points = [row.features for row in data.points("vector_lines")]
    state = kmeans_update(*data.centres("stray"), points, decay=0)
    assert "revived" in state[3]
    assert_rows(run(clustering.kmeans_revive_dying_cluster), build_cluster_rows(*state))


def test_kmeans_batch_fit(run, data):
    points = features_of(data.points("vector_lines"))
    centres = np.array(data.centres("wide")[0])
    for _ in range(20):
        assignments = compute_squared_distances(centres, points).argmin(axis=1)
        for cluster in set(assignments):
            centres[cluster] = points[assignments == cluster].mean(axis=0)
    distances = compute_squared_distances(centres, points)
    counts = np.bincount(distances.argmin(axis=1), minlength=32)
    costs = np.bincount(distances.argmin(axis=1), distances.min(axis=1), 32)
    assert_rows(
        run(clustering.kmeans_batch_fit), build_cluster_rows(centres, counts, costs)
    )


def test_kmeans_assign_points(run, data):
    centres = data.centres("wide")[0]
    points = data.points("point_lines")
    expected = [
        (*point.key, point.label, *find_nearest_centre(point.features, centres))
        for point in points
    ]
    assert_rows(run(clustering.kmeans_assign_points), expected, tolerance=0)


def test_kmeans_radius_quantiles(run, data):
    distances = compute_squared_distances(
        data.centres("wide")[0], features_of(data.points("vector_lines"))
    )
    assignments = distances.argmin(axis=1)
    radii = np.sqrt(distances.min(axis=1))
    keys = [(cluster, pct) for cluster in set(assignments) for pct in (50, 90, 99)]
    result = run(clustering.kmeans_radius_quantiles)
    for row in collect_in_key_order(keys, result, "cluster_no", "pct"):
        assert row.points == np.sum(assignments == row.cluster_no)
        assert_quantile(
            row.radius, radii[assignments == row.cluster_no], row.pct, slack=0.5
        )


def test_preview_each_batch(spark, data, capsys):
    centres = data.centres("near")[0]
    batches = group_by_key(
        sorted(data.points("point_lines"), key=lambda p: p.key), lambda p: p.batch_id
    )
    expected = [
        (
            batch_id,
            rank_no,
            *point.key,
            point.label,
            find_nearest_centre(point.features, centres)[0],
        )
        for batch_id, batch in batches.items()
        for rank_no, point in enumerate(batch[:12], 1)
    ]
    assert_rows(clustering.preview_each_batch(spark, data.path), expected)
    assert capsys.readouterr().out.splitlines() == [
        f"batch {batch_id}: " + " ".join(f"({row[4]}, {row[5]})" for row in rows)
        for batch_id, rows in group_by_key(expected, lambda row: row[0]).items()
    ]


def test_choose_cluster_count(run, data):
    points = features_of(data.points("vector_lines"))
    expected = []
    pairwise_distances = compute_squared_distances(points, points)
    for k in range(2, 9):
        centres = data.centres("wide")[0][:k]
        for _ in range(20):
            assignments = compute_squared_distances(centres, points).argmin(axis=1)
            centres = [
                (
                    points[assignments == n].mean(axis=0)
                    if n in assignments
                    else centres[n]
                )
                for n in range(k)
            ]
        assignments, silhouettes = (
            compute_squared_distances(centres, points).argmin(axis=1),
            [],
        )
        for cluster, distances in zip(assignments, pairwise_distances):
            num_other_members = np.sum(assignments == cluster) - 1
            intra_dist = distances[assignments == cluster].sum() / max(
                num_other_members, 1
            )
            inter_dist = min(
                (
                    distances[assignments == n].mean()
                    for n in set(assignments) - {cluster}
                ),
                default=0,
            )
            silhouettes.append(
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if num_other_members
                else 0
            )
        cost = compute_squared_distances(centres, points).min(axis=1).sum()
        expected.append(
            (k, cost, np.mean(silhouettes) if len(set(assignments)) > 1 else None)
        )
    best = max(
        (row for row in expected if row[2] is not None),
        key=lambda row: round(row[2], 9),
    )
    assert_rows(
        run(clustering.choose_cluster_count), [(*row, row is best) for row in expected]
    )
