"""NumPy kernels that process blocks of rows on the executors during a training pass.

Each kernel maps an Arrow record batch to an array of sums whose shape depends only on the model.
This module is shipped with the tasks, so it must not import anything else from the package.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

Kernel = Callable[[pa.RecordBatch], np.ndarray]


def add_up(blocks: Iterable[pa.RecordBatch], kernel: Kernel, packed: bool) -> Iterator:
    """Yield one row with the kernel output summed over a partition, or nothing if it is empty."""
    total = None
    with np.errstate(over="ignore", invalid="ignore"):
        for block in _deserialize_blocks(blocks) if packed else blocks:
            if block.num_rows:
                total = kernel(block) if total is None else total + kernel(block)
    if total is not None:
        yield pa.record_batch(
            {"sums": pa.array([total.ravel()], pa.list_(pa.float64()))}
        )


def pack(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block to one Arrow IPC binary value, so later passes skip row conversion."""
    for block in blocks:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write_batch(block)
        yield pa.record_batch(
            {"block": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
        )


def cluster_totals(block: pa.RecordBatch, models: np.ndarray) -> np.ndarray:
    """Compute the coordinate sums, point count and cost for each model and cluster."""
    coordinates = _get_coordinates(block)
    totals = []
    for centres in models:
        assignments, min_sq_distances = _find_nearest_centres(coordinates, centres)
        columns = [*coordinates, np.ones(block.num_rows), min_sq_distances]
        totals.append(
            [np.bincount(assignments, column, len(centres)) for column in columns]
        )
    return np.swapaxes(totals, 1, 2)


def scatter(block: pa.RecordBatch, models: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Compute the within-cluster sum of squares about the mean for each model and cluster."""
    coordinates, totals = _get_coordinates(block), []
    for centres, cluster_means in zip(models, means):
        assignments, _ = _find_nearest_centres(coordinates, centres)
        sq_distances = np.square(coordinates - cluster_means[assignments].T).sum(axis=0)
        totals.append(np.bincount(assignments, sq_distances, len(centres)))
    return np.array(totals)


def silhouette_sums(
    block: pa.RecordBatch, clusterings: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Sum silhouette scores per model, given its cluster centres, means, variances and sizes."""
    coordinates = _get_coordinates(block)
    row_idx = np.arange(block.num_rows)
    totals = []
    for centres, means, variances, counts in zip(*clusterings):
        assignments, _ = _find_nearest_centres(coordinates, centres)
        sq_distances = (
            np.square(coordinates - means[:, :, None]).sum(axis=1) + variances[:, None]
        )
        intra_dist = (
            sq_distances[assignments, row_idx]
            * counts[assignments]
            / np.maximum(counts[assignments] - 1, 1)
        )
        sq_distances[assignments, row_idx] = sq_distances[counts == 0] = np.inf
        inter_dist = sq_distances.min(axis=0)
        scores = (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
        totals.append(
            scores[(counts[assignments] > 1) & (intra_dist != inter_dist)].sum()
        )
    return np.array(totals)


def moments(block: pa.RecordBatch) -> np.ndarray:
    """Compute the upper triangle of the Gram matrix of (features, label, 1).

    With sampling, there is also one triangle per step's sample. The last always covers all rows.
    """
    augmented = _build_augmented_matrix(block)
    row_idx, col_idx = np.triu_indices(augmented.shape[1])
    full_moments = (augmented.T @ augmented)[None, row_idx, col_idx]
    if "sampled" not in block.schema.names:
        return full_moments
    sample_mask = _column_to_matrix(block, "sampled").T.astype(float)
    return np.vstack(
        [sample_mask @ (augmented[:, row_idx] * augmented[:, col_idx]), full_moments]
    )


def by_batch(block: pa.RecordBatch, kernel: Kernel, batch_ids: list[int]) -> np.ndarray:
    """Apply a kernel per `batch_id`. `batch_ids` must be sorted ascending and cover every row."""
    batch_indices = np.searchsorted(batch_ids, block["batch_id"].to_numpy())
    unique_indices = np.unique(batch_indices)
    batch_sums = np.array(
        [kernel(block.filter(batch_indices == idx)) for idx in unique_indices]
    )
    totals = np.zeros((len(batch_ids), *batch_sums.shape[1:]))
    totals[unique_indices] = batch_sums
    return totals


def gradient(
    block: pa.RecordBatch, weights: np.ndarray, step: int, logistic: bool
) -> np.ndarray:
    """Return the gradient summed over one step's sample, followed by the sample size."""
    margins = _compute_margins(block, weights)
    sample_mask = _get_sample_mask(block, step, 1)[:, 0]
    residuals = sample_mask * (
        (_sigmoid(margins) if logistic else margins) - _get_labels(block)
    )
    if "features" in block.schema.names:
        return np.append(
            residuals @ _column_to_matrix(block, "features"), sample_mask.sum()
        )
    row_idx, bucket_nos, counts = _get_sparse_terms(block)
    return np.append(
        np.bincount(bucket_nos, residuals[row_idx] * counts, len(weights)),
        sample_mask.sum(),
    )


def logistic_expansions(
    block: pa.RecordBatch, guesses: np.ndarray, first_step: int
) -> np.ndarray:
    """Return one row per weight estimate in `guesses`: the summed gradient, the upper triangle
    of the Hessian, the sum of cubed feature norms and the sample size."""
    features = _column_to_matrix(block, "features")
    sample_mask = _get_sample_mask(block, first_step, len(guesses))
    probs = _sigmoid(features @ guesses.T)
    row_idx, col_idx = np.triu_indices(features.shape[1])
    return np.column_stack(
        [
            (sample_mask * (probs - _get_labels(block)[:, None])).T @ features,
            (sample_mask * probs * (1 - probs)).T
            @ (features[:, row_idx] * features[:, col_idx]),
            np.broadcast_to(
                np.linalg.norm(features, axis=1) ** 3 @ sample_mask, len(guesses)
            ),
            np.broadcast_to(sample_mask.sum(axis=0), len(guesses)),
        ]
    )


def losses(block: pa.RecordBatch, models: np.ndarray, logistic: bool) -> np.ndarray:
    """Return the total loss, correct prediction count and row count for each weight vector."""
    labels = _get_labels(block)
    totals = []
    for weights in models:
        margins = _compute_margins(block, weights)
        loss = (
            np.logaddexp(0, margins) - labels * margins
            if logistic
            else (margins - labels) ** 2
        )
        totals.append([loss.sum(), np.sum((margins > 0) == labels), block.num_rows])
    return np.array(totals)


def compute_moments_by_key(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield serialized `moments` for each `key` in each block. Rows must be sorted by key."""
    for block in filter(len, blocks):
        augmented = np.ascontiguousarray(_build_augmented_matrix(block).T)
        row_idx, col_idx = np.triu_indices(len(augmented))
        keys, group_starts = np.unique(block["key"].to_numpy(), return_index=True)
        sums = np.add.reduceat(
            augmented[row_idx] * augmented[col_idx], group_starts, axis=1
        ).T
        buffers = [None, pa.py_buffer(sums.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(8 * len(row_idx)), len(keys), buffers)
        yield pa.record_batch({"key": keys, "sums": packed.cast(pa.binary())})


def solve_ridge_by_key(
    blocks: Iterable[pa.RecordBatch], dimension: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Solve a small ridge regression per key from `compute_moments_by_key` output sorted by key."""
    row_idx, col_idx = np.triu_indices(dimension + 2)
    for keys, sums in _sum_by_key(blocks):
        mean_moments = np.empty((len(keys), dimension + 2, dimension + 2))
        mean_moments[:, row_idx, col_idx] = mean_moments[:, col_idx, row_idx] = (
            sums / sums[:, -1:]
        )
        regularized_gram = mean_moments[:, :-2, :-2] + penalty * np.eye(dimension)
        weights = np.linalg.solve(regularized_gram, mean_moments[:, :-2, -2:-1])
        offsets = np.arange(0, weights.size + 1, dimension, dtype=np.int32)
        weight_lists = pa.ListArray.from_arrays(offsets, weights.ravel())
        yield pa.record_batch({"key": keys, "weights": weight_lists})


def solve_ridge_or_emit_sums(
    blocks: Iterable[pa.RecordBatch],
    shared_keys: list[float],
    dimension: int,
    penalty: float,
) -> Iterator[pa.RecordBatch]:
    """Yield `weights` for keys local to this partition and partial `sums` for `shared_keys`,
    which span multiple partitions. Rows must be sorted by key."""
    partial_sums = []

    def iter_local_sums() -> Iterator[pa.RecordBatch]:
        for sums in compute_moments_by_key(blocks):
            is_shared = np.isin(sums["key"].to_numpy().astype(float), shared_keys)
            if is_shared.any():
                partial_sums.append(sums.filter(is_shared))
            yield sums.filter(~is_shared)

    for solutions in solve_ridge_by_key(iter_local_sums(), dimension, penalty):
        yield solutions.append_column("sums", pa.nulls(len(solutions), pa.binary()))
    for sums in partial_sums:
        yield sums.add_column(1, "weights", pa.nulls(len(sums), pa.list_(pa.float64())))


def _sum_by_key(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum moments by key, carrying over each block's last key as it may continue in the next block."""
    carryover = None
    for block in filter(len, blocks):
        keys = block["key"].to_numpy()
        sums = np.frombuffer(b"".join(block["sums"].to_pylist())).reshape(len(keys), -1)
        if carryover is not None:
            keys, sums = map(np.concatenate, zip(carryover, (keys, sums)))
        keys, group_starts = np.unique(keys, return_index=True)
        sums = np.add.reduceat(sums, group_starts)
        carryover = keys[-1:], sums[-1:]
        yield keys[:-1], sums[:-1]
    if carryover is not None:
        yield carryover


def _get_coordinates(block: pa.RecordBatch) -> np.ndarray:
    return np.ascontiguousarray(_column_to_matrix(block, "features").T)


def _find_nearest_centres(
    coordinates: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and squared distance."""
    min_sq_distances = np.full(coordinates.shape[1], np.inf)
    assignments = np.zeros(len(min_sq_distances), np.intp)
    for centre_idx, centre in enumerate(centres):
        # Subtract directly: the dot-product form is too imprecise for a split cluster's close centres.
        sq_distances = np.square(coordinates - centre[:, None]).sum(axis=0)
        assignments = np.where(sq_distances < min_sq_distances, centre_idx, assignments)
        min_sq_distances = np.fmin(sq_distances, min_sq_distances)
    return assignments, min_sq_distances


def _build_augmented_matrix(block: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [
            _column_to_matrix(block, "features"),
            _get_labels(block),
            np.ones(block.num_rows),
        ]
    )


def _deserialize_blocks(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        for value in block["block"]:
            yield from pa.ipc.open_stream(value.as_buffer())


def _column_to_matrix(block: pa.RecordBatch, name: str) -> np.ndarray:
    return (
        block[name].flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
    )


def _get_labels(block: pa.RecordBatch) -> np.ndarray:
    return block["label"].to_numpy()


def _get_sample_mask(block: pa.RecordBatch, first_step: int, steps: int) -> np.ndarray:
    """Return the row mask for each requested step, or a single column of ones without sampling."""
    if "sampled" not in block.schema.names:
        return np.ones((block.num_rows, 1))
    return _column_to_matrix(block, "sampled")[
        :, first_step : first_step + steps
    ].astype(float)


def _get_sparse_terms(
    block: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = block["bucket_nos"].value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(block.num_rows), lengths)
    return (
        row_idx,
        block["bucket_nos"].flatten().to_numpy(),
        block["counts"].flatten().to_numpy(),
    )


def _compute_margins(block: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    if "features" in block.schema.names:
        return _column_to_matrix(block, "features") @ weights
    row_idx, bucket_nos, counts = _get_sparse_terms(block)
    return np.bincount(row_idx, weights[bucket_nos] * counts, block.num_rows)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
